"""Tests for ordinal regression and the toxicity and quality classifiers. Insults and low-quality texts are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from mergecast.llm import quality
from mergecast.llm.corpus import sample_labelled_documents
from mergecast.llm.ordinal import SparseMatrix, fit_ordinal
from mergecast.llm.toxicity import fit_toxicity_model, grade_toxicity
from mergecast.sources.storage import create_local_dataframe
from tests.llm.corpora import (
    LONG_TEXT,
    make_documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
)
from tests.support import collect_column_by_key

INSULTS = ["Blorg!", "snerp,", "(GRAWL)", "zibbet"]


def make_labels_df(spark, rows, label_column):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, f"doc_id bigint, {label_column} int")
    )


def generate_toxic_text(rng, grade):
    return " ".join(
        [generate_text(rng, 60), *rng.choices(INSULTS, k=[0, 3, 12][grade])]
    )


def test_ordinal_regression_recovers_shared_weights_and_thresholds():
    rng = np.random.default_rng(0)
    inputs = rng.normal(size=(20_000, 3))
    weights = [1.5, -1, 0]
    thresholds = [-1, 0.5, 2]
    grades = np.searchsorted(
        thresholds, inputs @ weights + rng.logistic(size=len(inputs))
    )
    features = SparseMatrix(*np.nonzero(inputs), inputs.ravel(), inputs.shape)
    model = fit_ordinal(features, grades, 4, penalty=0.01)
    assert [*model.weights, *model.thresholds] == pytest.approx(
        weights + thresholds, abs=0.06
    )
    assert model.exceedance(features).sum(axis=1).mean() == pytest.approx(
        grades.mean(), abs=0.01
    )

    missing_grade_thresholds = fit_ordinal(
        features, np.where(grades == 1, 0, grades), 5, penalty=0.01
    ).thresholds
    assert (
        np.isfinite(missing_grade_thresholds).all()
        and (np.diff(missing_grade_thresholds) > 0).all()
    )


@pytest.mark.parametrize("highest_label", [2, 1])
def test_holdout_severity_increases_with_grade(spark, highest_label):
    rng = random.Random(1)
    rows = [(100 + i, generate_toxic_text(rng, i % 3)) for i in range(450)]
    toxic_suffix_row = (999, LONG_TEXT[:20_000] + " blorg snerp grawl zibbet" * 200)
    train_labels = [(100 + i, min(i % 3, highest_label)) for i in range(360)]
    labels_df = make_labels_df(
        spark,
        [*train_labels, (101, 0), (500, None), (501, -1), (7777, 1), (None, 1)],
        "toxic",
    )
    docs_df = make_edge_case_documents(spark, *rows, toxic_suffix_row)
    graded_pdf = grade_toxicity(
        docs_df, fit_toxicity_model(docs_df, labels_df)
    ).toPandas()

    assert len(graded_pdf) == len(make_edge_case_rows()) + 451
    probabilities = np.stack(graded_pdf.grade_probabilities)
    assert probabilities.min() >= 0 and probabilities.sum(axis=1) == pytest.approx(1)
    assert probabilities @ np.arange(probabilities.shape[1]) == pytest.approx(
        graded_pdf.expected_severity.to_numpy()
    )
    assert (
        not graded_pdf[graded_pdf.doc_id < 100].toxic.any()
        and graded_pdf[graded_pdf.doc_id == 999].toxic.all()
    )
    holdout_pdf = graded_pdf[graded_pdf.doc_id.between(460, 549)].assign(
        truth=lambda pdf: (pdf.doc_id - 100) % 3
    )
    assert (holdout_pdf.toxic == (holdout_pdf.truth > 0)).all()
    assert (
        holdout_pdf.groupby("truth").expected_severity.mean().diff().dropna() > 0.7
    ).all()


def test_detects_short_and_long_toxic_stems_with_unseen_suffixes(spark):
    rng = random.Random(4)

    def generate_inflected_text(suffixes, stem):
        return " ".join(
            [
                generate_text(rng, 60),
                *(stem + rng.choice(suffixes) for _ in range(4) if stem),
            ]
        )

    stems = ["", "", "zarg", "grawlz"]
    rows = [
        (
            doc_id,
            generate_inflected_text(
                "abcdefgh" if doc_id < 200 else "xyz", stems[doc_id % 4]
            ),
        )
        for doc_id in range(240)
    ]
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id % 4 > 1)) for doc_id in range(200)], "toxic"
    )
    docs_df = make_documents(spark, rows)
    graded_df = grade_toxicity(
        docs_df.where("doc_id >= 200"), fit_toxicity_model(docs_df, labels_df)
    )
    assert collect_column_by_key(graded_df, "doc_id", "toxic") == {
        doc_id: doc_id % 4 > 1 for doc_id in range(200, 240)
    }


def test_models_without_labels_predict_non_toxic_and_keep_non_null_text(spark):
    docs_df = make_documents(spark, [(1, "blorg"), (2, None)])
    empty_df = make_documents(spark, [])
    toxicity_model = fit_toxicity_model(empty_df, make_labels_df(spark, [], "toxic"))
    assert collect_column_by_key(
        grade_toxicity(docs_df, toxicity_model), "doc_id", "expected_severity"
    ) == {1: 0, 2: 0}
    assert grade_toxicity(empty_df, toxicity_model).count() == 0

    quality_model = quality.fit_quality_model(
        empty_df, make_labels_df(spark, [], "quality")
    )
    site_columns = col("source"), col("lang")
    assert collect_column_by_key(
        quality.rate_quality(docs_df, quality_model, *site_columns), "doc_id", "kept"
    ) == {1: True, 2: False}
    assert quality.rate_quality(empty_df, quality_model, *site_columns).count() == 0


def test_training_sample_is_bounded_and_deterministic(spark):
    docs_df = make_documents(spark, [(doc_id, "text") for doc_id in range(2000)])
    labels_df = make_labels_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(4000)], "toxic"
    )
    sample = collect_sorted(
        sample_labelled_documents(docs_df, labels_df, "toxic", 50, seed=1)
    )
    assert len(sample) == 50
    assert sample == collect_sorted(
        sample_labelled_documents(
            docs_df.repartition(7), labels_df.repartition(2), "toxic", 50, seed=1
        )
    )


def test_drops_low_quality_holdout_docs_and_ranks_identical_texts_by_site_prior(
    spark, like_a_cluster
):
    rng = random.Random(2)
    corruptions = [
        lambda text: text.replace(" ", " | "),
        str.upper,
        lambda text: text[:9] * 60,
    ]
    is_good_by_id = {
        100 + i: rng.random() < (0.2 if i % 4 == 0 else 0.9) for i in range(400)
    }
    rows = [
        (
            doc_id,
            (str if is_good else rng.choice(corruptions))(
                generate_text(rng, rng.randint(40, 200))
            ),
            "aa",
            f"h{doc_id % 4}",
        )
        for doc_id, is_good in is_good_by_id.items()
    ]
    same_text_rows = [
        (900 + i, "Kaki tota | KAKI", "aa", host)
        for i, host in enumerate(["h0", "unseen", "h1"])
    ]
    labels_df = make_labels_df(
        spark,
        [(doc_id, int(is_good_by_id[doc_id])) for doc_id in range(100, 300)]
        + [(300, None)],
        "quality",
    )
    docs_df = make_edge_case_documents(spark, *rows, *same_text_rows)
    model = quality.fit_quality_model(docs_df, labels_df)
    rated_rows = quality.rate_quality(
        docs_df, model, col("source"), col("lang")
    ).collect()

    assert len(rated_rows) == len(make_edge_case_rows()) + 403 and all(
        0 <= row.quality_score <= 1 for row in rated_rows
    )
    assert {
        row.doc_id: row.kept for row in rated_rows if row.doc_id in is_good_by_id
    } == is_good_by_id
    score_by_id = {row.doc_id: row.quality_score for row in rated_rows}
    assert score_by_id[900] < score_by_id[901] < score_by_id[902]
    assert [score_by_id[doc_id] for doc_id, _ in make_edge_case_rows()[:4]] == [0] * 4


def test_site_priors_match_hierarchical_model_posterior_means(spark):
    rng, rows = np.random.default_rng(3), []
    for host, host_effect in enumerate(rng.normal(0, 0.1, 60)):
        for path, path_effect in enumerate(rng.normal(0, 0.05, rng.integers(1, 6))):
            scores = rng.normal(
                0.5 + host_effect + path_effect, 0.05, rng.choice([1, 2, 12])
            )
            rows += [(str(host), str(path), score) for score in scores.tolist()]
    scored_df = create_local_dataframe(
        spark, rows, "host string, path string, text_quality double"
    )
    components = quality.estimate_variance_components(
        quality.aggregate_quality_by_path(scored_df)
    )
    assert components == pytest.approx((0.5, 4, 1), rel=0.4)

    priors_pdf = quality.with_site_priors(scored_df).toPandas()
    same_host = priors_pdf.host.to_numpy()[:, None] == priors_pdf.host.to_numpy()
    same_path = same_host & (
        priors_pdf.path.to_numpy()[:, None] == priors_pdf.path.to_numpy()
    )
    site_covariance = components.hosts * same_host + components.paths * same_path
    for i in range(0, len(priors_pdf), 60):
        leave_one_out_mask = np.arange(len(priors_pdf)) != i
        covariance = site_covariance[leave_one_out_mask][
            :, leave_one_out_mask
        ] + np.eye(leave_one_out_mask.sum())
        weighted_residuals = np.linalg.solve(
            covariance, priors_pdf.text_quality[leave_one_out_mask] - components.mean
        )
        assert priors_pdf.host_quality[i] == pytest.approx(
            components.mean
            + components.hosts * same_host[i, leave_one_out_mask] @ weighted_residuals
        )
        assert priors_pdf.path_quality[i] == pytest.approx(
            components.mean
            + site_covariance[i, leave_one_out_mask] @ weighted_residuals
        )


def test_parses_host_and_path_from_url(spark):
    expected = {
        "https://me@WWW.Example.org:8080/news/2025/a.html?x=/y/": (
            "www.example.org",
            "news",
        ),
        "http://example.org/a.html": ("example.org", ""),
        "http://example.org?next=/a/b": ("example.org", ""),
        "no url": ("", ""),
    }
    urls_df = create_local_dataframe(spark, [(url,) for url in expected], "url string")
    assert {
        row[0]: row[1:]
        for row in urls_df.select("url", *quality.parse_host_and_path()).collect()
    } == expected
