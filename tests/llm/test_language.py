"""Tests for GRU gradients and language identification on held-out texts."""

import random

import numpy as np
import pytest

from mergecast.llm import gru
from mergecast.llm.language import (
    LanguageSettings,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from tests.llm.corpora import (
    LONG_TEXT,
    SYLLABLES,
    make_documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_column_by_key

FAST_SETTINGS = LanguageSettings(max_examples=90, n_steps=60)


def make_labelled_rows(n_rows, seed):
    """Generate class-imbalanced ``(doc_id, text, lang)`` rows dominated by one language."""
    rng = random.Random(seed)
    languages = [*SYLLABLES] * 8 + ["aa"] * (n_rows - 24)
    return [
        (100 + i, generate_text(rng, rng.randint(5, 80), lang), lang)
        for i, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_edge_case_documents(
            spark, *make_labelled_rows(600, 1), (99, None, "xx"), (98, "12", "yy")
        ),
        FAST_SETTINGS,
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.Network(
        *(param.astype(np.float64) for param in gru.init_network(3, 4, rng))
    )
    windows = rng.integers(97, 101, (7, 5))
    labels = rng.integers(3, size=5)
    windows[4:, 0] = gru.PADDING

    def compute_loss(param_name, delta):
        perturbed_network = network._replace(
            **{param_name: getattr(network, param_name) + delta}
        )
        return -np.log(
            gru.predict_proba(perturbed_network, windows)[:, labels, np.arange(5)]
        )[windows != gru.PADDING].mean()

    for param_name, gradient in (
        gru.compute_gradients(network, windows, labels)._asdict().items()
    ):
        step = 1e-6 * rng.normal(size=gradient.shape)
        assert compute_loss(param_name, step) - compute_loss(
            param_name, -step
        ) == pytest.approx(2 * (gradient * step).sum(), rel=1e-5, abs=0)


def test_gru_is_bidirectional_and_ignores_padding():
    network = gru.init_network(2, 4, np.random.default_rng(0))

    def predict(*symbols):
        return gru.predict_proba(network, np.array(symbols)[:, None])

    assert predict(1, 2, 3, gru.PADDING, gru.PADDING)[:3] == pytest.approx(
        predict(1, 2, 3), abs=1e-6
    )
    for perturbed_probs in (predict(9, 2, 3), predict(1, 2, 9)):
        assert abs(perturbed_probs[1] - predict(1, 2, 3)[1]).max() > 1e-4


def test_identifies_rare_languages_in_held_out_texts(spark, model):
    rows = make_labelled_rows(60, 2)
    assert model.languages == tuple(SYLLABLES)
    predictions_df = identify_languages(
        make_documents(spark, rows).drop("lang", "source"), model
    )
    assert collect_column_by_key(predictions_df, "doc_id", "lang_pred") == {
        doc_id: lang for doc_id, _, lang in rows
    }


def test_handles_edge_cases_and_reads_past_prefix_of_long_text(spark, model):
    long_row = (900, f"{generate_text(random.Random(3), 5000, 'bb')} {LONG_TEXT}")
    predictions = identify_languages(
        make_edge_case_documents(spark, long_row), model
    ).collect()
    text_by_id = dict([*make_edge_case_rows(), long_row])
    assert len(predictions) == len(make_edge_case_rows()) + 1
    for doc_id, lang_pred, score in predictions:
        has_letter = any(char.isalpha() for char in text_by_id[doc_id] or "")
        assert (
            lang_pred in SYLLABLES and 1 / 3 <= score <= 1
            if has_letter
            else (lang_pred, score) == ("und", 0)
        )
    assert [row.lang_pred for row in predictions if row.doc_id == 900] == ["aa"]


def test_filter_drops_non_alphabetic_and_evenly_mixed_texts(spark, model):
    rng = random.Random(4)
    mixed_text = " ".join(
        generate_text(rng, 400, lang).encode()[:1500].decode(errors="ignore")
        for lang in SYLLABLES
    )
    docs = with_conflicting_columns(
        make_documents(
            spark, [(1, generate_text(rng, 30)), (2, mixed_text), (3, None), (4, "42")]
        )
    )
    assert (
        filter_by_language_score(docs, model, 0.6).collect()
        == docs.filter("doc_id = 1").collect()
    )


def test_model_is_independent_of_row_order(spark, model):
    refitted_model = fit_language_model(
        make_documents(spark, make_labelled_rows(600, 1)[::-1]).repartition(5),
        FAST_SETTINGS,
    )
    assert all(map(np.array_equal, refitted_model.network, model.network))


def test_model_without_labels_predicts_undetermined_and_keeps_texts_with_letters(
    spark, model
):
    empty_model = fit_language_model(make_documents(spark, []))
    docs = make_documents(spark, [(1, "words"), (2, "")])
    assert {row[1:] for row in identify_languages(docs, empty_model).collect()} == {
        ("und", 0)
    }
    assert [
        row.doc_id for row in filter_by_language_score(docs, empty_model, 0.5).collect()
    ] == [1]
    assert identify_languages(make_documents(spark, []), model).count() == 0
