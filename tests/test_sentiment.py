"""Test text models and deduplicated text scoring. All comment data is synthetic."""

import os
import uuid

import pyarrow as pa
import pytest

from mergecast.operators.sentiment import deduplicate_texts
from mergecast.operators.text_models import TransformerModel, WordWeightModel
from mergecast.plans import sentiment, sentiment_sql
from mergecast.settings import StudySettings
from mergecast.sources.tables import InputError, Tables
from tests.exports import WEIGHTS
from tests.stand_in_model import build_stub_model_files
from tests.support import (
    assert_same_table,
    collect_column_by_key,
    run_sql,
    write_export,
)


class SpyModel(WordWeightModel):
    """Word-weight model that records every text it scores."""

    def __init__(self, spark, export, max_tokens=128):
        super().__init__(Tables(spark, export)["sentiment_weights"], max_tokens)
        self.seen = []

    def logits(self, texts_df):
        self.seen += [row.body for row in texts_df.collect()]
        return super().logits(texts_df)


def write_comments_export(directory, *bodies, weights=WEIGHTS, **tables):
    comments = [(n, n, body) for n, body in enumerate(bodies)]
    return write_export(
        directory, **{"pr_comments": comments, "sentiment_weights": weights, **tables}
    )


def export_model(directory, weights, framed=False):
    for name, content in build_stub_model_files(weights, framed).items():
        (directory / name).write_bytes(content)
    return directory


@pytest.mark.parametrize(
    "job",
    [sentiment.score_texts, sentiment.attach_text_scores, sentiment.comment_sentiment],
)
def test_each_distinct_text_is_scored_once(spark, tmp_path, job):
    export = write_comments_export(
        tmp_path,
        "good",
        "good",
        "Good",
        " ",
        None,
        pr_review_comments_v2=[(1, 1, "good")],
    )
    model = SpyModel(spark, export)
    job(spark, export, text_model=model).collect()
    assert sorted(model.seen) == ["Good", "good"]


def test_token_limit_includes_out_of_vocabulary_words(spark, tmp_path):
    export = write_comments_export(tmp_path, "good unheard bad")
    scores = sentiment.score_texts(
        spark, export, StudySettings(sentiment_max_tokens=2)
    ).first()
    assert scores[2:5] == WEIGHTS[0][1:]


def test_table_without_join_key_is_skipped_with_warning(spark, tmp_path):
    export = write_comments_export(
        tmp_path, "good", pr_review_comments_v2=pa.table({"body": ["bad"]})
    )
    with pytest.warns(UserWarning, match="pr_review_comments_v2: it lacks pr_id"):
        assert collect_column_by_key(
            sentiment.comment_sentiment(spark, export), "pr_id", "n_comments"
        ) == {0: 1}


def test_raises_when_both_comment_tables_lack_required_columns(spark, tmp_path):
    export = write_comments_export(
        tmp_path,
        pr_comments=pa.table({"pr_id": [1]}),
        pr_review_comments_v2=pa.table({"body": ["a"]}),
    )
    with pytest.warns(UserWarning), pytest.raises(InputError, match="no comment table"):
        sentiment.comment_sentiment(spark, export)


def test_table_without_pr_id_is_joined_through_reviews(spark, tmp_path):
    review_comments = pa.table(
        {"pull_request_review_id": [5, 6], "body": ["bad", "bad"]}
    )
    export = write_comments_export(
        tmp_path,
        "good",
        pr_review_comments_v2=review_comments,
        pr_reviews=[(5, 9), (5, 0), (5, None)],
    )
    assert [
        row[:3] for row in sentiment.bridged_comment_sentiment(spark, export).collect()
    ] == [(0, 2, 1)]


def test_refresh_scores_only_new_texts_and_stores_scores_per_model(spark, tmp_path):
    def run_refresh(export, max_tokens=128):
        model = SpyModel(spark, export, max_tokens)
        scores_df = sentiment.refresh_text_scores(
            spark, export, tmp_path / "store", text_model=model
        )
        return sorted(model.seen), collect_column_by_key(
            scores_df, "body", "scored_in_run"
        )

    earlier_export = write_comments_export(tmp_path / "earlier", "good")
    later_export = write_comments_export(tmp_path / "later", "good", "bad")
    assert run_refresh(earlier_export) == (["good"], {"good": 1})
    assert run_refresh(later_export) == (["bad"], {"good": 1, "bad": 2})
    assert run_refresh(later_export) == ([], {"good": 1, "bad": 2})

    full_rescore = (["bad", "good"], {"good": 1, "bad": 1})
    assert run_refresh(later_export, max_tokens=5) == full_rescore
    assert (
        run_refresh(
            write_comments_export(
                tmp_path / "reweighted", "good", "bad", weights=WEIGHTS[:1]
            )
        )
        == full_rescore
    )


@pytest.mark.parametrize("batch_size", [1, 64])
def test_exported_model_inputs_are_truncated_padded_and_masked(
    spark, odd_export, tmp_path, batch_size
):
    settings = StudySettings(sentiment_batch_size=batch_size)
    result = sentiment.pretrained_model_sentiment(
        spark, odd_export, export_model(tmp_path, WEIGHTS), settings
    )
    assert_same_table(result, run_sql(sentiment_sql.COMMENT_SENTIMENT, odd_export))


def test_inference_uses_all_cores_for_small_inputs(spark, small_export, tmp_path):
    texts_df = deduplicate_texts(sentiment.read_comments(Tables(spark, small_export)))
    logits_df = TransformerModel.load(spark, export_model(tmp_path, WEIGHTS)).logits(
        texts_df
    )
    assert logits_df.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism


def test_exported_model_must_have_three_classes(spark, odd_export, tmp_path):
    with pytest.raises(Exception, match="three logits per text"):
        sentiment.pretrained_model_sentiment(
            spark, odd_export, export_model(tmp_path, [("good", 0.0, 1.0)])
        )


def test_token_limit_includes_special_tokens_and_model_receives_token_types(
    spark, tmp_path
):
    model_dir = export_model(
        tmp_path,
        [*WEIGHTS, ("<s>", 0.25, 0.0, 0.0), ("</s>", 0.0, 0.0, 8.0)],
        framed=True,
    )
    long_text = "meh " * 125 + "good bad bad"
    export = write_comments_export(tmp_path / "export", long_text, "good", "?")
    scores_df = sentiment.score_texts(
        spark, export, StudySettings(text_model_dir=str(model_dir))
    )
    assert {row.body: row[2:5] for row in scores_df.collect()} == {
        long_text: (-0.25, 125, 17),
        "good": (-0.25, 0, 17),
        "?": (0.25, 0, 16),
    }
