"""Comment sentiment scoring jobs.

Jobs accept an optional ``text_model``. It defaults to the transformer configured in the settings or, if
none is configured, to the word weights stored alongside the raw tables.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, lit

from mergecast.functions.times import parse_timestamp
from mergecast.operators import sentiment
from mergecast.operators.activity import aggregate_per_pr
from mergecast.operators.text_models import (
    LOGITS,
    TextModel,
    TransformerModel,
    WordWeightModel,
)
from mergecast.settings import DEFAULTS, StudySettings
from mergecast.sources.storage import resolve_output_folder
from mergecast.sources.tables import COMMENT_TABLES, WEIGHTS_TABLE, Tables


def load_text_model(tables: Tables, settings: StudySettings) -> TextModel:
    """Load the text model configured in ``settings``."""
    if settings.text_model_dir:
        return TransformerModel.load(
            tables.spark,
            settings.text_model_dir,
            settings.sentiment_max_tokens,
            settings.sentiment_batch_size,
        )
    return WordWeightModel(
        tables[WEIGHTS_TABLE], settings.sentiment_max_tokens, WEIGHTS_TABLE
    )


def read_comments(tables: Tables, *columns: str) -> DataFrame:
    """Read ``columns`` and ``body`` for all non-blank discussion and inline comments."""
    sources = {name: tables.unchecked(name) for name in COMMENT_TABLES}
    extra_columns = [
        column for column in columns if column not in ("source_table", "pr_id")
    ]
    return sentiment.union_comments(sources, *extra_columns).select(*columns, "body")


def sentiment_per_pr(tables: Tables, text_model: TextModel) -> DataFrame:
    """Compute ``n_comments`` and ``sent_rb`` for each ``pr_id`` with at least one comment."""
    comments = read_comments(tables, "pr_id").filter(col("pr_id").isNotNull())
    return sentiment.aggregate_pr_sentiment(
        sentiment.score_comments(comments, text_model)
    )


def score_texts(
    spark: SparkSession,
    input_dir: str,
    settings: StudySettings = DEFAULTS,
    text_model: TextModel | None = None,
) -> DataFrame:
    """Return the logits, polarity and comment count for each distinct comment text."""
    tables = Tables(spark, input_dir)
    texts = sentiment.deduplicate_texts(read_comments(tables))
    scored = sentiment.with_text_scores(
        texts, text_model or load_text_model(tables, settings)
    )
    return scored.select("body", "n_comments", *LOGITS, "polarity")


def attach_text_scores(
    spark: SparkSession,
    input_dir: str,
    settings: StudySettings = DEFAULTS,
    text_model: TextModel | None = None,
) -> DataFrame:
    """Return the polarity of every non-blank comment in both comment tables."""
    tables = Tables(spark, input_dir)
    comments = read_comments(tables, "source_table", "id", "pr_id")
    scored = sentiment.score_comments(
        comments, text_model or load_text_model(tables, settings)
    )
    return scored.select("source_table", "id", "pr_id", "polarity")


def comment_sentiment(
    spark: SparkSession,
    input_dir: str,
    settings: StudySettings = DEFAULTS,
    text_model: TextModel | None = None,
) -> DataFrame:
    """Return the comment count and mean polarity per ``pr_id``, including ids missing from ``pull_request``."""
    tables = Tables(spark, input_dir)
    return sentiment_per_pr(tables, text_model or load_text_model(tables, settings))


def pretrained_model_sentiment(
    spark: SparkSession,
    input_dir: str,
    text_model_dir: str,
    settings: StudySettings = DEFAULTS,
) -> DataFrame:
    """Run ``comment_sentiment`` with the transformer exported to ``text_model_dir``."""
    return comment_sentiment(
        spark, input_dir, replace(settings, text_model_dir=str(text_model_dir))
    )


def bridged_comment_sentiment(
    spark: SparkSession,
    input_dir: str,
    settings: StudySettings = DEFAULTS,
    text_model: TextModel | None = None,
) -> DataFrame:
    """Compute ``comment_sentiment`` after backfilling each inline comment's missing ``pr_id`` from its review.

    Also handles exports whose inline comments have no ``pr_id`` column.
    """
    tables = Tables(spark, input_dir)
    sources = {name: tables.unchecked(name) for name in COMMENT_TABLES}
    for name, df in sources.items():
        if "pr_id" not in df.columns:
            sources[name] = df.withColumn("pr_id", lit(None).cast("bigint"))
    comments = sentiment.union_comments(sources, "pull_request_review_id").drop(
        "source_table"
    )
    scored = sentiment.score_comments(
        comments, text_model or load_text_model(tables, settings)
    )
    return aggregate_per_pr(
        sentiment.backfill_pr_ids_from_reviews(
            scored.drop("text_key"), tables.with_columns("pr_reviews", "id")
        ),
        n_comments=count("*"),
        n_bridged=count_if("is_bridged"),
        sent_rb=avg("polarity"),
    )


def frequent_comment_texts(
    spark: SparkSession,
    input_dir: str,
    settings: StudySettings = DEFAULTS,
    text_model: TextModel | None = None,
    frequency_denominator: int = 1000,
) -> DataFrame:
    """Score texts that make up at least ``1 / frequency_denominator`` of comments, e.g. boilerplate and bot messages."""
    tables = Tables(spark, input_dir)
    texts = sentiment.find_frequent_texts(read_comments(tables), frequency_denominator)
    scored = sentiment.with_text_scores(
        texts, text_model or load_text_model(tables, settings)
    )
    return scored.select("body", "n_comments", "total_comments", "polarity")


def refresh_text_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULTS,
    text_model: TextModel | None = None,
    created_before: str | None = None,
) -> DataFrame:
    """Incrementally update the persistent score store, scoring only new texts.

    ``created_before`` limits the run to comments created before that timestamp, e.g. for a backfill.
    """
    tables = Tables(spark, input_dir)
    comments = read_comments(tables, "created_at")
    if created_before:
        comments = comments.filter(
            col("created_at") < parse_timestamp(lit(created_before))
        )
    model = text_model or load_text_model(tables, settings)
    store = sentiment.update_score_store(
        comments, model, resolve_output_folder(spark, output_dir, "text-scores")
    )
    return store.select("body", "scored_in_run", "polarity")
