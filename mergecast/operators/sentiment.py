"""Comment sentiment scoring and aggregation per pull request.

Each distinct text is scored once. Scores are joined back to comments by text hash, so only distinct
bodies are ever shuffled, however long or frequent they are.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, lit

from mergecast.concurrency import map_concurrently
from mergecast.functions.numbers import polarity
from mergecast.functions.text import has_content, text_key
from mergecast.operators.activity import aggregate_per_pr
from mergecast.operators.joins import join_lookup
from mergecast.operators.pull_requests import parse_timestamps
from mergecast.operators.text_models import LOGITS, TextModel
from mergecast.sources.keyed_table import KeyedTable
from mergecast.sources.storage import join_path, materialize
from mergecast.sources.tables import InputError

_STORE_SCHEMA = "text_key binary, body string, scored_in_run int, polarity double"


def union_comments(tables: Mapping[str, DataFrame], *extra_columns: str) -> DataFrame:
    """Union all non-blank comments, selecting ``source_table``, ``pr_id``, ``body`` and ``extra_columns``.

    A table without ``pr_id`` or ``body`` is skipped with a warning. Extra columns missing from a table
    are filled with nulls.
    """
    comment_dfs = []
    for name, df in tables.items():
        missing = [column for column in ("pr_id", "body") if column not in df.columns]
        if missing:
            warnings.warn(
                f"skipping comment table {name}: it lacks {' and '.join(missing)}",
                stacklevel=2,
            )
            continue
        extras = [
            column if column in df.columns else lit(None).alias(column)
            for column in extra_columns
        ]
        comment_dfs.append(
            parse_timestamps(
                df.select(lit(name).alias("source_table"), "pr_id", "body", *extras)
            )
        )
    if not comment_dfs:
        raise InputError(
            f"no comment table has both pr_id and body: {', '.join(tables)}"
        )
    return reduce(DataFrame.unionByName, comment_dfs).filter(has_content(col("body")))


def deduplicate_texts(comments: DataFrame) -> DataFrame:
    """Return one row per distinct body, with its ``text_key`` and ``n_comments``."""
    return comments.groupBy(text_key(col("body")).alias("text_key"), "body").agg(
        count("*").alias("n_comments")
    )


def compute_text_scores(texts: DataFrame, model: TextModel) -> DataFrame:
    """Score distinct texts, returning ``text_key``, the logits and ``polarity``."""
    logits = model.logits(texts.select("text_key", "body"))
    return logits.withColumn("polarity", polarity(*(col(name) for name in LOGITS)))


def with_text_scores(texts: DataFrame, model: TextModel) -> DataFrame:
    """Add logits and ``polarity`` to distinct texts."""
    texts = materialize(texts)
    return texts.join(compute_text_scores(texts, model), "text_key")


def score_comments(comments: DataFrame, model: TextModel) -> DataFrame:
    """Replace each comment's body with its ``text_key`` and ``polarity``.

    The result reads from shared storage, so reusing it does not rescan or rescore any text.
    """
    scores = compute_text_scores(deduplicate_texts(comments), model).select(
        "text_key", "polarity"
    )
    keyed = comments.withColumn("text_key", text_key(col("body"))).drop("body")
    scores, keyed = map_concurrently(
        comments.sparkSession, materialize, (scores, keyed)
    )
    return join_lookup(keyed, scores, ["text_key"])


def aggregate_pr_sentiment(scored_comments: DataFrame) -> DataFrame:
    """Return the comment count ``n_comments`` and mean polarity ``sent_rb`` for each ``pr_id``."""
    return aggregate_per_pr(
        scored_comments, n_comments=count("*"), sent_rb=avg("polarity")
    )


def backfill_pr_ids_from_reviews(comments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Fill each missing ``pr_id`` from the comment's review, and flag those rows with ``is_bridged``.

    If duplicate reviews conflict, the smallest ``pr_id`` is used. Comments still missing one are dropped.
    """
    review_pr_ids = (
        reviews.filter(col("pr_id").isNotNull())
        .groupBy(col("id").alias("pull_request_review_id"))
        .agg(F.min("pr_id").alias("pr_id"))
    )
    has_pr_id = col("pr_id").isNotNull()
    unlinked = comments.filter(~has_pr_id).drop("pr_id")
    backfilled = join_lookup(
        unlinked, materialize(review_pr_ids), ["pull_request_review_id"], "inner"
    )
    linked = comments.filter(has_pr_id).withColumn("is_bridged", lit(False))
    return linked.unionByName(backfilled.withColumn("is_bridged", lit(True)))


def find_frequent_texts(comments: DataFrame, one_in_n: int) -> DataFrame:
    """Return the distinct texts that make up at least ``1 / one_in_n`` of all comments, with ``total_comments``.

    Counting shuffles only hashes. Bodies are fetched afterwards, for the at most ``one_in_n`` frequent texts.
    """
    keyed = comments.withColumn("text_key", text_key(col("body")))
    counts = materialize(keyed.groupBy("text_key").count())
    total = counts.agg(F.sum("count")).first()[0] or 0
    frequent_keys = counts.filter(col("count") * one_in_n >= total).select("text_key")
    texts = deduplicate_texts(
        keyed.join(broadcast(frequent_keys), "text_key", "left_semi")
    )
    return texts.withColumn("total_comments", lit(total).cast("bigint"))


def update_score_store(
    comments: DataFrame, model: TextModel, store_dir: str
) -> DataFrame:
    """Score the texts missing from the store, upsert them as the next run, and return the whole store.

    Every model has its own table in ``store_dir``, named by its fingerprint. Hashes are compared first, so only
    the bodies that must be scored are shuffled.
    """
    path = join_path(store_dir, f"model-{model.fingerprint}")
    store = KeyedTable(comments.sparkSession, path, ["text_key"], _STORE_SCHEMA)
    keyed = comments.select(text_key(col("body")).alias("text_key"), "body")
    text_keys = materialize(keyed.select("text_key").distinct())
    missing_keys = materialize(
        text_keys.join(store.lookup(text_keys), "text_key", "left_anti")
    )
    new_texts = deduplicate_texts(
        join_lookup(keyed, missing_keys, ["text_key"], "left_semi")
    )
    store.upsert(
        with_text_scores(new_texts, model).withColumn(
            "scored_in_run", lit(store.version() + 1)
        )
    )
    return store.read()
