"""Document quality scoring from text statistics and site-level priors.

A classifier on surface statistics gives each document a likelihood ratio. The prior that this ratio
updates comes from a hierarchical empirical Bayes model (Efron and Morris, 1975): path quality is shrunk
towards the host mean, and host quality towards the corpus mean, with stronger shrinkage for smaller groups.
The variances between hosts and between paths are estimated from the corpus, so the site has no effect when
it is uninformative. Priors are leave-one-out to avoid counting a document's own text twice.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract,
)

from mergecast.functions.numbers import to_indicator, zero_if_null, sigmoid
from mergecast.llm.batches import split_batches, unpack_binary
from mergecast.llm.corpus import (
    select_with_valid_id,
    sample_labelled_documents,
    sanitize_text,
)
from mergecast.llm.ordinal import OrdinalModel, SparseMatrix, fit_ordinal
from mergecast.operators.joins import join_lookup
from mergecast.sources.storage import materialize

_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,",
    "!?",
    "#$%&*+<=>@\\^_`{|}~",
)
_CHAR_CLASS_MATRIX = np.array(
    [[chr(byte) in char_class for char_class in _CHAR_CLASSES] for byte in range(256)],
    float,
)
_N_STATISTICS = len(_CHAR_CLASSES) + 10
# Each standardised statistic is expanded into a piecewise linear basis on these knots to allow nonlinear effects.
_KNOTS = np.array([-6.0, -3.0, -2.0, -1.0, 0.0, 1.0, 2.0, 3.0, 6.0])
_SITE_KEYS = ["host", "path"]
_MAX_PRIOR = 0.999


@dataclass(frozen=True)
class QualitySettings:
    """Training settings. The classifier uses the full text of at most ``max_examples`` labelled documents."""

    max_examples: int = 10_000
    penalty: float = 0.3
    seed: int = 42


@dataclass(frozen=True)
class QualityModel:
    """A logistic classifier over standardised statistics, with the log-odds of good text in its training set."""

    mean: np.ndarray
    scale: np.ndarray
    regression: OrdinalModel
    base_log_odds: float

    def log_odds(self, texts: pa.Array) -> np.ndarray:
        """Return the log-odds that each text is good."""
        features = _piecewise_linear_features(
            (compute_text_statistics(texts) - self.mean) / self.scale
        )
        return features.times(self.regression.weights) - self.regression.thresholds[0]


class VarianceComponents(NamedTuple):
    """Mean corpus quality, and the between-host and between-path variances relative to the within-path variance."""

    mean: float
    hosts: float
    paths: float


def _compute_repetition_statistics(segments: pa.ListArray) -> list[np.ndarray]:
    """Return the log count, log mean length and three repetition metrics of each text's non-empty words or lines."""
    non_empty = pc.greater(pc.binary_length(segments.flatten()), 0)
    values = segments.flatten().filter(non_empty)
    text_idx = pc.list_parent_indices(segments).filter(non_empty).to_numpy()
    keys = text_idx << 32 | values.dictionary_encode().indices.to_numpy()
    unique_keys, counts = np.unique(keys, return_counts=True)
    n_segments = np.maximum(np.bincount(text_idx, minlength=len(segments)), 1)
    return [
        np.log(n_segments),
        np.log1p(
            np.bincount(text_idx, pc.binary_length(values).to_numpy(), len(segments))
            / n_segments
        ),
        np.bincount(unique_keys >> 32, counts - 1, len(segments)) / n_segments,
        np.sqrt(np.bincount(unique_keys >> 32, counts * (counts - 1.0), len(segments)))
        / n_segments,
        np.sqrt(
            np.bincount(text_idx[1:][keys[1:] == keys[:-1]], minlength=len(segments))
            / n_segments
        ),
    ]


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row per text: character class ratios, and length and repetition statistics for words and lines."""
    data, offsets = unpack_binary(texts)
    class_counts = np.array(
        [
            np.bincount(text, minlength=256) @ _CHAR_CLASS_MATRIX
            for text in np.split(data, offsets[1:-1])
        ]
    )
    sqrt_ratios = np.sqrt(class_counts / np.maximum(np.diff(offsets), 1)[:, None])
    words = pc.ascii_split_whitespace(texts)
    lines = pc.split_pattern(texts, "\n")
    return np.column_stack(
        [
            sqrt_ratios,
            *_compute_repetition_statistics(words),
            *_compute_repetition_statistics(lines),
        ]
    )


def _piecewise_linear_features(standardised: np.ndarray) -> SparseMatrix:
    basis = np.clip(
        (standardised[:, :, None] - _KNOTS[:-1]) / np.diff(_KNOTS), 0, 1
    ) - (_KNOTS[1:] <= 0)
    basis = basis.reshape(len(standardised), _N_STATISTICS * (len(_KNOTS) - 1))
    rows, columns = np.nonzero(basis)
    return SparseMatrix(rows, columns, basis[rows, columns], basis.shape)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Fit the classifier on ``labels``, where a positive ``label_column`` marks a ``doc_id`` as good.

    Null labels are ignored, and duplicates resolve to the highest. With no training data, every text has even odds.
    """

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            statistics = pa.array(compute_text_statistics(batch["text"]).tolist())
            yield batch.select(["doc_id", "label"]).append_column(
                "statistics", statistics
            )

    sample = sample_labelled_documents(
        docs, labels, label_column, settings.max_examples, settings.seed
    )
    examples = sample.mapInArrow(
        featurize_batches, "doc_id bigint, label int, statistics array<double>"
    ).toArrow()
    examples = examples.sort_by("doc_id")
    statistics = (
        examples["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _N_STATISTICS)
    )
    targets = (examples["label"].to_numpy() > 0).astype(np.int64)
    scaling_data = statistics if len(statistics) else np.zeros((1, _N_STATISTICS))
    mean = scaling_data.mean(axis=0)
    scale = np.maximum(scaling_data.std(axis=0), 1e-3)
    regression = fit_ordinal(
        _piecewise_linear_features((statistics - mean) / scale),
        targets,
        2,
        settings.penalty,
    )
    return QualityModel(
        mean,
        scale,
        regression,
        math.log((targets.sum() + 1) / (len(targets) - targets.sum() + 1)),
    )


def parse_host_and_path(url_column: str = "url") -> tuple[Column, Column]:
    """Extract a URL's lower-cased host and first directory. Missing parts are empty strings."""
    pattern = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*(?:/([^/?#]*)/)?"
    return lower(regexp_extract(url_column, pattern, 1)), regexp_extract(
        url_column, pattern, 2
    )


def aggregate_quality_by_path(scored_docs: DataFrame) -> DataFrame:
    """Return the count, sum and sum of squares of non-null ``text_quality`` values per ``host`` and ``path``."""
    quality = zero_if_null("text_quality")
    sums = [F.sum(quality).alias("total"), F.sum(quality**2).alias("squares")]
    return scored_docs.groupBy(*_SITE_KEYS).agg(
        count("text_quality").cast("double").alias("n"), *sums
    )


def estimate_variance_components(path_stats: DataFrame) -> VarianceComponents:
    """Fit the nested random-effects model to the output of ``aggregate_quality_by_path`` by the method of moments."""
    n, total = col("n"), col("total")
    host_stats = (
        path_stats.filter(n > 0)
        .groupBy("host")
        .agg(
            count("*").alias("n_paths"),
            F.sum("squares").alias("squares"),
            F.sum(total**2 / n).alias("by_path"),
            F.sum(n**2).alias("path_sizes"),
            F.sum(n).alias("n"),
            F.sum(total).alias("total"),
        )
    )
    sums = host_stats.agg(
        count("*").alias("n_hosts"),
        *(F.sum(name).alias(name) for name in host_stats.columns[1:]),
        F.sum(total**2 / n).alias("by_host"),
        F.sum(col("path_sizes") / n).alias("path_sizes_by_host"),
        F.sum(n**2).alias("host_sizes"),
    ).first()
    if not sums.n_hosts:
        return VarianceComponents(0.5, 0.0, 0.0)

    def estimate_variance(sum_of_squares: float, denominator: float) -> float:
        return max(sum_of_squares / denominator, 0.0) if denominator > 0.5 else 0.0

    mean = sums.total / sums.n
    if sums.n == sums.n_paths:
        # With one document per path, between-path and within-path variance are not separately identifiable.
        within_var = estimate_variance(
            sums.squares - sums.by_host, sums.n - sums.n_hosts
        )
        path_var = 0.0
    else:
        within_var = estimate_variance(
            sums.squares - sums.by_path, sums.n - sums.n_paths
        )
        excess_ss = (
            sums.by_path - sums.by_host - (sums.n_paths - sums.n_hosts) * within_var
        )
        path_var = estimate_variance(excess_ss, sums.n - sums.path_sizes_by_host)
    expected_ss = (sums.n_hosts - 1) * within_var + (
        sums.path_sizes_by_host - sums.path_sizes / sums.n
    ) * path_var
    host_var = estimate_variance(
        sums.by_host - mean * sums.total - expected_ss,
        sums.n - sums.host_sizes / sums.n,
    )
    return VarianceComponents(
        mean, host_var / max(within_var, 1e-6), path_var / max(within_var, 1e-6)
    )


def with_site_priors(scored_docs: DataFrame) -> DataFrame:
    """Add ``host_quality`` and ``path_quality``, the leave-one-out posterior means of ``text_quality``.

    ``scored_docs`` must be materialized, with non-null ``host`` and ``path``. Null quality values are ignored. Only
    per-path and per-host aggregates are shuffled, so heavily skewed sites are safe.
    """
    path_stats = materialize(aggregate_quality_by_path(scored_docs))
    components = estimate_variance_components(path_stats)

    def compute_path_contribution(n: Column, total: Column) -> tuple[Column, Column]:
        """Return a path's contribution to its host estimate: effective sample size and weighted residual sum."""
        design_effect = 1 + n * components.paths
        return n / design_effect, (total - n * components.mean) / design_effect

    weight, residual = compute_path_contribution(col("n"), col("total"))
    host_stats = materialize(
        path_stats.groupBy("host").agg(
            F.sum(weight).alias("worth"), F.sum(residual).alias("excess")
        )
    )
    site_stats = materialize(
        join_lookup(path_stats.drop("squares"), host_stats, ["host"])
    )

    loo_count = col("n") - to_indicator(col("text_quality").isNotNull())
    loo_total = col("total") - zero_if_null("text_quality")
    loo_weight, loo_residual = compute_path_contribution(loo_count, loo_total)
    host_weight = col("worth") - weight + loo_weight
    host_residual = col("excess") - residual + loo_residual
    host_prior = components.mean + components.hosts * host_residual / (
        1 + components.hosts * host_weight
    )
    path_prior = (host_prior + components.paths * loo_total) / (
        1 + components.paths * loo_count
    )
    priors = [host_prior.alias("host_quality"), path_prior.alias("path_quality")]
    return join_lookup(scored_docs, site_stats, _SITE_KEYS).select(
        *scored_docs.columns, *priors
    )


def rate_quality(
    docs: DataFrame,
    model: QualityModel,
    host: Column,
    path: Column,
    min_score: float = 0.5,
) -> DataFrame:
    """Score the full ``text`` of every row, using a prior from its ``host`` and its ``path`` within that host.

    Returns ``doc_id``, ``kept`` (whether the score is at least ``min_score``), ``quality_score`` (the probability of
    good text), and its components: ``text_quality``, ``host``, ``host_quality``, ``path``, ``path_quality``.
    Null or blank text scores 0, has a null ``text_quality`` and does not affect site priors. A null host or path is
    treated as an empty string. Duplicate rows count as separate documents.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            has_words = pc.match_substring_regex(batch["text"], r"[^\s\v\pZ]").to_numpy(
                zero_copy_only=False
            )
            log_odds = pa.array(model.log_odds(batch["text"]), mask=~has_words)
            yield batch.drop_columns("text").append_column("log_odds", log_odds)

    site_columns = [
        coalesce(part.cast("string"), lit("")).alias(name)
        for name, part in zip(_SITE_KEYS, (host, path))
    ]
    valid_docs = select_with_valid_id(
        docs, "doc_id", *site_columns, sanitize_text().alias("text")
    )
    scored_docs = materialize(
        valid_docs.mapInArrow(
            score_batches, "doc_id bigint, host string, path string, log_odds double"
        )
    )
    prior = greatest(lit(1 - _MAX_PRIOR), least("path_quality", lit(_MAX_PRIOR)))
    score = zero_if_null(
        sigmoid(col("log_odds") - model.base_log_odds + log(prior / (1 - prior)))
    )
    return with_site_priors(
        scored_docs.withColumn("text_quality", sigmoid(col("log_odds")))
    ).select(
        "doc_id",
        (score >= min_score).alias("kept"),
        score.alias("quality_score"),
        "text_quality",
        "host",
        "host_quality",
        "path",
        "path_quality",
    )
