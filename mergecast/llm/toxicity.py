"""Document toxicity grading using ordinal regression on hashed word and stem features."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, greatest, lit, log, sqrt, when

from mergecast.llm.batches import lengths_to_offsets, concat_ranges, split_batches
from mergecast.llm.corpus import sample_labelled_documents, select_texts
from mergecast.llm.ordinal import OrdinalModel, SparseMatrix, fit_ordinal
from mergecast.sources.storage import materialize

N_FEATURES = 1 << 24

_STEM_LENGTHS = (4, 5, 6)
# Number of standard errors subtracted from a term's toxic-to-clean log-count ratio to discount weak evidence.
_UNCERTAINTY_PENALTY = 1.5


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. The model uses the full text of at most ``max_examples`` labelled documents.

    With binary labels, the toxic examples are split into ``toxic_grades`` grades above 0.
    """

    max_examples: int = 20_000
    toxic_grades: int = 3
    penalty: float = 0.001
    seed: int = 42


@dataclass(frozen=True)
class ToxicityModel:
    """The sorted hashes of the selected terms, and an ordinal regression with one weight per term."""

    terms: np.ndarray
    regression: OrdinalModel


def _hash_terms(terms: pa.Array, seed: int) -> np.ndarray:
    dict_encoded = terms.cast(pa.large_binary()).dictionary_encode()
    unique_terms = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, unique_terms, repeat(seed)),
        np.int64,
        len(unique_terms),
    )
    return (hashes % N_FEATURES)[dict_encoded.indices.to_numpy()]


def extract_term_features(
    texts: pa.Array, terms: np.ndarray | None = None
) -> SparseMatrix:
    """Return one sparse row per text, with ln(1 + count) / sqrt(number of words) for each of its terms.

    Terms are words (lower-cased runs of letters, marks and digits) and their stems (the first four, five and six
    characters). A term's column is its hash. If ``terms`` is given, only those hashes are kept and the column is the
    index into ``terms``. Each word's count is split evenly across its retained terms, so a known stem has the same
    weight with an unseen suffix as with a known one. Each distinct token is split and hashed once.
    """
    tokens = pc.ascii_split_whitespace(texts)
    dict_encoded = tokens.flatten().dictionary_encode()
    token_words = pc.split_pattern_regex(
        pc.utf8_lower(dict_encoded.dictionary), r"[^\pL\pM\pN]+"
    )
    words = token_words.flatten()
    word_to_token = pc.list_parent_indices(token_words).to_numpy()
    lengths = pc.utf8_length(words).to_numpy()
    stems = (pc.utf8_slice_codeunits(words, 0, length) for length in _STEM_LENGTHS)
    columns = np.column_stack(
        [_hash_terms(words, seed=0), *(_hash_terms(stem, seed=1) for stem in stems)]
    )
    term_mask = lengths[:, None] >= (1, *_STEM_LENGTHS)
    if terms is not None:
        columns = (
            pc.index_in(columns.ravel(), pa.array(terms))
            .fill_null(-1)
            .to_numpy()
            .reshape(columns.shape)
        )
        term_mask &= columns >= 0
    word_idx = np.nonzero(term_mask)[0]
    weights = 1 / term_mask.sum(axis=1)[word_idx]
    n_terms = np.bincount(word_to_token[word_idx], minlength=len(token_words))
    n_words = np.bincount(word_to_token[lengths > 0], minlength=len(token_words))

    token_idx = dict_encoded.indices.to_numpy()
    text_idx = np.arange(len(texts)).repeat(tokens.value_lengths().to_numpy())
    term_idx = concat_ranges(lengths_to_offsets(n_terms)[token_idx], n_terms[token_idx])
    keys, key_idx = np.unique(
        text_idx.repeat(n_terms[token_idx]) * N_FEATURES + columns[term_mask][term_idx],
        return_inverse=True,
    )
    rows, columns = np.divmod(keys, N_FEATURES)
    values = (
        np.log1p(np.bincount(key_idx, weights[term_idx]))
        / np.sqrt(np.bincount(text_idx, n_words[token_idx]))[rows]
    )
    return SparseMatrix(
        rows, columns, values, (len(texts), N_FEATURES if terms is None else len(terms))
    )


def _featurize_sample(sample: DataFrame, terms: np.ndarray | None = None) -> DataFrame:
    """Return ``doc_id``, ``label`` and the sparse feature ``columns`` and ``values``, limited to ``terms`` if given."""

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            features = extract_term_features(batch["text"], terms)
            offsets = pa.array(
                lengths_to_offsets(np.bincount(features.rows, minlength=len(batch))),
                pa.int32(),
            )
            arrays = [
                pa.ListArray.from_arrays(offsets, part)
                for part in (features.columns, features.values)
            ]
            yield pa.record_batch(
                [batch["doc_id"], batch["label"], *arrays],
                ["doc_id", "label", "columns", "values"],
            )

    return sample.mapInArrow(
        featurize_batches,
        "doc_id bigint, label int, columns array<bigint>, values array<double>",
    )


def _select_toxic_terms(sample: DataFrame) -> list[np.ndarray]:
    """Return the term hashes associated with toxic examples, and lower confidence bounds on their log-count ratios.

    The third array holds the bounds with one toxic example left out. At most ``N_FEATURES`` rows are collected.
    """
    doc_terms = _featurize_sample(sample).select(
        (col("label") > 0).alias("toxic"), explode("columns").alias("term")
    )
    counts = doc_terms.groupBy("term").agg(
        count_if("toxic").alias("bad"), count_if(~col("toxic")).alias("good")
    )
    counts = materialize(counts)
    total_toxic, total_clean = (
        total or 1 for total in counts.agg(F.sum("bad"), F.sum("good")).first()
    )
    toxic_fraction = total_toxic / (total_toxic + total_clean)

    def compute_log_ratio_bound(toxic_count: Column) -> Column:
        n_toxic = toxic_count + toxic_fraction
        n_clean = col("good") + (1 - toxic_fraction)
        lower_bound = log(
            n_toxic / n_clean * (total_clean / total_toxic)
        ) - _UNCERTAINTY_PENALTY * sqrt(1 / n_toxic + 1 / n_clean)
        return greatest(when(toxic_count > 1, lower_bound), lit(0.0))

    term_scores = counts.select(
        "term",
        compute_log_ratio_bound(col("bad")).alias("lean"),
        compute_log_ratio_bound(col("bad") - 1).alias("lean_of_others"),
    )
    return [
        column.to_numpy()
        for column in term_scores.filter("lean > 0").toArrow().sort_by("term").columns
    ]


def _assign_severity_grades(
    labels: np.ndarray, scores: np.ndarray, toxic_grades: int
) -> np.ndarray:
    """Bin the toxic examples into equally sized grades by quantile of their toxic term scores."""
    bin_edges = np.quantile(
        scores[labels > 0], np.arange(1, toxic_grades) / toxic_grades
    )
    return np.where(labels > 0, 1 + np.searchsorted(bin_edges, scores), 0)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit a severity model on ``labels``, where ``label_column`` grades each ``doc_id``: 0 is clean, higher is worse.

    Terms are scaled by their toxic-to-clean log-count ratio (after Wang and Manning, 2012), which drops most
    of them. Null and negative grades are ignored, and duplicate labels resolve to the highest.
    With no toxic examples, the model classifies every text as clean.
    """
    valid_labels = labels.filter(col(label_column).cast("int") >= 0)
    sample = materialize(
        sample_labelled_documents(
            docs, valid_labels, label_column, settings.max_examples, settings.seed
        )
    )
    terms, log_ratios, loo_log_ratios = _select_toxic_terms(sample)
    examples = _featurize_sample(sample, terms).toArrow().sort_by("doc_id")
    grades = examples["label"].to_numpy().astype(np.int64)
    if not grades.any():
        return ToxicityModel(
            terms,
            OrdinalModel(np.zeros(len(terms)), np.full(settings.toxic_grades, np.inf)),
        )

    columns, values = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("columns", "values")
    )
    rows = np.arange(len(examples)).repeat(
        pc.list_value_length(examples["columns"]).to_numpy()
    )
    # Use leave-one-out ratios for toxic examples, or target leakage would make them easier to classify than new text.
    scales = np.where(grades[rows] > 0, loo_log_ratios[columns], log_ratios[columns])
    features = SparseMatrix(rows, columns, values * scales, (len(examples), len(terms)))
    n_grades = grades.max() + 1
    if n_grades == 2:
        grades = _assign_severity_grades(
            grades, features.times(log_ratios), settings.toxic_grades
        )
        n_grades = 1 + settings.toxic_grades
    regression = fit_ordinal(features, grades, n_grades, settings.penalty)
    return ToxicityModel(
        terms, OrdinalModel(regression.weights * log_ratios, regression.thresholds)
    )


def grade_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Grade the full ``text`` of every row, including duplicates, without a shuffle.

    Returns ``doc_id``, ``toxic`` (whether a grade above 0 is more likely than not), ``expected_severity``,
    ``toxic_probability``, ``grade`` (the median) and ``grade_probabilities``. A text with none of the model's
    terms, such as an empty one, is graded by the thresholds alone.
    """

    def grade_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            exceedance_probs = model.regression.exceedance(
                extract_term_features(batch["text"], model.terms)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "toxic": exceedance_probs[:, 0] > 0.5,
                    "expected_severity": exceedance_probs.sum(axis=1),
                    "toxic_probability": exceedance_probs[:, 0],
                    "grade": (exceedance_probs > 0.5).sum(axis=1, dtype=np.int32),
                    "grade_probabilities": np.diff(
                        1 - exceedance_probs, prepend=0, append=1
                    ).tolist(),
                }
            )

    return select_texts(docs).mapInArrow(
        grade_batches,
        "doc_id bigint, toxic boolean, expected_severity double, toxic_probability double, grade int, "
        "grade_probabilities array<double>",
    )
