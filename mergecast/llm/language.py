"""Language identification with a small byte-level recurrent network, trained on the corpus's own labels."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, greatest, lit, octet_length, when

from mergecast.llm import gru
from mergecast.llm.batches import (
    concat_ranges,
    slice_by_size,
    iter_text_slices,
    unpack_binary,
)
from mergecast.llm.corpus import select_with_valid_id, hash_uniform, sanitize_text
from mergecast.operators.joins import join_lookup
from mergecast.sources.storage import materialize

UNDETERMINED = "und"

_WINDOW_SIZE = 128
# Limit on windows * languages per batch, which bounds the memory used by the predicted probabilities.
_LABELS_PER_BATCH = 8192
_TRAINING_WINDOW_SIZE = 48
_TRAINING_BATCH_SIZE = 64
# Maps each byte to its network input symbol, lowercasing ASCII letters.
_BYTE_TO_SYMBOL = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.intp)


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings. Up to ``max_examples`` documents each contribute ``excerpt_bytes`` from a random offset.

    The default ``width`` (hidden units per direction) suits a few languages. Increase it and ``n_steps`` for more.
    """

    max_examples: int = 20_000
    excerpt_bytes: int = 1024
    width: int = 8
    n_steps: int = 300
    learning_rate: float = 0.03
    seed: int = 42


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels and a network with one class per label. Without training data it has neither."""

    languages: tuple[str, ...]
    network: gru.Network | None

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Return each language's probability for each text, averaged over all bytes of the text.

        Bytes are weighted by prediction confidence, so boilerplate common to all languages has little effect.
        Texts are split into non-overlapping windows, so long and short texts can share dense batches.
        """
        data, offsets = unpack_binary(texts)
        n_windows = -(-np.diff(offsets) // _WINDOW_SIZE)
        text_indices = np.repeat(np.arange(len(texts)), n_windows)
        starts = offsets[text_indices] + _WINDOW_SIZE * concat_ranges(
            np.zeros_like(n_windows), n_windows
        )
        totals = np.zeros((len(texts), len(self.languages)))
        for batch in slice_by_size(
            np.full(len(text_indices), len(self.languages)), _LABELS_PER_BATCH
        ):
            windows = _extract_windows(
                data, starts[batch], offsets[text_indices[batch] + 1], _WINDOW_SIZE
            )
            probabilities = gru.predict_proba(self.network, windows)
            confidence = np.einsum(
                "tcw,tcw->tw", probabilities, probabilities
            ) - 0.99 / len(self.languages)
            pooled = np.einsum(
                "tcw,tw->cw", probabilities, confidence * (windows != gru.PADDING)
            )
            np.add.at(totals, text_indices[batch], pooled.T)
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-9)


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    positions = starts + np.arange(length)[:, None]
    return np.where(
        positions < ends,
        _BYTE_TO_SYMBOL.take(data.take(positions, mode="clip")),
        gru.PADDING,
    )


def has_letter(text: Column) -> Column:
    """Return whether the text contains a letter in any script."""
    return text.rlike(r"\p{L}")


def _sample_excerpts(docs: DataFrame, settings: LanguageSettings) -> pa.Table:
    """Return a stratified training sample of ``lang`` and ``excerpt``, with an equal quota per language."""
    labelled = select_with_valid_id(
        docs, "doc_id", col("lang").cast("string"), sanitize_text().alias("text")
    )
    labelled = labelled.filter(col("lang").isNotNull() & has_letter(col("text")))
    lang_counts = materialize(labelled.groupBy("lang").count())
    quota = settings.max_examples / max(lang_counts.count(), 1)
    sample_key = hash_uniform(settings.seed, "doc_id") * col("count")
    max_offset = greatest(octet_length("text") - settings.excerpt_bytes, lit(0))
    start = (hash_uniform(settings.seed + 1, "doc_id") * (max_offset + 1)).cast(
        "int"
    ) + 1
    excerpt = col("text").cast("binary").substr(start, lit(settings.excerpt_bytes))
    sampled = join_lookup(labelled, lang_counts, ["lang"]).filter(sample_key < quota)
    sampled = sampled.select(
        sample_key.alias("ticket"), "lang", excerpt.alias("excerpt")
    )
    return sampled.orderBy(*sampled.columns).limit(settings.max_examples).toArrow()


def fit_language_model(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train on a bounded sample of ``text`` and ``lang``. Rows with no label or no letters are ignored."""
    sample = _sample_excerpts(docs, settings)
    if not len(sample):
        return LanguageModel((), None)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    data, offsets = unpack_binary(sample["excerpt"].combine_chunks())
    lengths = np.diff(offsets)
    # Sample uniformly across languages, and uniformly across bytes within each language.
    sample_probs = lengths / np.bincount(labels, lengths)[labels] / len(languages)
    rng = np.random.default_rng(settings.seed)

    def sample_batch() -> tuple[np.ndarray, np.ndarray]:
        rows = rng.choice(len(labels), _TRAINING_BATCH_SIZE, p=sample_probs)
        starts = offsets[rows] + rng.integers(
            np.maximum(lengths[rows] - _TRAINING_WINDOW_SIZE // 2, 1)
        )
        return (
            _extract_windows(data, starts, offsets[rows + 1], _TRAINING_WINDOW_SIZE),
            labels[rows],
        )

    network = gru.init_network(len(languages), settings.width, rng)
    gru.train(network, sample_batch, settings.n_steps, settings.learning_rate)
    return LanguageModel(tuple(languages), network)


def predict_language(model: LanguageModel, column: str = "text") -> Column:
    """Return a struct of ``lang_pred``, the most probable language of the whole text, and its probability ``score``.

    Ties go to the language that sorts first. Returns ``und`` with score 0 if the text is null or has no letters,
    or if the model has no languages.
    """

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        scores = np.zeros((len(texts), 1 + len(model.languages)))
        if model.languages:
            for batch in iter_text_slices(texts):
                scores[batch, 1:] = model.shares(texts[batch])
        labels = pa.array([UNDETERMINED, *model.languages]).take(scores.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores.max(axis=1))], ["lang_pred", "score"]
        )

    text = sanitize_text(column)
    return predict(when(has_letter(text), text).otherwise(""))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, including duplicates. See ``predict_language``."""
    predicted = select_with_valid_id(docs, "doc_id", "text").withColumn(
        "found", predict_language(model)
    )
    return predicted.select("doc_id", "found.*")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float
) -> DataFrame:
    """Keep rows whose predicted language scores at least ``min_score``, preserving all columns.

    If the model has no languages, only rows with a null ``doc_id`` or no letters are dropped.
    """
    docs = docs.filter(col("doc_id").isNotNull() & has_letter(sanitize_text()))
    return (
        docs.filter(predict_language(model)["score"] >= min_score)
        if model.languages
        else docs
    )
