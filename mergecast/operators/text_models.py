"""Three-class text models: negative, neutral, positive."""

from __future__ import annotations

import hashlib
from functools import cached_property
from typing import Protocol

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, lower, pandas_udf, when, xxhash64

from mergecast.functions.numbers import zero_if_null
from mergecast.functions.text import ascii_words
from mergecast.operators.joins import join_lookup
from mergecast.session import get_shuffle_partitions
from mergecast.sources.storage import read_file
from mergecast.workers import per_worker

LOGITS = ("logit_negative", "logit_neutral", "logit_positive")

_WEIGHTS = ("w_negative", "w_neutral", "w_positive")
# Maps each supported ONNX input name to the tokenizer encoding field that supplies it.
_ENCODING_FIELDS = {
    "input_ids": "ids",
    "attention_mask": "attention_mask",
    "token_type_ids": "type_ids",
}
_PROVIDERS = ("CUDAExecutionProvider", "CPUExecutionProvider")


class TextModel(Protocol):
    """The model interface required by the sentiment jobs."""

    name: str

    @property
    def fingerprint(self) -> str:
        """An identifier that changes whenever the model could score some text differently."""

    def logits(self, texts: DataFrame) -> DataFrame:
        """Return ``text_key`` and the three ``LOGITS`` for each input row of ``text_key`` and ``body``."""


def _digest(*parts: object) -> str:
    digest = hashlib.sha256()
    for part in parts:
        digest.update(
            hashlib.sha256(
                part if isinstance(part, bytes) else repr(part).encode()
            ).digest()
        )
    return digest.hexdigest()[:32]


class WordWeightModel:
    """A linear bag-of-words model: each logit sums the weights of a text's first ``max_tokens`` words.

    Words are lowercased runs of ASCII letters. Scoring is a join with the weights and stays in the JVM.
    """

    def __init__(
        self, weights: DataFrame, max_tokens: int = 128, name: str = "word_weights"
    ):
        self.weights = weights.select("token", *_WEIGHTS)
        self.max_tokens = max_tokens
        self.name = name

    @cached_property
    def fingerprint(self) -> str:
        checksum = F.sum(xxhash64(*self.weights.columns).cast("decimal(38,0)"))
        return _digest(
            type(self).__name__, self.max_tokens, *self.weights.agg(checksum).first()
        )

    def logits(self, texts: DataFrame) -> DataFrame:
        first_words = F.slice(ascii_words(col("body")), 1, self.max_tokens)
        words = texts.select(
            "text_key", explode_outer(first_words).alias("word")
        ).withColumn("word", lower("word"))
        # Numeric join keys are much faster than strings. Comparing the strings afterwards rules out hash collisions.
        weights = self.weights.withColumn("hash", xxhash64("token"))
        weighted = join_lookup(
            words.withColumn("hash", xxhash64("word")), weights, ["hash"]
        )
        is_match = col("word") == col("token")
        sums = (
            zero_if_null(F.sum(when(is_match, col(weight)))).alias(name)
            for weight, name in zip(_WEIGHTS, LOGITS)
        )
        return weighted.groupBy("text_key").agg(*sums)


class _Classifier:
    """An ONNX inference session and its tokenizer. Special tokens count towards ``max_tokens``."""

    def __init__(
        self, onnx_model: bytes, tokenizer: bytes, max_tokens: int, n_threads: int
    ):
        import onnxruntime
        from tokenizers import Tokenizer

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = n_threads
        providers = [
            name for name in _PROVIDERS if name in onnxruntime.get_available_providers()
        ]
        self._network = onnxruntime.InferenceSession(onnx_model, options, providers)
        self._fields = {
            spec.name: _ENCODING_FIELDS[spec.name]
            for spec in self._network.get_inputs()
        }

        self._tokenizer = Tokenizer.from_buffer(tokenizer)
        self._pad_id = (self._tokenizer.padding or {}).get(
            "pad_id", self._tokenizer.token_to_id("<pad>") or 0
        )
        self._tokenizer.no_padding()
        self._tokenizer.enable_truncation(max_tokens)

    def logits(self, texts: list[str], batch_size: int) -> np.ndarray:
        encodings = self._tokenizer.encode_batch(texts)
        # Batch texts of similar length together to minimize padding.
        sorted_indices = np.argsort(
            [len(encoding) for encoding in encodings], kind="stable"
        )
        scores = np.empty((len(texts), len(LOGITS)))
        for start in range(0, len(texts), batch_size):
            batch_indices = sorted_indices[start : start + batch_size]
            batch = [encodings[index] for index in batch_indices]
            for encoding in batch:
                encoding.pad(max(len(batch[-1]), 1), pad_id=self._pad_id)
            input_feed = {
                input_name: np.array(
                    [getattr(encoding, field) for encoding in batch], np.int64
                )
                for input_name, field in self._fields.items()
            }
            output = self._network.run(None, input_feed)[0]
            if output.shape != (len(batch), len(LOGITS)):
                raise ValueError(
                    f"the text model must give three logits per text: {output.shape}"
                )
            scores[batch_indices] = output
        return scores


class TransformerModel:
    """A pretrained sequence classifier, built from the bytes of an ONNX model and its tokenizer JSON.

    The model takes ``input_ids`` and, if it declares them, ``attention_mask`` and ``token_type_ids``.
    Its first output holds the three logits. It is broadcast once and loaded once per worker, and the ONNX format
    limits it to 2 GiB. Executors need the packages ``onnxruntime`` and ``tokenizers``.
    """

    def __init__(
        self,
        name: str,
        onnx_model: bytes,
        tokenizer: bytes,
        max_tokens: int = 128,
        batch_size: int = 64,
    ):
        self.name = name
        self.max_tokens = max_tokens
        self.batch_size = batch_size
        self.fingerprint = _digest(
            type(self).__name__, max_tokens, onnx_model, tokenizer
        )
        spark = SparkSession.active()
        n_threads = int(spark.conf.get("spark.task.cpus", "1"))
        self._classifier = per_worker(
            spark, _Classifier, onnx_model, tokenizer, max_tokens, n_threads
        )

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        model_dir: str,
        max_tokens: int = 128,
        batch_size: int = 64,
    ) -> TransformerModel:
        """The model exported to a folder as ``model.onnx`` and ``tokenizer.json``."""
        onnx_model, tokenizer = (
            read_file(spark, model_dir, name)
            for name in ("model.onnx", "tokenizer.json")
        )
        return cls(str(model_dir), onnx_model, tokenizer, max_tokens, batch_size)

    def logits(self, texts: DataFrame) -> DataFrame:
        get_classifier = self._classifier
        batch_size = self.batch_size
        spark = texts.sparkSession

        @pandas_udf(", ".join(f"{name} double" for name in LOGITS))
        def classify(bodies: pd.Series) -> pd.DataFrame:
            return pd.DataFrame(
                get_classifier().logits(bodies.tolist(), batch_size), columns=LOGITS
            )

        # Repartition explicitly: inference costs far more per byte than Spark assumes when coalescing small partitions.
        n_partitions = max(
            get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
        repartitioned = texts.repartition(n_partitions, xxhash64("text_key"))
        return repartitioned.select(
            "text_key", classify("body").alias("logits")
        ).select("text_key", "logits.*")
