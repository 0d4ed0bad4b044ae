"""Text tokenization with a pretrained tokenizer from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from mergecast.llm.batches import lengths_to_offsets, unpack_binary
from mergecast.workers import per_worker

ID_TYPE = "<u4"

_MAX_CACHE_BYTES = 80 << 20
_BYTES_PER_ENTRY = 130

# The tokenizer.json settings that lower-case text, drop whitespace and encode each run of letters independently.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CACHEABLE_PIPELINE = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": _WORD_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
_LATIN_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
# Matches Latin letters up to the end of the word, or up to a digit or symbol that cannot combine with them.
_LEADING_LETTERS_PATTERN = re.compile(f"[{_LATIN_LETTERS}]++(?![^!-~])")


@dataclass(frozen=True)
class TokenizerConfig:
    """A ``tokenizer.json`` on the submitting machine, and the id that is appended to every document."""

    path: str
    end_id: int

    def encoder(self, spark: SparkSession) -> Callable[[], Encoder]:
        """Return a function that tasks call to get the per-worker encoder. Executors do not need the file."""
        return per_worker(
            spark, Encoder, Path(self.path).read_text(encoding="utf-8"), self.end_id
        )


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _supports_word_cache(config: dict) -> bool:
    only_bracketed_tokens = all(
        re.fullmatch(r"<[!-~]+>", token["content"]) for token in config["added_tokens"]
    )
    no_single_word_tokens = not any(
        token["single_word"] for token in config["added_tokens"]
    )
    pipeline_matches = all(
        config[step] == settings for step, settings in _CACHEABLE_PIPELINE.items()
    )
    return (
        pipeline_matches
        and only_bracketed_tokens
        and no_single_word_tokens
        and not config["model"].get("dropout")
    )


class _WordCache(dict):
    """A cache of packed token ids by word that calls the tokenizer on a miss."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        self._n_bytes = 0
        letters = re.findall(f"[{_LATIN_LETTERS}]", bytes(range(256)).decode("latin-1"))
        normalize = tokenizer.normalizer.normalize_str
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._spelling = {
            ord(letter): pre_tokenize(normalize(letter))[0][0] for letter in letters
        }

    def __missing__(self, word: str) -> bytes:
        prefix_match = _LEADING_LETTERS_PATTERN.match(word)
        if not prefix_match:
            ids = _pack_ids(self._tokenizer.encode(word, add_special_tokens=False).ids)
        elif (prefix := prefix_match[0].lower()) != word:
            ids = self[prefix] + self[word[len(prefix) :]]
        else:
            ids = _pack_ids(
                [token.id for token in self._merge(word.translate(self._spelling))]
            )
        self[word] = ids
        self._n_bytes += len(word) + len(ids) + _BYTES_PER_ENTRY
        return ids

    def trim(self) -> None:
        """When full, evict the newest entries down to half capacity, since frequent words tend to be cached early."""
        if self._n_bytes > _MAX_CACHE_BYTES:
            while self._n_bytes > _MAX_CACHE_BYTES // 2:
                word, ids = self.popitem()
                self._n_bytes -= len(word) + len(ids) + _BYTES_PER_ENTRY


class Encoder:
    """Encodes full texts, without truncation, padding or added special tokens.

    If the tokenizer is known to encode whitespace-separated words independently, results are cached per
    distinct word, which gives the same ids many times faster.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._words = (
            _WordCache(self._tokenizer)
            if _supports_word_cache(json.loads(tokenizer_json))
            else None
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with the end id after each text, and each text's offset into them."""
        ids, offsets = (
            self._text_by_text(texts)
            if self._words is None
            else self._word_by_word(texts)
        )
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _text_by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return unpack_binary(
            pa.array(
                [_pack_ids(encoding.ids) for [encoding] in encodings], pa.large_binary()
            ),
            ID_TYPE,
        )

    def _word_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        self._words.trim()
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        packed_ids = list(
            map(
                self._words.__getitem__,
                dict_encoded.dictionary.to_numpy(zero_copy_only=False),
            )
        )
        ids, word_offsets = unpack_binary(
            pa.array(packed_ids, pa.large_binary()).take(dict_encoded.indices), ID_TYPE
        )
        return ids, word_offsets[lengths_to_offsets(words.value_lengths().to_numpy())]
