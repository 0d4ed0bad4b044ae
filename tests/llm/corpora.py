"""Small corpora for tests. All texts and languages are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from mergecast.sources.storage import create_local_dataframe

SYLLABLES = {
    "aa": "ka ki ku ta to na ni mo ru shi".split(),
    "bb": "sch ein ber ung keit lich ach ü ver tz".split(),
    "cc": "на ко ли ст ор ви да ме ну пр".split(),
}
# Names that operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = """
    kept keep_id group_size fingerprint component_id node hash claim bucket slot stream number ticket length piece
    start ids offset sequence_id score lang_pred count document _copy label host path n total vector copies a.b
""".split()


def generate_text(rng: random.Random, n_words: int, language: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


LONG_TEXT = generate_text(random.Random(0), 130_000)
EDGE_CASE_TEXTS = [
    *(None, "", " \t\r\n\x0b\x0c", " ", "\x00", "123 ... 456", "🚀"),
    *(
        "one",
        "One  two",
        "one two",
        "ÉTÉ été é İ ß",
        "it's <|endoftext|> 'll",
        "x" * 70_000,
        LONG_TEXT,
    ),
]


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition DataFrame from rows of ID, text and optional language and source."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return create_local_dataframe(
        spark, padded_rows, "doc_id bigint, text string, lang string, source string"
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def make_edge_case_rows() -> list[tuple]:
    """Return the edge-case texts with unordered, partly negative IDs and one duplicate row."""
    rows = [((i * 37) % 101 - 50, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    return [*rows, rows[8]]


def make_edge_case_documents(spark: SparkSession, *extra_rows: Sequence) -> DataFrame:
    """Create documents from ``make_edge_case_rows``, ``extra_rows`` and a null-ID row, with conflicting columns."""
    return with_conflicting_columns(
        make_documents(
            spark, [*make_edge_case_rows(), *extra_rows, (None, "without an id")]
        )
    )


def collect_sorted(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()))
