"""Writers for named results in an output directory.

Each writer overwrites any existing result with the same name and leaves other files untouched.
The DataFrame writers return their output as read back from storage.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from mergecast.sources.storage import join_path, replacing, create_local_dataframe

# Use RFC 4180 quoting and disable whitespace trimming so that any name round-trips unchanged.
_CSV_FORMAT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}


def _quote_identifier(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def write_table(
    df: DataFrame, output_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame of any size to ``<name>.parquet``."""
    path = join_path(output_dir, f"{name}.parquet")
    replacing(df).partitionBy(*partition_by).parquet(path)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select(*map(_quote_identifier, df.columns))
    )


def write_report(
    df: DataFrame, output_dir: str, name: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Write an aggregated report to ``<name>.csv`` as a single sorted part file with a header."""
    path = join_path(output_dir, f"{name}.csv")
    sorted_df = df.repartition(1).sortWithinPartitions(*order_by)
    replacing(sorted_df).options(**_CSV_FORMAT).csv(path)
    # Use a unique null sentinel so quoted empty strings are preserved and only unquoted empty fields become null.
    reader = df.sparkSession.read.options(
        **_CSV_FORMAT, multiLine=True, nullValue=uuid.uuid4().hex
    )
    return reader.schema(df.schema).csv(path)


def write_json(
    spark: SparkSession, document: Mapping, output_dir: str, name: str
) -> None:
    """Write a single JSON object to ``<name>.json`` as UTF-8, preserving nulls."""
    json_str = json.dumps(document, ensure_ascii=False)
    json_df = create_local_dataframe(spark, [(json_str,)], "value string").coalesce(1)
    replacing(json_df).text(join_path(output_dir, f"{name}.json"))


def read_json(spark: SparkSession, directory: str, name: str) -> dict:
    """Read a JSON object written by ``write_json``."""
    return json.loads(
        spark.read.text(join_path(directory, f"{name}.json")).first().value
    )
