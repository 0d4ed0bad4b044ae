"""Shared storage utilities for checkpoints, working directories and listings on any Hadoop file system."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing, contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_CHECKPOINT_SETTING = "spark.checkpoint.dir"


def join_path(directory: str, name: str) -> str:
    """Append ``name`` to a directory path or URI."""
    return f"{str(directory).rstrip('/')}/{name}"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, setting it as the checkpoint directory if none is set.

    Configure it with ``spark.checkpoint.dir``. Only local sessions fall back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(_CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {_CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="mergecast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def resolve_output_folder(spark: SparkSession, output_dir: str | None, job: str) -> str:
    """Return ``output_dir`` if provided, otherwise a unique path for the job in shared storage."""
    return (
        str(output_dir)
        if output_dir
        else join_path(get_shared_folder(spark), f"{job}-{uuid.uuid4().hex}")
    )


@contextmanager
def scratch_folder(spark: SparkSession, job: str) -> Iterator[str]:
    """Create a temporary directory in shared storage and delete it on exit."""
    scratch_dir = resolve_output_folder(spark, None, job)
    fs, hadoop_path = _get_filesystem_and_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield scratch_dir
    finally:
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage so that it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Ensure a materialized DataFrame has at least one partition per core before compute-heavy work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so that reading it starts no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_same_path(spark: SparkSession, left: str, right: str) -> bool:
    """Return whether two paths resolve to the same fully qualified path."""
    fs_path_pairs = (
        _get_filesystem_and_path(spark, str(path)) for path in (left, right)
    )
    qualified_left, qualified_right = (
        fs.makeQualified(hadoop_path) for fs, hadoop_path in fs_path_pairs
    )
    return qualified_left.equals(qualified_right)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def replacing(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites the entire target and writes ``_SUCCESS``, regardless of cluster defaults."""
    options = {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    return rows.write.mode("overwrite").options(**options)


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory contains the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, join_path(directory, "_SUCCESS"))


def read_file(spark: SparkSession, directory: str, name: str) -> bytes:
    """Read a file as bytes. Spark rejects files of 2 GiB or more."""
    return bytes(
        spark.read.format("binaryFile").load(join_path(directory, name)).first().content
    )


def write_file(spark: SparkSession, directory: str, name: str, content: bytes) -> None:
    """Create a file by writing to a temporary path and renaming it, so readers never see a partial write."""
    fs, target_path = _get_filesystem_and_path(spark, join_path(directory, name))
    _, temp_path = _get_filesystem_and_path(
        spark, join_path(directory, f".{name}.{uuid.uuid4().hex}")
    )
    with closing(fs.create(temp_path)) as stream:
        stream.write(content)
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(join_path(directory, name))


def read_small_file(spark: SparkSession, directory: str, name: str) -> bytes:
    """Read a file of at most a few megabytes on the driver, without running a Spark job."""
    fs, hadoop_path = _get_filesystem_and_path(spark, join_path(directory, name))
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())
