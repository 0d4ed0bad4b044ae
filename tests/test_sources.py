"""Tests for reading and auditing exports and writing reports and keyed tables."""

import json
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest

from mergecast.plans import features
from mergecast.sources.reports import write_report
from mergecast.sources.storage import (
    resolve_output_folder,
    get_shared_folder,
    create_local_dataframe,
)
from tests.support import collect_column_by_key, read_csv_rows, write_export


def test_job_runs_when_unused_tables_are_missing(spark, tmp_path):
    export = write_export(
        tmp_path,
        pull_request=[(1,)],
        repository=None,
        pr_reviews=None,
        pr_comments=None,
    )
    assert features.churn(spark, export).count() == 1


def test_accepts_alternate_table_names_and_join_key_types(spark, tmp_path):
    export = write_export(
        tmp_path,
        pull_request=[(1, None, 19_000_000_137), (2, None, 7)],
        user_account=None,
        user=pa.table(
            {
                "id": [19_000_000_137.0, 7.5, float("nan")],
                "followers": [6, 1, 1],
                "following": [2, 0, 0],
            }
        ),
        pr_reviews=pa.table(
            {
                "pr_id": ["1.0", " 1", "x"],
                "user": ["a", "b", "c"],
                "state": ["APPROVED"] * 3,
            }
        ),
    )
    features_df = features.Features.read(spark, export).select(
        "id", "follower_ratio", "reviewer_count"
    )
    assert sorted(features_df.collect()) == [(1, 2.0, 2), (2, 0.0, 0)]


def test_writes_feature_table_and_flag_names(
    spark, odd_export, planted_export, tmp_path
):
    for export in (odd_export, planted_export):
        features.feature_frame(spark, export, tmp_path)
    assert spark.read.parquet(str(tmp_path / "feature_frame.parquet")).count() == 900
    flags_df = spark.read.parquet(str(tmp_path / "task_flags.parquet"))
    assert collect_column_by_key(flags_df, "flag_position", "flag_name") == {
        1: "task_feat",
        2: "task_fix",
        3: "task_unknown",
    }


def test_one_hot_encodes_high_cardinality_task_types(spark, tmp_path):
    pr_ids = range(10_001)
    export = write_export(
        tmp_path,
        pull_request=[(n,) for n in pr_ids],
        pr_task_type=[(n, f"{n:05d}") for n in pr_ids],
    )
    flags_df = features.task_one_hot(spark, export)
    assert flags_df.filter(
        "size(task_flags) = 10001 AND array_position(task_flags, 1) = id + 1"
    ).count() == len(pr_ids)


def test_write_report_preserves_edge_case_strings(spark, tmp_path):
    # Synthetic names that commonly break CSV quoting and parsing.
    names = [
        "",
        " ",
        " pad ",
        "a,b",
        'say "hi"',
        '""',
        "back\\slash",
        "two\nlines",
        "cr\r\nlf",
    ]
    names += ["#hash", "null", "é🚀", "name", "\uffff"]
    report_df = create_local_dataframe(
        spark,
        [(name, None) for name in names] + [(None, 0.1 + 0.2)],
        "name string, value double",
    )
    assert set(write_report(report_df, tmp_path, "names", ["name"]).collect()) == set(
        report_df.collect()
    )
    assert [row[0] for row in read_csv_rows(tmp_path / "names.csv")] == [
        "name",
        "",
        *sorted(names),
    ]


def test_default_output_folder_is_under_checkpoint_dir(spark):
    assert Path(resolve_output_folder(spark, None, "job")).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_get_shared_folder_requires_checkpoint_dir_on_cluster(master):
    stub_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(stub_spark)
