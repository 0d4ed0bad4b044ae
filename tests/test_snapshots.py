"""Test run snapshots, subsets and externally produced exports."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from mergecast.plans import features
from tests.support import make_arrow_table, assert_same_table, write_export


def test_import_foreign_export_preserves_labels_and_columns(spark, tmp_path):
    prs = [
        (1, 9, 1, "a", "2025-01-03 09:00:00.5", "2025-01-04"),
        (2, 9, 1, "a", "2025-01-03T09:00:00.25Z", "soon"),
    ]
    extra_columns = {
        "a.b `c`": [[1], None],
        "raw": [b"x", b""],
        "Commit_Count": ["many", None],
        "export_Commit_Count": [1, 2],
    }
    table = make_arrow_table("pull_request", prs)
    for name, values in extra_columns.items():
        table = table.append_column(name, pa.array(values))
    export = write_export(tmp_path, pull_request=table)

    imported = features.import_foreign_export(spark, export).toArrow().sort_by("id")
    assert imported.select(["is_merged", "hour_of_day"]).to_pydict() == {
        "is_merged": [1, 0],
        "hour_of_day": [9, 9],
    }
    expected_passthrough = table.drop_columns(
        ["id", "repo_id", "user_id", "agent", "created_at"]
    )
    expected_passthrough = expected_passthrough.rename_columns(
        {"Commit_Count": "export_export_Commit_Count"}
    )
    assert_same_table(
        imported.drop_columns(list(features.FEATURE_TABLE_COLUMNS)),
        expected_passthrough,
    )
