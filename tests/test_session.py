"""Work folders: lineage cuts under the checkpoint root, and their release."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from pagelake.session import checkpoint_root, materialize, release_work


def test_materialize_cuts_lineage_and_release_removes_only_own_folders(spark, tmp_path):
    df = spark.range(100).selectExpr("id", "id * 2 AS twice")
    m = materialize(df, "test-table")
    assert m.count() == 100
    root = checkpoint_root(spark)
    keep = tmp_path / "not-ours"
    keep.mkdir()
    created = [p for p in os.listdir(os.path.join(root.replace("file:", ""), "pagelake")) if p.startswith("test-table-")]
    assert created
    assert release_work(spark) >= 1
    left = [p for p in os.listdir(os.path.join(root.replace("file:", ""), "pagelake")) if p.startswith("test-table-")]
    assert left == []
    assert keep.exists()


def test_materialize_limits_the_rows_of_a_file(spark):
    table = materialize(spark.range(10, numPartitions=1), "few-rows", 4)
    assert sorted(r["count"] for r in table.groupBy(F.input_file_name()).count().collect()) == [2, 4, 4]
