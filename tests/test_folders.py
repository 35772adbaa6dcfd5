"""Write-once outputs: a repeated write of the same number adds nothing and deletes nothing."""

from __future__ import annotations

from linkrank.sources.folders import complete_outputs, numbered_folders, write_once


def test_write_once_skips_a_complete_number(spark, tmp_path):
    path = str(tmp_path / "out")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "n int, s string")
    write_once(df, path, "batch", 0)
    write_once(df, path, "batch", 0)
    write_once(df.limit(1), path, "batch", 3)
    assert numbered_folders(spark, path, "batch") == [0, 3]
    found = complete_outputs(spark, path, "batch")
    assert sorted(found) == [0, 3]
    assert len(list((tmp_path / "out" / "batch=0").iterdir())) == 1
    assert spark.read.parquet(found[0]).count() == 2


def test_an_attempt_without_success_marker_is_ignored(spark, tmp_path):
    path = tmp_path / "out"
    (path / "batch=0" / "attempt=0000").mkdir(parents=True)  # an attempt that stopped before committing
    assert complete_outputs(spark, str(path), "batch") == {}
    write_once(spark.range(3), str(path), "batch", 0)
    found = complete_outputs(spark, str(path), "batch")
    assert list(found) == [0] and spark.read.parquet(found[0]).count() == 3
