"""Streamed tables read few folders however many batches there were, and replays change nothing."""

from __future__ import annotations

from linkrank.sources.folders import numbered_folders
from linkrank.streaming import feed_snapshot, in_degrees
from linkrank.streaming.change_log import MERGE_EVERY, stored_rows


def _batch(spark, rows):
    return spark.createDataFrame(rows, feed_snapshot.SNAPSHOT_SCHEMA)


def test_counts_follow_the_latest_revision_over_merges_and_replays(spark, tmp_path):
    path = str(tmp_path / "degrees")
    # a moves from x to y and on; b keeps x; an old revision of b comes late; c has unknown links.
    batches = [[("a", 1, None, ["x", "x", "a"]), ("b", 5, None, ["x"])], [("b", 2, None, ["z"]), ("c", 3, None, None)]]
    batches += [[("a", n, None, ["y" if n % 2 else "x", None])] for n in range(2, MERGE_EVERY + 2)]
    for number, rows in enumerate(batches):
        in_degrees.count_batch(_batch(spark, rows), path, number)
        in_degrees.count_batch(_batch(spark, rows), path, number)
    last = "y" if (MERGE_EVERY + 1) % 2 else "x"
    want = {"x": 1, "y": 1} if last == "y" else {"x": 2}
    assert {r.title: r.n_sources for r in in_degrees.read_in_degrees(spark, path).collect()} == want
    assert numbered_folders(spark, f"{path}/counts", "table") == [MERGE_EVERY - 1]
    read = stored_rows(spark, f"{path}/latest", feed_snapshot.SNAPSHOT_SCHEMA).inputFiles()
    assert {f.split("/latest/")[1].split("/")[0] for f in read} == {
        f"table={MERGE_EVERY - 1}", *(f"batch={n}" for n in range(MERGE_EVERY, len(batches)))
    }


def test_an_empty_table_has_no_rows(spark, tmp_path):
    assert in_degrees.read_in_degrees(spark, str(tmp_path)).collect() == []
    assert feed_snapshot.read_feed_snapshot(spark, str(tmp_path)).collect() == []
