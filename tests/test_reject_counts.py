"""Counts of rejected records, kept while dump files stream in."""

from __future__ import annotations

from linkrank.streaming.reject_counts import count_rejects, read_reject_counts, reject_counts_stream
from tests.fixtures import golden_text, records_df

# Made up for the test: records that break the layout.
BROKEN = ["only one line", "REVISION 0 x A 2007-01-10T08:00:00Z u 0\nCATEGORY\nIMAGE\nMAIN B", "  "]
WANT = {("a.txt", "short_record", 1), ("a.txt", "bad_rev_id", 1), ("b.txt", "short_record", 1)}


def _counts(spark, path):
    return {tuple(r) for r in read_reject_counts(spark, path).collect()}


def test_positions_count_once_over_batches_and_replays(spark, tmp_path):
    a, b, out = records_df(spark, [*golden_text(), *BROKEN], "a.txt"), records_df(spark, BROKEN[:1], "b.txt"), str(tmp_path / "counts")
    for number, batch in enumerate([a.limit(12), a, b, b.unionByName(a)]):
        count_rejects(batch, out, number)
    assert _counts(spark, out) == WANT
    count_rejects(b.unionByName(a), out, 3)
    assert _counts(spark, out) == WANT


def test_the_stream_keeps_no_state_per_shuffle_partition(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / p) for p in ("landing", "counts", "checkpoint"))
    for name, values in [("a.txt", BROKEN), ("b.txt", BROKEN[:1]), ("a.txt", BROKEN)]:
        records = records_df(spark, values, name)
        records.write.mode("append").parquet(landing)
        stream = spark.readStream.schema(records.schema).parquet(landing)
        reject_counts_stream(stream, out, checkpoint, {"availableNow": True}).awaitTermination()
    assert _counts(spark, out) == WANT
    assert not (tmp_path / "checkpoint" / "state").exists()
