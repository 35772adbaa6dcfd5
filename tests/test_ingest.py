"""Ingest into tables: incremental runs add each position once; feed merges are idempotent."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from linkrank.operators.revisions import REVISION_COLUMNS, parse_revisions
from linkrank.plans import ingest
from linkrank.sources import tables


def _rows(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def test_incremental_runs_union_to_one_full_ingest(spark, data_root, tmp_path):
    records = tables.dump_records(spark, str(data_root / "sf0.01"))
    times = sorted(r.landed_at for r in records.select("landed_at").distinct().collect())
    middle = times[len(times) // 2]
    paths = [str(tmp_path / p) for p in ("revisions", "quarantine", "progress")]
    first = ingest.ingest_new_dump_files(records.where(F.col("landed_at") <= middle), None, *paths)
    since = ingest.last_landed(spark, paths[2])
    assert since == middle
    second = ingest.ingest_new_dump_files(records, since, *paths)
    again = ingest.ingest_new_dump_files(records, since, *paths)
    assert again.count() == second.count()
    stored = spark.read.parquet(paths[0]).select(*REVISION_COLUMNS)
    want = parse_revisions(records, require_date=False)
    assert _rows(stored) == _rows(want)
    assert _rows(first.unionByName(second)) == _rows(want)


def test_feed_append_and_upsert_are_idempotent(spark, data_root, tmp_path):
    folder = str(data_root / "sf0.01")
    feed, records = tables.revision_feed(spark, folder), tables.dump_records(spark, folder)
    once = ingest.append_feed_revisions(feed, str(tmp_path / "feed"))
    twice = ingest.append_feed_revisions(feed, str(tmp_path / "feed"))
    assert _rows(once) == _rows(twice)
    assert twice.count() == feed.select("title", "rev_id").distinct().count()
    first = ingest.upsert_feed_into_snapshot(records, feed, str(tmp_path / "snap"))
    second = ingest.upsert_feed_into_snapshot(records, feed.orderBy(F.desc("feed_seq")), str(tmp_path / "snap"))
    assert _rows(first) == _rows(second)
    assert first.count() == first.select("title").distinct().count()
