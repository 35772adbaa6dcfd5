"""Global positions over many partitions, and stores that a stopped run left unfinished."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from linkrank.operators.ordering import rank_order, with_position
from linkrank.plans import ingest
from linkrank.sources import tables
from linkrank.sources.dump_text import read_dump_text, write_dump_text
from linkrank.sources.rank_text import rank_lines
from linkrank.streaming.rank_refresh import refresh_ranks, write_base_snapshot


def test_positions_run_from_one_to_n_over_many_partitions(spark):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        n = 600_000
        ranks = spark.range(n).select(F.concat(F.lit("page"), "id").alias("title"), (F.hash("id") % 1000).cast("double").alias("rank"))
        lines = with_position(rank_lines(ranks).join(ranks, "title"), rank_order("rank")).select("pos", "line")
        found = lines.agg(F.min("pos"), F.max("pos"), F.count_distinct("pos"), F.count(F.lit(1))).collect()[0]
        assert tuple(found) == (1, n, n, n)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_large_ranks_are_written_with_an_exponent(spark):
    ranks = spark.createDataFrame([("a", 1.0e7), ("b", 0.15), ("c", 9999999.0)], "title string, rank double")
    assert {r.line for r in rank_lines(ranks).collect()} == {"a 1.0E7", "b 0.15", "c 9999999.0"}


def test_the_landing_time_means_the_same_in_every_time_zone(spark, data_root, tmp_path):
    records = tables.dump_records(spark, str(data_root / "sf0.001"))
    paths = [str(tmp_path / p) for p in ("revisions", "quarantine", "progress")]
    ingest.ingest_new_dump_files(records, None, *paths)
    old = spark.conf.get("spark.sql.session.timeZone")
    want = records.agg(F.unix_micros(F.max("landed_at"))).collect()[0][0]
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        stored = ingest.last_landed(spark, paths[2])
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert stored.astimezone(dt.UTC) == dt.datetime.fromtimestamp(want / 1e6, dt.UTC)


def test_an_unfinished_snapshot_version_is_not_read(spark, data_root, tmp_path):
    folder, path = str(data_root / "sf0.001"), str(tmp_path / "snapshot")
    records, feed = tables.dump_records(spark, folder), tables.revision_feed(spark, folder)
    first = ingest.upsert_feed_into_snapshot(records, feed, path).count()
    # Made up for the test: a later version whose writer was stopped after one row.
    part = f"{path}/version=2/attempt=stopped"
    spark.createDataFrame([("x", 1, None, None, [], "feed")], ingest.SNAPSHOT_SCHEMA).write.parquet(part)
    (tmp_path / "snapshot" / "version=2" / "attempt=stopped" / "_SUCCESS").unlink()
    assert ingest.upsert_feed_into_snapshot(records, feed, path).count() == first


def test_an_unfinished_base_snapshot_is_written_again(spark, data_root, tmp_path):
    records = tables.dump_records(spark, str(data_root / "sf0.001"))
    # Made up for the test: the folder that a start leaves if it stops before writing a row.
    (tmp_path / "base" / "version=0" / "attempt=stopped").mkdir(parents=True)
    write_base_snapshot(records, str(tmp_path / "base"))
    feed = spark.createDataFrame([], "title string, rev_id bigint, ts_text string, links array<string>")
    refresh_ranks(feed, str(tmp_path / "base"), str(tmp_path / "ranks"), 0, 1)
    assert next((tmp_path / "ranks").rglob("_SUCCESS"))


def test_a_dump_file_named_like_a_number_keeps_its_name(spark, tmp_path):
    records = spark.createDataFrame([("007", 0, "a\nb"), ("007", 9, "c")], "dump_file string, byte_offset bigint, value string")
    write_dump_text(records, str(tmp_path / "text"))
    assert sorted(tuple(r) for r in read_dump_text(spark, str(tmp_path / "text")).collect()) == [("007", "a\nb"), ("007", "c")]
