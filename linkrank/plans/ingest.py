"""Ingest jobs: dump records into a revisions table, feed revisions, snapshots.

Tables are parquet folders.  Appends are idempotent: rows already present
(by their key) are left out with an anti-join before writing, so a rerun
or a resumed run never stores a key twice.  Where a table must change in
place (the snapshot), a new version folder is written and readers take
the highest version; no file is ever rewritten.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.feed import feed_revisions, merge_feed, without_deleted
from linkrank.operators.revisions import REVISION_COLUMNS, accepted_of, parse_revisions, rejected_of, rejected_records, typed_records
from linkrank.operators.stats import stats_of
from linkrank.plans.pipelines import snapshot
from linkrank.session import fresh_path
from linkrank.sources.folders import complete_attempt, newest_output, path_exists, stored, write_once


def _exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path)


# The incremental revisions table, partitioned by landing day; read with its
# schema so that a table holding only empty appends reads as empty.
STORED_SCHEMA = (
    "dump_file string, byte_offset bigint, title string, rev_id bigint, ts_text string, rev_date date, "
    "links array<string>, landed_at timestamp, landed_day date"
)
STORED_KEY_SCHEMA = "dump_file string, byte_offset bigint, landed_day date"


def ingest_dump(
    records: DataFrame,
    revisions_path: str,
    quarantine_path: str,
    stats_path: str | None = None,
) -> DataFrame:
    """Accepted rows to ``revisions_path``, rejects with reasons to ``quarantine_path``.

    Dates are not required; a bad or missing timestamp is kept with a null
    rev_date.  The dump is parsed once, into a stored table that all outputs
    are drawn from.  Returns the revisions table as written.
    """
    spark = records.sparkSession
    typed = stored(typed_records(records, require_date=False), fresh_path(spark, "typed"))
    accepted_of(typed).write.parquet(revisions_path)
    rejected_of(typed).write.parquet(quarantine_path)
    if stats_path:
        stats_of(typed).write.parquet(stats_path)
    return spark.read.parquet(revisions_path).select(*REVISION_COLUMNS)


def ingest_new_dump_files(
    records: DataFrame,
    since: dt.datetime | None,
    revisions_path: str,
    quarantine_path: str,
    progress_path: str,
) -> DataFrame:
    """Ingest rows that landed after ``since``; returns those rows of the revisions table.

    The revisions table is partitioned by landing day, so the check for
    rows already stored reads only days at or after ``since``.  The
    greatest landed_at processed is written to ``progress_path`` for the
    next run; a rerun with the same ``since`` adds nothing twice.
    """
    spark = records.sparkSession
    new = records if since is None else records.where(F.col("landed_at") > F.lit(since))
    day = F.to_date(F.col("landed_at"))
    rows = parse_revisions(new, require_date=False, keep=["landed_at"]).withColumn("landed_day", day)
    rejects = rejected_records(new, require_date=False)
    if _exists(spark, revisions_path):
        stored = spark.read.schema(STORED_KEY_SCHEMA).parquet(revisions_path)
        if since is not None:
            first_day = (since.date() if isinstance(since, dt.datetime) else since) - dt.timedelta(days=1)
            stored = stored.where(F.col("landed_day") >= F.lit(first_day))
        rows = rows.join(stored.select("dump_file", "byte_offset"), ["dump_file", "byte_offset"], "left_anti")
    if _exists(spark, quarantine_path):
        rejects = rejects.join(
            spark.read.schema("dump_file string, byte_offset bigint").parquet(quarantine_path),
            ["dump_file", "byte_offset"],
            "left_anti",
        )
    rows.select(*REVISION_COLUMNS, "landed_at", "landed_day").write.mode("append").partitionBy("landed_day").parquet(
        revisions_path
    )
    rejects.select("dump_file", "byte_offset", "value", "reason").write.mode("append").parquet(quarantine_path)
    # As microseconds since 1970, which mean the same in every time zone.
    top = new.agg(F.max(F.unix_micros("landed_at")).alias("landed_us")).where("landed_us is not null")
    top.coalesce(1).write.json(f"{progress_path}/run-{uuid.uuid4().hex[:12]}")
    table = spark.read.schema(STORED_SCHEMA).parquet(revisions_path)
    if since is not None:
        table = table.where(F.col("landed_at") > F.lit(since))
    return table.select(*REVISION_COLUMNS)


def last_landed(spark: SparkSession, progress_path: str) -> dt.datetime | None:
    """The greatest landed_at stored by earlier runs, or None."""
    if not _exists(spark, progress_path):
        return None
    stored = spark.read.schema("landed_us bigint").json(f"{progress_path}/*")
    return stored.agg(F.timestamp_micros(F.max("landed_us")).alias("m")).collect()[0]["m"]


FEED_REVISION_COLUMNS = ["feed_seq", "title", "rev_id", "ts_text", "rev_date", "links", "received_at"]


def append_feed_revisions(feed: DataFrame, table_path: str) -> DataFrame:
    """Append each (title, rev_id) once, from its first delivery; returns the table."""
    spark = feed.sparkSession
    rows = feed_revisions(feed)
    if _exists(spark, table_path):
        stored = spark.read.parquet(table_path).select("title", "rev_id")
        rows = rows.join(stored, ["title", "rev_id"], "left_anti")
    rows.select(*FEED_REVISION_COLUMNS).write.mode("append").parquet(table_path)
    return spark.read.parquet(table_path).select(*FEED_REVISION_COLUMNS)


SNAPSHOT_SCHEMA = "title string, rev_id bigint, ts_text string, rev_date date, links array<string>, source string"


def upsert_feed_into_snapshot(records: DataFrame, feed: DataFrame, snapshot_path: str) -> DataFrame:
    """Merge feed revisions into the snapshot table, matched by title.

    The table holds versions (``version=<n>``); the merge reads the latest
    complete one, picks per title the highest rev_id among it and the feed,
    and writes the next version.  A version that a stopped run left
    unfinished is never read.  A new table starts from the dump's snapshot.
    Repeated feed rows and repeated merges change nothing.
    """
    spark = records.sparkSession
    columns = ["title", "rev_id", "ts_text", "rev_date", "links", "source"]
    if newest_output(spark, snapshot_path, "version") is None:
        write_once(snapshot(records).withColumn("source", F.lit("dump")).select(*columns), snapshot_path, "version", 0)
    return _next_version(spark, snapshot_path, lambda stored: merge_feed(stored, feed).select(*columns))


def _next_version(spark: SparkSession, path: str, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``change`` to the latest complete version, write the result as the next one and return it."""
    current, folder = newest_output(spark, path, "version")
    write_once(change(spark.read.schema(SNAPSHOT_SCHEMA).parquet(folder)), path, "version", current + 1)
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(complete_attempt(spark, path, "version", current + 1))


def apply_page_deletions(deletions: DataFrame, snapshot_path: str) -> DataFrame:
    """Write the snapshot table's next version without the deleted pages, and return it."""
    return _next_version(deletions.sparkSession, snapshot_path, lambda stored: without_deleted(stored, deletions))


def write_snapshot_as_of(records: DataFrame, cutoff, path: str) -> DataFrame:
    """Write the as-of snapshot table and return it as written."""
    snapshot(records, cutoff).write.parquet(path)
    return records.sparkSession.read.parquet(path)
