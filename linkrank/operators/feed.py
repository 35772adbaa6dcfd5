"""Feed revisions published after the dump: de-duplication, merge and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.dates import epoch_millis, utc_text, written_day
from linkrank.operators.revisions import latest_revisions


def feed_revisions(feed: DataFrame) -> DataFrame:
    """One row per (title, rev_id), from the delivery with the smallest feed_seq.

    Columns: feed_seq, title, rev_id, ts_text, rev_date, links, received_at.
    Picked by a ``min`` over a struct led by feed_seq, which aggregates
    map-side, so repeated deliveries never gather in one task.
    """
    first = F.min(F.struct("feed_seq", "ts_text", "links", "received_at")).alias("_first")
    return feed.groupBy("title", "rev_id").agg(first).select(
        F.col("_first.feed_seq").alias("feed_seq"),
        "title",
        "rev_id",
        F.col("_first.ts_text").alias("ts_text"),
        written_day(F.col("_first.ts_text")).alias("rev_date"),
        F.col("_first.links").alias("links"),
        F.col("_first.received_at").alias("received_at"),
    )


def merge_feed(snapshot: DataFrame, feed: DataFrame) -> DataFrame:
    """Merge feed revisions into a snapshot that has a source column; the highest rev_id wins.

    Feed rows with null links never replace anything.  Ties follow the
    snapshot rule (greatest ts_text, then links); the result does not
    depend on delivery order or on repeated deliveries.
    """
    fed = feed.where(F.col("links").isNotNull()).select(
        "title",
        "rev_id",
        "ts_text",
        written_day(F.col("ts_text")).alias("rev_date"),
        "links",
        F.lit("feed").alias("source"),
    )
    return latest_revisions(snapshot.select(*fed.columns).unionByName(fed), extra=["source"])


def upsert_snapshot(dump_revisions: DataFrame, feed: DataFrame) -> DataFrame:
    """The per-title snapshot of dump revisions and a feed, see :func:`merge_feed`."""
    return merge_feed(dump_revisions.withColumn("source", F.lit("dump")), feed)


def late_feed_revisions(feed: DataFrame, lag_seconds: int = 86400) -> DataFrame:
    """Feed revisions first received more than ``lag_seconds`` after their own timestamp."""
    first = feed.groupBy("title", "rev_id").agg(
        F.min(F.struct("received_at", "ts_text")).alias("_first")
    )
    ms = epoch_millis(F.col("_first.ts_text"))
    recv_ms = F.unix_micros(F.col("_first.received_at"))
    timed = first.select(
        "title",
        "rev_id",
        ms.alias("_ms"),
        F.col("_first.received_at").alias("received_at"),
        recv_ms.alias("_recv_us"),
    ).where(F.col("_ms").isNotNull())
    lag_us = F.col("_recv_us") - F.col("_ms") * 1000
    return timed.where(lag_us > F.lit(int(lag_seconds) * 1_000_000).cast("bigint")).select(
        "title",
        "rev_id",
        utc_text(F.col("_ms")).alias("ts_utc"),
        "received_at",
        F.floor(lag_us / 1_000_000).cast("bigint").alias("lag_seconds"),
    )


def without_deleted(snapshot: DataFrame, deletions: DataFrame) -> DataFrame:
    """``snapshot`` without titles whose revision is no newer than a deletion of the title reaches."""
    reach = deletions.groupBy("title").agg(F.max("through_rev_id").alias("_through"))
    left = snapshot.join(reach, "title", "left").where(F.col("_through").isNull() | (F.col("rev_id") > F.col("_through")))
    return left.select(*snapshot.columns)
