"""Keep the latest feed revision of every title as the feed streams in.

Each micro-batch is reduced to one row per title by a ``max`` over
(rev_id, ts_text, links), which aggregates map-side, and joins the table's
change log.  A late row with a higher id still wins, and repeated
deliveries change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkrank.streaming.change_log import add_changes, stored_rows
from linkrank.streaming.sinks import with_trigger

SNAPSHOT_COLUMNS = ["title", "rev_id", "ts_text", "links"]
SNAPSHOT_SCHEMA = "title string, rev_id bigint, ts_text string, links array<string>"


def latest_per_title(df: DataFrame) -> DataFrame:
    """The row with the highest rev_id of each title."""
    best = F.max(F.struct("rev_id", "ts_text", "links")).alias("_v")
    return df.groupBy("title").agg(best).select("title", "_v.rev_id", "_v.ts_text", "_v.links")


def add_feed_rows(batch: DataFrame, snapshot_path: str, number: int) -> None:
    add_changes(latest_per_title(batch), snapshot_path, SNAPSHOT_SCHEMA, number, latest_per_title)


def latest_feed_stream(
    feed: DataFrame, snapshot_path: str, checkpoint_path: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start maintaining the per-title latest revision of a streaming feed."""
    writer = (
        feed.select(*SNAPSHOT_COLUMNS)
        .writeStream.foreachBatch(lambda batch, number: add_feed_rows(batch, snapshot_path, number))
        .option("checkpointLocation", checkpoint_path)
        .queryName("latest_feed")
    )
    return with_trigger(writer, trigger).start()


def read_feed_snapshot(spark: SparkSession, snapshot_path: str) -> DataFrame:
    """The current snapshot: one row per title."""
    return latest_per_title(stored_rows(spark, snapshot_path, SNAPSHOT_SCHEMA))
