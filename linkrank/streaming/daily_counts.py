"""Feed revisions per UTC day of their timestamp, counted as they stream in.

The event time is the revision's own instant (normalised from its text;
rows without a readable instant cannot be placed on a day and are left
out).  A watermark on it bounds lateness: repeated deliveries are
dropped within the watermark, and a row later than the watermark for its
day no longer changes that day.  Daily windows are aggregated with state
that the watermark retires; each micro-batch adds the days it updated to
the table's change log, and a day's current count is its row from the
latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkrank.functions.dates import epoch_millis
from linkrank.streaming.change_log import add_changes, stored_rows
from linkrank.streaming.sinks import with_trigger

LATENESS = "3 days"
COUNTS_SCHEMA = "day date, batch bigint, n_revisions bigint, n_titles bigint"


def _newest(counts: DataFrame) -> DataFrame:
    """Each day's row from the latest batch that updated it."""
    last = F.max(F.struct("batch", "n_revisions", "n_titles")).alias("last")
    return counts.groupBy("day").agg(last).select("day", "last.*")


def daily_counts_stream(
    feed: DataFrame, counts_path: str, checkpoint_path: str, lateness: str = LATENESS, trigger: dict | None = None
) -> StreamingQuery:
    """Start counting revisions and distinct titles per UTC day of the revision time."""
    timed = feed.select(
        "title",
        "rev_id",
        F.timestamp_millis(epoch_millis(F.col("ts_text"))).alias("event_time"),
    ).where(F.col("event_time").isNotNull())
    once = timed.withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(["title", "rev_id"])
    per_day = once.groupBy(F.window("event_time", "1 day")).agg(
        F.count(F.lit(1)).alias("n_revisions"),
        F.approx_count_distinct("title", 0.01).alias("n_titles"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        day, number = F.to_date(F.col("window.start")).alias("day"), F.lit(batch_id).cast("long").alias("batch")
        out = batch.select(day, number, "n_revisions", F.col("n_titles").cast("bigint"))
        add_changes(out, counts_path, COUNTS_SCHEMA, batch_id, _newest)

    writer = per_day.writeStream.outputMode("update").foreachBatch(write).option(
        "checkpointLocation", checkpoint_path
    ).queryName("daily_counts")
    return with_trigger(writer, trigger).start()


def read_daily_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """day, n_revisions, n_titles as counted so far."""
    return _newest(stored_rows(spark, counts_path, COUNTS_SCHEMA)).drop("batch")
