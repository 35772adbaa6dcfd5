"""Distinct linking titles per page over the feed's latest revisions, kept incrementally.

When a title gets a newer revision, its older links stop counting.  So
each micro-batch first joins the snapshot of latest revisions.  Then the
titles in it are compared before and after: links they had count -1,
links they have count +1, and the sums per page that differ from zero
are added to the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkrank.sources.folders import complete_attempt
from linkrank.streaming.change_log import add_changes, stored_rows
from linkrank.streaming.feed_snapshot import SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA, add_feed_rows, latest_per_title
from linkrank.streaming.sinks import with_trigger

COUNTS_SCHEMA = "title string, n_sources bigint"


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("title").agg(F.sum("n_sources").alias("n_sources")).where("n_sources != 0")


def _linked(latest: DataFrame, value: int) -> DataFrame:
    """One row of ``value`` for each distinct target of each title, other than itself."""
    targets = latest.select(F.col("title").alias("source"), F.explode(F.array_distinct("links")).alias("title"))
    return targets.where("title != source").select("title", F.lit(value).cast("long").alias("n_sources"))


def count_batch(batch: DataFrame, path: str, number: int) -> None:
    """Add one micro-batch to the snapshot and to the counts below ``path``."""
    spark, snapshot_path = batch.sparkSession, f"{path}/latest"
    add_feed_rows(batch, snapshot_path, number)
    new = spark.read.schema(SNAPSHOT_SCHEMA).parquet(complete_attempt(spark, snapshot_path, "batch", number))
    stored = stored_rows(spark, snapshot_path, SNAPSHOT_SCHEMA, before=number)
    old = latest_per_title(stored.join(new.select("title"), "title", "left_semi"))
    changes = _summed(_linked(latest_per_title(old.unionByName(new)), 1).unionByName(_linked(old, -1)))
    add_changes(changes, f"{path}/counts", COUNTS_SCHEMA, number, _summed)


def in_degree_stream(feed: DataFrame, path: str, checkpoint_path: str, trigger: dict | None = None) -> StreamingQuery:
    """Start maintaining the in-degrees of a streaming feed below ``path``."""
    writer = (
        feed.select(*SNAPSHOT_COLUMNS)
        .writeStream.foreachBatch(lambda batch, number: count_batch(batch, path, number))
        .option("checkpointLocation", checkpoint_path)
        .queryName("in_degrees")
    )
    return with_trigger(writer, trigger).start()


def read_in_degrees(spark: SparkSession, path: str) -> DataFrame:
    """title, n_sources: the pages linked from at least one latest revision."""
    return _summed(stored_rows(spark, f"{path}/counts", COUNTS_SCHEMA))
