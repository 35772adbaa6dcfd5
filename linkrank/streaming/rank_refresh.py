"""Refresh the ranks as feed revisions stream in.

The dump's own snapshot is version 0 of the merged snapshot.  Each
micro-batch merges its feed rows into the version before it by the highest
rev_id per title, stores the next version, and ranks it ('hold', repeated
links as weight) into a ranks version named after the batch.  Ranking is a
whole-graph job, so on a large graph the trigger interval sets how often
it is paid.  The last ranks always equal ranking everything seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkrank.operators.feed import merge_feed
from linkrank.operators.graph import explode_links
from linkrank.operators.rank import link_ranks
from linkrank.plans.pipelines import snapshot
from linkrank.sources.folders import complete_attempt, newest_output, write_once
from linkrank.streaming.sinks import with_trigger

FEED_COLUMNS = ["title", "rev_id", "ts_text", "links"]


def write_base_snapshot(records: DataFrame, base_path: str) -> None:
    """Store the dump's latest revision per title, once per refresh job.

    What a stopped start left unfinished is neither read nor kept to.
    """
    write_once(snapshot(records).withColumn("source", F.lit("dump")), base_path, "version", 0)


def refresh_ranks(batch: DataFrame, snapshot_path: str, ranks_path: str, number: int, iterations: int) -> None:
    """Merge batch ``number`` into the snapshot and rank it; a replay goes on where the first try stopped."""
    spark = batch.sparkSession
    if complete_attempt(spark, ranks_path, "version", number) is not None:
        return
    before = spark.read.parquet(complete_attempt(spark, snapshot_path, "version", number))
    write_once(merge_feed(before, batch), snapshot_path, "version", number + 1)
    merged = spark.read.parquet(complete_attempt(spark, snapshot_path, "version", number + 1))
    write_once(link_ranks(explode_links(merged), iterations, "hold", distinct=False), ranks_path, "version", number)


def rank_refresh_stream(
    records: DataFrame,
    feed: DataFrame,
    out_path: str,
    checkpoint_path: str,
    iterations: int = 10,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start refreshing ranks from a batch DataFrame of dump records and a streaming feed."""
    snapshot_path, ranks_path = f"{out_path}/snapshot", f"{out_path}/ranks"
    write_base_snapshot(records, snapshot_path)
    writer = (
        feed.select(*FEED_COLUMNS)
        .writeStream.foreachBatch(lambda batch, number: refresh_ranks(batch, snapshot_path, ranks_path, number, iterations))
        .option("checkpointLocation", checkpoint_path)
        .queryName("rank_refresh")
    )
    return with_trigger(writer, trigger).start()


def read_current_ranks(spark: SparkSession, out_path: str) -> DataFrame:
    """The newest ranks version: title, rank (empty before the first batch)."""
    newest = newest_output(spark, f"{out_path}/ranks", "version")
    if newest is None:
        return spark.createDataFrame([], "title string, rank double")
    return spark.read.parquet(newest[1]).select("title", "rank")
