"""Rejected dump records per file and reason, kept current as files stream in.

The position of every rejected record is stored, so a file that is
delivered again counts once.  Each micro-batch stores the positions that
are new and adds their number to the counts of the batch before.  The
counts are written whole, since they are few, to a folder of their own;
readers take the latest complete one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkrank.operators.revisions import rejected_records
from linkrank.sources.folders import complete_attempt, newest_output, write_once
from linkrank.streaming.change_log import add_changes, stored_rows
from linkrank.streaming.sinks import with_trigger

KEY = ["dump_file", "byte_offset"]
REJECTS_SCHEMA = "dump_file string, byte_offset bigint, reason string"
COUNTS_SCHEMA = "dump_file string, reason string, n_rejected bigint"


def count_rejects(batch: DataFrame, counts_path: str, number: int) -> None:
    """Add the rejected records of one micro-batch to the counts; a replay changes nothing."""
    spark, rejects_path = batch.sparkSession, f"{counts_path}/rejects"
    known = stored_rows(spark, rejects_path, REJECTS_SCHEMA, before=number)
    rejects = rejected_records(batch, require_date=False).select(*KEY, "reason").join(known, KEY, "left_anti")
    add_changes(rejects, rejects_path, REJECTS_SCHEMA, number, lambda rows: rows)
    new = spark.read.schema(REJECTS_SCHEMA).parquet(complete_attempt(spark, rejects_path, "batch", number))
    added = new.select("dump_file", "reason", F.lit(1).cast("bigint").alias("n_rejected"))
    counts = read_reject_counts(spark, counts_path, before=number).unionByName(added)
    summed = counts.groupBy("dump_file", "reason").agg(F.sum("n_rejected").alias("n_rejected"))
    write_once(summed, counts_path, "batch", number)


def reject_counts_stream(
    records: DataFrame, counts_path: str, checkpoint_path: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start counting the rejected records of a streaming DataFrame of dump records."""
    writer = (
        records.writeStream.foreachBatch(lambda batch, number: count_rejects(batch, counts_path, number))
        .option("checkpointLocation", checkpoint_path)
        .queryName("reject_counts")
    )
    return with_trigger(writer, trigger).start()


def read_reject_counts(spark: SparkSession, counts_path: str, before: int | None = None) -> DataFrame:
    """dump_file, reason, n_rejected after the latest complete micro-batch (below ``before``)."""
    newest = newest_output(spark, counts_path, "batch", before)
    return spark.read.schema(COUNTS_SCHEMA).parquet(newest[1]) if newest else spark.createDataFrame([], COUNTS_SCHEMA)
