"""Stream dump records into the revisions table, quarantining bad records.

Each micro-batch is parsed once, with the batch parser.  Before appending, the
batch's record positions are anti-joined with those already stored.  Both
tables are partitioned by dump_file, and only the folders from the batch's
first file name to its last are read.  A batch replayed after a stop finds
its committed rows and appends nothing twice; a file that is delivered
again adds nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkrank.operators.revisions import REVISION_COLUMNS, accepted_of, rejected_of, typed_records
from linkrank.sources.folders import path_exists
from linkrank.streaming.sinks import with_trigger

KEY = ["dump_file", "byte_offset"]
# Stored tables are read with their schema, so a table whose batches were all empty reads as empty.
REVISIONS_SCHEMA = (
    "title string, rev_id bigint, ts_text string, rev_date date, links array<string>, byte_offset bigint, dump_file string"
)
KEY_SCHEMA = "byte_offset bigint, dump_file string"
#: Records that start in the same so many bytes of a dump file are stored in one file.
PART_BYTES = 32 << 20


def _add_new(rows: DataFrame, path: str, first: str, last: str) -> None:
    """Append the rows whose position is not stored yet, each once.

    Rows are dealt by the part of the dump file that they come from, so the
    number of files written depends on the size of the dump alone.
    """
    spark = rows.sparkSession
    if path_exists(spark, path):
        stored = spark.read.schema(KEY_SCHEMA).parquet(path).where(F.col("dump_file").between(first, last)).select(*KEY)
        if not stored.isEmpty():
            rows = rows.join(stored, KEY, "left_anti")
    part = F.floor(F.col("byte_offset") / PART_BYTES)
    once = rows.withColumn("_part", part).repartition("dump_file", "_part").dropDuplicates(["_part", *KEY])
    once.drop("_part").write.mode("append").partitionBy("dump_file").parquet(path)


def append_positions_once(batch: DataFrame, revisions_path: str, quarantine_path: str, files_path: str | None = None) -> None:
    """Parse one batch of records and append rows whose position is not stored yet.

    The names of the batch's dump files are added to ``files_path``, if given, after their rows.
    """
    typed = typed_records(batch, require_date=False).select(*REVISION_COLUMNS, "reason", "value")
    typed = typed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        first, last = typed.agg(F.min("dump_file"), F.max("dump_file")).first()
        if first is not None:
            _add_new(accepted_of(typed, dedupe=False), revisions_path, first, last)
            _add_new(rejected_of(typed, dedupe=False), quarantine_path, first, last)
        if files_path:
            typed.select("dump_file").distinct().write.mode("append").parquet(files_path)
    finally:
        typed.unpersist()


def ingest_dump_stream(
    records: DataFrame,
    revisions_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the ingest of a streaming DataFrame of dump records.

    ``records`` has the dump_records columns (dump_file, byte_offset,
    landed_at, value), e.g. a file stream over a landing folder.
    """
    writer = (
        records.writeStream.foreachBatch(lambda batch, _id: append_positions_once(batch, revisions_path, quarantine_path))
        .option("checkpointLocation", checkpoint_path)
        .queryName("dump_ingest")
    )
    return with_trigger(writer, trigger).start()


def read_revisions(spark: SparkSession, revisions_path: str) -> DataFrame:
    """The revisions table written by :func:`ingest_dump_stream`."""
    if not path_exists(spark, revisions_path):
        return spark.createDataFrame([], REVISIONS_SCHEMA).select(*REVISION_COLUMNS)
    return spark.read.schema(REVISIONS_SCHEMA).parquet(revisions_path).select(*REVISION_COLUMNS)
