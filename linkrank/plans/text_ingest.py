"""Ingest of dump text files as they are delivered, each file once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.sources.folders import path_exists
from linkrank.streaming.dump_ingest import append_positions_once, read_revisions


def ingest_text_files(records: DataFrame, out_path: str) -> DataFrame:
    """Add the files of one delivery that no earlier run has ingested; returns the revisions table.

    ``records`` comes from ``read_positioned_records``.  A file is noted as
    ingested after its rows are stored.  A run that stopped in between is
    repeated without harm, because stored positions are not added again.
    """
    spark, done = records.sparkSession, f"{out_path}/files"
    if path_exists(spark, done):
        # As a condition on names, this drops the lines of ingested files as they are read; a join would come after their texts were shuffled.
        ingested = [r["dump_file"] for r in spark.read.schema("dump_file string").parquet(done).distinct().collect()]
        records = records.where(~F.col("dump_file").isin(ingested))
    append_positions_once(records, f"{out_path}/revisions", f"{out_path}/quarantine", done)
    return read_revisions(spark, f"{out_path}/revisions")
