"""Revisions brought back from quarantine: dump files with Windows line ends, read as one record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.text import strip_ws
from linkrank.operators.revisions import REVISION_COLUMNS, accepted_of, rejected_of, typed_records
from linkrank.session import fresh_path
from linkrank.sources.folders import path_exists, stored

RECOVERED_COLUMNS = ["dump_file", "byte_offset", "piece", *REVISION_COLUMNS[2:]]
RECOVERED = "dump_file string, byte_offset bigint, piece bigint, title string, rev_id bigint, ts_text string, rev_date date, links array<string>"


def framed_pieces(rejected: DataFrame) -> DataFrame:
    """dump_file, byte_offset, piece, value: each record of the values that were read as one.

    Values are cut at empty Windows lines; pieces are counted from 1 and blank ones left out.
    """
    pieces = F.filter(F.split("value", "\r\n\r\n"), lambda piece: strip_ws(piece) != "")
    framed = rejected.where("reason = 'bad_framing'").select("dump_file", "byte_offset", F.posexplode(pieces).alias("piece", "value"))
    return framed.select("dump_file", "byte_offset", (F.col("piece") + 1).cast("bigint").alias("piece"), "value")


def recover_quarantined(quarantine: DataFrame, revisions_path: str, quarantine_path: str) -> DataFrame:
    """Recover what can be parsed of badly framed values; returns the recovered revisions table.

    ``quarantine`` holds rejected records with their reasons.  Accepted
    pieces are appended to the table at ``revisions_path``, each position and
    piece once however often this runs.  The quarantine without these values
    is written to ``quarantine_path``, which must be new: pieces that fail
    stay in it, each with its own reason.
    """
    spark = quarantine.sparkSession
    pieces = framed_pieces(quarantine)
    # The piece is part of a record's position, so copies of a position still count once.
    place = F.concat_ws("\n", "dump_file", "piece")
    typed = stored(typed_records(pieces.select(place.alias("dump_file"), "byte_offset", "value"), require_date=False), fresh_path(spark, "pieces"))
    whole = [F.substring_index("dump_file", "\n", 1).alias("dump_file"), "byte_offset", F.substring_index("dump_file", "\n", -1).cast("bigint").alias("piece")]
    found = accepted_of(typed).select(*whole, *REVISION_COLUMNS[2:])
    if path_exists(spark, revisions_path):
        there = spark.read.schema(RECOVERED).parquet(revisions_path).select(*RECOVERED_COLUMNS[:3])
        found = found.join(there, RECOVERED_COLUMNS[:3], "left_anti")
    found.select(*RECOVERED_COLUMNS).write.mode("append").parquet(revisions_path)
    others = quarantine.where("reason <> 'bad_framing'").select("dump_file", "byte_offset", F.lit(None).cast("bigint").alias("piece"), "value", "reason")
    others.unionByName(rejected_of(typed).select(*whole, "value", "reason")).write.parquet(quarantine_path)
    return spark.read.schema(RECOVERED).parquet(revisions_path)
