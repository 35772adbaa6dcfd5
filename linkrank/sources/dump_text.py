"""Dump text files: blank-line-separated records, read split-safe.

Spark's text reader with a two-newline separator cuts a file into records
at every ``\\n\\n``, also across input splits and in compressed files, so
no record is lost or split wherever the splits fall.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.functions.text import strip_ws

RECORD_SEPARATOR = "\n\n"


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per non-blank record of a file or folder: dump_file, byte_offset, value.

    Extra blank lines give empty pieces, which are dropped; surrounding
    white space of each record is removed.  The text reader does not
    expose byte positions, so byte_offset is a position number that is
    unique within one read and rises with the position in each file.
    """
    raw = spark.read.text(path, lineSep=RECORD_SEPARATOR)
    file_name = F.element_at(F.split(F.input_file_name(), "/"), -1)
    value = strip_ws(F.col("value"))
    return raw.select(
        file_name.alias("dump_file"), F.monotonically_increasing_id().alias("byte_offset"), value.alias("value")
    ).where(F.col("value") != "")


def file_lines(records: DataFrame) -> DataFrame:
    """file, value: the lines of one text file per dump_file, in the order of their byte_offset.

    Records are joined by a blank line, and a position stored twice gives
    one.  All records of a file are brought together once, before anything
    else, so their texts are shuffled a single time.
    """
    distinct = records.select("dump_file", "byte_offset", "value").repartition("dump_file").dropDuplicates(["dump_file", "byte_offset"])
    # The first record of each file opens it; every later one is preceded by a blank line,
    # so consecutive lines rebuild the '\n\n' separator.
    first = F.row_number().over(Window.partitionBy("dump_file").orderBy("byte_offset")) == 1
    lines = distinct.select(
        F.col("dump_file").alias("file"),
        "byte_offset",
        F.when(first, F.col("value")).otherwise(F.concat(F.lit("\n"), F.col("value"))).alias("value"),
    )
    return lines.sortWithinPartitions("file", "byte_offset").select("file", "value")


def write_dump_text(records: DataFrame, path: str) -> None:
    """Write the text files of :func:`file_lines`.

    Each file is written by one task as a stream of rows; nothing is
    gathered into one value.
    """
    file_lines(records).write.partitionBy("file").text(path)


def read_dump_text(spark: SparkSession, path: str) -> DataFrame:
    """Read back what :func:`write_dump_text` wrote: dump_file, value."""
    # With the schema given, a file named 007 stays text.
    reader = spark.read.schema("value string, file string").option("basePath", path)
    raw = reader.text(f"{path}/file=*", lineSep=RECORD_SEPARATOR)
    value = strip_ws(F.col("value"))
    return raw.select(F.col("file").alias("dump_file"), value.alias("value")).where(F.col("value") != "")


def read_positioned_records(spark: SparkSession, path: str) -> DataFrame:
    """dump_file, byte_offset, value of every non-blank record that :func:`write_dump_text` wrote.

    byte_offset counts the bytes of the file before the record's first
    character that isn't white space, so it is the same at every read.
    Lines are placed within their input split, and splits by the sizes of
    those before them; no task handles more than a split or a record.
    """
    reader = spark.read.schema("value string, file string").option("basePath", path)
    lines = reader.text(f"{path}/file=*", lineSep="\n").select(
        F.col("file").alias("dump_file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line"),
        "value",
    )
    # Dealt here, the lines are read and shuffled once for both uses below.
    lines = lines.repartition("dump_file", "split")
    in_split = Window.partitionBy("dump_file", "split").orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    # Empty lines separate records; the last one before a line tells which record the line is in.
    size, gap = F.octet_length("value") + 1, F.when(F.col("value") == "", F.col("line"))
    placed = lines.withColumn("end", F.sum(size).over(in_split)).withColumn("gap", F.max(gap).over(in_split))
    before = Window.partitionBy("dump_file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (
        lines.groupBy("dump_file", "split")
        .agg(F.sum(size).alias("size"), F.max(gap).alias("last_gap"))
        .select(
            "dump_file",
            "split",
            F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"),
            F.last("last_gap", ignorenulls=True).over(before).alias("earlier_gap"),
        )
    )
    record = F.coalesce("gap", "earlier_gap", F.lit(-1)).alias("record")
    line = F.struct((F.col("start") + F.col("end") - F.octet_length("value") - 1).alias("at"), "value").alias("line")
    whole = (
        placed.join(splits, ["dump_file", "split"])
        .where(F.col("value") != "")
        .select("dump_file", record, line)
        .groupBy("dump_file", "record")
        .agg(F.sort_array(F.collect_list("line")).alias("lines"))
        .select("dump_file", F.col("lines")[0]["at"].alias("at"), F.array_join("lines.value", "\n").alias("value"))
    )
    leading = F.octet_length(F.regexp_extract("value", r"^\s*", 0))
    return whole.where(F.col("value").rlike(r"\S")).select(
        "dump_file", (F.col("at") + leading).alias("byte_offset"), strip_ws(F.col("value")).alias("value")
    )
