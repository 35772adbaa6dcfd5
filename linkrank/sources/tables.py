"""Load the project's tables from a folder of parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "dump_records",
    "revision_feed",
    "page_deletions",
    "link_lists",
    "edge_list",
    "rank_runs",
    "rank_checkpoints",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; the scan prunes columns and pushes filters to parquet."""
    return spark.read.parquet(table_path(folder, name))


def dump_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw dump records: dump_file, byte_offset, landed_at, value."""
    return load_table(spark, folder, "dump_records")


def revision_feed(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "revision_feed")


def page_deletions(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "page_deletions")


def link_lists(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "link_lists")


def edge_list(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "edge_list")


def rank_runs(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "rank_runs")


def rank_checkpoints(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "rank_checkpoints")
