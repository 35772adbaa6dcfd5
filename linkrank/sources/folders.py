"""Helpers for output folders: stored intermediate tables, existence and numbered sub-folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back, which cuts its plan and survives lost executors."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def numbered_folders(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """The numbers n of sub-folders ``<prefix>=<n>`` of a folder (a metadata listing only)."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix + "="):
            try:
                found.append(int(name.split("=", 1)[1]))
            except ValueError:
                continue
    return sorted(found)


def _list_dirs(spark: SparkSession, path: str) -> list:
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath() for s in fs.listStatus(hpath) if s.isDirectory()]


def _complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


def complete_attempt(spark: SparkSession, path: str, prefix: str, number: int) -> str | None:
    """The first complete ``<prefix>=<number>/attempt=<id>`` folder, or None."""
    folder = f"{path}/{prefix}={number}"
    attempts = sorted(p.toString() for p in _list_dirs(spark, folder) if p.getName().startswith("attempt="))
    for attempt in attempts:
        if _complete(spark, attempt):
            return attempt
    return None


def write_once(df, path: str, prefix: str, number: int) -> None:
    """Write ``df`` as output number ``number`` unless a complete copy exists.

    Each attempt goes to a new folder, so a replay after a stop neither
    deletes nor rewrites what an earlier attempt left; readers take one
    complete attempt per number (see :func:`complete_outputs`).
    """
    spark = df.sparkSession
    if complete_attempt(spark, path, prefix, number) is None:
        df.write.parquet(f"{path}/{prefix}={number}/attempt={uuid.uuid4().hex}")


def complete_outputs(spark: SparkSession, path: str, prefix: str, after: int = -1, before: int | None = None) -> dict[int, str]:
    """Number -> folder of its first complete attempt, for every written number between the bounds."""
    found = {}
    for n in numbered_folders(spark, path, prefix):
        if n > after and (before is None or n < before):
            attempt = complete_attempt(spark, path, prefix, n)
            if attempt is not None:
                found[n] = attempt
    return found


def newest_output(spark: SparkSession, path: str, prefix: str, before: int | None = None) -> tuple[int, str] | None:
    """The highest number (below ``before``) with a complete attempt, and its folder."""
    for n in reversed(numbered_folders(spark, path, prefix)):
        if before is None or n < before:
            attempt = complete_attempt(spark, path, prefix, n)
            if attempt is not None:
                return n, attempt
    return None
