"""Tables kept as one merged copy and the changes of the batches after it.

Each micro-batch writes its changes once, to a folder ``batch=<n>``.
Every few batches the whole table is merged and written to ``table=<n>``.
So neither readers nor batches read more than the last merged copy and a
few folders of changes, however many batches there have been.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linkrank.sources.folders import complete_outputs, newest_output, write_once

MERGE_EVERY = 8


def stored_rows(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """The last merged copy and all later changes, not merged yet; ``before`` leaves out that batch and later ones."""
    merged = newest_output(spark, path, "table", before)
    number, folders = (merged[0], [merged[1]]) if merged else (-1, [])
    folders += complete_outputs(spark, path, "batch", number, before).values()
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def add_changes(changes: DataFrame, path: str, schema: str, number: int, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Write the changes of batch ``number``, and the merged table when it is due; a replay changes nothing."""
    write_once(changes, path, "batch", number)
    if (number + 1) % MERGE_EVERY == 0:
        write_once(merge(stored_rows(changes.sparkSession, path, schema, number + 1)), path, "table", number)
