"""Consistent hashing with bounded loads: a ring of virtual nodes deals rows to shards.

A row belongs to the shard whose virtual node comes next clockwise from
the row's place on the ring.  Rows that find their shard full go on to the
next one that has room.  The ring is cut into cells, and all rows of a
cell see the same shards in the same order, so counts by cell decide how
many of its rows each shard takes.  Those counts are bounded by the number
of cells, whatever the number of rows; each row then only needs its place
within its cell.

With no slack, shards differ by one row at most.  With slack s, no shard
holds more than (1 + s) times its fair share, and a new shard moves few
rows.  Null texts have no bytes; an id identifies a row.
"""

from __future__ import annotations

import math

import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.words import text_of

CELLS = 1 << 14
VIRTUAL_NODES = 64


def clockwise(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[list[int]]:
    """For each cell, all shards in the order in which the ring meets them from there."""
    points = sorted(
        (xxhash.xxh64_intdigest(f"{shard}/{node}") % CELLS, shard, node)
        for shard in range(shards)
        for node in range(virtual_nodes)
    )
    orders, first = [], 0
    for cell in range(CELLS):
        while first < len(points) and points[first][0] < cell:
            first += 1
        order: dict[int, None] = {}
        for k in range(len(points)):
            order.setdefault(points[(first + k) % len(points)][1])
            if len(order) == shards:
                break
        orders.append(list(order))
    return orders


def room(rows: int, shards: int, slack: float = 0.0) -> list[int]:
    """How many rows each shard may take."""
    if slack > 0:
        return [math.ceil(rows * (1 + slack) / shards)] * shards
    return [rows // shards + (shard < rows % shards) for shard in range(shards)]


def pour(counts: dict[int, int], shards: int, slack: float = 0.0) -> list[tuple[int, int, int, int, int]]:
    """(cell, from_rank, to_rank, shard, first_slot): who takes which rows of each cell.

    Every shard first takes rows of its own cells; what is left over moves
    on clockwise, one shard further in each turn.
    """
    orders, left = clockwise(shards), room(sum(counts.values()), shards, slack)
    filled, taken, pieces = [0] * shards, dict.fromkeys(counts, 0), []
    for turn in range(shards):
        for cell in sorted(counts):
            shard = orders[cell][turn]
            take = min(counts[cell] - taken[cell], left[shard])
            if take > 0:
                pieces.append((cell, taken[cell], taken[cell] + take, shard, filled[shard]))
                taken[cell] += take
                left[shard] -= take
                filled[shard] += take
    return pieces


def deal_to_shards(keys: DataFrame, shards: int = 8, slack: float = 0.0, id_col: str = "doc_id") -> DataFrame:
    """The columns of ``keys`` with shard and slot, a gapless number from 0 within the shard."""
    spark: SparkSession = keys.sparkSession
    cell = F.pmod(F.xxhash64(keys[id_col]), F.lit(CELLS)).cast("int")
    counts = {r["cell"]: r["count"] for r in keys.groupBy(cell.alias("cell")).count().collect()}
    pieces = spark.createDataFrame(
        pour(counts, shards, slack), "cell int, from_rank bigint, to_rank bigint, shard int, first_slot bigint"
    )
    row = F.struct(*[keys[c] for c in keys.columns])
    placed = keys.select(row.alias("row"), cell.alias("cell"), keys[id_col].alias("id"))
    order = Window.partitionBy("cell").orderBy("id", "row")
    ranked = placed.select("row", "cell", (F.row_number().over(order) - 1).cast("long").alias("rank"))
    # At most one piece per cell and shard: CELLS * shards rows bound the broadcast.
    inside = (F.col("rank") >= F.col("from_rank")) & (F.col("rank") < F.col("to_rank"))
    return (
        ranked.join(F.broadcast(pieces), "cell")
        .where(inside)
        .select("row.*", "shard", (F.col("first_slot") + F.col("rank") - F.col("from_rank")).alias("slot"))
    )


def shard_documents(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, size, text_crc32, law, shard, slot and grown_shard of every document.

    size is the text's bytes plus one.  The law kept is ``rows``: shard
    counts differ by one at most, so where a row goes depends on the other
    rows too, and grown_shard, which only a law by key defines, is null.
    """
    text = text_of(docs[text_col])
    keys = docs.select(
        docs[id_col].alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
    )
    return deal_to_shards(keys, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
