"""SimHash near-duplicates by multi-index hashing.

A fingerprint holds one majority bit per bit position over the hashes of
all word shingles of a text.  Two fingerprints that differ in at most d
of 64 bits differ in at most d // m bits in one of m segments, so looking
up the small Hamming ball around each segment finds every such pair; the
complete distance is then checked.

A null or wordless text has fingerprint zero and links like any other.
Equal fingerprints are one entry of the table, however many documents
share them, so copies never form pairs.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.batches import slices
from linkrank.llm.components import connected_components
from linkrank.session import fresh_path

BITS = 64
SHINGLE = 3
MAX_BITS = 3
SEGMENTS = 2
SEED = 42
_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of a text, as a signed integer.

    Only A-Z are lower-cased, and words are split at ASCII white space.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    parts = [words[k:] for k in range(shingle)] if len(words) > shingle else [[w] for w in words]
    count = len(parts[-1])
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, zip(*parts)), repeat(SEED))
    ones = np.zeros(BITS, np.int64)
    for start in range(0, count, _BLOCK):
        block = np.fromiter(hashes, "<u8", min(_BLOCK, count - start))
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """id, fp (signed 64 bits) for every row."""

    def run(batches):
        for part in slices(batches):
            values = [fingerprint(t, shingle) for t in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(values, pa.int64())], ["id", "fp"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInArrow(run, f"id {kind}, fp bigint")


def near_links(table: DataFrame, max_bits: int = MAX_BITS, segments: int = SEGMENTS) -> DataFrame:
    """a, b: every pair of distinct fingerprints within ``max_bits`` bits, perhaps repeated.

    Of two segment values that differ in some bits, the ball is walked
    from one side by setting zero bits and from the other by the same, so
    each entry enumerates only masks over its own zero bits.
    """
    if max_bits // segments > 1:
        raise ValueError("balls of more than one bit per segment are not enumerated; use more segments")
    width = BITS // segments
    part = lambda k: F.shiftrightunsigned("fp", k * width).bitwiseAND(F.lit((1 << width) - 1))
    entries = F.array(*[F.struct(F.lit(k).alias("segment"), part(k).alias("value")) for k in range(segments)])
    entry = table.select("fp", F.inline(entries))
    balls = entry
    if max_bits // segments:
        bits = F.filter(F.array(*[F.lit(1 << i) for i in range(width)]), lambda m: F.col("value").bitwiseAND(m) == 0)
        keys = F.concat(F.array("value"), F.transform(bits, lambda m: F.col("value").bitwiseOR(m)))
        balls = entry.select("fp", "segment", F.explode(keys).alias("value"))
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return (
        balls.withColumnRenamed("fp", "a")
        .join(entry.withColumnRenamed("fp", "b"), ["segment", "value"])
        .where((F.col("a") != F.col("b")) & (distance <= max_bits))
        .select("a", "b")
    )


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = SHINGLE,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """id, fp, component_id for every row of ``docs``.

    component_id is the smallest id among the rows reachable over links of
    at most ``max_bits`` differing bits, the row itself included.
    """
    spark, folder = docs.sparkSession, fresh_path(docs.sparkSession, "simhash")
    fps = fingerprints(docs, id_col, text_col, shingle)
    fps.write.parquet(folder)
    fps = spark.read.schema(fps.schema).parquet(folder)
    table = fps.groupBy("fp").agg(F.min("id").alias("first"))
    roots = connected_components(near_links(table.select("fp"), max_bits)).select(F.col("node").alias("fp"), "root")
    rooted = table.join(roots, "fp", "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    by_fp = rooted.select("fp", "root").join(groups, "root").select("fp", "component_id")
    return fps.join(by_fp, "fp").select("id", "fp", "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that have a near duplicate with a smaller id."""
    found = near_duplicates(docs, id_col, text_col)
    spare = found.where(F.col("id") != F.col("component_id")).select(F.col("id").alias(id_col)).distinct()
    return docs.join(spare, id_col, "left_anti").select(*docs.columns)
