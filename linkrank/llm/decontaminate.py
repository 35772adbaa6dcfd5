"""Benchmark decontamination: rare n-gram seeds, a join, then local alignment.

The n-grams of a benchmark item are ranked by how many items of the
benchmark hold them, and in each stretch of the item the rarer half become
its seeds.  So stock phrases of questions ("which of the following") are no
seeds, and how often the corpus repeats an item makes no difference.

Texts are cut down to the passages around n-grams that may be seeds, and
the n-grams found there are joined with the seeds.  Where enough different
seeds of an item meet a passage at about the same offset, item and passage
are aligned word by word (Smith-Waterman), so edited copies score too.  An
item leaks into a text if the best score reaches a share of its length.

The filter sent to all tasks has a fixed size, however large the benchmark
is; false hits end at the join.  Words are runs of letters and digits in
lower case.  Null texts and items hold no words.  Items of fewer than three
words say too little to be told from chance and are never found.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from linkrank.llm.batches import slices
from linkrank.session import fresh_path
from linkrank.sources.folders import stored

GRAM = 3
#: Stretches of an item's n-grams, each of which gives its rarer half as seeds.
STRETCH = 6
#: An item with fewer seeds is aligned wherever one of them is met; others need two.
LEAST_SEEDS = 3
#: Matches minus mismatches and gaps, as a share of the item's words.
MIN_SHARE = 0.5
#: The filter of n-grams has 2^SIEVE_BITS bits.
SIEVE_BITS = 24
#: Words whose hashes a task remembers.
REMEMBERED = 300_000

_WORD = re.compile(r"[^\W_]+")


class _Hashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


_HASHES = _Hashes()


def plain_words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def gram_hashes(words: list[str]) -> np.ndarray:
    """A hash for each three words in a row."""
    h = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))
    if len(h) < GRAM:
        return np.zeros(0, np.int64)
    mixed = (h[:-2] * np.uint64(0x9E3779B97F4A7C15) ^ h[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) ^ h[2:]
    return (mixed * np.uint64(0x165667B19E3779F9)).view(np.int64)


def align(item: np.ndarray, part: np.ndarray) -> int:
    """Best Smith-Waterman score: 1 for a match, -1 for a mismatch or a gap."""
    steps = np.arange(len(part) + 1)
    row = np.zeros(len(part) + 1, np.int64)
    best = 0
    for word in item:
        below = row - 1
        below[1:] = np.maximum(below[1:], row[:-1] + np.where(part == word, 1, -1))
        below[0] = 0
        # A gap along the row costs one per step from the best cell before it.
        row = np.maximum(np.maximum.accumulate(below + steps) - steps, 0)
        best = max(best, int(row.max()))
    return best


def best_share(item: list[str], passage: list[str], hits: list[tuple[int, int]], needed: int) -> float:
    """The best score of the item in the passage, as a share of its words.

    ``hits`` are (offset of the item in the passage, seed) for each seed met.
    Each run of nearby offsets with enough different seeds is aligned once.
    """
    number: dict[str, int] = {}
    words = np.array([number.setdefault(w, len(number)) for w in item])
    text = np.array([number.get(w, -1) for w in passage])
    margin = len(words) // 2 + 1
    hits, best, first = sorted(hits), 0, 0
    for k in range(1, len(hits) + 1):
        if k < len(hits) and hits[k][0] - hits[k - 1][0] <= margin:
            continue
        if len({seed for _, seed in hits[first:k]}) >= needed:
            best = max(best, align(words, text[max(0, hits[first][0] - margin) : hits[k - 1][0] + len(words) + margin]))
            if best == len(words):
                break
        first = k
    return best / len(words)


def item_seeds(items: DataFrame) -> DataFrame:
    """number, place, gram, needed, size for the seeds of each item (number, text)."""

    def run(batches):
        for part in slices(batches):
            for number, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                words = plain_words(text)
                grams = gram_hashes(words)
                n = len(grams)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number] * n, pa.int64()), pa.array(np.arange(n)), pa.array(grams), pa.array([len(words)] * n, pa.int64())],
                    ["number", "place", "gram", "size"],
                )

    grams = items.mapInArrow(run, "number bigint, place bigint, gram bigint, size bigint")
    holders = grams.groupBy("gram").agg(F.count_distinct("number").alias("holders"))
    stretch = Window.partitionBy("number", F.floor(F.col("place") / STRETCH))
    ranked = grams.join(holders, "gram").select(
        "*", F.row_number().over(stretch.orderBy("holders", "place")).alias("rank"), F.count(F.lit(1)).over(stretch).alias("grams")
    )
    kept = ranked.where(2 * F.col("rank") <= F.col("grams") + 1)
    needed = F.when(F.count(F.lit(1)).over(Window.partitionBy("number")) >= LEAST_SEEDS, 2).otherwise(1)
    return kept.select("number", "place", "gram", needed.alias("needed"), "size")


def _sieve(seeds: DataFrame) -> np.ndarray:
    """One bit for the first bits of each seed's hash, so at most 2^SIEVE_BITS numbers reach the driver."""
    found = seeds.select(F.shiftrightunsigned("gram", 64 - SIEVE_BITS).cast("int").alias("bit")).distinct().toArrow()
    bits = np.zeros(1 << SIEVE_BITS, bool)
    bits[found.column("bit").to_numpy()] = True
    return np.packbits(bits)


def _spans(hits: np.ndarray, reach: int, size: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """(first word, end, hits inside) of the passages that reach so far around the hits."""
    for group in np.split(hits, np.flatnonzero(np.diff(hits) > 2 * reach) + 1):
        yield max(0, int(group[0]) - reach), min(size, int(group[-1]) + GRAM + reach), group


def _passages(texts: DataFrame, seeds: DataFrame, id_type: pa.DataType) -> DataFrame:
    """id, words, hits (place and gram) of every passage that may hold seeds."""
    spark = texts.sparkSession
    longest = seeds.agg(F.max("size")).first()[0] or 0
    # An item found at a hit lies within twice its length around it, edits included.
    shared, reach = spark.sparkContext.broadcast(_sieve(seeds)), 2 * longest
    hit = pa.struct([("at", pa.int64()), ("gram", pa.int64())])

    def run(batches):
        sieve = shared.value
        for part in slices(batches):
            rows = []
            for k, text in enumerate(part.column(1).to_pylist()):
                words = plain_words(text)
                grams = gram_hashes(words)
                bit = grams.view(np.uint64) >> np.uint64(64 - SIEVE_BITS)
                hits = np.flatnonzero(sieve[bit >> np.uint64(3)] >> (7 - (bit & np.uint64(7))).astype(np.uint8) & 1)
                if len(hits):
                    for first, end, inside in _spans(hits, reach, len(words)):
                        found = [{"at": at - first, "gram": gram} for at, gram in zip(inside.tolist(), grams[inside].tolist(), strict=True)]
                        rows.append((k, " ".join(words[first:end]), found))
            if rows:
                k, words, found = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(k)).cast(id_type), pa.array(words), pa.array(found, pa.list_(hit))], ["id", "words", "hits"]
                )

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, words string, hits array<struct<at:bigint,gram:bigint>>")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """id, item, score: each benchmark item found under each document id, with its best score."""
    folder = fresh_path(docs.sparkSession, "leaks")
    number = F.monotonically_increasing_id().alias("number")
    items = stored(benchmark.select(number, benchmark[item_text_col].alias("text"), benchmark[item_col].alias("item")), f"{folder}/items")
    seeds = stored(item_seeds(items.select("number", "text")), f"{folder}/seeds")
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    id_type = to_arrow_type(docs.schema[id_col].dataType)
    passages = stored(_passages(texts, seeds, id_type).select(F.monotonically_increasing_id().alias("passage"), "*"), f"{folder}/passages")
    met = passages.select("passage", F.inline("hits")).join(seeds, "gram").groupBy("passage", "number", "needed").agg(
        F.collect_list(F.struct((F.col("at") - F.col("place")).alias("offset"), F.col("place").alias("seed"))).alias("hits"),
        F.count_distinct("place").alias("seeds"),
    )
    likely = met.where(F.col("seeds") >= F.col("needed"))
    pairs = likely.join(passages.select("passage", "id", "words"), "passage").join(items, "number")

    def run(batches):
        for part in slices(batches):
            columns = (part.column(k).to_pylist() for k in range(2, 6))
            scores = [
                best_share(plain_words(text), words.split(" "), [(h["offset"], h["seed"]) for h in hits], needed)
                for text, words, hits, needed in zip(*columns, strict=True)
            ]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(scores, pa.float64())], ["id", "item", "score"])

    kinds = f"id {docs.schema[id_col].dataType.simpleString()}, item {benchmark.schema[item_col].dataType.simpleString()}, score double"
    scored = pairs.select("id", "item", "text", "words", "hits", "needed").mapInArrow(run, kinds)
    return scored.where(F.col("score") >= min_share).groupBy("id", "item").agg(F.max("score").alias("score"))


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """The rows of ``docs`` in whose text no benchmark item is found, whatever their ids."""
    digest = F.sha2(docs[text_col], 256)
    texts = docs.select(digest.alias("digest"), docs[text_col].alias("text"))
    leaks = find_leaks(texts, benchmark, "digest", "text", item_col, item_text_col, min_share)
    # Texts and leaks meet in the same way at every size.
    gone = leaks.select(F.col("id").alias("leaked_digest")).distinct().hint("merge")
    return docs.join(gone, digest == F.col("leaked_digest"), "left_anti")
