"""Runs of words that repeat with a period, such as menus, chants or looped output.

A run is a stretch of words in which every word equals the one ``period``
words on, for the smallest such period, and which no neighbouring word
extends.  Runs of at least MIN_REPEATS periods and MIN_WORDS words are found
exactly, whatever their period.

Work is split by scale.  For periods from 2^k up to 2^(k+1), boundaries stand
every 2^k words, so each run holds several of them.  Around boundaries after
which words repeat, the text is cut into overlapping tiles a few periods
long.  Tiles are dealt over all tasks, also those of one long document, and
solved by themselves: the Z-function of the words from a boundary on gives
the smallest period there and how far it holds.  The stretches found, dealt by
document and period, are then joined where they overlap.

A null text has no words.  Rows with equal id and text share their runs, and
each comes back; a null id is an id like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from linkrank.llm.batches import slices
from linkrank.llm.words import text_of

MIN_WORDS = 6
MIN_REPEATS = 4
#: Boundaries closer than this share a tile.
TILE_WORDS = 1024
#: Words compared when looking for boundaries that may have a run.
_PROBE = 8


def _word_numbers(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """A number for each word of the texts, equal for equal words, and where each text starts.

    A number that occurs once stands after each text, so no repetition reaches across.
    """
    table: dict[bytes, int] = {}
    number = count()
    parts, starts, at = [], [], 0
    for k, text in enumerate(texts):
        words = (text or "").encode().split()
        parts.append(np.fromiter(map(table.setdefault, words, number), np.int64, len(words)))
        parts.append(np.array([-1 - k]))
        starts.append(at)
        at += len(words) + 1
    # So many more that every word has a full probe after it.
    parts.append(-1 - len(texts) - np.arange(_PROBE))
    return np.concatenate(parts), np.array(starts)


def _boundaries(numbers: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(spacing, boundaries) for each octave: those where a period from spacing to twice it may start."""
    size = len(numbers) - _PROBE
    mixed, length, spacing = numbers.astype(np.uint64), 1, 1
    while MIN_REPEATS * spacing <= size:
        while length < min(2 * spacing, _PROBE):
            # Equal stretches get equal sums; unequal ones hardly ever, and then the tile tells.
            mixed = mixed[:-length] * np.uint64(0x9E3779B97F4A7C15) + (mixed[length:] ^ (mixed[length:] >> np.uint64(29)))
            length *= 2
        blocks = mixed[: size // spacing * spacing].reshape(-1, spacing)
        yield spacing, spacing * np.flatnonzero((blocks[1:] == blocks[:-1, :1]).any(axis=1))
        spacing *= 2


def tiles(texts: list[str | None]) -> Iterator[tuple[int, int, int, list[int], np.ndarray]]:
    """(text, spacing, place of the tile's first word, its boundaries, its words as numbers)."""
    numbers, starts = _word_numbers(texts)
    ends = np.append(starts[1:], len(numbers) - _PROBE) - 1
    for spacing, found in _boundaries(numbers):
        texts_of = np.searchsorted(starts, found, side="right") - 1
        tile = np.stack([texts_of, found // max(spacing, TILE_WORDS)])
        cuts = np.flatnonzero(np.any(tile[:, 1:] != tile[:, :-1], axis=0)) + 1
        for group in np.split(found, cuts) if len(found) else []:
            k = int(np.searchsorted(starts, group[0], side="right") - 1)
            first = max(int(starts[k]), int(group[0]) - spacing)
            last = min(int(ends[k]), int(group[-1]) + 5 * spacing)
            yield k, spacing, first - int(starts[k]), (group - first).tolist(), numbers[first:last]


def smallest_period(words: list[int], spacing: int) -> tuple[int, int]:
    """The smallest offset under twice ``spacing`` from which as many words equal the first ones, and how many do.

    These are the first values of the Z-function of ``words``; (0, 0) if none
    is large enough.  Offsets below ``spacing`` belong to another octave, so
    theirs are followed no further than needed.
    """
    size, least = len(words), 2 * spacing
    same = [0] * min(least, size)
    left = right = 0
    for offset in range(1, len(same)):
        n = min(right - offset, same[offset - left]) if offset < right else 0
        if offset + n >= right:
            stop = size if offset >= spacing else min(size, offset + least)
            while offset + n < stop and words[n] == words[offset + n]:
                n += 1
            left, right = offset, offset + n
        if n >= least:
            return offset, n
        same[offset] = n
    return 0, 0


def tile_stretches(spacing: int, boundaries: list[int], words: list[int]) -> list[tuple[int, int, int]]:
    """(period, first, end): stretches of words that equal the word one period on, for the octave's periods.

    A boundary inside a run has at least twice the spacing of the run left,
    unless it is one of the last two, which the one before sees.  If a
    period below the octave holds that far, every longer one is a multiple
    of it, and the run belongs to that octave.
    """
    found: dict[int, tuple[int, int]] = {}
    done = []
    for at in boundaries:
        period, n = smallest_period(words[at : at + 5 * spacing], spacing)
        if period < spacing:
            continue
        first = at
        while first > max(0, at - spacing) and words[first - 1] == words[first - 1 + period]:
            first -= 1
        before = found.get(period)
        if before and first <= before[1]:
            found[period] = before[0], max(before[1], at + n)
        else:
            if before:
                done.append((period, *before))
            found[period] = first, at + n
    return done + [(period, *s) for period, s in found.items()]


def _stretches(docs: DataFrame, kind: str, id_type: pa.DataType) -> DataFrame:
    """id, text_hash, period, first, end of the stretches found in every tile."""

    def cut(batches):
        for part in slices(batches):
            rows = []
            for k, spacing, at, boundaries, words in tiles(part.column(2).to_pylist()):
                rows.append((k, spacing, at, boundaries, words))
                if len(rows) == 1000:
                    yield made(part, rows)
                    rows = []
            if rows:
                yield made(part, rows)

    def made(part: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
        k, spacing, at, boundaries, words = zip(*rows, strict=True)
        # Numbers only need to differ within a tile.
        words = [np.unique(w, return_inverse=True)[1].astype(np.int32) for w in words]
        places = pa.array(k)
        return pa.RecordBatch.from_arrays(
            [
                part.column(0).take(places),
                part.column(1).take(places),
                pa.array(spacing, pa.int64()),
                pa.array(at, pa.int64()),
                pa.array(boundaries, pa.list_(pa.int32())),
                pa.array(words, pa.list_(pa.int32())),
            ],
            ["id", "text_hash", "spacing", "at", "boundaries", "words"],
        )

    def solve(batches):
        for part in slices(batches):
            rows = [
                (row, text_hash, period, at + first, at + end)
                for row, text_hash, spacing, at, boundaries, words in zip(*(c.to_pylist() for c in part.columns), strict=True)
                for period, first, end in tile_stretches(spacing, boundaries, words)
            ]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            types = [id_type, *[pa.int64()] * 4]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], ["id", "text_hash", "period", "first", "end"])

    cuts = docs.mapInArrow(cut, f"id {kind}, text_hash bigint, spacing bigint, at bigint, boundaries array<int>, words array<int>")
    return cuts.repartition("id", "text_hash", "spacing", "at").mapInArrow(
        solve, f"id {kind}, text_hash bigint, period bigint, first bigint, end bigint"
    )


def _joined(stretches: DataFrame) -> DataFrame:
    """id, text_hash, start, length, period of every whole run."""
    key = ["id", "text_hash", "period"]
    ordered = Window.partitionBy(*key).orderBy("first", "end")
    reached = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    opens = stretches.select("*", F.when(F.col("first") <= reached, 0).otherwise(1).alias("opens"))
    numbered = opens.select("*", F.sum("opens").over(ordered.rowsBetween(Window.unboundedPreceding, 0)).alias("run"))
    whole = numbered.groupBy(*key, "run").agg(F.min("first").alias("start"), (F.max("end") - F.min("first") + F.col("period")).alias("length"))
    return whole.where((F.col("length") >= MIN_WORDS) & (F.col("length") >= MIN_REPEATS * F.col("period"))).drop("run")


RUNS = "array<struct<start:bigint,period:bigint,length:bigint>>"


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, runs and collapsed for every row of ``docs``.

    ``runs`` is an array of (start, period, length) in words, by start, then
    period.  ``collapsed`` is the text without the words that any run holds
    after its first period, joined by single spaces.
    """
    kind, id_type = docs.schema[id_col].dataType.simpleString(), to_arrow_type(docs.schema[id_col].dataType)
    text = text_of(docs[text_col])
    texts = docs.select(docs[id_col].alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    runs = _joined(_stretches(texts, kind, id_type)).groupBy("id", "text_hash")
    found = runs.agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))
    # Texts and runs meet in the same way at every size.
    found = found.toDF("run_id", "run_hash", "runs").hint("merge")
    matched = texts.join(found, (F.col("text_hash") == F.col("run_hash")) & F.col("id").eqNullSafe(F.col("run_id")), "left")
    no_runs = F.array().cast(RUNS)

    def collapse(batches):
        for part in slices(batches):
            made = []
            for text, runs in zip(part.column(1).to_pylist(), part.column(2).to_pylist(), strict=True):
                words = text.encode().split()
                if runs:
                    keep = np.ones(len(words), bool)
                    for run in runs:
                        keep[run["start"] + run["period"] : run["start"] + run["length"]] = False
                    words = compress(words, keep)
                made.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), pa.array(made, pa.string())], ["id", "runs", "collapsed"])

    return matched.select("id", "text", F.coalesce("runs", no_runs).alias("runs")).mapInArrow(collapse, f"id {kind}, runs {RUNS}, collapsed string")


def run_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: how many runs, the one with the most repeats, and digests of all runs and of the collapsed text.

    Of equally strong runs, the first counts, then the one with the smaller period.
    """
    # Repeats are compared as exact fractions.
    stronger = lambda a, b: b["length"] * a["period"] - a["length"] * b["period"]
    order = lambda a, b: F.when(stronger(a, b) != 0, F.signum(stronger(a, b))).otherwise(
        F.when(a["start"] != b["start"], F.signum(a["start"] - b["start"])).otherwise(F.signum(a["period"] - b["period"]))
    )
    best = F.get(F.array_sort("runs", lambda a, b: order(a, b).cast("int")), F.lit(0))
    written = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    lines = F.when(F.size("runs") > 0, F.concat(written, F.lit("\n"))).otherwise(F.lit(""))
    sha = lambda text: F.sha2(F.encode(text, "UTF-8"), 256)
    found = collapse_runs(docs, id_col, text_col)
    return found.select("id", "runs", best.alias("best"), "collapsed").select(
        F.col("id").alias("doc_id"),
        F.size("runs").cast("long").alias("n_runs"),
        F.col("best.start").alias("start"),
        F.col("best.length").alias("length"),
        F.col("best.period").alias("period"),
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        sha(lines).alias("runs_sha256"),
        sha(F.col("collapsed")).alias("collapsed_sha256"),
    )
