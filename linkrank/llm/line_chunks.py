"""Removal of passages that repeat across documents, by content-defined line chunks and runs of lines.

Any passage of more than 50 words in whole lines is found wherever it
stands.  From every line that has a word on, the shortest run of lines with
more than 50 words is looked up, and so is the shortest one back from every
such line; together these runs cover each line of a longer passage that has
words.

Shorter passages are found by chunks: a document's lines are cut where a
rolling hash over the last two line hashes meets a condition, so the cuts
depend on the lines around them and not on their place in the document.
A short line left alone between cuts is identified together with its
neighbouring chunk, so that short phrases never repeat by themselves.

Passages are the same only if the SHA-256 digests of their bytes are.  The
first copy in the document with the smallest id stays, and the later ones
go.  A null text has no lines and comes back null; a document without an
id takes no part and keeps its text.  A document that
consists of copies alone comes back with an empty text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.words import SPACE_RUN, SPACES, emit_rows

#: One cut in so many short lines, on average.
MEAN_LINES = 4
LONG_WORDS = 50

_SPACE, _WORD = r"[\x20\x09-\x0D]++", r"[^\x20\x09-\x0D]++"
#: A line break and, ahead of it, the shortest run of lines with over LONG_WORDS words; nothing if the first line is blank or the text ends before.
_RUN = rf"\n(?=([\x20\x09\x0B-\x0D]*+{_WORD}(?:{_SPACE}{_WORD}){{{LONG_WORDS}}}[^\n]*+)?)"

#: A run read backwards that has over LONG_WORDS words without its last line too; any other is also found forwards.
_NEW_BACK = rf"^[^\n]*+{_SPACE}{_WORD}(?:{_SPACE}{_WORD}){{{LONG_WORDS}}}"


def _at(array: str, index: Column) -> Column:
    return F.get(F.col(array), index)


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _place(start: Column, size: Column, key: Column) -> Column:
    return F.struct(start.cast("int").alias("start"), size.cast("int").alias("size"), key.alias("key"))


def _runs(text: Column) -> Column:
    """For each line of the text, the run that starts there, or an empty string."""
    return F.regexp_extract_all(F.concat(F.lit("\n"), text), F.lit(_RUN), F.lit(1))


def _passages(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """id, text_hash, start, size (in lines) and key of every chunk and run that may repeat."""
    base = ["id", "text_hash"]
    lines = docs.select(
        docs[id_col].alias("id"),
        F.xxhash64(docs[text_col]).alias("text_hash"),
        docs[text_col].alias("text"),
        F.split(docs[text_col], "\n").alias("lines"),
    )
    words = lambda line: F.regexp_count(F.btrim(line, F.lit(SPACES)), F.lit(SPACE_RUN)) + 1
    hashed = lines.select(
        *base,
        "text",
        "lines",
        F.transform("lines", lambda x: F.xxhash64(x)).alias("hashes"),
        F.transform("lines", lambda x: words(x) > LONG_WORDS).alias("long"),
    )
    rolled = lambda i: F.pmod(F.xxhash64(_at("hashes", i - 2), _at("hashes", i - 1)), F.lit(MEAN_LINES)) == 0
    opens = lambda i: (i == 0) | _at("long", i) | F.coalesce(_at("long", i - 1), F.lit(False)) | rolled(i)
    starts = hashed.select(
        *base, "text", "lines", "long", F.filter(F.sequence(F.lit(0), F.size("lines") - 1), opens).alias("starts")
    )
    size = lambda s, k: F.coalesce(_at("starts", k + 1), F.size("lines")) - s
    chunk = lambda s, k: _place(s, size(s, k), _digest(F.array_join(F.slice("lines", s + 1, size(s, k)), "\n")))
    chunks = starts.select(*base, "text", "lines", "long", F.transform("starts", chunk).alias("chunks"))
    beside = lambda k: F.when(k == 0, _at("chunks", k + 1)).otherwise(_at("chunks", k - 1))["key"]
    # A long line is a run of its own.
    key = lambda c, k: F.when(c["size"] > 1, c["key"]).when(~_at("long", c["start"]), F.concat(c["key"], beside(k)))
    n_lines = lambda run: F.regexp_count(run, F.lit("\n")) + 1
    ahead = lambda run, k: _place(k, n_lines(run), F.when(run != "", _digest(run)))
    back = lambda run, k: _place(F.size("lines") - k - n_lines(run), n_lines(run), F.when(run.rlike(_NEW_BACK), _digest(F.reverse(run))))
    return chunks.select(
        *base,
        F.inline(
            F.concat(
                F.transform("chunks", lambda c, k: _place(c["start"], c["size"], key(c, k))),
                F.transform(_runs(F.col("text")), ahead),
                F.transform(_runs(F.reverse("text")), back),
            )
        ),
    ).where("key is not null and id is not null")


def repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, text_hash, gone: for each document with lines to remove, their positions from 0."""
    # Dealt out once: the count and the join below both read this exchange, so they must use the same columns.
    found = _passages(docs, id_col, text_col).repartition("key", "id")
    repeated = (
        found.groupBy("key")
        .agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("id", "start", "size", "text_hash")).alias("first"))
        .where(F.col("copies") > 1)
        .select("key", "first")
    )
    # In the document that keeps the first copy, later ones go if they don't overlap it.
    later = found.join(repeated, "key").where((F.col("id") != F.col("first.id")) | (F.col("start") >= F.col("first.start") + F.col("size")))
    places = later.groupBy("id", "text_hash").agg(F.collect_set(F.struct("start", "size")).alias("places"))
    covered = F.transform("places", lambda p: F.sequence(p["start"], p["start"] + p["size"] - 1))
    return places.select("id", "text_hash", F.array_distinct(F.flatten(covered)).alias("gone"))


def remove_repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """row (the input columns), text without its repeated passages, and n_removed (lines) for every row of ``docs``."""
    gone = repeated_chunks(docs, id_col, text_col)
    original = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[id_col].alias("id"), F.xxhash64(docs[text_col]).alias("text_hash")
    )
    marked = original.join(gone, ["id", "text_hash"], "left")
    # Only texts that lose something are cut again.
    text = F.col("row")[text_col]
    again = marked.select("row", "gone", F.when(F.col("gone").isNotNull(), F.split(text, "\n")).alias("lines"))
    stays = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone"))
    kept = F.array_join(F.transform(stays, lambda k: _at("lines", k)), "\n")
    return again.select(
        "row",
        F.when(F.col("gone").isNull(), text).otherwise(kept).alias("text"),
        F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"),
    )


def drop_repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with shortened texts, without the documents that held nothing but copies."""
    cut = remove_repeated_chunks(docs, id_col, text_col)
    columns = [F.col("text") if c == text_col else F.col("row")[c] for c in docs.columns]
    return emit_rows(
        cut,
        (F.col("n_removed") == 0) | (F.btrim("text", F.lit(SPACES)) != ""),
        [c.alias(name) for c, name in zip(columns, docs.columns, strict=True)],
    )
