"""Ingest and revision reports; each is a single aggregation over parsed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.text import strip_ws
from linkrank.operators.revisions import typed_records


def ingest_stats(records: DataFrame) -> DataFrame:
    """Accepted records, their lines and payload bytes, rejected and blank records.

    Parsed with ``require_date`` off.  Payload bytes are the UTF-8 length
    of the id token, one space and the stripped link line.  Copies of a
    position count once: the narrow per-position figures are de-duplicated
    before the single global aggregation.
    """
    return stats_of(typed_records(records, require_date=False))


def stats_of(typed: DataFrame) -> DataFrame:
    """:func:`ingest_stats` from typed records."""
    per_position = typed.select("dump_file", "byte_offset", "reason", "n_lines", "payload_bytes").dropDuplicates(["dump_file", "byte_offset"])
    ok, blank = F.col("reason").isNull(), F.col("reason") == "blank"
    return per_position.agg(
        F.count_if(ok).alias("n_records"),
        F.coalesce(F.sum(F.when(ok, F.col("n_lines"))), F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce(F.sum(F.when(ok, F.col("payload_bytes"))), F.lit(0)).cast("bigint").alias("n_payload_bytes"),
        F.count_if(~ok & ~blank).alias("n_rejected"),
        F.count_if(blank).alias("n_blank"),
    )


def duplicate_records(records: DataFrame) -> DataFrame:
    """Stripped record texts held at two or more distinct positions.

    Texts compare exactly.  Grouping every record by its whole text would
    shuffle the entire dump, so repeated texts are found by a fingerprint
    first (two hashes and the length, a few bytes per position); only the
    records whose fingerprint occurs at two or more positions are then
    grouped by their exact text.  Equal texts always share a fingerprint,
    so nothing is missed, and the exact grouping separates any collisions.
    """
    texts = records.select("dump_file", "byte_offset", strip_ws(F.col("value")).alias("value")).where(
        F.col("value") != ""
    )
    fingerprint = [F.xxhash64("value").alias("_h1"), F.hash("value").alias("_h2"), F.length("value").alias("_len")]
    keys = ["_h1", "_h2", "_len"]
    positions = texts.select("dump_file", "byte_offset", *fingerprint).dropDuplicates(["dump_file", "byte_offset"])
    shared = positions.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select(*keys)
    candidates = texts.select("*", *fingerprint).join(shared, keys, "left_semi")
    distinct = candidates.dropDuplicates(["dump_file", "byte_offset"])
    return (
        distinct.groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("n_positions"),
            F.countDistinct("dump_file").alias("n_files"),
        )
        .where(F.col("n_positions") >= 2)
    )


def rev_id_conflicts(revisions: DataFrame) -> DataFrame:
    """(title, rev_id) pairs holding two or more distinct (ts_text, links) contents.

    Contents are compared by a SHA-256 digest, so link lists never leave
    the scan and copies are counted map-side, in a single pass.
    """
    content = F.sha2(F.to_json(F.struct("ts_text", "links")), 256)
    versions = revisions.groupBy("title", "rev_id", content.alias("_content")).agg(F.count(F.lit(1)).alias("_positions"))
    return (
        versions.groupBy("title", "rev_id")
        .agg(F.count(F.lit(1)).alias("n_versions"), F.sum("_positions").cast("bigint").alias("n_positions"))
        .where(F.col("n_versions") >= 2)
    )


def _distinct_revisions(revisions: DataFrame) -> DataFrame:
    """One row per (title, rev_id); a revision stored at several positions counts once.

    Copies of one (title, rev_id) may differ in content; the earliest
    written day among them is kept.
    """
    return revisions.groupBy("title", "rev_id").agg(
        F.min("rev_date").alias("rev_date"), F.max("rev_date").alias("_last_date")
    )


def revision_counts_per_article(revisions: DataFrame) -> DataFrame:
    """Per title: distinct revisions, first and last written day, highest id."""
    per_rev = _distinct_revisions(revisions)
    return per_rev.groupBy("title").agg(
        F.count(F.lit(1)).alias("n_revisions"),
        F.min("rev_date").alias("first_rev_date"),
        F.max("_last_date").alias("last_rev_date"),
        F.max("rev_id").alias("max_rev_id"),
    )


def daily_edit_counts(revisions: DataFrame) -> DataFrame:
    """Per written day: distinct revisions (title, rev_id) and distinct titles."""
    per_day = (
        revisions.where(F.col("rev_date").isNotNull())
        .select("title", "rev_id", "rev_date")
        .distinct()
    )
    titles = per_day.groupBy("rev_date", "title").agg(F.count(F.lit(1)).alias("_n"))
    return titles.groupBy("rev_date").agg(
        F.sum("_n").cast("bigint").alias("n_revisions"), F.count(F.lit(1)).alias("n_titles")
    )


def article_creation_by_month(revisions: DataFrame) -> DataFrame:
    """Articles counted by the month of their first dated revision."""
    first = revisions.where(F.col("rev_date").isNotNull()).groupBy("title").agg(
        F.min("rev_date").alias("_first")
    )
    return first.groupBy(F.trunc("_first", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_created")
    )
