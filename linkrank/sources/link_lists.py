"""Link-list text: ``title<TAB>rev_id MAIN target target ...`` per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.shards import alpha_shard
from linkrank.functions.text import parse_int64, tokens

LINK_LIST_REASONS = ("no_tab", "empty_title", "bad_rev_id", "missing_main")


def link_list_line(snapshot: DataFrame) -> DataFrame:
    """title, line: the title, a tab, the id, a space, MAIN, then each link after one space."""
    line = F.concat(
        F.col("title"),
        F.lit("\t"),
        F.col("rev_id").cast("string"),
        F.lit(" MAIN"),
        F.when(F.size("links") > 0, F.concat(F.lit(" "), F.concat_ws(" ", "links"))).otherwise(F.lit("")),
    )
    return snapshot.select("title", line.alias("line"))


def _split(lines: DataFrame) -> DataFrame:
    has_tab = F.instr(F.col("line"), "\t") > 0
    title = F.substring_index(F.col("line"), "\t", 1)
    rest = F.substr(F.col("line"), F.instr(F.col("line"), "\t") + 1)
    toks = tokens(rest)
    rev_id = parse_int64(F.get(toks, 0))
    reason = (
        F.when(~has_tab, F.lit("no_tab"))
        .when(title == "", F.lit("empty_title"))
        .when(rev_id.isNull(), F.lit("bad_rev_id"))
        .when(F.coalesce(F.get(toks, 1) != F.lit("MAIN"), F.lit(True)), F.lit("missing_main"))
    )
    return lines.select(
        "line_no",
        "line",
        title.alias("title"),
        rev_id.alias("rev_id"),
        F.slice(toks, 3, F.greatest(F.size(toks) - 2, F.lit(0))).alias("links"),
        reason.alias("reason"),
    )


def read_link_lists(lines: DataFrame) -> DataFrame:
    """Typed rows of the accepted lines: line_no, title, rev_id, links.

    The line is split at its first tab; the rest is tokenised at any white
    space.  Expects columns line_no and line.
    """
    return _split(lines).where(F.col("reason").isNull()).select("line_no", "title", "rev_id", "links")


def link_list_rejects(lines: DataFrame) -> DataFrame:
    """Lines :func:`read_link_lists` leaves out, with the first failing check."""
    return _split(lines).where(F.col("reason").isNotNull()).select("line_no", "line", "reason")


def read_link_list_text(spark, path: str) -> DataFrame:
    """Read link-list text files into (line_no, line), numbering lines by file and position."""
    raw = spark.read.text(path)
    return raw.select(F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"))


def write_link_lists(snapshot: DataFrame, path: str) -> None:
    """Write a snapshot as link-list text lines; no header, no quoting."""
    link_list_line(snapshot).select("line").write.text(path)


def alpha_shards(snapshot: DataFrame, n: int = 10) -> DataFrame:
    """shard, title, line for each snapshot title among n alphabetical shards."""
    lines = link_list_line(snapshot)
    return lines.select(alpha_shard(F.col("title"), n).alias("shard"), "title", "line")


def write_alpha_shards(snapshot: DataFrame, path: str, n: int = 10) -> None:
    """Write one folder per shard (``shard=<k>``) holding its link-list lines."""
    alpha_shards(snapshot, n).select("shard", "line").write.partitionBy("shard").text(path)
