"""Articles that the same pages link to: the k most similar sets of linkers for each article."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators.graph import clean_edge_list, explode_links
from linkrank.operators.ordering import with_position
from linkrank.session import fresh_path, shuffle_partitions
from linkrank.sources.folders import stored

#: Links of one page that meet in one task; longer lists are split.
PART_LINKS = 256


def _numbered(links: DataFrame, min_shared: int) -> DataFrame:
    """id, dst, n: the articles with enough linkers, numbered in the order of their titles; n counts the linkers."""
    counts = links.groupBy("dst").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_shared)
    return with_position(counts, [F.asc("dst")]).select(F.col("pos").alias("id"), "dst", "n")


def _met(links: DataFrame, numbered: DataFrame) -> DataFrame:
    """a, a_n, b, b_n: every two articles that one page links to, once for each such page, with a before b.

    Each page's list is cut into parts, and every two parts meet in a row of
    their own, so a long list is spread over many tasks.
    """
    article = F.struct("id", "n")
    lists = links.join(numbered, "dst").groupBy("src").agg(F.sort_array(F.collect_list(article)).alias("ids")).where(F.size("ids") > 1)
    starts = F.sequence(F.lit(1), F.size("ids"), F.lit(PART_LINKS))
    parts = lists.select(F.transform(starts, lambda at: F.slice("ids", at, PART_LINKS)).alias("parts"))
    first = parts.select("parts", F.posexplode("parts").alias("at", "left"))
    both = first.select("left", F.explode(F.slice("parts", F.col("at") + 1, F.size("parts"))).alias("right"))
    spread = both.repartition(shuffle_partitions(links.sparkSession), "left", "right")
    pairs = spread.select(F.explode("left").alias("a"), "right").select("a", F.explode("right").alias("b"))
    return pairs.where("a.id < b.id").select(F.col("a.id").alias("a"), F.col("a.n").alias("a_n"), F.col("b.id").alias("b"), F.col("b.n").alias("b_n"))


def _score(shared: Column, n: Column, other_n: Column) -> Column:
    return shared / (n + other_n - shared)


def related_pages(snapshot: DataFrame, k: int = 10, min_shared: int = 2) -> DataFrame:
    """title, pos, related, n_shared, score: for each article the k that most of the same pages link to.

    The score is the number of pages that link to both, over those that link
    to either; an article needs ``min_shared`` common linkers to be related.
    Equal scores are ordered by title.

    Pairs are counted where they meet, in the link list of a page, and as
    numbers instead of titles, so only sums of short rows are shuffled.
    """
    if k < 1 or min_shared < 1:
        raise ValueError("k and min_shared must be at least 1")
    folder = fresh_path(snapshot.sparkSession, "related")
    pages = stored(snapshot.select("title", "links"), f"{folder}/pages")
    titles = pages.select(F.col("title").alias("dst"))
    links = stored(clean_edge_list(explode_links(pages)).join(titles, "dst", "left_semi").select("src", "dst"), f"{folder}/links")
    numbered = stored(_numbered(links, min_shared), f"{folder}/articles")
    shared = _met(links, numbered).groupBy("a", "a_n", "b", "b_n").agg(F.count(F.lit(1)).alias("n_shared")).where(F.col("n_shared") >= min_shared)
    scored = shared.select("a", "b", "n_shared", _score(F.col("n_shared"), F.col("a_n"), F.col("b_n")).alias("score"))
    way = lambda one, other: F.struct(F.col(one).alias("id"), F.col(other).alias("other"), "n_shared", "score")
    # Each task keeps its own best k of an article before the rows are shuffled.
    best = Window.partitionBy("id").orderBy(F.desc("score"), "other")
    top = scored.select(F.inline(F.array(way("a", "b"), way("b", "a")))).withColumn("pos", F.row_number().over(best)).where(F.col("pos") <= k)
    named = top.join(numbered.select("id", F.col("dst").alias("title")), "id").join(numbered.select(F.col("id").alias("other"), F.col("dst").alias("related")), "other")
    return named.select("title", F.col("pos").cast("bigint").alias("pos"), "related", "n_shared", "score")
