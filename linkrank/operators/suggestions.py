"""The table behind a search box: the best articles for every beginning of a title."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.unicode import fold
from linkrank.operators.ordering import top_k_per_group


def search_suggestions(snapshot: DataFrame, ranks: DataFrame, k: int = 10) -> DataFrame:
    """prefix, pos, title, rank: the k highest-ranked articles whose folded title begins with each prefix.

    Ranks that agree to nine decimals are ordered by title, and articles
    without a rank come last.  Prefixes such as a common first letter match
    very many titles; their candidates are first cut to k in each of many slices.
    """
    articles = snapshot.select("title").join(ranks.select("title", "rank"), "title", "left").select("title", "rank", fold(F.col("title")).alias("folded"))
    lengths = F.sequence(F.lit(1), F.length("folded"))
    beginnings = articles.where(F.length("folded") > 0).select("title", "rank", "folded", F.explode(lengths).alias("length"))
    matches = beginnings.select(F.expr("left(folded, length)").alias("prefix"), "title", "rank")
    order = [F.desc_nulls_last(F.round("rank", 9)), F.asc("title")]
    return top_k_per_group(matches, "prefix", k, order).select("prefix", "pos", "title", "rank")
