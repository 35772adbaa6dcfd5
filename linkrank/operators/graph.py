"""Link-graph operators: edges from snapshots, cleaning, degrees and views.

Edges are a flat (src, dst) table, so no page's links ever have to be
gathered into one row or one task.  Counting per target always aggregates
in two levels, (dst, src) first, so a hub that receives a large share of
all links is absorbed by map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.text import without_self
from linkrank.functions.unicode import fold


def explode_links(snapshot: DataFrame) -> DataFrame:
    """One (src, dst) row per link mention of each snapshot row; repeats and self-links kept."""
    return snapshot.select(F.col("title").alias("src"), F.explode("links").alias("dst"))


def drop_self_loops(edges: DataFrame) -> DataFrame:
    """Remove edges with a null end and links from a page to itself."""
    return edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))


def distinct_links(edges: DataFrame) -> DataFrame:
    """Collapse repeated edges to one, giving a simple graph."""
    return edges.select("src", "dst").distinct()


def clean_edge_list(edges: DataFrame) -> DataFrame:
    """No null ends, no self-links, no repeated edges."""
    return distinct_links(drop_self_loops(edges))


def initial_ranks(edges: DataFrame) -> DataFrame:
    """Rank 1.0 for every page with at least one out-link left after cleaning."""
    return (
        drop_self_loops(edges)
        .select(F.col("src").alias("title"))
        .distinct()
        .select("title", F.lit(1.0).alias("rank"))
    )


def in_links(edges: DataFrame) -> DataFrame:
    """Invert the graph: one row per edge, keyed by target, with its source's out-degree.

    Repeated edges stay separate rows and each counts in the degree.
    """
    kept = drop_self_loops(edges).select("src", "dst")
    degree = kept.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))
    return kept.join(degree, "src").select("dst", "src", "out_degree")


def out_degrees(snapshot: DataFrame, distinct: bool = False) -> DataFrame:
    """Non-self links per snapshot article, repeats counted unless ``distinct``.

    Computed from each row's own link list, so it needs no shuffle.
    """
    links = without_self(F.col("links"), F.col("title"))
    if distinct:
        links = F.array_distinct(links)
    return snapshot.select("title", F.coalesce(F.size(links), F.lit(0)).cast("bigint").alias("out_degree"))


def adjacency_lists(snapshot: DataFrame) -> DataFrame:
    """One row per article with a non-self link: src and its sorted distinct targets.

    Strings sort in UTF-8 byte order.  Each list comes from one snapshot
    row, so it is built in place without collecting anything across rows.
    """
    targets = F.array_sort(F.array_distinct(without_self(F.col("links"), F.col("title"))))
    return snapshot.select(F.col("title").alias("src"), targets.alias("targets")).where(
        F.size("targets") > 0
    )


def node_table(snapshot: DataFrame) -> DataFrame:
    """Per title of the latest graph: is_article, distinct out-edges, out-mentions, has_in.

    Built as one union and one aggregation so that every graph report
    reads the snapshot once and never joins two wide tables.
    """
    edges = drop_self_loops(explode_links(snapshot))
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("m"))
    out = pairs.groupBy("src").agg(
        F.count(F.lit(1)).alias("n_out"), F.sum("m").alias("n_out_mentions")
    )
    zero = F.lit(0).cast("bigint")
    parts = [
        snapshot.select(
            "title",
            F.lit(True).alias("is_article"),
            zero.alias("n_out"),
            zero.alias("n_out_mentions"),
            F.lit(False).alias("has_in"),
        ),
        out.select(
            F.col("src").alias("title"),
            F.lit(False).alias("is_article"),
            "n_out",
            "n_out_mentions",
            F.lit(False).alias("has_in"),
        ),
        pairs.select(
            F.col("dst").alias("title"),
            F.lit(False).alias("is_article"),
            zero.alias("n_out"),
            zero.alias("n_out_mentions"),
            F.lit(True).alias("has_in"),
        ),
    ]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return union.groupBy("title").agg(
        F.max("is_article").alias("is_article"),
        F.sum("n_out").alias("n_out"),
        F.sum("n_out_mentions").alias("n_out_mentions"),
        F.max("has_in").alias("has_in"),
    )


def boundary_pages(snapshot: DataFrame) -> DataFrame:
    """Pages with out-links only ('source') or in-links only ('sink', red links included)."""
    nodes = node_table(snapshot)
    role = F.when((F.col("n_out") > 0) & ~F.col("has_in"), F.lit("source")).when(
        (F.col("n_out") == 0) & F.col("has_in"), F.lit("sink")
    )
    return nodes.select("title", role.alias("role")).where(F.col("role").isNotNull())


def graph_summary(snapshot: DataFrame) -> DataFrame:
    """One row of totals: pages, edges, red links, sources, sinks and isolated articles."""
    nodes = node_table(snapshot)
    article, out, has_in = F.col("is_article"), F.col("n_out") > 0, F.col("has_in")
    return nodes.agg(
        F.count_if(article).alias("n_articles"),
        F.count(F.lit(1)).alias("n_nodes"),
        F.coalesce(F.sum("n_out"), F.lit(0)).cast("bigint").alias("n_edges"),
        F.coalesce(F.sum("n_out_mentions"), F.lit(0)).cast("bigint").alias("n_mentions"),
        F.count_if(has_in & ~article).alias("n_red_links"),
        F.count_if(out & ~has_in).alias("n_sources"),
        F.count_if(~out & has_in).alias("n_sinks"),
        F.count_if(article & ~out & ~has_in).alias("n_isolated"),
    )


def in_degree_counts(snapshot: DataFrame) -> DataFrame:
    """Per distinct non-self target: distinct linking titles, mentions, and whether it is an article."""
    edges = drop_self_loops(explode_links(snapshot))
    pairs = edges.groupBy("dst", "src").agg(F.count(F.lit(1)).alias("m"))
    per_target = pairs.groupBy("dst").agg(
        F.count(F.lit(1)).alias("n_sources"), F.sum("m").alias("n_mentions")
    )
    articles = snapshot.select(F.col("title").alias("dst"), F.lit(True).alias("_article"))
    return per_target.join(articles, "dst", "left").select(
        F.col("dst").alias("title"),
        "n_sources",
        "n_mentions",
        F.coalesce(F.col("_article"), F.lit(False)).alias("is_article"),
    )


def red_links(snapshot: DataFrame) -> DataFrame:
    """Targets with no article of their own, with linking titles and mentions."""
    counts = in_degree_counts(snapshot)
    return counts.where(~F.col("is_article")).select("title", "n_sources", "n_mentions")


def dangling_articles(snapshot: DataFrame) -> DataFrame:
    """Articles whose links are all self-links, or none."""
    return snapshot.where(F.size(without_self(F.col("links"), F.col("title"))) == 0).select(
        "title", "rev_id", F.size("links").cast("bigint").alias("n_self_links")
    )


def reciprocal_links(snapshot: DataFrame) -> DataFrame:
    """Unordered pairs of articles linking each other; title_a < title_b in byte order."""
    edges = clean_edge_list(explode_links(snapshot))
    forward = edges.where(F.col("src") < F.col("dst")).select(
        F.col("src").alias("title_a"), F.col("dst").alias("title_b")
    )
    backward = edges.where(F.col("src") > F.col("dst")).select(
        F.col("dst").alias("title_a"), F.col("src").alias("title_b")
    )
    return forward.join(backward, ["title_a", "title_b"], "left_semi")


def out_degree_histogram(snapshot: DataFrame) -> DataFrame:
    """Articles per distinct out-degree (articles without links at 0)."""
    return (
        out_degrees(snapshot, distinct=True)
        .groupBy("out_degree")
        .agg(F.count(F.lit(1)).alias("n_articles"))
    )


def in_degree_histogram(snapshot: DataFrame) -> DataFrame:
    """Targets per number of distinct linking articles."""
    return (
        in_degree_counts(snapshot)
        .groupBy(F.col("n_sources").alias("in_degree"))
        .agg(F.count(F.lit(1)).alias("n_titles"))
    )


def link_stats(snapshot: DataFrame) -> DataFrame:
    """Article, link and self-link totals of a snapshot, in one pass."""
    n_links = F.size("links")
    n_other = F.size(without_self(F.col("links"), F.col("title")))
    return snapshot.agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.count_if(n_links > 0).alias("n_with_links"),
        F.count_if(n_links == 0).alias("n_without_links"),
        F.coalesce(F.sum(n_other), F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce(F.sum(n_links - n_other), F.lit(0)).cast("bigint").alias("n_self_links"),
    )


def top_linkers(snapshot: DataFrame, k: int = 20) -> DataFrame:
    """The k articles with the most distinct outgoing links; ties by title."""
    from linkrank.operators.ordering import top_k

    return top_k(out_degrees(snapshot, distinct=True), k, [F.desc("out_degree"), F.asc("title")])


def case_variant_titles(snapshot: DataFrame) -> DataFrame:
    """Titles that differ only in letter case or Unicode form from another title.

    Titles are snapshot titles and link targets.  Folding needs Unicode
    normalisation, which Spark lacks, so it runs as an Arrow-batched UDF on
    the distinct titles only.  Groups are counted by aggregation, not
    collected.
    """
    mentions = (
        drop_self_loops(explode_links(snapshot))
        .groupBy(F.col("dst").alias("title"))
        .agg(F.count(F.lit(1)).alias("n_mentions"))
    )
    articles = snapshot.select("title", F.lit(True).alias("is_article"))
    titles = (
        articles.join(mentions, "title", "full")
        .select(
            "title",
            F.coalesce(F.col("is_article"), F.lit(False)).alias("is_article"),
            F.coalesce(F.col("n_mentions"), F.lit(0)).cast("bigint").alias("n_mentions"),
        )
        .withColumn("folded", fold(F.col("title")))
    )
    shared = titles.groupBy("folded").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    return titles.join(shared.select("folded"), "folded", "left_semi").select(
        "folded", "title", "is_article", "n_mentions"
    )


def title_redirects(snapshot: DataFrame) -> DataFrame:
    """title, article, n_articles: each spelling without an article with the articles it folds to.

    n_articles counts the articles of that folded form; a merge is clear
    only where it is 1.
    """
    variants = case_variant_titles(snapshot).select("folded", "title", "is_article")
    articles = variants.where("is_article").select("folded", F.col("title").alias("article"))
    counts = articles.groupBy("folded").agg(F.count(F.lit(1)).alias("n_articles"))
    spellings = variants.where(~F.col("is_article")).select("folded", "title")
    return spellings.join(counts, "folded").join(articles, "folded").select("title", "article", "n_articles")
