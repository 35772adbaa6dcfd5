"""Link circles: articles that reach each other by links (strongly connected components)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import clean_edge_list, explode_links
from linkrank.operators.ordering import with_position
from linkrank.sources.folders import stored

#: Rounds of a search after which their results are merged into one folder.
MERGE_EVERY = 8


def both_ways(links: DataFrame) -> DataFrame:
    """at, to, back: each link as a step along it and as one back."""
    steps = F.array(
        F.struct(F.col("src").alias("at"), F.col("dst").alias("to"), F.lit(False).alias("back")),
        F.struct(F.col("dst").alias("at"), F.col("src").alias("to"), F.lit(True).alias("back")),
    )
    return links.select(F.inline(steps))


def reached(start: DataFrame, steps: DataFrame, path: str) -> DataFrame:
    """title, back: all that can be reached from ``start`` (same columns), which is included.

    Each round follows only the steps from what the round before found.
    What was found earlier grows with the rounds, so it is never broadcast.
    """
    spark = start.sparkSession
    newest, rounds, folders = stored(start, f"{path}/round=0"), 0, [f"{path}/round=0"]
    seen = newest
    while not newest.isEmpty():
        rounds += 1
        ahead = newest.withColumnRenamed("title", "at").join(steps, ["at", "back"]).select(F.col("to").alias("title"), "back").distinct()
        newest = stored(ahead.join(seen.hint("merge"), ["title", "back"], "left_anti"), f"{path}/round={rounds}")
        folders.append(f"{path}/round={rounds}")
        if len(folders) > MERGE_EVERY:
            stored(spark.read.schema(start.schema).parquet(*folders), f"{path}/until={rounds}")
            folders = [f"{path}/until={rounds}"]
        seen = spark.read.schema(start.schema).parquet(*folders)
    return seen


def _circles(titles: DataFrame, links: DataFrame, path: str) -> DataFrame:
    """title, circle for every title.

    Articles are held in parts that no circle crosses; at first all are in
    one.  In each phase, an article without links in or out within its part
    is a circle by itself.  Every other part searches both ways from its
    best linked article: what both searches find is that article's circle,
    and the rest falls into new parts by which of them found it.
    """
    found, phase = [], 0
    waiting = stored(titles.select("title", F.lit(0).cast("bigint").alias("part")), f"{path}/phase=0/waiting")
    while not waiting.isEmpty():
        folder = f"{path}/phase={phase}"
        src, dst = waiting.toDF("src", "part"), waiting.toDF("dst", "part")
        links = stored(links.select("src", "dst").join(src, "src").join(dst, ["dst", "part"]), f"{folder}/links")
        out = links.groupBy(F.col("src").alias("title"), "part").agg(F.count(F.lit(1)).alias("n_out"))
        into = links.groupBy(F.col("dst").alias("title")).agg(F.count(F.lit(1)).alias("n_in"))
        linked = stored(out.join(into, "title").select("title", "part", F.least("n_in", "n_out").alias("n")), f"{folder}/linked")
        alone = waiting.join(linked, "title", "left_anti").select("title", F.col("title").alias("circle"))
        found.append(stored(alone, f"{folder}/alone"))
        first = linked.groupBy("part").agg(F.max(F.struct("n", "title"))["title"].alias("title"))
        start = first.select("title", F.explode(F.array(F.lit(False), F.lit(True))).alias("back"))
        marks = reached(start, both_ways(links), f"{folder}/search").groupBy("title").agg(
            F.bool_or(~F.col("back")).alias("ahead"), F.bool_or("back").alias("behind")
        )
        no = F.lit(False)
        marked = stored(
            linked.join(marks, "title", "left").select("title", "part", F.coalesce("ahead", no).alias("ahead"), F.coalesce("behind", no).alias("behind")),
            f"{folder}/marked",
        )
        closed = marked.where("ahead and behind")
        names = closed.groupBy("part").agg(F.min("title").alias("circle"))
        found.append(stored(closed.join(names, "part").select("title", "circle"), f"{folder}/circles"))
        # Should two parts get one number, they are searched as one, which changes no circle.
        rest = marked.where("not (ahead and behind)").select("title", F.xxhash64("part", "ahead", "behind").alias("part"))
        phase += 1
        waiting = stored(rest, f"{path}/phase={phase}/waiting")
    if not found:
        return titles.select("title", F.col("title").alias("circle"))
    every = found[0]
    for part in found[1:]:
        every = every.unionByName(part)
    return every


def link_circles(snapshot: DataFrame, path: str) -> DataFrame:
    """title, circle, n_articles, region for every article of ``snapshot``.

    ``circle`` is the smallest title that the article reaches and that
    reaches it.  The largest circle (of equally large ones, the first by
    name) is the core; region tells whether an article is in it ('core'),
    reaches it ('in'), is reached from it ('out') or neither ('other').
    The searches know articles by their number in the order of titles.
    Intermediate tables go below ``path``, which must be new.
    """
    names = stored(with_position(snapshot.select("title"), [F.asc("title")]), f"{path}/names")
    titles = names.select(F.col("pos").alias("title"))
    links = clean_edge_list(explode_links(snapshot)).join(names.toDF("a", "src"), "src").join(names.toDF("b", "dst"), "dst")
    links = stored(links.select(F.col("a").alias("src"), F.col("b").alias("dst")), f"{path}/links")
    circles = stored(_circles(titles, links, path), f"{path}/circles")
    sizes = circles.groupBy("circle").agg(F.count(F.lit(1)).alias("n_articles"))
    core = sizes.orderBy(F.desc("n_articles"), "circle").limit(1).select("circle")
    # The search starts from one article of the core, which reaches all others of it.
    start = core.select(F.col("circle").alias("title"), F.explode(F.array(F.lit(False), F.lit(True))).alias("back"))
    marks = reached(start, both_ways(links), f"{path}/regions").groupBy("title").agg(
        F.bool_or(~F.col("back")).alias("ahead"), F.bool_or("back").alias("behind")
    )
    region = F.when(F.col("ahead") & F.col("behind"), "core").when(F.col("behind"), "in").when(F.col("ahead"), "out").otherwise("other")
    found = circles.join(sizes, "circle").join(marks, "title", "left").select("title", "circle", "n_articles", region.alias("region"))
    named = found.join(names.toDF("title", "article"), "title").join(names.toDF("circle", "first"), "circle")
    return named.select(F.col("article").alias("title"), F.col("first").alias("circle"), "n_articles", "region")
