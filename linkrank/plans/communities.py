"""Page communities: groups of pages that are linked more densely inside than to the rest of the wiki.

A grouping is scored by its modularity: the share of links inside the
communities, less the share that the pages' link counts alone would give.
Single pages move to the neighbouring community that raises the score
most; then whole communities do, which merges them; and both again, while
the score still grows.  Moves of one round are made at the same time, so
each round's grouping is scored as a whole, and one that scores lower than
the best so far is given up.  The score therefore never falls.

Each round is one join of the links with the communities of their ends.
Links are read from storage for it and not partitioned ahead by page, so
adaptive execution can split a page that a large share of all links lead
to.  Which pages may move in a round depends on their titles alone, and all
sums are of whole numbers, so the same links always give the same groups.

Titles become numbers before the search and titles again after it, so that
the many joins in between move little.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import clean_edge_list, explode_links
from linkrank.operators.ordering import with_position
from linkrank.sources.folders import stored

#: One title in so many may move in a round: if all did, neighbours would keep swapping places.
MOVING = 3
#: Rounds of moves in a row; they end early once every title had its turn and each round added less than LITTLE of the score.
MOST_ROUNDS, LITTLE = 12, 0.01
#: How often turns are dealt in so many rounds.
DEALS = -(-MOST_ROUNDS // MOVING)
#: The search ends once moves of pages and of communities together add less than this share of the score.
ENOUGH = 0.005
#: Smaller gains are rounding errors.
LEAST_GAIN = 1e-9


def _numbered(links: DataFrame) -> DataFrame:
    """number, title of every page in ``links``; numbers are in the order of the titles.

    The rest of a number by ``MOVING ** DEALS`` holds the page's turn in each
    deal as a digit; turns depend on the title alone.
    """
    titles = links.select(F.explode(F.array("src", "dst")).alias("title")).distinct()
    number = F.col("pos") * MOVING**DEALS
    for deal in range(DEALS):
        number = number + F.pmod(F.xxhash64("title", F.lit(deal)), F.lit(MOVING)) * MOVING**deal
    return with_position(titles, [F.asc("title")]).select(number.alias("number"), "title")


def _has_turn(number: str, k: int) -> Column:
    """Whether a page may move in round k; turns are dealt anew once everyone had one."""
    return F.expr(f"{number} div {MOVING ** ((k - 1) // MOVING)} % {MOVING}") == k % MOVING


def linked_pairs(links: DataFrame) -> DataFrame:
    """title, to, n (1): every two pages with a link (src, dst) between them, once in each direction."""
    ways = F.array(F.struct(F.col("src").alias("title"), F.col("dst").alias("to")), F.struct(F.col("dst").alias("title"), F.col("src").alias("to")))
    return links.select(F.inline(ways)).distinct().withColumn("n", F.lit(1).cast("bigint"))


def _choices(groups: DataFrame, links: DataFrame, ends: int) -> DataFrame:
    """title, degree, community, total, inside, better for every row of ``groups`` (title, degree, community).

    ``total`` sums the degrees in the title's community, ``inside`` counts
    its links to it, and ``better`` is the neighbouring community where the
    title alone would add most to the score, or null.
    """
    totals = groups.groupBy("community").agg(F.sum("degree").alias("total"))
    placed = groups.join(totals, "community")
    near = links.join(placed.select(F.col("title").alias("to"), "community", "total"), "to")
    columns = ["title", "degree", "community", "total", "n", "own"]
    ways = near.withColumn("own", F.lit(0)).select(*columns).unionByName(
        placed.withColumns({"n": F.lit(0).cast("bigint"), "own": F.lit(1)}).select(*columns)
    )
    summed = ways.groupBy("title", "degree", "community", "total").agg(F.sum("n").alias("n"), F.max("own").alias("own"))
    others = F.col("total") - F.col("own") * F.col("degree")
    gains = summed.withColumn("gain", F.col("n") - F.col("degree") * (others / F.lit(float(ends))))
    best = gains.groupBy("title", "degree").agg(
        F.max(F.when(F.col("own") == 1, F.struct("community", "total", "n", "gain"))).alias("now"),
        F.min(F.struct((-F.col("gain")).alias("cost"), "community")).alias("best"),
    )
    return best.select(
        "title",
        "degree",
        "now.community",
        "now.total",
        F.col("now.n").alias("inside"),
        F.when(-F.col("best.cost") > F.col("now.gain") + LEAST_GAIN, F.col("best.community")).alias("better"),
    )


def _score(choices: DataFrame, hidden: int, ends: int) -> float:
    """The modularity of a grouping; ``hidden`` link ends lie inside its titles, which may be whole communities."""
    # Over a community's titles, degree times total adds up to the square of the total.
    squares = F.sum(F.col("degree").cast("decimal(19,0)") * F.col("total").cast("decimal(19,0)"))
    inside, square = choices.agg(F.sum("inside"), squares).first()
    return (inside + hidden) / ends - float(square) / ends**2


def _moved(groups: DataFrame, links: DataFrame, hidden: int, ends: int, path: str) -> tuple[DataFrame, float]:
    """The best grouping (as from ``_choices``) that rounds of moves reach from ``groups``, and its score."""
    best = stored(_choices(groups, links, ends), f"{path}/round=0")
    score, calm, k = _score(best, hidden, ends), 0, 0
    while calm < MOVING and k < MOST_ROUNDS:
        k += 1
        community = F.when(_has_turn("title", k), F.coalesce("better", "community")).otherwise(F.col("community"))
        tried = stored(_choices(best.select("title", "degree", community.alias("community")), links, ends), f"{path}/round={k}")
        reached = _score(tried, hidden, ends)
        calm = calm + 1 if reached - score < LITTLE * abs(score) else 0
        if reached > score:
            best, score = tried, reached
    return best, score


def _with_degrees(links: DataFrame, degrees: DataFrame, path: str) -> DataFrame:
    return stored(links.join(degrees.select("title", "degree"), "title").select("title", "degree", "to", "n"), path)


def page_communities(snapshot: DataFrame, path: str) -> DataFrame:
    """title, community, n_pages for every title that links to another one or is linked by one.

    A community is named by its smallest title, and lies within one
    connected part of the graph.  Links count once whatever their number
    and direction.  Intermediate tables go below ``path``, which must be new.
    """
    edges = stored(clean_edge_list(explode_links(snapshot)), f"{path}/edges")
    numbers = stored(_numbered(edges), f"{path}/numbers")
    edges = edges.join(numbers.toDF("a", "src"), "src").join(numbers.toDF("b", "dst"), "dst").select(F.col("a").alias("src"), F.col("b").alias("dst"))
    pairs = stored(linked_pairs(edges), f"{path}/pairs")
    ends = pairs.count()
    groups = stored(pairs.groupBy("title").agg(F.sum("n").alias("degree")).withColumn("community", F.col("title")), f"{path}/titles")
    links = _with_degrees(pairs, groups, f"{path}/links")
    score, gain, phase = 0.0, float(ends), 0
    while gain > ENOUGH * abs(score):
        folder = f"{path}/phase={phase}"
        pages, _ = _moved(groups, links, 0, ends, f"{folder}/pages")
        names = pages.select("title", "community")
        merged = (
            pairs.join(names, "title")
            .join(names.toDF("to", "other"), "to")
            .where(F.col("community") != F.col("other"))
            .groupBy(F.col("community").alias("title"), F.col("other").alias("to"))
            .agg(F.sum("n").alias("n"))
        )
        nodes = pages.select(F.col("community").alias("title"), F.col("total").alias("degree"), "community").distinct()
        hidden = pages.agg(F.sum("inside")).first()[0]
        wholes, reached = _moved(nodes, _with_degrees(merged, nodes, f"{folder}/links"), hidden, ends, f"{folder}/wholes")
        joined = pages.select("title", "degree", F.col("community").alias("part")).join(wholes.select(F.col("title").alias("part"), "community"), "part")
        groups = stored(joined.select("title", "degree", "community"), f"{folder}/groups")
        gain, score, phase = reached - score, reached, phase + 1
    sizes = groups.groupBy("community").agg(F.min("title").alias("name"), F.count(F.lit(1)).alias("n_pages"))
    named = sizes.join(numbers.toDF("name", "first"), "name").select("community", "first", "n_pages")
    found = groups.select(F.col("title").alias("number"), "community").join(named, "community").join(numbers, "number")
    return found.select("title", F.col("first").alias("community"), "n_pages")
