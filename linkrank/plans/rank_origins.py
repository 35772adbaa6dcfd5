"""Where one page's rank comes from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.rank import DAMPING, OFFSET, iterate_ranks, rank_graph
from linkrank.sources.folders import stored


def explain_rank(edges: DataFrame, page: str, iterations: int, path: str) -> DataFrame:
    """origin, amount, direct: what each page adds to the rank of ``page`` under the 'drop' rule.

    Rank enters as the starting 1.0 of each page with links and as the
    offset that a ranked page gets in each round; all else is passed on.  So
    going back from ``page`` along the links, round by round, tells which
    share of what was on each page then has arrived: ``amount`` adds up what
    had entered there.  ``direct`` is what came over the page's own link in
    the last round.  Amounts sum to the rank, and so do the offset and all
    direct.  A page without a rank gives no rows.

    Each step back reads the links of the pages found so far; intermediate
    tables go below ``path``, which must be new.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    spark = edges.sparkSession
    graph = stored(rank_graph(edges, distinct=True), f"{path}/graph")
    run = iterate_ranks(graph, iterations, "drop", save_every=1, state_dir=f"{path}/rounds")
    share = stored(spark.createDataFrame([(page, 1.0)], "title string, share double"), f"{path}/share=0")
    parts = []
    for back in range(iterations):
        ranked = run.state(spark, iterations - back).select("title")
        parts.append(share.join(ranked, "title", "left_semi").select("title", (OFFSET * F.col("share")).alias("amount")))
        passed = graph.join(share.select(F.col("title").alias("dst"), "share"), "dst")
        before = passed.groupBy(F.col("src").alias("title")).agg(F.sum(DAMPING * F.col("share") / F.col("out_degree")).alias("share"))
        share = stored(before, f"{path}/share={back + 1}")
    entered = share.select("title", F.col("share").alias("amount"))
    for part in parts:
        entered = entered.unionByName(part)
    amounts = entered.groupBy("title").agg(F.sum("amount").alias("amount"))
    last = run.state(spark, iterations - 1)
    direct = graph.where(F.col("dst") == page).join(last.withColumnRenamed("title", "src"), "src")
    direct = direct.select(F.col("src").alias("title"), (DAMPING * F.col("rank") / F.col("out_degree")).alias("direct"))
    return amounts.join(direct, "title", "left").select(F.col("title").alias("origin"), "amount", F.coalesce("direct", F.lit(0.0)).alias("direct"))
