"""Graph views of the golden dump's latest snapshot."""

from __future__ import annotations

from pyspark.sql import functions as F

from linkrank.functions.shards import alpha_shard
from linkrank.operators import graph
from linkrank.operators.revisions import latest_revisions, parse_revisions
from tests.fixtures import as_map, golden_records


def _snapshot(spark):
    return latest_revisions(parse_revisions(golden_records(spark), require_date=False))


def test_alpha_shards(spark):
    titles = ["A", "B", "C", "D", "E", "F", "G", "H", "z", "7", "É", "'q"]
    df = spark.createDataFrame([(t,) for t in titles], "title string")
    got = as_map(df.select("title", alpha_shard(F.col("title"), 10).alias("shard")), value="shard")
    assert got == {"A": 0, "B": 0, "C": 0, "D": 0, "E": 1, "F": 1, "G": 1, "H": 2, "z": 8, "7": 9, "É": 9, "'q": 9}


def test_boundary_pages(spark):
    got = as_map(graph.boundary_pages(_snapshot(spark)), value="role")
    assert got == {"D": "source", "H": "source", "F": "sink", "X": "sink"}


def test_out_degrees(spark):
    snap = _snapshot(spark)
    assert as_map(graph.out_degrees(snap), value="out_degree") == {
        "A": 3, "B": 2, "C": 2, "D": 1, "E": 2, "F": 0, "G": 0, "H": 1
    }
    assert as_map(graph.out_degrees(snap, distinct=True), value="out_degree")["A"] == 2


def test_link_stats(spark):
    row = graph.link_stats(_snapshot(spark)).collect()[0].asDict()
    assert row == {"n_articles": 8, "n_with_links": 7, "n_without_links": 1, "n_links": 11, "n_self_links": 2}


def test_link_stats_example(spark):
    snap = spark.createDataFrame([("A", ["B", "B", "C", "A"]), ("F", [])], "title string, links array<string>")
    row = graph.link_stats(snap).collect()[0]
    assert tuple(row) == (2, 1, 1, 3, 1)


def test_graph_summary(spark):
    row = graph.graph_summary(_snapshot(spark)).collect()[0].asDict()
    # Nodes A-H and X; distinct edges A>B A>C B>C B>X C>A C>F D>E E>C E>F H>A.
    assert row == {
        "n_articles": 8, "n_nodes": 9, "n_edges": 10, "n_mentions": 11, "n_red_links": 1,
        "n_sources": 2, "n_sinks": 2, "n_isolated": 1,
    }


def test_in_degree_counts_and_red_links(spark):
    snap = _snapshot(spark)
    rows = {r.title: (r.n_sources, r.n_mentions, r.is_article) for r in graph.in_degree_counts(snap).collect()}
    assert rows["A"] == (2, 2, True)
    assert rows["B"] == (1, 2, True)
    assert rows["X"] == (1, 1, False)
    assert [tuple(r) for r in graph.red_links(snap).collect()] == [("X", 1, 1)]


def test_adjacency_reciprocal_and_dangling(spark):
    snap = _snapshot(spark)
    adj = {r.src: list(r.targets) for r in graph.adjacency_lists(snap).collect()}
    assert adj["A"] == ["B", "C"] and "F" not in adj and "G" not in adj
    assert sorted(tuple(r) for r in graph.reciprocal_links(snap).collect()) == [("A", "C")]
    dangling = {r.title: r.n_self_links for r in graph.dangling_articles(snap).collect()}
    assert dangling == {"F": 0, "G": 1}


def test_case_variant_titles(spark):
    snap = spark.createDataFrame(
        [("Éa", ["éa", "ÉA", "Other"]), ("Other", ["OTHER"]), ("OTHER", [])],
        "title string, links array<string>",
    )
    rows = {r.title: (r.folded, r.is_article, r.n_mentions) for r in graph.case_variant_titles(snap).collect()}
    assert rows == {
        "Éa": ("éa", True, 0),
        "éa": ("éa", False, 1),
        "ÉA": ("éa", False, 1),
        "Other": ("other", True, 1),
        "OTHER": ("other", True, 1),
    }


def test_clean_edges_initial_ranks_and_in_links(spark):
    edges = spark.createDataFrame(
        [("a", "b"), ("a", "b"), ("a", "a"), (None, "b"), ("b", None), ("b", "c"), ("a", "c")],
        "src string, dst string",
    )
    assert sorted(tuple(r) for r in graph.clean_edge_list(edges).collect()) == [("a", "b"), ("a", "c"), ("b", "c")]
    assert as_map(graph.initial_ranks(edges)) == {"a": 1.0, "b": 1.0}
    inv = sorted(tuple(r) for r in graph.in_links(edges).collect())
    assert inv == [("b", "a", 3), ("b", "a", 3), ("c", "a", 3), ("c", "b", 1)]
