"""Physical plans keep the shape the design relies on."""

from __future__ import annotations

import re

import pytest

from linkrank.operators.rank import rank_graph, rank_round
from linkrank.operators.revisions import parse_revisions
from linkrank.plans import jobs
from linkrank.sources import tables
from tests.fixtures import edges_df

PASS_THROUGH = ("InputAdapter", "Project", "Filter", "ColumnarToRow", "WholeStageCodegen", "Sort ")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges_over_cached_scans(plan: str) -> list[str]:
    """Exchanges whose input is a cached table through pass-through operators only."""
    lines = plan.splitlines()
    bad = []
    for i, line in enumerate(lines):
        if "Exchange" not in line:
            continue
        for child in lines[i + 1:]:
            if "InMemoryTableScan" in child:
                bad.append(line.strip())
                break
            if not any(op in child for op in PASS_THROUGH):
                break
    return bad


@pytest.fixture
def static_plans(spark):
    old = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("unranked", ["drop", "hold"])
def test_rank_rounds_never_reshuffle_the_graph(spark, static_plans, unranked):
    edges = edges_df(spark, [(f"p{i}", f"p{(i * 5 + 1) % 17}") for i in range(30)])
    graph = rank_graph(edges, unranked == "drop").persist()
    graph.count()
    ranks = spark.createDataFrame([(f"p{i}", 1.0) for i in range(30)], "title string, rank double")
    two = rank_round(graph, rank_round(graph, ranks, unranked), unranked)
    plan = _plan(two)
    assert _exchanges_over_cached_scans(plan) == []
    # The check does catch a shuffle of the cached graph.
    assert _exchanges_over_cached_scans(_plan(graph.repartition(3, "dst"))) != []
    assert not re.search(r"ArrowEvalPython|BatchEvalPython|CartesianProduct|BroadcastNestedLoopJoin", plan)
    # Merging can spill; the cached graph is sorted already, so only the ranks are sorted.
    assert "SortMergeJoin" in plan and "ShuffledHashJoin" not in plan
    assert not re.search(r"Sort \[[^\n]*\n[^\n]*(?:Project|Filter)?[^\n]*\n?[^\n]*InMemoryTableScan", plan)
    graph.unpersist()


def test_parsing_reads_only_the_needed_columns(spark, data_root):
    recs = tables.load_table(spark, str(data_root / "sf0.001"), "dump_records")
    plan = _plan(parse_revisions(recs, dedupe=False))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert "landed_at" not in schema and "value" in schema


@pytest.mark.parametrize(
    "name", ["graph_summary", "reciprocal_links", "in_degree_counts", "link_diff_between_dates", "duplicate_records"]
)
def test_jobs_plan_no_cartesian_products(spark, data_root, name):
    df = getattr(jobs, f"{name}_job")(spark, str(data_root / "sf0.001"))
    assert not re.search(r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", _plan(df))
