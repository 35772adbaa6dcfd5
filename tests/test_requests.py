"""Ranking requests: the keyed loop equals one run per request, and resuming equals running through."""

from __future__ import annotations

from pyspark.sql import functions as F

from linkrank.operators.graph import explode_links
from linkrank.operators.rank import link_ranks
from linkrank.operators.revisions import latest_revisions, parse_revisions, revisions_before
from linkrank.plans import requests
from linkrank.sources import tables


def _close(a: dict, b: dict, tol: float = 1e-9) -> bool:
    return a.keys() == b.keys() and all(abs(a[k] - b[k]) <= tol * max(1.0, abs(b[k])) for k in b)


def _one_request(records, req):
    revs = parse_revisions(records, require_date=req["cutoff"] is not None)
    if req["cutoff"] is not None:
        revs = revisions_before(revs, req["cutoff"])
    edges = explode_links(latest_revisions(revs))
    ranks = link_ranks(
        edges, int(req["iterations"]), req["unranked"], distinct=bool(req["distinct_links"]),
        damping=float(req["damping"]), offset=float(req["offset"]),
    )
    return {r.title: r.rank for r in ranks.collect()}


def test_keyed_requests_equal_separate_runs(spark, data_root, tmp_path):
    folder = str(data_root / "sf0.01")
    records, runs = tables.dump_records(spark, folder), tables.rank_runs(spark, folder)
    out = requests.run_rank_requests(records, runs, output_dir=str(tmp_path / "out")).collect()
    by_run: dict = {}
    for r in out:
        by_run.setdefault(r.run_id, {})[r.title] = r.rank
    for req in runs.collect():
        assert _close(by_run.get(req["run_id"], {}), _one_request(records, req)), req["run_id"]
    written = spark.read.parquet(str(tmp_path / "out" / "ranks")).groupBy("run_id").count().collect()
    assert {r.run_id: r["count"] for r in written} == {k: len(v) for k, v in by_run.items()}
    saved = spark.read.parquet(str(tmp_path / "out" / "checkpoints")).select("iteration", "run_id").distinct()
    every = {r.run_id: (r.checkpoint_every, r.iterations) for r in runs.collect()}
    got = {(r.run_id, r.iteration) for r in saved.collect()}
    # A run whose ranks die out (an acyclic graph under 'drop') saves empty states, which hold no rows.
    want = {(rid, k) for rid, (e, n) in every.items() if rid in by_run for k in range(e, n + 1, e)}
    assert want <= got


def test_resuming_from_a_saved_round_equals_running_through(spark, data_root, tmp_path):
    folder = str(data_root / "sf0.01")
    records = tables.dump_records(spark, folder)
    runs = tables.rank_runs(spark, folder).where(F.col("run_id") == "latest-h10")
    req = runs.collect()[0]
    requests.run_rank_requests(records, runs, output_dir=str(tmp_path / "first"))
    saved = spark.read.parquet(str(tmp_path / "first" / "checkpoints")).select("run_id", "iteration", "title", "rank")
    stopped = runs.withColumn("last_complete", F.lit(5))
    resumed = requests.resume_rank_run(records, stopped, saved, "latest-h10", str(tmp_path / "again"))
    assert _close({r.title: r.rank for r in resumed.collect()}, _one_request(records, req))
    written = spark.read.parquet(str(tmp_path / "again" / "ranks" / "run_id=latest-h10")).count()
    assert written == resumed.count()


def test_resume_ignores_rounds_past_the_last_complete_one(spark, data_root):
    folder = str(data_root / "sf0.01")
    records, runs = tables.dump_records(spark, folder), tables.rank_runs(spark, folder)
    checkpoints = tables.rank_checkpoints(spark, folder)
    req = runs.where(F.col("run_id") == "asof-2007-01-01-d20").collect()[0]
    k = int(req["last_complete"])
    start = requests.saved_state(checkpoints, req["run_id"], k)
    graph_req = runs.where(F.col("run_id") == req["run_id"])
    from linkrank.operators.rank import RoundRule, iterate_ranks

    run = iterate_ranks(
        requests.run_graph(records, graph_req), int(req["iterations"]), RoundRule("unranked", "damping", "offset"),
        start=start.select(F.lit(req["run_id"]).alias("run_id"), "title", "rank"), first_round=k + 1,
        keys=["run_id"],
    )
    want = {r.title: r.rank for r in run.state(spark).collect()}
    got = {r.title: r.rank for r in requests.resume_rank_run(records, runs, checkpoints, req["run_id"]).collect()}
    assert _close(got, want)


def test_contributions_sum_to_the_next_round(spark, data_root):
    folder = str(data_root / "sf0.01")
    records, runs = tables.dump_records(spark, folder), tables.rank_runs(spark, folder)
    checkpoints = tables.rank_checkpoints(spark, folder)
    req = runs.where(F.col("last_complete").isNotNull()).orderBy("run_id").collect()[0]
    k = int(req["last_complete"])
    nxt = {r.title: r.rank for r in requests.run_next_round(records, runs, checkpoints, req["run_id"], k).collect()}
    contribs = requests.run_contributions(records, runs, checkpoints, req["run_id"], k, req["unranked"])
    sums = {r.dst: r.s for r in contribs.groupBy("dst").agg(F.sum("contrib").alias("s")).collect()}
    assert _close(nxt, {t: float(req["offset"]) + float(req["damping"]) * s for t, s in sums.items()})


def test_runs_that_differ_in_rounds_alone_share_a_graph(spark, monkeypatch):
    lines = [f"REVISION 1 {k} {title} 2007-01-01T00:00:00Z user 1\nCATEGORY \nIMAGE \nMAIN {to}" for k, (title, to) in enumerate(["AB", "BA"])]
    records = spark.createDataFrame([("f", k, line) for k, line in enumerate(lines)], "dump_file string, byte_offset bigint, value string")
    runs = spark.createDataFrame(
        [("short", None, 1, "hold", False, 0.5, 0.25, 1), ("long", None, 2, "hold", False, 0.5, 0.25, 1)],
        "run_id string, cutoff date, iterations int, unranked string, distinct_links boolean, damping double, offset double, checkpoint_every int",
    )
    graphs, build = [], requests.rank_graph
    monkeypatch.setattr(requests, "rank_graph", lambda *args, **options: graphs.append(build(*args, **options)) or graphs[-1])
    got = {(r.run_id, r.title): r["rank"] for r in requests.run_rank_requests(records, runs).collect()}
    assert got == {("short", "A"): 0.75, ("short", "B"): 0.75, ("long", "A"): 0.625, ("long", "B"): 0.625}
    assert graphs[0].count() == 2
