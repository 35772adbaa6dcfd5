"""Records recovered from badly framed values, and search suggestions."""

from __future__ import annotations

from collections import defaultdict

from linkrank.operators.revisions import rejected_records
from linkrank.operators.suggestions import search_suggestions
from linkrank.plans.recovery import recover_quarantined
from tests.fixtures import records_df, render


def test_framed_records_come_back_once(spark, tmp_path):
    lines = [render(7, "A", "2007-01-10T08:00:00Z", ["B", "C"]), "  ", "REVISION 1 2", render(8, "B", "soon", []), render(7, "A", "2007-01-10T08:00:00Z", ["B", "C"])]
    framed = "\n\n".join(lines).replace("\n", "\r\n")
    records = records_df(spark, [framed, "too short", render(9, "D", "2007-01-10T08:00:00Z", [])])
    quarantine = rejected_records(records.unionAll(records), require_date=False)
    for attempt in (1, 2):
        got = recover_quarantined(quarantine, str(tmp_path / "revisions"), str(tmp_path / f"quarantine{attempt}"))
        rows = sorted((r.piece, r.title, r.rev_id, str(r.rev_date), r.links) for r in got.collect())
        assert rows == [(1, "A", 7, "2007-01-10", ["B", "C"]), (3, "B", 8, "None", []), (4, "A", 7, "2007-01-10", ["B", "C"])]
        left = spark.read.parquet(str(tmp_path / f"quarantine{attempt}")).collect()
        assert sorted((r.piece or 0, r.reason) for r in left) == [(0, "short_record"), (2, "short_record")]


def test_suggestions_equal_sorting_every_prefix(spark):
    titles = ["Straße", "STRASSE", "strand", "Étude", "étage", "Strand", "s", "unranked", "\"s"]
    ranks = {t: 1.0 + len(t) % 3 + 1e-12 * k for k, t in enumerate(titles) if t != "unranked"} | {"red": 9.0}
    matches = defaultdict(list)
    for title in titles:
        folded = title.casefold()
        for n in range(1, len(folded) + 1):
            matches[folded[:n]].append((-round(ranks.get(title, -1.0), 9), title.encode(), title))
    want = {(p, k, m[2], ranks.get(m[2])) for p, found in matches.items() for k, m in enumerate(sorted(found)[:2], 1)}
    snapshot = spark.createDataFrame([(t,) for t in titles], "title string")
    table = spark.createDataFrame(list(ranks.items()), "title string, rank double")
    assert {tuple(r) for r in search_suggestions(snapshot, table, k=2).collect()} == want
