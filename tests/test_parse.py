"""Parsing dump records: the fixed layout, reject reasons, framing and timestamps."""

from __future__ import annotations

import datetime as dt
import gzip

import pytest

from linkrank.operators.revisions import (
    latest_revisions,
    normalize_timestamps,
    parse_revisions,
    rejected_records,
    revisions_before,
)
from linkrank.operators.stats import ingest_stats
from linkrank.sources.dump_text import read_records
from tests.fixtures import GOLDEN, golden_records, golden_text, records_df, render


def test_golden_dump_parses_to_eleven_revisions(spark):
    revs = parse_revisions(golden_records(spark)).collect()
    got = sorted((r.rev_id, r.title, r.ts_text, list(r.links)) for r in revs)
    assert got == sorted((a, b, c, d) for a, b, c, d in GOLDEN)
    day = {r.rev_id: r.rev_date for r in revs}
    assert day[30] == dt.date(2007, 12, 31) and day[31] == dt.date(2008, 1, 1)


def test_latest_revision_compares_ids_as_numbers(spark):
    snap = latest_revisions(parse_revisions(golden_records(spark)))
    ids = {r.title: r.rev_id for r in snap.collect()}
    assert ids == {"A": 10, "B": 21, "C": 31, "D": 40, "E": 50, "F": 60, "G": 70, "H": 80}


def test_latest_revision_ties_go_to_greatest_timestamp_then_links(spark):
    values = [
        render(5, "T", "2007-01-01T00:00:00Z", ["B"]),
        render(5, "T", "2007-01-02T00:00:00Z", ["A"]),
        render(6, "U", "2007-01-01T00:00:00Z", ["A", "B"]),
        render(6, "U", "2007-01-01T00:00:00Z", ["A"]),
        render(-3, "V", "2007-01-01T00:00:00Z", ["A"]),
        render(-7, "V", "2007-01-01T00:00:00Z", ["B"]),
    ]
    snap = latest_revisions(parse_revisions(records_df(spark, values))).collect()
    got = {r.title: (r.rev_id, r.ts_text, list(r.links)) for r in snap}
    assert got["T"] == (5, "2007-01-02T00:00:00Z", ["A"])
    assert got["U"] == (6, "2007-01-01T00:00:00Z", ["A", "B"])
    assert got["V"][0] == -3


def test_before_cutoff_uses_the_written_day(spark):
    revs = revisions_before(parse_revisions(golden_records(spark)), "2008-01-01")
    ids = sorted(r.rev_id for r in revs.collect())
    assert ids == [9, 10, 20, 21, 30, 40, 50, 60, 70]
    with pytest.raises(ValueError):
        revisions_before(parse_revisions(golden_records(spark)), "2008-02-30")


# Deliberately damaged records, made up for the test.
DIRTY = [
    ("bad_framing", "REVISION 0 1 P 2007-01-01T00:00:00Z u 0\r\nC\r\nI\r\nMAIN Q\r\n\r\nREVISION 0 2 R x u 0"),
    ("short_record", "REVISION 0 1 P 2007-01-01T00:00:00Z u 0\nCATEGORY\nMAIN Q"),
    ("short_header", "REVISION 0 1\nCATEGORY\nIMAGE\nMAIN Q\nTALK"),
    ("bad_rev_id", render("x12", "P", "2007-01-01T00:00:00Z", ["Q"])),
    ("bad_rev_id", render("99999999999999999999", "P", "2007-01-01T00:00:00Z", ["Q"])),
    ("missing_main", "REVISION 0 1 P 2007-01-01T00:00:00Z u 0\nCATEGORY\nIMAGE\nTALK B\nTALK"),
    ("missing_main", "REVISION 0 1 P 2007-01-01T00:00:00Z u 0\nCATEGORY\nIMAGE\n    \nTALK"),
    ("bad_date", render(1, "P", "soon", ["Q"])),
    ("bad_date", render(1, "P", "2008-02-30T00:00:00Z", ["Q"])),
    ("bad_date", render(1, "P", "2008-3-1T00:00:00Z", ["Q"])),
    ("bad_date", "REVISION 0 1 P\nCATEGORY\nIMAGE\nMAIN Q\nTALK"),
]


def test_every_dirty_record_gets_its_first_reason(spark):
    values = [v for _, v in DIRTY] + ["   \n  ", render(3000000000, "P", "2007-01-01T00:00:00Z", ["Q"])]
    recs = records_df(spark, values)
    rejected = {r.byte_offset // 1000: r.reason for r in rejected_records(recs).collect()}
    assert rejected == {i: reason for i, (reason, _) in enumerate(DIRTY)}
    accepted = [r.rev_id for r in parse_revisions(recs).collect()]
    assert accepted == [3000000000]
    loose = rejected_records(recs, require_date=False).collect()
    assert {r.reason for r in loose} == {"bad_framing", "short_record", "short_header", "bad_rev_id", "missing_main"}
    kept = parse_revisions(recs, require_date=False).collect()
    assert sorted(r.rev_date is None for r in kept).count(True) == 4


def test_white_space_in_link_lines_and_odd_titles(spark):
    values = [
        "REVISION 0 0 \"Q\"_x 2007-01-01T00:00:00Z u 0\nC\nI\nMAIN B  C\t \nT",
        "REVISION 0 1 a¬b 2007-01-01T00:00:00Z u 0\nC\nI\nMAIN\tB\tC\nT",
        "  \n\nREVISION 0 2 É 2007-01-01T00:00:00Z u 0\nC\nI\nMAIN B C   \nT\n\n",
    ]
    revs = {r.title: list(r.links) for r in parse_revisions(records_df(spark, values)).collect()}
    assert revs == {'"Q"_x': ["B", "C"], "a¬b": ["B", "C"], "É": ["B", "C"]}


def test_copies_of_a_position_count_once(spark):
    values = golden_text()
    rows = [("f", i, v) for i, v in enumerate(values)] * 2
    recs = spark.createDataFrame(rows, "dump_file string, byte_offset bigint, value string")
    assert parse_revisions(recs).count() == 11
    stats = ingest_stats(recs).collect()[0]
    assert (stats.n_records, stats.n_lines, stats.n_payload_bytes) == (11, 55, 108)


def test_ingest_stats_example(spark):
    recs = records_df(spark, ["REVISION 0 10 A t u 0\nCATEGORY\nIMAGE\nMAIN B  C \nTALK", "  "])
    s = ingest_stats(recs).collect()[0]
    assert s.asDict() == {"n_records": 1, "n_lines": 5, "n_payload_bytes": 12, "n_rejected": 0, "n_blank": 1}


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/New_York"])
def test_timestamps_do_not_depend_on_the_session_zone(spark, zone):
    cases = [
        ("2008-03-01T12:00:00Z", 1204372800000, "2008-03-01T12:00:00Z", dt.date(2008, 3, 1)),
        ("2008-03-01T13:00:00+01:00", 1204372800000, "2008-03-01T12:00:00Z", dt.date(2008, 3, 1)),
        ("2007-12-31T23:30:00-05:00", 1199161800000, "2008-01-01T04:30:00Z", dt.date(2007, 12, 31)),
        ("2008-03-09T02:30:00Z", 1205029800000, "2008-03-09T02:30:00Z", dt.date(2008, 3, 9)),
        ("2008-03-01T12:00:00", None, None, dt.date(2008, 3, 1)),
        ("2008-03-01T12:00:00.123Z", None, None, dt.date(2008, 3, 1)),
        ("2008-02-30T00:00:00Z", None, None, None),
    ]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        recs = records_df(spark, [render(i, f"T{i}", ts, []) for i, (ts, *_rest) in enumerate(cases)])
        out = normalize_timestamps(parse_revisions(recs, require_date=False)).collect()
        got = {r.rev_id: (r.ts_text, r.epoch_ms, r.ts_utc, r.rev_date) for r in out}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == {i: c for i, c in enumerate(cases)}


@pytest.mark.parametrize("variant", ["plain", "final_separator", "extra_blank_lines", "gzip", "two_files"])
def test_reading_dump_text_loses_no_record(spark, tmp_path, variant):
    text = golden_text()
    folder = tmp_path / variant
    folder.mkdir()
    if variant == "plain":
        (folder / "d.txt").write_text("\n\n".join(text))
    elif variant == "final_separator":
        (folder / "d.txt").write_text("\n\n".join(text) + "\n\n")
    elif variant == "extra_blank_lines":
        (folder / "d.txt").write_text("\n\n\n" + "\n\n\n\n".join(text) + "\n\n\n")
    elif variant == "gzip":
        with gzip.open(folder / "d.txt.gz", "wt") as fh:
            fh.write("\n\n".join(text))
    else:
        (folder / "a.txt").write_text("\n\n".join(text[:5]))
        (folder / "b.txt").write_text("\n\n".join(text[5:]))
    (folder / "empty.txt").write_text("")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "61")
    try:
        recs = read_records(spark, str(folder))
        values = sorted(r.value for r in recs.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert values == sorted(text)


def test_read_records_feeds_the_parser(spark, tmp_path):
    (tmp_path / "d.txt").write_text("\n\n".join(golden_text()))
    recs = read_records(spark, str(tmp_path))
    assert parse_revisions(recs).count() == 11
