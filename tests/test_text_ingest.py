"""Record positions in text files match a plain Python reading, wherever the input splits fall."""

from __future__ import annotations

from linkrank.plans.text_ingest import ingest_text_files
from linkrank.sources.dump_text import read_positioned_records


def _expected(text: str) -> set[tuple[int, str]]:
    found, at = set(), 0
    for piece in text.split("\n\n"):
        body = piece.strip(" \t\n\r\f\v")
        if body:
            found.add((at + len(piece[: piece.index(body)].encode()), body))
        at += len(piece.encode()) + 2
    return found


def test_positions_and_repeated_deliveries(spark, tmp_path):
    record = "REVISION 1 {n} Título_{n} 2007-01-01T00:00:00Z u 1\nCATEGORY\nIMAGE\nMAIN A B"
    texts = {
        "a": "abc\n\n\ndef",
        "b": "\n\n\n \n x\n \ny\n\n\n\n\t\n\nzé\r\n\r\nlast\n",
        "007": "\n\n".join(record.format(n=n) for n in range(20)) + "\n",
        "empty": "",
    }
    for name, text in texts.items():
        folder = tmp_path / "text" / f"file={name}"
        folder.mkdir(parents=True)
        (folder / "part.txt").write_bytes(text.encode())
    want = {(name, *row) for name, text in texts.items() for row in _expected(text)}
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("7", "61", old):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            got = read_positioned_records(spark, str(tmp_path / "text")).collect()
            assert len(got) == len(want) and {tuple(r) for r in got} == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    records = read_positioned_records(spark, str(tmp_path / "text"))
    ingest_text_files(records.where("dump_file = 'a'"), str(tmp_path / "out"))
    for _ in range(2):
        rows = ingest_text_files(records, str(tmp_path / "out")).collect()
        assert len(rows) == 20 and {r.dump_file for r in rows} == {"007"}


def test_lines_are_dealt_and_sorted_once(spark, tmp_path):
    folder = tmp_path / "text" / "file=a"
    folder.mkdir(parents=True)
    (folder / "part.txt").write_text("abc\n\ndef")
    records = read_positioned_records(spark, str(tmp_path / "text"))
    assert len(records.collect()) == 2
    plan = records._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0].splitlines()
    assert sum("Sort [" in row and "line#" in row for row in plan) == 1
    assert sum("Scan text" in row for row in plan) == 1
