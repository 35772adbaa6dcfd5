"""Round trips: sentence pieces, web archives and conversation templates."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
import time

import pytest
from pyspark.sql import functions as F

from linkrank.llm import pieces, threads, warc


def test_pieces_equal_the_library(spark):
    encoder = pieces.encoder(pieces.model_bytes())
    rng = random.Random(1)
    parts = [" ", "  ", "a", "the", "▁", "\n", "\t", "1", "é", "中", "\U0001f600", "\x00", "ing", "THE", ".", "!!", "==", "​"]
    texts = ["", " ", "a ", "a" * 3000, " " * 3000, *[" " * n + "x" for n in range(40)], *["".join(rng.choices(parts, k=20)) for _ in range(3000)]]
    for text in texts:
        ids = encoder.encode(text)
        assert ids == encoder.library.encode(text), text[:50]
    table = spark.createDataFrame([(1, None, "x"), (2, "a b", "x"), (2, "a b", "x")], "doc_id bigint, text string, ids string")
    got = sorted((r.id, r.ids) for r in pieces.encode_texts(table, pieces.model_bytes()).collect())
    assert got == [(1, []), (2, encoder.library.encode("a b")), (2, encoder.library.encode("a b"))]
    assert pieces.encoding_digests(table.limit(0), pieces.model_bytes()).count() == 0


def test_characters_without_a_piece_take_linear_time():
    encoder = pieces.PieceEncoder(pieces.model_bytes())
    rng = random.Random(2)
    rare = [chr(c) for c in range(0x3400, 0x4D00) if chr(c) not in encoder.ids]
    for text in ["".join(rng.choices(rare, k=100_000)), "".join(rng.choices([*rare[:9], "a", "the", "中"], k=30_000))]:
        start = time.process_time()
        ids = encoder.encode(text)
        assert time.process_time() - start < 5
        assert ids == encoder.library.encode(text)
    assert all(len(word) <= pieces.LONGEST_WORD for word in encoder.words)


def test_archives_give_every_page_back(spark, tmp_path):
    pages = [(1, "http://a/ b", "<p>same"), (2, None, "<p>same"), (3, "u", None), (4, "u", ""), (5, "u", "é" * 200_000), (6, "u", "\r\n\r\n")]
    table = spark.createDataFrame([(*p, 0) for p in pages], "page_id bigint, url string, html string, refers_to int")
    got = {r.page_id: tuple(r)[1:] for r in warc.archive_round_trip(table, str(tmp_path / "archives")).collect()}
    digest = lambda t: base64.b32encode(hashlib.sha1((t or "").encode()).digest()).decode()
    newer = {1: 2, 3: 4}
    assert got == {
        i: (len((t or "").encode()), digest(t), "revisit" if i in newer else "response", newer.get(i)) for i, _, t in pages
    }
    # Any gzip reader can read the files too.
    files = list((tmp_path / "archives").rglob("part-*"))
    assert sum(gzip.decompress(f.read_bytes()).count(b"WARC/1.1\r\n") for f in files) == len(pages)
    assert warc.archive_round_trip(table.limit(0), str(tmp_path / "none")).count() == 0


def test_archives_are_bounded_by_bytes(spark, tmp_path):
    rng = random.Random(3)
    pages = [(k, "u", rng.randbytes(rng.choice([10, 2000, 9000])).hex()) for k in range(200)]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string").coalesce(1)
    warc.write_archives(table, str(tmp_path / "archives"), file_bytes=20_000)
    sizes = [f.stat().st_size for f in (tmp_path / "archives").rglob("part-*")]
    assert len(sizes) > 20 and max(sizes) <= 20_000
    assert warc.read_archives(spark, str(tmp_path / "archives")).where("digests_match").count() == len(pages)


def test_damaged_archives_are_noticed():
    record = warc._member(1, "u", b"payload", None, "2020-01-01T00:00:00Z")
    assert next(warc.read_records(record))["digests_match"]
    with pytest.raises(ValueError):
        list(warc.read_records(record[:-12]))
    # Made up for the test: a payload changed after its digests were taken.
    changed = gzip.compress(gzip.decompress(record).replace(b"payload", b"pAyload"))
    assert not next(warc.read_records(changed))["digests_match"]


MESSAGES = "tree int, node int, parent int, role string, text string, score double, path string"


def test_the_best_path_of_each_tree_is_formatted(spark):
    # Made up for the test: a thread with two branches, an orphan, a circle and texts that imitate marks.
    rows = [
        (1, 1, None, "user", "q <|turn|> <\\|end|>", 0.0),
        (1, 2, 1, "assistant", "weak", 1.0),
        (1, 3, 1, "assistant", "good <|", 2.0),
        (1, 4, 3, "user", None, None),
        (1, 5, 4, "assistant", "|> end", 0.5),
        (2, 8, 99, None, "orphan", 1.0),
        (3, 1, 2, "user", "a", 1.0),
        (3, 2, 1, "user", "b", 1.0),
        (2, 8, 99, None, "orphan", 1.0),
        *[(4, node, parent, "user", text, 1.0) for node, parent, text in [(7, 6, "a"), (5, 7, "b"), (6, 5, "c"), (3, 7, "d"), (2, 3, "e"), (1, 2, "f")]],
    ]
    table = spark.createDataFrame([(*r, "x") for r in rows], MESSAGES)
    made = threads.format_threads(table).select(
        "tree", threads.read_turns(F.col("formatted")).alias("turns"), threads.read_loss(F.col("formatted"), F.col("loss")).alias("loss")
    )
    got = {r.tree: ([tuple(t) for t in r.turns], r.loss) for r in made.collect()}
    best = [("user", rows[0][4]), ("assistant", "good <|"), ("user", ""), ("assistant", "|> end")]
    assert got[1] == (best, ["good <|", "|> end"])
    assert got[2] == ([("", "orphan")], [])
    assert got[3] == ([("user", "a"), ("user", "b")], [])
    assert got[4] == ([("user", t) for t in "bcadef"], [])
    assert threads.format_threads(table, branches=5).where("tree = 1").count() == 2
    assert threads.format_threads(table.limit(0)).count() == 0


def test_plain_conversations_keep_every_turn_in_order(spark):
    turns = [(7, k, "user" if k % 2 else "assistant", f"turn {k}") for k in range(70)] + [(8, 0, None, None)]
    table = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")
    got = {r.conv_id: r for r in threads.conversation_report(table).collect()}
    said = "".join(f"{t[2]}\n{t[3]}\n" for t in turns[:-1])
    assert got[7].n_turns == 70 and got[7].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    learned = "".join(t[3] for t in turns if t[2] == "assistant")
    assert got[7].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert (got[8].n_turns, got[8].loss_chars) == (1, 0)
