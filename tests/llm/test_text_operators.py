"""Text operators against plain Python, on small rows with nulls, empty and long texts, ties and repeats."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
import time
from collections import Counter

import pytest
import xxhash

from linkrank.llm import decontaminate, language, line_chunks, personal, quality, sharding, simhash

WORDS = "the of and river stone cloud amber quiet lantern meadow copper violet harbor winter orchard silver".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ed", "ing"]) for _ in range(n))


LONG = prose(1, 20_000)
TEXTS = [None, "", " \n\t", "one", prose(2, 60), prose(2, 60), prose(3, 80) + "\n" + prose(3, 80), LONG, "é ü " * 7, "a b c d e " * 9]


@pytest.fixture
def docs(spark):
    """Texts with columns whose names the operators use themselves."""
    rows = [(i, t, "x", i, True) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, row string, n_words int, kept boolean")


@pytest.fixture
def no_docs(docs):
    return docs.limit(0)


def _windows(words: list[str]) -> int:
    grams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(grams)
    return len({k for i, g in enumerate(grams) if often[g] > 1 for k in range(i, i + 5)})


def test_quality_measures_equal_plain_python(docs, no_docs):
    for r in quality.judge_quality(docs).collect():
        text = r.row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), _windows(words))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {4, 5, 7}  # 6 says everything twice
    assert quality.keep_good(no_docs).count() == 0


def test_prose_of_any_language_is_kept(spark):
    english = "The river runs past our old mill and turns to the sea where boats wait for better weather."
    russian = "Река течёт мимо старой мельницы и поворачивает к морю где лодки ждут хорошей погоды."
    polish = "Rzeka płynie obok starego młyna i skręca ku morzu gdzie łodzie czekają na lepszą pogodę."
    unlike = lambda text: " ".join(f"{w}{k}" if i % 3 == 0 else w for k in range(4) for i, w in enumerate(text.split()))
    no_prose = " ".join(f"item{k} steel{k} bolt" for k in range(30))
    shouted = unlike(english).upper()
    texts = [unlike(english), unlike(russian), unlike(polish), shouted, no_prose, no_prose + " the"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    judged = {r.row.doc_id: r for r in quality.judge_quality(table).collect()}
    assert all(r.n_words >= 40 for r in judged.values())
    assert [judged[k].kept for k in range(6)] == [True, True, True, True, False, False]


def _simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_all_pairs(spark, docs, no_docs):
    base = prose(5, 300).split()
    near = [" ".join([*base[:k], "changed", *base[k + 1 :]]) for k in range(0, 300, 20)]
    texts = TEXTS + near + near[:3]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    prints = [_simhash(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a in group:
            group = [min(g, group[a]) if (prints[k] ^ prints[a]).bit_count() <= 3 else g for k, g in enumerate(group)]
    got = sorted(tuple(r) for r in simhash.near_duplicates(table).collect())
    assert [(i, f % 2**64) for i, f, _ in got] == list(enumerate(prints))
    assert [c for _, _, c in got] == group
    assert simhash.near_duplicates(no_docs).count() == 0
    one = simhash.keep_one_per_group(docs)
    assert one.columns == docs.columns and 5 not in {r.doc_id for r in one.collect()}


def test_line_chunks_leave_one_copy_of_each_passage(spark, docs, no_docs):
    passage = "\n".join(prose(100 + k, 60) for k in range(3))
    own = [f"{prose(k, 55)}\n{passage}\n{prose(50 + k, 55)}" for k in range(4)]
    table = spark.createDataFrame(list(enumerate([*own, own[0], None, "", "short", "short"])), "doc_id bigint, text string")
    got = {r.row.doc_id: r.text for r in line_chunks.remove_repeated_chunks(table).collect()}
    assert got[0] == own[0]
    assert [got[k] for k in (1, 2, 3)] == [f"{prose(k, 55)}\n{prose(50 + k, 55)}" for k in (1, 2, 3)]
    assert [got[k] for k in range(4, 9)] == ["", None, "", "short", "short"]
    kept = line_chunks.drop_repeated_chunks(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(range(len(TEXTS))) - {5}
    assert line_chunks.drop_repeated_chunks(no_docs).count() == 0


def test_passages_of_short_lines_go_between_any_neighbours(spark):
    texts, want = [], []
    for n in range(2, 9):
        passage = [prose(1000 * n + k, 50 // n + 1 + k % 2) for k in range(n)]
        passage[-1] += " end"
        for copy in range(4):
            above, below = ([prose(9000 + 100 * n + 10 * copy + k, 7 + k) for k in range(i, i + 3)] for i in (0, 3))
            texts.append("\n".join([*above, *passage, *below]))
            want.append("\n".join([*above, *passage * (copy == 0), *below]))
    # Said twice in one document, and a long line with a short one after it.
    twice = [prose(70 + k, 20) for k in range(3)]
    tail = [prose(80, 60), prose(81, 5)]
    texts += ["\n".join([*twice, "between", *twice]), "\n".join(["a", *tail, "b"]), "\n".join(["c", *tail, "d"]), "\n".join(["same words here"] * 40)]
    want += ["\n".join([*twice, "between"]), texts[-3], "c\nd"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.row.doc_id: r.text for r in line_chunks.remove_repeated_chunks(table).collect()}
    assert [got[k] for k in range(len(want))] == want
    assert len(got[len(want)].split()) > 50  # one whole copy stays


def test_leaks_are_found_exact_and_edited(spark, docs, no_docs):
    rng = random.Random(9)
    item = ["".join(rng.choice("abcdefghij") for _ in range(7)) for _ in range(30)]
    edited = [w if k % 8 else "other" for k, w in enumerate(item)]
    texts = [prose(1, 50), f"{prose(2, 40)} {' '.join(item).upper()}, {prose(3, 9)}", f"x {' '.join(edited)}", " ".join(item[:9]), None, LONG]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "two words")], "item_id bigint, text string")
    found = {(r.id, r.item): r.score for r in decontaminate.find_leaks(table, items).collect()}
    assert set(found) == {(1, 7), (2, 7)} and found[1, 7] == 1.0 and 0.5 < found[2, 7] < 1
    assert {r.doc_id for r in decontaminate.drop_leaks(table, items).collect()} == {0, 3, 4, 5}
    assert decontaminate.drop_leaks(docs, items.limit(0)).count() == len(TEXTS)
    assert decontaminate.find_leaks(no_docs, items).count() == 0


def test_edited_copies_of_a_common_item_are_found(spark):
    item = [f"word{k}" for k in range(30)]
    edited = [w if k not in (2, 5) else "other" for k, w in enumerate(item)]
    table = spark.createDataFrame([(k, " ".join(item)) for k in range(9)] + [(9, " ".join(edited))], "doc_id bigint, text string")
    items = spark.createDataFrame([(7, " ".join(item))], "item_id bigint, text string")
    assert {r.id for r in decontaminate.find_leaks(table, items).collect()} == set(range(10))
    assert decontaminate.drop_leaks(table, items).count() == 0


def test_shards_are_full_gapless_and_move_little(docs, no_docs, spark):
    got = sharding.shard_documents(docs).collect()
    assert {r.doc_id: r.size for r in got} == {i: len((t or "").encode()) + 1 for i, t in enumerate(TEXTS)}
    for shard in range(8):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) in (1, 2)
    assert sharding.shard_documents(no_docs).count() == 0
    keys = spark.range(20_000).withColumnRenamed("id", "doc_id")
    eight, nine = ({r.doc_id: r.shard for r in sharding.deal_to_shards(keys, n, slack=0.25).collect()} for n in (8, 9))
    assert max(Counter(eight.values()).values()) <= 20_000 * 1.25 / 8 + 1
    assert sum(eight[k] != nine[k] for k in eight) < 0.3 * 20_000


def test_languages_of_held_out_texts(spark, docs, no_docs):
    # Made up for the test: two languages that share their letters but not their order.
    def speak(parts: list[str], seed: int) -> str:
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(parts, k=3)) for _ in range(40))

    voices = {"aa": ["ka", "to", "mi"], "bb": ["ak", "ot", "im"]}
    learn = spark.createDataFrame([(speak(p, s), lang) for lang, p in voices.items() for s in range(9)] + [(None, "aa"), ("x", None)], "text string, lang string")
    model = language.train(learn)
    assert all(model.predict(speak(p, s))[0] == lang for lang, p in voices.items() for s in range(50, 90))
    assert model.predict(None) == model.predict("12 !") == ("und", 0.0)
    got = language.predict_languages(docs, model).collect()
    assert len(got) == len(TEXTS) and all(0 <= r.score <= 1 for r in got)
    assert language.predict_languages(docs, language.train(learn.limit(0))).where("lang_pred <> 'und'").count() == 0
    assert language.predict_languages(no_docs, model).count() == 0


def test_a_much_copied_text_does_not_hide_its_language(spark):
    texts = [(prose(k, 30), "aa", 1) for k in range(30)] + [(prose(99, 30), "aa", 200_000), ("zu und die", "bb", 1)]
    table = spark.createDataFrame(texts, "text string, lang string, n int").selectExpr("text", "lang", "explode(sequence(1, n))")
    model = language.train(table, docs_per_language=20)
    assert model.languages == ["aa", "bb"]
    assert model.predict(prose(200, 30))[0] == "aa"


BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _base(text: str | None) -> str:
    found = []
    for rank, (kind, pattern) in enumerate(BASE.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            luhn = sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0
            if {
                "email": True,
                "ip": kind != "ip" or all(int(p) < 256 for p in m[0].split(".")),
                "card": 14 <= len(digits) <= 19 and luhn,
                "phone": 10 <= len(digits) <= 15,
            }[kind]:
                found.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(f[2] for f in sorted(found))


def test_personal_data_equals_plain_patterns(spark, no_docs):
    # Made up for the test: no address, number or card here belongs to anyone.
    texts = [
        "a@b.com_x@c.org 1.2.3.4.5.6.7.8 999.1.1.1 4111 1111 1111 1111 +1 (013) 555-0024",
        "é\U0001f600 x@y.zz, 4111-1111-1111-1111-",
        "+1+12345678901",
        "1" * 30_000,
        "a" * 30_000 + "@b.c",
        "x@" * 3000,
        None,
        "",
        "call (013) 555-0024 or joe [at] mail [dot] com",
    ]
    got = personal.span_report(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert len(got) == len(texts)
    for r in got:
        base = _base(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert set(filter(None, base.split(","))) <= set(r.spans.split(","))
    assert personal.span_report(no_docs).count() == 0


def test_texts_full_of_personal_data_take_linear_time(spark):
    # Made up for the test: nobody has these addresses and numbers.
    texts = ["write to é@b.com, " * 100_000, "joe [at] mail [dot] com or ann@b.com, " * 3000]
    start = time.monotonic()
    got = {r.doc_id: r for r in personal.span_report(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()}
    assert time.monotonic() - start < 60
    for i, text in enumerate(texts):
        assert got[i].base_sha256 == hashlib.sha256(_base(text).encode()).hexdigest()


def test_votes_are_weighed_by_estimated_reliability():
    """One labeler is right 95 times in 100 and two are right 65 times; they err independently."""
    right = dict(zip(personal.VOTES, (0.95, 0.65, 0.65), strict=True))
    cells = []
    for votes in itertools.product((1, -1), repeat=3):
        cell = dict(zip(personal.VOTES, votes, strict=True))
        true = math.prod(right[k] if v > 0 else 1 - right[k] for k, v in cell.items())
        false = math.prod(right[k] if v < 0 else 1 - right[k] for k, v in cell.items())
        cells.append(cell | {"usual_length": 0, "address": 0, "n": round(50_000 * (true + false)), "truth": true / (true + false)})
    likely = personal.estimate_votes(cells)
    for cell, p in zip(cells, likely, strict=True):
        assert abs(p - cell["truth"]) < 0.1, cell
    # The reliable labeler wins against both others, where a majority would not let it.
    weights = personal.train_classifier(cells, likely)
    for cell in cells:
        score = weights["always"] + sum(weights[k] * cell[k] for k in personal.VOTES)
        assert (score > 0) == (cell["by_pattern"] > 0)


def test_learned_spans_tell_numbers_to_call_from_other_numbers(spark):
    # Made up for the test: numbers with 555-01 are reserved for fiction.
    calls = [f"please call (212) 555-01{k:02} today" for k in range(40)]
    pages = [f"see page 1999 200 {k + 300} of it" for k in range(40)]
    mails = [f"write to joe{k} [at] mail [dot] com now" for k in range(20)]
    table = spark.createDataFrame(list(enumerate(calls + pages + mails)), "doc_id bigint, text string")
    got = {r.doc_id: r.spans for r in personal.span_report(table).collect()}
    assert {got[k] for k in range(40)} == {"phone:12:26"}
    assert {got[k] for k in range(40, 80)} == {""}
    assert all(got[k].startswith("email:9:") for k in range(80, 100))
