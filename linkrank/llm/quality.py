"""Quality rules: a table of thresholds compiled into one projection.

Every measure is a built-in expression over the whole text, so scoring a
corpus is one narrow scan without a shuffle.  A null text is empty, and an
empty text has no words and fails the fixed base rule.  Columns of the
input never clash with the measures: the input row travels as one struct.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.words import emit_rows, text_of, words_of

WINDOW = 5
SYMBOLS = r"[#*$%&|<>]"
#: Frequent function words, a line for each: English, French, German, Spanish, Italian, Portuguese, Dutch, Scandinavian languages, Finnish and Indonesian.
STOP_WORDS = (
    "the of and to in is that for it with as was on are be this by from or an "
    "de la le et les des en un du une que est pour qui dans par au sur avec "
    "der die und das den von zu mit sich ist im dem nicht ein eine auf für "
    "el los las del se por con para una su al como más y "
    "il lo gli di che non per sono della "
    "os um uma não em com do da ao "
    "het een van niet dat op te zijn "
    "och att det som på är av til og ikke "
    "ja ei että oli "
    "yang dan dengan untuk ini itu dari"
).split()
#: Letters that the languages above do without: other scripts, and Latin ones such as those of Polish or Turkish.
OTHER_LETTERS = r"[^\x00-\u00FF\u0152\u0153\P{L}]"
#: Texts with a larger share of them are in a language without a list.
OTHER_SHARE = 0.01


@dataclass(frozen=True)
class Rule:
    """``measure`` must lie in [low, high] once a text has ``min_words`` words; one that is null breaks no rule."""

    measure: str
    low: float | None = None
    high: float | None = None
    min_words: int = 0


#: The table of thresholds; a text is kept if it breaks none of them.
RULES = (
    Rule("mean_word_length", low=2.0, high=15.0),
    Rule("symbols_per_word", high=0.3),
    Rule("stop_word_ratio", low=0.02, min_words=40),
    Rule("duplicate_line_ratio", high=0.3),
)


def _chain(df: DataFrame, left: str, right: str, shift: int) -> DataFrame:
    """Add ``chain``: a hash of each element of ``left`` with the one of ``right`` that many places on."""
    shifted = F.slice(right, shift + 1, F.greatest(F.size(right), F.lit(1)))
    joined = F.zip_with(left, shifted, lambda a, b: F.xxhash64(a, b)).alias("chain")
    return df.select(*[c for c in df.columns if c != "chain"], joined)


def base_measures(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """row (the input columns), n_words and the other counts that the rules draw on.

    n_repeat_words counts words inside five-word windows that occur at
    least twice in the text.  Windows are compared by a 64-bit hash of
    their words' hashes.
    """
    text = text_of("text")
    split = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[text_col].alias("text")).select(
        "row", text.alias("text"), words_of(text).alias("words"), F.split(text, "\n").alias("lines")
    )
    word_hash = F.transform("words", lambda w: F.xxhash64(w))
    counted = split.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        (F.length(F.array_join("words", ""))).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.filter("lines", lambda x: F.btrim(x, F.lit(" \t\n\x0b\x0c\r")) != "").alias("lines"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))).alias("n_stop_words"),
        F.regexp_count("text", F.lit(OTHER_LETTERS)).alias("other_letters"),
        word_hash.alias("hashes"),
    )
    pairs = _chain(counted, "hashes", "hashes", 1)
    fours = _chain(pairs, "chain", "chain", 2)
    fives = _chain(fours, "chain", "hashes", 4)
    windows = F.when(F.size("hashes") > WINDOW, F.slice("chain", 1, F.size("hashes") - WINDOW + 1))
    kept = ["row", "n_words", "word_chars", "n_symbols", "n_stop_words", "other_letters", "n_lines", "n_dup_lines"]
    hashed = fives.select(
        *kept[:6],
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("windows"),
    )
    # Only texts with a repeated window are sorted to find where the repeats stand.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = hashed.select(
        *kept,
        F.when(
            repeats, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        ).alias("ordered"),
    )
    same = lambda e, j: F.coalesce(F.get(F.col("ordered"), j)["h"] == e["h"], F.lit(False))
    starts = ordered.select(
        *kept,
        F.sort_array(
            F.transform(F.filter("ordered", lambda e, j: same(e, j - 1) | same(e, j + 1)), lambda e: e["i"])
        ).alias("starts"),
    )
    covered = F.aggregate(
        F.sequence(F.lit(1), F.size("starts") - 1),
        F.lit(WINDOW).cast("long"),
        lambda total, j: total + F.least(F.lit(WINDOW), F.get(F.col("starts"), j) - F.get(F.col("starts"), j - 1)),
    )
    return starts.select(*kept, F.when(F.col("starts").isNull(), F.lit(0)).otherwise(covered).cast("long").alias("n_repeat_words"))


MEASURES = {
    "mean_word_length": lambda: F.col("word_chars") / F.greatest("n_words", F.lit(1)),
    "symbols_per_word": lambda: F.col("n_symbols") / F.greatest("n_words", F.lit(1)),
    "stop_word_ratio": lambda: F.when(
        F.col("other_letters") <= OTHER_SHARE * F.col("word_chars"), F.col("n_stop_words") / F.greatest("n_words", F.lit(1))
    ),
    "duplicate_line_ratio": lambda: F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
}


def compile_rules(rules: tuple[Rule, ...] = RULES) -> Column:
    """One boolean expression: true where no rule of the table is broken."""
    broken = []
    for rule in rules:
        value, asked = MEASURES[rule.measure](), F.col("n_words") >= rule.min_words
        if rule.low is not None:
            broken.append(asked & (value < rule.low))
        if rule.high is not None:
            broken.append(asked & (value > rule.high))
    return ~reduce(Column.__or__, [F.coalesce(b, F.lit(False)) for b in broken], F.lit(False))


def base_failed() -> Column:
    """Fewer than ten words, or over a fifth of the words in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """row, the measures, base_failed and kept for every row of ``docs``."""
    return base_measures(docs, text_col).select(
        "*", base_failed().alias("base_failed"), (~base_failed() & compile_rules(rules)).alias("kept")
    )


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass every rule, with their own columns."""
    judged = judge_quality(docs, rules, text_col)
    return emit_rows(judged, F.col("kept"), [F.col("row")[c].alias(c) for c in docs.columns])
