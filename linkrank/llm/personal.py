"""Personal data in texts: exact base patterns, and further spans by weak supervision.

Base spans are the matches of four patterns, leftmost and non-overlapping
for each kind: e-mail addresses, IP addresses, card numbers that pass the
Luhn check, and international phone numbers.  They always stay.

Other spans may be personal data too, such as local phone numbers or
addresses written to escape harvesters.  Labelers of three sorts vote on
every candidate span: patterns, a gazetteer of domain endings and area codes, and
words that stand before it.  Expectation-maximisation estimates from the
votes alone how reliable each labeler is, and a logistic classifier over
votes and shape is trained on the resulting probabilities.  Candidates
that it accepts join the base spans.

Votes and shapes take few values, so all training needs is one count for
each combination, a few hundred at most.  Everything that reads text is a
built-in expression.  A null text is empty.  Positions count code points.

The patterns are written so that a match is tried once at each run of
characters, and matches are placed block by block: texts that are long or
full of matches take linear time.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.words import text_of

KINDS = ("email", "ip", "card", "phone")
#: Quantifiers with ++ never give characters back, and \G lets a match start right after the last one.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Found in every text that holds a match, and cheaper to look for.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][0-9\x20-]{12}", "phone": r"\+[0-9]"}
#: Wider forms, judged by the classifier: local phone numbers and addresses with spelt-out signs.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+\x20?[\[(](?:at|AT|@)[\])]\x20?[A-Za-z0-9-]{1,64}+(?:\x20?(?:\.|[\[(](?:dot|DOT|\.)[\])])\x20?[A-Za-z0-9-]{1,64}+){1,4}",
    "phone": r"(?<![0-9+.-])\(?[0-9]{2,4}+\)?[\x20.-][0-9]{3,4}+[\x20.-][0-9]{3,4}+(?![0-9.-])",
}
LOOSE_HINTS = {"email": r"[\[(](?:at|AT|@)[\])]", "phone": r"[0-9]\)?[\x20.-][0-9]{3}"}
#: Top-level domains: the first generic ones, and those of EU members and of other large or neighbouring countries.
DOMAIN_ENDINGS = (
    "com|org|net|edu|gov|mil|int|info|biz|name|io|co|"
    "at|be|bg|cy|cz|de|dk|ee|es|fi|fr|gr|hr|hu|ie|it|lt|lu|lv|mt|nl|pl|pt|ro|se|si|sk|eu|"
    "uk|us|ca|au|nz|ch|no|is|jp|cn|in|br|mx|ar|cl|za|kr|ru|ua|tr|il"
)
#: Area codes of large cities in the United States and Canada, the United Kingdom, Germany and Spain, and of the French zones.
CITY_CODES = (
    "212|718|917|213|310|323|312|773|713|602|215|210|619|858|214|408|512|415|206|303|202|617|305|404|416|514|604|"
    "020|0121|0161|0141|0131|0113|0151|030|040|089|0221|069|91|93|01|02|03|04|05"
)
#: Words that announce contact data, in English, French, German and Spanish.
CONTACT_WORDS = "phone|tel|telephone|telefon|téléphone|teléfono|fax|mobile|call|contact|kontakt|contacto|mail|email|e-mail|reach|write"
#: Words before numbers that are not contact data.
OTHER_WORDS = "version|page|isbn|no|nr|order|price|total|room|chapter|seite|precio|prix"
BEFORE = 30
#: Long arrays are walked in blocks of so many elements, since adding to an array copies it.
BLOCK = 64
VOTES = ("by_pattern", "by_gazetteer", "by_context")
#: The estimate stops once no probability moves by more than SETTLED.
ROUNDS, SETTLED = 2000, 1e-6


def _matches(text: Column, pattern: str, hint: str) -> Column:
    return F.when(text.rlike(hint), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))


def _gaps(text: Column, found: Column, pattern: str) -> Column:
    """What stands between the matches; only asked for where there are some."""
    return F.when(F.size(found) > 0, F.split(text, pattern, -1))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often a lambda inside refers to it."""
    return F.get(F.transform(F.array(value), use), 0)


def _blocks(items: Column) -> Column:
    """The elements of an array in arrays of BLOCK."""
    return _let(items, lambda x: F.transform(F.sequence(F.lit(0), F.floor((F.size(x) - 1) / BLOCK).cast("int")), lambda b: F.slice(x, b * BLOCK + 1, BLOCK)))


def _spans(kind: str, found: Column, gaps: Column) -> Column:
    """Array of (start, rank, kind, end, value, before) of every match; ``before`` is what stands right before it."""
    empty = F.array().cast("array<struct<start:bigint,rank:int,kind:string,end:bigint,value:string,before:string>>")
    state = lambda at, done: F.struct(at.cast("long").alias("at"), done.alias("done"))

    def add(s: Column, pair: Column) -> Column:
        start = s["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(
            start.alias("start"),
            F.lit(KINDS.index(kind)).alias("rank"),
            F.lit(kind).alias("kind"),
            end.alias("end"),
            pair["value"].alias("value"),
            F.right(pair["gap"], F.lit(BEFORE)).alias("before"),
        )
        # The last gap has no match after it.
        return F.when(pair["value"].isNull(), s).otherwise(state(end, F.concat(s["done"], F.array(span))))

    size = lambda block: F.aggregate(
        block, F.lit(0).cast("long"), lambda n, pair: n + F.length(pair["gap"]) + F.coalesce(F.length(pair["value"]), F.lit(0))
    )
    # Where each block starts in the text: the sizes of all blocks before it.
    starts = lambda blocks: F.aggregate(
        F.transform(blocks, size),
        state(F.lit(0), F.array().cast("array<bigint>")),
        lambda s, n: state(s["at"] + n, F.concat(s["done"], F.array(s["at"]))),
        lambda s: s["done"],
    )
    located = lambda blocks: F.zip_with(blocks, starts(blocks), lambda block, at: F.aggregate(block, state(at, empty), add, lambda s: s["done"]))
    pairs = F.arrays_zip(gaps.alias("gap"), found.alias("value"))
    return F.when(F.size(found) > 0, F.flatten(_let(_blocks(pairs), located))).otherwise(empty)


def _apart(spans: Column, others: Column) -> Column:
    """The ``spans`` that overlap none of ``others``, which are in order of their start."""
    overlap = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    block = lambda own: F.struct(
        F.get(own, 0)["start"].alias("start"), F.array_max(F.transform(own, lambda o: o["end"])).alias("end"), own.alias("own")
    )
    free = lambda blocks: F.filter(spans, lambda s: ~F.exists(blocks, lambda b: overlap(s, b) & F.exists(b["own"], lambda o: overlap(s, o))))
    return F.when((F.size(spans) > 0) & (F.size(others) > 0), _let(F.transform(_blocks(others), block), free)).otherwise(spans)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(span: Column) -> Column:
    value, digits = span["value"], _digits(span["value"])
    byte = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return (
        F.when(span["kind"] == "ip", value.rlike(rf"^{byte}(?:\.{byte}){{3}}$"))
        .when(span["kind"] == "card", F.length(digits).between(14, 19) & F.call_function("luhn_check", digits))
        .when(span["kind"] == "phone", F.length(digits).between(10, 15))
        .otherwise(F.lit(True))
    )


def _located(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """id, base (valid base spans) and loose (candidate spans outside of them)."""
    text = docs.select(docs[id_col].alias("id"), text_of(docs[text_col]).alias("text"))
    forms = {k: (k, PATTERNS[k], HINTS[k]) for k in KINDS} | {f"loose_{k}": (k, LOOSE[k], LOOSE_HINTS[k]) for k in LOOSE}
    found = text.select("id", "text", *[_matches(F.col("text"), p, h).alias(n) for n, (_, p, h) in forms.items()])
    gaps = found.select("*", *[_gaps(F.col("text"), F.col(n), p).alias(f"{n}_gaps") for n, (_, p, _h) in forms.items()])
    spans = gaps.select("id", *[_spans(k, F.col(n), F.col(f"{n}_gaps")).alias(n) for n, (k, _, _h) in forms.items()])
    valid = spans.select(
        "id",
        F.sort_array(F.filter(F.concat(*KINDS), _valid)).alias("base"),
        F.sort_array(F.concat(*[f"loose_{k}" for k in LOOSE])).alias("loose"),
    )
    return valid.select("id", "base", _apart(F.col("loose"), F.col("base")).alias("loose"))


def _features(span: Column) -> Column:
    """The labelers' votes (1, -1 or 0 for none) and the shape of a span."""
    value, digits, before = span["value"], F.length(_digits(span["value"])), F.lower(span["before"])
    vote = lambda yes, no: F.when(yes, 1).when(no, -1).otherwise(0)
    spelt = span["kind"] == "email"
    return F.struct(
        vote(spelt | value.rlike(r"^(?:\+|\()") | (digits == 16), digits < 9).alias("by_pattern"),
        vote(
            F.lower(value).rlike(rf"[.\])\x20](?:{DOMAIN_ENDINGS})$") | value.rlike(rf"^(?:\+[0-9]{{1,3}}\x20)?\(?(?:{CITY_CODES})[^0-9]"),
            value.rlike(r"^(?:19|20)[0-9]{2}[^0-9]"),
        ).alias("by_gazetteer"),
        vote(before.rlike(rf"(?:^|\W)(?:{CONTACT_WORDS})\W*$"), before.rlike(rf"(?:^|\W)(?:{OTHER_WORDS})\W*$")).alias("by_context"),
        F.when(digits.between(9, 16), 1).otherwise(0).alias("usual_length"),
        spelt.cast("int").alias("address"),
    )


def estimate_votes(cells: list[dict]) -> list[float]:
    """The probability that each combination is personal data, by expectation-maximisation.

    Every labeler has a rate for each vote on true and on false spans; the
    estimate starts from the majority and adds one to every count.
    """
    likely = [1 / (1 + math.exp(-2 * sum(c[v] for v in VOTES))) for c in cells]
    for _ in range(ROUNDS):
        every = sum(c["n"] for c in cells)
        true = sum(c["n"] * p for c, p in zip(cells, likely, strict=True))
        odds = [math.log((true + 1) / (every - true + 1))] * len(cells)
        for vote in VOTES:
            for value in (-1, 0, 1):
                own = [k for k, c in enumerate(cells) if c[vote] == value]
                yes = sum(cells[k]["n"] * likely[k] for k in own)
                no = sum(cells[k]["n"] * (1 - likely[k]) for k in own)
                rate = math.log((yes + 1) / (true + 3)) - math.log((no + 1) / (every - true + 3))
                for k in own:
                    odds[k] += rate
        before, likely = likely, [1 / (1 + math.exp(-max(-30.0, min(30.0, o)))) for o in odds]
        if all(abs(a - b) <= SETTLED for a, b in zip(before, likely, strict=True)):
            break
    return likely


def train_classifier(cells: list[dict], likely: list[float]) -> dict[str, float]:
    """Weights of a logistic classifier over votes and shape, fitted to the estimated probabilities."""
    names = [*VOTES, "usual_length", "address"]
    weights = dict.fromkeys(["always", *names], 0.0)
    every = max(1, sum(c["n"] for c in cells))
    for _ in range(500):
        steps = {k: -0.001 * w for k, w in weights.items()}
        for cell, p in zip(cells, likely, strict=True):
            values = {"always": 1, **{k: cell[k] for k in names}}
            guess = 1 / (1 + math.exp(-sum(weights[k] * v for k, v in values.items())))
            for k, v in values.items():
                steps[k] += cell["n"] / every * (p - guess) * v
        weights = {k: w + steps[k] for k, w in weights.items()}
    return weights


def learn_spans(located: DataFrame) -> dict[str, float]:
    """Count every combination of votes and shape over the corpus, and train on the counts."""
    features = located.select(F.explode(F.transform(F.concat("base", "loose"), _features)).alias("f")).select("f.*")
    cells = [r.asDict() for r in features.groupBy(*features.columns).agg(F.count(F.lit(1)).alias("n")).collect()]
    return train_classifier(cells, estimate_votes(cells))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, base and more: arrays of (start, rank, kind, end, value, before) for every row of ``docs``."""
    located = _located(docs, id_col, text_col)
    weights = learn_spans(located)

    def accepted(span: Column) -> Column:
        f = _features(span)
        return sum((F.lit(w) * f[k] for k, w in weights.items() if k != "always"), F.lit(weights["always"])) > 0

    return located.select("id", "base", F.filter("loose", accepted).alias("more"))


def span_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: how many base spans of each kind, a digest of them, and all spans as kind:start:end."""
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_personal_data(docs, id_col, text_col).select(
        F.col("id").alias("doc_id"),
        *[count(kind) for kind in KINDS],
        F.sha2(F.encode(written(F.col("base")), "UTF-8"), 256).alias("base_sha256"),
        written(F.sort_array(F.concat("base", "more"))).alias("spans"),
    )
