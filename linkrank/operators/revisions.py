"""Typed revisions from raw dump records, and the per-title snapshot.

A dump record is a block of lines.  Line 0 is ``REVISION page_id rev_id
title timestamp ...``; line 3 is ``MAIN`` followed by the link targets.
Everything else is never interpreted.  Parsing is one narrow projection;
nothing here shuffles except the de-duplication of repeated positions and
the per-title pick of the latest revision, which aggregates map-side first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.dates import epoch_millis, utc_text, written_day
from linkrank.functions.text import lines, parse_int64, strip_ws, tokens

REVISION_COLUMNS = ["dump_file", "byte_offset", "title", "rev_id", "ts_text", "rev_date", "links"]
SNAPSHOT_COLUMNS = ["title", "rev_id", "ts_text", "rev_date", "links"]

# Reasons a record is rejected, in the order they are checked.
REJECT_REASONS = (
    "bad_framing",
    "short_record",
    "short_header",
    "bad_rev_id",
    "missing_main",
    "bad_date",
)


def _layout(records: DataFrame, require_date: bool) -> DataFrame:
    """Parse every record once; adds the typed fields and a reject reason."""
    body = strip_ws(F.col("value"))
    parsed = records.select(
        *[c for c in records.columns if c != "value"],
        F.col("value"),
        body.alias("_body"),
    )
    rec_lines = lines(F.col("_body"))
    head = tokens(F.get(rec_lines, 0))
    link_line = tokens(F.get(rec_lines, 3))
    parsed = parsed.select(
        "*",
        F.size(rec_lines).alias("_n_lines"),
        head.alias("_head"),
        link_line.alias("_link_tokens"),
    )
    rev_token = F.get(F.col("_head"), 2)
    ts_text = F.get(F.col("_head"), 4)
    parsed = parsed.select(
        "*",
        F.get(F.col("_head"), 3).alias("title"),
        parse_int64(rev_token).alias("rev_id"),
        rev_token.alias("_rev_token"),
        ts_text.alias("ts_text"),
        written_day(ts_text).alias("rev_date"),
        F.slice(F.col("_link_tokens"), 2, F.greatest(F.size("_link_tokens") - 1, F.lit(0))).alias(
            "links"
        ),
    )
    reason = (
        F.when(F.col("_body").contains("\r\n\r\n"), F.lit("bad_framing"))
        .when(F.col("_n_lines") < 4, F.lit("short_record"))
        .when(F.size("_head") < 4, F.lit("short_header"))
        .when(F.col("rev_id").isNull(), F.lit("bad_rev_id"))
        .when(F.coalesce(F.get(F.col("_link_tokens"), 0) != F.lit("MAIN"), F.lit(True)), F.lit("missing_main"))
    )
    if require_date:
        reason = reason.when(F.col("rev_date").isNull(), F.lit("bad_date"))
    return parsed.select("*", F.when(F.col("_body") != "", reason).alias("reason"))


def _blank(c: Column) -> Column:
    return strip_ws(c) == ""


def _keep_if(parsed: DataFrame, cond: Column, cols: list[str]) -> DataFrame:
    """Rows of ``parsed`` where ``cond`` holds, projected to ``cols``.

    A filter on the parsed fields would be pushed below the projection that
    computes them, and Catalyst would then evaluate the record split and the
    tokenisation once per use.  Emitting the kept row from a generator
    (``inline`` of a one-row array, or of nothing) keeps every expression
    evaluated once per record.
    """
    return parsed.select(F.inline(F.when(cond, F.array(F.struct(*[F.col(c) for c in cols])))))


def parse_revisions(
    records: DataFrame, require_date: bool = True, dedupe: bool = True, keep: list[str] | None = None
) -> DataFrame:
    """Typed revision rows of the accepted records.

    Columns: dump_file, byte_offset, title, rev_id, ts_text, rev_date, links.
    Exact copies of a record position count once; the de-duplication runs
    on the narrow parsed rows, after the filler lines are gone, so far fewer
    bytes cross the shuffle than the raw records hold.  ``dedupe=False``
    skips it for consumers that are indifferent to copies (the per-title
    snapshot), saving the shuffle altogether.  ``keep`` carries further
    input columns (such as landed_at) along.
    """
    parsed = _layout(records, require_date)
    accepted = (F.col("_body") != "") & F.col("reason").isNull()
    rows = _keep_if(parsed, accepted, [*REVISION_COLUMNS, *(keep or [])])
    if dedupe:
        rows = rows.dropDuplicates(["dump_file", "byte_offset"])
    return rows


def rejected_records(records: DataFrame, require_date: bool = True) -> DataFrame:
    """Non-blank records that :func:`parse_revisions` leaves out, with the first failing check.

    Columns: dump_file, byte_offset, value (unchanged), reason.
    """
    parsed = _layout(records, require_date)
    rows = _keep_if(parsed, F.col("reason").isNotNull(), ["dump_file", "byte_offset", "value", "reason"])
    return rows.dropDuplicates(["dump_file", "byte_offset"])


TYPED_COLUMNS = [*REVISION_COLUMNS, "reason", "value", "n_lines", "payload_bytes"]


def typed_records(records: DataFrame, require_date: bool = True) -> DataFrame:
    """Every record, accepted or not, in one parse; for jobs that store it and draw several outputs from it.

    ``reason`` is null for accepted records and 'blank' for blank ones;
    ``value`` is kept for rejected records only.  n_lines and payload_bytes
    (the id token, a space and the stripped link line) are for statistics.
    """
    parsed = _layout(records, require_date)
    payload = F.octet_length("_rev_token") + 1 + F.octet_length(strip_ws(F.get(lines(F.col("_body")), 3)))
    return parsed.select(
        *REVISION_COLUMNS,
        F.when(F.col("_body") == "", F.lit("blank")).otherwise(F.col("reason")).alias("reason"),
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        F.col("_n_lines").alias("n_lines"),
        payload.alias("payload_bytes"),
    )


def accepted_of(typed: DataFrame, dedupe: bool = True) -> DataFrame:
    """What :func:`parse_revisions` returns, from stored :func:`typed_records`."""
    rows = typed.where("reason is null").select(*REVISION_COLUMNS)
    return rows.dropDuplicates(["dump_file", "byte_offset"]) if dedupe else rows


def rejected_of(typed: DataFrame, dedupe: bool = True) -> DataFrame:
    """What :func:`rejected_records` returns, from stored :func:`typed_records`."""
    rows = typed.where("reason <> 'blank'").select("dump_file", "byte_offset", "value", "reason")
    return rows.dropDuplicates(["dump_file", "byte_offset"]) if dedupe else rows


def blank_records(records: DataFrame) -> DataFrame:
    """Record positions that are empty after stripping white space."""
    return records.where(_blank(F.col("value"))).select("dump_file", "byte_offset").distinct()


def revisions_before(revisions: DataFrame, cutoff: dt.date | str) -> DataFrame:
    """Revisions whose written day is strictly before ``cutoff``.

    The comparison is on the day written in the timestamp, so time of day
    and offset are ignored.  Placed before any aggregation, the filter runs
    in the scan stage.
    """
    day = to_cutoff(cutoff)
    return revisions.where(F.col("rev_date") < F.lit(day))


def to_cutoff(cutoff: dt.date | str) -> dt.date:
    if isinstance(cutoff, dt.datetime):
        return cutoff.date()
    if isinstance(cutoff, dt.date):
        return cutoff
    try:
        return dt.date.fromisoformat(str(cutoff))
    except ValueError as exc:
        raise ValueError(f"cutoff is not a yyyy-MM-dd day: {cutoff!r}") from exc


def latest_revisions(
    revisions: DataFrame, extra: list[str] | None = None, keys: list[str] | None = None
) -> DataFrame:
    """One row per title: the revision with the highest numeric rev_id.

    Ties on rev_id go to the greatest ts_text (null lowest), then to the
    greatest links array compared element by element.  The pick is a
    ``max`` over a struct, so it aggregates partially on the map side: a
    title holding a large share of all revisions costs one row per task
    before the shuffle, never a group in one task.  ``keys`` pick one
    revision per (keys, title), for several snapshots at once.
    """
    extra = extra or []
    keys = keys or []
    best = F.max(
        F.struct(
            F.col("rev_id"),
            F.col("ts_text"),
            F.col("links"),
            F.col("rev_date"),
            *[F.col(c) for c in extra],
        )
    ).alias("_best")
    return revisions.groupBy(*keys, "title").agg(best).select(
        *keys,
        "title",
        F.col("_best.rev_id").alias("rev_id"),
        F.col("_best.ts_text").alias("ts_text"),
        F.col("_best.rev_date").alias("rev_date"),
        F.col("_best.links").alias("links"),
        *[F.col(f"_best.{c}").alias(c) for c in extra],
    )


# Bucket of revisions dated after every cutoff; later than any real day.
AFTER_ALL = dt.date(9999, 12, 31)


def latest_per_cutoff(revisions: DataFrame, specs: list[tuple], key: str, key_type: str = "string") -> DataFrame:
    """The latest revision per title for many snapshots at once: (key, title, ...).

    ``specs`` lists (key value, cutoff day or None).  A snapshot with a
    cutoff sees revisions dated before it; one without sees every revision.
    Because the pick is a maximum, revisions are first reduced per title
    within each interval between consecutive cutoff days (the interval is
    named by the first cutoff after the revision's day), and only those
    interval maxima are copied to every snapshot whose cutoff lies at or
    after the interval.  So no revision, and no link list, is copied once
    per snapshot before the reduction.  The copies are made where the title's
    maxima already are, so they are never shuffled.
    """
    days = sorted({to_cutoff(c) for _, c in specs if c is not None})
    later = F.filter(F.array(*[F.lit(d) for d in days]), lambda c: F.col("rev_date") < c) if days else None
    bucket = F.coalesce(F.array_min(later), F.lit(AFTER_ALL)) if days else F.lit(AFTER_ALL)
    bucketed = revisions.withColumn("_bucket", F.when(F.col("rev_date").isNotNull(), bucket))
    per_bucket = latest_revisions(bucketed, keys=["_bucket"]).repartition("title")
    members = F.array(
        *[
            F.struct(F.lit(k).cast(key_type).alias("k"), F.lit(None if c is None else to_cutoff(c)).cast("date").alias("c"))
            for k, c in specs
        ]
    )
    belongs = F.filter(members, lambda m: m["c"].isNull() | (F.col("_bucket") <= m["c"]))
    tagged = per_bucket.select("*", F.explode(F.transform(belongs, lambda m: m["k"])).alias(key)).drop("_bucket")
    return latest_revisions(tagged, keys=[key])


def normalize_timestamps(df: DataFrame, col: str = "ts_text") -> DataFrame:
    """Add epoch_ms and ts_utc for a column of ISO 8601 text with Z or ±hh:mm.

    Anything else (no zone, fractions, unpadded fields, impossible days,
    junk) gives nulls.  The result does not depend on the session zone.
    """
    ms = epoch_millis(F.col(col))
    return df.withColumn("epoch_ms", ms).withColumn("ts_utc", utc_text(F.col("epoch_ms")))
