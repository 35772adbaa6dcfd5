"""When each link was in force, over all revisions at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.text import without_self
from linkrank.session import shuffle_partitions


def link_history(revisions: DataFrame) -> DataFrame:
    """src, dst, first_cutoff, last_cutoff: each unbroken run of days on which a link was in force.

    On day c, a title's links are those of its latest revision written
    before c.  Revisions are first reduced to one per title and day, so a
    title with very many revisions leaves at most one row per day to its
    window.  Only links that an edit adds or removes become rows; an edit
    that keeps a link costs nothing for it.  last_cutoff is null while the
    link stands.  Revisions without a date are left out.

    Link lists take many times more memory than they do in a shuffle, so
    they are dealt to the session's full count of shuffle partitions before
    anything sorts them, and no task sorts the lists and the events at once.
    """
    n = shuffle_partitions(revisions.sparkSession)
    version = F.struct("rev_id", "ts_text", "links")
    dated = revisions.where(F.col("rev_date").isNotNull()).select("title", "rev_date", version.alias("v")).repartition(n, "title", "rev_date")
    days = dated.groupBy("title", "rev_date").agg(F.max("v").alias("v")).repartition(n, "title")
    by_day = Window.partitionBy("title").orderBy("rev_date")
    links = F.array_distinct(without_self(F.col("latest.links"), F.col("title")))
    current = days.select("title", "rev_date", F.max("v").over(by_day).alias("latest")).select("title", "rev_date", links.alias("links"))
    before = F.coalesce(F.lag("links").over(by_day), F.array().cast("array<string>"))
    steps = current.select("title", "rev_date", "links", before.alias("before"))
    changed = lambda here, there, added: F.transform(
        F.array_except(here, there), lambda dst: F.struct(dst.alias("dst"), F.lit(added).alias("added"))
    )
    events = steps.select(
        F.col("title").alias("src"),
        F.date_add("rev_date", 1).alias("day"),
        F.inline(F.concat(changed("links", "before", True), changed("before", "links", False))),
    ).repartition(n, "src", "dst")
    # A link is added and removed in turns, so the event after an addition ends its run.
    until = F.date_sub(F.lead("day").over(Window.partitionBy("src", "dst").orderBy("day")), 1)
    runs = events.select("src", "dst", F.col("day").alias("first_cutoff"), until.alias("last_cutoff"), "added")
    return runs.where("added").drop("added")


#: Days that periods and links are sorted into to meet each other.
BUCKET_DAYS = 256


def links_in_periods(history: DataFrame, periods: DataFrame) -> DataFrame:
    """period, src, dst, n_days: the links in force during each period, and on how many of its days.

    ``history`` comes from :func:`link_history`; ``periods`` has columns
    period, first_day and last_day (both included), and periods may overlap.
    Both are dealt to the buckets of days that they touch and meet there, so
    no link is compared with a period far from it.  A pair that meets in
    several buckets counts in the first.
    """
    bucket = lambda day: F.floor(F.unix_date(day) / BUCKET_DAYS)
    valid = periods.where(F.col("first_day") <= F.col("last_day"))
    span = valid.agg(F.min("first_day").alias("a"), F.max("last_day").alias("b")).first()
    first, last = F.greatest("first_cutoff", F.lit(span["a"])), F.least("last_cutoff", F.lit(span["b"]))
    held = history.select("src", "dst", first.alias("held_first"), last.alias("held_last")).where("held_first <= held_last")
    dealt = lambda df, a, b: df.select("*", F.explode(F.sequence(bucket(a), bucket(b))).alias("bucket"))
    met = dealt(held, "held_first", "held_last").join(dealt(valid, "first_day", "last_day"), "bucket")
    start, end = F.greatest("held_first", "first_day"), F.least("held_last", "last_day")
    days = met.where((start <= end) & (F.col("bucket") == bucket(start)))
    return days.groupBy("period", "src", "dst").agg(F.sum(F.datediff(end, start) + 1).alias("n_days"))
