"""Date and timestamp expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The written day: zero-padded year-month-day.
DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# A whole-second ISO 8601 instant ending in Z or a +hh:mm / -hh:mm offset.
INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})$"


def written_day(ts_text: Column) -> Column:
    """The day written before the first 'T', if it names a real day; else null.

    The time of day and any offset are ignored, so the day is the one the
    writer saw, not the UTC day.
    """
    day = F.substring_index(ts_text, "T", 1)
    return F.when(day.rlike(DAY_PATTERN), F.try_to_date(day, "yyyy-MM-dd"))


def epoch_millis(ts_text: Column) -> Column:
    """Milliseconds since the epoch of a whole-second instant with a zone, else null."""
    parsed = F.try_to_timestamp(ts_text, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    return F.when(ts_text.rlike(INSTANT_PATTERN), F.unix_millis(parsed))


def utc_text(epoch_ms: Column) -> Column:
    """Format epoch milliseconds as yyyy-MM-ddTHH:mm:ssZ in UTC.

    Whole seconds are added to a zone-less epoch and the zone-less value is
    cast to text, so the session time zone plays no part in the result
    (formatting functions would convert through the session zone).
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    seconds = F.floor(epoch_ms / 1000).cast("decimal(18,6)")
    local = epoch + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
    text = F.regexp_replace(local.cast("string"), " ", "T")
    return F.when(epoch_ms.isNotNull(), F.concat(text, F.lit("Z")))
