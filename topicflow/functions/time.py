"""Time helpers that do not depend on the session time zone.

Days, hours and printed bounds are always UTC: they are computed from epoch seconds,
so a session configured for another zone still gets the same answer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / SECONDS_PER_DAY).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """UTC hour of day, 0-23."""
    return F.pmod(F.floor(F.unix_seconds(_col(ts)) / 3600), 24).cast("int")


def day_start(day: str | Column) -> Column:
    """The instant a UTC date begins."""
    return F.timestamp_seconds(F.unix_date(_col(day)).cast("long") * SECONDS_PER_DAY)


def format_utc(ts: str | Column) -> Column:
    """Render a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    secs = F.unix_seconds(_col(ts))
    sod = F.pmod(secs, SECONDS_PER_DAY)
    return F.when(
        secs.isNotNull(),
        F.format_string(
            "%s %02d:%02d:%02d",
            utc_date(ts).cast("string"),
            (sod / 3600).cast("int"),
            (F.pmod(sod, 3600) / 60).cast("int"),
            F.pmod(sod, 60).cast("int"),
        ),
    )


# Feed time layouts. The weekday is required in form (three letters) but not checked against
# the date; the offset must be numeric (+hhmm / -hhmm), anything else parses to null.
FLAT_TIME_FORMAT = "EEE MMM dd HH:mm:ss Z yyyy"
ENVELOPE_TIME_FORMAT = "EEE, dd MMM yyyy HH:mm:ss Z"

_LAYOUTS = {
    # layout -> (weekday prefix regex, pattern of the rest)
    FLAT_TIME_FORMAT: (r"^[A-Za-z]{3} ", "MMM dd HH:mm:ss Z yyyy"),
    ENVELOPE_TIME_FORMAT: (r"^[A-Za-z]{3}, ", "dd MMM yyyy HH:mm:ss Z"),
}


def parse_feed_time(raw: str | Column, layout: str) -> Column:
    """Parse a feed time string to a TIMESTAMP, null when it does not match ``layout``.

    Spark's parser rejects weekday fields (``EEE``), so the weekday prefix is matched by a
    regular expression and cut off before parsing the rest with ``try_to_timestamp``.
    """
    prefix, rest = _LAYOUTS[layout]
    c = _col(raw)
    stripped = F.regexp_replace(c, prefix, "")
    return F.when(c.rlike(prefix), F.try_to_timestamp(stripped, F.lit(rest)))
