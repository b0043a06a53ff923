"""Zoneless time handling for change times.

Change times travel as text such as ``2025-03-09T14:05:00Z``: whole seconds,
UTC by convention, with a literal ``Z``.  Everything here works on
``timestamp_ntz`` values, so the session time zone never shifts a result, and
every expression is a built-in Spark expression that stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layout of change times, in Spark's datetime pattern syntax.
ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_change_time(text: Column | str) -> Column:
    """ISO text to ``timestamp_ntz``; null stays null, malformed text raises.

    Spark's strict datetime parser rejects empty text, fractional seconds,
    unpadded fields, trailing text and impossible dates: with ANSI mode on
    it raises itself; with it off the null it returns is turned into an
    error, so malformed text is never silently null.  One parse per row,
    no regular expression.
    """
    t = _col(text)
    parsed = F.to_timestamp_ntz(t, F.lit(ISO_PATTERN))
    failure = F.raise_error(F.concat(F.lit("malformed change time: '"), t, F.lit("'"))).cast("timestamp_ntz")
    return F.when(t.isNull(), F.lit(None).cast("timestamp_ntz")).otherwise(F.coalesce(parsed, failure))


def format_change_time(ts: Column | str) -> Column:
    """``timestamp_ntz`` back to ISO text in whole seconds, with no zone shift."""
    s = _col(ts).cast("timestamp_ntz").cast("string")
    return F.concat(F.substring(s, 1, 10), F.lit("T"), F.substring(s, 12, 8), F.lit("Z"))


def truncate_minute(ts: Column | str) -> Column:
    """Drop seconds and fractions, keeping the ``timestamp_ntz`` type."""
    t = _col(ts)
    return t - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.extract(F.lit("SECOND"), t))


def slot_start(ts: Column | str, minutes: int = 15) -> Column:
    """Start of the aligned slot: seconds dropped, minus (minute mod n) minutes.

    ``minutes`` must divide 60 so that slots align on the hour.
    """
    if minutes <= 0 or 60 % minutes:
        raise ValueError(f"slot length must divide 60 minutes, got {minutes}")
    t = _col(ts)
    return t - F.make_dt_interval(
        F.lit(0), F.lit(0), F.minute(t) % F.lit(minutes), F.extract(F.lit("SECOND"), t)
    )


def plus_minutes(ts: Column | str, minutes: int) -> Column:
    """Add a whole number of minutes (negative to subtract)."""
    return _col(ts) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes), F.lit(0))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a zoneless time."""
    t = _col(ts)
    return (
        F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long") * 86400
        + F.hour(t).cast("long") * 3600
        + F.minute(t).cast("long") * 60
        + F.floor(F.extract(F.lit("SECOND"), t)).cast("long")
    )


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Inverse of :func:`epoch_seconds`, as ``timestamp_ntz``."""
    s = _col(seconds)
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
        F.floor(s / 86400).cast("int"), F.lit(0), F.lit(0), (s - F.floor(s / 86400) * 86400).cast("decimal(18,6)")
    )


def calendar_day(ts: Column | str) -> Column:
    """Calendar date of a zoneless time."""
    return F.to_date(_col(ts))


def hour_floor(ts: Column | str) -> Column:
    """Change time truncated to the hour, zoneless."""
    t = _col(ts)
    return truncate_minute(t) - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(t), F.lit(0))


def clip_range_end(lo: Column | str, step_minutes: int, end: Column | str) -> Column:
    """``min(lo + step, end)``: a range end clamped to the overall end."""
    return F.least(plus_minutes(lo, step_minutes), _col(end))
