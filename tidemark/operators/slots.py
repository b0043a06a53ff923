"""Time slots: assigning changes to 15-minute slots and counting them.

The busiest-slots model labels each 15-minute slot with an end half an hour
after its start; the label is kept as the model defines it, while
:func:`rolling_window_counts` gives true 30-minute windows sliding by 15.

Counting aggregates first (map-side partial counts, then a shuffle of at most
one row per slot per task), so everything after the count touches slots, not
changes: at most 96 rows per day, whatever the feed's volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.times import parse_change_time, plus_minutes, slot_start

SLOT_MINUTES = 15
LABEL_MINUTES = 30


def with_change_time(df: DataFrame, text_col: str = "timestamp", out: str = "change_time") -> DataFrame:
    """Add the parsed, zoneless change time."""
    return df.withColumn(out, parse_change_time(text_col))


def assign_slots(
    df: DataFrame,
    time_col: str = "change_time",
    slot_minutes: int = SLOT_MINUTES,
    label_minutes: int = LABEL_MINUTES,
) -> DataFrame:
    """Add ``time_slot_start`` and the model's ``time_slot_end`` label."""
    return df.withColumn("time_slot_start", slot_start(time_col, slot_minutes)).withColumn(
        "time_slot_end", plus_minutes("time_slot_start", label_minutes)
    )


def slot_counts(
    df: DataFrame,
    time_col: str = "change_time",
    by: tuple[str, ...] = (),
    slot_minutes: int = SLOT_MINUTES,
    label_minutes: int = LABEL_MINUTES,
) -> DataFrame:
    """Rows per non-empty slot (and per ``by`` columns), every row counted.

    A null time forms one slot with null bounds.  The end label is derived
    after the count, so the shuffle carries only the start.
    """
    counted = (
        df.select(*by, slot_start(time_col, slot_minutes).alias("time_slot_start"))
        .groupBy(*by, "time_slot_start")
        .agg(F.count(F.lit(1)).alias("num_changes"))
    )
    return counted.select(
        *by,
        "time_slot_start",
        plus_minutes("time_slot_start", label_minutes).alias("time_slot_end"),
        "num_changes",
    )


def rolling_window_counts(
    df: DataFrame,
    time_col: str = "change_time",
    by: tuple[str, ...] = (),
    step_minutes: int = SLOT_MINUTES,
    width_steps: int = 2,
) -> DataFrame:
    """Counts of windows ``[s, s + width)`` for every ``s`` on a step multiple.

    Each change lies in ``width_steps`` windows.  The changes are first
    counted per step-long slot; a window's count is the sum of the slot
    counts it covers, so the fan-out happens on the small slot table rather
    than on every change.  Windows with no change give no row.
    """
    slots = (
        df.select(*by, slot_start(time_col, step_minutes).alias("s"))
        .where(F.col("s").isNotNull())
        .groupBy(*by, "s")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    offsets = F.array(*[F.lit(k * step_minutes) for k in range(width_steps)])
    spread = slots.select(
        *by,
        "n",
        F.explode(
            F.transform(offsets, lambda m: F.col("s") - F.make_dt_interval(F.lit(0), F.lit(0), m, F.lit(0)))
        ).alias("window_start"),
    )
    return spread.groupBy(*by, "window_start").agg(F.sum("n").cast("long").alias("num_changes")).select(
        *by,
        "window_start",
        plus_minutes("window_start", step_minutes * width_steps).alias("window_end"),
        "num_changes",
    )
