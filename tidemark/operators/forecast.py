"""Forecasting changes per 15-minute slot for the next day.

The feed follows a daily cycle, so the forecast for a slot of the next day
is the average count of the same slot of the day over the days seen, with
empty slots counted as zero, more recent days weighted more (exponential
decay).  Everything runs on the slot-count table, which holds 96 rows per
day whatever the feed's volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.times import calendar_day, plus_minutes
from tidemark.plans.models import change_slot_counts
from tidemark.session import ensure_checkpoint_dir

SLOTS_PER_DAY = 96


def slot_of_day(ts: str) -> F.Column:
    """Index of the 15-minute slot within its day, 0 to 95."""
    return (F.hour(ts) * 4 + F.floor(F.minute(ts) / 15)).cast("int")


def daily_slot_grid(counts: DataFrame) -> DataFrame:
    """Every (day, slot of day) from the first to the last day seen, zero-filled."""
    days = counts.select(calendar_day("time_slot_start").alias("day"))
    bounds = days.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    grid = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day")).select(
        "day", F.explode(F.sequence(F.lit(0), F.lit(SLOTS_PER_DAY - 1))).alias("slot")
    )
    observed = counts.select(
        calendar_day("time_slot_start").alias("day"),
        slot_of_day("time_slot_start").alias("slot"),
        "num_changes",
    )
    return grid.join(observed, ["day", "slot"], "left").select(
        "day", "slot", F.coalesce("num_changes", F.lit(0)).cast("double").alias("n")
    )


def forecast_from_counts(counts: DataFrame, half_life_days: float = 7.0) -> DataFrame:
    """Next-day forecast per slot from slot counts (``time_slot_start, num_changes``)."""
    ensure_checkpoint_dir(counts.sparkSession)
    # the slot counts are small (96 rows a day) and read three times below
    counts = counts.checkpoint()
    grid = daily_slot_grid(counts)
    last = counts.agg(F.max(calendar_day("time_slot_start"))).scalar()
    age = F.datediff(last, F.col("day")).cast("double")
    weight = F.pow(F.lit(0.5), age / F.lit(half_life_days))
    per_slot = grid.groupBy("slot").agg(
        (F.sum(weight * F.col("n")) / F.sum(weight)).alias("forecast"),
        F.count(F.lit(1)).alias("basis_days"),
        F.stddev_pop("n").alias("spread"),
    )
    next_day = F.date_add(last, 1).cast("timestamp_ntz")
    start = next_day + F.make_dt_interval(F.lit(0), F.lit(0), (F.col("slot") * 15).cast("int"), F.lit(0))
    return per_slot.select(
        start.alias("time_slot_start"),
        plus_minutes(start, 15).alias("time_slot_end"),
        F.col("forecast").cast("double").alias("forecast"),
        F.greatest(F.col("forecast") - 2 * F.col("spread"), F.lit(0.0)).alias("low"),
        (F.col("forecast") + 2 * F.col("spread")).alias("high"),
        F.col("basis_days").cast("int").alias("basis_days"),
    )


def slot_volume_forecast(changes: DataFrame, half_life_days: float = 7.0) -> DataFrame:
    """Forecast of changes per 15-minute slot of the day after the last one seen."""
    counts = change_slot_counts(changes).select("time_slot_start", "num_changes").where(
        F.col("time_slot_start").isNotNull()
    )
    return forecast_from_counts(counts, half_life_days)
