"""Cheap estimates: distinct pages per day, heavy-hitter pages, slot quantiles.

``approx_count_distinct`` is HyperLogLog++ (fixed-size registers merged
map-side); ``percentile_approx`` is a mergeable quantile summary.  Both keep
per-group state bounded whatever the input size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.times import calendar_day, parse_change_time
from tidemark.plans.models import change_slot_counts


def approx_distinct_pages_per_day(changes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null page ids per calendar day.

    ``rsd`` is the relative standard deviation of the estimate; 0.01 keeps
    a 5% error bound five standard deviations away.
    """
    rows = changes.select("pageid", calendar_day(parse_change_time("timestamp")).alias("day"))
    return rows.groupBy("day").agg(F.approx_count_distinct("pageid", rsd).cast("double").alias("distinct_pages"))


def heavy_pages(changes: DataFrame, min_share: float = 0.01, report_share: float = 0.0075) -> DataFrame:
    """Pages holding at least ``min_share`` of the rows with a page id.

    Counts are exact (a map-side-combined hash aggregate, one row per page
    per task in the shuffle), so every page at or above ``min_share`` is
    returned and none below ``report_share``; ``share`` is exact too.  The
    total is a scalar subquery, not a join.
    """
    if report_share > min_share:
        raise ValueError("report_share must not exceed min_share")
    keyed = changes.where(F.col("pageid").isNotNull()).select("pageid")
    per_page = keyed.groupBy("pageid").agg(F.count(F.lit(1)).alias("n"))
    total = keyed.agg(F.count(F.lit(1))).scalar()
    return per_page.select("pageid", (F.col("n") / total).cast("double").alias("share")).where(
        F.col("share") >= F.lit(report_share)
    )


def approx_slot_quantiles(changes: DataFrame, qs: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of changes per non-empty 15-minute slot."""
    counts = change_slot_counts(changes)
    est = counts.agg(F.percentile_approx("num_changes", list(qs), accuracy).alias("v"))
    return est.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value"))).alias("z")
    ).select(F.col("z.q").cast("double").alias("q"), F.col("z.value").cast("long").alias("value"))
