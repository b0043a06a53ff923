"""Scan ranges: cutting spans into hourly ranges and re-splitting hot ones.

A feed is requested in ranges, and a range is paged through serially, so a
range that holds far more changes than the rest makes one long task.  The
remedy is shorter ranges where the feed is busy: :func:`resplit_ranges`
halves ranges until none holds more than one feed page of changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.times import clip_range_end, epoch_seconds, from_epoch_seconds
from tidemark.session import ensure_checkpoint_dir


def split_spans(spans: DataFrame, lo: str = "lo", hi: str = "hi", step_minutes: int = 60) -> DataFrame:
    """Cut each span ``[lo, hi]`` into ranges anchored at ``lo``.

    Ranges are ``[lo + k step, min(lo + (k+1) step, hi)]`` while
    ``lo + k step < hi``: neighbours share an endpoint, the last is clipped,
    and an empty or reversed span gives no range (and no error).  Other
    columns of ``spans`` are kept.
    """
    step = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(step_minutes), F.lit(0))
    starts = F.when(F.col(lo) < F.col(hi), F.sequence(F.col(lo), F.col(hi), step))
    keep = [c for c in spans.columns if c not in (lo, hi)]
    exploded = spans.select(*keep, F.col(hi).alias("_hi"), F.explode(starts).alias("range_start"))
    return exploded.where(F.col("range_start") < F.col("_hi")).select(
        *keep,
        "range_start",
        clip_range_end("range_start", step_minutes, "_hi").alias("range_end"),
    )


def _bisect_path(t: Column, lo: Column, hi: Column, levels: int) -> Column:
    """Array of ``(lo, hi)`` pairs, the bisection-tree nodes containing ``t``.

    Element 0 is ``[lo, hi)``; each next element is the half of the
    previous one that holds ``t``, split at ``lo + floor((hi - lo) / 2)``.
    """
    root = F.array(F.struct(lo.alias("lo"), hi.alias("hi")))

    def step(acc: Column, _i: Column) -> Column:
        last = F.element_at(acc, -1)
        mid = last["lo"] + F.floor((last["hi"] - last["lo"]) / 2)
        nxt = F.when(t < mid, F.struct(last["lo"].alias("lo"), mid.alias("hi"))).otherwise(
            F.struct(mid.alias("lo"), last["hi"].alias("hi"))
        )
        return F.when(last["hi"] - last["lo"] > 1, F.concat(acc, F.array(nxt))).otherwise(acc)

    return F.aggregate(F.sequence(F.lit(1), F.lit(levels)), root, step)


def bisection_tree(spark, lengths: list[int]) -> DataFrame:
    """Every node of the bisection tree of ``[0, length)``, per offset.

    One row per (length, offset, node containing the offset): at most
    ``length * (log2(length) + 1)`` rows per length, fixed by the range
    length and independent of the data, so it is safe to broadcast.
    """
    out = None
    for length in lengths:
        levels = max(1, (length - 1).bit_length())
        offsets = spark.range(length).select(F.col("id").alias("off"))
        nodes = offsets.select(
            F.lit(length).cast("long").alias("len"),
            "off",
            F.explode(_bisect_path(F.col("off"), F.lit(0).cast("long"), F.lit(length).cast("long"), levels)).alias("n"),
        ).select("len", "off", F.col("n.lo").alias("node_lo"), F.col("n.hi").alias("node_hi"))
        out = nodes if out is None else out.unionByName(nodes)
    return out


def resplit_ranges(
    events: DataFrame,
    span_start: str,
    span_end: str,
    max_per_range: int = 500,
    step_minutes: int = 60,
    time_col: str = "change_time",
    key_col: str = "rcid",
) -> DataFrame:
    """Split half-open ranges ``[lo, hi)`` until each holds at most ``max_per_range`` keys.

    Starts from ``step_minutes`` ranges tiling ``[span_start, span_end)``;
    a range with more distinct ``key_col`` values than the limit and longer
    than a second becomes ``[lo, mid)`` and ``[mid, hi)``.  Returns the final
    ranges with their distinct-key counts, empty ones included.

    One shuffle of the data: each key is grouped with its distinct seconds.
    The bisection tree depends only on a range's length, so it is built
    once per length over the range's second offsets (a small table, sized
    by the range length, broadcast).  Keys seen at a single second are
    additive and are counted per second first, so the tree fan-out runs on
    a table bounded by the span's seconds, not by the data; the rare keys
    seen at several seconds are placed in the tree one by one and counted
    once per node.  The split decisions are then taken on the small node
    table.  Counts only shrink down the tree, so a node over the limit
    always has split ancestors.
    """
    spark = events.sparkSession
    span_lo = F.lit(span_start).cast("timestamp_ntz")
    span_hi = F.lit(span_end).cast("timestamp_ntz")
    step_s = step_minutes * 60
    lo_s = _epoch(span_start)
    hi_s = _epoch(span_end)
    if hi_s <= lo_s:
        return spark.createDataFrame([], "range_start timestamp_ntz, range_end timestamp_ntz, num_changes bigint")
    last_len = (hi_s - lo_s) % step_s or step_s
    lengths = sorted({step_s, last_len})
    tree = bisection_tree(spark, lengths)

    in_span = events.where(
        F.col(time_col).isNotNull() & (F.col(time_col) >= span_lo) & (F.col(time_col) < span_hi)
    ).select(F.col(key_col).alias("k"), epoch_seconds(time_col).alias("t"))
    # one shuffle by key: each key with its distinct seconds (a key has few versions)
    per_key = in_span.groupBy("k").agg(F.collect_set("t").alias("ts"))

    def locate(df: DataFrame) -> DataFrame:
        off = (F.col("t") - F.lit(lo_s)) % F.lit(step_s)
        root = F.col("t") - off
        last_root = lo_s + ((hi_s - lo_s - 1) // step_s) * step_s
        return df.withColumn("root", root).withColumn(
            "len", F.when(F.col("root") == F.lit(last_root), F.lit(last_len)).otherwise(F.lit(step_s)).cast("long")
        ).withColumn("off", off)

    # the tree's size follows from the range lengths alone; broadcast it when
    # that bound is small (always, for hour-long ranges: about 47,000 rows)
    tree_rows = sum(n * max(1, (n - 1).bit_length()) for n in lengths)
    tree_side = F.broadcast(tree) if tree_rows <= 5_000_000 else tree

    def to_nodes(df: DataFrame, *keep: str) -> DataFrame:
        return locate(df).join(tree_side, ["len", "off"]).select(
            *keep, (F.col("root") + F.col("node_lo")).alias("lo"), (F.col("root") + F.col("node_hi")).alias("hi")
        )

    # keys seen at one second add up per second: count them per second, then per node
    per_second = (
        per_key.where(F.size("ts") == 1)
        .select(F.col("ts")[0].alias("t"))
        .groupBy("t")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    single = to_nodes(per_second, "n").groupBy("lo", "hi").agg(F.sum("n").alias("n"))
    # keys seen at several seconds must count once per node: place each exactly
    multi = (
        to_nodes(per_key.where(F.size("ts") > 1).select("k", F.explode("ts").alias("t")), "k")
        .distinct()
        .groupBy("lo", "hi")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # the node table is small and read twice below: compute it once
    ensure_checkpoint_dir(spark)
    counts = (
        single.unionByName(multi)
        .groupBy("lo", "hi")
        .agg(F.sum("n").cast("long").alias("num_changes"))
        .checkpoint()
    )

    n_roots = (hi_s - lo_s + step_s - 1) // step_s
    roots = spark.range(n_roots).select(
        (F.lit(lo_s) + F.col("id") * step_s).alias("lo"),
        F.least(F.lit(lo_s) + (F.col("id") + 1) * step_s, F.lit(hi_s)).alias("hi"),
    )
    over = (F.col("num_changes") > max_per_range) & (F.col("hi") - F.col("lo") > 1)
    mid = F.col("lo") + F.floor((F.col("hi") - F.col("lo")) / 2).cast("long")
    children = counts.where(over).select(
        F.explode(
            F.array(
                F.struct(F.col("lo").alias("lo"), mid.alias("hi")),
                F.struct(mid.alias("lo"), F.col("hi").alias("hi")),
            )
        ).alias("c")
    ).select("c.lo", "c.hi")
    final = (
        roots.unionByName(children)
        .join(counts, ["lo", "hi"], "left")
        .withColumn("num_changes", F.coalesce("num_changes", F.lit(0)).cast("long"))
        .where(~over)
    )
    return final.select(
        from_epoch_seconds("lo").alias("range_start"),
        from_epoch_seconds("hi").alias("range_end"),
        "num_changes",
    )


def _epoch(text: str) -> int:
    import datetime

    moment = datetime.datetime.fromisoformat(text)
    return int((moment - datetime.datetime(1970, 1, 1)).total_seconds())
