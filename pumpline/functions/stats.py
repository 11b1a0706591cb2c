"""Exact order statistics per group, computed with window ranks instead of collecting values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(df: DataFrame, group: list[str], value: str, quantiles: dict[str, float], extra_aggs=()) -> DataFrame:
    """One row per group with each named quantile of ``value``, interpolated linearly between
    order statistics (position q·(n-1) of the sorted non-null values), as numpy and Spark's
    ``percentile`` do. Rows with a null value are ignored."""
    rows = df.where(F.col(value).isNotNull())
    w = Window.partitionBy(*group).orderBy(value)
    ranked = rows.withColumn("_r", F.row_number().over(w)).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy(*group))
    )
    aggs = [F.first("_n").alias("_n")]
    for name, q in quantiles.items():
        pos = F.lit(q) * (F.col("_n") - 1)
        lo = F.floor(pos) + 1
        hi = F.least(lo + 1, F.col("_n"))
        aggs.append(F.max(F.when(F.col("_r") == lo, F.col(value))).alias(f"_{name}_lo"))
        aggs.append(F.max(F.when(F.col("_r") == hi, F.col(value))).alias(f"_{name}_hi"))
    out = ranked.groupBy(*group).agg(*aggs, *extra_aggs)
    for name, q in quantiles.items():
        pos = F.lit(q) * (F.col("_n") - 1)
        frac = pos - F.floor(pos)
        lo_v, hi_v = F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
        out = out.withColumn(name, (lo_v + frac * (hi_v - lo_v)).cast("double"))
    drops = ["_n"] + [f"_{n}_{s}" for n in quantiles for s in ("lo", "hi")]
    return out.drop(*drops)


def with_quantiles(counts: DataFrame, group: list[str], value: str, times: str, quantiles: dict[str, float]) -> DataFrame:
    """Add each named quantile of a group to its rows, of which each stands for ``times`` equal values.

    Same results as ``exact_percentiles`` over all values, from running totals of the distinct ones."""
    whole = Window.partitionBy(*group)
    rows = counts.withColumns({"_upto": F.sum(times).over(whole.orderBy(value)), "_total": F.sum(times).over(whole)})

    def quantile(q: float) -> Column:
        place = F.lit(q) * (F.col("_total") - 1)
        low, high = (F.min(F.when(F.col("_upto") > edge, F.col(value))).over(whole) for edge in (F.floor(place), F.ceil(place)))
        return low + (high - low) * (place - F.floor(place))

    return rows.withColumns({name: quantile(q) for name, q in quantiles.items()}).drop("_upto", "_total")


def medians_of_sizes(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """Count ``n``, ``mean`` and exact ``median`` of non-negative values per group; one group may hold most rows.

    Values are counted in narrow ranges, 64 for each doubling of the value. Only those in the ranges that
    hold the middle are then ranked, so no other value is moved."""
    rows = df.select(*group, value, F.coalesce(F.floor(F.log2(value) * 64), F.lit(-(1 << 20))).alias("_range"))
    ranges = rows.groupBy(*group, "_range").agg(F.count(F.lit(1)).alias("_size"), F.sum(value).alias("_sum"))
    whole = Window.partitionBy(*group)
    below = F.coalesce(F.sum("_size").over(whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = ranges.withColumns({"_below": below, "n": F.sum("_size").over(whole), "mean": F.sum("_sum").over(whole) / F.sum("_size").over(whole)})
    first, last = (edge((F.col("n") - 1) / 2) for edge in (F.floor, F.ceil))
    middle = ranges.where((F.col("_below") + F.col("_size") > first) & (F.col("_below") <= last)).drop("_size", "_sum")

    counts = rows.join(F.broadcast(middle), [*group, "_range"]).groupBy(*middle.columns, value).agg(F.count(F.lit(1)).alias("_times"))
    upto = F.col("_below") + F.sum("_times").over(Window.partitionBy(*group, "_range").orderBy(value))
    low, high = (F.min(F.when(F.col("_upto") > place, F.col(value))) for place in (first, last))
    return counts.withColumn("_upto", upto).groupBy(*group, "n", "mean").agg(((low + high) / 2).alias("median"))
