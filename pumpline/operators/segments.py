"""Gap-filled bin means without materialising every signal at every timeline timestamp.

Filling a series on its network's timeline yields one row per signal and timestamp: the number
of signals times the number of distinct timestamps of all of them, quadratic in the number of
unsynchronised transmitters. The 15-minute series only needs, per bin, the sum and count of the
filled values, and between two observations a fill is a simple function of position or time:

* linear by position: the sum over positions x..y is n·v0 + (v1 - v0)·Σ(p - p0)/(p1 - p0), with
  Σ(p - p0) = n·((x - p0) + (y - p0))/2;
* linear by time: the same with Σ(t - t0), taken from running sums of timestamps within each
  bin of the timeline (exact in 64-bit integers);
* forward, backward and zero-order holds: n·v0 or n·v1;
* nearest: m·v0 + (n - m)·v1, where m positions lie up to the gap's midpoint in time. Midpoints
  are ranked on the timeline together with the readings.

Readings are sorted once within (network, bin), where gaps inside the bin are summed. What is left
is one row per series and bin with its first and last reading. Those rows are sorted within each
series, which gives every bin the readings before and after it. Work grows with readings plus bins,
not with their product, and only these two steps move rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.columns import MICROS_PER_MINUTE, bin_grid, floor_micros, from_micros, micros
from ..functions.joins import PARTS, spread
from ..functions.sequence import with_previous

_HOLD_AFTER_LAST = ("linear", "time", "ffill", "pad")
_SERIES = ["network_id", "signal"]
# Kinds of rows in a bin, in the order they take at equal times.
_CELL, _READING, _MIDPOINT = 0, 1, 2


def _number(method: Column) -> Column:
    """A method's place in ``config.FILL_METHODS``, from 1; null for an unknown one. Rows with numbers are
    smaller than rows with names, and can be grouped without sorting them."""
    return F.nullif(F.array_position(F.array(*(F.lit(m) for m in config.FILL_METHODS)), method), F.lit(0)).cast("int")


def _is(method: Column, *names: str) -> Column:
    return method.isin(*(config.FILL_METHODS.index(n) + 1 for n in names))


def _cells(raw: DataFrame, methods: DataFrame | None, minutes: int) -> DataFrame:
    """One row per series and bin of its network's grid, with the series' method."""
    network = Window.partitionBy("network_id")
    series = raw.groupBy(*_SERIES).agg(F.min("ts").alias("_from"), F.max("ts").alias("_to"))
    series = series.withColumns({"_from": F.min("_from").over(network), "_to": F.max("_to").over(network)})
    if methods is not None:
        series = series.join(methods.select(*_SERIES, "method"), _SERIES, "left")
    else:
        series = series.withColumn("method", F.lit(None).cast("string"))
    return series.repartition(PARTS, *_SERIES).select(
        *_SERIES, _number(F.coalesce("method", F.lit("linear"))).alias("method"), F.explode(bin_grid("_from", "_to", minutes)).alias("bin")
    ).withColumns({"bin": micros("bin"), "t_us": micros("bin"), "kind": F.lit(_CELL)})


def _midpoints(raw: DataFrame, methods: DataFrame, minutes: int) -> DataFrame:
    """The midpoint in time of each gap that is filled with the nearest reading, in the bin that holds it."""
    nearest = raw.join(methods.where(F.col("method") == "nearest"), _SERIES, "left_semi")
    rows = nearest.select(*_SERIES, micros("ts").alias("t_us")).withColumn("bin", floor_micros("t_us", minutes * MICROS_PER_MINUTE))
    rows = rows.repartition(*_SERIES, "bin").distinct()
    rows = with_previous(rows, _SERIES, "t_us", "bin", ["t_us"]).where(F.col("prev_t_us").isNotNull())
    rows = rows.select(*_SERIES, F.shiftright(F.col("prev_t_us") + F.col("t_us"), 1).alias("t_us"), F.lit(_MIDPOINT).alias("kind"))
    return rows.withColumn("bin", floor_micros("t_us", minutes * MICROS_PER_MINUTE))


def _piece_sum(method, n, v0, v1, p_rel_sum, t_rel_sum, p_span, t_span, early):
    """Sum of the filled values of ``n`` interior positions of a gap between (p0, t0, v0) and
    (p1, t1, v1); ``p_rel_sum`` and ``t_rel_sum`` are Σ(p - p0) and Σ(t - t0) over them, and
    ``early`` of them are no later than the gap's midpoint."""
    return (
        F.when(_is(method, "linear"), n * v0 + (v1 - v0) * p_rel_sum / p_span)
        .when(_is(method, "time", "slinear"), n * v0 + (v1 - v0) * t_rel_sum / t_span)
        .when(_is(method, "ffill", "pad", "zero"), n * v0)
        .when(_is(method, "bfill"), n * v1)
        .when(_is(method, "nearest"), early * v0 + (n - early) * v1)
    )


def _summed_bins(rows: DataFrame) -> DataFrame:
    """Per series and bin: its own readings and the gaps between them, summed and counted.

    ``rank`` is a row's position among the bin's distinct reading times and ``t_sum`` their running sum
    since the bin's start; ``size`` and ``t_total`` are those of the whole bin. ``first`` and ``last`` are
    the series' own readings at the edges, ``midpoint`` the rank of its last midpoint."""
    # Bins come first, since few rows of a task share one: sorting then seldom compares names.
    network = Window.partitionBy("bin", "network_id")
    in_order, is_reading = network.orderBy("t_us", "kind"), F.col("kind") == _READING
    since_start = F.col("t_us") - F.col("bin")
    repeated = (F.lag("t_us").over(in_order) == F.col("t_us")) & (F.lag("kind").over(in_order) == _READING)
    rows = rows.withColumn("_new", is_reading & ~F.coalesce(repeated, F.lit(False)))
    upto = network.orderBy("t_us")
    whole = upto.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    times, total = F.sum(F.col("_new").cast("long")), F.sum(F.when(F.col("_new"), since_start))
    rows = rows.withColumns({
        "rank": times.over(upto), "t_sum": F.coalesce(total.over(upto), F.lit(0)),
        "size": times.over(whole), "t_total": F.coalesce(total.over(whole), F.lit(0)),
    })

    earlier = Window.partitionBy("bin", "network_id", "signal").orderBy("t_us", "kind").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({
        "_prev": F.last(F.when(is_reading, F.struct("rank", "t_us", "t_sum", "value")), ignorenulls=True).over(earlier),
        "_mid": F.last(F.when(F.col("kind") == _MIDPOINT, F.col("rank")), ignorenulls=True).over(earlier),
        "_method": F.last("method", ignorenulls=True).over(earlier),
    })
    prev, n = F.col("_prev"), F.col("rank") - F.col("_prev.rank") - 1
    times = F.col("t_sum") - since_start - prev["t_sum"] - n * (prev["t_us"] - F.col("bin"))
    filled = _piece_sum(
        F.col("_method"), n.cast("double"), prev["value"], F.col("value"), (n * (n + 1)).cast("double") / 2.0, times.cast("double"),
        (n + 1).cast("double"), (F.col("t_us") - prev["t_us"]).cast("double"), (F.col("_mid") - prev["rank"]).cast("double"),
    )
    is_gap, at = is_reading & (n > 0), F.when(is_reading, F.col("t_us"))
    # Ranks and running sums grow with time, so the edges need no structs, which could only be grouped by sorting.
    bins = rows.groupBy("bin", "network_id", "signal").agg(
        F.max("method").alias("method"), F.max("size").alias("size"), F.max("t_total").alias("t_total"),
        F.sum(F.when(is_reading, F.col("value"))).alias("s"),
        F.sum(F.when(is_gap, filled)).alias("s_gaps"),
        F.count_if(is_reading).alias("c"),
        F.sum(F.when(is_gap & F.col("_method").isNotNull(), n)).alias("c_gaps"),
        F.max(F.when(F.col("kind") == _MIDPOINT, F.col("rank"))).alias("midpoint"),
        *(edge(F.when(is_reading, F.col(c))).alias(f"{name}_{c}") for name, edge in (("first", F.min), ("last", F.max)) for c in ("rank", "t_us", "t_sum")),
        F.min_by("value", at).alias("first_value"), F.max_by("value", at).alias("last_value"), F.min_by("_mid", at).alias("first_midpoint"),
    )

    def reading(name: str, *columns: str) -> Column:
        return F.when(F.col("c") > 0, F.struct(*(F.col(f"{name}_{c}").alias(c) for c in columns))).alias(name)

    return bins.select(
        *_SERIES, "bin", "method", "size", "t_total", "s", "s_gaps", "c", "c_gaps", "midpoint",
        reading("first", "t_us", "rank", "t_sum", "value", "midpoint"), reading("last", "t_us", "rank", "t_sum", "value"),
    )


def _stretch(x: Column, y: Column, times: Column, midpoint: Column, left: Column, right: Column, width: int) -> tuple[Column, Column]:
    """Sum and count of the filled values at ranks ``x`` to ``y`` of a bin, between readings ``left`` and
    ``right`` of which one may be missing. ``times`` sums their times since the bin's start."""
    method, start, n = F.col("method"), F.col("bin"), y - x + 1
    mid = floor_micros(F.shiftright(left["t_us"] + right["t_us"], 1), width)
    early = F.when(mid > start, n).when(mid < start, F.lit(0)).otherwise(F.greatest(F.lit(0), F.least(n, midpoint - x + 1)))
    positions = n.cast("double") * (2 * (F.col("before_bin") - left["position"]) + x + y).cast("double") / 2.0
    between = _piece_sum(
        method, n.cast("double"), left["value"], right["value"], positions, (times + n * (start - left["t_us"])).cast("double"),
        (right["position"] - left["position"]).cast("double"), (right["t_us"] - left["t_us"]).cast("double"), early.cast("double"),
    )
    total = F.when(left.isNull(), n * right["value"]).when(right.isNull(), n * left["value"]).otherwise(between)
    applies = F.when(left.isNull(), _is(method, "bfill")).when(right.isNull(), _is(method, *_HOLD_AFTER_LAST)).otherwise(method.isNotNull())
    return F.when(applies & (n > 0), total), F.when(applies & (n > 0), n)


def resampled_by_segments(
    raw: DataFrame, methods: DataFrame | None, minutes: int = config.BIN_MINUTES, delivery: tuple[str, ...] = (), size: int | None = None
) -> DataFrame:
    """Same rows and values as filling every gap on the timeline and averaging into bins.

    ``raw`` may also hold readings as delivered. ``delivery`` then names the columns that tell a
    correction from a repeat, and the readings of a time are averaged where their bin is summed.
    ``size`` is the number of readings, which are counted if it is not given."""
    width = minutes * MICROS_PER_MINUTE
    readings = raw.select(*_SERIES, micros("ts").alias("t_us"), "value", F.lit(_READING).alias("kind"), *delivery)
    readings = readings.withColumn("bin", floor_micros("t_us", width))
    rows = readings.unionByName(_cells(raw, methods, minutes), allowMissingColumns=True)
    if methods is not None:
        rows = rows.unionByName(_midpoints(raw, methods, minutes), allowMissingColumns=True)

    size = raw.count() if size is None else size
    rows = spread(rows, "network_id", "bin", size=size)
    if delivery:
        rows = rows.distinct().groupBy(*_SERIES, "bin", "t_us", "kind", "method").agg(F.avg("value").alias("value"))

    series = Window.partitionBy(*_SERIES)
    earlier = series.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    later = series.orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, -1)

    def edge(name: str) -> Column:
        reading = F.col(name)
        return F.when(reading.isNotNull(), F.struct(reading["t_us"].alias("t_us"), (F.col("before_bin") + reading["rank"]).alias("position"), reading["value"].alias("value")))

    bins = spread(_summed_bins(rows), *_SERIES, size=size).withColumn("before_bin", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    bins = bins.withColumns({"_first": edge("first"), "_last": edge("last")})
    bins = bins.withColumn("_before", F.last("_last", ignorenulls=True).over(earlier)).withColumn("_after", F.last("_first", ignorenulls=True).over(later))

    empty = F.col("first").isNull()
    head = _stretch(
        F.lit(1), F.when(empty, F.col("size")).otherwise(F.col("first.rank") - 1),
        F.when(empty, F.col("t_total")).otherwise(F.col("first.t_sum") - (F.col("first.t_us") - F.col("bin"))),
        F.when(empty, F.col("midpoint")).otherwise(F.col("first.midpoint")), F.col("_before"), F.coalesce("_first", "_after"), width,
    )
    tail = _stretch(F.col("last.rank") + 1, F.col("size"), F.col("t_total") - F.col("last.t_sum"), F.col("midpoint"), F.col("_last"), F.col("_after"), width)
    sums = [F.col("s"), F.col("s_gaps"), head[0], F.when(~empty, tail[0])]
    counts = [F.col("c"), F.col("c_gaps"), head[1], F.when(~empty, tail[1])]
    parts = {f"_s{i}": x for i, x in enumerate(sums)} | {f"_c{i}": x for i, x in enumerate(counts)}
    bins = bins.select(*_SERIES, from_micros("bin").alias("ts"), *(x.alias(name) for name, x in parts.items()))

    def total(kind: str) -> Column:
        return sum((F.coalesce(c, F.lit(0)) for c in parts if c.startswith(kind)), F.lit(0))

    value = F.when(F.coalesce(*(c for c in parts if c.startswith("_s"))).isNotNull(), F.try_divide(total("_s"), total("_c")))
    return bins.select(*_SERIES, "ts", value.alias("value"))
