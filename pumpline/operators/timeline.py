"""The shared network timeline, gap filling and resampling into regular bins.

A network's timeline is the sorted set of timestamps at which any of its signals reported. Gaps
are filled on that timeline, one row per series and timeline timestamp, with each signal's
catalogued method; linear filling works by *position* on the timeline, so a signal's filled
values depend on when other signals reported. The filled values are then averaged into
15-minute bins; bins without a timeline timestamp stay null.

Positions are ranked within (network, hour) blocks and offset by the count of earlier blocks, and
the readings around a gap are looked up within (series, hour) blocks with a small per-block carry,
so neither a busy network nor a busy signal is ever sorted on a single task. Gaps meet the timeline
hour by hour, where their rows are made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.columns import MICROS_PER_HOUR, bin_grid, bin_start, from_micros, micros, ntz_literal
from ..functions.joins import spread, spread_join
from ..functions.sequence import time_block, with_position, with_previous
from .coverage import network_spans
from .ingest import NAMED_READINGS_CTE, series_list


def positioned_readings(raw: DataFrame, block_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Raw series rows with their block and their position on the network timeline."""
    rows = raw.select("network_id", "signal", "ts", "value").withColumn("block", time_block("ts", block_micros))
    rows = spread(rows, "network_id", "block", size=raw.count())
    return with_position(rows, ["network_id"], "ts", "block", name="position", dense=True)


def timeline(raw: DataFrame, block_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """(network_id, ts, block, position): the distinct timestamps of a network, ranked 1, 2, ..."""
    return positioned_readings(raw, block_micros).select("network_id", "ts", "block", "position").distinct()


def _inside_or_after(prev, nxt, inner):
    """Interpolated inside a gap, null before the first observation, last value after the last."""
    return F.when(prev.isNull(), None).when(nxt.isNull(), prev["value"]).otherwise(inner)


def fill_expression(method, p, t, prev, nxt):
    """Filled value at a timeline row from its neighbouring observations ``prev`` and ``nxt``
    (structs of position, t_us and value)."""
    p0, t0, v0 = prev["position"], prev["t_us"], prev["value"]
    p1, t1, v1 = nxt["position"], nxt["t_us"], nxt["value"]
    both = prev.isNotNull() & nxt.isNotNull()
    by_position = v0 + (v1 - v0) * (p - p0).cast("double") / (p1 - p0).cast("double")
    by_time = v0 + (v1 - v0) * (t - t0).cast("double") / (t1 - t0).cast("double")
    return (
        F.when(method == "linear", _inside_or_after(prev, nxt, by_position))
        .when(method == "time", _inside_or_after(prev, nxt, by_time))
        .when(method.isin("ffill", "pad"), v0)
        .when(method == "bfill", v1)
        .when(method == "nearest", F.when(both, F.when((t - t0) <= (t1 - t), v0).otherwise(v1)))
        .when(method == "zero", F.when(both, v0))
        .when(method == "slinear", F.when(both, by_time))
    )


def fill_gaps(
    raw: DataFrame,
    methods: DataFrame | None = None,
    block_micros: int = MICROS_PER_HOUR,
) -> DataFrame:
    """One row per series of ``raw`` and timestamp of its network's timeline, observed values
    kept and gaps filled by the series' method (``methods``: network_id, signal, method; linear
    when absent or null)."""
    key, reading = ["network_id", "signal"], F.struct("position", "t_us", "value")
    obs = positioned_readings(raw, block_micros).withColumn("t_us", micros("ts"))
    times = obs.groupBy("network_id", "block").agg(F.sort_array(F.collect_set(F.struct("position", "t_us"))).alias("_times"))
    edges = obs.groupBy("network_id").agg(F.min("block").alias("_first_block"), F.max("block").alias("_last_block"))

    # A gap before each reading, and one after the last reading of a series.
    paired = with_previous(obs, key, "ts", "block", ["position", "t_us", "value"])
    prev = F.struct(*[F.col(f"prev_{c}").alias(c) for c in ("position", "t_us", "value")])
    between = paired.where(F.coalesce(F.col("position") - F.col("prev_position") > 1, F.lit(True))).select(
        *key, F.when(F.col("prev_position").isNotNull(), prev).alias("_prev"), reading.alias("_next"),
        F.floor(F.col("prev_t_us") / F.lit(block_micros)).alias("_from"), F.col("block").alias("_to"),
    )
    after = obs.groupBy(*key).agg(F.max(reading).alias("_prev"), F.max("block").alias("_from"))
    gaps = between.unionByName(after, allowMissingColumns=True).join(edges, "network_id")
    if methods is not None:
        gaps = gaps.join(methods.select(*key, "method"), key, "left")
    else:
        gaps = gaps.withColumn("method", F.lit(None).cast("string"))
    gaps = gaps.withColumn("method", F.coalesce("method", F.lit("linear"))).withColumn(
        "block", F.explode(F.sequence(F.coalesce("_from", "_first_block"), F.coalesce("_to", "_last_block")))
    )

    # The timestamps of each gap are taken from its blocks where they are joined, so filled rows are never moved.
    start = F.col("_times")[0]["position"]
    low = F.greatest(F.coalesce(F.col("_prev.position") + 1, start), start)
    high = F.least(F.coalesce(F.col("_next.position"), start + F.size("_times")), start + F.size("_times"))
    inside = F.slice("_times", (low - start + 1).cast("int"), F.greatest(high - low, F.lit(0)).cast("int"))
    slots = gaps.join(times, ["network_id", "block"]).select(*key, "method", "_prev", "_next", F.inline(inside))
    filled = fill_expression(F.col("method"), F.col("position"), F.col("t_us"), F.col("_prev"), F.col("_next"))
    return slots.select(*key, from_micros("t_us").alias("ts"), filled.cast("double").alias("value")).unionByName(obs.select(*key, "ts", "value"))


def interpolate_linear(raw: DataFrame) -> DataFrame:
    """Gaps of every series filled linearly by position on its network's timeline."""
    return fill_gaps(raw, None)


def interpolate_by_config(raw: DataFrame, methods: DataFrame) -> DataFrame:
    """Gaps of every series filled with its catalogued method."""
    return fill_gaps(raw, methods)


def bin_series(values: DataFrame, spans_from: DataFrame, minutes: int = config.BIN_MINUTES) -> DataFrame:
    """Mean of ``values`` per series and bin, on the grid of bins from the bin of the network's
    first timestamp in ``spans_from`` to that of its last; bins without values are null."""
    means = values.groupBy("network_id", "signal", bin_start("ts", minutes).alias("ts")).agg(
        F.avg("value").alias("value")
    )
    return on_grid(means, spans_from, minutes)


def on_grid(means: DataFrame, spans_from: DataFrame, minutes: int = config.BIN_MINUTES) -> DataFrame:
    """Bin means (network_id, signal, ts, value) completed to every bin of the network's grid
    for every series of ``spans_from``; bins without a mean are null."""
    grid = network_spans(spans_from).select("network_id", F.explode(bin_grid("first_ts", "last_ts", minutes)).alias("ts"))
    cells = spread_join(grid.repartition("network_id", "ts"), series_list(spans_from), "network_id", "ts")
    return cells.join(means, ["network_id", "signal", "ts"], "left").select("network_id", "signal", "ts", "value")


def resample_mean(raw: DataFrame, minutes: int = config.BIN_MINUTES) -> DataFrame:
    """Raw values averaged into bins, without gap filling."""
    means = raw.groupBy("network_id", "signal", bin_start("ts", minutes).alias("ts")).agg(F.avg("value").alias("value"))
    return on_grid(means, means, minutes)


def resampled_series(raw: DataFrame, methods: DataFrame, minutes: int = config.BIN_MINUTES) -> DataFrame:
    """The regular series: gap-filled on the network timeline, then averaged into bins.

    Computed from the gaps between observations (see ``segments``) rather than from one row per
    signal and timeline timestamp; ``resampled_series_dense`` is the direct form."""
    from .segments import resampled_by_segments

    return resampled_by_segments(raw, methods, minutes)


def resampled_readings(readings: DataFrame, methods: DataFrame, minutes: int = config.BIN_MINUTES, size: int | None = None) -> DataFrame:
    """The regular series straight from named readings, which are moved once and need no stored raw series.

    ``size`` is their number or a little more; without it they are counted."""
    from .segments import resampled_by_segments

    return resampled_by_segments(readings.where(F.col("value").isNotNull()), methods, minutes, ("signal_id", "loaded_on"), size)


def resampled_series_dense(raw: DataFrame, methods: DataFrame, minutes: int = config.BIN_MINUTES) -> DataFrame:
    """The regular series computed from the filled value of every signal at every timestamp."""
    return bin_series(fill_gaps(raw, methods), raw, minutes)


def time_range(series: DataFrame, start=config.MODEL_START, end=config.MODEL_END) -> DataFrame:
    """Rows strictly inside (start, end); nulls kept."""
    lo, hi = ntz_literal(start), ntz_literal(end)
    return series.where((F.col("ts") > lo) & (F.col("ts") < hi))


# Expected results as DuckDB SQL: resampling without gap filling, built on the ingest SQL's raw series.
RAW_BINS_CTE = f"""
{NAMED_READINGS_CTE},
spans AS (SELECT network_id, time_bucket(INTERVAL 15 MINUTE, min(ts)) AS lo,
                 time_bucket(INTERVAL 15 MINUTE, max(ts)) AS hi FROM raw GROUP BY network_id),
bins AS (SELECT network_id, unnest(generate_series(lo, hi, INTERVAL 15 MINUTE)) AS ts FROM spans),
means AS (SELECT network_id, signal, time_bucket(INTERVAL 15 MINUTE, ts) AS ts, avg(value) AS value
          FROM raw GROUP BY ALL),
resampled AS (
    SELECT b.network_id, s.signal, b.ts, m.value
    FROM bins b JOIN (SELECT DISTINCT network_id, signal FROM raw) s ON s.network_id = b.network_id
    LEFT JOIN means m ON m.network_id = b.network_id AND m.signal = s.signal AND m.ts = b.ts
)
"""

RESAMPLE_MEAN_SQL = f"""
WITH {RAW_BINS_CTE}
SELECT network_id, signal, ts, value FROM resampled
"""
