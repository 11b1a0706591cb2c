"""Data coverage of the raw series: hourly counts, availability, density, daily coverage,
outages and approximate summaries for very many signals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.columns import MICROS_PER_HOUR, bin_grid, hour_start, seconds_between
from ..functions.joins import spread_join
from ..functions.sequence import time_block, with_previous
from ..functions.stats import with_quantiles
from .ingest import NAMED_READINGS_CTE, series_list


def network_spans(series: DataFrame) -> DataFrame:
    """First and last timestamp of each network over all its signals."""
    return series.groupBy("network_id").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def _count_hours(raw: DataFrame) -> DataFrame:
    """Readings per series and hour that has any."""
    return raw.groupBy("network_id", "signal", hour_start("ts").alias("ts")).agg(F.count(F.lit(1)).alias("n"))


def _hourly(counts: DataFrame, signals: DataFrame) -> DataFrame:
    """Counts of the given signals for every hour from a network's first to its last.

    The hours come from the counts themselves, so that readings are read and grouped once."""
    hours = network_spans(counts).select("network_id", F.explode(bin_grid("first_ts", "last_ts", 60)).alias("ts"))
    cells = spread_join(hours.repartition("network_id", "ts"), signals, "network_id", "ts")
    return cells.join(counts, ["network_id", "signal", "ts"], "left").select(
        "network_id", "signal", "ts", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )


def hourly_counts(raw: DataFrame) -> DataFrame:
    """Raw readings per series and hour of its network's hour grid, 0 for empty hours."""
    counts = _count_hours(raw)
    return _hourly(counts, series_list(counts))


def availability_timeline(raw: DataFrame) -> DataFrame:
    """Hourly on/off availability per series as [start_ts, end_ts) intervals."""
    hourly = hourly_counts(raw)
    return hourly.select(
        "network_id",
        "signal",
        F.col("ts").alias("start_ts"),
        F.timestamp_add("HOUR", F.lit(1), F.col("ts")).alias("end_ts"),
        F.least(F.col("n"), F.lit(1)).cast("int").alias("available"),
    )


def catalog_hourly_counts(raw: DataFrame, tag_catalog: DataFrame) -> DataFrame:
    """Hourly counts of every catalogued signal of a network with data; 0 for signals without."""
    counts = _count_hours(raw)
    signals = tag_catalog.select("network_id", "signal").distinct().join(
        counts.select("network_id").distinct(), "network_id", "left_semi"
    )
    return _hourly(counts, signals)


def density_summary(raw: DataFrame, tag_catalog: DataFrame, target: int = config.TARGET_PER_HOUR) -> DataFrame:
    """Box-plot statistics of hourly counts per catalogued signal: quartiles, whiskers (the most
    extreme counts within 1.5 interquartile ranges of the box), outliers and hours below target."""
    hours = catalog_hourly_counts(raw, tag_catalog).groupBy("network_id", "signal", "n").agg(F.count(F.lit(1)).alias("hours"))
    boxes = with_quantiles(hours, ["network_id", "signal"], "n", "hours", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    inside = F.col("n").between(F.col("q1") - reach, F.col("q3") + reach)
    return boxes.groupBy("network_id", "signal").agg(
        F.sum("hours").alias("n_hours"),
        *(F.first(c).alias(c) for c in ("q1", "median", "q3")),
        F.min(F.when(inside, F.col("n"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("n"))).alias("whisker_high"),
        F.sum(F.when(inside, 0).otherwise(F.col("hours"))).alias("n_outliers"),
        F.sum(F.when(F.col("n") < target, F.col("hours")).otherwise(0)).alias("below_target"),
    )


def approx_density_summary(raw: DataFrame, tag_catalog: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Density quartiles from a mergeable quantile sketch instead of a sort per signal."""
    hourly = catalog_hourly_counts(raw, tag_catalog)
    q = F.percentile_approx("n", [0.25, 0.5, 0.75], accuracy)
    out = hourly.groupBy("network_id", "signal").agg(F.count(F.lit(1)).alias("n_hours"), q.alias("_q"))
    return out.select(
        "network_id",
        "signal",
        F.col("n_hours").cast("long"),
        F.col("_q")[0].cast("double").alias("q1"),
        F.col("_q")[1].cast("double").alias("median"),
        F.col("_q")[2].cast("double").alias("q3"),
    )


def coverage_daily(raw: DataFrame) -> DataFrame:
    """Per series and day: raw readings, hours holding at least one, and mean per hour."""
    hourly = hourly_counts(raw)
    daily = hourly.groupBy("network_id", "signal", F.to_date("ts").alias("day")).agg(
        F.sum("n").alias("n_readings"), F.count_if(F.col("n") > 0).alias("hours_available")
    )
    return daily.select(
        "network_id",
        "signal",
        "day",
        F.col("n_readings").cast("long"),
        F.col("hours_available").cast("int"),
        (F.col("n_readings") / F.lit(24.0)).alias("mean_per_hour"),
    )


def data_gaps(raw: DataFrame, threshold_seconds: float = config.GAP_SECONDS, block_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Outages: consecutive readings of a series further apart than the threshold."""
    rows = raw.select("network_id", "signal", "ts").withColumn("_block", time_block("ts", block_micros))
    paired = with_previous(rows, ["network_id", "signal"], "ts", "_block", ["ts"])
    gaps = paired.where(F.col("prev_ts").isNotNull()).select(
        "network_id",
        "signal",
        F.col("prev_ts").alias("gap_start"),
        F.col("ts").alias("gap_end"),
        seconds_between("prev_ts", "ts").alias("gap_seconds"),
    )
    return gaps.where(F.col("gap_seconds") > F.lit(float(threshold_seconds)))


def approx_active_signals(measurements: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct transmitters reporting per network and hour (HyperLogLog++)."""
    rows = measurements.where(F.col("value").isNotNull() & ~F.isnan("value"))
    return rows.groupBy("network_id", hour_start("ts").alias("ts")).agg(
        F.approx_count_distinct("signal_id", rsd).cast("long").alias("n_signals"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def approx_value_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate daily 5th, 50th and 95th percentile of each series' raw values."""
    q = F.percentile_approx("value", [0.05, 0.5, 0.95], accuracy)
    out = raw.groupBy("network_id", "signal", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return out.select(
        "network_id",
        "signal",
        "day",
        "n",
        F.col("_q")[0].alias("p05"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p95"),
    )


# Expected results as DuckDB SQL: the coverage reports, built on the raw series of the ingest SQL.
_HOURLY_CTE = """
spans AS (SELECT network_id, date_trunc('hour', min(ts)) AS lo, date_trunc('hour', max(ts)) AS hi
          FROM raw GROUP BY network_id),
hours AS (SELECT network_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS ts FROM spans),
counts AS (SELECT network_id, signal, date_trunc('hour', ts) AS ts, count(*) AS n FROM raw GROUP BY ALL),
hourly AS (
    SELECT h.network_id, s.signal, h.ts, coalesce(c.n, 0)::BIGINT AS n
    FROM hours h
    JOIN (SELECT DISTINCT network_id, signal FROM raw) s ON s.network_id = h.network_id
    LEFT JOIN counts c ON c.network_id = h.network_id AND c.signal = s.signal AND c.ts = h.ts
)
"""

HOURLY_COUNTS_SQL = f"""
WITH {NAMED_READINGS_CTE}, {_HOURLY_CTE}
SELECT network_id, signal, ts, n FROM hourly
"""

AVAILABILITY_TIMELINE_SQL = f"""
WITH {NAMED_READINGS_CTE}, {_HOURLY_CTE}
SELECT network_id, signal, ts AS start_ts, ts + INTERVAL 1 HOUR AS end_ts, least(n, 1)::INTEGER AS available
FROM hourly
"""

COVERAGE_DAILY_SQL = f"""
WITH {NAMED_READINGS_CTE}, {_HOURLY_CTE}
SELECT network_id, signal, CAST(ts AS DATE) AS day, sum(n)::BIGINT AS n_readings,
       count(*) FILTER (WHERE n > 0)::INTEGER AS hours_available, sum(n) / 24.0 AS mean_per_hour
FROM hourly GROUP BY ALL
"""

DENSITY_SUMMARY_SQL = f"""
WITH {NAMED_READINGS_CTE},
spans AS (SELECT network_id, date_trunc('hour', min(ts)) AS lo, date_trunc('hour', max(ts)) AS hi
          FROM raw GROUP BY network_id),
hours AS (SELECT network_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS ts FROM spans),
counts AS (SELECT network_id, signal, date_trunc('hour', ts) AS ts, count(*) AS n FROM raw GROUP BY ALL),
signals_of_catalog AS (SELECT DISTINCT network_id, signal FROM tag_catalog
                       WHERE network_id IN (SELECT network_id FROM spans)),
hourly AS (
    SELECT h.network_id, s.signal, h.ts, coalesce(c.n, 0) AS n
    FROM hours h JOIN signals_of_catalog s ON s.network_id = h.network_id
    LEFT JOIN counts c ON c.network_id = h.network_id AND c.signal = s.signal AND c.ts = h.ts
),
boxes AS (
    SELECT network_id, signal, count(*) AS n_hours,
           quantile_cont(n, 0.25) AS q1, quantile_cont(n, 0.5) AS median, quantile_cont(n, 0.75) AS q3,
           count(*) FILTER (WHERE n < 60) AS below_target
    FROM hourly GROUP BY network_id, signal
)
SELECT b.network_id, b.signal, b.n_hours, b.q1, b.median, b.q3,
       min(h.n) FILTER (WHERE h.n BETWEEN b.q1 - 1.5 * (b.q3 - b.q1) AND b.q3 + 1.5 * (b.q3 - b.q1)) AS whisker_low,
       max(h.n) FILTER (WHERE h.n BETWEEN b.q1 - 1.5 * (b.q3 - b.q1) AND b.q3 + 1.5 * (b.q3 - b.q1)) AS whisker_high,
       count(*) FILTER (WHERE h.n NOT BETWEEN b.q1 - 1.5 * (b.q3 - b.q1) AND b.q3 + 1.5 * (b.q3 - b.q1)) AS n_outliers,
       b.below_target
FROM boxes b JOIN hourly h ON h.network_id = b.network_id AND h.signal = b.signal
GROUP BY b.network_id, b.signal, b.n_hours, b.q1, b.median, b.q3, b.below_target
"""

DATA_GAPS_SQL = f"""
WITH {NAMED_READINGS_CTE},
paired AS (SELECT network_id, signal, lag(ts) OVER (PARTITION BY network_id, signal ORDER BY ts) AS gap_start,
                  ts AS gap_end FROM raw)
SELECT network_id, signal, gap_start, gap_end, date_diff('microsecond', gap_start, gap_end) / 1e6 AS gap_seconds
FROM paired WHERE gap_start IS NOT NULL AND date_diff('microsecond', gap_start, gap_end) > 3600000000
"""
