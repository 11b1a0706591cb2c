"""Quality codes of the regular series and health reports of the raw series.

Codes, by precedence: 7 missing, 4 constant (equal to the previous bin within a tolerance, a sign
of a stuck transmitter), 2 above and 3 below the pressure limits (signals of kind Pressure
only), 1 good. The codes describe the data; they never change the series or the balances.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.columns import MICROS_PER_HOUR, close
from ..functions.sequence import time_block, with_previous, with_run_start
from ..sources.catalog import catalog_scan, exclusion_scan
from .ingest import NAMED_READINGS_CTE


def _with_constant_flag(series: DataFrame, tolerance: float) -> DataFrame:
    """Each series in time order; ``constant`` when the value equals the previous bin's value.

    The regular series has exactly one row per bin of its network's grid, so a partition per
    series holds a bounded number of rows however many readings the signal delivered."""
    w = Window.partitionBy("network_id", "signal").orderBy("ts")
    return series.withColumn("_prev", F.lag("value").over(w)).withColumn(
        "constant", close("value", "_prev", tolerance)
    ).drop("_prev")


def constant_flags(series: DataFrame, tolerance: float = config.TOLERANCE) -> DataFrame:
    return _with_constant_flag(series, tolerance).where("constant").select("network_id", "signal", "ts", "value")


def _with_kind(series: DataFrame, kinds: DataFrame) -> DataFrame:
    return series.join(kinds, ["network_id", "signal"], "left")


def _range_code(kind, value, lower: float, upper: float, pressure_kind: str):
    is_pressure = F.coalesce(kind == F.lit(pressure_kind), F.lit(False))
    return (
        F.when(is_pressure & (value > F.lit(upper)), F.lit(config.CODE_ABOVE))
        .when(is_pressure & (value < F.lit(lower)), F.lit(config.CODE_BELOW))
    )


def range_flags(
    series: DataFrame,
    kinds: DataFrame,
    lower: float = config.PRESSURE_LOWER,
    upper: float = config.PRESSURE_UPPER,
    pressure_kind: str = config.PRESSURE_KIND,
) -> DataFrame:
    """Pressure values strictly above ``upper`` (code 2) or below ``lower`` (code 3)."""
    coded = _with_kind(series, kinds).withColumn(
        "code", _range_code(F.col("kind"), F.col("value"), lower, upper, pressure_kind)
    )
    return coded.where(F.col("code").isNotNull()).select(
        "network_id", "signal", "ts", "value", F.col("code").cast("int")
    )


def quality_codes(
    series: DataFrame,
    kinds: DataFrame,
    lower: float = config.PRESSURE_LOWER,
    upper: float = config.PRESSURE_UPPER,
    tolerance: float = config.TOLERANCE,
    pressure_kind: str = config.PRESSURE_KIND,
) -> DataFrame:
    """One quality code per series row: 7 missing > 4 constant > 2 above / 3 below > 1 good."""
    flagged = _with_kind(_with_constant_flag(series, tolerance), kinds)
    code = (
        F.when(F.col("value").isNull(), F.lit(config.CODE_MISSING))
        .when(F.col("constant"), F.lit(config.CODE_CONSTANT))
        .otherwise(F.coalesce(_range_code(F.col("kind"), F.col("value"), lower, upper, pressure_kind), F.lit(config.CODE_GOOD)))
    )
    return flagged.select("network_id", "signal", "ts", code.cast("int").alias("code"))


def exclusion_codes(codes: DataFrame, tag_catalog: DataFrame, exclusions: DataFrame) -> DataFrame:
    """``codes`` with 6 for values inside a valid maintenance window of their signal's kind, so that
    training can leave them out. Missing values keep code 7.

    Windows hold both their ends, may be open, and apply to one network or to all. Each signal gets
    the list of its windows, so overlapping windows never repeat a row."""
    kinds = catalog_scan(tag_catalog).select("network_id", "signal", F.lower(F.trim("kind")).alias("kind")).distinct()
    windows = exclusion_scan(exclusions).where("valid").select(
        F.lower("kind").alias("kind"), F.col("network_id").alias("_network"), F.struct("start_ts", "end_ts").alias("window")
    )
    listed = (
        kinds.join(windows, "kind").where(F.col("_network").isNull() | (F.col("_network") == F.col("network_id")))
        .groupBy("network_id", "signal").agg(F.collect_set("window").alias("_windows"))
    )
    inside = F.exists(
        "_windows", lambda w: (F.col("ts") >= w["start_ts"]) & (w["end_ts"].isNull() | (F.col("ts") <= w["end_ts"]))
    )
    excluded = inside & (F.col("code") != config.CODE_MISSING)
    return codes.join(listed, ["network_id", "signal"], "left").select(
        "network_id", "signal", "ts", F.when(excluded, F.lit(config.CODE_EXCLUDED)).otherwise(F.col("code")).cast("int").alias("code")
    )


def quality_daily_summary(codes: DataFrame) -> DataFrame:
    """Daily counts of each quality code per series."""
    def n(code):
        return F.count_if(F.col("code") == code).alias

    return codes.groupBy("network_id", "signal", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_bins"),
        n(config.CODE_GOOD)("n_good"),
        n(config.CODE_ABOVE)("n_above"),
        n(config.CODE_BELOW)("n_below"),
        n(config.CODE_CONSTANT)("n_constant"),
        n(config.CODE_MISSING)("n_missing"),
    )


def stuck_episodes(raw: DataFrame, min_readings: int = config.STUCK_MIN_READINGS, block_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Maximal runs of consecutive raw readings with exactly the same value, at least
    ``min_readings`` long. Runs are found with block-wise ordering, so a busy transmitter is
    never sorted on a single task; a run may cross any number of blocks."""
    rows = raw.select("network_id", "signal", "ts", "value").withColumn("_block", time_block("ts", block_micros))
    part = ["network_id", "signal"]
    paired = with_previous(rows, part, "ts", "_block", ["value"])
    starts = paired.withColumn(
        "_start", F.col("prev_value").isNull() | (F.col("prev_value") != F.col("value"))
    )
    runs = with_run_start(starts, part, "ts", "_block", "_start", name="start_ts")
    episodes = runs.groupBy("network_id", "signal", "start_ts").agg(
        F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("n_readings"), F.first("value").alias("value")
    )
    return episodes.where(F.col("n_readings") >= min_readings).select(
        "network_id", "signal", "start_ts", "end_ts", "n_readings", "value"
    )


def signal_health(raw: DataFrame, codes: DataFrame) -> DataFrame:
    """One row per series with raw data: raw readings, bins and the shares of missing, constant
    and out-of-range bins, and its first and last raw timestamp."""
    readings = raw.groupBy("network_id", "signal").agg(
        F.count(F.lit(1)).alias("n_readings"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    bins = codes.groupBy("network_id", "signal").agg(
        F.count(F.lit(1)).alias("n_bins"),
        F.count_if(F.col("code") == config.CODE_MISSING).alias("_missing"),
        F.count_if(F.col("code") == config.CODE_CONSTANT).alias("_constant"),
        F.count_if(F.col("code").isin(config.CODE_ABOVE, config.CODE_BELOW)).alias("_range"),
    )

    def share(c):
        return F.try_divide(F.col(c), F.col("n_bins")).alias

    return readings.join(bins, ["network_id", "signal"], "left").select(
        "network_id",
        "signal",
        "n_readings",
        F.coalesce(F.col("n_bins"), F.lit(0)).cast("long").alias("n_bins"),
        share("_missing")("share_missing"),
        share("_constant")("share_constant"),
        share("_range")("share_out_of_range"),
        "first_ts",
        "last_ts",
    )


# Expected results as DuckDB SQL: the stuck-value report over the ingest SQL's raw series.
STUCK_EPISODES_SQL = f"""
WITH {NAMED_READINGS_CTE},
marked AS (
    SELECT network_id, signal, ts, value,
           CASE WHEN lag(value) OVER w IS NULL OR lag(value) OVER w <> value THEN 1 ELSE 0 END AS is_start
    FROM raw WINDOW w AS (PARTITION BY network_id, signal ORDER BY ts)
),
runs AS (
    SELECT *, sum(is_start) OVER (PARTITION BY network_id, signal ORDER BY ts) AS run_id FROM marked
)
SELECT network_id, signal, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_readings, any_value(value) AS value
FROM runs GROUP BY network_id, signal, run_id HAVING count(*) >= 10
"""
