"""From warehouse rows to the raw series.

``measurements`` holds one row per delivered reading: repeats of a load that ran twice,
corrections at a later load date, NaN or null values. ``signals`` maps transmitter ids to tags
and the catalog maps tags to signal names. The raw series has one value per network, signal and
timestamp: the mean of the distinct delivered values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import nan_to_null
from ..functions.joins import spread
from ..functions.sequence import time_block
from ..sources.catalog import catalog_status, signal_kinds


def clean_measurements(measurements: DataFrame) -> DataFrame:
    return measurements.select("signal_id", "ts", nan_to_null("value").alias("value"), "loaded_on", "network_id")


def dimension_join(measurements: DataFrame, signals: DataFrame) -> DataFrame:
    """Attach each reading's tag and network from the transmitter dimension (inner join on
    signal_id; readings of unknown transmitters are dropped, repeats kept)."""
    dim = signals.select("signal_id", "tag", "network_id")
    readings = clean_measurements(measurements).drop("network_id")
    return readings.join(dim, "signal_id", "inner").select(
        "signal_id", "tag", "network_id", "ts", "value", "loaded_on"
    )


def catalogued_readings(measurements: DataFrame, signals: DataFrame, tag_catalog: DataFrame) -> DataFrame:
    """Readings whose tag is catalogued in their network (exact match), one row per source row,
    with the catalog's signal name; ``signal`` is null for an ambiguous tag.

    Transmitters are named first, so that each reading is looked up once, by its number."""
    keys = catalog_status(tag_catalog).select("network_id", "tag", "signal")
    named = signals.select("signal_id", "tag", "network_id").join(keys, ["network_id", "tag"], "inner")
    return clean_measurements(measurements).drop("network_id").join(F.broadcast(named), "signal_id", "inner").select(
        "network_id", "signal_id", "tag", "signal", "ts", "value", "loaded_on"
    )


def tag_filter(measurements: DataFrame, signals: DataFrame, tag_catalog: DataFrame) -> DataFrame:
    """The measurements rows whose tag is in the catalog of their transmitter's network, as they are."""
    known = signals.join(tag_catalog.select("network_id", "tag").distinct(), ["network_id", "tag"], "left_semi")
    return clean_measurements(measurements).join(known, "signal_id", "left_semi").select(
        "network_id", "signal_id", "ts", "value", "loaded_on"
    )


def named_readings(measurements: DataFrame, signals: DataFrame, tag_catalog: DataFrame) -> DataFrame:
    """Catalogued readings of unambiguous tags, with their signal name."""
    return catalogued_readings(measurements, signals, tag_catalog).where(F.col("signal").isNotNull())


def tag_rename(measurements: DataFrame, signals: DataFrame, tag_catalog: DataFrame) -> DataFrame:
    return named_readings(measurements, signals, tag_catalog).select("network_id", "signal", "ts", "value")


def pivot_mean(readings: DataFrame, size: int = 0) -> DataFrame:
    """Raw series from named readings: one row per (network_id, signal, ts) with a value, the
    mean of the distinct non-null rows (a re-delivered load counts once, a correction is
    averaged in).

    Rows are hash-partitioned once by (network_id, signal, hour); both the de-duplication and the
    mean then run within those partitions without another shuffle. ``size``, the number of readings
    or a little more, keeps partitions within memory.
    """
    rows = readings.where(F.col("value").isNotNull()).withColumn("_hour", time_block("ts"))
    rows = spread(rows, "network_id", "signal", "_hour", size=size)
    distinct_rows = rows.dropDuplicates(["network_id", "signal", "_hour", "ts", "signal_id", "value", "loaded_on"])
    return distinct_rows.groupBy("network_id", "signal", "_hour", "ts").agg(F.avg("value").alias("value")).drop("_hour")


def raw_series(measurements: DataFrame, signals: DataFrame, tag_catalog: DataFrame) -> DataFrame:
    return pivot_mean(named_readings(measurements, signals, tag_catalog), measurements.count())


def series_list(series: DataFrame) -> DataFrame:
    """Distinct (network_id, signal) of a series table."""
    return series.select("network_id", "signal").distinct()


def missing_signals(raw: DataFrame, tag_catalog: DataFrame) -> DataFrame:
    """Catalogued signals without a single raw value, with their kind."""
    return signal_kinds(tag_catalog).join(series_list(raw), ["network_id", "signal"], "left_anti").select(
        "network_id", "signal", "kind"
    )


def uncatalogued_tags(measurements: DataFrame, signals: DataFrame, tag_catalog: DataFrame) -> DataFrame:
    """Tags that deliver data but match no catalog tag of their network, with a near match
    (same text after trimming blanks and ignoring case) when exactly one catalog tag has it."""
    per_id = measurements.groupBy("signal_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    per_tag = (
        per_id.join(signals.select("signal_id", "tag", "network_id"), "signal_id")
        .groupBy("network_id", "tag")
        .agg(F.sum("n_rows").alias("n_rows"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
    )
    catalog_tags = tag_catalog.select("network_id", "tag").distinct()
    unknown = per_tag.join(catalog_tags, ["network_id", "tag"], "left_anti")
    near = (
        catalog_tags.groupBy("network_id", _normalised_tag("tag").alias("_norm"))
        .agg(F.count(F.lit(1)).alias("_k"), F.first("tag").alias("near_match"))
        .where(F.col("_k") == 1)
        .drop("_k")
    )
    return (
        unknown.withColumn("_norm", _normalised_tag("tag"))
        .join(near, ["network_id", "_norm"], "left")
        .select("network_id", "tag", F.col("n_rows").cast("long"), "first_ts", "last_ts", "near_match")
    )


def _normalised_tag(c: str):
    return F.lower(F.trim(F.col(c)))


def duplicate_readings(measurements: DataFrame) -> DataFrame:
    """Transmitter timestamps delivered more than once, how many copies are identical and how
    many distinct values they carry. One shuffle by (network_id, signal_id, ts)."""
    rows = clean_measurements(measurements).repartition("network_id", "signal_id", "ts")
    copies = rows.groupBy("network_id", "signal_id", "ts", "value", "loaded_on").agg(F.count(F.lit(1)).alias("k"))
    out = copies.groupBy("network_id", "signal_id", "ts").agg(
        F.sum("k").alias("n_rows"),
        F.sum(F.col("k") - 1).alias("n_identical"),
        F.count_distinct("value").alias("n_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return out.where(F.col("n_rows") >= 2).select(
        "network_id",
        "signal_id",
        "ts",
        F.col("n_rows").cast("long"),
        F.col("n_identical").cast("long"),
        F.col("n_values").cast("long"),
        "min_value",
        "max_value",
    )


def late_readings(measurements: DataFrame) -> DataFrame:
    """Histogram of load delay in days (load date minus reading date) per network."""
    delay = F.datediff(F.col("loaded_on"), F.to_date(F.col("ts")))
    return (
        measurements.select("network_id", "signal_id", delay.alias("delay_days"))
        .groupBy("network_id", "delay_days")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("signal_id").alias("n_signals"))
        .select("network_id", F.col("delay_days").cast("int"), "n_rows", "n_signals")
    )


# Expected results as DuckDB SQL, over the input tables registered as views, stating what the jobs above
# return; the test suite compares each job with it.
NAMED_READINGS_CTE = """
catalog_tags AS (
    SELECT network_id, tag, CASE WHEN count(*) = 1 THEN any_value(signal) END AS signal
    FROM (SELECT DISTINCT network_id, tag, signal, kind, source_area, destination_area, interpolation
          FROM tag_catalog)
    GROUP BY network_id, tag
),
catalogued AS (
    SELECT s.network_id, m.signal_id, s.tag, c.signal, m.ts,
           CASE WHEN isnan(m.value) THEN NULL ELSE m.value END AS value, m.loaded_on
    FROM measurements m
    JOIN signals s ON s.signal_id = m.signal_id
    JOIN catalog_tags c ON c.network_id = s.network_id AND c.tag = s.tag
),
raw AS (
    SELECT network_id, signal, ts, avg(value) AS value
    FROM (SELECT DISTINCT network_id, signal, signal_id, ts, value, loaded_on
          FROM catalogued WHERE signal IS NOT NULL AND value IS NOT NULL)
    GROUP BY network_id, signal, ts
)
"""

DIMENSION_JOIN_SQL = """
SELECT m.signal_id, s.tag, s.network_id, m.ts,
       CASE WHEN isnan(m.value) THEN NULL ELSE m.value END AS value, m.loaded_on
FROM measurements m JOIN signals s ON s.signal_id = m.signal_id
"""

TAG_FILTER_SQL = """
SELECT network_id, signal_id, ts, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, loaded_on
FROM measurements
WHERE signal_id IN (SELECT s.signal_id FROM signals s JOIN tag_catalog c ON s.network_id = c.network_id AND s.tag = c.tag)
"""

TAG_RENAME_SQL = f"""
WITH {NAMED_READINGS_CTE}
SELECT network_id, signal, ts, value FROM catalogued WHERE signal IS NOT NULL
"""

PIVOT_MEAN_SQL = f"""
WITH {NAMED_READINGS_CTE}
SELECT network_id, signal, ts, value FROM raw
"""

MISSING_SIGNALS_SQL = f"""
WITH {NAMED_READINGS_CTE}
SELECT network_id, signal, min(kind) AS kind
FROM tag_catalog c
WHERE NOT EXISTS (SELECT 1 FROM raw r WHERE r.network_id = c.network_id AND r.signal = c.signal)
GROUP BY network_id, signal
"""

UNCATALOGUED_TAGS_SQL = """
WITH per_tag AS (
    SELECT s.network_id, s.tag, count(*) AS n_rows, min(m.ts) AS first_ts, max(m.ts) AS last_ts
    FROM measurements m JOIN signals s ON s.signal_id = m.signal_id
    GROUP BY s.network_id, s.tag
),
catalog_tags AS (SELECT DISTINCT network_id, tag FROM tag_catalog),
near AS (
    SELECT network_id, lower(trim(tag)) AS norm, any_value(tag) AS near_match
    FROM catalog_tags GROUP BY network_id, lower(trim(tag)) HAVING count(*) = 1
)
SELECT p.network_id, p.tag, p.n_rows, p.first_ts, p.last_ts, n.near_match
FROM per_tag p
LEFT JOIN near n ON n.network_id = p.network_id AND n.norm = lower(trim(p.tag))
WHERE NOT EXISTS (SELECT 1 FROM catalog_tags c WHERE c.network_id = p.network_id AND c.tag = p.tag)
"""

DUPLICATE_READINGS_SQL = """
WITH clean AS (
    SELECT network_id, signal_id, ts, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, loaded_on
    FROM measurements
),
copies AS (
    SELECT network_id, signal_id, ts, value, loaded_on, count(*) AS k FROM clean GROUP BY ALL
)
SELECT network_id, signal_id, ts, sum(k)::BIGINT AS n_rows, sum(k - 1)::BIGINT AS n_identical,
       count(DISTINCT value) AS n_values, min(value) AS min_value, max(value) AS max_value
FROM copies GROUP BY network_id, signal_id, ts HAVING sum(k) >= 2
"""

LATE_READINGS_SQL = """
SELECT network_id, (loaded_on - CAST(ts AS DATE))::INTEGER AS delay_days, count(*) AS n_rows,
       count(DISTINCT signal_id) AS n_signals
FROM measurements GROUP BY ALL
"""
