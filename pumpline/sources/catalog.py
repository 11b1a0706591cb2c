"""The signal catalog and the maintenance-window table.

The catalog maps warehouse tags to signal names, kinds, the areas a flow leaves and enters, and
the gap-fill method. A tag listed twice with different contents is ambiguous: it is quarantined
(status ``conflict``) and its readings are not used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config

CATALOG_COLUMNS = ["signal", "kind", "source_area", "destination_area", "interpolation"]


def catalog_status(tag_catalog: DataFrame) -> DataFrame:
    """One row per (network_id, tag): its catalog values and status 'ok' when all its rows are
    identical, else nulls and status 'conflict'. Text is kept as given."""
    distinct_rows = tag_catalog.select("network_id", "tag", *CATALOG_COLUMNS).distinct()
    grouped = distinct_rows.groupBy("network_id", "tag").agg(
        F.count(F.lit(1)).alias("_versions"), *[F.first(c).alias(c) for c in CATALOG_COLUMNS]
    )
    ok = F.col("_versions") == 1
    return grouped.select(
        "network_id",
        "tag",
        *[F.when(ok, F.col(c)).alias(c) for c in CATALOG_COLUMNS],
        F.when(ok, F.lit("ok")).otherwise(F.lit("conflict")).alias("status"),
    )


def catalog_scan(tag_catalog: DataFrame) -> DataFrame:
    """The loaded catalog: one row per tag, conflicts quarantined, a null method read as linear."""
    status = catalog_status(tag_catalog)
    return status.withColumn(
        "interpolation",
        F.when(F.col("status") == "ok", F.coalesce(F.col("interpolation"), F.lit("linear"))),
    ).select("network_id", "tag", *CATALOG_COLUMNS, "status")


def signal_methods(tag_catalog: DataFrame) -> DataFrame:
    """Gap-fill method per (network_id, signal): the method of its unambiguous catalog rows,
    linear when null; if its tags disagree, the smallest method by text. Methods that mean the same
    have one name, and an unknown one raises an error that names it."""
    ok = catalog_status(tag_catalog).where(F.col("status") == "ok")
    name = F.coalesce(F.col("interpolation"), F.lit("linear"))
    known = F.when(name.isin(*config.FILL_METHODS), name).when(name == "backfill", "bfill").when(name.isin("index", "values"), "time")
    method = known.otherwise(F.raise_error(F.concat(F.lit("unknown fill method: "), name)).cast("string"))
    return ok.groupBy("network_id", "signal").agg(F.min(method).alias("method"))


def signal_kinds(tag_catalog: DataFrame) -> DataFrame:
    """Catalog kind per (network_id, signal); the smallest by text if its rows disagree."""
    return tag_catalog.where(F.col("signal").isNotNull()).groupBy("network_id", "signal").agg(
        F.min("kind").alias("kind")
    )


def area_members(tag_catalog: DataFrame) -> DataFrame:
    """Signed membership of signals in areas: +1 for a flow entering the area (destination),
    -1 for one leaving it (source). Each signal counts once per area and direction however often
    it is catalogued; kind is ignored."""
    entering = tag_catalog.where(F.col("destination_area").isNotNull()).select(
        "network_id", "signal", F.col("destination_area").alias("area"), F.lit(1.0).alias("sign")
    )
    leaving = tag_catalog.where(F.col("source_area").isNotNull()).select(
        "network_id", "signal", F.col("source_area").alias("area"), F.lit(-1.0).alias("sign")
    )
    return entering.unionByName(leaving).where(F.col("signal").isNotNull()).distinct()


def catalog_check(tag_catalog: DataFrame, areas: DataFrame) -> DataFrame:
    """Catalog entries that would silently spoil gap filling, quality codes or balances:
    ``network_id, signal, problem, value``, each once.

    ``method_unknown``: no fill method has that name. ``area_unknown``: the network has no such area.
    ``signal_conflict``: rows of the signal differ in the column named; a null method is linear.
    ``tag_conflict``: rows of the tag named differ, so its readings are not used."""

    def problem(rows: DataFrame, name: str, value: str) -> DataFrame:
        return rows.select("network_id", "signal", F.lit(name).alias("problem"), F.col(value).alias("value"))

    def differs(column: str):
        filled = F.count(column)
        return (F.min(column) != F.max(column)) | ((filled > 0) & (filled < F.count(F.lit(1))))

    methods = (*config.FILL_METHODS, "backfill", "index", "values")
    named_areas = tag_catalog.withColumn("area", F.explode(F.array("source_area", "destination_area"))).where("area is not null")
    columns = ["kind", "source_area", "destination_area", "interpolation"]
    conflicts = (
        tag_catalog.withColumn("interpolation", F.coalesce("interpolation", F.lit("linear"))).groupBy("network_id", "signal")
        .agg(F.array_compact(F.array(*(F.when(differs(c), F.lit(c)) for c in columns))).alias("columns"))
        .withColumn("column", F.explode("columns"))
    )
    ambiguous = catalog_status(tag_catalog).where(F.col("status") == "conflict").select("network_id", "tag")
    return (
        problem(tag_catalog.where(~F.col("interpolation").isin(*methods)), "method_unknown", "interpolation")
        .unionByName(problem(named_areas.join(areas, ["network_id", "area"], "left_anti"), "area_unknown", "area"))
        .unionByName(problem(conflicts, "signal_conflict", "column"))
        .unionByName(problem(tag_catalog.join(ambiguous, ["network_id", "tag"], "left_semi"), "tag_conflict", "tag"))
        .distinct()
    )


def exclusion_scan(exclusions: DataFrame) -> DataFrame:
    """Maintenance windows with a normalised kind ('pressure ' becomes 'Pressure') and a
    ``valid`` flag: open windows and windows that end at or after their start are usable."""
    trimmed = F.trim(F.col("kind"))
    kind = F.concat(F.upper(F.substring(trimmed, 1, 1)), F.lower(F.substring(trimmed, 2, 1 << 30)))
    valid = F.col("end_ts").isNull() | (F.col("end_ts") >= F.col("start_ts"))
    return exclusions.select(
        kind.alias("kind"), "start_ts", "end_ts", "network_id", F.coalesce(valid, F.lit(False)).alias("valid")
    )


# Expected results as DuckDB SQL: the catalog and exclusion scans.
CATALOG_SCAN_SQL = """
WITH versions AS (
    SELECT DISTINCT network_id, tag, signal, kind, source_area, destination_area, interpolation FROM tag_catalog
)
SELECT network_id, tag,
       CASE WHEN count(*) = 1 THEN any_value(signal) END AS signal,
       CASE WHEN count(*) = 1 THEN any_value(kind) END AS kind,
       CASE WHEN count(*) = 1 THEN any_value(source_area) END AS source_area,
       CASE WHEN count(*) = 1 THEN any_value(destination_area) END AS destination_area,
       CASE WHEN count(*) = 1 THEN coalesce(any_value(interpolation), 'linear') END AS interpolation,
       CASE WHEN count(*) = 1 THEN 'ok' ELSE 'conflict' END AS status
FROM versions GROUP BY network_id, tag
"""

EXCLUSION_SCAN_SQL = """
SELECT upper(substr(trim(kind), 1, 1)) || lower(substr(trim(kind), 2)) AS kind, start_ts, end_ts, network_id,
       coalesce(end_ts IS NULL OR end_ts >= start_ts, false) AS valid
FROM exclusions
"""
