"""Network topology: candidate fits and configuration checks.

A pressure point is fed by the pumping stations of its area. Each point and station pair gives
candidate regressions per flow regime: Flow and ZeroFlow (above and below the point's minimum
flow) for points with a flow meter, and NoFlow (ignoring point flow) for every point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config


def model_signals(points: DataFrame, stations: DataFrame, areas: DataFrame) -> DataFrame:
    """The signals that points, stations and area balances name: ``network_id, signal``."""
    of_points = points.select("network_id", F.explode(F.array("pressure_signal", "flow_signal")).alias("signal"))
    of_stations = stations.select("network_id", F.explode(F.concat(F.array("pressure_signal"), "flow_signals")).alias("signal"))
    of_areas = areas.select("network_id", F.col("balance_signal").alias("signal"))
    return of_points.unionByName(of_stations).unionByName(of_areas).where(F.col("signal").isNotNull()).distinct()


def model_grid(points: DataFrame, stations: DataFrame, areas: DataFrame) -> DataFrame:
    """Every candidate fit: point × station of its network and area × regime, with features
    (area balance, station flows in list order, and for Flow the point's flow)."""
    p = points.distinct().select(
        "network_id", "area", "point", F.col("pressure_signal").alias("point_pressure"), "flow_signal", "min_flow"
    )
    s = stations.distinct().select(
        "network_id", "area", "station", "station_order", F.col("pressure_signal").alias("station_pressure"), "flow_signals"
    )
    a = areas.select("network_id", "area", "balance_signal").distinct()
    pairs = p.join(s, ["network_id", "area"]).join(a, ["network_id", "area"], "left")
    regimes = F.when(
        F.col("flow_signal").isNotNull(), F.array(F.lit(config.FLOW), F.lit(config.ZERO_FLOW), F.lit(config.NO_FLOW))
    ).otherwise(F.array(F.lit(config.NO_FLOW)))
    fits = pairs.withColumn("regime", F.explode(regimes))
    base = F.concat(F.array_compact(F.array(F.col("balance_signal"))), F.col("flow_signals"))
    features = F.when(F.col("regime") == config.FLOW, F.concat(base, F.array(F.col("flow_signal")))).otherwise(base)
    return fits.select(
        "network_id",
        "point",
        "station",
        "station_order",
        "regime",
        F.concat_ws("-", "point", "station", "regime").alias("fit_name"),
        features.alias("features"),
        "area",
        "station_pressure",
        "point_pressure",
        "flow_signal",
        "min_flow",
    )


def model_grid_report(points: DataFrame, stations: DataFrame, areas: DataFrame) -> DataFrame:
    return model_grid(points, stations, areas).select(
        "network_id", "point", "station", "station_order", "regime", "fit_name", "features"
    )


def topology_check(
    stations: DataFrame, points: DataFrame, tag_catalog: DataFrame, areas: DataFrame, raw: DataFrame
) -> DataFrame:
    """Configuration problems: unknown areas, points without stations, signals missing from the
    catalog and catalogued signals without data."""
    known_areas = areas.select("network_id", "area").distinct()
    s = stations.distinct()
    p = points.distinct()

    def area_unknown(df, obj, name):
        return df.join(known_areas, ["network_id", "area"], "left_anti").select(
            "network_id", F.lit(obj).alias("object"), F.col(name).alias("name"),
            F.lit(None).cast("string").alias("signal"), F.lit("area_unknown").alias("problem"),
        )

    no_stations = p.join(s.select("network_id", "area").distinct(), ["network_id", "area"], "left_anti").select(
        "network_id", F.lit("point").alias("object"), F.col("point").alias("name"),
        F.lit(None).cast("string").alias("signal"), F.lit("no_stations").alias("problem"),
    )
    used = (
        s.select("network_id", F.lit("station").alias("object"), F.col("station").alias("name"), F.col("pressure_signal").alias("signal"))
        .unionByName(s.select("network_id", F.lit("station").alias("object"), F.col("station").alias("name"), F.explode("flow_signals").alias("signal")))
        .unionByName(p.select("network_id", F.lit("point").alias("object"), F.col("point").alias("name"), F.col("pressure_signal").alias("signal")))
        .unionByName(p.select("network_id", F.lit("point").alias("object"), F.col("point").alias("name"), F.col("flow_signal").alias("signal")))
        .where(F.col("signal").isNotNull())
    )
    catalogued = tag_catalog.select("network_id", "signal").distinct()
    with_data = raw.select("network_id", "signal").distinct()
    not_catalogued = used.join(catalogued, ["network_id", "signal"], "left_anti").withColumn(
        "problem", F.lit("signal_not_catalogued")
    )
    without_data = (
        used.join(catalogued, ["network_id", "signal"], "left_semi")
        .join(with_data, ["network_id", "signal"], "left_anti")
        .withColumn("problem", F.lit("signal_without_data"))
    )
    return (
        area_unknown(s, "station", "station")
        .unionByName(area_unknown(p, "point", "point"))
        .unionByName(no_stations)
        .unionByName(not_catalogued)
        .unionByName(without_data)
        .distinct()
    )
