"""Training rows of the pressure-drop regressions.

For each candidate fit and complete timestamp the target is station pressure minus point
pressure and the features are squared flows (area balance, station flows, and for the Flow
regime the point's flow). Rows where a signal did not change since the previous row carry no
information about the fit and are removed; each regime applies its flow filter and this change
test in its own order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.joins import spread


def _lookup(vals: Column, name) -> Column:
    return F.try_element_at(vals, name if isinstance(name, Column) else F.col(name))


def fit_rows(snapshots: DataFrame, grid: DataFrame, *more: Column | str) -> DataFrame:
    """One row per fit whose signals all have series and complete timestamp: raw feature values
    ``xs``, squared ``features``, ``target``, both pressures and the point's flow. ``more`` columns
    of snapshots and grid are passed on.

    Snapshots are moved once per point, to where its fits are made and put in order, in more tasks the
    more rows the fits have."""
    points = grid.select("network_id", "point").distinct()
    fits = grid.groupBy("network_id").count().agg(F.max("count")).first()[0] or 0
    rows = spread(snapshots.join(F.broadcast(points), "network_id"), "network_id", "point", size=snapshots.count() * fits)
    rows = rows.join(grid.hint("shuffle_hash"), ["network_id", "point"])
    xs = F.transform("features", lambda name: F.try_element_at(F.col("vals"), name))
    rows = rows.select(
        "network_id", "fit_name", "point", "station", "station_order", "regime", "min_flow", "ts",
        F.col("features").alias("feature_names"),
        xs.alias("xs"),
        _lookup(F.col("vals"), "station_pressure").alias("p_station"),
        _lookup(F.col("vals"), "point_pressure").alias("p_point"),
        F.when(F.col("flow_signal").isNotNull(), _lookup(F.col("vals"), "flow_signal")).alias("flow"),
        *more,
    )
    present = F.forall("xs", lambda x: x.isNotNull()) & F.col("p_station").isNotNull() & F.col("p_point").isNotNull()
    return rows.where(present).withColumn("features", F.transform("xs", lambda x: x * x)).withColumn(
        "target", F.col("p_station") - F.col("p_point")
    )


def drop_features(rows: DataFrame) -> DataFrame:
    return rows.select("network_id", "fit_name", "ts", "target", "features")


def regime_filter(snapshots: DataFrame, points: DataFrame) -> DataFrame:
    """Complete rows of points with a flow meter and a minimum flow, classified Flow (above the
    minimum) or ZeroFlow (below); rows exactly at the minimum belong to neither."""
    p = (
        points.distinct().where(F.col("flow_signal").isNotNull() & F.col("min_flow").isNotNull())
        .select("network_id", "point", "flow_signal", "min_flow")
    )
    rows = snapshots.join(F.broadcast(p), "network_id").select(
        "network_id", "point", "ts", _lookup(F.col("vals"), "flow_signal").alias("flow"), "min_flow"
    )
    regime = F.when(F.col("flow") > F.col("min_flow"), F.lit(config.FLOW)).when(
        F.col("flow") < F.col("min_flow"), F.lit(config.ZERO_FLOW)
    )
    return rows.withColumn("regime", regime).where(F.col("regime").isNotNull()).select(
        "network_id", "point", "ts", "flow", "regime"
    )


def _changed(rows: DataFrame, tolerance: float) -> Column:
    """Every test signal (features and both pressures) differs from the previous row of
    ``rows`` by more than the tolerance; the first row never passes."""
    # A fit has one point, by which its rows already lie together where they have it.
    w = Window.partitionBy(*(c for c in ("network_id", "point", "fit_name") if c in rows.columns)).orderBy("ts")
    test = F.concat(F.col("xs"), F.array(F.col("p_station"), F.col("p_point")))
    prev = F.lag(test).over(w)
    moved = F.forall(F.arrays_zip(test.alias("a"), prev.alias("b")), lambda z: F.abs(z["a"] - z["b"]) > F.lit(tolerance))
    return prev.isNotNull() & moved


def changed_rows(rows: DataFrame, tolerance: float = config.TOLERANCE) -> DataFrame:
    """Per fit, the complete rows at which every test signal changed since the previous one."""
    return rows.withColumn("_changed", _changed(rows, tolerance)).where("_changed").select(
        "network_id", "fit_name", "ts"
    )


def training_sets(rows: DataFrame, tolerance: float = config.TOLERANCE) -> DataFrame:
    """Training rows of every fit. Flow: change test over all complete rows (point flow
    included), then flow above the minimum. ZeroFlow: flow below the minimum first, then the
    change test among those rows. NoFlow: change test only. The tests compare with the previous
    row of their own input, however far back in time it is. Windows are per fit, over the
    fit's complete rows (one per bin at most)."""
    rows = rows.where((F.col("regime") != config.ZERO_FLOW) | (F.col("flow") < F.col("min_flow")))
    changed = rows.withColumn("_changed", _changed(rows, tolerance)).where("_changed").drop("_changed")
    return changed.where((F.col("regime") != config.FLOW) | (F.col("flow") > F.col("min_flow")))
