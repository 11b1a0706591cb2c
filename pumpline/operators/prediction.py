"""Expected pressure at every pressure point and complete timestamp.

The prediction is the winning fit's station pressure minus its modelled pressure drop. Points
without a flow meter use their best NoFlow fit. Points with one use the best ZeroFlow fit where
the point's flow is below its minimum and the best Flow fit otherwise; the two regimes may pick
different stations. Predictions cover all complete rows, including those the change test left
out of training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from .regression import modelled_drop


def _winners(grid: DataFrame, best: DataFrame, solutions: DataFrame) -> DataFrame:
    return (
        best.select("network_id", "point", "regime", "fit_name")
        .join(grid.select("network_id", "fit_name", "features", "station_pressure"), ["network_id", "fit_name"])
        .join(solutions.select("network_id", "fit_name", "intercept", "coefficients"), ["network_id", "fit_name"])
    )


def point_rows(snapshots: DataFrame, grid: DataFrame) -> DataFrame:
    """One row per point that has stations and complete timestamp: measured pressure, flow and
    the regime whose fit predicts it."""
    pts = grid.select("network_id", "point", "point_pressure", "flow_signal", "min_flow").distinct()
    rows = snapshots.join(F.broadcast(pts), "network_id")
    flow = F.when(F.col("flow_signal").isNotNull(), F.try_element_at(F.col("vals"), F.col("flow_signal")))
    regime = (
        F.when(F.col("flow_signal").isNull(), F.lit(config.NO_FLOW))
        .when(F.coalesce(F.col("flow") < F.col("min_flow"), F.lit(False)), F.lit(config.ZERO_FLOW))
        .otherwise(F.lit(config.FLOW))
    )
    return (
        rows.withColumn("measured", F.try_element_at(F.col("vals"), F.col("point_pressure")))
        .withColumn("flow", flow)
        .withColumn("regime", regime)
    )


def predictions(snapshots: DataFrame, grid: DataFrame, best: DataFrame, solutions: DataFrame) -> DataFrame:
    """Per point and complete timestamp: measured, flow, regime used and prediction (null where
    that regime has no winning fit)."""
    winners = _winners(grid, best, solutions)
    rows = point_rows(snapshots, grid).join(F.broadcast(winners), ["network_id", "point", "regime"], "left")
    xs = F.transform("features", lambda name: F.try_element_at(F.col("vals"), name))
    squared = F.transform(xs, lambda x: x * x)
    station = F.try_element_at(F.col("vals"), F.col("station_pressure"))
    predicted = station - modelled_drop(F.col("coefficients"), F.col("intercept"), squared)
    return rows.select(
        "network_id", "point", "ts", "regime", "measured", "flow", "flow_signal",
        F.when(F.col("fit_name").isNotNull(), predicted).alias("predicted"),
    )


def predict_single(preds: DataFrame) -> DataFrame:
    return preds.where(F.col("flow_signal").isNull() & F.col("predicted").isNotNull()).select(
        "network_id", "point", "ts", "predicted"
    )


def predict_by_regime(preds: DataFrame) -> DataFrame:
    return preds.where(F.col("flow_signal").isNotNull()).select("network_id", "point", "ts", "regime", "predicted")


def prediction_table(preds: DataFrame, limits: DataFrame) -> DataFrame:
    """Measured, predicted and band offsets per point and complete timestamp."""
    return preds.join(
        limits.select("network_id", "point", "ts", "limit_low", "limit_high"), ["network_id", "point", "ts"], "left"
    ).select("network_id", "point", "ts", "measured", "predicted", "limit_low", "limit_high")


def prediction_errors(table: DataFrame) -> DataFrame:
    """Per point over rows with a prediction: count, bias, MAE, RMSE and largest error."""
    d = F.col("predicted") - F.col("measured")
    return table.where(F.col("predicted").isNotNull()).groupBy("network_id", "point").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(d).alias("bias"),
        F.avg(F.abs(d)).alias("mae"),
        F.sqrt(F.avg(d * d)).alias("rmse"),
        F.max(F.abs(d)).alias("max_abs"),
    )
