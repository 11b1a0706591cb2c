"""Pressure models that learn from good past values and score days they have not seen.

Time is cut into periods, numbered from 0 in column ``period``. A lesson is what all periods before
it teach: lesson 3 has models learned from periods 0, 1 and 2. One lesson serves to score the newest
days, many to test the models week after week. Each period's rows are read once: its counts, means
and covariances are merged into those of the periods before.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.joins import spread
from . import band, prediction, regression, training

_FACTORS = ["avg_factor", "spread_low", "spread_high"]
#: Values with these codes are no base for a prediction.
_UNFIT = [config.CODE_ABOVE, config.CODE_BELOW, config.CODE_EXCLUDED]


def network_bins(aligned: DataFrame, codes: DataFrame, used: DataFrame, start: Column, end: Column, size: int = 0) -> DataFrame:
    """One row per network and bin: ``vals`` and ``codes``, maps from signal name to value and quality
    code, and ``complete``, whether every series of the network has a value strictly inside the period.

    The maps hold only the ``used`` signals (network_id, signal). Balances have no codes. ``size``, about the
    number of values and codes, keeps tasks within memory."""
    rows = aligned.select("network_id", "signal", "ts", "value", F.lit(None).cast("int").alias("code"), F.col("value").isNull().alias("_null"))
    rows = rows.unionByName(codes.select("network_id", "signal", "ts", "code"), allowMissingColumns=True)
    marked = rows.join(used.withColumn("_used", F.lit(True)), ["network_id", "signal"], "left")
    cells = (
        spread(marked, "network_id", "ts", size=size)
        .groupBy("network_id", "ts", "signal", "_used")
        .agg(F.first("value", ignorenulls=True).alias("value"), F.max("code").alias("code"), F.count_if("_null").alias("_nulls"))
    )

    def lookup(name: str) -> Column:
        return F.map_from_entries(F.collect_list(F.when(F.col("_used") & F.col(name).isNotNull(), F.struct("signal", name))))

    inside = (F.col("ts") > start) & (F.col("ts") < end)
    return cells.groupBy("network_id", "ts").agg(
        lookup("value").alias("vals"), lookup("code").alias("codes"), (F.sum("_nulls") == 0).alias("_filled")
    ).select("network_id", "ts", "vals", "codes", (F.col("_filled") & inside).alias("complete"))


def _all_good(signals: Column) -> Column:
    """Whether all signals have quality code 1 in the row's bin; balances count as good."""
    return F.forall(signals, lambda s: F.coalesce(F.try_element_at(F.col("codes"), s) == config.CODE_GOOD, F.lit(True)))


def lesson_rows(bins: DataFrame, grid: DataFrame) -> DataFrame:
    """Training rows of every fit with its ``period``, without those that rest on a value of poor quality."""
    signals = F.concat("features", F.array("station_pressure", "point_pressure"))
    rows = training.fit_rows(bins.where("complete"), grid, "period", _all_good(signals).alias("_good"))
    return training.training_sets(rows).where("_good").drop("_good")


def _merge(a: tuple | None, b: tuple) -> tuple:
    """Count, means and covariances of two sets of rows together."""
    if a is None:
        return b
    (n_a, mean_a, c_a), (n_b, mean_b, c_b) = a, b
    n, gap = n_a + n_b, mean_b - mean_a
    return n, mean_a + gap * n_b / n, (n_a * c_a + n_b * c_b + np.outer(gap, gap) * n_a * n_b / n) / n


def _lessons(group: pd.DataFrame) -> pd.DataFrame:
    """One solution per lesson from the first one with rows on."""
    periods = {p: regression.unpack(g) for p, g in group.groupby("period")}
    total, found = None, []
    for lesson in range(int(min(periods)) + 1, int(group["lessons"].iloc[0]) + 1):
        if lesson - 1 in periods:
            total = _merge(total, periods[lesson - 1])
            n, means, c = total
            coef, intercept = regression.least_squares(means, c)
            residual = np.append(-coef, 1.0)
            solution = (n, intercept, coef.tolist(), max(0.0, float(residual @ c @ residual)))
        found.append((group["network_id"].iloc[0], group["fit_name"].iloc[0], lesson, *solution))
    return pd.DataFrame(found, columns=["network_id", "fit_name", "lesson", "n", "intercept", "coefficients", "mse"])


def learn_models(rows: DataFrame, grid: DataFrame, lessons: DataFrame) -> DataFrame:
    """The winning fit of every lesson, point and regime, with all that a prediction needs.

    ``lessons`` has each network's number of lessons (network_id, lessons). Of the fits with at least
    two rows more than features, the one with the lowest in-sample error wins."""
    schema = "network_id string, fit_name string, lesson int, n long, intercept double, coefficients array<double>, mse double"
    sums = regression.moments(rows, "period").join(lessons, "network_id")
    solutions = sums.groupBy("network_id", "fit_name").applyInPandas(_lessons, schema)
    enough = solutions.where(F.col("n") >= F.size("coefficients") + 2)
    best = regression.best_model(_apart(enough), _apart(grid.join(lessons, "network_id").withColumn("lesson", F.explode(F.sequence(F.lit(1), "lessons")))))
    best = _together(best).select("network_id", "lesson", "point", "regime", "station", "fit_name")
    return best.join(enough, ["network_id", "lesson", "fit_name"]).join(
        grid.select("network_id", "fit_name", "features", "station_pressure"), ["network_id", "fit_name"]
    ).select(
        "network_id", "lesson", "point", "regime", "station", "fit_name", "station_pressure", "features", "n", "mse", "intercept", "coefficients"
    )


def _apart(rows: DataFrame) -> DataFrame:
    """Rows whose network id also holds the lesson, so that lessons are treated like networks."""
    return rows.withColumn("network_id", F.struct("network_id", "lesson")).drop("lesson")


def _together(rows: DataFrame) -> DataFrame:
    return rows.withColumn("lesson", F.col("network_id")["lesson"]).withColumn("network_id", F.col("network_id")["network_id"])


def predict(bins: DataFrame, grid: DataFrame, models: DataFrame) -> DataFrame:
    """Each bin's pressure at every point of an area with stations, by the stored ``models`` of the
    bin's ``lesson``; nothing is fitted.

    ``predicted`` is null without a winning fit, without the point's own flow where it has a meter, or
    without one of the fit's values. ``good`` tells whether all signals of the fit have code 1, ``fit``
    whether the prediction rests on no value that is out of range or from maintenance, and ``code`` is
    the quality code of the measured pressure."""
    rows = prediction.point_rows(bins, grid).join(models, ["network_id", "lesson", "point", "regime"], "left")
    squared = F.transform(F.transform("features", lambda s: F.try_element_at(F.col("vals"), s)), lambda x: x * x)
    station = F.try_element_at(F.col("vals"), F.col("station_pressure"))
    drop = regression.modelled_drop(F.col("coefficients"), F.col("intercept"), squared)
    metered = F.col("flow_signal").isNull() | F.col("flow").isNotNull()
    base = F.concat("features", F.array("station_pressure"))
    return rows.withColumns({
        "predicted": F.when(metered, station - drop),
        "station_value": station,
        "code": F.try_element_at(F.col("codes"), F.col("point_pressure")),
        "good": F.coalesce(_all_good(F.concat(base, F.array("point_pressure"))), F.lit(False)),
        "fit": ~F.exists(base, lambda s: F.coalesce(F.try_element_at(F.col("codes"), s).isin(_UNFIT), F.lit(False))),
    })


def learn_band(predicted: DataFrame) -> DataFrame:
    """Band parameters of every lesson and point, from predictions for bins that taught it; bins whose
    measured pressure is not good are left out."""
    rows = _apart(predicted.where(F.col("code") == config.CODE_GOOD).select("network_id", "lesson", "point", "ts", "predicted", "measured"))
    return _together(band.band_parameters(band.prediction_classes(band.deviation_factor(rows))))


def with_bounds(predicted: DataFrame, parameters: DataFrame) -> DataFrame:
    """Add ``lower``, ``upper`` and ``side`` (low, high or inside) from stored band parameters.

    The parameters of a prediction lie on a straight line between the two classes whose mean
    predictions enclose it; beyond the outer classes theirs hold."""
    key = ["network_id", "lesson", "point"]
    first = Window.partitionBy(*key, "avg_prediction").orderBy("class_id")
    classes = (
        parameters.withColumn("_nth", F.row_number().over(first)).where("_nth = 1")
        .groupBy(*key).agg(F.array_sort(F.collect_list(F.struct("avg_prediction", *_FACTORS))).alias("_classes"))
    )
    value = F.col("predicted")
    below = F.try_element_at(F.filter("_classes", lambda c: c["avg_prediction"] <= value), F.lit(-1))
    above = F.try_element_at(F.filter("_classes", lambda c: c["avg_prediction"] > value), F.lit(1))
    rows = predicted.join(classes, key, "left").withColumns({"_below": below, "_above": above})
    share = (value - F.col("_below")["avg_prediction"]) / (F.col("_above")["avg_prediction"] - F.col("_below")["avg_prediction"])

    def between(name: str) -> Column:
        low, high = F.col("_below")[name], F.col("_above")[name]
        return F.when(F.col("_below").isNull(), high).when(F.col("_above").isNull(), low).otherwise(low + (high - low) * share)

    lower, upper = (value - value * (between("avg_factor") + between(s)) for s in ("spread_low", "spread_high"))
    side = (
        F.when(F.col("measured").isNull() | F.col("lower").isNull() | F.col("upper").isNull(), F.lit(None))
        .when(F.col("measured") < F.least("lower", "upper"), "low")
        .when(F.col("measured") > F.greatest("lower", "upper"), "high")
        .otherwise("inside")
    )
    return rows.withColumns({"lower": lower, "upper": upper}).withColumn("side", side).drop("_classes", "_below", "_above")
