"""Least squares for every candidate fit at once.

Each fit's normal equations need only its feature means and centred covariances, which Spark
aggregates per fit with partial (map-side) aggregation, whatever the number of rows. The small
k×k system of each fit is then solved on the executors in a grouped pandas function: scaled to
correlations and solved with a pseudo-inverse, which also gives the minimum-norm answer for
collinear or constant features. Errors are taken from a second pass over the residuals.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from .. import config

_SOLUTION = StructType(
    [
        StructField("network_id", StringType()),
        StructField("fit_name", StringType()),
        StructField("n", LongType()),
        StructField("intercept", DoubleType()),
        StructField("coefficients", ArrayType(DoubleType())),
    ]
)

# Singular values below this fraction of the largest count as zero in the scaled system.
RCOND = 1e-10


def standardize(training: DataFrame) -> DataFrame:
    """Per fit and feature: mean and population standard deviation (1 when it is 0)."""
    exploded = training.select(
        "network_id", "fit_name", F.posexplode("features").alias("pos", "x"), "feature_names"
    )
    stats = exploded.groupBy("network_id", "fit_name", "pos").agg(
        F.avg("x").alias("mean"), F.stddev_pop("x").alias("_sd"), F.first("feature_names").alias("_names")
    )
    return stats.select(
        "network_id",
        "fit_name",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("_names")[F.col("pos")].alias("feature"),
        "mean",
        F.when(F.col("_sd") == 0, F.lit(1.0)).otherwise(F.col("_sd")).alias("scale"),
    )


def moments(training: DataFrame, *by: str) -> DataFrame:
    """Per fit and pair (i, j) of columns of [features..., target]: centred covariance, mean of
    column i and row count. ``by`` names more columns to group by, such as a period."""
    v = F.concat(F.col("features"), F.array(F.col("target")))
    first = training.select("network_id", "fit_name", *by, F.posexplode(v).alias("i", "xi"), v.alias("v"))
    pairs = first.select("network_id", "fit_name", *by, "i", "xi", F.posexplode("v").alias("j", "xj")).where(
        F.col("i") <= F.col("j")
    )
    return pairs.groupBy("network_id", "fit_name", *by, "i", "j").agg(
        F.covar_pop("xi", "xj").alias("c"), F.avg("xi").alias("mi"), F.count(F.lit(1)).alias("n")
    )


def unpack(group: pd.DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Row count, means and covariance matrix of a fit's moments; the target is the last column."""
    k = int(group["j"].max())
    c = np.zeros((k + 1, k + 1))
    means = np.zeros(k + 1)
    for i, j, cov, mi in zip(group["i"], group["j"], group["c"], group["mi"]):
        c[i, j] = c[j, i] = cov
        if i == j:
            means[i] = mi
    return int(group["n"].iloc[0]), means, c


def least_squares(means: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, float]:
    """Coefficients and intercept from means and covariances; the target is the last column."""
    k = len(means) - 1
    sd = np.sqrt(np.clip(np.diag(c)[:k], 0.0, None))
    scale = np.where(sd > 0, sd, 1.0)
    czz = c[:k, :k] / np.outer(scale, scale)
    czy = c[:k, k] / scale
    beta = np.linalg.pinv(czz, rcond=RCOND, hermitian=True) @ czy if k else np.zeros(0)
    coef = beta / scale
    return coef, means[k] - float(coef @ means[:k])


def _solve(group: pd.DataFrame) -> pd.DataFrame:
    n, means, c = unpack(group)
    coef, intercept = least_squares(means, c)
    return pd.DataFrame(
        {
            "network_id": [group["network_id"].iloc[0]],
            "fit_name": [group["fit_name"].iloc[0]],
            "n": [n],
            "intercept": [intercept],
            "coefficients": [coef.tolist()],
        }
    )


def fit_ols(training: DataFrame, grid: DataFrame) -> DataFrame:
    """Coefficients (original units, feature order) and intercept of every fit; fits without
    training rows get n = 0 and nulls."""
    solved = moments(training).groupBy("network_id", "fit_name").applyInPandas(_solve, _SOLUTION)
    fits = grid.select("network_id", "fit_name")
    return fits.join(solved, ["network_id", "fit_name"], "left").select(
        "network_id", "fit_name", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "intercept", "coefficients"
    )


def modelled_drop(coefficients, intercept, features):
    """intercept + Σ coefficient_i · feature_i."""
    terms = F.zip_with(coefficients, features, lambda c, x: c * x)
    return intercept + F.aggregate(terms, F.lit(0.0), lambda a, b: a + b)


def fit_metrics(training: DataFrame, solutions: DataFrame, tolerance: float = config.TOLERANCE) -> DataFrame:
    """In-sample n, MSE, RMSE and R² of every fit, from the residuals over its training rows."""
    coef = solutions.where(F.col("n") > 0).select("network_id", "fit_name", "intercept", "coefficients")
    res = training.join(coef, ["network_id", "fit_name"]).select(
        "network_id", "fit_name", "target",
        (F.col("target") - modelled_drop(F.col("coefficients"), F.col("intercept"), F.col("features"))).alias("r"),
    )
    agg = res.groupBy("network_id", "fit_name").agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg(F.col("r") * F.col("r")).alias("mse"),
        F.var_pop("target").alias("_var"),
        F.max(F.abs("r")).alias("_max_abs"),
    )
    r2 = (
        F.when(F.col("_n") < 2, F.lit(None).cast("double"))
        .when(F.col("_var") == 0, F.when(F.col("_max_abs") <= tolerance, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(1 - F.col("mse") / F.col("_var"))
    )
    metrics = agg.select("network_id", "fit_name", "mse", F.sqrt("mse").alias("rmse"), r2.alias("r2"))
    return solutions.select("network_id", "fit_name", "n").join(metrics, ["network_id", "fit_name"], "left").select(
        "network_id", "fit_name", "n", "mse", "rmse", "r2"
    )


def best_model(metrics: DataFrame, grid: DataFrame, relative_tie: float = 1e-12) -> DataFrame:
    """Per point and regime the fit with the lowest MSE among fits with rows; on equal MSE the
    station earlier in the station list wins."""
    fits = metrics.where(F.col("n") > 0).join(
        grid.select("network_id", "fit_name", "point", "regime", "station", "station_order"), ["network_id", "fit_name"]
    )
    group = Window.partitionBy("network_id", "point", "regime")
    near_best = fits.withColumn("_min", F.min("mse").over(group)).where(
        F.col("mse") <= F.col("_min") + F.lit(relative_tie) * F.abs(F.col("_min"))
    )
    ranked = near_best.withColumn("_rank", F.row_number().over(group.orderBy("station_order", "mse", "station")))
    return ranked.where(F.col("_rank") == 1).select("network_id", "point", "regime", "station", "fit_name", "mse")


def fit_report(grid: DataFrame, solutions: DataFrame, metrics: DataFrame, best: DataFrame) -> DataFrame:
    """One row per candidate fit with its features, metrics, intercept and whether it was chosen."""
    chosen = best.select("network_id", "fit_name", F.lit(True).alias("chosen"))
    return (
        grid.select("network_id", "fit_name", "point", "station", "regime", F.array_join("features", ",").alias("features"))
        .join(metrics, ["network_id", "fit_name"], "left")
        .join(solutions.select("network_id", "fit_name", "intercept"), ["network_id", "fit_name"], "left")
        .join(chosen, ["network_id", "fit_name"], "left")
        .select(
            "network_id", "fit_name", "point", "station", "regime", "features",
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "mse", "rmse", "r2", "intercept",
            F.coalesce(F.col("chosen"), F.lit(False)).alias("chosen"),
        )
    )
