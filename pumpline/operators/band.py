"""Empirical uncertainty band around the predictions.

Each point's predictions are sorted and cut into classes of ceil(n/5) rows. Per class the mean
relative error (the deviation factor) and its spread to the 95th and 5th percentiles are taken;
these parameters are then spread over all predictions by position in the merged sorted list of
predictions and class means, and turned into lower and upper pressure bounds. All windows are
per point, over at most one row per complete bin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.stats import exact_percentiles

_PARAMS = ["avg_factor", "spread_low", "spread_high"]


def deviation_factor(preds: DataFrame) -> DataFrame:
    """(predicted - measured) / predicted for rows with a prediction; null when the prediction
    is 0 or nothing was measured."""
    return preds.where(F.col("predicted").isNotNull()).select(
        "network_id", "point", "ts", "predicted",
        F.try_divide(F.col("predicted") - F.col("measured"), F.col("predicted")).alias("factor"),
    )


def prediction_classes(factors: DataFrame, classes: int = config.BAND_CLASSES) -> DataFrame:
    """Rank of each row with a factor by prediction (then time) and its class
    floor((rank - 1) / ceil(n / classes)); the last class takes the remainder."""
    rows = factors.where(F.col("factor").isNotNull())
    point = Window.partitionBy("network_id", "point")
    ranked = rows.withColumn("rank", F.row_number().over(point.orderBy("predicted", "ts"))).withColumn(
        "_n", F.count(F.lit(1)).over(point)
    )
    size = F.ceil(F.col("_n") / F.lit(float(classes)))
    return ranked.withColumn("class_id", F.floor((F.col("rank") - 1) / size).cast("int")).select(
        "network_id", "point", "ts", F.col("rank").cast("long"), "class_id", "predicted", "factor"
    )


def band_parameters(
    classified: DataFrame, upper_q: float = config.BAND_UPPER_Q, lower_q: float = config.BAND_LOWER_Q
) -> DataFrame:
    """Per point and class: mean prediction, mean factor, and the spreads from the mean factor to
    its upper (``spread_low``) and lower (``spread_high``) percentile."""
    stats = exact_percentiles(
        classified,
        ["network_id", "point", "class_id"],
        "factor",
        {"_p_hi": upper_q, "_p_lo": lower_q},
        extra_aggs=[F.avg("predicted").alias("avg_prediction"), F.avg("factor").alias("avg_factor")],
    )
    return stats.select(
        "network_id", "point", "class_id", "avg_prediction", "avg_factor",
        (F.col("_p_hi") - F.col("avg_factor")).alias("spread_low"),
        (F.col("_p_lo") - F.col("avg_factor")).alias("spread_high"),
    )


def approx_band_parameters(classified: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Band parameters with sketched percentiles of the factor."""
    q = F.percentile_approx("factor", [config.BAND_UPPER_Q, config.BAND_LOWER_Q], accuracy)
    out = classified.groupBy("network_id", "point", "class_id").agg(
        F.avg("predicted").alias("avg_prediction"), F.avg("factor").alias("avg_factor"), q.alias("_q")
    )
    return out.select(
        "network_id", "point", "class_id", "avg_prediction", "avg_factor",
        F.col("_q")[0].alias("p95"), F.col("_q")[1].alias("p5"),
    )


def band_interpolate(preds: DataFrame, params: DataFrame) -> DataFrame:
    """Class parameters spread over every prediction by position in the merged sorted list;
    rows before the first class row take the first class's values, rows after the last the
    last class's."""
    data = preds.where(F.col("predicted").isNotNull()).select(
        "network_id", "point", "ts", F.col("predicted").alias("_value"), F.lit(0).alias("_is_class"),
        F.lit(None).cast("int").alias("class_id"), "predicted",
        *[F.lit(None).cast("double").alias(c) for c in _PARAMS],
    )
    cls = params.select(
        "network_id", "point", F.lit(None).cast("timestamp_ntz").alias("ts"), F.col("avg_prediction").alias("_value"),
        F.lit(1).alias("_is_class"), "class_id", F.lit(None).cast("double").alias("predicted"), *_PARAMS,
    )
    merged = data.unionByName(cls)
    order = ["_value", "_is_class", "ts", "class_id"]
    point = Window.partitionBy("network_id", "point")
    merged = merged.withColumn("_pos", F.row_number().over(point.orderBy(*order)))
    anchor = F.when(F.col("_is_class") == 1, F.struct(F.col("_pos").alias("pos"), *_PARAMS))
    up = point.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    down = point.orderBy(*[F.desc(c) for c in order]).rowsBetween(Window.unboundedPreceding, 0)
    merged = merged.withColumn("_prev", F.last(anchor, ignorenulls=True).over(up)).withColumn(
        "_next", F.last(anchor, ignorenulls=True).over(down)
    )
    prev, nxt = F.col("_prev"), F.col("_next")
    frac = (F.col("_pos") - prev["pos"]).cast("double") / (nxt["pos"] - prev["pos"]).cast("double")

    def spread(c):
        return (
            F.when(prev.isNull(), nxt[c])
            .when(nxt.isNull(), prev[c])
            .otherwise(prev[c] + (nxt[c] - prev[c]) * frac)
            .alias(c)
        )

    return merged.where(F.col("_is_class") == 0).select("network_id", "point", "ts", "predicted", *[spread(c) for c in _PARAMS])


def band_limits(interpolated: DataFrame) -> DataFrame:
    """Offsets limit_low = predicted·(avg_factor + spread_low) and limit_high likewise, and the
    bounds lower = predicted - limit_low, upper = predicted - limit_high."""
    low = F.col("predicted") * (F.col("avg_factor") + F.col("spread_low"))
    high = F.col("predicted") * (F.col("avg_factor") + F.col("spread_high"))
    return interpolated.select(
        "network_id", "point", "ts", "predicted", low.alias("limit_low"), high.alias("limit_high"),
        (F.col("predicted") - low).alias("lower"), (F.col("predicted") - high).alias("upper"),
    )


def band_series(preds: DataFrame, limits: DataFrame) -> DataFrame:
    """Long chart table: measured, predicted, flow (points with a flow meter) and band bounds."""
    rows = preds.join(limits.select("network_id", "point", "ts", "lower", "upper"), ["network_id", "point", "ts"], "left")
    names = F.when(
        F.col("flow_signal").isNotNull(),
        F.array(*[F.lit(n) for n in ("measured", "predicted", "flow", "lower", "upper")]),
    ).otherwise(F.array(*[F.lit(n) for n in ("measured", "predicted", "lower", "upper")]))
    values = F.create_map(
        *[x for n in ("measured", "predicted", "flow", "lower", "upper") for x in (F.lit(n), F.col(n))]
    )
    return rows.select("network_id", "point", "ts", F.explode(names).alias("series"), values.alias("_v")).select(
        "network_id", "point", "ts", "series", F.col("_v")[F.col("series")].cast("double").alias("value")
    )


def _with_side(preds: DataFrame, limits: DataFrame) -> DataFrame:
    rows = limits.join(preds.select("network_id", "point", "ts", "measured"), ["network_id", "point", "ts"])
    rows = rows.where(F.col("measured").isNotNull())
    lo = F.least("lower", "upper")
    hi = F.greatest("lower", "upper")
    return rows.withColumn(
        "side", F.when(F.col("measured") < lo, F.lit("low")).when(F.col("measured") > hi, F.lit("high"))
    ).withColumn(
        "excess", F.when(F.col("side") == "low", lo - F.col("measured")).when(F.col("side") == "high", F.col("measured") - hi)
    )


def band_alerts(preds: DataFrame, limits: DataFrame) -> DataFrame:
    """Times at which measured pressure lies outside the band, with the side and distance."""
    return _with_side(preds, limits).where(F.col("side").isNotNull()).select(
        "network_id", "point", "ts", "measured", "lower", "upper", "side", "excess"
    )


def band_coverage(preds: DataFrame, limits: DataFrame) -> DataFrame:
    """Share of measured pressures inside the band per point."""
    out = _with_side(preds, limits).groupBy("network_id", "point").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("side") == "low").alias("n_low"),
        F.count_if(F.col("side") == "high").alias("n_high"),
    )
    return out.withColumn("share_inside", (F.col("n") - F.col("n_low") - F.col("n_high")) / F.col("n"))
