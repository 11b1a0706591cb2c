"""Jobs around learned pressure models: score new days, find incidents and set points, forecast,
repair pressures, test models on unseen weeks.

``learn`` writes two tables, the winning models and their band. Everything else reads those tables
and fits nothing, so days can be scored as they arrive with models learned once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..operators import learning, topology, watch
from ..session import run_dir
from ..sources.catalog import area_members
from ..sources.tables import write_table
from .stages import NetworkRun

#: Days at the end of the data that are scored and teach nothing.
SCORED_DAYS = 7


def _dates(bins: DataFrame) -> DataFrame:
    """Each network's first and last date."""
    return bins.groupBy("network_id").agg(F.to_date(F.min("ts")).alias("first_day"), F.to_date(F.max("ts")).alias("last_day"))


def _with_period(bins: DataFrame, period: Column) -> DataFrame:
    """``period`` may use the day of a bin and the first and last day of its network."""
    rows = bins.join(_dates(bins), "network_id").withColumn("day", F.to_date("ts"))
    return rows.withColumn("period", period.cast("int")).drop("day", "first_day", "last_day")


def newest_days(bins: DataFrame, days: int = SCORED_DAYS) -> DataFrame:
    """Period 1 for the last ``days`` dates of a network, 0 for those before."""
    return _with_period(bins, F.col("day") > F.date_sub("last_day", days))


def learn(run: NetworkRun, bins: DataFrame, out_dir: str) -> None:
    """Learn from period 0 and write the tables ``models`` and ``band_parameters``."""
    taught = bins.where("period = 0")
    lessons = _dates(bins).select("network_id", F.lit(1).alias("lessons"))
    models = learning.learn_models(learning.lesson_rows(taught, run.grid), run.grid, lessons)
    models = write_table(models, f"{out_dir}/models")
    known = learning.predict(taught.where("complete").withColumn("lesson", F.lit(1)), run.grid, models)
    write_table(learning.learn_band(known), f"{out_dir}/band_parameters", ["network_id", "point"])


def score(run: NetworkRun, bins: DataFrame, model_dir: str) -> DataFrame:
    """Predictions and bounds of all given bins from the tables that ``learn`` wrote."""
    spark = run.spark
    predicted = learning.predict(bins.withColumn("lesson", F.lit(1)), run.grid, spark.read.parquet(f"{model_dir}/models"))
    parameters = spark.read.schema(BAND_SCHEMA).parquet(f"{model_dir}/band_parameters")
    return learning.with_bounds(predicted, parameters)


BAND_SCHEMA = (
    "class_id int, avg_prediction double, avg_factor double, spread_low double, spread_high double, lesson int, network_id string, point string"
)


def score_run(spark: SparkSession, folder: str, days: int = SCORED_DAYS) -> DataFrame:
    """Learn from all but the newest days, store the models, then score the newest days with them."""
    run, out_dir = NetworkRun(spark, folder), run_dir(spark, "score")
    bins = newest_days(run.bins, days)
    learn(run, bins, out_dir)
    scored = score(run, bins.where("period = 1 AND complete"), out_dir)
    return write_table(scored.select("network_id", "point", "ts", "measured", "predicted", "lower", "upper", "side"), f"{out_dir}/scored")


def pressure_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Each point's pressure in every bin; values that are missing, stuck, out of range or from
    maintenance give way to the prediction, good ones never do.

    A prediction needs usable values of the winning fit's station pressure and features."""
    run, out_dir = NetworkRun(spark, folder), run_dir(spark, "repair")
    bins = run.bins.withColumn("period", F.lit(0))
    learn(run, bins, out_dir)
    models = spark.read.parquet(f"{out_dir}/models")
    rows = learning.predict(bins.withColumn("lesson", F.lit(1)), run.grid, models)
    rows = rows.withColumn("predicted", F.when(F.col("fit"), F.col("predicted"))).withColumn("code", F.coalesce("code", F.lit(config.CODE_MISSING)))
    good = F.col("code") == config.CODE_GOOD
    value = F.when(good, F.col("measured")).otherwise(F.col("predicted"))
    source = F.when(good, "measured").when(F.col("predicted").isNotNull(), "predicted").otherwise("none")
    return write_table(
        rows.select("network_id", "point", "ts", "measured", "code", "predicted", value.alias("value"), source.alias("source")), f"{out_dir}/repaired"
    )


def backtest_run(spark: SparkSession, folder: str) -> DataFrame:
    """How well models learned from all earlier weeks predict each week.

    Lesson n learns from weeks 0 to n - 1 and is tested on week n. A bin is predicted once for the
    lesson that it tests, and once for each later one, whose band it teaches."""
    run, out_dir = NetworkRun(spark, folder), run_dir(spark, "backtest")
    bins = _with_period(run.bins, F.floor(F.date_diff("day", "first_day") / 7)).where("complete")
    weeks = _dates(run.bins).withColumn("lessons", F.floor(F.date_diff("last_day", "first_day") / 7).cast("int")).where("lessons > 0")
    models = learning.learn_models(learning.lesson_rows(bins, run.grid), run.grid, weeks.select("network_id", "lessons"))
    models = write_table(models, f"{out_dir}/models")
    lessons = bins.join(weeks, "network_id").withColumn("lesson", F.explode(F.sequence(F.greatest(F.col("period"), F.lit(1)), "lessons")))
    predicted = write_table(
        learning.predict(lessons, run.grid, models).select(
            "network_id", "point", "ts", "lesson", "period", "measured", "predicted", "code", "good",
            F.expr("date_add(first_day, 7 * period)").alias("week_start"),
        ),
        f"{out_dir}/predicted",
    )
    parameters = learning.learn_band(predicted.where("period < lesson"))
    tested = predicted.where("period = lesson AND good AND predicted IS NOT NULL")
    error = F.col("predicted") - F.col("measured")
    return learning.with_bounds(tested, parameters).groupBy("network_id", "point", "week_start").agg(
        F.count(F.lit(1)).alias("n"), F.avg(error).alias("bias"), F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg((F.col("side") == "inside").cast("double")).alias("share_inside"),
    )


def pressure_incidents(spark: SparkSession, folder: str, days: int = SCORED_DAYS) -> DataFrame:
    """Spells of the newest days in which a point's pressure left its band, with the points that agree."""
    run, out_dir = NetworkRun(spark, folder), run_dir(spark, "incidents")
    bins = newest_days(run.bins, days)
    learn(run, bins, out_dir)
    outside = score(run, bins.where("period = 1 AND complete"), out_dir).where("side <> 'inside'")
    return watch.pressure_incidents(watch.with_inputs(write_table(outside, f"{out_dir}/alarms"), run.grid, run.states, area_members(run.catalog)))


def station_setpoints(spark: SparkSession, folder: str, days: int = SCORED_DAYS) -> DataFrame:
    """The outlet pressure that each station needed in the newest days, per hour of the day."""
    run, out_dir = NetworkRun(spark, folder), run_dir(spark, "setpoints")
    learn(run, run.bins.withColumn("period", F.lit(0)), out_dir)
    bins = newest_days(run.bins, days).where("period = 1 AND complete")
    scored = write_table(score(run, bins, out_dir).where("good AND lower IS NOT NULL AND upper IS NOT NULL"), f"{out_dir}/scored")
    return watch.station_setpoints(watch.with_inputs(scored, run.grid, run.states, area_members(run.catalog)))


def pressure_forecast(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Each point's pressure and band for the days after the data, from what is typical for the weekday and
    time: medians of good values, and of all values of a balance."""
    run, out_dir = NetworkRun(spark, folder), run_dir(spark, "forecast")
    learn(run, run.bins.withColumn("period", F.lit(0)), out_dir)
    used = topology.model_signals(run.inputs.points, run.inputs.stations, run.inputs.areas)
    good = run.series.join(run.codes.where(F.col("code") == config.CODE_GOOD), ["network_id", "signal", "ts"], "left_semi")
    balances = run.balance.select("network_id", F.col("balance_signal").alias("signal"), "ts", "value")
    values = good.select(*balances.columns).unionByName(balances).join(used, ["network_id", "signal"], "left_semi")
    week = watch.typical_week(values, _dates(run.bins), days).withColumn("codes", F.create_map().cast("map<string,int>"))
    forecast = score(run, week, out_dir)
    return write_table(forecast.select("network_id", "point", "ts", "predicted", "lower", "upper"), f"{out_dir}/forecast")
