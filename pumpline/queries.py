"""Named jobs over a folder of input tables.

Each function takes a session and the folder holding the input tables and returns the job's
result as a DataFrame with a fixed schema. They are the reports and tables a data team runs
day to day; the operators they call live in ``pumpline.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import balance, band, coverage, ingest, prediction, quality, regression, timeline, topology, training, watch
from .plans.stages import NetworkRun
from .sources import catalog as catalog_source
from .session import run_dir
from .sources.tables import Inputs, write_table

SERIES_COLUMNS = ["network_id", "signal", "ts", "value"]


def _run(spark: SparkSession, folder: str) -> NetworkRun:
    return NetworkRun(spark, folder)


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    """The raw series for a report that goes through it once, without a stored copy."""
    i = Inputs(spark, folder)
    return ingest.raw_series(i.measurements, i.signals, i.tag_catalog)


# Ingest ---------------------------------------------------------------------------------------
def dimension_join(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return ingest.dimension_join(i.measurements, i.signals)


def tag_filter(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return ingest.tag_filter(i.measurements, i.signals, i.tag_catalog)


def tag_rename(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return ingest.tag_rename(i.measurements, i.signals, i.tag_catalog)


def pivot_mean(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return ingest.raw_series(i.measurements, i.signals, i.tag_catalog).select(*SERIES_COLUMNS)


def uncatalogued_tags(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return ingest.uncatalogued_tags(i.measurements, i.signals, i.tag_catalog)


def duplicate_readings(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.duplicate_readings(Inputs(spark, folder).measurements)


def late_readings(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.late_readings(Inputs(spark, folder).measurements)


def missing_signals(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return ingest.missing_signals(ingest.raw_series(i.measurements, i.signals, i.tag_catalog), i.tag_catalog)


def catalog_scan(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_source.catalog_scan(Inputs(spark, folder).tag_catalog)


def catalog_check(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return catalog_source.catalog_check(i.tag_catalog, i.areas)


def exclusion_scan(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_source.exclusion_scan(Inputs(spark, folder).exclusions)


# Coverage -------------------------------------------------------------------------------------
def hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.hourly_counts(_raw(spark, folder))


def availability_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.availability_timeline(_raw(spark, folder))


def density_summary(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.density_summary(_raw(spark, folder), Inputs(spark, folder).tag_catalog)


def approx_density_summary(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.approx_density_summary(_raw(spark, folder), Inputs(spark, folder).tag_catalog)


def coverage_daily(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.coverage_daily(_raw(spark, folder))


def data_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.data_gaps(_raw(spark, folder))


def approx_active_signals(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.approx_active_signals(Inputs(spark, folder).measurements)


def approx_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.approx_value_quantiles(_raw(spark, folder))


# Timeline -------------------------------------------------------------------------------------
def resample_mean(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.resample_mean(_raw(spark, folder))


def interpolate_linear(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.interpolate_linear(_run(spark, folder).raw)


def interpolate_by_config(spark: SparkSession, folder: str) -> DataFrame:
    r = _run(spark, folder)
    return timeline.interpolate_by_config(r.raw, r.methods)


def resampled_series(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).series.select(*SERIES_COLUMNS)


def time_range(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.time_range(_run(spark, folder).series).select(*SERIES_COLUMNS)


def area_net_consumption(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return balance.flow_balance(timeline.resample_mean(_raw(spark, folder)), i.tag_catalog, i.areas)


# Validate -------------------------------------------------------------------------------------
def range_flags(spark: SparkSession, folder: str) -> DataFrame:
    r = _run(spark, folder)
    return quality.range_flags(r.series, r.kinds)


def constant_flags(spark: SparkSession, folder: str) -> DataFrame:
    return quality.constant_flags(_run(spark, folder).series)


def quality_codes(spark: SparkSession, folder: str) -> DataFrame:
    r = _run(spark, folder)
    return quality.quality_codes(r.series, r.kinds)


def exclusion_codes(spark: SparkSession, folder: str) -> DataFrame:
    r = _run(spark, folder)
    return quality.exclusion_codes(quality.quality_codes(r.series, r.kinds), r.catalog, r.inputs.exclusions)


def quality_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    r = _run(spark, folder)
    return quality.quality_daily_summary(quality.quality_codes(r.series, r.kinds))


def stuck_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return quality.stuck_episodes(_raw(spark, folder))


def signal_health(spark: SparkSession, folder: str) -> DataFrame:
    r = _run(spark, folder)
    return quality.signal_health(_raw(spark, folder), quality.quality_codes(r.series, r.kinds))


def flow_balance(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).balance


def area_daily_volumes(spark: SparkSession, folder: str) -> DataFrame:
    r = _run(spark, folder)
    return balance.daily_volumes(r.series, r.codes, r.balance, r.catalog)


def leak_watch(spark: SparkSession, folder: str) -> DataFrame:
    """Nights on which an area draws more than it usually does."""
    r = _run(spark, folder)
    return watch.leak_watch(r.balance, r.states, catalog_source.area_members(r.catalog))


def align_series(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).aligned


def complete_cases(spark: SparkSession, folder: str) -> DataFrame:
    return balance.complete_cases(_run(spark, folder).aligned)


# Model ----------------------------------------------------------------------------------------
def model_grid(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return topology.model_grid_report(i.points, i.stations, i.areas)


def topology_check(spark: SparkSession, folder: str) -> DataFrame:
    r = _run(spark, folder)
    i = r.inputs
    return topology.topology_check(i.stations, i.points, r.catalog, i.areas, r.reading_times)


def regime_filter(spark: SparkSession, folder: str) -> DataFrame:
    r = _run(spark, folder)
    return training.regime_filter(r.snapshots, r.inputs.points)


def drop_features(spark: SparkSession, folder: str) -> DataFrame:
    return training.drop_features(_run(spark, folder).fit_rows)


def changed_rows(spark: SparkSession, folder: str) -> DataFrame:
    return training.changed_rows(_run(spark, folder).fit_rows)


def training_sets(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).training.select("network_id", "fit_name", "ts")


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    return regression.standardize(_run(spark, folder).training)


def fit_ols(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).solutions


def fit_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).metrics


def best_model(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).best


def fit_report(spark: SparkSession, folder: str) -> DataFrame:
    r = _run(spark, folder)
    return write_table(regression.fit_report(r.grid, r.solutions, r.metrics, r.best), f"{r.stage_dir}/fit_report")


def predict_single(spark: SparkSession, folder: str) -> DataFrame:
    return prediction.predict_single(_run(spark, folder).predictions)


def predict_by_regime(spark: SparkSession, folder: str) -> DataFrame:
    return prediction.predict_by_regime(_run(spark, folder).predictions)


def prediction_table(spark: SparkSession, folder: str) -> DataFrame:
    r = _run(spark, folder)
    return write_table(r.prediction_table, f"{r.stage_dir}/prediction_table", ["network_id", "point"])


def prediction_errors(spark: SparkSession, folder: str) -> DataFrame:
    return prediction.prediction_errors(_run(spark, folder).prediction_table)


# Band -----------------------------------------------------------------------------------------
def deviation_factor(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).factors


def prediction_classes(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).classes.select("network_id", "point", "ts", "rank", "class_id")


def band_parameters(spark: SparkSession, folder: str) -> DataFrame:
    r = _run(spark, folder)
    return write_table(r.band_parameters, f"{r.stage_dir}/band_parameters", ["network_id", "point"])


def approx_band_parameters(spark: SparkSession, folder: str) -> DataFrame:
    return band.approx_band_parameters(_run(spark, folder).classes)


def band_interpolate(spark: SparkSession, folder: str) -> DataFrame:
    r = _run(spark, folder)
    return band.band_interpolate(r.predictions, r.band_parameters).drop("predicted")


def band_limits(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).limits


def band_series(spark: SparkSession, folder: str) -> DataFrame:
    r = _run(spark, folder)
    return band.band_series(r.predictions, r.limits)


def band_alerts(spark: SparkSession, folder: str) -> DataFrame:
    r = _run(spark, folder)
    return band.band_alerts(r.predictions, r.limits)


def band_coverage(spark: SparkSession, folder: str) -> DataFrame:
    r = _run(spark, folder)
    return band.band_coverage(r.predictions, r.limits)
