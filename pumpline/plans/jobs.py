"""The three stage jobs and their compositions.

``prepare`` turns warehouse readings into the raw series, coverage tables and the regular
15-minute series; ``validate`` codes the series and computes area balances; ``model`` fits the
regressions, predicts and adds the band. Each job reads the previous job's stored tables and
replaces its own tables, so a rerun on the same input gives the same tables.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from .. import config
from ..operators import balance, coverage, ingest, quality, regression, timeline
from ..session import run_dir
from ..sources.catalog import signal_kinds
from ..sources.tables import Inputs, read_series, write_table
from .stages import NetworkRun, in_order

log = logging.getLogger("pumpline")

SERIES_COLUMNS = ["network_id", "signal", "ts", "value"]
PREDICTION_COLUMNS = ["network_id", "point", "ts", "measured", "predicted", "limit_low", "limit_high"]


def _coverage_and_series(run: NetworkRun, out_dir: str) -> DataFrame:
    write_table(coverage.availability_timeline(run.raw), f"{out_dir}/availability")
    write_table(coverage.density_summary(run.raw, run.catalog), f"{out_dir}/density")
    series = timeline.resampled_series(run.raw, run.methods)
    return write_table(series.select(*SERIES_COLUMNS), f"{out_dir}/series")


def prepare(spark: SparkSession, folder: str, out_dir: str, load_start=None, load_end=None) -> DataFrame:
    """Warehouse readings with load date in [load_start, load_end) to the raw series, hourly
    availability, density and 15-minute series tables under ``out_dir``; returns the series."""
    log.info("prepare: start")
    run = NetworkRun(spark, folder, load_start=load_start, load_end=load_end, stage_dir=f"{out_dir}/_stages")
    raw = write_table(in_order(ingest.pivot_mean(run.named_readings, run.measurements.count()).select(*SERIES_COLUMNS)), f"{out_dir}/raw_series")
    run.__dict__["raw"] = raw
    series = _coverage_and_series(run, out_dir)
    log.info("prepare: end")
    return series


def prepare_from_raw(spark: SparkSession, folder: str, raw_path: str, out_dir: str) -> DataFrame:
    """Rebuild availability, density and the 15-minute series from a stored raw series table;
    only the catalog is read besides it."""
    log.info("prepare from raw: start")
    run = NetworkRun(spark, folder, raw=read_series(spark, raw_path), stage_dir=f"{out_dir}/_stages")
    series = _coverage_and_series(run, out_dir)
    log.info("prepare from raw: end")
    return series


def validate(spark: SparkSession, folder: str, series_path: str, out_dir: str) -> dict[str, DataFrame]:
    """Quality codes and area balances of a stored 15-minute series table."""
    log.info("validate: start")
    inputs = Inputs(spark, folder)
    series = read_series(spark, series_path)
    codes = write_table(quality.quality_codes(series, signal_kinds(inputs.tag_catalog)), f"{out_dir}/quality")
    bal = write_table(balance.flow_balance(series, inputs.tag_catalog, inputs.areas), f"{out_dir}/balance")
    log.info("validate: end")
    return {"quality": codes, "balance": bal}


def model(
    spark: SparkSession,
    folder: str,
    series_path: str,
    balance_path: str,
    out_dir: str,
    start=config.MODEL_START,
    end=config.MODEL_END,
) -> DataFrame:
    """Fits, band parameters and predictions from the stored series and balance tables."""
    log.info("model: start")
    run = NetworkRun(
        spark, folder, start=start, end=end, series=read_series(spark, series_path), stage_dir=f"{out_dir}/_stages"
    )
    run.__dict__["balance"] = spark.read.parquet(balance_path)
    write_table(regression.fit_report(run.grid, run.solutions, run.metrics, run.best), f"{out_dir}/fit_report")
    write_table(run.band_parameters, f"{out_dir}/band_parameters", partition_by=["network_id", "point"])
    table = write_table(run.prediction_table, f"{out_dir}/predictions", partition_by=["network_id", "point"])
    log.info("model: end")
    return table.select(*PREDICTION_COLUMNS)


# Jobs over a folder of input tables, writing under a new run folder --------------------------
def prepare_run(spark: SparkSession, folder: str) -> DataFrame:
    return prepare(spark, folder, run_dir(spark, "prepare"))


def prepare_from_raw_run(spark: SparkSession, folder: str) -> DataFrame:
    base = run_dir(spark, "prepare")
    prepare(spark, folder, base)
    return prepare_from_raw(spark, folder, f"{base}/raw_series", f"{base}/rebuilt")


def validate_run(spark: SparkSession, folder: str) -> DataFrame:
    base = run_dir(spark, "refresh")
    prepare(spark, folder, f"{base}/prepare")
    return validate(spark, folder, f"{base}/prepare/series", f"{base}/validate")["quality"]


def main_entry(spark: SparkSession, folder: str) -> DataFrame:
    """Preparation, then validation; no model is trained. Returns the balance table."""
    base = run_dir(spark, "main")
    prepare(spark, folder, f"{base}/prepare")
    return validate(spark, folder, f"{base}/prepare/series", f"{base}/validate")["balance"]


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Preparation, validation and modelling in order, each on the stored output of the last."""
    base = run_dir(spark, "refresh")
    prepare(spark, folder, f"{base}/prepare")
    validate(spark, folder, f"{base}/prepare/series", f"{base}/validate")
    return model(spark, folder, f"{base}/prepare/series", f"{base}/validate/balance", f"{base}/model")


def model_run(spark: SparkSession, folder: str) -> DataFrame:
    return full_refresh(spark, folder)
