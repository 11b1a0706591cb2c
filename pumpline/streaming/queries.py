"""Streaming jobs over a folder of input tables, each with its own new output folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import run_dir
from . import jobs


def stream_raw_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.raw_ingest(spark, folder, run_dir(spark, "stream_raw_ingest"))


def stream_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.hourly_counts(spark, folder, run_dir(spark, "stream_hourly_counts"))


def stream_resample_mean(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.resample_mean(spark, folder, run_dir(spark, "stream_resample_mean"))


def stream_pressure_alarms(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.pressure_alarms(spark, folder, run_dir(spark, "stream_pressure_alarms"))


def stream_flow_balance(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.flow_balance(spark, folder, run_dir(spark, "stream_flow_balance"))
