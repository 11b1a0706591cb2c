"""Read the input tables of a network deployment with declared schemas.

A deployment folder holds one Parquet table per input: ``measurements``, ``signals``,
``tag_catalog``, ``areas``, ``stations``, ``points`` and ``exclusions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table with its declared schema; the Parquet reader prunes and pushes filters."""
    return spark.read.schema(schemas.INPUTS[name]).parquet(table_path(folder, name))


class Inputs:
    """Lazy access to the input tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.INPUTS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)


def read_series(spark: SparkSession, path: str) -> DataFrame:
    """A stored long series table (network_id, signal, ts, value)."""
    return spark.read.schema(schemas.SERIES).parquet(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace a stage table and return a DataFrame that reads it back with the same types.

    Rows of a partition are brought together before writing, large ones in several files."""
    if partition_by:
        df.hint("rebalance", *(F.col(c) for c in partition_by)).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
