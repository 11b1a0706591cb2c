"""Tables that jobs write in the shared folder, and bounded samples to fit models on."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back, so that losing an executor costs
    no recomputation. The folder is new for each call and stays until the work folder is emptied."""
    path = run_dir(df.sparkSession, f"llm/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sample_by_class(df: DataFrame, label: str, key: Column, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each label, the same ones in every run; all rows of rarer labels.

    Rows are drawn by a hash of ``key``. ``weight`` tells how many rows each drawn one stands for; a
    weight that ``df`` brings along is multiplied. The class table has one row per label."""
    sizes = df.groupBy(F.col(label).alias("_label")).agg(F.count(F.lit(1)).alias("_size"))
    share = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    before = F.col("weight") if "weight" in df.columns else F.lit(1.0)
    return (
        df.join(F.broadcast(sizes), F.col(label) == F.col("_label"))
        .where(share < F.lit(float(per_class)) / F.col("_size"))
        .withColumn("weight", before * F.greatest(F.lit(1.0), F.col("_size") / F.lit(float(per_class))))
        .drop("_label", "_size")
    )


def map_batches(
    df: DataFrame, rows: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str | StructType, column: str, size: int = 1 << 19
) -> DataFrame:
    """Apply ``rows`` to slices of about ``size`` bytes of the text column."""
    from .text import slices

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, column, size):
            yield rows(part)

    return df.mapInArrow(run, schema)
