"""Row order within long series, computed in time blocks so that no series lands on one task.

A series (or a network timeline) can hold a large share of all rows. Sorting it whole would put
it on one task. Instead, rows are sorted within (series, block) partitions, where a block is a
fixed time span such as an hour, and a small per-block summary carries what crosses block
edges: the previous block's last row, or the number of rows before the block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .columns import MICROS_PER_HOUR, floor_micros, micros


def time_block(ts, block_micros: int = MICROS_PER_HOUR):
    """Block number of a timestamp: microseconds since the epoch divided into blocks."""
    return F.floor(floor_micros(micros(ts), block_micros) / F.lit(block_micros)).cast("long")


def with_previous(
    df: DataFrame,
    part: list[str],
    order: str,
    block: str,
    cols: list[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c`` for each column: its value in the previous row by ``order`` within
    ``part``, however many blocks back that row is. ``order`` must be unique within ``part``.
    The first row of a part gets nulls."""
    w = Window.partitionBy(*part, block).orderBy(order)
    out = df.withColumn("_first_in_block", F.lag(F.lit(1)).over(w).isNull())
    for c in cols:
        out = out.withColumn(prefix + c, F.lag(c).over(w))
    last = df.groupBy(*part, block).agg(
        F.max(F.struct(F.col(order).alias("_order"), *[F.col(c).alias(c) for c in cols])).alias("_last")
    )
    carry = last.select(
        *part, block, F.lag("_last").over(Window.partitionBy(*part).orderBy(block)).alias("_carry")
    )
    out = out.join(carry, [*part, block], "left")
    for c in cols:
        out = out.withColumn(
            prefix + c,
            F.when(F.col("_first_in_block"), F.col("_carry")[c]).otherwise(F.col(prefix + c)),
        )
    return out.drop("_first_in_block", "_carry")


def with_position(
    df: DataFrame, part: list[str], order: str, block: str, name: str = "position", dense: bool = False
) -> DataFrame:
    """Add the 1-based rank of each row by ``order`` within ``part`` (``dense``: equal values
    share a rank, as positions on a timeline), from ranks within blocks plus the number of
    ranks in earlier blocks."""
    w = Window.partitionBy(*part, block).orderBy(order)
    ranked = df.withColumn("_r", (F.dense_rank() if dense else F.row_number()).over(w))
    sizes = ranked.groupBy(*part, block).agg(F.max("_r").alias("_size"))
    before = Window.partitionBy(*part).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*part, block, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (
        ranked.join(offsets, [*part, block], "left")
        .withColumn(name, (F.col("_offset") + F.col("_r")).cast("long"))
        .drop("_r", "_offset")
    )


def with_run_start(df: DataFrame, part: list[str], order: str, block: str, is_start: str, name: str = "run_start") -> DataFrame:
    """Add the ``order`` value of the latest row at or before each row (within ``part``) whose
    ``is_start`` is true: an identifier of the run the row belongs to. The first row of every
    part must be a start."""
    start_value = F.when(F.col(is_start), F.col(order))
    running = Window.partitionBy(*part, block).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    out = df.withColumn(name, F.max(start_value).over(running))
    per_block = df.groupBy(*part, block).agg(F.max(start_value).alias("_block_start"))
    earlier = Window.partitionBy(*part).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(*part, block, F.max("_block_start").over(earlier).alias("_carry_start"))
    return out.join(carry, [*part, block], "left").withColumn(
        name, F.coalesce(F.col(name), F.col("_carry_start"))
    ).drop("_carry_start")
