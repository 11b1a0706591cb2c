"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Parts into which the rows of one key are dealt.
PARTS = 16
# Rows that a task should sort or group in memory, and the most; with its copies, a row takes about one kilobyte there.
TASK_ROWS, MOST_TASK_ROWS = 250_000, 600_000
# Rows dealt into more parts than these are sorted in memory before they are sent, which may spill them.
DIRECT_PARTS = 200


def spread(rows: DataFrame, *by: str, size: int = 0) -> DataFrame:
    """Rows with equal ``by`` brought together, in as many tasks as the session has shuffle partitions.

    For rows that are then sorted or grouped: they take many times the memory of their compressed
    bytes, by which the planner would merge partitions until tasks spill. Where ``size``, the number of
    rows, is more than so many tasks hold in memory, there are more tasks."""
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(partitions, min(-(-size // TASK_ROWS), DIRECT_PARTS), -(-size // MOST_TASK_ROWS)), *by)


def spread_join(rows: DataFrame, other: DataFrame, key: str, by: str) -> DataFrame:
    """Inner join on a key with few values, of which one may hold most rows.

    ``rows`` are dealt into parts by a second column and ``other`` is repeated for each part, so a
    hot key is spread over tasks. The planner is free to broadcast ``other`` where it is small."""
    left = rows.withColumn("_part", F.pmod(F.xxhash64(by), F.lit(PARTS)).cast("int"))
    right = other.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return left.join(right, [key, "_part"]).drop("_part")
