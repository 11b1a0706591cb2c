"""Area flow balances, the aligned series and complete timestamps.

An area's balance is the sum of the flows entering it minus the sum of those leaving it, per
bin. Missing values and signals without data count as 0, so a balance is never null (and a
dead meter biases it silently; the quality codes show which meters are dead).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.columns import ntz_literal
from ..functions.joins import spread, spread_join
from ..sources.catalog import area_members
from .timeline import RAW_BINS_CTE


def flow_balance(series: DataFrame, tag_catalog: DataFrame, areas: DataFrame) -> DataFrame:
    """One row per network, area and bin of the network's series grid: inflow minus outflow."""
    members = area_members(tag_catalog)
    contributions = (
        series.join(members, ["network_id", "signal"])
        .groupBy("network_id", "area", "ts")
        .agg(F.sum(F.col("sign") * F.coalesce(F.col("value"), F.lit(0.0))).alias("value"))
    )
    grid = series.select("network_id", "ts").distinct()
    area_list = areas.select("network_id", "area", "balance_signal").distinct()
    return (
        spread_join(grid, area_list, "network_id", "ts")
        .join(contributions, ["network_id", "area", "ts"], "left")
        .select(
            "network_id", "area", "balance_signal", "ts", F.coalesce(F.col("value"), F.lit(0.0)).alias("value")
        )
    )


def daily_volumes(
    series: DataFrame, codes: DataFrame, balance: DataFrame, tag_catalog: DataFrame, minutes: int = config.BIN_MINUTES
) -> DataFrame:
    """Volumes into and out of each area per date, from flows per hour, with the lowest net flow.

    ``n_expected`` is the number of values that the area's meters owe for the date, those without any
    data included; ``n_missing`` of them are not there and ``n_good`` have quality code 1. Codes never
    change a volume."""
    area = ["network_id", "area"]
    members = area_members(tag_catalog).groupBy(*area, "signal").agg(F.max(F.col("sign") > 0).alias("enters"), F.max(F.col("sign") < 0).alias("leaves"))
    rows = series.select("network_id", "signal", "ts", "value").unionByName(codes.select("network_id", "signal", "ts", "code"), allowMissingColumns=True)

    def volume(flows: str):
        return F.coalesce(F.sum(F.when(F.col(flows), F.col("value"))), F.lit(0.0)) * F.lit(minutes / 60)

    metered = rows.join(members, ["network_id", "signal"]).groupBy(*area, F.to_date("ts").alias("day")).agg(
        volume("enters").alias("inflow_m3"), volume("leaves").alias("outflow_m3"), F.count("value").alias("_present"),
        F.count_if(F.col("code") == config.CODE_GOOD).alias("n_good"),
    )
    days = balance.groupBy(*area, F.to_date("ts").alias("day")).agg(F.min("value").alias("min_net"), F.count_distinct("ts").alias("_bins"))
    owed = F.col("_bins") * F.col("_members")
    days = days.join(members.groupBy(*area).agg(F.count(F.lit(1)).alias("_members")), area, "left").join(metered, [*area, "day"], "left").fillna(0)
    return days.select(
        *area, "day", "inflow_m3", "outflow_m3", (F.col("inflow_m3") - F.col("outflow_m3")).alias("net_m3"), "min_net",
        owed.alias("n_expected"), (owed - F.col("_present")).alias("n_missing"), "n_good",
    )


def align_series(series: DataFrame, balance: DataFrame) -> DataFrame:
    """The regular series and the area balances (named by balance_signal) as one long table."""
    return series.select("network_id", "signal", "ts", "value").unionByName(
        balance.select("network_id", F.col("balance_signal").alias("signal"), "ts", "value")
    )


def _inside(aligned: DataFrame, start, end) -> DataFrame:
    return aligned.where((F.col("ts") > ntz_literal(start)) & (F.col("ts") < ntz_literal(end)))


def complete_snapshots(
    aligned: DataFrame, used: DataFrame, start=config.MODEL_START, end=config.MODEL_END, size: int = 0
) -> DataFrame:
    """One row per network and timestamp strictly inside (start, end) at which every series of the
    network has a value, with ``vals``, a map from signal name to value.

    The map holds only the ``used`` signals (network_id, signal), those that models are built from;
    the others still decide whether a timestamp is complete. ``size``, the number of ``aligned`` rows or
    about so many, keeps tasks within memory."""
    marked = _inside(aligned, start, end).join(used.withColumn("_used", F.lit(True)), ["network_id", "signal"], "left")
    cells = spread(marked, "network_id", "ts", size=size).groupBy("network_id", "ts", "signal", "_used").agg(
        F.first("value", ignorenulls=True).alias("value"), F.count_if(F.col("value").isNull()).alias("_nulls")
    )
    entry = F.when(F.col("_used"), F.struct("signal", "value"))
    return (
        cells.groupBy("network_id", "ts")
        .agg(F.sum("_nulls").alias("_nulls"), F.map_from_entries(F.collect_list(entry)).alias("vals"))
        .where(F.col("_nulls") == 0)
        .select("network_id", "ts", "vals")
    )


def complete_cases(aligned: DataFrame, start=config.MODEL_START, end=config.MODEL_END) -> DataFrame:
    """Timestamps inside the period at which every series of the network has a value."""
    nulls = _inside(aligned, start, end).groupBy("network_id", "ts").agg(F.count_if(F.col("value").isNull()).alias("_nulls"))
    return nulls.where(F.col("_nulls") == 0).select("network_id", "ts")


# Expected results as DuckDB SQL: the area balance over raw 15-minute means (no gap filling).
AREA_NET_CONSUMPTION_SQL = f"""
WITH {RAW_BINS_CTE},
members AS (
    SELECT DISTINCT network_id, signal, destination_area AS area, 1.0 AS sign FROM tag_catalog
    WHERE destination_area IS NOT NULL
    UNION
    SELECT DISTINCT network_id, signal, source_area AS area, -1.0 AS sign FROM tag_catalog
    WHERE source_area IS NOT NULL
),
contributions AS (
    SELECT r.network_id, m.area, r.ts, sum(m.sign * coalesce(r.value, 0)) AS value
    FROM resampled r JOIN members m ON m.network_id = r.network_id AND m.signal = r.signal
    GROUP BY ALL
)
SELECT a.network_id, a.area, a.balance_signal, g.ts, coalesce(c.value, 0.0) AS value
FROM (SELECT DISTINCT network_id, ts FROM resampled) g
JOIN (SELECT DISTINCT network_id, area, balance_signal FROM areas) a ON a.network_id = g.network_id
LEFT JOIN contributions c ON c.network_id = g.network_id AND c.area = a.area AND c.ts = g.ts
"""
