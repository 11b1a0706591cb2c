"""Watching a network: leaks at night, pressure incidents and the pressure that stations need.

The 15-minute series is filled across outages, so a value alone does not show that a transmitter was
at work. Here a signal is *live* in a bin when it has a raw reading close to the bin's start, and
findings rest on live signals only or say that they do not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.columns import MICROS_PER_MINUTE, bin_grid, bin_start, from_micros, micros
from ..functions.joins import spread

_KEY = ["network_id", "signal", "ts"]


def live_bins(raw: DataFrame, minutes: int = config.BIN_MINUTES, reach: int = config.LIVE_MINUTES) -> DataFrame:
    """The bins (network_id, signal, ts) whose start is at most ``reach`` minutes from a raw reading of
    the signal; ``reach`` is no shorter than a bin.

    Readings shrink to their first and last time per bin before they spread to the bins around."""
    width, far = minutes * MICROS_PER_MINUTE, reach * MICROS_PER_MINUTE
    ends = raw.groupBy("network_id", "signal", bin_start("ts", minutes)).agg(F.min(micros("ts")).alias("first"), F.max(micros("ts")).alias("last"))
    around = bin_grid(from_micros(F.col("first") - F.lit(far - width + 1)), from_micros(F.col("last") + F.lit(far)), minutes)
    return ends.select("network_id", "signal", F.explode(around).alias("ts")).distinct()


def signal_states(series: DataFrame, codes: DataFrame, live: DataFrame, size: int = 0) -> DataFrame:
    """Value, quality code and ``live`` of every series and bin. ``size``, about the number of rows of all
    three, keeps tasks within memory."""
    rows = series.select(*_KEY, "value").unionByName(codes.select(*_KEY, "code"), allowMissingColumns=True)
    rows = rows.unionByName(live.select(*_KEY, F.lit(True).alias("live")), allowMissingColumns=True)
    states = spread(rows, *_KEY, size=size).groupBy(*_KEY).agg(F.max("value").alias("value"), F.max("code").alias("code"), F.coalesce(F.max("live"), F.lit(False)).alias("live"))
    return states.where(F.col("code").isNotNull())


def _median(values: Column) -> Column:
    """The median of an array without nulls; the mean of the middle two for an even number."""
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def leak_watch(
    balance: DataFrame, states: DataFrame, members: DataFrame, night: tuple[int, int] = (2, 5),
    history: int = 14, least_nights: int = 7, least_bins: int = 6, spreads: float = 4.5,
) -> DataFrame:
    """Each area's net inflow at night against the nights before; a lasting rise is the first sign of a leak.

    ``night`` holds its first hour and the hour at which it ends. A bin counts if all meters of the area
    that have data (``members``: network_id, area, signal) are live and neither missing, in maintenance
    nor stuck at a value other than 0. ``usual`` is the median of the last ``history`` dates and
    ``spread`` their median distance from it. ``nights`` counts the suspect dates in a row."""
    area = ["network_id", "area"]

    def at_night(rows: DataFrame) -> DataFrame:
        return rows.where(F.hour("ts").between(night[0], night[1] - 1))

    stuck = (F.col("code") == config.CODE_CONSTANT) & (F.col("value") != 0)
    unsound = ~F.col("live") | F.col("code").isin(config.CODE_EXCLUDED, config.CODE_MISSING) | stuck
    spoilt = at_night(states).where(unsound).join(members.select(*area, "signal").distinct(), ["network_id", "signal"]).select(*area, "ts").distinct()
    nights = (
        at_night(balance).join(spoilt, [*area, "ts"], "left_anti")
        .groupBy(*area, F.to_date("ts").alias("day")).agg(_median(F.collect_list("value")).alias("night_flow"), F.count(F.lit(1)).alias("_bins"))
        .where(F.col("_bins") >= least_bins)
    )
    number = F.unix_date("day")
    before = Window.partitionBy(*area).orderBy(number).rangeBetween(-history, -1)
    past = F.col("_past")
    rows = nights.withColumn("_past", F.collect_list("night_flow").over(before))
    rows = rows.withColumn("usual", F.when(F.size(past) >= least_nights, _median(past)))
    rows = rows.withColumn("spread", _median(F.transform(past, lambda x: F.abs(x - F.col("usual")))))
    rows = rows.withColumn("suspect", F.col("night_flow") > F.col("usual") + F.lit(spreads) * F.col("spread") + F.lit(1e-9))
    alike = Window.partitionBy(*area, "suspect")
    rows = rows.withColumn("_run", number - F.row_number().over(alike.orderBy("day")))
    nth = F.row_number().over(Window.partitionBy(*area, "suspect", "_run").orderBy("day"))
    return rows.select(
        *area, "day", "night_flow", "usual", "spread", "suspect", F.when(F.col("suspect"), nth).otherwise(F.lit(0)).cast("long").alias("nights")
    )


def with_inputs(scored: DataFrame, grid: DataFrame, states: DataFrame, members: DataFrame) -> DataFrame:
    """Add the area of each scored row and the states (code, live) of the signals behind it: ``own`` of
    its measured pressure, ``inputs`` of its fit's other signals and of the area's meters.

    Balances and meters without any data have no state and are left out."""
    key = ["network_id", "point", "ts"]
    meters = members.groupBy("network_id", "area").agg(F.collect_set("signal").alias("_meters"))
    places = grid.select("network_id", "point", "area").distinct().join(meters, ["network_id", "area"], "left")
    rows = scored.join(places, ["network_id", "point"])
    others = F.concat("features", F.array("station_pressure"), F.coalesce("_meters", F.array().cast("array<string>")))
    named = F.transform(F.array_distinct(others), lambda s: F.struct(s.alias("signal"), F.lit(False).alias("measured")))
    asked = rows.select(*key, F.inline(F.concat(named, F.array(F.struct(F.col("point_pressure").alias("signal"), F.lit(True).alias("measured"))))))
    state = F.struct("code", "live")
    found = asked.join(states, _KEY).groupBy(*key).agg(
        F.max(F.when(F.col("measured"), state)).alias("own"), F.collect_list(F.when(~F.col("measured"), state)).alias("inputs")
    )
    return rows.drop("_meters").join(found, key)


def pressure_incidents(alarms: DataFrame, min_bins: int = 4, minutes: int = config.BIN_MINUTES) -> DataFrame:
    """Spells in which a point's pressure lies outside its band, from scored rows with their inputs.

    An alarm needs a live measured pressure that is not above the limit, stuck or in maintenance.
    Several points of an area with incidents of one side at the same time (``n_others``) speak for a
    burst, a lone one for its transmitter. ``trusted`` tells whether the prediction rested on live
    signals within their limits all the time."""
    doubtful = F.col("own.code").isin(config.CODE_ABOVE, config.CODE_CONSTANT, config.CODE_EXCLUDED)
    alarms = alarms.where(F.col("side").isin("low", "high") & F.col("own.live") & ~doubtful)
    bad = [config.CODE_ABOVE, config.CODE_BELOW, config.CODE_EXCLUDED]
    excess = F.when(F.col("side") == "low", F.least("lower", "upper") - F.col("measured")).otherwise(F.col("measured") - F.greatest("lower", "upper"))
    spell = ["network_id", "area", "point", "side"]
    nth = F.row_number().over(Window.partitionBy(*spell).orderBy("ts"))
    rows = alarms.select(
        *spell, "ts", excess.alias("excess"), F.forall("inputs", lambda s: s["live"] & ~s["code"].isin(bad)).alias("sound"),
        (F.floor(micros("ts") / F.lit(minutes * MICROS_PER_MINUTE)) - nth).alias("_run"),
    )
    rows = rows.withColumn("_bins", F.count(F.lit(1)).over(Window.partitionBy(*spell, "_run"))).where(F.col("_bins") >= min_bins)
    rows = rows.withColumn("_points", F.collect_set("point").over(Window.partitionBy("network_id", "area", "side", "ts")))
    return rows.groupBy(*spell, "_run").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("n_bins"), F.max("excess").alias("max_excess"),
        (F.size(F.array_distinct(F.flatten(F.collect_set("_points")))) - 1).cast("long").alias("n_others"), F.every("sound").alias("trusted"),
    ).drop("_run")


def station_setpoints(scored: DataFrame, min_pressure: float = config.PRESSURE_LOWER) -> DataFrame:
    """The lowest outlet pressure that keeps every point of a station above ``min_pressure``, per hour of
    the day, from scored rows with their inputs.

    The lower bound of a prediction moves with the station's pressure, so a point needs the station's
    pressure less what its lower bound has to spare. Rows with a signal that is not good or not live
    are left out."""
    live = F.col("own.live") & F.forall("inputs", lambda s: s["live"])
    need = F.lit(min_pressure) + F.col("station_value") - F.least("lower", "upper")
    station = ["network_id", "station"]
    rows = scored.where(F.col("good") & F.col("lower").isNotNull() & F.col("upper").isNotNull() & live)
    # The smallest pair is the greatest need and, among equal ones, the first point.
    times = rows.groupBy(*station, "ts").agg(
        F.count(F.lit(1)).alias("n"), F.first("station_value").alias("pressure"), F.min(F.struct((-need).alias("need"), "point")).alias("top")
    )
    hours = times.groupBy(*station, F.hour("ts").alias("hour")).agg(F.sum("n").alias("n"), F.avg("pressure").alias("mean_pressure"), F.min("top").alias("top"))
    needed = -F.col("top.need")
    return hours.select(*station, "hour", "n", "mean_pressure", needed.alias("needed_pressure"), (F.col("mean_pressure") - needed).alias("headroom"), "top.point")


def typical_week(values: DataFrame, last_days: DataFrame, days: int = 7, minutes: int = config.BIN_MINUTES) -> DataFrame:
    """The ``days`` dates after each network's last one (network_id, last_day) in bins, with ``vals``: a map
    from signal to the median of its ``values`` at the same weekday and time of day."""
    at = [F.weekday("ts").alias("weekday"), F.date_format("ts", "HH:mm").alias("time")]
    medians = values.where(F.col("value").isNotNull()).groupBy("network_id", "signal", *at).agg(_median(F.collect_list("value")).alias("value"))
    known = medians.groupBy("network_id", "weekday", "time").agg(F.map_from_entries(F.collect_list(F.struct("signal", "value"))).alias("vals"))
    first, end = (F.date_add("last_day", n).cast("timestamp_ntz") for n in (1, days + 1))
    slots = last_days.select("network_id", F.explode(bin_grid(first, from_micros(micros(end) - 1), minutes)).alias("ts"))
    return slots.select("*", *at).join(known, ["network_id", "weekday", "time"], "left").select("network_id", "ts", "vals")
