"""What the 15-minute series leaves behind while it is computed."""

import re
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from pumpline.functions import joins
from pumpline.operators import balance, ingest, learning, timeline, training, watch
from pumpline.plans.stages import NetworkRun

from .frames import assert_same_rows


def test_series_keeps_no_copy_of_the_readings(spark):
    start = datetime(2024, 2, 5)
    rows = [("n1", s, start + timedelta(minutes=7 * i + k), float(i)) for k, s in enumerate(("a", "b")) for i in range(0, 40, 3 + k)]
    raw = spark.createDataFrame(rows, "network_id string, signal string, ts timestamp_ntz, value double")
    methods = spark.createDataFrame([("n1", "a", "nearest"), ("n1", "b", "linear")], "network_id string, signal string, method string")
    kept = set(spark.sparkContext._jsc.getPersistentRDDs())
    series = timeline.resampled_series(raw, methods)
    assert series.where("value is not null").count() > 0
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) == kept


def test_filled_rows_are_not_moved(spark):
    start = datetime(2024, 2, 5)
    raw = spark.createDataFrame([("n1", "a", start, 1.0)], "network_id string, signal string, ts timestamp_ntz, value double")
    plan = timeline.fill_gaps(raw)._jdf.queryExecution().executedPlan().toString()
    made, rows, _ = plan.partition("Generate inline")
    assert rows and "Exchange" not in made


def test_series_needs_no_stored_raw_series(spark, tmp_path):
    """Readings go from the warehouse to their bins in one move; repeats count once and corrections are averaged in."""
    start, day = datetime(2024, 2, 5), datetime(2024, 2, 5).date()
    loads = [(1, start + timedelta(minutes=4 * i), float(i * i % 7), day, "n") for i in range(30) if i not in (5, 6, 7, 8, 9, 10)]
    loads += loads[:3] + [(1, start, 40.0, day + timedelta(days=2), "n"), (2, start + timedelta(minutes=31), 3.0, day, "n"), (2, start + timedelta(minutes=90), 5.0, day, "n")]
    tables = {
        "measurements": (loads, "signal_id long, ts timestamp_ntz, value double, loaded_on date, network_id string"),
        "signals": ([(1, "A", "n"), (2, "B", "n")], "signal_id long, tag string, network_id string"),
        "tag_catalog": (
            [("n", "A", "a", "Flow", None, None, "nearest"), ("n", "B", "b", "Flow", None, None, None)],
            "network_id string, tag string, signal string, kind string, source_area string, destination_area string, interpolation string",
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    run = NetworkRun(spark, str(tmp_path), stage_dir=str(tmp_path / "stages"))
    found = run.series.toPandas()
    assert not (tmp_path / "stages" / "raw_series").exists()
    assert_same_rows(found, timeline.resampled_series_dense(run.raw, run.methods).toPandas())


def test_fit_rows_are_made_where_they_are_put_in_order(spark):
    start = datetime(2024, 2, 5)
    snapshots = spark.createDataFrame([("n", start, {"p": 1.0, "s": 2.0, "f": 3.0})], "network_id string, ts timestamp_ntz, vals map<string,double>")
    grid = spark.createDataFrame(
        [("n", "x", "st", 1, "NoFlow", "x-st-NoFlow", ["f"], "a", "s", "p", None, None)],
        "network_id string, point string, station string, station_order int, regime string, fit_name string, features array<string>, area string,"
        " station_pressure string, point_pressure string, flow_signal string, min_flow double",
    )
    plan = training.training_sets(training.fit_rows(snapshots, grid))._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "fit_name" in line.split("hashpartitioning")[1]]


def _tasks(df, *keys):
    """The numbers of tasks among which rows are dealt by ``keys``."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    dealt = re.findall(r"hashpartitioning\(([^)]*), (\d+)\), REPARTITION_BY_NUM", plan)
    return {int(n) for columns, n in dealt if [c.split("#")[0].strip() for c in columns.split(",")] == list(keys)}


def test_more_readings_take_more_tasks_not_more_memory(spark, monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", 2)
    start, day = datetime(2024, 2, 5), datetime(2024, 2, 5).date()
    rows = [("n1", "a", start + timedelta(minutes=i), float(i), 1, day) for i in range(60)]
    readings = spark.createDataFrame(rows, "network_id string, signal string, ts timestamp_ntz, value double, signal_id long, loaded_on date")
    methods = spark.createDataFrame([("n1", "a", "linear")], "network_id string, signal string, method string")
    raw = readings.select("network_id", "signal", "ts", "value")
    assert _tasks(timeline.resampled_series(raw, methods), "network_id", "bin") == {30}
    assert _tasks(timeline.resampled_readings(readings, methods, size=40), "network_id", "bin") == {20}
    assert _tasks(timeline.fill_gaps(raw), "network_id", "block") == {30}
    assert _tasks(ingest.pivot_mean(readings, 60), "network_id", "signal", "_hour") == {30}


def test_steps_after_the_bins_take_more_tasks_for_more_rows(spark, monkeypatch):
    """Rows of bins compress well, so the planner would put too many of them into a task."""
    monkeypatch.setattr(joins, "TASK_ROWS", 2)
    start = datetime(2024, 2, 5)
    raw = spark.createDataFrame(
        [("n1", "a", start + timedelta(minutes=i), float(i)) for i in range(60)], "network_id string, signal string, ts timestamp_ntz, value double"
    )
    methods = spark.createDataFrame([("n1", "a", "linear")], "network_id string, signal string, method string")
    assert max(_tasks(timeline.resampled_series(raw, methods), "network_id", "signal")) == 30

    used, codes = methods.select("network_id", "signal"), raw.select("network_id", "signal", "ts", F.lit(1).alias("code"))
    assert _tasks(balance.complete_snapshots(raw, used, size=60), "network_id", "ts") == {30}
    assert _tasks(learning.network_bins(raw, codes, used, F.lit(start), F.lit(start), size=80), "network_id", "ts") == {40}
    assert _tasks(watch.signal_states(raw, codes, raw, size=80), "network_id", "signal", "ts") == {40}


def test_fits_with_more_rows_take_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", 2)
    start = datetime(2024, 2, 5)
    rows = [("n", start + timedelta(minutes=15 * i), {"p": 1.0, "s": 2.0, "f": 3.0}) for i in range(20)]
    snapshots = spark.createDataFrame(rows, "network_id string, ts timestamp_ntz, vals map<string,double>")
    fits = [("n", "x", s, 1, "NoFlow", f"x-{s}-NoFlow", ["f"], "a", "s", "p", None, None) for s in ("st", "tt")]
    grid = spark.createDataFrame(
        fits, "network_id string, point string, station string, station_order int, regime string, fit_name string, features array<string>, area string,"
        " station_pressure string, point_pressure string, flow_signal string, min_flow double",
    )
    assert _tasks(training.fit_rows(snapshots, grid), "network_id", "point") == {20}


def test_series_groups_readings_without_sorting_them_for_it(spark):
    rows = [("n1", "a", datetime(2024, 2, 5), 1.0, 1, datetime(2024, 2, 5).date())]
    readings = spark.createDataFrame(rows, "network_id string, signal string, ts timestamp_ntz, value double, signal_id long, loaded_on date")
    methods = spark.createDataFrame([("n1", "a", "linear")], "network_id string, signal string, method string")
    plan = timeline.resampled_readings(readings, methods, size=1)._jdf.queryExecution().executedPlan().toString()
    # Only the midpoints of gaps, far fewer rows, look up their neighbours by sorting.
    assert all("_order" in line for line in plan.splitlines() if "SortAggregate" in line)


def test_each_reading_is_looked_up_once(spark):
    day = datetime(2024, 2, 5)
    loads = spark.createDataFrame([(1, day, 1.0, day.date(), "n")], "signal_id long, ts timestamp_ntz, value double, loaded_on date, network_id string")
    signals = spark.createDataFrame([(1, "A", "n")], "signal_id long, tag string, network_id string")
    catalog = spark.createDataFrame(
        [("n", "A", "a", "Flow", None, None, None)],
        "network_id string, tag string, signal string, kind string, source_area string, destination_area string, interpolation string",
    )
    found = ingest.named_readings(loads, signals, catalog)
    assert [tuple(r) for r in found.collect()] == [("n", 1, "A", "a", day, 1.0, day.date())]
    joined = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    first = next(i for i, line in enumerate(joined) if "Join Inner" in line)
    assert "signal_id" in joined[first] and "Join" not in joined[first + 1] + joined[first + 2]
