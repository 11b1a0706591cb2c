"""Streaming jobs: restarted mid-stream they end with the same tables as the batch jobs."""

import shutil

import pytest
from pyspark.sql import functions as F

from pumpline import queries
from pumpline.functions import joins
from pumpline.operators import coverage, ingest, timeline
from pumpline.sources.tables import Inputs
from pumpline.streaming import jobs

from .frames import assert_same_rows

OTHER_TABLES = ["signals", "tag_catalog", "areas", "stations", "points", "exclusions"]


@pytest.fixture(scope="module")
def split_folder(spark, data_root, tmp_path_factory):
    """A copy of the smallest tables whose measurements arrive as two load files."""
    src = f"{data_root}/sf0.001"
    folder = tmp_path_factory.mktemp("stream-input")
    for t in OTHER_TABLES:
        shutil.copy(f"{src}/{t}.parquet", folder / f"{t}.parquet")
    m = Inputs(spark, src).measurements
    cut = m.agg(F.percentile_approx("loaded_on", 0.5)).first()[0]
    (folder / "measurements.parquet").mkdir()
    staging = folder / "staging"
    m.where(F.col("loaded_on") <= cut).coalesce(1).write.parquet(str(staging / "first"))
    m.where(F.col("loaded_on") > cut).coalesce(1).write.parquet(str(staging / "second"))
    return folder


def _deliver(folder, part):
    for f in (folder / "staging" / part).glob("*.parquet"):
        shutil.copy(f, folder / "measurements.parquet" / f"{part}-{f.name}")


@pytest.fixture(scope="module")
def streamed(spark, split_folder, tmp_path_factory):
    """Run every streaming job once on the first load, then again after the second arrives."""
    out = str(tmp_path_factory.mktemp("stream-output"))
    results = {}
    for part in ("first", "second"):
        _deliver(split_folder, part)
        folder = str(split_folder)
        results["raw"] = jobs.raw_ingest(spark, folder, out)
        results["alarms"] = jobs.pressure_alarms(spark, folder, out)
        results["hourly"] = jobs.hourly_counts(spark, folder, out)
        results["resample"] = jobs.resample_mean(spark, folder, out)
        results["balance"] = jobs.flow_balance(spark, folder, out)
    return results


def test_raw_ingest_keeps_every_row_once(spark, split_folder, streamed):
    i = Inputs(spark, str(split_folder))
    expected = ingest.named_readings(i.measurements, i.signals, i.tag_catalog).select(
        "network_id", "signal", "ts", "value", "loaded_on"
    )
    assert_same_rows(streamed["raw"].toPandas(), expected.toPandas())


def test_hourly_counts_match_batch(spark, split_folder, streamed):
    batch = queries.hourly_counts(spark, str(split_folder)).where("n > 0")
    assert_same_rows(streamed["hourly"].toPandas(), batch.toPandas())


def test_resample_mean_matches_batch(spark, split_folder, streamed):
    batch = queries.resample_mean(spark, str(split_folder)).where(F.col("value").isNotNull())
    assert_same_rows(streamed["resample"].toPandas(), batch.toPandas())


def test_pressure_alarms_match_batch(spark, split_folder, streamed):
    i = Inputs(spark, str(split_folder))
    named = ingest.named_readings(i.measurements, i.signals, i.tag_catalog).dropDuplicates(
        ["network_id", "signal_id", "ts", "value", "loaded_on"]
    )
    kinds = i.tag_catalog.groupBy("network_id", "signal").agg(F.min("kind").alias("kind"))
    code = F.when(F.col("value") > 600, 2).when(F.col("value") < 100, 3)
    expected = (
        named.join(kinds, ["network_id", "signal"]).where(F.col("kind") == "Pressure")
        .select("network_id", "signal", "ts", "value", code.cast("int").alias("code"))
        .where(F.col("code").isNotNull())
    )
    assert_same_rows(streamed["alarms"].toPandas(), expected.toPandas())


def test_flow_balance_matches_batch(spark, split_folder, streamed):
    i = Inputs(spark, str(split_folder))
    raw = ingest.raw_series(i.measurements, i.signals, i.tag_catalog)
    means = timeline.resample_mean(raw).where(F.col("value").isNotNull())
    members = i.tag_catalog.where(F.col("destination_area").isNotNull()).select(
        "network_id", "signal", F.col("destination_area").alias("area"), F.lit(1.0).alias("sign")
    ).unionByName(i.tag_catalog.where(F.col("source_area").isNotNull()).select(
        "network_id", "signal", F.col("source_area").alias("area"), F.lit(-1.0).alias("sign")
    )).distinct()
    expected = means.join(members, ["network_id", "signal"]).groupBy("network_id", "area", "ts").agg(
        F.sum(F.col("sign") * F.col("value")).alias("value")
    )
    assert_same_rows(streamed["balance"].toPandas(), expected.toPandas(), atol=1e-6)


def test_small_files_share_a_micro_batch(spark, tmp_path):
    day = "date'2024-02-05', 'n1'"
    for i in range(3):
        rows = spark.sql(f"select {i}L signal_id, timestamp_ntz'2024-02-05 00:00:00' ts, 1.0D value, {day}").toDF("signal_id", "ts", "value", "loaded_on", "network_id")
        rows.write.mode("append").parquet(str(tmp_path / "measurements.parquet"))
    sizes = []
    stream = jobs.measurement_stream(spark, str(tmp_path)).writeStream.foreachBatch(lambda batch, _: sizes.append(batch.count()))
    stream.option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start().awaitTermination()
    assert sizes == [3]


def test_late_readings_join_the_stored_ones(spark, tmp_path):
    """Counts and means hold no state per reading; a late correction still meets the earlier readings of its bin."""
    folder, out = tmp_path / "tables", str(tmp_path / "out")
    spark.sql("select 1L signal_id, 'T' tag, 'n' network_id").write.parquet(str(folder / "signals.parquet"))
    catalog = "network_id string, tag string, signal string, kind string, source_area string, destination_area string, interpolation string"
    spark.createDataFrame([("n", "T", "s", "Flow", None, "a", None)], catalog).write.parquet(str(folder / "tag_catalog.parquet"))
    loads = [
        [("2024-02-05 00:01:00", 2.0, "2024-02-05"), ("2024-02-05 00:20:00", 5.0, "2024-02-05")],
        [("2024-02-05 00:01:00", 4.0, "2024-02-09"), ("2024-02-05 00:02:00", 9.0, "2024-02-09"), ("2024-02-05 00:01:00", 2.0, "2024-02-05")],
    ]
    for load in loads:
        rows = spark.createDataFrame(load, "ts string, value double, day string")
        rows = rows.selectExpr("1L signal_id", "cast(ts as timestamp_ntz) ts", "value", "cast(day as date) loaded_on", "'n' network_id")
        rows.write.mode("append").parquet(str(folder / "measurements.parquet"))
        means = jobs.resample_mean(spark, str(folder), out)
        counts = jobs.hourly_counts(spark, str(folder), out)
    assert sorted(r["value"] for r in means.collect()) == [5.0, 6.0]
    assert [r["n"] for r in counts.collect()] == [3]
    assert not list((tmp_path / "out" / "_checkpoints").rglob("*.delta"))


def test_stored_readings_are_grouped_in_small_parts(spark, monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", 2)
    known = spark.range(60).selectExpr(
        "'n' network_id", "'s' key", "timestamp_ntz'2024-02-05 00:00:00' bin", "'s' member", "1.0D sign", "1L signal_id",
        "timestamp_ntz'2024-02-05 00:00:00' + make_dt_interval(0, 0, 0, id % 9) ts", "cast(id as double) value", "date'2024-02-05' loaded_on", "true is_new",
    )
    assert ", 30), REPARTITION_BY_NUM" in jobs._bin_values(known)._jdf.queryExecution().executedPlan().toString()
