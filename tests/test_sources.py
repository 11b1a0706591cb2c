"""Restarts, late loads, file order and stored tables lose no row and change no key."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pumpline.operators import ingest
from pumpline.sources.catalog import signal_methods
from pumpline.sources.tables import Inputs, write_table
from pumpline.streaming import jobs as streams


@pytest.fixture
def small(spark, data_root, tmp_path):
    """Writes the small tables with some of the readings to a folder of its own."""

    def write(name, readings):
        inputs = Inputs(spark, f"{data_root}/sf0.001")
        for t in ("signals", "tag_catalog", "areas"):
            getattr(inputs, t).write.mode("overwrite").parquet(f"{tmp_path}/{name}/{t}.parquet")
        for part in readings(inputs.measurements):
            part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}/measurements.parquet")
        return f"{tmp_path}/{name}"

    return write


def test_alarms_are_complete_for_files_in_any_load_order(spark, small, tmp_path):
    days = [date(2024, 2, 25), date(2024, 2, 18), date(2024, 2, 11), date(1970, 1, 1)]
    ends = [date(2100, 1, 1), *days[:-1]]
    newest_first = lambda m: [m.where(F.col("loaded_on").between(F.lit(a), F.date_sub(F.lit(b), 1))) for a, b in zip(days, ends, strict=True)]
    folder = small("files", newest_first)
    rows = streams.pressure_alarms(spark, folder, str(tmp_path / "alarms"))
    inputs = Inputs(spark, folder)
    named = ingest.named_readings(inputs.measurements, inputs.signals, inputs.tag_catalog)
    pressure = inputs.tag_catalog.where("kind = 'Pressure'").select("network_id", "signal").distinct()
    readings = named.join(pressure, ["network_id", "signal"]).select("network_id", "signal", "signal_id", "ts", "value", "loaded_on").distinct()
    low, high = streams.config.PRESSURE_LOWER, streams.config.PRESSURE_UPPER
    expected = readings.where((F.col("value") < low) | (F.col("value") > high)).count()
    assert rows.count() == expected > 0


def test_partitioned_tables_keep_keys_and_may_be_empty(spark, tmp_path):
    df = spark.createDataFrame([("007", "1e3", 1.5)], "network_id string, point string, value double")
    assert write_table(df, str(tmp_path / "a"), ["network_id", "point"]).collect() == df.collect()
    assert write_table(df.limit(0), str(tmp_path / "b"), ["network_id", "point"]).collect() == []


def test_fill_methods_by_other_names_and_unknown_ones(spark, data_root):
    one = Inputs(spark, f"{data_root}/sf0.001").tag_catalog.where("signal is not null").limit(1)
    method = lambda name: signal_methods(one.withColumn("interpolation", F.lit(name))).first()["method"]
    assert [method(n) for n in ("backfill", "index", "values", "pad", None)] == ["bfill", "time", "time", "pad", "linear"]
    with pytest.raises(PySparkException, match="unknown fill method: cubist"):
        method("cubist")
