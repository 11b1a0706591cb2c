"""Streaming ingestion and continuously maintained aggregates.

Readings are read as a file stream, oldest files first, many small ones in a micro-batch; the
transmitter dimension and catalog are static and broadcast. Every query keeps its progress in
a checkpoint folder beside its output, so a stopped query resumes where it stopped:

* ``raw_ingest`` and ``pressure_alarms`` append to Parquet file sinks, which commit each
  micro-batch exactly once.
* ``hourly_counts``, ``resample_mean`` and ``flow_balance`` store the readings of each micro-batch
  and compute the bins that received any anew from all stored readings. Readings and updates of
  a micro-batch go to their own folders (a replayed batch overwrites them), and the current table
  is the latest update of every bin.

Late readings are never dropped: a correction may arrive any number of days after its reading and
finds the stored readings of its bin. Of these, a micro-batch reads only the time that it spans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import config, schemas
from ..functions.columns import bin_start, from_micros, hour_start, ntz_literal
from ..functions.joins import spread
from ..operators import ingest
from ..sources.catalog import area_members, signal_kinds
from ..sources.tables import Inputs, table_path


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def measurement_stream(spark: SparkSession, folder: str, max_bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """The measurements table of ``folder`` as a stream of new files.

    Each micro-batch loads and stores the state of all partitions and reads the catalog again, so
    batches are cut by size: their number does not grow with the number of files."""
    path = table_path(folder, "measurements")
    reader = spark.readStream.schema(schemas.MEASUREMENTS).option("maxBytesPerTrigger", max_bytes_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[-1]).parquet(path.rsplit("/", 1)[0])


def _run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _append(df: DataFrame, out_dir: str, name: str) -> DataFrame:
    query = (
        df.writeStream.format("parquet")
        .option("path", f"{out_dir}/{name}")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/{name}")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    _run_to_end(query)
    return df.sparkSession.read.schema(df.schema).parquet(f"{out_dir}/{name}")


def _upsert(rows: DataFrame, out_dir: str, name: str, summary: Callable[[DataFrame], DataFrame]) -> None:
    """Keep the table ``name`` current while ``rows`` arrive, with their ``bin``.

    ``summary`` turns stored readings into rows of the table. Each reading's ``is_new`` tells whether it
    came with the latest micro-batch, and only bins with ``is_new`` readings are written."""
    spark, readings, target = rows.sparkSession, f"{out_dir}/_readings/{name}", f"{out_dir}/{name}"
    schema = ", ".join(f"`{c}` {kind}" for c, kind in [*rows.dtypes, ("batch_id", "bigint")])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{readings}/batch_id={batch_id}")
        stored = spark.read.schema(schema).parquet(readings).withColumn("is_new", F.col("batch_id") == batch_id)
        never = from_micros(F.lit(0))
        first, last = stored.where("is_new").agg(F.coalesce(F.min("bin"), never), F.coalesce(F.max("bin"), never)).first()
        known = stored.where(F.col("bin").between(ntz_literal(first), ntz_literal(last))).drop("batch_id")
        summary(known).where("is_new").drop("is_new").write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    query = (
        rows.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{out_dir}/_checkpoints/{name}")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    _run_to_end(query)


def current_table(spark: SparkSession, path: str, key: list[str]) -> DataFrame:
    """The latest update of every key of an update log written by a streaming query."""
    log = spark.read.parquet(path)
    latest = Window.partitionBy(*key).orderBy(F.desc("batch_id"))
    return log.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1).drop("_r", "batch_id")


def _named_stream(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    stream = measurement_stream(spark, folder)
    return ingest.named_readings(stream, inputs.signals, inputs.tag_catalog)


def raw_ingest(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Append every catalogued reading, with its signal name, to the raw readings table."""
    rows = _named_stream(spark, folder).select("network_id", "signal", "ts", "value", "loaded_on")
    return _append(rows, out_dir, "raw_readings")


def pressure_alarms(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    lower: float = config.PRESSURE_LOWER,
    upper: float = config.PRESSURE_UPPER,
) -> DataFrame:
    """Append an alarm for every distinct pressure reading outside [lower, upper].

    Files may arrive in any order of their load dates, so no alarm is ever too late. The state that
    tells repeats apart holds the alarms only, which are few among all readings."""
    kinds = signal_kinds(Inputs(spark, folder).tag_catalog)
    rows = _named_stream(spark, folder).join(kinds, ["network_id", "signal"]).where(
        (F.col("kind") == config.PRESSURE_KIND) & F.col("value").isNotNull()
    )
    code = F.when(F.col("value") > upper, F.lit(config.CODE_ABOVE)).when(F.col("value") < lower, F.lit(config.CODE_BELOW))
    alarms = (
        rows.withColumn("code", code.cast("int"))
        .where(F.col("code").isNotNull())
        .dropDuplicates(["network_id", "signal_id", "ts", "value", "loaded_on"])
        .select("network_id", "signal", "ts", "value", "code")
    )
    return _append(alarms, out_dir, "pressure_alarms")


def _any_new() -> Column:
    return F.max("is_new").alias("is_new")


def hourly_counts(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Distinct timestamps with a value per series and hour, updated as readings arrive."""
    key = ["network_id", "signal", "bin"]
    rows = _named_stream(spark, folder).where(F.col("value").isNotNull()).select("network_id", "signal", "ts", hour_start("ts").alias("bin"))

    def counts(known: DataFrame) -> DataFrame:
        times = spread(known, *key, size=known.count()).groupBy(*key, "ts").agg(_any_new())
        return times.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), _any_new()).withColumnRenamed("bin", "ts")

    _upsert(rows, out_dir, "hourly_counts", counts)
    return current_table(spark, f"{out_dir}/hourly_counts", ["network_id", "signal", "ts"]).select(
        "network_id", "signal", "ts", "n"
    )


def _bin_values(known: DataFrame) -> DataFrame:
    """Per network, key and bin: Σ sign · (mean over timestamps of the mean of the distinct readings
    at each timestamp). Readings are moved once, to the task of their bin."""
    key, member = ["network_id", "key", "bin"], ["member", "sign"]
    distinct = spread(known, *key, size=known.count()).groupBy(*key, *member, "ts", "signal_id", "value", "loaded_on").agg(_any_new())
    at_time = distinct.groupBy(*key, *member, "ts").agg(F.avg("value").alias("value"), _any_new())
    means = at_time.groupBy(*key, *member).agg(F.avg("value").alias("value"), _any_new())
    return means.groupBy(*key).agg(F.sum(F.col("sign") * F.col("value")).alias("value"), _any_new()).withColumnRenamed("bin", "ts")


def _with_bins(rows: DataFrame, minutes: int) -> DataFrame:
    return rows.where(F.col("value").isNotNull()).select(
        "network_id", "key", "member", F.col("sign").cast("double").alias("sign"), "signal_id", "ts", "value", "loaded_on",
        bin_start("ts", minutes).alias("bin"),
    )


def resample_mean(spark: SparkSession, folder: str, out_dir: str, minutes: int = config.BIN_MINUTES) -> DataFrame:
    """15-minute means of the raw series per signal, updated as readings (late ones included)
    arrive. Re-delivered rows count once and corrections are averaged in exactly as in the batch
    raw series."""
    rows = _named_stream(spark, folder).withColumns({"key": F.col("signal"), "member": F.col("signal"), "sign": F.lit(1.0)})
    _upsert(_with_bins(rows, minutes), out_dir, "resample_mean", _bin_values)
    return current_table(spark, f"{out_dir}/resample_mean", ["network_id", "key", "ts"]).select(
        "network_id", F.col("key").alias("signal"), "ts", "value"
    )


def flow_balance(spark: SparkSession, folder: str, out_dir: str, minutes: int = config.BIN_MINUTES) -> DataFrame:
    """Each area's 15-minute inflow minus outflow from streaming readings of its member flows."""
    inputs = Inputs(spark, folder)
    members = area_members(inputs.tag_catalog).join(inputs.areas.select("network_id", "area"), ["network_id", "area"], "left_semi")
    rows = _named_stream(spark, folder).join(members, ["network_id", "signal"]).withColumns({"key": F.col("area"), "member": F.col("signal")})
    _upsert(_with_bins(rows, minutes), out_dir, "flow_balance", _bin_values)
    return current_table(spark, f"{out_dir}/flow_balance", ["network_id", "key", "ts"]).select(
        "network_id", F.col("key").alias("area"), "ts", "value"
    )
