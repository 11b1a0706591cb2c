"""Session helpers: a local session for tools and tests, and the shared work folder.

Stage tables, stream checkpoints and lineage cuts live under the folder named by the session's
``spark.checkpoint.dir``, which a cluster points at shared storage. ``pumpline.work.dir``
overrides it for the stage tables.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(
    cores: int | str = "*", shuffle_partitions: int = 8, app: str = "pumpline", memory: str = "16g"
) -> SparkSession:
    """A local session with the settings the jobs assume (UTC, adaptive execution, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.driver.memory", memory)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """Shared folder for stage tables and checkpoints.

    Reads ``pumpline.work.dir``, then ``spark.checkpoint.dir`` (or the context's checkpoint
    folder). Only when none is set, as in a bare local session, a fresh local folder is made and
    registered as the checkpoint folder."""
    configured = spark.conf.get("pumpline.work.dir", None)
    if configured:
        return configured.rstrip("/")
    checkpoint = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not checkpoint:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        checkpoint = tempfile.mkdtemp(prefix="pumpline-")
        spark.sparkContext.setCheckpointDir(checkpoint)
    return checkpoint.rstrip("/") + "/pumpline"


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the work folder for one run of a job."""
    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex}"

