"""Spark session and checkpoint helpers."""

from __future__ import annotations

import hashlib
import itertools
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_CHECKPOINT_ROOT: str | None = None
_RUN_FOLDER: str | None = None
_TABLE_IDS = itertools.count()


def build_session(master: str | None = None, app_name: str = "ledgerlens",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    AQE stays on so that Spark coalesces small shuffles, splits skewed join
    partitions and turns joins into broadcasts only after measuring the side.
    The web UI is off; the session time zone is UTC so that wall-clock
    ``timestamp_ntz`` values are never shifted.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
        "spark.driver.memory": "8g",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``checkpoint()`` at the shared folder the cluster names.

    The folder comes from ``spark.checkpoint.dir``. Only a local-mode session
    without that setting gets a fresh private folder, since there the driver
    and the executors share one machine.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        global _LOCAL_CHECKPOINT_ROOT
        if _LOCAL_CHECKPOINT_ROOT is None:
            _LOCAL_CHECKPOINT_ROOT = tempfile.mkdtemp(prefix="ledgerlens-ckpt-")
        configured = _LOCAL_CHECKPOINT_ROOT
    sc.setCheckpointDir(configured)
    return configured


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to size distributed helpers."""
    try:
        return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    except (TypeError, ValueError):
        return 200


def table_path(tables_dir: str, name: str) -> str:
    """Path of a Parquet table named ``name`` inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def output_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Where jobs over ``tables_dir`` keep the table ``name`` that they write.

    The folder comes from the setting ``spark.ledgerlens.output.dir``, and each folder
    of input tables has its own place in it. Without the setting, outputs go to the
    session's checkpoint folder and last as long as that.
    """
    root = spark.conf.get("spark.ledgerlens.output.dir", None) or f"{ensure_checkpoint_dir(spark).rstrip('/')}/output"
    return f"{root.rstrip('/')}/{hashlib.sha256(tables_dir.rstrip('/').encode()).hexdigest()[:12]}/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any file system that Spark reads."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, store it as a table in the shared checkpoint folder and read it back.

    The table lives under ``spark.checkpoint.dir``, so a lost executor never
    forces a recomputation of the upstream plan, and later queries start from
    a plain Parquet scan. (A ``checkpoint()``-ed DataFrame keeps its original
    logical plan attached, which still grows without bound in iterative loops;
    a written table does not.)
    """
    spark = df.sparkSession
    root = ensure_checkpoint_dir(spark)
    global _RUN_FOLDER
    if _RUN_FOLDER is None:
        _RUN_FOLDER = f"ledgerlens-{uuid.uuid4().hex}"
    path = f"{root.rstrip('/')}/{_RUN_FOLDER}/t{next(_TABLE_IDS):06d}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
