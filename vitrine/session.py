"""Session settings shared by every job.

The jobs rely on three session properties:

* the session time zone is UTC, so timestamps read without a zone keep their
  wall-clock value when they become ``timestamp`` columns;
* adaptive query execution is on, so joins against small lookups turn into
  broadcast joins only after Spark has measured their real size, and skewed
  join keys (one seller can hold a large share of the items) are split;
* a shared scratch folder (``spark.checkpoint.dir``) exists for stage outputs
  and lineage cuts.
"""

from __future__ import annotations

import math
import os
import tempfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

_RUNTIME_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "vitrine") -> SparkSession:
    """A session for local runs and tests (no web UI, UTC, AQE).

    Python workers get this package's folder on their path, so pandas UDFs
    find it whatever folder the session was started from.
    """
    package_root = str(Path(__file__).resolve().parent.parent)
    worker_path = os.pathsep.join(p for p in [package_root, os.environ.get("PYTHONPATH", "")] if p)
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.executorEnv.PYTHONPATH", worker_path)
    )
    for key, value in _RUNTIME_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on to an existing session."""
    for key, value in _RUNTIME_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def scratch_dir(spark: SparkSession) -> str:
    """The shared folder for stage outputs and checkpoints.

    Uses the cluster's ``spark.checkpoint.dir``. Only a local session without
    one gets a fresh private folder; a cluster session without one is an error,
    because a machine-local folder is not visible to every executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="vitrine-scratch-")
    spark.conf.set("spark.checkpoint.dir", local)
    sc.setCheckpointDir(local)
    return local


def in_larger_parts(rows: DataFrame, count: int, least: int) -> DataFrame:
    """``rows``, ``count`` of them, in parts of about ``least`` rows or more, for fits that pass over them many times.

    A pass over many small parts takes as long as starting their tasks, and
    each task sends a result of its own. More parts than the session runs tasks
    at once are made only to keep each below a hundred times ``least`` rows.
    """
    enough = max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(count / (100 * least)))
    return rows.coalesce(max(1, min(math.ceil(count / least), enough)))
