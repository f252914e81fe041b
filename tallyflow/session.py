"""Session set-up and the shared work folder.

Streaming checkpoints, stream outputs and lineage cuts live under the shared
folder the cluster names in ``spark.checkpoint.dir``.  On a cluster that
setting must be present.  In local mode, when it is unset, a new folder is
made once per session so tests and local runs work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "tallyflow") -> SparkSession:
    """A local session with the settings the library is tested under."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared work folder: ``spark.checkpoint.dir``, made if unset in local mode."""
    sc = spark.sparkContext
    conf = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if conf:
        return conf.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyflow-"))
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the work root for one run of ``name``."""
    return f"{work_root(spark)}/{name}/{uuid.uuid4().hex}"
