"""Session helpers: zone handling and the shared work folder.

All pipelines compute local wall-clock values from UTC instants with
zone-explicit expressions (``convert_timezone``). The few casts between
``timestamp`` and ``timestamp_ntz`` depend on the session zone, so every
job pins it to UTC through :func:`use_utc`.

Intermediate tables (curated-table versions, staging, stream checkpoints)
live under the folder the cluster names in ``spark.checkpoint.dir``. When
that setting is missing and Spark runs in local mode, a fresh temporary
folder is used so that tests and single-machine runs work out of the box.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_TZ = "Asia/Ho_Chi_Minh"

_LOCAL_ROOT: dict[str, str] = {}


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC so ntz/ltz casts are zone-free."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "mergeway") -> SparkSession:
    """A local session with the settings the library assumes (tests, benches)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session. Only when it is unset
    and the master is local does this pick (once per process) a new
    temporary folder and register it as the checkpoint dir.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    key = sc.applicationId
    if key not in _LOCAL_ROOT:
        root = tempfile.mkdtemp(prefix="mergeway-")
        _LOCAL_ROOT[key] = root
        sc.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return _LOCAL_ROOT[key]


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/mergeway/{name}/{uuid.uuid4().hex}"
