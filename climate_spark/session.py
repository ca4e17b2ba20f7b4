"""Session settings and the shared folder jobs write their tables to."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on.  Zoneless readings must never be shifted by a
# session time zone, and AQE re-plans joins and skewed partitions at run time.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the library needs to an existing session."""
    for k, v in REQUIRED_CONF.items():
        spark.conf.set(k, v)
    return spark


def build_session(master: str = "local[*]", app: str = "climate_spark", **conf) -> SparkSession:
    """A session for local runs and tests (UI off, few shuffle partitions)."""
    b = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master.startswith("local"):  # a cluster's own setting stands
        b = b.config("spark.sql.shuffle.partitions", "8")
    for k, v in {**REQUIRED_CONF, **conf}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).  A
    local-mode session without one gets a fresh folder of its own, as in tests;
    on a cluster the setting is required, since a machine-local folder would not
    survive the loss of an executor.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="climate-spark-"))
        d = spark.sparkContext.getCheckpointDir()
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d.rstrip("/") + "/rdd")
    return d.rstrip("/")


def state_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """The folder of what ``job`` keeps between runs over ``tables_dir``, named by a hash of the whole path."""
    return f"{checkpoint_dir(spark)}/{job}/{hashlib.sha256(tables_dir.rstrip('/').encode()).hexdigest()[:32]}"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
