"""Session helpers: a tuned SparkSession, UTC pinning and shared scratch space.

Every job in this library computes calendar fields (dates, hours, ISO weeks) in
UTC, and every job that materialises intermediate data writes it below the
folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings this library is tuned for.  AQE re-plans joins and
# coalesces shuffle partitions at run time, and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tessera", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with this library's defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; calendar fields are defined in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the cluster, if one is configured."""
    sc = spark.sparkContext
    return sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, creating a local one only when none is set.

    On a cluster the folder comes from ``spark.checkpoint.dir`` and must be on
    shared storage; a fresh local folder is only used where nothing is set,
    as in local test sessions.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = tempfile.mkdtemp(prefix="tessera-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, job: str, *parts: str, unique: bool = False) -> str:
    """A folder for ``job`` below the shared checkpoint folder.

    The folder is stable for the same ``job`` and ``parts`` so that stream
    checkpoints and tables survive a restart; ``unique=True`` adds a fresh
    suffix for staging data that belongs to one run only.
    """
    root = (checkpoint_dir(spark) or ensure_checkpoint_dir(spark)).rstrip("/")
    key = hashlib.sha1("\x1f".join(parts).encode()).hexdigest()[:12] if parts else "default"
    path = f"{root}/tessera/{job}/{key}"
    if unique:
        path = f"{path}/run-{uuid.uuid4().hex[:12]}"
    return path


def table_name(job: str, *parts: str) -> str:
    """A catalog-safe table name that is stable for the same job and inputs."""
    key = hashlib.sha1("\x1f".join(parts).encode()).hexdigest()[:8] if parts else "0"
    return f"{job}_{key}"


def job_database(spark: SparkSession, name: str = "tessera_jobs") -> str:
    """Create (if needed) the database that holds this library's managed tables.

    A new database is placed below the shared checkpoint folder, in a folder
    of its own per application, so managed tables never land in a
    machine-local warehouse; an existing database keeps its location.
    """
    app = spark.sparkContext.applicationId
    location = scratch_path(spark, "warehouse", name, app)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name
