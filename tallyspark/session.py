"""Session helpers: a configured local session for tests and scripts, and the shared work
folder that jobs use for streaming checkpoints, written tables and lineage cuts."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tallyspark"):
    """A session tuned for small local runs: UTC time zone (timestamps are compared in UTC),
    adaptive execution, and no web UI. Cluster deployments should size
    ``spark.sql.shuffle.partitions`` for their data instead."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that keep durable state (stream checkpoints, upsert tables, written results) place it
    under this folder, so that it survives the loss of any executor. A machine-local folder
    would not, so there is no fallback: configure the setting.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise ValueError("spark.checkpoint.dir is not set; point it at a folder the cluster shares")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder ``<shared dir>/<name>/<unique id>`` for one run of a job."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"
