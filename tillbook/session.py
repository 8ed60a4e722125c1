"""Session helpers: building a local session and locating shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI off would hide overflow, so it stays on
# (the default); timestamps are zone-less and the session zone is pinned.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tillbook",
                  extra: dict | None = None) -> SparkSession:
    """A local session configured like the cluster jobs expect."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    conf = dict(BASE_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = "16g"
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job output.

    Jobs that cut lineage or publish tables write below this folder, so it
    must be storage every executor sees (HDFS, object store, shared mount).
    When the session names none, the warehouse folder - which holds managed
    tables and is therefore shared on any cluster - is used instead.
    """
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if not d:
            d = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_tillbook_checkpoints"
        spark.sparkContext.setCheckpointDir(d)
        d = spark.sparkContext.getCheckpointDir()
    return d.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` below the shared folder."""
    return f"{checkpoint_dir(spark)}/tillbook-out/{job}/{uuid.uuid4().hex}"


def scratch_path(spark: SparkSession, kind: str) -> str:
    """A fresh path below the shared folder for an intermediate result."""
    return f"{checkpoint_dir(spark)}/tillbook-tmp/{kind}-{uuid.uuid4().hex}"
