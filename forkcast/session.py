"""Session settings and shared storage locations.

Jobs run on whatever session the caller hands them. ``build_session`` only
exists for command-line use and tests; on a cluster the platform's session is
used as is.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC clock, adaptive execution (runtime
# coalescing, skew splitting and size-checked broadcast conversion) and Arrow
# transfer for the few Python stages.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Review pages reach the page parser in Arrow batches; a bounded batch
    # keeps a worker's memory flat however large the pages are.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "forkcast",
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job output.

    Uses ``spark.checkpoint.dir`` when the session names one; otherwise a
    folder under the SQL warehouse, which every executor can reach as well.
    """
    conf = spark.sparkContext.getConf()
    base = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        base = warehouse.rstrip("/") + "/_forkcast"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base.rstrip("/") + "/checkpoints")
    return base.rstrip("/")


def new_output_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A fresh folder for one run of ``job``.

    Each run writes into a folder of its own, so no run ever overwrites or
    removes output it did not create.
    """
    root = (out_dir or shared_dir(spark) + "/output").rstrip("/")
    return f"{root}/{job}/run-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def stream_path(data_dir: str, name: str) -> str:
    """A streaming file-source path that picks out one stored table.

    The file source lists a directory or a glob; a one-element brace glob
    selects ``{name}.parquet`` whether it is a file or a folder of parts.
    """
    return os.path.join(data_dir, "{" + f"{name}.parquet" + "}")
