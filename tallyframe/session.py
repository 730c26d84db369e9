"""Spark session settings and the shared output folder."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts from measured shuffle sizes, and splits skewed join
# partitions (one event or item can hold a large share of all rows).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # intermediate results cut with checkpoint() are removed by Spark once
    # nothing refers to them, so the shared checkpoint folder does not grow
    # with every run
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Sizing for a large cluster reading tens of terabytes. Shuffles start with
# many partitions that adaptive execution coalesces towards the advisory
# size, so a stage never runs with partitions far larger than memory;
# scans split files into 512 MB pieces; a partition five times the median
# and above 512 MB counts as skewed and is split in joins; broadcasts wait
# longer on a busy cluster.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "512m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.broadcastTimeout": "900",
    "spark.sql.parquet.filterPushdown": "true",
}

OUTPUT_DIR_CONF = "spark.tallyframe.outputDir"


def build_session(master: str | None = None, app_name: str = "tallyframe",
                  conf: dict[str, str] | None = None, profile: str = "default") -> SparkSession:
    """Create or reuse a session with the library's defaults applied.

    ``profile="cluster"`` adds :data:`CLUSTER_CONF` for large data; explicit
    ``conf`` entries win over both.
    """
    if profile not in ("default", "cluster"):
        raise ValueError("profile must be 'default' or 'cluster'")
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    base = {**DEFAULT_CONF, **(CLUSTER_CONF if profile == "cluster" else {})}
    for key, value in {**base, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def output_root(spark: SparkSession) -> str:
    """Shared folder that jobs write their tables to.

    Uses ``spark.tallyframe.outputDir`` when set, else the cluster's
    ``spark.checkpoint.dir``. Both must name storage every executor can
    reach (HDFS, object store). Only a single-machine session (``local``
    master) with neither set gets a fresh folder of its own, made once and
    recorded in the session; on a cluster the missing setting is an error,
    since a machine-local folder is not shared by the executors.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="tallyframe-")
        spark.conf.set(OUTPUT_DIR_CONF, root)
    if not root:
        raise ValueError(
            "no output folder: set spark.checkpoint.dir or spark.tallyframe.outputDir")
    return root.rstrip("/") + "/tallyframe"


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Folder of one job's tables for one input location.

    The input location is hashed into the path so that runs over different
    inputs never overwrite each other, while reruns over the same input
    replace their own earlier output.
    """
    tag = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{output_root(spark)}/{job}/{tag}"
