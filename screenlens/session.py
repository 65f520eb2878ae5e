"""Spark session helpers.

``local_session`` builds a session suited to one machine (tests, small runs).
On a cluster, build the session with the cluster's own settings and pass it in;
nothing in the library depends on this helper.
"""

from __future__ import annotations

import zlib

from pyspark.sql import SparkSession


def local_session(
    cores: int = 8, app_name: str = "screenlens", memory: str = "8g", checkpoints: str | None = None
) -> SparkSession:
    """A local Spark session with adaptive execution and no web UI.

    ``checkpoints`` names the folder for checkpoints and job outputs.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.default.parallelism", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", memory)
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if checkpoints:
        builder = builder.config("spark.checkpoint.dir", checkpoints)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share: ``spark.checkpoint.dir``.

    Where that is not set it is a folder in the SQL warehouse, which every
    executor reaches as well.
    """
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir")
    return (named or f"{spark.conf.get('spark.sql.warehouse.dir')}/_shared").rstrip("/")


def output_folder(spark: SparkSession, job: str, source: str) -> str:
    """Where a job over the tables in ``source`` writes: the same folder on every run, so a rerun replaces it."""
    return f"{shared_folder(spark)}/{job}-{zlib.crc32(source.rstrip('/').encode()):08x}"


def checkpoint_folder(spark: SparkSession) -> str:
    """The folder this session checkpoints into, under the shared one unless the session chose its own."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_folder(spark))
    return sc.getCheckpointDir()
