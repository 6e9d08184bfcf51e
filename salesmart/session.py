"""Session settings the library relies on.

The library runs inside a session it does not own.  It needs two things from
it: timestamps without a zone (invoice times are local wall-clock times, so the
session time zone is pinned to UTC, which makes Spark's session-local
timestamps behave as zone-free values), and a reliable checkpoint folder that
every executor can reach, used to cut lineage where a result must not be
recomputed differently (sampled range bounds).
"""

from __future__ import annotations

import tempfile
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings the operators depend on and make sure a checkpoint
    folder exists.  Safe to call many times."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    On a cluster the folder must be configured (``spark.checkpoint.dir``); a
    machine-local folder would be invisible to other executors.  Only in local
    mode, when nothing is configured, a fresh temporary folder is created.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="salesmart-checkpoints-"))
    return sc.getCheckpointDir()


def run_timestamp() -> datetime:
    """The start time of a run, stamped on every table the run writes.  It
    carries its zone, so that the driver's local zone cannot shift it."""
    return datetime.now(timezone.utc).replace(microsecond=0)
