"""Session settings and shared working folders.

Every job that depends on time zones is marked with :func:`in_utc`.  Jobs that
write intermediate tables, models or stream checkpoints put them under
:func:`work_root`, which is the cluster's shared checkpoint folder
(``spark.checkpoint.dir``).  A local session without that setting gets a
fresh folder of its own, since a local run has no shared storage to name.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from functools import wraps

from pyspark.sql import SparkSession

_LOCAL_ROOT: dict[int, str] = {}


def build_session(app: str = "quarry", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with settings suited to these jobs.

    Adaptive execution stays on so Spark can coalesce small shuffle
    partitions, turn joins whose measured side is small into broadcasts
    and split skewed join partitions at run time.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def in_utc(job):
    """Run ``job(spark, ...)`` with timestamps in UTC, as the tables record them.

    Spark fixes the zone of an expression when the plan is built, so the result
    stays in UTC although the caller's own zone is set again afterwards.
    """
    @wraps(job)
    def run(spark: SparkSession, *args, **kwargs):
        zone = spark.conf.get("spark.sql.session.timeZone")
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        try:
            return job(spark, *args, **kwargs)
        finally:
            spark.conf.set("spark.sql.session.timeZone", zone)

    return run


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    value = sc.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = spark.conf.get("spark.checkpoint.dir", None)
    return value or None


def work_root(spark: SparkSession) -> str:
    """The shared folder for this session's intermediate output.

    Uses ``spark.checkpoint.dir`` when the cluster names one.  Only a
    local-mode session without it gets a private temporary folder (and
    that folder also becomes its checkpoint directory); on a cluster a
    machine-local folder would be invisible to the executors, so the
    setting is required there.
    """
    configured = _configured_checkpoint_dir(spark)
    sc = spark.sparkContext
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster")
    key = id(sc)
    if key not in _LOCAL_ROOT:
        _LOCAL_ROOT[key] = tempfile.mkdtemp(prefix="quarry-work-")
        sc.setCheckpointDir(os.path.join(_LOCAL_ROOT[key], "checkpoints"))
    return _LOCAL_ROOT[key]


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under :func:`work_root` for one run."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
