"""Spark session settings and the shared folder where jobs write their outputs."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins and partition
# counts from measured sizes and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "crankset", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra ``conf`` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Retail rows are small and compress well: in memory, a task's share of a shuffle or file
# takes tens of times these sizes.
SMALL_TASKS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.files.maxPartitionBytes": "32m",
}
# So does a table that Spark broadcasts through the driver by the size of its files. Larger
# ones are shuffled first and broadcast only if their measured size fits the caller's limit.
BROADCAST_LIMIT = "spark.sql.autoBroadcastJoinThreshold"
MEASURED_BROADCAST_LIMIT = "spark.sql.adaptive.autoBroadcastJoinThreshold"
SMALL_FILES = "256k"


def small_task_session(spark: SparkSession) -> SparkSession:
    """A session of the same application whose tasks stay small as tables grow.

    It has the caller's settings except ``SMALL_TASKS`` and a low limit for broadcasts that
    are not measured; the caller's session is not changed.
    """
    own = spark.newSession()
    settings = {**spark.conf.getAll, **SMALL_TASKS}
    limit = spark.conf.get(BROADCAST_LIMIT)
    if not limit.startswith("-"):
        settings = {MEASURED_BROADCAST_LIMIT: limit, **settings, BROADCAST_LIMIT: SMALL_FILES}
    for name, value in settings.items():
        if spark.conf.isModifiable(name):
            own.conf.set(name, value)
    return own


_LOCAL_FALLBACK: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir`` (or that was set
    with ``SparkContext.setCheckpointDir``).

    Jobs write their datasets there. When the setting is absent and Spark runs in local
    mode (a laptop or a test), a fresh folder is made once per process; on a cluster an
    absent setting is an error, because a machine-local folder is not visible to the
    other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or _context_checkpoint_dir(spark)
    if configured:
        return configured.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    if "dir" not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK["dir"] = tempfile.mkdtemp(prefix="crankset-")
    return _LOCAL_FALLBACK["dir"]


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    """The folder set with ``SparkContext.setCheckpointDir``, where a context is reachable."""
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def new_output_dir(spark: SparkSession, job_name: str) -> str:
    """A new, not yet existing folder for one run of ``job_name`` under ``shared_dir``."""
    return f"{shared_dir(spark)}/{job_name}/run-{uuid.uuid4().hex}"


def feed_dir(spark: SparkSession, job_name: str, source: str) -> str:
    """The folder of ``job_name`` for one ``source`` under ``shared_dir``, the same on every run.

    Streaming jobs keep their progress there, so a run goes on where the last one stopped.
    """
    return f"{shared_dir(spark)}/{job_name}/feed-{hashlib.sha256(source.encode()).hexdigest()[:16]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps read files that every executor can reach, so a lost executor costs no
    more than its own running tasks, and nothing before this point runs again.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
