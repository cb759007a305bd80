"""Spark session defaults and the shared folder that jobs write to."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. Adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions.
# Streaming state (one row per order) lives in RocksDB on local disk rather
# than in executor memory, and is checkpointed with each batch.
DEFAULT_CONF: dict[str, str] = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


# Settings for large clusters: scan splits and shuffle partitions sized so a
# task's partition fits in executor memory, with many initial shuffle
# partitions that adaptive execution coalesces to the advisory size.
SCALE_CONF: dict[str, str] = {
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
}


def build_session(
    app_name: str = "mercato",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
    at_scale: bool = False,
) -> SparkSession:
    """Create or reuse a session with the defaults above, plus ``SCALE_CONF``
    when ``at_scale``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if at_scale:
        settings.update(SCALE_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Outputs that must outlive an executor go here. When the setting is unset
    on a local master, a fresh folder is created and registered; on a cluster
    an unset setting is an error, since a machine-local folder would not be
    visible to other executors.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="mercato-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """The default output folder of ``job`` over the tables in ``source``.

    Reruns land in the same folder, also from a new application, and replace
    what an earlier run wrote there. Pass an explicit output root to keep
    results apart.
    """
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/mercato/{job}/{digest}"


def delete_at_exit(spark: SparkSession, path: str) -> None:
    """Have ``path``, a folder that this application makes, deleted when the
    application ends."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
