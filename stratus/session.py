"""Session set-up and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


# Starting points for a large cluster: many initial shuffle partitions that
# adaptive execution coalesces to ~256 MB each, larger scan splits, skewed
# partitions split at run time, and stream state kept in RocksDB on local disk
# (checkpointed to the shared folder) rather than on the JVM heap.
CLUSTER_SETTINGS = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "stratus", **conf: str) -> SparkSession:
    """Return a session with the settings the library's queries assume.

    Timestamps are computed in UTC, adaptive execution is on so shuffles are
    coalesced and skewed joins split at run time, and the web UI stays off.
    Extra ``conf`` entries override the defaults.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, taken from ``spark.checkpoint.dir``.

    On a cluster this must be set (to a distributed file system path). In local
    mode, where it is often unset, a fresh folder is made and registered as the
    checkpoint folder, so ``DataFrame.checkpoint`` and the library's staged
    writes land in the same place.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on shared storage"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stratus-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared folder for one run of ``name``."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"
