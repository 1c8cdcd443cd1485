"""Session set-up and the shared scratch folder used to cut lineage."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. Adaptive execution re-plans joins and
# shuffle sizes at run time and splits skewed join partitions; RocksDB keeps
# streaming state off the JVM heap so large keyed state does not cause GC stalls.
# ``spark.sql.shuffle.partitions`` is left to the caller: size it so one shuffle
# partition holds about 128 MB at the expected input size (adaptive execution
# merges partitions that turn out smaller).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # commit only the changes of each micro-batch instead of a full snapshot
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "loglens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above.

    ``shuffle_partitions`` should be sized so one shuffle partition is roughly
    100-200 MB at the target data size; adaptive execution coalesces small ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique folder under the cluster's shared checkpoint folder.

    The base is ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a private temporary base, since
    a machine-local folder is not reachable by the executors of a cluster.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:  # a remote (Spark Connect) session has no local context
        context = None
    if not base and context is not None:
        base = context.getCheckpointDir()
    if not base:
        if context is None or not context.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by "
                "all executors (for example on HDFS or object storage)")
        base = tempfile.mkdtemp(prefix="loglens-")
        context.setCheckpointDir(base)
    return f"{base.rstrip('/')}/loglens/{purpose}-{uuid.uuid4().hex[:16]}"


def table_path(data_dir: str, name: str) -> str:
    """Location of one input table: one Parquet file or folder per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
