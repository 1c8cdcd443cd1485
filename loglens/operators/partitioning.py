"""Partition-level tools: tags, rebalancing, caching and by-product counters."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loglens.session import scratch_dir


def with_partition_index(df: DataFrame, col: str = "partition_no") -> DataFrame:
    """Tag each row with the number (from 1) of the partition holding it."""
    return df.withColumn(col, F.spark_partition_id() + 1)


def rebalance(df: DataFrame, spread_to: int, merge_to: int) -> DataFrame:
    """Spread rows over ``spread_to`` partitions with a shuffle, then merge them
    into ``merge_to`` partitions without one; the rows themselves are unchanged."""
    return df.repartition(spread_to).coalesce(merge_to)


def persisted(df: DataFrame) -> DataFrame:
    """Keep ``df`` in memory, spilling to disk, for reuse by several actions."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def observed(df: DataFrame, name: str, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach named aggregate counters that are filled as a by-product of the next action."""
    obs = Observation(name)
    return df.observe(obs, *[m.alias(k) for k, m in metrics.items()]), obs


def materialized(df: DataFrame, purpose: str, folder: str | None = None) -> DataFrame:
    """Write ``df`` once to Parquet (default: a new folder under the shared
    checkpoint folder) and read it back.

    Used where several branches of one plan read the same intermediate result:
    they then scan the written rows instead of each recomputing the input scan
    and shuffle, and the lineage behind them is cut.
    """
    target = folder or scratch_dir(df.sparkSession, purpose)
    df.write.mode("errorifexists").parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


@contextmanager
def compact_writes(spark: SparkSession) -> Iterator[None]:
    """Save disk while whole texts are shuffled and written more than once: each shuffle
    is freed once its result is written, and files are packed tighter than by default."""
    settings = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
                "spark.sql.parquet.compression.codec": "zstd"}
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
