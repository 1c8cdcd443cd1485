"""Storage jobs on the access table: projected saves, ``key=value`` partitioned
datasets, day-by-day appends and a cached table reused by two actions."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.partitioning import persisted
from loglens.session import scratch_dir, table_path
from loglens.sources.files import generic_load_save, parquet_append, partitioned_scan, partitioned_write
from loglens.sources.tables import read_table, schema_of

PROJECTION = ("access_date", "pageid", "action")


def load_save_projection_job(spark: SparkSession, data_dir: str,
                             columns: tuple[str, ...] = PROJECTION,
                             target: str | None = None) -> DataFrame:
    """Keep ``columns`` of the access table and save them as Parquet to a new
    folder (failing if it exists); returns the rows read back."""
    out = target or scratch_dir(spark, "access-projection")
    return generic_load_save(spark, table_path(data_dir, "news_access"), out, list(columns),
                             schema=schema_of("news_access"))


def partitioned_access_write_job(spark: SparkSession, data_dir: str,
                                 root: str | None = None) -> DataFrame:
    """Write the access table into ``access_date=…/action=…`` folders and read the
    root back; the folder values return as the original string columns."""
    out = root or scratch_dir(spark, "access-by-day-action")
    access = read_table(spark, data_dir, "news_access")
    partitioned_write(access, out, ["access_date", "action"])
    return partitioned_scan(spark, out, ["access_date", "action"], schema_of("news_access"))


def _appended(spark: SparkSession, target: str) -> DataFrame | None:
    """What ``target`` holds already; nothing if the folder does not exist yet."""
    try:
        return spark.read.schema(schema_of("news_access")).parquet(target)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _rows_by_day(rows: DataFrame) -> dict[str, int]:
    return {r["access_date"]: r["count"] for r in rows.groupBy("access_date").count().collect()}


def append_daily_batches_job(spark: SparkSession, data_dir: str,
                             target: str | None = None) -> DataFrame:
    """Build a dataset by appending one day of access rows at a time, oldest first.

    The table is first staged once by day, so each daily append reads only its
    own day folder (partition pruning) instead of rescanning the whole table.
    A rerun into the same ``target`` appends only the rows it lacks: days with as many
    rows as the input are passed over, and of other days the missing rows are added, so
    every input row is there once per occurrence. Days and their row counts are the
    only things brought to the Spark driver.
    """
    access = read_table(spark, data_dir, "news_access")
    stage = scratch_dir(spark, "access-staged-by-day")
    partitioned_write(access, stage, ["access_date"])
    staged = partitioned_scan(spark, stage, ["access_date"], schema_of("news_access"))
    counts = _rows_by_day(staged)
    out = target or scratch_dir(spark, "access-appended")
    there = _appended(spark, out) if target else None
    done = _rows_by_day(there) if there is not None else {}
    for day in sorted(counts, key=lambda d: (d is not None, d or "")):
        own = F.col("access_date").eqNullSafe(F.lit(day))
        rows = staged.where(own).select(*access.columns)
        if day in done and done[day] != counts[day]:
            rows = rows.exceptAll(there.where(own).select(*access.columns))
        if done.get(day) != counts[day]:
            parquet_append(rows, out)
    if not counts and not done:
        access.limit(0).write.mode("append").parquet(out)
    return partitioned_scan(spark, out, ["access_date", "action"], schema_of("news_access"))


def cached_access_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total rows and view rows, both counted from one persisted copy of the
    table, which is released afterwards."""
    access = persisted(read_table(spark, data_dir, "news_access"))
    try:
        total = access.count()
        views = access.where(F.col("action") == "view").count()
    finally:
        access.unpersist()
    return spark.createDataFrame([(total, views)], "total_rows bigint, views bigint")


# ---------------------------------------------------------------- result SQL (DuckDB)
LOAD_SAVE_PROJECTION_SQL = "SELECT access_date, pageid, action FROM news_access"
PARTITIONED_ACCESS_WRITE_SQL = "SELECT access_date, timezone('UTC', access_time) AS access_time, userid, pageid, section, action FROM news_access"
APPEND_DAILY_BATCHES_SQL = "SELECT access_date, timezone('UTC', access_time) AS access_time, userid, pageid, section, action FROM news_access"
CACHED_ACCESS_COUNTS_SQL = """
SELECT count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE action = 'view')::BIGINT AS views
FROM news_access
"""
