"""Readers over many days, from stored summaries of each day.

A nightly job summarises the new day only. Loading a day again replaces its summary, and
days can come in any order, see :func:`loglens.plans.news.write_report`.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.parsing import iso_date
from loglens.plans.news import REGISTER, VIEW, write_report
from loglens.session import scratch_dir
from loglens.sources.tables import read_table

#: Base-two logarithm of a sketch's size: up to 16,384 users are counted exactly, more within about 1%.
SKETCH_BITS = 14


def _known_readers(access: DataFrame, day: str | None) -> DataFrame:
    """Rows of known users filed under a real date, of one ``day`` or of all."""
    rows = access.where(F.col("userid").isNotNull() & iso_date(F.col("access_date")).isNotNull())
    return rows if day is None else rows.where(F.col("access_date") == day)


# ---------------------------------------------------------------- active readers
def daily_reader_sketches(access: DataFrame) -> DataFrame:
    """For each day a sketch of its readers and one of those who registered."""
    registered = F.when(F.col("action") == REGISTER, F.col("userid"))
    return access.groupBy("access_date").agg(F.theta_sketch_agg("userid", SKETCH_BITS).alias("readers"),
                                             F.theta_sketch_agg(registered, SKETCH_BITS).alias("registered"))


def active_readers(days: DataFrame) -> DataFrame:
    """Readers of the 7 and 28 days up to each day, and those of 7 days who never registered."""
    days = days.withColumn("access_date", F.col("access_date").cast("date"))
    # sketches of one row a day: few rows, however long the log
    so_far = days.select("access_date", F.theta_union_agg("registered", SKETCH_BITS).over(
        Window.orderBy("access_date").rowsBetween(Window.unboundedPreceding, 0)).alias("registered"))
    spread = days.select(F.explode(F.sequence(F.lit(0), F.lit(27))).alias("ago"), F.col("access_date").alias("day"), "readers")
    union = spread.groupBy(F.date_add("day", F.col("ago")).alias("access_date")).agg(
        F.theta_union_agg(F.when(F.col("ago") < 7, F.col("readers")), SKETCH_BITS).alias("week"),
        F.theta_union_agg("readers", SKETCH_BITS).alias("month"))
    return so_far.join(union, "access_date").select(
        "access_date", F.theta_sketch_estimate("week").alias("readers_7"), F.theta_sketch_estimate("month").alias("readers_28"),
        F.theta_sketch_estimate(F.theta_difference("week", "registered")).alias("unregistered_7"))


def rolling_active_readers(spark: SparkSession, data_dir: str, day: str | None = None, store_dir: str | None = None) -> DataFrame:
    """Add one ``day`` of the access log (default: all) to the stored summaries and return every day's active readers."""
    rows = _known_readers(read_table(spark, data_dir, "news_access"), day)
    store = store_dir or scratch_dir(spark, "reader-sketches")
    return active_readers(write_report(spark, daily_reader_sketches(rows), store, "reader_sketches", day))


# ---------------------------------------------------------------- profiles
def reader_days(access: DataFrame) -> DataFrame:
    """One row for each reader and day: whether they registered, and their views by section."""
    by_section = access.groupBy("access_date", "userid", "section").agg(
        F.count_if(F.col("action") == VIEW).alias("views"), F.max(F.coalesce(F.col("action") == REGISTER, F.lit(False))).alias("registered"))
    return by_section.groupBy("access_date", "userid").agg(
        F.max("registered").alias("registered"), F.sum("views").alias("views"),
        F.collect_list(F.when(F.col("section").isNotNull() & (F.col("views") > 0), F.struct("section", "views"))).alias("sections"))


def profiles_from(days: DataFrame) -> DataFrame:
    """One profile for each reader from their stored days."""
    days = days.withColumn("day", F.col("access_date").cast("date"))
    profiles = days.groupBy("userid").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").alias("active_days"),
        F.min(F.when(F.col("registered"), F.col("day"))).alias("registered_on"), F.sum("views").alias("views"))
    favourites = (days.select("userid", F.inline("sections").alias("section", "n")).groupBy("userid", "section").agg(F.sum("n").alias("n"))
                  .groupBy("userid").agg(F.min(F.struct(-F.col("n"), F.col("section")))["section"].alias("top_section")))
    return profiles.join(favourites, "userid", "left")


def reader_profiles(spark: SparkSession, data_dir: str, day: str | None = None, store_dir: str | None = None) -> DataFrame:
    """Load one ``day`` of the access log (default: all) and return the profiles, stored as a new version."""
    rows = _known_readers(read_table(spark, data_dir, "news_access"), day)
    store = store_dir or scratch_dir(spark, "reader-profiles")
    profiles = profiles_from(write_report(spark, reader_days(rows), store, "reader_days", day))
    version = f"{store}/profiles/version={time.time_ns()}"
    profiles.write.parquet(version)
    return spark.read.schema(profiles.schema).parquet(version)


READER_PROFILES_SQL = """
WITH known AS (
  SELECT *, try_cast(access_date AS DATE) AS day FROM news_access
  WHERE userid IS NOT NULL AND regexp_full_match(access_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(access_date AS DATE) IS NOT NULL),
sections AS (SELECT userid, section, count(*) AS n FROM known WHERE action = 'view' AND section IS NOT NULL GROUP BY ALL),
favourites AS (
  SELECT userid, section AS top_section FROM sections QUALIFY row_number() OVER (PARTITION BY userid ORDER BY n DESC, section) = 1)
SELECT userid, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS active_days,
       min(day) FILTER (action = 'register') AS registered_on, count(*) FILTER (action = 'view') AS views, any_value(top_section) AS top_section
FROM known LEFT JOIN favourites USING (userid) GROUP BY userid
"""
