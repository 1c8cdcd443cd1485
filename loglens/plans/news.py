"""News-site access report: page PV and UV, registration and bounce rates,
section PV, daily UV and related views of the ``news_access`` table.

Every metric groups by ``access_date`` (the day a row was filed under, never the
clock time), and ``day`` is an optional filter, so one run can backfill every
day and a nightly run is the same job with ``day`` set. Results are written to
a report store partitioned by day; the latest run of a day is the one that counts.

The ``*_SQL`` constants state each result in plain SQL over the raw table and
are used by the tests as an independent statement of each result.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from loglens.functions.dates import previous_day, utc_day_of_timestamp
from loglens.functions.numeric import rounded_ratio
from loglens.operators.partitioning import materialized, persisted
from loglens.operators.relational import count_distinct_by_key, sorted_list_with_repeats
from loglens.session import scratch_dir
from loglens.sources.files import folder_key, plain_key
from loglens.sources.tables import read_table

VIEW = "view"
REGISTER = "register"


def _day_filter(df: DataFrame, day: str | Column | None) -> DataFrame:
    if day is None:
        return df
    value = day if isinstance(day, Column) else F.lit(str(day))
    return df.where(F.col("access_date") == value)


def _views(df: DataFrame) -> DataFrame:
    return df.where(F.col("action") == VIEW)


# ---------------------------------------------------------------- transforms
def page_pv(access: DataFrame, day: str | Column | None = None) -> DataFrame:
    """View rows per (day, page), repeats and anonymous users included."""
    return (_views(_day_filter(access, day))
            .groupBy("access_date", "pageid").agg(F.count(F.lit(1)).alias("pv")))


def page_uv(access: DataFrame, day: str | Column | None = None) -> DataFrame:
    """Distinct viewers per (day, page); all anonymous viewers together count as one."""
    views = _views(_day_filter(access, day))
    return count_distinct_by_key(views, ["access_date", "pageid"], "userid", "uv",
                                 count_null=True)


def registration_rate(access: DataFrame, day: str | Column | None = None) -> DataFrame:
    """Registrations divided by anonymous views, per day; may exceed 1."""
    counts = _day_filter(access, day).groupBy("access_date").agg(
        F.count_if(F.col("action") == REGISTER).alias("registrations"),
        F.count_if((F.col("action") == VIEW) & F.col("userid").isNull()).alias("anonymous_views"),
    )
    return counts.withColumn("rate", rounded_ratio(F.col("registrations"),
                                                   F.col("anonymous_views")))


def bounce_rate(access: DataFrame, day: str | Column | None = None) -> DataFrame:
    """Known users with exactly one view, divided by all views of known users, per day.

    The denominator is views, not users. Two aggregations, no join: the first
    counts known-user views per (day, user); anonymous rows collapse into one
    (day, null) group that only keeps the day present.
    """
    known_view = (F.col("action") == VIEW) & F.col("userid").isNotNull()
    per_user = (_day_filter(access, day)
                .groupBy("access_date", "userid").agg(F.count_if(known_view).alias("n")))
    per_day = per_user.groupBy("access_date").agg(
        F.count_if(F.col("userid").isNotNull() & (F.col("n") == 1)).alias("bounced_users"),
        F.sum("n").cast("bigint").alias("known_views"),
    )
    return per_day.withColumn("rate", rounded_ratio(F.col("bounced_users"),
                                                    F.col("known_views")))


def section_pv(access: DataFrame, day: str | Column | None = None) -> DataFrame:
    """View rows per (day, section); sections as written, null is its own group."""
    return (_views(_day_filter(access, day))
            .groupBy("access_date", "section").agg(F.count(F.lit(1)).alias("pv")))


def daily_uv(access: DataFrame) -> DataFrame:
    """Distinct known users per day, any action; anonymous rows are ignored."""
    return count_distinct_by_key(access, ["access_date"], "userid", "uv")


def approx_page_uv(access: DataFrame, size: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct known viewers per (day, page), within about 1%.

    Sketches merge map-side: a page with very many viewers costs a buffer of fixed
    size, and one with few a short list.
    """
    return (_views(access).groupBy("access_date", "pageid")
            .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("userid", F.lit(size))), F.lit(0)).cast("bigint").alias("uv_estimate")))


def section_day_grid(access: DataFrame, work_dir: str | None = None) -> DataFrame:
    """View counts for every (day, section) pair, 0 where a section had no views.

    One aggregation per (day, section) feeds all three parts: the distinct days,
    the distinct sections (two small dimension lists whose product is the
    grid) and the counts left-joined onto the grid. The aggregate is small and
    is written once, so the table is scanned once.
    """
    counts = materialized(access.groupBy("access_date", "section").agg(
        F.count_if(F.col("action") == VIEW).alias("pv")), "section-day-counts", work_dir)
    days = counts.select("access_date").distinct()
    sections = counts.where(F.col("section").isNotNull()).select("section").distinct()
    grid = days.crossJoin(sections)
    found = counts.where(F.col("section").isNotNull())
    return (grid.join(found, ["access_date", "section"], "left")
            .select("access_date", "section", F.coalesce("pv", F.lit(0)).cast("bigint").alias("pv")))


def pages_per_user(access: DataFrame) -> DataFrame:
    """Every page each known user viewed, repeats kept, ascending, one list per user."""
    views = _views(access).where(F.col("userid").isNotNull())
    return sorted_list_with_repeats(views, "userid", "pageid", "pageids")


def late_filed_access_share(access: DataFrame) -> DataFrame:
    """Per filing day: rows, rows whose access time falls on another UTC day
    (late arrivals filed under the next day, or early ones), and their share."""
    other_day = (F.date_format(utc_day_of_timestamp(F.col("access_time")), "yyyy-MM-dd")
                 != F.col("access_date"))
    counts = access.groupBy("access_date").agg(
        F.count(F.lit(1)).alias("filed_rows"),
        F.count_if(other_day).alias("other_day_rows"))
    return counts.withColumn("other_day_share",
                             rounded_ratio(F.col("other_day_rows"), F.col("filed_rows"), 4))


def hourly_page_views(access: DataFrame) -> DataFrame:
    """View rows per clock hour of ``access_time`` (UTC, epoch-aligned) and page."""
    return (_views(access).groupBy(F.window("access_time", "1 hour"), "pageid")
            .agg(F.count(F.lit(1)).alias("pv"))
            .select(F.col("window.start").alias("hour_start"), "pageid", "pv"))


# ---------------------------------------------------------------- report store
def write_report(spark: SparkSession, df: DataFrame, store_dir: str, name: str,
                 day: str | None = None) -> DataFrame:
    """Add a run of a report to the store and return the report as it now stands.

    ``day`` says that the run covers this day only; without it the run covers every
    day. Each day shows the rows of the latest run that covers it, so a rerun leaves no
    rows of an earlier one, not even for days that have none any more. Rows are
    partitioned by day; a row without one marks which days the run covers.
    """
    path, run = f"{store_dir.rstrip('/')}/{name}", F.lit(time.time_ns())
    rows = df.hint("rebalance").withColumns({"access_date": folder_key("access_date"), "run": run, "covers": F.lit(None).cast("string")})
    mark = spark.range(1).select(run.alias("run"), F.lit(EVERY_DAY if day is None else day).alias("covers"))
    (rows.unionByName(mark, allowMissingColumns=True).write.mode("append")
     .partitionBy("access_date").parquet(path))
    return read_report(spark, store_dir, name, df.schema)


EVERY_DAY = "*"


def read_report(spark: SparkSession, store_dir: str, name: str, schema: StructType) -> DataFrame:
    """The current rows of a report in the store; see :func:`write_report`."""
    stored = StructType([*schema.fields, StructField("run", LongType()), StructField("covers", StringType())])
    rows = spark.read.schema(stored).parquet(f"{store_dir.rstrip('/')}/{name}").withColumn("access_date", plain_key("access_date"))
    marks = rows.where("access_date IS NULL AND covers IS NOT NULL").select("run", "covers")
    whole = marks.where(F.col("covers") == EVERY_DAY).agg(F.coalesce(F.max("run"), F.lit(0))).scalar()
    own = marks.groupBy(F.col("covers").alias("day")).agg(F.max("run").alias("day_run"))
    return (rows.where("covers IS NULL").join(own, F.col("access_date") == F.col("day"), "left")
            .where(F.col("run") == F.greatest(whole, F.coalesce("day_run", F.lit(0))))
            .select(*schema.names))


def _report_job(spark: SparkSession, data_dir: str, name: str, build, order: list[Column],
                day: str | None, store_dir: str | None) -> DataFrame:
    access = read_table(spark, data_dir, "news_access")
    store = store_dir or scratch_dir(spark, "news-reports")
    back = write_report(spark, build(access, day), store, name, day)
    back = back if day is None else back.where(F.col("access_date") == day)
    return back.orderBy(*order)


def page_pv_job(spark: SparkSession, data_dir: str, day: str | None = None,
                store_dir: str | None = None) -> DataFrame:
    """Page PV, written to the report store; highest first within each day."""
    return _report_job(spark, data_dir, "page_pv", page_pv,
                       [F.col("access_date"), F.col("pv").desc(), F.col("pageid")],
                       day, store_dir)


def page_uv_job(spark: SparkSession, data_dir: str, day: str | None = None,
                store_dir: str | None = None) -> DataFrame:
    """Page UV, written to the report store; highest first within each day."""
    return _report_job(spark, data_dir, "page_uv", page_uv,
                       [F.col("access_date"), F.col("uv").desc(), F.col("pageid")],
                       day, store_dir)


def registration_rate_job(spark: SparkSession, data_dir: str, day: str | None = None,
                          store_dir: str | None = None) -> DataFrame:
    """Registration rate per day, written to the report store."""
    return _report_job(spark, data_dir, "registration_rate", registration_rate,
                       [F.col("access_date")], day, store_dir)


def bounce_rate_job(spark: SparkSession, data_dir: str, day: str | None = None,
                    store_dir: str | None = None) -> DataFrame:
    """Bounce rate per day, written to the report store."""
    return _report_job(spark, data_dir, "bounce_rate", bounce_rate,
                       [F.col("access_date")], day, store_dir)


def section_pv_job(spark: SparkSession, data_dir: str, day: str | None = None,
                   store_dir: str | None = None) -> DataFrame:
    """Section PV, written to the report store; highest first within each day."""
    return _report_job(spark, data_dir, "section_pv", section_pv,
                       [F.col("access_date"), F.col("pv").desc(),
                        F.col("section").asc_nulls_last()], day, store_dir)


REPORTS = {
    "page_pv": page_pv,
    "page_uv": page_uv,
    "registration_rate": registration_rate,
    "bounce_rate": bounce_rate,
    "section_pv": section_pv,
}


def news_daily_report(spark: SparkSession, data_dir: str,
                      run_date: str | dt.date | None = "2026-03-15", day: str | None = None,
                      store_dir: str | None = None) -> DataFrame:
    """The nightly report: all five metrics of one day, written to the report store.

    The day is ``day``, or else the one before ``run_date`` (``None`` means today). Its
    rows are persisted once and shared by the metrics, so the table is scanned once.
    Returns a row for each metric and item: pages and sections have a count, and the two
    rates have no item. To rebuild every day, run the metrics' own jobs without a day.
    """
    if day is None:
        last = dt.date.today() if run_date is None else dt.date.fromisoformat(str(run_date))
        day = (last - dt.timedelta(days=1)).isoformat()
    access = persisted(_day_filter(read_table(spark, data_dir, "news_access"), day).select(
        "access_date", "userid", "pageid", "section", "action"))
    store = store_dir or scratch_dir(spark, "news-reports")
    items = {"page_pv": ("pageid", "pv"), "page_uv": ("pageid", "uv"), "section_pv": ("section", "pv")}
    out = None
    try:
        for name, build in REPORTS.items():
            item, value = items.get(name, (None, "rate"))
            part = write_report(spark, build(access), store, name, day).where(F.col("access_date") == day).select(
                "access_date", F.lit(name).alias("metric"),
                (F.col(item) if item else F.lit(None)).cast("string").alias("item"),
                F.col(value).cast("decimal(20,2)").alias("value"))
            out = part if out is None else out.unionByName(part)
    finally:
        access.unpersist()
    return out


def previous_day_page_pv(spark: SparkSession, data_dir: str,
                         run_date: str | dt.date | None = "2026-03-15") -> DataFrame:
    """Page PV for the day before ``run_date`` (``None`` means today)."""
    access = read_table(spark, data_dir, "news_access")
    return (page_pv(access, previous_day(run_date))
            .orderBy(F.col("pv").desc(), F.col("pageid")))


def daily_uv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct known users per day."""
    return daily_uv(read_table(spark, data_dir, "news_access"))


def approx_page_uv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct known viewers per (day, page)."""
    return approx_page_uv(read_table(spark, data_dir, "news_access"))


def section_day_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """View counts for every (day, section) pair, zeros included."""
    return section_day_grid(read_table(spark, data_dir, "news_access"))


def pages_per_user_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All viewed pages of each known user as one sorted list."""
    return pages_per_user(read_table(spark, data_dir, "news_access"))


def late_filed_access_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per filing day, the share of rows whose access time is on another day."""
    return late_filed_access_share(read_table(spark, data_dir, "news_access"))


def hourly_page_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """View rows per UTC clock hour and page."""
    return hourly_page_views(read_table(spark, data_dir, "news_access"))


# ---------------------------------------------------------------- result SQL (DuckDB)
PAGE_PV_SQL = """
SELECT access_date, pageid, count(*)::BIGINT AS pv
FROM news_access WHERE action = 'view'
GROUP BY access_date, pageid
ORDER BY access_date, pv DESC, pageid
"""

PAGE_UV_SQL = """
SELECT access_date, pageid,
       (count(DISTINCT userid) + max(CASE WHEN userid IS NULL THEN 1 ELSE 0 END))::BIGINT AS uv
FROM news_access WHERE action = 'view'
GROUP BY access_date, pageid
ORDER BY access_date, uv DESC, pageid
"""

REGISTRATION_RATE_SQL = """
SELECT access_date, registrations, anonymous_views,
       CASE WHEN anonymous_views = 0 THEN NULL
            ELSE (((200 * registrations + anonymous_views) // (2 * anonymous_views)) / 100.0)
       END::DECIMAL(20,2) AS rate
FROM (SELECT access_date,
             count(*) FILTER (WHERE action = 'register')::BIGINT AS registrations,
             count(*) FILTER (WHERE action = 'view' AND userid IS NULL)::BIGINT AS anonymous_views
      FROM news_access GROUP BY access_date)
"""

BOUNCE_RATE_SQL = """
WITH per_user AS (
  SELECT access_date, userid,
         count(*) FILTER (WHERE action = 'view' AND userid IS NOT NULL) AS n
  FROM news_access GROUP BY access_date, userid)
SELECT access_date, bounced_users, known_views,
       CASE WHEN known_views = 0 THEN NULL
            ELSE (((200 * bounced_users + known_views) // (2 * known_views)) / 100.0)
       END::DECIMAL(20,2) AS rate
FROM (SELECT access_date,
             count(*) FILTER (WHERE userid IS NOT NULL AND n = 1)::BIGINT AS bounced_users,
             sum(n)::BIGINT AS known_views
      FROM per_user GROUP BY access_date)
"""

SECTION_PV_SQL = """
SELECT access_date, section, count(*)::BIGINT AS pv
FROM news_access WHERE action = 'view'
GROUP BY access_date, section
ORDER BY access_date, pv DESC, section NULLS LAST
"""

DAILY_UV_SQL = """
SELECT access_date, count(DISTINCT userid)::BIGINT AS uv
FROM news_access GROUP BY access_date
"""

SECTION_DAY_GRID_SQL = """
WITH days AS (SELECT DISTINCT access_date FROM news_access),
     sections AS (SELECT DISTINCT section FROM news_access WHERE section IS NOT NULL),
     counts AS (SELECT access_date, section, count(*) AS pv FROM news_access
                WHERE action = 'view' AND section IS NOT NULL GROUP BY ALL)
SELECT d.access_date, s.section, coalesce(c.pv, 0)::BIGINT AS pv
FROM days d CROSS JOIN sections s
LEFT JOIN counts c ON c.access_date = d.access_date AND c.section = s.section
"""

PAGES_PER_USER_SQL = """
SELECT userid, list(pageid ORDER BY pageid) AS pageids
FROM news_access WHERE action = 'view' AND userid IS NOT NULL
GROUP BY userid
"""

PREVIOUS_DAY_PAGE_PV_SQL = """
SELECT access_date, pageid, count(*)::BIGINT AS pv
FROM news_access
WHERE action = 'view' AND access_date = strftime(DATE '2026-03-15' - INTERVAL 1 DAY, '%Y-%m-%d')
GROUP BY access_date, pageid
ORDER BY pv DESC, pageid
"""

LATE_FILED_ACCESS_SHARE_SQL = """
SELECT access_date, filed_rows, other_day_rows,
       CASE WHEN filed_rows = 0 THEN NULL
            ELSE (((20000 * other_day_rows + filed_rows) // (2 * filed_rows)) / 10000.0)
       END::DECIMAL(20,4) AS other_day_share
FROM (SELECT access_date, count(*)::BIGINT AS filed_rows,
             count(*) FILTER (WHERE strftime(timezone('UTC', access_time), '%Y-%m-%d')
                                    <> access_date)::BIGINT AS other_day_rows
      FROM news_access GROUP BY access_date)
"""

HOURLY_PAGE_VIEWS_SQL = """
SELECT date_trunc('hour', timezone('UTC', access_time)) AS hour_start, pageid,
       count(*)::BIGINT AS pv
FROM news_access WHERE action = 'view'
GROUP BY ALL
"""

NEWS_DAILY_REPORT_SQL = """
WITH d AS (SELECT * FROM news_access WHERE access_date = '2026-03-14'),
v AS (SELECT * FROM d WHERE action = 'view'),
known AS (SELECT userid, count(*) AS n FROM v WHERE userid IS NOT NULL GROUP BY userid),
m AS (
  SELECT 'page_pv' AS metric, pageid::VARCHAR AS item, count(*)::DECIMAL(20,2) AS value FROM v GROUP BY pageid
  UNION ALL SELECT 'page_uv', pageid::VARCHAR, (count(DISTINCT userid)
    + max(CASE WHEN userid IS NULL THEN 1 ELSE 0 END))::DECIMAL(20,2) FROM v GROUP BY pageid
  UNION ALL SELECT 'section_pv', section, count(*)::DECIMAL(20,2) FROM v GROUP BY section
  UNION ALL SELECT 'registration_rate', NULL, (floor((200 * (SELECT count(*) FROM d WHERE action = 'register')
    + count(*)) / (2 * nullif(count(*), 0))) / 100)::DECIMAL(20,2) FROM v WHERE userid IS NULL
  UNION ALL SELECT 'bounce_rate', NULL, (floor((200 * count(*) FILTER (WHERE n = 1) + sum(n))
    / (2 * nullif(sum(n), 0))) / 100)::DECIMAL(20,2) FROM known)
SELECT '2026-03-14' AS access_date, metric, item, value FROM m
"""
