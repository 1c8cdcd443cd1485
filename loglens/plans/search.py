"""Search-log jobs: daily keyword UV, the daily top-keyword table, user-days and
a prize draw among searching users.

All of them start from :func:`loglens.plans.records.parse_search_log`, which
drops malformed lines and keeps fields exactly as written (case-sensitive, no
trimming).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.operators.ranking import top_n_per_group, with_group_total
from loglens.operators.relational import allow_list_filter, count_distinct_by_key
from loglens.operators.sampling import sample_n
from loglens.plans.records import parse_search_log, quarantine, search_records
from loglens.session import scratch_dir
from loglens.sources.catalog import save_table, table_scan
from loglens.sources.tables import read_table

# Allow-lists of the daily top-keyword report: cities, platforms and app versions.
DEFAULT_FILTERS: dict[str, tuple[str, ...]] = {
    "city": ("quian", "venbexko"),
    "platform": ("android",),
    "version": ("1.0", "1.2", "1.5", "2.0"),
}


def top_keywords_order() -> list:
    """Output order of the daily top-keyword table."""
    return [F.col("day_total").desc(), F.col("search_date"), F.col("uv").desc(),
            F.col("keyword")]


def keyword_uv(searches: DataFrame) -> DataFrame:
    """Exact distinct users per (day, keyword); repeated searches count once."""
    return count_distinct_by_key(searches, ["search_date", "keyword"], "user", "uv")


def daily_top_keywords(searches: DataFrame,
                       filters: Mapping[str, Sequence[str]] | None = None,
                       n: int = 3) -> DataFrame:
    """Each day's ``n`` keywords with the most distinct users, after allow-list filters.

    ``day_total`` is the sum of the returned UVs of that day. Ties go to the
    smaller keyword (code-point order). An empty allow-list allows every value.
    """
    kept = allow_list_filter(searches, DEFAULT_FILTERS if filters is None else filters)
    uv = keyword_uv(kept)
    top = top_n_per_group(uv, ["search_date"], [F.col("uv").desc(), F.col("keyword")], n)
    return with_group_total(top, ["search_date"], "uv", "day_total").select(
        "search_date", "keyword", "uv", F.col("day_total").cast("bigint").alias("day_total"))


def keyword_trend(searches: DataFrame) -> DataFrame:
    """Per day and keyword: distinct users, the same on the day before (0 if
    none) and the change.

    One pass: after the distinct count there is one row per (day, keyword), and
    ``lag`` over each keyword's days finds the previous row, which counts only
    when it is exactly the day before. Even the busiest keyword's window holds
    one row per day.
    """
    uv = keyword_uv(searches)
    by_day = Window.partitionBy("keyword").orderBy("search_date")
    prev = F.when(F.lag("search_date").over(by_day) == F.date_sub("search_date", 1),
                  F.lag("uv").over(by_day)).otherwise(F.lit(0)).cast("bigint")
    return uv.select("search_date", "keyword", "uv", prev.alias("prev_uv")).withColumn(
        "change", F.col("uv") - F.col("prev_uv"))


def daily_top_keywords_job(spark: SparkSession, data_dir: str,
                           filters: Mapping[str, Sequence[str]] | None = None, n: int = 3,
                           table: str = "daily_top_keywords") -> DataFrame:
    """Build the daily top-keyword table, replacing any previous one, and read it back."""
    result = daily_top_keywords(search_records(spark, data_dir), filters, n)
    save_table(result, table, scratch_dir(spark, f"table-{table}"))
    return table_scan(spark, table).orderBy(*top_keywords_order())


def keyword_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day change of distinct searching users per keyword."""
    return keyword_trend(search_records(spark, data_dir))


def daily_keyword_uv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct searching users per (day, keyword) over the whole log."""
    return keyword_uv(search_records(spark, data_dir))


def approx_daily_keyword_uv_job(spark: SparkSession, data_dir: str,
                                size: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct searching users per (day, keyword), within about 1%.

    A sketch of few users is a short list, so small groups stay small in the shuffle."""
    return (search_records(spark, data_dir).groupBy("search_date", "keyword")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user", F.lit(size))).alias("uv_estimate")))


def distinct_user_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (day, user) pairs; their number is the total of daily searching users."""
    return search_records(spark, data_dir).select("search_date", "user").distinct()


def lottery_winners_job(spark: SparkSession, data_dir: str, n: int = 3,
                        seed: int = 7) -> DataFrame:
    """``n`` different searching users drawn at random, each user equally likely."""
    users = search_records(spark, data_dir).select("user").distinct()
    return sample_n(users, n, seed)


def parse_search_log_job(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Typed search records; malformed lines are written aside with their text and counted."""
    parsed = parse_search_log(read_table(spark, data_dir, "search_log"))
    return quarantine(spark, parsed, out_dir or scratch_dir(spark, "search-log")).valid


# ---------------------------------------------------------------- result SQL (DuckDB)
# Valid search lines, shared by the statements below.
VALID_SEARCHES_SQL = """
WITH f AS (SELECT string_split(line, chr(9)) AS p FROM search_log),
valid AS (
  SELECT CAST(p[1] AS DATE) AS search_date, p[2] AS "user", p[3] AS keyword,
         p[4] AS city, p[5] AS platform, p[6] AS version
  FROM f
  WHERE len(p) = 6 AND regexp_full_match(p[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_cast(p[1] AS DATE) IS NOT NULL AND p[2] <> '' AND p[3] <> '')
"""

DAILY_KEYWORD_UV_SQL = VALID_SEARCHES_SQL + """
SELECT search_date, keyword, count(DISTINCT "user")::BIGINT AS uv
FROM valid GROUP BY search_date, keyword
"""

DISTINCT_USER_DAYS_SQL = VALID_SEARCHES_SQL + """
SELECT DISTINCT search_date, "user" FROM valid
"""

PARSE_SEARCH_LOG_SQL = VALID_SEARCHES_SQL + """
SELECT * FROM valid
"""

DAILY_TOP_KEYWORDS_SQL = VALID_SEARCHES_SQL + """
, uv AS (
  SELECT search_date, keyword, count(DISTINCT "user")::BIGINT AS uv FROM valid
  WHERE city IN ('quian', 'venbexko') AND platform IN ('android')
    AND version IN ('1.0', '1.2', '1.5', '2.0')
  GROUP BY search_date, keyword),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY search_date ORDER BY uv DESC, keyword) AS rn
  FROM uv)
SELECT search_date, keyword, uv,
       (sum(uv) OVER (PARTITION BY search_date))::BIGINT AS day_total
FROM ranked WHERE rn <= 3
ORDER BY day_total DESC, search_date, uv DESC, keyword
"""

KEYWORD_TREND_SQL = VALID_SEARCHES_SQL + """
, uv AS (SELECT search_date, keyword, count(DISTINCT "user")::BIGINT AS uv
         FROM valid GROUP BY ALL)
SELECT t.search_date, t.keyword, t.uv, coalesce(y.uv, 0)::BIGINT AS prev_uv,
       (t.uv - coalesce(y.uv, 0))::BIGINT AS change
FROM uv t LEFT JOIN uv y ON y.search_date = t.search_date - INTERVAL 1 DAY
                        AND y.keyword = t.keyword
"""
