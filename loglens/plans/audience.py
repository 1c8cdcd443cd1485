"""How readers move, return, register and buy, and who searches for what.

All jobs first reduce the logs to one row for each user and day (or pair of pages), so
what is shuffled for the later steps grows with users and not with clicks.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.parsing import iso_date
from loglens.plans.news import REGISTER, VIEW
from loglens.plans.records import purchase_records, search_records
from loglens.sources.tables import read_table


def next_page_flow(access: DataFrame) -> DataFrame:
    """How often each page is followed by each other one within a user's day.

    ``to_pageid`` is null for the last view of a day; ``share`` is the part of all views
    of ``from_pageid``. Repeated rows are one view.
    """
    views = access.where((F.col("action") == VIEW) & F.col("userid").isNotNull()).select(
        "access_date", "userid", "access_time", "pageid").distinct()
    day = Window.partitionBy("userid", "access_date").orderBy("access_time", "pageid")
    pairs = (views.select(F.col("pageid").alias("from_pageid"), F.lead("pageid").over(day).alias("to_pageid"))
             .groupBy("from_pageid", "to_pageid").agg(F.count(F.lit(1)).alias("n")))
    return pairs.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("from_pageid")))


def visitor_retention(access: DataFrame) -> DataFrame:
    """Of the users first seen on ``cohort_date``, how many were there ``day_no`` days later."""
    days = (access.where(F.col("userid").isNotNull())
            .select("userid", iso_date(F.col("access_date")).alias("day"))
            .where(F.col("day").isNotNull()).distinct())
    first = F.min("day").over(Window.partitionBy("userid"))
    counts = (days.withColumn("cohort_date", first)
              .groupBy("cohort_date", F.date_diff("day", "cohort_date").alias("day_no"))
              .agg(F.count(F.lit(1)).alias("users")))
    at_start = F.max(F.when(F.col("day_no") == 0, F.col("users")))
    return counts.withColumn("cohort_users", at_start.over(Window.partitionBy("cohort_date")))


def registration_revenue(access: DataFrame, purchases: DataFrame) -> DataFrame:
    """For each day, its new registrations, how many of those users bought since, and the amount.

    Purchases are added up by user and day before the join, so a user with very many of
    them is a short list of days.
    """
    registered = (access.where((F.col("action") == REGISTER) & F.col("userid").isNotNull())
                  .select(F.col("userid").alias("user_id"), iso_date(F.col("access_date")).alias("day"))
                  .groupBy("user_id").agg(F.min("day").alias("registered_on"))
                  .where(F.col("registered_on").isNotNull()))
    spent = purchases.groupBy("user_id", "sale_date").agg(F.sum("amount").alias("amount"))
    since = F.when(F.col("sale_date") >= F.col("registered_on"), F.col("amount"))
    users = (registered.join(spent, "user_id", "left")
             .groupBy("user_id", "registered_on").agg(F.sum(since).alias("amount")))
    return users.groupBy("registered_on").agg(
        F.count(F.lit(1)).alias("registered"), F.count("amount").alias("buyers"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(18,2)").alias("amount"))


AUDIENCE = ("city", "platform", "version")


def search_audience_breakdown(records: DataFrame) -> DataFrame:
    """Searches and distinct users by day, city, platform and version, with all subtotals.

    Null in one of the three means all its values. A user counts in the row where a group
    first has them, so distinct users are added up like searches, and subtotals are made from
    the day's groups and not from its users.
    """
    def first(kept: tuple[str, ...]) -> str:
        return "_".join(["first", *kept])

    per_user = records.groupBy("search_date", *AUDIENCE, "user").agg(F.count(F.lit(1)).alias("n"))
    sets, marked = [AUDIENCE], per_user.withColumn(first(AUDIENCE), F.lit(True))
    for i in range(len(AUDIENCE)):
        order = AUDIENCE[i:] + AUDIENCE[:i]  # one sort serves the groups by each of its beginnings
        day = Window.partitionBy("search_date", "user").orderBy(*order)
        is_first, new = F.row_number().over(day) == 1, {}
        for k, column in enumerate(order):
            new[order[:k]] = is_first
            is_first = is_first | ~F.lag(column).over(day).eqNullSafe(F.col(column))  # of plain columns, so that sorted rows hold no copies
        new = {kept: mark for kept, mark in new.items() if kept not in sets}
        marked = marked.select("*", *[mark.alias(first(kept)) for kept, mark in new.items()])
        sets += new
    groups = marked.groupBy("search_date", *AUDIENCE).agg(
        F.sum("n").alias("n"), *[F.count(F.when(F.col(first(kept)), F.col("user"))).alias(first(kept)) for kept in sets])
    users = F.coalesce(*[F.when(reduce(and_, [F.grouping(c) == int(c not in kept) for c in AUDIENCE]), F.sum(first(kept))) for kept in sets])
    return (groups.groupingSets([["search_date", *kept] for kept in sets], "search_date", *AUDIENCE)
            .agg(F.sum("n").alias("searches"), users.alias("users")))


# ---------------------------------------------------------------- jobs
def next_page_flow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where readers go from each page."""
    return next_page_flow(read_table(spark, data_dir, "news_access"))


def visitor_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of a day's new users come back on each later day."""
    return visitor_retention(read_table(spark, data_dir, "news_access"))


def registration_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What newly registered readers spend from their registration on."""
    return registration_revenue(read_table(spark, data_dir, "news_access"), purchase_records(spark, data_dir))


def search_audience_breakdown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches and searching users of each day by audience, with subtotals."""
    return search_audience_breakdown(search_records(spark, data_dir))


# ---------------------------------------------------------------- result SQL (DuckDB)
NEXT_PAGE_FLOW_SQL = """
WITH views AS (
  SELECT DISTINCT access_date, userid, access_time, pageid FROM news_access
  WHERE action = 'view' AND userid IS NOT NULL),
steps AS (
  SELECT pageid AS from_pageid, lead(pageid) OVER (
    PARTITION BY userid, access_date ORDER BY access_time NULLS FIRST, pageid NULLS FIRST) AS to_pageid
  FROM views),
pairs AS (SELECT from_pageid, to_pageid, count(*)::BIGINT AS n FROM steps GROUP BY ALL)
SELECT from_pageid, to_pageid, n, n / sum(n) OVER (PARTITION BY from_pageid) AS share FROM pairs
"""

REAL_DAY_SQL = """
CASE WHEN regexp_full_match(access_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(access_date AS DATE) END
"""

VISITOR_RETENTION_SQL = f"""
WITH days AS (SELECT DISTINCT userid, {REAL_DAY_SQL} AS day FROM news_access WHERE userid IS NOT NULL),
cohorts AS (SELECT userid, min(day) AS cohort_date FROM days WHERE day IS NOT NULL GROUP BY userid),
sizes AS (SELECT cohort_date, count(*)::BIGINT AS cohort_users FROM cohorts GROUP BY cohort_date)
SELECT cohort_date, (day - cohort_date)::INTEGER AS day_no, count(*)::BIGINT AS users, any_value(cohort_users) AS cohort_users
FROM days JOIN cohorts USING (userid) JOIN sizes USING (cohort_date) WHERE day IS NOT NULL
GROUP BY cohort_date, day
"""

REGISTRATION_REVENUE_SQL = f"""
WITH regs AS (
  SELECT userid, min({REAL_DAY_SQL}) AS registered_on FROM news_access
  WHERE action = 'register' AND userid IS NOT NULL GROUP BY userid),
fields AS (SELECT string_split(line, ',') AS p FROM purchase_log),
sales AS (
  SELECT try_cast(p[1] AS DATE) AS day, try_cast(p[2] AS DECIMAL(18,2)) AS amount, try_cast(p[3] AS BIGINT) AS userid
  FROM fields WHERE len(p) = 3 AND regexp_full_match(p[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    AND regexp_full_match(p[2], '[0-9]+([.][0-9]{{1,2}})?') AND regexp_full_match(p[3], '[0-9]+'))
SELECT registered_on, count(DISTINCT r.userid)::BIGINT AS registered, count(DISTINCT s.userid)::BIGINT AS buyers,
       coalesce(sum(s.amount), 0)::DECIMAL(18,2) AS amount
FROM regs r LEFT JOIN sales s ON r.userid = s.userid AND s.day >= r.registered_on
WHERE registered_on IS NOT NULL GROUP BY registered_on
"""

SEARCH_AUDIENCE_BREAKDOWN_SQL = """
WITH fields AS (SELECT string_split(line, chr(9)) AS p FROM search_log),
valid AS (
  SELECT try_cast(p[1] AS DATE) AS search_date, p[2] AS user_name, p[4] AS city, p[5] AS platform, p[6] AS version
  FROM fields WHERE len(p) = 6 AND regexp_full_match(p[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_cast(p[1] AS DATE) IS NOT NULL AND p[2] <> '' AND p[3] <> '')
SELECT search_date, city, platform, version, count(*)::BIGINT AS searches, count(DISTINCT user_name)::BIGINT AS users
FROM valid GROUP BY search_date, CUBE (city, platform, version)
"""
