"""Batch jobs over stored message-bus records (``topic_records``).

A message is identified by ``(topic, kafka_partition, msg_offset)``; replays
are identical copies and count once. Payloads are space-separated fields
(see :func:`loglens.functions.text.payload_fields`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.text import all_non_empty, payload_fields
from loglens.operators.relational import blacklist_filter, lookup, within_periods
from loglens.plans.records import (MESSAGE_IDENTITY, ad_clicks, decode_messages, once_each,
                                   product_clicks, searches)
from loglens.sources.tables import read_table


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_records")


def decode_topic_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record (replays included) with its payload split into fields."""
    return decode_messages(_records(spark, data_dir)).drop("msg_value")


def dedupe_replayed_records_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per message identity (the batch form of the streaming dedupe)."""
    return once_each(_records(spark, data_dir))


def ad_clicks_with_blacklist_flag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid ad click with the blacklist rows of its user; unlisted users kept."""
    clicks = ad_clicks(_records(spark, data_dir)).select("kafka_partition", "msg_offset", "user")
    blacklist = read_table(spark, data_dir, "user_blacklist")
    joined = clicks.join(blacklist, clicks["user"] == blacklist["user_name"], "left")
    return joined.select("kafka_partition", "msg_offset", "user", "blocked", "listed_at")


def ad_click_blacklist_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch rerun of the ad-click blacklist filter over all stored clicks."""
    clicks = ad_clicks(_records(spark, data_dir))
    kept = blacklist_filter(clicks, read_table(spark, data_dir, "user_blacklist"), "user")
    return kept.select("kafka_partition", "msg_offset", "msg_time", "msg_value")


def click_revenue_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid product click enriched with the product's revenue (null when unknown)."""
    clicks = product_clicks(_records(spark, data_dir)).select(
        "kafka_partition", "msg_offset", "product", "category")
    revenue = read_table(spark, data_dir, "product_revenue")
    return lookup(clicks, revenue, "product", "product", ["revenue"])


def _with_next_slice(messages: DataFrame, minutes: int) -> DataFrame:
    """Each message in its own time slice of ``minutes`` and, with ``own`` false, in the next.

    All that happened up to ``minutes`` before a message is then in its slice, so windows
    over (user, slice) suffice and a very busy user is spread over many tasks.
    """
    at, length = F.unix_micros("msg_time"), F.lit(minutes * 60_000_000)
    return (messages.withColumn("at", at)
            .withColumn("own", F.explode(F.array(F.lit(True), F.lit(False))))
            .withColumn("slice", at - F.pmod(at, length) + F.when(F.col("own"), 0).otherwise(length)))


def search_to_click_conversion(records: DataFrame, minutes: int = 30) -> DataFrame:
    """Per keyword: searches, those that a product click of the same user followed, and the clicks.

    A click belongs to its user's latest search at most ``minutes`` before it; among
    searches at the same time, to the one with the smallest keyword, partition and offset.
    """
    search = ["keyword", "kafka_partition", "msg_offset"]
    both = searches(records).select("user", "msg_time", *search).unionByName(
        product_clicks(records).select("user", "msg_time"), allowMissingColumns=True)
    both = _with_next_slice(both, minutes).where("own OR keyword IS NOT NULL")
    # at equal times searches come first, the preferred one last of them
    so_far = (Window.partitionBy("user", "slice")
              .orderBy("at", F.col("keyword").desc_nulls_last(), F.col("kafka_partition").desc(), F.col("msg_offset").desc())
              .rowsBetween(Window.unboundedPreceding, 0))
    latest = F.last(F.when(F.col("keyword").isNotNull(), F.struct("at", *search)), ignorenulls=True).over(so_far)
    is_click = F.col("keyword").isNull()
    per_search = (both.withColumn("latest", latest)
                  .where(F.when(is_click, F.col("at") - F.col("latest.at") <= minutes * 60_000_000).otherwise(F.col("own")))
                  .select("latest.*", is_click.alias("is_click")).groupBy(*search)
                  .agg(F.count_if(~F.col("is_click")).alias("searches"), F.count_if("is_click").alias("clicks")))
    return per_search.groupBy("keyword").agg(
        F.sum("searches").alias("searches"), F.count_if(F.col("clicks") > 0).alias("clicked_searches"),
        F.sum("clicks").alias("clicks"))


def ad_click_blacklist_candidates(records: DataFrame, blacklist: DataFrame, min_clicks: int = 5,
                                  minutes: int = 60) -> DataFrame:
    """Users not blocked yet with ``min_clicks`` or more ad clicks within some span of ``minutes``:
    when they first reached that number, and their most clicks in such a span."""
    times = ad_clicks(records).groupBy("user", "msg_time").agg(F.count(F.lit(1)).alias("n"))
    span = Window.partitionBy("user", "slice").orderBy("at").rangeBetween(1 - minutes * 60_000_000, 0)
    counted = _with_next_slice(times, minutes).withColumn("clicks", F.sum("n").over(span)).where("own")
    found = counted.where(F.col("clicks") >= min_clicks).groupBy("user").agg(
        F.min("msg_time").alias("listed_at"), F.max("clicks").alias("peak_clicks"))
    return blacklist_filter(found, blacklist, "user").select(
        F.col("user").alias("user_name"), "listed_at", "peak_clicks")


def search_to_click_conversion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which searches lead to product clicks."""
    return search_to_click_conversion(_records(spark, data_dir))


def ad_click_blacklist_candidates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """New entries for the ad-click blacklist."""
    return ad_click_blacklist_candidates(_records(spark, data_dir), read_table(spark, data_dir, "user_blacklist"))


def _activity(records: DataFrame, deduplicate: bool) -> DataFrame:
    """Valid search and ad-click messages of one scan, with the acting user.

    Both topics carry two-field payloads: the user is the first field of a
    search and the second of an ad click.
    """
    both = records.where(F.col("topic").isin("searches", "ad_clicks"))
    valid = both.where(all_non_empty(payload_fields("msg_value"), 2))
    if deduplicate:
        valid = valid.select(*MESSAGE_IDENTITY, "msg_value").distinct()
    fields = payload_fields("msg_value")
    user = F.when(F.col("topic") == "searches", F.get(fields, 0)).otherwise(F.get(fields, 1))
    return valid.select("topic", user.alias("user"))


def users_in_search_and_ads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users who both searched and clicked an ad (a set intersection,
    computed in one scan and one aggregation per user)."""
    per_user = _activity(_records(spark, data_dir), deduplicate=False).groupBy("user").agg(
        F.max(F.col("topic") == "searches").alias("searched"),
        F.max(F.col("topic") == "ad_clicks").alias("clicked"))
    return per_user.where(F.col("searched") & F.col("clicked")).select("user")


def stream_users_union_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search and ad-click activity concatenated, one row per message, repeats kept."""
    return _activity(_records(spark, data_dir), deduplicate=True)


def blocked_periods(blacklist: DataFrame) -> DataFrame:
    """``user``, ``blocked_since`` and ``blocked_until`` (null while blocked) from dated blacklist rows.

    True wins over false at the same time, null changes nothing, and a further true doesn't
    start a new period.
    """
    changes = (blacklist.where(F.col("blocked").isNotNull()).groupBy(F.col("user_name").alias("user"), "listed_at")
               .agg(F.max("blocked").alias("blocked")))
    by_time = Window.partitionBy("user").orderBy("listed_at")
    turns = changes.where("user IS NOT NULL").withColumn("before", F.coalesce(F.lag("blocked").over(by_time), F.lit(False))).where("blocked <> before")
    return (turns.withColumn("blocked_until", F.lead("listed_at").over(by_time)).where("blocked")
            .select("user", F.col("listed_at").alias("blocked_since"), "blocked_until"))


def ad_clicks_while_blocked_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad clicks made while their user was blocked, with the start of that block."""
    clicks = ad_clicks(_records(spark, data_dir)).select("kafka_partition", "msg_offset", "msg_time", "user")
    periods = blocked_periods(read_table(spark, data_dir, "user_blacklist"))
    return within_periods(clicks, periods, "user", "msg_time", "blocked_since", "blocked_until").drop("blocked_until")


# ---------------------------------------------------------------- result SQL (DuckDB)
MESSAGES_SQL = """
WITH msgs AS (
  SELECT DISTINCT ON (topic, kafka_partition, msg_offset) *,
         string_split(rtrim(msg_value, ' '), ' ') AS fields
  FROM topic_records),
two AS (SELECT * FROM msgs WHERE len(fields) = 2 AND fields[1] <> '' AND fields[2] <> ''),
three AS (SELECT * FROM msgs
          WHERE len(fields) = 3 AND fields[1] <> '' AND fields[2] <> '' AND fields[3] <> '')
"""

DECODE_TOPIC_RECORDS_SQL = """
SELECT topic, kafka_partition, msg_offset, timezone('UTC', msg_time) AS msg_time, msg_key,
       string_split(rtrim(msg_value, ' '), ' ') AS fields
FROM topic_records
"""

DEDUPE_REPLAYED_RECORDS_SQL = """
SELECT DISTINCT topic, kafka_partition, msg_offset, timezone('UTC', msg_time) AS msg_time,
       msg_key, msg_value
FROM topic_records
"""

AD_CLICKS_WITH_BLACKLIST_FLAG_SQL = MESSAGES_SQL + """
SELECT c.kafka_partition, c.msg_offset, c.fields[2] AS "user", b.blocked,
       timezone('UTC', b.listed_at) AS listed_at
FROM two c LEFT JOIN user_blacklist b ON b.user_name = c.fields[2]
WHERE c.topic = 'ad_clicks'
"""

AD_CLICK_BLACKLIST_BACKFILL_SQL = MESSAGES_SQL + """
SELECT kafka_partition, msg_offset, timezone('UTC', msg_time) AS msg_time, msg_value FROM two
WHERE topic = 'ad_clicks'
  AND fields[2] NOT IN (SELECT user_name FROM user_blacklist WHERE blocked)
"""

STREAM_AD_CLICK_BLACKLIST_SQL = AD_CLICK_BLACKLIST_BACKFILL_SQL

CLICK_REVENUE_LOOKUP_SQL = MESSAGES_SQL + """
SELECT c.kafka_partition, c.msg_offset, c.fields[2] AS product, c.fields[3] AS category,
       p.revenue
FROM three c LEFT JOIN product_revenue p ON p.product = c.fields[2]
WHERE c.topic = 'product_clicks'
"""

USERS_IN_SEARCH_AND_ADS_SQL = MESSAGES_SQL + """
SELECT fields[1] AS "user" FROM two WHERE topic = 'searches'
INTERSECT
SELECT fields[2] AS "user" FROM two WHERE topic = 'ad_clicks'
"""

STREAM_USERS_UNION_SQL = MESSAGES_SQL + """
SELECT topic, fields[1] AS "user" FROM two WHERE topic = 'searches'
UNION ALL
SELECT topic, fields[2] AS "user" FROM two WHERE topic = 'ad_clicks'
"""

SEARCH_TO_CLICK_CONVERSION_SQL = """
WITH msgs AS (SELECT DISTINCT ON (topic, kafka_partition, msg_offset) * FROM topic_records),
fields AS (SELECT *, string_split(rtrim(msg_value, ' '), ' ') AS p FROM msgs),
s AS (SELECT p[1] AS who, p[2] AS keyword, msg_time, kafka_partition, msg_offset FROM fields
      WHERE topic = 'searches' AND len(p) = 2 AND p[1] <> '' AND p[2] <> ''),
c AS (SELECT p[1] AS who, msg_time, kafka_partition AS part, msg_offset AS pos FROM fields
      WHERE topic = 'product_clicks' AND len(p) = 3 AND p[1] <> '' AND p[2] <> '' AND p[3] <> ''),
pairs AS (
  SELECT s.*, row_number() OVER (PARTITION BY part, pos ORDER BY s.msg_time DESC, keyword, kafka_partition, msg_offset) AS nth
  FROM c JOIN s ON c.who = s.who AND s.msg_time <= c.msg_time AND s.msg_time >= c.msg_time - INTERVAL 30 MINUTE),
hits AS (SELECT kafka_partition, msg_offset, count(*) AS clicks FROM pairs WHERE nth = 1 GROUP BY ALL)
SELECT keyword, count(*)::BIGINT AS searches, count(clicks)::BIGINT AS clicked_searches,
       coalesce(sum(clicks), 0)::BIGINT AS clicks
FROM s LEFT JOIN hits USING (kafka_partition, msg_offset) GROUP BY keyword
"""

AD_CLICK_BLACKLIST_CANDIDATES_SQL = """
WITH msgs AS (SELECT DISTINCT ON (topic, kafka_partition, msg_offset) * FROM topic_records WHERE topic = 'ad_clicks'),
fields AS (SELECT msg_time, string_split(rtrim(msg_value, ' '), ' ') AS p FROM msgs),
c AS (SELECT p[2] AS user_name, msg_time FROM fields WHERE len(p) = 2 AND p[1] <> '' AND p[2] <> ''),
n AS (
  SELECT a.user_name, a.msg_time, (SELECT count(*) FROM c b WHERE b.user_name = a.user_name
    AND b.msg_time <= a.msg_time AND b.msg_time > a.msg_time - INTERVAL 60 MINUTE) AS clicks FROM c a)
SELECT user_name, min(msg_time) AS listed_at, max(clicks)::BIGINT AS peak_clicks FROM n
WHERE clicks >= 5 AND user_name NOT IN (SELECT user_name FROM user_blacklist WHERE blocked AND user_name IS NOT NULL)
GROUP BY user_name
"""

AD_CLICKS_WHILE_BLOCKED_SQL = """
WITH clicks AS (
  SELECT DISTINCT ON (kafka_partition, msg_offset) kafka_partition, msg_offset, msg_time, string_split(rtrim(msg_value, ' '), ' ') AS f
  FROM topic_records WHERE topic = 'ad_clicks'),
changes AS (SELECT user_name, listed_at, bool_or(blocked) AS blocked FROM user_blacklist WHERE blocked IS NOT NULL GROUP BY ALL),
runs AS (SELECT *, coalesce(lag(blocked) OVER (PARTITION BY user_name ORDER BY listed_at), false) AS before FROM changes),
turns AS (
  SELECT user_name, blocked, listed_at, lead(listed_at) OVER (PARTITION BY user_name ORDER BY listed_at) AS until
  FROM runs WHERE blocked <> before)
SELECT kafka_partition, msg_offset, timezone('UTC', msg_time) AS msg_time, f[2] AS user, timezone('UTC', listed_at) AS blocked_since
FROM clicks JOIN turns ON f[2] = user_name AND blocked AND msg_time >= listed_at AND (until IS NULL OR msg_time < until)
WHERE len(f) = 2 AND f[1] <> '' AND f[2] <> ''
"""
