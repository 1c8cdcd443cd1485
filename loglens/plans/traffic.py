"""App traffic jobs over the raw device log (``ts<TAB>device_id<TAB>up<TAB>down``).

Per-device sums use 64-bit integers and ANSI arithmetic, so a total can never
wrap around silently; orderings compare true numeric values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.dates import utc_day_of_epoch_millis
from loglens.operators.partitioning import (materialized, observed, rebalance,
                                            with_partition_index)
from loglens.operators.ranking import top_n
from loglens.operators.sampling import sample_fraction
from loglens.plans.records import REASON, device_records, parse_device_log, quarantine
from loglens.session import scratch_dir
from loglens.sources.tables import read_table


def device_totals(records: DataFrame) -> DataFrame:
    """Per device: summed upload and download and the earliest timestamp."""
    return records.groupBy("device_id").agg(
        F.sum("up").alias("up"), F.sum("down").alias("down"), F.min("ts").alias("first_ts"))


def top_devices(records: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` devices first by upload, download and first access (all descending),
    then device id; planned as a top-k over the aggregated devices."""
    return top_n(device_totals(records),
                 [F.col("up").desc(), F.col("down").desc(), F.col("first_ts").desc(),
                  F.col("device_id")], n)


def device_traffic_top_job(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Top devices by traffic, malformed log lines dropped."""
    return top_devices(device_records(spark, data_dir), n)


def device_totals_json_job(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The top devices, each serialised as one JSON record."""
    top = top_devices(device_records(spark, data_dir), n)
    return top.select("device_id",
                      F.to_json(F.struct("device_id", "up", "down", "first_ts")).alias("json"))


def device_total_traffic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: upload, download, their total and the smaller of the two."""
    t = device_totals(device_records(spark, data_dir))
    return t.select("device_id", "up", "down", (F.col("up") + F.col("down")).alias("total"),
                    F.least("up", "down").alias("lesser"))


def device_summary_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A one-line plain-text summary per device."""
    t = device_totals(device_records(spark, data_dir))
    return t.select("device_id", F.concat(
        F.col("device_id"), F.lit(" up="), F.col("up").cast("string"),
        F.lit(" down="), F.col("down").cast("string"),
        F.lit(" first="), F.col("first_ts").cast("string")).alias("summary"))


def device_daily_traffic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and UTC day: upload, download and number of records."""
    r = device_records(spark, data_dir).withColumn("day", utc_day_of_epoch_millis(F.col("ts")))
    return r.groupBy("device_id", "day").agg(
        F.sum("up").alias("up"), F.sum("down").alias("down"),
        F.count(F.lit(1)).alias("records"))


def sorted_device_records_job(spark: SparkSession, data_dir: str,
                              ascending: bool = True) -> DataFrame:
    """Every valid record ordered by upload, then download (range-partitioned sort).

    Records equal in both keep no promised order, so ``ts`` and ``device_id``
    follow as tie-breakers: they let the range partitioner split a very common
    (up, down) pair over several tasks and make the order repeatable.
    """
    r = device_records(spark, data_dir)
    keys = [F.col("up"), F.col("down")]
    keys = keys if ascending else [k.desc() for k in keys]
    return r.orderBy(*keys, F.col("ts"), F.col("device_id"))


def scaled_device_traffic_job(spark: SparkSession, data_dir: str, factor: int = 3
                              ) -> DataFrame:
    """Upload traffic of every valid record times one shared factor.

    The factor is a literal in the plan, so every task gets it with the code;
    there is nothing to broadcast separately.
    """
    r = device_records(spark, data_dir)
    return r.select("ts", "device_id", (F.col("up") * F.lit(factor).cast("bigint"))
                    .alias("up_scaled"))


SESSION_GAP_MS = 30 * 60 * 1000     # a pause longer than this starts a new session


def _apart(earlier: Column, later: Column, gap_ms: int) -> Column:
    """Whether two times are more than ``gap_ms`` apart; a difference beyond 64 bits is."""
    return F.coalesce(F.try_subtract(later, earlier) > gap_ms, F.lit(True))


def device_sessions(records: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Per device, runs of records where no two consecutive ones are more than
    ``gap_ms`` apart, with start, end, record count and bytes.

    No such pause fits inside a slice of ``gap_ms``, so the records of a device and slice
    belong together. They are combined before the shuffle, and what is sorted for a device
    is one row for each slice, however many records it has.
    """
    slices = records.groupBy("device_id", F.expr(f"ts DIV {gap_ms} - CAST(ts % {gap_ms} < 0 AS INT)").alias("slice")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("n"), F.sum("up").alias("up"), F.sum("down").alias("down"))
    by_time = Window.partitionBy("device_id").orderBy("slice")
    before = F.lag("last").over(by_time)
    starts = F.when(before.isNull() | _apart(before, F.col("first"), gap_ms), 1).otherwise(0)
    numbered = slices.withColumn("_new", starts).withColumn("session", F.sum("_new").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("device_id", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"),
        F.sum("n").alias("records"), F.sum("up").alias("up"), F.sum("down").alias("down")).drop("session")


def device_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of every device from the valid device log records."""
    return device_sessions(device_records(spark, data_dir))


#: Size of the quantile sketches. Ranks are then off by less than 0.001 with all but certainty.
SKETCH_SIZE = 8_192


def traffic_percentiles(records: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Median and 99th percentile of ``up`` and ``down`` by device and day, with all subtotals.

    A null ``device_id`` or ``day`` stands for all. The records are read once, into one
    sketch for each device, day and measure; subtotals merge these sketches.
    """
    daily = records.groupBy("device_id", "day").agg(
        F.count("*").alias("records"), *[F.kll_sketch_agg_bigint(m, size).alias(m) for m in ("up", "down")])
    daily = materialized(daily, "traffic-sketches")
    total = daily.groupingSets([["device_id", "day"], ["device_id"], ["day"], []], "device_id", "day").agg(
        F.sum("records").alias("records"), *[F.kll_merge_agg_bigint(m, size).alias(m) for m in ("up", "down")])
    return total.where("records > 0").select("device_id", "day", "records", *[
        F.kll_sketch_get_quantile_bigint(m, F.lit(q)).alias(f"{m}_p{round(100 * q)}") for m in ("up", "down") for q in (0.5, 0.99)])


def device_traffic_percentiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record sizes by device and UTC day; records dated outside the years 1 to 9999 are dropped."""
    records = device_records(spark, data_dir).withColumn("day", utc_day_of_epoch_millis(F.col("ts")))
    return traffic_percentiles(records.where(F.col("day").between(F.lit("0001-01-01").cast("date"), F.lit("9999-12-31").cast("date"))))


def parse_device_log_job(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Typed records; malformed lines are written aside with their text and counted."""
    parsed = parse_device_log(read_table(spark, data_dir, "device_log"))
    return quarantine(spark, parsed, out_dir or scratch_dir(spark, "device-log")).valid


def malformed_line_tally_job(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Write the valid records and count valid and malformed lines during that write."""
    parsed = parse_device_log(read_table(spark, data_dir, "device_log"))
    valid_flag = F.col(REASON).isNull()
    tagged, obs = observed(parsed.tagged, "device_log_lines",
                           valid_lines=F.count_if(valid_flag),
                           invalid_lines=F.count_if(~valid_flag))
    target = out_dir or scratch_dir(spark, "device-records")
    tagged.where(valid_flag).select(*parsed.columns).write.mode("errorifexists").parquet(target)
    counts = obs.get
    return spark.createDataFrame(
        [(int(counts["valid_lines"]), int(counts["invalid_lines"]))],
        "valid_lines bigint, invalid_lines bigint")


def sample_device_lines_job(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                            seed: int = 11) -> DataFrame:
    """About ``fraction`` of the raw lines, each kept independently; repeatable by seed."""
    return sample_fraction(read_table(spark, data_dir, "device_log"), fraction, seed)


def partition_index_tags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line tagged with the number (from 1) of the partition holding it."""
    return with_partition_index(read_table(spark, data_dir, "device_log"))


def rebalanced_device_lines_job(spark: SparkSession, data_dir: str, spread_to: int = 200,
                                merge_to: int = 20) -> DataFrame:
    """The raw lines spread over more partitions with a shuffle, then merged into
    fewer without one; the rows are unchanged."""
    return rebalance(read_table(spark, data_dir, "device_log"), spread_to, merge_to)


# ---------------------------------------------------------------- result SQL (DuckDB)
VALID_DEVICE_RECORDS_SQL = """
WITH f AS (SELECT string_split(line, chr(9)) AS p FROM device_log),
valid AS (
  SELECT try_cast(p[1] AS BIGINT) AS ts, p[2] AS device_id,
         try_cast(p[3] AS BIGINT) AS up, try_cast(p[4] AS BIGINT) AS down
  FROM f
  WHERE len(p) = 4 AND p[2] <> ''
    AND regexp_full_match(p[1], '-?[0-9]+') AND try_cast(p[1] AS BIGINT) IS NOT NULL
    AND regexp_full_match(p[3], '-?[0-9]+') AND try_cast(p[3] AS BIGINT) IS NOT NULL
    AND regexp_full_match(p[4], '-?[0-9]+') AND try_cast(p[4] AS BIGINT) IS NOT NULL),
totals AS (
  SELECT device_id, sum(up)::BIGINT AS up, sum(down)::BIGINT AS down, min(ts) AS first_ts
  FROM valid GROUP BY device_id)
"""

DEVICE_TRAFFIC_TOP_SQL = VALID_DEVICE_RECORDS_SQL + """
SELECT device_id, up, down, first_ts FROM totals
ORDER BY up DESC, down DESC, first_ts DESC, device_id LIMIT 10
"""

DEVICE_TOTAL_TRAFFIC_SQL = VALID_DEVICE_RECORDS_SQL + """
SELECT device_id, up, down, (up + down)::BIGINT AS total, least(up, down) AS lesser FROM totals
"""

DEVICE_SUMMARY_LINES_SQL = VALID_DEVICE_RECORDS_SQL + """
SELECT device_id,
       device_id || ' up=' || up || ' down=' || down || ' first=' || first_ts AS summary
FROM totals
"""

DEVICE_DAILY_TRAFFIC_SQL = VALID_DEVICE_RECORDS_SQL + """
SELECT device_id, CAST(DATE '1970-01-01' + to_days(CAST(floor(ts / 86400000) AS INTEGER)) AS DATE) AS day,
       sum(up)::BIGINT AS up, sum(down)::BIGINT AS down, count(*)::BIGINT AS records
FROM valid GROUP BY ALL
"""

PARSE_DEVICE_LOG_SQL = VALID_DEVICE_RECORDS_SQL + """
SELECT ts, device_id, up, down FROM valid
"""

SORTED_DEVICE_RECORDS_SQL = VALID_DEVICE_RECORDS_SQL + """
SELECT ts, device_id, up, down FROM valid ORDER BY up, down
"""

SCALED_DEVICE_TRAFFIC_SQL = VALID_DEVICE_RECORDS_SQL + """
SELECT ts, device_id, (up * 3)::BIGINT AS up_scaled FROM valid
"""

MALFORMED_LINE_TALLY_SQL = VALID_DEVICE_RECORDS_SQL + """
SELECT (SELECT count(*) FROM valid)::BIGINT AS valid_lines,
       ((SELECT count(*) FROM device_log) - (SELECT count(*) FROM valid))::BIGINT AS invalid_lines
"""

REBALANCED_DEVICE_LINES_SQL = "SELECT line FROM device_log"

DEVICE_SESSIONS_SQL = VALID_DEVICE_RECORDS_SQL + """
, flagged AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > 1800000
                 THEN 1 ELSE 0 END AS new_session
  FROM valid WINDOW w AS (PARTITION BY device_id ORDER BY ts)),
numbered AS (
  SELECT *, sum(new_session) OVER (PARTITION BY device_id ORDER BY ts
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM flagged)
SELECT device_id, min(ts) AS session_start, max(ts) AS session_end,
       count(*)::BIGINT AS records, sum(up)::BIGINT AS up, sum(down)::BIGINT AS down
FROM numbered GROUP BY device_id, sid
"""

DEVICE_TOTALS_JSON_SQL = VALID_DEVICE_RECORDS_SQL + """
SELECT device_id,
       json_object('device_id', device_id, 'up', up, 'down', down, 'first_ts', first_ts)::VARCHAR
         AS json
FROM totals ORDER BY up DESC, down DESC, first_ts DESC, device_id LIMIT 10
"""
