"""Typed records out of raw log text, with malformed input set aside.

Each parser returns a :class:`Parsed`: one lazily tagged DataFrame in which
every input row carries either its typed fields or the reason it was rejected.
:func:`quarantine` writes both kinds in a single pass over the input (valid
records and rejected lines with their text land in sibling ``status=`` folders)
and counts them as a by-product of that same write.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.parsing import (iso_date, json_integer_field, json_string_field,
                                       money, plain_long, strip_one_trailing_cr,
                                       unsigned_int, unsigned_long)
from loglens.functions.text import all_non_empty, delimited_fields, payload_fields
from loglens.operators.partitioning import observed
from loglens.sources.tables import read_table

log = logging.getLogger(__name__)

REASON = "_reject_reason"


@dataclass(frozen=True)
class Parsed:
    """Typed columns plus the raw text and a rejection reason (null when valid)."""

    tagged: DataFrame
    columns: tuple[str, ...]
    raw_col: str

    @property
    def valid(self) -> DataFrame:
        return self.tagged.where(F.col(REASON).isNull()).select(*self.columns)

    @property
    def rejected(self) -> DataFrame:
        return (self.tagged.where(F.col(REASON).isNotNull())
                .select(self.raw_col, F.col(REASON).alias("reason")))


def _first_failure(*checks: tuple[Column, str]) -> Column:
    """The label of the first failing check, or null when all pass."""
    expr = None
    for failed, label in checks:
        expr = F.when(failed, F.lit(label)) if expr is None else expr.when(failed, F.lit(label))
    return expr


# ------------------------------------------------------------------ device log
def parse_device_log(lines: DataFrame, line_col: str = "line") -> Parsed:
    """``ts<TAB>device_id<TAB>up<TAB>down``: four fields, plain 64-bit integers,
    a non-empty device id; anything else is rejected."""
    f = delimited_fields(line_col, "\t")
    typed = lines.select(
        F.col(line_col),
        plain_long(F.get(f, 0)).alias("ts"),
        F.get(f, 1).alias("device_id"),
        plain_long(F.get(f, 2)).alias("up"),
        plain_long(F.get(f, 3)).alias("down"),
        F.size(f).alias("_n"),
    )
    reason = _first_failure(
        (F.col("_n") != 4, "field_count"),
        (F.col("device_id") == "", "empty_device_id"),
        (F.col("ts").isNull(), "bad_ts"),
        (F.col("up").isNull(), "bad_up"),
        (F.col("down").isNull(), "bad_down"),
    )
    tagged = typed.withColumn(REASON, reason).drop("_n")
    return Parsed(tagged, ("ts", "device_id", "up", "down"), line_col)


# ------------------------------------------------------------------ search log
def parse_search_log(lines: DataFrame, line_col: str = "line") -> Parsed:
    """``date<TAB>user<TAB>keyword<TAB>city<TAB>platform<TAB>version``; six fields,
    a real ``yyyy-MM-dd`` date, non-empty user and keyword; fields kept as written."""
    f = delimited_fields(line_col, "\t")
    typed = lines.select(
        F.col(line_col),
        iso_date(F.get(f, 0)).alias("search_date"),
        F.get(f, 1).alias("user"),
        F.get(f, 2).alias("keyword"),
        F.get(f, 3).alias("city"),
        F.get(f, 4).alias("platform"),
        F.get(f, 5).alias("version"),
        F.size(f).alias("_n"),
    )
    reason = _first_failure(
        (F.col("_n") != 6, "field_count"),
        (F.col("search_date").isNull(), "bad_date"),
        (F.col("user") == "", "empty_user"),
        (F.col("keyword") == "", "empty_keyword"),
    )
    tagged = typed.withColumn(REASON, reason).drop("_n")
    return Parsed(tagged, ("search_date", "user", "keyword", "city", "platform", "version"),
                  line_col)


# ------------------------------------------------------------------ purchase log
def parse_purchase_log(lines: DataFrame, line_col: str = "line") -> Parsed:
    """``date,amount,user_id``: a real date, an amount with at most two decimals,
    and a user id of digits only; records without a user are rejected."""
    f = delimited_fields(line_col, ",")
    typed = lines.select(
        F.col(line_col),
        iso_date(F.get(f, 0)).alias("sale_date"),
        money(F.get(f, 1)).alias("amount"),
        unsigned_long(F.get(f, 2)).alias("user_id"),
        F.size(f).alias("_n"),
    )
    reason = _first_failure(
        (F.col("_n") != 3, "field_count"),
        (F.col("sale_date").isNull(), "bad_date"),
        (F.col("amount").isNull(), "bad_amount"),
        (F.col("user_id").isNull(), "bad_user"),
    )
    tagged = typed.withColumn(REASON, reason).drop("_n")
    return Parsed(tagged, ("sale_date", "amount", "user_id"), line_col)


# ------------------------------------------------------------------ students
def parse_student_infos(lines: DataFrame, line_col: str = "line") -> Parsed:
    """``name<U+0001>age`` with an optional Windows line end; the name is kept as
    written, the age must be digits only."""
    f = delimited_fields(strip_one_trailing_cr(F.col(line_col)), "\u0001")
    typed = lines.select(
        F.col(line_col),
        F.get(f, 0).alias("name"),
        unsigned_int(F.get(f, 1)).alias("age"),
        F.size(f).alias("_n"),
    )
    reason = _first_failure(
        (F.col("_n") != 2, "field_count"),
        (F.col("age").isNull(), "bad_age"),
    )
    tagged = typed.withColumn(REASON, reason).drop("_n")
    return Parsed(tagged, ("name", "age"), line_col)


# Declared read schema of a score document: both fields are read as variants so
# their JSON types can be checked exactly. The text is read as the only element of an
# array, so that anything after the first object is an error.
SCORE_DOC_READ_SCHEMA = "array<struct<name: variant, score: variant>>"


def parse_score_docs(docs: DataFrame, doc_col: str = "doc") -> Parsed:
    """JSON Lines score documents: ``name`` when a JSON string, ``score`` when a
    JSON integer, else null; documents that are not one JSON object are rejected."""
    text = F.btrim(F.col(doc_col), F.lit(" \t\r\n"))
    one = F.from_json(F.concat(F.lit("["), text, F.lit("]")), SCORE_DOC_READ_SCHEMA,
                      {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    is_object = text.startswith("{") & text.endswith("}") & (F.size(one) == 1)
    typed = docs.select(F.col(doc_col), F.when(is_object, F.get(one, F.lit(0))).alias("_j"))
    tagged = typed.select(
        F.col(doc_col),
        json_string_field(F.col("_j.name")).alias("name"),
        json_integer_field(F.col("_j.score")).alias("score"),
        _first_failure((F.col("_j").isNull(), "not_a_json_object")).alias(REASON),
    )
    return Parsed(tagged, ("name", "score"), doc_col)


# ------------------------------------------------------------------ message bus
MESSAGE_IDENTITY = ("topic", "kafka_partition", "msg_offset")


def decode_messages(records: DataFrame) -> DataFrame:
    """Message-bus records with their payload split into ``fields``."""
    return records.select("topic", "kafka_partition", "msg_offset", "msg_time", "msg_key",
                          payload_fields("msg_value").alias("fields"), "msg_value")


def valid_topic_messages(records: DataFrame, topic: str, n_fields: int) -> DataFrame:
    """Messages of one topic whose payload has exactly ``n_fields`` non-empty fields.

    The topic filter is pushed to the scan; replay removal is left to the caller
    (:func:`topic_messages_once` in batch, ``dropDuplicatesWithinWatermark`` in
    a stream).
    """
    decoded = decode_messages(records.where(F.col("topic") == topic))
    return decoded.where(all_non_empty("fields", n_fields))


def topic_messages_once(records: DataFrame, topic: str, n_fields: int,
                        columns: tuple[str, ...] = ("msg_time", "msg_value")) -> DataFrame:
    """Valid messages of one topic, each message once, with ``fields`` decoded.

    Replays are identical copies of a message, so removing duplicate rows over
    the identity plus the needed columns is the same as keeping one row per
    identity. A plain ``distinct`` plans as a hash aggregate, whereas
    ``dropDuplicates`` keeps ``first()`` of each string column and needs a
    sort-based one. Invalid payloads are dropped before the shuffle and the
    fields are decoded after it, so only raw columns are shuffled.
    """
    wanted = list(MESSAGE_IDENTITY) + [c for c in columns if c not in MESSAGE_IDENTITY]
    if "msg_value" not in wanted:
        wanted.append("msg_value")
    valid = (records.where(F.col("topic") == topic)
             .where(all_non_empty(payload_fields("msg_value"), n_fields)))
    return valid.select(*wanted).distinct().withColumn("fields", payload_fields("msg_value"))


def once_each(messages: DataFrame) -> DataFrame:
    """Batch replay removal over whole rows (copies of a message are identical)."""
    return messages.distinct()


def ad_clicks(records: DataFrame) -> DataFrame:
    """Valid ad clicks (``epoch_ms user``), each message once."""
    return topic_messages_once(records, "ad_clicks", 2).withColumn("user", F.get("fields", 1))


def searches(records: DataFrame) -> DataFrame:
    """Valid searches (``user keyword``), each message once."""
    return topic_messages_once(records, "searches", 2).select(
        "*", F.get("fields", 0).alias("user"), F.get("fields", 1).alias("keyword"))


def product_clicks(records: DataFrame) -> DataFrame:
    """Valid product clicks (``user product category``), each message once."""
    return topic_messages_once(records, "product_clicks", 3).select(
        "*", F.get("fields", 0).alias("user"), F.get("fields", 1).alias("product"),
        F.get("fields", 2).alias("category"))


# ------------------------------------------------------------------ quarantine
@dataclass(frozen=True)
class QuarantineResult:
    valid: DataFrame      # typed records read back from the written folder
    rejected: DataFrame   # rejected text and reason read back from the written folder
    valid_count: int
    rejected_count: int


def quarantine(spark: SparkSession, parsed: Parsed, out_dir: str) -> QuarantineResult:
    """Write valid records and rejected lines in one pass and count both kinds.

    The counts are gathered by an observation on the write itself, so the input
    is read once; they are logged and stored in ``out_dir/_counts``. Reading
    back from ``out_dir`` also cuts the lineage to the raw text.
    """
    valid_flag = F.col(REASON).isNull()
    out = parsed.tagged.select(
        *parsed.columns,
        F.when(~valid_flag, F.col(parsed.raw_col)).alias("rejected_text"),
        F.col(REASON).alias("reason"),
        F.when(valid_flag, F.lit("valid")).otherwise(F.lit("rejected")).alias("status"),
    )
    is_valid = F.col("reason").isNull()
    out, obs = observed(out, "quarantine",
                        valid=F.count_if(is_valid), rejected=F.count_if(~is_valid))
    out.write.mode("errorifexists").partitionBy("status").parquet(out_dir)
    counts = obs.get
    valid_n, rejected_n = int(counts.get("valid") or 0), int(counts.get("rejected") or 0)
    # the counts are kept next to the data; readers skip folders starting with "_"
    spark.createDataFrame([(valid_n, rejected_n)], "valid bigint, rejected bigint") \
        .coalesce(1).write.mode("overwrite").json(f"{out_dir}/_counts")
    report = log.warning if rejected_n else log.info
    report("%s: %d valid records, %d rejected lines set aside", out_dir, valid_n, rejected_n)
    schema = out.schema
    back = spark.read.schema(schema).parquet(out_dir)
    return QuarantineResult(
        valid=back.where(F.col("status") == "valid").select(*parsed.columns),
        rejected=back.where(F.col("status") == "rejected").select("rejected_text", "reason"),
        valid_count=valid_n,
        rejected_count=rejected_n,
    )


# ------------------------------------------------------------------ input quality
PARSERS = {
    "device_log": parse_device_log,
    "search_log": parse_search_log,
    "purchase_log": parse_purchase_log,
    "student_infos": parse_student_infos,
    "student_scores": parse_score_docs,
}


def rejected_line_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw log and rejection reason, how many lines the parsers set aside."""
    parts = []
    for name, parse in PARSERS.items():
        rejected = parse(read_table(spark, data_dir, name)).rejected
        parts.append(rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))
                     .select(F.lit(name).alias("log"), "reason", "lines"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# ------------------------------------------------------------------ table shortcuts
def device_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid typed records of the device log in ``data_dir``."""
    return parse_device_log(read_table(spark, data_dir, "device_log")).valid


def search_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid typed records of the search log in ``data_dir``."""
    return parse_search_log(read_table(spark, data_dir, "search_log")).valid


def purchase_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid typed records of the purchase log in ``data_dir``."""
    return parse_purchase_log(read_table(spark, data_dir, "purchase_log")).valid


def student_info_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid (name, age) rows of the student info lines in ``data_dir``."""
    return parse_student_infos(read_table(spark, data_dir, "student_infos")).valid


def score_doc_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """(name, score) rows of the parseable score documents in ``data_dir``."""
    return parse_score_docs(read_table(spark, data_dir, "student_scores")).valid


# ---------------------------------------------------------------- result SQL (DuckDB)
REJECTED_LINE_REASONS_SQL = """
WITH dev AS (
  SELECT string_split(line, chr(9)) AS p FROM device_log),
dev_r AS (
  SELECT CASE WHEN len(p) <> 4 THEN 'field_count'
              WHEN p[2] = '' THEN 'empty_device_id'
              WHEN NOT regexp_full_match(p[1], '-?[0-9]+') OR try_cast(p[1] AS BIGINT) IS NULL THEN 'bad_ts'
              WHEN NOT regexp_full_match(p[3], '-?[0-9]+') OR try_cast(p[3] AS BIGINT) IS NULL THEN 'bad_up'
              WHEN NOT regexp_full_match(p[4], '-?[0-9]+') OR try_cast(p[4] AS BIGINT) IS NULL THEN 'bad_down'
         END AS reason FROM dev),
srch AS (SELECT string_split(line, chr(9)) AS p FROM search_log),
srch_r AS (
  SELECT CASE WHEN len(p) <> 6 THEN 'field_count'
              WHEN NOT regexp_full_match(p[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   OR try_cast(p[1] AS DATE) IS NULL THEN 'bad_date'
              WHEN p[2] = '' THEN 'empty_user'
              WHEN p[3] = '' THEN 'empty_keyword'
         END AS reason FROM srch),
pur AS (SELECT string_split(line, ',') AS p FROM purchase_log),
pur_r AS (
  SELECT CASE WHEN len(p) <> 3 THEN 'field_count'
              WHEN NOT regexp_full_match(p[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   OR try_cast(p[1] AS DATE) IS NULL THEN 'bad_date'
              WHEN NOT regexp_full_match(p[2], '[0-9]+(\\.[0-9]{1,2})?') THEN 'bad_amount'
              WHEN NOT regexp_full_match(p[3], '[0-9]+') OR try_cast(p[3] AS BIGINT) IS NULL THEN 'bad_user'
         END AS reason FROM pur),
inf AS (SELECT string_split(regexp_replace(line, '\\r$', ''), chr(1)) AS p FROM student_infos),
inf_r AS (
  SELECT CASE WHEN len(p) <> 2 THEN 'field_count'
              WHEN NOT regexp_full_match(p[2], '[0-9]+') OR try_cast(p[2] AS INTEGER) IS NULL THEN 'bad_age'
         END AS reason FROM inf),
doc_r AS (
  SELECT CASE WHEN NOT json_valid(doc) OR json_type(doc) <> 'OBJECT' THEN 'not_a_json_object'
         END AS reason FROM student_scores)
SELECT 'device_log' AS log, reason, count(*)::BIGINT AS lines FROM dev_r WHERE reason IS NOT NULL GROUP BY reason
UNION ALL SELECT 'search_log', reason, count(*)::BIGINT FROM srch_r WHERE reason IS NOT NULL GROUP BY reason
UNION ALL SELECT 'purchase_log', reason, count(*)::BIGINT FROM pur_r WHERE reason IS NOT NULL GROUP BY reason
UNION ALL SELECT 'student_infos', reason, count(*)::BIGINT FROM inf_r WHERE reason IS NOT NULL GROUP BY reason
UNION ALL SELECT 'student_scores', reason, count(*)::BIGINT FROM doc_r WHERE reason IS NOT NULL GROUP BY reason
"""
