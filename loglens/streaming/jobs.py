"""Structured Streaming jobs over message-bus records and landing folders.

Common shape: a source -> replay removal on the message identity within the
event-time watermark -> stateless parsing -> a stateful aggregation kept in the
state store -> an exactly-once sink. Event time is ``msg_time``; windows are
half-open and aligned to the Unix epoch. With ``availableNow`` a job drains
what is there and stops; the same code runs continuously with a processing-time
trigger.

Aggregations whose final value is wanted (running and windowed counts) run in
``update`` mode into a changelog (see :mod:`loglens.streaming.sinks`), so every
window is complete, including windows the watermark has not closed yet.
``stream_watermarked_search_count`` shows the other output style: ``append`` mode,
one emission per window once the watermark passes its end, late rows dropped.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from loglens.functions.text import space_tokens
from loglens.operators.ranking import top_n_per_group
from loglens.operators.relational import blacklist_filter
from loglens.plans.records import MESSAGE_IDENTITY, valid_topic_messages
from loglens.session import scratch_dir
from loglens.sources.tables import read_table
from loglens.streaming.sinks import (board_writer, changelog_writer, init_board, init_changelog,
                                     latest_rows, read_board, run_to_end)
from loglens.streaming.sources import folder_lines, topic_stream

# Messages may lag up to 30 minutes behind newer ones; the watermark drops what is as old
# as itself, so it stays a minute further back.
MAX_LATENESS = "31 minutes"
SLIDING_SIZE, SLIDING_SLIDE = "60 seconds", "10 seconds"


# ---------------------------------------------------------------- building blocks
def once_each_stream(messages: DataFrame, lateness: str = MAX_LATENESS) -> DataFrame:
    """Drop replayed copies of a message (same topic, partition and offset).

    Identities are remembered in the state store until the watermark passes
    ``msg_time + lateness``, so state stays bounded however long the job runs.
    """
    return (messages.withWatermark("msg_time", lateness)
            .dropDuplicatesWithinWatermark(list(MESSAGE_IDENTITY)))


def line_tokens(lines: DataFrame, line_col: str = "msg_value") -> DataFrame:
    """One row per space-separated token, keeping the other columns."""
    return lines.withColumn("word", F.explode(space_tokens(line_col)))


NO_DATA_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"
_STARTING = threading.Lock()


def start_stream(writer: DataStreamWriter, checkpoint: str, name: str, available_now: bool,
           processing_time: str | None, spark: SparkSession | None = None,
           no_data_batches: bool = True, settings: dict[str, str] | None = None):
    """Start a query. With ``no_data_batches=False`` a draining run skips the extra
    micro-batch that only advances the watermark (it evicts state and, outside
    append-mode aggregations, emits nothing). This and other ``settings`` are read when the
    query starts, so the session's own values are restored right after; queries of
    this module that need other values don't start in between."""
    writer = writer.option("checkpointLocation", checkpoint).queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    settings = dict(settings or {})
    if available_now and not no_data_batches:
        settings[NO_DATA_BATCHES] = "false"
    with _STARTING:
        if spark is None or not settings:
            return writer.start()
        before = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            return writer.start()
        finally:
            for key, value in before.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def locations(spark: SparkSession, name: str, kind: str, out_dir: str | None,
               checkpoint: str | None) -> tuple[str, str]:
    """Output and checkpoint folders. A checkpoint without an output folder gets one
    beside it, so resuming with the checkpoint alone finds the earlier output."""
    if checkpoint and not out_dir:
        out_dir = f"{checkpoint.rstrip('/')}-{kind}"
    return (out_dir or scratch_dir(spark, f"{name}-{kind}"),
            checkpoint or scratch_dir(spark, f"{name}-checkpoint"))


def start_update_aggregation(spark: SparkSession, agg: DataFrame, keys: list[str], name: str,
                             out_dir: str, checkpoint: str, available_now: bool = False,
                             processing_time: str | None = "10 seconds") -> StreamingQuery:
    """Start a streaming aggregation in ``update`` mode writing into the changelog
    at ``out_dir``; read the current values any time with
    :func:`loglens.streaming.sinks.latest_rows`. Returns the running query."""
    init_changelog(spark, out_dir, agg.schema)
    return start_stream(agg.writeStream.outputMode("update").foreachBatch(changelog_writer(out_dir, agg.schema, keys)),
                  checkpoint, name, available_now, processing_time, spark,
                  no_data_batches=not available_now)


def run_update_aggregation(spark: SparkSession, agg: DataFrame, keys: list[str], name: str,
                           out_dir: str | None = None, checkpoint: str | None = None,
                           timeout_s: float | None = None) -> DataFrame:
    """Drain the input through a streaming aggregation (``availableNow``) and
    return the current value per key, read from the changelog."""
    out, ckpt = locations(spark, name, "changelog", out_dir, checkpoint)
    query = start_update_aggregation(spark, agg, keys, name, out, ckpt, available_now=True)
    run_to_end(query, timeout_s)
    return latest_rows(spark, out, agg.schema, keys)


def start_append(spark: SparkSession, stream: DataFrame, name: str, out_dir: str,
                 checkpoint: str, available_now: bool = False,
                 processing_time: str | None = "10 seconds",
                 emits_on_watermark: bool = False, settings: dict[str, str] | None = None) -> StreamingQuery:
    """Start an ``append``-mode stream into a Parquet folder (exactly-once through
    the file sink's own log). Returns the running query.

    ``emits_on_watermark`` marks aggregations that output a window only when the
    watermark passes it; a draining run of such a stream keeps the final
    watermark-only micro-batch.
    """
    return start_stream(stream.writeStream.outputMode("append").format("parquet")
                  .option("path", out_dir), checkpoint, name, available_now, processing_time,
                  spark, no_data_batches=emits_on_watermark or not available_now, settings=settings)


def run_append(spark: SparkSession, stream: DataFrame, name: str, out_dir: str | None = None,
               checkpoint: str | None = None, timeout_s: float | None = None,
               emits_on_watermark: bool = False, settings: dict[str, str] | None = None) -> DataFrame:
    """Drain the input through an ``append``-mode stream and return what the
    output folder holds."""
    out, ckpt = locations(spark, name, "output", out_dir, checkpoint)
    query = start_append(spark, stream, name, out, ckpt, available_now=True,
                         emits_on_watermark=emits_on_watermark, settings=settings)
    run_to_end(query, timeout_s)
    return spark.read.schema(stream.schema).parquet(out)


# ---------------------------------------------------------------- aggregations
def running_word_counts(lines: DataFrame, line_col: str = "msg_value") -> DataFrame:
    """Occurrences of every token since the stream started."""
    return (line_tokens(lines, line_col).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n")))


def tumbling_word_counts(lines: DataFrame, size: str = "5 seconds") -> DataFrame:
    """Token counts per tumbling event-time interval."""
    return (line_tokens(lines).groupBy(F.window("msg_time", size), "word")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "word", "n"))


def sliding_counts(messages: DataFrame, keys: list[str], size: str = SLIDING_SIZE,
                   slide: str = SLIDING_SLIDE) -> DataFrame:
    """Messages per key over sliding event-time windows (each message in size/slide windows)."""
    return (messages.groupBy(F.window("msg_time", size, slide), *keys)
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), *keys, "n"))


def line_messages(stream: DataFrame) -> DataFrame:
    """Messages of the ``lines`` topic, each once."""
    return once_each_stream(stream.where(F.col("topic") == "lines"))


def search_messages(stream: DataFrame) -> DataFrame:
    """Valid searches (``msg_time``, ``user``, ``keyword``), each message once."""
    msgs = once_each_stream(valid_topic_messages(stream, "searches", 2))
    return msgs.select("msg_time", F.get("fields", 0).alias("user"),
                       F.get("fields", 1).alias("keyword"))


def product_click_messages(stream: DataFrame) -> DataFrame:
    """Valid product clicks (``msg_time``, ``product``, ``category``), each message once."""
    msgs = once_each_stream(valid_topic_messages(stream, "product_clicks", 3))
    return msgs.select("msg_time", F.get("fields", 1).alias("product"),
                       F.get("fields", 2).alias("category"))


# ---------------------------------------------------------------- jobs
def stream_running_word_count(spark: SparkSession, data_dir: str,
                              out_dir: str | None = None, checkpoint: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Running word counts over the ``lines`` topic; pass the same ``checkpoint``
    (and ``out_dir``, if one was given) again to resume a stopped job without losing or recounting."""
    stream = topic_stream(spark, data_dir, max_files_per_trigger)
    return run_update_aggregation(spark, running_word_counts(line_messages(stream)), ["word"],
                                  "running_word_count", out_dir, checkpoint)


def stream_batch_word_count(spark: SparkSession, data_dir: str, size: str = "5 seconds",
                            out_dir: str | None = None, checkpoint: str | None = None
                            ) -> DataFrame:
    """Word counts per five-second event-time interval, restarting each interval."""
    agg = tumbling_word_counts(line_messages(topic_stream(spark, data_dir)), size)
    return run_update_aggregation(spark, agg, ["window_start", "window_end", "word"],
                                  "batch_word_count", out_dir, checkpoint)


def stream_sliding_search_count(spark: SparkSession, data_dir: str,
                                out_dir: str | None = None, checkpoint: str | None = None
                                ) -> DataFrame:
    """Searches per keyword over the last minute, every ten seconds."""
    agg = sliding_counts(search_messages(topic_stream(spark, data_dir)), ["keyword"])
    return run_update_aggregation(spark, agg, ["window_start", "window_end", "keyword"],
                                  "sliding_search_count", out_dir, checkpoint)


def stream_hot_keywords(spark: SparkSession, data_dir: str, n: int = 3,
                        out_dir: str | None = None, checkpoint: str | None = None
                        ) -> DataFrame:
    """The ``n`` most searched keywords of each sliding window (ties by keyword).

    The stream keeps the windowed counts; ranking reads the settled counts, since
    a streaming DataFrame cannot be ranked with a window function.
    """
    counts = stream_sliding_search_count(spark, data_dir, out_dir, checkpoint)
    top = top_n_per_group(counts, ["window_start"], [F.col("n").desc(), F.col("keyword")], n,
                          rank_col="rank")
    return top.select("window_start", "window_end", "keyword", "n", "rank")


def start_live_board(spark: SparkSession, searches: DataFrame, board_dir: str, checkpoint: str,
                     n: int = 3, available_now: bool = False,
                     processing_time: str | None = "10 seconds") -> StreamingQuery:
    """Keep a board of the ``n`` most searched keywords of each sliding window while the
    stream runs; :func:`loglens.streaming.sinks.read_board` gives it after any micro-batch.

    ``searches`` is any stream with ``msg_time`` and ``keyword``, see :func:`search_messages`.
    """
    agg = sliding_counts(searches, ["keyword"])
    init_board(spark, board_dir)
    return start_stream(agg.writeStream.outputMode("update").foreachBatch(board_writer(board_dir, n)),
                  checkpoint, "live_hot_keywords", available_now, processing_time, spark,
                  no_data_batches=not available_now)


def live_hot_keywords(spark: SparkSession, data_dir: str, n: int = 3, out_dir: str | None = None,
                      checkpoint: str | None = None, max_files_per_trigger: int | None = None
                      ) -> DataFrame:
    """The live board of searched keywords after all stored messages have been read."""
    board, ckpt = locations(spark, "live_hot_keywords", "board", out_dir, checkpoint)
    searches = search_messages(topic_stream(spark, data_dir, max_files_per_trigger))
    run_to_end(start_live_board(spark, searches, board, ckpt, n, available_now=True))
    return read_board(spark, board)


def stream_hot_products(spark: SparkSession, data_dir: str, n: int = 3,
                        out_dir: str | None = None, checkpoint: str | None = None
                        ) -> DataFrame:
    """The ``n`` most clicked products per category and sliding window."""
    agg = sliding_counts(product_click_messages(topic_stream(spark, data_dir)),
                         ["category", "product"])
    counts = run_update_aggregation(spark, agg,
                                    ["window_start", "window_end", "category", "product"],
                                    "hot_products", out_dir, checkpoint)
    top = top_n_per_group(counts, ["window_start", "category"],
                          [F.col("n").desc(), F.col("product")], n, rank_col="rank")
    return top.select("window_start", "window_end", "category", "product", "n", "rank")


def stream_watermarked_search_count(spark: SparkSession, data_dir: str,
                                    delay: str = "2 minutes", out_dir: str | None = None,
                                    checkpoint: str | None = None,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Sliding one-minute search counts emitted once per window when the watermark
    (newest event time minus ``delay``) passes the window's end; messages older
    than the watermark are dropped. Windows still open at the end are not emitted."""
    stream = topic_stream(spark, data_dir, max_files_per_trigger)
    msgs = valid_topic_messages(stream, "searches", 2).withWatermark("msg_time", delay)
    msgs = msgs.dropDuplicatesWithinWatermark(list(MESSAGE_IDENTITY))
    agg = sliding_counts(msgs.select("msg_time", F.get("fields", 1).alias("keyword")),
                         ["keyword"])
    return run_append(spark, agg, "watermarked_search_count", out_dir, checkpoint,
                      emits_on_watermark=True)


def stream_ad_click_blacklist(spark: SparkSession, data_dir: str,
                              out_dir: str | None = None, checkpoint: str | None = None
                              ) -> DataFrame:
    """Ad clicks of users not blocked, passed on unchanged (stream-static anti-join)."""
    stream = topic_stream(spark, data_dir)
    clicks = once_each_stream(valid_topic_messages(stream, "ad_clicks", 2))
    clicks = clicks.withColumn("user", F.get("fields", 1))
    kept = blacklist_filter(clicks, read_table(spark, data_dir, "user_blacklist"), "user")
    out = kept.select("kafka_partition", "msg_offset", "msg_time", "msg_value")
    return run_append(spark, out, "ad_click_blacklist", out_dir, checkpoint)


def dedupe_replayed_records(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    """Exactly-once view of the message stream: replayed copies dropped; the seen
    identities live in the checkpointed state, so a restart keeps them."""
    stream = topic_stream(spark, data_dir)
    return run_append(spark, once_each_stream(stream), "dedupe_replayed_records",
                      out_dir, checkpoint)


def folder_word_count(spark: SparkSession, folder: str, out_dir: str | None = None,
                      checkpoint: str | None = None,
                      max_files_per_trigger: int | None = None,
                      recursive: bool = False) -> DataFrame:
    """Running word counts over text files landing in ``folder``; the checkpoint
    tracks which files were read, so a restart reads none of them twice."""
    lines = folder_lines(spark, folder, max_files_per_trigger, recursive)
    return run_update_aggregation(spark, running_word_counts(lines, "line"), ["word"],
                                  "folder_word_count", out_dir, checkpoint)


def stream_word_count_snapshots(spark: SparkSession, data_dir: str, url: str, table: str,
                                properties: dict[str, str] | None = None,
                                checkpoint: str | None = None,
                                max_files_per_trigger: int | None = None) -> None:
    """After every micro-batch, append a snapshot of all running word counts tagged
    with the batch id to a database table; a retried batch replaces its own rows."""
    from loglens.streaming.sinks import jdbc_snapshot_writer
    stream = topic_stream(spark, data_dir, max_files_per_trigger)
    counts = running_word_counts(line_messages(stream))
    writer = jdbc_snapshot_writer(url, table, properties,
                                  column_types="word VARCHAR(4000)")
    ckpt = checkpoint or scratch_dir(spark, "word_count_snapshots-checkpoint")
    query = start_stream(counts.writeStream.outputMode("complete").foreachBatch(writer), ckpt,
                   "word_count_snapshots", True, None)
    run_to_end(query)


def socket_word_count(spark: SparkSession, host: str, port: int, checkpoint: str,
                      interval: str = "1 second"):
    """Word counts per one-second batch of lines from a socket, printed to the console.

    Returns the running query; the caller stops it.
    """
    from loglens.streaming.sources import socket_lines
    lines = socket_lines(spark, host, port)
    counts = (lines.withColumn("word", F.explode(space_tokens("line")))
              .groupBy(F.window("ts", interval), "word").agg(F.count(F.lit(1)).alias("n")))
    return start_stream(counts.writeStream.outputMode("update").format("console")
                  .option("numRows", 10), checkpoint, "socket_word_count", False, interval)


# ---------------------------------------------------------------- result SQL (DuckDB)
LINE_MESSAGES_SQL = """
WITH msgs AS (SELECT DISTINCT ON (topic, kafka_partition, msg_offset) * FROM topic_records),
tokens AS (
  SELECT msg_time,
         unnest(CASE WHEN msg_value <> '' AND rtrim(msg_value, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(msg_value, ' '), ' ') END) AS word
  FROM msgs WHERE topic = 'lines')
"""

STREAM_RUNNING_WORD_COUNT_SQL = LINE_MESSAGES_SQL + """
SELECT word, count(*)::BIGINT AS n FROM tokens GROUP BY word
"""

STREAM_BATCH_WORD_COUNT_SQL = LINE_MESSAGES_SQL + """
SELECT time_bucket(INTERVAL 5 SECOND, timezone('UTC', msg_time), TIMESTAMP '1970-01-01') AS window_start,
       time_bucket(INTERVAL 5 SECOND, timezone('UTC', msg_time), TIMESTAMP '1970-01-01')
         + INTERVAL 5 SECOND AS window_end,
       word, count(*)::BIGINT AS n
FROM tokens GROUP BY ALL
"""

SEARCH_WINDOWS_SQL = """
WITH msgs AS (
  SELECT DISTINCT ON (topic, kafka_partition, msg_offset) *,
         string_split(rtrim(msg_value, ' '), ' ') AS fields
  FROM topic_records),
searches AS (SELECT timezone('UTC', msg_time) AS t, fields[2] AS keyword FROM msgs
             WHERE topic = 'searches' AND len(fields) = 2 AND fields[1] <> '' AND fields[2] <> ''),
placed AS (
  SELECT time_bucket(INTERVAL 10 SECOND, t, TIMESTAMP '1970-01-01')
           - to_seconds(10 * k) AS window_start, keyword
  FROM searches, range(0, 6) AS r(k)),
counts AS (
  SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, keyword,
         count(*)::BIGINT AS n
  FROM placed GROUP BY ALL)
"""

STREAM_SLIDING_SEARCH_COUNT_SQL = SEARCH_WINDOWS_SQL + """
SELECT window_start, window_end, keyword, n FROM counts
"""

STREAM_HOT_KEYWORDS_SQL = SEARCH_WINDOWS_SQL + """
SELECT window_start, window_end, keyword, n, rank FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, keyword)::INTEGER AS rank
  FROM counts) WHERE rank <= 3
"""

STREAM_HOT_PRODUCTS_SQL = """
WITH msgs AS (
  SELECT DISTINCT ON (topic, kafka_partition, msg_offset) *,
         string_split(rtrim(msg_value, ' '), ' ') AS fields
  FROM topic_records),
clicks AS (SELECT timezone('UTC', msg_time) AS t, fields[2] AS product, fields[3] AS category
           FROM msgs WHERE topic = 'product_clicks' AND len(fields) = 3
             AND fields[1] <> '' AND fields[2] <> '' AND fields[3] <> ''),
placed AS (
  SELECT time_bucket(INTERVAL 10 SECOND, t, TIMESTAMP '1970-01-01')
           - to_seconds(10 * k) AS window_start, category, product
  FROM clicks, range(0, 6) AS r(k)),
counts AS (
  SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, category, product,
         count(*)::BIGINT AS n
  FROM placed GROUP BY ALL)
SELECT window_start, window_end, category, product, n, rank FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start, category
                               ORDER BY n DESC, product)::INTEGER AS rank
  FROM counts) WHERE rank <= 3
"""

DEDUPE_REPLAYED_RECORDS_SQL = """
SELECT DISTINCT topic, kafka_partition, msg_offset, timezone('UTC', msg_time) AS msg_time,
       msg_key, msg_value
FROM topic_records
"""
