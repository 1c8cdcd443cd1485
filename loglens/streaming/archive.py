"""Archive a message bus: one stream with several outputs that commit together.

Every micro-batch sorts its messages into new valid ones (the archive), new invalid ones
(the quarantine) and copies of messages seen before, and counts the three by topic and
hour (the ledger). Each output of batch N goes to a folder of its own, ``batch_id=N``, and
counts once the batch is listed in ``commits``, which is written last. A batch that stopped
half-way is repeated as a whole and replaces its own folders, so nothing is lost or doubled.

Which messages have been seen is kept as bitmaps, one bit for each offset of a topic's
partition. That takes about 125 MB for a billion messages and finds copies in any order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from loglens.functions.text import all_non_empty, payload_fields
from loglens.operators.partitioning import persisted
from loglens.plans.records import MESSAGE_IDENTITY
from loglens.sources.tables import schema_of
from loglens.streaming.jobs import locations, start_stream
from loglens.streaming.sinks import BATCH_COL, run_to_end
from loglens.streaming.sources import topic_stream

#: Number of payload fields by topic; messages of other topics may hold anything.
FIELDS = {"searches": 2, "ad_clicks": 2, "product_clicks": 3}
#: Every so many batches all bitmaps still needed are written, and lookups start from there.
WHOLE_BITMAPS_EVERY = 50

LEDGER = (StructType().add("topic", "string").add("hour", "timestamp")
          .add("archived", "long").add("quarantined", "long").add("replays", "long"))
_SEEN = (StructType().add("topic", "string").add("kafka_partition", "integer").add("bucket", "long")
         .add("bits", "binary").add("newest", "timestamp"))
_BUCKET = ("topic", "kafka_partition", "bucket")


def is_valid_message() -> Column:
    """Whether a message's payload has the fields of its topic, all non-empty."""
    fields, valid = payload_fields("msg_value"), F.lit(True)
    for topic, n in FIELDS.items():
        valid = F.when(F.col("topic") == topic, all_non_empty(fields, n)).otherwise(valid)
    return valid


def _read(spark: SparkSession, out_dir: str, output: str, schema: StructType, first: int, last: int) -> DataFrame:
    """What batches ``first`` to ``last`` wrote to an output; other folders are not opened."""
    path = f"{out_dir}/{output}"
    logged = spark.read.schema(StructType([*schema.fields]).add(BATCH_COL, "long")).parquet(path)
    return logged.where(F.col(BATCH_COL).between(first, last)).drop(BATCH_COL)


def _was_seen(bits: Column, offset: Column) -> Column:
    """Whether the bit of ``offset`` is set in the bitmap of its bucket."""
    at = F.bitmap_bit_position(offset)
    byte = F.conv(F.hex(F.substring(bits, (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.pmod(F.floor(byte / F.pow(F.lit(2), at % 8)), F.lit(2)) == 1, F.lit(False))


def archive_writer(out_dir: str, remember: str = "1 day") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that sorts a batch into archive, quarantine and ledger.

    Offsets are forgotten when their bucket's newest message is older than the newest of
    all by ``remember``; a copy that comes later than that is archived again.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def put(df: DataFrame, output: str) -> None:
            df.write.mode("overwrite").parquet(f"{out_dir}/{output}/{BATCH_COL}={batch_id}")

        whole = batch_id % WHOLE_BITMAPS_EVERY == 0
        start = max(0, batch_id - 1 - (batch_id - 1) % WHOLE_BITMAPS_EVERY)
        seen = _read(spark, out_dir, "seen", _SEEN, start if batch_id else -1, batch_id - 1)
        seen = seen.groupBy(*_BUCKET).agg(F.bitmap_or_agg("bits").alias("bits"), F.max("newest").alias("newest"))

        values = [c for c in batch.columns if c not in MESSAGE_IDENTITY]
        messages = (batch.groupBy(*MESSAGE_IDENTITY).agg(F.min(F.struct(*values)).alias("v"), F.count("*").alias("copies"))
                    .select(*MESSAGE_IDENTITY, "v.*", "copies")
                    .withColumn("bucket", F.bitmap_bucket_number("msg_offset")))
        messages = messages.join(seen.drop("newest"), list(_BUCKET), "left")
        messages = persisted(messages.withColumn("new", ~_was_seen(F.col("bits"), F.col("msg_offset")))
                             .withColumn("valid", is_valid_message()).drop("bits"))
        try:
            put(messages.where("new AND valid").select(batch.columns), "archive")
            put(messages.where("new AND NOT valid").select(batch.columns), "quarantine")
            put(messages.groupBy("topic", F.date_trunc("hour", "msg_time").alias("hour")).agg(
                F.count_if(F.expr("new AND valid")).alias("archived"), F.count_if(F.expr("new AND NOT valid")).alias("quarantined"),
                (F.sum("copies") - F.count_if("new")).alias("replays")), "ledger")
            bits = messages.where("new").groupBy(*_BUCKET).agg(
                F.bitmap_construct_agg(F.bitmap_bit_position("msg_offset")).alias("bits"), F.max("msg_time").alias("newest"))
            if whole:
                bits = bits.unionByName(seen).groupBy(*_BUCKET).agg(F.bitmap_or_agg("bits").alias("bits"), F.max("newest").alias("newest"))
                last = bits.agg(F.max("newest") - F.expr(f"INTERVAL {remember}")).first()[0]
                bits = bits if last is None else bits.where(F.col("newest") >= F.lit(last))
            put(bits, "seen")
            put(spark.range(1).coalesce(1), "commits")
        finally:
            messages.unpersist()
    return write


def init_archive(spark: SparkSession, out_dir: str) -> None:
    """Create the outputs, empty, so that they can be read before the first batch."""
    messages = schema_of("topic_records")
    for output, schema in {"archive": messages, "quarantine": messages, "ledger": LEDGER, "seen": _SEEN,
                           "commits": StructType().add("id", "long")}.items():
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{out_dir}/{output}/{BATCH_COL}=-1")


def _committed(spark: SparkSession, out_dir: str, output: str, schema: StructType) -> DataFrame:
    commits = spark.read.schema(StructType().add("id", "long").add(BATCH_COL, "long")).parquet(f"{out_dir}/commits")
    last = commits.agg(F.max(BATCH_COL)).first()[0]
    return _read(spark, out_dir, output, schema, 0, -1 if last is None else last)


def read_messages(spark: SparkSession, out_dir: str, output: str = "archive") -> DataFrame:
    """The messages in the ``archive`` or the ``quarantine``, of whole batches only."""
    return _committed(spark, out_dir, output, schema_of("topic_records"))


def read_ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per topic and hour of the messages' time: archived, quarantined and repeated ones."""
    counts = _committed(spark, out_dir, "ledger", LEDGER)
    return counts.groupBy("topic", "hour").agg(*[F.sum(c).alias(c) for c in ("archived", "quarantined", "replays")])


def start_archive(spark: SparkSession, messages: DataFrame, out_dir: str, checkpoint: str, available_now: bool = False,
                  processing_time: str | None = "1 minute", remember: str = "1 day") -> StreamingQuery:
    """Start archiving any stream of message-bus records, see :mod:`loglens.streaming.sources`."""
    init_archive(spark, out_dir)
    return start_stream(messages.writeStream.foreachBatch(archive_writer(out_dir, remember)), checkpoint, "archive_bus_messages",
                        available_now, processing_time)


def archive_bus_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None, checkpoint: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Archive all stored messages and return the ledger; the same ``checkpoint`` resumes a stopped run."""
    out, ckpt = locations(spark, "archive_bus_messages", "archive", out_dir, checkpoint)
    run_to_end(start_archive(spark, topic_stream(spark, data_dir, max_files_per_trigger), out, ckpt, available_now=True))
    return read_ledger(spark, out)


#: The ledger as one SQL statement over the stored messages.
ARCHIVE_LEDGER_SQL = """
WITH messages AS (
  SELECT topic, kafka_partition, msg_offset, any_value(msg_time) AS t, count(*) AS copies,
         string_split(rtrim(any_value(msg_value), ' '), ' ') AS f
  FROM topic_records GROUP BY topic, kafka_partition, msg_offset),
checked AS (
  SELECT *, CASE WHEN topic IN ('searches', 'ad_clicks') THEN len(f) = 2 AND NOT list_contains(f, '')
                 WHEN topic = 'product_clicks' THEN len(f) = 3 AND NOT list_contains(f, '') ELSE true END AS valid
  FROM messages)
SELECT topic, date_trunc('hour', timezone('UTC', t)) AS hour, count(*) FILTER (valid) AS archived,
       count(*) FILTER (NOT valid) AS quarantined, CAST(sum(copies - 1) AS BIGINT) AS replays
FROM checked GROUP BY ALL
"""
