"""Searches, product clicks and ad clicks of a user, followed across topics as they arrive.

Both jobs give an answer only when no earlier message can still change it: when the
watermark, the newest message's time less the allowed lateness, has passed. A stream that
falls silent would never get there, so a heartbeat, a message that carries nothing but a
time, can move the watermark on. The jobs over stored messages end with one.
"""

from __future__ import annotations

import datetime as dt
import sys
from bisect import bisect_left
from collections.abc import Callable, Iterator

from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import ArrayType, StructType

from loglens.plans.records import MESSAGE_IDENTITY, valid_topic_messages
from loglens.session import DEFAULT_CONF
from loglens.sources.tables import schema_of
from loglens.streaming.jobs import MAX_LATENESS, locations, run_append
from loglens.streaming.sources import record_folder_stream, topic_stream

HEARTBEAT = "heartbeat"
WITHIN = dt.timedelta(minutes=30)

# FunnelSteps goes to its Python workers whole, not by name: the one that sets up the state
# doesn't see files given to the session (addPyFile, --py-files), so it may not find this library
register_pickle_by_value(sys.modules[__name__])


def send_heartbeat(spark: SparkSession, folder: str, time: dt.datetime | None) -> None:
    """Put a heartbeat into ``folder``; without a time only the folder is made."""
    rows = [] if time is None else [(HEARTBEAT, 0, 0, time, None, "")]
    spark.createDataFrame(rows, schema_of("topic_records")).coalesce(1).write.mode("append").parquet(folder)


def _with_heartbeats(messages: DataFrame, heartbeats: DataFrame) -> DataFrame:
    """Add a watermark that heartbeats move on too; they go no further than that."""
    def value(name: str) -> Column:
        # never null: Spark drops nulls in the columns of a join before the watermark sees the row
        empty = F.array(F.lit("")) if isinstance(messages.schema[name].dataType, ArrayType) else F.lit("")
        return F.col(name) if name in MESSAGE_IDENTITY or name == "msg_time" else empty.cast(messages.schema[name].dataType).alias(name)

    timed = messages.unionByName(heartbeats.select([value(c) for c in messages.columns])).withWatermark("msg_time", MAX_LATENESS)
    # the condition names the time, or it would be applied before the watermark as well
    return timed.where(F.when(F.col("msg_time").isNotNull(), F.col("topic") != HEARTBEAT))


def state_settings(spark: SparkSession) -> dict[str, str]:
    """Where these streams keep their state: in RocksDB, which state with timers needs, and in one part for each core.

    Every part is loaded and committed in every micro-batch, however few rows it holds.
    """
    provider = "spark.sql.streaming.stateStore.providerClass"
    settings = {provider: DEFAULT_CONF[provider]}
    try:
        cores = spark.sparkContext.defaultParallelism
    except Exception:  # a remote (Spark Connect) session has no local context
        return settings
    parts = "spark.sql.shuffle.partitions"
    return settings | {parts: str(min(cores, int(spark.conf.get(parts))))}


def _drained(spark: SparkSession, data_dir: str, name: str, build: Callable[[DataFrame], DataFrame], checkpoint: str | None,
             at_end: bool, max_files_per_trigger: int | None) -> DataFrame:
    """Run a stream over all stored messages; ``at_end`` says that no others will follow."""
    out, ckpt = locations(spark, name, "output", None, checkpoint)
    beats = f"{out}-heartbeats"
    send_heartbeat(spark, beats, None)

    def run() -> DataFrame:
        return run_append(spark, build(record_folder_stream(spark, beats)), name, out, ckpt, emits_on_watermark=True,
                          settings=state_settings(spark))

    # without a limit on files all new messages are in one micro-batch, and the last heartbeat can be in it too
    result = run() if max_files_per_trigger or not at_end else None
    if at_end:
        last = spark.read.schema(schema_of("topic_records")).parquet(f"{data_dir.rstrip('/')}/topic_records.parquet").agg(F.max("msg_time")).first()[0]
        if last is not None:
            send_heartbeat(spark, beats, last + 4 * WITHIN)  # past the lateness and the longest window
        if last is not None or result is None:
            result = run()
    return result


# ---------------------------------------------------------------- ad funnel
RUNS = "user string, searched_at timestamp, product_clicked_at timestamp, ad_clicked_at timestamp"
STEPS = {"searches": 2, "product_clicks": 3, "ad_clicks": 2}


def completed_runs(searches: list[int], clicks: list[int], ads: list[int], within: int) -> list[tuple[int, int, int]]:
    """Runs of search, product click and ad click among sorted times, ad click by ad click.

    A run takes the latest product click before the ad click and the latest search before that. It uses
    up all steps until its end.
    """
    runs, used = [], None
    for ad in ads:
        at = bisect_left(clicks, ad) - 1
        before = bisect_left(searches, clicks[at]) - 1 if at >= 0 else -1
        if before >= 0 and ad - searches[before] <= within and (used is None or searches[before] > used):
            runs.append((searches[before], clicks[at], ad))
            used = ad
    return runs


class FunnelSteps(StatefulProcessor):
    """One user's recent steps; an ad click is judged once the watermark has passed it.

    Times are microseconds. Steps that are too old for any ad click to come are dropped,
    and a user without steps has no state. A user's timer is set for what is due first, and
    then does all that is due.
    """

    def __init__(self, within: dt.timedelta = WITHIN) -> None:
        self.within = within // dt.timedelta(microseconds=1)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.steps = handle.getValueState("steps", "searches array<bigint>, product_clicks array<bigint>, ad_clicks array<bigint>")

    def _load(self) -> list[list[int]]:
        return [list(times or ()) for times in self.steps.get() or ((), (), ())]

    def _due(self, steps: list[list[int]]) -> int | None:
        """When an ad click can be judged or a step is too old, in milliseconds."""
        searches, clicks, ads = steps
        due = [times[0] + wait for times, wait in ((searches, self.within), (clicks, self.within), (ads, 0)) if times]
        return min(due) // 1_000 + 1 if due else None

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: object) -> Iterator[Row]:
        held = self._load()
        steps = dict(zip(STEPS, map(set, held), strict=True))
        for row in rows:
            steps[row.topic].add(row.at)
        new = [sorted(times) for times in steps.values()]
        self.steps.update(tuple(new))
        due = self._due(new)
        if due != self._due(held):  # steps are only added here, so it can only be earlier
            self.handle.registerTimer(due)
        return iter(())

    def handleExpiredTimer(self, key: tuple, timerValues: object, expiredTimerInfo: object) -> Iterator[Row]:
        steps = self._load()
        if not any(steps):
            return
        searches, clicks, ads = steps
        now = timerValues.getCurrentWatermarkInMs() * 1_000
        judged = bisect_left(ads, now)
        runs = completed_runs(searches, clicks, ads[:judged], self.within)
        oldest = max(now - self.within, runs[-1][2] + 1 if runs else 0)
        left = [searches[bisect_left(searches, oldest):], clicks[bisect_left(clicks, oldest):], ads[judged:]]
        if any(left):
            self.steps.update(tuple(left))
            self.handle.registerTimer(self._due(left))
        else:
            self.steps.clear()
        for run in runs:
            searched, clicked, ended = (dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=t) for t in run)
            yield Row(user=key[0], searched_at=searched, product_clicked_at=clicked, ad_clicked_at=ended)

    def close(self) -> None:
        pass


def ad_funnel(messages: DataFrame, heartbeats: DataFrame, within: dt.timedelta = WITHIN) -> DataFrame:
    """Users who search, then click a product, then click an ad, all ``within`` a time, as a stream.

    Copies of a message change nothing: a user's steps are a set of times.
    """
    parts = [valid_topic_messages(messages, topic, n).withColumn("user", F.get("fields", n - 1 if topic == "ad_clicks" else 0))
             for topic, n in STEPS.items()]
    steps = parts[0].unionByName(parts[1]).unionByName(parts[2]).select("topic", "user", "msg_time")
    timed = _with_heartbeats(steps, heartbeats).withColumn("at", F.unix_micros("msg_time"))
    return timed.groupBy("user").transformWithState(FunnelSteps(within), StructType.fromDDL(RUNS), "Append", "eventTime")


def live_ad_funnel(spark: SparkSession, data_dir: str, checkpoint: str | None = None, at_end: bool = True,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Completed runs from search over product click to ad click within 30 minutes.

    With ``at_end=False`` the latest half hour stays open, and the same ``checkpoint`` goes on with it.
    """
    return _drained(spark, data_dir, "live_ad_funnel",
                    lambda beats: ad_funnel(topic_stream(spark, data_dir, max_files_per_trigger), beats), checkpoint, at_end, max_files_per_trigger)


# ---------------------------------------------------------------- searches without a click
def unanswered_searches(messages: DataFrame, heartbeats: DataFrame, within: dt.timedelta = WITHIN) -> DataFrame:
    """Searches that their user didn't follow by a product click ``within`` a time, as a stream.

    A user's steps are gathered in windows of twice that time, each starting ``within`` after the one
    before. A search belongs to the window that has it in its first half, which has every click that can
    answer it, and is reported once the watermark has passed the window.
    """
    searches = valid_topic_messages(messages, "searches", 2).withColumn("keyword", F.get("fields", 1))
    clicks = valid_topic_messages(messages, "product_clicks", 3).withColumn("keyword", F.lit(None).cast("string"))
    steps = searches.unionByName(clicks).select(*MESSAGE_IDENTITY, "msg_time", F.get("fields", 0).alias("user"), "keyword")
    size = within // dt.timedelta(microseconds=1)
    placed = _with_heartbeats(steps, heartbeats).withColumn("span", F.window("msg_time", f"{2 * size} microseconds", f"{size} microseconds"))
    is_search = F.col("topic") == "searches"
    wanted = placed.where(~is_search | (F.col("msg_time") < F.col("span.start") + F.lit(within)))
    # sets, so that copies of a message count once
    gathered = wanted.groupBy("span", "user").agg(
        F.collect_set(F.when(is_search, F.struct("kafka_partition", "msg_offset", "msg_time", "keyword"))).alias("searches"),
        F.collect_set(F.when(~is_search, F.col("msg_time"))).alias("clicks"))
    open_ones = F.filter("searches", lambda s: ~F.exists("clicks", lambda c: c.between(s["msg_time"], s["msg_time"] + F.lit(within))))
    return gathered.select("user", F.inline(open_ones)).select("kafka_partition", "msg_offset", "msg_time", "user", "keyword")


def searches_without_click(spark: SparkSession, data_dir: str, checkpoint: str | None = None, at_end: bool = True,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Searches that led to no product click of the same user within 30 minutes.

    With ``at_end=False`` searches that may still get a click are left for the next run with the same ``checkpoint``.
    """
    return _drained(spark, data_dir, "searches_without_click",
                    lambda beats: unanswered_searches(topic_stream(spark, data_dir, max_files_per_trigger), beats),
                    checkpoint, at_end, max_files_per_trigger)


SEARCHES_WITHOUT_CLICK_SQL = """
WITH messages AS (
  SELECT DISTINCT ON (topic, kafka_partition, msg_offset) *, string_split(rtrim(msg_value, ' '), ' ') AS f FROM topic_records),
valid AS (SELECT * FROM messages WHERE NOT list_contains(f, '') AND len(f) = CASE topic WHEN 'searches' THEN 2 WHEN 'product_clicks' THEN 3 END)
SELECT kafka_partition, msg_offset, timezone('UTC', msg_time) AS msg_time, f[1] AS user, f[2] AS keyword
FROM valid s
WHERE topic = 'searches' AND NOT EXISTS (
  FROM valid c WHERE c.topic = 'product_clicks' AND c.f[1] = s.f[1]
    AND c.msg_time BETWEEN s.msg_time AND s.msg_time + INTERVAL 30 MINUTE)
"""
