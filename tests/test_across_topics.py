"""Streams that relate messages across topics: stops, restarts, copies and late messages.

The messages are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
import subprocess
import sys
from collections import Counter, defaultdict

import pytest
from pyspark import cloudpickle
from pyspark.errors import StreamingQueryException
from pyspark.sql.readwriter import DataFrameWriter
from test_streaming import T0, write_records

from loglens.streaming import archive, funnel


def message(topic: str, offset: int, seconds: float, value: str, partition: int = 0) -> tuple:
    return (topic, partition, offset, T0 + dt.timedelta(seconds=seconds), None, value)


def stored(spark, out):
    return {kind: Counter((r["topic"], r["kafka_partition"], r["msg_offset"], r["msg_value"]) for r in archive.read_messages(spark, out, kind).collect())
            for kind in ("archive", "quarantine")}


@pytest.mark.parametrize("output", ["archive", "quarantine", "ledger", "seen", "commits"])
def test_a_stop_between_two_outputs_loses_and_repeats_nothing(spark, tmp_dir, monkeypatch, output):
    src, out, ckpt = (f"{tmp_dir}/{d}" for d in ("src", "out", "ckpt"))
    write_records(src, 0, [message("searches", 0, 1, "u kw"), message("searches", 1, 2, "u"), message("lines", 0, 3, "a b"),
                           message("searches", 0, 1, "u kw")])
    first = archive.archive_bus_messages(spark, src, out, ckpt).count()
    before = stored(spark, out)
    # copies of the first file's messages, a late message and an offset far ahead
    write_records(src, 1, [message("searches", 0, 1, "u kw"), message("searches", 1, 2, "u"), message("searches", 2, -1800, "v kw "),
                           message("searches", 70_000, 9, "w kw"), message("product_clicks", 5, 4, "u  p c")])
    write = DataFrameWriter.parquet

    def full_disk(self, path, *args, **kwargs):
        if f"/{output}/" in path:
            raise OSError("no space left")
        write(self, path, *args, **kwargs)

    with monkeypatch.context() as broken, pytest.raises((StreamingQueryException, OSError)):
        broken.setattr(DataFrameWriter, "parquet", lambda self, path, *a, **k: full_disk(self, path, *a, **k) if "batch_id=1" in path
                       else write(self, path, *a, **k))
        archive.archive_bus_messages(spark, src, out, ckpt)
    assert first == 2 and stored(spark, out) == before
    ledger = archive.archive_bus_messages(spark, src, out, ckpt)
    rows = {(r["topic"], r["hour"].hour): tuple(r)[2:] for r in ledger.collect()}
    hour = ledger.where("topic = 'lines'").first()["hour"].hour
    assert rows == {("searches", hour): (2, 1, 3), ("searches", (hour - 1) % 24): (1, 0, 0), ("lines", hour): (1, 0, 0), ("product_clicks", hour): (0, 1, 0)}
    assert stored(spark, out) == {
        "archive": Counter([("searches", 0, 0, "u kw"), ("searches", 0, 2, "v kw "), ("searches", 0, 70_000, "w kw"), ("lines", 0, 0, "a b")]),
        "quarantine": Counter([("searches", 0, 1, "u"), ("product_clicks", 0, 5, "u  p c")])}


def test_copies_are_found_after_the_bitmaps_are_folded(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(archive, "WHOLE_BITMAPS_EVERY", 2)
    archive.init_archive(spark, tmp_dir)
    write = archive.archive_writer(tmp_dir, remember="1 hour")
    schema = archive.schema_of("topic_records")
    for batch in range(6):
        rows = [message("lines", offset, offset, "x") for offset in range(batch + 1)]
        write(spark.createDataFrame(rows, schema), batch)
    assert [tuple(r)[2:] for r in archive.read_ledger(spark, tmp_dir).collect()] == [(6, 0, 15)]


def funnel_runs(messages):
    """Completed runs, user by user and ad click by ad click."""
    steps = defaultdict(lambda: defaultdict(set))
    for topic, _, _, time, _, value in messages:
        fields = value.rstrip(" ").split(" ")
        if all(fields) and len(fields) == funnel.STEPS[topic]:
            steps[fields[1] if topic == "ad_clicks" else fields[0]][topic].add(time)
    runs = []
    for user, times in steps.items():
        used = T0 - dt.timedelta(days=9)
        for ad in sorted(times["ad_clicks"]):
            click = max((t for t in times["product_clicks"] if used < t < ad), default=None)
            search = max((t for t in times["searches"] if click and used < t < click), default=None)
            if search and ad - search <= dt.timedelta(minutes=30):
                runs.append((user, search, click, ad))
                used = ad
    return sorted(runs)


def test_funnel_reports_each_run_once_and_forgets_old_steps(spark, tmp_dir):
    src, ckpt = f"{tmp_dir}/src", f"{tmp_dir}/ckpt"
    random.seed(8)
    messages = []
    for i in range(900):
        topic, user = random.choice(list(funnel.STEPS)), f"u{random.randrange(9)}"
        value = {"searches": f"{user} kw", "product_clicks": f"{user} p c", "ad_clicks": f"17 {user}"}[topic]
        # times tie now and then, and lag up to half an hour behind earlier offsets
        messages.append(message(topic, i, 15 * i - random.choice([0, 0, 0, random.randrange(1800)]), value if i % 40 else "broken"))
    messages += random.sample(messages, 30)
    messages.sort(key=lambda m: m[2])
    for part in range(3):
        write_records(src, part, messages[300 * part:300 * (part + 1) if part < 2 else None])
        found = funnel.live_ad_funnel(spark, src, ckpt, at_end=part == 2)
    runs = sorted((r[0], *(t.astimezone(dt.timezone.utc) for t in r[1:])) for r in found.collect())
    assert runs == funnel_runs(messages) and len(runs) > 20
    state = spark.read.format("statestore").option("stateVarName", "steps").load(ckpt)
    assert state.count() == 0


def test_searches_wait_for_a_click_across_a_restart(spark, tmp_dir):
    src, ckpt = f"{tmp_dir}/src", f"{tmp_dir}/ckpt"
    write_records(src, 0, [message("searches", 0, 0, "a kw"), message("searches", 1, 0, "b kw"), message("searches", 1, 0, "b kw"),
                           message("searches", 2, 5000, "c kw"), message("searches", 3, 5000, "d kw"), message("product_clicks", 0, 1800, "a p c")])
    first = funnel.searches_without_click(spark, src, ckpt, at_end=False)
    assert {r["user"] for r in first.collect()} <= {"b"}
    # both ends of the half hour count; e's click comes a second too late
    write_records(src, 1, [message("product_clicks", 1, 5000, "c p c"), message("searches", 4, 5100, "e kw"), message("product_clicks", 2, 6901, "e p c"),
                           message("searches", 1, 0, "b kw")])
    last = funnel.searches_without_click(spark, src, ckpt)
    assert sorted((r["user"], r["msg_offset"]) for r in last.collect()) == [("b", 1), ("d", 3), ("e", 4)]


def test_funnel_runs_in_a_session_that_keeps_state_elsewhere(spark, tmp_dir):
    write_records(tmp_dir, 0, [message("searches", 0, 0, "a kw"), message("product_clicks", 0, 60, "a p c"), message("ad_clicks", 0, 90, "17 a")])
    key = "spark.sql.streaming.stateStore.providerClass"
    own, other = spark.conf.get(key), "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    spark.conf.set(key, other)
    try:
        assert [r["user"] for r in funnel.live_ad_funnel(spark, tmp_dir).collect()] == ["a"]
        assert spark.conf.get(key) == other
    finally:
        spark.conf.set(key, own)


def test_funnel_runs_in_a_session_that_keeps_state_elsewhere(spark, tmp_dir):
    write_records(tmp_dir, 0, [message("searches", 0, 0, "a kw"), message("product_clicks", 0, 60, "a p c"), message("ad_clicks", 0, 90, "17 a")])
    key = "spark.sql.streaming.stateStore.providerClass"
    own, other = spark.conf.get(key), "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    spark.conf.set(key, other)
    try:
        assert [r["user"] for r in funnel.live_ad_funnel(spark, tmp_dir).collect()] == ["a"]
        assert spark.conf.get(key) == other
    finally:
        spark.conf.set(key, own)


def test_funnel_steps_load_in_workers_without_the_library():
    worker = "import pickle, sys; sys.modules['loglens'] = None; print(type(pickle.load(sys.stdin.buffer)).__name__)"
    loaded = subprocess.run([sys.executable, "-c", worker], input=cloudpickle.dumps(funnel.FunnelSteps()), capture_output=True, check=True)
    assert loaded.stdout.split() == [b"FunnelSteps"]


def test_searches_of_a_busy_user_are_not_all_held_in_one_place(spark, tmp_dir):
    src, ckpt = f"{tmp_dir}/src", f"{tmp_dir}/ckpt"
    write_records(src, 0, [message("searches", i, 600 * i, "a kw") for i in range(40)] + [message("product_clicks", 0, 6000, "a p c")])
    found = funnel.searches_without_click(spark, src, ckpt)
    assert sorted(r["msg_offset"] for r in found.collect()) == [i for i in range(40) if not 7 <= i <= 10]
    # a user's steps are kept by time: one key for each half hour in which they did something
    write_records(src, 1, [message("searches", 100 + i, 90_000 + 1800 * i, "b kw") for i in range(4)])
    funnel.searches_without_click(spark, src, ckpt, at_end=False)
    keys = [r["key"] for r in spark.read.format("statestore").load(ckpt).collect()]
    assert {k["user"] for k in keys} == {"b"} and len(keys) > 1
