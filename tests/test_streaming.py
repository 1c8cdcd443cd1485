"""Streams over files that arrive one at a time: restarts, replays and late rows.

The message-bus records are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from loglens.plans.text import word_count
from loglens.streaming import jobs

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 27, 18, 0, 0, tzinfo=UTC)
TOPIC_SCHEMA = pa.schema([("topic", pa.string()), ("kafka_partition", pa.int32()),
                          ("msg_offset", pa.int64()), ("msg_time", pa.timestamp("us", tz="UTC")),
                          ("msg_key", pa.string()), ("msg_value", pa.string())])


def write_records(folder: str, part: int, rows: list[tuple]) -> None:
    cols = list(zip(*rows)) if rows else [[] for _ in TOPIC_SCHEMA]
    table = pa.table({f.name: list(c) for f, c in zip(TOPIC_SCHEMA, cols)}, schema=TOPIC_SCHEMA)
    table_dir = os.path.join(folder, "topic_records.parquet")
    os.makedirs(table_dir, exist_ok=True)
    path = os.path.join(table_dir, f"part-{part:04d}.parquet")
    pq.write_table(table, path)
    # files arrive in part order: give each a distinct modification time
    stamp = 1_700_000_000 + 10 * part
    os.utime(path, (stamp, stamp))


def line(offset: int, seconds: float, text: str, partition: int = 0) -> tuple:
    return ("lines", partition, offset, T0 + dt.timedelta(seconds=seconds), None, text)


def search(offset: int, seconds: float, user: str, kw: str) -> tuple:
    return ("searches", 0, offset, T0 + dt.timedelta(seconds=seconds), user, f"{user} {kw}")


def as_dict(df, key="word", value="n"):
    return {r[key]: r[value] for r in df.collect()}


def test_running_word_count_resumes_after_a_stop(spark, tmp_dir):
    src = os.path.join(tmp_dir, "src")
    os.makedirs(src)
    out, ckpt = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ckpt")
    first = [line(0, 1, "a b  b"), line(1, 2, ""), line(2, 3, "   ")]
    write_records(src, 0, first)
    partial = as_dict(jobs.stream_running_word_count(spark, src, out, ckpt))
    assert partial == {"a": 1, "b": 2, "": 2}
    # the second file replays offset 0 and adds new lines, one of them late
    second = [line(0, 1, "a b  b"), line(3, 4, "a c"), line(4, 0.5, " late", partition=1)]
    write_records(src, 1, second)
    final = as_dict(jobs.stream_running_word_count(spark, src, out, ckpt))
    assert final == {"a": 2, "b": 2, "": 3, "c": 1, "late": 1}


def test_sliding_counts_place_each_search_in_six_windows(spark, tmp_dir):
    write_records(tmp_dir, 0, [search(0, 15, "u1", "kw"), search(1, 15, "u1", "kw"),
                               search(1, 15, "u1", "kw"), search(2, 61, "u2", "kw"),
                               search(3, 62, "u2", "bad payload extra")])
    counts = jobs.stream_sliding_search_count(spark, tmp_dir)
    rows = {(r["window_start"].replace(tzinfo=None), r["keyword"]): r["n"]
            for r in counts.collect()}
    base = T0.replace(tzinfo=None)
    starts_15 = [base + dt.timedelta(seconds=s) for s in (-40, -30, -20, -10, 0, 10)]
    for start in starts_15:
        assert rows[(start, "kw")] == 2 + (1 if start + dt.timedelta(seconds=60) > base +
                                           dt.timedelta(seconds=61) else 0)
    assert len(rows) == 11  # windows starting -40 s .. 60 s


def test_hot_keywords_rank_ties_by_keyword(spark, tmp_dir):
    write_records(tmp_dir, 0, [search(i, 5, f"u{i}", kw)
                               for i, kw in enumerate(["b", "a", "c", "d", "d"])])
    top = jobs.stream_hot_keywords(spark, tmp_dir).where(
        F.col("window_start") == F.lit(T0.replace(tzinfo=None)))
    assert [(r["keyword"], r["n"], r["rank"]) for r in top.orderBy("rank").collect()] == [
        ("d", 2, 1), ("a", 1, 2), ("b", 1, 3)]


def test_live_board_follows_every_batch_and_resumes(spark, tmp_dir):
    src, ckpt = os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "ckpt")

    def board():
        rows = jobs.live_hot_keywords(spark, src, checkpoint=ckpt, max_files_per_trigger=1).where(
            F.col("window_start") == F.lit(T0)).orderBy("rank").collect()
        return [(r["rank"], r["keyword"], r["n"]) for r in rows]

    write_records(src, 0, [search(i, 1, f"u{i}", kw) for i, kw in enumerate("abcd")])
    assert board() == [(1, "a", 1), (2, "b", 1), (3, "c", 1)]
    # d overtakes and c drops out, in two batches; offset 3 is a replay
    write_records(src, 1, [search(3, 1, "u3", "d"), search(4, 2, "u1", "d")])
    write_records(src, 2, [search(5, 3, "u1", "d"), search(6, 59, "u1", "b"), search(7, 60, "u1", "c")])
    assert board() == [(1, "d", 3), (2, "b", 2), (3, "a", 1)]
    assert board() == [(1, "d", 3), (2, "b", 2), (3, "a", 1)]


def test_watermarked_count_drops_rows_behind_the_watermark(spark, tmp_dir):
    write_records(tmp_dir, 0, [search(0, 0, "u1", "kw"), search(1, 600, "u2", "kw")])
    write_records(tmp_dir, 1, [search(3, 1200, "u4", "kw")])
    write_records(tmp_dir, 2, [search(2, 5, "u3", "kw")])
    out = jobs.stream_watermarked_search_count(spark, tmp_dir, delay="2 minutes", max_files_per_trigger=1)
    starts = {r["window_start"].replace(tzinfo=None): r["n"] for r in out.collect()}
    base = T0.replace(tzinfo=None)
    # Spark drops rows older than the previous batch's watermark (8 minutes here
    # when the third file is read), so the search at 5 s is not counted
    assert starts[base] == 1
    assert all(s < base + dt.timedelta(seconds=1200 - 60) for s in starts)


def test_folder_word_count_reads_each_file_once(spark, tmp_dir):
    landing = os.path.join(tmp_dir, "landing")
    os.makedirs(landing)
    out, ckpt = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ckpt")
    with open(os.path.join(landing, "a.txt"), "w") as fh:
        fh.write("x y\n\nx\n")
    assert as_dict(jobs.folder_word_count(spark, landing, out, ckpt)) == {"x": 2, "y": 1, "": 1}
    with open(os.path.join(landing, "b.txt"), "w") as fh:
        fh.write("y z  \n")
    final = as_dict(jobs.folder_word_count(spark, landing, out, ckpt))
    assert final == {"x": 2, "y": 2, "z": 1, "": 1}
    lines = spark.createDataFrame([("x y",), ("",), ("x",), ("y z  ",)], "line string")
    assert final == as_dict(word_count(lines))


def test_dedupe_keeps_one_copy_across_a_restart(spark, tmp_dir):
    src = os.path.join(tmp_dir, "src")
    os.makedirs(src)
    out, ckpt = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ckpt")
    write_records(src, 0, [line(0, 1, "a"), line(1, 2, "b"), line(1, 2, "b")])
    first = jobs.dedupe_replayed_records(spark, src, out, ckpt)
    assert sorted(r["msg_offset"] for r in first.collect()) == [0, 1]
    # after the stop, a replay of offset 1 arrives together with a new message
    write_records(src, 1, [line(1, 2, "b"), line(2, 3, "c")])
    final = jobs.dedupe_replayed_records(spark, src, out, ckpt)
    assert sorted(r["msg_offset"] for r in final.collect()) == [0, 1, 2]


def test_backfill_equals_the_streamed_blacklist_filter(spark, sf001):
    from helpers import rows_of, same_bag
    from loglens.plans.topics import ad_click_blacklist_backfill_job
    assert same_bag(rows_of(ad_click_blacklist_backfill_job(spark, sf001)),
                    rows_of(jobs.stream_ad_click_blacklist(spark, sf001)))


def test_interval_counts_add_up_to_running_counts(spark, sf001):
    from helpers import rows_of, same_bag
    intervals = jobs.stream_batch_word_count(spark, sf001).groupBy("word").agg(
        F.sum("n").alias("n"))
    assert same_bag(rows_of(intervals), rows_of(jobs.stream_running_word_count(spark, sf001)))


def test_table_streams_alike_as_file_and_as_folder(spark, tmp_dir):
    rows = [line(i, i, f"w{i % 3} x") for i in range(12)]
    for part in range(3):
        write_records(os.path.join(tmp_dir, "folder"), part, rows[part::3])
    write_records(os.path.join(tmp_dir, "all"), 0, rows)
    os.makedirs(os.path.join(tmp_dir, "file"))
    os.rename(os.path.join(tmp_dir, "all", "topic_records.parquet", "part-0000.parquet"),
              os.path.join(tmp_dir, "file", "topic_records.parquet"))
    got = [as_dict(jobs.stream_running_word_count(spark, os.path.join(tmp_dir, d))) for d in ("folder", "file")]
    assert got[0] == got[1] == {"w0": 4, "w1": 4, "w2": 4, "x": 12}


def test_message_half_an_hour_late_is_counted_and_checkpoint_alone_resumes(spark, tmp_dir):
    src, ckpt = os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "ckpt")
    for part, row in enumerate([line(0, 0, "a"), line(1, 1800, "b"), line(2, 0, "c")]):
        write_records(src, part, [row])
        last = as_dict(jobs.stream_running_word_count(spark, src, checkpoint=ckpt))
    assert last == {"a": 1, "b": 1, "c": 1}
