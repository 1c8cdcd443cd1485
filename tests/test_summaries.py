"""Sketches, stored summaries, deliveries and graph scores against plain versions.

All rows are made up for the tests.
"""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglens.operators.ranking import rows_below
from loglens.plans import audience, coverage, importance, readers, traffic
from loglens.sources.delivery import deliver, read_delivery

DAY = dt.date(2026, 3, 1)


def access_rows(days: int, users: int) -> list[tuple]:
    random.seed(3)
    rows = [(str(DAY + dt.timedelta(days=random.randrange(days) if i % 3 else 0)), random.randrange(users), random.choice(["view", "view", "register"]),
             random.choice(["news", "sports", None])) for i in range(12_000)]
    return [*rows, ("2026-3-9", 1, "view", "news"), ("2026-03-02", None, "register", "news"), rows[0]]


@pytest.fixture()
def access_dir(spark, tmp_dir):
    spark.createDataFrame(access_rows(12, 9_000), "access_date string, userid long, action string, section string").withColumn(
        "pageid", F.lit(1)).withColumn("access_time", F.lit(None).cast("timestamp")).write.parquet(f"{tmp_dir}/news_access.parquet")
    return tmp_dir


def test_active_readers_day_by_day(spark, access_dir):
    known = [r for r in access_rows(12, 9_000) if r[1] is not None and len(r[0]) == 10]
    days = sorted({r[0] for r in known})
    for day in [*reversed(days), days[3]]:  # in any order, and one day twice
        got = readers.rolling_active_readers(spark, access_dir, day, f"{access_dir}/store")
    rows = {str(r["access_date"]): tuple(r)[1:] for r in got.collect()}
    assert sorted(rows) == days
    for day in days:
        def seen(back, day=day):
            return {u for d, u, *_ in known if 0 <= (dt.date.fromisoformat(day) - dt.date.fromisoformat(d)).days < back}
        ever = {u for d, u, action, _ in known if action == "register" and d <= day}
        assert rows[day] == (len(seen(7)), len(seen(28)), len(seen(7) - ever))  # few enough users to be exact


def test_profiles_day_by_day_equal_those_of_one_load(spark, access_dir):
    days = sorted({r[0] for r in access_rows(12, 9_000) if len(r[0]) == 10})
    for day in [*days[6:], *days[:6], days[0]]:
        got = readers.reader_profiles(spark, access_dir, day, f"{access_dir}/store")
    whole = readers.reader_profiles(spark, access_dir)
    assert got.exceptAll(whole).count() == whole.exceptAll(got).count() == 0 and whole.count() > 5_000


@pytest.mark.parametrize("size", [64, traffic.SKETCH_SIZE])
def test_percentiles_stay_within_their_rank_error(spark, size):
    random.seed(2)
    rows = [(f"d{min(random.randrange(40), 5)}", DAY + dt.timedelta(days=random.randrange(3)), int(random.paretovariate(0.5)), i % 7) for i in range(30_000)]
    got = {(r["device_id"], r["day"]): r for r in traffic.traffic_percentiles(
        spark.createDataFrame(rows, "device_id string, day date, up long, down long"), size).collect()}
    groups = {}
    for device, day, *sizes in rows:
        for key in {(device, day), (device, None), (None, day), (None, None)}:
            groups.setdefault(key, []).append(sizes)
    assert set(got) == set(groups)
    error = 0.002 if size == traffic.SKETCH_SIZE else 0.1
    for key, sizes in groups.items():
        n = len(sizes)
        for i, measure in enumerate(("up", "down")):
            column = np.sort([s[i] for s in sizes])
            for q in (0.5, 0.99):
                value = got[key][f"{measure}_p{round(100 * q)}"]
                below, upto = np.searchsorted(column, value, "left"), np.searchsorted(column, value, "right")
                assert below < upto and below <= (q + error) * n and upto >= (q - error) * n


@pytest.mark.parametrize("at_once", [2, 1000])
def test_coverage_counts_lines_and_files(spark, at_once):
    keywords = ["a", "ab", "b c", "é語", "😀", "none", 'q"', "A"]
    lines = [("f1", "ab ab"), ("f1", "b c é語é語"), ("f2", "xab😀"), ("f2", ""), ("f3", 'q"A'), ("f1", "a")]
    got = coverage.keyword_coverage(spark.createDataFrame([(k,) for k in [*keywords, "a"]], "keyword string"),
                                    spark.createDataFrame(lines, "path string, line string"), at_once)
    assert sorted(map(tuple, got.collect())) == sorted(
        (k, 1 + (k == "a"), sum(k in line for _, line in lines), len({p for p, line in lines if k in line})) for k in keywords)


def test_importance_solves_the_equations(spark):
    random.seed(1)
    moves = {(q, p): random.randint(1, 9) for q, p in (random.choices(range(30), k=2) for _ in range(150)) if q != p and q > 3}  # 0 to 3 lead nowhere
    weights = np.zeros((31, 31))  # page 30 has no moves at all
    for (q, p), n in moves.items():
        weights[p, q] = n
    out = weights.sum(0)
    chances = np.where(out > 0, weights / np.where(out > 0, out, 1), 1 / 31)
    expected = np.linalg.solve(np.eye(31) - 0.85 * chances, np.full(31, 0.15 / 31))
    shares = spark.createDataFrame([(q, p, n / out[q].item()) for (q, p), n in moves.items()], "source long, pageid long, share double")
    got = {r["pageid"]: r["score"] for r in importance.page_importance(spark.range(31).toDF("pageid"), shares).collect()}
    assert np.allclose([got[p] for p in range(31)], expected, rtol=0, atol=1e-10) and abs(sum(got.values()) - 1) < 1e-9
    assert importance.page_importance(spark.range(0).toDF("pageid"), shares.limit(0)).count() == 0


def test_rows_below_each_value(spark):
    values = [random.Random(5).randrange(50) for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in [*values, None]], "v int").repartition(7)
    assert {r["v"]: r["below"] for r in rows_below(df, "v").collect()} == {v: sum(x < v for x in values) for v in set(values)}


def test_a_delivery_arrives_whole_or_not_at_all(spark, tmp_dir):
    rows = spark.range(0, 400, 1, 4).withColumn("name", F.concat(F.lit("n"), "id"))
    target = f"{tmp_dir}/target"
    assert read_delivery(spark, target, "june", rows.schema).count() == 0
    # the last of the four tasks fails after it has written some rows
    broken = rows.withColumn("name", F.when(F.col("id") == 399, F.raise_error(F.lit("lost"))).otherwise(F.col("name")))
    with pytest.raises(Exception, match="lost"):
        deliver(broken, target, "june")
    assert read_delivery(spark, target, "june", rows.schema).count() == 0
    for _ in range(2):
        deliver(rows, target, "june")
        assert sorted(map(tuple, read_delivery(spark, target, "june", rows.schema).collect())) == [(i, f"n{i}") for i in range(400)]
    with pytest.raises(Exception, match="lost"):
        deliver(broken, target, "june")
    deliver(rows.limit(0), target, "july")
    assert read_delivery(spark, target, "june", rows.schema).count() == 400 and read_delivery(spark, target, "july", rows.schema).count() == 0
    assert os.listdir(f"{target}/manifests")


def test_audience_subtotals_count_each_user_once_and_are_made_from_groups(spark):
    rows = [(DAY, user, city, platform, version) for user, city, platform, version in itertools.product(
        ["ann", "bob", None], ["x", "", None], ["web", "app"], ["1", "2"]) if (user, version) != ("bob", "2") and (user, city) != ("ann", "")]
    rows += 3 * rows[:5] + [(None, "ann", "x", "web", "1"), (dt.date(2026, 3, 2), None, "x", "web", "1")]
    found = audience.search_audience_breakdown(spark.createDataFrame(rows, "search_date date, user string, city string, platform string, version string"))
    expected = []
    for kept in itertools.product([True, False], repeat=3):
        groups = collections.defaultdict(list)
        for date, user, *values in rows:
            groups[date, *(v if k else None for v, k in zip(values, kept, strict=True))].append(user)
        expected += [(*group, len(users), len({*users} - {None})) for group, users in groups.items()]
    assert collections.Counter(map(tuple, found.collect())) == collections.Counter(expected)
    # copies for the subtotals are made of groups, not of every user's rows
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    copies = [line for line in plan.splitlines() if "Expand" in line]
    assert copies and not any("user#" in line for line in copies)
