"""Properties of the queries whose exact rows are not fixed (samples, draws,
partition tags) and laws that must hold whatever the partitioning."""

from __future__ import annotations

import contextlib
import io
import json
import math

from pyspark.sql import functions as F

from helpers import duck, rows_of, same_bag, sql_rows
from loglens.plans import news, search, text, traffic
from loglens.sources.tables import read_table
from loglens.sources.tables import schema_of as read_schema


def test_sample_is_a_repeatable_sub_multiset_of_the_right_size(spark, sf001):
    lines = [r["line"] for r in read_table(spark, sf001, "device_log").collect()]
    first = [r["line"] for r in traffic.sample_device_lines_job(spark, sf001).collect()]
    again = [r["line"] for r in traffic.sample_device_lines_job(spark, sf001).collect()]
    assert sorted(first) == sorted(again)
    pool: dict[str, int] = {}
    for x in lines:
        pool[x] = pool.get(x, 0) + 1
    for x in first:
        pool[x] -= 1
        assert pool[x] >= 0
    n = len(lines)
    assert abs(len(first) - 0.1 * n) <= 4 * math.sqrt(0.09 * n)


def test_lottery_draws_distinct_candidates_repeatably(spark, sf001):
    users = {r["user"] for r in search.distinct_user_days_job(spark, sf001).collect()}
    won = [r["user"] for r in search.lottery_winners_job(spark, sf001).collect()]
    assert len(won) == len(set(won)) == min(3, len(users))
    assert set(won) <= users
    assert won == [r["user"] for r in search.lottery_winners_job(spark, sf001).collect()]
    other = [r["user"] for r in search.lottery_winners_job(spark, sf001, seed=99).collect()]
    assert len(other) == 3


def test_take_first_lines_returns_input_rows(spark, sf001):
    rows = rows_of(text.take_first_lines_job(spark, sf001))
    assert len(rows) == 10
    all_rows = set(rows_of(read_table(spark, sf001, "text_lines")))
    assert set(rows) <= all_rows and len(set(rows)) == 10


def test_rebalance_keeps_rows_and_ends_with_the_merged_count(spark, sf001):
    out = traffic.rebalanced_device_lines_job(spark, sf001)
    assert out.rdd.getNumPartitions() == 20
    assert same_bag(rows_of(out), rows_of(read_table(spark, sf001, "device_log")))
    small = traffic.rebalanced_device_lines_job(spark, sf001, spread_to=7, merge_to=3)
    assert same_bag(rows_of(small), rows_of(out))


def test_partition_tags_are_numbered_from_one(spark, sf001):
    tagged = traffic.partition_index_tags_job(spark, sf001)
    parts = tagged.rdd.getNumPartitions()
    tags = {r["partition_no"] for r in tagged.select("partition_no").distinct().collect()}
    assert tags and min(tags) >= 1 and max(tags) <= parts
    assert tagged.count() == read_table(spark, sf001, "device_log").count()


def test_results_do_not_depend_on_shuffle_partitions(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows_of(text.word_count_job(spark, sf001))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows_of(text.word_count_job(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert same_bag(one, many)
    tokens = read_table(spark, sf001, "text_lines").select(
        F.explode(F.when((F.col("line") != "") & (F.rtrim("line") == ""),
                         F.array().cast("array<string>"))
                  .otherwise(F.split(F.rtrim("line"), " ", -1)))).count()
    assert sum(int(r[1][1]) for r in one) == tokens


def test_approximate_uv_is_within_its_error_bound(spark, sf001):
    con = duck(sf001)
    exact = {(r[0], r[1]): r[2] for r in con.execute(
        "SELECT access_date, pageid, count(DISTINCT userid) FROM news_access "
        "WHERE action = 'view' GROUP BY ALL").fetchall()}
    est = {(r[0], r[1]): r[2] for r in news.approx_page_uv_job(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] + 1 for k in exact)
    exact_kw = {(r["search_date"], r["keyword"]): r["uv"]
                for r in search.daily_keyword_uv_job(spark, sf001).collect()}
    est_kw = {(r["search_date"], r["keyword"]): r["uv_estimate"]
              for r in search.approx_daily_keyword_uv_job(spark, sf001).collect()}
    assert est_kw.keys() == exact_kw.keys()
    assert all(abs(est_kw[k] - exact_kw[k]) <= 0.05 * exact_kw[k] + 1 for k in exact_kw)


def test_device_json_round_trips(spark, sf001):
    top = {r["device_id"]: tuple(r) for r in traffic.device_traffic_top_job(spark, sf001).collect()}
    for r in traffic.device_totals_json_job(spark, sf001).collect():
        parsed = json.loads(r["json"])
        assert list(parsed) == ["device_id", "up", "down", "first_ts"]
        assert tuple(parsed.values()) == top[r["device_id"]]


def test_nightly_report_replaces_only_its_day(spark, sf001, tmp_dir):
    want = sql_rows(duck(sf001), news.PAGE_PV_SQL)
    assert same_bag(rows_of(news.page_pv_job(spark, sf001, store_dir=tmp_dir)), want)
    one_day = news.news_daily_report(spark, sf001, run_date="2026-03-15", store_dir=tmp_dir)
    assert {(r["access_date"], r["metric"]) for r in one_day.collect()} == {("2026-03-14", m) for m in news.REPORTS}
    schema = news.page_pv(read_table(spark, sf001, "news_access")).schema
    assert same_bag(rows_of(news.read_report(spark, tmp_dir, "page_pv", schema)), want)


def test_report_rerun_leaves_no_stale_rows(spark, tmp_dir):
    def report(rows):
        return spark.createDataFrame(rows, "access_date string, pageid bigint, pv bigint")

    news.write_report(spark, report([("2026-03-01", 1, 5), ("2026-03-02", 1, 6), (None, 2, 1)]), tmp_dir, "r")
    back = news.write_report(spark, report([]), tmp_dir, "r", day="2026-03-01")
    assert sorted(map(str, back.collect())) == sorted(map(str, report([("2026-03-02", 1, 6), (None, 2, 1)]).collect()))
    assert news.write_report(spark, report([("2026-03-03", 4, 1)]), tmp_dir, "r").count() == 1


def test_samples_do_not_depend_on_partitioning(spark, sf001):
    from loglens.operators.sampling import sample_n
    users = spark.range(500).withColumnRenamed("id", "user")
    draws = {tuple(r["user"] for r in sample_n(users.repartition(n), 5, seed=3).collect()) for n in (1, 4, 9)}
    assert len(draws) == 1
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    samples = []
    try:
        for size in ("128m", "64k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            samples.append(sorted(r["line"] or "" for r in traffic.sample_device_lines_job(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert samples[0] == samples[1] and samples[0]


def test_repeated_daily_append_adds_only_missing_rows(spark, tmp_dir):
    import os
    from loglens.plans.storage import append_daily_batches_job
    schema = read_schema("news_access")
    one = ("2026-03-01", None, 1, 2, "a", "view")
    rows = [[one], [one, one, ("2026-03-01", None, 3, 2, "a", "view")]]
    for i, day in enumerate(rows):
        os.makedirs(f"{tmp_dir}/{i}")
        spark.createDataFrame(day, schema).write.parquet(f"{tmp_dir}/{i}/news_access.parquet")
        back = append_daily_batches_job(spark, f"{tmp_dir}/{i}", target=f"{tmp_dir}/target")
        assert same_bag(rows_of(back), rows_of(spark.createDataFrame(day, schema)))


def test_partition_filter_on_written_folders_equals_input_filter(spark, sf001, tmp_dir):
    from loglens.plans.storage import partitioned_access_write_job
    back = partitioned_access_write_job(spark, sf001, root=f"{tmp_dir}/by_day")
    want = read_table(spark, sf001, "news_access").where(F.col("action") == "share")
    assert same_bag(rows_of(back.where(F.col("action") == "share")), rows_of(want))


def test_load_save_refuses_an_existing_target(spark, sf001, tmp_dir):
    from loglens.plans.storage import load_save_projection_job
    load_save_projection_job(spark, sf001, target=f"{tmp_dir}/proj")
    try:
        load_save_projection_job(spark, sf001, target=f"{tmp_dir}/proj")
    except Exception as exc:
        assert "already exists" in str(exc).lower() or "path_already_exists" in str(exc).lower()
    else:
        raise AssertionError("second save into an existing folder should fail")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_plans_push_filters_and_prune_columns(spark, sf001):
    access = read_table(spark, sf001, "news_access")
    plan = _plan(news.page_pv(access))
    assert "PushedFilters: [IsNotNull(action), EqualTo(action,view)]" in plan
    assert "ReadSchema: struct<access_date:string,pageid:bigint,action:string>" in plan
    day = _plan(news.page_pv(access, "2026-03-14"))
    assert "EqualTo(access_date,2026-03-14)" in day


def test_pipelines_stay_in_the_jvm(spark, sf001):
    for df in (search.daily_keyword_uv_job(spark, sf001), text.word_count_job(spark, sf001),
               news.bounce_rate(read_table(spark, sf001, "news_access"))):
        plan = _plan(df)
        assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_sorted_device_records_are_in_numeric_order(spark, sf001):
    rows = [(r["up"], r["down"]) for r in traffic.sorted_device_records_job(spark, sf001).collect()]
    assert rows == sorted(rows)
    desc = [(r["up"], r["down"]) for r in
            traffic.sorted_device_records_job(spark, sf001, ascending=False).collect()]
    assert desc == sorted(desc, reverse=True)


def test_daily_device_sums_add_up_to_device_totals(spark, sf001):
    daily = traffic.device_daily_traffic_job(spark, sf001).groupBy("device_id").agg(
        F.sum("up").alias("up"), F.sum("down").alias("down"))
    totals = traffic.device_total_traffic_job(spark, sf001).select("device_id", "up", "down")
    assert same_bag(rows_of(daily), rows_of(totals))


def test_exported_word_counts_parse_back(spark, sf001, tmp_dir):
    lines = text.export_word_counts_text_job(spark, sf001, out_dir=f"{tmp_dir}/wc")
    parsed = lines.select(
        F.regexp_extract("line", r"^(.*)\t([0-9]+)$", 1).alias("word"),
        F.regexp_extract("line", r"^(.*)\t([0-9]+)$", 2).cast("bigint").alias("n"))
    assert same_bag(rows_of(parsed), rows_of(text.word_count_job(spark, sf001)))


def test_counts_sum_to_their_totals(spark, sf001):
    freq = text.line_frequency_job(spark, sf001).agg(F.sum("n")).first()[0]
    assert freq == read_table(spark, sf001, "text_lines").count()
    pairs = search.distinct_user_days_job(spark, sf001).count()
    from loglens.plans.records import search_records
    daily = (search_records(spark, sf001).groupBy("search_date")
             .agg(F.countDistinct("user").alias("u")).agg(F.sum("u")).first()[0])
    assert pairs == daily


def test_daily_appends_resume_without_duplicates(spark, sf001, tmp_dir):
    from loglens.plans.storage import append_daily_batches_job
    target = f"{tmp_dir}/appended"
    first = rows_of(append_daily_batches_job(spark, sf001, target=target))
    again = rows_of(append_daily_batches_job(spark, sf001, target=target))
    assert same_bag(first, again)
    assert len(again) == read_table(spark, sf001, "news_access").count()


def test_folders_keep_empty_and_null_key_values(spark, tmp_dir):
    from loglens.sources.files import partitioned_scan, partitioned_write
    df = spark.createDataFrame([(1, ""), (2, None), (3, "(empty)"), (4, "(empty)x"), (5, "a/b=c")], "id long, key string")
    partitioned_write(df, f"{tmp_dir}/keyed", ["key"])
    back = partitioned_scan(spark, f"{tmp_dir}/keyed", ["key"], df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    assert [r["id"] for r in back.where("key = ''").collect()] == [1]
