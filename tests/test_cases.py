"""Small hand-built cases for every decision the jobs make about messy input.

All rows below are made up for the tests; they imitate the shapes of the raw
logs (including deliberately broken lines).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from loglens.functions.numeric import rounded_ratio
from loglens.functions.text import payload_fields, space_tokens
from loglens.plans import news, search, traffic
from loglens.plans.records import (parse_device_log, parse_score_docs,
                                   parse_search_log, parse_student_infos)
from loglens.plans.text import word_count

ACCESS = "access_date string, access_time timestamp, userid bigint, pageid bigint, section string, action string"
T0 = dt.datetime(2026, 3, 1, 8, 0, 0)


def lines_df(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_space_tokens_follow_a_plain_split(spark):
    lines = ["a b  ", "", "   ", " x  y", "a\tb c", "😀 hi", "The the"]
    got = [r[0] for r in lines_df(spark, lines).select(space_tokens("line")).collect()]
    assert got == [["a", "b"], [""], [], ["", "x", "", "y"], ["a\tb", "c"], ["😀", "hi"],
                   ["The", "the"]]


def test_word_count_sums_to_token_count(spark):
    lines = ["a b  ", "", "   ", " x  y", "a a"]
    counts = dict((r["word"], r["n"]) for r in word_count(lines_df(spark, lines)).collect())
    assert counts == {"a": 3, "b": 1, "": 3, "x": 1, "y": 1}
    assert sum(counts.values()) == 2 + 1 + 0 + 4 + 2


def test_payload_fields_keep_inner_empty_pieces(spark):
    df = spark.createDataFrame([("u1  kw ",), ("u1 kw",), ("",)], "v string")
    assert [r[0] for r in df.select(payload_fields("v")).collect()] == [
        ["u1", "", "kw"], ["u1", "kw"], [""]]


def test_device_log_rejects_malformed_lines(spark):
    good = "1772891162226\tabc\t210\t117173"
    lines = [good, good, "", "1\tabc\t2", "1\tabc\t2\t3\t4", "1\tabc\t-\t3", "1\tabc\t 2\t3",
             "1\t\t2\t3", "1\tabc\t99999999999999999999\t3", "-5\tabc\t-2\t0", "1\tabc\t+2\t3"]
    parsed = parse_device_log(lines_df(spark, lines))
    valid = [tuple(r) for r in parsed.valid.collect()]
    assert valid == [(1772891162226, "abc", 210, 117173)] * 2 + [(-5, "abc", -2, 0)]
    assert parsed.rejected.count() == len(lines) - 3


def test_search_log_needs_six_fields_and_a_padded_date(spark):
    ok = "2026-03-05\tu1\tflash sale\tquian\tandroid\t1.0"
    lines = [ok, "2026-3-5\tu1\tkw\tc\tandroid\t1.0", "2026-02-30\tu1\tkw\tc\tandroid\t1.0",
             ok + "\t", "2026-03-05\t\tkw\tc\tandroid\t1.0", "2026-03-05  u1  kw\tc\tandroid\t1.0",
             "", "2026-03-05\tu1\t\tc\tandroid\t1.0"]
    rows = parse_search_log(lines_df(spark, lines)).valid.collect()
    assert [tuple(r) for r in rows] == [
        (dt.date(2026, 3, 5), "u1", "flash sale", "quian", "android", "1.0")]


def test_student_infos_strip_one_carriage_return(spark):
    lines = ["Ann Lee-001\x0121\r", "Bo Ng-002\x0119", " Ann Lee-001\x0130\r",
             "Cy Oz-003\x01\r", "Di Po-004\x01abc\r", "Ed Qi-005\x0120\r\r", "Fa Ru-006"]
    rows = [tuple(r) for r in parse_student_infos(lines_df(spark, lines)).valid.collect()]
    assert rows == [("Ann Lee-001", 21), ("Bo Ng-002", 19), (" Ann Lee-001", 30)]


def test_score_docs_check_json_types(spark):
    docs = ['{"name": "A", "score": 87}', '{"score": "87", "name": "B"}', '{"name": "C"}',
            '{"name": "D", "score": null}', '{"name": "E", "score": 8', '{"name": 5, "score": 1}',
            '[1,2]', '{"extra": 1, "score": 99, "name": "F"}', '', '{"name": "K", "score": 8.5}']
    df = spark.createDataFrame([(d,) for d in docs], "doc string")
    parsed = parse_score_docs(df)
    assert [tuple(r) for r in parsed.valid.collect()] == [
        ("A", 87), ("B", None), ("C", None), ("D", None), (None, 1), ("F", 99), ("K", None)]
    assert parsed.rejected.count() == 3


def test_rounded_ratio_is_exact_half_up(spark):
    pairs = [(29, 200), (1, 3), (2, 3), (5, 0), (5, 2), (0, 7), (1, 8), (3, 8)]
    df = spark.createDataFrame(pairs, "n bigint, d bigint")
    got = [r[0] for r in df.select(rounded_ratio(F.col("n"), F.col("d"))).collect()]
    assert got == [Decimal("0.15"), Decimal("0.33"), Decimal("0.67"), None, Decimal("2.50"),
                   Decimal("0.00"), Decimal("0.13"), Decimal("0.38")]


def _access(spark, rows):
    return spark.createDataFrame([(d, T0, u, p, s, a) for d, u, p, s, a in rows], ACCESS)


def test_page_uv_counts_anonymous_viewers_as_one(spark):
    acc = _access(spark, [("d1", None, 1, "x", "view"), ("d1", None, 1, "x", "view"),
                          ("d1", 7, 1, "x", "view"), ("d1", 7, 1, "x", "view"),
                          ("d1", 8, 1, "x", "click"), ("d2", None, 2, "x", "view")])
    assert sorted(tuple(r) for r in news.page_uv(acc).collect()) == [("d1", 1, 2), ("d2", 2, 1)]
    assert sorted(tuple(r) for r in news.daily_uv(acc).collect()) == [("d1", 2), ("d2", 0)]
    assert sorted(tuple(r) for r in news.page_pv(acc).collect()) == [("d1", 1, 4), ("d2", 2, 1)]


def test_bounce_rate_counts_views_and_keeps_empty_days(spark):
    acc = _access(spark, [("d1", 1, 1, "x", "view"), ("d1", 2, 1, "x", "view"),
                          ("d1", 2, 1, "x", "view"), ("d1", 3, 1, "x", "view"),
                          ("d1", 3, 2, "x", "view"), ("d1", 4, 2, "x", "click"),
                          ("d2", None, 1, "x", "view")])
    rows = sorted(tuple(r) for r in news.bounce_rate(acc).collect())
    assert rows == [("d1", 1, 5, Decimal("0.20")), ("d2", 0, 0, None)]


def test_registration_rate_may_exceed_one_and_nulls_on_zero(spark):
    acc = _access(spark, [("d1", None, 1, "x", "view"), ("d1", 5, 0, "x", "register"),
                          ("d1", 6, 0, "x", "register"), ("d2", 7, 0, "x", "register"),
                          ("d3", None, 1, "x", "View")])
    rows = sorted(tuple(r) for r in news.registration_rate(acc).collect())
    assert rows == [("d1", 2, 1, Decimal("2.00")), ("d2", 1, 0, None), ("d3", 0, 0, None)]


def test_section_pv_keeps_case_and_null_sections(spark):
    acc = _access(spark, [("d1", 1, 1, "sports", "view"), ("d1", 1, 1, "Sports", "view"),
                          ("d1", 1, 1, None, "view"), ("d1", 1, 1, None, "view")])
    rows = sorted(news.section_pv(acc).collect(), key=lambda r: str(r["section"]))
    assert [tuple(r) for r in rows] == [("d1", None, 2), ("d1", "Sports", 1), ("d1", "sports", 1)]


def test_section_grid_fills_missing_pairs_with_zero(spark):
    acc = _access(spark, [("d1", 1, 1, "a", "view"), ("d2", 1, 1, "b", "click"),
                          ("d2", 1, 1, None, "view")])
    rows = sorted(tuple(r) for r in news.section_day_grid(acc).collect())
    assert rows == [("d1", "a", 1), ("d1", "b", 0), ("d2", "a", 0), ("d2", "b", 0)]


def test_daily_top_keywords_ties_short_days_and_filters(spark):
    d1, d2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    rows = ([(d1, f"u{i}", "b", "c1", "ios", "1") for i in range(3)] +
            [(d1, f"u{i}", "a", "c1", "ios", "1") for i in range(3)] +
            [(d1, "u1", "c", "c1", "ios", "1"), (d1, "u1", "c", "c1", "ios", "1"),
             (d1, "u2", "d", "c1", "ios", "1"), (d1, "u9", "z", "c2", "ios", "1"),
             (d2, "u1", "kw_1,x", "c1", "ios", "1")])
    df = spark.createDataFrame(rows, "search_date date, user string, keyword string, "
                                     "city string, platform string, version string")
    got = search.daily_top_keywords(df, {"city": ["c1"], "platform": [], "version": []})
    assert sorted(tuple(r) for r in got.collect()) == [
        (d1, "a", 3, 7), (d1, "b", 3, 7), (d1, "c", 1, 7), (d2, "kw_1,x", 1, 1)]


def test_top_devices_compare_true_numbers(spark):
    big = 2 ** 31
    lines = [f"5\tdev_a\t{big * 3}\t1", f"6\tdev_b\t1\t{big * 5}", "7\tdev_c\t1\t1",
             f"3\tdev_b\t{big * 3 - 1}\t0", f"9\tdev_d\t{big * 3}\t1"]
    recs = parse_device_log(lines_df(spark, lines)).valid
    got = [tuple(r) for r in traffic.top_devices(recs, 3).collect()]
    assert got == [("dev_b", big * 3, big * 5, 3), ("dev_d", big * 3, 1, 9),
                   ("dev_a", big * 3, 1, 5)]


def test_typed_records_follow_a_record_class(spark):
    from dataclasses import dataclass

    from loglens.sources.tables import record_schema, typed_records

    @dataclass
    class Student:
        id: int
        name: str
        age: int | None

    assert record_schema(Student) == "id bigint, name string, age bigint"
    lines = lines_df(spark, ["21,Ilse,12", "22,Bo \"B\" Lund,18", "23,Oda,31", "24,Rune,x"])
    rows = typed_records(lines, Student).where(F.col("age") <= 18).collect()
    assert [(r["id"], r["name"]) for r in rows] == [(21, "Ilse"), (22, 'Bo "B" Lund')]


def test_quarantine_writes_both_kinds_and_counts_them(spark, tmp_dir):
    from loglens.plans.records import quarantine
    lines = ["1\tabc\t2\t3", "", "1\tabc\t-\t3", "4\tdef\t5\t6"]
    result = quarantine(spark, parse_device_log(lines_df(spark, lines)), f"{tmp_dir}/q")
    assert (result.valid_count, result.rejected_count) == (2, 2)
    assert sorted(r["rejected_text"] for r in result.rejected.collect()) == ["", "1\tabc\t-\t3"]
    assert result.valid.count() == 2
    counts = spark.read.json(f"{tmp_dir}/q/_counts").first()
    assert (counts["valid"], counts["rejected"]) == (2, 2)


def test_device_sessions_match_a_brute_force_split(spark):
    import random
    rng = random.Random(5)
    rows = []
    for dev in ("hot", "cold", "z"):
        t = 0
        for _ in range(300 if dev == "hot" else 20):
            t += rng.choice([0, 1, 3, 7, 10, 11, 26, 60])
            rows.append((t, dev, rng.randint(0, 9), rng.randint(0, 9)))
    rows.append((-7, "neg", 1, 1))
    rows.append((2, "neg", 1, 1))
    df = spark.createDataFrame(rows, "ts bigint, device_id string, up bigint, down bigint")
    got = sorted(tuple(r) for r in traffic.device_sessions(df, gap_ms=10).collect())
    expected = []
    for dev in sorted({r[1] for r in rows}):
        recs = sorted(r for r in rows if r[1] == dev)
        current = [recs[0]]
        for r in recs[1:]:
            if r[0] - current[-1][0] > 10:
                expected.append(current)
                current = []
            current.append(r)
        expected.append(current)
    want = sorted((s[0][1], s[0][0], s[-1][0], len(s), sum(r[2] for r in s), sum(r[3] for r in s))
                  for s in expected)
    assert got == want


def test_date_helpers_handle_edges(spark):
    from loglens.functions.dates import previous_day, utc_day_of_epoch_millis
    got = spark.range(1).select(previous_day("2024-03-01").alias("a"),
                                previous_day("2026-01-01").alias("b")).first()
    assert (got["a"], got["b"]) == ("2024-02-29", "2025-12-31")
    ms = spark.createDataFrame([(0,), (86_399_999,), (86_400_000,), (-1,), (1772323210702,)],
                               "ms bigint")
    days = [r[0] for r in ms.select(utc_day_of_epoch_millis(F.col("ms"))).collect()]
    assert days == [dt.date(1970, 1, 1), dt.date(1970, 1, 1), dt.date(1970, 1, 2),
                    dt.date(1969, 12, 31), dt.date(2026, 3, 1)]


def test_rounded_ratio_stays_exact_for_large_counts(spark):
    big = 10 ** 15
    df = spark.createDataFrame([(big + 5, 2 * big), (2 * big - 1, 2 * big)], "n bigint, d bigint")
    got = [r[0] for r in df.select(rounded_ratio(F.col("n"), F.col("d"))).collect()]
    assert got == [Decimal("0.50"), Decimal("1.00")]


def test_scratch_folders_live_under_the_checkpoint_folder(spark):
    from loglens.session import scratch_dir
    base = spark.conf.get("spark.checkpoint.dir")
    first, second = scratch_dir(spark, "x"), scratch_dir(spark, "x")
    assert first.startswith(base.rstrip("/") + "/") and first != second


def test_only_single_json_objects_are_score_documents(spark):
    from loglens.plans.records import parse_score_docs
    good = ['{"name": "Ada", "score": 7}', ' {"score": 1.5, "x": {"y": [1]}} ', '{}']
    bad = ['{"name": "a"} junk', '{"name": "a"}{"name": "b"}', '{"name": "a"}, {"name": "b"}', "{'name': 'a'}",
           '{"score": NaN}', '[{"name": "a"}]', '{"name": "a"', '7', '', None]
    docs = spark.createDataFrame([(d,) for d in good + bad], "doc string")
    parsed = parse_score_docs(docs)
    assert [tuple(r) for r in parsed.valid.collect()] == [("Ada", 7), (None, None), (None, None)]
    assert parsed.rejected.count() == len(bad)


def test_sessions_survive_far_apart_times(spark):
    far = 2 ** 63 - 1
    rows = [(-far, "d", 1, 1), (-far + 5, "d", 1, 1), (far, "d", 1, 1)]
    df = spark.createDataFrame(rows, "ts bigint, device_id string, up bigint, down bigint")
    assert sorted(r["records"] for r in traffic.device_sessions(df).collect()) == [1, 2]
