"""Spark expressions checked against plain-Python statements of the same rules
on a few hundred generated strings (made up for the tests, odd ones included)."""

from __future__ import annotations

import random

from loglens.functions.text import payload_fields, space_tokens
from loglens.plans.records import parse_device_log, parse_purchase_log

PIECES = [" ", " ", "  ", "a", "B", "\t", "😀", "é", "云", ",", '"', "x_y", ""]


def random_lines(seed: int, n: int = 400) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 8))) for _ in range(n)]


def python_tokens(line: str) -> list[str]:
    trimmed = line.rstrip(" ")
    if line != "" and trimmed == "":
        return []
    return trimmed.split(" ")


def test_tokens_match_the_plain_split_rule(spark):
    lines = random_lines(1)
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    got = {r["i"]: r["t"] for r in df.select("i", space_tokens("line").alias("t")).collect()}
    assert all(got[i] == python_tokens(x) for i, x in enumerate(lines))


def test_payload_fields_rejoin_to_the_trimmed_payload(spark):
    lines = random_lines(2)
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, v string")
    got = {r["i"]: r["f"] for r in df.select("i", payload_fields("v").alias("f")).collect()}
    for i, x in enumerate(lines):
        assert got[i] == x.rstrip(" ").split(" ")
        assert " ".join(got[i]) == x.rstrip(" ")


def _plain_int(text: str) -> int | None:
    body = text[1:] if text.startswith("-") else text
    if not body or not all("0" <= c <= "9" for c in body):
        return None
    value = int(text)
    return value if -2 ** 63 <= value < 2 ** 63 else None


def python_device_record(line: str):
    parts = line.split("\t")
    if len(parts) != 4 or parts[1] == "":
        return None
    ts, up, down = (_plain_int(p) for p in (parts[0], parts[2], parts[3]))
    if ts is None or up is None or down is None:
        return None
    return (ts, parts[1], up, down)


def test_device_parser_matches_a_python_validator(spark):
    rng = random.Random(3)
    numbers = ["0", "17", "-5", "007", " 4", "4 ", "-", "+3", "", "9223372036854775807",
               "9223372036854775808", "-9223372036854775808", "1e3", "٣"]
    ids = ["", "dev", "DEV_1", " d", "d\t"]
    lines = []
    for _ in range(500):
        fields = [rng.choice(numbers), rng.choice(ids), rng.choice(numbers), rng.choice(numbers)]
        cut = rng.choice([4, 4, 4, 3, 5])
        lines.append("\t".join(fields[:cut] + (["9"] if cut == 5 else [])))
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = sorted(tuple(r) for r in parse_device_log(df).valid.collect())
    want = sorted(r for r in (python_device_record(x) for x in lines) if r is not None)
    assert got == want


def test_purchase_parser_matches_a_python_validator(spark):
    import datetime as dt
    from decimal import Decimal
    rng = random.Random(4)
    dates = ["2026-03-01", "2026-3-1", "2026-02-30", "2024-02-29", "", "2026-03-01 "]
    amounts = ["12", "12.5", "12.50", "12.505", ".5", "12.", "n/a", "", "-3", "0.01"]
    users = ["7", "", " 7", "07", "x", "99999999999999999999"]
    lines = [",".join([rng.choice(dates), rng.choice(amounts), rng.choice(users)])
             for _ in range(400)] + ["", "2026-03-01,1,2,3"]

    def python_purchase(line: str):
        parts = line.split(",")
        if len(parts) != 3:
            return None
        d, a, u = parts
        try:
            day = dt.date.fromisoformat(d) if len(d) == 10 and d[4] == "-" else None
        except ValueError:
            day = None
        whole, _, frac = a.partition(".")
        ok_amount = whole.isdigit() and whole.isascii() and (
            "." not in a or (1 <= len(frac) <= 2 and frac.isdigit()))
        ok_user = u.isdigit() and u.isascii() and int(u) < 2 ** 63
        if day is None or not ok_amount or not ok_user:
            return None
        return (day, Decimal(a).quantize(Decimal("0.01")), int(u))

    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = sorted(tuple(r) for r in parse_purchase_log(df).valid.collect())
    want = sorted(r for r in (python_purchase(x) for x in lines) if r is not None)
    assert got == want
