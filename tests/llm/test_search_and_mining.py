"""Ranked search, hard negatives and personal data, each against a plain version.

All names, numbers and texts here are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from helpers import duck, rows_of, same_bag, sql_rows

from loglens.llm import hard_negatives, lexical, personal_data, queries


@pytest.mark.parametrize("query, sql", [(queries.ranked_documents, lexical.RANKED_DOCUMENTS_SQL),
                                        (queries.hard_negatives, hard_negatives.HARD_NEGATIVES_SQL)])
def test_queries_equal_their_sql(spark, sf001, query, sql):
    assert same_bag(rows_of(query(spark, sf001)), sql_rows(duck(sf001), sql))


def ranked(docs, items, k):
    """Every document scored for every item."""
    words = {i: re.findall(lexical.TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) for i, text in enumerate(t for _, t in docs)}
    words = {i: w for i, w in words.items() if w}
    n_docs, n_terms = len(words), sum(map(len, words.values()))
    holders = Counter(t for w in words.values() for t in set(w))
    out = []
    for item in {i for i, _ in items}:
        terms = {t for i, text in items if i == item for t in re.findall(lexical.TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))}
        scores = []
        for i, w in words.items():
            m, tf = 10 + 90 * len(w) * n_docs // n_terms, Counter(w)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 8 * m))
                        for t in terms if tf[t])
            scores.append((-score, docs[i][0] is None, docs[i][0] or 0))
        out += [(item, r, None if missing else doc, -s) for r, (s, missing, doc) in enumerate(sorted(scores)[:k], 1) if s < 0]
    return sorted(out, key=repr)


@pytest.mark.parametrize("terms_at_most", [3, 1000])
def test_ranking_of_odd_rows(spark, monkeypatch, terms_at_most):
    monkeypatch.setattr(lexical, "STEP", 1)
    random.seed(4)
    vocabulary = ["Ab", "ab", "É", "é", "x1", "語", "😀", "the", *map(str, range(30))]
    docs = [(i % 70, " -".join(random.choices(vocabulary, k=random.randint(1, 90)))) for i in range(90)]
    docs += [(200, None), (201, ""), (202, "., !"), (None, "ab the 語"), (203, "rare " * 30_000), (204, "same"), (205, "same")]
    items = [(1, "ab, the x1 語"), (2, None), (3, "same rare"), (4, "nowhere"), (5, " ".join(map(str, range(30))) + " ab é É 😀"), (1, "7")]
    df = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, rank string").repartition(5)
    asked = spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, score int")
    got = lexical.rank_documents(df, asked, 4, terms_at_most).collect()
    assert sorted(map(tuple, got), key=repr) == ranked(docs, items, 4)
    assert lexical.rank_documents(df.limit(0), asked).count() == lexical.rank_documents(df, asked.limit(0)).count() == 0


def mined(rows, k):
    """Every pair of rows compared."""
    one = {}
    for i, label, v in rows:
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            one[i] = min(one.get(i, (math.inf, [])), (label, [math.floor(256 * x) for x in v]))
    out = []
    for a in (i for i in one if i % 10 == 0):
        def first(same, low, high, a=a):
            scores = [(-sum(x * y for x, y in zip(one[a][1], v)), i) for i, (label, v) in one.items() if i != a and (label == one[a][0]) == same]
            return sorted((s, i) for s, i in scores if low <= -100 * s <= high)[:k]
        for score, positive in first(True, -math.inf, math.inf):
            out += [(a, positive, r, i, -score, -s) for r, (s, i) in enumerate(first(False, -80 * score, -100 * score), 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [16, 2_048])
def test_hard_negatives_of_odd_rows(spark, monkeypatch, block):
    for name, value in {"BLOCK": block, "PACK": 4, "ZONES": 3}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    random.seed(5)
    centres = [[random.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, random.randrange(3), [x + random.gauss(0, 0.2) for x in random.choice(centres)]) for i in range(260)]
    rows += [(300 + i, i % 3, [0.5] * 6) for i in range(40)]  # ties
    rows += [(400, None, [1.0] * 6), (410, 1, None), (420, 1, [math.nan] * 6), (430, 1, [None] * 6), (440, 1, [math.inf] * 6),
             (450, 2, []), (460, 0, [1.0, 1.0]), (None, 1, [1.0] * 6), rows[0], (10, 2, [1.0] * 6), (470, 99, [9.0] * 6)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "id long, label int, vector array<double>, rank int")
    got = hard_negatives.mine_hard_negatives(df, df.id % 10 == 0)
    assert sorted(map(tuple, got.collect())) == mined(rows, 5)
    assert hard_negatives.mine_hard_negatives(df.limit(0), df.id % 10 == 0).count() == 0


RULES = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def fits(kind, match):
    digits = re.sub("[^0-9]", "", match)
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return {"email": lambda: True, "ip": lambda: all(int(p) < 256 for p in match.split(".")), "phone": lambda: 10 <= len(digits) <= 15,
            "card": lambda: 14 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0}[kind]()


def test_rules_equal_their_plain_patterns():
    random.seed(6)
    pieces = ["0123456789", "ab@.", "@.-+_ ", "+1 ().-", "4539578763621486", "a1@b.c"]
    for _ in range(30_000):
        text = "".join(random.choice(random.choice(pieces)) for _ in range(random.randint(0, 40)))
        plain = [(m.start(), i, m.end(), kind) for i, (kind, rule) in enumerate(RULES.items()) for m in re.finditer(rule, text) if fits(kind, m[0])]
        assert personal_data.rule_spans(text) == [(a, b, k) for a, _, b, k in sorted(plain)], text


def notes(n, seed):
    """Made-up notes, and the one span of personal data in each that the rules don't know, if any."""
    pick = random.Random(seed)
    digits = lambda k: "".join(pick.choice("0123456789") for _ in range(k))
    name = lambda: "".join(pick.choice("abcdefghij") for _ in range(6))
    for _ in range(n):
        personal = [f"{digits(3)}-{digits(3)}-{digits(4)}", f"({digits(3)}) {digits(3)}-{digits(4)}", f"{digits(3)}-{digits(2)}-{digits(4)}",
                    f"{name()} (at) {name()} (dot) com", f"{name()} at {name()} dot org"]
        other = [f"2026-0{pick.randint(1, 9)}-1{pick.randint(0, 9)}", digits(9), f"{digits(5)}.{digits(4)}", f"{digits(3)} {digits(3)} {digits(3)}"]
        if pick.random() < 0.5:
            kind = pick.randrange(5)
            span = personal[kind]
            before = pick.choice(["write to", "contact", "reach me by mail"] if kind > 2 else ["her ssn is", "social security number"] if kind == 2
                                 else ["call me on", "phone", "my mobile is"])
            yield f"{name()} {before} {span} {name()}", span
        else:
            yield f"{name()} {pick.choice(['order', 'page', 'total', name(), 'version'])} {pick.choice(other)} {name()}", None


def test_learned_spans_on_texts_that_it_has_not_seen(spark):
    rows = [(i, text) for i, (text, _) in enumerate(notes(2_000, 1))]
    truth = dict(enumerate(span for _, span in notes(2_000, 1)))
    texts = dict(rows)
    # the classifier is fitted to a quarter of the candidates and judges all of them
    got = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), sample=500).collect()
    found = {r["doc_id"]: [texts[r["doc_id"]][s["start"]:s["end"]] for s in r["spans"] if s["kind"] == "learned"] for r in got}
    hit = sum(truth[i] in found[i] for i in truth if truth[i])
    wrong = sum(bool(found[i]) for i in truth if not truth[i])
    assert hit >= 0.9 * sum(map(bool, truth.values())) and wrong <= 0.03 * len(truth)


def test_personal_data_of_odd_rows(spark):
    texts = [None, "", "é😀 a@b.c", "1" * 200_000, "a@" * 50_000, "1.2.3.4 and a@b.c", "1.2.3.4 and a@b.c"]
    df = spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], "doc_id long, text string, spans string, lang string")
    got = personal_data.find_personal_data(df)
    assert got.columns == ["doc_id", "lang", "spans"]
    spans = [[tuple(s) for s in r["spans"]] for r in got.orderBy("doc_id").collect()]
    assert spans == [[], [], [(3, 8, "email")], [], [], *[[(0, 7, "ip"), (12, 17, "email")]] * 2]
    assert personal_data.find_personal_data(df.limit(0)).count() == 0
