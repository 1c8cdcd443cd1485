"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, credentials and archives here are made up for the tests.
"""

from __future__ import annotations

import gzip
import io
import itertools
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglens.llm import arc, bpe, fingerprints, hilbert, kneser_ney, mixing, near_duplicates, nearest, queries, secrets, toxicity
from loglens.llm.components import connected_components
from loglens.llm.expressions import word_count
from loglens.llm.ordering import running_totals

DOCS = "doc_id long, text string, lang string, source string, n_chars long, shard string, size long"
ODD_TEXTS = [None, "", " \n\t ", "one", "a b", "word " * 9000, "the same text twice over", "the same text twice over"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls in every column, empty and very long texts, repeated rows and ids, clashing columns."""
    rows = [(i, t, "en" if i % 2 else None, "s1" if i % 3 else None, i, "x", len(t or "")) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id here", None, None, None, None, None), (3, "other", "en", "s1", 1, "x", 5)], DOCS)


def test_hilbert_positions_are_neighbours(spark):
    cells = spark.createDataFrame(list(itertools.product(range(8), repeat=3)), "x int, y int, z int")
    rows = cells.select("*", hilbert.hilbert_index([F.col(c) for c in "xyz"], 3).alias("h")).orderBy("h").collect()
    assert [r["h"] for r in rows] == list(range(512))
    steps = [sum(abs(a[i] - b[i]) for i in range(3)) for a, b in zip(rows, rows[1:])]
    assert set(steps) == {1}
    grid = np.array([r[:3] for r in rows])
    assert nearest.hilbert_keys(grid, 3).tolist() == list(range(512))


def test_shards_are_even_and_narrow(spark, odd_docs, tmp_dir):
    got = hilbert.hilbert_shards(odd_docs, ["source", "lang", "doc_id"], 4).collect()
    sizes = [sorted(r["slot"] for r in got if r["shard"] == s) for s in range(4)]
    assert [s == list(range(len(s))) for s in sizes] == [True] * 4 and {len(s) for s in sizes} <= {2, 3}
    assert hilbert.hilbert_shards(odd_docs.limit(0), ["source", "doc_id"], 4).count() == 0
    table = spark.range(4096).select((F.col("id") % 64).alias("a"), F.floor(F.col("id") / 64).alias("b"))
    hilbert.write_shards(hilbert.hilbert_shards(table, ["a", "b"], 16), f"{tmp_dir}/s")
    spans = spark.read.parquet(f"{tmp_dir}/s").groupBy("shard").agg(*[F.max(c) - F.min(c) for c in "ab"]).collect()
    assert all(r[1] < 32 and r[2] < 32 for r in spans)


def test_names_that_begin_alike_get_shards_of_their_own(spark):
    rows = [(f"https://example.org/source-{i % 8}", bytes([7] * 9 + [i % 8]), i) for i in range(800)]
    table = spark.createDataFrame([*rows, (None, None, None)], "source string, digest binary, n long")
    cells = table.select("source", *[c.alias(f"c{i}") for i, c in enumerate(hilbert.grid_cells(table, ["source", "digest", "n"], 3))])
    found = {r["source"]: (r["c0"], r["c1"]) for r in cells.distinct().collect()}
    assert found == {f"https://example.org/source-{i}": (i, i) for i in range(8)} | {None: (0, 0)}
    sources = hilbert.hilbert_shards(table, ["source", "n"], 16).groupBy("shard").agg(F.count_distinct("source").alias("sources"))
    assert sources.agg(F.max("sources")).first()[0] <= 4
    assert hilbert.hilbert_shards(table.limit(0), ["source", "n"], 16).count() == 0


def test_shard_files_hold_whole_documents(spark, tmp_dir, monkeypatch):
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 3}", 0) for i, t in enumerate(ODD_TEXTS)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    monkeypatch.setattr(queries, "scratch_dir", lambda _, purpose: f"{tmp_dir}/{purpose}")
    got = {r["doc_id"]: r for r in queries.hilbert_sharded_documents(spark, tmp_dir).collect()}
    files = spark.read.parquet(f"{tmp_dir}/document-shards").collect()
    assert {r["doc_id"]: r["text"] for r in files} == dict(enumerate(ODD_TEXTS)) and len(files) == len(got) == len(ODD_TEXTS)
    assert all((r["shard"], r["slot"]) == (got[r["doc_id"]]["shard"], got[r["doc_id"]]["slot"]) for r in files)
    assert all((got[i]["size"], got[i]["text_crc32"]) == (len(t or "") + 1, zlib.crc32((t or "").encode()))
               for i, t in enumerate(ODD_TEXTS))


def test_running_totals_match_a_sorted_list(spark):
    rows = [(random.Random(i).randint(0, 20), i % 7) for i in range(300)]
    got = running_totals(spark.createDataFrame(rows, "k int, w int").repartition(5), [F.col("k")], F.col("w")).collect()
    total = 0
    for i, r in enumerate(sorted(got, key=lambda r: r["position"])):
        assert (r["position"], r["before"]) == (i, total)
        total += r["w"]
    assert [r["k"] for r in sorted(got, key=lambda r: r["position"])] == sorted(k for k, _ in rows)


def test_chunked_encoding_equals_whole_encoding(spark, odd_docs):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    whole = bpe._encoding(ranks, bpe.SPLIT_PATTERN)[0]
    codec = bpe.Codec(spark, ranks, chunk=50, overlap=8)
    texts = ["x" * 400, "it's \n\n\n  a 12ab!? " * 20, "日本語 テキスト 🙂 " * 15, " " * 300 + "end"]
    docs = odd_docs.unionByName(spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"), True)
    rows = codec.decode(codec.encode(docs.withColumn("original", F.col("text")))).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert r["ids"] == whole.encode_ordinary(r["original"] or "") and bytes(r["decoded"]).decode() == (r["original"] or "")


def _brute_force_groups(rows, width, percent):
    sets = [frozenset(near_duplicates.shingle_set(t, width).tolist()) for _, t in rows]
    group = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            group = [group[i] if g == group[j] else g for g in group]
    return {i: min(rows[k][0] for k in range(len(rows)) if group[k] == group[n]) for n, (i, _) in enumerate(rows)}


def test_near_duplicates_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "GROUP_SETS", 15)  # so that groups are cut into parts
    rng, rows = random.Random(4), []
    for base in range(12):
        words = [f"w{rng.randint(0, 500)}" for _ in range(60)]
        for _ in range(12):  # chains of edits: neighbours are alike, far ones are not
            words[rng.randrange(60)] = f"n{rng.randint(0, 500)}"
            rows.append((len(rows), " ".join(words)))
    rows += [(900, ""), (901, ""), (902, "a b"), (903, "A  b\n"), (904, None)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == _brute_force_groups(rows, 3, 85)


def test_one_of_each_group_stays(spark, odd_docs):
    kept = near_duplicates.one_of_each_group(odd_docs).collect()
    assert sorted(str(r["text"])[:8] for r in kept) == sorted(
        str(t)[:8] for t in [None, "", " \n\t ", "one", "a b", "word word", "the same", "no id here", "other"])
    assert near_duplicates.one_of_each_group(odd_docs.limit(0)).count() == 0


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (102, 101), (7, 7)]
    random.Random(1).shuffle(edges)
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100, 102: 100}


def test_nearest_neighbours_are_exact(spark):
    rng = np.random.default_rng(2)
    points = np.round(rng.normal(size=(400, 6)), 1)  # rounding makes ties
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(1000, None), (1001, [0.0] * 6), (1002, [float("nan")] * 6), (1003, [None] * 6), (1004, []), (None, [1.0] * 6), (5, rows[5][1])]
    vectors = spark.createDataFrame(rows + odd, "id long, vector array<double>")
    got = nearest.nearest_neighbours(vectors, F.col("id") % 20 == 0, k=5, window=8, block=50).orderBy("query_id", "rank").collect()
    for q in range(0, 400, 20):
        score = np.sqrt(((points - points[q]) ** 2).sum(1))
        want = [i for i in np.lexsort((np.arange(400), score)) if i != q][:5]
        mine = [r for r in got if r["query_id"] == q]
        assert [r["id"] for r in mine] == want and np.allclose([r["score"] for r in mine], score[want])
    few = nearest.nearest_neighbours(vectors.where("id < 3"), F.col("id") == 0, k=5)
    assert few.count() == 2 and nearest.nearest_neighbours(vectors.where("id > 999"), F.lit(True)).count() == 0


def test_toxicity_learns_from_positive_and_unlabelled_texts(spark, odd_docs):
    rng = random.Random(8)
    plain = ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 7))) for _ in range(400)]
    rude = ["zorgak", "zorgish", "vexxul"]  # made-up insults

    def text(toxic):
        return " ".join(rng.choices(plain, k=80) + (rng.choices(rude, k=4) if toxic else []))

    unlabelled = [text(i % 8 == 0) for i in range(800)]
    model = toxicity.train([text(True) for _ in range(100)], unlabelled, prior=1 / 8)
    fresh = [(i, text(i % 2 == 0)) for i in range(200)]
    scored = toxicity.score_toxicity(spark.createDataFrame(fresh, "doc_id long, text string"), model).collect()
    assert sum((r["toxicity"] >= 0.5) == (r["doc_id"] % 2 == 0) for r in scored) >= 195
    assert all(0 <= r["toxicity"] < 0.5 for r in toxicity.score_toxicity(odd_docs, model).collect())
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    assert toxicity.train_on(odd_docs, labels).parts == ()


def test_long_toxic_texts_are_learned_where_short_ones_are_few(spark, monkeypatch):
    # made-up texts; the even ids are labelled toxic and all but two of them are long
    docs = spark.createDataFrame([(i, f"t{i} " + "x" * (5 if i % 2 or i < 4 else 50 + i)) for i in range(40)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2 == 0).cast("int").alias("toxic"))
    monkeypatch.setattr(toxicity, "train", lambda toxic, unlabelled, prior: (toxic, unlabelled))
    toxic, unlabelled = toxicity.train_on(docs, labels, toxic_at_most=6, unlabelled_at_most=10, longest=40)
    assert sorted(t.split()[0] for t in toxic) == ["t0", "t10", "t2", "t4", "t6", "t8"]
    assert len(unlabelled) == 10 and all(len(t) <= 40 for t in unlabelled)


def test_mix_reaches_its_targets(spark, odd_docs):
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", None]), rng.randint(0, 900)) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixes = [sorted(map(tuple, mixing.mix_sources(d, (3, 1, 2), 1.5).select("doc_id", "source", "copies", "size", "target").collect()))
             for d in (docs, docs.repartition(7))]
    assert mixes[0] == mixes[1]
    totals = {s: sum(r[2] for r in rows if r[1] == s) for s in ("a", "b", "c", None)}
    weights, targets, left = dict(zip(totals, (3, 1, 2, 3))), {}, 1.5 * sum(totals.values())
    while over := [s for s in totals if s not in targets and
                   left * weights[s] / sum(w for t, w in weights.items() if t not in targets) > 2 * totals[s]]:
        targets |= {s: 2 * totals[s] for s in over}
        left = 1.5 * sum(totals.values()) - sum(targets.values())
    free = sum(w for s, w in weights.items() if s not in targets)
    targets |= {s: left * weights[s] / free for s in totals if s not in targets}
    for s, target in targets.items():
        own = [r for r in mixes[0] if r[1] == s]
        assert abs(own[0][4] - target) < 1e-6 * target and max(r[2] for r in own) <= 2
        assert abs(sum(r[2] * r[3] for r in own) - target) <= 450
    assert mixing.mix_sources(odd_docs.withColumn("size", word_count(F.col("text"))), (3, 1, 2), 1.5).count() == odd_docs.count()
    assert mixing.mix_sources(docs.limit(0), (1,), 1.5).count() == 0


def test_arc_layouts_convert_and_read_back(spark, tmp_dir):
    html = b"HTTP/1.1 200 OK\r\nX-Rank: %d\r\n\r\n<p>same</p>\r\n\r\n"
    files = {
        "1": [b"http://a/x y 192.0.2.1 20010203040506 text/html %d\n%s\n" % (len(html % i), html % i) for i in (1, 2)]
        + [b"not a header\n", b"dns:a 192.0.2.1 20010203 text/dns 3\nabc\n"],
        "2": [b"http://b 192.0.2.1 20010203040506 text/html 200 - - 0 f.arc %d\n%s\n" % (len(html % 3), html % 3)],
    }
    os.makedirs(f"{tmp_dir}/arc")
    for version, records in files.items():
        layout = version.encode() + b" 0 test\nURL and so on\n"
        more = b"200 - - 0 f.arc " if version == "2" else b""
        data = b"filedesc://f.arc 0.0.0.0 20010203040506 text/plain " + more + b"%d\n%s\n" % (len(layout), layout) + b"".join(records)
        with open(f"{tmp_dir}/arc/{version}.arc", "wb") as file:
            file.write(gzip.compress(data) if version == "1" else data)
    rank = F.regexp_extract(F.col("http_header").cast("string"), r"X-Rank: (\d+)", 1).try_cast("long")
    arc.write_warc(arc.mark_revisits(arc.read_archives(spark, f"{tmp_dir}/arc", arc.arc_records), rank), f"{tmp_dir}/warc")
    back = arc.read_archives(spark, f"{tmp_dir}/warc", arc.warc_records).withColumn("rank", rank).collect()
    found = {r["rank"]: r for r in back}
    assert {k: r["warc_type"] for k, r in found.items()} == {1: "revisit", 2: "revisit", 3: "response", None: "resource"}
    assert found[1]["refers_to"] == found[3]["record_id"] and found[1]["target_uri"] == "http://a/x y"
    assert bytes(found[3]["payload"]) == b"<p>same</p>\r\n\r\n" and bytes(found[None]["payload"]) == b"abc"
    assert len({r["payload_digest"] for r in back}) == 2 and found[None]["date"] == "2001-02-03T00:00:00Z"
    assert list(arc.arc_records(io.BytesIO(b""), "empty")) == []


def test_secret_rules_and_network(spark, odd_docs):
    rng = random.Random(5)

    def key(n=32):
        return "".join(rng.choices("abcdef0123456789ABCDEFGHXYZ", k=n))

    # made-up credentials among made-up long words
    texts = [f"some words here api_key = \"{key()}\" and more" if i % 2 else
             f"a {''.join(rng.choices(['ment', 'tion', 'heit', 'lich'], k=6))} word" for i in range(400)]
    network = secrets.train(*secrets.labelled_findings(texts))
    assert network.threshold <= 1
    bare = [secrets.find_spans(f"it was {key()} there", network) for _ in range(50)]
    assert sum(bool(s) for s in bare) >= 40
    assert not any(secrets.find_spans(t, network) for t in texts[::2])
    assert secrets.rule_spans("Token: 'abcdefghijkl' AKIAABCDEFGHIJKLMN 0123456789abcdef") == [
        (0, 20, "assign"), (22, 40, "access"), (41, 57, "hex")]
    docs = spark.createDataFrame([(1, f"é password={'k' * 12} end")], "doc_id long, text string")
    assert secrets.redact(docs, network).first()["text"] == "é [secret] end"
    untrained = secrets.train_on(odd_docs)
    assert untrained.threshold > 1 and all(r["spans"] == [] for r in secrets.scan_secrets(odd_docs, untrained).collect())


def test_secret_network_learns_from_all_texts(spark):
    rng = random.Random(6)

    def key():
        return "".join(rng.choices("abcdef0123456789ABCDEFGHXYZ", k=32))

    # made-up credentials, all of them in texts of over 20,000 characters, among made-up long words
    rows = [(f"{'so ' * 7000 if i % 2 else ''}api_key = \"{key()}\" and more" if i % 2 else
             f"a {''.join(rng.choices(['ment', 'tion', 'heit', 'lich'], k=6))} word",) for i in range(400)]
    docs = spark.createDataFrame(rows, "text string")
    assert secrets._examples(docs).where("secret").count() == 400  # each key with and without the words before it
    network = secrets.train_on(docs, part_size=300)
    assert network.threshold <= 1
    assert sum(bool(secrets.find_spans(f"it was {key()} there", network)) for _ in range(50)) >= 40
    assert not any(secrets.find_spans(text, network) for text, in rows[::2])


def test_fingerprints_estimate_similarity(spark, odd_docs):
    words = [f"w{i}" for i in range(3000)]
    row = spark.createDataFrame([(" ".join(words[:2000]), " ".join(words[1000:]), " ".join(words[:1000]))], "a string, b string, c string")
    a, b, c = (fingerprints.bottom_k(F.col(x), 256) for x in "abc")
    got = row.select(fingerprints.resemblance(a, b, 256), fingerprints.containment(c, a, 256), fingerprints.distinct_shingles(a, 256),
                     fingerprints.merged(a, b, 256) == fingerprints.bottom_k(F.concat_ws(" ", F.col("a"), F.lit("")), 256)).first()
    assert abs(got[0] - 1 / 3) < 0.12 and got[1] > 0.8 and abs(got[2] - 1996) < 400 and got[3] is False
    own = fingerprints.bottom_k(F.col("text"))
    assert {r[0] for r in odd_docs.select(fingerprints.resemblance(own, own)).collect()} == {1.0}


def test_perplexity_tells_noise_from_text(spark, odd_docs):
    rng = random.Random(6)
    words = ["".join(rng.choices("aeiounrst", k=rng.randint(2, 6))) for _ in range(200)]
    good = [(i, "en", " ".join(rng.choices(words, k=60))) for i in range(300)]
    bad = [(1000 + i, "en", "".join(rng.choices("#$%&*@!XQZ", k=300))) for i in range(20)]
    docs = spark.createDataFrame(good + bad + [(2000, "en", ""), (2001, None, "other tongue")], "doc_id long, language string, text string")
    kept = {r["doc_id"]: r["kept"] for r in kneser_ney.quality_filter(docs, docs.where("doc_id < 200").select("doc_id")).collect()}
    assert sum(kept[i] for i in range(300)) >= 295 and not any(kept[1000 + i] for i in range(20))
    assert kept[2000] is False and kept[2001] is True
    model = kneser_ney.probabilities(kneser_ney.count_grams(docs.where("doc_id < 50")))
    ones = model.where("level = 1").agg(F.sum(F.exp("value")), F.count("*")).first()
    left = model.where("level = 0").agg(F.max(F.exp("value"))).first()[0]
    assert abs(ones[0] + left * (1 - ones[1] / 256) - 1) < 1e-9  # what bytes not seen get adds up to one


def test_model_is_joined_and_never_gathered(spark, monkeypatch):
    rng = random.Random(7)
    texts = [(i, "en" if i % 2 else "de", "".join(rng.choices("abcde ", k=rng.randint(0, 90)))) for i in range(120)]
    docs = spark.createDataFrame([*texts, (500, "en", "é new!"), (501, None, "abc"), (502, "fr", "abc"), (503, "en", None)],
                                 "doc_id long, language string, text string")
    model = kneser_ney.probabilities(kneser_ney.count_grams(docs.where("doc_id < 60"))).cache()
    table = {(r["language"], r["level"], r["gram"]): r["value"] for r in model.collect()}

    def log_p(language, text):
        total, codes = 0.0, kneser_ney._symbols(text.encode())
        for grams in zip(*[kneser_ney._grams(codes, k).tolist() for k in range(5, 0, -1)], strict=True):
            for k, gram in zip(range(5, 0, -1), grams, strict=True):
                if (language, k, gram) in table:
                    total += table[language, k, gram]
                    break
                total += table.get((language, 1 - k, gram >> kneser_ney.BITS), 0.0)
            else:
                total -= np.log(256)
        return total

    def gathered(*_):
        raise AssertionError("the model went through one process")

    for name in ("toArrow", "toPandas", "collect"):
        monkeypatch.setattr(type(docs), name, gathered)
    monkeypatch.setattr(kneser_ney, "BLOCK_BYTES", 500)  # so that there are several blocks
    scored = kneser_ney.perplexities(docs, model)
    monkeypatch.undo()
    got = {r["doc_id"]: r["perplexity"] for r in scored.collect()}
    want = {r["doc_id"]: np.exp(-log_p(r["language"], r["text"]) / len(r["text"])) for r in docs.where("text != ''").collect()}
    assert len(got) == docs.count() and {i: p for i, p in got.items() if p is not None} == pytest.approx(want, rel=1e-9)


def test_characters_of_large_scripts_are_told_apart(spark):
    rng = random.Random(9)
    common = [chr(0x4E00 + i) for i in range(0, 900, 3)]  # made-up texts of Chinese characters
    shifted = [chr(ord(c) + 4_094) for c in common]
    texts = [(i, "zh", "".join(rng.choices(common if i < 300 else shifted, k=200))) for i in range(320)]
    docs = spark.createDataFrame([*texts, texts[0], (None, "zh", texts[1][2])], "doc_id long, language string, text string")
    got = kneser_ney.quality_filter(docs, docs.where("doc_id < 200").select("doc_id")).collect()
    assert len(got) == 322 and all(r["n_chars"] == 200 for r in got)
    assert not any(r["kept"] for r in got if (r["doc_id"] or 0) >= 300)
    assert sum(r["kept"] for r in got if (r["doc_id"] or 0) < 300) >= 295
    assert kneser_ney.quality_filter(docs.limit(0), docs.select("doc_id").limit(0)).count() == 0
