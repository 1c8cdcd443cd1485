"""Near duplicates by MinHash, sequential Bayesian verification and exact set comparison.

Texts with equal shingle sets form one class, and all comparisons are between classes.
Banded signatures propose pairs; a posterior bound on their similarity, updated batch by
batch of the signature, drops hopeless pairs early; the rest is compared on full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.components import connected_components
from loglens.operators.partitioning import materialized

HASHES, BATCH, MISS = 150, 25, 1e-5
#: Up to so many rows of at most 40 bytes are broadcast; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000
#: Sets and shingles of a group that one task compares with each other, or with as many again.
GROUP_SETS, GROUP_SHINGLES = 1_500, 1_500_000
_RANDOM = np.random.default_rng(20_240_229)
_FACTORS = _RANDOM.integers(0, 1 << 32, HASHES, dtype=np.uint32)[:, None] | np.uint32(1)
_MASKS = _RANDOM.integers(0, 1 << 32, HASHES, dtype=np.uint32)[:, None]
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's ``width``-word shingles.

    A-Z count as lower case, and ASCII white space separates words. Fewer words than
    ``width`` make one shingle; no words make none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ hashes[i:len(hashes) - width + i + 1]) * _MIX
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signature(shingles: np.ndarray) -> bytes:
    """``HASHES`` minimum hashes of a set, 16 bits of each."""
    low = (shingles >> np.uint64(16)).astype(np.uint32)
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(low), 2048):
        np.minimum(least, ((low[i:i + 2048] ^ _MASKS) * _FACTORS).min(1), out=least)
    return least.astype(np.uint16).tobytes()


def band_rows(threshold: float) -> int:
    """Most rows a band may have so that a pair at the threshold is missed by all bands
    with a probability of at most ``MISS``."""
    fitting = [r for r in range(1, 17) if (1 - threshold ** r) ** (HASHES // r) <= MISS]
    return max(fitting, default=1)


def least_matches(compared: int, threshold: float) -> int:
    """Fewest equal hashes out of ``compared`` that leave a posterior probability of at
    least ``MISS`` for a similarity of ``threshold`` or more, from a uniform prior.

    That posterior is a beta distribution, whose tail is a binomial sum.
    """
    total, n = 0.0, compared + 1
    for m in range(compared + 1):
        total += math.comb(n, m) * threshold ** m * (1 - threshold) ** (n - m)
        if total >= MISS:
            return m
    return compared


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sets, signatures = [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), width)
                sizes.append(len(shingles))
                sets.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                signatures.append(signature(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()),
                 pa.array(signatures, pa.binary())], ["doc_id", "text_hash", "n_shingles", "set_id", "signature"])

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        run, "doc_id long, text_hash long, n_shingles long, set_id binary, signature binary")


def _plausible(pairs: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose signatures leave a chance for ``threshold``, checked batch by batch."""
    bounds = [(n, least_matches(n, threshold)) for n in range(BATCH, HASHES + 1, BATCH)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, HASHES)
                        for c in ("one", "two"))
            alive, equal = np.arange(batch.num_rows), np.zeros(batch.num_rows, np.int64)
            for upto, least in bounds:
                part = slice(upto - BATCH, upto)
                equal[alive] += (one[alive, part] == two[alive, part]).sum(1)
                alive = alive[equal[alive] >= least]
            yield batch.select(["a", "b"]).take(pa.array(alive))

    known = classes.select("set_id", "signature")
    return (pairs.join(known.toDF("a", "one"), "a").join(known.toDF("b", "two"), "b")
            .select("a", "b", "one", "two").mapInArrow(run, "a binary, b binary"))


def _full_sets(ids: DataFrame, docs: DataFrame, classes: DataFrame, width: int) -> DataFrame:
    """``set_id`` and ``shingles``, the whole set, for the classes in ``ids``: read from one text of each."""
    wanted = materialized(ids.distinct().join(classes, "set_id").select("set_id", "member"), "compared-texts")
    small = wanted.count() <= BROADCAST_ROWS

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                found = [shingle_set(t.as_py(), width).tobytes() for t in part.column("text")]
                own = [xxhash.xxh3_128_digest(s) == i.as_py() for s, i in zip(found, part.column("set_id"), strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("set_id"), pa.array(found, pa.binary())],
                                                 ["set_id", "shingles"]).filter(pa.array(own, pa.bool_()))

    texts = docs.select("doc_id", "text").join(F.broadcast(wanted) if small else wanted,
                                               F.expr("doc_id <=> member"))
    # a repeated id may bring several texts, and repeated rows the same one twice
    return materialized(texts.select("set_id", "text").mapInArrow(sets, "set_id binary, shingles binary")
                        .dropDuplicates(["set_id"]), "shingle-sets")


def _links(pairs: DataFrame, docs: DataFrame, classes: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach ``percent``, compared as whole numbers."""
    pairs = materialized(_plausible(pairs, classes, percent / 100), "plausible-pairs")
    full = _full_sets(pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")), docs, classes, width)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, two in zip(batch.column("one"), batch.column("two"), strict=True):
                x, y = np.frombuffer(one.as_py(), np.uint64), np.frombuffer(two.as_py(), np.uint64)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    # ``a`` is the class that many others are compared with: its set comes last, so it is not shuffled again
    return (pairs.join(full.toDF("b", "two"), "b").join(full.toDF("a", "one"), "a")
            .select("a", "b", "one", "two").mapInArrow(compare, "a binary, b binary"))


def joined_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the number of the first one that a chain of similar sets leads to.

    All intersections come from products of membership matrices, some thousand shingles
    at a time; shingles of a single set can't be shared and are left out.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, shingle, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, shingle = owner[count[shingle] > 1], shingle[count[shingle] > 1]
    _, shingle = np.unique(shingle, return_inverse=True)
    order = np.argsort(shingle, kind="stable")
    owner, shingle = owner[order], shingle[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shingle[-1]) + 1 if len(shingle) else 0, 4_096):
        low, high = np.searchsorted(shingle, [start, start + 4_096])
        has = np.zeros((len(sets), 4_096), np.float32)
        has[owner[low:high], shingle[low:high] - start] = 1
        shared += has @ has.T
    similar = 100 * shared >= percent * (sizes[:, None] + sizes - shared)
    np.fill_diagonal(similar, True)
    first, before = np.arange(len(sets)), None
    while before is None or (first != before).any():
        before, first = first, np.where(similar, first, len(sets)).min(1)
    return first


def _links_inside(groups: DataFrame, docs: DataFrame, classes: DataFrame, width: int, percent: int) -> DataFrame:
    """Links that join the classes of each group (``hub``, ``set_id``, ``n_shingles``) by full comparison.

    No pair leaves the task that compares it: a class is linked to the first one that it
    is joined with. Groups of over ``GROUP_SETS`` sets or ``GROUP_SHINGLES`` shingles are
    cut into parts, and each two parts meet in a task of their own.
    """
    parts = groups.groupBy("hub").agg(F.ceil(F.greatest(
        F.count("*") / GROUP_SETS, F.sum("n_shingles") / GROUP_SHINGLES)).cast("int").alias("parts"))
    own, other = F.col("own"), F.col("other")
    dealt = (groups.join(parts, "hub").withColumn("own", F.expr("pmod(xxhash64(set_id), parts)").cast("int"))
             .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
             .select("hub", "set_id", F.least(own, other).alias("i"), F.greatest(own, other).alias("j")))
    full = _full_sets(groups.select("set_id"), docs, classes, width)

    def join(table: pa.Table) -> pa.Table:
        names = table.column("set_id").combine_chunks()
        first = joined_sets([np.frombuffer(s.as_py(), np.uint64) for s in table.column("shingles")], percent)
        moved = np.flatnonzero(first != np.arange(len(first)))
        return pa.table({"a": names.take(pa.array(first[moved])), "b": names.take(pa.array(moved))})

    return dealt.join(full, "set_id").groupBy("hub", "i", "j").applyInArrow(join, "a binary, b binary")


def _similar_sizes(one: Column, two: Column, percent: int) -> Column:
    return F.least(one, two) * 100 >= F.greatest(one, two) * percent


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` of their union or more.

    ``docs`` has ``doc_id`` and ``text``. Returns a row for each document: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest doc_id that links lead to), ``text_hash``,
    ``group_id`` (null without words) and ``kept``, true for the component's document. A text without words is linked with nothing.
    Repeated rows belong together; a null doc_id is never a component's smallest unless
    all are null, and then ``kept`` is true.

    A bucket of equal bands is first compared with one of its members, the hub, only.
    Where that leaves several components around a hub, their sets are compared in full
    inside tasks of a bounded size, so no link is lost, while a large group of copies
    costs one comparison each.
    """
    sketches = materialized(_sketches(docs, width), "sketches")
    classes = materialized(
        sketches.where("set_id IS NOT NULL").groupBy("set_id", "signature", "n_shingles")
        .agg(F.min("doc_id").alias("member")), "shingle-classes")
    rows = band_rows(percent / 100)
    bands = classes.select("set_id", "n_shingles", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(HASHES // rows - 1)),
        lambda i: F.xxhash64(i, F.substring("signature", i * (2 * rows) + 1, F.lit(2 * rows))))).alias("bucket"))
    shared = (bands.groupBy("bucket").agg(F.count("*").alias("members"), F.min(F.struct("set_id", "n_shingles")).alias("hub"))
              .where("members > 1"))
    members = materialized(bands.join(shared, "bucket").select(
        "bucket", "set_id", "n_shingles", "members", F.col("hub.set_id").alias("hub"),
        F.col("hub.n_shingles").alias("hub_size")), "buckets")
    first = members.where(F.col("set_id") != F.col("hub")).where(
        _similar_sizes(F.col("n_shingles"), F.col("hub_size"), percent)).select(
        F.col("hub").alias("a"), F.col("set_id").alias("b")).distinct()
    links = materialized(_links(first, docs, classes, width, percent), "links")
    roots = connected_components(links)

    # what is left: classes that shared a hub but are in different components
    open_ = (members.where("members > 2 AND set_id <> hub").select("hub", "set_id", "n_shingles").distinct()
             .join(roots, F.col("set_id") == F.col("node"), "left")
             .withColumn("root", F.coalesce("root", "set_id")))
    split = open_.groupBy("hub").agg(F.min("root").alias("lo"), F.max("root").alias("hi")).where("lo <> hi")
    groups = materialized(open_.join(split, "hub", "left_semi").select("hub", "set_id", "n_shingles"), "open-groups")
    more = materialized(_links_inside(groups, docs, classes, width, percent), "links")
    if not more.isEmpty():
        roots = connected_components(links.union(more))

    grouped = classes.join(roots, F.col("set_id") == F.col("node"), "left").select(
        "set_id", "member", F.coalesce("root", "set_id").alias("group_id"))
    smallest = grouped.groupBy("group_id").agg(F.min("member").alias("component"))
    own = grouped.join(smallest, "group_id").select("set_id", "group_id", "component")
    return (sketches.select("doc_id", "text_hash", "n_shingles", "set_id").join(own, "set_id", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component")).alias("component_id"),
                    "text_hash", "group_id")
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near duplicates: of each group the row with the smallest doc_id
    (then text hash) stays, also where rows or ids repeat; texts without words all stay."""
    found = near_duplicates(docs, width, percent)
    first = found.where("group_id IS NOT NULL").groupBy("group_id").agg(F.min(F.struct("doc_id", "text_hash")).alias("f"))
    first = first.select(F.col("f.doc_id").alias("_id"), F.col("f.text_hash").alias("_text"))
    hashed = docs.withColumn("_hash", F.xxhash64("text"))
    stays = hashed.join(first, F.expr("doc_id <=> _id AND _hash = _text"), "left_semi").dropDuplicates(["doc_id", "_hash"])
    wordless = hashed.where(F.btrim(F.coalesce("text", F.lit("")), F.lit(" \t\n\x0b\f\r")) == "")
    return stays.unionByName(wordless).select(docs.columns)
