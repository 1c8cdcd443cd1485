"""Hard negatives: rows of other labels that score almost as high as an anchor's own kind.

Candidates lie in blocks, cut from a Hilbert curve over the widest dimensions. Each block
carries its smallest and largest value in every dimension, a zone map. Interval arithmetic
turns a zone map into the range of inner products that a block can hold for an anchor, and
a block is read for an anchor only if that range meets one of the anchor's score windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.hilbert import hilbert_index
from loglens.llm.ordering import running_totals
from loglens.operators.partitioning import materialized
from loglens.operators.ranking import top_n_per_group

#: Rows of a block, anchors that visit blocks together, zone maps that they are compared with at once.
BLOCK, PACK, ZONES = 2_048, 256, 256
AXES, BITS = 8, 6
_ANY = 1 << 62
_FOUND = "anchor_id long, window long, id long, score long"


def _whole_numbers(rows: DataFrame, scale: int) -> DataFrame:
    """``id``, ``label``, ``anchor`` and the vector in whole numbers, shorter ones filled up with zeros."""
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    fine = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    one = fine.groupBy("id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"),
                                                F.coalesce("anchor", F.lit(False)).alias("anchor"))).alias("row"))
    one = materialized(one.select("id", "row.*"), "whole-vectors")
    width = one.agg(F.max(F.size("vector"))).first()[0] or 0
    return one.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))))


def _curve_position(rows: DataFrame) -> Column:
    """Hilbert index over the dimensions that vary most, each cut evenly within two deviations."""
    spread = (rows.select(F.posexplode("vector").alias("axis", "x")).groupBy("axis")
              .agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("dev")).orderBy(F.desc("dev"), "axis").limit(AXES).collect())
    top = (1 << BITS) - 1

    def cell(axis: int, mean: float, dev: float) -> Column:
        place = ((F.get("vector", F.lit(axis)) - mean) / (4 * dev or 1.0) + 0.5) * (top + 1)
        return F.greatest(F.lit(0), F.least(F.lit(top), F.floor(place)))

    return hilbert_index([cell(*s) for s in spread], BITS) if spread else F.lit(0)


def _blocks(placed: DataFrame) -> DataFrame:
    """One row for each block: its rows by id, and the ``lows`` and ``highs`` of its zone map."""
    packed = placed.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("id", "label", "vector"))).alias("rows")).select(
        "block", F.col("rows.id").alias("ids"), F.col("rows.label").alias("labels"), F.flatten("rows.vector").alias("values"))
    longs = pa.list_(pa.int64())

    def with_zones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [_matrix(v, len(i)) for v, i in zip(batch.column("values"), batch.column("ids"), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([v.min(0) for v in x], longs), pa.array([v.max(0) for v in x], longs)],
                                             [*batch.schema.names, "lows", "highs"])

    return materialized(packed.mapInArrow(
        with_zones, "block long, ids array<long>, labels array<long>, values array<long>, lows array<long>, highs array<long>"), "vector-blocks")


def _numbers(value: pa.Scalar) -> np.ndarray:
    return value.values.to_numpy(zero_copy_only=False)


def _matrix(value: pa.Scalar, rows: int) -> np.ndarray:
    return _numbers(value).reshape(rows, -1)


def _packed(asked: DataFrame, by: str) -> DataFrame:
    """Anchors with their score windows, one row for each value of ``by``."""
    rows = asked.groupBy(by).agg(F.sort_array(F.collect_list(F.struct("id", "label", "vector", "windows"))).alias("rows"))
    return rows.select(by, F.col("rows.id").alias("anchor_ids"), F.col("rows.label").alias("anchor_labels"),
                       F.flatten("rows.vector").alias("anchors"), F.transform("rows.windows", F.size).alias("n_windows"),
                       F.flatten(F.transform("rows.windows", lambda w: F.flatten(F.transform(w, lambda x: F.array(x["window"], x["low"], x["high"])))))
                       .alias("windows"))


def _windows(row: dict[str, pa.Scalar]) -> list[np.ndarray]:
    """For each anchor of the pack an array of (window, low, high)."""
    return np.split(_numbers(row["windows"]).reshape(-1, 3), np.cumsum(_numbers(row["n_windows"]))[:-1])


def _open_blocks(packs: DataFrame, blocks: DataFrame, same: bool) -> DataFrame:
    """``pack``, ``block`` and the numbers of the anchors in the pack (``who``) that must read the block."""
    group = F.floor(F.col("block") / ZONES)
    last = blocks.agg(F.max(group)).first()[0] or 0
    zones = blocks.select(group.alias("group"), F.struct(
        "block", F.array_min("labels").alias("first"), F.array_max("labels").alias("last"), "lows", "highs").alias("zone"))
    zones = zones.groupBy("group").agg(F.collect_list("zone").alias("z")).select(
        "group", "z.block", "z.first", "z.last", F.flatten("z.lows").alias("lows"), F.flatten("z.highs").alias("highs"))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i] for c in batch.schema.names}
                block, first, last, labels = (_numbers(row[c]) for c in ("block", "first", "last", "anchor_labels"))
                low, high = (_matrix(row[c], len(block)).astype(float) for c in ("lows", "highs"))
                q = _matrix(row["anchors"], len(labels)).astype(float)
                up, down = np.maximum(q, 0), np.minimum(q, 0)
                slack = 1e-9 * (np.abs(q) @ np.maximum(np.abs(low), np.abs(high)).T)  # of rounding; scores are whole
                most, least = up @ high.T + down @ low.T + slack, up @ low.T + down @ high.T - slack
                own = labels[:, None]
                open_ = ((first <= own) & (own <= last)) if same else ((first != own) | (last != own))
                for a, windows in enumerate(_windows(row)):
                    open_[a] &= ((most[a] >= windows[:, 1:2]) & (least[a] <= windows[:, 2:])).any(0)
                at = np.flatnonzero(open_.any(0))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["pack"].as_py()] * len(at), pa.int64()), pa.array(block[at]),
                     pa.array([np.flatnonzero(open_[:, b]) for b in at], pa.list_(pa.int32()))], ["pack", "block", "who"])

    # a stated set of anchors against the zone maps of all blocks, both packed
    met = packs.withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last).cast("long")))).join(zones, "group")
    return met.drop("group", "anchor_ids").mapInArrow(choose, "pack long, block long, who array<int>")


def _read(visits: DataFrame, same: bool, k: int) -> DataFrame:
    """The first ``k`` rows of each block in each window of the anchors that visit it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i] for c in batch.schema.names}
                ids, labels, anchor_ids, anchor_labels, who = (_numbers(row[c]) for c in ("ids", "labels", "anchor_ids", "anchor_labels", "who"))
                x, q, windows = _matrix(row["values"], len(ids)), _matrix(row["anchors"], len(anchor_ids)), _windows(row)
                # in doubles the product is fast, and exact while it stays below 2^53
                exact = float(np.abs(x).max(initial=0)) * float(np.abs(q).max(initial=0)) * x.shape[1] < 2 ** 53
                x = x.astype(float) if exact else x
                out: list[tuple[int, int, np.ndarray, np.ndarray]] = []
                for part in np.array_split(who, -(-len(who) // PACK)):
                    for a, line in zip(part, q[part].astype(x.dtype) @ x.T, strict=True):
                        at = np.flatnonzero(((labels == anchor_labels[a]) == same) & (ids != anchor_ids[a]))
                        at = at[np.argsort(-line[at], kind="stable")]  # ids ascend in a block, so ties go to the smaller
                        falling = -line[at]
                        for window, low, high in windows[a]:
                            start = np.searchsorted(falling, -high, "left")
                            stop = min(start + k, np.searchsorted(falling, -low, "right"))
                            if start < stop:
                                out.append((anchor_ids[a], window, ids[at[start:stop]], line[at[start:stop]].astype(np.int64)))
                if out:
                    sizes = [len(o[2]) for o in out]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat([o[0] for o in out], sizes)), pa.array(np.repeat([o[1] for o in out], sizes)),
                         pa.array(np.concatenate([o[2] for o in out])), pa.array(np.concatenate([o[3] for o in out]))],
                        ["anchor_id", "window", "id", "score"])

    return top_n_per_group(visits.mapInArrow(run, _FOUND), ["anchor_id", "window"], [F.desc("score"), F.col("id")], k, "rank")


def _first_in_windows(asked: DataFrame, blocks: DataFrame, same: bool, k: int) -> DataFrame:
    """For each anchor and window the first ``k`` rows of the ``same`` label, or of others.

    The anchor's own block is read first. What it holds raises the windows' lower ends,
    so that fewer of the other blocks have to be read.
    """
    home = _packed(asked, "block").withColumn("who", F.sequence(F.lit(0), F.size("anchor_ids") - 1))
    near = _read(home.join(blocks, "block"), same, k)
    full = near.groupBy("anchor_id", "window").agg(F.min("score").alias("least"), F.count("*").alias("n")).where(F.col("n") == k)
    raised = full.groupBy(F.col("anchor_id").alias("id")).agg(F.map_from_entries(F.collect_list(F.struct("window", "least"))).alias("least"))
    narrow = F.transform("windows", lambda w: F.struct(
        w["window"].alias("window"), F.greatest(w["low"], F.try_element_at("least", w["window"])).alias("low"), w["high"].alias("high")))
    asked = asked.join(raised, "id", "left").withColumn("windows", narrow)
    packs = materialized(_packed(asked, "pack"), "anchor-packs")
    visits = _open_blocks(packs, blocks, same).join(packs, "pack").join(blocks, "block")
    return materialized(_read(visits, same, k), "window-rows")


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        percent: int = 80, scale: int = 256) -> DataFrame:
    """Up to ``negatives`` hard negatives for each anchor and each of its ``positives``.

    ``rows`` has ``id``, a whole-number ``label`` and ``vector``. A score is the inner product
    of two vectors, both multiplied by ``scale`` and rounded down. An anchor's positives are
    the rows of its label with the highest scores; a hard negative has another label and
    scores from ``percent`` percent of the positive's score up to that score. Ties go to the
    smaller id. Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows with a null id or label, or a vector that is null or holds a null or a number that
    isn't finite, take no part. A shorter vector counts as filled up with zeros. Rows with the
    same id count once, by the smallest label, then vector. Scores must fit in 64 bits.
    """
    whole = _whole_numbers(rows.select("id", "label", "vector", is_anchor.alias("anchor")), scale)
    placed = materialized(running_totals(whole, [_curve_position(whole)], F.col("anchor").cast("long")).select(
        "id", "label", "vector", "anchor", F.floor(F.col("position") / BLOCK).alias("block"),
        F.floor(F.col("before") / PACK).alias("pack")), "curve-order")
    blocks = _blocks(placed)
    anchors = placed.where("anchor").select("id", "label", "vector", "block", "pack")

    def window(name: Column, low: Column, high: Column) -> Column:
        return F.struct(name.cast("long").alias("window"), low.cast("long").alias("low"), high.cast("long").alias("high"))

    all_scores = F.array(window(F.lit(0), F.lit(-_ANY), F.lit(_ANY)))
    best = _first_in_windows(anchors.withColumn("windows", all_scores), blocks, True, positives).select(
        "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    # below zero, a share of a score is above it: nothing lies between
    least = F.expr(f"({percent} * positive_score + 99) DIV 100")
    windows = best.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(window(F.col("positive_id"), least, F.col("positive_score"))).alias("windows"))
    found = _first_in_windows(anchors.join(windows, "id"), blocks, False, negatives)
    return found.withColumnRenamed("window", "positive_id").join(best, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))


#: Hard negatives of every hundredth row of ``embeddings``, where the label of each row with an
#: id divisible by 7 has moved on by one, as one SQL statement.
HARD_NEGATIVES_SQL = """
WITH whole AS (
  SELECT vec_id, CASE WHEN vec_id % 7 = 0 THEN (label + 1) % 10 ELSE label END AS label,
         list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v
  FROM embeddings
  WHERE label IS NOT NULL AND embedding IS NOT NULL
    AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
scores AS (
  SELECT a.vec_id AS anchor_id, b.vec_id, a.label = b.label AS same, CAST(list_inner_product(a.v, b.v) AS BIGINT) AS score
  FROM whole a JOIN whole b ON a.vec_id <> b.vec_id WHERE a.vec_id % 100 = 0),
positives AS (
  SELECT anchor_id, vec_id AS positive_id, score AS positive_score FROM scores WHERE same
  QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5),
negatives AS (
  SELECT anchor_id, positive_id, vec_id AS negative_id, positive_score, score AS negative_score,
         row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY score DESC, vec_id) AS rank
  FROM positives JOIN scores USING (anchor_id)
  WHERE NOT same AND 80 * positive_score <= 100 * score AND score <= positive_score)
SELECT anchor_id, positive_id, CAST(rank AS INTEGER) AS rank, negative_id, positive_score, negative_score
FROM negatives WHERE rank <= 5
"""
