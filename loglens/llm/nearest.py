"""Nearest neighbours through several Hilbert orderings of projected vectors.

Vectors that are close stay close in most of the shifted orderings. Each query collects
what lies near it in every ordering, and the merged windows are reranked by distance.
Runs of the first ordering then serve as blocks for an exact check: a block is opened
for a query only if its centre and radius allow a vector closer than those found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.ordering import running_totals
from loglens.operators.partitioning import materialized

#: Vectors that the projection is fitted on, at most.
SAMPLE = 4_000


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Curve positions of grid cells, one row of ``cells`` each; coordinates have ``bits`` bits."""
    x = cells.T.astype(np.int64).copy()
    axes, highest = len(x), 1 << (bits - 1)
    for bit in (highest >> i for i in range(bits - 1)):
        for i in range(axes):
            inverted = (x[i] & bit) != 0
            swapped = np.where(inverted, 0, (x[0] ^ x[i]) & (bit - 1))
            x[0] ^= np.where(inverted, bit - 1, swapped)
            if i:
                x[i] ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=0)
    mask = np.zeros(x.shape[1], np.int64)
    for bit in (highest >> i for i in range(bits - 1)):
        mask ^= np.where(x[-1] & bit, bit - 1, 0)
    x ^= mask
    keys = np.zeros(x.shape[1], np.int64)
    for b in range(bits - 1, -1, -1):
        for row in x:
            keys = (keys << 1) | ((row >> b) & 1)
    return keys


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector is neither null, zero nor empty, holds finite numbers only and has
    the length that most rows have."""
    v = F.col("vector")
    fine = vectors.where(F.coalesce(
        F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(v, lambda x: x != 0), F.lit(False)))
    common = fine.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return fine.where(F.size("vector") == (common["n"] if common else 0))


def _with_keys(vectors: DataFrame, orderings: int, dims: int, bits: int) -> DataFrame:
    """One row for each vector and ordering: ``id``, ``curve``, ``key``."""
    sample = vectors.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toPandas()["vector"]
    fitted = np.stack(sample.to_list()).astype(float)
    centre, random = fitted.mean(0), np.random.default_rng(7)
    axes = [np.linalg.qr(random.normal(size=(fitted.shape[1], min(dims, fitted.shape[1]))))[0] for _ in range(orderings)]
    shifts = [random.random(a.shape[1]) for a in axes]
    spread = [np.abs((fitted - centre) @ a).max(0) * 1.2 + 1e-12 for a in axes]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.stack(batch.column("vector").to_numpy(zero_copy_only=False)).astype(float) - centre
            for curve, (a, shift, wide) in enumerate(zip(axes, shifts, spread, strict=True)):
                # the shifted unit cube fills half of the grid in each direction
                cells = (np.clip((x @ a) / wide / 2 + 0.5, 0, 1) + shift) / 2 * (1 << bits)
                keys = hilbert_keys(np.minimum(cells.astype(np.int64), (1 << bits) - 1), bits)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(np.full(len(keys), curve, np.int32)), pa.array(keys)], ["id", "curve", "key"])

    return vectors.select("id", "vector").mapInArrow(run, "id long, curve int, key long")


def _distance(a: Column, b: Column) -> Column:
    def squared(x: Column, y: Column) -> Column:
        return (x.cast("double") - y.cast("double")) * (x.cast("double") - y.cast("double"))

    return F.sqrt(F.aggregate(F.zip_with(a, b, squared), F.lit(0.0), lambda s, x: s + x))


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, orderings: int = 4,
                       window: int = 32, block: int = 2_048) -> DataFrame:
    """The ``k`` nearest other rows of every query row, by Euclidean distance.

    ``vectors`` has unique ``id`` and ``vector``; ``is_query`` selects the queries.
    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``, the distance in double
    precision; ties go to the smaller id. Rows that ``usable`` leaves out take no part.
    Repeated or null ids count once each. With fewer other rows than ``k``, all are returned.
    """
    vectors = materialized(usable(vectors.select("id", "vector").where("id IS NOT NULL").dropDuplicates(["id"])), "vectors")
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, id long, score double")
    if vectors.isEmpty():
        return empty
    keyed = _with_keys(vectors, orderings, dims=8, bits=6)
    placed = materialized(running_totals(keyed.withColumn("is_query", is_query), [F.col("curve"), F.col("key")])
                          .withColumn("run", F.floor(F.col("position") / window)), "curve-positions")
    asked = placed.where("is_query").select(F.col("id").alias("query_id"), F.explode(
        F.array(F.col("run") - 1, F.col("run"), F.col("run") + 1)).alias("run"))
    pairs = asked.join(placed.select("id", "run"), "run").where("id <> query_id").select("query_id", "id").distinct()
    near = (pairs.join(vectors, "id").join(vectors.toDF("query_id", "asked"), "query_id")
            .select("query_id", "id", _distance(F.col("asked"), F.col("vector")).alias("score")))
    near = materialized(_best(near, k), "window-neighbours")

    # exact check: a query with fewer than k neighbours so far accepts any distance
    bounds = near.groupBy("query_id").agg(F.max("score").alias("bound"), F.count("*").alias("n"))
    queries = (vectors.where(is_query).toDF("query_id", "vector").join(bounds, "query_id", "left")
               .select("query_id", "vector", F.when(F.col("n") >= k, F.col("bound")).otherwise(float("inf")).alias("bound")))
    runs = (placed.where("curve = 0").select("id", F.floor(F.col("position") / block).alias("part")).join(vectors, "id")
            .groupBy("part").agg(F.collect_list("id").alias("ids"), F.flatten(F.collect_list("vector")).alias("values")))
    asked = (queries.groupBy(F.floor(F.abs(F.xxhash64("query_id")) % F.lit(max(1, queries.count() // 512))).alias("batch"))
             .agg(F.collect_list("query_id").alias("query_ids"), F.flatten(F.collect_list("vector")).alias("asked"),
                  F.collect_list("bound").alias("bounds")))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, values, query_ids, points, limits = (
                    batch.column(c)[row].values.to_numpy(zero_copy_only=False) for c in ("ids", "values", "query_ids", "asked", "bounds"))
                x, q = values.reshape(len(ids), -1).astype(float), points.reshape(len(query_ids), -1).astype(float)
                centre = x.mean(0)
                radius = np.sqrt(((x - centre) ** 2).sum(1).max())
                open_ = np.flatnonzero(np.sqrt(((q - centre) ** 2).sum(1)) - radius <= limits * (1 + 1e-9) + 1e-9)
                rough = (q[open_] ** 2).sum(1)[:, None] - 2 * q[open_] @ x.T + (x ** 2).sum(1)
                for i, line in zip(open_, rough, strict=True):
                    maybe = np.flatnonzero((line <= limits[i] ** 2 * (1 + 1e-9) + 1e-9) & (ids != query_ids[i]))
                    score = np.sqrt(((x[maybe] - q[i]) ** 2).sum(1))
                    best = np.lexsort((ids[maybe], score))[:k]
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(best), query_ids[i])), pa.array(ids[maybe][best]),
                                                      pa.array(score[best])], ["query_id", "id", "score"])

    # a stated set of queries against all rows, both packed into blocks
    closer = runs.crossJoin(asked).mapInArrow(check, "query_id long, id long, score double")
    found = near.select("query_id", "id", "score").union(closer).groupBy("query_id", "id").agg(F.min("score").alias("score"))
    return _best(found, k).select("query_id", "rank", "id", "score")
