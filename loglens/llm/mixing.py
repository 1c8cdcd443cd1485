"""Mixing sources to target weights by Pareto order sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.ordering import running_totals


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float,
                   max_copies: int) -> DataFrame:
    """Target size of each source.

    ``sizes`` has one row for each source: ``source``, ``source_size``. In the order of
    their names (by code point, null last) sources take the ``weights`` in turn and
    split ``share`` times the total size by them. No target exceeds ``max_copies``
    times the source's own size; what is cut off is shared out again by weight.

    The result of that resharing is ``min(cap, level * weight)`` with one common
    level. Sources reach their caps in the order of ``cap / weight``, so the level is
    the first one, in that order, that leaves the next source below its cap.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return (sizes
            .withColumn("_weight", F.get(cycle, (F.row_number().over(named) - 1) % len(weights)))
            .withColumn("_cap", F.col("source_size").cast("double") * max_copies)
            .withColumn("_full_at", F.col("_cap") / F.col("_weight"))
            .withColumn("_level", (F.sum("source_size").over(everything) * share
                                   - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
                        / (F.sum("_weight").over(everything)
                           - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))))
            .withColumn("_level", F.coalesce(F.min(F.when(
                F.col("_level") <= F.col("_full_at"), F.struct("_full_at", "_level"))).over(everything)["_level"],
                F.lit(float("inf"))))
            .select("source", "source_size",
                    F.least("_cap", F.col("_level") * F.col("_weight")).alias("target")))


def mix_sources(docs: DataFrame, weights: tuple[float, ...], share: float, max_copies: int = 2,
                preference: Column | None = None, seed: int = 17) -> DataFrame:
    """How often the mix takes each document: adds ``copies``, ``source_size``, ``target``.

    ``docs`` has ``doc_id``, ``source`` and ``size``, a whole number. Each source takes
    as many whole copies of all of its documents as its target covers. The rest of the
    target is filled by Pareto order sampling: a document's inclusion probability is
    the share that is still open, scaled by ``preference`` (all alike by default), and
    documents enter in the order of (odds of a random number) / (odds of inclusion)
    until the open size is reached. Then the one document whose entry or removal
    brings the source closest to its target is switched, as the last long document
    may overshoot.

    The random numbers come from ``seed``, ``doc_id`` and ``size``, so reruns agree.
    Documents of size 0 change nothing and get the whole copies only. Null sources
    form a source of their own. Columns named as the added ones are replaced.
    """
    prefer = F.coalesce(preference if preference is not None else F.lit(1.0), F.lit(1.0))
    docs = docs.select("*", prefer.cast("double").alias("_prefer"))
    totals = docs.groupBy("source").agg(
        F.coalesce(F.sum("size"), F.lit(0)).alias("source_size"),
        F.sum(F.col("size") * F.col("_prefer")).alias("_preferred"))
    targets = (source_targets(totals.select("source", "source_size"), weights, share, max_copies)
               .withColumn("_whole", F.floor(F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)),
                                                        F.lit(0.0)) + 1e-9))
               .withColumn("_open", F.greatest(F.col("target") - F.col("_whole") * F.col("source_size"), F.lit(0.0))))
    totals, targets = totals.alias("a"), targets.alias("b")
    plan = (totals.join(targets, F.expr("a.source <=> b.source"))
            .select("b.*", (F.col("_open") / F.nullif(F.col("_preferred"), F.lit(0.0))).alias("_scale"),
                    F.coalesce(F.sum("a.source_size").over(
                        Window.orderBy(F.col("a.source").asc_nulls_last())
                        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_start")))
    rest = docs.drop("copies", "source_size", "target").alias("d")
    rest = rest.join(plan.alias("p"), F.expr("d.source <=> p.source")).select(
        "d.*", *[f"p.{c}" for c in ("source_size", "target", "_whole", "_open", "_scale", "_start")])
    drawn = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size"), 11) + 0.5) / float(1 << 53)
    chance = F.least(F.greatest(F.coalesce(F.col("_scale") * F.col("_prefer"), F.lit(0.0)), F.lit(1e-9)), F.lit(1 - 1e-9))
    rank = (drawn / (1 - drawn)) / (chance / (1 - chance))
    ranked = running_totals(rest, [F.col("source").isNull(), F.col("source"), rank], F.col("size"))
    entered = F.col("before") - F.col("_start") + F.col("size") / 2 <= F.col("_open")
    ranked = ranked.withColumn("_in", entered & (F.col("size") > 0) & (F.col("_whole") < max_copies))

    change = F.when(F.col("_in"), -F.col("size")).otherwise(F.col("size"))
    gaps = ranked.groupBy("source").agg(
        (F.first("_open") - F.coalesce(F.sum(F.when(F.col("_in"), F.col("size"))), F.lit(0))).alias("_gap"))
    movable = ranked.where((F.col("size") > 0) & (F.col("_whole") < max_copies)).alias("r")
    switched = (movable.join(gaps.alias("g"), F.expr("r.source <=> g.source"))
                .where(F.abs(F.col("_gap") - change) < F.abs(F.col("_gap")))
                .groupBy("r.source").agg(F.min(F.struct(F.abs(F.col("_gap") - change), "position"))["position"]
                                         .alias("_switch")))
    return (ranked.alias("r").join(switched.alias("s"), F.expr("r.source <=> s.source"), "left")
            .withColumn("copies", (F.col("_whole") + (F.col("_in") != F.coalesce(
                F.col("position") == F.col("_switch"), F.lit(False))).cast("int")).cast("int"))
            .select("r.*", "copies")
            .drop("_prefer", "_whole", "_open", "_scale", "_start", "_in", "position", "before"))
