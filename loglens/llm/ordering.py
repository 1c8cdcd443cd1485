"""Positions and running sums over a total order, without gathering the rows in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.partitioning import materialized

_IN_PARTITION = (1 << 33) - 1


def running_totals(df: DataFrame, order: list[Column], weight: Column | None = None) -> DataFrame:
    """Add ``position`` (from 0) in the ascending ``order`` and, given a ``weight``,
    ``before``: the sum of the weights of all earlier rows.

    Rows are range-partitioned by ``order`` and written once; every partition then
    only needs the counts and sums of the partitions before it, one row for each
    partition. Rows that tie in ``order`` keep the order of the input files, so equal
    rows spread over partitions too. Pass only the columns that are needed: all of
    them are shuffled. Null weights count as 0; an empty input gives an empty result.
    """
    keys = {f"_order_{i}": c for i, c in enumerate(order)}
    names = [*keys, "_tie"]
    rows = (df.withColumns(keys | {"_weight": F.coalesce(weight, F.lit(0)) if weight is not None else F.lit(0)})
            .withColumn("_tie", F.monotonically_increasing_id())
            .repartitionByRange(*names).sortWithinPartitions(*names)
            .withColumn("_at", F.monotonically_increasing_id())
            .drop(*names))
    rows = materialized(rows, "ordered").withColumn("_part", F.shiftrightunsigned("_at", 33))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy("_part").agg(F.count("*").alias("_n"), F.sum("_weight").alias("_sum"))
             .select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_rows_before"),
                     F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_sum_before")))
    if weight is not None:
        above = Window.partitionBy("_part").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
        rows = rows.withColumn("_above", F.coalesce(F.sum("_weight").over(above), F.lit(0)))
    # one row for each partition, so small enough to broadcast at any input size
    out = rows.join(F.broadcast(parts), "_part").withColumn(
        "position", F.col("_rows_before") + F.col("_at").bitwiseAND(F.lit(_IN_PARTITION)))
    if weight is not None:
        out = out.withColumn("before", F.col("_sum_before") + F.col("_above"))
    return out.drop("_part", "_at", "_weight", "_rows_before", "_sum_before", "_above")
