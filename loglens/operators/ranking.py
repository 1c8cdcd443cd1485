"""Top-k operators.

``top_n_per_group`` is a ``row_number`` filter; Spark plans it with a
``WindowGroupLimit`` on both sides of the shuffle, so each task ships at most
``n`` rows per group and a hot group costs no more than a cold one.
A global top-k becomes ``TakeOrderedAndProject``: no full sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.partitioning import materialized


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                    n: int = 3, rank_col: str | None = None) -> DataFrame:
    """Rows numbered 1.. within each group by ``order``; keep at most ``n`` per group.

    Ties are not kept past ``n``; put a unique column last in ``order`` to make
    the choice deterministic.
    """
    name = rank_col or "_rank"
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)
    return ranked if rank_col else ranked.drop(name)


def with_group_total(df: DataFrame, keys: Sequence[str], value: str, total_col: str
                     ) -> DataFrame:
    """Add the sum of ``value`` over each group to every row of the group."""
    return df.withColumn(total_col, F.sum(value).over(Window.partitionBy(*keys)))


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` (planned as a top-k, not a full sort)."""
    return df.orderBy(*order).limit(n)


def top_values_per_group(df: DataFrame, key: str, value: str, n: int = 3,
                         out_col: str = "values") -> DataFrame:
    """Each group's ``n`` largest non-null values as one descending list, duplicates kept."""
    best = top_n_per_group(df.where(F.col(value).isNotNull()), [key],
                           [F.col(value).desc()], n)
    return best.groupBy(key).agg(F.sort_array(F.collect_list(value), asc=False).alias(out_col))


def rows_below(df: DataFrame, value: str) -> DataFrame:
    """For each distinct non-null ``value``, how many rows have a smaller one (``below``).

    A window over all rows would sort them in one task. Here the distinct values are counted
    first and range-partitioned; each partition adds up its own and needs only the totals of
    the partitions before it.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count("*").alias("_n"))
    ranged = materialized(counts.repartitionByRange(value).withColumn("_part", F.spark_partition_id()), "value-counts")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("_part").agg(F.sum("_n").alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_earlier"))
    own = Window.partitionBy("_part").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    # one row for each partition, so small enough to broadcast at any input size
    return (ranged.withColumn("_own", F.coalesce(F.sum("_n").over(own), F.lit(0))).join(F.broadcast(parts), "_part")
            .select(value, (F.col("_earlier") + F.col("_own")).alias("below")))
