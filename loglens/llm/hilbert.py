"""Sharding along a Hilbert curve over several metadata columns.

Rows that are close in all of the columns get close curve positions, so a run of the
curve covers a small range of each column. Files cut from such runs have narrow
minimum and maximum statistics in every column, and a filter on any of them skips files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.llm.expressions import let
from loglens.llm.ordering import running_totals
from loglens.operators.partitioning import compact_writes


def hilbert_index(cells: list[Column], bits: int) -> Column:
    """Position on the Hilbert curve of a grid cell, a long.

    ``cells`` are the cell's coordinates, each from 0 to ``2**bits - 1``; at most 62
    bits in all. Successive positions are neighbouring cells. The coordinates are
    turned into the curve's transposed form bit by bit, from the highest, and their
    bits are then interleaved.
    """
    n = len(cells)
    last = F.lit(n - 1)
    axes = F.array(*[c.cast("long") for c in cells])
    high_bits = F.array(*[F.lit(1 << b).cast("long") for b in range(bits - 1, 0, -1)]).cast("array<bigint>")
    each_axis = F.sequence(F.lit(0), last)

    def turn(x: Column, bit: Column, i: Column) -> Column:
        low, first, own = bit - 1, F.get(x, F.lit(0)), F.get(x, i)
        swapped = first.bitwiseXOR(own).bitwiseAND(low)
        return F.transform(x, lambda v, j: F.when(
            own.bitwiseAND(bit) != 0, F.when(j == 0, v.bitwiseXOR(low)).otherwise(v)
        ).otherwise(F.when((j == 0) != (j == i), v.bitwiseXOR(swapped)).otherwise(v)))

    def gray(x: Column) -> Column:
        return F.transform(x, lambda v, i: F.aggregate(
            F.slice(x, F.lit(1), i + 1), F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b)))

    def flip(x: Column) -> Column:
        mask = F.aggregate(high_bits, F.lit(0).cast("long"), lambda a, bit: F.when(
            F.get(x, last).bitwiseAND(bit) != 0, a.bitwiseXOR(bit - 1)).otherwise(a))
        return let(mask, lambda m: F.transform(x, lambda v: v.bitwiseXOR(m)))

    def interleave(x: Column) -> Column:
        bit_numbers = F.sequence(F.lit(bits - 1), F.lit(0))
        return F.aggregate(bit_numbers, F.lit(0).cast("long"), lambda whole, b: F.aggregate(
            x, whole, lambda a, v: a * 2 + F.call_function("shiftright", v, b).bitwiseAND(F.lit(1))))

    turned = F.aggregate(high_bits, axes, lambda x, bit: F.aggregate(
        each_axis, x, lambda y, i: turn(y, bit, i))) if bits > 1 else axes
    return let(let(let(turned, gray), flip) if bits > 1 else let(turned, gray), interleave)


def _comparable(df: DataFrame, name: str) -> Column:
    """The column as a long, double or string with the order of its values."""
    kind = df.schema[name].dataType
    if isinstance(kind, (T.StringType, T.BinaryType)):
        return F.hex(name) if isinstance(kind, T.BinaryType) else F.col(name)
    return F.col(name).cast("double" if isinstance(kind, (T.DoubleType, T.FloatType)) else "long")


def _string_cuts(values: DataFrame, parts: int) -> list[str]:
    """Values that cut the column ``value`` into ``parts`` runs with about as many rows.

    Values are compared as a whole, so names that begin alike are told apart. The last
    value of a run is repeated for every run that its rows fill.
    """
    counts = values.where("value IS NOT NULL").groupBy("value").agg(F.count("*").alias("rows"))
    ranked = running_totals(counts, [F.col("value")], F.col("rows"))
    total = ranked.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    runs = ranked.groupBy(F.expr(f"before * {parts} DIV {max(total, 1)}").alias("run")).agg(F.max("value").alias("cut"))
    found = sorted(map(tuple, runs.collect()))  # ``parts`` rows at most
    return [cut for (run, cut), (following, _) in zip(found, found[1:]) for _ in range(following - run)]


def grid_cells(df: DataFrame, dimensions: list[str], bits: int) -> list[Column]:
    """Cell number (0 to ``2**bits - 1``) of each dimension, cut at its quantiles.

    The cut points are quantiles of the whole column (approximate ones for numbers), so
    each cell holds about as many rows; null goes to cell 0, and so does a value below all
    cuts.
    """
    values = [_comparable(df, d) for d in dimensions]
    strings = [isinstance(df.schema[d].dataType, (T.StringType, T.BinaryType)) for d in dimensions]
    steps = [i / (1 << bits) for i in range(1, 1 << bits)]
    numbers = df.agg(F.count("*"), *[F.percentile_approx(v, steps, 10_000).alias(d) for d, v, text in zip(
        dimensions, values, strings, strict=True) if not text]).first()

    def cell(value: Column, cut_points: list | None) -> Column:
        if not cut_points:
            return F.lit(0)
        return F.size(F.filter(F.array(*map(F.lit, cut_points)), lambda cut: cut < value))

    return [cell(v, _string_cuts(df.select(v.alias("value")), 1 << bits) if text else numbers[d])
            for d, v, text in zip(dimensions, values, strings, strict=True)]


def hilbert_shards(df: DataFrame, dimensions: list[str], shards: int, bits: int = 5) -> DataFrame:
    """Deal all rows into ``shards`` runs of a Hilbert curve over ``dimensions``.

    Adds ``shard`` (0 to ``shards - 1``) and ``slot``, the row's place in its shard
    without gaps from 0. Shard sizes differ by one row at most, whatever the values:
    a source with a third of all rows is cut at its other dimensions. Rows of one cell
    are ordered by the dimensions themselves; nulls come first. Equal rows are
    interchangeable. Existing columns named ``shard`` or ``slot`` are replaced; an
    empty table gives an empty result.
    """
    order = [hilbert_index(grid_cells(df, dimensions, bits), bits), *map(F.col, dimensions)]
    total = df.count()
    with compact_writes(df.sparkSession):
        placed = running_totals(df.drop("shard", "slot", "position"), order)
    # shard s holds the positions from ceil(s * total / shards) up to the next such start
    shard = F.expr(f"CAST(position * {shards} DIV {max(total, 1)} AS INT)")
    start = F.expr(f"(shard * CAST({total} AS BIGINT) + {shards - 1}) DIV {shards}")
    return (placed.withColumn("shard", shard).withColumn("slot", F.col("position") - start)
            .drop("position"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder for each shard, every file a run of rows in slot order.

    Fails if ``path`` exists.
    """
    with compact_writes(sharded.sparkSession):
        (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
         .write.partitionBy("shard").parquet(path))
