"""Random samples that are repeatable by seed, however the rows are partitioned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_fraction(table: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row of a Parquet table independently with probability ``fraction``.

    A row's random number comes from the seed, its file's name and its place in the
    file, so repeated rows are drawn apart and the same seed gives the same rows with
    any split of the files.
    """
    drawn = F.pmod(F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index")),
                   F.lit(1 << 53)) / float(1 << 53)
    return table.where(drawn < fraction)


def sample_n(df: DataFrame, n: int, seed: int) -> DataFrame:
    """``min(n, rows)`` rows, each different row equally likely.

    Rows are ranked by a hash of the seed and their values; Spark plans this as a
    top-k per task and then a final top-k, never a full sort.
    """
    return df.orderBy(F.xxhash64(F.lit(seed), *df.columns), *df.columns).limit(n)
