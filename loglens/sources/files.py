"""File readers and writers: text, delimited text, JSON Lines and Parquet.

Every writer takes its target folder as an argument; nothing here chooses a
location on its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LINE_SEP = "\n"


# ---------------------------------------------------------------- plain text
def text_scan(spark: SparkSession, path: str, line_sep: str = LINE_SEP) -> DataFrame:
    """One row per line of the files under ``path`` (column ``value``)."""
    return spark.read.option("lineSep", line_sep).text(path)


def text_sink(df: DataFrame, value: Column | str, path: str, mode: str = "errorifexists",
              line_sep: str = LINE_SEP) -> None:
    """Write one text line per row from a single string expression."""
    col = F.col(value) if isinstance(value, str) else value
    (df.select(col.cast("string").alias("value"))
       .write.mode(mode).option("lineSep", line_sep).text(path))


def delimited_scan(spark: SparkSession, path: str, schema: StructType | str,
                   sep: str = ",") -> DataFrame:
    """Split delimited text by position into the given schema; quotes are not special."""
    return (spark.read.schema(schema).option("sep", sep).option("quote", "")
            .option("escape", "").option("mode", "PERMISSIVE").csv(path))


# ---------------------------------------------------------------- JSON Lines
def json_scan(spark: SparkSession, path: str, schema: StructType | str | None = None
              ) -> DataFrame:
    """Read JSON Lines; a missing field is null. Give a schema to avoid inference."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def json_sink(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write JSON Lines part files."""
    df.write.mode(mode).json(path)


# ---------------------------------------------------------------- Parquet
def parquet_scan(spark: SparkSession, path: str, columns: Sequence[str] | None = None,
                 schema: StructType | str | None = None, merge_schema: bool = False,
                 base_path: str | None = None) -> DataFrame:
    """Read Parquet, optionally merging file schemas and picking columns.

    With ``base_path`` (or when ``path`` is the dataset root) ``key=value``
    folders become columns; an explicit ``schema`` fixes their types, so a
    folder value like ``2026-03-01`` stays a string instead of turning into a date.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    if base_path:
        reader = reader.option("basePath", base_path)
    df = reader.parquet(path)
    return df.select(*columns) if columns else df


def generic_load_save(spark: SparkSession, source: str, target: str,
                      columns: Sequence[str], source_format: str = "parquet",
                      target_format: str = "parquet",
                      schema: StructType | str | None = None) -> DataFrame:
    """Load a dataset, keep ``columns`` and save them; fails if ``target`` exists.

    Returns the rows read back from ``target``.
    """
    reader = spark.read.format(source_format)
    if schema is not None:
        reader = reader.schema(schema)
    reader.load(source).select(*columns).write.format(target_format).mode(
        "errorifexists").save(target)
    return spark.read.format(target_format).load(target)


def save_new(df: DataFrame, target: str, fmt: str = "parquet") -> None:
    """Save in ``fmt`` (Parquet by default), refusing to touch an existing target."""
    df.write.format(fmt).mode("errorifexists").save(target)


#: Stands before a folder value that would otherwise be empty; Spark can't tell those from null.
EMPTY_KEY = "(empty)"


def folder_key(value: Column | str) -> Column:
    """A string as the value of a ``key=value`` folder; :func:`plain_key` gives it back."""
    col = F.col(value) if isinstance(value, str) else value
    return F.when((col == "") | col.startswith(EMPTY_KEY), F.concat(F.lit(EMPTY_KEY), col)).otherwise(col)


def plain_key(value: Column | str) -> Column:
    """The string that :func:`folder_key` was given. Filters on it still skip folders."""
    col = F.col(value) if isinstance(value, str) else value
    return F.when(col.startswith(EMPTY_KEY), F.substring(col, len(EMPTY_KEY) + 1, 1 << 30)).otherwise(col)


def partitioned_scan(spark: SparkSession, path: str, keys: Sequence[str], schema: StructType) -> DataFrame:
    """Read what :func:`partitioned_write` wrote; the ``keys`` are strings."""
    return parquet_scan(spark, path, schema=schema).withColumns({k: plain_key(k) for k in keys}).select(schema.names)


def partitioned_write(df: DataFrame, path: str, keys: Sequence[str],
                      mode: str = "errorifexists") -> None:
    """Write ``key=value`` folders; read them with :func:`partitioned_scan`.

    The ``rebalance`` hint shuffles rows by the partition keys and lets adaptive
    execution size the tasks: small folders are packed into few files, and a very
    large folder (one hot day or action) is split across several tasks instead of
    landing on one.
    """
    (df.withColumns({k: folder_key(k) for k in keys}).hint("rebalance", *keys)
     .write.mode(mode).partitionBy(*keys).parquet(path))


def parquet_append(df: DataFrame, path: str) -> None:
    """Add files to a Parquet dataset, leaving the files already there untouched."""
    df.write.mode("append").parquet(path)
