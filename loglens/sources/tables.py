"""Readers for the raw input tables, always with an explicit schema.

Reading with a declared schema (rather than trusting whatever a file footer or
inference says) keeps types stable across days and lets Spark prune columns:
a job that needs two columns reads only those two from Parquet.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import decimal
import typing

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loglens.session import table_path

SCHEMAS: dict[str, str] = {
    "news_access": ("access_date string, access_time timestamp, userid bigint, "
                    "pageid bigint, section string, action string"),
    "device_log": "line string",
    "search_log": "line string",
    "purchase_log": "line string",
    "student_infos": "line string",
    "student_scores": "doc string",
    "topic_records": ("topic string, kafka_partition int, msg_offset bigint, "
                      "msg_time timestamp, msg_key string, msg_value string"),
    "text_lines": "path string, line_no int, line string",
    "product_revenue": "product string, category string, revenue bigint",
    "user_blacklist": "user_name string, blocked boolean, listed_at timestamp",
}


def schema_of(name: str) -> StructType:
    """The declared schema of a raw table."""
    return StructType.fromDDL(SCHEMAS[name])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``data_dir`` with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a raw table, one Parquet file or a folder of them, as a stream.

    Files that land in the folder later are picked up by the next micro-batch. A
    table that isn't there is an error. A single file is only a valid stream source
    as a pattern, so the last letter of the path is given as a one-letter choice.
    """
    path = table_path(data_dir, name)
    spark.read.schema(schema_of(name)).parquet(path)  # fails if nothing is there
    reader = spark.readStream.schema(schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


# Spark SQL type of each Python field type a record class may use.
PYTHON_TYPES = {
    str: "string", int: "bigint", float: "double", bool: "boolean",
    dt.date: "date", dt.datetime: "timestamp", decimal.Decimal: "decimal(18,2)",
}


def record_schema(record_type: type) -> str:
    """DDL schema of a dataclass, field by field in declaration order."""
    hints = typing.get_type_hints(record_type)
    parts = []
    for field in dataclasses.fields(record_type):
        hint = hints[field.name]
        args = [a for a in typing.get_args(hint) if a is not type(None)]
        base = args[0] if args else hint
        parts.append(f"{field.name} {PYTHON_TYPES[base]}")
    return ", ".join(parts)


def typed_records(lines: DataFrame, record_type: type, line_col: str = "line",
                  sep: str = ",") -> DataFrame:
    """Delimited text lines as typed rows of ``record_type`` (fields by position).

    A field that does not fit its type becomes null rather than failing the job.
    Quotes are ordinary characters.
    """
    parsed: Column = F.from_csv(F.col(line_col), record_schema(record_type),
                                {"sep": sep, "mode": "PERMISSIVE", "quote": ""})
    return lines.select(parsed.alias("_r")).select("_r.*")
