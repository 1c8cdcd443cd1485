"""Catalog tables: create, load, save and read managed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def recreate_table(spark: SparkSession, name: str, ddl_columns: str,
                   fmt: str = "parquet", location: str | None = None) -> None:
    """Drop ``name`` if it exists and create it empty with the given columns.

    With ``location`` the table's files live there (a fresh folder per run
    keeps a rerun from meeting files a dropped table left behind).
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl_columns}) USING {fmt}{where}")


def load_into(df: DataFrame, name: str, overwrite: bool = False) -> None:
    """Insert rows into an existing table, matching columns by position."""
    df.write.insertInto(name, overwrite=overwrite)


def save_table(df: DataFrame, name: str, location: str | None = None) -> None:
    """Replace the table ``name`` with the rows of ``df``.

    With ``location`` the table's files are written there instead of the
    warehouse folder, so a rerun in a new session never trips over files that an
    earlier, forgotten table left in the warehouse.
    """
    writer = df.write.mode("overwrite")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(name)


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table, optionally database-qualified (``db.table``)."""
    return spark.table(name)
