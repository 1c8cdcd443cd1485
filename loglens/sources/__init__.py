"""Readers and writers: raw tables, files, catalog tables and JDBC."""

from loglens.sources.tables import SCHEMAS, read_table, schema_of, stream_table

__all__ = ["SCHEMAS", "read_table", "schema_of", "stream_table"]
