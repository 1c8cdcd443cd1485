"""Helpers for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word, everywhere in this package: a run without ASCII white space.
WORD_BREAK = r"[\x20\x09-\x0D]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def word_count(text: Column) -> Column:
    """Number of words of the whole text as a long; 0 for null."""
    gaps = F.size(F.split(F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r")), WORD_BREAK))
    blank = F.coalesce(F.btrim(text, F.lit(" \t\n\x0b\f\r")), F.lit("")) == ""
    return F.when(blank, F.lit(0)).otherwise(gaps).cast("long")
