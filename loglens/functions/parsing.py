"""Strict field parsers for raw log text.

ANSI mode makes a bad cast raise, so every parser checks the text shape with a
regular expression first and then uses ``try_cast``; a value that does not fit
its type becomes null and marks the record as malformed instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text shapes accepted by the parsers. They end in \z, not $, because a Java $
# also matches just before a final line terminator ("20\r" would pass).
PLAIN_INTEGER = r"^-?[0-9]+\z"            # optional minus, digits, no spaces
DIGITS = r"^[0-9]+\z"                      # unsigned digits only
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"  # yyyy-MM-dd with two-digit month and day
MONEY = r"^[0-9]+(\.[0-9]{1,2})?\z"       # digits, optional point and 1-2 decimals


def plain_long(text: Column) -> Column:
    """A base-10 64-bit integer written plainly, else null."""
    return F.when(text.rlike(PLAIN_INTEGER), text.try_cast("bigint"))


def unsigned_long(text: Column) -> Column:
    """Digits only, fitting in 64 bits, else null."""
    return F.when(text.rlike(DIGITS), text.try_cast("bigint"))


def unsigned_int(text: Column) -> Column:
    """Digits only, fitting in 32 bits, else null."""
    return F.when(text.rlike(DIGITS), text.try_cast("int"))


def iso_date(text: Column) -> Column:
    """A real calendar date written ``yyyy-MM-dd``, else null."""
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def money(text: Column, precision: int = 18, scale: int = 2) -> Column:
    """An exact decimal amount with at most two decimals, else null."""
    return F.when(text.rlike(MONEY), text.try_cast(f"decimal({precision},{scale})"))


def strip_one_trailing_cr(text: Column) -> Column:
    """Remove one carriage return at the very end (a Windows line end)."""
    return F.regexp_replace(text, "\r\\z", "")


def json_string_field(field: Column) -> Column:
    """The value of a variant field when it is a JSON string, else null."""
    return F.when(F.schema_of_variant(field) == "STRING",
                  F.variant_get(field, "$", "string"))


def json_integer_field(field: Column) -> Column:
    """The value of a variant field when it is a JSON integer fitting 64 bits, else null."""
    return F.when(F.schema_of_variant(field) == "BIGINT",
                  F.try_variant_get(field, "$", "bigint"))
