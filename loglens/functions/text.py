"""String column expressions: tokenising, payload fields, lengths.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = " "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_tokens(line: Column | str) -> Column:
    """Tokens of a line split on U+0020, the way a plain ``split(" ")`` works.

    Trailing spaces are dropped first; leading and doubled spaces give empty
    tokens; an empty line gives one empty token and a line of spaces only gives
    none. Tabs, punctuation, case and any Unicode stay inside tokens.
    """
    line = _col(line)
    trimmed = F.rtrim(line)  # rtrim removes U+0020 only, not tabs
    return (F.when((line != "") & (trimmed == ""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, SPACE, -1)))


def payload_fields(value: Column | str) -> Column:
    """Fields of a space-separated message payload.

    Trailing spaces are removed, then the text is split at every space with
    empty pieces kept, so joining the fields with single spaces gives back the
    payload without its trailing spaces.
    """
    return F.split(F.rtrim(_col(value)), SPACE, -1)


def all_non_empty(fields: Column | str, n: int) -> Column:
    """True when an array has exactly ``n`` elements and none of them is empty."""
    fields = _col(fields)
    check = F.size(fields) == n
    for i in range(n):
        check = check & (F.get(fields, i) != "")
    return check


def code_points(text: Column | str) -> Column:
    """Length in Unicode code points (an emoji counts 1); null stays null."""
    return F.char_length(_col(text))


def delimited_fields(line: Column | str, sep: str) -> Column:
    """Split on a single literal separator character, keeping empty fields."""
    return F.split(_col(line), _regex_literal(sep), -1)


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if ch in r".[]{}()\*+?^$|" else ch for ch in sep)
