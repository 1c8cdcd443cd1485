"""Exact arithmetic helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(numerator: Column, denominator: Column, scale: int = 2,
                  precision: int = 20) -> Column:
    """``numerator / denominator`` rounded half up to ``scale`` decimals, exactly.

    Meant for non-negative counts. The result is ``floor((2*u*n + d) / (2*d)) / u``
    with ``u = 10**scale``, evaluated in decimal arithmetic, so no binary
    floating point is involved (29/200 gives 0.15). A zero or null denominator
    gives null instead of an error.
    """
    unit = 10 ** scale
    n = numerator.cast("decimal(20,0)")
    d = denominator.cast("decimal(20,0)")
    units = F.floor((n * F.lit(2 * unit) + d) / (d * F.lit(2)))
    return F.when(d != 0, (units / F.lit(unit)).cast(f"decimal({precision},{scale})"))
