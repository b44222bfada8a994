"""Text rendering of values for property maps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def plain_number(value: Column) -> Column:
    """Decimal text without exponent or trailing zeros: 105.0 -> '105', 0.5 -> '0.5'."""
    text = value.cast("decimal(38,10)").cast("string")
    return F.regexp_replace(text, r"\.?0+$", "")


def non_null_map(*pairs: tuple[str, Column]) -> Column:
    """map<string,string> of the given pairs, leaving out NULL values."""
    flat = []
    for key, val in pairs:
        flat += [F.lit(key), val.cast("string")]
    return F.map_filter(F.create_map(*flat), lambda k, v: v.isNotNull())
