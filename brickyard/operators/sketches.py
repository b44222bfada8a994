"""Distinct counts that add up: small stored summaries that merge into estimates for any longer period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# 2^13 registers: a standard error of 1.15 % after merging; small sets are counted exactly.
REGISTERS_LOG2 = 13


def distinct_sketches(df: DataFrame, keys: Sequence[str], member: str) -> DataFrame:
    """One summary of the distinct values of ``member`` for each of ``keys``."""
    return df.where(F.col(member).isNotNull()).groupBy(*keys).agg(F.hll_sketch_agg(member, F.lit(REGISTERS_LOG2)).alias("sketch"))


def rolling_distinct(sketches: DataFrame, keys: Sequence[str], day: str, lengths: Sequence[int], start: str, end: str,
                     length_col: str, out: str) -> DataFrame:
    """Estimated distinct members over the last days, for each of ``keys``, day of [start, end] and length in days.

    Summaries are merged in a window over one row for each day; windows without any have no row.
    """
    days = sketches.select(*keys).distinct().withColumn(day, F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))))
    every = days.join(sketches, [*keys, day], "full").withColumn("_n", F.unix_date(day))
    merged = [F.hll_union_agg("sketch").over(Window.partitionBy(*keys).orderBy("_n").rangeBetween(1 - n, 0)).alias(f"_{n}") for n in lengths]
    rows = every.select(*keys, day, *merged).where(F.col(day).between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
    tagged = rows.select(*keys, day, F.inline(F.array(*[
        F.struct(F.lit(n).alias(length_col), F.hll_sketch_estimate(f"_{n}").alias(out)) for n in lengths])))
    return tagged.where(F.col(out) > 0)
