"""Deduplication.

``pick_by`` keeps one row per key with an aggregate (max over a struct)
rather than ``row_number`` over a window: the aggregate combines map-side, so
a hot key is reduced to one row per task before the shuffle instead of being
sorted whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def desc_nulls_last(col: str | Column) -> list[Column]:
    """Ranking parts that prefer large values and put NULL last under max()."""
    c = F.col(col) if isinstance(col, str) else col
    return [c.isNotNull(), c]


def pick_by(df: DataFrame, keys: Sequence[str], best: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the row whose ``best`` tuple is largest.

    The remaining columns break ties, so the pick never depends on input order.
    """
    rest = [c for c in df.columns if c not in keys]
    ranked = F.struct(*[b.alias(f"_r{i}") for i, b in enumerate(best)],
                      *[F.col(c) for c in rest]).alias("_best")
    return df.groupBy(*keys).agg(F.max(ranked).alias("_best")).select(
        *keys, *[F.col(f"_best.{c}").alias(c) for c in rest])


def distinct_dealt(df: DataFrame, by: Sequence[str], slices: int = 1) -> DataFrame:
    """Distinct rows, NULLs equal, that already lie together by ``by``: one shuffle for both.

    Equal rows fall into the same of ``slices`` parts of their ``by`` value, so
    a large value is spread over that many tasks.
    """
    rest = [c for c in df.columns if c not in by]
    dealt = df.withColumn("_slice", F.pmod(F.xxhash64(*df.columns), F.lit(slices))).repartition(*by, "_slice")
    copy = F.row_number().over(Window.partitionBy(*by, "_slice", *rest).orderBy(F.lit(0)))
    return dealt.withColumn("_copy", copy).where(F.col("_copy") == 1).select(*df.columns)
