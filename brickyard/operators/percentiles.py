"""Exact percentiles whose memory doesn't grow with the number of distinct values."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brickyard.operators.joins import bounded_broadcast
from brickyard.session import scratch_path


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str, shares: Sequence[float], bins: int = 4096) -> DataFrame:
    """Percentiles of ``value`` for each of ``keys``, interpolated between neighbours as ``percentile`` does.

    Returns the keys, ``rows`` and an array ``percentiles`` in the order of
    ``shares``; nulls are left out.  ``percentile`` keeps every distinct value of a
    group in one place.  Here each round counts the values of a range in
    ``bins`` equal parts and goes on with the parts that hold a wanted rank, until
    a range holds a single value.  No group ever has more than ``bins`` rows
    for each rank.  Values and their range must be finite.
    """
    names = [f"_k{i}" for i in range(len(keys))]  # of the keys where two tables meet
    df = df.select(*keys, F.col(value).cast("double").alias("v")).where("v is not null")
    totals = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), F.min("v").alias("low"), F.max("v").alias("high"))
    totals = totals.where("rows > 0").toDF(*names, "rows", "low", "high").checkpoint()
    # The ranks on both sides of each share, counted from 0; one row for each.
    place = lambda share: (F.col("rows") - 1) * F.lit(float(share))
    ranks = F.array_distinct(F.flatten(F.array(*[F.array(F.floor(place(s)), F.ceil(place(s))) for s in shares])))
    wanted = totals.select(*names, "low", "high", F.explode(ranks).alias("rank"), F.lit(0).cast("long").alias("before"))
    found = []
    while not wanted.isEmpty():
        found.append(wanted.where("low = high").select(*names, "rank", F.col("low").alias("found")))
        # Stored and read again: a checkpoint would keep the planner's guess of its size, which multiplies with each round.
        path = scratch_path(df.sparkSession, "percentile-ranges")
        _narrowed(df, keys, names, wanted.where("low < high"), bins).write.parquet(path)
        wanted = df.sparkSession.read.parquet(path)
    if not found:
        found = [wanted.select(*names, "rank", F.col("low").alias("found"))]
    at = reduce(DataFrame.unionByName, found).groupBy(*names).agg(F.map_from_entries(F.collect_list(F.struct("rank", "found"))).alias("at"))
    both = totals.join(at.toDF(*[f"{n}_" for n in names], "at"), _all([F.col(n).eqNullSafe(F.col(f"{n}_")) for n in names]))

    def between(share: float) -> Column:
        low, high = F.col("at")[F.floor(place(share))], F.col("at")[F.ceil(place(share))]
        weight = place(share) - F.floor(place(share))
        return (1 - weight) * low + weight * high

    return both.select(*[F.col(n).alias(k) for n, k in zip(names, keys)], "rows", F.array(*[between(s) for s in shares]).alias("percentiles"))


def _all(conditions: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions, F.lit(True))


def _narrowed(df: DataFrame, keys: Sequence[str], names: Sequence[str], wanted: DataFrame, bins: int) -> DataFrame:
    """``wanted`` (key, low, high, rank, rows before low) with the part of each range that holds the rank."""
    ranges = bounded_broadcast(wanted.select(*names, "low", "high").distinct())
    inside = df.join(ranges, _all([F.col(k).eqNullSafe(F.col(n)) for k, n in zip(keys, names)]) & F.col("v").between(F.col("low"), F.col("high")))
    part = F.least(F.floor((F.col("v") - F.col("low")) / (F.col("high") - F.col("low")) * bins), F.lit(bins - 1))
    group = [*names, "low", "high"]
    counted = inside.groupBy(*group, part.alias("part")).agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("least"), F.max("v").alias("most"))
    upto = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counted = counted.withColumn("earlier", F.coalesce(F.sum("n").over(upto), F.lit(0))).drop("part")
    counted = counted.toDF(*[f"{c}_" for c in counted.columns])
    meets = wanted.join(counted, _all([F.col(c).eqNullSafe(F.col(f"{c}_")) for c in group]))
    first = F.col("before") + F.col("earlier_")
    return meets.where((F.col("rank") >= first) & (F.col("rank") < first + F.col("n_"))).select(
        *names, F.col("least_").alias("low"), F.col("most_").alias("high"), "rank", first.alias("before"))
