"""Data-quality checks.

Every check yields rows ``(check, subject, observed, threshold, passed)``.
Row-level checks are fused into one aggregate, so a whole validation report
costs a single scan of the data plus one pass per set-level check
(uniqueness, foreign keys).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RowCheck:
    """A row-level check: ``violation`` marks offending rows.

    ``per`` chooses the observed value: 'count' of offending rows, or
    'share' of ``denominator`` rows (all rows when None).
    """
    check: str
    subject: str
    violation: Column
    threshold: float
    per: str = "count"
    denominator: Column | None = None


REPORT_SCHEMA = "check string, subject string, observed double, threshold double, passed boolean"


def enum_check(column: str, allowed: Sequence[str], threshold: float = 0) -> RowCheck:
    """Values outside their domain (NULL counts as outside)."""
    bad = F.col(column).isNull() | ~F.col(column).isin(*allowed)
    return RowCheck("enum", column, bad, threshold)


def row_checks(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """Evaluate all row-level checks in one aggregate pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(checks):
        aggs.append(F.count_if(F.coalesce(c.violation, F.lit(False))).alias(f"_v{i}"))
        if c.denominator is not None:
            aggs.append(F.count_if(c.denominator).alias(f"_d{i}"))
    totals = df.agg(*aggs)
    rows = []
    for i, c in enumerate(checks):
        if c.per == "count":
            observed = F.col(f"_v{i}").cast("double")
        else:
            denom = F.col(f"_d{i}") if c.denominator is not None else F.col("_rows")
            observed = F.coalesce(F.try_divide(F.col(f"_v{i}"), denom).cast("double"), F.lit(0.0))
        rows.append(F.struct(F.lit(c.check).alias("check"), F.lit(c.subject).alias("subject"),
                             observed.alias("observed"), F.lit(float(c.threshold)).alias("threshold")))
    return totals.select(F.inline(F.array(*rows))).withColumn("passed", F.col("observed") <= F.col("threshold"))


def surplus_copies(df: DataFrame, subject: str = "row", threshold: float = 0.0) -> DataFrame:
    """Uniqueness: number of rows beyond the first copy of each distinct row.

    Copies are numbered after a shuffle, which bounds what a task sorts.  An
    aggregate would first gather nearly all rows of a file's part in memory,
    since few of them have copies.
    """
    copy = F.row_number().over(Window.partitionBy(*df.columns).orderBy(F.lit(0)))
    return df.select(copy.alias("_copy")).agg(F.count_if(F.col("_copy") > 1).cast("double").alias("observed")).select(
        F.lit("unique").alias("check"), F.lit(subject).alias("subject"), "observed",
        F.lit(threshold).alias("threshold"), (F.col("observed") <= threshold).alias("passed"))


def orphan_share(child: DataFrame, parent: DataFrame, key: str, threshold: float) -> DataFrame:
    """Share of non-NULL child keys absent from the parent."""
    keys = child.where(F.col(key).isNotNull()).select(key)
    parent_keys = parent.select(key).distinct().withColumn("_found", F.lit(True))
    j = keys.join(parent_keys, key, "left")
    return j.agg(F.coalesce(F.try_divide(F.count_if(F.col("_found").isNull()), F.count(F.lit(1))).cast("double"),
                            F.lit(0.0)).alias("observed")).select(
        F.lit("foreign_key").alias("check"), F.lit(key).alias("subject"), "observed",
        F.lit(threshold).alias("threshold"), (F.col("observed") <= threshold).alias("passed"))


class BlockingCheckFailed(RuntimeError):
    pass


def enforce_blocking(report: DataFrame, blocking: Sequence[str] = ("not_null", "unique")) -> DataFrame:
    """Raise when any blocking check failed; otherwise return the report unchanged."""
    failed = report.where(F.col("check").isin(*blocking) & ~F.col("passed")).select("check", "subject").collect()
    if failed:
        raise BlockingCheckFailed(", ".join(f"{r.check}:{r.subject}" for r in failed))
    return report


def week_over_week(counts: DataFrame, keys: Sequence[str], week_col: str, value: str, prev_name: str) -> DataFrame:
    """Attach the value of the week seven days earlier, matched by date (gaps stay NULL)."""
    prev = counts.select(*keys, F.date_add(F.col(week_col), 7).alias(week_col), F.col(value).alias(prev_name))
    return counts.join(prev, [*keys, week_col], "left")
