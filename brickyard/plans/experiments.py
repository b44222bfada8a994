"""Experiment analysis: stable assignment, per-variant metrics, lift with confidence intervals.

Assignment hashes (experiment, unit) into 10,000 buckets and walks the
cumulative weights, so a unit's variant depends on nothing but those two
values: reruns, other inputs and other processes agree, and a different
experiment name reshuffles units independently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.functions.classify import url_path
from brickyard.plans.web_common import parsed_events, raw_events

BUCKETS = 10_000
Z_95 = 1.959964


def assign_variants(units: DataFrame, unit_col: str, experiment: str,
                    weights: Sequence[tuple[str, float]]) -> DataFrame:
    """Variant per unit from a salted 64-bit hash bucket against cumulative weights."""
    bucket = F.pmod(F.xxhash64(F.lit(experiment), F.col(unit_col)), F.lit(BUCKETS))
    expr, upper = None, 0.0
    for name, share in weights:
        upper += share
        cond = bucket < F.lit(int(round(upper * BUCKETS)))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return units.select(unit_col, F.lit(experiment).alias("experiment"), expr.otherwise(F.lit(weights[-1][0])).alias("variant"))


def experiment_assignment(spark: SparkSession, data_dir: str, experiment: str = "pricing_page_v2",
                          holdout: float = 0.10) -> DataFrame:
    """Every known user of the request log: holdout, control or treatment."""
    users = raw_events(spark, data_dir).where(F.col("user_id").isNotNull()).select("user_id").distinct()
    rest = (1 - holdout) / 2
    a = assign_variants(users, "user_id", experiment, [("holdout", holdout), ("control", rest), ("treatment", rest)])
    return a.withColumn("in_experiment", F.col("variant") != "holdout")


def variant_metrics(assignments: DataFrame, per_unit: DataFrame, unit_col: str, metrics: Sequence[str]) -> DataFrame:
    """Units, total, mean and sample variance per variant and metric; idle units count 0."""
    j = assignments.join(per_unit, unit_col, "left").fillna(0, list(metrics))
    long = j.select("variant", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("long").alias("value")) for m in metrics])))
    return (long.groupBy("variant", "metric")
            .agg(F.count(F.lit(1)).alias("units"), F.sum("value").alias("total"), F.avg("value").alias("mean"),
                 F.var_samp("value").alias("variance")))


def experiment_metrics(spark: SparkSession, data_dir: str, since: str = "2023-02-01") -> DataFrame:
    """Per-user requests and signups from ``since`` on, summarised per variant."""
    assignments = experiment_assignment(spark, data_dir).select("user_id", "variant")
    e = parsed_events(spark, data_dir).where(F.col("user_id").isNotNull() & (F.col("event_date") >= F.to_date(F.lit(since))))
    per_user = e.groupBy("user_id").agg(F.count(F.lit(1)).alias("requests"),
                                       F.count_if(url_path(F.col("url")) == "/signup").alias("signups"))
    return variant_metrics(assignments, per_user, "user_id", ["requests", "signups"]) \
        .select("variant", "metric", "units", "total", "mean", "variance")


def lift(metrics: DataFrame, control: str = "control", z: float = Z_95) -> DataFrame:
    """Difference from control with a normal-approximation interval (unequal variances)."""
    c = metrics.where(F.col("variant") == control).select(
        "metric", F.col("mean").alias("c_mean"), F.col("variance").alias("c_var"), F.col("units").alias("c_n"))
    t = metrics.where(F.col("variant") != control)
    j = t.join(c, "metric")
    diff = F.col("mean") - F.col("c_mean")
    se = F.sqrt(F.col("variance") / F.col("units") + F.col("c_var") / F.col("c_n"))
    return j.select("metric", "variant", diff.alias("diff"),
                    F.when(F.col("c_mean") != 0, diff / F.col("c_mean")).alias("rel_lift"),
                    (diff - z * se).alias("ci_low"), (diff + z * se).alias("ci_high")).withColumn(
        "significant", (F.col("ci_low") > 0) | (F.col("ci_high") < 0))


def experiment_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return lift(experiment_metrics(spark, data_dir))
