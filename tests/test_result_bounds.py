"""Properties of jobs whose result is a bound or an invariant rather than fixed rows, on the real tables."""

import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from brickyard.plans import experiments, traffic, web_analytics
from brickyard.plans.traffic import parse_messages
from brickyard.sources.tables import read_table
from tests.conftest import rows


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def large(data_root):
    return os.path.join(data_root, "sf0.1")


def test_event_sample_share_and_crawler_share(spark, large):
    events = read_table(spark, large, "web_events")
    crawler = events.groupBy("user_id").count().orderBy(F.desc("count")).first().user_id
    sample = web_analytics.sample_events(spark, large)
    n, s = events.count(), sample.count()
    assert 0.008 <= s / n <= 0.012
    share_in = events.where(F.col("user_id") == crawler).count() / n
    share_out = sample.where(F.col("user_id") == crawler).count() / s
    assert abs(share_out / share_in - 1) <= 0.2
    assert rows(web_analytics.sample_events(spark, large)) == rows(sample), "reruns agree"


def test_user_sample_keeps_whole_users(spark, small):
    events = read_table(spark, small, "web_events").where(F.col("user_id").isNotNull())
    sample = web_analytics.sample_users(spark, small)
    users, picked = events.select("user_id").distinct().count(), sample.select("user_id").distinct().count()
    assert 0.08 <= picked / users <= 0.12
    kept = events.join(sample.select("user_id").distinct(), "user_id", "left_semi")
    assert kept.count() == sample.count()


def test_assignment_shares_and_stability(spark, large):
    a = experiments.experiment_assignment(spark, large)
    n = a.count()
    assert n >= 10000
    share = {r.variant: r["count"] / n for r in a.groupBy("variant").count().collect()}
    for variant, target in (("holdout", 0.10), ("control", 0.45), ("treatment", 0.45)):
        assert abs(share[variant] - target) <= 0.015
    other = experiments.assign_variants(a.select("user_id"), "user_id", "another_test",
                                        [("holdout", 0.1), ("control", 0.45), ("treatment", 0.45)])
    agree = a.join(other.withColumnRenamed("variant", "v2"), "user_id").where(F.col("variant") == F.col("v2")).count()
    assert agree / n < 0.6, "a different experiment name reshuffles units"


def test_lift_matches_its_formula(spark, small):
    metrics = experiments.experiment_metrics(spark, small).toPandas()
    lift = {(r.metric, r.variant): r for r in experiments.lift(spark.createDataFrame(metrics)).collect()}
    for metric in ("requests", "signups"):
        c = metrics[(metrics.metric == metric) & (metrics.variant == "control")].iloc[0]
        t = metrics[(metrics.metric == metric) & (metrics.variant == "treatment")].iloc[0]
        se = (t.variance / t.units + c.variance / c.units) ** 0.5
        r = lift[(metric, "treatment")]
        assert r.diff == pytest.approx(t["mean"] - c["mean"])
        assert r.ci_low == pytest.approx(t["mean"] - c["mean"] - 1.959964 * se)


def test_approx_distinct_within_bound(spark, small):
    approx = web_analytics.approx_distinct_users(spark, small)
    from brickyard.plans.web_common import parsed_events
    from brickyard.functions.classify import clean_host
    exact = (parsed_events(spark, small).where(F.col("user_id").isNotNull())
             .groupBy(clean_host(F.col("host")).alias("host"), F.col("event_date").alias("day"))
             .agg(F.count_distinct("user_id").alias("exact")))
    j = approx.join(exact, ["host", "day"]).collect()
    assert len(j) == approx.count() == exact.count()
    for r in j:
        assert (abs(r.approx_users - r.exact) <= 2) if r.exact < 40 else (abs(r.approx_users / r.exact - 1) <= 0.05)


def _good_batch(spark, d):
    return parse_messages(read_table(spark, d, "traffic_log")).where("is_good")


def test_retention_and_layout_keep_the_rules(spark, small):
    enriched = traffic.traffic_enriched(spark, small)
    kept = traffic.pii_retention(spark, small)
    as_of = 1686528000  # 2023-06-12 00:00 UTC
    ages = enriched.select("kafka_partition", "kafka_offset",
                           (F.lit(as_of) - F.unix_seconds("event_timestamp")).alias("age"))
    source = enriched.select("kafka_partition", "kafka_offset", F.col("ip").alias("ip0"),
                             F.col("user_agent").alias("ua0"), F.col("headers").alias("h0"))
    j = kept.join(ages, ["kafka_partition", "kafka_offset"]).join(source, ["kafka_partition", "kafka_offset"]).collect()
    assert len(j) == ages.where(F.col("age") <= 6 * 86400).count()
    for r in j:
        if r.age > 3 * 86400:
            assert r.ip is None and r.user_agent is None and r.headers is None
        else:
            assert (r.ip, r.user_agent, r.headers) == (r.ip0, r.ua0, r.h0)
    assert all(r.geodata is not None for r in j)
    rewritten = traffic.traffic_layout_rewrite(spark, small)
    assert rows(rewritten.drop("event_date")) == rows(enriched)


def test_geodata_is_json_with_three_fields_or_empty(spark, small):
    for r in traffic.traffic_enriched(spark, small).select("ip", "geodata").distinct().collect():
        g = json.loads(r.geodata)
        assert g == {} or set(g) == {"country", "state", "city"}
