"""Data-quality checks fail on bad input; publishing leaves production alone on a failed audit."""

import pytest
from pyspark.sql import functions as F

from brickyard.operators.quality import BlockingCheckFailed, enforce_blocking, orphan_share, surplus_copies
from brickyard.plans.accounts import fill_missing_snapshots
from brickyard.plans.quality import web_events_report
from brickyard.sources.files import merge_by_key
from brickyard.sources.tables import RAW_SCHEMAS
from tests.conftest import rows


def _events(spark, data):
    return spark.createDataFrame(data, RAW_SCHEMAS["web_events"])


def test_report_flags_each_problem(spark):
    # Made-up requests with a NULL host, a copy, an unparseable time, an upper-case host and an orphan device.
    ev = _events(spark, [(1, 10, None, "a.io", "/", "2023-01-01 00:00:00.000"),
                         (1, 10, None, "a.io", "/", "2023-01-01 00:00:00.000"),
                         (None, 11, None, None, "/", "garbage"), (2, 99, None, "B.io ", "/", "2023-01-01 00:00:01 UTC")])
    devices = spark.createDataFrame([(10, "Chrome", "1", "Mac", "Mac"), (11, "Chrome", "1", "Mac", "Mac")],
                                    RAW_SCHEMAS["devices"])
    report = {(r.check, r.subject): r for r in web_events_report(ev, devices).collect()}
    assert report[("not_null", "host")].observed == 1 and not report[("not_null", "host")].passed
    assert report[("unique", "row")].observed == 1 and not report[("unique", "row")].passed
    assert report[("parse", "event_time")].observed == 0.25
    assert report[("rule", "host_format")].observed == 0.25
    assert report[("foreign_key", "device_id")].observed == 0.25
    assert report[("null_rate", "user_id")].observed == 0.25 and not report[("null_rate", "user_id")].passed
    with pytest.raises(BlockingCheckFailed):
        enforce_blocking(web_events_report(ev, devices))
    clean_ok = _events(spark, [(1, 10, None, "a.io", "/", "2023-01-01 00:00:00.000")])
    assert enforce_blocking(web_events_report(clean_ok, devices)).count() == 9


def test_merge_by_key_upsert_semantics(spark):
    target = spark.createDataFrame([("a", 1, 1.0, "x", 10.0), ("b", 1, 2.0, "y", 20.0)],
                                   "player_name string, season int, pts double, college string, gp double")
    updates = spark.createDataFrame([("a", 1, 5.0, None, 99.0), ("c", 1, 3.0, "z", 30.0)],
                                    "player_name string, season int, pts double, college string, gp double")
    merged = merge_by_key(target, updates, ["player_name", "season"], ["pts", "college"])
    assert rows(merged) == [("a", 1, 5.0, None, 10.0), ("b", 1, 2.0, "y", 20.0), ("c", 1, 3.0, "z", 30.0)]


def test_fill_missing_snapshots_reuses_latest_export(spark):
    snaps = spark.createDataFrame([("2023-01-01", "a"), ("2023-01-03", "b")], "d string, v string") \
        .withColumn("d", F.to_date("d"))
    out = fill_missing_snapshots(snaps, "d", "2023-01-01", "2023-01-04").orderBy("snapshot_date").collect()
    assert [(str(r.snapshot_date), r.v, r.is_filled) for r in out] == [
        ("2023-01-01", "a", False), ("2023-01-02", "a", True), ("2023-01-03", "b", False), ("2023-01-04", "b", True)]


def test_orphans_and_copies(spark):
    child = spark.createDataFrame([(1,), (2,), (None,), (2,)], "k long")
    parent = spark.createDataFrame([(1,)], "k long")
    assert orphan_share(child, parent, "k", 0.1).collect()[0].observed == pytest.approx(2 / 3)
    assert surplus_copies(child).collect()[0].observed == 1


def test_copies_are_counted_after_a_shuffle(spark):
    child = spark.createDataFrame([(1, None), (1, None), (1, "a"), (None, None), (1, None)], "k long, v string")
    report = surplus_copies(child)
    # No aggregate by whole rows, which would hold a file's part in memory before the shuffle.
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan[plan.index("Exchange hashpartitioning(k"):]
    assert report.collect()[0].observed == 2
    assert surplus_copies(child.limit(0)).collect()[0].observed == 0
