"""Sources, record helpers and physical-plan shape."""

import json
import os
import tempfile

import pandas as pd
import pytest
from brickyard.operators.records import conform, map_records
from brickyard.plans import arena
from brickyard.sources.external import json_value
from brickyard.sources.files import csv_to_parquet, layout_report, read_csv
from tests.conftest import rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_csv_round_trip_with_and_without_schema(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{base}/maps.csv", "w") as fh:
        fh.write("mapid,name,description\nm1,Alpha,\nm2,,Blank name\n")
    inferred = read_csv(spark, f"{base}/maps.csv")
    assert inferred.count() == 2
    typed = read_csv(spark, f"{base}/maps.csv", "mapid string, name string, description string")
    assert rows(typed) == [("m1", "Alpha", None), ("m2", None, "Blank name")]
    out = csv_to_parquet(spark, [(f"{base}/maps.csv", f"{base}/maps_parquet")])
    assert out[f"{base}/maps_parquet"].count() == 2
    report = layout_report(spark, {"maps": f"{base}/maps_parquet"}).collect()[0]
    assert report.rows == 2 and report.files >= 1 and report.bytes > 0


def test_conform_enforces_required_and_fills_defaults(spark):
    df = spark.createDataFrame([(None, "a", None), (7, "b", "x")], "user_id int, host string, referrer string")
    out = conform(df, "user_id bigint, host string, referrer string", required=["host"],
                  defaults={"user_id": -1, "referrer": "unknown"})
    assert rows(out) == [(-1, "a", "unknown"), (7, "b", "x")]
    assert dict(out.dtypes)["user_id"] == "bigint"
    bad = spark.createDataFrame([(1, None, None)], "user_id int, host string, referrer string")
    with pytest.raises(Exception):
        conform(bad, "user_id bigint, host string, referrer string", required=["host"]).collect()


def test_map_records_runs_pandas_function(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long")
    out = map_records(df, lambda p: pd.DataFrame({"k": p["k"].str.upper(), "v2": p["v"] * 2}), "k string, v2 long")
    assert rows(out) == [("A", 2), ("B", 4)]


def test_json_value_keeps_null_fields(spark):
    df = spark.createDataFrame([("x", None)], "a string, b string")
    assert json.loads(json_value(df).collect()[0].value) == {"a": "x", "b": None}


def test_bucketed_join_has_no_shuffle(spark, data_root):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = arena.match_stats_bucketed(spark, os.path.join(data_root, "sf0.001"))
        plan = _plan(df)
        assert "SortMergeJoin" in plan and "Exchange hashpartitioning" not in plan, plan
        assert df.count() > 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(10 * 1024 * 1024))
        spark.conf.set("spark.sql.adaptive.enabled", "true")
