"""Aggregation and join operators: worked examples and brute-force comparisons."""

import random
from pyspark.sql import functions as F
from brickyard.operators.dedup import desc_nulls_last, distinct_dealt
from tests.conftest import rows


def test_distinct_rows_are_dealt_in_one_shuffle(spark):
    df = spark.createDataFrame([(i % 7, None if i % 3 else "x", i % 2) for i in range(200)], "n long, s string, day int")
    for slices in (1, 3):
        out = distinct_dealt(df, ["day"], slices)
        assert out._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
        assert rows(out) == rows(df.distinct())
    parts = distinct_dealt(df, ["day"]).select("day", F.spark_partition_id().alias("part")).distinct()
    assert parts.count() == 2  # with one slice, a day lies in one task
