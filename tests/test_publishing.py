"""Published tables hold what their audits allowed, and expired personal data leaves the disk."""

from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import functions as F
from brickyard.plans.quality import upstream_check
from brickyard.plans.traffic import pii_retention
from brickyard.sources.files import write_partitioned
from brickyard.sources.tables import RAW_SCHEMAS
from tests.conftest import rows


def test_expired_rows_leave_the_disk(spark, tiny_dir):
    kept = pii_retention(spark, tiny_dir)
    table = Path(urlparse(kept.inputFiles()[0]).path).parents[1]
    stored = spark.read.parquet(str(table))
    assert stored.count() == kept.count() > 0
    assert stored.where("event_timestamp < timestamp'2023-06-06 00:00:00Z'").isEmpty()
    assert stored.where("event_timestamp < timestamp'2023-06-09 00:00:00Z' and ip is not null").isEmpty()
    assert not list(table.glob("event_date=2023-06-05/*.parquet"))


def test_upstream_check_reports_a_changed_type(spark, tmp_path):
    raw = spark.createDataFrame([(1, 1, None, "a.io", "/", "2023-01-01 00:00:00.000")], RAW_SCHEMAS["web_events"])
    raw.withColumn("event_time", F.to_timestamp("event_time")).write.parquet(f"{tmp_path}/web_events.parquet")
    report = upstream_check(spark, str(tmp_path))
    assert report.where("check = 'schema'").first().observed == 0 and report.where("passed").isEmpty()
