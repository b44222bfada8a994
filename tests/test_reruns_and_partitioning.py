"""Reruns into the same table change nothing, and results do not depend on the number of shuffle partitions."""

import os
import re
import tempfile

import pytest

from brickyard.plans import games, growth, players, web_analytics
from brickyard.sources.tables import RAW_SCHEMAS
from tests.conftest import rows


@pytest.fixture(scope="module")
def tiny(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("job", [players.players_cumulative, growth.growth_accounting,
                                 games.game_details_fact])
def test_rerun_into_same_table_is_idempotent(spark, tiny, job):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "table")
    first = rows(job(spark, tiny, out_path=path))
    assert rows(job(spark, tiny, out_path=path)) == first


@pytest.mark.parametrize("job", [growth.growth_state_counts, web_analytics.crossfilter_dataset,
                                 web_analytics.user_hits_skewed_aggregate, games.player_pair_edges])
def test_results_survive_repartitioning(spark, tiny, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows(job(spark, tiny))
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = rows(job(spark, tiny))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == seven


def test_a_daily_step_writes_only_its_own_partition(spark, tiny_dir, tmp_path):
    stepped, rebuilt = str(tmp_path / "stepped"), str(tmp_path / "rebuilt")
    growth.growth_accounting(spark, tiny_dir, end="2023-02-10", out_path=stepped)
    before = {f: f.stat().st_mtime_ns for f in (tmp_path / "stepped").rglob("*.parquet")}
    after_step = growth.growth_accounting(spark, tiny_dir, end="2023-02-11", out_path=stepped)
    now = {f: f.stat().st_mtime_ns for f in (tmp_path / "stepped").rglob("*.parquet")}
    assert before.items() <= now.items()
    assert {f.parent.name for f in now.keys() - before.keys()} == {"date=2023-02-11"}
    backfilled = growth.growth_accounting(spark, tiny_dir, end="2023-02-11", out_path=rebuilt)
    assert after_step.exceptAll(backfilled).isEmpty() and backfilled.exceptAll(after_step).isEmpty()


def test_crossfilter_groups_the_users_of_one_subset_at_a_time(spark, tmp_path):
    at = "2023-01-01 00:00:00.000"
    spark.createDataFrame([(1, 1, None, "a.io", "/", at), (1, 2, None, "a.io", "/", at), (2, 2, None, "a.io", "/", at),
                           (None, 3, None, "a.io", "/", at)], RAW_SCHEMAS["web_events"]).write.parquet(f"{tmp_path}/web_events.parquet")
    spark.createDataFrame([(1, "Firefox", "1", "Linux", "PC"), (2, "Chrome", "1", "Linux", "PC")],
                          RAW_SCHEMAS["devices"]).write.parquet(f"{tmp_path}/devices.parquet")
    out = web_analytics.crossfilter_dataset(spark, str(tmp_path))
    assert rows(out.where("aggregation_level in ('overall', 'os_type')")) == [
        ("os_type", "(all)", "Linux", "(all)", 3, 2), ("os_type", "(all)", "Unknown", "(all)", 1, 0),
        ("overall", "(all)", "(all)", "(all)", 4, 2)]
    assert out.count() == out.select("aggregation_level", "channel", "os_type", "browser_type").distinct().count() == 18
    copies = re.findall(r"Expand \[(.*)\], \[", out._jdf.queryExecution().optimizedPlan().toString())
    assert copies and not any("], [" in c for c in copies)
