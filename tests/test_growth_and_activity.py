"""Growth accounting goldens and incremental-equals-backfill invariants for activity facts."""

import datetime as dt

from pyspark.sql import functions as F
from brickyard.plans.growth import growth_backfill, growth_step
from tests.conftest import rows

D0 = dt.date(2023, 1, 1)


def day(n):
    return D0 + dt.timedelta(days=n - 1)


def _activity(spark, pairs):
    return spark.createDataFrame([(u, day(d)) for u, d in pairs], "user_id long, day date")


def test_daily_states_golden(spark):
    act = _activity(spark, [(1, 1), (1, 2), (1, 5)])
    out = growth_backfill(act, "2023-01-01", "2023-01-07").orderBy("date").collect()
    assert [r.daily_active_state for r in out] == ["New", "Retained", "Churned", "Stale", "Resurrected", "Churned", "Stale"]
    assert out[3].last_active_date == day(2) and out[6].dates_active == [day(1), day(2), day(5)]


def test_weekly_states_golden(spark):
    act = _activity(spark, [(1, 1), (1, 11)])
    out = growth_backfill(act, "2023-01-01", "2023-01-11").orderBy("date").collect()
    assert [r.weekly_active_state for r in out] == ["New"] + ["Retained"] * 7 + ["Churned", "Stale", "Resurrected"]


def test_growth_daily_steps_equal_backfill(spark):
    act = _activity(spark, [(1, 1), (1, 2), (1, 5), (2, 3), (2, 12), (3, 12), (1, 12)])
    full = growth_backfill(act, "2023-01-01", "2023-01-12")
    state = growth_backfill(act, "2023-01-01", "2023-01-01")
    for n in range(2, 13):
        state = state.unionByName(growth_step(state, act, day(n).isoformat())).checkpoint()
    assert rows(state) == rows(full)
    rerun = growth_step(state, act, day(12).isoformat())
    assert rows(rerun) == rows(full.where(F.col("date") == day(12))), "rerunning a day changes nothing"


def test_correlation_of_a_constant_metric_is_null(spark, tmp_path):
    from brickyard.plans.funnels import metric_correlation
    events = [(user, 1, None, "site", "/", f"2023-02-0{user} 10:00:00.000") for user in (1, 2, 3)]
    spark.createDataFrame(events, "user_id long, device_id long, referrer string, host string, url string, event_time string"
                          ).write.parquet(f"{tmp_path}/web_events.parquet")
    row = metric_correlation(spark, str(tmp_path), "2023-02-01").first()
    assert (row.cohort, row.users, row.pearson, row.spearman) == ("february", 3, None, None)
