"""Percentiles, distinct estimates, and jobs whose ties, gaps and NULLs matter; all rows are made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from brickyard.operators.percentiles import exact_percentiles
from brickyard.plans.accounts import plan_movements
from brickyard.plans.attribution import attributed_signups, next_known_user
from brickyard.plans.quality import game_score_reconciliation, landing_report
from tests.conftest import rows


@pytest.mark.parametrize("bins", [8, 4096])
def test_percentiles_equal_the_built_in_ones(spark, bins):
    rng = random.Random(2)
    made = [("a", rng.lognormvariate(0, 6)) for _ in range(400)] + [("b", float(rng.randrange(4))) for _ in range(101)]
    made += [("c", 5.0), (None, -1.5), (None, 2.0), ("d", None), ("a", -1e12)]
    df, shares = spark.createDataFrame(made, "k string, x double"), (0.0, 0.1, 0.5, 0.99, 1.0)
    got = {r.k: (r.rows, r.percentiles) for r in exact_percentiles(df, ["k"], "x", shares, bins).collect()}
    want = df.where("x is not null").groupBy("k").agg(F.count("x").alias("n"), F.percentile("x", F.array(*map(F.lit, shares))).alias("p"))
    want = {r.k: (r.n, r.p) for r in want.collect()}
    assert got.keys() == want.keys()
    for key in want:
        assert got[key][0] == want[key][0] and got[key][1] == pytest.approx(want[key][1], rel=1e-12)
    assert exact_percentiles(df, [], "x", [0.5]).first().rows == 505
    assert exact_percentiles(df.limit(0), ["k"], "x", [0.5]).isEmpty()


def at(minute):
    return dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)


def test_signups_belong_to_the_last_channel_from_outside(spark):
    made = [(1, at(0), "/", "Google"), (1, at(5), "/", "Twitter"), (1, at(5), "/x", "LinkedIn"), (1, at(6), "/", "On Site"),
            (1, at(7), "/signup?a=1", "Direct"), (1, at(8), "/", "Others"), (1, at(9), "/signup", "Google"),
            (2, at(1), "/signup", "Substack"), (3, at(1), "/signup", "On Site"), (4, at(1), "/Signup", "Google"), (None, at(0), "/signup", "Google")]
    events = spark.createDataFrame(made, "user_id long, event_ts timestamp, url string, channel string")
    found = {r.user_id: r.channel for r in attributed_signups(events).collect()}
    assert found == {1: "LinkedIn", 2: "Substack", 3: "Direct"}


@pytest.mark.parametrize("bucket", [1, 600, 10 ** 7])
def test_the_next_user_on_the_device(spark, bucket):
    rng = random.Random(bucket)
    made = [(rng.choice([1, 1, 1, 2, None]), rng.choice([None, None, 7, 8, 9]), at(rng.randrange(60))) for _ in range(300)]
    events = spark.createDataFrame(made, "device_id long, user_id long, event_ts timestamp")
    want = []
    for device, user, ts in made:
        if user is None:
            later = [(t, u) for d, u, t in made if d is not None and d == device and u is not None and t >= ts]
            want.append((device, ts, *(reversed(min(later)) if later else (None, None))))
    zone = lambda t: t and t.astimezone(dt.timezone.utc)
    got = [(r.device_id, zone(r.event_ts), r.next_user_id, zone(r.next_seen_ts)) for r in next_known_user(events, bucket).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_landings_late_missing_and_repeated(spark):
    day, hours = dt.date(2023, 1, 1), lambda h: dt.datetime(2023, 1, 2, tzinfo=dt.timezone.utc) + dt.timedelta(hours=h)
    made = [(1, "a", day, hours(9), 2), (1, "a", day, hours(2), 2), (1, "a", day, None, None), (2, None, day, hours(5), 4), (2, "b", day, hours(5), 4), (3, "c", day, None, 4)]
    landings = spark.createDataFrame(made, "dataset_id long, dataset string, partition_date date, landed_at timestamp, sla_hours int")
    got = {(r.dataset_id, r.partition_date.day): (r.dataset, r.landings, r.status) for r in landing_report(landings, "2023-01-01", "2023-01-02").collect()}
    assert got == {(1, 1): ("a", 2, "on time"), (2, 1): ("b", 1, "late"), (3, 1): ("c", 0, "missing"), (1, 2): ("a", 0, "missing"),
                   (2, 2): ("b", 0, "missing"), (3, 2): ("c", 0, "missing")}


def test_scores_that_one_source_lacks(spark, tmp_path):
    day = dt.date(2022, 1, 1)
    games = [(1, day, 10, 20, 9.0, 8.0, 1), (1, day, 10, 20, None, None, None), (2, day, 10, None, 5.0, 6.0, 0), (3, day, 10, 20, None, None, None)]
    spark.createDataFrame(games, "game_id long, game_date_est date, home_team_id long, visitor_team_id long, pts_home double, pts_away double, "
                                 "home_team_wins int").write.parquet(f"{tmp_path}/games.parquet")
    players = [(1, 10, 1, 4.0), (1, 10, 1, 4.0), (1, 10, 1, 3.0), (1, 10, 2, None), (1, 20, 3, 8.0), (9, 10, 1, 2.0)]
    spark.createDataFrame(players, "game_id long, team_id long, player_id long, pts double").write.parquet(f"{tmp_path}/game_details.parquet")
    assert rows(game_score_reconciliation(spark, str(tmp_path))) == [
        (1, 10, 9.0, 4.0, 5.0), (1, 20, 8.0, 8.0, 0.0), (2, 10, 5.0, None, None), (3, 10, None, None, None), (3, 20, None, None, None), (9, 10, None, 2.0, None)]


def test_plans_move_on_the_first_day_with_an_export_again(spark, tmp_path):
    day = lambda d: dt.date(2023, 1, d)
    made = [(day(1), 1, "free"), (day(1), 2, None), (day(4), 1, "basic"), (day(4), 3, "free")]
    spark.createDataFrame(made, "export_date date, user_id long, plan string").write.parquet(f"{tmp_path}/user_exports.parquet")
    same = [("free", "free", 1), ("unknown", "unknown", 1)]
    want = [(day(2), *x) for x in same] + [(day(3), *x) for x in same]
    want += [(day(4), "free", "basic", 1), (day(4), "no account", "free", 1), (day(4), "unknown", "no account", 1)]
    want += [(day(5), "basic", "basic", 1), (day(5), "free", "free", 1)]
    assert rows(plan_movements(spark, str(tmp_path), end="2023-01-05")) == want


def test_plans_of_users_who_leave_and_return(spark, tmp_path):
    day = lambda d: dt.date(2023, 1, d)
    made = [(day(1), 1, "free"), (day(1), 1, "free"), (day(2), 2, "basic"), (day(3), 1, "basic"), (day(3), 2, "basic")]
    spark.createDataFrame(made, "export_date date, user_id long, plan string").write.parquet(f"{tmp_path}/user_exports.parquet")
    moved = plan_movements(spark, str(tmp_path), end="2023-01-03")
    # Exports are sorted only after they are dealt by user, never in tasks as large as a part of a file.
    plan = moved._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan[plan.index("Exchange hashpartitioning(user_id"):]
    assert rows(moved) == [(day(2), "free", "no account", 1), (day(2), "no account", "basic", 1),
                           (day(3), "basic", "basic", 1), (day(3), "no account", "basic", 1)]
