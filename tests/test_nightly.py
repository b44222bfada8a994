"""Nightly loads publish a day into both tables or into neither; all requests are made up for the tests."""

import datetime as dt
from pathlib import Path

import pytest

from brickyard.plans import nightly
from brickyard.sources.tables import RAW_SCHEMAS
from tests.conftest import rows

DAYS = nightly.days_between("2023-01-01", "2023-01-09")


def requests(spark, per_day):
    """``per_day`` has the number of users on each day; user n is there on every day with more than n."""
    raw = [(u, 1, None, "a.io", "/", f"{day} 0{u % 10}:00:00.000") for day, n in zip(DAYS, per_day) for u in range(n)]
    raw += [(None, 1, None, "a.io", "/x", f"{DAYS[0]} 00:00:00.000"), (7, 1, None, None, "/", f"{DAYS[1]} 00:00:00.000"), (8, 1, None, "a.io", "/", "?")]
    return spark.createDataFrame(raw, RAW_SCHEMAS["web_events"])


def files(folder):
    return {str(p): p.stat().st_mtime_ns for p in Path(folder).rglob("*.parquet")}


def tables(spark, base):
    return rows(nightly.stored_events(spark, base)), rows(nightly.stored_users(spark, base))


def test_held_days_change_no_file_and_later_days_go_on(spark, tmp_path):
    base = str(tmp_path)
    raw = requests(spark, [5, 5, 5, 5, 5, 5, 5, 2, 6])  # the eighth day has a third of what a week before had
    nightly.load_nights(spark, raw, DAYS[:7], base)
    before, held = (files(tmp_path / "events"), files(tmp_path / "users")), DAYS[7]
    log = {r.event_date: r for r in nightly.load_nights(spark, raw, [held], base).collect()}
    assert (log[held].rows, log[held].previous_rows, log[held].published, log[held].stored_rows) == (2, 6, False, 36)
    assert (files(tmp_path / "events"), files(tmp_path / "users")) == before
    log = {r.event_date: r for r in nightly.load_nights(spark, raw, [DAYS[8]], base).collect()}
    assert (log[DAYS[8]].published, log[DAYS[8]].stored_rows, log[DAYS[8]].stored_users) == (True, 42, 6)
    assert before[0].items() <= files(tmp_path / "events").items()
    events, users = tables(spark, base)
    assert len(events) == 42 and held not in {e[-1] for e in events}
    assert users == [(u, DAYS[0] if u < 5 else DAYS[8], DAYS[8]) for u in range(6)]


def test_a_crash_between_the_writes_leaves_both_tables(spark, tmp_path, monkeypatch):
    base, raw = str(tmp_path), requests(spark, [3, 4])
    nightly.load_nights(spark, raw, DAYS[:1], base)
    before = tables(spark, base)
    write = nightly.write_partitioned

    def failing(df, path, by):
        write(df, path, by)
        if path.endswith("/events"):
            raise OSError("lost after the events were written")

    monkeypatch.setattr(nightly, "write_partitioned", failing)
    with pytest.raises(OSError):
        nightly.load_nights(spark, raw, DAYS[1:2], base)
    assert tables(spark, base) == before
    monkeypatch.undo()
    nightly.load_nights(spark, raw, DAYS[1:2], base)
    nightly.load_nights(spark, raw, DAYS[:2], base)  # again: nothing changes
    events, users = tables(spark, base)
    assert len(events) == 8 and users == [(u, DAYS[0] if u < 3 else DAYS[1], DAYS[1]) for u in range(4)]


def test_a_held_day_is_tried_again_and_bad_rows_are_kept_once(spark, tmp_path):
    base = str(tmp_path)
    nightly.load_nights(spark, requests(spark, [4, 0, 4]), DAYS[:3], base)
    log = nightly.load_nights(spark, requests(spark, [4, 9, 4]), DAYS[:3], base).collect()
    assert all(r.published for r in log) and max(r.stored_rows for r in log) == 18
    assert {u for u, *_ in rows(nightly.stored_users(spark, base))} == set(range(9))
    assert sorted(r.user_id for r in spark.read.parquet(f"{base}/quarantine").collect()) == [7, 8]


def test_tables_are_empty_before_the_first_night(spark, tmp_path):
    assert tables(spark, str(tmp_path)) == ([], [])


@pytest.mark.parametrize("rows_now, previous, passes", [(0, None, False), (1, None, True), (1, 0, True), (5, 10, True), (4, 10, False), (16, 10, False)])
def test_volume_audit(rows_now, previous, passes):
    assert nightly.audit_volume(rows_now, previous) is passes
