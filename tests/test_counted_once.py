"""Layers without copies, and the chances of chasing sides.

All deliveries and matches are made up for the tests.
"""

from __future__ import annotations

import pytest

from builders import T0, delivery, events
from crease.functions.schemas import EVENT_COLUMNS, SILVER_SCHEMA
from crease.operators import copies
from crease.operators.chases import with_win_chance
from crease.plans import documents, refresh
from crease.sources.sinks import read_table
from frames import spark_rows


def test_copies_are_set_aside_and_a_rerun_changes_nothing(spark, scratch_dir):
    nothing = dict.fromkeys(EVENT_COLUMNS)
    rows = [delivery(ball=1, runs_total=4, event_time=T0.replace(hour=h)) for h in (16, 14, 14, 15)]
    rows += [delivery(ball=2, runs_total=1), delivery(ball=3, non_striker=None, runs_total=None), delivery(**nothing, event_time=T0)]
    for _ in range(2):
        report = refresh.refresh_counted_once(events(spark, rows), scratch_dir)
        assert spark_rows(report) == [("1001", "Red", 6, 3, 17, 5, 3, 10.0)]
        silver = read_table(spark, f"{scratch_dir}/silver", SILVER_SCHEMA)
        assert sorted((row.ball, row.total_runs, row.event_time.hour) for row in silver.collect()) == [(1, 4, 14), (2, 1, 14), (3, 0, 14)]
        aside = spark.read.parquet(f"{scratch_dir}/set_aside").collect()
        assert sorted((row.reason, row.event_time.hour) for row in aside) == [("copy", 14), ("copy", 15), ("copy", 16), ("undecodable", 14)]
        assert spark.read.parquet(f"{scratch_dir}/gold/batters").first()["balls_faced"] == 3


def test_events_are_not_shuffled_to_find_copies(spark, capsys):
    rows = [delivery(ball=b, event_time=T0.replace(hour=h)) for b, hours in ((1, (14,)), (2, (15, 14)), (3, (14, 16, 15))) for h in hours]
    landed = events(spark, rows)
    aside = copies.set_aside(landed, copies.sent_deliveries(landed))
    assert sorted((row.ball, row.event_time.hour) for row in aside.collect()) == [(2, 15), (3, 15), (3, 16)]
    aside.explain()
    _, joined, below = capsys.readouterr().out.partition("BroadcastHashJoin")
    assert joined and "Exchange hashpartitioning" not in below.partition("Scan")[0]


def test_win_chances(spark, data_root):
    table = documents.chase_win_chances(spark, str(data_root / "sf0.1")).toPandas()
    won = table.chasers_won.astype(float)
    assert ((table.win_chance - won) ** 2).mean() <= 0.7 * ((won - won.mean()) ** 2).mean()
    assert table.groupby(["runs_needed", "balls_left", "wickets_lost"]).win_chance.nunique().max() == 1
    for _, same in table.groupby(["balls_left", "wickets_lost"]):
        assert same.sort_values("runs_needed").win_chance.is_monotonic_decreasing


@pytest.mark.parametrize("won", [(), (True,), (True, False)])
def test_win_chances_of_few_chases(spark, won):
    rows = [("a", 1, r, 60, 3, w) for r in (0, 40, 90) for w in won]
    states = spark.createDataFrame(rows, "file_name string, over_no int, runs_needed long, balls_left long, wickets_lost long, chasers_won boolean")
    found = with_win_chance(states).collect()
    assert len(found) == len(rows) and all(0 <= row.win_chance <= 1 for row in found)
