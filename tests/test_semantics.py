"""Scoring semantics on small invented deliveries: every edge the jobs must keep.

Every row, player and team name in this module is made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from builders import delivery, events, over_of
from crease.operators import conform, scoring
from crease.plans.deliveries import leading_batters, leading_bowlers


def silver(spark, rows):
    return conform.to_silver(events(spark, rows))


def test_balls_faced_counts_wides(spark):
    rows = [
        delivery(ball=1, runs_extras=1, runs_total=1, extras_wides=1),
        delivery(ball=2, runs_batter=4, runs_total=4),
    ]
    r = scoring.batting_stats(silver(spark, rows)).first()
    assert (r.balls_faced, r.total_runs, r.strike_rate) == (2, 4, 200.0)


def test_bowler_charged_leg_byes(spark):
    rows = [delivery(runs_extras=4, runs_total=4)]
    bowl = scoring.bowling_stats(silver(spark, rows)).first()
    bat = scoring.batting_stats(silver(spark, rows)).first()
    assert bowl.runs_conceded == 4 and bat.total_runs == 0


def test_wicket_flag_is_zero(spark):
    assert silver(spark, [delivery()]).first().is_wicket == 0


def test_null_runs_and_null_extras(spark):
    s = silver(spark, [delivery(extras_wides=None, runs_total=None, runs_batter=None)]).first()
    assert (s.is_legal_delivery, s.total_runs, s.batter_runs) == (0, 0, 0)


def test_ties_extend_top_five(spark):
    rates = [300.0, 250.0, 200.0, 150.0, 100.0, 100.0, 50.0]
    df = spark.createDataFrame(
        [(f"P{i}", "1", 10, 10, r) for i, r in enumerate(rates)],
        "player_name string, match_id string, total_runs bigint, balls_faced bigint, strike_rate double",
    )
    top = leading_batters(df)
    assert top.count() == 6 and "rank" not in top.columns


def test_same_match_twice_doubles_totals_not_rates(spark):
    rows = over_of(12, runs_batter=1, runs_total=1)
    once = scoring.batting_stats(silver(spark, rows)).first()
    twice = scoring.batting_stats(silver(spark, rows + rows)).first()
    assert twice.total_runs == 2 * once.total_runs and twice.strike_rate == once.strike_rate


def test_all_null_row_forms_death_group(spark):
    null_row = {c: None for c in delivery()}
    null_row["event_time"] = delivery()["event_time"]
    ph = scoring.phase_summary(conform.to_silver(events(spark, [null_row]))).collect()
    assert [(r.match_id, r.batting_team, r.match_phase, r.phase_run_rate) for r in ph] == [
        (None, None, "Death Overs", None)
    ]


def test_leading_bowlers_lowest_economy(spark):
    rows = []
    for name, runs in [("A", 6), ("B", 12), ("C", 18), ("D", 24), ("E", 30), ("F", 36)]:
        for i in range(12):
            rows.append(delivery(bowler=name, over=i // 6, ball=i % 6 + 1, runs_batter=runs // 12, runs_total=runs // 12))
    top = leading_bowlers(scoring.bowling_stats(silver(spark, rows)))
    assert sorted(r.player_name for r in top.collect()) == ["A", "B", "C", "D", "E"]


def test_bowling_spells_split_on_gaps(spark):
    from crease.operators.progression import bowling_spells

    rows = []
    for o in (0, 2, 4, 9, 11, 19):
        rows += [delivery(over=o, ball=b, bowler="Z", runs_total=1, runs_batter=1) for b in range(1, 7)]
    rows.append(delivery(over=11, ball=7, bowler="Z", extras_wides=1, runs_extras=1, runs_total=1))
    spells = sorted(
        (r.spell, r.first_over, r.last_over, r.overs, r.runs_conceded, r.legal_balls, r.economy)
        for r in bowling_spells(events(spark, rows)).collect()
    )
    assert spells == [
        (1, 0, 4, 3, 18, 18, 6.0),
        (2, 9, 11, 2, 13, 12, 6.5),
        (3, 19, 19, 1, 6, 6, 6.0),
    ]
