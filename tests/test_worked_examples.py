"""Reports and audits against results worked out by hand.

All deliveries, names and payloads here are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from builders import delivery, events
from crease.operators import  progression, scoring
from frames import spark_rows

ANN, BEA = {"batsman": "Ann", "non_striker": "Bea"}, {"batsman": "Bea", "non_striker": "Ann"}
BALLS = [
    delivery(match_id="1", ball=1, bowler="Zed", **ANN, runs_batter=4, runs_total=4),
    delivery(match_id="1", ball=2, bowler="Zed", **ANN, runs_extras=1, runs_total=1, extras_wides=1),
    delivery(match_id="1", ball=3, bowler="Zed", **BEA),
    delivery(match_id="1", over=6, bowler="Yul", **ANN, runs_batter=None, runs_total=None),
    delivery(match_id="01", bowler="Zed", **ANN, runs_batter=6, runs_total=6),
    delivery(match_id=None, over=None, bowler="Zed", **ANN, runs_batter=1, runs_total=1, extras_no_balls=None),
]
REPORTS = {
    scoring.batter_vs_bowler: {("Ann", "Zed", 4, 11, 1, 275.0), ("Bea", "Zed", 1, 0, 1, 0.0), ("Ann", "Yul", 1, 0, 0, 0.0)},
    scoring.career_batting: {("Ann", 2, 11, 5, 220.0), ("Bea", 1, 0, 1, 0.0)},
    scoring.career_bowling: {("Zed", 2, 12, 3, 0.3, 24.0), ("Yul", 1, 0, 1, 0.1, 0.0)},
    scoring.boundary_counts: {("Ann", "1", 1, 0, 4), ("Ann", "01", 0, 1, 6), ("Ann", None, 0, 0, 0), ("Bea", "1", 0, 0, 0)},
    scoring.extras_conceded: {
        ("Zed", "1", 1, 0, 1, 0), ("Zed", "01", 0, 0, 0, 0), ("Zed", None, 0, 0, 0, 0), ("Yul", "1", 0, 0, 0, 0),
    },
    scoring.dot_ball_rates: {("Zed", "1", 2, 1, 50.0), ("Zed", "01", 1, 0, 0.0), ("Yul", "1", 1, 1, 100.0)},
    scoring.team_phase_rates: {
        ("Red", "Powerplay", 2, 11, 3, 22.0), ("Red", "Middle Overs", 1, 0, 1, 0.0), ("Red", "Death Overs", 0, 1, 0, None),
    },
    scoring.over_summary: {
        ("1", "Red", 0, 3, 2, 5, 1, 1, 0), ("1", "Red", 6, 1, 1, 0, 0, 0, 0),
        ("01", "Red", 0, 1, 1, 6, 0, 0, 0), (None, "Red", None, 1, 0, 1, 0, 0, 0),
    },
    scoring.partnerships: {
        ("1", "Red", "Ann", "Bea", 4, 5, 3, 10.0), ("01", "Red", "Ann", "Bea", 1, 6, 1, 36.0),
        (None, "Red", "Ann", "Bea", 1, 1, 0, None),
    },
    progression.innings_progression: {
        ("1", "Red", 0, 5, 5, 2, 15.0), ("1", "Red", 6, 0, 5, 3, 10.0), ("01", "Red", 0, 6, 6, 1, 36.0),
    },
}


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_report(spark, report):
    got = spark_rows(report(events(spark, BALLS)))
    assert len(got) == len(REPORTS[report]) and set(got) == REPORTS[report]


def test_scorecard_orders_innings_and_counts_unnamed_ones(spark):
    rows = [*BALLS, delivery(match_id="1", inning="Blue", runs_total=2), delivery(match_id="1", inning=None)]
    cards = progression.match_scorecard(events(spark, rows))
    got = spark_rows(cards.select("match_id", "deliveries", F.posexplode("innings")).select("match_id", "deliveries", "pos", "col.*"))
    assert sorted(got) == [
        ("01", 1, 0, "Red", 6, 1, 0.1, 36.0), ("1", 6, 0, "Blue", 2, 1, 0.1, 12.0), ("1", 6, 1, "Red", 5, 3, 0.3, 10.0),
    ]
