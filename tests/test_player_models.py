"""Ratings, distances and records as of a moment against direct calculations.

All players and deliveries are made up for the tests.
"""

from __future__ import annotations

import numpy as np

from builders import delivery, events
from crease.operators.multivariate import bowling_measures, with_distance
from crease.operators.ratings import opponent_adjusted_ratings
from crease.plans import players


def solved_ratings(rows):
    """The same equations as one dense system."""
    rows = [r for r in rows if r["batsman"] is not None and r["bowler"] is not None]
    names = sorted({("batter", r["batsman"]) for r in rows} | {("bowler", r["bowler"]) for r in rows})
    index = {name: i for i, name in enumerate(names)}
    matrix, right = np.eye(len(names)) * 100, np.zeros(len(names))
    mean = sum(r["runs_batter"] or 0 for r in rows) / len(rows)
    for r in rows:
        a, b = index["batter", r["batsman"]], index["bowler", r["bowler"]]
        matrix[[a, b, a, b], [a, b, b, a]] += 1
        right[[a, b]] += (r["runs_batter"] or 0) - mean
    return dict(zip(names, 100 * (mean + np.linalg.solve(matrix, right))))


def test_ratings_solve_their_equations(spark):
    rng = np.random.default_rng(1)
    rows = []
    for _ in range(6000):  # strong batters mostly meet strong bowlers
        a = int(rng.integers(0, 12))
        b = int(np.clip(a + rng.integers(-2, 3), 0, 11))
        runs = int(rng.poisson(1 + a / 6 - b / 12))
        rows.append(delivery(batsman=f"P{a}" if a else None, bowler=f"P{b}", runs_batter=None if runs == 5 else runs))
    found = {(row.role, row.player_name): row for row in opponent_adjusted_ratings(events(spark, rows)).collect()}
    want = solved_ratings([row if isinstance(row, dict) else row.asDict() for row in rows])
    assert found.keys() == want.keys()
    for name, rate in want.items():
        assert abs(found[name].adjusted_rate / rate - 1) < 1e-5
    assert sum(row.deliveries for row in found.values()) == 2 * sum(r["batsman"] is not None for r in rows)
    assert opponent_adjusted_ratings(events(spark, [])).collect() == []
    still = opponent_adjusted_ratings(events(spark, [delivery(runs_batter=0)])).collect()
    assert [row.adjusted_rate for row in still] == [0, 0]


def test_ratings_of_a_whole_table(spark, tables_dir):
    columns = ["batsman", "bowler", "runs_batter"]
    rows = [row.asDict() for row in players._events(spark, tables_dir).select(columns).collect()]
    want = solved_ratings(rows)
    found = players.opponent_adjusted_ratings(spark, tables_dir).collect()
    assert len(found) == len(want)
    assert all(abs(row.adjusted_rate - want[row.role, row.player_name]) < 1e-5 * want[row.role, row.player_name] for row in found)


def test_distances_equal_a_direct_calculation(spark, tables_dir):
    names = ["legal_balls", "runs_conceded", "dots", "boundaries", "illegal_balls"]
    found = players.unusual_bowling(spark, tables_dir).toPandas()
    values = found[names].to_numpy(float)
    off = values - values.mean(axis=0)
    want = np.sqrt(np.einsum("ni,ij,nj->n", off, np.linalg.inv(np.cov(values.T)), off))
    np.testing.assert_allclose(found["distance"], want, rtol=1e-9)


def test_dependent_measures_have_no_distance(spark):
    rows = [delivery(bowler=f"B{i}", match_id="1", ball=b, runs_total=1) for i in range(8) for b in range(6 + i)]
    for some in (rows, rows[:6], []):
        found = with_distance(bowling_measures(events(spark, some))).collect()
        assert all(row.distance is None for row in found)
    table = spark.createDataFrame([(1, 2), (2, 1), (3, 3)], "a long, b long")
    assert [round(row.distance, 9) for row in with_distance(table, ("a", "b")).collect()] == [round((4 / 3) ** 0.5, 9)] * 3
