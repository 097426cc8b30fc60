"""Reports from match documents, numbering gaps, chases and expected runs, worked
out by hand. All documents, names and deliveries are made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from builders import delivery, events
from crease.functions.schemas import MATCH_DOC_SCHEMA
from crease.operators import expectation, match_reports
from crease.plans.documents import player_identity_links
from crease.plans.live import chases
from crease.sources.tables import read_match_json
from frames import spark_rows


def ball(bowler="Zed", total=0, wides=None, out=()):
    return {
        "batter": "Ann", "bowler": bowler, "non_striker": "Bea",
        "runs": {"batter": total, "extras": 0, "total": total},
        "extras": {"wides": wides} if wides else None,
        "wickets": [{"player_out": "Ann", "kind": kind} for kind in out] or None,
    }


def document(name, number, innings, winner=None, result=None, revision=1, **info):
    return {
        "file_name": name,
        "meta": {"revision": revision},
        "info": {
            "event": {"name": "Cup", "match_number": number}, "season": "2025", "teams": ["Red", "Blue"],
            "outcome": {"winner": winner, "result": result}, **info,
        },
        "innings": [
            {"team": team, "overs": [{"over": n, "deliveries": balls} for n, balls in enumerate(overs)]}
            for team, overs in innings
        ],
    }


def documents(spark, *docs):
    return spark.createDataFrame(list(docs), MATCH_DOC_SCHEMA)


def test_bowling_figures(spark):
    maiden = [ball() for _ in range(5)] + [ball(out=["bowled", "run out"])]
    shared = [ball() for _ in range(5)] + [ball("Yul")]
    wide = [ball(None, 1, wides=1)]
    docs = documents(spark, document("a", 7, [("Red", [maiden, shared, wide, []]), ("Red", [[ball(total=4)]])]))
    assert set(spark_rows(match_reports.bowling_figures(docs))) == {
        ("a", 1, "Zed", "7", 1.5, 11, 1, 0, 1, 0.0),
        ("a", 1, "Yul", "7", 0.1, 1, 0, 0, 0, 0.0),
        ("a", 1, None, "7", 0.0, 0, 0, 1, 0, None),
        ("a", 2, "Zed", "7", 0.1, 1, 0, 4, 0, 24.0),
    }


def test_standings_take_the_last_revision_and_full_overs_of_a_side_all_out(spark):
    red = ("Red", [[ball(total=2) for _ in range(6)]])
    all_out = ("Blue", [[ball(total=1, out=["bowled"]) for _ in range(10)]])
    docs = documents(
        spark,
        document("a", 1, [], winner="Blue"),
        document("b", 1, [red, all_out, ("Red", [[ball(total=99)]])], winner="Red", revision=2),
        document("c", None, [red], result="no result"),
        document("d", None, [], result="tie"),
    )
    # Red scored 12 in one over and conceded 10 in twenty.
    assert set(spark_rows(match_reports.season_standings(docs))) == {
        ("Cup", "2025", "Red", 3, 1, 0, 1, 1, 4, 11.5, 1),
        ("Cup", "2025", "Blue", 3, 0, 1, 1, 1, 2, -11.5, 2),
    }


def test_registry_tells_apart_players_who_share_a_name(spark):
    def registered(name, number, dates, pairs):
        people = [{"name": n, "identifier": i} for n, i in pairs]
        sides = [{"team": "Red", "names": ["Ann", None]}, {"team": None, "names": ["Ann"]}, {"team": "Blue", "names": None}]
        return document(name, number, [], dates=dates, players=sides, registry=people)

    docs = documents(
        spark,
        registered("a", 1, ["2025-05-02", "2025-05-01"], [("Ann", "p1"), ("Cy", "p3"), ("Dee", None)]),
        registered("a2", 1, ["2025-05-02", "2025-05-01"], [("Ann", "p1"), ("Cy", "p3")]),
        registered("b", 2, None, [("Ann", "p2"), ("Anna", "p1"), (None, "p4")]),
    )
    assert set(spark_rows(match_reports.player_registry(docs))) == {
        ("p1", ("Ann", "Anna"), ("Red",), 2, "2025-05-01", "2025-05-02", True),
        ("p2", ("Ann",), ("Red",), 1, None, None, True),
        ("p3", ("Cy",), (), 1, "2025-05-01", "2025-05-02", False),
        ("p4", (), (), 1, None, None, False),
    }


def test_linked_deliveries_are_set_apart_without_sorting_them(spark, tmp_path, monkeypatch):
    sides = [{"team": "Red", "names": ["Ann", "Bea"]}, {"team": "Blue", "names": ["Zed"]}]
    people = [{"name": n, "identifier": i} for n, i in (("Ann", "p1"), ("Bea", "p2"), ("Zed", "p3"))]
    documents(spark, document("a", 1, [], players=sides, registry=people)).write.parquet(f"{tmp_path}/match_docs.parquet")
    known = {"batsman": "Ann", "non_striker": "Bea", "bowler": "Zed"}
    rows = [delivery(**known), delivery(**known | {"batsman": "Cy"}), delivery(**known | {"inning": "Blue", "batsman": "Zed", "non_striker": None, "bowler": "Ann"})]
    events(spark, rows).write.parquet(f"{tmp_path}/ball_events.parquet")

    def sorting(*_):
        raise AssertionError("a partitioned write sorts the rows of each task in memory")

    monkeypatch.setattr(DataFrameWriter, "partitionBy", sorting)
    links = player_identity_links(spark, str(tmp_path))
    assert set(spark_rows(links)) == {
        ("Red", "Ann", 2, ("p1",), "linked"), ("Red", "Bea", 2, ("p2",), "linked"),
        ("Red", "Cy", 1, (), "unknown"), ("Blue", "Zed", 3, ("p3",), "linked"),
    }
    table = links.inputFiles()[0].partition("/linked=")[0]
    kept = spark.read.parquet(table).groupBy("linked").count()
    assert set(spark_rows(kept)) == {("true", 2), ("false", 1)}


def test_json_documents_keep_players_and_registry(spark, tmp_path):
    info = {"players": {"Red": ["Ann"]}, "registry": {"people": {"Ann": "p1"}}}
    (tmp_path / "1.json").write_text(json.dumps({"info": info, "innings": []}, indent=1))
    docs = read_match_json(spark, str(tmp_path))
    assert docs.schema.simpleString() == MATCH_DOC_SCHEMA.simpleString()
    row = docs.first()["info"]
    assert row["players"][0].asDict() == {"team": "Red", "names": ["Ann"]}
    assert row["registry"][0].asDict() == {"name": "Ann", "identifier": "p1"}


def test_chases(spark):
    early, late = datetime(2025, 3, 1, 14), datetime(2025, 3, 1, 16)
    innings = spark.createDataFrame(
        [
            ("1", "Red", late, 40, 60), ("1", "Blue", early, 99, 120),
            ("2", "Red", early, 10, 120), ("2", "Blue", early, 5, 130),
            ("3", "Red", early, 1, 1),
        ],
        "match_id string, inning string, started timestamp, runs long, legal_balls long",
    )
    assert set(spark_rows(chases(innings))) == {
        ("1", "Red", 100, 40, 60, 60, 60, 6.0),
        ("2", "Red", 6, 10, 120, 0, 0, None),
    }


@pytest.mark.parametrize("overs", [(0, 7, 17), (0,)])
def test_expected_runs_equal_least_squares(spark, overs):
    random = np.random.default_rng(3)
    rows = [
        delivery(match_id=str(m), batsman=f"B{m % 7}", over=int(random.choice(overs)), runs_batter=int(random.integers(0, 7)))
        for m in range(40)
        for _ in range(random.integers(1, 30))
    ]
    found = expectation.contextual_alerts(events(spark, rows)).toPandas()
    counts = expectation.performances(events(spark, rows)).toPandas()
    table = found.merge(counts, on=["player_name", "match_id", "runs"])
    assert len(table) == 40
    features = np.column_stack([np.ones(40), table[["balls_0", "balls_1", "balls_2"]]])
    want = features @ np.linalg.lstsq(features, table["runs"], rcond=None)[0]
    rest = table["runs"] - want
    np.testing.assert_allclose(table["expected_runs"], want, atol=1e-8)
    np.testing.assert_allclose(table["z_score"], rest / rest.std(ddof=1), atol=1e-8)
    assert (table["is_anomaly"] == ((rest / rest.std(ddof=1)).round(2).abs() >= 2)).all()


def test_an_exact_fit_has_no_outliers(spark):
    rows = [delivery(match_id=str(n), ball=b, runs_batter=2) for n in range(1, 5) for b in range(n)]
    for some in (rows, rows[:1], []):
        found = spark_rows(expectation.contextual_alerts(events(spark, some)))
        assert all(z is None and not flag for *_, z, flag in found)
