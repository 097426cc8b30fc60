"""Small invented inputs for edge-case tests (all names and values are made up)."""

from __future__ import annotations

from datetime import datetime, timedelta

from crease.functions.schemas import LANDED_COLUMNS, LANDED_SCHEMA

T0 = datetime(2025, 3, 1, 14, 0, 0)


def delivery(**kw):
    row = {
        "match_id": "1001",
        "inning": "Red",
        "over": 0,
        "ball": 1,
        "batsman": "A Bat",
        "bowler": "Z Bowl",
        "non_striker": "B Bat",
        "runs_batter": 0,
        "runs_extras": 0,
        "runs_total": 0,
        "extras_wides": 0,
        "extras_no_balls": 0,
        "team": None,
        "event_time": None,
    }
    row.update(kw)
    if row["team"] is None and "team" not in kw:
        row["team"] = row["inning"]
    if row["event_time"] is None:
        row["event_time"] = T0 + timedelta(seconds=10 * (row["over"] or 0) * 10 + (row["ball"] or 0))
    return row


def events(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in LANDED_COLUMNS) for r in rows], LANDED_SCHEMA)


def over_of(n_legal, **kw):
    """``n_legal`` legal deliveries spread over overs, 6 per over."""
    return [delivery(over=i // 6, ball=i % 6 + 1, **kw) for i in range(n_legal)]
