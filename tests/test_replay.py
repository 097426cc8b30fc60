"""Archived documents through the transport, and refreshes over bad records."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from crease.functions.schemas import EVENT_COLUMNS
from crease.plans import documents as document_jobs
from crease.plans import refresh
from crease.sources import codec, documents, tables
from frames import diff, spark_rows


def test_read_pretty_printed_documents(spark, scratch_dir):
    # invented match documents; the second lacks match_number and extras, the third has no innings
    docs = [
        {"meta": {"revision": 1}, "info": {"event": {"name": "Cup", "match_number": 67}, "teams": ["Red", "Blue"]},
         "innings": [{"team": "Red", "overs": [{"over": 0, "deliveries": [
             {"batter": "Ann", "bowler": "Bo", "non_striker": "Cy", "runs": {"batter": 1, "extras": 0, "total": 1}},
             {"batter": "Ann", "bowler": "Bo", "runs": {"batter": 0, "extras": 1, "total": 1}, "extras": {"wides": 1}},
         ]}]}]},
        {"info": {"event": {"name": "Cup"}}, "innings": [{"team": "Blue", "overs": [{"over": 3, "deliveries": [
            {"batter": "Dee", "bowler": "Ed", "non_striker": "Fi", "runs": {"batter": 6, "extras": 0, "total": 6}}]}]}]},
        {"info": {"event": {"match_number": 70}}, "innings": []},
    ]
    folder = os.path.join(scratch_dir, "docs")
    os.makedirs(folder)
    for i, d in enumerate(docs):
        with open(os.path.join(folder, f"m{i}.json"), "w") as f:
            json.dump(d, f, indent=2)
    read = tables.read_match_json(spark, folder)
    assert sorted(r.file_name for r in read.collect()) == ["m0.json", "m1.json", "m2.json"]
    flat = sorted(spark_rows(documents.flatten_documents(read)), key=str)
    assert flat == sorted([
        ("67", "Red", 0, 1, "Ann", "Bo", "Cy", 1, 0, 1, 0, 0, "Red"),
        ("67", "Red", 0, 2, "Ann", "Bo", None, 0, 1, 1, 1, 0, "Red"),
        (None, "Blue", 3, 1, "Dee", "Ed", "Fi", 6, 0, 6, 0, 0, "Blue"),
    ], key=str)


def test_document_replay_lands_every_delivery(spark, tables_dir):
    landed = document_jobs.document_replay_to_bronze(spark, tables_dir)
    flat = document_jobs.flatten_match_documents(spark, tables_dir)
    assert diff(spark_rows(landed.select(*EVENT_COLUMNS)), spark_rows(flat)) == ""
    assert landed.where(F.col("event_time").isNull()).count() == 0


def test_refresh_survives_undecodable_records(spark, scratch_dir):
    # made-up transport payloads: one broken, one good
    recs = spark.createDataFrame(
        [(b"{oops", None), (b'{"match_id": 5, "inning": "Red", "over": 2, "ball": 1, "batsman": "Ann", '
          b'"bowler": "Bo", "runs_batter": 4, "runs_extras": 0, "runs_total": 4, "extras_wides": 0, '
          b'"extras_no_balls": 0, "team": "Red"}', None)],
        "value binary, timestamp timestamp",
    )
    outputs = refresh.refresh(codec.decode_records(recs), f"{scratch_dir}/out")
    counts = {k: v.count() for k, v in outputs.items()}
    assert counts["silver"] == 2 and counts["phases"] == 2 and counts["batters"] == 1
    null_phase = outputs["phases"].where(F.col("match_id").isNull()).first()
    assert null_phase.phase_run_rate is None and null_phase.match_phase == "Death Overs"
