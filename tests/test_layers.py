"""Writes and read-backs of the layered tables; partition upserts.

The deliveries here are made up for the tests.
"""

from __future__ import annotations

from pathlib import Path

from builders import delivery, events
from crease.functions.schemas import ALERT_COLUMNS, SILVER_SCHEMA
from crease.operators import conform, scoring
from crease.plans import refresh
from crease.sources import codec, sinks, transport
from frames import diff, spark_rows


def test_zero_padded_and_null_partitions_survive(spark, scratch_dir):
    rows = [delivery(match_id="067"), delivery(match_id=None, ball=2), delivery(inning="Red ", team=None, ball=3)]
    ev = events(spark, rows)
    back = refresh.write_silver(ev, f"{scratch_dir}/silver")
    assert diff(spark_rows(back), spark_rows(conform.to_silver(ev))) == ""
    assert back.schema == SILVER_SCHEMA


def test_one_writer_makes_all_folders_of_a_match(spark, scratch_dir):
    ev = events(spark, [delivery(match_id=f"{m}", team=t) for m in range(40) for t in ("Reds", "Blues")])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        refresh.write_silver(ev, f"{scratch_dir}/silver")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = list(Path(scratch_dir).glob("silver/*/*/*"))
    writers = {(f.parent.parent.name, f.name.split("-")[1]) for f in files}
    assert len(files) == 80 and len(writers) == 40
    assert not list(Path(scratch_dir).glob("silver/*/*/.*.crc"))


def test_small_partitioned_write_is_shared_by_several_tasks(spark, scratch_dir):
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    refresh.write_silver(events(spark, [delivery(match_id=f"{m}") for m in range(40)]), f"{scratch_dir}/silver")
    files = list(Path(scratch_dir).glob("silver/*/*/*"))
    assert len(files) == 40 and len({f.name.split("-")[1] for f in files}) > 4
    assert spark.conf.get(key) == before


def test_empty_alerts_round_trip_keeps_columns(spark, scratch_dir):
    batters = spark.createDataFrame([], "player_name string, match_id string, total_runs bigint, balls_faced bigint, strike_rate double")
    bowlers = spark.createDataFrame([], "player_name string, match_id string, runs_conceded bigint, legal_balls_bowled bigint, overs_bowled double, economy_rate double")
    back = refresh.write_alerts(batters, bowlers, f"{scratch_dir}/alerts")
    assert back.columns == ALERT_COLUMNS and back.count() == 0


def test_refresh_is_repeatable(spark, scratch_dir):
    rows = [delivery(over=o, ball=b, batsman=f"P{b % 2}", runs_batter=b % 4, runs_total=b % 4)
            for o in range(0, 20, 3) for b in range(1, 7)]
    ev = events(spark, rows)
    first = {k: spark_rows(v) for k, v in refresh.refresh(ev, f"{scratch_dir}/out").items()}
    second = {k: spark_rows(v) for k, v in refresh.refresh(ev, f"{scratch_dir}/out").items()}
    assert first.keys() == second.keys()
    for k in first:
        assert diff(first[k], second[k]) == "", k


def test_upsert_replaces_only_touched_partitions(spark, scratch_dir):
    path = f"{scratch_dir}/silver"
    old = [delivery(match_id="1", ball=1), delivery(match_id="2", ball=1), delivery(match_id=None, ball=1)]
    new = [delivery(match_id="2", ball=9, runs_batter=6, runs_total=6), delivery(match_id=None, ball=9)]
    refresh.write_silver(events(spark, old), path)
    refresh.upsert_silver(events(spark, new), path)
    got = sinks.read_table(spark, path, SILVER_SCHEMA)
    want = conform.to_silver(events(spark, [old[0]] + new))
    assert diff(spark_rows(got), spark_rows(want)) == ""


def test_upsert_lists_the_table_once(spark, scratch_dir, monkeypatch):
    rows = events(spark, [delivery(match_id="1"), delivery(match_id="2")])
    rows.write.parquet(f"{scratch_dir}/ball_events.parquet")
    transport.publish_to_folder(codec.encode_events(rows.where("match_id = 2")), f"{scratch_dir}/feed_records.parquet")
    listed = []
    read = refresh.read_table
    monkeypatch.setattr(refresh, "read_table", lambda *a: listed.append(a[1]) or read(*a))
    assert refresh.silver_partition_upsert(spark, scratch_dir).count() == 2
    assert len(listed) == 1


def test_touched_match_refresh_equals_full_rebuild(spark):
    old = [delivery(match_id=m, ball=b, batsman=f"P{b % 2}", runs_batter=b, runs_total=b) for m in ("1", "2", None) for b in range(1, 5)]
    new = [delivery(match_id="2", ball=7, batsman="P9", runs_batter=3, runs_total=3), delivery(match_id=None, ball=8, batsman="P1")]
    silver_old = conform.to_silver(events(spark, old))
    silver_new = conform.to_silver(events(spark, new))
    merged = refresh.refresh_touched_batters(scoring.batting_stats(silver_old), silver_new)
    full = scoring.batting_stats(conform.to_silver(events(spark, old + new)))
    assert diff(spark_rows(merged), spark_rows(full)) == ""
