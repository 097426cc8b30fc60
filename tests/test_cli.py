"""The command-line jobs, run in-process on the test session."""

from __future__ import annotations

from crease.__main__ import main
from builders import delivery, events
from crease.sources import codec, sinks, transport
from crease.functions.schemas import BATTER_SCHEMA, BRONZE_SCHEMA


def test_refresh_command(spark, data_root, scratch_dir, capsys):
    events = str(data_root / "sf0.001" / "ball_events.parquet")
    assert main(["refresh", "--events", events, "--out", f"{scratch_dir}/out"]) == 0
    printed = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert set(printed) == {
        "silver", "batters", "bowlers", "phases", "alerts",
        "export_top_batters", "export_top_bowlers", "export_phases", "export_alerts",
    }
    assert int(printed["silver"]) == spark.read.parquet(events).count()


def test_refresh_with_unpartitioned_silver(spark, data_root, scratch_dir, capsys):
    events = str(data_root / "sf0.001" / "ball_events.parquet")
    assert main(["refresh", "--events", events, "--out", f"{scratch_dir}/o", "--silver-partitions", ""]) == 0
    printed = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert int(printed["silver"]) == spark.read.parquet(events).count()


def test_ingest_command_once_then_again(spark, data_root, scratch_dir):
    docs = str(data_root / "sf0.001" / "match_docs.parquet")
    topic = f"{scratch_dir}/topic"
    assert main(["publish", "--docs", docs, "--folder", topic]) == 0
    args = ["ingest", "--folder", topic, "--bronze", f"{scratch_dir}/bronze",
            "--checkpoint", f"{scratch_dir}/cp", "--once"]
    assert main(args) == 0
    assert main(args) == 0  # nothing new: nothing lands twice
    landed = sinks.read_table(spark, f"{scratch_dir}/bronze", BRONZE_SCHEMA).count()
    assert landed == spark.read.parquet(topic).count() > 0


def test_console_totals(spark, data_root, scratch_dir):
    docs = str(data_root / "sf0.001" / "match_docs.parquet")
    topic = f"{scratch_dir}/topic"
    assert main(["publish", "--docs", docs, "--folder", topic]) == 0
    assert main(["live", "--folder", topic, "--bronze", f"{scratch_dir}/bronze", "--out", f"{scratch_dir}/live",
                 "--checkpoints", f"{scratch_dir}/cp", "--once", "--console-rows", "3"]) == 0


def test_ingest_then_refresh_keeps_match_ids_as_text(spark, scratch_dir):
    topic = f"{scratch_dir}/topic"
    rows = [delivery(match_id="067", ball=b) for b in (1, 2, 3)] + [delivery(match_id="67", ball=b) for b in (1, 2)]
    transport.publish_to_folder(codec.encode_events(events(spark, rows)), topic)
    assert main(["ingest", "--folder", topic, "--bronze", f"{scratch_dir}/bronze",
                 "--checkpoint", f"{scratch_dir}/cp", "--once", "--max-files", "1"]) == 0
    assert main(["refresh", "--events", f"{scratch_dir}/bronze", "--out", f"{scratch_dir}/out"]) == 0
    batters = sinks.read_table(spark, f"{scratch_dir}/out/gold/batters", BATTER_SCHEMA)
    assert sorted((r.match_id, r.balls_faced) for r in batters.collect()) == [("067", 3), ("67", 2)]
