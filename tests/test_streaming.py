"""Streams equal the batch answer: several micro-batches, late rows, restart.

The feed records here are made up for the tests.
"""

from __future__ import annotations

import pytest
from pathlib import Path

from builders import delivery, events
from crease.functions.schemas import BRONZE_SCHEMA
from crease.plans.live import live_scoreboard
from crease.sources import codec, sinks, transport
from crease.streaming import ingest
from crease.streaming.ingest import DRAIN
from frames import diff, spark_rows


def publish(spark, folder, rows):
    """Append the rows to a folder transport as one file (one arrival)."""
    df = events(spark, rows).coalesce(1)
    transport.publish_to_folder(codec.encode_events(df), folder)


def test_bronze_restart_no_loss_no_repeat(spark, scratch_dir):
    topic, table, cp = f"{scratch_dir}/topic", f"{scratch_dir}/bronze", f"{scratch_dir}/cp"
    first = [delivery(ball=b, match_id="067") for b in range(1, 5)]
    second = [delivery(ball=b, over=1) for b in range(1, 4)] + [first[0]]  # a re-sent payload lands twice
    publish(spark, topic, first)
    ingest.ingest_bronze(transport.read_folder_stream(spark, topic), table, cp)
    publish(spark, topic, second)
    ingest.ingest_bronze(transport.read_folder_stream(spark, topic), table, cp)
    ingest.ingest_bronze(transport.read_folder_stream(spark, topic), table, cp)  # nothing new
    got = sinks.read_table(spark, table, BRONZE_SCHEMA)
    assert got.count() == 8
    assert sorted(r.match_id for r in got.select("match_id").distinct().collect()) == ["067", "1001"]


def test_bronze_folders_get_their_files_from_many_tasks(spark, scratch_dir):
    topic, table = f"{scratch_dir}/topic", f"{scratch_dir}/bronze"
    publish(spark, topic, [delivery(match_id=f"{m}") for m in range(40)])
    ingest.ingest_bronze(transport.read_folder_stream(spark, topic), table, f"{scratch_dir}/cp")
    files = list(Path(table).glob("match_id=*/*/*"))
    assert sinks.read_table(spark, table, BRONZE_SCHEMA).count() == 40
    assert len(files) == 40 and len({f.name.split("-")[1] for f in files}) > 4
    assert not list(Path(table).glob("match_id=*/*/.*.crc"))
    assert spark.conf.get("fs.file.impl", None) is None


def test_bronze_files_follow_the_rows_of_a_folder(spark, scratch_dir):
    topic = f"{scratch_dir}/topic"
    for over in range(8):
        publish(spark, topic, [delivery(over=over, ball=b) for b in range(1, 7)])

    def files(table):
        ingest.ingest_bronze(transport.read_folder_stream(spark, topic), table, f"{table}-cp")
        assert sinks.read_table(spark, table, BRONZE_SCHEMA).count() == 48
        return len(spark.read.parquet(table).inputFiles())

    assert files(f"{scratch_dir}/few-rows") == 1
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "1000")
    try:
        assert files(f"{scratch_dir}/many-rows") > 1
    finally:
        spark.conf.set(size, before)


def test_feed_stream_reads_file_or_folder_datasets(spark, tables_dir, tmp_path):
    from crease.plans import live as live_jobs
    from crease.sources import tables

    as_file = live_jobs.stream_ingest_bronze(spark, tables_dir)
    folder = tmp_path / "tables"
    tables.feed_records(spark, tables_dir).repartition(3).write.parquet(str(folder / "feed_records.parquet"))
    as_folder = live_jobs.stream_ingest_bronze(spark, str(folder))
    assert as_file.count() > 0
    assert diff(spark_rows(as_folder), spark_rows(as_file)) == ""


def test_publish_keeps_or_stamps_record_time(spark, scratch_dir):
    ev = events(spark, [delivery(ball=1), delivery(ball=2)])
    transport.publish_to_folder(codec.encode_events(ev), f"{scratch_dir}/kept")
    kept = sorted(r.timestamp for r in spark.read.parquet(f"{scratch_dir}/kept").collect())
    assert kept == sorted(r.event_time for r in ev.collect())
    transport.publish_to_folder(codec.encode_events(ev).select("value"), f"{scratch_dir}/stamped")
    stamped = spark.read.parquet(f"{scratch_dir}/stamped")
    assert stamped.where("timestamp IS NULL").count() == 0 and stamped.select("topic").distinct().count() == 1
