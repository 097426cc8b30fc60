"""Streaming ingest of the delivery feed into the raw (bronze) table.

The feed is decoded with the declared 13-field schema, flagged for legality and
appended to a Parquet table partitioned by ``match_id`` and ``inning``. The
file sink and its checkpoint together give exactly-once landing: a query that
stops part-way and restarts from the same checkpoint continues from the first
unread record, and files of an unfinished batch are never listed in the
table's commit log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crease.functions.schemas import BRONZE_COLUMNS
from crease.sources import sinks
from crease.sources.codec import decode_records, with_flags

BRONZE_PARTITIONS = ("match_id", "inning")

# Trigger of the long-running bronze query, and the one used to drain what is
# available and stop (backfills, tests).
BRONZE_TRIGGER = {"processingTime": "5 seconds"}
DRAIN = {"availableNow": True}

# How long a payload is remembered to recognise it when it is sent again.
RESEND_DELAY = "2 days"


def bronze_events(records: DataFrame) -> DataFrame:
    """Decoded, flagged events of a record stream (or batch): one row per
    record, undecodable payloads kept with NULL fields."""
    return with_flags(decode_records(records)).select(*BRONZE_COLUMNS)


def start_bronze(
    events: DataFrame,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
    partition_by: tuple[str, ...] = BRONZE_PARTITIONS,
    name: str | None = None,
) -> StreamingQuery:
    """Append a bronze event stream to ``table`` under ``checkpoint``.

    Each micro-batch is rebalanced on the partition columns before writing, so a
    partition folder receives one file per batch however few rows it has, and
    adaptive execution splits a folder that holds much of a batch across several
    writers. Without partition columns the source partitions are written as they are.
    """
    writer = (
        sinks.for_write(events, partition_by)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .partitionBy(*partition_by)
        .trigger(**(trigger or BRONZE_TRIGGER))
    )
    if name:
        writer = writer.queryName(name)
    if not partition_by:
        return writer.start()
    # A stream keeps the settings it starts with; its file sink takes none as writer options.
    with sinks.settings(events.sparkSession, sinks.MANY_WRITERS | sinks.LOCAL_FILES):
        return writer.start()


def ingest_bronze(records: DataFrame, table: str, checkpoint: str) -> None:
    """Land every record currently available in the stream, then stop.

    Running it again with the same checkpoint lands only records that arrived
    since, so repeated runs never lose or repeat a record.
    """
    query = start_bronze(bronze_events(records), table, checkpoint, DRAIN)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def first_sendings(records: DataFrame, delay: str = RESEND_DELAY) -> DataFrame:
    """The record stream without records whose payload was sent before.

    Each payload's digest is kept as state until the stream has moved ``delay``
    past its record time, so state stays in proportion to that span. A record that
    arrives later than that is taken for an old one sent again and left out.
    """
    digest = F.sha2("value", 256)
    return (
        records.withColumn("_payload", digest)
        .withWatermark("timestamp", delay)
        .dropDuplicatesWithinWatermark(["_payload"])
        .drop("_payload")
    )
