"""The event transport: a Kafka topic, or a folder of record files.

Both carry the same record columns (``value BINARY``, ``timestamp TIMESTAMP``
and, for topic reads, ``key, topic, partition, offset, timestampType``), so the
decode and every downstream operator are the same whichever transport is used.

* Kafka needs the Spark Kafka connector on the classpath
  (``org.apache.spark:spark-sql-kafka-0-10_2.13``). Records are unkeyed.
* A folder transport holds Parquet files of records. A file stream over the
  folder picks up new files as they land and remembers, in its checkpoint,
  which files it has already read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions.schemas import RECORD_SCHEMA

DEFAULT_TOPIC = "match_events"


def publish_to_kafka(payloads: DataFrame, servers: str, topic: str = DEFAULT_TOPIC) -> None:
    """Send one unkeyed record per row of ``payloads`` (column ``value``).

    A distributed batch write: every task produces its own partition's records,
    with no pacing and no driver round trip.
    """
    (
        payloads.select(F.lit(None).cast("binary").alias("key"), "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def publish_to_folder(payloads: DataFrame, folder: str, topic: str = DEFAULT_TOPIC) -> None:
    """Append one record per row of ``payloads`` to a folder transport.

    Each record gets its publish time as ``timestamp`` unless ``payloads``
    already carries one. Appending never rewrites files a reader has seen.
    """
    cols = ["value", "timestamp"] if "timestamp" in payloads.columns else ["value"]
    records = payloads.select(*cols)
    if "timestamp" not in cols:
        records = records.withColumn("timestamp", F.current_timestamp())
    (
        records.select(
            F.lit(None).cast("binary").alias("key"),
            "value",
            F.lit(topic).alias("topic"),
            "timestamp",
        )
        .write.mode("append")
        .parquet(folder)
    )


def read_kafka_stream(
    spark: SparkSession, servers: str, topic: str = DEFAULT_TOPIC, max_offsets: int | None = None
) -> DataFrame:
    """Subscribe to ``topic`` from the earliest retained offset."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    if max_offsets:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets)
    return reader.load()


def read_folder_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Stream the records in a folder transport, oldest files first.

    ``file_glob`` restricts the stream to matching file names, for example a
    single table in a folder holding several. Only ``value`` and ``timestamp``
    are required in the files.
    """
    schema = RECORD_SCHEMA
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)
