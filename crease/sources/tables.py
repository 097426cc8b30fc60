"""Readers for the three input tables.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``.
Every reader declares its schema, so types never depend on inference and Spark
can prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from crease.functions.schemas import LANDED_SCHEMA, MATCH_DOC_SCHEMA, RECORD_SCHEMA, select_fields

BALL_EVENTS = "ball_events"
FEED_RECORDS = "feed_records"
MATCH_DOCS = "match_docs"

_SCHEMAS = {
    BALL_EVENTS: LANDED_SCHEMA,
    FEED_RECORDS: RECORD_SCHEMA,
    MATCH_DOCS: MATCH_DOC_SCHEMA,
}


def table_path(tables_dir: str, table: str) -> str:
    """Path of ``table`` in a table folder."""
    return f"{tables_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Scan ``<tables_dir>/<table>.parquet`` with the table's declared schema."""
    return spark.read.schema(_SCHEMAS[table]).parquet(table_path(tables_dir, table))


def ball_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed delivery events: the 13 event fields plus ``event_time``."""
    return read_table(spark, tables_dir, BALL_EVENTS)


def feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transport records of the live delivery topic (key, value, topic,
    partition, offset, timestamp, timestampType)."""
    return read_table(spark, tables_dir, FEED_RECORDS)


def match_docs(
    spark: SparkSession, tables_dir: str, fields: list[str] | tuple[str, ...] | None = None
) -> DataFrame:
    """Nested match documents stored as a Parquet table, one row per document.

    ``fields`` (dotted paths, arrays stepped through) narrows the read to the
    leaves a job uses; Spark does not prune nested fields below an ``explode``
    by itself, so without it the whole innings tree is read.
    """
    schema = MATCH_DOC_SCHEMA if fields is None else select_fields(MATCH_DOC_SCHEMA, fields)
    return spark.read.schema(schema).parquet(table_path(tables_dir, MATCH_DOCS))


def read_match_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of pretty-printed match documents, one JSON object per file.

    Multi-line JSON files cannot be split, so parallelism comes from the file
    count. The schema is declared: inference would be slow and would turn data
    (player names) into fields. Missing keys read as NULL instead of failing.
    The files key players by team and identifiers by name; both come as lists.
    ``file_name`` is the base name of each file.
    """
    maps = {
        "players": MapType(StringType(), ArrayType(StringType())),
        "registry": StructType().add("people", MapType(StringType(), StringType())),
    }
    info = StructType()
    for field in MATCH_DOC_SCHEMA["info"].dataType:
        info.add(field.name, maps.get(field.name, field.dataType))
    body = StructType().add(MATCH_DOC_SCHEMA["meta"]).add("info", info).add(MATCH_DOC_SCHEMA["innings"])
    players = F.transform(
        F.map_entries("info.players"), lambda e: F.struct(e["key"].alias("team"), e["value"].alias("names"))
    )
    registry = F.transform(
        F.map_entries("info.registry.people"), lambda e: F.struct(e["key"].alias("name"), e["value"].alias("identifier"))
    )
    return (
        spark.read.schema(body)
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .json(path)
        .select(
            F.col("_metadata.file_name").alias("file_name"),
            "meta",
            F.col("info").withField("players", players).withField("registry", registry).alias("info"),
            "innings",
        )
    )
