"""The delivery-event wire format: UTF-8 JSON objects with 13 fields.

Encoding and decoding are column expressions (``to_json`` / ``from_json``), so
they run inside the JVM on every partition with no Python per row, on batch and
streaming frames alike.

Decoding rules, inherited from Spark's JSON reader in permissive mode:

* a JSON number in a text field yields its digits;
* a field of the wrong JSON type, or a missing field, is NULL on its own;
* a payload that is not valid UTF-8 text holding a single JSON object
  (``{oops``, a truncated object, text after the object) yields NULL in all 13
  fields;
* unknown fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions.formulas import legal_delivery, wicket_flag
from crease.functions.schemas import EVENT_COLUMNS, EVENT_SCHEMA


def event_payload(match_id_as_number: bool = False) -> Column:
    """UTF-8 JSON bytes of the 13 event fields, NULLs written as ``null``.

    With ``match_id_as_number`` the match id is written as a JSON number, as a
    live feed publishes it; otherwise it stays a JSON string so ids with leading
    zeros survive the trip.
    """
    fields = [
        F.col(c).cast("bigint").alias(c) if (c == "match_id" and match_id_as_number) else F.col(c)
        for c in EVENT_COLUMNS
    ]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).cast("binary")


def encode_events(events: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Landed events to transport payloads: ``value BINARY, timestamp TIMESTAMP``."""
    return events.select(event_payload().alias("value"), F.col(time_col).alias("timestamp"))


def decoded(value: str | Column = "value") -> Column:
    """The decoded event struct of a payload column."""
    v = F.col(value) if isinstance(value, str) else value
    return F.from_json(F.when(is_json_object(v), v.cast("string")), EVENT_SCHEMA)


def decode_records(
    records: DataFrame, value: str = "value", time_col: str = "timestamp", carry: tuple[str, ...] = ()
) -> DataFrame:
    """Transport records to typed events with ``event_time`` = record time.

    Every record gives one row; undecodable payloads give a row of NULL fields.
    ``carry`` names record columns to keep after ``event_time``.
    """
    return records.select(
        decoded(value).alias("e"), F.col(time_col).alias("event_time"), *carry
    ).select(*[F.col("e").getField(c).alias(c) for c in EVENT_COLUMNS], "event_time", *carry)


def with_flags(events: DataFrame) -> DataFrame:
    """Adds ``is_legal_delivery`` and ``is_wicket`` (raw-table columns)."""
    return events.withColumn("is_legal_delivery", legal_delivery()).withColumn(
        "is_wicket", wicket_flag()
    )


def is_json_object(value: str | Column = "value") -> Column:
    """True when the bytes are valid UTF-8 text holding one JSON object."""
    v = F.col(value) if isinstance(value, str) else value
    text = v.cast("string")
    single = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(F.is_valid_utf8(text) & single & F.json_object_keys(text).isNotNull(), F.lit(False))
