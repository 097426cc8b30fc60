"""Landed events in which every delivery counts once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.formulas import legal_delivery, runs_per_over, zero_if_null
from crease.functions.schemas import EVENT_COLUMNS, LANDED_COLUMNS
from crease.sources.scratch import staged

COPY, UNDECODABLE = "copy", "undecodable"


def _undecodable():
    return F.coalesce(*[F.col(c).cast("string") for c in EVENT_COLUMNS]).isNull()


def sent_deliveries(events: DataFrame) -> DataFrame:
    """Each decodable delivery once: when it was first sent (``event_time``), how often
    (``sent``) and when last (``last_sent``, NULL for one sent once or with a missing time).
    Rows that agree in all else are one delivery."""
    again = (F.count("*") > 1) & (F.count("event_time") == F.count("*"))
    return (
        events.where(~_undecodable())
        .groupBy(*EVENT_COLUMNS)
        .agg(
            F.min("event_time").alias("event_time"),
            F.count("*").alias("sent"),
            F.when(again, F.max("event_time")).alias("last_sent"),
        )
    )


def set_aside(events: DataFrame, sent: DataFrame) -> DataFrame:
    """The rows that do not count, with their ``reason``.

    The copy of a delivery sent twice is its last sending. Only those sent more
    often are looked up in ``events``; they are written down first, so that Spark
    knows how few they are and leaves the events where they lie. Their rows are
    counted after that, so one sent very often is no single group.
    """
    twice = (F.col("sent") == 2) & F.col("last_sent").isNotNull()
    second = sent.where(twice).withColumn("event_time", F.col("last_sent")).select(*LANDED_COLUMNS)
    often = staged(
        sent.where((F.col("sent") > 1) & ~twice).select(
            *[F.col(c).alias(f"_{c}") for c in EVENT_COLUMNS], F.col("event_time").alias("_first")
        ),
        "sent-often",
    )
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in EVENT_COLUMNS]
    spare = F.col("rows") - F.when(F.col("event_time") == F.col("_first"), 1).otherwise(0)
    others = (
        events.where(~_undecodable())
        .join(often, same)
        .groupBy(*LANDED_COLUMNS, "_first")
        .agg(F.count("*").alias("rows"))
        .withColumn("spare", spare)
        .where("spare > 0")
        .select(*LANDED_COLUMNS, F.explode(F.sequence(F.lit(1), F.col("spare"))).alias("copy"))
    )
    return second.union(others.select(*LANDED_COLUMNS)).withColumn("reason", F.lit(COPY)).union(
        events.where(_undecodable()).select(*LANDED_COLUMNS, F.lit(UNDECODABLE).alias("reason"))
    )


def innings_inflation(sent: DataFrame) -> DataFrame:
    """Rows and runs of each innings as landed and as they count."""
    runs = zero_if_null("runs_total")
    return (
        sent.groupBy("match_id", "inning")
        .agg(
            F.sum("sent").alias("landed_rows"),
            F.count("*").alias("deliveries"),
            F.sum(F.col("sent") * runs).alias("landed_runs"),
            F.sum(runs).cast("bigint").alias("runs"),
            F.sum(legal_delivery()).cast("bigint").alias("legal_balls"),
        )
        .withColumn("run_rate", runs_per_over("runs", "legal_balls"))
    )
