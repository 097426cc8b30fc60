"""The raw (bronze) and conformed (silver) per-delivery layers.

Both are pure projections: no row is removed, merged or reordered, so they
never shuffle and Catalyst fuses them into whatever reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.formulas import PHASE_BOUNDS, legal_delivery, match_phase, wicket_flag, zero_if_null
from crease.functions.schemas import BRONZE_COLUMNS, LANDED_COLUMNS


def to_bronze(events: DataFrame) -> DataFrame:
    """Landed events plus ``is_legal_delivery`` and ``is_wicket``.

    ``is_wicket`` is always 0: landed events carry no dismissal.
    """
    return events.select(
        *LANDED_COLUMNS,
        legal_delivery().alias("is_legal_delivery"),
        wicket_flag().alias("is_wicket"),
    ).select(*BRONZE_COLUMNS)


def to_silver(events: DataFrame, bounds: tuple[int, int] = PHASE_BOUNDS) -> DataFrame:
    """Conform landed (or raw) events into the per-delivery silver layer.

    ``batting_team`` = ``team``, ``striker`` = ``batsman``; NULL runs become 0;
    legality and phase are derived; the extras columns are dropped. Text is
    passed through untouched (no trimming or case folding) and ``match_id``
    stays text.
    """
    return events.select(
        F.col("match_id").cast("string").alias("match_id"),
        F.col("inning").cast("string").alias("inning"),
        F.col("team").cast("string").alias("batting_team"),
        F.col("over").cast("int").alias("over"),
        F.col("ball").cast("int").alias("ball"),
        F.col("event_time").cast("timestamp").alias("event_time"),
        F.col("batsman").alias("striker"),
        F.col("bowler"),
        F.col("non_striker"),
        zero_if_null("runs_total").cast("int").alias("total_runs"),
        zero_if_null("runs_batter").cast("int").alias("batter_runs"),
        legal_delivery().alias("is_legal_delivery"),
        wicket_flag().alias("is_wicket"),
        match_phase("over", bounds).alias("match_phase"),
    )
