"""Innings progression and nested match scorecards.

Both first aggregate to a small grain (one row per over, or per innings) with
partial aggregation, and only then order or nest: the running-total window
sees at most the overs of one innings, and a scorecard array holds one element
per innings of a match, however many rows the match has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.formulas import legal_delivery, overs_notation, runs_per_over, zero_if_null


def innings_progression(events: DataFrame) -> DataFrame:
    """Over-by-over progression of every innings: runs in the over, and
    cumulative runs, legal balls and run rate up to and including it.

    Rows missing match, innings or over are left out; a super over by the same
    team joins its innings.
    """
    per_over = (
        events.where(
            F.col("match_id").isNotNull() & F.col("inning").isNotNull() & F.col("over").isNotNull()
        )
        .groupBy("match_id", "inning", "over")
        .agg(
            F.sum(zero_if_null("runs_total")).cast("bigint").alias("over_runs"),
            F.sum(legal_delivery()).cast("bigint").alias("_legal"),
        )
    )
    so_far = (
        Window.partitionBy("match_id", "inning")
        .orderBy("over")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        per_over.withColumn("cum_runs", F.sum("over_runs").over(so_far))
        .withColumn("cum_legal", F.sum("_legal").over(so_far))
        .select(
            "match_id",
            "inning",
            "over",
            "over_runs",
            "cum_runs",
            "cum_legal",
            runs_per_over("cum_runs", "cum_legal").alias("run_rate_to_date"),
        )
    )


def match_scorecard(events: DataFrame) -> DataFrame:
    """One row per match (non-NULL id): delivery count and an array with one
    ``(inning, runs, legal_balls, overs, run_rate)`` element per named innings,
    ordered by innings name."""
    per_innings = (
        events.where(F.col("match_id").isNotNull())
        .groupBy("match_id", "inning")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.sum(zero_if_null("runs_total")).cast("bigint").alias("runs"),
            F.sum(legal_delivery()).cast("bigint").alias("legal_balls"),
        )
    )
    card = F.struct(
        F.col("inning").alias("inning"),
        F.col("runs").alias("runs"),
        F.col("legal_balls").alias("legal_balls"),
        overs_notation("legal_balls").alias("overs"),
        runs_per_over("runs", "legal_balls").alias("run_rate"),
    )
    return per_innings.groupBy("match_id").agg(
        F.sum("_rows").cast("bigint").alias("deliveries"),
        F.array_sort(F.collect_list(F.when(F.col("inning").isNotNull(), card))).alias("innings"),
    )


# A bowler's spell continues while consecutive overs they bowl in an innings
# are at most this many overs apart (bowling from one end, every other over).
SPELL_GAP = 2


def bowling_spells(events: DataFrame, max_gap: int = SPELL_GAP) -> DataFrame:
    """Spells of every bowler in every innings: runs of the bowler's overs
    with no gap larger than ``max_gap``, numbered from 1, with first and last
    over, overs bowled, runs conceded (delivery totals), legal balls and
    economy.

    The window runs over one row per (innings, bowler, over), so its
    partitions hold at most the overs of one innings whatever the row count.
    """
    per_over = (
        events.where(
            F.col("match_id").isNotNull()
            & F.col("inning").isNotNull()
            & F.col("bowler").isNotNull()
            & F.col("over").isNotNull()
        )
        .groupBy("match_id", "inning", "bowler", "over")
        .agg(
            F.sum(zero_if_null("runs_total")).cast("bigint").alias("_runs"),
            F.sum(legal_delivery()).cast("bigint").alias("_legal"),
        )
    )
    by_over = Window.partitionBy("match_id", "inning", "bowler").orderBy("over")
    gap = F.col("over") - F.lag("over").over(by_over)
    starts = per_over.withColumn(
        "_start", F.when(gap.isNull() | (gap > max_gap), F.lit(1)).otherwise(F.lit(0))
    )
    numbered = starts.withColumn(
        "spell", F.sum("_start").over(by_over.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    )
    return (
        numbered.groupBy("match_id", "inning", "bowler", "spell")
        .agg(
            F.min("over").alias("first_over"),
            F.max("over").alias("last_over"),
            F.count(F.lit(1)).alias("overs"),
            F.sum("_runs").cast("bigint").alias("runs_conceded"),
            F.sum("_legal").cast("bigint").alias("legal_balls"),
        )
        .withColumn("economy", runs_per_over("runs_conceded", "legal_balls"))
    )
