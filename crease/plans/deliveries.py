"""Per-delivery and per-match reports over landed events.

Each function takes a session and a table folder (holding ``ball_events``) and
returns a lazy DataFrame. The conformed layer is a projection, so building it
on the fly costs nothing: Catalyst folds it into the scan and prunes every
column the report does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions.schemas import SILVER_COLUMNS
from crease.operators import conform, ranking, scoring
from crease.sources import tables

TOP_N = 5
MIN_BALLS_FACED = 10
MIN_LEADERBOARD_LEGAL_BALLS = 12


def silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The conformed per-delivery layer of the landed events."""
    return conform.to_silver(tables.ball_events(spark, tables_dir))


def silver_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed events conformed: one row per event with legality, wicket flag
    and match phase; nothing removed or merged."""
    return silver(spark, tables_dir).select(*SILVER_COLUMNS)


def batting_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batter and match: runs, balls faced and strike rate."""
    return scoring.batting_stats(silver(spark, tables_dir))


def bowling_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bowler and match: runs conceded, legal balls, overs and economy."""
    return scoring.bowling_stats(silver(spark, tables_dir))


def phase_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per match, batting team and phase: runs, legal balls, wickets, run rate."""
    return scoring.phase_summary(silver(spark, tables_dir))


def phase_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries per match phase, illegal ones included."""
    return scoring.phase_distribution(silver(spark, tables_dir))


def phase_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` phase-summary rows by batting team, phase name, match."""
    return (
        scoring.phase_summary(silver(spark, tables_dir))
        .orderBy(
            F.col("batting_team").asc_nulls_first(),
            F.col("match_phase").asc_nulls_first(),
            F.col("match_id").asc_nulls_first(),
        )
        .limit(n)
    )


def innings_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Innings scoreboard: runs, legal balls, overs and run rate per match and
    batting team."""
    return scoring.innings_totals(silver(spark, tables_dir))


def over_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per innings and over: deliveries, legal balls, runs, extras, wides and
    no-balls."""
    return scoring.over_summary(tables.ball_events(spark, tables_dir))


def leading_batters(batters: DataFrame, n: int = TOP_N, min_balls: int = MIN_BALLS_FACED) -> DataFrame:
    """Per match, the ``n`` best strike rates among batters with at least
    ``min_balls`` balls faced, ties kept, without the rank column."""
    q = batters.where(F.col("balls_faced") >= min_balls)
    return ranking.top_n_per_group(q, ["match_id"], "strike_rate", n, ascending=False).drop("rank")


def leading_bowlers(
    bowlers: DataFrame, n: int = TOP_N, min_legal: int = MIN_LEADERBOARD_LEGAL_BALLS
) -> DataFrame:
    """Per match, the ``n`` lowest economies among bowlers with at least
    ``min_legal`` legal balls (2.0 overs), ties kept, without the rank column."""
    q = bowlers.where(F.col("legal_balls_bowled") >= min_legal)
    return ranking.top_n_per_group(q, ["match_id"], "economy_rate", n, ascending=True).drop("rank")


def top_batters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per match, the five fastest scorers with 10+ balls faced, ties kept."""
    return leading_batters(batting_stats(spark, tables_dir))


def top_bowlers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per match, the five most economical bowlers with 2+ overs, ties kept."""
    return leading_bowlers(bowling_stats(spark, tables_dir))
