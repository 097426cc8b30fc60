"""Outlier reports: z-scores of rates against all rows, or within a group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions.formulas import Z_THRESHOLD, is_outlier
from crease.operators import expectation, outliers, scoring
from crease.plans.deliveries import MIN_BALLS_FACED, batting_stats, bowling_stats, silver
from crease.sources import tables

MEDIAN_THRESHOLD = 3.5  # the usual cut for scores by median absolute deviation


def rate_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, sample deviation and row count of per-match strike rates and of
    qualified (1+ over) economies."""
    return outliers.rate_moments(batting_stats(spark, tables_dir), bowling_stats(spark, tables_dir))


def batting_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-match strike rates 2.0+ standard deviations from the mean of all
    batter rows."""
    return outliers.batting_alerts(batting_stats(spark, tables_dir))


def bowling_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-match economies of 1+ over bowlers 2.0+ standard deviations from
    the mean of those rows."""
    return outliers.bowling_alerts(bowling_stats(spark, tables_dir))


def all_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batting and bowling alerts together in the eight-column export order."""
    return outliers.all_alerts(
        batting_alerts(spark, tables_dir), bowling_alerts(spark, tables_dir)
    )


def innings_rate_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Innings whose run rate is 2.0+ standard deviations from the mean over
    all innings."""
    innings = scoring.innings_totals(silver(spark, tables_dir))
    scored = outliers.score_global(innings, "run_rate", "rr_z_score")
    return scored.where(is_outlier("rr_z_score", Z_THRESHOLD)).select(
        "match_id", "inning", "run_rate", "rr_z_score"
    )


def batting_alerts_by_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batters whose strike rate stands out within their own match."""
    scored = outliers.score_within(
        batting_stats(spark, tables_dir), ["match_id"], "strike_rate", "sr_z_score"
    )
    return scored.where(is_outlier("sr_z_score", Z_THRESHOLD)).select(
        "player_name", "match_id", "strike_rate", "sr_z_score"
    )


def phase_rate_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Innings phases whose run rate is 2.0+ sample standard deviations from
    that phase's mean. There are three phases, so their moments are broadcast."""
    phases = (
        scoring.phase_summary(silver(spark, tables_dir))
        .where(F.col("phase_legal_balls") > 0)
        .select("match_id", "batting_team", "match_phase", F.col("phase_run_rate").alias("run_rate"))
    )
    scored = outliers.score_within(phases, ["match_phase"], "run_rate", "z_score", few_groups=True)
    return scored.where(is_outlier("z_score", Z_THRESHOLD)).select(
        "match_id", "batting_team", "match_phase", "run_rate", "z_score"
    )


def contextual_batting_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batting performances against what their deliveries in each phase usually
    bring, far ones flagged."""
    return expectation.contextual_alerts(tables.ball_events(spark, tables_dir))


def median_batting_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-match strike rates of at least ten balls, far from the median in median
    absolute deviations; extreme innings do not hide one another."""
    batters = batting_stats(spark, tables_dir).where(F.col("balls_faced") >= MIN_BALLS_FACED)
    scored = outliers.score_by_median(batters, "strike_rate", "median_z_score")
    return scored.where(is_outlier("median_z_score", MEDIAN_THRESHOLD)).select(
        "player_name", "match_id", "strike_rate", "median_z_score"
    )
