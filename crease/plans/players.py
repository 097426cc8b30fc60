"""Player, team and phase reports across all matches, plus innings progress,
scorecards and sketch-based estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions.formulas import DEATH_OVERS, match_phase
from crease.operators import estimates, multivariate, progression, ranking, ratings, scoring
from crease.plans.deliveries import batting_stats
from crease.sources import tables


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.ball_events(spark, tables_dir)


def batter_vs_bowler(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Head-to-head of each batter against each bowler: balls, runs, dots,
    strike rate."""
    return scoring.batter_vs_bowler(_events(spark, tables_dir))


def extras_conceded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wides and no-balls per bowler and match, counted and in runs."""
    return scoring.extras_conceded(_events(spark, tables_dir))


def boundary_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fours and sixes per batter and match."""
    return scoring.boundary_counts(_events(spark, tables_dir))


def dot_ball_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of legal balls without a run, per bowler and match."""
    return scoring.dot_ball_rates(_events(spark, tables_dir))


def career_batting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batting totals per player across all matches."""
    return scoring.career_batting(_events(spark, tables_dir))


def career_bowling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bowling totals per player across all matches."""
    return scoring.career_bowling(_events(spark, tables_dir))


def overall_top_batters(
    spark: SparkSession, tables_dir: str, n: int = 10, min_balls: int = 100
) -> DataFrame:
    """The ``n`` best strike rates across all matches among batters with
    ``min_balls``+ balls, ties kept, with their rank."""
    totals = scoring.player_batting_totals(_events(spark, tables_dir)).where(
        F.col("balls") >= min_balls
    )
    return ranking.top_n(totals, "strike_rate", n, ascending=False).select(
        "player_name", "runs", "balls", "strike_rate", "rank"
    )


def overall_top_bowlers(
    spark: SparkSession, tables_dir: str, n: int = 10, min_legal: int = 120
) -> DataFrame:
    """The ``n`` lowest economies across all matches among bowlers with
    ``min_legal``+ legal balls, ties kept, with their rank."""
    totals = scoring.player_bowling_totals(_events(spark, tables_dir)).where(
        F.col("legal_balls") >= min_legal
    )
    return ranking.top_n(totals, "economy", n, ascending=True).select(
        "player_name", "runs_conceded", "legal_balls", "economy", "rank"
    )


def death_over_specialists(
    spark: SparkSession, tables_dir: str, n: int = 5, min_legal: int = 60
) -> DataFrame:
    """The ``n`` lowest death-over economies among bowlers with ``min_legal``+
    legal death-over balls, ties kept, with their rank."""
    death = _events(spark, tables_dir).where(match_phase("over") == DEATH_OVERS)
    totals = scoring.player_bowling_totals(death).where(F.col("legal_balls") >= min_legal)
    return ranking.top_n(totals, "economy", n, ascending=True).select(
        "player_name", "runs_conceded", "legal_balls", "economy", "rank"
    )


def partnerships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs, legal balls and run rate of every batting pair in every innings."""
    return scoring.partnerships(_events(spark, tables_dir))


def scoring_shots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each batter's balls broken down by runs off the bat, with boundary share."""
    return scoring.scoring_shots(_events(spark, tables_dir))


def team_phase_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run rate of each batting team in each phase across its matches."""
    return scoring.team_phase_rates(_events(spark, tables_dir))


def bowler_phase_economy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Economy of each bowler in each phase across all matches."""
    return scoring.bowler_phase_economy(_events(spark, tables_dir))


def batter_phase_strike_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strike rate of each batter in each phase across all matches."""
    return scoring.batter_phase_strike_rate(_events(spark, tables_dir))


def innings_progression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Over-by-over runs and cumulative runs, legal balls and run rate."""
    return progression.innings_progression(_events(spark, tables_dir))


def bowling_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bowler's spells in every innings with runs, legal balls, economy."""
    return progression.bowling_spells(_events(spark, tables_dir))


def match_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested per-match scorecard, one array element per innings."""
    return progression.match_scorecard(_events(spark, tables_dir))


def distinct_players_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct batters and opposing bowlers per batting team."""
    return estimates.distinct_players(_events(spark, tables_dir))


def strike_rate_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles and upper percentiles of per-match strike rates."""
    return estimates.quantiles(batting_stats(spark, tables_dir), "strike_rate")


def opponent_adjusted_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs per 100 balls of batters and bowlers against an average opponent."""
    return ratings.opponent_adjusted_ratings(_events(spark, tables_dir))


def unusual_bowling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How unusual each bowler's match was over several measures at once."""
    return multivariate.with_distance(multivariate.bowling_measures(_events(spark, tables_dir)))
