"""Scoring aggregations: per-match gold tables and player, team and phase totals.

Every operator is a single ``groupBy().agg()`` (or two stacked ones, where a
distinct count is needed), so Spark runs a partial aggregation on each input
partition before the shuffle: a hot key -- one team batting in a large share of
all rows, say -- is reduced map-side to one row per task and never reaches one
reducer whole.

The gold operators (``batting_stats``, ``bowling_stats``, ``phase_summary``,
``innings_totals``, ``phase_distribution``) read the conformed silver layer;
the rest read landed events with their raw column names. NULL group keys form
their own group everywhere, and text keys compare exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions.formulas import (
    legal_delivery,
    match_phase,
    overs_notation,
    percentage,
    runs_per_over,
    strike_rate,
    zero_if_null,
)


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _legal_sum() -> Column:
    return F.sum(legal_delivery()).cast("bigint")


def _runs(c: str) -> Column:
    return F.sum(zero_if_null(c)).cast("bigint")


# --- gold tables over the silver layer ------------------------------------


def batting_stats(silver: DataFrame) -> DataFrame:
    """Per striker and match: runs, balls faced (every delivery, wides
    included) and strike rate. Deliveries with no striker are left out."""
    return (
        silver.where(F.col("striker").isNotNull())
        .groupBy(F.col("striker").alias("player_name"), "match_id")
        .agg(
            F.sum("batter_runs").cast("bigint").alias("total_runs"),
            F.count(F.lit(1)).alias("balls_faced"),
        )
        .withColumn("strike_rate", strike_rate("total_runs", "balls_faced"))
    )


def bowling_stats(silver: DataFrame) -> DataFrame:
    """Per bowler and match: runs conceded (the delivery total, so byes and
    leg-byes count), legal balls, overs notation and economy. Bowlers with no
    legal ball are dropped."""
    return (
        silver.groupBy(F.col("bowler").alias("player_name"), "match_id")
        .agg(
            F.sum("total_runs").cast("bigint").alias("runs_conceded"),
            F.sum("is_legal_delivery").cast("bigint").alias("legal_balls_bowled"),
        )
        .where(F.col("legal_balls_bowled") > 0)
        .select(
            "player_name",
            "match_id",
            "runs_conceded",
            "legal_balls_bowled",
            overs_notation("legal_balls_bowled").alias("overs_bowled"),
            runs_per_over("runs_conceded", "legal_balls_bowled").alias("economy_rate"),
        )
    )


def phase_summary(silver: DataFrame) -> DataFrame:
    """Per match, batting team and phase: runs, legal balls, wickets and run
    rate. Groups without a legal ball are kept with a NULL run rate."""
    return (
        silver.groupBy("match_id", "batting_team", "match_phase")
        .agg(
            F.sum("total_runs").cast("bigint").alias("phase_runs"),
            F.sum("is_legal_delivery").cast("bigint").alias("phase_legal_balls"),
            F.sum("is_wicket").cast("bigint").alias("phase_wickets_lost"),
        )
        .withColumn("phase_run_rate", runs_per_over("phase_runs", "phase_legal_balls"))
    )


def phase_distribution(silver: DataFrame) -> DataFrame:
    """Deliveries per phase, illegal ones included."""
    return silver.groupBy("match_phase").agg(F.count(F.lit(1)).alias("count"))


def innings_totals(silver: DataFrame) -> DataFrame:
    """Innings scoreboard per match and batting team: runs, legal balls, overs
    and run rate. A team batting twice in a match (super over) is one group."""
    return (
        silver.groupBy("match_id", "inning")
        .agg(
            F.sum("total_runs").cast("bigint").alias("total_runs"),
            F.sum("is_legal_delivery").cast("bigint").alias("legal_balls"),
        )
        .where(F.col("legal_balls") > 0)
        .select(
            "match_id",
            "inning",
            "total_runs",
            "legal_balls",
            overs_notation("legal_balls").alias("overs"),
            runs_per_over("total_runs", "legal_balls").alias("run_rate"),
        )
    )


# Grouping of each gold table over the silver layer.
GOLD_GROUPS = {
    "batters": ("striker", "match_id"),
    "bowlers": ("bowler", "match_id"),
    "phases": ("match_id", "batting_team", "match_phase"),
}
_GOLD_KEYS = ("striker", "bowler", "match_id", "batting_team", "match_phase")


def _set_id(group: tuple[str, ...]) -> int:
    """``grouping_id()`` of a grouping set: one bit per key it leaves out."""
    n = len(_GOLD_KEYS)
    return sum(1 << (n - 1 - i) for i, k in enumerate(_GOLD_KEYS) if k not in group)


def gold_aggregates(silver: DataFrame) -> DataFrame:
    """All three gold groupings from one scan and one shuffle.

    A ``GROUPING SETS`` aggregate computes every measure for the batter,
    bowler and phase groupings at once; ``_set`` tells the groupings apart,
    so a NULL key of one grouping is never confused with a key another
    grouping leaves out. Split the result with :func:`split_gold`.
    """
    return silver.groupingSets([list(g) for g in GOLD_GROUPS.values()], *_GOLD_KEYS).agg(
        F.grouping_id().alias("_set"),
        F.sum("batter_runs").cast("bigint").alias("_bat_runs"),
        F.count(F.lit(1)).alias("_rows"),
        F.sum("total_runs").cast("bigint").alias("_runs"),
        F.sum("is_legal_delivery").cast("bigint").alias("_legal"),
        F.sum("is_wicket").cast("bigint").alias("_wickets"),
    )


def split_gold(combined: DataFrame) -> dict[str, DataFrame]:
    """The batter, bowler and phase tables of :func:`gold_aggregates`, equal
    to :func:`batting_stats`, :func:`bowling_stats` and :func:`phase_summary`."""

    def part(name: str) -> DataFrame:
        return combined.where(F.col("_set") == _set_id(GOLD_GROUPS[name]))

    batters = part("batters").where(F.col("striker").isNotNull()).select(
        F.col("striker").alias("player_name"),
        "match_id",
        F.col("_bat_runs").alias("total_runs"),
        F.col("_rows").alias("balls_faced"),
        strike_rate("_bat_runs", "_rows").alias("strike_rate"),
    )
    bowlers = part("bowlers").where(F.col("_legal") > 0).select(
        F.col("bowler").alias("player_name"),
        "match_id",
        F.col("_runs").alias("runs_conceded"),
        F.col("_legal").alias("legal_balls_bowled"),
        overs_notation("_legal").alias("overs_bowled"),
        runs_per_over("_runs", "_legal").alias("economy_rate"),
    )
    phases = part("phases").select(
        "match_id",
        "batting_team",
        "match_phase",
        F.col("_runs").alias("phase_runs"),
        F.col("_legal").alias("phase_legal_balls"),
        F.col("_wickets").alias("phase_wickets_lost"),
        runs_per_over("_runs", "_legal").alias("phase_run_rate"),
    )
    return {"batters": batters, "bowlers": bowlers, "phases": phases}


# --- breakdowns over landed events ----------------------------------------


def over_summary(events: DataFrame) -> DataFrame:
    """Per innings and over: deliveries, legal balls, runs, extras, and the
    number of wides and no-balls."""
    return events.groupBy("match_id", "inning", "over").agg(
        F.count(F.lit(1)).alias("deliveries"),
        _legal_sum().alias("legal_balls"),
        _runs("runs_total").alias("runs"),
        _runs("runs_extras").alias("extras"),
        _count_if(F.col("extras_wides") > 0).alias("wides"),
        _count_if(F.col("extras_no_balls") > 0).alias("no_balls"),
    )


def batter_vs_bowler(events: DataFrame) -> DataFrame:
    """Head-to-head per batter and bowler across all matches: balls, runs,
    dot balls (no run off the bat) and strike rate."""
    return (
        events.where(F.col("batsman").isNotNull() & F.col("bowler").isNotNull())
        .groupBy("batsman", "bowler")
        .agg(
            F.count(F.lit(1)).alias("balls"),
            _runs("runs_batter").alias("runs"),
            _count_if(F.col("runs_batter") == 0).alias("dots"),
        )
        .withColumn("strike_rate", strike_rate("runs", "balls"))
    )


def extras_conceded(events: DataFrame) -> DataFrame:
    """Wides and no-balls given away per bowler and match, as counts and runs."""
    return (
        events.where(F.col("bowler").isNotNull())
        .groupBy("bowler", "match_id")
        .agg(
            _count_if(F.col("extras_wides") > 0).alias("wides"),
            _count_if(F.col("extras_no_balls") > 0).alias("no_balls"),
            _runs("extras_wides").alias("wide_runs"),
            _runs("extras_no_balls").alias("no_ball_runs"),
        )
    )


def boundary_counts(events: DataFrame) -> DataFrame:
    """Fours and sixes per batter and match, and the runs they brought."""
    return (
        events.where(F.col("batsman").isNotNull())
        .groupBy("batsman", "match_id")
        .agg(
            _count_if(F.col("runs_batter") == 4).alias("fours"),
            _count_if(F.col("runs_batter") == 6).alias("sixes"),
        )
        .withColumn("boundary_runs", F.col("fours") * 4 + F.col("sixes") * 6)
    )


def dot_ball_rates(events: DataFrame) -> DataFrame:
    """Share of a bowler's legal balls in a match that conceded no run."""
    legal = legal_delivery() == 1
    return (
        events.groupBy("bowler", "match_id")
        .agg(
            _legal_sum().alias("legal_balls"),
            _count_if(legal & (zero_if_null("runs_total") == 0)).alias("dot_balls"),
        )
        .where(F.col("legal_balls") > 0)
        .withColumn("dot_pct", percentage("dot_balls", "legal_balls"))
    )


def career_batting(events: DataFrame) -> DataFrame:
    """Per batter across all matches: matches played, runs, balls, strike rate.

    Aggregates per (batter, match) first and then per batter, which counts
    distinct matches without the row duplication of a distinct aggregate.
    """
    per_match = (
        events.where(F.col("batsman").isNotNull())
        .groupBy("batsman", "match_id")
        .agg(_runs("runs_batter").alias("runs"), F.count(F.lit(1)).alias("balls"))
    )
    return (
        per_match.groupBy(F.col("batsman").alias("player_name"))
        .agg(
            F.count("match_id").alias("matches"),
            F.sum("runs").cast("bigint").alias("runs"),
            F.sum("balls").cast("bigint").alias("balls"),
        )
        .withColumn("strike_rate", strike_rate("runs", "balls"))
    )


def career_bowling(events: DataFrame) -> DataFrame:
    """Per bowler across all matches: matches, runs conceded, legal balls,
    overs notation and economy; bowlers without a legal ball are dropped."""
    per_match = (
        events.where(F.col("bowler").isNotNull())
        .groupBy("bowler", "match_id")
        .agg(_runs("runs_total").alias("runs"), _legal_sum().alias("legal"))
    )
    return (
        per_match.groupBy(F.col("bowler").alias("player_name"))
        .agg(
            F.count("match_id").alias("matches"),
            F.sum("runs").cast("bigint").alias("runs_conceded"),
            F.sum("legal").cast("bigint").alias("legal_balls"),
        )
        .where(F.col("legal_balls") > 0)
        .select(
            "player_name",
            "matches",
            "runs_conceded",
            "legal_balls",
            overs_notation("legal_balls").alias("overs"),
            runs_per_over("runs_conceded", "legal_balls").alias("economy"),
        )
    )


def player_batting_totals(events: DataFrame) -> DataFrame:
    """Per batter across all matches: runs, balls and strike rate."""
    return (
        events.where(F.col("batsman").isNotNull())
        .groupBy(F.col("batsman").alias("player_name"))
        .agg(_runs("runs_batter").alias("runs"), F.count(F.lit(1)).alias("balls"))
        .withColumn("strike_rate", strike_rate("runs", "balls"))
    )


def player_bowling_totals(events: DataFrame) -> DataFrame:
    """Per bowler across all matches (or the rows given): runs conceded, legal
    balls and economy."""
    return (
        events.where(F.col("bowler").isNotNull())
        .groupBy(F.col("bowler").alias("player_name"))
        .agg(_runs("runs_total").alias("runs_conceded"), _legal_sum().alias("legal_balls"))
        .withColumn("economy", runs_per_over("runs_conceded", "legal_balls"))
    )


def team_phase_rates(events: DataFrame) -> DataFrame:
    """Per batting team and phase across all its matches: matches, runs, legal
    balls and run rate (NULL without a legal ball)."""
    per_match = (
        events.where(F.col("team").isNotNull())
        .groupBy("team", match_phase().alias("match_phase"), "match_id")
        .agg(_runs("runs_total").alias("runs"), _legal_sum().alias("legal"))
    )
    return (
        per_match.groupBy("team", "match_phase")
        .agg(
            F.count("match_id").alias("matches"),
            F.sum("runs").cast("bigint").alias("runs"),
            F.sum("legal").cast("bigint").alias("legal_balls"),
        )
        .withColumn("run_rate", runs_per_over("runs", "legal_balls"))
    )


def bowler_phase_economy(events: DataFrame) -> DataFrame:
    """Per bowler and phase across all matches: runs conceded, legal balls and
    economy; bowler-phases without a legal ball are dropped."""
    return (
        events.where(F.col("bowler").isNotNull())
        .groupBy("bowler", match_phase().alias("match_phase"))
        .agg(_runs("runs_total").alias("runs_conceded"), _legal_sum().alias("legal_balls"))
        .where(F.col("legal_balls") > 0)
        .withColumn("economy", runs_per_over("runs_conceded", "legal_balls"))
    )


def batter_phase_strike_rate(events: DataFrame) -> DataFrame:
    """Per batter and phase across all matches: runs, balls and strike rate."""
    return (
        events.where(F.col("batsman").isNotNull())
        .groupBy("batsman", match_phase().alias("match_phase"))
        .agg(_runs("runs_batter").alias("runs"), F.count(F.lit(1)).alias("balls"))
        .withColumn("strike_rate", strike_rate("runs", "balls"))
    )


def partnerships(events: DataFrame) -> DataFrame:
    """Per innings and pair of batters at the crease (unordered, ``batter_a``
    sorting first): deliveries, runs (delivery totals, extras included), legal
    balls and run rate. Deliveries missing either batter, or naming the same
    player twice, are left out."""
    a, b = F.col("batsman"), F.col("non_striker")
    return (
        events.where(a.isNotNull() & b.isNotNull() & (a != b))
        .groupBy(
            "match_id",
            "inning",
            F.least(a, b).alias("batter_a"),
            F.greatest(a, b).alias("batter_b"),
        )
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            _runs("runs_total").alias("runs"),
            _legal_sum().alias("legal_balls"),
        )
        .withColumn("run_rate", runs_per_over("runs", "legal_balls"))
    )


# Runs off the bat counted as separate scoring shots, with their column names.
SCORING_SHOTS = ((0, "dots"), (1, "ones"), (2, "twos"), (3, "threes"), (4, "fours"), (6, "sixes"))


def scoring_shots(events: DataFrame) -> DataFrame:
    """Per batter across all matches: balls faced, how many produced 0, 1, 2,
    3, 4 and 6 runs off the bat, and the share of balls hit for four or six."""
    shots = [_count_if(F.col("runs_batter") == v).alias(name) for v, name in SCORING_SHOTS]
    return (
        events.where(F.col("batsman").isNotNull())
        .groupBy(F.col("batsman").alias("player_name"))
        .agg(F.count(F.lit(1)).alias("balls"), *shots)
        .withColumn("boundary_pct", percentage(F.col("fours") + F.col("sixes"), "balls"))
    )
