"""Batter and bowler ratings that take the strength of opponents into account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.formulas import zero_if_null
from crease.sources.scratch import staged

PULL = 100  # deliveries at the average that every player is given
TOLERANCE = 1e-7  # of the mean runs per delivery


def meetings(events: DataFrame) -> DataFrame:
    """Deliveries and runs of every batter against every bowler."""
    return (
        events.where(F.col("batsman").isNotNull() & F.col("bowler").isNotNull())
        .groupBy(F.struct(F.lit("batter").alias("role"), F.col("batsman").alias("name")).alias("batter"),
                 F.struct(F.lit("bowler").alias("role"), F.col("bowler").alias("name")).alias("bowler"))
        .agg(F.count("*").alias("n"), F.sum(zero_if_null("runs_batter")).alias("runs"))
    )


def opponent_adjusted_ratings(events: DataFrame, pull: int = PULL, tolerance: float = TOLERANCE) -> DataFrame:
    """Runs per 100 balls of each batter and bowler against an average opponent.

    A player's effect e solves (n + pull) e + sum of the opponents' effects =
    runs - n mean, over the player's n deliveries. The system is symmetric and
    positive definite, so conjugate gradients solve it in few rounds, each one
    join of the batter-bowler pairs with the players. A round's table is written
    before the next, so plans stay short and a lost executor costs one round at
    most. Rounds end when no effect is off by more than ``tolerance`` times the mean.
    """
    pairs = staged(meetings(events), "meetings")
    total = pairs.agg(F.sum("n"), F.sum("runs")).first()
    if not total[0]:
        return _rated(pairs.select(F.col("batter").alias("player"), "n", F.lit(0.0).alias("x")), 0.0)
    mean = total[1] / total[0]
    sides = pairs.select("batter", "bowler", "n", "runs")
    links = sides.select(F.col("batter").alias("player"), F.col("bowler").alias("opponent"), "n", "runs").union(
        sides.select("bowler", "batter", "n", "runs")
    )
    weight = F.col("n") + F.lit(pull)
    state = staged(
        links.groupBy("player")
        .agg(F.sum("n").alias("n"), (F.sum("runs") - F.sum("n") * F.lit(mean)).alias("r"))
        .select("player", "n", F.lit(0.0).alias("x"), "r", (F.col("r") / weight).alias("p")),
        "ratings",
    )
    while True:
        # The matrix is at least `pull` in every direction, which bounds the error.
        size, left = state.agg(F.sum(F.col("r") * F.col("r") / weight), F.sum(F.col("r") * F.col("r"))).first()
        if left**0.5 <= tolerance * pull * max(mean, 1e-9):
            return _rated(state, mean)
        pushed = (
            links.join(state.select(F.col("player").alias("opponent"), F.col("p").alias("other")), "opponent")
            .groupBy("player")
            .agg(F.sum(F.col("n") * F.col("other")).alias("pushed"))
        )
        along = staged(
            state.join(pushed, "player").withColumn("pushed", F.col("pushed") + weight * F.col("p")), "ratings-step"
        )
        step = size / along.agg(F.sum(F.col("p") * F.col("pushed"))).first()[0]
        moved = along.select(
            "player", "n", "p", (F.col("x") + step * F.col("p")).alias("x"), (F.col("r") - step * F.col("pushed")).alias("r")
        )
        turn = moved.agg(F.sum(F.col("r") * F.col("r") / weight)).first()[0] / size
        state = staged(moved.select("player", "n", "x", "r", (F.col("r") / weight + turn * F.col("p")).alias("p")), "ratings")


def _rated(players: DataFrame, mean: float) -> DataFrame:
    return players.select(
        "player.role",
        F.col("player.name").alias("player_name"),
        F.col("n").alias("deliveries"),
        (100 * (F.lit(mean) + F.col("x"))).alias("adjusted_rate"),
    )
