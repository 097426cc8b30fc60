"""How likely a chasing side is to win, learnt from finished chases."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.operators.innings_sequences import LEAD_UP_FIELDS, counted_matches, innings_balls, is_legal, runs_of, wickets_of
from crease.operators.match_reports import ALL_OUT, FULL_INNINGS_BALLS

_FREE = 1e9  # a bound that no weight reaches
CHASE_FIELDS = (*LEAD_UP_FIELDS, "info.outcome.winner", "innings.team")


def chase_states(docs: DataFrame) -> DataFrame:
    """How the second innings stood after each of its overs, in matches with a winner."""
    zero = F.lit(0).cast("bigint")

    def total(balls: Column, value) -> Column:
        return F.aggregate(balls, zero, lambda n, d: n + value(d))

    first, second = F.get("innings", F.lit(0)), F.get("innings", F.lit(1))
    overs = F.transform(
        F.filter(second["overs"], lambda o: F.size(F.coalesce(o["deliveries"], F.array())) > 0),
        lambda o: F.struct(
            total(o["deliveries"], runs_of).alias("runs"),
            total(o["deliveries"], lambda d: is_legal(d).cast("int")).alias("balls"),
            total(o["deliveries"], wickets_of).alias("wickets"),
        ),
    )
    chases = (
        counted_matches(docs)
        .where("info.outcome.winner is not null")
        .select(
            "file_name",
            F.size(innings_balls(first)).alias("first_balls"),
            total(innings_balls(first), runs_of).alias("target"),
            F.coalesce(F.col("info.outcome.winner") == second["team"], F.lit(False)).alias("chasers_won"),
            overs.alias("overs"),
        )
        .where("first_balls > 0")
        .select("*", F.explode(F.sequence(F.lit(0), F.size("overs"))).alias("over_no"))
        .where("over_no > 0")
    )

    def so_far(field: str) -> Column:
        return F.aggregate(F.slice("overs", F.lit(1), F.col("over_no")), zero, lambda n, o: n + o[field])

    return chases.select(
        "file_name",
        "over_no",
        F.greatest(F.col("target") + 1 - so_far("runs"), zero).alias("runs_needed"),
        F.greatest(FULL_INNINGS_BALLS - so_far("balls"), zero).alias("balls_left"),
        so_far("wickets").alias("wickets_lost"),
        "chasers_won",
    )


def with_win_chance(states: DataFrame) -> DataFrame:
    """Adds ``win_chance``, fitted to all ``states`` by logistic regression.

    The runs needed enter as rates per ball and per wicket in hand, whose weights
    may not be positive, so that needing more runs never helps. Who needs no
    runs has won; who has no balls or wickets left has lost.
    """
    runs, balls = F.col("runs_needed").cast("double"), F.col("balls_left").cast("double")
    in_hand = F.greatest(F.lit(float(ALL_OUT)) - F.col("wickets_lost"), F.lit(0.0))
    rates = {"per_ball": runs / (balls + 6), "per_root": runs / F.sqrt(balls + 6), "per_wicket": runs / (in_hand + 1)}
    state = {"balls": balls, "in_hand": in_hand, "both": F.sqrt(balls * in_hand)}
    names = [*rates, *state]
    features = VectorAssembler(inputCols=names, outputCol="features")
    open_chase = (F.col("runs_needed") > 0) & (F.col("balls_left") > 0) & (F.col("wickets_lost") < ALL_OUT)
    settled = F.when(F.col("runs_needed") == 0, 1.0).otherwise(0.0)
    table = features.transform(states.select("*", *(value.alias(name) for name, value in (rates | state).items())))
    known = table.where(open_chase).select("features", F.col("chasers_won").cast("double").alias("label"))
    counts = known.agg(F.count("*"), F.sum("label")).first()
    columns = states.columns
    if not counts[0] or counts[1] in (0, counts[0]):  # nothing to tell apart
        chance = F.lit(counts[1] / counts[0] if counts[0] else 0.5)
        return states.withColumn("win_chance", F.when(open_chase, chance).otherwise(settled))
    most = [0.0] * len(rates) + [_FREE] * len(state)
    model = LogisticRegression(
        regParam=1e-4, maxIter=100, upperBoundsOnCoefficients=Matrices.dense(1, len(names), most)
    ).fit(known)
    chance = vector_to_array("probability")[1]
    return model.transform(table).select(*columns, F.when(open_chase, chance).otherwise(settled).alias("win_chance"))
