"""Outliers over several measures at once."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.formulas import legal_delivery, zero_if_null

MEASURES = ("legal_balls", "runs_conceded", "dots", "boundaries", "illegal_balls")
MIN_LEGAL_BALLS = 6


def bowling_measures(events: DataFrame, min_legal: int = MIN_LEGAL_BALLS) -> DataFrame:
    """Five counts per bowler and match with at least ``min_legal`` legal balls."""
    legal = legal_delivery() == 1
    return (
        events.where(F.col("bowler").isNotNull())
        .groupBy(F.col("bowler").alias("player_name"), "match_id")
        .agg(
            F.count_if(legal).alias("legal_balls"),
            F.sum(zero_if_null("runs_total")).cast("bigint").alias("runs_conceded"),
            F.count_if(legal & (zero_if_null("runs_total") == 0)).alias("dots"),
            F.count_if(F.col("runs_batter").isin(4, 6)).alias("boundaries"),
            F.count_if(~legal).alias("illegal_balls"),
        )
        .where(F.col("legal_balls") >= min_legal)
    )


def _inverse(matrix: list[list[Fraction]]) -> list[list[Fraction]] | None:
    """Exact inverse of a small matrix, None if it has none."""
    size = len(matrix)
    rows = [row + [Fraction(i == j) for j in range(size)] for i, row in enumerate(matrix)]
    for i in range(size):
        pivot = next((r for r in range(i, size) if rows[r][i]), None)
        if pivot is None:
            return None
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [value / rows[i][i] for value in rows[i]]
        for r in range(size):
            if r != i and rows[r][i]:
                rows[r] = [a - rows[r][i] * b for a, b in zip(rows[r], rows[i])]
    return [row[size:] for row in rows]


def with_distance(df: DataFrame, measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """Adds ``distance``: how far a row's whole-number ``measures`` lie from their means,
    in terms of their sample covariance (Mahalanobis distance).

    Measures that move together count once. Spark reduces the rows to one row of
    exact sums, from which the small matrix is inverted exactly, so dependent
    measures are told from nearly dependent ones. The distance is NULL if the
    covariance has no inverse.
    """
    pairs = [(a, b) for i, a in enumerate(measures) for b in measures[i:]]
    exact = "decimal(38,0)"
    sums = df.agg(
        F.count("*"),
        *(F.sum(F.col(a).cast("decimal(19,0)")).cast(exact) for a in measures),
        *(F.sum(F.col(a).cast("decimal(14,0)") * F.col(b).cast("decimal(14,0)")).cast(exact) for a, b in pairs),
    ).first()
    n, inverse = sums[0], None
    if n > 1:
        total = dict(zip(measures, map(Fraction, sums[1:])))
        product = dict(zip(pairs, map(Fraction, sums[1 + len(measures) :])))
        covariance = {(a, b): (value - total[a] * total[b] / n) / (n - 1) for (a, b), value in product.items()}
        inverse = _inverse([[covariance.get((a, b), covariance.get((b, a))) for b in measures] for a in measures])
    if inverse is None:
        return df.withColumn("distance", F.lit(None).cast("double"))
    off = {name: F.col(name) - F.lit(float(total[name] / n)) for name in measures}
    square = sum(
        (F.lit(float(inverse[i][j])) * off[a] * off[b] for i, a in enumerate(measures) for j, b in enumerate(measures)), F.lit(0.0)
    )
    return df.withColumn("distance", F.sqrt(F.greatest(square, F.lit(0.0))))
