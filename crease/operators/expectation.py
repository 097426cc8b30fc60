"""Runs a batter's deliveries usually bring, and performances far from that."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.formulas import DEATH_OVERS, MIDDLE_OVERS, POWERPLAY, is_outlier, match_phase, zero_if_null

PHASES = (POWERPLAY, MIDDLE_OVERS, DEATH_OVERS)


def performances(events: DataFrame) -> DataFrame:
    """Per batter and match: runs, and deliveries in each phase as ``balls_0`` to
    ``balls_2``."""
    phase = match_phase("over")
    return (
        events.where(F.col("batsman").isNotNull())
        .groupBy(F.col("batsman").alias("player_name"), "match_id")
        .agg(
            F.sum(zero_if_null("runs_batter")).cast("bigint").alias("runs"),
            *[F.count_if(phase == name).alias(f"balls_{i}") for i, name in enumerate(PHASES)],
        )
    )


def linear_fit(df: DataFrame, target: str, features: list[str]) -> tuple[list[float], float | None]:
    """Ordinary least squares of ``target`` on a constant and ``features``.

    Returns the coefficients, constant first, and the sample standard deviation
    of the residuals (None below two rows, 0 for an exact fit). Spark reduces the
    rows to one row of means and covariances, from which the small system is
    solved here; features that depend on each other are no obstacle.
    """
    names = [*features, target]
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    row = df.agg(
        F.count(F.lit(1)), *[F.avg(c) for c in names], *[F.covar_pop(F.col(a), F.col(b)) for a, b in pairs]
    ).first()
    n, k = row[0], len(features)
    if not n:
        return [0.0] * (k + 1), None
    means = np.array(row[1 : k + 2], float)
    covariance = np.zeros((k + 1, k + 1))
    for (a, b), value in zip(pairs, row[k + 2 :]):
        i, j = names.index(a), names.index(b)
        covariance[i, j] = covariance[j, i] = value
    slopes = np.linalg.pinv(covariance[:k, :k], rcond=1e-12, hermitian=True) @ covariance[:k, k]
    total = covariance[k, k]
    left = total - slopes @ covariance[:k, k]
    spread = float(np.sqrt(left * n / (n - 1))) if n > 1 and left > 1e-12 * total else 0.0
    return [float(means[k] - slopes @ means[:k]), *map(float, slopes)], spread if n > 1 else None


def contextual_alerts(events: DataFrame) -> DataFrame:
    """Every batter's runs in every match beside the runs that as many deliveries
    in the same phases usually bring, with the z-score of the difference."""
    batters = performances(events)
    features = [f"balls_{i}" for i in range(len(PHASES))]
    (constant, *slopes), spread = linear_fit(batters, "runs", features)
    expected = sum((F.col(c) * F.lit(b) for c, b in zip(features, slopes)), F.lit(constant))
    z = (F.col("runs") - F.col("expected_runs")) / F.lit(spread) if spread else F.lit(None).cast("double")
    return (
        batters.withColumn("expected_runs", expected)
        .withColumn("z_score", z)
        .select(
            "player_name", "match_id", "runs", "expected_runs", "z_score",
            is_outlier(F.round("z_score", 2)).alias("is_anomaly"),
        )
    )
