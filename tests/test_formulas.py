"""Rate formulas against recorded values, and NULL/zero handling."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crease.functions import formulas as fx


def one(spark, expr, schema, row):
    return spark.createDataFrame([row], schema).select(expr.alias("v")).first()["v"]


@pytest.mark.parametrize(
    "runs,balls,rate",
    [(57, 23, 247.83), (34, 18, 188.89), (37, 20, 185.0), (52, 37, 140.54), (14, 10, 140.0)],
)
def test_strike_rate(spark, runs, balls, rate):
    assert one(spark, fx.strike_rate("r", "b"), "r bigint, b bigint", (runs, balls)) == rate


@pytest.mark.parametrize(
    "runs,legal,rate",
    [
        (13, 15, 5.2), (22, 24, 5.5), (17, 18, 5.67), (18, 18, 6.0), (27, 24, 6.75),
        (57, 24, 14.25), (105, 60, 10.5), (68, 36, 11.33), (20, 15, 8.0), (92, 60, 9.2),
        (35, 36, 5.83), (17, 80, 1.28),
    ],
)
def test_runs_per_over(spark, runs, legal, rate):
    # 17 off 80 is 1.275 exactly in decimal: half up gives 1.28
    assert one(spark, fx.runs_per_over("r", "l"), "r bigint, l bigint", (runs, legal)) == rate


@pytest.mark.parametrize("legal,overs", [(15, 2.3), (18, 3.0), (24, 4.0), (0, 0.0), (5, 0.5), (11, 1.5)])
def test_overs_notation(spark, legal, overs):
    assert one(spark, fx.overs_notation("n"), "n bigint", (legal,)) == overs


def test_rates_without_denominator_are_null(spark):
    assert one(spark, fx.runs_per_over("r", "l"), "r bigint, l bigint", (10, 0)) is None
    assert one(spark, fx.strike_rate("r", "b"), "r bigint, b bigint", (None, 4)) is None
    assert one(spark, fx.z_score("x", "m", "s"), "x double, m double, s double", (1.0, 1.0, 0.0)) is None


@pytest.mark.parametrize(
    "over,phase",
    [(5, "Powerplay"), (6, "Middle Overs"), (15, "Middle Overs"), (16, "Death Overs"), (None, "Death Overs"), (0, "Powerplay")],
)
def test_match_phase(spark, over, phase):
    assert one(spark, fx.match_phase("o"), "o int", (over,)) == phase


@pytest.mark.parametrize(
    "wides,no_balls,legal", [(0, 0, 1), (1, 0, 0), (0, 1, 0), (None, 0, 0), (0, None, 0)]
)
def test_legal_delivery_null_is_illegal(spark, wides, no_balls, legal):
    assert one(spark, fx.legal_delivery("w", "n"), "w int, n int", (wides, no_balls)) == legal


def test_outlier_test_uses_rounded_z(spark):
    df = spark.createDataFrame([(1.996,), (-2.0,), (1.99,), (None,)], "z double")
    got = [r[0] for r in df.select(fx.is_outlier(F.round("z", 2))).collect()]
    assert got == [True, True, False, False]
