"""Totals that must agree across reports, and results that must not depend
on how the input is partitioned."""

from __future__ import annotations

from pyspark.sql import functions as F

from crease.operators import conform, scoring
from crease.sources import tables
from frames import diff, spark_rows


def _silver(spark, tables_dir):
    return conform.to_silver(tables.ball_events(spark, tables_dir))


def test_phases_and_bowlers_add_up_to_innings(spark, tables_dir):
    s = _silver(spark, tables_dir)
    innings = s.groupBy("match_id", F.col("batting_team").alias("team")).agg(
        F.sum("total_runs").alias("runs"), F.sum("is_legal_delivery").alias("legal")
    )
    phases = scoring.phase_summary(s).groupBy("match_id", F.col("batting_team").alias("team")).agg(
        F.sum("phase_runs").alias("runs"), F.sum("phase_legal_balls").alias("legal")
    )
    assert diff(spark_rows(innings), spark_rows(phases)) == ""
    legal_by_match = s.groupBy("match_id").agg(F.sum("is_legal_delivery").cast("bigint").alias("legal"))
    bowled_by_match = scoring.bowling_stats(s).groupBy("match_id").agg(
        F.sum("legal_balls_bowled").cast("bigint").alias("legal")
    )
    assert diff(spark_rows(legal_by_match.where("legal > 0")), spark_rows(bowled_by_match)) == ""


def test_distribution_counts_every_row(spark, tables_dir):
    s = _silver(spark, tables_dir)
    total = scoring.phase_distribution(s).agg(F.sum("count")).first()[0]
    assert total == tables.ball_events(spark, tables_dir).count()


def test_results_do_not_depend_on_partitioning(spark, tables_dir):
    ev = tables.ball_events(spark, tables_dir)
    base = spark_rows(scoring.batting_stats(conform.to_silver(ev)))
    for parts in (1, 5, 23):
        shuffled = ev.repartition(parts, F.rand(seed=parts))
        assert diff(spark_rows(scoring.batting_stats(conform.to_silver(shuffled))), base) == ""


def test_one_pass_gold_equals_separate_aggregates(spark, data_root):
    for folder in ("sf0.01", "odd"):
        s = _silver(spark, str(data_root / folder))
        split = scoring.split_gold(scoring.gold_aggregates(s))
        assert diff(spark_rows(split["batters"]), spark_rows(scoring.batting_stats(s))) == ""
        assert diff(spark_rows(split["bowlers"]), spark_rows(scoring.bowling_stats(s))) == ""
        assert diff(spark_rows(split["phases"]), spark_rows(scoring.phase_summary(s))) == ""
        assert split["batters"].columns == scoring.batting_stats(s).columns
        assert split["bowlers"].columns == scoring.bowling_stats(s).columns
        assert split["phases"].columns == scoring.phase_summary(s).columns
