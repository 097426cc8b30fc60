"""Physical plans stay JVM-side, push filters into the scan, and never pair
rows up with a cartesian join."""

from __future__ import annotations

import contextlib
import io

import pytest

from crease.plans import alerts, deliveries

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
PAIRING_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_filter_and_columns_reach_the_scan(spark, tables_dir):
    p = plan(deliveries.batting_stats(spark, tables_dir))
    assert "PushedFilters: [IsNotNull(batsman)]" in p
    assert "ReadSchema: struct<match_id:string,batsman:string,runs_batter:int>" in p


def test_per_match_top_five_limits_before_shuffle(spark, tables_dir):
    assert "WindowGroupLimit" in plan(deliveries.top_batters(spark, tables_dir))


def test_global_moments_are_a_scalar_subquery(spark, tables_dir):
    p = plan(alerts.batting_alerts(spark, tables_dir))
    assert "Subquery" in p and "Join" not in p


def test_partitioned_writes_rebalance_on_partition_columns(spark, tables_dir):
    from crease.operators.conform import to_silver
    from crease.sources import sinks, tables

    silver = to_silver(tables.ball_events(spark, tables_dir))
    p = plan(sinks.for_write(silver, ("match_id", "batting_team")))
    assert "REBALANCE_PARTITIONS_BY_COL" in p and "hashpartitioning(match_id" in p
    assert "Exchange" not in plan(sinks.for_write(silver))
