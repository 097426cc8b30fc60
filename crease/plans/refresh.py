"""Batch refresh jobs: the layered tables, alerts and dashboard files.

The scheduled refresh runs, in order: conformed (silver) layer, gold tables,
alerts read from the written gold, then the four dashboard files. Later stages
read what earlier stages wrote, so lineage is cut at every table and a lost
executor only recomputes its own stage. Every
output is replaced in full, so running the refresh again gives the same
outputs.

Output folder layout under ``out``::

    silver/                 partitioned by match_id, batting_team
    gold/batters  gold/bowlers  gold/phases
    alerts/                 JSON lines
    dashboard/top_batters  dashboard/top_bowlers  dashboard/phases  dashboard/alerts
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql import functions as F

from crease.functions.schemas import (
    ALERT_SCHEMA,
    BATTER_SCHEMA,
    BOWLER_SCHEMA,
    BRONZE_SCHEMA,
    PHASE_SCHEMA,
    SILVER_SCHEMA,
)
from crease.functions.formulas import strike_rate
from crease.operators import conform, copies, outliers, scoring
from crease.plans.deliveries import leading_batters, leading_bowlers
from crease.sources import codec, scratch, sinks, tables
from crease.sources.sinks import read_json_lines, read_table, write_json_lines, write_table

SILVER_PARTITIONS = ("match_id", "batting_team")
BRONZE_PARTITIONS = ("match_id", "inning")
GOLD = {"batters": BATTER_SCHEMA, "bowlers": BOWLER_SCHEMA, "phases": PHASE_SCHEMA}


def row_counts(spark: SparkSession, frames: dict[str, DataFrame]) -> DataFrame:
    """``(output, rows)``: one row per named frame with its row count."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), "rows")
        for name, df in frames.items()
    ]
    return reduce(DataFrame.unionByName, parts)


# --- stages ---------------------------------------------------------------


def write_silver(
    events: DataFrame, path: str, partition_by: tuple[str, ...] = SILVER_PARTITIONS
) -> DataFrame:
    """Replace the silver table with the conformed ``events``; returns the
    table as read back.

    The default layout (one folder per match and batting team) suits
    per-match reads and partition upserts, but gives one folder per innings;
    for very large histories pass coarser silver columns (``batting_team``
    alone, ``match_phase``) or ``()`` for none.
    """
    write_table(conform.to_silver(events), path, partition_by)
    return read_table(events.sparkSession, path, SILVER_SCHEMA)


def write_gold(silver: DataFrame, gold_dir: str) -> dict[str, DataFrame]:
    """Replace the three gold tables built from ``silver``; returns them as
    read back.

    The three aggregates come from one grouping-sets pass over ``silver``,
    kept (memory, spilling to disk) while the three tables are written, so the
    input is scanned once instead of three times. A lost executor's share is
    recomputed from the input.
    """
    spark = silver.sparkSession
    combined = scoring.gold_aggregates(silver).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name, df in scoring.split_gold(combined).items():
            write_table(df, f"{gold_dir}/{name}")
    finally:
        combined.unpersist()
    return {name: read_table(spark, f"{gold_dir}/{name}", GOLD[name]) for name in GOLD}


def alerts_of(batters: DataFrame, bowlers: DataFrame) -> DataFrame:
    """Batting and qualified bowling alerts of the gold tables, export order."""
    return outliers.all_alerts(outliers.batting_alerts(batters), outliers.bowling_alerts(bowlers))


def write_alerts(batters: DataFrame, bowlers: DataFrame, path: str) -> DataFrame:
    """Score the gold tables and replace the alerts file (JSON lines); returns
    the alerts as read back with their declared schema."""
    write_json_lines(alerts_of(batters, bowlers), path)
    return read_json_lines(batters.sparkSession, path, ALERT_SCHEMA)


def write_dashboard(
    batters: DataFrame, bowlers: DataFrame, phases: DataFrame, alerts_path: str, out_dir: str
) -> dict[str, DataFrame]:
    """Replace the four dashboard files. Alerts are re-read from their file
    with the declared schema, so the export holds this run's alerts in the
    eight-column order even when there are none."""
    spark = batters.sparkSession
    files = {
        "top_batters": (leading_batters(batters), BATTER_SCHEMA),
        "top_bowlers": (leading_bowlers(bowlers), BOWLER_SCHEMA),
        "phases": (phases, PHASE_SCHEMA),
        "alerts": (read_json_lines(spark, alerts_path, ALERT_SCHEMA), ALERT_SCHEMA),
    }
    out = {}
    for name, (df, schema) in files.items():
        write_json_lines(df, f"{out_dir}/{name}")
        out[name] = read_json_lines(spark, f"{out_dir}/{name}", schema)
    return out


def refresh(
    events: DataFrame, out: str, silver_partitions: tuple[str, ...] = SILVER_PARTITIONS
) -> dict[str, DataFrame]:
    """The whole batch refresh from landed events; returns every output as
    read back, keyed by output name.

    Gold is aggregated, in one grouping-sets pass, from the silver table as
    written.
    """
    silver = write_silver(events, f"{out}/silver", silver_partitions)
    gold = write_gold(silver, f"{out}/gold")
    alerts = write_alerts(gold["batters"], gold["bowlers"], f"{out}/alerts")
    exports = write_dashboard(
        gold["batters"], gold["bowlers"], gold["phases"], f"{out}/alerts", f"{out}/dashboard"
    )
    return {
        "silver": silver,
        **gold,
        "alerts": alerts,
        **{f"export_{k}": v for k, v in exports.items()},
    }


def refresh_counted_once(events: DataFrame, out: str) -> DataFrame:
    """Rebuild silver and gold with every delivery counted once; returns how far
    copies had inflated each innings.

    ``out/deliveries`` keeps each delivery with the number of times it was sent,
    ``out/set_aside`` the other rows with their reason. Silver is partitioned by
    team only. All folders are replaced, so a rerun leaves them the same.
    """
    spark = events.sparkSession
    sent = copies.sent_deliveries(events)
    write_table(sent, f"{out}/deliveries")
    sent = read_table(spark, f"{out}/deliveries", sent.schema)
    write_table(copies.set_aside(events, sent), f"{out}/set_aside")
    write_gold(write_silver(sent, f"{out}/silver", ("batting_team",)), f"{out}/gold")
    return copies.innings_inflation(sent)


# --- jobs over a table folder ---------------------------------------------


def daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the scheduled refresh and report the rows of every output."""
    out = scratch.work_dir(spark, "daily-refresh")
    return row_counts(spark, refresh(tables.ball_events(spark, tables_dir), out))


def counted_once_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the layers without copies and report how far these inflated each innings."""
    return refresh_counted_once(tables.ball_events(spark, tables_dir), scratch.work_dir(spark, "counted-once"))


def silver_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the silver table in full; returns it as read back."""
    out = scratch.work_dir(spark, "silver")
    return write_silver(tables.ball_events(spark, tables_dir), out)


def silver_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the conformed layer partitioned by match and batting team and
    read it back unchanged."""
    return silver_refresh(spark, tables_dir)


def gold_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the three gold tables from the conformed events; report rows."""
    out = scratch.work_dir(spark, "gold")
    silver = conform.to_silver(tables.ball_events(spark, tables_dir))
    return row_counts(spark, write_gold(silver, out))


def gold_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the gold tables, read each back and report its rows."""
    return gold_refresh(spark, tables_dir)


def anomaly_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score strike rates and qualified economies and replace the alerts file;
    returns the alerts as read back."""
    out = scratch.work_dir(spark, "anomaly")
    silver = conform.to_silver(tables.ball_events(spark, tables_dir))
    return write_alerts(scoring.batting_stats(silver), scoring.bowling_stats(silver), out)


def alerts_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all alerts as JSON lines and read them back with the declared
    eight-column schema."""
    return anomaly_refresh(spark, tables_dir)


def dashboard_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute alerts, then write the four dashboard files; report rows per
    file. The gold aggregates come from one pass over the events."""
    out = scratch.work_dir(spark, "dashboard")
    silver = conform.to_silver(tables.ball_events(spark, tables_dir))
    combined = scoring.gold_aggregates(silver).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        gold = scoring.split_gold(combined)
        write_alerts(gold["batters"], gold["bowlers"], f"{out}/alerts")
        files = write_dashboard(
            gold["batters"], gold["bowlers"], gold["phases"], f"{out}/alerts", f"{out}/dashboard"
        )
    finally:
        combined.unpersist()
    return row_counts(spark, files)


def leaderboard_readback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the per-match top batters as JSON lines and read them back with
    an inferred schema (columns in alphabetical order). NULLs are written out, so
    a column without values is still there. An empty export infers
    no columns, so it reads back as the declared columns in that order."""
    out = scratch.work_dir(spark, "leaderboard")
    silver = conform.to_silver(tables.ball_events(spark, tables_dir))
    write_json_lines(leading_batters(scoring.batting_stats(silver)), out, nulls=True)
    back = read_json_lines(spark, out)
    if not back.columns:
        alphabetical = StructType(sorted(BATTER_SCHEMA.fields, key=lambda f: f.name))
        back = spark.createDataFrame([], alphabetical)
    return back


def phase_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert the phase table from Parquet to JSON lines unchanged and read
    it back."""
    out = scratch.work_dir(spark, "phase-export")
    silver = conform.to_silver(tables.ball_events(spark, tables_dir))
    write_table(scoring.phase_summary(silver), f"{out}/gold/phases")
    phases = read_table(spark, f"{out}/gold/phases", PHASE_SCHEMA)
    write_json_lines(phases, f"{out}/phases")
    return read_json_lines(spark, f"{out}/phases", PHASE_SCHEMA)


def backfill_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch-load landed events into the raw table with legality and wicket
    flags, appended partitioned by match and innings; returns it read back."""
    out = scratch.work_dir(spark, "bronze-backfill")
    bronze = conform.to_bronze(tables.ball_events(spark, tables_dir))
    writer = sinks.for_write(bronze, BRONZE_PARTITIONS).write.mode("append")
    with sinks.settings(spark, sinks.MANY_WRITERS):
        writer.options(**sinks.LOCAL_FILES).partitionBy(*BRONZE_PARTITIONS).parquet(out)
    return read_table(spark, out, BRONZE_SCHEMA)


# --- incremental refresh ----------------------------------------------------


def upsert_silver(new_events: DataFrame, silver_path: str) -> None:
    """Merge newly landed events into the silver table by replacing only the
    (match_id, batting_team) partitions they touch; all other partitions stay
    in place, untouched."""
    write_table(
        conform.to_silver(new_events), silver_path, SILVER_PARTITIONS, touched_partitions_only=True
    )


def silver_partition_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build silver from landed events, then merge the decoded feed into it by
    replacing the partitions the feed touches; returns the merged table.

    The table is listed and read once, after the merge."""
    path = f"{scratch.work_dir(spark, 'silver-upsert')}/silver"
    write_table(conform.to_silver(tables.ball_events(spark, tables_dir)), path, SILVER_PARTITIONS)
    upsert_silver(codec.decode_records(tables.feed_records(spark, tables_dir)), path)
    return read_table(spark, path, SILVER_SCHEMA)


def refresh_touched_batters(batters: DataFrame, new_silver: DataFrame) -> DataFrame:
    """Per-match batter totals after adding ``new_silver`` rows to ``batters``.

    Runs and balls add up, so only the new deliveries are aggregated; the
    existing rows of the matches they touch (a NULL match id included) are added
    to them, and every other row stays as it was.
    """
    new = scoring.batting_stats(new_silver)
    touched = new.select(F.col("match_id").alias("_m")).distinct()
    same_match = batters["match_id"].eqNullSafe(touched["_m"])
    fresh = (
        batters.join(touched, same_match, "left_semi")
        .unionByName(new)
        .groupBy("player_name", "match_id")
        .agg(F.sum("total_runs").alias("total_runs"), F.sum("balls_faced").alias("balls_faced"))
        .withColumn("strike_rate", strike_rate("total_runs", "balls_faced"))
    )
    return batters.join(touched, same_match, "left_anti").unionByName(fresh)


def gold_upsert_touched_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh per-match batter totals only for matches touched by the decoded
    feed; equals a full rebuild over landed events and feed together.

    The existing gold table is built from the landed events and written
    first; the merge then reads that table and the feed only.
    """
    work = scratch.work_dir(spark, "gold-upsert")
    silver = conform.to_silver(tables.ball_events(spark, tables_dir))
    write_table(scoring.batting_stats(silver), f"{work}/gold/batters")
    batters = read_table(spark, f"{work}/gold/batters", BATTER_SCHEMA)
    new = conform.to_silver(codec.decode_records(tables.feed_records(spark, tables_dir)))
    merged = refresh_touched_batters(batters, new)
    write_table(merged, f"{work}/gold/batters-merged")
    return read_table(spark, f"{work}/gold/batters-merged", BATTER_SCHEMA)
