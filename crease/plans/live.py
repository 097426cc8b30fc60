"""Live-feed jobs: the feed read as a stream, its running totals, and the
alerts and leaderboard derived from them.

The table folder's ``feed_records`` dataset stands in for the topic: a file
stream over it, restricted to that file name, delivers its records the way a
topic reader would. Each job drains what is available (``availableNow``) and
returns the resulting table; in production the same queries run with a
processing-time trigger on a Kafka source.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crease.functions.schemas import BRONZE_SCHEMA, EVENT_SCHEMA, RECORD_SCHEMA
from crease.functions.formulas import is_outlier, runs_per_over
from crease.operators import history, outliers, scoring
from crease.operators.match_reports import FULL_INNINGS_BALLS
from crease.plans.deliveries import leading_batters
from crease.plans.refresh import row_counts
from crease.sources import scratch, sinks, tables, transport
from crease.streaming import ingest, live
from crease.streaming.ingest import DRAIN


def feed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``feed_records`` dataset of a table folder as a record stream.

    A file stream needs a folder: a dataset written as a folder of part files
    is streamed directly, and a single-file dataset through its parent folder
    with a file-name filter.
    """
    path = tables.table_path(tables_dir, tables.FEED_RECORDS)
    files = tables.feed_records(spark, tables_dir).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{tables.FEED_RECORDS}.parquet"):
        return transport.read_folder_stream(
            spark, tables_dir, file_glob=f"{tables.FEED_RECORDS}.parquet"
        )
    return transport.read_folder_stream(spark, path)


def stream_ingest_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consume the feed as a stream, decode and flag each record, append to the
    raw table partitioned by match and innings; returns the table."""
    work = scratch.work_dir(spark, "stream-bronze")
    ingest.ingest_bronze(feed_stream(spark, tables_dir), f"{work}/bronze", f"{work}/checkpoint")
    return sinks.read_table(spark, f"{work}/bronze", BRONZE_SCHEMA)


def live_scoreboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the live consumer (raw table plus three running totals from one
    decoded stream) over the available feed; report rows per output.

    The totals read the feed: streaming the raw table instead would list its many
    small files once for each total."""
    work = scratch.work_dir(spark, "live-scoreboard")
    queries = live.start_live(
        feed_stream(spark, tables_dir),
        f"{work}/bronze",
        f"{work}/live",
        f"{work}/checkpoints",
        trigger=DRAIN,
    )
    live.drain(queries)
    return row_counts(
        spark,
        {
            "bronze": sinks.read_table(spark, f"{work}/bronze", BRONZE_SCHEMA),
            "team": live.current_rows(
                spark, f"{work}/live/team", live.TEAM_KEYS, live.total_schema(live.team_score, spark)
            ),
            "batters": live.current_rows(
                spark, f"{work}/live/batters", live.BATTING_KEYS, live.total_schema(live.batting, spark)
            ),
            "bowlers": live.current_rows(
                spark, f"{work}/live/bowlers", live.BOWLING_KEYS, live.total_schema(live.bowling, spark)
            ),
        },
    )


def _running(
    spark: SparkSession,
    tables_dir: str,
    build: Callable[[DataFrame], DataFrame],
    keys: list[str],
    watermark: str | None = None,
) -> DataFrame:
    """Drain the feed through one running total kept as a changelog; returns
    its current rows."""
    events = ingest.bronze_events(feed_stream(spark, tables_dir))
    if watermark:
        events = events.withWatermark("event_time", watermark)
    return _drained(build(events), keys, live.total_schema(build, spark))


def _drained(totals: DataFrame, keys: list[str], schema: StructType) -> DataFrame:
    """Run a streaming total over all available records; returns its current rows."""
    spark = totals.sparkSession
    work = scratch.work_dir(spark, "live-total")
    table = f"{work}/changelog"
    live.drain([live.start_changelog(totals, table, f"{work}/checkpoint", DRAIN, keys=keys)])
    return live.current_rows(spark, table, keys, schema)


def live_team_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final running innings score after the whole feed has streamed in."""
    return _running(spark, tables_dir, live.team_score, live.TEAM_KEYS)


def live_late_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running innings score with a two-minute event-time delay declared; late
    records still count because no grouping key is an event-time column."""
    return _running(spark, tables_dir, live.team_score, live.TEAM_KEYS, watermark=live.WATERMARK_DELAY)


def live_batting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final running batter totals per match, innings and batter."""
    return _running(spark, tables_dir, live.batting, live.BATTING_KEYS)


def live_bowling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final running bowler totals per match, innings and bowler."""
    return _running(spark, tables_dir, live.bowling, live.BOWLING_KEYS)


def live_phase_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final running runs, legal balls and run rate per match, team, phase."""
    return _running(spark, tables_dir, live.phase_totals, live.PHASE_KEYS)


def batting_alerts_now(batters: DataFrame) -> DataFrame:
    """Outlier strike rates among the current per-match batter totals."""
    scored = outliers.score_global(batters, "strike_rate", "sr_z_score")
    return scored.where(is_outlier("sr_z_score")).select(
        "player_name", "match_id", "strike_rate", "sr_z_score"
    )


def live_batting_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batting outlier alerts as of the last micro-batch. They are scored when
    read, so a reader never meets a table that is being replaced."""
    return batting_alerts_now(
        _running(spark, tables_dir, live.batter_match_totals, live.BATTER_MATCH_KEYS)
    )


def live_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-match top five batters as of the last micro-batch. They are ranked
    when read; a filter on ``match_id`` ranks the chosen matches only."""
    return leading_batters(
        _running(spark, tables_dir, live.batter_match_totals, live.BATTER_MATCH_KEYS)
    )


def live_dot_ball_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running share of dot balls per bowler and match."""
    return _running(spark, tables_dir, scoring.dot_ball_rates, live.BOWLER_MATCH_KEYS)


def live_feed_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, undecodable payloads and incomplete events per hour of the feed."""
    schema = live.total_schema(live.feed_health, spark, RECORD_SCHEMA)
    return _drained(live.feed_health(feed_stream(spark, tables_dir)), live.HOUR_KEYS, schema)


def chases(innings: DataFrame) -> DataFrame:
    """State of the chase in every match with exactly two innings.

    The innings whose first record came later is chasing (ties: the later team
    name). Balls left and runs needed never fall below 0.
    """
    state = F.struct("started", "inning", "runs", "legal_balls")
    return (
        innings.groupBy("match_id")
        .agg(F.count("*").alias("n"), F.min(state).alias("first"), F.max(state).alias("second"))
        .where("n = 2")
        .select(
            "match_id",
            F.col("second.inning").alias("chasing_team"),
            (F.col("first.runs") + 1).alias("target"),
            "second.runs",
            "second.legal_balls",
        )
        .withColumn("runs_needed", F.greatest(F.col("target") - F.col("runs"), F.lit(0)))
        .withColumn("balls_left", F.greatest(F.lit(FULL_INNINGS_BALLS) - F.col("legal_balls"), F.lit(0)))
        .withColumn("required_rate", runs_per_over("runs_needed", "balls_left"))
    )


def live_chase_tracker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target, runs needed, balls left and required rate of every chase, worked out
    from the running innings totals when read."""
    return chases(_running(spark, tables_dir, live.chase_progress, live.TEAM_KEYS))


def live_play_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each match was in play and how long every break lasted. Sessions are
    joined when read, so a late record may still close a break."""
    return live.play_sessions(_running(spark, tables_dir, live.play_spans, live.SPAN_KEYS))


def live_batter_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every batter's running total in the match beside the record they brought into it."""
    batters = _running(spark, tables_dir, live.batter_arrivals, live.ARRIVAL_KEYS)
    return history.batter_history(batters, tables.ball_events(spark, tables_dir))


def live_unique_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries per match of the feed once re-sent records are filtered out on arrival.

    Only first sendings are landed, so everything downstream may count rows.
    """
    work = scratch.work_dir(spark, "unique-deliveries")
    events = ingest.bronze_events(ingest.first_sendings(feed_stream(spark, tables_dir)))
    live.drain([ingest.start_bronze(events, f"{work}/bronze", f"{work}/checkpoint", DRAIN, partition_by=())])
    landed = sinks.read_table(spark, f"{work}/bronze", BRONZE_SCHEMA)
    return landed.groupBy("match_id").agg(F.count("*").alias("deliveries"))


def live_replies_to_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each bowler of a match finishes an over after being hit for four or six."""
    work = scratch.work_dir(spark, "replies-to-boundaries")
    balls = live.balls_after_boundaries(ingest.bronze_events(feed_stream(spark, tables_dir)))
    live.drain([ingest.start_bronze(balls, f"{work}/balls", f"{work}/checkpoint", DRAIN, partition_by=())])
    return live.replies_to_boundaries(sinks.read_table(spark, f"{work}/balls", EVENT_SCHEMA))
