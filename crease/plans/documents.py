"""Reports and replays over archived match documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions.schemas import BRONZE_SCHEMA
from crease.operators import chases, identities, innings_sequences, match_reports, player_records
from crease.sources import codec, documents, scratch, sinks, tables, transport
from crease.streaming.ingest import ingest_bronze


def flatten_match_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match documents unnested into one 13-field delivery event per ball."""
    return documents.flatten_documents(
        tables.match_docs(spark, tables_dir, documents.FLATTEN_FIELDS)
    )


def match_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per match document."""
    return documents.match_index(tables.match_docs(spark, tables_dir, documents.INDEX_FIELDS))


def document_wickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per dismissal recorded in the documents."""
    return documents.document_wickets(
        tables.match_docs(spark, tables_dir, documents.WICKET_FIELDS)
    )


def document_phase_wickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wickets, runs and run rate per innings and match phase of the documents."""
    return documents.document_phase_wickets(tables.match_docs(spark, tables_dir, documents.PHASE_FIELDS))


def bowling_figures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full bowling figures per innings of the documents."""
    return match_reports.bowling_figures(tables.match_docs(spark, tables_dir, match_reports.BOWLING_FIELDS))


def season_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """League table of each competition and season."""
    return match_reports.season_standings(tables.match_docs(spark, tables_dir, match_reports.STANDINGS_FIELDS))


def player_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directory of registered players, telling apart those who share a name."""
    return match_reports.player_registry(tables.match_docs(spark, tables_dir, match_reports.REGISTRY_FIELDS))


def scoring_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stretch in which each innings most outran its own average."""
    return innings_sequences.scoring_bursts(tables.match_docs(spark, tables_dir, innings_sequences.BURST_FIELDS))


def wicket_lead_ups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequences of deliveries after which wickets fall more often than usual."""
    return innings_sequences.wicket_lead_ups(tables.match_docs(spark, tables_dir, innings_sequences.LEAD_UP_FIELDS))


def expected_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a first innings can still expect, by overs bowled and wickets lost."""
    return innings_sequences.expected_scores(tables.match_docs(spark, tables_dir, innings_sequences.POSITION_FIELDS))


def player_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs each player was worth beyond what innings usually bring from the same
    position. The table of usual runs is written first and kept."""
    work = scratch.work_dir(spark, "player-impact")
    positions = innings_sequences.delivery_positions(tables.match_docs(spark, tables_dir, innings_sequences.IMPACT_FIELDS))
    usual = innings_sequences.usual_runs(positions)
    usual.write.parquet(f"{work}/usual-runs")
    return innings_sequences.player_impact(positions, spark.read.schema(usual.schema).parquet(f"{work}/usual-runs"))


def batting_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full batting card of every innings of the documents."""
    return player_records.batting_cards(tables.match_docs(spark, tables_dir, player_records.CARD_FIELDS))


def fielding_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catches, stumpings and run-outs of every fielder."""
    return player_records.fielding_records(tables.match_docs(spark, tables_dir, player_records.FIELDING_FIELDS))


def batting_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each batter's last five innings against all earlier ones."""
    return player_records.batting_form(tables.match_docs(spark, tables_dir, player_records.FORM_FIELDS))


def chase_win_chances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chasing side's chance after every over, learnt from all finished chases."""
    states = scratch.staged(chases.chase_states(tables.match_docs(spark, tables_dir, chases.CHASE_FIELDS)), "chase-states")
    return chases.with_win_chance(states)


def player_identity_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered identifiers of the players in landed events. Writes the deliveries
    with their players' identifiers, those with an uncertain player apart."""
    path = f"{scratch.work_dir(spark, 'player-identities')}/deliveries"
    offers = identities.offered_identifiers(tables.match_docs(spark, tables_dir, identities.OFFER_FIELDS))
    found = identities.linked_deliveries(tables.ball_events(spark, tables_dir), offers)
    # A partitioned write would first sort each task's rows, wide by now, in its memory.
    named = scratch.staged(found, "named-deliveries")
    for linked in (True, False):
        part = named.where(F.col("linked") == linked).drop("linked")
        sinks.write_table(part, f"{path}/linked={str(linked).lower()}")
    return identities.identity_links(sinks.read_table(spark, path, found.schema))


def document_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents lacking fields the delivery flatten depends on."""
    return documents.document_problems(
        tables.match_docs(spark, tables_dir, documents.PROBLEM_FIELDS)
    )


def venue_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average first- and second-innings totals and highest total per venue."""
    return documents.venue_scoring(tables.match_docs(spark, tables_dir, documents.VENUE_FIELDS))


def toss_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the toss winner wins the match, per toss decision."""
    return documents.toss_decisions(tables.match_docs(spark, tables_dir, documents.TOSS_FIELDS))


def publish_documents(docs: DataFrame, folder: str, topic: str = transport.DEFAULT_TOPIC) -> None:
    """Flatten documents and publish one unkeyed JSON record per delivery to a
    folder transport, match ids as JSON numbers as a live feed sends them.

    For a Kafka topic use :func:`crease.sources.transport.publish_to_kafka`
    with the same payloads.
    """
    events = documents.flatten_documents(docs)
    transport.publish_to_folder(
        events.select(codec.event_payload(match_id_as_number=True).alias("value")), folder, topic
    )


def publish_match_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every delivery of every document as a transport record; returns
    the published payloads."""
    folder = scratch.work_dir(spark, "match-events-topic")
    publish_documents(tables.match_docs(spark, tables_dir, documents.FLATTEN_FIELDS), folder)
    return spark.read.parquet(folder).select("value")


def document_replay_to_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay documents through the transport into the raw table: publish one
    record per delivery, then land the records with a checkpointed stream."""
    work = scratch.work_dir(spark, "document-replay")
    publish_documents(
        tables.match_docs(spark, tables_dir, documents.FLATTEN_FIELDS), f"{work}/topic"
    )
    ingest_bronze(
        transport.read_folder_stream(spark, f"{work}/topic"),
        f"{work}/bronze",
        f"{work}/checkpoints/bronze",
    )
    return sinks.read_table(spark, f"{work}/bronze", BRONZE_SCHEMA)
