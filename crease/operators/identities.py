"""Link the display names in landed events to registered player identifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions.schemas import LANDED_COLUMNS

OFFER_FIELDS = ("info.players", "info.registry")
ROLES = ("batsman", "non_striker", "bowler")
LINKED, AMBIGUOUS, UNKNOWN = "linked", "ambiguous", "unknown"


def offered_identifiers(docs: DataFrame) -> DataFrame:
    """``identifiers`` that documents register for each ``team`` and ``name``."""
    listed = docs.select(F.explode("info.players").alias("side"), F.col("info.registry").alias("registry")).select(
        F.trim("side.team").alias("team"), F.explode(F.array_distinct("side.names")).alias("name"), "registry"
    )
    entry = F.filter("registry", lambda r: (F.trim(r["name"]) == F.col("name")) & r["identifier"].isNotNull())
    return (
        listed.withColumn("name", F.trim("name"))
        .select("team", "name", F.explode(entry).alias("entry"))
        .groupBy("team", "name")
        .agg(F.sort_array(F.collect_set("entry.identifier")).alias("identifiers"))
    )


def _status(identifiers: Column) -> Column:
    return F.when(F.size(identifiers) == 1, LINKED).when(F.size(identifiers) > 1, AMBIGUOUS).otherwise(UNKNOWN)


def linked_deliveries(events: DataFrame, offers: DataFrame) -> DataFrame:
    """Landed events with ``players``: role, team, name, identifiers and status of each
    player that the row names, and ``linked``, whether all of them have one identifier.

    Batters play for the row's innings, the bowler for the match's only other
    one; without exactly one other, a bowler has no team and stays unknown.
    """
    own = F.trim("inning")
    sides = (
        events.where(F.col("match_id").isNotNull() & F.col("inning").isNotNull())
        .select("match_id", own.alias("side"))
        .distinct()
        .groupBy("match_id")
        .agg(F.count("*").alias("n"), F.min("side").alias("one"), F.max("side").alias("two"))
        .where("n = 2")
        .select("match_id", "one", "two")
    )
    rows = events.join(sides, "match_id", "left").withColumn("batsman_team", own).withColumn("non_striker_team", own)
    rows = rows.withColumn("bowler_team", F.when(own == F.col("one"), F.col("two")).when(own == F.col("two"), F.col("one")))
    none = F.array().cast("array<string>")
    players = []
    for role in ROLES:
        offer = offers.select(
            F.col("team").alias(f"{role}_team"), F.col("name").alias(f"{role}_name"), F.col("identifiers").alias(f"{role}_ids")
        )
        rows = rows.withColumn(f"{role}_name", F.trim(role)).join(offer, [f"{role}_team", f"{role}_name"], "left")
        ids = F.coalesce(f"{role}_ids", none)
        fields = (F.lit(role).alias("role"), F.col(f"{role}_team").alias("team"), F.col(f"{role}_name").alias("name"))
        players.append(F.struct(*fields, ids.alias("identifiers"), _status(ids).alias("status")))
    named = F.filter(F.array(*players), lambda player: player["name"].isNotNull())
    return rows.select(*LANDED_COLUMNS, named.alias("players")).withColumn(
        "linked", F.forall("players", lambda player: player["status"] == LINKED)
    )


def identity_links(deliveries: DataFrame) -> DataFrame:
    """Per team and player of ``linked_deliveries``: the rows that name them, each once,
    and the identifiers they may have."""
    player = F.transform("players", lambda p: F.struct(p["team"].alias("team"), p["name"].alias("player_name"), p["identifiers"].alias("identifiers")))
    return (
        deliveries.select(F.inline(F.array_distinct(player)))
        .where("team is not null")
        .groupBy("team", "player_name", "identifiers")
        .agg(F.count("*").alias("deliveries"))
        .select("team", "player_name", "deliveries", "identifiers", _status(F.col("identifiers")).alias("status"))
    )
