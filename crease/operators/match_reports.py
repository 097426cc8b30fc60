"""Reports from match documents: bowling figures, league tables, player directory.

A document is folded or exploded where it lies; only small per-document facts
are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.formulas import overs_notation, runs_per_over, zero_if_null

_DELIVERY = "innings.overs.deliveries"
BOWLING_FIELDS = (
    "file_name",
    "info.event.match_number",
    f"{_DELIVERY}.bowler",
    f"{_DELIVERY}.runs.total",
    f"{_DELIVERY}.extras.wides",
    f"{_DELIVERY}.extras.noballs",
    f"{_DELIVERY}.wickets.kind",
)
STANDINGS_FIELDS = (
    "file_name",
    "meta.revision",
    "info.event",
    "info.season",
    "info.teams",
    "info.outcome.winner",
    "info.outcome.result",
    "innings.team",
    f"{_DELIVERY}.runs.total",
    f"{_DELIVERY}.extras.wides",
    f"{_DELIVERY}.extras.noballs",
    f"{_DELIVERY}.wickets.kind",
)
REGISTRY_FIELDS = ("info.event.match_number", "info.dates", "info.players", "info.registry")

# Dismissals credited to the bowler.
BOWLERS_WICKETS = ("bowled", "caught", "caught and bowled", "lbw", "stumped", "hit wicket")

FULL_INNINGS_BALLS = 120
ALL_OUT = 10


def _legal(d: Column) -> Column:
    return (zero_if_null(d["extras"]["wides"]) == 0) & (zero_if_null(d["extras"]["noballs"]) == 0)


def _runs(d: Column) -> Column:
    return zero_if_null(d["runs"]["total"])


def _maiden(deliveries: Column) -> Column:
    """True for an over of at least six legal balls by one bowler without a run."""
    bowler = F.get(deliveries, F.lit(0))["bowler"]
    return (F.size(F.filter(deliveries, _legal)) >= 6) & F.forall(
        deliveries, lambda d: d["bowler"].eqNullSafe(bowler) & (_runs(d) == 0)
    )


def bowling_figures(docs: DataFrame) -> DataFrame:
    """Overs, maidens, runs, wickets and economy per document, innings and bowler.

    Byes count as conceded runs, run-outs do not count as the bowler's wickets.
    Deliveries without a bowler form a group of their own.
    """
    innings = docs.select(
        "file_name",
        F.col("info.event.match_number").cast("string").alias("match_id"),
        F.posexplode("innings").alias("at", "i"),
    )
    overs = innings.select(
        "file_name", "match_id", (F.col("at") + 1).alias("innings_no"), F.explode("i.overs.deliveries").alias("o")
    )
    deliveries = overs.select(
        "file_name", "match_id", "innings_no", _maiden(F.col("o")).alias("maiden"), F.posexplode("o").alias("ball", "d")
    )
    d = F.col("d")
    credited = F.filter(d["wickets"], lambda w: w["kind"].isin(*BOWLERS_WICKETS))
    return (
        deliveries.groupBy("file_name", "innings_no", d["bowler"].alias("bowler"), "match_id")
        .agg(
            F.count_if(_legal(d)).alias("legal_balls"),
            F.count_if(F.col("maiden") & (F.col("ball") == 0)).alias("maidens"),
            F.sum(_runs(d)).cast("bigint").alias("runs_conceded"),
            F.sum(F.when(d["wickets"].isNull(), 0).otherwise(F.size(credited))).cast("bigint").alias("wickets"),
        )
        .select(
            "file_name",
            "innings_no",
            "bowler",
            "match_id",
            overs_notation("legal_balls").alias("overs"),
            "legal_balls",
            "maidens",
            "runs_conceded",
            "wickets",
            runs_per_over("runs_conceded", "legal_balls").alias("economy"),
        )
    )


def _innings_facts(innings: Column) -> Column:
    """Batting team, runs, and balls that count for the run rate of an innings: a
    side that is all out is taken to have faced its full overs."""
    balls = F.flatten(
        F.transform(F.coalesce(innings["overs"], F.array()), lambda o: F.coalesce(o["deliveries"], F.array()))
    )
    wickets = F.aggregate(
        balls, F.lit(0), lambda n, d: n + F.when(d["wickets"].isNull(), 0).otherwise(F.size(d["wickets"]))
    )
    return F.struct(
        innings["team"].alias("team"),
        F.aggregate(balls, F.lit(0).cast("bigint"), lambda n, d: n + _runs(d)).alias("runs"),
        F.when(wickets >= ALL_OUT, FULL_INNINGS_BALLS).otherwise(F.size(F.filter(balls, _legal))).alias("balls"),
    )


def season_standings(docs: DataFrame) -> DataFrame:
    """League table of each competition and season.

    Documents of one competition and season with the same match number are one
    match, of which the highest revision counts (ties: the last file name);
    documents without a number each count. Two points for a win, one for a tie
    or no result. The net run rate leaves out super overs and matches without a
    result. Teams level on points and net run rate share a position.
    """
    matches = (
        docs.select(
            F.col("info.event.name").alias("competition"),
            F.col("info.season").alias("season"),
            F.col("info.event.match_number").alias("number"),
            F.when(F.col("info.event.match_number").isNull(), F.col("file_name")).alias("unnumbered"),
            F.struct("meta.revision", "file_name").alias("version"),
            F.struct(
                F.array_distinct("info.teams").alias("teams"),
                F.col("info.outcome.winner").alias("winner"),
                F.coalesce(F.col("info.outcome.result") == "tie", F.lit(False)).alias("tie"),
                F.transform(F.slice("innings", 1, 2), _innings_facts).alias("innings"),
            ).alias("match"),
        )
        .groupBy("competition", "season", "number", "unnumbered")
        .agg(F.max_by("match", "version").alias("match"))
        .select("competition", "season", "match.*")
    )
    team = F.col("team")
    decided = F.col("winner").isNotNull()
    counts = decided | F.col("tie")

    def total(field: str, batting: bool) -> Column:
        def add(n: Column, i: Column) -> Column:
            own = i["team"].eqNullSafe(team)
            return n + F.when(own if batting else ~own, i[field]).otherwise(0)

        return F.sum(F.when(counts, F.aggregate("innings", F.lit(0).cast("bigint"), add)))

    def rate(batting: bool) -> Column:
        return F.try_divide(total("runs", batting), total("balls", batting) / F.lit(6))

    table = (
        matches.withColumn("team", F.explode("teams"))
        .groupBy("competition", "season", "team")
        .agg(
            F.count(F.lit(1)).alias("played"),
            F.count_if(decided & team.eqNullSafe(F.col("winner"))).alias("won"),
            F.count_if(decided & ~team.eqNullSafe(F.col("winner"))).alias("lost"),
            F.count_if(~decided & F.col("tie")).alias("tied"),
            F.count_if(~counts).alias("no_result"),
            F.round(rate(True) - rate(False), 3).alias("net_run_rate"),
        )
        .withColumn("points", 2 * F.col("won") + F.col("tied") + F.col("no_result"))
    )
    order = Window.partitionBy("competition", "season").orderBy(F.desc("points"), F.desc_nulls_last("net_run_rate"))
    return table.select(
        "competition", "season", "team", "played", "won", "lost", "tied", "no_result", "points", "net_run_rate",
        F.rank().over(order).alias("position"),
    )


def player_registry(docs: DataFrame) -> DataFrame:
    """Directory of registered players, one row per identifier.

    Lists the names and teams each identifier appears under, counts its distinct
    match numbers and gives its first and last match date. ``name_shared`` tells
    that some document registers another identifier under one of its names.
    """
    no_names = F.array().cast("array<string>")
    registered = docs.select(
        F.col("info.event.match_number").alias("number"),
        F.array_min("info.dates").alias("first"),
        F.array_max("info.dates").alias("last"),
        F.col("info.players").alias("players"),
        F.explode("info.registry").alias("r"),
    ).where("r.identifier is not null")
    sides = F.filter("players", lambda p: F.array_contains(F.coalesce(p["names"], no_names), F.col("r.name")))
    entries = registered.select(
        F.col("r.identifier").alias("identifier"),
        F.col("r.name").alias("name"),
        F.filter(sides["team"], lambda t: t.isNotNull()).alias("teams"),
        "number",
        "first",
        "last",
    )
    players = entries.groupBy("identifier").agg(
        F.array_sort(F.collect_set("name")).alias("names"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("teams")))).alias("teams"),
        F.count_distinct("number").alias("matches"),
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
    )
    shared = (
        entries.where("name is not null")
        .groupBy("name")
        .agg(F.min("identifier").alias("one"), F.max("identifier").alias("other"))
        .where("one <> other")
    )
    sharing = (
        players.select("identifier", F.explode("names").alias("name"))
        .join(shared, "name", "left_semi")
        .select("identifier")
        .distinct()
        .withColumn("name_shared", F.lit(True))
    )
    return players.join(sharing, "identifier", "left").withColumn(
        "name_shared", F.coalesce("name_shared", F.lit(False))
    )
