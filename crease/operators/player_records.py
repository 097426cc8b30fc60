"""Batting cards, fielding records and batting form from match documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.formulas import strike_rate, zero_if_null
from crease.operators.innings_sequences import VERSION_FIELDS, counted_matches, innings_balls, runs_of, wickets_of
from crease.operators.match_reports import BOWLERS_WICKETS

_DELIVERY = "innings.overs.deliveries"
CARD_FIELDS = (
    "file_name",
    *(f"{_DELIVERY}.{name}" for name in ("batter", "bowler", "non_striker", "runs.batter", "runs.total", "wickets")),
)
FIELDING_FIELDS = (*VERSION_FIELDS, f"{_DELIVERY}.bowler", f"{_DELIVERY}.wickets.kind", f"{_DELIVERY}.wickets.fielders")
FORM_FIELDS = (*VERSION_FIELDS, "info.dates", f"{_DELIVERY}.batter", f"{_DELIVERY}.runs.batter")

RECENT_INNINGS = 5


def _fielders(wicket: Column) -> Column:
    names = F.transform(wicket["fielders"], lambda fielder: fielder["name"])
    return F.coalesce(F.filter(names, lambda name: name.isNotNull()), F.array().cast("array<string>"))


def batting_cards(docs: DataFrame) -> DataFrame:
    """Batting order, runs, balls, boundaries and dismissal per document, innings and player.

    Players are listed by first appearance, also those who never faced a ball.
    The score at a fall of wicket is added up within the innings' own list.
    """
    innings = docs.select("file_name", F.posexplode("innings").alias("at", "i")).select(
        "file_name", (F.col("at") + 1).alias("innings_no"), innings_balls(F.col("i")).alias("balls")
    )

    def fallen(d: Column, at: Column) -> Column:
        score = F.aggregate(F.slice("balls", F.lit(1), at + 1), F.lit(0).cast("bigint"), lambda n, other: n + runs_of(other))
        return F.when(wickets_of(d) > 0, score)

    def seen(name: Column, place: int | Column, runs: Column | None = None, out: Column | None = None) -> Column:
        none = F.lit(None)
        return F.struct(
            name.alias("player_name"),
            (F.lit(place) if isinstance(place, int) else place).alias("place"),
            (none.cast("int") if runs is None else runs).alias("runs"),
            (none.cast(_OUT) if out is None else out).alias("out"),
        )

    d = F.col("ball.d")

    def dismissal(wicket: Column) -> Column:
        return F.struct(
            wicket["kind"].alias("how_out"),
            _fielders(wicket).alias("fielders"),
            F.when(wicket["kind"].isin(*BOWLERS_WICKETS), d["bowler"]).alias("bowler"),
            F.col("ball.score").alias("score_at_fall"),
        )

    outs = F.transform(
        F.coalesce(d["wickets"], F.array()), lambda w, at: seen(w["player_out"], at + 2, out=dismissal(w))
    )
    appearances = (
        innings.select(
            "file_name",
            "innings_no",
            F.posexplode(F.transform("balls", lambda d, at: F.struct(d.alias("d"), fallen(d, at).alias("score")))).alias("no", "ball"),
        )
        .select(
            "file_name",
            "innings_no",
            "no",
            F.inline(F.concat(F.array(seen(d["batter"], 0, runs=zero_if_null(d["runs"]["batter"])), seen(d["non_striker"], 1)), outs)),
        )
        .where(F.col("player_name").isNotNull())
    )
    when = F.struct("no", "place")
    cards = appearances.groupBy("file_name", "innings_no", "player_name").agg(
        F.min(when).alias("first"),
        F.coalesce(F.sum("runs"), F.lit(0)).cast("bigint").alias("runs"),
        F.count("runs").alias("balls"),
        F.count_if(F.col("runs") == 4).alias("fours"),
        F.count_if(F.col("runs") == 6).alias("sixes"),
        F.max_by("out", F.when(F.col("place") > 1, when)).alias("out"),
    )
    order = F.row_number().over(Window.partitionBy("file_name", "innings_no").orderBy("first"))
    return cards.select(
        "file_name", "innings_no", "player_name", order.alias("batting_position"), "runs", "balls", "fours", "sixes", "out.*"
    )


_OUT = "struct<how_out:string,fielders:array<string>,bowler:string,score_at_fall:bigint>"


def fielding_records(docs: DataFrame) -> DataFrame:
    """Catches, stumpings and run-outs per fielder, and the matches they fell in.

    Every fielder named for a dismissal gets the credit; a catch off the own
    bowling goes to the bowler.
    """
    wickets = (
        counted_matches(docs)
        .select("file_name", F.explode("innings").alias("i"))
        .select("file_name", F.explode(innings_balls(F.col("i"))).alias("d"))
        .select("file_name", "d.bowler", F.explode("d.wickets").alias("w"))
    )
    kind = F.col("w.kind")
    names = F.when(kind == "caught and bowled", F.array("bowler")).when(
        kind.isin("caught", "stumped", "run out"), F.array_distinct(_fielders(F.col("w")))
    )
    credits = wickets.select("file_name", kind.alias("kind"), F.explode(names).alias("player_name")).where("player_name is not null")
    by_match = credits.groupBy("player_name", "file_name").agg(
        F.count_if(F.col("kind").startswith("caught")).alias("catches"),
        F.count_if(F.col("kind") == "stumped").alias("stumpings"),
        F.count_if(F.col("kind") == "run out").alias("run_outs"),
    )
    return by_match.groupBy("player_name").agg(
        F.count("*").alias("matches"), *(F.sum(c).alias(c) for c in ("catches", "stumpings", "run_outs"))
    )


def batting_form(docs: DataFrame, recent: int = RECENT_INNINGS) -> DataFrame:
    """Each batter's last ``recent`` innings against all earlier ones.

    The last innings come from a window that keeps only so many rows per batter,
    the earlier ones are the career totals less these, so a long career is never
    sorted as a whole.
    """
    innings = (
        counted_matches(docs)
        .select("file_name", F.get("info.dates", F.lit(0)).alias("date"), F.posexplode(F.slice("innings", 1, 2)).alias("at", "i"))
        .where("date is not null")
        .select("file_name", "date", "at", F.explode(innings_balls(F.col("i"))).alias("d"))
        .where("d.batter is not null")
        .groupBy(F.col("d.batter").alias("player_name"), "date", "file_name", "at")
        .agg(F.sum(zero_if_null("d.runs.batter")).alias("runs"), F.count("*").alias("balls"))
    )
    latest = Window.partitionBy("player_name").orderBy(F.desc("date"), F.desc("file_name"), F.desc("at"))
    last = (
        innings.withColumn("place", F.row_number().over(latest))
        .where(F.col("place") <= recent)
        .groupBy("player_name")
        .agg(F.max("date").alias("last_date"), F.sum("runs").alias("last_runs"), F.sum("balls").alias("last_balls"))
    )
    career = innings.groupBy("player_name").agg(F.count("*").alias("innings"), F.sum("runs").alias("runs"), F.sum("balls").alias("balls"))
    runs, balls = F.col("runs") - F.col("last_runs"), F.col("balls") - F.col("last_balls")
    return (
        career.where(F.col("innings") > recent)
        .join(last, "player_name")
        .select(
            "player_name",
            "innings",
            "last_date",
            (F.col("last_runs") / recent).alias("recent_runs"),
            (runs / (F.col("innings") - recent)).alias("earlier_runs"),
            strike_rate("last_runs", "last_balls").alias("recent_strike_rate"),
            strike_rate(runs, balls).alias("earlier_strike_rate"),
        )
    )
