"""What happens ball by ball within an innings, from match documents.

An innings is a list in one document, so stretches and positions are found
where the document lies; only counts and small tables are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.formulas import zero_if_null

_DELIVERY = "innings.overs.deliveries"
VERSION_FIELDS = ("file_name", "meta.revision", "info.event.name", "info.event.match_number", "info.season")
BURST_FIELDS = ("file_name", "innings.team", f"{_DELIVERY}.runs.total")
LEAD_UP_FIELDS = (
    *VERSION_FIELDS,
    f"{_DELIVERY}.runs.total",
    f"{_DELIVERY}.extras.wides",
    f"{_DELIVERY}.extras.noballs",
    f"{_DELIVERY}.wickets.kind",
)
POSITION_FIELDS = (*LEAD_UP_FIELDS, "info.outcome.result")
IMPACT_FIELDS = (*LEAD_UP_FIELDS, f"{_DELIVERY}.batter", f"{_DELIVERY}.bowler")

LONGEST_LEAD_UP = 6


def counted_matches(docs: DataFrame) -> DataFrame:
    """``docs`` without superseded documents.

    Documents of one competition and season with the same match number are one
    match, of which the highest revision counts (a missing one is lowest; ties:
    the last file name). Documents without a number each count. Only the few
    superseded names are joined, so match documents are not shuffled for it.
    """
    match = Window.partitionBy("info.event.name", "info.season", "info.event.match_number")
    version = F.row_number().over(match.orderBy(F.desc("meta.revision"), F.desc("file_name")))
    older = (
        docs.select("file_name", "meta.revision", "info.event.name", "info.event.match_number", "info.season", version.alias("version"))
        .where("match_number is not null and version > 1")
        .select("file_name")
    )
    return docs.join(older, "file_name", "left_anti")


def innings_balls(innings: Column) -> Column:
    """All deliveries of an innings in list order, none for NULL lists."""
    return F.flatten(
        F.transform(
            F.filter(F.coalesce(innings["overs"], F.array()), lambda o: o["deliveries"].isNotNull()), lambda o: o["deliveries"]
        )
    )


def runs_of(delivery: Column) -> Column:
    return zero_if_null(delivery["runs"]["total"]).cast("bigint")


def is_legal(delivery: Column) -> Column:
    extras = delivery["extras"]
    return (zero_if_null(extras["wides"]) == 0) & (zero_if_null(extras["noballs"]) == 0)


def wickets_of(delivery: Column) -> Column:
    return F.when(delivery["wickets"].isNull(), 0).otherwise(F.size(delivery["wickets"]))


def scoring_bursts(docs: DataFrame) -> DataFrame:
    """The stretch of each innings whose runs most exceed the innings' own average.

    The best stretch that ends at a delivery is the best one up to the delivery
    before, continued unless its surplus is negative, so one pass finds it.
    Surpluses are compared as whole numbers, in runs times deliveries; among
    equals the stretch that starts first counts, then the shortest.
    """
    innings = docs.select("file_name", F.posexplode("innings").alias("at", "i")).select(
        "file_name",
        (F.col("at") + 1).alias("innings_no"),
        "i.team",
        F.transform(innings_balls(F.col("i")), runs_of).alias("balls"),
    )
    zero = F.lit(0).cast("bigint")
    total = F.aggregate("balls", zero, lambda n, runs: n + runs)
    innings = innings.where(F.size("balls") > 0).select("*", F.size("balls").cast("bigint").alias("n"), total.alias("total"))

    def stretch(first: Column, last: Column, runs: Column, surplus: Column) -> Column:
        return F.struct(first.alias("first"), last.alias("last"), runs.alias("runs"), surplus.alias("surplus"))

    none = stretch(zero, zero, zero, F.lit(-1).cast("bigint"))

    def further(state: Column, runs: Column) -> Column:
        best, here = state["best"], state["here"]
        last, gain = here["last"] + 1, runs * F.col("n") - F.col("total")
        here = F.when(here["surplus"] >= 0, stretch(here["first"], last, here["runs"] + runs, here["surplus"] + gain)).otherwise(
            stretch(last, last, runs, gain)
        )
        return F.struct(F.when(here["surplus"] > best["surplus"], here).otherwise(best).alias("best"), here.alias("here"))

    found = F.aggregate("balls", F.struct(none.alias("best"), none.alias("here")), further, lambda state: state["best"])
    return innings.withColumn("burst", found).select(
        "file_name",
        "innings_no",
        "team",
        F.col("burst.first").alias("first_ball"),
        F.col("burst.last").alias("last_ball"),
        "burst.runs",
        (F.col("burst.surplus") / F.col("n")).alias("surplus"),
    )


def wicket_lead_ups(docs: DataFrame, longest: int = LONGEST_LEAD_UP, least_share: float = 0.01) -> DataFrame:
    """Outcomes of the 1 to ``longest`` deliveries before a delivery, and how often a
    wicket fell then, against all deliveries.

    Keeps lead-ups to at least ``least_share`` of all wicket deliveries. Outcomes
    are ``W`` for a wicket, ``X`` for a wide or no-ball, otherwise the runs.
    """

    def outcome(d: Column) -> Column:
        return F.when(wickets_of(d) > 0, "W").when(~is_legal(d), "X").otherwise(runs_of(d).cast("string"))

    balls = counted_matches(docs).select(F.explode("innings").alias("i")).select(
        F.transform(innings_balls(F.col("i")), outcome).alias("balls")
    )
    deliveries = balls.select("balls", F.posexplode("balls").alias("before", "outcome"))
    lengths = F.sequence(F.lit(0), F.least(F.lit(longest), F.col("before")))
    counts = (
        deliveries.select("balls", "before", "outcome", F.explode(lengths).alias("length"))
        .select(F.slice("balls", F.col("before") - F.col("length") + 1, F.col("length")).alias("lead_up"), "outcome")
        .groupBy("lead_up")
        .agg(F.count("*").alias("deliveries"), F.count_if(F.col("outcome") == "W").alias("wickets"))
    )
    # The lead-up of no delivery came before all of them.
    whole = counts.where(F.size("lead_up") == 0).select(F.struct("deliveries", "wickets")).scalar()
    usual = whole["wickets"] / whole["deliveries"]
    return counts.where(
        (F.size("lead_up") > 0) & (F.col("wickets") > 0) & (F.col("wickets") >= least_share * whole["wickets"])
    ).select("lead_up", "deliveries", "wickets", (F.col("wickets") / F.col("deliveries") / usual).alias("lift"))


def over_transitions(docs: DataFrame) -> DataFrame:
    """From which position to which the overs of first innings led.

    One row per ``overs_bowled`` and ``wickets_lost`` before the over and
    ``wickets_after`` it (NULL: the innings ended): ``innings``, summed ``score``
    before it and its summed ``runs``. Overs without a delivery are left out, and
    so are matches without a result.
    """
    played = counted_matches(docs).where(~F.coalesce(F.col("info.outcome.result") == "no result", F.lit(False)))
    overs = F.transform(
        F.filter(F.get("innings", F.lit(0))["overs"], lambda o: F.size(F.coalesce(o["deliveries"], F.array())) > 0),
        lambda o: F.struct(
            F.aggregate(o["deliveries"], F.lit(0).cast("bigint"), lambda n, d: n + runs_of(d)).alias("runs"),
            F.aggregate(o["deliveries"], F.lit(0), lambda n, d: n + wickets_of(d)).alias("wickets"),
        ),
    )

    def lost(upto: Column) -> Column:
        return F.aggregate(F.slice("overs", F.lit(1), upto), F.lit(0), lambda n, o: n + o["wickets"])

    at = F.col("overs_bowled")
    score = F.aggregate(F.slice("overs", F.lit(1), at), F.lit(0).cast("bigint"), lambda n, o: n + o["runs"])
    return (
        played.select(overs.alias("overs"))
        .select("overs", F.posexplode("overs").alias("overs_bowled", "over"))
        .select(
            "overs_bowled",
            lost(at).alias("wickets_lost"),
            F.when(at + 1 < F.size("overs"), lost(at + 1)).alias("wickets_after"),
            score.alias("score"),
            "over.runs",
        )
        .groupBy("overs_bowled", "wickets_lost", "wickets_after")
        .agg(F.count("*").alias("innings"), F.sum("score").alias("score"), F.sum("runs").alias("runs"))
    )


def expected_scores(docs: DataFrame) -> DataFrame:
    """Runs that a first innings can still expect, by overs bowled and wickets lost.

    What is to come from a position is the mean over its overs of their runs and
    of what is to come from where they led, so the last position is solved first.
    The transition table has a row per position and outcome, some hundreds
    whatever the number of matches, and is solved here.
    """
    table = over_transitions(docs).orderBy(F.desc("overs_bowled")).collect()
    positions: dict[tuple[int, int], list] = {}
    for row in table:
        positions.setdefault((row.overs_bowled, row.wickets_lost), []).append(row)
    to_come: dict[tuple[int, int], float] = {}
    solved = []
    for (overs, wickets), rows in positions.items():
        innings = sum(row.innings for row in rows)
        later = sum(row.innings * to_come[overs + 1, row.wickets_after] for row in rows if row.wickets_after is not None)
        to_come[overs, wickets] = (sum(row.runs for row in rows) + later) / innings
        solved.append((overs, wickets, innings, sum(row.score for row in rows) / innings, to_come[overs, wickets]))
    return docs.sparkSession.createDataFrame(
        solved, "overs_bowled int, wickets_lost int, innings long, mean_score double, runs_to_come double"
    )


def delivery_positions(docs: DataFrame) -> DataFrame:
    """Every delivery of the first two innings with its position: ``innings_no``,
    legal ``balls`` and ``wickets`` before it, and ``score`` before it."""
    innings = (
        counted_matches(docs)
        .select("file_name", F.posexplode(F.slice("innings", 1, 2)).alias("at", "i"))
        .select("file_name", (F.col("at") + 1).alias("innings_no"), F.posexplode(innings_balls(F.col("i"))).alias("ball", "d"))
    )
    d = F.col("d")
    facts = innings.select(
        "file_name",
        "innings_no",
        "ball",
        d["batter"].alias("batter"),
        d["bowler"].alias("bowler"),
        runs_of(d).alias("runs"),
        is_legal(d).cast("int").alias("legal"),
        wickets_of(d).alias("out"),
    )
    order = Window.partitionBy("file_name", "innings_no").orderBy("ball")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    return facts.select(
        "*",
        *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(name) for c, name in (("legal", "balls"), ("out", "wickets"), ("runs", "score"))),
        F.sum("runs").over(Window.partitionBy("file_name", "innings_no")).alias("total"),
    )


def usual_runs(positions: DataFrame) -> DataFrame:
    """Mean runs that innings still made from each position they reached."""
    reached = positions.groupBy("file_name", "innings_no", "balls", "wickets").agg(
        (F.max("total") - F.min("score")).alias("rest")  # the score never falls, so the least is the first
    )
    return reached.groupBy("innings_no", "balls", "wickets").agg(F.avg("rest").alias("usual"))


def player_impact(positions: DataFrame, usual: DataFrame) -> DataFrame:
    """Runs that each player's deliveries were worth beyond the usual from there.

    A delivery is worth its runs and what its next position usually brings, less
    what its own does. Batters get the worth of the deliveries they faced,
    bowlers lose that of those they bowled.
    """
    order = Window.partitionBy("file_name", "innings_no").orderBy("ball")
    own = positions.join(usual, ["innings_no", "balls", "wickets"])
    worth = F.col("runs") + F.coalesce(F.lead("usual").over(order), F.lit(0.0)) - F.col("usual")
    valued = own.select("batter", "bowler", worth.alias("worth"))
    sides = F.array(
        F.struct(F.col("batter").alias("player_name"), F.lit(1).alias("faced"), F.lit(0).alias("bowled"), F.col("worth")),
        F.struct(F.col("bowler").alias("player_name"), F.lit(0).alias("faced"), F.lit(1).alias("bowled"), F.col("worth")),
    )

    def impact(role: str, sign: int) -> Column:
        return F.round(F.sum(F.when(F.col(role) == 1, sign * F.col("worth")).otherwise(0.0)), 6) + F.lit(0.0)

    return (
        valued.select(F.inline(sides))
        .where(F.col("player_name").isNotNull())
        .groupBy("player_name")
        .agg(
            F.sum("faced").alias("balls_faced"),
            impact("faced", 1).alias("batting_impact"),
            F.sum("bowled").alias("balls_bowled"),
            impact("bowled", -1).alias("bowling_impact"),
        )
    )
