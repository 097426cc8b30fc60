"""Match documents: unnesting deliveries, dismissals and per-document facts.

All work is narrow: each document row is exploded or folded with built-in
generator and higher-order functions, so nothing shuffles and a document is
never split across tasks. Empty or NULL lists simply yield no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.formulas import match_phase, runs_per_over, zero_if_null
from crease.functions.schemas import EVENT_COLUMNS


# Document leaves each reader below uses; pass them to
# ``crease.sources.tables.match_docs`` so the scan reads nothing else.
_DELIVERY = "innings.overs.deliveries"
FLATTEN_FIELDS = (
    "info.event.match_number",
    "innings.team",
    "innings.overs.over",
    f"{_DELIVERY}.batter",
    f"{_DELIVERY}.bowler",
    f"{_DELIVERY}.non_striker",
    f"{_DELIVERY}.runs",
    f"{_DELIVERY}.extras.wides",
    f"{_DELIVERY}.extras.noballs",
)
WICKET_FIELDS = (
    "file_name",
    "info.event.match_number",
    "innings.team",
    "innings.overs.over",
    f"{_DELIVERY}.batter",
    f"{_DELIVERY}.bowler",
    f"{_DELIVERY}.wickets",
)
PHASE_FIELDS = (
    "file_name", "info.event.match_number", "innings.team", "innings.overs.over", f"{_DELIVERY}.runs.total",
    f"{_DELIVERY}.extras.wides", f"{_DELIVERY}.extras.noballs", f"{_DELIVERY}.wickets.kind",
)
INDEX_FIELDS = (
    "file_name",
    "info.event.match_number",
    "info.dates",
    "info.season",
    "info.venue",
    "info.city",
    "info.teams",
    "info.toss",
    "info.outcome.winner",
    "info.outcome.result",
    f"{_DELIVERY}.batter",
)
VENUE_FIELDS = (
    "info.venue",
    "innings.overs.deliveries.runs.total",
)
TOSS_FIELDS = (
    "info.toss",
    "info.outcome.winner",
)
PROBLEM_FIELDS = (
    "file_name",
    "info.event.match_number",
    "innings.team",
    "innings.overs.over",
    f"{_DELIVERY}.non_striker",
)


def _match_id() -> F.Column:
    return F.col("info.event.match_number").cast("string")


def document_balls(docs: DataFrame, *extra: str) -> DataFrame:
    """One row per delivery: ``match_id, team, over, ball, d`` plus ``extra``
    document columns, where ``d`` is the delivery struct and ``ball`` its
    1-based position in the over."""
    innings = docs.select(*extra, _match_id().alias("match_id"), F.explode("innings").alias("i"))
    overs = innings.select(
        *extra, "match_id", F.col("i.team").alias("team"), F.explode("i.overs").alias("o")
    )
    return overs.select(
        *extra,
        "match_id",
        "team",
        F.col("o.over").alias("over"),
        F.posexplode("o.deliveries").alias("pos", "d"),
    ).withColumn("ball", F.col("pos") + 1)


def flatten_documents(docs: DataFrame) -> DataFrame:
    """Unnest documents into the 13-field delivery event.

    ``match_id`` is the match number as decimal text (NULL when missing),
    ``inning`` and ``team`` the innings' team, ``ball`` the 1-based position in
    the over. Missing wides or no-balls count as 0; dismissals, byes, leg-byes
    and powerplays are not carried. A document present twice yields its rows
    twice.
    """
    b = document_balls(docs)
    return b.select(
        "match_id",
        F.col("team").alias("inning"),
        "over",
        "ball",
        F.col("d.batter").alias("batsman"),
        F.col("d.bowler").alias("bowler"),
        F.col("d.non_striker").alias("non_striker"),
        F.col("d.runs.batter").alias("runs_batter"),
        F.col("d.runs.extras").alias("runs_extras"),
        F.col("d.runs.total").alias("runs_total"),
        zero_if_null("d.extras.wides").alias("extras_wides"),
        zero_if_null("d.extras.noballs").alias("extras_no_balls"),
        "team",
    ).select(*EVENT_COLUMNS)


def document_wickets(docs: DataFrame) -> DataFrame:
    """One row per recorded dismissal, with the delivery it fell on."""
    b = document_balls(docs, "file_name")
    w = b.select(
        "file_name",
        "match_id",
        F.col("team").alias("inning"),
        "over",
        "ball",
        F.col("d.batter").alias("batter"),
        F.col("d.bowler").alias("bowler"),
        F.explode("d.wickets").alias("w"),
    )
    return w.select(
        "file_name",
        "match_id",
        "inning",
        "over",
        "ball",
        "batter",
        "bowler",
        F.col("w.player_out").alias("player_out"),
        F.col("w.kind").alias("kind"),
        F.coalesce(
            F.transform("w.fielders", lambda f: f.getField("name")),
            F.array().cast("array<string>"),
        ).alias("fielders"),
    )


def document_phase_wickets(docs: DataFrame) -> DataFrame:
    """Runs, legal balls, wickets and run rate per innings and match phase.

    Innings are told apart by their place in the document, so a super over
    stays apart from its team's innings. A document present twice gives its
    rows twice, under its two file names.
    """
    overs = docs.select(
        "file_name", _match_id().alias("match_id"), F.posexplode("innings").alias("at", "i")
    ).select(
        "file_name", "match_id", (F.col("at") + 1).alias("innings_no"), F.col("i.team").alias("batting_team"),
        F.explode("i.overs").alias("o"),
    )
    deliveries = overs.select(
        "file_name", "innings_no", "match_id", "batting_team", match_phase("o.over").alias("match_phase"),
        F.explode("o.deliveries").alias("d"),
    )
    legal = (zero_if_null("d.extras.wides") == 0) & (zero_if_null("d.extras.noballs") == 0)
    return (
        deliveries.groupBy("file_name", "innings_no", "match_id", "batting_team", "match_phase")
        .agg(
            F.sum(zero_if_null("d.runs.total")).cast("bigint").alias("phase_runs"),
            F.count_if(legal).alias("phase_legal_balls"),
            F.sum(_len(F.col("d.wickets"))).cast("bigint").alias("phase_wickets_lost"),
        )
        .withColumn("phase_run_rate", runs_per_over("phase_runs", "phase_legal_balls"))
    )


def _len(c: F.Column) -> F.Column:
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(c))


def match_index(docs: DataFrame) -> DataFrame:
    """One summary row per document: id, date, venue, teams, toss, result,
    innings and delivery counts."""
    deliveries = F.aggregate(
        F.coalesce(F.col("innings"), F.array()),
        F.lit(0).cast("bigint"),
        lambda acc, i: acc
        + F.aggregate(
            F.coalesce(i.getField("overs"), F.array()),
            F.lit(0).cast("bigint"),
            lambda a, o: a + _len(o.getField("deliveries")),
        ),
    )
    return docs.select(
        "file_name",
        _match_id().alias("match_id"),
        F.get(F.col("info.dates"), 0).alias("match_date"),
        F.col("info.season").alias("season"),
        F.col("info.venue").alias("venue"),
        F.col("info.city").alias("city"),
        F.get(F.col("info.teams"), 0).alias("team1"),
        F.get(F.col("info.teams"), 1).alias("team2"),
        F.col("info.toss.winner").alias("toss_winner"),
        F.col("info.toss.decision").alias("toss_decision"),
        F.col("info.outcome.winner").alias("winner"),
        F.col("info.outcome.result").alias("result"),
        F.size("innings").alias("innings"),
        deliveries.alias("deliveries"),
    )


_PROBLEM = "array<struct<problem:string,innings_team:string,over:int>>"


def document_problems(docs: DataFrame) -> DataFrame:
    """Documents lacking what the delivery flatten relies on, one row per problem.

    Problems: ``no_match_number``, ``no_innings`` (NULL or empty), ``empty_over``
    (once per over with no deliveries) and ``no_non_striker`` (once per
    delivery). Document-level problems have NULL team and over. Every problem is
    found in a single pass over each document.
    """
    empty = f"CAST(array() AS {_PROBLEM})"
    problems = F.expr(
        f"""
        concat(
          CASE WHEN info.event.match_number IS NULL
               THEN array(named_struct('problem', 'no_match_number',
                                       'innings_team', CAST(NULL AS STRING),
                                       'over', CAST(NULL AS INT)))
               ELSE {empty} END,
          CASE WHEN innings IS NULL OR size(innings) = 0
               THEN array(named_struct('problem', 'no_innings',
                                       'innings_team', CAST(NULL AS STRING),
                                       'over', CAST(NULL AS INT)))
               ELSE {empty} END,
          coalesce(flatten(transform(innings, i ->
            coalesce(flatten(transform(i.overs, o ->
              concat(
                CASE WHEN o.deliveries IS NULL OR size(o.deliveries) = 0
                     THEN array(named_struct('problem', 'empty_over',
                                             'innings_team', i.team, 'over', o.over))
                     ELSE {empty} END,
                coalesce(transform(filter(o.deliveries, d -> d.non_striker IS NULL),
                                   d -> named_struct('problem', 'no_non_striker',
                                                     'innings_team', i.team, 'over', o.over)),
                         {empty})
              ))), {empty}))), {empty})
        )
        """
    )
    return docs.select("file_name", F.explode(problems).alias("p")).select(
        "file_name", "p.problem", "p.innings_team", "p.over"
    )


def _innings_runs(innings: F.Column) -> F.Column:
    """Total runs of one innings struct, folded over its overs and deliveries
    (NULL runs count as 0)."""
    return F.aggregate(
        F.coalesce(innings.getField("overs"), F.array()),
        F.lit(0).cast("bigint"),
        lambda acc, o: acc
        + F.aggregate(
            F.coalesce(o.getField("deliveries"), F.array()),
            F.lit(0).cast("bigint"),
            lambda a, d: a + F.coalesce(d.getField("runs").getField("total"), F.lit(0)),
        ),
    )


def venue_scoring(docs: DataFrame) -> DataFrame:
    """Par scores per venue (non-NULL): documents with a first innings, the
    average first- and second-innings totals (rounded half up to 2 decimals)
    and the highest of them. Super-over innings (third and later) are left
    out. Each document's totals are folded from its own innings list, so the
    only shuffle is the per-venue aggregation."""
    firsts = docs.where(F.col("info.venue").isNotNull()).select(
        F.col("info.venue").alias("venue"),
        F.when(F.size("innings") >= 1, _innings_runs(F.get("innings", 0))).alias("first"),
        F.when(F.size("innings") >= 2, _innings_runs(F.get("innings", 1))).alias("second"),
    )
    return (
        firsts.where(F.col("first").isNotNull())
        .groupBy("venue")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.round(F.avg("first"), 2).alias("first_innings_avg"),
            F.round(F.avg("second"), 2).alias("second_innings_avg"),
            F.greatest(F.max("first"), F.max("second")).alias("highest_total"),
        )
    )


def toss_decisions(docs: DataFrame) -> DataFrame:
    """Per toss decision: documents with a toss winner, a decision and a match
    winner; how many the toss winner went on to win; that share in percent
    (half up, 2 decimals)."""
    decided = docs.where(
        F.col("info.toss.decision").isNotNull()
        & F.col("info.toss.winner").isNotNull()
        & F.col("info.outcome.winner").isNotNull()
    )
    return (
        decided.groupBy(F.col("info.toss.decision").alias("decision"))
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.count_if(F.col("info.toss.winner") == F.col("info.outcome.winner")).alias(
                "toss_winner_won"
            ),
        )
        .withColumn(
            "win_pct", F.round(F.try_divide("toss_winner_won", "matches") * F.lit(100.0), 2)
        )
    )
