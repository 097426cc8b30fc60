"""Wire format and match documents: round trips and malformed input."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from builders import delivery, events
from crease.functions.schemas import EVENT_COLUMNS, MATCH_DOC_SCHEMA, select_fields
from crease.sources import codec, documents


def test_encode_decode_round_trip_exact(spark):
    rows = [
        delivery(match_id="0104000123", batsman="Ådne Ørsted", non_striker=None),
        delivery(ball=2, runs_batter=None, team="Blue", inning="Blue "),
        {c: None for c in delivery()} | {"event_time": delivery()["event_time"]},
    ]
    df = events(spark, rows)
    back = codec.decode_records(codec.encode_events(df))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    payload = json.loads(codec.encode_events(df).first().value.decode("utf-8"))
    assert list(payload) == EVENT_COLUMNS and payload["non_striker"] is None


# The match documents below are invented for these tests.
def _doc(spark, docs):
    return spark.createDataFrame(docs, MATCH_DOC_SCHEMA)


def _delivery(batter, runs=0, extras=None, non_striker="NS", wickets=None):
    return (batter, "BW", non_striker, (runs, 0 if extras is None else sum(v or 0 for v in extras), runs + (0 if extras is None else sum(v or 0 for v in extras))),
            None if extras is None else (extras[0], extras[1], None, None), wickets)


def _info(number):
    return (20, "Town", ["2025-04-01"], ("Cup", number), "male", "T20", None, ("win", "Red", (5, None)), 20,
            None, None, "2025", "club", ["Red", "Blue"], ("bat", "Red"), "Ground")


def test_flatten_documents_edges(spark):
    docs = [
        ("a.json", ("1", "2025", 1), _info(58), [
            ("Red", [(0, [_delivery("X", 4), _delivery("Y", 0, (1, None)), _delivery("X", 1, non_striker=None)]),
                     (1, [])], None),
        ]),
        ("b.json", ("1", "2025", 1), _info(None), [("Blue", [(0, [_delivery("Q", 6)])], None)]),
        ("c.json", ("1", "2025", 1), _info(60), []),
    ]
    flat = documents.flatten_documents(_doc(spark, docs)).collect()
    assert len(flat) == 4
    a = [r for r in flat if r.match_id == "58"]
    assert [(r.ball, r.batsman, r.extras_wides, r.extras_no_balls, r.non_striker) for r in a] == [
        (1, "X", 0, 0, "NS"), (2, "Y", 1, 0, "NS"), (3, "X", 0, 0, None)
    ]
    b = [r for r in flat if r.batsman == "Q"][0]
    assert b.match_id is None and b.inning == b.team == "Blue"
    problems = sorted(
        (r.file_name, r.problem, r.innings_team, r.over)
        for r in documents.document_problems(_doc(spark, docs)).collect()
    )
    assert problems == [
        ("a.json", "empty_over", "Red", 1),
        ("a.json", "no_non_striker", "Red", 0),
        ("b.json", "no_match_number", None, None),
        ("c.json", "no_innings", None, None),
    ]
    idx = {r.file_name: r for r in documents.match_index(_doc(spark, docs)).collect()}
    assert idx["a.json"].deliveries == 3 and idx["c.json"].deliveries == 0 and idx["a.json"].team2 == "Blue"


def test_document_wickets(spark):
    w = [("X", "caught", [("F1",), ("F2",)]), ("Y", "bowled", [])]
    docs = [("a.json", ("1", "2025", 1), _info(9), [("Red", [(3, [_delivery("X", 0), _delivery("X", 0, wickets=w)])], None)])]
    got = [(r.over, r.ball, r.player_out, r.kind, list(r.fielders)) for r in documents.document_wickets(_doc(spark, docs)).collect()]
    assert got == [(3, 2, "X", "caught", ["F1", "F2"]), (3, 2, "Y", "bowled", [])]


def test_select_fields_steps_through_arrays():
    from crease.functions.schemas import select_fields

    s = select_fields(MATCH_DOC_SCHEMA, ["file_name", "info.event.match_number", "innings.overs.deliveries.extras.wides"])
    assert s.simpleString() == (
        "struct<file_name:string,info:struct<event:struct<match_number:int>>,"
        "innings:array<struct<overs:array<struct<deliveries:array<struct<extras:struct<wides:int>>>>>>>>"
    )
    assert select_fields(MATCH_DOC_SCHEMA, ["meta"]).simpleString() == (
        "struct<meta:struct<data_version:string,created:string,revision:int>>"
    )


def _nest(events):
    """Events with distinct (match, innings, over, ball) keys nested back into
    match documents: deliveries ordered by ball, overs by number, innings by
    team name."""
    d = events.select(
        "match_id", "inning", "over", "ball",
        F.struct(
            F.col("batsman").alias("batter"), "bowler", "non_striker",
            F.struct(F.col("runs_batter").alias("batter"), F.col("runs_extras").alias("extras"),
                     F.col("runs_total").alias("total")).alias("runs"),
            F.when((F.col("extras_wides") > 0) | (F.col("extras_no_balls") > 0),
                   F.struct(F.col("extras_wides").alias("wides"), F.col("extras_no_balls").alias("noballs"),
                            F.lit(None).cast("int").alias("legbyes"), F.lit(None).cast("int").alias("byes"))
                   ).alias("extras"),
            F.lit(None).cast(MATCH_DOC_SCHEMA["innings"].dataType.elementType["overs"].dataType
                             .elementType["deliveries"].dataType.elementType["wickets"].dataType).alias("wickets"),
        ).alias("d"),
    )
    overs = d.groupBy("match_id", "inning", "over").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("ball", "d"))), lambda x: x["d"]).alias("deliveries")
    )
    innings = overs.groupBy("match_id", "inning").agg(
        F.array_sort(F.collect_list(F.struct("over", "deliveries"))).alias("overs")
    )
    docs = innings.groupBy("match_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("inning").alias("team"), "overs",
                                             F.lit(None).cast(MATCH_DOC_SCHEMA["innings"].dataType.elementType["powerplays"].dataType).alias("powerplays")))).alias("innings")
    )
    return docs.select(
        F.concat(F.col("match_id"), F.lit(".json")).alias("file_name"),
        F.lit(None).cast(MATCH_DOC_SCHEMA["meta"].dataType).alias("meta"),
        F.struct(*[
            (F.struct(F.lit("Cup").alias("name"), F.col("match_id").cast("int").alias("match_number")).alias("event")
             if f.name == "event" else F.lit(None).cast(f.dataType).alias(f.name))
            for f in MATCH_DOC_SCHEMA["info"].dataType.fields
        ]).alias("info"),
        "innings",
    )


def test_nest_then_flatten_round_trip(spark):
    from builders import delivery, events

    rows = []
    for m in ("101", "102"):
        for team in ("Blue", "Red"):
            for o in range(3):
                for b in range(1, 8 if o == 1 else 7):
                    wide = 1 if (o == 1 and b == 3) else 0
                    rows.append(delivery(match_id=m, inning=team, over=o, ball=b, batsman=f"{team}{b % 2}",
                                         non_striker=None if b == 5 else f"{team}{(b + 1) % 2}",
                                         runs_batter=b % 4, runs_extras=wide, runs_total=b % 4 + wide,
                                         extras_wides=wide))
    ev = events(spark, rows).drop("event_time")
    flat = documents.flatten_documents(_nest(ev))
    assert sorted(map(tuple, flat.collect()), key=str) == sorted(map(tuple, ev.collect()), key=str)


def test_only_a_single_valid_object_decodes(spark):
    # Payloads deliberately damaged for this test.
    good = b'{"match_id": 5, "over": "x"}'
    bad = [b'{"match_id": 5} junk', b'{"match_id": 5}{"match_id": 6}', b'{"match_id": "\xff"}', b"[1]", b"", None]
    rows = spark.createDataFrame([(v,) for v in [good, *bad]], "value binary")
    found = rows.select(codec.is_json_object(), codec.decoded()["match_id"], codec.decoded()["over"]).collect()
    assert [tuple(r) for r in found] == [(True, "5", None)] + [(False, None, None)] * len(bad)


def test_phase_wickets_keep_super_overs_apart(spark):
    def over(number, *deliveries):
        return {"over": number, "deliveries": list(deliveries)}

    def ball(runs, wides=None, wickets=None):
        return {"runs": {"total": runs}, "extras": wides and {"wides": wides}, "wickets": wickets}

    out = [{"kind": "bowled"}]
    innings = [
        {"team": "Red", "overs": [over(5, ball(4), ball(1, wides=1), ball(None, wickets=out * 2)), over(6, ball(2))]},
        {"team": "Red", "overs": [over(0, ball(6, wickets=out)), over(1)]},
    ]
    docs = spark.createDataFrame([{"file_name": "f", "info": {"event": {"match_number": 7}}, "innings": innings}],
                                 select_fields(MATCH_DOC_SCHEMA, documents.PHASE_FIELDS))
    rows = sorted(map(tuple, documents.document_phase_wickets(docs).collect()))
    assert rows == [
        ("f", 1, "7", "Red", "Middle Overs", 2, 1, 0, 12.0),
        ("f", 1, "7", "Red", "Powerplay", 5, 2, 2, 15.0),
        ("f", 2, "7", "Red", "Powerplay", 6, 1, 1, 36.0),
    ]
