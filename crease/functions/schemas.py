"""Declared schemas for every table the engine reads or writes.

Reading with a declared schema instead of inference keeps ``match_id`` as text
(a zero-padded id such as ``0104000123`` must not come back as a number), lets
empty inputs keep their columns, and lets Spark prune nested fields it never
touches.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _fields(spec: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in spec])


# The thirteen fields of one delivery event as it travels on the feed.
EVENT_FIELDS: list[tuple[str, object]] = [
    ("match_id", StringType()),
    ("inning", StringType()),
    ("over", IntegerType()),
    ("ball", IntegerType()),
    ("batsman", StringType()),
    ("bowler", StringType()),
    ("non_striker", StringType()),
    ("runs_batter", IntegerType()),
    ("runs_extras", IntegerType()),
    ("runs_total", IntegerType()),
    ("extras_wides", IntegerType()),
    ("extras_no_balls", IntegerType()),
    ("team", StringType()),
]
EVENT_COLUMNS = [name for name, _ in EVENT_FIELDS]
EVENT_SCHEMA = _fields(EVENT_FIELDS)

# Landed events: the thirteen fields plus the time the record reached the feed.
LANDED_SCHEMA = _fields(EVENT_FIELDS + [("event_time", TimestampType())])
LANDED_COLUMNS = [f.name for f in LANDED_SCHEMA.fields]

# Raw (bronze) table: landed events plus the two per-delivery flags.
BRONZE_SCHEMA = _fields(
    EVENT_FIELDS
    + [
        ("event_time", TimestampType()),
        ("is_legal_delivery", IntegerType()),
        ("is_wicket", IntegerType()),
    ]
)
BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]

# Conformed (silver) per-delivery layer.
SILVER_SCHEMA = _fields(
    [
        ("match_id", StringType()),
        ("inning", StringType()),
        ("batting_team", StringType()),
        ("over", IntegerType()),
        ("ball", IntegerType()),
        ("event_time", TimestampType()),
        ("striker", StringType()),
        ("bowler", StringType()),
        ("non_striker", StringType()),
        ("total_runs", IntegerType()),
        ("batter_runs", IntegerType()),
        ("is_legal_delivery", IntegerType()),
        ("is_wicket", IntegerType()),
        ("match_phase", StringType()),
    ]
)
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]

# Transport record as a topic reader returns it.
RECORD_SCHEMA = _fields(
    [
        ("key", BinaryType()),
        ("value", BinaryType()),
        ("topic", StringType()),
        ("partition", IntegerType()),
        ("offset", LongType()),
        ("timestamp", TimestampType()),
        ("timestampType", IntegerType()),
    ]
)

# Gold tables.
BATTER_SCHEMA = _fields(
    [
        ("player_name", StringType()),
        ("match_id", StringType()),
        ("total_runs", LongType()),
        ("balls_faced", LongType()),
        ("strike_rate", DoubleType()),
    ]
)
BOWLER_SCHEMA = _fields(
    [
        ("player_name", StringType()),
        ("match_id", StringType()),
        ("runs_conceded", LongType()),
        ("legal_balls_bowled", LongType()),
        ("overs_bowled", DoubleType()),
        ("economy_rate", DoubleType()),
    ]
)
PHASE_SCHEMA = _fields(
    [
        ("match_id", StringType()),
        ("batting_team", StringType()),
        ("match_phase", StringType()),
        ("phase_runs", LongType()),
        ("phase_legal_balls", LongType()),
        ("phase_wickets_lost", LongType()),
        ("phase_run_rate", DoubleType()),
    ]
)

# Outlier alerts in their export order.
ALERT_SCHEMA = _fields(
    [
        ("metric_type", StringType()),
        ("player_name", StringType()),
        ("strike_rate", DoubleType()),
        ("sr_z_score", DoubleType()),
        ("economy_rate", DoubleType()),
        ("econ_z_score", DoubleType()),
        ("is_anomaly", BooleanType()),
        ("z_score_threshold", DoubleType()),
    ]
)
ALERT_COLUMNS = [f.name for f in ALERT_SCHEMA.fields]

# Nested match document, the public ball-by-ball layout with its maps stored as
# lists of structs.
_NAMES = ArrayType(StringType())
_DELIVERY = _fields(
    [
        ("batter", StringType()),
        ("bowler", StringType()),
        ("non_striker", StringType()),
        (
            "runs",
            _fields(
                [("batter", IntegerType()), ("extras", IntegerType()), ("total", IntegerType())]
            ),
        ),
        (
            "extras",
            _fields(
                [
                    ("wides", IntegerType()),
                    ("noballs", IntegerType()),
                    ("legbyes", IntegerType()),
                    ("byes", IntegerType()),
                ]
            ),
        ),
        (
            "wickets",
            ArrayType(
                _fields(
                    [
                        ("player_out", StringType()),
                        ("kind", StringType()),
                        ("fielders", ArrayType(_fields([("name", StringType())]))),
                    ]
                )
            ),
        ),
    ]
)
_OVER = _fields([("over", IntegerType()), ("deliveries", ArrayType(_DELIVERY))])
_INNINGS = _fields(
    [
        ("team", StringType()),
        ("overs", ArrayType(_OVER)),
        (
            "powerplays",
            ArrayType(
                _fields([("from", DoubleType()), ("to", DoubleType()), ("type", StringType())])
            ),
        ),
    ]
)
_INFO = _fields(
    [
        ("balls_per_over", IntegerType()),
        ("city", StringType()),
        ("dates", _NAMES),
        ("event", _fields([("name", StringType()), ("match_number", IntegerType())])),
        ("gender", StringType()),
        ("match_type", StringType()),
        (
            "officials",
            _fields(
                [
                    ("umpires", _NAMES),
                    ("tv_umpires", _NAMES),
                    ("match_referees", _NAMES),
                    ("reserve_umpires", _NAMES),
                ]
            ),
        ),
        (
            "outcome",
            _fields(
                [
                    ("result", StringType()),
                    ("winner", StringType()),
                    ("by", _fields([("runs", IntegerType()), ("wickets", IntegerType())])),
                ]
            ),
        ),
        ("overs", IntegerType()),
        ("players", ArrayType(_fields([("team", StringType()), ("names", _NAMES)]))),
        (
            "registry",
            ArrayType(_fields([("name", StringType()), ("identifier", StringType())])),
        ),
        ("season", StringType()),
        ("team_type", StringType()),
        ("teams", _NAMES),
        ("toss", _fields([("decision", StringType()), ("winner", StringType())])),
        ("venue", StringType()),
    ]
)
MATCH_DOC_SCHEMA = _fields(
    [
        ("file_name", StringType()),
        (
            "meta",
            _fields(
                [
                    ("data_version", StringType()),
                    ("created", StringType()),
                    ("revision", IntegerType()),
                ]
            ),
        ),
        ("info", _INFO),
        ("innings", ArrayType(_INNINGS)),
    ]
)


def select_fields(schema: StructType, paths: list[str] | tuple[str, ...]) -> StructType:
    """The part of ``schema`` holding only the dotted ``paths``.

    Arrays are stepped through, so ``innings.overs.over`` keeps the ``over``
    field of every over of every innings; a path ending at a struct keeps the
    whole struct. Reading with the result lets Parquet skip every other leaf.
    """
    tree: dict = {}
    for path in paths:
        node = tree
        parts = path.split(".")
        for i, part in enumerate(parts):
            if i == len(parts) - 1:
                node[part] = True
            elif node.get(part) is not True:
                node = node.setdefault(part, {})

    def keep(dtype, sub):
        if sub is True:
            return dtype
        if isinstance(dtype, ArrayType):
            return ArrayType(keep(dtype.elementType, sub), dtype.containsNull)
        return StructType(
            [StructField(f.name, keep(f.dataType, sub[f.name]), f.nullable)
             for f in dtype.fields if f.name in sub]
        )

    return keep(schema, tree)
