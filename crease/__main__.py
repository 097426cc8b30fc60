"""Command-line jobs.

    python -m crease refresh  --events PATH --out DIR [--silver-partitions COLS]
    python -m crease publish  --docs PATH [--json] (--folder DIR | --kafka SERVERS) [--topic T]
    python -m crease ingest   (--folder DIR | --kafka SERVERS) --bronze DIR --checkpoint DIR [--once]
    python -m crease live     (--folder DIR | --kafka SERVERS) --bronze DIR --out DIR --checkpoints DIR
                              [--once] [--console-rows N] [--max-offsets N] [--from-bronze]

``refresh`` is the scheduled batch: landed events to silver, gold, alerts and
the four dashboard files. ``publish`` flattens match documents onto the event
transport. ``ingest`` lands the feed in the raw table; ``live`` additionally
keeps the team, batter and bowler running totals, and waits until any of its
queries stops. Paths may be on any file system Spark can reach; checkpoints
must be on shared storage. Submit with ``spark-submit -m crease`` or run under
a local Python with pyspark installed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from crease.functions.schemas import LANDED_SCHEMA
from crease.plans.documents import publish_documents
from crease.plans.refresh import refresh
from crease.sources import codec, documents, sinks, tables, transport
from crease.streaming import ingest, live


def _source(spark: SparkSession, args) -> object:
    if args.kafka:
        return transport.read_kafka_stream(spark, args.kafka, args.topic, args.max_offsets)
    return transport.read_folder_stream(spark, args.folder, max_files=args.max_files)


def main(argv: list[str] | None = None) -> int:
    """Parse ``argv`` (default: the process arguments), run one job, return
    the exit status."""
    parser = argparse.ArgumentParser(prog="python -m crease")
    sub = parser.add_subparsers(dest="command", required=True)

    r = sub.add_parser("refresh", help="batch refresh from landed events")
    r.add_argument("--events", required=True, help="Parquet dataset of landed events")
    r.add_argument("--out", required=True, help="output folder for every layer")
    r.add_argument(
        "--silver-partitions",
        default=",".join(("match_id", "batting_team")),
        help="comma-separated silver partition columns; empty for none",
    )

    p = sub.add_parser("publish", help="publish match documents as delivery records")
    p.add_argument("--docs", required=True, help="Parquet table or folder of JSON documents")
    p.add_argument("--json", action="store_true", help="--docs is a folder of JSON files")

    for cmd in (sub.add_parser("ingest", help="land the feed in the raw table"),
                sub.add_parser("live", help="raw table plus running totals")):
        cmd.add_argument("--bronze", required=True, help="raw table folder (appended)")
        cmd.add_argument("--once", action="store_true", help="drain what is available, then stop")
        cmd.add_argument("--max-offsets", type=int, help="Kafka records per trigger at most")
        cmd.add_argument("--max-files", type=int, help="files of a folder per trigger at most")
        if cmd.prog.endswith("ingest"):
            cmd.add_argument("--checkpoint", required=True, help="checkpoint folder (shared storage)")
        else:
            cmd.add_argument("--out", required=True, help="folder for the running-total changelogs")
            cmd.add_argument(
                "--checkpoints", required=True, help="folder for one checkpoint per query"
            )
            cmd.add_argument(
                "--console-rows", type=int, default=0,
                help="also print this many rows of each running total per batch",
            )
            cmd.add_argument(
                "--from-bronze", action="store_true",
                help="running totals read the raw table, not the topic",
            )

    for cmd in (p, *[sub.choices[c] for c in ("ingest", "live")]):
        src = cmd.add_mutually_exclusive_group(required=True)
        src.add_argument("--folder", help="folder transport")
        src.add_argument("--kafka", help="Kafka bootstrap servers")
        cmd.add_argument("--topic", default=transport.DEFAULT_TOPIC, help="topic name")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"crease-{args.command}").getOrCreate()

    if args.command == "refresh":
        parts = tuple(c for c in args.silver_partitions.split(",") if c)
        outputs = refresh(sinks.read_table(spark, args.events, LANDED_SCHEMA), args.out.rstrip("/"), parts)
        for name, df in outputs.items():
            print(f"{name}\t{df.count()}")
    elif args.command == "publish":
        docs = tables.read_match_json(spark, args.docs) if args.json else spark.read.parquet(args.docs)
        if args.kafka:
            payloads = documents.flatten_documents(docs).select(
                codec.event_payload(match_id_as_number=True).alias("value")
            )
            transport.publish_to_kafka(payloads, args.kafka, args.topic)
        else:
            publish_documents(docs, args.folder, args.topic)
    elif args.command == "ingest":
        trigger = ingest.DRAIN if args.once else ingest.BRONZE_TRIGGER
        q = ingest.start_bronze(ingest.bronze_events(_source(spark, args)), args.bronze,
                                args.checkpoint, trigger)
        q.awaitTermination()
    else:
        trigger = ingest.DRAIN if args.once else None
        queries = live.start_live(
            _source(spark, args), args.bronze, args.out, args.checkpoints, trigger=trigger,
            from_bronze=args.from_bronze,
        )
        if args.console_rows:
            events = ingest.bronze_events(_source(spark, args))
            for build in (live.team_score, live.batting, live.bowling):
                queries[f"console_{build.__name__}"] = live.start_console(
                    build(events), args.console_rows, trigger
                )
        if args.once:
            live.drain(queries)
        else:
            spark.streams.awaitAnyTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
