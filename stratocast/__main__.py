"""Command-line entry point: ``python -m stratocast <job> [options]``, or
``spark-submit`` on a script that calls ``stratocast.__main__.main``.

Streaming jobs run until stopped (or, with ``--available-now``, until their input is
drained); batch jobs run once. Topics are ``kafka://host:port/topic`` or a file-topic
folder; tables and checkpoints are folders on shared storage.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from stratocast.plans import stages
from stratocast.plans.workspace import apply_settings, materialize
from stratocast.operators.profiles import anomaly_baseline
from stratocast.operators import quality
from stratocast.sources.topics import KafkaTopic, read_topic
from stratocast.streaming import jobs


def endpoint(text: str) -> KafkaTopic | str:
    """``kafka://servers/topic`` -> KafkaTopic; anything else is a file-topic folder."""
    if text.startswith("kafka://"):
        servers, _, topic = text.removeprefix("kafka://").partition("/")
        return KafkaTopic(servers, topic)
    return text


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="stratocast", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="job", required=True)

    def streaming(name: str, help_text: str) -> argparse.ArgumentParser:
        s = sub.add_parser(name, help=help_text)
        s.add_argument("--source", required=True, type=endpoint)
        s.add_argument("--checkpoint", required=True)
        s.add_argument("--starting", default="latest", choices=["latest", "earliest"])
        s.add_argument("--available-now", action="store_true",
                       help="process what is available, then stop")
        return s

    s = streaming("grade", "live grading job: live topic -> graded topic")
    s.add_argument("--sink", required=True, type=endpoint)
    s = streaming("windows", "stateful sliding-window statistics")
    s.add_argument("--graded", action="store_true", help="the source is the graded topic")
    s.add_argument("--updates", help="table of changed rows per micro-batch (default: console)")
    s.add_argument("--watermark", help="e.g. '10 minutes'; emits closed windows only")
    s.add_argument("--output", help="window table when a watermark is set")
    s = streaming("archive", "archive every graded reading by country and city")
    s.add_argument("--graded", action="store_true", help="the source is the graded topic")
    s.add_argument("--path", required=True)
    s = streaming("anomalies", "graded topic + enriched profile -> anomaly topic and files")
    s.add_argument("--enriched", required=True, help="enriched profile table")
    s.add_argument("--sink", required=True, type=endpoint)
    s.add_argument("--path", required=True, help="anomaly file archive")

    b = sub.add_parser("load-history", help="append the whole history topic to the history table")
    b.add_argument("--source", required=True, type=endpoint)
    b.add_argument("--table", required=True)
    b = sub.add_parser("profile", help="history table -> monthly profile table")
    b.add_argument("--history", required=True)
    b.add_argument("--table", required=True)
    b = sub.add_parser("enrich", help="profile table -> enriched profile table")
    b.add_argument("--profile", required=True)
    b.add_argument("--table", required=True)
    b.add_argument("--incomplete", required=True, help="report of cities under twelve months")
    b.add_argument("--basis", default="profile", choices=["profile", "daily"])
    b.add_argument("--history", help="history table, for the daily basis")
    b = sub.add_parser("quarantine", help="live topic -> table of unusable records with reasons")
    b.add_argument("--source", required=True, type=endpoint)
    b.add_argument("--table", required=True)
    b = sub.add_parser("records", help="history table -> records topic message")
    b.add_argument("--history", required=True)
    b.add_argument("--sink", required=True, type=endpoint)
    return p


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.job in ("load-history", "profile", "enrich", "records", "quarantine"):
        if args.job == "quarantine":
            quality.write_quarantine(spark, quality.quarantine(read_topic(spark, args.source)), args.table)
        elif args.job == "load-history":
            stages.run_history_load(spark, args.source, args.table)
        elif args.job == "profile":
            stages.run_profile(spark, args.history, args.table)
        elif args.job == "enrich":
            stages.run_enrichment(spark, args.profile, args.table, args.incomplete,
                                     basis=args.basis, history_table=args.history)
        else:
            stages.run_records(spark, args.history, args.sink)
        return
    trigger = {"availableNow": True} if args.available_now else None
    if args.job == "grade":
        queries = [jobs.run_grading(spark, args.source, args.sink, args.checkpoint,
                                    starting=args.starting, trigger=trigger)]
    elif args.job == "windows":
        queries = [jobs.run_window_stats(spark, args.source, args.checkpoint, updates_path=args.updates,
                                         watermark=args.watermark, output_path=args.output,
                                         starting=args.starting, trigger=trigger,
                                         console=not args.updates and not args.watermark,
                                         graded_source=args.graded)]
    elif args.job == "archive":
        queries = [jobs.run_archive(spark, args.source, args.path, args.checkpoint,
                                    starting=args.starting, trigger=trigger, graded_source=args.graded)]
    else:
        snapshot = materialize(anomaly_baseline(stages.read_enriched(spark, args.enriched)), "baseline")
        baseline = snapshot
        graded = jobs.graded_topic_stream(spark, args.source, starting=args.starting)
        queries = jobs.run_anomalies(spark, graded, baseline, args.sink, args.path, args.checkpoint,
                                     trigger=trigger)
    if args.available_now:
        for q in queries:
            q.awaitTermination()
    else:
        jobs.await_any(spark, queries)


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"stratocast-{args.job}").getOrCreate()
    apply_settings(spark)
    run(spark, args)


if __name__ == "__main__":
    main(sys.argv[1:])
