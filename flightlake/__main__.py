"""Command line for scheduled runs (``spark-submit`` a launcher, or
``python -m flightlake`` with a local or cluster master).

    python -m flightlake query NAME ROOT [--output PATH] [--format parquet|csv|json]
    python -m flightlake daily-metrics ROOT --date YYYY-MM-DD --metrics PATH --quarantine PATH
    python -m flightlake backfill ROOT --metrics PATH --quarantine PATH
    python -m flightlake quality METRICS_PATH --date YYYY-MM-DD [--as-of YYYY-MM-DD] [--report PATH]
    python -m flightlake stream SOURCE --output PATH --checkpoint PATH --preview PATH [--servers HOSTS] [--once]
    python -m flightlake publish FOLDER --output PATH [--servers HOSTS --topic NAME]
    python -m flightlake batch ROOT --date YYYY-MM-DD --metrics PATH --quarantine PATH --publish PATH [--table NAME]

``stream`` lands topic messages and fills the preview beside it until stopped;
SOURCE is a topic with ``--servers``, else a folder of landed records.
``publish`` turns landed snapshot documents into messages, in a folder and
on a topic where one is named.  ``batch`` is the scheduled daily batch.
``query`` runs one named query over the tables in ROOT and shows or writes
its rows; the others run the jobs behind the daily pipeline.  Exit status is
non-zero when a job fails (for example a quality breach).
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from flightlake.plans import batch, jobs, publish, queries
from flightlake.plans.tables import export_table
from flightlake.schemas import FLIGHT_METRICS_SCHEMA
from flightlake.session import build_session
from flightlake.sources.tables import read_flight, read_snapshot_documents, stream_path
from flightlake.streaming import feed, messages


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="flightlake")
    p.add_argument("--master", default=None, help="Spark master; default from spark-submit")
    sub = p.add_subparsers(dest="cmd", required=True)

    q = sub.add_parser("query", help="run a named query")
    q.add_argument("name")
    q.add_argument("root")
    q.add_argument("--output")
    q.add_argument("--format", default="parquet")

    d = sub.add_parser("daily-metrics", help="build one date of flight_metrics")
    d.add_argument("root")
    d.add_argument("--date", type=_date, required=True)
    d.add_argument("--metrics", required=True)
    d.add_argument("--quarantine", required=True)

    b = sub.add_parser("backfill", help="rebuild flight_metrics for every date")
    b.add_argument("root")
    b.add_argument("--metrics", required=True)
    b.add_argument("--quarantine", required=True)

    c = sub.add_parser("quality", help="quality verdict for one date")
    c.add_argument("metrics")
    c.add_argument("--date", type=_date, required=True)
    c.add_argument("--as-of", type=_date)
    c.add_argument("--report")

    t = sub.add_parser("stream", help="land topic messages and keep a preview")
    t.add_argument("source")
    t.add_argument("--output", required=True)
    t.add_argument("--checkpoint", required=True)
    t.add_argument("--preview", required=True)
    t.add_argument("--servers", help="brokers; SOURCE is then a topic")
    t.add_argument("--once", action="store_true", help="stop when all input is processed")

    u = sub.add_parser("publish", help="publish landed snapshot documents as messages")
    u.add_argument("folder")
    u.add_argument("--output", required=True)
    u.add_argument("--servers")
    u.add_argument("--topic")

    f = sub.add_parser("feed", help="publish, land and summarise snapshot documents as they arrive")
    f.add_argument("folder")
    f.add_argument("--topic", required=True, help="folder that holds the published messages")
    f.add_argument("--output", required=True)
    f.add_argument("--once", action="store_true", help="stop when all input is processed, and show the summaries")

    s = sub.add_parser("batch", help="the scheduled batch for one date")
    s.add_argument("root")
    s.add_argument("--date", type=_date, required=True)
    s.add_argument("--metrics", required=True)
    s.add_argument("--quarantine", required=True)
    s.add_argument("--publish", required=True)
    s.add_argument("--table", default="aviation.flight_metrics")

    args = p.parse_args(argv)
    spark = build_session(master=args.master)
    if args.cmd == "query":
        fn = getattr(queries, args.name, None)
        if fn is None or args.name.startswith("_") or args.name in ("sql_text", "latest_date"):
            p.error(f"unknown query {args.name!r}")
        df = fn(spark, args.root)
        if args.output:
            export_table(df, args.output, args.format)
        else:
            df.show(50, truncate=False)
    elif args.cmd == "daily-metrics":
        print(jobs.run_daily_metrics(read_flight(spark, args.root), args.date, _now(),
                                     args.metrics, args.quarantine))
    elif args.cmd == "backfill":
        print(jobs.run_metrics_backfill(read_flight(spark, args.root), _now(), args.metrics,
                                        args.quarantine))
    elif args.cmd == "stream":
        records = (messages.kafka_messages(spark, args.servers, args.source) if args.servers
                   else stream_path(spark, args.source, "messages"))
        trigger = None if args.once else "5 seconds"
        running = [messages.start_landing(records, args.output, f"{args.checkpoint}/landing",
                                          None if args.once else "as_fast_as_possible"),
                   messages.start_preview(records, args.preview, f"{args.checkpoint}/preview", trigger)]
        for query in running:
            query.awaitTermination()
    elif args.cmd == "publish":
        publish.publish_vectors(read_snapshot_documents(spark, args.folder), args.output)
        if args.servers:
            publish.publish_to_topic(spark.read.parquet(f"{args.output}/vectors"), args.servers, args.topic)
    elif args.cmd == "feed":
        documents = read_snapshot_documents(spark, args.folder, stream=True)
        if args.once:
            feed.run_feed(spark, documents, args.topic, args.output, _now()).show(50, truncate=False)
        else:
            feed.start_feed(spark, documents, args.topic, args.output)
            spark.streams.awaitAnyTermination()
    elif args.cmd == "batch":
        batch.run_scheduled_batch(spark, read_flight(spark, args.root), args.date, _now(), args.metrics,
                                  args.quarantine, args.publish, args.table).show(50, truncate=False)
    elif args.cmd == "quality":
        metrics = spark.read.schema(FLIGHT_METRICS_SCHEMA).parquet(args.metrics)
        as_of = args.as_of or dt.datetime.now(dt.timezone.utc).date()
        try:
            jobs.run_quality(spark, metrics, args.date, as_of, args.report, stored=spark.read.parquet(args.metrics))
        except Exception as ex:  # report the breach and fail the run
            print(ex, file=sys.stderr)
            return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
