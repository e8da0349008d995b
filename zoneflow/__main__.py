"""Run a zoneflow job from the command line.

    python -m zoneflow stream --tables DIR --out DIR --checkpoint DIR [--window 60] [--slide 30]
                              [--attributes speed,co2,noise] [--style text|epoch|table] [--approx]
    python -m zoneflow windows --tables DIR --out DIR [--window 60] [--slide 30] [--attributes ...]
    python -m zoneflow ingest --tables DIR --out DIR [--limit N]
    python -m zoneflow ingest --positions FILE --emissions FILE --out DIR [--limit N]
    python -m zoneflow serve --source DIR --topic TOPIC... --out DIR --checkpoint DIR [--every SECONDS]

``stream`` runs the landmark stream over everything available in the observation feed
and stops; run it again with the same checkpoint to continue where it stopped.  With
``--every SECONDS`` it keeps running until stopped.
``windows`` writes batch window statistics as Parquet.  ``ingest`` pairs the two traces,
lands the observations and publishes one JSON message per observation, optionally only
the first N in file order, and lists the step times that only one trace has.  The traces are step
tables, or XML files, which are landed first.  ``serve`` keeps each landmark's latest results, from
the result topics of one or more processors, in a table.
"""

from __future__ import annotations

import argparse

from zoneflow.schemas import DEFAULT_LATENESS_S, DEFAULT_RADIUS_M, DEFAULT_WINDOW_S


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="zoneflow", description=__doc__.split("\n\n")[0])
    sub = p.add_subparsers(dest="job", required=True)
    for name in ("stream", "windows", "ingest", "serve"):
        s = sub.add_parser(name)
        if name != "serve":
            s.add_argument("--tables", required=name != "ingest", help="folder holding <table>.parquet inputs")
        s.add_argument("--out", required=True, help="output folder")
        s.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
        if name in ("stream", "windows"):
            s.add_argument("--window", type=int, default=DEFAULT_WINDOW_S, help="window size in seconds")
            s.add_argument("--slide", type=int, default=None, help="slide in seconds (default: the window)")
            s.add_argument("--attributes", default=None, help="comma list of metrics (default: all seven)")
            s.add_argument("--radius", type=float, default=DEFAULT_RADIUS_M, help="landmark radius in metres")
            s.add_argument("--approx", action="store_true", help="estimate vehicle counts (HyperLogLog++)")
        if name == "stream":
            s.add_argument("--checkpoint", required=True, help="checkpoint folder (shared storage)")
            s.add_argument("--lateness", type=int, default=DEFAULT_LATENESS_S, help="watermark delay in seconds")
            s.add_argument("--style", choices=("text", "epoch", "table"), default="text",
                           help="JSON results with UTC text or epoch-ms bounds, or a Parquet table")
            s.add_argument("--format", choices=("table", "text", "kafka"), default="table",
                           help="observation topic format: landed table, text folder or Kafka")
            s.add_argument("--topic", default="vehicle_messages",
                           help="observation topic (table name, folder under --source, or Kafka topic)")
            s.add_argument("--source", default=None,
                           help="where the topic lives (default: --tables; Kafka: bootstrap servers)")
            s.add_argument("--starting", choices=("earliest", "latest"), default="earliest",
                           help="first message of a new checkpoint (latest: only what arrives from now on)")
            s.add_argument("--every", type=float, default=None, metavar="SECONDS",
                           help="keep running, looking for new messages at this interval")
            s.add_argument("--out-topic", default=None,
                           help="publish JSON results to this Kafka topic; --out then names the brokers")
        if name == "serve":
            s.add_argument("--source", required=True, help="where the result topics live (Kafka: bootstrap servers)")
            s.add_argument("--topic", required=True, nargs="+", help="result topics, of one or more processors")
            s.add_argument("--format", choices=("table", "text", "kafka"), default="text", help="result topic format")
            s.add_argument("--checkpoint", required=True, help="checkpoint folder (shared storage)")
            s.add_argument("--by", choices=("window", "arrival"), default="window",
                           help="keep the result of the latest window, or the last to arrive")
            s.add_argument("--every", type=float, default=None, metavar="SECONDS",
                           help="keep running, looking for new results at this interval")
        if name == "ingest":
            s.add_argument("--positions", help="position trace XML, instead of --tables")
            s.add_argument("--emissions", help="emission trace XML, instead of --tables")
            s.add_argument("--limit", type=int, default=None, help="publish only the first N observations")
    return p


def run(spark, argv) -> None:
    """Run one job, given as command-line arguments, on an existing session."""
    parser = _parser()
    args = parser.parse_args(argv)
    if args.job == "ingest" and bool(args.tables) == bool(args.positions and args.emissions):
        parser.error("ingest takes either --tables or both --positions and --emissions")
    if args.job == "stream" and args.out_topic and args.style == "table":
        parser.error("--out-topic takes JSON results: --style text or epoch")
    from zoneflow.sources.tables import read_table

    count = "approx" if getattr(args, "approx", False) else "exact"
    if args.job == "stream":
        from zoneflow.sources.messages import stream_messages
        from zoneflow.streaming.landmark_stream import start_landmark_stream
        style = None if args.style == "table" else args.style
        feed = stream_messages(spark, args.source or args.tables, args.topic, args.format, args.starting,
                               checkpoint=args.checkpoint)
        query = start_landmark_stream(
            feed, read_table(spark, args.tables, "landmarks"), args.out, args.checkpoint,
            style, args.attributes, count, args.window, args.slide, args.radius, args.lateness,
            "kafka" if args.out_topic else "text", args.out_topic, args.every)
        query.awaitTermination()
    elif args.job == "serve":
        from zoneflow.operators.results import merge_results
        from zoneflow.sources.messages import stream_messages
        from zoneflow.streaming.latest import maintain_latest
        topics = [stream_messages(spark, args.source, topic, args.format) for topic in args.topic]
        arrival = "broker_time" if args.format == "text" else "msg_id"
        maintain_latest(merge_results(topics), args.out, args.checkpoint, args.by, arrival, args.every).awaitTermination()
    elif args.job == "windows":
        from zoneflow.plans.analytics import landmark_analytics
        landmark_analytics(spark, args.tables, args.radius, args.window, args.slide, args.attributes,
                           count).write.parquet(args.out)
    else:
        from zoneflow.plans.ingest import ingest_trace_files, ingest_traces
        if args.positions:
            ingest_trace_files(spark, args.positions, args.emissions, args.out, args.limit)
        else:
            ingest_traces(spark, args.tables, args.out, args.limit)


def main(argv=None) -> None:
    from zoneflow.session import build_session

    args = _parser().parse_args(argv)
    spark = build_session(args.master, f"zoneflow-{args.job}")
    try:
        run(spark, argv)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
