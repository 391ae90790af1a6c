"""Command-line runner for the jobs.

    spark-submit --py-files citywx.zip -m citywx job community_report /data/raw --show 20
    python -m citywx refresh /data/raw /shared/citywx
    python -m citywx refresh-files /in/incidents /in/weather /in/stations.txt /in/communities.csv /shared/citywx
    python -m citywx stream /data/topic /shared/citywx /shared/citywx/checkpoints/reports
    python -m citywx stream reports /shared/citywx /shared/citywx/checkpoints/reports --kafka broker:9092
    python -m citywx compact /shared/citywx
    python -m citywx absorb /shared/citywx "2016-07-01 00:00:00"
    python -m citywx report /shared/citywx --community LOOP --type THEFT
    python -m citywx list
"""

from __future__ import annotations

import argparse
import inspect

from citywx.operators import reports
from citywx.plans import catalog, refresh
from citywx.session import build_session
from citywx.sources.topic import read_report_stream
from citywx.streaming import report_stream


def _jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(catalog, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == catalog.__name__}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="citywx")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    job = sub.add_parser("job", help="run one job over a folder of raw tables")
    job.add_argument("name")
    job.add_argument("data_dir")
    job.add_argument("--output", help="write the result as Parquet here")
    job.add_argument("--show", type=int, default=0, help="print this many rows")
    ref = sub.add_parser("refresh", help="recompute all views below a root folder")
    ref.add_argument("data_dir")
    ref.add_argument("root")
    ref.add_argument("--reset-stream-increments", action="store_true")
    delivered = sub.add_parser("refresh-files", help="recompute all views from the files as delivered")
    for name, text in (("incidents", "the incident CSV"), ("weather", "the folder of daily weather files"),
                       ("stations", "the station list"), ("communities", "the community CSV"), ("root", None)):
        delivered.add_argument(name, help=text)
    stream = sub.add_parser("stream", help="consume the report topic into increments")
    stream.add_argument("source", help="a folder of topic files, or the topic's name with --kafka")
    stream.add_argument("root")
    stream.add_argument("checkpoint")
    stream.add_argument("--every", help="run continuously with this trigger interval, e.g. '30 seconds'")
    stream.add_argument("--kafka", metavar="SERVERS", help="read the topic from these Kafka servers")
    compact = sub.add_parser("compact", help="rewrite the stream's increments as few files, while it is stopped")
    compact.add_argument("root")
    absorb = sub.add_parser("absorb", help="move reports received before a time from the increments into the batch views")
    absorb.add_argument("root")
    absorb.add_argument("cutoff", help="UTC, e.g. '2016-07-01 00:00:00'")
    report = sub.add_parser("report", help="print a report from the published views and the stream's increments")
    report.add_argument("root")
    report.add_argument("--community")
    report.add_argument("--type", help="an incident type such as THEFT")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(_jobs().items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    spark = build_session()
    if args.command == "job":
        result = _jobs()[args.name](spark, args.data_dir)
        if args.output:
            result.write.mode("errorifexists").parquet(args.output)
        if args.show:
            result.show(args.show, truncate=False)
    elif args.command == "refresh":
        refresh.refresh_all_views(spark, args.data_dir, args.root,
                                  reset_stream_increments=args.reset_stream_increments).show()
    elif args.command == "refresh-files":
        refresh.refresh_from_files(spark, args.incidents, args.weather, args.stations, args.communities,
                                   args.root).show(truncate=False)
    elif args.command == "stream":
        if args.kafka:
            options = {"kafka.bootstrap.servers": args.kafka, "subscribe": args.source}
            source = read_report_stream(spark, "kafka", options)
        else:
            source = read_report_stream(spark, "parquet", path=args.source)
        query = report_stream.start_report_stream(
            source, args.root, args.checkpoint, available_now=args.every is None, processing_time=args.every)
        query.awaitTermination()
    elif args.command == "compact":
        report_stream.compact_increments(spark, args.root)
    elif args.command == "absorb":
        refresh.absorb_reports(spark, args.root, args.cutoff)
    elif args.command == "report":
        views = refresh.views_with_increments(spark, args.root)
        reports.report(views, args.community, args.type).show(100, truncate=False)


if __name__ == "__main__":
    main()
