"""Command line: run the jobs with arguments instead of prompts.

    python -m roomledger report room_profile --data /data/folder --out /lake/profile.json
    python -m roomledger load --room-files ... --student-files ... --warehouse /lake/dorm
    python -m roomledger run --room-files ... --student-files ... --warehouse /lake/dorm \\
        --output /lake/reports --format xml --limit 5 --as-of 2024-06-15
    python -m roomledger feed --rooms /landing/rooms --students /landing/students \\
        --warehouse /lake/feed --checkpoint /lake/feed_checkpoint

The session comes from spark-submit or the environment, with the settings of
`roomledger.session.RECOMMENDED_CONF` applied to it. Jobs that stage data need
spark.checkpoint.dir set to a folder every executor reaches.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from roomledger.plans import jobs
from roomledger.plans.load_job import incremental_load
from roomledger.plans.named_reports import DEFAULT_LIMIT, save_named_report
from roomledger.plans.named_reports import REPORTS as NAMED_REPORTS
from roomledger.plans.report_run import report_run
from roomledger.session import build_session
from roomledger.sources.export import FORMATS, export_result
from roomledger.sources.json_files import read_json_folder
from roomledger.sources.tables import read_files, read_rooms, read_students, table_path
from roomledger.streaming.feed import start_feed

# Reports that take the data folder alone, by name.
REPORTS = {
    "room_occupancy": jobs.room_occupancy,
    "youngest_rooms": jobs.youngest_rooms,
    "widest_age_spread_rooms": jobs.widest_age_spread_rooms,
    "mixed_sex_rooms": jobs.mixed_sex_rooms,
    "room_mean_age": jobs.room_mean_age,
    "room_age_spread": jobs.room_age_spread,
    "room_sex_count": jobs.room_sex_count,
    "room_profile": jobs.room_profile,
    "empty_rooms": jobs.empty_rooms,
    "stored_orphans": jobs.stored_orphans,
    "room_name_issues": jobs.room_name_issues,
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="roomledger", description=__doc__.split("\n\n")[0])
    commands = parser.add_subparsers(dest="command", required=True)

    report = commands.add_parser("report", help="run one room report and export it")
    report.add_argument("name", choices=sorted(REPORTS))
    report.add_argument("--data", required=True, help="folder with rooms.parquet and students.parquet")
    report.add_argument("--out", required=True, help="target; its format is json unless it ends in .xml")

    report.add_argument("--limit", type=int, help="rows of youngest_rooms and widest_age_spread_rooms")
    report.add_argument("--as-of", help="date that ages are counted to, such as 2024-06-15")

    save = commands.add_parser("save", help="save a report under its usual name as output.json or output.xml")
    save.add_argument("query", choices=NAMED_REPORTS)
    save.add_argument("--data", required=True, help="folder with rooms.parquet and students.parquet")
    save.add_argument("--out", required=True, help="folder for the output")
    save.add_argument("--limit", type=int, default=DEFAULT_LIMIT)
    save.add_argument("--as-of")
    save.add_argument("--format", default="json", choices=FORMATS)

    load = commands.add_parser("load", help="load delivered files into a warehouse")
    run = commands.add_parser("run", help="load, report, export and lay out")
    for command in (load, run):
        command.add_argument("--room-files", required=True)
        command.add_argument("--student-files", required=True)
        command.add_argument("--warehouse", required=True)
        command.add_argument("--database")
        command.add_argument("--json", action="store_true", help="both are folders of JSON files, by run and arrival")
    run.add_argument("--output", required=True)
    run.add_argument("--format", default="json")
    run.add_argument("--limit", type=int, default=5)
    run.add_argument("--as-of")

    feed = commands.add_parser("feed", help="load files continuously as they land")
    feed.add_argument("--rooms", required=True)
    feed.add_argument("--students", required=True)
    feed.add_argument("--warehouse", required=True)
    feed.add_argument("--checkpoint", required=True)
    feed.add_argument("--json", action="store_true", help="the folders hold JSON files, by run and arrival")
    feed.add_argument("--every", help="trigger interval such as '1 minute'; default: load what landed and stop")
    return parser


def main(argv: list[str] | None = None) -> int:
    parser = _parser()
    args = parser.parse_args(argv)
    spark = build_session()
    read = read_json_folder if getattr(args, "json", False) else read_files
    if args.command == "report":
        fmt = "xml" if args.out.rstrip("/").endswith(".xml") else "json"
        given = {name: value for name, value in (("limit", args.limit), ("as_of", args.as_of)) if value is not None}
        refused = given.keys() - inspect.signature(REPORTS[args.name]).parameters.keys()
        if refused:
            parser.error(f"{args.name} takes no {' or '.join(sorted(refused))}")
        if args.limit is not None and args.limit < 0:
            parser.error("--limit must not be negative")
        export_result(REPORTS[args.name](spark, args.data, **given), args.out, fmt)
    elif args.command == "save":
        tables = read_rooms(spark, table_path(args.data, "rooms")), read_students(spark, table_path(args.data, "students"))
        try:
            save_named_report(*tables, args.query, args.out, args.limit, args.as_of, args.format)
        except ValueError as error:
            parser.error(str(error))
    elif args.command == "load":
        outcomes = incremental_load(
            spark, read(spark, args.room_files), read(spark, args.student_files), args.warehouse, args.database
        )
        outcomes.groupBy("kind", "outcome").count().orderBy("kind", "outcome").show(truncate=False)
    elif args.command == "run":
        counts = report_run(
            spark,
            read(spark, args.room_files),
            read(spark, args.student_files),
            args.warehouse,
            args.output,
            args.format,
            args.limit,
            args.as_of,
            args.database,
        )
        counts.show(truncate=False)
    else:
        query = start_feed(
            spark,
            args.rooms,
            args.students,
            args.warehouse,
            args.checkpoint,
            available_now=args.every is None,
            processing_time=args.every,
            json_files=args.json,
        )
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
