"""The command line: ``python -m tripstrata <command>``, or ``spark-submit tripstrata/__main__.py <command>``."""

import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tripstrata import catalog
from tripstrata.errors import MissingInput, TripDataError
from tripstrata.explore.profile import profile
from tripstrata.plans.available_months import load_available_months
from tripstrata.plans.compaction import compact, estimate_file_count
from tripstrata.plans.enriched import publish_with_zones
from tripstrata.plans.incremental import (
    IncrementalSilverTable,
    load_arrived_files,
    read_load_history,
)
from tripstrata.plans.marts import ALL_MARTS, MartStore
from tripstrata.plans.refresh import Warehouse
from tripstrata.plans.restatement import VersionedPeriodMart
from tripstrata.plans.silver import Staging
from tripstrata.plans.stored_layers import StoredLayers
from tripstrata.plans.yearly import YearPartitionedSilverTable
from tripstrata.quality.quarantine import validate
from tripstrata.quality.reconcile import verify_layer_totals
from tripstrata.quality.schema_history import get_column_history
from tripstrata.session import create_session
from tripstrata.sources.feeds import FEEDS, Feed
from tripstrata.sources.monthly import find_monthly_files, read_monthly_files
from tripstrata.sources.raw_data import open_raw
from tripstrata.sources.scratch import clean_up_scratch_tables
from tripstrata.sources.tables import overwrite_and_read
from tripstrata.sources.zones import ZONE_FILE, read_zone_csv
from tripstrata.streaming import marts as streamed_marts
from tripstrata.streaming.landing import Landing, await_queries
from tripstrata.streaming.silver import start_distinct_trips, start_silver_ingest
from tripstrata.streaming.spells import start_busy_spells
from tripstrata.study import DEFAULT_STUDY_WINDOW, StudyWindow

SERVICES = {feed.service: feed for feed in FEEDS}
MARTS = {mart.name: mart for mart in ALL_MARTS}
STREAMS = (
    "silver",
    "distinct-trips",
    "trips-by-period",
    "mode-shift",
    "borough-hourly",
    "busy-spells",
)
LOCATION_HELP = {
    "raw": "folder of raw data: monthly files with the zone lookup, or a snapshot",
    "monthly": "folder of monthly files, <service>_tripdata_<YYYY>-<MM>.parquet",
    "staging": "folder of silver tables",
    "marts": "folder of marts",
    "zones": "the zone lookup, a CSV file with a header",
    "target": "folder in which the job keeps its table",
    "landing": "folder with one subfolder of arriving files per raw layout",
    "checkpoint": "shared folder in which the stream keeps its progress",
}


def _show(rows: DataFrame, args: Namespace, *order: str) -> None:
    (rows.orderBy(*order) if order else rows).show(args.rows, truncate=False)


def _staging(spark: SparkSession, args: Namespace) -> Staging:
    return Staging(spark, args.staging, args.window, dict(args.split))


def _get_selected_feeds(args: Namespace) -> list[Feed]:
    return [SERVICES[service] for service in args.services]


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse.over(
        open_raw(spark, args.raw, args.window),
        args.staging,
        args.marts,
        dict(args.split),
    )


def _read_revisions(spark: SparkSession, args: Namespace) -> dict[Feed, DataFrame]:
    found = {
        feed: files
        for feed in FEEDS
        if (files := find_monthly_files(spark, args.monthly, feed))
    }
    if not found:
        raise MissingInput(f"{args.monthly} holds no monthly file")
    return {
        feed: read_monthly_files(spark, feed, files.values()).withColumn(
            "revision", lit(args.revision)
        )
        for feed, files in found.items()
    }


def run_refresh(spark: SparkSession, args: Namespace) -> None:
    """Rebuild both silver tables and all five marts, timing each stage."""
    warehouse = _open_warehouse(spark, args)
    _show(
        warehouse.refresh_report(warehouse.refresh(args.resume, args.side_by_side)),
        args,
    )


def run_build_silver(spark: SparkSession, args: Namespace) -> None:
    """Replace one silver table from raw files."""
    staging = _staging(spark, args)
    feed = SERVICES[args.service]
    if args.only_year:
        YearPartitionedSilverTable(staging, feed).rebuild_year(
            args.files, args.only_year
        )
    elif args.by_year:
        YearPartitionedSilverTable(staging, feed).build(args.files)
    else:
        staging.build(feed, args.files)


def run_build_marts(spark: SparkSession, args: Namespace) -> None:
    """Replace one or more marts, reading each silver table once."""
    store = MartStore(spark, args.marts)
    marts = [MARTS[name] for name in dict.fromkeys(args.names)]
    store.build(marts, _staging(spark, args), args.zones)
    for mart in marts:
        _show(store.read(mart), args, *mart.key)


def run_ingest(spark: SparkSession, args: Namespace) -> None:
    """Conform the study years' monthly files that exist, and list the missing months."""
    report = load_available_months(
        spark, args.monthly, args.target, args.window.years, _get_selected_feeds(args)
    )
    _show(report, args, "service", "year", "month")


def run_load_new(spark: SparkSession, args: Namespace) -> None:
    """Add the monthly files that are not yet loaded to the silver tables."""
    staging = _staging(spark, args)
    load_arrived_files(staging, args.monthly, _get_selected_feeds(args))
    _show(
        read_load_history(staging, _get_selected_feeds(args)),
        args,
        "mode",
        "file_month",
    )


def run_load_reissued(spark: SparkSession, args: Namespace) -> None:
    """Replace files in the silver tables by a folder of their newer editions."""
    for feed, editions in _read_revisions(spark, args).items():
        IncrementalSilverTable(_staging(spark, args), feed).apply_editions(editions)


def run_restate(spark: SparkSession, args: Namespace) -> None:
    """Merge a folder of editions into the versioned monthly mart, and show the months that change."""
    mart = VersionedPeriodMart(spark, args.target, args.window)
    before = mart.latest_version()
    after = mart.merge(
        {feed.mode: editions for feed, editions in _read_revisions(spark, args).items()}
    )
    _show(
        mart.compare(before, after).filter("action <> 'unchanged'"),
        args,
        "year",
        "month",
        "mode",
    )


def run_compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a silver table as even files, of a given number or size."""
    staging = _staging(spark, args)
    feed = SERVICES[args.service]
    compact(
        staging, feed, args.files or estimate_file_count(staging, feed, args.megabytes)
    )


def run_publish_trips(spark: SparkSession, args: Namespace) -> None:
    """Write the silver trips with the borough and zone name of both ends."""
    publish_with_zones(
        _staging(spark, args).trips(), read_zone_csv(spark, args.zones), args.target
    )


def run_quarantine(spark: SparkSession, args: Namespace) -> None:
    """Split the raw rows into accepted trips and a quarantine."""
    raw = open_raw(spark, args.raw)
    validate(raw.all_reported(), raw.zones(), args.target, args.window)


def run_reconcile(spark: SparkSession, args: Namespace) -> None:
    """Check that raw, silver and mart totals agree, and fail if they do not."""
    _show(verify_layer_totals(_open_warehouse(spark, args)), args, "mode")


def run_schema_history(spark: SparkSession, args: Namespace) -> None:
    """List the columns that change type or come and go across a service's monthly files."""
    history = get_column_history(spark, [args.monthly], SERVICES[args.service])
    _show(history, args, "status", "column_name", "first_file")


def run_profile(spark: SparkSession, args: Namespace) -> None:
    """Show the schema, row count and a few rows of any Parquet data."""
    for pattern in args.patterns:
        for table in profile(spark, pattern):
            _show(table, args)


def run_stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a table current from a landing folder, resuming where the last run stopped."""
    landing = Landing(
        spark, args.landing, args.files_per_batch, args.interval, args.window
    )
    marts = MartStore(spark, args.target)
    match args.job:
        case "silver":
            await_queries(
                start_silver_ingest(
                    landing, Staging(spark, args.target), args.checkpoint
                )
            )
        case "distinct-trips":
            await_queries(
                [
                    start_distinct_trips(
                        landing, f"{args.target}/distinct_trips", args.checkpoint
                    )
                ]
            )
        case "trips-by-period":
            await_queries(
                [streamed_marts.start_trips_by_period(landing, marts, args.checkpoint)]
            )
        case "mode-shift":
            await_queries(
                [streamed_marts.start_mode_shift(landing, marts, args.checkpoint)]
            )
        case "busy-spells":
            await_queries([start_busy_spells(landing, marts, args.checkpoint)])
        case "borough-hourly":
            zones = read_zone_csv(spark, args.zones or f"{args.landing}/{ZONE_FILE}")
            await_queries(
                [
                    streamed_marts.start_borough_hourly(
                        landing, zones, marts, args.checkpoint
                    )
                ]
            )


def run_report(spark: SparkSession, args: Namespace) -> None:
    """Run a named report on the raw data, or on stored silver tables and marts."""
    if bool(args.raw) == bool(args.staging or args.marts):
        raise MissingInput("give either --raw, or --staging, --marts or both")
    source = args.raw or StoredLayers(spark, args.staging, args.marts, args.zones)
    result = catalog.REPORTS[args.name](spark, open_raw(spark, source, args.window))
    if args.explain:
        result.explain("formatted")
    else:
        _show(
            (
                overwrite_and_read(result, f"{args.target}/{args.name}")
                if args.target
                else result
            ),
            args,
        )


def list_reports() -> None:
    for topic, reports in catalog.REPORTS_BY_TOPIC.items():
        print(topic)
        for report in reports:
            print(f"  {report.__name__:28}{report.__doc__}")


def _setting(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError(f"expected KEY=VALUE, got {text}")
    return key, value


def _split_size(text: str) -> tuple[str, int]:
    service, _, megabytes = text.partition("=")
    if service not in SERVICES or not megabytes.isdigit():
        raise ArgumentTypeError(
            f"expected SERVICE=MEGABYTES for {' or '.join(SERVICES)}, got {text}"
        )
    return service, int(megabytes)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tripstrata", description="Layered trip-record analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add(
        run: Callable[[SparkSession, Namespace], None],
        *locations: str,
        windowed: bool = True,
    ) -> ArgumentParser:
        name = run.__name__.removeprefix("run_").replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run, years=None, start=None, split=[])
        for location in locations:
            command.add_argument(
                f"--{location}", required=True, help=LOCATION_HELP[location]
            )
        if windowed:
            command.add_argument(
                "--years",
                type=int,
                nargs="+",
                help=f"study years (default: {DEFAULT_STUDY_WINDOW.years})",
            )
            command.add_argument(
                "--start",
                type=date.fromisoformat,
                help=f"first study day (default: {DEFAULT_STUDY_WINDOW.start})",
            )
        command.add_argument(
            "--conf",
            type=_setting,
            action="append",
            default=[],
            help="a Spark setting, KEY=VALUE",
        )
        command.add_argument(
            "--rows",
            type=int,
            default=100,
            help="rows to print per table (default: %(default)s)",
        )
        return command

    split = {
        "type": _split_size,
        "action": "append",
        "help": "a service's read split size, SERVICE=MEGABYTES",
    }
    command = add(run_refresh, "raw", "staging", "marts")
    command.add_argument("--split", **split)
    command.add_argument(
        "--resume",
        action="store_true",
        help="keep the tables that are finished and up to date",
    )
    command.add_argument(
        "--side-by-side",
        action="store_true",
        help="build both silver tables at the same time",
    )

    command = add(run_build_silver, "staging")
    command.add_argument("--split", **split)
    command.add_argument("service", choices=SERVICES)
    command.add_argument(
        "files", nargs="+", help="paths or patterns of raw Parquet files"
    )
    layout = command.add_mutually_exclusive_group()
    layout.add_argument(
        "--by-year", action="store_true", help="write one folder per pickup year"
    )
    layout.add_argument(
        "--only-year",
        type=int,
        help="rebuild one year of a table that was written --by-year",
    )

    command = add(run_build_marts, "staging", "marts")
    command.add_argument("names", nargs="+", choices=MARTS)
    command.add_argument(
        "--zones", help=f"{LOCATION_HELP['zones']}; needed for trips_by_zone"
    )

    for command in (
        add(run_ingest, "monthly", "target"),
        add(run_load_new, "monthly", "staging"),
    ):
        command.add_argument(
            "--services", nargs="+", choices=SERVICES, default=list(SERVICES)
        )

    for command in (
        add(run_load_reissued, "monthly", "staging"),
        add(run_restate, "monthly", "target"),
    ):
        command.add_argument(
            "--revision",
            type=int,
            required=True,
            help="which edition the files are; the first is 1",
        )

    command = add(run_compact, "staging", windowed=False)
    command.add_argument("service", choices=SERVICES)
    size = command.add_mutually_exclusive_group()
    size.add_argument("--files", type=int, help="the number of files to write")
    size.add_argument(
        "--megabytes",
        type=int,
        default=256,
        help="the size to aim for (default: %(default)s)",
    )

    add(run_publish_trips, "staging", "zones", "target", windowed=False)
    add(run_quarantine, "raw", "target")
    add(run_reconcile, "raw", "staging", "marts")
    add(run_schema_history, "monthly", windowed=False).add_argument(
        "service", choices=SERVICES
    )
    add(run_profile, windowed=False).add_argument(
        "patterns", nargs="+", help="paths or patterns, each profiled alone"
    )

    command = add(run_stream, "landing", "target", "checkpoint")
    command.add_argument("job", choices=STREAMS)
    command.add_argument(
        "--zones",
        help=f"{LOCATION_HELP['zones']} (default: {ZONE_FILE} in the landing folder)",
    )
    command.add_argument(
        "--files-per-batch", type=int, help="most files of each layout in one batch"
    )
    command.add_argument(
        "--interval",
        help="keep watching at this interval, such as '5 minutes', instead of ending",
    )

    command = add(run_report)
    for location in ("raw", "staging", "marts", "zones"):
        command.add_argument(f"--{location}", help=LOCATION_HELP[location])
    command.add_argument(
        "name",
        choices=catalog.REPORTS,
        metavar="name",
        help="see the command 'reports'",
    )
    output = command.add_mutually_exclusive_group()
    output.add_argument(
        "--target",
        help="also store the result in this folder, as a table named after the report",
    )
    output.add_argument(
        "--explain",
        action="store_true",
        help="print the plan of the report's last step instead",
    )

    commands.add_parser("reports", help="List the named reports.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process's exit status."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "reports":
        list_reports()
        return 0
    try:
        years = (
            tuple(sorted(set(args.years))) if args.years else DEFAULT_STUDY_WINDOW.years
        )
        args.window = StudyWindow(
            years,
            args.start
            or (
                DEFAULT_STUDY_WINDOW.start
                if years[0] == DEFAULT_STUDY_WINDOW.baseline_year
                else None
            ),
        )
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tripstrata").setLevel(logging.INFO)
    spark = create_session(f"tripstrata {args.command}", dict(args.conf))
    try:
        args.run(spark, args)
    except TripDataError as error:
        print(f"tripstrata {args.command}: {error}", file=sys.stderr)
        return 1
    finally:
        clean_up_scratch_tables(spark)
    return 0
