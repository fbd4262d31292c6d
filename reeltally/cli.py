"""CLI with subcommands to run individual stages, run the full pipeline and query results."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reeltally import schemas
from reeltally.catalog import entry_points, register_views
from reeltally.plans.chain import run_pipeline
from reeltally.plans.fetch import FAILED, fetch_metadata
from reeltally.plans.gold import build_gold
from reeltally.plans.ingest import load_revenue_files
from reeltally.plans.repair import repair_quarantine
from reeltally.plans.restatement import restate_rewritten_files
from reeltally.plans.silver import build_silver
from reeltally.reports import dashboard
from reeltally.session import build_session
from reeltally.sources import files
from reeltally.sources.http_client import API_KEY_ENV_VAR
from reeltally.sources.http_service import HttpService
from reeltally.sources.scratch import scratch_scope
from reeltally.sources.service import MetadataService, RecordedService
from reeltally.sources.uploads import UploadFolder
from reeltally.sources.warehouse import LAYERS, Warehouse
from reeltally.streaming import aggregates, bronze, feed, layers
from reeltally.streaming.job import StreamJob

MAX_DISPLAY_ROWS = 100

STREAM_JOBS = {
    "replies": bronze.reply_job,
    "first-deliveries": layers.first_delivery_job,
    "current-revenue": layers.current_revenue_job,
    "current-movies": layers.current_movies_job,
    "fact-feed": feed.fact_feed_job,
    "enrichment": layers.enrichment_job,
    "ranking": aggregates.ranking_job,
    "weekly-revenue": aggregates.weekly_revenue_job,
    "theatrical-runs": aggregates.theatrical_runs_job,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reeltally").setLevel(logging.INFO)
    spark = spark or build_session()
    if not args.verbose:
        spark.sparkContext.setLogLevel("ERROR")
    with scratch_scope(spark):
        return args.command(spark, args) or 0


# Commands


def _run(spark: SparkSession, args: Namespace) -> int:
    """Load files, fetch metadata, build silver and build gold."""
    warehouse = Warehouse(spark, args.warehouse)
    result = run_pipeline(
        warehouse,
        _create_upload_folder(spark, args),
        _create_metadata_service(spark, args),
        args.label,
    )
    for stage, status in result.stages.items():
        print(f"{stage}: {status}")
    return 0 if result.succeeded else 1


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load the new and rewritten CSV files into bronze."""
    result = load_revenue_files(
        Warehouse(spark, args.warehouse), _create_upload_folder(spark, args)
    )
    _write_or_show(result.report().orderBy("file_name"), args)


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Move the quarantined records that can be mended into bronze."""
    print(
        f"{repair_quarantine(_open_existing_warehouse(spark, args)).count()} rows recovered"
    )


def _restate(spark: SparkSession, args: Namespace) -> None:
    """Replace what earlier versions of rewritten files put into bronze, silver and the facts."""
    restated_files = restate_rewritten_files(
        _open_existing_warehouse(spark, args), _create_upload_folder(spark, args)
    )
    print(f"{len(restated_files)} files restated")


def _fetch(spark: SparkSession, args: Namespace) -> int:
    """Ask the metadata service for the titles that bronze lacks."""
    result = fetch_metadata(
        _open_existing_warehouse(spark, args), _create_metadata_service(spark, args)
    )
    print(result)
    return 1 if result.outcome == FAILED else 0


def _silver(spark: SparkSession, args: Namespace) -> None:
    """Merge bronze into the silver tables."""
    build_silver(_open_existing_warehouse(spark, args), args.label)


def _gold(spark: SparkSession, args: Namespace) -> None:
    """Merge silver into the star schema."""
    build_gold(_open_existing_warehouse(spark, args), args.label)


def _reset(spark: SparkSession, args: Namespace) -> None:
    """Empty a layer and the layers after it."""
    _open_existing_warehouse(spark, args).reset(args.layer)


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Show all distributor choices, the key figures and the top movies."""
    session = dashboard.DashboardSession(_open_existing_warehouse(spark, args))
    page = session.page(args.distributor, args.rows)
    if args.output:
        sections = {
            "choices": page.choices(),
            "figures": page.figures,
            "table": page.table,
        }
        for name, section_df in sections.items():
            section_df.write.parquet(f"{args.output}/{name}")
        return
    for position, choice in page.choices().toLocalIterator():
        print(f"{position:>5} {choice}")
    for section_df in (page.figures, page.table):
        section_df.show(dashboard.MOST_ROWS, truncate=False)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL over the tables and views of a warehouse."""
    register_views(_open_existing_warehouse(spark, args))
    _write_or_show(spark.sql(args.statement), args)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a job, report, audit or model on a data set folder."""
    _write_or_show(entry_points()[args.name](spark, args.folder), args)


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Load CSV files as a stream."""
    job = bronze.csv_load_job(
        Warehouse(spark, args.warehouse), _create_upload_folder(spark, args)
    )
    _run_stream_job(job, args)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a table current from what is appended to bronze."""
    _run_stream_job(STREAM_JOBS[args.job](_open_existing_warehouse(spark, args)), args)


def _release(spark: SparkSession, args: Namespace) -> None:
    """Make facts of the reports that the fact feed parked and that have metadata by now."""
    warehouse = _open_existing_warehouse(spark, args)
    label = feed.release_parked(warehouse)
    print(f"{feed.fed_facts(warehouse).added(label).count()} facts released")


# Shared helpers


def _open_existing_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    """Open the warehouse, exiting if its root path does not exist.

    Missing tables read as empty, so a mistyped path would otherwise go unnoticed.
    """
    if not files.exists(spark, args.warehouse):
        raise SystemExit(
            f"there is no warehouse at {args.warehouse}; load files to start one"
        )
    return Warehouse(spark, args.warehouse)


def _create_upload_folder(spark: SparkSession, args: Namespace) -> UploadFolder:
    if not files.exists(spark, args.uploads):
        raise SystemExit(f"there is no upload folder at {args.uploads}")
    return UploadFolder(
        spark,
        args.uploads,
        manifest=spark.read.parquet(args.manifest) if args.manifest else None,
        date_formats=args.date_format,
        quoted_line_breaks=not args.no_line_breaks,
    )


def _create_metadata_service(spark: SparkSession, args: Namespace) -> MetadataService:
    if args.service_url:
        return HttpService(args.service_url, args.connections)
    replies_df = spark.read.schema(schemas.SERVICE_REPLIES).parquet(args.replies)
    return RecordedService(replies_df, args.run_no)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)


def _run_stream_job(job: StreamJob, args: Namespace) -> None:
    if args.start_over:
        job.start_over()
    elif job.is_outdated():
        raise SystemExit(
            "bronze was reset or restated since this job began; use --start-over"
        )
    if args.every:
        job.keep_running(args.every).awaitTermination()
    else:
        job.catch_up()


# Argument parsing


def _build_option_parser(*names: str, **kwargs) -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(*names, **kwargs)
    return parser


def _build_upload_parser() -> ArgumentParser:
    parser = _build_option_parser(
        "--uploads", required=True, help="folder of revenue CSV files"
    )
    parser.add_argument("--manifest", help="Parquet listing with file_name and etag")
    parser.add_argument(
        "--date-format", action="append", default=[], help="another date pattern"
    )
    parser.add_argument(
        "--no-line-breaks", action="store_true", help="no field holds one"
    )
    return parser


def _build_service_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--service-url", help=f"the live service; its key is ${API_KEY_ENV_VAR}"
    )
    source_group.add_argument("--replies", help="Parquet table of recorded replies")
    parser.add_argument(
        "--connections", type=int, default=4, help="parallel live requests"
    )
    parser.add_argument(
        "--run-no", type=int, default=1, help="which recorded run to answer as"
    )
    return parser


def _build_parser() -> ArgumentParser:
    warehouse = _build_option_parser(
        "--warehouse", required=True, help="root folder of the stored layers"
    )
    label = _build_option_parser(
        "--label", help="names this build; give it again to finish a stopped one"
    )
    output = _build_option_parser(
        "--output",
        help=f"new Parquet folder; without one, show {MAX_DISPLAY_ROWS} rows",
    )
    streaming = _build_option_parser(
        "--every", help='keep running at an interval such as "1 minute"'
    )
    streaming.add_argument(
        "--start-over", action="store_true", help="if bronze was reset or restated"
    )
    uploads = _build_upload_parser()
    service = _build_service_parser()
    row_limits = range(dashboard.FEWEST_ROWS, dashboard.MOST_ROWS + 1)
    commands = {
        _run: [warehouse, uploads, service, label],
        _load: [warehouse, uploads, output],
        _repair: [warehouse],
        _restate: [warehouse, uploads],
        _fetch: [warehouse, service],
        _silver: [warehouse, label],
        _gold: [warehouse, label],
        _reset: [warehouse, _build_option_parser("layer", choices=LAYERS)],
        _dashboard: [
            warehouse,
            _build_option_parser("--distributor", default=dashboard.ALL),
            _build_option_parser(
                "--rows",
                type=int,
                choices=row_limits,
                default=dashboard.DEFAULT_ROWS,
                metavar="N",
            ),
            _build_option_parser(
                "--output", help="new folder for the three parts as Parquet"
            ),
        ],
        _sql: [warehouse, _build_option_parser("statement"), output],
        _query: [
            _build_option_parser(
                "name",
                choices=sorted(entry_points()),
                metavar="name",
                help="%(choices)s",
            ),
            _build_option_parser(
                "folder", help="folder with one Parquet table for each input"
            ),
            output,
        ],
        _watch: [warehouse, uploads, streaming],
        _stream: [
            warehouse,
            _build_option_parser("job", choices=STREAM_JOBS),
            streaming,
        ],
        _release: [warehouse],
    }
    parser = ArgumentParser(
        prog="reeltally", description="Daily film takings on Spark."
    )
    parser.add_argument(
        "--verbose", action="store_true", help="also show Spark's own messages"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, parents in commands.items():
        name = command.__name__.lstrip("_")
        summary = command.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
    return parser
