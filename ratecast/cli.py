"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import SparkSession

from ratecast.jobs.csv_load import check_csv_files, load_all_columns, load_csv_files
from ratecast.jobs.exploration import run_exploration
from ratecast.jobs.forecast import run_forecast
from ratecast.jobs.incremental_load import IncrementalTotalsStore
from ratecast.jobs.revisions import ForecastStore
from ratecast.operators.cleaning import clean
from ratecast.plans.catalog import QUERIES
from ratecast.session import create_session
from ratecast.settings import FORECAST_HORIZON, OBSERVED_YEARS, TARGET_YEAR, YearRange
from ratecast.sources.csv_folder import LISTING_FORMAT, LISTING_SCHEMA
from ratecast.sources.sinks import publish_table
from ratecast.sources.tables import SCHEMAS
from ratecast.streaming.ingest import CsvIngest
from ratecast.streaming.revisions import BandAlerts, LatestRevisions, RevisionActivity
from ratecast.streaming.runner import StreamOptions, read_file_stream
from ratecast.streaming.trends import NationalTrend, StateForecasts

Command = Callable[[SparkSession, argparse.Namespace], None]

# Stream name -> (job class, input file format, input schema).
STREAMS = {
    "csv_ingest": (CsvIngest, LISTING_FORMAT, LISTING_SCHEMA),
    "national_trend": (NationalTrend, "parquet", SCHEMAS["mortality_rates"]),
    "state_forecasts": (StateForecasts, "parquet", SCHEMAS["mortality_rates"]),
    "latest_revisions": (LatestRevisions, "parquet", SCHEMAS["rate_revisions"]),
    "revision_activity": (RevisionActivity, "parquet", SCHEMAS["rate_revisions"]),
    "band_alerts": (BandAlerts, "parquet", SCHEMAS["rate_revisions"]),
}


def forecast(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the national and state forecasts, and print the model metrics."""
    options = {
        "data_format": args.format,
        "years": YearRange(*args.years),
        "target_year": args.target_year,
    }
    print(
        json.dumps(
            asdict(
                run_forecast(
                    spark, args.data_path, args.out_dir, args.start, args.end, **options
                )
            )
        )
    )


def explore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Profile a directory of CSV files, then write and show the report."""
    for name, section_df in run_exploration(
        spark, args.data_path, args.out_dir, YearRange(*args.years)
    ).items():
        print(name)
        section_df.show()


def check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate each CSV file and infer its schema, then write both and show the validation results."""
    check_csv_files(spark, args.data_path, args.out_dir)["validation"].show()


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load CSV files into a table of valid rows and a quarantine table."""
    loader = load_all_columns if args.all_columns else load_csv_files
    loader(spark, args.data_path, args.out_dir, YearRange(*args.years))


def add(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally load new CSV files into the stored totals per state and year."""
    IncrementalTotalsStore(spark, args.out_dir).load_folder(args.data_path)


def revise(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply a batch of revisions to the stored rates and refit the affected series."""
    store = ForecastStore(spark, args.out_dir)
    store.start(spark.read.parquet(args.rates))
    batch = store.refresh(
        spark.read.schema(SCHEMAS["rate_revisions"]).parquet(args.data_path), args.batch
    )
    store.report(batch).show()


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that updates its result as files arrive in a directory."""
    job_cls, file_format, schema = STREAMS[args.name]
    job = job_cls(spark, _checkpoint_dir(args))
    if isinstance(job, BandAlerts) and args.rates:
        job.fit(clean(spark.read.parquet(args.rates)))
    stream_df = read_file_stream(spark, args.data_path, schema, file_format)
    job.start(stream_df, StreamOptions(every=args.every)).awaitTermination()
    job.read().show()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a directory of Parquet tables, then write and show its result."""
    query_fn = QUERIES[args.name]
    options = (
        {"out_dir": _checkpoint_dir(args)}
        if "out_dir" in inspect.signature(query_fn).parameters
        else {}
    )
    publish_table(
        query_fn(spark, args.data_path, **options), _checkpoint_dir(args), "result"
    ).show()


def _checkpoint_dir(args: argparse.Namespace) -> str:
    """Return a separate subdirectory per stream or query, so none resumes from another's checkpoint."""
    return f"{args.out_dir}/{args.name}"


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser(
        prog="ratecast", description="Clean, explore and forecast yearly death rates."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Name and describe the ready-made queries.")

    def add_command(handler: Command, data_path_help: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--data-path", "--data_path", required=True, help=data_path_help
        )
        subparser.add_argument(
            "--out-dir", "--out_dir", default="outputs", help="folder for the results"
        )
        subparser.add_argument(
            "--conf",
            type=_setting,
            action="append",
            default=[],
            help="a Spark setting, as KEY=VALUE",
        )
        subparser.set_defaults(run=handler)
        return subparser

    csv_path_help = "a headed CSV file, or a folder of them"
    csv_parsers = {
        handler: add_command(handler, csv_path_help)
        for handler in (forecast, explore, check, load, add)
    }
    for handler in (forecast, explore, load):
        default_years = (OBSERVED_YEARS.first, OBSERVED_YEARS.last)
        csv_parsers[handler].add_argument(
            "--years",
            type=int,
            nargs=2,
            default=default_years,
            help="first and last year to keep",
        )
    csv_parsers[forecast].add_argument(
        "--start",
        type=int,
        default=FORECAST_HORIZON.first,
        help="first year to forecast",
    )
    csv_parsers[forecast].add_argument(
        "--end", type=int, default=FORECAST_HORIZON.last, help="last year to forecast"
    )
    csv_parsers[forecast].add_argument(
        "--target-year",
        type=int,
        default=TARGET_YEAR,
        help="year of the state forecasts",
    )
    csv_parsers[forecast].add_argument(
        "--format",
        default="csv",
        help="another Spark format of the input, such as parquet",
    )
    csv_parsers[load].add_argument(
        "--all-columns",
        action="store_true",
        help="keep every column, in a table for query",
    )

    subparser = add_command(revise, "the batch of corrections, as Parquet")
    subparser.add_argument(
        "--rates",
        required=True,
        help="the published rates as Parquet, stored by the first run",
    )
    subparser.add_argument(
        "--batch",
        type=int,
        help="number of the batch, rising from 1; by default the next free one",
    )

    subparser = add_command(stream, "the folder to watch")
    subparser.add_argument("name", choices=STREAMS)
    subparser.add_argument(
        "--every",
        help="keep running at this interval, such as '5 minutes'; else catch up and end",
    )
    subparser.add_argument(
        "--rates",
        help="for the first start of band_alerts: the published rates, as Parquet",
    )

    subparser = add_command(query, "the folder of tables")
    subparser.add_argument(
        "name", choices=QUERIES, metavar="name", help="as shown by the command list"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand. The Spark session is not stopped, since the caller may own it."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query_fn in QUERIES.items():
            print(f"{name}: {query_fn.__doc__.splitlines()[0]}")
    else:
        logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
        logging.getLogger("ratecast").setLevel(logging.INFO)
        args.run(create_session(options=dict(args.conf)), args)
