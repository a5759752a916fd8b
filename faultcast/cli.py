"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from faultcast.features.labels import BurstRule, MetricRule
from faultcast.models.scoring import RiskModels
from faultcast.plans.chain import Chain
from faultcast.plans.correlate import correlate
from faultcast.plans.dataset import Period, build_dataset, read_dataset, rebuild_days
from faultcast.plans.diagnose import diagnose
from faultcast.plans.evaluate import evaluate
from faultcast.plans.forecast import train_forecaster
from faultcast.plans.infer import DailyRiskTable, infer
from faultcast.plans.ingest import ingest, read_interim, read_outages
from faultcast.plans.onboard import Collector, onboard
from faultcast.plans.train import train_autoencoder, train_classifier
from faultcast.queries import (
    evaluation,
    feeds,
    labels,
    patterns,
    preparation,
    risk,
    training,
    windows,
)
from faultcast.schema import LANDED_SCHEMAS
from faultcast.session import TIME_FORMATS, get_session
from faultcast.settings import Settings
from faultcast.sources.columns import FeedColumns
from faultcast.sources.files import write_table
from faultcast.sources.landed import LandedTables
from faultcast.sources.telemetry import samples_of
from faultcast.sources.versions import Versions
from faultcast.streaming.bursts import BotnetBurstDetector
from faultcast.streaming.closing import ClosedWindows
from faultcast.streaming.counters import CounterThroughput
from faultcast.streaming.feeds import start_ingest
from faultcast.streaming.incidents import SyslogIncidents
from faultcast.streaming.job import IncrementalJob, landing_stream
from faultcast.streaming.labels import StreamingLabeler, TicketCorrections
from faultcast.streaming.refresh import StreamingScorer, Retrainer
from faultcast.streaming.windows import (
    DeliveredFeatures,
    LiveFeatures,
    LiveRisk,
    MetricAlerts,
)

QUERIES = {
    name: function
    for module in (
        feeds,
        windows,
        labels,
        patterns,
        preparation,
        training,
        risk,
        evaluation,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

# The subfolders of the landing folder that each stream reads.
STREAM_FEEDS = {
    "ingest": ("telemetry", "flow_lines", "syslog_lines"),
    "features": ("telemetry",),
    "closed": ("telemetry",),
    "alerts": ("telemetry",),
    "risk": ("telemetry",),
    "bursts": ("flow_lines",),
    "incidents": ("syslog_lines",),
    "counters": ("device_export",),
    "labels": ("telemetry", "syslog_lines", "outages"),
    "refresh": ("window_history",),
}

_PATH_HELP = {
    "raw": "folder of raw files",
    "interim": "folder of the interim tables",
    "dataset": "folder of the built dataset, or a .parquet table of labelled windows",
    "models": "folder of the models, or a .parquet table of them",
    "reports": "folder for reports",
    "tables": "folder of landed Parquet tables",
    "landing": "folder with one subfolder of arriving Parquet files per feed",
    "output": "where the result goes",
}
_EXPORT_HELP = "afterwards, write the table as it stands to this path"
_DATE_RANGE_KWARGS = {
    "type": date.fromisoformat,
    "nargs": 2,
    "metavar": ("FIRST", "LAST"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="faultcast", description="Outage analytics on Spark."
    )
    parser.add_argument(
        "--settings", type=Path, help="YAML file that overrides the default settings"
    )
    parser.add_argument(
        "--time-format",
        action="append",
        help="a further spelling of times: a datetime pattern, or epoch_s, _ms, _us, _ns",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, summary: str, *path_args: str) -> Callable:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for path_arg in path_args:
            subparser.add_argument(
                f"--{path_arg}", required=True, help=_PATH_HELP[path_arg]
            )
        return subparser.add_argument

    add_arg = add_command(
        "run", "run all stages from raw files to ranked risk", "raw", "output"
    )
    add_arg("--until", help="the last stage to run")
    add_arg("--from-scratch", action="store_true", help="redo finished stages too")
    add_arg = add_command(
        "ingest", "load raw files into interim tables", "raw", "interim"
    )
    add_arg(
        "--days",
        **_DATE_RANGE_KWARGS,
        help="add or replace just these days of an earlier ingest",
    )
    add_arg = add_command(
        "build-dataset", "build the labelled window dataset", "interim", "dataset"
    )
    add_arg(
        "--days",
        **_DATE_RANGE_KWARGS,
        help="add or replace just these days of an earlier build",
    )
    add_arg = add_command(
        "roll-back", "publish the previous version of a table or report again"
    )
    add_arg("table", help="a path that one of the jobs wrote")
    add_arg = add_command(
        "onboard",
        "turn another collector's CSV files into labelled windows",
        "raw",
        "output",
    )
    add_arg(
        "--node-column", default=FeedColumns.node, help="what the files call the node"
    )
    add_arg(
        "--time-column",
        default=FeedColumns.time,
        help="what the telemetry calls its time",
    )
    add_command(
        "correlate", "report which signals go with crises", "dataset", "reports"
    )
    for model in ("classifier", "autoencoder"):
        add_arg = add_command(
            f"train-{model}",
            f"train and save the {model}",
            "dataset",
            "models",
            "reports",
        )
        add_arg(
            "--state",
            help="folder in which to save progress after each epoch, and to resume from",
        )
    add_arg = add_command(
        "train-forecaster",
        "train and save an early warning of crises",
        "dataset",
        "models",
        "reports",
    )
    add_arg("--horizon", type=int, default=5, help="how many minutes to look ahead")
    add_command(
        "diagnose",
        "learn and name the causes of outage windows",
        "interim",
        "models",
        "reports",
        "output",
    )
    add_command(
        "evaluate",
        "measure the models on the latest windows",
        "dataset",
        "models",
        "reports",
    )
    add_command("infer", "score and rank all windows", "dataset", "models", "output")
    add_arg = add_command(
        "backfill", "fill the daily risk table", "dataset", "models", "output"
    )
    add_arg(
        "--redo",
        type=date.fromisoformat,
        nargs="+",
        help="score just these days, finished or not",
    )
    add_arg = add_command("query", "run a ready-made query", "tables")
    add_arg("name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES))
    add_arg(
        "--output",
        help="write the result here (.parquet, otherwise CSV) instead of showing its first rows",
    )
    add_arg = add_command(
        "stream", "keep a table current as files arrive", "landing", "output"
    )
    add_arg("name", choices=STREAM_FEEDS)
    add_arg(
        "--tables",
        help="folder with window_history, saved_models and node_sites, if the job needs them",
    )
    add_arg(
        "--every", help='keep running, with a batch at an interval such as "1 minute"'
    )
    add_arg(
        "--final",
        action="store_true",
        help="the feed has ended: also publish the windows that are still open",
    )
    add_arg("--export", help=_EXPORT_HELP)
    add_command(
        "retrain",
        "publish new models for a running refresh stream, if they are due",
        "output",
    )
    add_arg = add_command(
        "deliveries",
        "merge the new hourly deliveries into a stored table",
        "tables",
        "output",
    )
    add_arg("name", choices=("features", "tickets"))
    add_arg("--export", help=_EXPORT_HELP)
    return parser


def _create_stream_job(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> IncrementalJob:
    grid = settings.window
    output = args.output
    tables = LandedTables(spark, args.tables)
    if args.tables is None and args.name in ("alerts", "risk", "bursts", "refresh"):
        raise SystemExit(f"the {args.name} stream needs --tables")
    match args.name:
        case "features":
            return LiveFeatures(spark, output, grid)
        case "closed":
            return ClosedWindows(spark, output, grid=grid)
        case "alerts":
            return MetricAlerts(
                spark,
                output,
                MetricRule.fit(tables.history(), settings.labels.strict_loss),
                grid,
            )
        case "risk":
            models = RiskModels.load(spark, tables.path("saved_models"))
            return LiveRisk(
                spark, output, models, tables.sites(), tables.history(), grid
            )
        case "bursts":
            return BotnetBurstDetector(
                spark, output, BurstRule.fit(tables.history()), grid
            )
        case "incidents":
            return SyslogIncidents(spark, output)
        case "counters":
            return CounterThroughput(spark, output)
        case "labels":
            return StreamingLabeler(spark, output, grid)
        case "refresh":
            return StreamingScorer(
                spark, output, tables.path("saved_models"), tables.history()
            )


def _stream(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> IncrementalJob | None:
    def read_feed_stream(feed: str) -> DataFrame:
        folder = f"{args.landing}/{feed}"
        return landing_stream(
            spark, folder, LANDED_SCHEMAS.get(feed) or spark.read.parquet(folder).schema
        )

    streams = [read_feed_stream(feed) for feed in STREAM_FEEDS[args.name]]
    if args.name == "ingest":
        job = None
        queries = start_ingest(*streams, args.output, args.every)
    else:
        job = _create_stream_job(spark, args, settings)
        queries = [job.start(*streams, every=args.every)]
    if args.every:
        spark.streams.awaitAnyTermination()
    for query in queries:
        query.awaitTermination()
    if args.final and isinstance(job, ClosedWindows):
        job.close_all()
    return job


def _deliver(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> IncrementalJob:
    tables = LandedTables(spark, args.tables)
    if args.name == "features":
        job = DeliveredFeatures(spark, args.output, settings.window)
        job.apply_deliveries(tables.read("telemetry"))
    else:
        job = TicketCorrections(spark, args.output, settings.window)
        job.initialize(tables.samples(), tables.events())
        job.apply_deliveries(tables.read("outages"))
    return job


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    settings = (
        Settings.from_yaml(args.settings.read_text()) if args.settings else Settings()
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("faultcast").setLevel(logging.INFO)
    spark = spark or get_session()
    if args.time_format:
        spark.conf.set(TIME_FORMATS, "|".join(args.time_format))
    match args.command:
        case "run":
            Chain(spark, args.raw, args.output, settings).run(
                args.until, reuse=not args.from_scratch
            )
        case "ingest":
            ingest(
                spark,
                args.raw,
                args.interim,
                settings.ingest,
                args.days and Period(*args.days).days(),
            )
        case "roll-back":
            Versions.of(spark, args.table).roll_back()
        case "build-dataset" if args.days:
            rebuild_days(spark, args.interim, args.dataset, Period(*args.days))
        case "build-dataset":
            build_dataset(
                spark, args.interim, args.dataset, settings.window, settings.labels
            )
        case "onboard":
            collector = Collector(
                FeedColumns(args.node_column, args.time_column),
                multiline=settings.ingest.multiline,
            )
            onboard(
                spark,
                args.raw,
                args.output,
                collector,
                settings.window,
                settings.labels,
            )
        case "correlate":
            correlate(spark, args.dataset, args.reports).show(truncate=False)
        case "train-classifier":
            train_classifier(
                spark,
                args.dataset,
                args.models,
                args.reports,
                settings.classifier,
                args.state,
            )
        case "train-autoencoder":
            train_autoencoder(
                spark,
                args.dataset,
                args.models,
                args.reports,
                settings.autoencoder,
                args.state,
            )
        case "train-forecaster":
            train_forecaster(
                spark,
                args.dataset,
                args.models,
                args.reports,
                args.horizon,
                settings.classifier,
            )
        case "diagnose":
            samples = samples_of(read_interim(spark, args.interim, "telemetry"))
            outages = read_outages(spark, args.interim)
            write_table(
                diagnose(
                    samples, outages, args.models, args.reports, grid=settings.window
                ),
                args.output,
            )
        case "evaluate":
            evaluate(
                spark,
                args.dataset,
                args.models,
                args.reports,
                settings.classifier.split.test,
            ).show()
        case "infer":
            infer(spark, args.dataset, args.models, args.output)
        case "backfill":
            dataset_df = read_dataset(spark, args.dataset).rows
            table = DailyRiskTable(
                dataset_df, RiskModels.load(spark, args.models), args.output
            )
            if args.redo:
                table.score_days(args.redo)
            else:
                table.backfill()
        case "retrain":
            Retrainer(spark, args.output, settings).refresh()
        case "query":
            result = QUERIES[args.name](spark, args.tables)
            if args.output:
                write_table(result, args.output)
            else:
                result.show()
        case "stream" | "deliveries":
            job = (_stream if args.command == "stream" else _deliver)(
                spark, args, settings
            )
            if job and args.export:
                write_table(job.table(), args.export)
