"""Command-line interface. Run `python -m treadline --help` for usage."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from treadline.catalog import QUERIES, STREAMS
from treadline.errors import IntegrityError, MissingInputError
from treadline.models.classifier import Classifier
from treadline.models.specs import ROAD_SURFACE
from treadline.plans.durability import build_targets
from treadline.plans.full_run import STAGES, Run
from treadline.plans.ingest import INPUT_FORMATS, load_readings, validate_uploads
from treadline.plans.new_telemetry import score_telemetry
from treadline.plans.promotion import retrain_and_promote, parse_valid_readings
from treadline.schema import TARGETS
from treadline.session import build_session
from treadline.settings import Settings
from treadline.sources.csv_files import read_numbered_lines
from treadline.sources.tables import read_parquet, register_views
from treadline.streaming.runtime import StreamJob, await_all

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a CLI command and return its exit code, creating a Spark session if needed."""
    options = _build_parser().parse_args(argv)
    if options.command is None:
        for name, query in QUERIES.items():
            print(f"{name}: {query.purpose}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("treadline").setLevel(logging.INFO)
    try:
        options.command(
            spark or build_session({"spark.log.level": options.spark_log}), options
        )
    except (MissingInputError, IntegrityError) as error:
        print(f"treadline: {error}", file=sys.stderr)
        return 1
    return 0


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build features, train the models and score, skipping stages that are up to date."""
    run = Run(
        spark,
        options.output,
        options.input,
        options.format,
        options.settings,
        options.models,
    )
    run.execute(options.stages, options.resume)


def _targets(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the durability targets table from raw telemetry."""
    readings = load_readings(spark, options.input, options.output, options.format)
    build_targets(readings, options.output, options.settings, options.models)


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    """Classify and score new, unlabelled telemetry with saved models."""
    score_telemetry(
        spark,
        options.input,
        options.models,
        options.output,
        options.format,
        options.settings.thresholds,
    )


def _retrain(spark: SparkSession, options: argparse.Namespace) -> None:
    """Retrain on valid CSV rows and promote each model that outperforms its saved version."""
    readings = parse_valid_readings(read_numbered_lines(spark, options.input))
    retrain_and_promote(readings, options.models, options.output, options.settings)


def _screen(spark: SparkSession, options: argparse.Namespace) -> None:
    """Validate CSV files, load valid rows and quarantine invalid rows."""
    validate_uploads(read_numbered_lines(spark, options.input), options.output)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query on a directory of tables."""
    query = QUERIES[options.name]
    available_kwargs = {
        "output_dir": options.output,
        "settings": options.settings,
        "models_dir": options.models,
    }
    query_kwargs = {
        name: value for name, value in available_kwargs.items() if query.takes(name)
    }
    _write_or_show(query.run(spark, options.data, **query_kwargs), options)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run Spark SQL on the telemetry, vehicle_features and durability_targets views."""
    if options.data:
        register_views(spark, options.data)
    for name, path in options.table:
        spark.read.parquet(path).createOrReplaceTempView(name)
    _write_or_show(spark.sql(options.statement), options)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job on a landing directory, resuming from its checkpoint."""
    job = StreamJob(
        spark,
        options.landing,
        options.output,
        options.settings.thresholds,
        options.every,
    )
    stream_args = []
    if options.name == "csv_ingest":
        stream_args = [options.archived]
    elif options.name == "surface_scoring":
        stream_args = [
            Classifier.load(spark, options.models or job.path("models"), ROAD_SURFACE)
        ]
    elif options.name == "event_enrichment":
        stream_args = [
            read_parquet(
                spark, options.targets or job.path("durability_targets"), TARGETS
            )
        ]
    await_all(STREAMS[options.name](job, *stream_args))


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        df.write.parquet(options.save)
    else:
        df.show(options.rows, truncate=40)


def _load_settings(path: str) -> Settings:
    try:
        return Settings.from_toml(path)
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "treadline", description="Fleet telemetry analytics on Spark."
    )
    parser.add_argument(
        "--spark-log",
        choices=("ERROR", "WARN", "INFO"),
        default="WARN",
        help="Spark's own log level",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )

    def add_command(name: str, command: Command) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        command_parser.set_defaults(command=command)
        return command_parser

    run = add_command("run", _run)
    targets = add_command("targets", _targets)
    screen = add_command("screen", _screen)
    query = add_command("query", _query)
    sql = add_command("sql", _sql)
    stream = add_command("stream", _stream)
    score = add_command("score", _score)
    retrain = add_command("retrain", _retrain)

    for subparser in (run, targets, score, retrain, screen):
        subparser.add_argument(
            "--input",
            required=subparser is not run,
            help="a file or folder of telemetry",
        )
    for subparser in (run, targets, score):
        subparser.add_argument(
            "--format",
            choices=INPUT_FORMATS,
            default="csv",
            help="of the input (default: csv)",
        )
    for subparser in (run, targets, score, retrain, screen, query, stream):
        subparser.add_argument(
            "--output",
            required=subparser is not query,
            help="the folder for what the job writes",
        )
    for subparser in (run, targets, score, retrain, query, stream):
        subparser.add_argument(
            "--settings",
            type=_load_settings,
            default=Settings(),
            help="a TOML file of settings",
        )
        subparser.add_argument(
            "--models",
            required=subparser in (score, retrain),
            help="a folder of models saved earlier",
        )
    for subparser in (query, sql):
        subparser.add_argument(
            "--data", required=subparser is query, help="a folder of Parquet tables"
        )
        subparser.add_argument(
            "--save", help="write the whole result to this new Parquet folder"
        )
        subparser.add_argument(
            "--rows",
            type=int,
            default=50,
            help="rows to print without --save (default: 50)",
        )

    run.add_argument(
        "--stages",
        nargs="+",
        choices=STAGES,
        default=STAGES,
        help="to run (default: all)",
    )
    run.add_argument(
        "--redo",
        dest="resume",
        action="store_false",
        help="also run stages that are up to date",
    )
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of those that `list` prints"
    )
    sql.add_argument("statement")
    sql.add_argument(
        "--table",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "PATH"),
        help="offer a Parquet table as NAME",
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--landing", required=True, help="the folder in which files arrive"
    )
    stream.add_argument(
        "--every",
        help='keep running at an interval such as "30 seconds"; else stop when idle',
    )
    stream.add_argument(
        "--archived",
        action="store_true",
        help="uploads land as Parquet of lines, for csv_ingest",
    )
    stream.add_argument("--targets", help="the durability table, for event_enrichment")
    return parser
