"""Train, serve and monitor tabular models on Apache Spark."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from castline.catalog import MONITORS, REPORTS, TOPIC_MONITORS
from castline.operators.columns import DataError
from castline.operators.estimators import CLASSIFIERS, REGRESSORS, SettingError
from castline.plans import (
    ingest,
    learning,
    raw_tables,
    scoring,
    selection,
    sending,
    training,
)
from castline.session import build_session
from castline.sources.csv_files import read_rows
from castline.sources.tables import replace_table
from castline.sources.topics import KafkaTopic, topic_at
from castline.streaming.retraining import Retrainer, RetrainingSchedule
from castline.streaming.running import MONITOR_INTERVAL, run_with_restarts
from castline.streaming.worker import Worker

_MAX_DISPLAY_ROWS = 100

_CSV_HELP = "CSV files, or a .parquet archive of their lines"
_TABLE_HELP = "a Parquet table, or CSV files ending in .csv"
_DATA_HELP = "the folder that holds the tables"
_TOPIC_HELP = "kafka://host:port/topic[?option=value&...], or folder[?maxFileAge=7d]"
_SCHEMA_HELP = (
    "the input's columns, such as 'id string, Age int', instead of inferring them"
)
_AVAILABLE_NOW_HELP = "stop once all present input is handled"
_INTERVAL_HELP = "the least seconds between batches (default %(default)s)"


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("castline").setLevel(logging.INFO)
    with_kafka = any(isinstance(value, KafkaTopic) for value in vars(args).values())
    with build_session(
        f"castline-{args.command}", dict(args.conf), with_kafka, args.log_level
    ) as spark:
        try:
            args.run(spark, args)
        except (DataError, SettingError, FileExistsError, FileNotFoundError) as exc:
            raise SystemExit(f"castline: {exc}") from exc
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            raise SystemExit(
                f"castline: there is nothing at {exc.getMessageParameters()['path']}"
            ) from exc


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="castline", description=__doc__)
    _add_key_value_option(parser, "--conf", "a Spark setting")
    parser.add_argument(
        "--log-level",
        choices=["ERROR", "WARN", "INFO", "DEBUG"],
        default="WARN",
        help="for Spark",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, **required_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for option, help_text in required_options.items():
            subparser.add_argument(
                f"--{option.replace('_', '-')}", required=True, help=help_text
            )
        return subparser

    _add_training_commands(add_command)
    _add_serving_commands(add_command)
    _add_reporting_commands(add_command)
    return parser


def _add_training_commands(add_command: Callable[..., argparse.ArgumentParser]) -> None:
    output_help = "the folder for the model, its predictions and the report"
    load = add_command(
        "ingest",
        _ingest,
        input=_CSV_HELP,
        output="the folder for the table and the quarantine",
    )
    classifier = add_command(
        "train-classifier", _train_classifier, input=_CSV_HELP, output=output_help
    )
    classifier.add_argument("--kind", choices=CLASSIFIERS, default="rf")
    regressor = add_command(
        "train-regressor", _train_regressor, input=_CSV_HELP, output=output_help
    )
    regressor.add_argument("--kind", choices=REGRESSORS, default="rf")
    forests = add_command(
        "train-forests",
        _train_forests,
        input=_CSV_HELP,
        output="the folder for both training runs",
    )
    popularity = add_command(
        "train-news", _train_news, input=_CSV_HELP, output=output_help
    )
    for subparser in (load, classifier, regressor, forests, popularity):
        subparser.add_argument(
            "--strict", action="store_true", help="stop at an unusable line"
        )
    for subparser in (classifier, regressor, forests, popularity):
        subparser.add_argument(
            "--sampled-split",
            action="store_true",
            help="hold out with Spark's randomSplit",
        )

    column_options = {
        "key": "the column by which rows are held out",
        "target": "the number or class to learn",
    }
    table = add_command(
        "train-table",
        _train_table,
        input=_TABLE_HELP,
        **column_options,
        output=output_help,
    )
    table.add_argument("--kind", choices=CLASSIFIERS | REGRESSORS, default="rf")
    table.add_argument(
        "--features",
        nargs="+",
        default=[],
        help="by default, all other numeric columns",
    )
    table.add_argument(
        "--as-classes",
        action="store_true",
        help="learn even a numeric target as classes",
    )
    fit = add_command(
        "fit-table",
        _fit_table,
        input=_TABLE_HELP,
        target="the number to learn",
        model="the model's folder",
    )
    fit.add_argument("--kind", choices=REGRESSORS, default="lr")
    fit.add_argument(
        "--ignore", nargs="+", default=[], help="the columns that are no features"
    )
    for subparser in (table, fit):
        subparser.add_argument("--schema", help=_SCHEMA_HELP)
    for subparser in (classifier, regressor, forests, popularity, table, fit):
        subparser.add_argument(
            "--partitions",
            type=int,
            help="the learner's tasks; by default they follow from the rows",
        )

    add_command(
        "tune", _tune, data=_DATA_HELP, output="the folder for the winning model"
    )
    retrain = add_command(
        "retrain",
        _retrain,
        input=_CSV_HELP,
        output="the folder for tests, releases and decisions",
    )
    _add_trigger_options(retrain, RetrainingSchedule.interval)
    retrain.add_argument(
        "--min-growth",
        type=float,
        default=RetrainingSchedule.min_growth,
        help="retrain at this growth",
    )
    retrain.add_argument(
        "--max-wait",
        type=float,
        default=RetrainingSchedule.max_wait,
        help="or with fewer, after these seconds",
    )
    for subparser in (classifier, regressor, forests, popularity, table, fit, retrain):
        _add_key_value_option(
            subparser, "--set", "an MLlib parameter, such as numTrees=50"
        )


def _add_serving_commands(add_command: Callable[..., argparse.ArgumentParser]) -> None:
    name_help = "the name by which requests ask for the model"
    add_command("describe", _describe, model="a saved model")
    score = add_command(
        "score",
        _score,
        model="a saved model",
        input=_TABLE_HELP,
        output="the table of scores",
    )
    score.add_argument(
        "--list-bad-cells",
        action="store_true",
        help="name each row's cells that are no numbers",
    )
    send = add_command(
        "send",
        _send,
        input=_TABLE_HELP,
        id_column="the column that holds the request ids",
        model_name=name_help,
    )
    for subparser in (score, send):
        subparser.add_argument("--schema", help=_SCHEMA_HELP)

    serve = add_command(
        "serve",
        _serve,
        model="a saved model, or its releases",
        model_name=name_help,
        progress="the folder for progress",
    )
    serve.add_argument("--source", required=True, type=topic_at, help=_TOPIC_HELP)
    for subparser in (send, serve):
        subparser.add_argument(
            "--destination", required=True, type=topic_at, help=_TOPIC_HELP
        )
    serve.add_argument(
        "--start",
        choices=["latest", "earliest"],
        default="latest",
        help="where a first start begins",
    )
    serve.add_argument(
        "--once-per-request",
        action="store_true",
        help="do not answer resent requests again",
    )
    serve.add_argument(
        "--finite-only",
        action="store_true",
        help="do not answer NaN or infinite features",
    )
    serve.add_argument(
        "--follow-releases",
        action="store_true",
        help="always score with the newest release",
    )
    serve.add_argument(
        "--probability-as-array",
        action="store_true",
        help="do not nest probabilities in a string",
    )
    _add_trigger_options(serve, Worker.interval)


def _add_reporting_commands(
    add_command: Callable[..., argparse.ArgumentParser],
) -> None:
    report = add_command("report", _report, data=_DATA_HELP)
    report.add_argument(
        "--output", help="write the result as this table instead of showing it"
    )
    monitor = add_command(
        "monitor",
        _monitor,
        data=_DATA_HELP,
        output="the folder for the table and its progress",
    )
    monitor.add_argument(
        "--topic",
        type=topic_at,
        help=f"follow this instead of the stored messages: {_TOPIC_HELP}",
    )
    _add_trigger_options(monitor, MONITOR_INTERVAL)
    for subparser, jobs in ((report, REPORTS), (monitor, MONITORS)):
        subparser.add_argument(
            "name", choices=jobs, metavar="name", help="one of those listed below"
        )
        subparser.epilog = "\n".join(
            f"{name}\n    {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
        )


def _add_trigger_options(
    parser: argparse.ArgumentParser, default_interval: float
) -> None:
    parser.add_argument(
        "--until-caught-up", action="store_true", help=_AVAILABLE_NOW_HELP
    )
    parser.add_argument(
        "--interval", type=float, default=default_interval, help=_INTERVAL_HELP
    )


def _add_key_value_option(
    parser: argparse.ArgumentParser, option: str, help_text: str
) -> None:
    def parse_key_value(text: str) -> tuple[str, str]:
        name, separator, value = text.partition("=")
        if not separator:
            raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text}")
        return name, value

    parser.add_argument(
        option,
        action="append",
        default=[],
        type=parse_key_value,
        metavar="NAME=VALUE",
        help=f"{help_text}; may be repeated",
    )


def _settings(args: argparse.Namespace) -> dict:
    """Return the `--set` parameters, parsing JSON values such as numbers and booleans."""

    def parse_value(value: str) -> object:
        try:
            return json.loads(value)
        except ValueError:
            return value

    return {name: parse_value(value) for name, value in args.set}


def _training_options(args: argparse.Namespace) -> dict:
    return dict(
        strict=args.strict, sampled_split=args.sampled_split, partitions=args.partitions
    ) | _settings(args)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load concrete CSV files into a typed table."""
    ingest.ingest_concrete(spark, args.input, args.output, args.strict)


def _train_classifier(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a strength classifier on concrete CSV files."""
    training.train_classifier(
        spark, args.input, args.output, args.kind, **_training_options(args)
    )


def _train_regressor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a strength regressor on concrete CSV files."""
    training.train_regressor(
        spark, args.input, args.output, args.kind, **_training_options(args)
    )


def _train_forests(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train the random forest strength classifier and regressor, reading the concrete CSV files once."""
    training.train_both_forests(
        spark, args.input, args.output, **_training_options(args)
    )


def _train_news(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a regressor on news CSV files to predict article share counts."""
    training.train_popularity(spark, args.input, args.output, **_training_options(args))


def _train_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a model to predict a target column of any table from its numeric columns."""
    df = read_rows(spark, args.input, args.schema)
    options = dict(
        features=args.features, as_classes=args.as_classes, partitions=args.partitions
    ) | _settings(args)
    learning.train_on_table(
        df, args.key, args.target, args.output, args.kind, **options
    )


def _fit_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit a regressor on all complete rows of any table, without a holdout set."""
    df = read_rows(spark, args.input, args.schema)
    raw_tables.fit_table(
        df,
        args.target,
        args.ignore,
        args.kind,
        args.model,
        args.partitions,
        **_settings(args),
    )


def _tune(spark: SparkSession, args: argparse.Namespace) -> None:
    """Tune the strength random forest with cross-validation and save the best model."""
    selection.tune_strength_forest(spark, args.data, args.output).show(truncate=False)


def _retrain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Retrain the concrete random forests as new files arrive, and release the best models."""
    schedule = RetrainingSchedule(args.interval, args.min_growth, args.max_wait)
    Retrainer(spark, args.input, args.output, schedule, **_settings(args)).job().run(
        follow=not args.until_caught_up
    )


def _describe(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print a saved model's version, stages, payload and classes."""
    print(json.dumps(scoring.describe_model(spark, args.model), indent=2))


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a saved model's prediction to every row of a table."""
    scoring.score_table(
        read_rows(spark, args.input, args.schema),
        args.model,
        args.output,
        args.list_bad_cells,
    )


def _send(spark: SparkSession, args: argparse.Namespace) -> None:
    """Send a scoring request for every row of a table."""
    sending.send_requests(
        read_rows(spark, args.input, args.schema),
        args.id_column,
        args.model_name,
        args.destination,
    )


def _serve(spark: SparkSession, args: argparse.Namespace) -> None:
    """Serve scoring requests until stopped."""
    worker = Worker(
        args.model,
        args.model_name,
        args.source,
        args.destination,
        args.progress,
        from_latest=args.start == "latest",
        once_per_request=args.once_per_request,
        finite_only=args.finite_only,
        follow_releases=args.follow_releases,
        probability_as_array=args.probability_as_array,
        interval=args.interval,
    )
    if args.until_caught_up:
        worker.catch_up(spark)
    else:
        run_with_restarts(partial(worker.start, spark))


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report on the stored tables."""
    report_df = REPORTS[args.name](spark, args.data)
    if args.output:
        replace_table(report_df, args.output)
    else:
        report_df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a monitoring table up to date until stopped."""
    if args.topic and args.name not in TOPIC_MONITORS:
        raise SystemExit(f"castline: {args.name} reads no topic")
    topic_options = {"topic": args.topic} if args.topic else {}
    trigger_options = {"follow": not args.until_caught_up, "interval": args.interval}
    MONITORS[args.name](
        spark, args.data, args.output, **trigger_options, **topic_options
    ).show(_MAX_DISPLAY_ROWS)
