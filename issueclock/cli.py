"""Command-line interface with one subcommand per job. All paths and settings are arguments."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from issueclock import schemas
from issueclock.functions.paths import DEFAULT_TOPIC, landing_prefix
from issueclock.jobs import (
    collect,
    experiments,
    exploration,
    ingest,
    maintenance,
    prediction,
    training,
    workflows,
)
from issueclock.ml.features import LANGUAGES, MAX_TERMS, PRESELECTED_LANGUAGE
from issueclock.ml.summarizers import LeadingWords, ModelUnavailable, require_t5
from issueclock.ml.training import DEFAULT_C
from issueclock.operators.files import describe_files
from issueclock.plans.index import named_queries
from issueclock.session import build_session
from issueclock.sources.dataset import issues_table
from issueclock.sources.landing import LandingFolder, LandingTable, LandingZone
from issueclock.sources.ledger import open_ledger
from issueclock.sources.registry import STAGES, ModelRegistry, NoProductionModel
from issueclock.sources.tables import ConnectorTable, Table
from issueclock.sources.topics import FolderTopic, KafkaTopic, Topic
from issueclock.streaming import intake, issues, serving
from issueclock.streaming.runner import StreamRunner

Arguments = argparse.Namespace
Handler = Callable[[SparkSession, Arguments], DataFrame | None]

FILE_FORMATS = ("parquet", "orc", "json")


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _path(help_text: str) -> dict:
    return {"required": True, "metavar": "PATH", "help": help_text}


def _date_option(help_text: str) -> dict:
    return {
        "required": True,
        "metavar": "YYYY-MM-DD",
        "type": date.fromisoformat,
        "help": help_text,
    }


def _key_value_option(help_text: str) -> dict:
    return {
        "action": "append",
        "default": [],
        "metavar": "K=V",
        "type": _setting,
        "help": help_text,
    }


OPTIONS = {
    "search-pages": _path("table of landed search responses"),
    "issue-pages": _path("table of landed issue responses"),
    "repositories": _path("the exported catalogue"),
    "items": _path("the exported issues and pull requests"),
    "messages": _path("table of collected repository messages"),
    "requests": _path("table of issues submitted for a prediction"),
    "topic": _path("folder of the topic or, with --kafka, its name"),
    "kafka": _key_value_option(
        "option of Spark's Kafka connector, such as kafka.bootstrap.servers"
    ),
    "max-bytes": {
        "type": int,
        "help": "largest message that a topic in a folder takes",
    },
    "landing": _path("the landing zone"),
    "landing-is-table": {
        "action": "store_true",
        "help": "--landing is a table of files",
    },
    "topic-name": {
        "default": DEFAULT_TOPIC,
        "help": "the topic's folder in the landing zone",
    },
    "year": {"type": int, "help": "only this year's files"},
    "ledger": _path("the processed files' paths: a folder, or one .txt file"),
    "summarizer": {
        "help": f"replace bodies using a T5 checkpoint, or '{LeadingWords.name}'"
    },
    "issues": _path("the issues table"),
    "format": {
        "default": "parquet",
        "help": "its file format, or a connector such as mongodb",
    },
    "option": _key_value_option("option of that format"),
    "quarantine": _path("table for rejected input"),
    "models": _path("the model registry"),
    "report": _path("folder for report tables"),
    "state": _path("folder for the job's topic, files and ledger"),
    "target": _path("table to write"),
    "checkpoint": _path("folder for the stream's progress"),
    "every": {
        "metavar": "INTERVAL",
        "help": "keep running, such as every '30 seconds'",
    },
    "max-per-batch": {"type": int, "help": "files, or Kafka records, per batch"},
    "state-partitions": {
        "type": int,
        "help": "fixed at the first start; one per core by default",
    },
    "min-date": _date_option("earliest creation date"),
    "max-date": _date_option("latest creation date"),
    "cutoff": _date_option("learn from before this day and measure from it on"),
    "language": {"default": collect.DEFAULT_LANGUAGE, "help": "programming language"},
    "language=offered": {"choices": LANGUAGES, "default": PRESELECTED_LANGUAGE},
    "pages-per-message": {
        "type": int,
        "help": "continue longer issue lists in numbered parts",
    },
    "issues-per-message": {
        "type": int,
        "help": "continue longer issue lists in numbered parts",
    },
    "c": {
        "type": float,
        "default": DEFAULT_C,
        "help": "inverse regularisation strength",
    },
    "max-terms": {"type": int, "default": MAX_TERMS, "help": "size of the vocabulary"},
    "version": {"type": int, "required": True},
    "stage": {"choices": STAGES, "required": True},
    "title": {"required": True},
    "body": {"required": True},
    "name": {"required": True, "choices": named_queries(), "metavar": "NAME"},
    "table": _path("table to read"),
    "data": _path("folder of NAME.parquet tables"),
    "output": {"metavar": "PATH", "help": "also keep the result as this table"},
}

_TOPIC_OPTIONS = "topic kafka max-bytes"
_ISSUES_OPTIONS = "issues format option"
_LANDING_OPTIONS = "landing landing-is-table topic-name year"
_LOADER_OPTIONS = f"{_ISSUES_OPTIONS} quarantine summarizer"
_STREAM_OPTIONS = "checkpoint every max-per-batch"

_COMMANDS: list[tuple[Handler, list[str]]] = []


def command(options: str) -> Callable[[Handler], Handler]:
    """Register the decorated function as a subcommand of the same name with the given options.

    Flags whose definition differs between commands are keyed as ``flag=variant`` in ``OPTIONS``.
    """

    def register(handler: Handler) -> Handler:
        _COMMANDS.append((handler, options.split()))
        return handler

    return register


@command(f"search-pages issue-pages {_TOPIC_OPTIONS} report pages-per-message")
def collect_pages(spark, args):
    """Publish repositories from landed API responses."""
    collect.collect_from_pages(
        *_read_api_pages(spark, args),
        _build_topic(spark, args),
        args.report,
        pages_per_message=args.pages_per_message,
    )


@command(
    f"repositories items min-date max-date language {_TOPIC_OPTIONS} report issues-per-message"
)
def collect_catalog(spark, args):
    """Publish the most-starred repositories from a bulk export."""
    collect.collect_from_catalog(
        *_read_bulk_export(spark, args),
        _build_topic(spark, args),
        args.report,
        min_date=args.min_date,
        max_date=args.max_date,
        language=args.language,
        issues_per_message=args.issues_per_message,
    )


@command(f"messages {_TOPIC_OPTIONS} report")
def publish(spark, args):
    """Publish a table of collected messages."""
    messages = _read(spark, args.messages, schemas.REPO_MESSAGES)
    timestamped_messages = messages.withColumnRenamed("collected_at", "produced_at")
    collect.publish(timestamped_messages, _build_topic(spark, args), args.report)


@command(f"{_TOPIC_OPTIONS} report")
def resend(spark, args):
    """Resend oversized messages in numbered parts and show any parts still over the size limit."""
    topic = _build_topic(spark, args)
    if topic.max_bytes is None:
        raise SystemExit("Give the topic's size limit with --max-bytes")
    return collect.resend_in_parts(spark, topic, args.report)


@command("repositories items report")
def plan_collection(spark, args):
    """Split each language's repositories into date ranges that fit the search result limit."""
    return collect.plan_collection(*_read_bulk_export(spark, args), args.report)


@command(f"{_TOPIC_OPTIONS} landing topic-name {_STREAM_OPTIONS}")
def land(spark, args):
    """Write topic records to the landing zone as JSON files partitioned by hour."""
    landing = LandingFolder(spark, args.landing)
    intake.land_records(
        _read_topic_stream(spark, args),
        landing,
        _build_stream_runner(args),
        args.topic_name,
    )


@command(f"{_LANDING_OPTIONS} ledger {_LOADER_OPTIONS} max-per-batch")
def ingest_files(spark, args):
    """Load landed files not yet recorded in the ledger into the issues table."""
    ledger = open_ledger(spark, args.ledger)
    batch_size = args.max_per_batch or ingest.FILES_PER_BATCH
    ingest.ingest_new_files(
        *_files(spark, args), ledger, _build_file_loader(spark, args), batch_size
    )


@command(f"{_ISSUES_OPTIONS} quarantine")
def salvage(spark, args):
    """Load the valid lines from quarantined files."""
    ingest.recover_valid_lines(
        Table(spark, args.quarantine), _get_file_backed_issues_table(spark, args)
    )


@command(f"{_LANDING_OPTIONS} output")
def list_files(spark, args):
    """List the landed JSON files."""
    landing, prefix = _files(spark, args)
    return describe_files(landing.json_files(prefix))


@command(f"{_LANDING_OPTIONS} quarantine")
def validate_files(spark, args):
    """Quarantine landed files that contain a malformed record."""
    return ingest.quarantine_bad_files(
        *_files(spark, args), Table(spark, args.quarantine)
    )


@command(f"{_LANDING_OPTIONS} ledger")
def skip_files(spark, args):
    """Record all new files in the ledger without loading them."""
    ingest.record_new_files(*_files(spark, args), open_ledger(spark, args.ledger))


@command(f"{_LANDING_OPTIONS} ledger output")
def reconcile_ledger(spark, args):
    """Compare the ledger with the landing zone."""
    return ingest.reconcile_ledger(
        *_files(spark, args), open_ledger(spark, args.ledger).paths()
    )


@command(f"search-pages issue-pages state {_LOADER_OPTIONS} pages-per-message")
def crawl_to_issues(spark, args):
    """Collect, publish, land and ingest in one restartable run."""
    loader = _build_file_loader(spark, args)
    workflows.crawl_to_issues(
        *_read_api_pages(spark, args), args.state, loader, args.pages_per_message
    )


@command(f"repositories items {_ISSUES_OPTIONS} quarantine")
def load_catalog(spark, args):
    """Overwrite the issues table with the closed issues from a bulk export."""
    quarantine = Table(spark, args.quarantine)
    maintenance.load_from_catalog(
        *_read_bulk_export(spark, args),
        _get_file_backed_issues_table(spark, args),
        quarantine,
    )


@command(f"messages {_ISSUES_OPTIONS}")
def append(spark, args):
    """Append issues from collected messages."""
    messages = _read(spark, args.messages, schemas.REPO_MESSAGES)
    maintenance.append_messages(messages, _get_issues_table(spark, args))


@command(f"messages {_ISSUES_OPTIONS} quarantine")
def upsert(spark, args):
    """Upsert issues from collected messages by id."""
    messages = _read(spark, args.messages, schemas.REPO_MESSAGES)
    maintenance.upsert_messages(
        messages,
        _get_file_backed_issues_table(spark, args),
        Table(spark, args.quarantine),
    )


@command(_ISSUES_OPTIONS)
def deduplicate(spark, args):
    """Deduplicate the issues table, keeping the latest row for each issue."""
    table = _get_file_backed_issues_table(spark, args)
    maintenance.deduplicate_issues(table.read(), table)


@command(_ISSUES_OPTIONS)
def backfill(spark, args):
    """Backfill missing duration classes."""
    return (
        maintenance.backfill_classes(_get_file_backed_issues_table(spark, args))
        .groupBy("action")
        .count()
    )


@command("table format option")
def compact(spark, args):
    """Compact a table's small files and print its obsolete directories."""
    for obsolete_dir in Table(
        spark, args.table, format=args.format, options=dict(args.option)
    ).compact():
        print(obsolete_dir)


@command(f"{_ISSUES_OPTIONS} report")
def audit(spark, args):
    """Check the size, duration range and labels of the issues table."""
    return exploration.audit_issues(_get_issues_table(spark, args).read(), args.report)


@command(f"{_ISSUES_OPTIONS} report")
def charts(spark, args):
    """Export the source tables for the six charts."""
    return exploration.export_charts(_get_issues_table(spark, args).read(), args.report)


@command(f"{_ISSUES_OPTIONS} models report c max-terms")
def train(spark, args):
    """Train, evaluate and promote the duration classifier."""
    issues_df = _read_keyed_issues(spark, args)
    registry = _build_model_registry(spark, args)
    training.train_and_promote(
        issues_df, registry, args.report, c=args.c, max_terms=args.max_terms
    )


@command(f"{_ISSUES_OPTIONS} models report c max-terms")
def retrain(spark, args):
    """Train on all labelled issues, promote the model and show the run history."""
    issues_df = _get_issues_table(spark, args).read()
    runs_table = training.get_runs_table(spark, args.report)
    training.train_on_all(
        issues_df,
        _build_model_registry(spark, args),
        runs_table,
        c=args.c,
        max_terms=args.max_terms,
    )
    return runs_table.read().orderBy("run_no", ascending=False)


@command(f"{_ISSUES_OPTIONS} models")
def refit(spark, args):
    """Refit the Production model's weights and promote the result."""
    issues_df = _get_issues_table(spark, args).read()
    training.refit_production(
        issues_df, _build_model_registry(spark, args), only_if_trained=True
    )


@command(f"{_ISSUES_OPTIONS} report")
def cross_validate(spark, args):
    """Evaluate the classifier with five-fold cross-validation."""
    experiments.cross_validate(_read_keyed_issues(spark, args), args.report)


@command(f"{_ISSUES_OPTIONS} cutoff report")
def backtest(spark, args):
    """Evaluate the classifier with a time-based train/test split."""
    experiments.backtest(
        _get_issues_table(spark, args).read(), args.cutoff, args.report
    )


@command(f"{_ISSUES_OPTIONS} cutoff models output")
def tune(spark, args):
    """Tune the regularisation strength and save the best model without promoting it."""
    issues_df = _get_issues_table(spark, args).read()
    return experiments.tune_regularization(
        issues_df, args.cutoff, _build_model_registry(spark, args)
    )


@command(f"{_ISSUES_OPTIONS} cutoff output")
def compare_features(spark, args):
    """Compare the contributions of text and language features to the classifier."""
    return experiments.compare_feature_blocks(
        _get_issues_table(spark, args).read(), args.cutoff
    )


@command(f"{_ISSUES_OPTIONS} cutoff target output")
def train_per_language(spark, args):
    """Train, save and evaluate one classifier per supported language."""
    models_table = Table(spark, args.target)
    return experiments.train_per_language(
        _get_issues_table(spark, args).read(), args.cutoff, models_table
    )


@command(f"{_ISSUES_OPTIONS} cutoff report")
def regress(spark, args):
    """Train, save and evaluate a regression model for resolution time."""
    experiments.fit_duration_regression(
        _get_issues_table(spark, args).read(), args.cutoff, args.report
    )


@command(f"{_ISSUES_OPTIONS} models output")
def compare_versions(spark, args):
    """Evaluate every saved model version on the labelled issues."""
    return prediction.compare_versions(
        _get_issues_table(spark, args).read(), _build_model_registry(spark, args)
    )


@command("models version stage")
def set_stage(spark, args):
    """Promote or archive a model version."""
    _build_model_registry(spark, args).set_stage(args.version, args.stage)


@command("requests models output")
def score(spark, args):
    """Score a table of requests with the Production model."""
    requests = _read(spark, args.requests, schemas.SCORING_REQUESTS)
    return prediction.answer_requests(requests, _build_model_registry(spark, args))


@command("title body language=offered models")
def predict(spark, args):
    """Predict how long one issue will take to close."""
    rows = [(args.title, args.body, args.language)]
    requests = spark.createDataFrame(rows, "title string, body string, language string")
    return prediction.answer_requests(requests, _build_model_registry(spark, args))


@command("repositories items models target")
def score_backlog(spark, args):
    """Predict the duration class of every open issue in a bulk export."""
    target = Table(spark, args.target)
    prediction.score_backlog(
        *_read_bulk_export(spark, args), _build_model_registry(spark, args), target
    )


@command(f"{_LANDING_OPTIONS} ledger {_LOADER_OPTIONS} models requests output")
def refresh(spark, args):
    """Ingest new files, retrain on the full dataset and score pending requests."""
    return workflows.refresh_and_score(
        *_files(spark, args),
        open_ledger(spark, args.ledger),
        _build_file_loader(spark, args),
        _build_model_registry(spark, args),
        _read(spark, args.requests, schemas.SCORING_REQUESTS),
    )


@command(f"{_LANDING_OPTIONS} {_LOADER_OPTIONS} {_STREAM_OPTIONS}")
def stream_files(spark, args):
    """Stream landed files into the issues table as they arrive."""
    loader = _build_file_loader(spark, args)
    intake.ingest_files(
        *_files(spark, args), loader, _build_stream_runner(args), args.max_per_batch
    )


@command(f"{_TOPIC_OPTIONS} {_ISSUES_OPTIONS} quarantine {_STREAM_OPTIONS}")
def stream_topic(spark, args):
    """Stream topic records directly into the issues table."""
    quarantine = Table(spark, args.quarantine)
    intake.load_records(
        _read_topic_stream(spark, args),
        _get_issues_table(spark, args),
        quarantine,
        _build_stream_runner(args),
    )


@command(f"{_TOPIC_OPTIONS} target {_STREAM_OPTIONS}")
def stream_intake(spark, args):
    """Maintain hourly ingestion metrics for the topic."""
    intake.monitor_intake(
        _read_topic_stream(spark, args),
        Table(spark, args.target),
        _build_stream_runner(args),
    )


@command(f"{_ISSUES_OPTIONS} target {_STREAM_OPTIONS} state-partitions")
def stream_counts(spark, args):
    """Maintain running issue counts by language and duration class."""
    issues_stream = _get_file_backed_issues_table(spark, args).read_stream(
        args.max_per_batch
    )
    issues.monitor_classes(
        issues_stream, Table(spark, args.target), _build_stream_runner(args)
    )


@command(f"messages target quarantine {_STREAM_OPTIONS}")
def stream_upsert(spark, args):
    """Upsert issues from a stream of collected messages, keeping one current row per issue."""
    messages = Table(spark, args.messages, schemas.REPO_MESSAGES).read_stream(
        args.max_per_batch
    )
    current_issues = issues.CurrentIssues(spark, args.target)
    issues.upsert_issues(
        messages,
        current_issues,
        Table(spark, args.quarantine),
        _build_stream_runner(args),
    )


@command(f"requests models target quarantine {_STREAM_OPTIONS}")
def stream_scores(spark, args):
    """Score each incoming request once."""
    serving.serve_predictions(
        Table(spark, args.requests, schemas.SCORING_REQUESTS).read_stream(
            args.max_per_batch
        ),
        _build_model_registry(spark, args),
        Table(spark, args.target),
        Table(spark, args.quarantine),
        _build_stream_runner(args),
    )


@command("table")
def show(spark, args):
    """Print the first rows of a table."""
    return Table(spark, args.table).read()


@command("name data output")
def query(spark, args):
    """Run a named query against a data directory."""
    return named_queries()[args.name](spark, args.data)


def _read(spark: SparkSession, location: str, schema: str) -> DataFrame:
    return Table(spark, location, schema).read()


def _read_api_pages(
    spark: SparkSession, args: Arguments
) -> tuple[DataFrame, DataFrame]:
    search_pages = _read(spark, args.search_pages, schemas.SEARCH_PAGES)
    return search_pages, _read(spark, args.issue_pages, schemas.ISSUE_PAGES)


def _read_bulk_export(
    spark: SparkSession, args: Arguments
) -> tuple[DataFrame, DataFrame]:
    repositories = _read(spark, args.repositories, schemas.REPOSITORIES)
    return repositories, _read(spark, args.items, schemas.API_ISSUES)


def _build_topic(spark: SparkSession, args: Arguments) -> Topic:
    if args.kafka:
        return KafkaTopic(spark, args.topic, dict(args.kafka))
    return FolderTopic(spark, args.topic, args.max_bytes)


def _read_topic_stream(spark: SparkSession, args: Arguments) -> DataFrame:
    return _build_topic(spark, args).read_stream(args.max_per_batch)


def _files(spark: SparkSession, args: Arguments) -> tuple[LandingZone, str]:
    prefix = landing_prefix(args.topic_name, args.year)
    if args.landing_is_table:
        return LandingTable(Table(spark, args.landing, schemas.LANDING_FILES)), prefix
    return LandingFolder(spark, args.landing), prefix


def _get_issues_table(spark: SparkSession, args: Arguments) -> Table | ConnectorTable:
    if args.format in FILE_FORMATS:
        return _get_file_backed_issues_table(spark, args)
    table_option = "collection" if args.format == "mongodb" else "path"
    options = {table_option: args.issues, **dict(args.option)}
    return ConnectorTable(spark, args.format, options, schemas.ISSUES_TABLE)


def _read_keyed_issues(spark: SparkSession, args: Arguments) -> DataFrame:
    """Read the issues with a unique ``row_id``, generating it for connector-backed tables."""
    table = _get_issues_table(spark, args)
    return (
        training.create_keyed_snapshot(table)
        if isinstance(table, ConnectorTable)
        else table.read()
    )


def _get_file_backed_issues_table(spark: SparkSession, args: Arguments) -> Table:
    """Return the file-backed issues table required by commands that rewrite or stream it."""
    if args.format not in FILE_FORMATS:
        raise SystemExit(
            f"This command needs one of the formats {', '.join(FILE_FORMATS)}"
        )
    return issues_table(spark, args.issues, args.format, dict(args.option))


def _build_file_loader(spark: SparkSession, args: Arguments) -> ingest.FileLoader:
    summarizer = None
    if args.summarizer == LeadingWords.name:
        summarizer = LeadingWords()
    elif args.summarizer:
        summarizer = require_t5(args.summarizer)
    return ingest.FileLoader(
        _get_issues_table(spark, args), Table(spark, args.quarantine), summarizer
    )


def _build_model_registry(spark: SparkSession, args: Arguments) -> ModelRegistry:
    return ModelRegistry(Table(spark, args.models, schemas.SAVED_MODELS))


def _build_stream_runner(args: Arguments) -> StreamRunner:
    return StreamRunner(args.checkpoint, args.every, args.state_partitions)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="issueclock", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in _COMMANDS:
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler, output=None, state_partitions=None)
        for option in options:
            subparser.add_argument(f"--{option.partition('=')[0]}", **OPTIONS[option])
    subparsers.add_parser("queries", help="List the named queries.").set_defaults(
        handler=None
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.handler is None:
        for name, query_fn in named_queries().items():
            print(f"{name:30} {query_fn.__doc__}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("issueclock").setLevel(logging.INFO)
    spark = spark or build_session()
    try:
        result = args.handler(spark, args)
    except (NoProductionModel, ModelUnavailable, training.NothingToLearn) as error:
        raise SystemExit(str(error)) from error
    if args.output:
        result = Table(spark, args.output).replace(result)
    if result is not None:
        result.show(truncate=60)
