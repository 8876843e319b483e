"""Command-line interface with one subcommand per job, for use by schedulers or ``spark-submit``."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from hazecast.functions.clock import MAX_TIMESTAMP, MIN_TIMESTAMP, start_of_day
from hazecast.jobs.audit import audit_features, source_readings
from hazecast.jobs.backfill import (
    Archive,
    backfill,
    export_observations,
    quarantine_payloads,
    reload_requested,
)
from hazecast.jobs.dashboard import publish_history, refresh_dashboard
from hazecast.jobs.forecast import (
    forecast_latest,
    forecast_latest_per_location,
    publish_forecast_report,
)
from hazecast.jobs.ingest import FEATURE_STORE_SCHEMA, run_hourly_ingest
from hazecast.jobs.load import build_feature_table, import_documents, seed_history
from hazecast.jobs.retrain import (
    resumable_retrain,
    retrain,
    retrain_per_location,
    train_and_explain,
)
from hazecast.jobs.walk_forward import walk_forward
from hazecast.models.carry import SnapshottedHistory
from hazecast.models.mllib import fit_mllib_trees
from hazecast.models.origins import TrainingSet
from hazecast.models.per_location import LOCATION_ENTRY_SCHEMA
from hazecast.models.progress import Progress
from hazecast.models.shapley import rank_inputs
from hazecast.models.store import ModelStore
from hazecast.models.trees import BoostingConfig
from hazecast.operators.chunks import default_date_range, find_unfetched_chunks
from hazecast.operators.history import LIVE_LOOKBACK, DISPLAY_POLLUTANTS
from hazecast.runtime import build_session, materialize
from hazecast.sources.hourly_store import DEFAULT_BUCKETS, HourlyStore
from hazecast.sources.snapshots import SnapshotTable, publish_tables
from hazecast.sources.tables import read_table
from hazecast.streaming.base import StreamJob
from hazecast.streaming.polls import ContinuousIngest
from hazecast.streaming.serving import RetrainingService

LEARNERS = ("histogram", "mllib")


def parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


OPTIONS = {
    "data": {"required": True, "help": "folder of the input tables"},
    "store": {"required": True, "help": "folder of the feature store"},
    "models": {"required": True, "help": "folder of the model store"},
    "output": {"required": True, "help": "folder for the results"},
    "backup": {
        "required": True,
        "help": "folder under which each run writes its CSV backup",
    },
    "landing": {
        "required": True,
        "help": "folder in which polls land as Parquet files",
    },
    "state": {
        "required": True,
        "help": "folder for the stream's checkpoint and its own tables",
    },
    "start": {"type": date.fromisoformat, "help": "first UTC date"},
    "end": {"type": date.fromisoformat, "help": "last UTC date"},
    "now": {
        "type": parse_timestamp,
        "help": "the current time; by default the clock's",
    },
    "since": {"type": parse_timestamp, "help": "leave out the polls before this time"},
    "first-run": {
        "type": parse_timestamp,
        "required": True,
        "help": "time of the first replayed run",
    },
    "last-run": {
        "type": parse_timestamp,
        "required": True,
        "help": "time of the last replayed run",
    },
    "settled-days": {
        "type": int,
        "default": LIVE_LOOKBACK.days,
        "help": "days after which hardly any row still arrives; older ones are not read again",
    },
    "every": {
        "help": "trigger interval, such as '5 minutes'; without it, catch up and stop"
    },
    "batch-bytes": {
        "type": int,
        "help": "about the most bytes of landed files in a micro-batch",
    },
    "pollutants": {
        "nargs": "+",
        "choices": DISPLAY_POLLUTANTS,
        "help": "whose trends to report",
    },
    "local-calendar": {
        "action": "store_true",
        "help": "calendar features by local time, not UTC",
    },
    "clear-first": {
        "action": "store_true",
        "help": "replace the loaded locations' history",
    },
    "stored-features": {
        "action": "store_true",
        "help": "do not derive the features afresh",
    },
    "trees": {"type": int, "default": BoostingConfig.trees, "help": "trees per model"},
    "depth": {"type": int, "default": BoostingConfig.depth, "help": "levels per tree"},
    "learner": {
        "choices": LEARNERS,
        "default": "histogram",
        "help": "how trees are fitted",
    },
}
_TRAINING_OPTIONS = (
    "store",
    "models",
    "output",
    "now",
    "trees",
    "depth",
    "stored-features",
)

Command = Callable[[SparkSession, Namespace], None]
COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def command(name: str, *options: str) -> Callable[[Command], Command]:
    """Register a subcommand with the named ``OPTIONS``. The handler's docstring is its help."""

    def register(handler: Command) -> Command:
        COMMANDS[name] = (handler, options)
        return handler

    return register


@command("plan-backfill", "data", "output")
def _plan_backfill(spark: SparkSession, args: Namespace) -> None:
    """List the chunks of the requested backfills that are still to be fetched."""
    table_names = ("backfill_requests", "weather_payloads", "air_payloads")
    chunks_df = find_unfetched_chunks(
        *(read_table(spark, args.data, name) for name in table_names)
    )
    publish_tables({"chunks": chunks_df}, args.output)


@command("export", "data", "output", "start", "end")
def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the archive's hours as a new CSV folder."""
    export_observations(
        Archive.read(spark, args.data, args.start, args.end), args.output
    )


@command("quarantine", "data", "output")
def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Write the archive's unusable payloads to a new table."""
    quarantine_payloads(Archive.read(spark, args.data), args.output)


@command(
    "backfill",
    "data",
    "store",
    "backup",
    "start",
    "end",
    "clear-first",
    "local-calendar",
    "now",
)
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Load the archive into the feature store, by default from ten months ago to yesterday."""
    default_start, default_end = (
        spark.range(1).select(*default_date_range(F.lit(args.now))).first()
    )
    archive = Archive.read(
        spark, args.data, args.start or default_start, args.end or default_end
    )
    backfill(
        archive,
        _open_feature_store(spark, args),
        args.backup,
        args.clear_first,
        args.local_calendar,
    )


@command("reload", "data", "store", "output")
def _reload(spark: SparkSession, args: Namespace) -> None:
    """Load the archive, replacing the history of the locations whose requests ask for it."""
    requests_df = read_table(spark, args.data, "backfill_requests")
    report_df = reload_requested(
        Archive.read(spark, args.data), requests_df, _open_feature_store(spark, args)
    )
    publish_tables({"reload": report_df}, args.output)


@command("seed", "data", "store")
def _seed(spark: SparkSession, args: Namespace) -> None:
    """Add delivered observations to the feature store as history for the hourly ingest."""
    seed_history(
        read_table(spark, args.data, "observations"), _open_feature_store(spark, args)
    )


@command("import-documents", "data", "store", "output")
def _import_documents(spark: SparkSession, args: Namespace) -> None:
    """Add an exported document store's history to the feature store."""
    report_df = import_documents(
        read_table(spark, args.data, "store_documents"),
        _open_feature_store(spark, args),
    )
    publish_tables({"import": report_df}, args.output)


@command("features", "data", "output", "local-calendar")
def _features(spark: SparkSession, args: Namespace) -> None:
    """Write the feature table of the delivered observations to a new folder."""
    observations_df = spark.read.parquet(f"{args.data}/observations.parquet")
    locations_df = (
        read_table(spark, args.data, "locations") if args.local_calendar else None
    )
    build_feature_table(observations_df, args.output, locations_df)


@command("ingest", "data", "store", "since")
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Add the landed polls' new hours to the feature store, in one run."""
    polls_df = read_table(spark, args.data, "hourly_polls")
    if args.since:
        polls_df = polls_df.where(F.col("polled_at") >= args.since)
    store = _open_feature_store(spark, args)
    run_hourly_ingest(polls_df, read_table(spark, args.data, "locations"), store)
    store.merge_recent()


@command("stream-ingest", "data", "store", "landing", "state", "every", "batch-bytes")
def _stream_ingest(spark: SparkSession, args: Namespace) -> None:
    """Add new hours to the feature store as polls land."""
    locations_df = read_table(spark, args.data, "locations")
    _run_streaming_job(
        ContinuousIngest(
            spark, args.state, _open_feature_store(spark, args), locations_df
        ),
        args,
    )


@command("compact", "store")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Gather the feature store's many small commits in one."""
    _open_feature_store(spark, args).compact()


@command("retrain", *_TRAINING_OPTIONS, "learner", "settled-days")
def _retrain(spark: SparkSession, args: Namespace) -> None:
    """Retrain and publish the band models, or finish a stopped run, and write their reports."""
    model_store = ModelStore(spark, args.models)
    config = _settings(args)
    if args.learner == "mllib":
        report = retrain(
            _load_training_set(spark, args),
            model_store,
            args.now,
            config,
            fit_mllib_trees,
        )
    else:
        store = _open_feature_store(spark, args)
        progress = Progress(spark, f"{args.models}/_training")
        report = resumable_retrain(
            store, model_store, progress, args.now, config, args.stored_features
        )
    publish_tables(vars(report), args.output)
    _build_carried_history(spark, args).advance(args.now, args.stored_features)


@command("explain", *_TRAINING_OPTIONS)
def _explain(spark: SparkSession, args: Namespace) -> None:
    """Retrain and publish the band models, and explain each location's short forecast."""
    training_set = _load_training_set(spark, args)
    model_store = ModelStore(spark, args.models)
    contributions_df = materialize(
        train_and_explain(training_set, model_store, args.now, _settings(args)),
        "shapley",
    )
    publish_tables(
        {
            "contributions": contributions_df,
            "importance": rank_inputs(contributions_df),
        },
        args.output,
    )


@command("walk-forward", "data", "output", "first-run", "last-run", "trees", "depth")
def _walk_forward(spark: SparkSession, args: Namespace) -> None:
    """Replay the twelve-hourly retraining and forecast on what had arrived, and score them."""
    observations_df = read_table(spark, args.data, "observations")
    walk_forward(
        observations_df, args.first_run, args.last_run, args.output, _settings(args)
    )


@command("audit", "data", "store", "output")
def _audit(spark: SparkSession, args: Namespace) -> None:
    """Compare the stored features with fresh ones, and list the hours that disagree."""
    observations_df, polls_df = (
        read_table(spark, args.data, name) for name in ("observations", "hourly_polls")
    )
    readings_df = source_readings(
        observations_df, Archive.read(spark, args.data), polls_df
    )
    audit_features(_open_feature_store(spark, args).read(), readings_df, args.output)


@command("forecast-report", "store", "models", "output", "now")
def _forecast_report(spark: SparkSession, args: Namespace) -> None:
    """Publish the forecast and its summaries from the last five days of features as stored."""
    model_store = ModelStore(spark, args.models)
    publish_forecast_report(
        _open_feature_store(spark, args), model_store, args.now, args.output
    )


@command("forecast", "store", "models", "output", "now", "settled-days")
def _forecast(spark: SparkSession, args: Namespace) -> None:
    """Forecast every location 72 hours ahead with the published models."""
    forecast_df = forecast_latest(
        _build_carried_history(spark, args), ModelStore(spark, args.models), args.now
    )
    publish_tables({"forecast": forecast_df}, args.output)


@command("retrain-locations", *_TRAINING_OPTIONS, "settled-days")
def _retrain_locations(spark: SparkSession, args: Namespace) -> None:
    """Fit and publish models for each location alone, and write their accuracy."""
    model_table = SnapshotTable(spark, args.models, LOCATION_ENTRY_SCHEMA)
    accuracy_df = retrain_per_location(
        _load_training_set(spark, args), model_table, args.now, _settings(args)
    )
    publish_tables({"accuracy": accuracy_df}, args.output)
    _build_carried_history(spark, args).advance(args.now, args.stored_features)


@command("forecast-locations", "store", "models", "output", "now", "settled-days")
def _forecast_locations(spark: SparkSession, args: Namespace) -> None:
    """Forecast every location 72 hours ahead with its own published models."""
    model_table = SnapshotTable(spark, args.models, LOCATION_ENTRY_SCHEMA)
    forecast_df = forecast_latest_per_location(
        _build_carried_history(spark, args), model_table, args.now
    )
    publish_tables({"forecast": forecast_df}, args.output)


@command("dashboard", "store", "output", "now")
def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Publish the dashboard's panels for the last five days."""
    refresh_dashboard(
        _open_feature_store(spark, args).read(args.now - LIVE_LOOKBACK),
        args.now,
        args.output,
    )


@command("history", "store", "output", "start", "end", "pollutants")
def _history(spark: SparkSession, args: Namespace) -> None:
    """Publish the history report on a range of dates, by default on all that are stored."""
    since = start_of_day(args.start) if args.start else MIN_TIMESTAMP
    until = start_of_day(args.end) + timedelta(days=1) if args.end else MAX_TIMESTAMP
    hourly_df = _open_feature_store(spark, args).read(since, until)
    publish_history(hourly_df, args.output, args.start, args.end, args.pollutants)


@command(
    "serve",
    "data",
    "store",
    "models",
    "landing",
    "state",
    "every",
    "batch-bytes",
    "trees",
    "depth",
)
def _serve(spark: SparkSession, args: Namespace) -> None:
    """Ingest polls, keep forecasts current, and retrain every twelve hours."""
    locations_df = read_table(spark, args.data, "locations")
    model_store = ModelStore(spark, args.models)
    store = _open_feature_store(spark, args)
    config = _settings(args)
    service = RetrainingService(
        spark, args.state, store, locations_df, model_store, config
    )
    _run_streaming_job(service, args)
    service.await_training()


def _run_streaming_job(job: StreamJob, args: Namespace) -> None:
    job.max_batch_bytes = args.batch_bytes
    job.run(args.landing, every=args.every)


def _open_feature_store(spark: SparkSession, args: Namespace) -> HourlyStore:
    return HourlyStore(spark, args.store, FEATURE_STORE_SCHEMA, args.buckets)


def _build_carried_history(spark: SparkSession, args: Namespace) -> SnapshottedHistory:
    return SnapshottedHistory(
        _open_feature_store(spark, args), timedelta(days=args.settled_days)
    )


def _load_training_set(spark: SparkSession, args: Namespace) -> TrainingSet:
    return TrainingSet.from_store(
        _open_feature_store(spark, args).read(), args.stored_features
    )


def _settings(args: Namespace) -> BoostingConfig:
    return BoostingConfig(trees=args.trees, depth=args.depth)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser("hazecast", description="Air-quality jobs on Apache Spark.")
    buckets_help = (
        "folders per month into which the feature store deals locations; a power of two"
    )
    parser.add_argument(
        "--buckets", type=int, default=DEFAULT_BUCKETS, help=buckets_help
    )
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
        subparser.set_defaults(run=handler, now=datetime.now(UTC))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hazecast").setLevel(logging.INFO)
    args.run(build_session(f"hazecast {args.job}"), args)
