"""Queries on the hourly store's contents and on ingesting deliveries and polls into it."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hazecast.jobs.audit import audit_features, source_readings
from hazecast.jobs.backfill import Archive
from hazecast.jobs.ingest import (
    FEATURE_STORE_SCHEMA,
    HISTORY_HOURS,
    account_for_polls,
    ingest_polls,
    run_hourly_ingest,
)
from hazecast.jobs.load import import_documents, load_deliveries, seed_history
from hazecast.models.carry import SnapshottedHistory
from hazecast.operators.coverage import freshness, gaps
from hazecast.operators.features import feature_table, pack_features
from hazecast.operators.history import filter_recent
from hazecast.operators.locations import with_local_time
from hazecast.operators.spans import day_and_slot, get_keys_in_spans, build_spans
from hazecast.plans import AS_OF
from hazecast.runtime import (
    run_concurrently,
    materialize,
    create_scratch_dir,
    temporary_table,
    write_compact,
)
from hazecast.schema import HOUR_KEY, OBSERVATION_SCHEMA
from hazecast.sources.documents import describe_documents, parse_document_hours
from hazecast.sources.hourly_store import HourlyStore
from hazecast.sources.polls import picked_hours
from hazecast.sources.tables import read_hours, read_table

SECOND_BATCH_START = datetime(2024, 3, 31, tzinfo=UTC)


def recent_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll's candidate hours for ingest: the last three, or more for a lagging feed."""
    return (
        picked_hours(read_table(spark, data_dir, "hourly_polls"))
        .drop("polled_at")
        .distinct()
    )


def existing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polled hours that are already stored, each with the first poll containing it."""
    return _join_polled_with_stored(spark, data_dir, "left_semi")


def new_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polled hours that are not yet stored, each with the poll that would insert it."""
    return _join_polled_with_stored(spark, data_dir, "left_anti")


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hours checked, already stored and inserted per poll, and the resulting total."""
    polls = read_table(spark, data_dir, "hourly_polls")
    return account_for_polls(polls, read_hours(spark, data_dir, ()))


def hourly_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all polls in one run on top of the observations, and return the inserted rows."""
    polls = read_table(spark, data_dir, "hourly_polls")
    locations = read_table(spark, data_dir, "locations")
    return pack_features(
        run_hourly_ingest(polls, locations, create_seeded_store(spark, data_dir)).rows
    )


def local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each delivery with its location's registered coordinates, time zone and local time."""
    deliveries = read_table(spark, data_dir, "observations").select(
        "arrival_id", *HOUR_KEY
    )
    enriched_df = with_local_time(deliveries, read_table(spark, data_dir, "locations"))
    return enriched_df.select("arrival_id", *enriched_df.drop("arrival_id").columns)


def store_insert_new(
    spark: SparkSession,
    data_dir: str,
    second_batch_start: datetime = SECOND_BATCH_START,
) -> DataFrame:
    """Load the deliveries into an empty store in two batches, and return counts for the second."""
    deliveries = read_table(spark, data_dir, "observations")
    store = HourlyStore(spark, create_scratch_dir(spark, "store"), OBSERVATION_SCHEMA)
    in_first_batch = F.col("arrived_at") < second_batch_start
    load_deliveries(deliveries.where(in_first_batch), store)
    return load_deliveries(deliveries.where(~in_first_batch), store)


def store_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the exported documents, which have schema drift, into one typed table in UTC."""
    return parse_document_hours(read_table(spark, data_dir, "store_documents")).drop(
        "doc_id"
    )


def document_import_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the exported documents into a store seeded with observations, and return counts."""
    documents = read_table(spark, data_dir, "store_documents")
    return import_documents(documents, create_seeded_store(spark, data_dir))


def store_scan_recent(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the last 48 hours of observations, the lookback window of an hourly run."""
    return filter_recent(
        read_hours(spark, data_dir), now, timedelta(hours=HISTORY_HOURS)
    )


def store_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document count, field count and time range of the export per location."""
    return describe_documents(read_table(spark, data_dir, "store_documents"))


def store_freshness(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Count each location's hours and check whether the latest is at most six hours old."""
    return freshness(read_hours(spark, data_dir, ()), now)


def missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each series. Gaps shift every lag and label, so they need a backfill."""
    return gaps(read_hours(spark, data_dir, ()))


def feature_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the features stored by each job with features recomputed from the full history."""
    deliveries, polls = (
        read_table(spark, data_dir, name) for name in ("observations", "hourly_polls")
    )
    readings = source_readings(deliveries, Archive.read(spark, data_dir), polls)
    stored_df = create_populated_feature_store(spark, data_dir).read()
    return audit_features(stored_df, readings, create_scratch_dir(spark, "audit"))[
        "report"
    ]


def create_seeded_store(spark: SparkSession, data_dir: str) -> HourlyStore:
    """Create a feature store seeded with the observations as its history."""
    store = HourlyStore(spark, create_scratch_dir(spark, "store"), FEATURE_STORE_SCHEMA)
    seed_history(read_table(spark, data_dir, "observations"), store)
    return store


def create_carried_history(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> SnapshottedHistory:
    """Create a history of the observations with a snapshot last advanced two days before ``now``.

    Subsequent deliveries, including late-arriving ones, are stored after the snapshot.
    """
    deliveries = read_table(spark, data_dir, "observations")
    snapshot_time = now - timedelta(days=2)
    (last_id,) = (
        deliveries.where(F.col("arrived_at") <= snapshot_time)
        .agg(F.max("arrival_id"))
        .first()
    )
    before_snapshot = F.col("arrival_id") <= (last_id or 0)
    store = HourlyStore(spark, create_scratch_dir(spark, "store"), FEATURE_STORE_SCHEMA)
    history = SnapshottedHistory(store)
    seed_history(deliveries.where(before_snapshot), store)
    history.advance(snapshot_time)
    seed_history(deliveries.where(~before_snapshot), store)
    return history


def create_populated_feature_store(
    spark: SparkSession, data_dir: str, with_archive: bool = True
) -> HourlyStore:
    """Create a store with feature rows from the observations, archive and polls, in that order.

    Each source's features are computed the same way as in its own job, from that source alone.
    """
    store = HourlyStore(spark, create_scratch_dir(spark, "store"), FEATURE_STORE_SCHEMA)

    def load_historical_features() -> None:
        with store.commits.draft() as draft:
            store.append(feature_table(read_hours(spark, data_dir)), draft)
        if with_archive:
            archive_df = feature_table(Archive.read(spark, data_dir).observations())
            archive_only_df = archive_df.join(
                read_hours(spark, data_dir, ()), list(HOUR_KEY), "anti"
            )
            with temporary_table(
                archive_only_df, "backfilled", write_compact
            ) as backfill_df:
                store.insert_new(backfill_df)

    def compute_poll_features() -> DataFrame:
        polls, locations = (
            read_table(spark, data_dir, name) for name in ("hourly_polls", "locations")
        )
        return ingest_polls(polls, locations, create_seeded_store(spark, data_dir)).rows

    _, polled_df = run_concurrently(
        spark, [load_historical_features, compute_poll_features]
    )
    store.insert_new(polled_df)
    return store


def _join_polled_with_stored(
    spark: SparkSession, data_dir: str, join_type: str
) -> DataFrame:
    polled_df = picked_hours(read_table(spark, data_dir, "hourly_polls"), (), ())
    candidates_df = polled_df.groupBy(*HOUR_KEY).agg(F.min("poll_id").alias("poll_id"))
    observation = Observation()
    day_slots = F.collect_set(day_and_slot()).alias("cells")
    candidates_df = materialize(
        candidates_df.observe(observation, day_slots), "offered"
    )
    stored_df = get_keys_in_spans(
        read_table(spark, data_dir, "observations"),
        build_spans(observation.get["cells"]),
    )
    return candidates_df.join(stored_df, list(HOUR_KEY), join_type)
