"""Streaming jobs on observations, using only the first delivery of each location and hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.functions.aqi import category
from hazecast.jobs.ingest import HISTORY_HOURS
from hazecast.operators.dedup import deduplicate_deliveries
from hazecast.operators.features import AQI_WINDOWS
from hazecast.operators.point_in_time import (
    stream_point_in_time_features,
    stream_latest_aqi,
)
from hazecast.runtime import temporary_table
from hazecast.schema import (
    AQI_COLUMN,
    DELIVERY_SCHEMA,
    HOUR_KEY,
    MEASURE_COLUMNS,
    SERIES_KEY,
    double_columns_ddl,
)
from hazecast.sources.hourly_store import HourlyStore
from hazecast.sources.snapshots import KeyedTable
from hazecast.streaming.base import ROCKSDB_STATE_CONF, StreamJob

_AQI_DELIVERY_SCHEMA = (
    f"location string, datetime timestamp, arrival_id bigint, {AQI_COLUMN} double"
)
_CURRENT_AQI_SCHEMA = (
    "location string, datetime timestamp, current_aqi double, category string"
)


class DeduplicationJob(StreamJob):
    """Appends the first delivery of each location and hour to a table, however late it arrives."""

    schema = DELIVERY_SCHEMA
    order = "arrival_id"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.hours = HourlyStore(spark, f"{folder}/hours", DELIVERY_SCHEMA)

    def process(self, batch_df: DataFrame) -> None:
        deduplicated_df = deduplicate_deliveries(
            batch_df, ["arrival_id", "arrived_at", *MEASURE_COLUMNS]
        )
        self.hours.insert_new(deduplicated_df, spanned_by=batch_df)
        self.hours.merge_recent()

    def result(self) -> DataFrame:
        return self.hours.read()


class AqiFeaturesJob(StreamJob):
    """Appends point-in-time AQI lags, rolling statistics and trends for each arriving hour.

    Features use the data from the preceding 48 hours that had already arrived, and are never
    updated afterwards.
    """

    schema = _AQI_DELIVERY_SCHEMA
    order = "arrival_id"
    sql_settings = ROCKSDB_STATE_CONF

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        features_ddl = double_columns_ddl(feature.name for feature in AQI_WINDOWS)
        self.features = HourlyStore(
            spark, f"{folder}/features", f"{self.schema}, {features_ddl}"
        )

    def source(self, *landing_dirs: str) -> DataFrame:
        return stream_point_in_time_features(
            super().source(*landing_dirs), AQI_WINDOWS, HISTORY_HOURS
        )

    def process(self, batch_df: DataFrame) -> None:
        with temporary_table(batch_df, "features") as features_df:
            self.features.insert_new(features_df)
        self.features.merge_recent()

    def result(self) -> DataFrame:
        return self.features.read()


class CurrentAqiJob(StreamJob):
    """Maintains a table with one row per location, holding its latest known AQI and category."""

    schema = _AQI_DELIVERY_SCHEMA
    order = "arrival_id"
    sql_settings = ROCKSDB_STATE_CONF

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.current = KeyedTable(
            spark, f"{folder}/current", _CURRENT_AQI_SCHEMA, SERIES_KEY
        )

    def source(self, *landing_dirs: str) -> DataFrame:
        return stream_latest_aqi(super().source(*landing_dirs)).select(
            *HOUR_KEY,
            F.col(AQI_COLUMN).alias("current_aqi"),
            category(F.col(AQI_COLUMN)).alias("category"),
        )

    def process(self, batch_df: DataFrame) -> None:
        self.current.replace(batch_df)

    def result(self) -> DataFrame:
        return self.current.read()
