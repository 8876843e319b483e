"""Stream-stream join of the weather and air-quality feeds."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.operators.pairing import (
    PAIR_COLUMNS,
    join_feed_streams,
    get_unmatched_hours,
)
from hazecast.runtime import temporary_table
from hazecast.schema import AIR_QUALITY_COLUMNS, PAYLOAD_SCHEMA, WEATHER_COLUMNS
from hazecast.sources.hourly_store import HourlyStore
from hazecast.sources.payloads import unpack_payloads
from hazecast.streaming.base import ROCKSDB_STATE_CONF, StreamJob

_PAIRED_SCHEMA = f"location string, datetime timestamp, {PAIR_COLUMNS}"


class FeedJoinJob(StreamJob):
    """Appends an hour once both feeds have delivered it, using each feed's first response.

    The side that arrives first is buffered in the state store, with no timeout, and is evicted
    once it is matched.
    """

    schema = PAYLOAD_SCHEMA
    order = "payload_id"
    sql_settings = ROCKSDB_STATE_CONF

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.paired = HourlyStore(spark, f"{folder}/paired", _PAIRED_SCHEMA)

    def source(self, *landing_dirs: str) -> DataFrame:
        """Join the payload streams from the weather and air landing directories, in that order."""
        weather_df, air_df = map(super().source, landing_dirs)
        return join_feed_streams(
            unpack_payloads(weather_df, WEATHER_COLUMNS),
            unpack_payloads(air_df, AIR_QUALITY_COLUMNS),
        )

    def process(self, batch_df: DataFrame) -> None:
        with temporary_table(batch_df, "pairs") as joined_df:
            self.paired.insert_new(joined_df)
        self.paired.merge_recent()

    def result(self) -> DataFrame:
        return self.paired.read()

    def waiting(self) -> DataFrame:
        """Return the unmatched rows in the state store. At least one micro-batch must have run."""
        state_df = self.spark.read.format("statestore").load(
            f"{self.folder}/checkpoint"
        )
        return get_unmatched_hours(state_df)
