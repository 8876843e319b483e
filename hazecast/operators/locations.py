"""Joins against the locations dimension table.

The table grows with the data, so no broadcast hint is used. Spark broadcasts it while it is below
the auto-broadcast threshold; above that, adaptive query execution splits skewed partitions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.functions.clock import get_supported_timezones, to_local_time
from hazecast.schema import COORDINATE_COLUMNS


def join_location_columns(
    df: DataFrame, locations: DataFrame, columns: tuple[str, ...] = COORDINATE_COLUMNS
) -> DataFrame:
    """Add or replace ``columns`` by left-joining ``locations``. Unmatched rows get nulls."""
    return df.drop(*columns).join(
        locations.select("location", *columns), "location", "left"
    )


def with_local_time(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Add the location's coordinates and time zone, plus ``local_datetime`` and ``local_hour``.

    The local times are null unless the time zone exactly matches a supported IANA name.
    """
    locations_with_zone = locations.withColumn("zone", _valid_timezone(df.sparkSession))
    local_datetime = F.col("local_datetime")
    midnight = local_datetime.cast("date").cast("timestamp_ntz")
    return (
        join_location_columns(
            df, locations_with_zone, (*COORDINATE_COLUMNS, "timezone", "zone")
        )
        .withColumn("local_datetime", to_local_time(F.col("datetime"), F.col("zone")))
        .withColumn(
            "local_hour", F.timestamp_add("HOUR", F.hour(local_datetime), midnight)
        )
        .drop("zone")
    )


def with_calendar_zone(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Add ``calendar_zone``: the location's time zone if it is an exact IANA name, else UTC."""
    locations_with_zone = locations.withColumn(
        "calendar_zone", _valid_timezone(df.sparkSession)
    )
    return join_location_columns(df, locations_with_zone, ("calendar_zone",)).fillna(
        {"calendar_zone": "UTC"}
    )


def _valid_timezone(spark: SparkSession) -> Column:
    timezones_sql = ", ".join(
        f"'{zone}'" for zone in sorted(get_supported_timezones(spark))
    )
    return F.expr(f"if(timezone IN ({timezones_sql}), timezone, NULL)")
