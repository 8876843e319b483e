"""Parse archive responses from the weather and air-quality feeds (JSON, one array per variable)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.functions.parsing import parse_timestamp_sql, parse_json_object_sql
from hazecast.operators.dedup import get_first_rows
from hazecast.schema import AIR_QUALITY_COLUMNS, HOUR_KEY, WEATHER_COLUMNS


def parse_body(body_col: str, variables: Sequence[str]) -> Column:
    """Parse ``body_col`` into a struct of a UTC ``datetime`` array and the ``hourly`` arrays.

    The result is null if the body is not a well-formed JSON object. Missing arrays and
    unparseable timestamps are also null.
    """
    array_fields = "".join(f", {name}: array<double>" for name in variables)
    schema = f"struct<utc_offset_seconds: double, hourly: struct<time: array<string>{array_fields}>>"
    timestamp_sql = parse_timestamp_sql(
        "text", "coalesce(try_cast(answer.utc_offset_seconds AS int), 0)"
    )
    struct_sql = f"struct(transform(answer.hourly.time, text -> {timestamp_sql}) AS datetime, answer.hourly)"
    # Mapping over a one-element array lets all fields share one parse of the body.
    parsed_sql = f"array({parse_json_object_sql(body_col, schema)})"
    return F.expr(
        f"transform({parsed_sql}, answer -> if(answer IS NULL, NULL, {struct_sql}))[0]"
    )


def unpack_payloads(payloads_df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Explode successful payloads into one row per valid timestamp, with its array ``position``."""
    responses_df = payloads_df.where("http_status = 200").select(
        "payload_id", "location", parse_body("body", variables).alias("answer")
    )
    arrays_sql = "".join(
        f", coalesce(answer.hourly.{name}, array())" for name in variables
    )
    # posexplode_outer keeps Spark from inferring a filter that would parse each body again.
    explode_sql = f"posexplode_outer(arrays_zip(answer.datetime{arrays_sql})) AS (position, entry)"
    entries_df = responses_df.selectExpr("payload_id", "location", explode_sql)
    return entries_df.where("entry.datetime IS NOT NULL").selectExpr(
        "payload_id",
        "position",
        "location",
        "entry.datetime",
        *(
            f"nanvl(entry.`{i}`, NULL) AS {name}"
            for i, name in enumerate(variables, start=1)
        ),
    )


def extract_feed_hours(payloads_df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Return a feed's first record for each location and hour, with its source ``payload_id``."""
    entries_df = unpack_payloads(payloads_df, variables)
    return get_first_rows(entries_df, HOUR_KEY, ["payload_id", "position"]).drop(
        "position"
    )


def join_feed_hours(weather_payloads: DataFrame, air_payloads: DataFrame) -> DataFrame:
    """Inner join the two feeds on location and hour, returning all 36 variables."""
    weather_df = extract_feed_hours(weather_payloads, WEATHER_COLUMNS).drop(
        "payload_id"
    )
    air_df = extract_feed_hours(air_payloads, AIR_QUALITY_COLUMNS).drop("payload_id")
    return weather_df.join(air_df, list(HOUR_KEY))


def union_feeds(weather_df: DataFrame, air_df: DataFrame) -> DataFrame:
    """Union two DataFrames with the same schema, adding a ``feed`` column for each row's source."""
    return weather_df.withColumn("feed", F.lit("weather")).unionByName(
        air_df.withColumn("feed", F.lit("air"))
    )


def rejection_reason() -> Column:
    """Return why a payload yields no hourly rows, or null if it yields some.

    Only the timestamps are parsed.
    """
    response = parse_body("body", ())
    has_valid_timestamp = F.array_max(response["datetime"]).isNotNull()
    return (
        F.when(F.col("http_status").isNull(), "no_response")
        .when(F.col("http_status") != 200, "http_error")
        .when(has_valid_timestamp, None)
        .when(response.isNull(), "bad_json")
        .otherwise("no_hours")
    )


def find_rejected_payloads(
    weather_payloads: DataFrame, air_payloads: DataFrame
) -> DataFrame:
    """Return the deduplicated payloads that yield no hourly rows, with ``feed`` and ``reason``."""
    # The explode blocks predicate pushdown, which would parse each body a second time.
    return (
        union_feeds(weather_payloads, air_payloads)
        .withColumn("reason", F.explode(F.array(rejection_reason())))
        .where("reason IS NOT NULL")
        .dropDuplicates(["feed", "payload_id"])
    )
