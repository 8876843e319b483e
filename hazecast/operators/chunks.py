"""Split backfill requests into date-range chunks and find the chunks that still need fetching."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.functions.clock import utc_date
from hazecast.sources.payloads import union_feeds, rejection_reason

CHUNK_DAYS = 31
DEFAULT_MONTHS = 10


def default_date_range(requested_at: Column) -> tuple[Column, Column]:
    """Return the default start and end dates: ten months and one day before the request date."""
    today = utc_date(requested_at)
    return F.add_months(today, -DEFAULT_MONTHS), F.date_sub(today, 1)


def plan_chunks(requests: DataFrame, chunk_days: int = CHUNK_DAYS) -> DataFrame:
    """Split each request's inclusive date range into numbered chunks with no gaps or overlaps."""
    default_start, default_end = default_date_range(F.col("requested_at"))
    date_ranges = requests.select(
        "request_id",
        "location",
        F.coalesce("start_date", default_start).alias("first_day"),
        F.coalesce("end_date", default_end).alias("last_day"),
    ).where("first_day <= last_day")
    chunks = date_ranges.selectExpr(
        "*",
        f"explode(sequence(0, int(datediff(last_day, first_day) div {chunk_days}))) AS chunk",
    )
    return chunks.selectExpr(
        "request_id",
        "chunk",
        "location",
        f"date_add(first_day, chunk * {chunk_days}) AS chunk_start",
        f"least(date_add(first_day, (chunk + 1) * {chunk_days} - 1), last_day) AS chunk_end",
    )


def find_unfetched_chunks(
    requests: DataFrame, weather_payloads: DataFrame, air_payloads: DataFrame
) -> DataFrame:
    """Return each planned chunk and feed that has no valid payload, with its ``attempts`` count."""
    fetch_status = (
        union_feeds(weather_payloads, air_payloads)
        .withColumn("usable", rejection_reason().isNull())
        .groupBy("request_id", F.col("start_date").alias("chunk_start"), "feed")
        .agg(
            F.count_distinct("payload_id").alias("attempts"),
            F.bool_or("usable").alias("usable"),
        )
    )
    planned_fetches = plan_chunks(requests).withColumn(
        "feed", F.explode(F.lit(["weather", "air"]))
    )
    return (
        planned_fetches.join(
            fetch_status, ["request_id", "chunk_start", "feed"], "left"
        )
        .where("usable IS NOT TRUE")
        .selectExpr(
            "request_id",
            "chunk",
            "feed",
            "location",
            "chunk_start",
            "chunk_end",
            "coalesce(attempts, 0) AS attempts",
        )
    )
