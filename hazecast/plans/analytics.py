"""Queries that describe each location's observed air quality."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.functions.aqi import category, category_level
from hazecast.jobs.dashboard import PANEL_MEASURES, publish_history, refresh_dashboard
from hazecast.operators import analytics, history
from hazecast.operators.aqi import with_target
from hazecast.operators.dedup import get_latest_deliveries
from hazecast.operators.history import DISPLAY_POLLUTANTS, DISPLAY_WEATHER
from hazecast.plans import AS_OF
from hazecast.runtime import create_scratch_dir
from hazecast.schema import AQI_COLUMN, HOUR_KEY, POLLUTANT_COLUMNS, SUBINDEX_COLUMNS
from hazecast.sources.tables import read_hours, read_table


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, exact median, maximum and minimum of AQI per location."""
    return analytics.aqi_summary(read_hours(spark, data_dir, [AQI_COLUMN]))


def hour_of_day_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean AQI per location and hour of day."""
    return analytics.daily_profile(read_hours(spark, data_dir, [AQI_COLUMN]))


def weekday_hour_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each location's mean AQI into a weekday-by-hour heat map."""
    return analytics.weekly_profile(read_hours(spark, data_dir, [AQI_COLUMN]))


def category_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of hours in each health category per location."""
    return analytics.category_shares(read_hours(spark, data_dir, [AQI_COLUMN]))


def dominant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hours per location and dominant pollutant."""
    return analytics.dominant_hours(
        with_target(read_hours(spark, data_dir, (AQI_COLUMN, *SUBINDEX_COLUMNS)))
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between AQI, weather and pollutants per location."""
    return analytics.correlations(read_hours(spark, data_dir, analytics.CORRELATED))


def aqi_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each location's AQI with 40 equal-width bins."""
    return analytics.aqi_distribution(read_hours(spark, data_dir, [AQI_COLUMN]))


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AQI box plot statistics per location."""
    return analytics.box_statistics(read_hours(spark, data_dir, [AQI_COLUMN]))


def approx_monthly_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly quartiles of AQI and pollutants across all locations."""
    variables = (AQI_COLUMN, *POLLUTANT_COLUMNS)
    return analytics.monthly_quartiles(
        read_hours(spark, data_dir, variables), variables
    )


def date_range_history(
    spark: SparkSession,
    data_dir: str,
    start: date | None = date(2024, 2, 29),
    end: date | None = date(2024, 3, 31),
) -> DataFrame:
    """Return AQI and pollutants for UTC dates ``start`` to ``end`` inclusive; None is unbounded."""
    return history.filter_date_range(
        read_hours(spark, data_dir, (AQI_COLUMN, *DISPLAY_POLLUTANTS)), start, end
    )


def pollutant_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot PM2.5, PM10 and ozone into a long-format time series."""
    return history.unpivot_pollutants(
        read_hours(spark, data_dir, DISPLAY_POLLUTANTS[:3])
    )


def temperature_aqi_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours where temperature and AQI are both non-null, for the scatter plot."""
    return read_hours(spark, data_dir, ["temperature_2m", AQI_COLUMN]).dropna()


def latest_rows(spark: SparkSession, data_dir: str, count: int = 120) -> DataFrame:
    """Return each location's latest ``count`` AQI and pollutant readings, for the raw-data view."""
    return history.get_latest_readings(
        read_hours(spark, data_dir, (AQI_COLUMN, *DISPLAY_POLLUTANTS)), count
    )


def latest_subindices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six sub-indices and their categories for each location's latest hour."""
    latest_df = get_latest_deliveries(
        read_table(spark, data_dir, "observations"), SUBINDEX_COLUMNS
    )
    return history.get_subindex_breakdown(latest_df)


def latest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather for each location's latest hour, regardless of age, preserving nulls."""
    return get_latest_deliveries(
        read_table(spark, data_dir, "observations"), DISPLAY_WEATHER
    )


def current_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's latest non-null AQI, regardless of age, with its time and category."""
    return history.get_latest_aqi(read_hours(spark, data_dir, [AQI_COLUMN]))


def aqi_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's supplied or computed AQI with its health category name and level."""
    aqi = F.col(AQI_COLUMN)
    return with_target(
        read_hours(spark, data_dir, (AQI_COLUMN, *POLLUTANT_COLUMNS))
    ).select(
        *HOUR_KEY,
        AQI_COLUMN,
        category(aqi, close_gaps=True).alias("category"),
        category_level(aqi, close_gaps=True).alias("level"),
    )


def dashboard_job(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Publish all dashboard panels for the last five days, and return the current conditions."""
    hourly_df = read_hours(spark, data_dir, PANEL_MEASURES)
    return refresh_dashboard(hourly_df, now, create_scratch_dir(spark, "dashboard"))[
        "current_conditions"
    ]


def history_report_job(
    spark: SparkSession,
    data_dir: str,
    start: date | None = date(2024, 2, 29),
    end: date | None = date(2024, 3, 31),
) -> DataFrame:
    """Publish the history report for a UTC date range, and return its summaries and profiles."""
    hourly_df = read_hours(spark, data_dir, (AQI_COLUMN, *DISPLAY_POLLUTANTS))
    return publish_history(hourly_df, create_scratch_dir(spark, "history"), start, end)[
        "summary"
    ]
