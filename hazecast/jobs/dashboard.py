"""Build and publish the dashboard and history report tables for all locations."""

from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from hazecast.operators import analytics
from hazecast.operators.aqi import with_target
from hazecast.operators.history import (
    DISPLAY_POLLUTANTS,
    DISPLAY_WEATHER,
    filter_date_range,
    get_current_conditions,
    get_latest_readings,
    unpivot_pollutants,
    filter_recent,
    get_subindex_breakdown,
)
from hazecast.runtime import cached
from hazecast.schema import AQI_COLUMN, HOUR_KEY, SUBINDEX_COLUMNS
from hazecast.sources.snapshots import publish_tables

PANELS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "current_conditions": get_current_conditions,
    "latest_subindices": get_subindex_breakdown,
    "summary_stats": analytics.aqi_summary,
    "hour_of_day_mean": analytics.daily_profile,
    "aqi_histogram": analytics.aqi_distribution,
    "box_summary": analytics.box_statistics,
    "category_breakdown": analytics.category_shares,
    "correlation_matrix": analytics.correlations,
    "weekday_hour_pivot": analytics.weekly_profile,
    "dominant_counts": lambda df: analytics.dominant_hours(with_target(df)),
}
PANEL_MEASURES = tuple(
    dict.fromkeys([*analytics.CORRELATED, *DISPLAY_WEATHER, *SUBINDEX_COLUMNS])
)


def refresh_dashboard(
    hourly_df: DataFrame, now: datetime, output_dir: str
) -> dict[str, DataFrame]:
    """Publish all panels for the five days up to ``now`` as one version and return them by name."""
    # Every panel groups by location, so repartition once and reuse the shuffle.
    recent_df = (
        filter_recent(hourly_df, now)
        .select(*HOUR_KEY, *PANEL_MEASURES)
        .repartition("location")
    )
    with cached(recent_df):
        recent_df.count()
        return publish_tables(
            {name: build_panel(recent_df) for name, build_panel in PANELS.items()},
            output_dir,
        )


def publish_history(
    hourly_df: DataFrame,
    output_dir: str,
    start: date | None = None,
    end: date | None = None,
    pollutants: Sequence[str] | None = None,
) -> dict[str, DataFrame]:
    """Publish the history report for UTC dates from ``start`` to ``end`` (all dates by default).

    The report contains ``summary`` (per location, with its daily profile), ``aqi_series``,
    ``pollutant_trends`` and ``latest_rows``. A date range with no rows produces empty tables.
    """
    filtered_df = filter_date_range(hourly_df, start, end).select(
        *HOUR_KEY, AQI_COLUMN, *DISPLAY_POLLUTANTS
    )
    with cached(filtered_df.repartition("location")) as filtered_df:
        filtered_df.count()
        report = {
            "summary": analytics.history_summary(filtered_df),
            "aqi_series": filtered_df.select(*HOUR_KEY, AQI_COLUMN),
            "pollutant_trends": unpivot_pollutants(filtered_df, pollutants),
            "latest_rows": get_latest_readings(filtered_df),
        }
        return publish_tables(report, output_dir)
