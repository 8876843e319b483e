"""Test reports on synthetic rows against results computed by hand, not by the library's SQL."""

import math

import pytest
from pyspark.sql import DataFrame

from hazecast.operators.features import (
    AQI_WINDOWS,
    ATMOSPHERIC_WINDOWS,
    SUBINDEX_WINDOWS,
)
from hazecast.plans import analytics, features, forecasts, store
from hazecast.runtime import create_small_df
from hazecast.schema import TABLE_SCHEMAS
from tests.builders import hour, make_poll, collect_records

WEATHER_READINGS = {
    "temperature_2m": 20.0,
    "relative_humidity_2m": 50.0,
    "surface_pressure": 1010.0,
    "windspeed_10m": 4.0,
    "cloud_cover": 30.0,
    "aerosol_optical_depth": 0.5,
    "shortwave_radiation": 300.0,
    "vapour_pressure_deficit": 1.5,
}
# Location "a" has Monday hours 0-2 and Tuesday hours 0-1; "b" has one row with no air quality data.
OBSERVATION_ROWS = [
    (
        "a",
        0,
        {"us_aqi": 40, "us_aqi_pm10": 40, "us_aqi_ozone": 12, "pm10": 7}
        | WEATHER_READINGS,
    ),
    ("a", 0, {"us_aqi": 499}),
    ("a", 1, {"us_aqi": 60, "us_aqi_ozone": 60, "us_aqi_nitrogen_dioxide": 60}),
    ("a", 2, {"us_aqi": math.nan, "pm2_5": 35.4, "temperature_2m": 5}),
    ("a", 24, {"us_aqi": 70, "us_aqi_pm10": 70}),
    (
        "a",
        25,
        {"us_aqi": 230, "us_aqi_pm2_5": 230, "us_aqi_ozone": 101, "cloud_cover": 80},
    ),
    ("b", 3, {"temperature_2m": 9}),
]
# Forecasts for location "a", as {(forecast_id, origin hour): {horizon: predicted AQI}}.
ISSUED_FORECASTS = {
    (1, 0): {1: 64.0, 24: 76.0},
    (2, 24): {1: 227.0, 8: 50.5, 9: 100.0, 25: 302.5},
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    tables = {
        "observations": [
            {
                "arrival_id": arrival_id,
                "location": location,
                "datetime": hour(hour_offset),
            }
            | readings
            for arrival_id, (location, hour_offset, readings) in enumerate(
                OBSERVATION_ROWS
            )
        ],
        "hourly_polls": [
            make_poll(1, 26.2, range(48)),
            make_poll(2, 27.2, range(48)),
            make_poll(3, 27, [], "b"),
        ],
        "issued_forecasts": [
            {"forecast_id": forecast_id, "location": "a", "origin": hour(origin_hour)}
            | {"horizon": horizon, "predicted_aqi": predicted_aqi}
            for (forecast_id, origin_hour), predictions in ISSUED_FORECASTS.items()
            for horizon, predicted_aqi in predictions.items()
        ],
    }
    for name, rows in tables.items():
        create_small_df(spark, rows, TABLE_SCHEMAS[name]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return lambda query, *args: query(spark, str(data_dir), *args)


def values(df: DataFrame, columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in collect_records(df.select(columns.split()), *columns.split())
    ]


def test_summary_stats_and_hourly_profiles(run):
    summary = values(
        run(analytics.summary_stats), "location n aqi_mean aqi_median aqi_max aqi_min"
    )
    assert summary == [("a", 4, 100, 65, 230, 40), ("b", 0, None, None, None, None)]
    profile = values(run(analytics.hour_of_day_mean), "hour_of_day n aqi_mean")
    assert profile == [(0, 2, 55), (1, 2, 145), (2, 0, None), (3, 0, None)]
    weekday_pivot = values(
        run(analytics.weekday_hour_pivot), "day_index day_name h00 h01 h02"
    )
    assert weekday_pivot == [(0, "Monday", 40, 60, None), (1, "Tuesday", 70, 230, None)]


def test_categories_and_dominant_pollutants(run):
    shares = values(run(analytics.category_breakdown), "category hours share")
    assert shares == [
        ("Good", 1, 0.25),
        ("Moderate", 2, 0.5),
        ("Very Unhealthy", 1, 0.25),
    ]
    dominant = values(
        run(analytics.dominant_counts).where("location = 'a'"), "pollutant hours"
    )
    assert dominant == [("N/A", 1), ("NO2", 1), ("PM10", 2), ("PM2.5", 1)]


def test_temperature_pairs_pollutant_trends_and_latest_rows(run):
    assert values(run(analytics.temperature_aqi_pairs), "temperature_2m us_aqi") == [
        (20, 40)
    ]
    trends_df = run(analytics.pollutant_trends)
    assert trends_df.count() == 18
    assert values(trends_df.dropna(), "pollutant concentration") == [
        ("pm10", 7),
        ("pm2_5", 35.4),
    ]
    latest_rows = values(run(analytics.latest_rows, 2), "location recency us_aqi")
    assert latest_rows == [("a", 1, 230), ("a", 2, 70), ("b", 1, None)]


def test_latest_conditions(run):
    weather = values(
        run(analytics.latest_weather), "location temperature_2m cloud_cover"
    )
    assert weather == [("a", None, 80), ("b", 9, None)]
    subindices_df = run(analytics.latest_subindices).where("location = 'a'")
    assert values(subindices_df, "subindex pollutant category") == [
        *((0, pollutant, "Good") for pollutant in ("CO", "NO2", "PM10", "SO2")),
        (101, "O3", "Unhealthy for Sensitive"),
        (230, "PM2.5", "Very Unhealthy"),
    ]


def test_coverage_and_freshness(run):
    columns = "hours supplied_hours fallback_hours valid_hours aqi_mean"
    assert values(run(features.target_coverage), columns) == [
        (1, 0, 1, 0, None),
        (5, 4, 1, 5, 100),
    ]
    freshness = values(
        run(store.store_freshness, hour(31)), "hours oldest newest fresh"
    )
    assert freshness == [(1, hour(3), hour(3), False), (5, hour(0), hour(25), True)]
    assert run(store.store_freshness, hour(31.1)).where("fresh").isEmpty()


def test_poll_ingestion_reports_existing_and_new_hours(run):
    assert values(run(store.existing_hours), "datetime poll_id") == [
        (hour(24), 1),
        (hour(25), 1),
    ]
    assert values(run(store.new_hours), "datetime poll_id") == [
        (hour(26), 1),
        (hour(27), 2),
    ]
    columns = "poll_id hours_checked already_stored inserted store_total"
    report = values(run(store.ingest_report), columns)
    assert report == [(1, 3, 2, 1, 6), (2, 3, 2, 1, 7), (3, 0, 0, 0, 1)]


def test_interaction_features(run):
    first_row = collect_records(run(features.interactions), "arrival_id")[0]
    expected = {
        "humidity_temp": 1000,
        "temp_pressure": 20.2,
        "wind_humidity": 200,
        "cloud_temp": 600,
        "aerosol_humidity": 25,
        "radiation_aerosol": 150,
        "vpd_temp": 30,
    }
    assert {name: first_row[f"{name}_interaction"] for name in expected} == expected


def test_feature_family_profile_and_window_definitions(run):
    profile_df = run(features.feature_family_profile)
    # With only five rows, the AQI lags of 6, 12 and 24 rows and the 6-row delta are all null.
    assert values(profile_df.where("family = 'aqi_ar'"), "cells null_cells") == [
        (60, 20)
    ]
    feature_counts = dict(values(profile_df, "family features"))
    assert feature_counts == {
        "aqi_ar": 12,
        "atmospheric": 5 + 5 * 6,
        "interaction": 7,
        "sub_aqi": 6 + 6 * 5,
        "time": 9,
        "weather": 13 + 3 + 11 * 6,
    }
    window_stats = [
        " ".join(
            f.statistic.removeprefix("rolling_")
            for f in group
            if f.source == group[0].source
        )
        for group in (ATMOSPHERIC_WINDOWS, SUBINDEX_WINDOWS, AQI_WINDOWS)
    ]
    assert window_stats == [
        "mean_6h mean_12h mean_24h std_24h lag_12h lag_24h",
        "lag_6h lag_12h lag_24h mean_12h mean_24h",
        "lag_1h lag_3h lag_6h lag_12h lag_24h mean_6h mean_12h mean_24h std_6h std_24h"
        " delta_1h delta_6h",
    ]


def test_forecast_reports(run):
    assert values(run(forecasts.forecast_detail), "datetime band category") == [
        (hour(25), "short", "Very Unhealthy"),
        (hour(32), "short", "Moderate"),
        (hour(33), "medium", "Moderate"),
        (hour(49), "long", "Hazardous"),
    ]
    latest_summary_df = run(forecasts.forecast_band_summary).where("forecast_id = 2")
    assert values(latest_summary_df, "band n aqi_mean aqi_max aqi_min") == [
        ("all", 4, 170, 302.5, 50.5),
        ("long", 1, 302.5, 302.5, 302.5),
        ("medium", 1, 100, 100, 100),
        ("short", 2, 138.75, 227, 50.5),
    ]
    # Only horizon 1 has two observed targets: 60 and 230, with absolute errors of 4 and 3.
    (mean_metrics,) = values(
        run(forecasts.band_mean_metrics), "horizons mean_rmse mean_mae mean_r2"
    )
    assert mean_metrics == pytest.approx((1, math.sqrt(12.5), 3.5, 1 - 12.5 / 85**2))
