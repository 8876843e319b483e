"""Tests for AQI edge cases: breakpoints, gaps between segments, ties and missing readings."""

import math

from pyspark.sql import functions as F

from hazecast.functions.aqi import category, category_level
from hazecast.operators.aqi import with_computed_aqi, with_concentrations, with_target
from hazecast.schema import POLLUTANT_COLUMNS
from tests.builders import column, collect_records, make_series

AQI_EXAMPLES = [
    ({"pm2_5": 12.0}, 50.0, "PM2.5"),
    ({"pm2_5": 12.1}, 51.0, "PM2.5"),
    ({"pm2_5": 20.0}, 67.6, "PM2.5"),
    ({"pm2_5": 12.05}, None, "N/A"),
    ({"pm2_5": 600, "pm10": 100}, 73.3, "PM10"),
    ({"pm2_5": 0}, 0.0, "PM2.5"),
    ({"pm2_5": -1}, None, "N/A"),
    ({"pm2_5": math.nan, "pm10": math.inf}, None, "N/A"),
    ({"pm2_5": 12.1, "pm10": 55}, 51.0, "PM2.5"),
    ({"ozone": 0, "nitrogen_dioxide": 0}, 0.0, "O3"),
    ({"ozone": 120}, 67.3, "O3"),
    ({"ozone": 109}, None, "N/A"),
    ({"nitrogen_dioxide": 94}, 47.2, "NO2"),
    ({"sulphur_dioxide": 131}, 68.6, "SO2"),
    ({"carbon_monoxide": 5725}, 56.0, "CO"),
]


def test_computed_aqi_matches_known_values(spark):
    readings = {
        name: [case.get(name) for case, _, _ in AQI_EXAMPLES]
        for name in POLLUTANT_COLUMNS
    }
    rows = collect_records(
        with_computed_aqi(make_series(spark, **readings)), "datetime"
    )
    assert [(row["computed_aqi"], row["computed_dominant"]) for row in rows] == [
        (aqi, pollutant) for _, aqi, pollutant in AQI_EXAMPLES
    ]


def test_close_gaps_uses_upper_bound_of_lower_segment(spark):
    readings_df = make_series(spark, pm2_5=[12.05, 35.45, 600, 20, -1, math.nan])
    result_df = with_computed_aqi(readings_df, close_gaps=True)
    assert column(result_df, "computed_aqi") == [50, 100, 500, 67.6, None, None]


def test_concentrations_are_converted_to_breakpoint_units(spark):
    converted_df = with_concentrations(
        make_series(spark, carbon_monoxide=[2290, -5, None])
    )
    assert column(converted_df, "carbon_monoxide_converted") == [2, None, None]


def test_target_prefers_supplied_aqi_and_its_tie_break_order(spark):
    hourly_df = make_series(
        spark,
        us_aqi=[700, None, math.nan, None],
        pm2_5=[20, 20, 20, None],
        us_aqi_ozone=[30, 31, None, None],
        us_aqi_nitrogen_dioxide=[30, 30, None, 0],
    )
    rows = collect_records(with_target(hourly_df), "datetime")
    assert [row["us_aqi"] for row in rows] == [700, 67.6, 67.6, None]
    assert [row["dominant_pollutant"] for row in rows] == ["NO2", "O3", "N/A", "NO2"]


def test_target_is_computed_when_aqi_columns_are_missing(spark):
    (row,) = collect_records(with_target(make_series(spark, ozone=[120])))
    assert (row["us_aqi"], row["dominant_pollutant"]) == (67.3, "O3")


def test_categories_with_and_without_gaps(spark):
    aqi = F.col("us_aqi")
    categorized_df = make_series(
        spark, us_aqi=[-1, 50, 50.5, 51, 300, 501, None]
    ).withColumns(
        {
            "strict": category(aqi),
            "closed": category(aqi, close_gaps=True),
            "level": category_level(aqi),
        }
    )
    assert [
        (r["strict"], r["closed"], r["level"])
        for r in collect_records(categorized_df, "datetime")
    ] == [
        ("Hazardous", "Good", 6),
        ("Good", "Good", 1),
        ("Hazardous", "Moderate", 6),
        ("Moderate", "Moderate", 2),
        ("Very Unhealthy", "Very Unhealthy", 5),
        ("Hazardous", "Hazardous", 6),
        (None, None, None),
    ]
