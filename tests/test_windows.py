"""Test window features and null filling in both engines, and feature table invariants."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazecast.models.origins import TrainingSet
from hazecast.operators import series_sweep
from hazecast.operators.features import (
    AQI_WINDOWS,
    MODEL_FEATURES,
    derive_features,
    feature_array,
    feature_table,
    get_model_feature_names,
)
from hazecast.operators.series_sweep import sweep_series, iter_overlapping_batches
from hazecast.operators.windows import (
    fill_nulls,
    build_window_features,
    with_window_features,
)
from hazecast.runtime import session_setting, create_small_df
from hazecast.schema import SERIES_KEY
from hazecast.sources.tables import read_hours
from tests.builders import column, hour, collect_records, make_series
from tests.compare import assert_same_rows

TENTHS = st.integers(-50, 5000).map(lambda tenths: tenths / 10)
READINGS = st.lists(st.none() | TENTHS, min_size=1, max_size=60)


def compute_windows_with_pandas(values: list) -> pd.DataFrame:
    aqi = pd.Series(values, dtype=float)
    window_fns = {
        "lag": aqi.shift,
        "delta": lambda periods: aqi.diff(periods) / periods,
        "rolling_mean": lambda periods: aqi.rolling(periods, min_periods=1).apply(
            np.nanmean, raw=True
        ),
        "rolling_std": lambda periods: aqi.rolling(periods, min_periods=2).apply(
            pd.Series.std
        ),
    }
    return pd.DataFrame(
        {"us_aqi": aqi} | {f.name: window_fns[f.kind](f.rows) for f in AQI_WINDOWS}
    )


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(st.lists(READINGS, min_size=3, max_size=6))
def test_window_and_sweep_engines_match_pandas(spark, readings):
    rows = [
        {
            "location": f"place {location_idx}",
            "datetime": hour(row_idx * 3),
            "us_aqi": value,
        }
        for location_idx, values in enumerate(readings)
        for row_idx, value in enumerate(values)
    ]
    hourly_df = create_small_df(
        spark, rows[::-1], "location string, datetime timestamp, us_aqi double"
    )
    unfilled = [compute_windows_with_pandas(values) for values in readings]
    forward_filled = [pdf.ffill() for pdf in unfilled]
    cases = [
        (with_window_features(hourly_df, AQI_WINDOWS), unfilled),
        (sweep_series(hourly_df, AQI_WINDOWS, SERIES_KEY), unfilled),
        (sweep_series(hourly_df, AQI_WINDOWS, SERIES_KEY, "forward"), forward_filled),
        (
            sweep_series(hourly_df, AQI_WINDOWS, SERIES_KEY, "both"),
            [pdf.bfill() for pdf in forward_filled],
        ),
    ]
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        for actual_df, expected_pdfs in cases:
            expected_pdf = pd.concat(expected_pdfs)
            actual_pdf = pd.DataFrame(
                collect_records(actual_df, "location", "datetime")
            )[expected_pdf.columns]
            np.testing.assert_allclose(
                actual_pdf.astype(float), expected_pdf, atol=1e-9
            )


def test_window_frames_are_row_based_and_ignore_nulls(spark):
    features = build_window_features(["x"], rolling_mean=[2], rolling_std=[2], lag=[1])
    hourly_df = make_series(spark, at=[0, 1, 5, 9], x=[10, None, 30, 40])
    rows = collect_records(with_window_features(hourly_df, features), "datetime")
    assert [row["x_rolling_mean_2h"] for row in rows] == [10, 10, 30, 35]
    assert [row["x_rolling_std_2h"] for row in rows] == [
        None,
        None,
        None,
        math.sqrt(50),
    ]
    assert [row["x_lag_1h"] for row in rows] == [None, 10, None, 30]


@pytest.mark.parametrize("engine", ["windows", "sweep"])
@pytest.mark.parametrize(
    "others", [{}, {"y": [None] * 5, "z": [1] * 5}], ids=["narrow", "wide"]
)
def test_fill_nulls_is_partitioned_by_location(spark, others, engine):
    hourly_df = make_series(spark, x=[None, 2, math.nan, 4, None], **others).union(
        make_series(spark, "b", at=range(5, 10), x=[None] * 5, **others)
    )
    forward_filled_df = fill_nulls(hourly_df, backward=False, engine=engine)
    assert column(fill_nulls(hourly_df, engine=engine), "x") == [
        2,
        2,
        2,
        4,
        4,
        *[None] * 5,
    ]
    assert column(forward_filled_df, "x") == [None, 2, 2, 4, 4, *[None] * 5]


@pytest.mark.parametrize("engine", ["windows", "sweep"])
@pytest.mark.parametrize("others", [(), ("y", "z")], ids=["narrow", "wide"])
def test_features_are_independent_of_engine_and_other_columns(spark, others, engine):
    inf = math.inf
    hourly_df = make_series(
        spark, x=[1, math.nan, 3, inf, inf], **dict.fromkeys(others, [0] * 5)
    )
    hourly_df = hourly_df.selectExpr(
        "*", "int(unix_seconds(datetime) / 3600 % 24) AS n"
    )
    window_sizes = {"rolling_mean": [3], "rolling_std": [3], "lag": [1], "delta": [1]}
    features = build_window_features(["x", "n", *others], **window_sizes)
    features_df = with_window_features(hourly_df, features, engine=engine)
    expected = {
        "x": [1, None, 3, inf, inf],
        "x_rolling_mean_3h": [1, 1, 2, inf, inf],
        "x_rolling_std_3h": [None, None, math.sqrt(2), None, None],
        "x_lag_1h": [None, 1, None, 3, inf],
        "x_delta_1h": [None, None, None, inf, None],
        "n_rolling_mean_3h": [0, 0.5, 1, 2, 3],
        "n_lag_1h": [None, 0, 1, 2, 3],
    }
    assert (
        features_df.toArrow().sort_by("datetime").select(list(expected)).to_pydict()
        == expected
    )
    assert {dtype for _, dtype in features_df.dtypes[2:]} == {"double"}


def test_sweep_handles_series_spanning_multiple_batches(spark):
    hourly_df = spark.range(50_000).selectExpr(
        "if(id < 45000, 'long', 'unwanted') AS location",
        "timestamp_seconds(id * 3600) AS datetime",
        "int(id) AS whole",
        "if(id = 44999, 7D, NULL) AS late",
    )
    features = build_window_features(["whole"], lag=[24])
    row_filter = hourly_df.location == "long"
    result_df = sweep_series(hourly_df, features, SERIES_KEY, "both", keep=row_filter)
    columns = result_df.toArrow().sort_by("datetime").to_pydict()
    assert columns["whole_lag_24h"] == [0] * 24 + list(range(45_000 - 24))
    assert set(columns["late"]) == {7}


@pytest.mark.parametrize("fill", ["forward", "both"])
def test_fills_propagate_across_batch_boundaries(spark, monkeypatch, fill):
    gap = [None] * 90
    readings = [
        [*gap, 1, 2, *gap, *range(40), *gap],
        gap,
        [None, 3],
        [*gap, 4],
        [5, *gap],
        gap[:3],
    ]
    rows = [
        {
            "location": f"place {location_idx}",
            "datetime": hour(row_idx),
            "us_aqi": value,
        }
        for location_idx, values in enumerate(readings)
        for row_idx, value in enumerate(values)
    ]
    hourly_df = create_small_df(
        spark, rows, "location string, datetime timestamp, us_aqi double"
    )
    forward_filled = [
        compute_windows_with_pandas(values).ffill() for values in readings
    ]
    expected_pdf = pd.concat(
        pdf.bfill() if fill == "both" else pdf for pdf in forward_filled
    )
    monkeypatch.setattr(series_sweep, "BATCH_ROWS", 20)
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "13"):
        actual_rows = collect_records(
            sweep_series(hourly_df, AQI_WINDOWS, SERIES_KEY, fill),
            "location",
            "datetime",
        )
    actual_pdf = pd.DataFrame(actual_rows)[expected_pdf.columns]
    np.testing.assert_allclose(actual_pdf.astype(float), expected_pdf, atol=1e-9)


def test_training_origins_are_independent_of_batch_size(spark, monkeypatch, tiny_data):
    def collect_origins(batch_rows: int) -> pa.Table:
        monkeypatch.setattr(series_sweep, "BATCH_ROWS", batch_rows)
        setting = "spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows)
        with session_setting(spark, *setting):
            origins = TrainingSet.from_observations(
                read_hours(spark, tiny_data)
            ).origins.toArrow()
        return origins.sort_by([("location", "ascending"), ("datetime", "ascending")])

    expected = collect_origins(100_000)
    assert len(expected) > 500 and collect_origins(50).equals(expected)


@given(st.lists(st.integers(0, 9), max_size=12), st.integers(0, 12), st.integers(0, 12))
def test_overlapping_batches_cover_each_row_once_with_bounded_overlap(
    batch_sizes, rows_before, rows_after
):
    total_rows, covered_rows = sum(batch_sizes), []
    chunks = np.split(np.arange(total_rows), np.cumsum(batch_sizes, dtype=int)[:-1])
    for batch, output_slice in iter_overlapping_batches(
        (pa.record_batch({"n": chunk}) for chunk in chunks), rows_before, rows_after
    ):
        rows = batch["n"].to_pylist()
        first = rows[output_slice][0]
        last = rows[output_slice][-1]
        assert rows == list(
            range(max(first - rows_before, 0), min(last + rows_after + 1, total_rows))
        )
        assert len(rows) <= rows_before + max(batch_sizes) + rows_after
        covered_rows += rows[output_slice]
    assert covered_rows == list(range(total_rows))


def test_feature_table_contains_all_model_features(spark, tiny_data):
    features_df = feature_table(read_hours(spark, tiny_data))
    assert len(features_df.columns) == 198
    assert sorted(get_model_feature_names(features_df)) == list(MODEL_FEATURES)
    assert (
        len(MODEL_FEATURES),
        len(get_model_feature_names(features_df, "strict")),
    ) == (186, 181)


def test_features_are_independent_of_other_locations_and_row_order(spark, tiny_data):
    hourly_df = read_hours(spark, tiny_data)
    location_filter = (
        hourly_df.location == hourly_df.agg({"location": "max"}).first()[0]
    )
    single_location = feature_table(
        hourly_df.where(location_filter).orderBy("pm10").repartition(3)
    ).toArrow()
    all_locations = feature_table(hourly_df).toArrow()
    location_mask = np.isin(
        all_locations["location"].to_numpy(), single_location["location"].to_numpy()
    )
    assert_same_rows(single_location, all_locations.filter(location_mask))


def test_features_with_missing_input_columns_are_skipped(spark):
    hourly_df = make_series(
        spark, temperature_2m=[1, 2], cloud_cover=[3, 4], pm10=[5, 6]
    )
    features_df = derive_features(hourly_df)
    assert "cloud_temp_interaction" in features_df.columns
    assert not [
        name for name in features_df.columns if "wind" in name or "humidity" in name
    ]
    assert column(features_df, "temperature_2m_rolling_mean_6h") == [1, 1.5]
    with pytest.raises(ValueError, match="lacks these features: .*wind_u"):
        feature_array(features_df)


def test_infinite_readings_produce_null_instead_of_nan(spark):
    hourly_df = make_series(
        spark,
        us_aqi=[1, math.inf, math.inf],
        windspeed_10m=[10, 0, 10],
        winddirection_10m=[90, 0, math.inf],
        relative_humidity_2m=[1, math.inf, -math.inf],
    )
    rows = collect_records(derive_features(hourly_df), "datetime")
    assert not [value for row in rows for value in row.values() if value != value]
    assert [row["wind_u"] for row in rows] == [-10, 0, None]
    assert [row["us_aqi_delta_1h"] for row in rows] == [None, math.inf, None]
