"""Test quantiles, running totals, descriptive statistics and metrics against brute force."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hazecast.functions.matrices import to_bytes, to_lists, to_matrix
from hazecast.operators.features import MODEL_FEATURES
from hazecast.operators.metrics import compute_metrics_by_horizon
from hazecast.operators.quantiles import QUARTILES, compute_column_quantiles
from hazecast.operators.running import with_running_total
from hazecast.plans.analytics import approx_monthly_quartiles
from hazecast.plans.samples import approx_scaler_stats
from hazecast.plans.shared_sql import FEATURE_TABLE_CTE, HOURS_CTE
from hazecast.runtime import create_small_df
from tests.builders import column, collect_records
from tests.compare import run_sql


def quantile_by_sorting(values: np.ndarray, probability: float) -> float:
    if not len(values):
        return math.nan
    sorted_values = np.sort(values)
    position = probability * (len(sorted_values) - 1)
    lower = sorted_values[math.floor(position)]
    upper = sorted_values[math.ceil(position)]
    return (
        lower if lower == upper else lower * (1 - position % 1) + upper * (position % 1)
    )


@pytest.mark.parametrize("sortable", [100_000, 2], ids=["by value", "by refinement"])
def test_weighted_quantiles_are_exact(spark, sortable):
    rng, size = np.random.default_rng(1), 3001
    columns = np.array(
        [
            rng.normal(size=size),
            1000 + rng.random(size) * 1e-9,
            rng.standard_cauchy(size) * 1e300 / 1e5,
            rng.choice([0.0, -0.0, 1.0], size) * rng.random(size),
            np.where(rng.random(size) < 0.5, np.nan, rng.integers(-5, 5, size)),
            rng.choice([-np.inf, 1.0, 2.0, np.inf], size, p=[0.3, 0.1, 0.2, 0.4]),
            np.full(size, np.nan),
            np.append(7.0, np.full(size - 1, np.nan)),
        ]
    )
    repeats = rng.integers(0, 4, size)
    df = spark.createDataFrame(
        pa.table({"vector": to_lists(columns.T), "repeats": repeats})
    )
    weights = [F.lit(1), F.col("repeats"), F.lit(0)]
    probabilities = (0, 0.25, 0.5, 0.999, 1)
    widths = {"vector": len(columns)}
    actual = compute_column_quantiles(
        df, widths, weights, probabilities, sortable=sortable
    )

    for weight_index, repeat_counts in enumerate([1, repeats, 0]):
        for column_index, values in enumerate(
            np.repeat(columns, repeat_counts, axis=1)
        ):
            values = values[~np.isnan(values)]
            assert actual.counts[weight_index, column_index] == len(values)
            expected = [quantile_by_sorting(values, p) for p in probabilities]
            np.testing.assert_array_equal(
                actual.values[weight_index, column_index], expected
            )


def test_mixed_exact_and_approximate_quantiles_with_tree_aggregation(
    spark, monkeypatch
):
    monkeypatch.setattr("hazecast.operators.quantiles.FAN_IN", 2)
    df = spark.range(0, 10_001, numPartitions=5).selectExpr(
        "array(1000 + id / 1024) AS vector"
    )
    rank_errors = np.array([[0, 0.01, 0.0005]])
    actual = compute_column_quantiles(
        df, {"vector": 1}, [F.lit(1)], (0.5, 0.3, 0.99), rank_errors
    )
    ranks = (actual.values[0, 0] - 1000) * 1024
    assert np.all(np.abs(ranks - [5000, 3000, 9900]) <= rank_errors * 10_001)


def test_vectors_round_trip_through_both_encodings_and_slicing():
    matrix = np.array([[1, np.nan], [np.inf, 4], [5, 6]])
    for encode in (to_lists, to_bytes):
        np.testing.assert_array_equal(to_matrix(encode(matrix)[1:], 2), matrix[1:])
    padded = to_matrix(pa.array([[1.0], [], [2.0, 3.0]]), 2)
    np.testing.assert_array_equal(padded, [[1, np.nan], [np.nan, np.nan], [2, 3]])


def assert_within_rank_error(values: pd.Series, estimates: list[float]) -> None:
    sorted_values, n = np.sort(values), len(values)
    for probability, estimate in zip(QUARTILES, estimates):
        min_rank = max(1, math.floor((probability - 0.001) * n))
        max_rank = min(n, math.ceil((probability + 0.001) * n) + 1)
        assert (
            sorted_values[min_rank - 1] - 1e-6
            <= estimate
            <= sorted_values[max_rank - 1] + 1e-6
        )


def test_monthly_quartiles_are_within_rank_error(spark, small_data):
    hourly_pdf = run_sql(
        f"WITH {HOURS_CTE} SELECT * FROM hours", small_data
    ).to_pandas()
    months = hourly_pdf.datetime.dt.to_period("M").dt.start_time.dt.date
    rows = collect_records(approx_monthly_quartiles(spark, small_data))
    assert len(rows) == 7 * months.nunique()
    for row in rows:
        values = hourly_pdf.loc[months == row["month_start"], row["variable"]].dropna()
        expected = (len(values), values.min(), values.max())
        assert (row["n"], row["value_min"], row["value_max"]) == expected
        assert_within_rank_error(values, [row["q1"], row["median"], row["q3"]])


def test_approx_scaler_stats_are_within_rank_error(spark, small_data):
    train_predicate = """row_number() OVER (PARTITION BY location ORDER BY datetime)
        <= 4 * count(*) OVER (PARTITION BY location) // 5"""
    sql = f"WITH {FEATURE_TABLE_CTE} SELECT * FROM feature_table QUALIFY {train_predicate}"
    train_pdf = run_sql(sql, small_data).to_pandas()
    rows = collect_records(approx_scaler_stats(spark, small_data), "feature")
    assert [row["feature"] for row in rows] == list(MODEL_FEATURES)
    for row in rows:
        values = train_pdf[row["feature"]].dropna()
        assert row["n"] == len(values)
        assert_within_rank_error(values, [row["q1"], row["center"], row["q3"]])
        iqr = row["q3"] - row["q1"]
        assert row["scale"] == (iqr if iqr >= 1e-9 else 1)


def test_running_totals_span_block_boundaries_at_every_level(spark):
    ids = [
        -(2**63),
        -5,
        0,
        1,
        2**22 - 1,
        2**22,
        2**30,
        2**44,
        2**44 + 1,
        2**50,
        2**63 - 1,
    ]
    rows = [
        {"key": key, "id": i, "value": n} for key in "ab" for n, i in enumerate(ids)
    ]
    df = create_small_df(spark, rows, "key string, id bigint, value bigint")
    totals = collect_records(
        with_running_total(df, ["key"], "id", "value"), "key", "id"
    )
    assert [row["running_total"] for row in totals] == [
        *np.arange(len(ids)).cumsum()
    ] * 2


def test_horizon_metrics_match_known_values(spark):
    samples = [
        (1, 1, 1),
        (1, 2, 2),
        (1, 3, 5),
        (2, 0.1, 1),
        (2, 0.1, 2),
        (2, 0.1, 3),
        (3, 1, 1),
    ]
    rows = [dict(zip(("horizon", "label", "prediction"), sample)) for sample in samples]
    scored_df = create_small_df(
        spark, rows, "horizon int, label double, prediction double"
    )
    first, second = collect_records(compute_metrics_by_horizon(scored_df), "horizon")
    assert (first["rmse"], first["mae"], first["r2"]) == pytest.approx(
        (1.154701, 2 / 3, -1)
    )
    assert second["r2"] is None
