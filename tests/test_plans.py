"""Tests that queries produce physical plans that scale."""

import math
import re
from contextlib import ExitStack

import pytest

from hazecast.operators.dedup import deduplicate_deliveries
from hazecast.operators.features import feature_table
from hazecast.plans import analytics, features, forecasts, samples, store
from hazecast.runtime import session_setting
from hazecast.schema import (
    AQI_COLUMN,
    MEASURE_COLUMNS,
    POLLUTANT_COLUMNS,
    SUBINDEX_COLUMNS,
)
from hazecast.sources.tables import read_hours
from tests.builders import column, make_deliveries


def explain_plan(df, mode: str = "formatted") -> str:
    execution = df._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(execution, mode)


def get_shuffle_keys(df) -> list[list[str]]:
    """Return the hash partitioning keys of each shuffle, ordered from the scan upwards."""
    shuffles = re.findall(
        r"Arguments: hashpartitioning\((.*?), \d+\)", explain_plan(df)
    )
    return [re.findall(r"(\w+)#", keys) for keys in shuffles]


def test_feature_table_deduplicates_before_grouping_by_location(spark, tiny_data):
    features_df = feature_table(read_hours(spark, tiny_data))
    assert get_shuffle_keys(features_df) == [["location", "datetime"], ["location"]]
    assert "partial_min_by" in explain_plan(features_df)
    assert len(re.findall(r"\) MapInArrow", explain_plan(features_df))) == 1


@pytest.mark.parametrize(
    "query",
    [
        features.category_rolling_summary,
        features.aqi_autoregressive,
        analytics.aqi_histogram,
        analytics.latest_rows,
        analytics.summary_stats,
        samples.supervised_samples,
    ],
)
def test_series_queries_reuse_partitioning_and_avoid_python_udfs(
    spark, tiny_data, query
):
    result_df = query(spark, tiny_data)
    assert get_shuffle_keys(result_df) == [["location", "datetime"], ["location"]]
    assert not re.search("Python|InArrow|SinglePartition", explain_plan(result_df))


@pytest.mark.parametrize(
    ("columns", "sorts"),
    [
        ([AQI_COLUMN], False),
        ((AQI_COLUMN, *POLLUTANT_COLUMNS, *SUBINDEX_COLUMNS), False),
        (MEASURE_COLUMNS, True),
    ],
)
def test_narrow_deduplication_avoids_sort_and_returns_same_rows(spark, columns, sorts):
    rows = [(2, "a", 0, 20), (1, "a", 0, None), (3, "a", 1, math.nan), (4, "a", 1, 40)]
    deduplicated_df = deduplicate_deliveries(
        make_deliveries(spark, *rows, *[(5, "a", 2, 50)] * 2), columns
    )
    assert ("SortAggregate" in explain_plan(deduplicated_df)) == sorts
    assert column(deduplicated_df, AQI_COLUMN) == [None, None, 50]


@pytest.mark.parametrize("query", [store.local_time, forecasts.horizon_metrics])
def test_hot_location_triggers_skew_join(spark, tmp_path, query):
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id AS arrival_id",
        "id AS forecast_id",
        "if(id % 2 = 0, 'hot', string(id)) AS location",
        "timestamp_seconds(0) AS origin",
        "timestamp_seconds(3600) AS datetime",
        "1 AS horizon",
        "double(id) AS us_aqi",
        "sqrt(id) AS predicted_aqi",
    )
    for name in ("observations", "issued_forecasts"):
        skewed_df.write.parquet(f"{tmp_path}/{name}.parquet")
    skewed_df.select("location").distinct().write.parquet(
        f"{tmp_path}/locations.parquet"
    )
    # Lower the thresholds so that Spark plans these small tables as it would large ones.
    settings = {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.advisoryPartitionSizeInBytes": "16k",
        "adaptive.coalescePartitions.minPartitionSize": "1k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    }
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(session_setting(spark, f"spark.sql.{name}", value))
        result_df = query(spark, str(tmp_path))
        assert result_df.toArrow().num_rows
        assert "SortMergeJoin(skew=true)" in explain_plan(result_df)


def test_correlations_shuffle_partial_moments_rather_than_rows(spark, tiny_data):
    matrix_df = analytics.correlation_matrix(spark, tiny_data)
    assert get_shuffle_keys(matrix_df) == [
        ["location", "datetime"],
        ["location", "a"],
        ["location"],
    ]
    assert "partial_covar_pop" in explain_plan(matrix_df)
    assert not re.search("Python|InArrow|SinglePartition", explain_plan(matrix_df))


@pytest.mark.parametrize(
    "query",
    [
        lambda spark, data_dir: feature_table(read_hours(spark, data_dir)),
        features.computed_aqi,
        features.aqi_target,
        analytics.correlation_matrix,
        store.recent_hours,
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(spark, tiny_data, query):
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", explain_plan(query(spark, tiny_data), "codegen")
        )
    assert max(map(int, sizes)) < 8000


def test_time_filters_and_projections_are_pushed_down_through_deduplication(
    spark, tiny_data
):
    pushed_filters = re.search(
        r"PushedFilters: (.*)", explain_plan(store.store_scan_recent(spark, tiny_data))
    )
    assert "GreaterThanOrEqual(datetime" in pushed_filters[1]
    read_schema = re.search(
        r"ReadSchema: (.*)", explain_plan(analytics.summary_stats(spark, tiny_data))
    )
    assert re.findall(r"(\w+):", read_schema[1]) == [
        "arrival_id",
        "location",
        "datetime",
        "us_aqi",
    ]


@pytest.mark.parametrize("query", [store.existing_hours, store.new_hours])
def test_key_lookups_scan_only_incoming_date_range(spark, tiny_data, query):
    plan = explain_plan(query(spark, tiny_data))
    (pushed_filters,) = re.findall(r"observations.parquet\]\nPushedFilters: (.*)", plan)
    assert (
        min(re.findall(r"GreaterThanOrEqual\(datetime,([\d-]+)", pushed_filters))
        > "2024-03-25"
    )
    assert "from_json" not in plan


@pytest.mark.parametrize(
    ("query", "bodies"),
    [(store.store_scan, 1), (store.recent_hours, 2)],
)
def test_optimizer_does_not_duplicate_json_parsing(spark, tiny_data, query, bodies):
    parses_per_body = 3  # One typed parse plus two fallbacks
    parse_count = explain_plan(query(spark, tiny_data)).count("from_json")
    assert parse_count == bodies * parses_per_body


@pytest.mark.parametrize(
    "query",
    [
        store.local_time,
        forecasts.forecast_milestones,
        forecasts.horizon_metrics,
    ],
)
def test_unbounded_tables_are_not_force_broadcast(spark, tiny_data, query):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert not re.search(
            "Broadcast|Cartesian", explain_plan(query(spark, tiny_data))
        )
