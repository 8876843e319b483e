"""Tests for the shuffle, disk and memory footprint of jobs on wide feature rows."""

import re
import time
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from hazecast.functions.matrices import to_struct_array, to_matrix
from hazecast.models import boosting, carry
from hazecast.models.origins import TrainingSet
from hazecast.models.per_location import fit_per_location
from hazecast.models.trees import BoostingConfig, Residuals, Tree
from hazecast.operators import quantiles, series_sweep
from hazecast.operators.features import FEATURE_SCHEMA, MODEL_FEATURES, feature_table
from hazecast.operators.windows import get_latest_rows
from hazecast.plans import samples
from hazecast.runtime import (
    resolve_hadoop_path,
    materialize,
    session_setting,
    create_small_df,
    write_compact,
)
from hazecast.schema import HOUR_KEY, LOCATION_SCHEMA, VARIABLE_COLUMNS
from hazecast.sources.hourly_store import HourlyStore
from tests.builders import column, hour, collect_records, make_series
from tests.test_plans import explain_plan

SERIES_LENGTHS = {"a": 1500, "b": 100}
TOTAL_ROWS = sum(SERIES_LENGTHS.values())
LAST_HOUR = hour(SERIES_LENGTHS["a"] - 1)
STUMP_SETTINGS = BoostingConfig(trees=1, depth=1)


def shuffles_feature_rows(plan: str) -> bool:
    exchange_inputs = re.findall(r"\) Exchange\nInput \[(\d+)\]: (.*)", plan)
    vector_pattern = r"\b(features|as_stored|numbers)#"
    return any(
        int(count) > 100 or re.search(vector_pattern, names)
        for count, names in exchange_inputs
    )


def list_shuffle_files(spark) -> set[str]:
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    return set(
        re.findall(r"shuffle_\w+\.data", disk_manager.getAllFiles().mkString(" "))
    )


def assert_no_new_shuffle_files(spark, before: set[str]) -> None:
    deadline = time.monotonic() + 10
    while list_shuffle_files(spark) - before:
        assert time.monotonic() < deadline
        time.sleep(0.1)


def measure_shuffle_bytes(df) -> int:
    """Collect the DataFrame and return the total shuffle bytes written."""
    with session_setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        df.collect()
    pending = [df._jdf.queryExecution().executedPlan()]
    total = 0
    while pending:
        node = pending.pop()
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleBytesWritten").value()
        pending += [node.children().apply(n) for n in range(node.children().size())]
    return total


def measure_peak_memory(results) -> int:
    """Return the peak bytes allocated by Python and NumPy while consuming ``results``."""
    tracemalloc.start()
    try:
        assert list(results)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.fixture(scope="module")
def hours(spark):
    """Return synthetic hourly series: random walks rounded to one decimal place."""
    rng = np.random.default_rng(7)

    def make_random_walks(num_rows: int) -> dict[str, list]:
        steps = rng.normal(size=(len(VARIABLE_COLUMNS), num_rows))
        return dict(
            zip(VARIABLE_COLUMNS, (200 + steps.cumsum(axis=1)).round(1).tolist())
        )

    first, second = (
        make_series(spark, name, **make_random_walks(n))
        for name, n in SERIES_LENGTHS.items()
    )
    return materialize(first.union(second).coalesce(1), "hours")


@pytest.fixture(scope="module")
def features(hours):
    """Return the feature table split across several files, each with some hours of every day."""
    return materialize(feature_table(hours).repartition(3), "features")


@pytest.fixture(scope="module")
def data(spark, hours, tmp_path_factory) -> str:
    """Return a directory of input tables with exactly one delivery per hourly row."""
    data_dir = tmp_path_factory.mktemp("tables")
    arrival_columns = {
        "arrival_id": F.monotonically_increasing_id(),
        "arrived_at": F.col("datetime"),
    }
    hours.withColumns(arrival_columns).write.parquet(f"{data_dir}/observations.parquet")
    locations = [{"location": "a", "timezone": "Asia/Kathmandu"}]
    create_small_df(spark, locations, LOCATION_SCHEMA).write.parquet(
        f"{data_dir}/locations.parquet"
    )
    return str(data_dir)


@pytest.fixture
def writes(spark, monkeypatch):
    """Record the ``path``, ``plan`` and ``size`` of every saved table."""
    original_save, recorded = DataFrameWriter.save, []

    def spy_save(writer, path, **options):
        plan = explain_plan(writer._df)
        original_save(writer, path, **options)
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        size = file_system.getContentSummary(hadoop_path).getLength()
        recorded.append(SimpleNamespace(path=path, plan=plan, size=size))

    monkeypatch.setattr(DataFrameWriter, "save", spy_save)
    return recorded


def test_write_compact_cleans_up_shuffle_files(spark, tmp_path):
    before = list_shuffle_files(spark)
    write_compact(spark.range(100).repartition("id"), f"{tmp_path}/rows")
    assert_no_new_shuffle_files(spark, before)


def assert_origin_features(training_set: TrainingSet, features_df) -> None:
    actual, expected = (
        collect_records(df, *HOUR_KEY) for df in (training_set.origins, features_df)
    )
    assert [row["datetime"] for row in actual] == [row["datetime"] for row in expected]
    np.testing.assert_array_equal(
        [np.frombuffer(row["features"]) for row in actual],
        np.array([[row[name] for name in MODEL_FEATURES] for row in expected], float),
    )
    assert sum(row["split"] == "train" for row in actual) == TOTAL_ROWS * 4 // 5


@pytest.mark.parametrize("batch_rows", [400, 20_000])
def test_stored_features_load_unchanged_without_shuffling_feature_rows(
    features, monkeypatch, batch_rows
):
    monkeypatch.setattr(series_sweep, "BATCH_ROWS", batch_rows)
    training_set = TrainingSet.from_stored_features(features)
    assert not shuffles_feature_rows(explain_plan(training_set.origins))
    assert_origin_features(training_set, features)


def test_written_origins_are_compact_and_decode_losslessly(hours, writes, monkeypatch):
    sparse_columns = {
        name: F.when(F.col("datetime").between(hour(first), hour(last)), F.col(name))
        for name, first, last in [
            ("dust", 1400, 1450),
            ("cloud_cover", 3, 40),
            ("rain", 1, 0),
        ]
    }
    monkeypatch.setattr(series_sweep, "BATCH_ROWS", 400)
    training_set = TrainingSet.from_observations(
        hours.withColumns(sparse_columns)
    ).write()
    assert writes[0].size < 300 * TOTAL_ROWS
    assert_origin_features(training_set, feature_table(training_set.source))


@pytest.mark.parametrize("sortable", [1, 60, 100_000])
def test_radix_histograms_match_sort_based_histograms(sortable):
    rng = np.random.default_rng(3)
    special_values = np.repeat(
        [np.nan, -np.nan, np.inf, -np.inf, 0.0, -0.0, 5e-324], 50
    )
    values = rng.permutation(
        [*rng.normal(size=9000), *1000 + rng.random(3000), *special_values]
    )
    weights = rng.integers(0, 4, (2, len(values))).astype(float)
    search = quantiles._Search.over_everything(2, np.linspace(0, 1, 21))
    while len(search.lows):
        builder = quantiles._HistogramBuilder(search)
        lookup = np.zeros(2**19, np.intp)
        for indices in np.array_split(np.arange(len(values)), 5):
            builder.add(values[indices], weights[:, indices], lookup)
        expected = search.histogram(values, weights)
        np.testing.assert_array_equal(builder.histogram(), expected)
        search = search.narrow(expected, np.array([[0], [0.001]]), sortable)


def test_per_location_fit_uses_full_series_without_shuffling_feature_rows(
    hours, monkeypatch
):
    monkeypatch.setattr(series_sweep, "BATCH_ROWS", 400)
    models_df = fit_per_location(
        TrainingSet.from_observations(hours), hour(0), STUMP_SETTINGS
    )
    assert not shuffles_feature_rows(explain_plan(models_df))
    train_sizes = (
        models_df.where("band = 'short'")
        .select("location", "training_log.train_size")
        .collect()
    )
    assert sorted(map(tuple, train_sizes)) == [("a", 1200), ("b", 80)]


def test_training_matrix_is_scaled_without_being_materialized(spark, data, writes):
    assert samples.prepare_training(spark, data).count() == TOTAL_ROWS
    assert sum(write.size for write in writes) < 300 * TOTAL_ROWS


@pytest.fixture
def store(spark, tmp_path):
    store = HourlyStore(spark, f"{tmp_path}/store", FEATURE_SCHEMA)
    store.insert_new(
        make_series(spark, at=[1, 9], us_aqi=[1, 2]).union(
            make_series(spark, "b", us_aqi=[3])
        )
    )
    return store


def test_rolling_windows_over_255_rows_do_not_overflow():
    columns = series_sweep.SeriesColumns(np.array([0]), 600)
    for window_size in (255, 256, 300):
        assert (
            columns.rolling(np.arange(600.0), window_size)[-1]
            == 599 - (window_size - 1) / 2
        )


def test_partial_histograms_are_summed_without_copying_the_batch():
    search = quantiles._Search.over_everything(1, quantiles.QUARTILES)
    partial = quantiles._to_record_batch(
        {0: search.histogram(np.arange(5000.0), np.ones((1, 5000)))}
    )
    batch = pa.concat_batches([partial] * 256)
    assert (
        measure_peak_memory(quantiles._sum_histograms_by_column([batch], {0: search}))
        < batch.nbytes / 4
    )


@pytest.mark.parametrize(
    ("origins", "blocks", "parts"),
    [(500, 2, 2), (11_000_000, 400, 12), (13_000_000, 500, 24)],
)
def test_boosting_partitions_are_balanced_across_cores(origins, blocks, parts):
    assert boosting._choose_partition_count(origins, blocks, cores=12) == parts


def test_last_known_values_are_computed_one_column_at_a_time():
    values = np.ones((len(carry.FORWARD_FILLED_COLUMNS), 5000))
    keys = {"location": ["a"] * 5000, "datetime": list(map(hour, range(5000)))}
    batch = pa.record_batch(keys | {"features": to_struct_array(values)})
    assert (
        measure_peak_memory(carry._reduce_to_last_known([batch])) < values.nbytes / 10
    )


def test_scoring_inputs_write_only_latest_feature_rows(spark, data, writes):
    assert (
        column(samples.scoring_inputs(spark, data, LAST_HOUR), "origin", "horizon")
        == [LAST_HOUR] * 72
    )
    assert sum(write.size for write in writes) < 300 * TOTAL_ROWS


@pytest.mark.parametrize(("batch_rows", "moves"), [(20_000, False), (400, True)])
def test_written_series_are_only_shuffled_if_they_span_blocks(
    hours, monkeypatch, batch_rows, moves
):
    monkeypatch.setattr(series_sweep, "BATCH_ROWS", batch_rows)
    models_df = fit_per_location(
        TrainingSet.from_observations(hours).write(), hour(0), STUMP_SETTINGS
    )
    train_sizes_df = models_df.where("band = 'short'").select(
        "location", "training_log.train_size"
    )
    assert (measure_shuffle_bytes(train_sizes_df) > 0) == moves
    assert sorted(map(tuple, train_sizes_df.collect())) == [("a", 1200), ("b", 80)]


def test_advancing_snapshot_scans_history_once_and_keeps_raw_tail_rows(
    spark, hours, writes, tmp_path, monkeypatch
):
    # This batch size splits the last 24 rows of the longer series across two batches.
    monkeypatch.setattr(series_sweep, "BATCH_ROWS", 90)
    raw_df = hours.withColumn(
        "us_aqi", F.when(F.col("datetime") < LAST_HOUR, F.col("us_aqi"))
    )
    store = HourlyStore(spark, f"{tmp_path}/store", FEATURE_SCHEMA)
    store.insert_new(raw_df)
    snapshot_df = carry.SnapshottedHistory(store).advance(hour(2000))
    assert len(re.findall(r"\) Scan parquet", writes[-1].plan)) == 1
    tails_df = snapshot_df.selectExpr("location", "inline(tail)")
    expected_df = get_latest_rows(raw_df, carry.TAIL_ROWS).select(tails_df.columns)
    assert collect_records(tails_df, *HOUR_KEY) == collect_records(
        expected_df, *HOUR_KEY
    )


def test_arrow_batch_size_is_limited_inside_held_context(spark, hours):
    blocks_df = spark.range(0, 30, numPartitions=1).selectExpr(
        "repeat('x', 1000000) AS sources"
    )
    with TrainingSet.from_observations(hours, ["dust"]).held():
        batch_sizes_df = blocks_df.mapInArrow(
            lambda batches: (
                pa.record_batch({"blocks": [len(batch)]}) for batch in batches
            ),
            "blocks bigint",
        )
        total, max_batch_size = batch_sizes_df.agg(
            F.sum("blocks"), F.max("blocks")
        ).first()
    assert total == 30 and max_batch_size <= 5


def test_task_emits_one_histogram_batch_per_column():
    values = np.random.default_rng(9).normal(size=(20, 1000))
    batch = pa.record_batch({"features": to_struct_array(values)})
    stub_df = SimpleNamespace(mapInArrow=lambda func, schema: list(func([batch])))
    searches = dict.fromkeys(
        range(20), quantiles._Search.over_everything(1, quantiles.QUARTILES)
    )
    outputs = quantiles._count(
        stub_df, {"features": 20}, [lambda rows: np.ones(len(rows))], searches
    )
    assert [output["column"].to_pylist() for output in outputs] == [
        [index] for index in searches
    ]


@pytest.mark.parametrize("count", [500, 10_000])
def test_previous_trees_are_applied_only_to_origins_in_requested_leaves(
    monkeypatch, count
):
    rng = np.random.default_rng(11)
    bins = rng.integers(0, 128, (9, count), np.uint8)
    labels = rng.normal(size=(count, 4))
    labels[::7, 2:] = np.nan
    previous_tree = Tree([1, -1, -1], [60, 0, 0], [1, -1, -1], [0, 0.5, -2], [0, 0, 0])
    current_tree = Tree([0, -1, -1], [31, 0, 0], [1, -1, -1], [0, 0, 0], [0, 0, 0])
    original_leaves = previous_tree.leaves
    routed_origins = []

    def spy_leaves(*args):
        for leaf, origins, span in original_leaves(*args):
            routed_origins.extend(origins)
            yield leaf, origins, span

    monkeypatch.setattr(previous_tree, "leaves", spy_leaves)
    residuals = Residuals.of(bins, labels)
    columns = np.arange(1, 10)
    first_pass = residuals.histograms(current_tree, [1], columns, [previous_tree])
    assert sorted(routed_origins) == list(np.flatnonzero(bins[0] <= 31))
    accumulated = residuals.histograms(
        current_tree, [1], columns, [previous_tree], first_pass
    )

    origin, horizon = np.nonzero(~np.isnan(labels) & (bins[0] <= 31)[:, None])
    expected_residuals = labels[origin, horizon] - np.where(
        bins[1, origin] <= 60, 0.5, -2
    )
    for actual, bin_ids in zip(
        accumulated[0], [*bins[1:, origin], horizon], strict=True
    ):
        np.testing.assert_array_equal(
            actual.real, 2 * np.bincount(bin_ids, minlength=128)
        )
        np.testing.assert_allclose(
            actual.imag, 2 * np.bincount(bin_ids, expected_residuals, 128), atol=1e-9
        )


@pytest.mark.parametrize("batch_rows", [400, 20_000])
def test_only_row_ranges_with_selected_origins_are_decoded(
    hours, monkeypatch, batch_rows
):
    non_null_ranges = [
        ("dust", 1400, 1450),
        ("cloud_cover", 3, 40),
        ("uv_index", 90, 1190),
        ("rain", 1, 0),
    ]
    sparse_columns = {
        name: F.when(F.col("datetime").between(hour(first), hour(last)), F.col(name))
        for name, first, last in non_null_ranges
    }
    monkeypatch.setattr(series_sweep, "BATCH_ROWS", batch_rows)
    encoded = TrainingSet.from_observations(hours.withColumns(sparse_columns)).folded
    blocks = encoded.blocks.toArrow().to_batches()
    original_evaluate = series_sweep.SeriesColumns.evaluate
    cell_counts = []

    def spy_evaluate(columns, *args):
        cell_counts.append(columns.lengths.sum())
        return original_evaluate(columns, *args)

    def decode_and_count(origins) -> tuple[pa.RecordBatch, int]:
        cell_counts.clear()
        batches = origins.folding.unfold(
            blocks, list(origins.columns), origins.conditions
        )
        return pa.concat_batches(list(batches)), sum(cell_counts)

    monkeypatch.setattr(series_sweep.SeriesColumns, "evaluate", spy_evaluate)
    all_rows, total_cells = decode_and_count(encoded)
    subsets = encoded.of_split("train"), encoded.of_split("test"), encoded.last()
    for subset, max_fraction in zip(subsets, (0.9, 0.35, 0)):
        actual, num_cells = decode_and_count(subset)
        expected = all_rows.filter(subset.conditions[0](all_rows))
        np.testing.assert_array_equal(
            *(
                to_matrix(batch["features"], len(MODEL_FEATURES))
                for batch in (actual, expected)
            )
        )
        assert num_cells <= max_fraction * total_cells


@pytest.mark.parametrize("leaves", [0, 4])
def test_tree_histograms_serialize_losslessly_within_ten_bytes_per_bin(leaves):
    rng = np.random.default_rng(5)
    counts = rng.integers(0, 1000, (leaves, 150, 128))
    counts[:, 0, 0] = 2**40
    histograms = counts + 1j * counts * rng.normal(size=counts.shape)
    (serialized,) = boosting._serialize_histograms(
        [boosting._PartialHistograms(0, 0, histograms, None)]
    )
    (deserialized,) = boosting._deserialize_histograms([serialized])
    np.testing.assert_array_equal(deserialized.histograms, histograms)
    assert serialized.nbytes < 10 * counts.size + 1000
