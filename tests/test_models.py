"""Tests for training, publishing, scoring and explaining: holdout accuracy, round trips and invariants."""

import logging
import uuid
from dataclasses import replace
from functools import reduce
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import DataFrame
from hazecast.models import boosting
from hazecast.models.forecaster import Forecaster
from hazecast.models.origins import TrainingSet
from hazecast.models.samples import (
    CONTEXT,
    live_origins,
    with_context,
    with_labels,
)
from hazecast.models.trees import BoostingConfig
from tests.builders import column, hour, collect_records, make_series
from tests.compare import assert_same_rows

NUM_HOURS = 720
NOW = hour(NUM_HOURS)
FEATURES = ("hour_cos", "hour_sin", "temperature_2m", "dust", "us_aqi_delta_1h")
SETTINGS = BoostingConfig(trees=3, depth=3, learning_rate=0.5)


def make_daily_cycle_series(
    spark, location: str, level: float, hours: int = NUM_HOURS
) -> DataFrame:
    """Build a learnable series: a daily sine wave plus noise, with one all-null feature."""
    noise = np.random.default_rng(int(level)).normal(size=(2, hours))
    aqi = level + 40 * np.sin(np.arange(hours) * 2 * np.pi / 24) + 2 * noise[0]
    columns = {
        "us_aqi": aqi.tolist(),
        "temperature_2m": noise[1].tolist(),
        "dust": [None] * hours,
    }
    return make_series(spark, location, **columns)


def make_training_set(*location_dfs: DataFrame) -> TrainingSet:
    return TrainingSet.from_observations(
        reduce(DataFrame.union, location_dfs), FEATURES
    )


def keep_short_band_only(forecaster: Forecaster) -> Forecaster:
    return replace(forecaster, models={"short": forecaster.models["short"]})


def assert_same_trees(actual: Forecaster, expected: Forecaster) -> None:
    assert actual.models.keys() == expected.models.keys()
    for band, model in expected.models.items():
        np.testing.assert_allclose(actual.models[band].scaler.scale, model.scaler.scale)
        for actual_tree, expected_tree in zip(
            actual.models[band].trees, model.trees, strict=True
        ):
            assert (actual_tree.input, actual_tree.threshold) == (
                expected_tree.input,
                expected_tree.threshold,
            )
            np.testing.assert_allclose(
                actual_tree.value, expected_tree.value, atol=1e-9
            )


@pytest.fixture(scope="module")
def hours(spark):
    return make_daily_cycle_series(spark, "a", 100)


def test_context_features_match_known_values(spark):
    rows = collect_records(
        with_context(make_series(spark, us_aqi=list(range(30)))), "datetime"
    )
    assert [rows[29][name] for name in CONTEXT] == pytest.approx(
        [29, 23, 17, 17, 7.211103]
    )
    assert [rows[3][name] for name in CONTEXT] == pytest.approx(
        [3, 3, 3, 1.5, 1.118034]
    )


def test_live_origin_is_latest_row_with_last_known_context(spark):
    df = make_series(spark, us_aqi=[10, 20, None], x=[1, 2, 3]).union(
        make_series(spark, "b", us_aqi=[None], x=[4])
    )
    (origin,) = collect_records(live_origins(df, ["x"]))
    assert (origin["origin"], origin["x"]) == (hour(2), 3)
    assert (origin["ar_now"], origin["ar_mean_25"]) == (20, 15)


def test_training_origins_match_with_labels_output(spark):
    lengths = (1, 2, 5, 31, 32, 126, 800)
    training_set = make_training_set(
        *(make_daily_cycle_series(spark, f"{n} hours", 100, hours=n) for n in lengths)
    )
    columns = ("location", "datetime", "split", *CONTEXT, "labels")
    expected_df = with_labels(training_set.source).select(*columns)
    assert_same_rows(
        training_set.origins.select(*columns).toArrow(), expected_df.toArrow()
    )
    assert column(training_set.origins.where("is_last"), "datetime") == [
        hour(n - 1) for n in lengths
    ]


@pytest.fixture
def growth(spark, monkeypatch):
    """Record the Spark job count per tree in ``jobs``, and abort training after ``limit`` trees."""
    original_grow = boosting._grow
    sc = spark.sparkContext
    tracker = SimpleNamespace(jobs=[], limit=None)

    def spy_grow(*args):
        if len(tracker.jobs) == tracker.limit:
            tracker.limit = None
            raise RuntimeError("stopped")
        sc.addJobTag(tag := uuid.uuid4().hex)
        trees = original_grow(*args)
        sc.removeJobTag(tag)
        tracker.jobs.append(len(sc._jsc.sc().statusTracker().getJobIdsForTag(tag)))
        return trees

    monkeypatch.setattr(boosting, "_grow", spy_grow)
    return tracker
