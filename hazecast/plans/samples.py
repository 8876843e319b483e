"""Queries that prepare training and scoring inputs: splits, scalers and samples."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.functions.horizons import ALL_HORIZONS
from hazecast.models.forecaster import MAIN_SCALER
from hazecast.models.origins import OriginCounts, TrainingSet
from hazecast.models.samples import (
    CONTEXT,
    build_labelled_samples,
    with_context,
    with_horizons,
    with_labels,
    with_split,
)
from hazecast.models.scaling import (
    estimate_main_scaler,
    fit_main_scaler,
    fit_scalers,
    scale_features,
    build_scaler_table,
)
from hazecast.operators.aqi import with_target
from hazecast.operators.features import MODEL_FEATURES
from hazecast.operators.metrics import compute_metrics_by_horizon
from hazecast.operators.windows import fill_nulls
from hazecast.plans import AS_OF
from hazecast.plans.store import create_carried_history
from hazecast.runtime import materialize
from hazecast.schema import AQI_COLUMN, HOUR_KEY, POLLUTANT_COLUMNS, VARIABLE_COLUMNS
from hazecast.sources.tables import read_hours


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each location's hours with a supplied AQI and split them 80/20 chronologically."""
    labelled_df = read_hours(spark, data_dir, [AQI_COLUMN]).dropna()
    return with_split(labelled_df).select(*HOUR_KEY, "position", "split", AQI_COLUMN)


def origin_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five autoregressive AQI context features for each hour."""
    return with_context(read_hours(spark, data_dir, [AQI_COLUMN]).dropna()).drop(
        AQI_COLUMN
    )


def scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and write the main scaler: each feature's exact median and interquartile range."""
    with _load_training_set(spark, data_dir).held() as training_set:
        scaler = fit_main_scaler(training_set.folded.of_split("train"), MODEL_FEATURES)
    scaler_df = materialize(
        build_scaler_table(spark, {MAIN_SCALER: scaler}).coalesce(1), "scaler"
    )
    return scaler_df.drop("scope", "position")


def approx_scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the main scaler from approximate quartiles, with a relative rank error of up to 0.001."""
    with _load_training_set(spark, data_dir).held() as training_set:
        return estimate_main_scaler(
            training_set.folded.of_split("train"), MODEL_FEATURES
        )


def prepare_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training matrix, scaling every row's features with statistics from the train split."""
    training_set = _load_training_set(spark, data_dir).write()
    with training_set.held():
        scaler = fit_main_scaler(training_set.folded.of_split("train"), MODEL_FEATURES)
    features_df = training_set.folded.select(*HOUR_KEY, "split", "ar_now", "features")
    return scale_features(features_df, scaler).withColumnRenamed("ar_now", AQI_COLUMN)


def supervised_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one labelled sample per origin and trained horizon; labels never cross the split boundary."""
    samples_df = build_labelled_samples(
        with_labels(_load_filled_targets(spark, data_dir))
    )
    return samples_df.select(
        *HOUR_KEY, "horizon", "split", "band", *CONTEXT, "horizon_ratio", "label"
    )


def band_scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one scaler per band on the 192 inputs of its training samples."""
    with _load_training_set(spark, data_dir).held() as training_set:
        models = fit_scalers(training_set, OriginCounts.of(training_set.folded)).models
    scalers_df = build_scaler_table(
        spark, {band: model.scaler for band, model in models.items()}
    )
    return scalers_df.drop("position").withColumnRenamed("scope", "band")


def scoring_inputs(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Build live forecast inputs by pairing each location's latest row with all 72 horizons."""
    with _load_training_set(spark, data_dir).held() as training_set:
        scaler = fit_main_scaler(training_set.folded.of_split("train"), MODEL_FEATURES)
        origins_df = training_set.live_origins(now)
        origins_df = materialize(
            scale_features(origins_df, scaler, missing=0.0), "origins"
        )
    return with_horizons(origins_df, ALL_HORIZONS).select(
        "location", "horizon", "origin", "band", *CONTEXT, "horizon_ratio", "features"
    )


def carried_origins(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return each location's latest filled features and context from recent days and its carry-forward row."""
    return create_carried_history(spark, data_dir, now).live_origins(now)


def persistence_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the persistence baseline, which predicts the current AQI, on the test split."""
    origins_df = with_labels(_load_filled_targets(spark, data_dir)).where(
        "split = 'test'"
    )
    samples_df = build_labelled_samples(origins_df, ALL_HORIZONS)
    return compute_metrics_by_horizon(
        samples_df.withColumn("prediction", F.col("ar_now"))
    )


def _load_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    """Load the feature table's rows with a chronological train/test split."""
    return TrainingSet.from_observations(
        read_hours(spark, data_dir, VARIABLE_COLUMNS, by_location=True)
    )


def _load_filled_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feature table's keys and filled AQI without computing its features."""
    targets_df = with_target(
        read_hours(spark, data_dir, (AQI_COLUMN, *POLLUTANT_COLUMNS))
    ).select(*HOUR_KEY, AQI_COLUMN)
    return fill_nulls(targets_df).dropna()
