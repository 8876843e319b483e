"""Queries on previously issued forecasts and the records of the models that produced them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hazecast.models.store import band_report
from hazecast.operators.analytics import histogram
from hazecast.operators.forecasts import (
    band_summary,
    milestone_changes,
    newest_forecasts,
    valid_predictions,
    with_forecast_details,
    with_observed_labels,
)
from hazecast.operators.history import get_latest_aqi, filter_recent
from hazecast.operators.metrics import (
    compute_metrics_by_band,
    compute_metrics_by_horizon,
    average_metrics_by_band,
)
from hazecast.plans import AS_OF
from hazecast.runtime import create_scratch_dir
from hazecast.schema import AQI_COLUMN, MODEL_WRITE_SCHEMA
from hazecast.sources.snapshots import SnapshotTable, merge_writes
from hazecast.sources.tables import split_by_id_range, read_hours, read_table


def forecast_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's latest forecast by hour, with target time, band and category."""
    details_df = with_forecast_details(_newest(spark, data_dir))
    return details_df.select(
        "location",
        "horizon",
        "forecast_id",
        "datetime",
        "predicted_aqi",
        "band",
        "category",
    )


def forecast_milestones(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Compare each location's latest forecast at six horizons with its current AQI."""
    current_aqi_df = get_latest_aqi(
        filter_recent(read_hours(spark, data_dir, [AQI_COLUMN]), now)
    )
    return milestone_changes(_newest(spark, data_dir), current_aqi_df)


def forecast_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, maximum and minimum of every issued forecast, by band and overall."""
    forecasts_df = valid_predictions(read_table(spark, data_dir, "issued_forecasts"))
    return band_summary(forecasts_df, by=("forecast_id", "location"))


def forecast_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Compute a histogram of each location's latest forecast, grouped by band."""
    return histogram(
        forecast_detail(spark, data_dir), "predicted_aqi", bins, by=["band"]
    )


def band_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the issued forecasts against the observed AQI, pooled per band."""
    return compute_metrics_by_band(_read_labeled_forecasts(spark, data_dir))


def horizon_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the issued forecasts per horizon to show how accuracy degrades with lead time."""
    return compute_metrics_by_horizon(_read_labeled_forecasts(spark, data_dir)).drop(
        "band"
    )


def band_mean_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the per-horizon metrics over each band's trained horizons."""
    return average_metrics_by_band(
        compute_metrics_by_horizon(_read_labeled_forecasts(spark, data_dir))
    )


def model_publish(spark: SparkSession, data_dir: str, batches: int = 2) -> DataFrame:
    """Upsert the training runs' writes into a model store in batches and return its contents."""
    store = SnapshotTable(
        spark, create_scratch_dir(spark, "models"), MODEL_WRITE_SCHEMA
    )
    for batch_df in split_by_id_range(
        read_table(spark, data_dir, "model_writes"), "write_id", batches
    ):
        store.upsert(batch_df, ["band"], "write_id")
    return store.read().drop("write_id")


def model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the horizons, metrics, sample counts and training timestamp of each band's current model."""
    writes_df = read_table(spark, data_dir, "model_writes")
    return band_report(merge_writes(writes_df, ["band"], "write_id"))


def _newest(spark: SparkSession, data_dir: str) -> DataFrame:
    return newest_forecasts(read_table(spark, data_dir, "issued_forecasts"))


def _read_labeled_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    forecasts_df = valid_predictions(read_table(spark, data_dir, "issued_forecasts"))
    return with_observed_labels(forecasts_df, read_hours(spark, data_dir, [AQI_COLUMN]))
