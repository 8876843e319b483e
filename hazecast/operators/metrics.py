"""Forecast accuracy metrics for DataFrames with ``horizon``, ``label`` and ``prediction`` columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.functions.horizons import MAX_HORIZON, TRAINED_HORIZONS, band_for_horizon

MIN_HORIZON_SAMPLES = 2


def compute_metrics(predictions: DataFrame, *group_by: str | Column) -> DataFrame:
    """Compute ``n``, ``rmse``, ``mae`` and ``r2`` per group. ``r2`` is null for constant labels."""
    error = F.col("prediction") - F.col("label")
    mse = F.avg(error * error)
    r2 = 1 - F.try_divide(mse, F.var_pop("label"))
    labels_vary = F.min("label") < F.max("label")
    return predictions.groupBy(*group_by).agg(
        F.count("*").alias("n"),
        F.sqrt(mse).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
        F.when(labels_vary & ~F.isnan(r2), r2).alias("r2"),
    )


def compute_metrics_by_band(predictions: DataFrame) -> DataFrame:
    """Compute metrics over the pooled samples of each horizon band."""
    return compute_metrics(
        predictions, band_for_horizon(F.col("horizon")).alias("band")
    )


def compute_metrics_by_horizon(predictions: DataFrame) -> DataFrame:
    """Compute metrics for each horizon from 1 to 72 with at least two samples, and add its band."""
    in_range_df = predictions.where(F.col("horizon").between(1, MAX_HORIZON))
    horizon_metrics = compute_metrics(in_range_df, "horizon").where(
        F.col("n") >= MIN_HORIZON_SAMPLES
    )
    band = band_for_horizon(F.col("horizon")).alias("band")
    return horizon_metrics.select("horizon", band, "n", "rmse", "mae", "r2")


def average_metrics_by_band(horizon_metrics: DataFrame) -> DataFrame:
    """Macro-average the per-horizon metrics over each band's trained horizons.

    Every horizon has equal weight, whereas pooled metrics favour horizons with more samples.
    """
    trained_metrics = horizon_metrics.where(F.col("horizon").isin(*TRAINED_HORIZONS))
    mean_exprs = [
        F.avg(metric).alias(f"mean_{metric}") for metric in ("rmse", "mae", "r2")
    ]
    return trained_metrics.groupBy("band").agg(
        F.count("*").alias("horizons"), *mean_exprs
    )


def compute_baseline_rmse(samples: DataFrame) -> DataFrame:
    """Compute ``baseline_rmse`` per band: the test RMSE of predicting the mean training label."""
    train_label, test_label = (
        F.when(F.col("split") == split, F.col("label")) for split in ("train", "test")
    )
    rmse = F.sqrt(F.var_pop(test_label) + (F.avg(test_label) - F.avg(train_label)) ** 2)
    return samples.groupBy("band").agg(rmse.alias("baseline_rmse"))
