"""Fit robust scalers on full tables and apply them to feature arrays."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from hazecast.functions.horizons import BANDS
from hazecast.functions.matrices import to_lists, to_matrix
from hazecast.models.folded import Origins, count_partitions
from hazecast.models.forecaster import Forecaster, RobustScaler, scalers_from_quartiles
from hazecast.models.origins import (
    OriginCounts,
    TrainingSet,
    unit_weights,
    make_sample_counter,
)
from hazecast.models.samples import CONTEXT
from hazecast.models.trees import SPLIT_PROBABILITIES, split_points
from hazecast.operators.quantiles import QUARTILES, Quantiles, compute_column_quantiles
from hazecast.runtime import create_small_df

SCALER_SCHEMA = (
    "scope string, position int, feature string, n bigint, center double, scale double"
)
_ESTIMATE_SCHEMA = (
    "feature string, n bigint, q1 double, center double, q3 double, scale double"
)


def fit_main_scaler(train: Origins, feature_names: Sequence[str]) -> RobustScaler:
    """Fit an exact scaler for the ``features`` vector. ``train`` should be cheap to rescan."""
    quantiles = _compute_feature_quartiles(train, feature_names)
    return RobustScaler.from_quartiles(
        feature_names, quantiles.counts[0], quantiles.values[0]
    )


def fit_scalers(training_set: TrainingSet, counts: OriginCounts) -> Forecaster:
    """Fit all scalers and the trees' split points in a few shared scans of the training origins.

    The scalers' quartiles are exact. Split points are approximate, with a rank error of up to a
    quarter of the spacing between adjacent points.
    """
    weight_fns = [unit_weights, *(make_sample_counter(band.trained) for band in BANDS)]
    probabilities = [*QUARTILES, *SPLIT_PROBABILITIES]
    num_exact = len(QUARTILES)
    rank_error = np.ones((len(weight_fns), len(probabilities)))
    rank_error[:, :num_exact] = 0
    rank_error[0, num_exact:] = np.gradient(SPLIT_PROBABILITIES) / 4
    widths = {"features": len(training_set.names)} | dict.fromkeys(CONTEXT, 1)
    train = training_set.folded.of_split("train").select(*widths, "labels")
    quantiles = compute_column_quantiles(
        train,
        widths,
        weight_fns,
        probabilities,
        rank_error,
        tasks=count_partitions(train),
    )
    scalers = scalers_from_quartiles(
        training_set.names, quantiles.counts, quantiles.values[..., :num_exact], counts
    )
    points = split_points(quantiles.values[0, :, num_exact:])
    return replace(
        scalers, stored_features=training_set.stored_features, split_points=points
    )


def estimate_main_scaler(
    train: Origins, feature_names: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Approximate the main scaler and its quartiles to within ``rank_error``, using fewer scans."""
    quantiles = _compute_feature_quartiles(train, feature_names, rank_error)
    scaler = RobustScaler.from_quartiles(
        feature_names, quantiles.counts[0], quantiles.values[0]
    )
    quartiles = np.where(scaler.n[:, None] > 0, quantiles.values[0], 0)
    records = [
        {"feature": name, "n": n, "q1": q1, "center": center, "q3": q3, "scale": scale}
        for name, n, (q1, center, q3), scale in zip(
            feature_names, scaler.n, quartiles, scaler.scale
        )
    ]
    return create_small_df(train.sparkSession, records, _ESTIMATE_SCHEMA)


def scale_features(
    origins: Origins, scaler: RobustScaler, missing: float = np.nan
) -> DataFrame:
    """Convert ``features`` to an array of scaled values, first imputing nulls with ``missing``."""
    passthrough_fields = [field for field in origins.schema if field.name != "features"]

    def scale_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = to_matrix(batch["features"], len(scaler.names))
            scaled = scaler.apply(np.where(np.isnan(values), missing, values).T).T
            yield batch.drop_columns("features").append_column(
                "features", to_lists(scaled)
            )

    scaled_field = StructField("features", ArrayType(DoubleType()))
    return origins.mapInArrow(
        scale_batches, StructType([*passthrough_fields, scaled_field])
    )


def build_scaler_table(
    spark: SparkSession, scalers: dict[str, RobustScaler]
) -> DataFrame:
    """Return the scalers' statistics, one row per ``scope`` and input, numbered in input order."""
    records = [
        {"scope": scope, "position": position, "feature": name}
        | {key: getattr(scaler, key)[position] for key in ("n", "center", "scale")}
        for scope, scaler in scalers.items()
        for position, name in enumerate(scaler.names)
    ]
    return create_small_df(spark, records, SCALER_SCHEMA)


def _compute_feature_quartiles(
    train: Origins, feature_names: Sequence[str], rank_error: float = 0.0
) -> Quantiles:
    features = train.select("features")
    widths = {"features": len(feature_names)}
    return compute_column_quantiles(
        features,
        widths,
        [unit_weights],
        QUARTILES,
        rank_error,
        tasks=count_partitions(train),
    )
