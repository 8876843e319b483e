"""Per-location scalers and band models, each fitted only on that location's hourly data.

Spark derives the origins and groups them by location. Each group is one series, whose size is
bounded by its time span, so a task fits it in memory with the same tree code as pooled training.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazecast.functions.horizons import BANDS
from hazecast.functions.matrices import to_lists
from hazecast.models.forecaster import (
    Forecaster,
    get_band_labels,
    get_raw_inputs,
    scalers_from_quartiles,
    weighted_quartiles,
)
from hazecast.models.origins import OriginCounts, TrainingSet
from hazecast.models.samples import CONTEXT
from hazecast.models.scoring import forecast_rows
from hazecast.models.store import ENTRY_SCHEMA
from hazecast.models.trees import (
    SPLIT_PROBABILITIES,
    BoostingConfig,
    Residuals,
    Tree,
    TreeGrower,
    split_points,
)
from hazecast.operators.quantiles import compute_row_quantiles
from hazecast.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

LOCATION_ENTRY_SCHEMA = f"location string, {ENTRY_SCHEMA}, train_rmse double"


def fit_per_location(
    training_set: TrainingSet,
    trained_at: datetime,
    settings: BoostingConfig = BoostingConfig(),
) -> DataFrame:
    """Fit each location and return its model store entries: the main scaler and one per band."""
    schema = StructType.fromDDL(LOCATION_ENTRY_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    feature_names = training_set.names
    stored_features = training_set.stored_features

    def fit_location(origins: pa.RecordBatch) -> pa.RecordBatch:
        splits = origins["split"]
        label_counts = origins["labels"].value_lengths()
        counts = OriginCounts(
            Counter(zip(splits.to_pylist(), label_counts.to_pylist()))
        )
        train, test = (
            origins.filter(pc.equal(splits, split)) for split in ("train", "test")
        )
        if not train.num_rows:
            return pa.RecordBatch.from_pylist([], arrow_schema)

        weightings = [np.ones(train.num_rows, dtype=np.int64)]
        weightings += [
            np.sum(~np.isnan(get_band_labels(train, band)), axis=1) for band in BANDS
        ]
        inputs = get_raw_inputs(train, len(feature_names))
        scalers = scalers_from_quartiles(
            feature_names, *weighted_quartiles(inputs, weightings), counts
        )
        points = split_points(compute_row_quantiles(inputs, SPLIT_PROBABILITIES))
        scalers = replace(scalers, stored_features=stored_features, split_points=points)
        forecaster = scalers.with_trees(_fit_boosted_trees(train, scalers, settings))

        entries = forecaster.to_entries(
            counts, _compute_band_metrics(test, forecaster), trained_at
        )
        train_metrics = _compute_band_metrics(train, forecaster)
        for entry in entries:
            entry["location"] = origins["location"][0].as_py()
            entry["train_rmse"] = train_metrics.get(entry["band"], {}).get("rmse")
        return pa.RecordBatch.from_pylist(entries, arrow_schema)

    return training_set.folded.map_series(fit_location, schema, training_set.written)


def _fit_boosted_trees(
    train: pa.RecordBatch, scalers: Forecaster, settings: BoostingConfig
) -> dict[str, list[Tree]]:
    bins, trees_by_band = scalers.bins(train), {}
    for band, model in scalers.models.items():
        residuals = Residuals.of(bins, get_band_labels(train, model.band))
        band_trees = []
        for tree_idx in range(settings.trees):
            grower = TreeGrower(tree_idx, len(model.scaler.names), settings)
            while grower.wanted:
                grower.advance(
                    residuals.histograms(grower.tree, grower.wanted, grower.columns)
                )
            residuals.subtract(grower.tree)
            band_trees.append(grower.tree)
        trees_by_band[band] = scalers.from_bins(band, band_trees)
    return trees_by_band


def _compute_band_metrics(
    origins: pa.RecordBatch, forecaster: Forecaster
) -> dict[str, dict]:
    """Compute RMSE, MAE and R2 for each band that has a model and samples in ``origins``."""
    inputs = forecaster.inputs(origins)
    metrics_by_band = {}
    for band, model in forecaster.models.items():
        labels = get_band_labels(origins, model.band)
        has_label = ~np.isnan(labels)
        if has_label.any():
            errors = (model.predict(inputs, model.band.trained) - labels)[has_label]
            mse = np.square(errors).mean()
            labels = labels[has_label]
            r2 = 1 - mse / labels.var() if labels.min() < labels.max() else None
            metrics_by_band[band] = {
                "rmse": np.sqrt(mse),
                "mae": np.abs(errors).mean(),
                "r2": r2,
            }
    return metrics_by_band


def forecast_per_location(
    origins_df: DataFrame, feature_names: Sequence[str], entries_df: DataFrame
) -> DataFrame:
    """Forecast each location from its ``origin`` with its own models, skipping those without any.

    The models grow with the number of locations, so they are cogrouped with their origins in a
    shuffle.
    """
    schema = StructType.fromDDL(
        "location string, origin timestamp, predictions array<double>"
    )
    arrow_schema = to_arrow_schema(schema)

    def score_location(origins: pa.Table, entries: pa.Table) -> pa.Table:
        if not origins.num_rows or not entries.num_rows:
            return arrow_schema.empty_table()
        (batch,) = origins.combine_chunks().to_batches()
        forecaster = Forecaster.from_entries(entries.to_pylist())
        if forecaster.scaler.names != tuple(feature_names):
            raise ValueError(
                f"The models of {batch['location'][0]} expect other features."
            )
        columns = [
            batch["location"],
            batch["origin"],
            to_lists(forecaster.predict(batch)),
        ]
        return pa.table(columns, names=arrow_schema.names).cast(arrow_schema)

    grouped_origins = origins_df.select(
        "location", "origin", "features", *CONTEXT
    ).groupBy("location")
    models_df = entries_df.select("location", "band", "feature_cols", "scaler", "trees")
    return forecast_rows(
        grouped_origins.cogroup(models_df.groupBy("location")).applyInArrow(
            score_location, schema
        )
    )
