"""Fitted scalers and per-band models, small enough to serialize with every task."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from typing import Any

import numpy as np
import pyarrow as pa

from hazecast.functions.horizons import BANDS, MAX_HORIZON, HorizonBand
from hazecast.functions.matrices import to_matrix
from hazecast.models.origins import OriginCounts
from hazecast.models.samples import CONTEXT
from hazecast.models.trees import Tree, bin_inputs
from hazecast.operators.quantiles import QUARTILES, interpolate
from hazecast.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

MAIN_SCALER = "_scaler"
_MIN_SCALE = 1e-9


class MissingScalerError(LookupError):
    """Raised when the model store lacks the main scaler, which every model needs for its inputs."""


@dataclass(frozen=True)
class RobustScaler:
    """Computes ``(value - center) / scale`` using the median and IQR of ``n`` values."""

    names: Sequence[str]
    n: np.ndarray
    center: np.ndarray
    scale: np.ndarray

    @classmethod
    def from_quartiles(
        cls, names: Sequence[str], counts: np.ndarray, quartiles: np.ndarray
    ) -> "RobustScaler":
        """Build a scaler from per-column counts and quartiles.

        A mostly constant column, such as rain, gets a scale of 1 to preserve its rare values.
        """
        q1, median, q3 = np.where(counts[:, None] > 0, quartiles, 0).T
        with np.errstate(invalid="ignore"):
            iqr = q3 - q1
        return cls(tuple(names), counts, median, np.where(iqr >= _MIN_SCALE, iqr, 1.0))

    def apply(self, values: np.ndarray, columns: slice = slice(None)) -> np.ndarray:
        """Scale ``values[column, row]``, whose first axis matches the scaler's ``columns``."""
        with np.errstate(invalid="ignore", over="ignore"):
            return (values - self.center[columns, None]) / self.scale[columns, None]


@dataclass(frozen=True)
class BandModel:
    """A horizon band's trees and its scaler for the features, context and horizon."""

    band: HorizonBand
    scaler: RobustScaler
    trees: Sequence[Tree] = field(default=(), repr=False)

    def tree_inputs(
        self, inputs: np.ndarray, horizons: Sequence[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the scaled ``inputs`` and scaled horizon ratios that the trees expect."""
        ratios = np.array([horizons]) / MAX_HORIZON
        return (
            self.scaler.apply(inputs, slice(-1)),
            self.scaler.apply(ratios, slice(-1, None))[0],
        )

    def stages(
        self, inputs: np.ndarray, horizons: Sequence[int]
    ) -> Iterator[np.ndarray]:
        """Yield ``predictions[origin, horizon]`` after each tree, updating one array in place."""
        scaled = self.tree_inputs(inputs, horizons)
        predictions = np.zeros((inputs.shape[1], len(horizons)))
        for tree in self.trees:
            tree.add_to(predictions, *scaled)
            yield predictions

    def predict(self, inputs: np.ndarray, horizons: Sequence[int]) -> np.ndarray:
        *_, predictions = self.stages(inputs, horizons)
        return predictions


@dataclass(frozen=True)
class Forecaster:
    """The main feature scaler and a model for each band that had training samples.

    ``stored_features`` is true if the models were trained on features read from a feature store
    rather than recomputed. ``split_points`` apply to the unscaled inputs and are only used in
    training.
    """

    scaler: RobustScaler
    models: Mapping[str, BandModel]
    stored_features: bool = False
    split_points: np.ndarray | None = field(default=None, repr=False)

    def with_trees(self, trees: Mapping[str, Sequence[Tree]]) -> "Forecaster":
        models = {
            name: replace(model, trees=trees[name])
            for name, model in self.models.items()
        }
        return replace(self, models=models)

    def bins(self, origins: pa.RecordBatch) -> np.ndarray:
        """Return bin indices as ``[input, origin]``. Scaling is monotonic, so bands share them."""
        inputs = get_raw_inputs(origins, len(self.scaler.names))
        features = inputs[: -len(CONTEXT)]
        features[np.isnan(features)] = 0
        return bin_inputs(inputs, self.split_points)

    def from_bins(self, band: str, trees: Sequence[Tree]) -> list[Tree]:
        """Convert trees trained on ``bins`` to use thresholds on the band's scaled inputs."""
        model = self.models[band]
        points = self.split_points.copy()
        points[: -len(CONTEXT)] = self.scaler.apply(points[: -len(CONTEXT)])
        input_thresholds, horizons = model.tree_inputs(points, model.band.trained)
        thresholds = [*input_thresholds, (horizons[:-1] + horizons[1:]) / 2]
        return [tree.in_units_of(thresholds) for tree in trees]

    def inputs(self, origins: pa.RecordBatch, missing: float = 0.0) -> np.ndarray:
        """Return the scaled features and the context as ``[input, origin]``.

        Null features are imputed with ``missing`` before scaling.
        """
        inputs = get_raw_inputs(origins, len(self.scaler.names))
        features = inputs[: -len(CONTEXT)]
        features[:] = self.scaler.apply(np.where(np.isnan(features), missing, features))
        return inputs

    def predict(self, origins: pa.RecordBatch) -> np.ndarray:
        """Predict all horizons as ``[origin, horizon - 1]``, with NaN for bands without a model."""
        inputs = self.inputs(origins)
        predictions = np.full((origins.num_rows, MAX_HORIZON), np.nan)
        for model in self.models.values():
            horizons = model.band.served
            predictions[:, horizons.start - 1 : horizons.stop - 1] = model.predict(
                inputs, horizons
            )
        return predictions

    def to_entries(
        self,
        counts: OriginCounts,
        metrics_by_band: Mapping[str, Mapping],
        trained_at: datetime,
    ) -> list[dict[str, Any]]:
        """Build model store entries: one for the main scaler and one per band with its training log.

        A band without a model gets an entry with no trees, which retires its previous model.
        """
        entries = [_build_store_entry(MAIN_SCALER, self.scaler, ())]
        for band in BANDS:
            model, band_metrics = self.models.get(band.name), metrics_by_band.get(
                band.name, {}
            )
            metrics = {name: band_metrics.get(name) for name in ("rmse", "mae", "r2")}
            training_log = {
                "trained_at": trained_at,
                "horizons": list(band.trained),
                "metrics": metrics | {"samples": counts.samples("train", band.trained)},
                "feature_count": len(self.scaler.names),
                "train_size": counts.rows("train"),
                "test_size": counts.rows("test"),
            }
            entry = _build_store_entry(
                band.name, *((model.scaler, model.trees) if model else (None, ()))
            )
            test_samples = counts.samples("test", band.trained)
            entries.append(
                entry | {"training_log": training_log, "test_samples": test_samples}
            )
        common_fields = {
            "feature_cols": list(self.scaler.names),
            "stored_features": self.stored_features,
            "created_at": trained_at,
        }
        return [entry | common_fields for entry in entries]

    @classmethod
    def from_entries(cls, entries: Iterable[Mapping[str, Any]]) -> "Forecaster":
        """Load a forecaster from ``to_entries`` output, ignoring entries for unknown bands."""
        entries_by_band = {entry["band"]: entry for entry in entries}
        main_entry = entries_by_band.get(MAIN_SCALER)
        if not main_entry or not main_entry["scaler"]:
            raise MissingScalerError(
                f"No '{MAIN_SCALER}' entry is published; retrain first."
            )
        models = {}
        for band in BANDS:
            if (entry := entries_by_band.get(band.name)) and entry["trees"]:
                scaler = _scaler(
                    get_input_names(entry["feature_cols"]), entry["scaler"]
                )
                models[band.name] = BandModel(
                    band, scaler, [Tree(**t) for t in entry["trees"]]
                )
        scaler = _scaler(main_entry["feature_cols"], main_entry["scaler"])
        return cls(scaler, models, bool(main_entry.get("stored_features")))


def get_input_names(feature_names: Sequence[str]) -> tuple[str, ...]:
    """Return a band model's input names, in order."""
    return (*feature_names, *CONTEXT, "horizon_ratio")


def get_raw_inputs(origins: pa.RecordBatch, feature_count: int) -> np.ndarray:
    """Return the unscaled features followed by the context, as ``[input, origin]``."""
    inputs = np.empty((feature_count + len(CONTEXT), origins.num_rows))
    inputs[:feature_count] = to_matrix(origins["features"], feature_count).T
    inputs[feature_count:] = [
        origins[name].to_numpy(zero_copy_only=False) for name in CONTEXT
    ]
    return inputs


def get_band_labels(origins: pa.RecordBatch, band: HorizonBand) -> np.ndarray:
    """Return the band's labels as ``[origin, trained horizon]``, with NaN for missing samples."""
    return to_matrix(origins["labels"], MAX_HORIZON)[:, np.array(band.trained) - 1]


def _build_store_entry(
    band: str, scaler: RobustScaler | None, trees: Sequence[Tree]
) -> dict[str, Any]:
    statistics = scaler and {
        key: getattr(scaler, key).tolist() for key in ("n", "center", "scale")
    }
    return {
        "band": band,
        "scaler": statistics,
        "trees": [asdict(tree) for tree in trees],
    }


def _scaler(names: Sequence[str], statistics: Mapping[str, list]) -> RobustScaler:
    return RobustScaler(
        tuple(names), **{key: np.array(v) for key, v in statistics.items()}
    )


def scalers_from_quartiles(
    feature_names: Sequence[str],
    counts: np.ndarray,
    quartiles: np.ndarray,
    origin_counts: OriginCounts,
) -> Forecaster:
    """Build a forecaster with fitted scalers and no trees.

    ``counts`` and ``quartiles`` describe the raw inputs of the training origins: first unweighted,
    then weighted by sample count for each band. The main scaler is monotonic, so a band's
    quartiles of the scaled features can be obtained by scaling its raw quartiles.
    """
    feature_count = len(feature_names)
    main_scaler = RobustScaler.from_quartiles(
        feature_names, counts[0, :feature_count], quartiles[0, :feature_count]
    )
    models = {}
    for band, band_counts, raw_quartiles in zip(BANDS, counts[1:], quartiles[1:]):
        sample_counts = np.array(
            [origin_counts.samples("train", [horizon]) for horizon in band.trained]
        )
        if sample_counts.any():
            ratios = np.array([band.trained]) / MAX_HORIZON
            (total_samples,), (ratio_quartiles,) = weighted_quartiles(
                ratios, [sample_counts]
            )
            band_quartiles = np.vstack(
                [
                    main_scaler.apply(raw_quartiles[:feature_count]),
                    raw_quartiles[feature_count:],
                    ratio_quartiles,
                ]
            )
            input_names = get_input_names(feature_names)
            scaler = RobustScaler.from_quartiles(
                input_names, np.append(band_counts, total_samples), band_quartiles
            )
            models[band.name] = BandModel(band, scaler)
    return Forecaster(main_scaler, models)


def weighted_quartiles(
    values: np.ndarray, weightings: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute weighted counts and quartiles of ``values[column, row]`` in memory.

    The results have the same layout as ``Quantiles``.
    """
    order = np.argsort(values, axis=1)
    sorted_values = np.take_along_axis(values, order, axis=1)
    counts, quartiles = [], []
    for weights in weightings:
        cum_weights = np.where(np.isnan(sorted_values), 0, weights[order]).cumsum(
            axis=1
        )
        positions = np.array(QUARTILES) * np.maximum(cum_weights[:, -1:] - 1, 0)
        lower, upper = (
            np.take_along_axis(
                sorted_values,
                (cum_weights[:, None] > ranks[..., None]).argmax(2),
                axis=1,
            )
            for ranks in (np.floor(positions), np.ceil(positions))
        )
        counts.append(cum_weights[:, -1])
        quartiles.append(interpolate(lower, upper, positions))
    return np.array(counts), np.array(quartiles)
