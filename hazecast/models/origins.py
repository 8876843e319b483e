"""The training set: one row per forecast origin, with its features, context and all its labels.

An origin's samples differ only in the horizon, so they are never materialized, which would repeat
191 inputs up to 72 times. Feature rows are five times as wide as observations, so they are never
shuffled either: series are encoded as blocks after the sweep and decoded where they are used.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hazecast.functions.batches import Batches
from hazecast.models.folded import TASKS_PER_CORE, FoldedOrigins, FoldingSpec, Origins
from hazecast.models.samples import CONTEXT, live_origins
from hazecast.operators.features import (
    ALL_WINDOWS,
    MODEL_FEATURES,
    derive_features,
    require_features,
)
from hazecast.operators.history import filter_recent
from hazecast.operators.series_sweep import sweep_series
from hazecast.runtime import (
    materialize,
    session_settings,
    register_pickle_by_value,
    temporary_table,
    write_small_row_groups,
    write_in_small_tasks,
)
from hazecast.schema import AQI_COLUMN, HOUR_KEY, SERIES_KEY, VARIABLE_COLUMNS

register_pickle_by_value(__name__)

# Blocks per task grow with the table, so cap the Arrow batch size to send only a few at a time.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


@dataclass(frozen=True)
class TrainingSet:
    """Origins whose ``features`` vector holds ``names`` in order.

    ``is_last`` marks the last origin of a location's series. ``source`` is the hourly table that
    the origins come from, including rows with a null AQI. ``stored_features`` is true if the
    features were read from that table, and ``written`` is true if the origins are materialized
    and so cheap to rescan.
    """

    folded: FoldedOrigins
    names: Sequence[str]
    source: DataFrame
    stored_features: bool = False
    written: bool = False

    @classmethod
    def from_store(
        cls,
        store_df: DataFrame,
        stored_features: bool,
        feature_names: Sequence[str] = MODEL_FEATURES,
    ) -> "TrainingSet":
        """Build a training set from feature store rows, using stored or recomputed features."""
        if stored_features:
            return cls.from_stored_features(store_df, feature_names)
        variable_columns = [
            name for name in VARIABLE_COLUMNS if name in store_df.columns
        ]
        return cls.from_observations(
            store_df.select(*HOUR_KEY, *variable_columns), feature_names
        )

    @classmethod
    def from_observations(
        cls, hourly_df: DataFrame, feature_names: Sequence[str] = MODEL_FEATURES
    ) -> "TrainingSet":
        """Compute the features from observations with one row per location and hour."""
        derived_names = set(feature_names).difference(hourly_df.columns)
        folding = FoldingSpec(
            feature_names,
            [window for window in ALL_WINDOWS if window.name in derived_names],
        )
        blocks = derive_features(
            hourly_df, fill="both", pack=feature_names, then=folding.step
        )
        return cls(FoldedOrigins(blocks, folding), feature_names, hourly_df)

    @classmethod
    def from_stored_features(
        cls, features_df: DataFrame, feature_names: Sequence[str] = MODEL_FEATURES
    ) -> "TrainingSet":
        """Use precomputed features: drop rows with a null AQI, then fill the remaining nulls."""
        require_features(feature_names, features_df.columns)
        labelled_df = features_df.selectExpr(
            *HOUR_KEY, AQI_COLUMN, *feature_names
        ).dropna(subset=[AQI_COLUMN])
        folding = FoldingSpec(feature_names)
        blocks = sweep_series(
            labelled_df, (), SERIES_KEY, "both", pack=feature_names, then=folding.step
        )
        return cls(
            FoldedOrigins(blocks, folding),
            feature_names,
            features_df,
            stored_features=True,
        )

    @property
    def origins(self) -> DataFrame:
        """A DataFrame with one row per origin."""
        return self.folded.rows()

    def write(self) -> "TrainingSet":
        """Materialize the training set in the shared directory so several steps can reuse it."""
        if self.written:
            return self
        return self._read_from(
            materialize(self.folded.blocks, "origins", _write_origins)
        )

    @contextmanager
    def held(self) -> Iterator["TrainingSet"]:
        """Like ``write``, but release any data written here when the context exits.

        Inside the context, scans use enough partitions to keep all cores busy until they finish,
        and send small Arrow batches to the workers.
        """
        spark = self.source.sparkSession
        min_partitions = str(TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
        with ExitStack() as stack:
            training_set = self
            if not self.written:
                blocks = temporary_table(self.folded.blocks, "origins", _write_origins)
                training_set = self._read_from(stack.enter_context(blocks))
            scan_conf = {"spark.sql.files.minPartitionNum": min_partitions}
            stack.enter_context(session_settings(spark, scan_conf | _SMALL_BATCH_CONF))
            yield training_set

    def live_origins(self, now: datetime) -> DataFrame:
        """Return each location's latest row in the five days before ``now`` as its live origin.

        Reading these from the training set gives scoring exactly the same features as training.
        """
        folded = self.write().folded
        aqi_df = folded.select(*HOUR_KEY, "ar_now").rows().toDF(*HOUR_KEY, AQI_COLUMN)
        features_df = folded.last().select("location", "features").rows()
        origins_df = live_origins(filter_recent(aqi_df, now), ()).join(
            features_df, "location"
        )
        return origins_df.select("location", "origin", "features", *CONTEXT)

    def _read_from(self, blocks: DataFrame) -> "TrainingSet":
        return replace(self, folded=replace(self.folded, blocks=blocks), written=True)


def _write_origins(blocks: DataFrame, folder: str) -> None:
    write_small_row_groups(blocks, folder, write_in_small_tasks)


def make_sample_counter(
    horizons: Sequence[int],
) -> Callable[[pa.RecordBatch], np.ndarray]:
    """Return a function that counts each origin's samples at ``horizons`` (sorted ascending)."""
    return lambda origins: np.searchsorted(
        horizons, origins["labels"].value_lengths(), "right"
    )


def unit_weights(origins: pa.RecordBatch) -> np.ndarray:
    """Return a weight of 1 for each origin in the batch."""
    return np.ones(len(origins))


def _count_labels(batches: Batches) -> Batches:
    for batch in batches:
        yield pa.record_batch(
            {"split": batch["split"], "labels": batch["labels"].value_lengths()}
        )


@dataclass(frozen=True)
class OriginCounts:
    """Origin counts keyed by split and label count, from which row and sample counts are derived."""

    origins: dict[tuple[str, int], int]

    @classmethod
    def of(cls, origins: "Origins") -> "OriginCounts":
        projected = origins.select("split", "labels")
        label_counts_df = projected.mapInArrow(
            _count_labels, "split string, labels int"
        )
        count_rows = label_counts_df.groupBy("split", "labels").count().collect()
        return cls(
            {(split, label_count): count for split, label_count, count in count_rows}
        )

    def rows(self, split: str) -> int:
        return self.samples(split, [0])

    def samples(self, split: str, horizons: Sequence[int]) -> int:
        return sum(
            count
            for (origin_split, label_count), count in self.origins.items()
            for horizon in horizons
            if origin_split == split and label_count >= horizon
        )
