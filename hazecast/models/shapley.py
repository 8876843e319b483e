"""Exact Shapley values for tree models: the contribution of each feature to each prediction.

When a feature is left out of a coalition, a sample follows both branches, weighted by their
training sample counts (Lundberg, Erion and Lee, "Consistent Individualized Feature Attribution for
Tree Ensembles", 2018). A leaf's weight is then a product with one factor per feature on its path.
The Shapley value of such a game is the integral of a polynomial (Owen, "Multilinear Extensions of
Games", 1972), which Gauss-Legendre quadrature evaluates exactly, vectorized over a batch of rows.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazecast.functions.horizons import MAX_HORIZON, SHORT_BAND, HorizonBand
from hazecast.functions.matrices import to_lists
from hazecast.models.forecaster import Forecaster, get_input_names
from hazecast.models.samples import CONTEXT
from hazecast.models.trees import LEAF, Tree
from hazecast.runtime import register_pickle_by_value

register_pickle_by_value(__name__)


def add_contributions(
    tree: Tree, samples: np.ndarray, contributions: np.ndarray
) -> float:
    """Add the tree's Shapley values for ``samples[input, row]`` to ``contributions`` in place.

    Return the tree's expected value.
    """
    expected_value = 0.0
    quadrature_cache: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    # A path maps each split feature to the fraction of training samples, and the mask of rows,
    # that satisfy its conditions.
    stack: list[tuple[int, dict]] = [(0, {})]
    while stack:
        node, path = stack.pop()
        if (left := tree.left[node]) != LEAF:
            feature = tree.input[node]
            fraction, on_path = path.get(feature, (1.0, True))
            left_mask = samples[feature] <= tree.threshold[node]
            for child, child_mask in ((left, left_mask), (left + 1, ~left_mask)):
                entry = (
                    fraction * tree.samples[child] / tree.samples[node],
                    on_path & child_mask,
                )
                stack.append((child, path | {feature: entry}))
            continue
        fractions = np.array([[fraction] for fraction, _ in path.values()])
        expected_value += tree.value[node] * fractions.prod()
        if not path:
            continue
        deltas = np.array([on_path for _, on_path in path.values()]) - fractions
        if len(path) not in quadrature_cache:
            quadrature_cache[len(path)] = np.polynomial.legendre.leggauss(
                (len(path) + 1) // 2
            )
        integral = 0.0
        for point, weight in zip(*quadrature_cache[len(path)]):
            factors = fractions + deltas * (point + 1) / 2
            integral = integral + weight / 2 * factors.prod(axis=0) / factors
        contributions[list(path)] += tree.value[node] * deltas * integral
    return expected_value


def explain_predictions(
    origins: DataFrame, forecaster: Forecaster, band: HorizonBand = SHORT_BAND
) -> DataFrame:
    """Return Shapley values for the band's predictions, one row per origin, horizon and feature.

    ``value`` is the feature value before the band's scaler is applied. ``base_value`` plus the
    contributions equals ``prediction``. The result is empty if the band has no model.
    """
    model = forecaster.models.get(band.name)
    horizons = np.array(band.served, dtype=np.int32)

    def build_sample_matrix(
        origin_inputs: np.ndarray, horizon_inputs: np.ndarray
    ) -> np.ndarray:
        horizon_row = np.tile(horizon_inputs, origin_inputs.shape[1])
        return np.vstack([np.repeat(origin_inputs, len(horizons), axis=1), horizon_row])

    def explain_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Each origin expands to one row per horizon, so split the batch into that many chunks.
            chunk_size = max(batch.num_rows // len(horizons), 128)
            for start in range(0, batch.num_rows if model else 0, chunk_size):
                yield explain_chunk(batch[start : start + chunk_size])

    def explain_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        inputs = forecaster.inputs(chunk)
        samples = build_sample_matrix(*model.tree_inputs(inputs, horizons))
        contributions = np.zeros_like(samples)
        base_value = sum(
            add_contributions(tree, samples, contributions) for tree in model.trees
        )
        values = build_sample_matrix(
            forecaster.inputs(chunk, missing=np.nan), horizons / MAX_HORIZON
        )
        return pa.record_batch(
            {
                "location": chunk["location"].take(
                    np.arange(chunk.num_rows).repeat(len(horizons))
                ),
                "horizon": np.tile(horizons, chunk.num_rows),
                "values": to_lists(values.T),
                "contributions": to_lists(contributions.T),
                "base_value": np.full(samples.shape[1], base_value),
                "prediction": model.predict(inputs, horizons).ravel(),
            }
        )

    explanations = origins.select("location", "features", *CONTEXT).mapInArrow(
        explain_batches,
        "location string, horizon int, values array<double>, contributions array<double>,"
        " base_value double, prediction double",
    )
    feature_names = F.split(
        F.lit(",".join(get_input_names(forecaster.scaler.names))), ","
    )
    exploded_df = explanations.selectExpr(
        "*", "posexplode(contributions) AS (position, contribution)"
    )
    return exploded_df.select(
        "location",
        "horizon",
        feature_names[F.col("position")].alias("feature"),
        F.expr("values[position] AS value"),
        "contribution",
        "base_value",
        "prediction",
    )


def rank_inputs(explanations: DataFrame) -> DataFrame:
    """Rank features by mean absolute contribution, breaking ties by name."""
    importance_df = explanations.groupBy("feature").agg(
        F.count("*").alias("n"), F.avg(F.abs("contribution")).alias("importance")
    )
    # Only one row per feature remains, so an unpartitioned window is safe.
    rank_window = Window.orderBy(F.desc("importance"), "feature")
    return importance_df.withColumn("importance_rank", F.row_number().over(rank_window))
