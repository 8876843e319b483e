"""MLlib gradient boosting as an alternative learner with the same inputs and tree format.

MLlib needs a separate vector per sample, so it uses about 25 times the memory of the default
learner in ``boosting``. Its models are published, scored and explained like any others.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession

from hazecast.functions.matrices import to_lists
from hazecast.models.folded import Origins
from hazecast.models.forecaster import BandModel, Forecaster, get_band_labels
from hazecast.models.samples import CONTEXT
from hazecast.models.trees import BoostingConfig, Tree
from hazecast.runtime import (
    create_scratch_dir,
    get_shared_dir,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)


def fit_mllib_trees(
    train: Origins, forecaster: Forecaster, settings: BoostingConfig
) -> dict[str, list[Tree]]:
    """Fit trees on the ``train`` origins for each band that has a scaler in ``forecaster``."""
    spark = train.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    regressor = GBTRegressor(
        maxIter=settings.trees,
        maxDepth=settings.depth,
        stepSize=settings.learning_rate,
        featureSubsetStrategy=str(float(settings.column_share)),
        minInstancesPerNode=settings.min_leaf_samples,
        seed=settings.seed,
    )
    return {
        band: import_trees(
            spark, regressor.fit(build_sample_vectors(train, forecaster, model))
        )
        for band, model in forecaster.models.items()
    }


def build_sample_vectors(
    origins: Origins, forecaster: Forecaster, model: BandModel
) -> DataFrame:
    """Return the band's samples in MLlib format: a ``label`` and a fully scaled feature vector."""

    def explode_samples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs, horizons = model.tree_inputs(
                forecaster.inputs(batch), model.band.trained
            )
            for horizon, labels in zip(horizons, get_band_labels(batch, model.band).T):
                has_label = np.isfinite(labels)
                feature_matrix = np.column_stack(
                    [inputs.T[has_label], np.full(has_label.sum(), horizon)]
                )
                features = to_lists(np.nan_to_num(feature_matrix))
                yield pa.record_batch(
                    {"label": labels[has_label], "features": features}
                )

    samples_df = origins.select("features", *CONTEXT, "labels").mapInArrow(
        explode_samples, "label double, features array<double>"
    )
    return samples_df.withColumn("features", array_to_vector("features"))


def import_trees(spark: SparkSession, model: GBTRegressionModel) -> list[Tree]:
    """Convert an MLlib model to ``Tree`` objects by saving it and reading its node table."""
    model_path = f"{create_scratch_dir(spark, 'mllib')}/model"
    model.save(model_path)
    node_rows = (
        spark.read.parquet(f"{model_path}/data")
        .select("treeID", "nodeData.*")
        .collect()
    )
    nodes = {(node.treeID, node.id): node for node in node_rows}
    trees = []
    for tree_id, weight in enumerate(model.treeWeights):
        tree, bfs_queue = Tree(), [nodes[tree_id, 0]]
        for node in bfs_queue:
            node_idx = tree.add_leaf(node.prediction * weight, node.rawCount)
            if node.leftChild >= 0:
                tree.input[node_idx] = node.split.featureIndex
                tree.threshold[node_idx] = node.split.leftCategoriesOrThreshold[0]
                tree.left[node_idx] = len(bfs_queue)
                bfs_queue += [
                    nodes[tree_id, node.leftChild],
                    nodes[tree_id, node.rightChild],
                ]
        trees.append(tree)
    return trees
