"""Distributed gradient boosting over all locations. Each Spark job grows one tree per band.

The training origins are binned, compressed and written once for all bands and samples, then cached
in numbered partitions. Each tree level runs as stages of the job: partitions build histograms,
Spark sums them by band, and the reducer tasks choose the splits and send them back to the
partitions. Histogram size is independent of the data, and only finished trees are collected.
"""

import hashlib
import logging
import pickle
import zlib
from base64 import b64decode, b64encode
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from hazecast.functions.batches import Batches, compress_arrays, decompress_arrays
from hazecast.models.folded import Origins, filter_labelled
from hazecast.models.forecaster import Forecaster, get_band_labels
from hazecast.models.progress import Progress
from hazecast.models.samples import CONTEXT
from hazecast.models.trees import BoostingConfig, Residuals, Tree, TreeGrower
from hazecast.runtime import (
    SHUFFLE_CLEANUP_CONF,
    cached,
    session_settings,
    register_pickle_by_value,
    temporary_table,
    write_small_row_groups,
)

register_pickle_by_value(__name__)

log = logging.getLogger(__name__)

Trees = Mapping[str, Sequence[Tree]]

# Tasks re-apply the pending trees at every level. After this many, the trees are checkpointed and
# only the residuals are rewritten, which bounds the cost of losing an executor or the application.
TREES_PER_REWRITE = 10
# Approximate number of partial histograms per band that one task merges.
FAN_IN = 16
# Each block initializes its own histograms, so it needs many origins to amortize the cost.
ORIGINS_PER_BLOCK = 25_000
# Approximate upper limit on origins per partition.
ORIGINS_PER_PARTITION = 1_000_000

# A band's ``grower`` state is passed between levels alongside the ``histograms`` or the ``request``
# for them. Bands are numbered in the order of the forecaster's models.
_HISTOGRAM_SCHEMA = "band int, part int, histograms binary, grower binary"
_GROWER_STATE_SCHEMA = "band int, request binary, grower binary"
# Local property that tells tasks which tree to grow, so one plan can be reused for many trees.
_ITERATION_PROPERTY = "hazecast.boosting.turn"
# Small batches let a task send the next blocks while its Python worker processes earlier ones.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}
# The partitioning is fixed and all sizes are known, so adaptive query execution would only turn
# every stage into a separate job.
_FIXED_PARTITIONING_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


@dataclass
class _PartialHistograms:
    """A band's histograms, summed over some blocks of a partition or of a group of partitions."""

    band: int
    part: int
    histograms: np.ndarray
    grower: bytes | None


def fit_boosted_trees(
    train: Origins,
    forecaster: Forecaster,
    settings: BoostingConfig,
    progress: Progress | None = None,
) -> Trees:
    """Fit trees on the ``train`` origins for each band for which ``forecaster`` has a scaler.

    If ``progress`` is given, trees are checkpointed during training. If it already holds trees for
    the same samples and settings, their residuals are restored in one pass, and the result matches
    an uninterrupted run.
    """
    trees: dict[str, list[Tree]] = {band: [] for band in forecaster.models}
    if not trees:
        return trees
    spark, samples = train.sparkSession, Observation()
    with (
        session_settings(spark, _SMALL_BATCH_CONF),
        temporary_table(
            _bin_origins(train, forecaster, samples), "binned", write_small_row_groups
        ) as binned,
        ExitStack() as inputs_scope,
        ExitStack() as residuals_scope,
    ):
        fingerprint = _compute_fingerprint(samples, forecaster, settings)
        if progress and (checkpoint := progress.load(fingerprint)):
            trees = {band: checkpoint[band][: settings.trees] for band in trees}
        if num_completed := min(map(len, trees.values())):
            log.info("Resuming after %d of %d trees", num_completed, settings.trees)

        cores = spark.sparkContext.defaultParallelism
        num_partitions = _choose_partition_count(
            samples.get["origins"], samples.get["blocks"], cores
        )
        binned = binned.withColumn("block", F.col("block") - samples.get["first_block"])
        inputs = _cache_in_scope(
            _repartition_blocks(binned.drop("residuals"), num_partitions), inputs_scope
        )
        blocks = _repartition_blocks(binned, num_partitions)
        feature_counts = [
            len(model.scaler.names) for model in forecaster.models.values()
        ]
        pending = {band: list(band_trees) for band, band_trees in trees.items()}
        for start in range(num_completed, settings.trees, TREES_PER_REWRITE):
            if start:
                # Release the previous residuals only after the new ones have been written.
                with residuals_scope.pop_all():
                    residuals_table = temporary_table(
                        _update_residuals(blocks, pending),
                        "residuals",
                        write_small_row_groups,
                    )
                    blocks = _join_residuals(
                        inputs,
                        residuals_scope.enter_context(residuals_table),
                        num_partitions,
                    )
            blocks, pending = _cache_in_scope(blocks, residuals_scope), {
                band: [] for band in trees
            }
            plan = _build_tree_plan(blocks, num_partitions, feature_counts, settings)
            for number in range(start, min(start + TREES_PER_REWRITE, settings.trees)):
                for band, tree in zip(trees, _grow(plan, number, pending), strict=True):
                    pending[band].append(tree)
                    trees[band].append(tree)
            if progress:
                progress.save(fingerprint, trees)
    return {
        band: forecaster.from_bins(band, band_trees)
        for band, band_trees in trees.items()
    }


def _bin_origins(
    train: Origins, forecaster: Forecaster, samples: Observation
) -> DataFrame:
    """Bin origins into blocks with their labels. ``samples`` observes the checksum and counts."""

    def to_blocks(batches: Batches) -> Batches:
        inputs, labels = [], []
        for origins in batches:
            inputs.append(forecaster.bins(origins))
            labels.append(
                [
                    get_band_labels(origins, model.band)
                    for model in forecaster.models.values()
                ]
            )
            if sum(batch_bins.shape[1] for batch_bins in inputs) >= ORIGINS_PER_BLOCK:
                yield to_block(inputs, labels)
                inputs, labels = [], []
        if inputs:
            yield to_block(inputs, labels)

    def to_block(
        inputs: list[np.ndarray], labels: list[list[np.ndarray]]
    ) -> pa.RecordBatch:
        bins = np.hstack(inputs)
        residuals = {
            band: Residuals.of(
                bins, np.ascontiguousarray(np.vstack(band_labels))
            ).values
            for band, band_labels in zip(forecaster.models, zip(*labels))
        }
        block = {
            "inputs": [compress_arrays(bins)],
            "residuals": [compress_arrays(residuals)],
        }
        summary = {
            "checksum": [_compute_checksum(bins, residuals)],
            "origins": [bins.shape[1]],
        }
        return pa.record_batch(block | summary)

    labelled = filter_labelled(train).select("features", *CONTEXT, "labels")
    blocks = labelled.mapInArrow(
        to_blocks, "inputs binary, residuals binary, checksum bigint, origins bigint"
    )
    blocks_with_id = blocks.withColumn("block", F.monotonically_increasing_id())
    sum_metrics = [F.sum(name).alias(name) for name in ("checksum", "origins")]
    block_metrics = F.count("*").alias("blocks"), F.min("block").alias("first_block")
    return blocks_with_id.observe(samples, *sum_metrics, *block_metrics).drop(
        "checksum", "origins"
    )


def _choose_partition_count(origins: int, blocks: int, cores: int) -> int:
    """Aim for equally many partitions per core, since each tree level waits for its last task."""
    return min(blocks, cores * -(-origins // (cores * ORIGINS_PER_PARTITION)))


def _compute_checksum(bins: np.ndarray, labels: Mapping[str, np.ndarray]) -> int:
    """Sum per-origin CRCs, so the total is independent of how origins are split into blocks."""
    all_labels = np.ascontiguousarray(np.hstack(list(labels.values())))
    return sum(map(zlib.crc32, bins.T.copy(), map(zlib.crc32, all_labels)))


def _compute_fingerprint(
    samples: Observation, forecaster: Forecaster, settings: BoostingConfig
) -> str:
    """Hash everything the individual trees depend on, which excludes the number of trees."""
    description = f"{samples.get['checksum']} {list(forecaster.models)} {replace(settings, trees=1)}"
    return hashlib.sha256(
        description.encode() + forecaster.split_points.tobytes()
    ).hexdigest()


def _repartition_blocks(blocks: DataFrame, num_partitions: int) -> DataFrame:
    # A block ID encodes the index of the task that created it and its index within that task.
    partition_id = F.expr(
        f"int(pmod(shiftright(block, 33) + (block & {2**33 - 1}), {num_partitions}))"
    )
    return blocks.withColumn("part", partition_id).repartitionById(
        num_partitions, "part"
    )


def _join_residuals(
    inputs: DataFrame, residuals: DataFrame, num_partitions: int
) -> DataFrame:
    copartitioned = _repartition_blocks(
        residuals.select("block", "residuals"), num_partitions
    )
    return inputs.join(copartitioned.hint("shuffle_hash"), ["part", "block"])


def _cache_in_scope(df: DataFrame, scope: ExitStack) -> DataFrame:
    with session_settings(df.sparkSession, _FIXED_PARTITIONING_CONF):
        return scope.enter_context(cached(df))


def _update_residuals(blocks: DataFrame, trees: Trees) -> DataFrame:
    def subtract_predictions(batches: Batches) -> Batches:
        for block in _iter_rows(batches):
            values = {
                band: residuals.values
                for band, residuals in zip(trees, _compute_residuals(block, trees))
            }
            yield pa.record_batch(
                {"block": [block["block"]], "residuals": [compress_arrays(values)]}
            )

    return blocks.mapInArrow(subtract_predictions, "block bigint, residuals binary")


def _grow(plan: DataFrame, number: int, pending: Trees) -> list[Tree]:
    """Grow tree ``number`` for each band on the residuals after applying the ``pending`` trees."""
    sc = plan.sparkSession.sparkContext
    # Apply the settings only during planning, since they also affect the session's other threads.
    with session_settings(
        plan.sparkSession, _FIXED_PARTITIONING_CONF | SHUFFLE_CLEANUP_CONF
    ):
        # A new DataFrame gets new shuffles instead of reusing the previous tree's shuffle output.
        requests = plan.select("band", "request")
        requests._jdf.queryExecution().executedPlan()
    iteration_args = number, {
        band: list(map(vars, band_trees)) for band, band_trees in pending.items()
    }
    # Clone the properties: threads that inherited the same object would overwrite each other's args.
    sc._jsc.sc().setLocalProperties(sc._jsc.sc().getLocalProperties().clone())
    sc.setLocalProperty(
        _ITERATION_PROPERTY,
        b64encode(zlib.compress(_serialize_arrays(iteration_args))).decode(),
    )
    try:
        return [
            Tree(**pickle.loads(request)[0])
            for _, request in sorted(requests.collect())
        ]
    finally:
        sc.setLocalProperty(_ITERATION_PROPERTY, None)


def _get_iteration_args() -> tuple[int, Trees]:
    """Return the arguments of the ``_grow`` call that started the current task's job."""
    payload = zlib.decompress(
        b64decode(TaskContext.get().getLocalProperty(_ITERATION_PROPERTY))
    )
    number, pending = pickle.loads(payload)
    return number, {
        band: [Tree(**tree) for tree in band_trees]
        for band, band_trees in pending.items()
    }


def _build_tree_plan(
    blocks: DataFrame,
    num_partitions: int,
    feature_counts: list[int],
    settings: BoostingConfig,
) -> DataFrame:
    """Build a reusable plan that grows all levels of one tree per band and yields a row for each."""

    def create_growers() -> list[TreeGrower]:
        number, _ = _get_iteration_args()
        return [
            TreeGrower(number, num_features, settings)
            for num_features in feature_counts
        ]

    def build_histograms(batches: Batches) -> Batches:
        return _serialize_histograms(
            _compute_histograms(batches, _get_iteration_args()[1], create_growers())
        )

    def choose_splits(batches: Batches) -> Batches:
        for total in _merge_histograms(_deserialize_histograms(batches)):
            grower = create_growers()[total.band]
            if total.grower:
                grower.restore(pickle.loads(total.grower))
            grower.advance(total.histograms)
            row = {
                "request": [_serialize_request(grower)],
                "grower": [_serialize_arrays(grower.state())],
            }
            yield pa.record_batch({"band": pa.array([total.band], pa.int32())} | row)

    def grow_level(level_blocks: DataFrame) -> DataFrame:
        histograms_df = level_blocks.mapInArrow(build_histograms, _HISTOGRAM_SCHEMA)
        return _total(histograms_df, num_partitions, len(feature_counts)).mapInArrow(
            choose_splits, _GROWER_STATE_SCHEMA
        )

    grower_states = grow_level(blocks)
    for _ in range(settings.depth - 1):
        grower_states = grow_level(
            _attach_requests(blocks, grower_states, num_partitions)
        )
    return grower_states


def _attach_requests(
    blocks: DataFrame, grower_states: DataFrame, num_partitions: int
) -> DataFrame:
    """Attach all bands' ``requests`` to every block, and the grower states to the first block."""
    growers_sql = (
        f"array(struct(band, grower)) || array_repeat(NULL, {num_partitions - 1})"
    )
    replicated = grower_states.selectExpr(
        "struct(band, request) AS request",
        f"posexplode({growers_sql}) AS (part, grower)",
    )
    by_partition = replicated.repartitionById(num_partitions, "part").groupBy("part")
    requests = by_partition.agg(
        F.expr("collect_list(request) AS requests"),
        F.expr("collect_list(grower) AS growers"),
    )
    return blocks.join(requests.hint("shuffle_hash"), "part").selectExpr(
        *blocks.columns, "requests", "if(block = 0, growers, array()) AS growers"
    )


def _compute_histograms(
    batches: Batches, pending: Trees, initial_growers: Sequence[TreeGrower]
) -> Iterator[_PartialHistograms]:
    """Compute each partition's histograms for its blocks' requests, defaulting to the root nodes."""
    root_requests = [
        {"band": band, "request": _serialize_request(grower)}
        for band, grower in enumerate(initial_growers)
    ]
    band_names = list(pending)
    totals = {}
    growers = {}
    for block in _iter_rows(batches):
        bins, values, partition_id = (
            decompress_arrays(block["inputs"]),
            decompress_arrays(block["residuals"]),
            block["part"],
        )
        growers |= {
            (state["band"], partition_id): state["grower"]
            for state in block.get("growers", ())
        }
        for request in block.get("requests", root_requests):
            band, (tree, leaves, columns) = request["band"], pickle.loads(
                request["request"]
            )
            totals[band, partition_id] = Residuals(
                bins, values[band_names[band]]
            ).histograms(
                Tree(**tree),
                leaves,
                columns,
                pending[band_names[band]],
                totals.get((band, partition_id)),
            )
    for key, histograms in totals.items():
        yield _PartialHistograms(*key, histograms, growers.get(key))


def _total(histograms_df: DataFrame, num_partitions: int, num_bands: int) -> DataFrame:
    """Shuffle each band's histograms to one task, using a tree aggregation with ``FAN_IN``."""
    while True:
        num_partitions = -(-num_partitions // FAN_IN)
        shuffled = histograms_df.repartitionById(
            num_partitions * num_bands, F.expr(f"part * {num_bands} + band")
        )
        if num_partitions == 1:
            return shuffled
        histograms_df = shuffled.mapInArrow(
            lambda batches: _serialize_histograms(_deserialize_histograms(batches)),
            _HISTOGRAM_SCHEMA,
        )


def _merge_histograms(
    partials: Iterable[_PartialHistograms],
) -> Iterable[_PartialHistograms]:
    totals: dict[tuple[int, int], _PartialHistograms] = {}
    for partial in partials:
        if (
            total := totals.setdefault((partial.band, partial.part), partial)
        ) is not partial:
            total.histograms += partial.histograms
            total.grower = total.grower or partial.grower
    return totals.values()


def _serialize_histograms(partials: Iterable[_PartialHistograms]) -> Batches:
    """Merge histograms and serialize them sparsely, since most cells of a deep node are empty."""
    for total in _merge_histograms(partials):
        nonempty_mask = total.histograms.real > 0
        cells = total.histograms[nonempty_mask]
        # Counts are small integers, so they compress very well after a byte shuffle.
        counts = compress_arrays(
            cells.real.astype("<i8").view(np.uint8).reshape(-1, 8).T.copy()
        )
        sparse = (
            nonempty_mask.shape,
            np.packbits(nonempty_mask),
            counts,
            cells.imag.copy(),
        )
        keys = [
            pa.array([key], pa.int32()) for key in (total.band, total.part // FAN_IN)
        ]
        payloads = [
            pa.array([payload], pa.binary())
            for payload in (_serialize_arrays(sparse), total.grower)
        ]
        yield pa.record_batch(keys + payloads, ["band", "part", "histograms", "grower"])


def _deserialize_histograms(batches: Batches) -> Iterator[_PartialHistograms]:
    for row in _iter_rows(batches):
        shape, packed_mask, counts, sums = pickle.loads(row["histograms"])
        values = decompress_arrays(counts).T.copy().view("<i8").ravel().astype(complex)
        values.imag = sums
        histograms = np.zeros(shape, complex)
        histograms[np.unpackbits(packed_mask).view(bool).reshape(shape)] = values
        yield _PartialHistograms(row["band"], row["part"], histograms, row["grower"])


def _compute_residuals(block: dict, trees: Trees) -> list[Residuals]:
    """Return the block's residuals for each band after subtracting the predictions of ``trees``."""
    bins = decompress_arrays(block["inputs"])
    values = decompress_arrays(block["residuals"])
    band_residuals = [Residuals(bins, values[band]) for band in trees]
    for residuals, band_trees in zip(band_residuals, trees.values()):
        for tree in band_trees:
            residuals.subtract(tree)
    return band_residuals


def _serialize_request(grower: TreeGrower) -> bytes:
    return _serialize_arrays((vars(grower.tree), grower.wanted, grower.columns))


def _serialize_arrays(arrays: object) -> bytes:
    return pickle.dumps(arrays, protocol=5)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())
