"""Corpus-wide collision resolution, so that no surrogate equals a real value or another surrogate.

Surrogates are assigned in rounds. Each round proposes the next few candidates for every unassigned
value, removes reserved candidates with an anti-join, and resolves conflicts with an aggregation.
Values are deduplicated to one row each, and nearly all are assigned in the first round.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import chain, count, islice, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.llm.frames import SLICE_BYTES, ScratchSpace, map_texts

# Maps a kind and a value to an infinite iterator of candidate surrogates, in order of preference.
CandidateGenerator = Callable[[str, str], Iterator[str]]

# Early rounds propose the ranks between consecutive bounds; later rounds use fixed-size ranges.
_INITIAL_RANK_BOUNDS = (0, 1, 4, 12)
_RANKS_PER_ROUND = 32
# Proposals are small but slow to generate, so tasks are sized by proposal count rather than bytes.
_PROPOSALS_PER_TASK = 25_000
_VALUE = ["kind", "value"]
_SURROGATE = ["kind", "surrogate"]


def resolve_collisions(
    mentions: DataFrame, generator: CandidateGenerator, scratch: ScratchSpace
) -> DataFrame:
    """Return the ``kind``, ``value`` and assigned ``rank`` of values that need a later candidate.

    Values assigned their first candidate are omitted. A candidate is reserved if it appears in
    ``mentions`` or is already assigned to another value. Conflicts are resolved by lowest rank,
    then by smallest value. Rounds repeat until every value is assigned.
    """
    pending = scratch.table(mentions.select(*_VALUE).distinct(), "values")
    reserved = pending.toDF(*_SURROGATE)
    assignments = []
    num_pending = pending.count()
    for start, stop in pairwise(
        chain(_INITIAL_RANK_BOUNDS, count(_RANKS_PER_ROUND, _RANKS_PER_ROUND))
    ):
        num_tasks = max(
            1, math.ceil(num_pending * (stop - start) / _PROPOSALS_PER_TASK)
        )
        proposals = _generate_proposals(
            pending.repartition(num_tasks, *_VALUE), generator, start, stop
        )
        preferred = _select_best_proposals(
            proposals.join(reserved, _SURROGATE, "left_anti"), _VALUE, "surrogate"
        )
        assigned = scratch.table(
            _select_best_proposals(preferred, _SURROGATE, "value"), "grants"
        )
        assignments.append(assigned)
        if not (num_pending := num_pending - assigned.count()):
            break
        pending = scratch.table(pending.join(assigned, _VALUE, "left_anti"), "values")
        reserved = reserved.union(assigned.select(*_SURROGATE))
    return (
        reduce(DataFrame.union, assignments).where("rank > 0").select(*_VALUE, "rank")
    )


def _generate_proposals(
    pending: DataFrame, generator: CandidateGenerator, start: int, stop: int
) -> DataFrame:
    def generate_candidates(values: pa.Array, kinds: pa.Array) -> pa.Array:
        iterators = map(generator, kinds.to_pylist(), values.to_pylist())
        return pa.array(
            [list(islice(it, start, stop)) for it in iterators], pa.list_(pa.string())
        )

    max_bytes = SLICE_BYTES // (stop - start)
    candidates = map_texts(
        F.col("value"),
        generate_candidates,
        "array<string>",
        max_bytes,
        beside=[F.col("kind")],
    )
    proposals = pending.select(
        *_VALUE, F.posexplode_outer(candidates).alias("rank", "surrogate")
    )
    return proposals.dropna().withColumn("rank", F.col("rank") + start)


def _select_best_proposals(
    proposals: DataFrame, keys: Sequence[str], tiebreak_col: str
) -> DataFrame:
    best = F.min(F.struct("rank", tiebreak_col)).alias("best")
    return proposals.groupBy(*keys).agg(best).select(*keys, "best.*")
