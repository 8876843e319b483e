"""SentencePiece encoding that samples distinct segmentations, and the matching decoding.

Adding Gumbel noise to each segmentation's log-probability and taking the top ``k`` gives a sample
without replacement (Kool, van Hoof and Welling, "Stochastic Beams and Where to Find Them", 2019).
A-star search finds the top ``k`` without enumerating the rest. Its priority queue holds disjoint
sets of segmentations, each keyed by its maximum perturbed score, which is Gumbel-distributed around
the set's exact log-probability (Maddison, Tarlow and Minka, "A* Sampling", 2014).
"""

import heapq
import math
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from hazecast.llm.frames import map_texts
from hazecast.llm.piece_lattice import Lattice, Vocabulary
from hazecast.llm.ragged import Ragged, sizes_to_offsets

_SEGMENTATIONS_SCHEMA = (
    "array<struct<ids: array<int>, log_probability: double, log_inclusion: double,"
    " round_trip: boolean>>"
)


def sample_segmentations(
    text: Column, key: Column, vocabulary: Vocabulary, samples: int = 3, seed: int = 0
) -> Column:
    """Return an array of ``samples`` distinct segmentations per text, or all if there are fewer.

    Each struct holds the token ``ids``, ``log_probability``, ``log_inclusion`` (the log inclusion
    probability) and ``round_trip`` (whether the ids decode to the original text). Weighting by
    ``exp(log_probability - log_inclusion)`` gives unbiased estimates over all segmentations.

    The result is deterministic given the text, ``key`` and ``seed``, so duplicate rows and task
    retries produce the same output. Null keys are valid. A null or empty text has one segmentation
    with no ids. Texts are never truncated and word length is unlimited, so memory use grows with
    text length. Ties between equally likely segmentations are broken by the noise. This is a
    column expression: other columns are unaffected, and empty input gives empty output.
    """
    sample_fn = partial(sample_batch, vocabulary=vocabulary, samples=samples)
    return map_texts(
        text, sample_fn, _SEGMENTATIONS_SCHEMA, beside=[F.xxhash64(F.lit(seed), key)]
    )


def decode_pieces(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text, returning null for a null array.

    Null, control and unknown ids are skipped, and invalid UTF-8 bytes are replaced.
    """

    def decode(id_lists: pa.Array) -> pa.Array:
        return vocabulary.decode(Ragged.from_lists(id_lists))

    decoded_bytes = F.arrow_udf(decode, "binary")(F.array_compact(ids))
    return F.when(ids.isNotNull(), F.make_valid_utf8(decoded_bytes.cast("string")))


def sample_batch(
    texts: pa.Array, seeds: pa.Array, vocabulary: Vocabulary, samples: int
) -> pa.Array:
    """Run ``sample_segmentations`` on an Arrow batch, vectorizing lattice traversal across rows."""
    if samples < 1:
        raise ValueError("At least one sample is needed.")
    lattice = Lattice(vocabulary, texts)
    searches = [
        _Search(lattice, seed) for seed in seeds.to_numpy().view(np.uint64).tolist()
    ]
    draws = lattice.bytes.with_values(np.empty(len(lattice.bytes.values), np.float32))
    for _ in range(samples):
        offsets = lattice.bytes.sizes
        nodes = np.zeros(len(texts), np.int64)
        prefixes = {
            row: search.pop() for row, search in enumerate(searches) if search.agenda
        }
        for row, prefix in prefixes.items():
            offsets[row] = lattice.width[prefix].sum()
            nodes[row] = lattice.target[prefix[-1]] if len(prefix) else 0
            searches[row].random.random(dtype=np.float32, out=draws[row])
        completions = lattice.complete(offsets, nodes, draws.values)
        for row, prefix in prefixes.items():
            searches[row].accept(prefix, completions[row])

    paths = [path for search in searches for path in search.found]
    edges = Ragged.from_rows([path.edges for path in paths], np.int32)
    ids = edges.with_values(lattice.piece.take(edges.values))
    counts = [len(search.found) for search in searches]
    originals = (
        texts.fill_null("")
        .cast(pa.binary())
        .take(np.repeat(np.arange(len(texts)), counts))
    )
    fields = {
        "ids": ids.to_lists(),
        "log_probability": [path.log_prefix[-1] for path in paths],
        "log_inclusion": [
            score for search in searches for score in search.log_inclusions()
        ],
        "round_trip": pc.equal(vocabulary.decode(ids), originals),
    }
    structs = pa.record_batch(fields).to_struct_array()
    return pa.ListArray.from_arrays(sizes_to_offsets(counts).astype(np.int32), structs)


@dataclass
class _Path:
    """A segmentation, where ``log_prefix[i]`` is the log-probability of its first ``i`` edges."""

    edges: np.ndarray
    log_prefix: np.ndarray


@dataclass(order=True)
class _SearchRegion:
    """The segmentations that start with ``prefix``, or diverge from ``path`` within ``steps``."""

    cost: float
    prefix: np.ndarray | None = field(default=None, compare=False)
    path: _Path | None = field(default=None, compare=False)
    steps: range = field(default=range(0), compare=False)


class _Search:
    """A-star search state for one text. A region's cost is its negated maximum perturbed score."""

    def __init__(self, lattice: Lattice, seed: int) -> None:
        self._lattice, self._score = lattice, math.inf
        self.random = np.random.default_rng(seed)
        self.agenda: list[_SearchRegion] = []
        self.found: list[_Path] = []
        self._push(0.0, prefix=np.empty(0, np.int32))

    def pop(self) -> np.ndarray:
        """Pop the lowest-cost region, narrow it to one prefix, and requeue the remainder.

        A region's top-scoring member is distributed like an ordinary sample from that region, so
        both the prefix and its completion can be sampled directly.
        """
        region = heapq.heappop(self.agenda)
        self._score = -region.cost
        return (
            region.prefix
            if region.path is None
            else self._branch(region.path, region.steps)
        )

    def accept(self, prefix: np.ndarray, completion: np.ndarray) -> None:
        """Record the completed path and enqueue the other completions of its prefix."""
        edges = np.concatenate([prefix, completion])
        path = _Path(edges, np.zeros(len(edges) + 1))
        self._lattice.log_chance.take(edges).cumsum(out=path.log_prefix[1:])
        self.found.append(path)
        self._push_detours(path, range(len(prefix), len(edges)))

    def log_inclusions(self) -> list[float]:
        """Return each sampled path's log-probability of outscoring the best unsampled path."""
        threshold = -self.agenda[0].cost if self.agenda else -math.inf
        gaps = (min(path.log_prefix[-1] - threshold, 40) for path in self.found)
        return [
            gap if gap < -40 else math.log(-math.expm1(-math.exp(gap))) for gap in gaps
        ]

    def _branch(self, path: _Path, steps: range) -> np.ndarray:
        lattice = self._lattice
        surprisal = (
            path.log_prefix[steps.start] - path.log_prefix[steps.start : steps.stop + 1]
        )
        cutoff = -math.log1p(self.random.random() * math.expm1(-surprisal[-1]))
        step = steps.start + int(surprisal.searchsorted(cutoff, side="right")) - 1
        self._push_detours(path, range(steps.start, step))
        self._push_detours(path, range(step + 1, steps.stop))

        node = lattice.first.searchsorted(path.edges[step], side="right") - 1
        alt_edges = [
            e for e in range(*lattice.first[node : node + 2]) if e != path.edges[step]
        ]
        alt_edges.sort(key=lambda edge: lattice.log_chance[edge] + self.random.gumbel())
        prefixes = [np.append(path.edges[:step], np.int32(edge)) for edge in alt_edges]
        for prefix in prefixes[:-1]:
            self._push(
                path.log_prefix[step] + lattice.log_chance[prefix[-1]], prefix=prefix
            )
        return prefixes[-1]

    def _push_detours(self, path: _Path, steps: range) -> None:
        start_logp = path.log_prefix[steps.start]
        end_logp = path.log_prefix[steps.stop]
        if end_logp < start_logp:
            self._push(
                start_logp + math.log(-math.expm1(end_logp - start_logp)),
                path=path,
                steps=steps,
            )

    def _push(self, log_mass: float, **region_fields: object) -> None:
        """Enqueue a region, truncating its Gumbel score at its parent region's score."""
        cost = np.logaddexp(-self._score, -self.random.gumbel(log_mass))
        heapq.heappush(self.agenda, _SearchRegion(float(cost), **region_fields))
