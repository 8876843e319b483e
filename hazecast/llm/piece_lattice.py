"""SentencePiece vocabulary and the lattice of all segmentations of a batch of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from hazecast.llm.ragged import Ragged, sizes_to_offsets


class Vocabulary:
    """The vocabulary of a SentencePiece model with byte fallback.

    It is serialized with each task, so executors do not need the model file.

    A segmentation's probability is proportional to the product of its piece probabilities, raised
    to the power ``sharpness``. BPE scores are only ranks, so they are converted to probabilities
    using Zipf's law. Texts are not normalized, which makes decoding lossless.
    """

    def __init__(self, model_path: str, sharpness: float = 0.5) -> None:
        model = SentencePieceProcessor(model_file=model_path)
        ids = range(model.get_piece_size())
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(map(model.is_byte, self.byte_ids.tolist())):
            raise ValueError(
                f"{model_path} has no byte fallback, so it cannot spell every text."
            )
        self.prefix = " " * model.encode("a", out_type=str)[0].startswith("▁")

        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        pieces = {
            piece_id: model.id_to_piece(piece_id).replace("▁", " ")
            for piece_id in ids
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        piece_bytes = [pieces.get(piece_id, "").encode() for piece_id in ids]
        self._build_trie({piece_id: piece_bytes[piece_id] for piece_id in pieces})
        for byte, piece_id in enumerate(self.byte_ids):
            piece_bytes[piece_id] = bytes([byte])
        self._spellings = pa.array(piece_bytes)
        self.widths = np.array(list(map(len, piece_bytes)))
        self.is_character = np.array(
            [len(pieces.get(piece_id, "")) == 1 for piece_id in ids]
        )

        scores = np.array([model.get_score(piece_id) for piece_id in ids])
        if (scores == np.round(scores)).all():
            ranks = np.cumsum([piece_id in pieces for piece_id in ids]).clip(1)
            scores = -np.log(ranks * np.log(len(pieces)))
        scores[self.byte_ids] = scores.min()
        self.scores = sharpness * scores

    def _build_trie(self, piece_bytes: dict[int, bytes]) -> None:
        """Assign a trie state to every piece prefix, numbering internal nodes before leaves."""
        internal_prefixes = {
            piece[:end] for piece in piece_bytes.values() for end in range(len(piece))
        }
        prefixes = [
            *sorted(internal_prefixes),
            *sorted(set(piece_bytes.values()) - internal_prefixes),
        ]
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self.inner_states = len(internal_prefixes)
        self._arrivals = np.array(
            [256 * states[p[:-1]] + p[-1] for p in prefixes[1:]], np.int32
        )
        self.state_pieces = np.full(len(states), -1, np.int32)
        self.state_pieces[[states[piece] for piece in piece_bytes.values()]] = list(
            piece_bytes
        )
        self.byte_pairs = np.zeros(1 << 16, bool)
        self.byte_pairs[[int.from_bytes(p[-2:]) for p in prefixes if len(p) > 1]] = True

    def transitions(self) -> np.ndarray:
        """Return the trie's transition table, indexed by ``256 * state + byte``; 0 means no match."""
        table = np.zeros(
            256 * self.inner_states, np.min_scalar_type(len(self.state_pieces))
        )
        table[self._arrivals] = np.arange(1, len(self.state_pieces))
        return table

    def spell(self, texts: pa.Array) -> Ragged:
        """Return each text's UTF-8 bytes with the model prefix; null and empty texts have no bytes."""
        texts = texts.cast(pa.string())
        prefixed = pc.binary_join_element_wise(self.prefix, texts, "")
        return Ragged.from_binary(pc.if_else(pc.equal(texts, ""), texts, prefixed))

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row of token IDs to UTF-8 bytes, skipping control and unknown IDs."""
        in_vocab = (ids.values >= 0) & (ids.values < len(self.widths))
        ids = ids if in_vocab.all() else ids.where(in_vocab)
        piece_bytes = Ragged.from_binary(self._spellings.take(ids.values))
        texts = Ragged(piece_bytes.values, piece_bytes.starts[ids.starts]).to_binary()
        unprefixed = pc.binary_replace_slice(texts, 0, len(self.prefix), b"")
        return pc.if_else(pc.starts_with(texts, self.prefix), unprefixed, texts)


class Lattice:
    """All segmentations of a batch of texts, with the exact probability of each next piece.

    Texts are split into segments, mostly words, at byte boundaries that no piece crosses. The
    possible continuations at a position depend only on the remaining suffix of its segment, so
    there is one node per distinct suffix in the batch. Node 0 is the end of a segment. The outgoing
    edges of node ``n`` range from ``first[n]`` to ``first[n + 1]``. Each edge has a ``piece``, a
    ``target`` node and a log probability, ``log_chance``.
    """

    def __init__(self, vocabulary: Vocabulary, texts: pa.Array) -> None:
        self.bytes = vocabulary.spell(texts)
        self._cuts = _find_segment_bounds(self.bytes, vocabulary.byte_pairs)
        segments = Ragged(self.bytes.values, self._cuts).to_binary().dictionary_encode()
        entry_nodes, head_bytes, tail_nodes, level_offsets = _deduplicate_suffixes(
            Ragged.from_binary(segments.dictionary)
        )
        self._entries = entry_nodes[segments.indices.to_numpy()]
        self._match_pieces(vocabulary, head_bytes, tail_nodes)
        self.width = vocabulary.widths[self.piece].astype(np.uint8)
        self._weigh(vocabulary.scores[self.piece], level_offsets)

    def _match_pieces(
        self, vocabulary: Vocabulary, head_bytes: np.ndarray, tail_nodes: np.ndarray
    ) -> None:
        """Build the edges by traversing the trie from all nodes at once.

        Out-of-vocabulary characters use byte fallback.
        """
        transitions = vocabulary.transitions()
        matches = []
        sources = cursors = np.arange(1, len(head_bytes), dtype=np.int32)
        states = np.zeros_like(sources)
        needs_fallback = np.arange(len(head_bytes)) > 0
        while len(sources):
            states = transitions.take(256 * states + head_bytes.take(cursors)).astype(
                np.int32
            )
            cursors = tail_nodes.take(cursors)
            pieces = vocabulary.state_pieces.take(states)
            matched = np.flatnonzero(pieces >= 0)
            matches.append((sources[matched], pieces[matched], cursors[matched]))
            needs_fallback[
                sources[matched[vocabulary.is_character.take(pieces[matched])]]
            ] = False
            has_children = (states > 0) & (states < vocabulary.inner_states)
            active = np.flatnonzero(has_children & (cursors > 0))
            sources = sources[active]
            cursors = cursors[active]
            states = states[active]
        sources = np.flatnonzero(needs_fallback)
        matches.append(
            (sources, vocabulary.byte_ids[head_bytes[sources]], tail_nodes[sources])
        )

        # Longer pieces are more probable, so ordering them first lets sampling scan fewer edges.
        edge_arrays = (
            np.concatenate(arrays[::-1], dtype=np.int32)
            for arrays in zip(*matches, strict=True)
        )
        sources, pieces, targets = edge_arrays
        order = np.argsort(sources, kind="stable")
        self.piece, self.target = pieces[order], targets[order]
        self.first = sizes_to_offsets(
            np.bincount(sources, minlength=len(head_bytes))
        ).astype(np.int32)

    def _weigh(self, scores: np.ndarray, level_offsets: np.ndarray) -> None:
        """Compute exact edge probabilities with the backward algorithm, shortest suffixes first."""
        log_totals = np.zeros(len(self.first) - 1)
        out_degrees = np.diff(self.first)
        for low, high in zip(level_offsets[:-1], level_offsets[1:], strict=True):
            edges = slice(self.first[low], self.first[high])
            scores[edges] += log_totals.take(self.target[edges])
            starts = self.first[low:high] - edges.start
            log_totals[low:high] = np.logaddexp.reduceat(scores[edges], starts)
        self.log_chance = scores - np.repeat(log_totals, out_degrees)

        self._cumulative = np.exp(self.log_chance, dtype=np.float32)
        nodes = np.arange(len(out_degrees))
        for rank in range(1, out_degrees.max()):
            nodes = nodes[out_degrees[nodes] > rank]
            edges = self.first[nodes] + rank
            self._cumulative[edges] += self._cumulative[edges - 1]
        self._cumulative[self.first[2:] - 1] = np.inf

    def complete(
        self, offsets: np.ndarray, nodes: np.ndarray, random_values: np.ndarray
    ) -> Ragged:
        """Sample a path of edges from each text's given byte offset and node to the end of the text.

        ``random_values`` holds one uniform random number per byte. Sampling is vectorized across
        all segments.
        """
        positions = self.bytes.starts[:-1] + offsets
        segment_starts = self._cuts[:-1]
        segment_counts = np.diff(np.searchsorted(segment_starts, self.bytes.starts))
        is_remaining = segment_starts >= np.repeat(positions, segment_counts)
        positions = np.concatenate([positions[nodes > 0], segment_starts[is_remaining]])
        nodes = np.concatenate([nodes[nodes > 0], self._entries[is_remaining]])

        sampled_edges = np.full(len(random_values), -1, np.int32)
        while len(nodes):
            edges = self.first.take(nodes)
            thresholds = random_values.take(positions)
            pending = np.flatnonzero(self._cumulative.take(edges) <= thresholds)
            while len(pending):
                edges[pending] = next_edges = edges[pending] + 1
                pending = pending[
                    self._cumulative.take(next_edges) <= thresholds[pending]
                ]
            sampled_edges[positions] = edges
            nodes = self.target.take(edges)
            positions = positions + self.width.take(edges)
            active = np.flatnonzero(nodes > 0)
            nodes = nodes[active]
            positions = positions[active]
        return self.bytes.with_values(sampled_edges).where(sampled_edges >= 0)


def _find_segment_bounds(text_bytes: Ragged, byte_pairs: np.ndarray) -> np.ndarray:
    is_boundary = np.ones(len(text_bytes.values) + 1, bool)
    is_boundary[1:-1] = ~byte_pairs.take(
        text_bytes.values[:-1].astype(np.uint16) << 8 | text_bytes.values[1:]
    )
    is_boundary[text_bytes.starts] = True
    return np.flatnonzero(is_boundary)


def _deduplicate_suffixes(segments: Ragged) -> tuple[np.ndarray, ...]:
    """Assign node IDs to the distinct suffixes of ``segments``, starting at 1, shortest first.

    Returns each segment's entry node, each node's first byte, the node for each node's remaining
    bytes, and the first node ID for each suffix length.
    """
    entry_nodes = np.zeros(len(segments), np.int64)
    sizes = segments.sizes
    active = np.arange(len(segments))
    keys = [np.zeros(1, np.int64)]
    level_offsets = [1]
    while len(active):
        head_bytes = segments.values[segments.starts[active + 1] - len(level_offsets)]
        unique_keys, inverse = np.unique(
            entry_nodes[active] << 8 | head_bytes, return_inverse=True
        )
        entry_nodes[active] = level_offsets[-1] + inverse
        active = active[sizes[active] > len(level_offsets)]
        keys.append(unique_keys)
        level_offsets.append(level_offsets[-1] + len(unique_keys))
    keys = np.concatenate(keys)
    return (
        entry_nodes,
        (keys & 0xFF).astype(np.uint8),
        (keys >> 8).astype(np.int32),
        np.array(level_offsets),
    )
