"""A suffix array over integer tokens, built by prefix doubling (Manber and Myers, 1993)."""

import numpy as np

from hazecast.llm.ragged import run_start_mask


class SuffixArray:
    """A suffix array of ``tokens``; ``order`` holds the suffix offsets in lexicographic order."""

    def __init__(self, tokens: np.ndarray) -> None:
        num_tokens, sort_keys = len(tokens), tokens
        # Entry ``k`` ranks suffixes by their first ``2 ** k`` tokens. The empty suffix has rank 0.
        self._ranks: list[np.ndarray] = []
        while True:
            self.order = np.argsort(sort_keys)
            ranks = np.zeros(num_tokens + 1, np.int32)
            ranks[self.order] = np.cumsum(run_start_mask(sort_keys[self.order]))
            next_starts = np.minimum(
                np.arange(num_tokens) + (1 << len(self._ranks)), num_tokens
            )
            self._ranks.append(ranks)
            if ranks.max() == num_tokens:
                break
            sort_keys = ranks[:-1].astype(np.int64) << 32 | ranks[next_starts]

    def common_prefixes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length of the suffixes at ``left`` and ``right``.

        The two offsets in each pair must differ.
        """
        lcp = np.zeros(len(left), np.int64)
        for level, ranks in reversed(list(enumerate(self._ranks))):
            lcp += (ranks[left + lcp] == ranks[right + lcp]) * (1 << level)
        return lcp

    def group(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Assign 0-based group IDs to substrings, giving equal substrings the same ID.

        The ``(start, length)`` pairs must be unique.
        """
        order = np.lexsort((self._ranks[-1][starts], lengths))
        starts, lengths = starts[order], lengths[order]
        is_group_start = run_start_mask(lengths)
        idx = np.flatnonzero(~is_group_start)
        is_group_start[idx] = (
            self.common_prefixes(starts[idx - 1], starts[idx]) < lengths[idx]
        )
        group_ids = np.empty(len(order), np.int64)
        group_ids[order] = np.cumsum(is_group_start) - 1
        return group_ids
