"""A hierarchical index for Hamming range search on 64-bit codes (Tang et al., EDBT 2015).

Codes that are adjacent in Gray order share most leading bits. Each parent node stores the bits
common to its children as a pattern and mask, and the children store only the remaining bits. A
search accumulates Hamming distance as it descends and prunes subtrees that exceed the limit.
"""

from collections.abc import Iterator

import numpy as np

_FAN_OUT = 4
_VISIT_BATCH_SIZE = 1 << 15


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each code in the reflected binary Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes


class GrayIndex:
    """A Hamming range search index over one or more unsigned 64-bit ``codes``."""

    def __init__(self, codes: np.ndarray):
        self._order = np.argsort(gray_rank(codes))
        self._levels = []
        ones = codes[self._order]
        zeros = ~codes[self._order]
        while len(ones) > _FAN_OUT:
            group_starts = np.arange(0, len(ones), _FAN_OUT)
            shared_ones = np.bitwise_and.reduceat(ones, group_starts)
            shared_zeros = np.bitwise_and.reduceat(zeros, group_starts)
            parent_masks = np.repeat(shared_ones | shared_zeros, _FAN_OUT)[: len(ones)]
            self._levels.insert(0, (ones, (ones | zeros) & ~parent_masks))
            ones, zeros = shared_ones, shared_zeros
        self._levels.insert(0, (ones, ones | zeros))

    def within(
        self, queries: np.ndarray, max_distance: int, exact_match_mask: int = 0
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, code) index pairs within Hamming distance ``max_distance``.

        Bits selected by ``exact_match_mask`` must be equal. The search runs depth-first in bounded
        batches, so memory usage does not depend on the number of pairs.
        """
        query_indices = np.arange(len(queries))
        stack = [
            (
                0,
                query_indices,
                np.zeros_like(query_indices),
                np.zeros(len(queries), np.uint8),
            )
        ]
        while stack:
            depth, *visits = stack.pop()
            if len(visits[0]) > _VISIT_BATCH_SIZE:
                stack.append(
                    (depth, *(column[_VISIT_BATCH_SIZE:] for column in visits))
                )
            query, parent, distance = (column[:_VISIT_BATCH_SIZE] for column in visits)

            patterns, masks = self._levels[depth]
            nodes = parent[:, None] * _FAN_OUT + np.arange(_FAN_OUT)
            diff_bits = queries[query, None] ^ patterns.take(nodes, mode="clip")
            diff_bits &= masks.take(nodes, mode="clip")
            distances = distance[:, None] + np.bitwise_count(diff_bits)
            is_candidate = (distances <= max_distance) & (nodes < len(patterns))
            is_candidate &= diff_bits & np.uint64(exact_match_mask) == 0
            query = query[is_candidate.nonzero()[0]]
            if depth + 1 < len(self._levels):
                stack.append(
                    (depth + 1, query, nodes[is_candidate], distances[is_candidate])
                )
            else:
                yield query, self._order[nodes[is_candidate]]
