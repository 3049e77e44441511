"""Jaccard similarity search over a compressed trie of sorted sets.

Sets with a common token prefix share a path, so the prefix's overlap with a probe is computed only once. All probes
traverse the tree together. Each node prunes the probes that could not reach the threshold even if all remaining tokens
matched, and a subtree is skipped once no probes remain.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

from tabml.llm.batches import lengths_to_offsets


class _Node:
    """A trie node for the prefix `path[:depth]`. `members` lists the sets that end at this node."""

    def __init__(
        self, path: np.ndarray, depth: int, min_set_size: int, max_path_length: int
    ):
        self.path, self.depth = path, depth
        self.smallest_size = min_set_size
        self.longest_path = max_path_length
        self.children: dict[int, _Node] = {}
        self.members: list[int] = []


class PrefixTree:
    """A trie of the `sets` selected by `indexed_ids`. Each set is an array of distinct tokens in ascending order.

    A token unique to one set cannot contribute to an overlap. It counts towards the set's size but is omitted from
    its path.
    """

    def __init__(self, sets: Sequence[np.ndarray], indexed_ids: Sequence[int]):
        self._sizes = np.array([len(tokens) for tokens in sets])
        _, ranks, frequencies = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        is_shared = (frequencies > 1)[ranks]
        ranks = (np.cumsum(frequencies > 1) - 1)[ranks[is_shared]]
        set_ids = np.repeat(np.arange(len(sets)), self._sizes)[is_shared]
        self._path_starts = lengths_to_offsets(
            np.bincount(set_ids, minlength=len(sets))
        )

        # One bitset row per set. `_places` holds the positions of the 1 bits in ascending order.
        self._row_bits = 64 * (int(ranks.max(initial=0)) // 64 + 1)
        self._places = set_ids * self._row_bits + ranks
        self._bits = _to_bitset(self._places, len(sets) * self._row_bits // 64).reshape(
            len(sets), -1
        )

        self._root = _Node(ranks, 0, 0, 0)
        for set_id in indexed_ids:
            self._insert(
                set_id, ranks[self._path_starts[set_id] : self._path_starts[set_id + 1]]
            )

    def _insert(self, set_id: int, path: np.ndarray) -> None:
        node, size = self._root, self._sizes[set_id]
        while node.depth < len(path):
            child = node.children.get(path[node.depth]) or _Node(
                path, len(path), size, len(path)
            )
            end = min(child.depth, len(path))
            mismatches = np.flatnonzero(
                child.path[node.depth : end] != path[node.depth : end]
            )
            prefix_length = node.depth + mismatches[0] if len(mismatches) else end
            if prefix_length < child.depth:
                split_node = _Node(
                    child.path, prefix_length, child.smallest_size, child.longest_path
                )
                split_node.children[child.path[prefix_length]] = child
                child = split_node
            child.smallest_size, child.longest_path = min(
                child.smallest_size, size
            ), max(child.longest_path, len(path))
            node.children[path[node.depth]] = child
            node = child
        node.members.append(set_id)

    def matches(
        self, probes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield indexed set ids, each with the `probes` whose Jaccard similarity to it is at least `threshold`."""

        def meets_threshold(overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
            return (
                overlap * threshold.denominator
                >= (total_size - overlap) * threshold.numerator
            )

        stack = [
            (child, 0, probes, np.zeros(len(probes), np.int64))
            for child in self._root.children.values()
        ]
        while stack:
            node, parent_depth, active, overlap = stack.pop()
            edge = node.path[parent_depth : node.depth]
            overlap = overlap + self._count_among(active, edge)
            remaining = np.minimum(
                self._count_after(active, edge[-1]), node.longest_path - node.depth
            )
            is_candidate = meets_threshold(
                overlap + remaining, self._sizes[active] + node.smallest_size
            )
            active, overlap = active[is_candidate], overlap[is_candidate]
            if len(active):
                for set_id in node.members:
                    yield set_id, active[
                        meets_threshold(
                            overlap, self._sizes[active] + self._sizes[set_id]
                        )
                    ]
                stack.extend(
                    (child, node.depth, active, overlap)
                    for child in node.children.values()
                )

    def _count_among(self, set_ids: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        start, end = ranks[0] // 64, ranks[-1] // 64 + 1
        mask = _to_bitset(ranks - 64 * start, end - start)
        return np.bitwise_count(self._bits[set_ids, start:end] & mask).sum(
            axis=1, dtype=np.int64
        )

    def _count_after(self, set_ids: np.ndarray, rank: int) -> np.ndarray:
        return self._path_starts[set_ids + 1] - self._places.searchsorted(
            set_ids * self._row_bits + rank, "right"
        )


def _to_bitset(positions: np.ndarray, n_words: int) -> np.ndarray:
    bits = np.zeros(n_words, np.uint64)
    np.add.at(bits, positions >> 6, np.uint64(1) << (positions & 63).astype(np.uint64))
    return bits
