"""Executor-side MinHash sketching and set comparison for the Jaccard join."""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from xxhash import xxh3_64_intdigest

from doclabel.llm.hashing import ngram_hashes

# Number of n-grams per batch when hashing or building incidence matrix columns.
SLICE_SIZE = 2048


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches texts whose word ``ngram`` sets have a Jaccard similarity of at least ``threshold``.

    A pair exactly at the threshold becomes a candidate with probability at least ``recall``, and
    the probability increases with similarity. A sketch has at most ``max_hashes`` values.
    """

    threshold: float = 0.8
    ngram: int = 5
    recall: float = 0.9999
    max_hashes: int = 192

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1 and self.ngram >= 1):
            raise ValueError(
                "need 0 < threshold <= 1, 0 < recall < 1 and a positive ngram"
            )
        if self._bands_for(1) > self.max_hashes:
            raise ValueError(
                f"{self.max_hashes} hashes cannot give a recall of {self.recall}"
            )

    @cached_property
    def banding(self) -> tuple[int, int]:
        """Return the number of LSH bands and rows per band.

        Uses the most rows that still meet the target recall, which minimises false positives.
        """
        band_size = 1
        while (band_size + 1) * self._bands_for(band_size + 1) <= self.max_hashes:
            band_size += 1
        return self._bands_for(band_size), band_size

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of the text's n-grams."""
        hashes = np.sort(ngram_hashes(text.split(), self.ngram))
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def band_hashes(self, shingles: np.ndarray) -> np.ndarray:
        """Return one hash per band of the shingle set's MinHash sketch."""
        values = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
        permutations = self._multipliers.astype(np.uint32)
        batches = (
            values[start : start + SLICE_SIZE]
            for start in range(0, len(values), SLICE_SIZE)
        )
        sketch = np.minimum.reduce([(batch * permutations).min(0) for batch in batches])
        return (sketch * self._multipliers).reshape(self.banding).sum(1).view(np.int64)

    def are_linked(self, left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
        """Return a boolean matrix of the ``left`` and ``right`` set pairs that meet the threshold.

        Pass the same list twice for a self-comparison, in which case self-matches are excluded.
        """
        intersection = _intersection_sizes(left, right)
        union = np.add.outer(list(map(len, left)), list(map(len, right))) - intersection
        adjacency = intersection / union >= self.threshold
        if left is right:
            np.fill_diagonal(adjacency, False)
        return adjacency

    def _bands_for(self, band_size: int) -> int:
        match_prob = self.threshold**band_size
        return (
            1
            if match_prob == 1
            else math.ceil(math.log1p(-self.recall) / math.log1p(-match_prob))
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        seeds = range(math.prod(self.banding))
        return np.array(
            [xxh3_64_intdigest(str(seed).encode()) | 1 for seed in seeds], np.uint64
        )


def reduce_to_spanning_edges(
    src: np.ndarray, dst: np.ndarray, n_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to one per non-root node, pointing to the smallest node in its component."""
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    nodes = np.flatnonzero(roots != np.arange(n_nodes))
    return nodes, roots[nodes]


def _intersection_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices.

    Only values that occur in at least two sets are included.
    """
    sets = left if left is right else left + right
    values = np.concatenate(sets)
    order = np.argsort(values)
    set_indices = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order]
    is_new = np.append(True, np.diff(values[order]) != 0)
    is_shared = ~(is_new & np.append(is_new[1:], True))
    set_indices = set_indices[is_shared]
    columns = np.cumsum(is_new[is_shared]) - 1

    sizes = np.zeros((len(left), len(right)))
    n_columns = columns[-1] + 1 if len(columns) else 0
    for start in range(0, n_columns, SLICE_SIZE):
        batch_slice = slice(*np.searchsorted(columns, [start, start + SLICE_SIZE]))
        incidence = np.zeros(
            (len(sets), min(SLICE_SIZE, n_columns - start)), np.float32
        )
        incidence[set_indices[batch_slice], columns[batch_slice] - start] = 1
        sizes += incidence[: len(left)] @ incidence[len(sets) - len(right) :].T
    return sizes
