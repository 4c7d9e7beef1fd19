"""PartEnum signatures of shingle sets (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006).

Two sets that reach a Jaccard threshold have similar sizes and differ in few shingles. For each band
of sizes, the domain of shingles is partitioned into *groups*, and each group into three *parts*. A
signature stands for a set's shingles in one subset of two of a group's parts. Sets that differ in at
most one shingle of a group agree on one of its three subsets, and there are too many groups for
similar sets to differ twice in each.

There are more groups than that argument needs, so similar sets share many signatures and not just
one. That surplus lets a join ignore empty signatures and those of boilerplate without losing a pair.
"""

from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillroll.llm import arrays

PARTS = 3
SUBSETS = tuple(combinations(range(PARTS), PARTS - 1))

# Groups for each difference that a band allows, where just over a half would do, and extra groups for small sets.
GROUPS_PER_DIFFERENCE = 0.75
EXTRA_GROUPS = 8


class PartitionedSets(NamedTuple):
    """Sets laid out in their bands. The first four arrays have an entry for each (set, band)."""

    row: np.ndarray
    band: np.ndarray
    groups: np.ndarray
    # How many non-empty signatures the set is sure to share with any partner that it meets in this band.
    needed: np.ndarray
    # For each group and part, the sum of the hashes of the set's shingles in it; 0 if it has none.
    parts: np.ndarray


def _size_band(sizes: np.ndarray) -> np.ndarray:
    """Band b holds the sizes above 2 ** (b - 1), up to 2 ** b."""
    return np.frexp(np.maximum(sizes - 1, 0))[1].astype(np.int64)


@dataclass(frozen=True)
class PartEnum:
    """The signature scheme for sets of ``shingle_words``-word shingles with a similarity of ``percent`` or more."""

    shingle_words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.shingle_words < 1 or not 50 <= self.percent <= 100:
            raise ValueError(
                "A shingle needs at least one word, and the threshold must be from 50 to 100 percent"
            )

    def similar(self, shared, size, other_size):
        """Whether sets of two sizes with ``shared`` shingles in common are linked; for numbers, arrays or columns."""
        return 100 * shared >= self.percent * (size + other_size - shared)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ragged, sorted 64-bit hashes of each text's distinct shingles. A short text's words make one shingle."""
        data, bounds = arrays.to_ragged_bytes(texts)
        words, bounds = arrays.token_hashes(
            arrays.ascii_lower(data), bounds, ~arrays.is_space(data)
        )
        lengths = np.diff(bounds)
        width = self.shingle_words
        # Zeros after each text fill up the one shingle of a short text.
        padded = np.insert(words, np.repeat(bounds[1:], width), 0)
        hashes = np.zeros(len(padded) - width + 1, np.uint64)
        for step in range(width):
            hashes = arrays.mix64(hashes + padded[step : step + len(hashes)])
        counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
        starts = bounds[:-1] + width * np.arange(len(lengths))
        return arrays.distinct_per_row(
            hashes[arrays.ranges(starts, counts)], arrays.lengths_to_offsets(counts)
        )

    def _differences(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """The most shingles in which a set can differ from a similar one that has at most ``other_size``."""
        slack = 100 - self.percent
        return np.minimum(
            size * slack // self.percent,
            (size + other_size) * slack // (100 + self.percent),
        )

    def partition(self, shingles: np.ndarray, bounds: np.ndarray) -> PartitionedSets:
        """Lay each non-empty set out in its own band, and in the next if a partner could be large enough to be there.

        Two sets thus always meet in the band of the larger one.
        """
        sizes = np.diff(bounds)
        own = _size_band(sizes)
        highest = _size_band(sizes * 100 // self.percent)
        at_home = np.flatnonzero(sizes)
        visiting = np.flatnonzero(highest > own)
        row = np.concatenate([at_home, visiting])
        band = np.concatenate([own[at_home], highest[visiting]])
        order = np.argsort(row, kind="stable")
        row, band = row[order], band[order]
        size, largest = sizes[row], 1 << band

        groups = (GROUPS_PER_DIFFERENCE * self._differences(largest, largest)).astype(
            np.int64
        ) + EXTRA_GROUPS
        first_group = arrays.lengths_to_offsets(groups)
        members = shingles[arrays.ranges(bounds[row], size)]
        part = (members >> np.uint64(33)).view(np.int64) * np.repeat(
            PARTS * groups, size
        ) >> 31
        parts = np.zeros((first_group[-1], PARTS), np.uint64)
        np.add.at(
            parts.reshape(-1), np.repeat(PARTS * first_group[:-1], size) + part, members
        )

        # To share no non-empty signature of a group, a partner must differ once if one part is filled and twice if
        # more are. It shares at least one for each difference that it falls short of that.
        filled = sum(
            (parts[:, column] != 0).astype(np.int64) for column in range(PARTS)
        )
        to_miss_all = np.add.reduceat(np.minimum(filled, 2), first_group[:-1])
        return PartitionedSets(
            row, band, groups, to_miss_all - self._differences(size, largest), parts
        )

    def signatures(self, sets: PartitionedSets) -> tuple[np.ndarray, np.ndarray]:
        """(signatures, the row of each). A signature's lowest bit is that of its band.

        Empty subsets are signed only for the rare set that isn't sure to share any other with a partner.
        """
        owner = arrays.lengths_to_row_indices(sets.groups)
        band = sets.band[owner, None].view(np.uint64)
        contents = np.stack(
            [sum(sets.parts[:, column] for column in subset) for subset in SUBSETS],
            axis=1,
        )
        subset_number = len(SUBSETS) * arrays.ranges(0, sets.groups)[
            :, None
        ] + np.arange(len(SUBSETS))
        hashes = arrays.mix64(
            contents + (band << np.uint64(48)) + subset_number.view(np.uint64)
        )
        hashes = hashes << np.uint64(1) | band & np.uint64(1)
        signed = np.flatnonzero((contents != 0) | (sets.needed < 1)[owner, None])
        return hashes.reshape(-1)[signed], sets.row[owner][signed // len(SUBSETS)]
