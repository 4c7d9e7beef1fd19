"""Suffix sorting by mergesort with logarithmic-time comparisons.

Polynomial prefix hashes test two substrings for equality in constant time. A binary search on the
length then finds the longest common prefix (LCP) of two suffixes, and the next byte orders them. The
sorted order is verified against the raw bytes, so a hash collision costs time but never changes a result.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillroll.llm import arrays

# Base of the polynomial hash, computed modulo 2 ** 64. Any large odd number works.
HASH_BASE = 0xD6E8FEB86659FD93

# Longest common extension query: maps two arrays of suffix indices to the LCP length of each pair.
Extension = Callable[[np.ndarray, np.ndarray], np.ndarray]


class SuffixArray(NamedTuple):
    """Sorted suffix indices, and each suffix's LCP length with its predecessor (-1 at the start of a bucket)."""

    order: np.ndarray
    common: np.ndarray

    def classes(self, prefix_length: int) -> np.ndarray:
        """Return each suffix's equivalence class id, based on its bucket and first ``prefix_length`` bytes."""
        class_ids = np.empty(len(self.order), np.int64)
        class_ids[self.order] = np.cumsum(self.common < prefix_length)
        return class_ids


class Suffixes:
    """Selected suffixes of the texts in a byte buffer, each given by its start and length to the end of its text."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        base: int = HASH_BASE,
    ):
        self.starts, self.lengths = starts, lengths
        self.longest = int(lengths.max(initial=0))
        self.data = np.concatenate([data, np.zeros(self.longest + 1, np.uint8)])
        powers = np.cumprod(np.full(len(self.data), base, np.uint64))
        self.scales = powers[starts]
        powers *= self.data
        self.prefix_hashes = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(powers, out=self.prefix_hashes[1:])

    def hashed_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute LCP lengths by binary search over hashes. A collision can cause an overestimate."""
        limit = np.minimum(self.lengths[left], self.lengths[right])
        left_start = self.starts[left]
        right_start = self.starts[right]
        left_prefix_hash = self.prefix_hashes[left_start]
        right_prefix_hash = self.prefix_hashes[right_start]
        left_scale = self.scales[left]
        right_scale = self.scales[right]
        lcp = np.zeros(len(left), np.int64)
        for bit in reversed(range(self.longest.bit_length())):
            candidate = np.minimum(lcp + (1 << bit), limit)
            # Each hash is scaled by the base power at its start offset; cross-multiply to make them comparable.
            left_hash = (
                self.prefix_hashes[left_start + candidate] - left_prefix_hash
            ) * right_scale
            right_hash = (
                self.prefix_hashes[right_start + candidate] - right_prefix_hash
            ) * left_scale
            lcp = np.where(left_hash == right_hash, candidate, lcp)
        return lcp

    def exact_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute LCP lengths by comparing every byte."""
        windows = sliding_window_view(self.data, self.longest + 1)
        mismatches = windows[self.starts[left]] != windows[self.starts[right]]
        mismatches[:, -1] = True
        return np.minimum(
            mismatches.argmax(axis=1),
            np.minimum(self.lengths[left], self.lengths[right]),
        )

    def _byte_after(self, suffixes: np.ndarray, lcp: np.ndarray) -> np.ndarray:
        next_byte = self.data[self.starts[suffixes] + lcp].astype(np.int16)
        return np.where(lcp < self.lengths[suffixes], next_byte, -1)

    def _compare(
        self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        """Return negative, zero or positive where the left suffix is less than, equal to or greater than the right."""
        return self._byte_after(left, lcp) - self._byte_after(right, lcp)

    def _mergesort(self, bucket_offsets: np.ndarray, lcp_fn: Extension) -> np.ndarray:
        """Mergesort all buckets at once, bottom-up. Each merge positions a suffix by binary search in the other run."""
        sizes = np.diff(bucket_offsets)
        bucket_start = np.repeat(bucket_offsets[:-1], sizes)
        bucket_end = np.repeat(bucket_offsets[1:], sizes)
        order = np.arange(bucket_offsets[-1])
        index_in_bucket = arrays.ranges(0, sizes)
        for level in range(int(sizes.max(initial=1) - 1).bit_length()):
            width, run = 1 << level, index_in_bucket >> level
            other_start = bucket_start + (run ^ 1) * width
            slots = np.flatnonzero(other_start < bucket_end)
            suffixes = order[slots]
            is_second_run = run[slots] & 1
            search_start = other_start[slots]
            low = search_start.copy()
            high = np.minimum(search_start + width, bucket_end[slots])
            while len(active := np.flatnonzero(low < high)):
                middle = (low[active] + high[active]) >> 1
                target, pivot = suffixes[active], order[middle]
                # On a tie, the suffix of the second run goes last.
                is_after = (
                    self._compare(target, pivot, lcp_fn(target, pivot))
                    + is_second_run[active]
                    > 0
                )
                low[active[is_after]] = middle[is_after] + 1
                high[active[~is_after]] = middle[~is_after]
            order[slots - is_second_run * width + low - search_start] = suffixes
        return order

    def sort(self, bucket_offsets: np.ndarray) -> SuffixArray:
        """Sort the suffixes within each bucket delimited by ``bucket_offsets``."""
        for lcp_fn in (self.hashed_extension, self.exact_extension):
            order = self._mergesort(bucket_offsets, lcp_fn)
            non_first = np.delete(np.arange(len(order)), bucket_offsets[:-1])
            previous = order[non_first - 1]
            current = order[non_first]
            lcp = np.full(len(order), -1)
            lcp[non_first] = self.exact_extension(previous, current)
            if (self._compare(previous, current, lcp[non_first]) <= 0).all():
                break
        return SuffixArray(order, lcp)
