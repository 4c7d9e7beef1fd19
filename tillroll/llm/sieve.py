"""Duplicate detection over a large set of mostly unique fingerprints.

A corpus yields hundreds of fingerprints per document, and nearly all are unique. Shuffling them as Spark rows
would cost more than shuffling the texts. Instead, each task packs its (key, doc_id) entries into one row
per key range, at about six bytes per entry, and duplicates are found by sorting each range.

A key that is frequent within a task is a *hot key*. One of its entries is sent to its own range to flag it
as hot, and the rest are salted across all ranges to avoid data skew.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import arrays

# Target number of entries that a task packs or checks for duplicates in one batch.
ENTRIES_PER_BATCH = 1_500_000
# A key is hot if its entry count exceeds the task threshold within a batch, or the global threshold overall.
TASK_HOT_KEY_THRESHOLD = 16
GLOBAL_HOT_KEY_THRESHOLD = 1024

# Packed entry layout. ``home`` is the key's high 32 bits (its range id), and ``rest`` is its low 32 bits.
_FIELDS = {"home": np.uint32, "rest": np.uint32, "doc_id": np.int64, "hot": np.bool_}

# Maps a task's record batches to arrays of (64-bit hashes, doc_ids).
Fingerprinter = Callable[
    [Iterable[pa.RecordBatch]], Iterator[tuple[np.ndarray, np.ndarray]]
]


class DuplicateKeyEntries(NamedTuple):
    """Entries with duplicate keys, sorted by key. Includes every entry for a key unless the key is hot."""

    key: np.ndarray
    doc_id: np.ndarray
    hot: np.ndarray


def _find_frequent_keys(keys: np.ndarray, threshold: int) -> np.ndarray:
    sorted_keys = np.sort(keys)
    return sorted_keys[threshold:][sorted_keys[threshold:] == sorted_keys[:-threshold]]


def _rebatch_entries(
    chunks: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Concatenate or split chunks into batches of about ``ENTRIES_PER_BATCH`` entries."""
    buffer, n_buffered = [], 0
    for hashes, doc_ids in chunks:
        for start in range(0, len(hashes), ENTRIES_PER_BATCH):
            buffer.append(
                (
                    hashes[start : start + ENTRIES_PER_BATCH],
                    doc_ids[start : start + ENTRIES_PER_BATCH],
                )
            )
            n_buffered += len(buffer[-1][0])
            if n_buffered >= ENTRIES_PER_BATCH:
                batch = tuple(map(np.concatenate, zip(*buffer)))
                buffer = []
                n_buffered = 0
                yield batch
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _find_duplicate_keys(packed: pa.Table) -> DuplicateKeyEntries:
    range_ids, low_bits, doc_ids, is_hot = (
        arrays.to_ragged_bytes(packed[name])[0].view(dtype)
        for name, dtype in _FIELDS.items()
    )
    keys = range_ids.astype(np.int64) << 32 | low_bits
    hot_keys = keys[is_hot]
    duplicate_indices = np.flatnonzero(
        arrays.is_in(keys, np.concatenate([hot_keys, _find_frequent_keys(keys, 1)]))
    )
    duplicate_indices = duplicate_indices[np.argsort(keys[duplicate_indices])]
    keys = keys[duplicate_indices]
    hot_keys = np.concatenate(
        [hot_keys, _find_frequent_keys(keys, GLOBAL_HOT_KEY_THRESHOLD)]
    )
    return DuplicateKeyEntries(
        keys, doc_ids[duplicate_indices], arrays.is_in(keys, hot_keys)
    )


@dataclass(frozen=True)
class Sieve:
    """Finds duplicate keys by partitioning the key space into ranges that each fit in a task's memory."""

    partitions: int
    ranges: int

    @classmethod
    def sized_for(cls, spark: SparkSession, estimated_entries: float) -> "Sieve":
        """Create a ``Sieve`` sized for ``estimated_entries``, with the same number of ranges per shuffle partition."""
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return cls(
            partitions,
            partitions
            * max(math.ceil(estimated_entries / ENTRIES_PER_BATCH / partitions), 1),
        )

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Map ``hashes`` to compact keys made of the range id and the hash's low 32 bits.

        Collisions cause fewer than 0.1% of unique entries to be reported as duplicates. There are no false negatives.
        """
        range_ids = (hashes >> np.uint64(32)) * np.uint64(self.ranges) >> np.uint64(32)
        return (range_ids << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF)).view(
            np.int64
        )

    def _pack(self, hashes: np.ndarray, doc_ids: np.ndarray) -> pa.RecordBatch:
        keys = self.keys(hashes)
        is_hot = arrays.is_in(keys, _find_frequent_keys(keys, TASK_HOT_KEY_THRESHOLD))
        salted_indices = np.delete(
            np.flatnonzero(is_hot), np.unique(keys[is_hot], return_index=True)[1]
        )
        target_ranges = keys >> 32
        target_ranges[salted_indices] = (
            self.keys(
                arrays.mix64(doc_ids[salted_indices] ^ keys[salted_indices] << 20)
            )
            >> 32
        )
        # Preserve entry order within each packed row, since runs of the same doc_id compress very well.
        order = np.sort(target_ranges << 32 | np.arange(len(keys))) & 0xFFFFFFFF
        target_ranges = target_ranges[order]
        offsets = arrays.run_offsets(target_ranges)
        fields = zip(_FIELDS.items(), (keys >> 32, keys, doc_ids, is_hot))
        packed = {
            name: arrays.to_binary_column(values.astype(dtype)[order], offsets)
            for (name, dtype), values in fields
        }
        return pa.record_batch(
            {"key_range": target_ranges[offsets[:-1]].astype(np.int32), **packed}
        )

    def shared(
        self,
        source: DataFrame,
        fingerprint: Fingerprinter,
        process_duplicates: Callable[[DuplicateKeyEntries], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Run ``fingerprint`` over ``source`` and apply ``process_duplicates`` to each key range's duplicate entries.

        Hot key detection depends on row order, so ``source`` must have a deterministic order across task retries.
        """

        def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for hashes, doc_ids in _rebatch_entries(fingerprint(batches)):
                yield self._pack(hashes, doc_ids)

        def process_key_range(packed: pa.Table) -> pa.Table:
            return process_duplicates(_find_duplicate_keys(packed))

        packed_df = source.mapInArrow(
            pack_batches,
            ", ".join(["key_range int", *(f"{name} binary" for name in _FIELDS)]),
        )
        return (
            packed_df.repartitionById(self.partitions, "key_range")
            .groupBy("key_range")
            .applyInArrow(process_key_range, schema)
        )
