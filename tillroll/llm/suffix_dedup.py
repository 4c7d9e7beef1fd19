"""Exact substring deduplication: remove long byte strings seen earlier in the corpus, using a sparse suffix sort.

A *window* is a string of ``length`` bytes. Its *anchor* (minimizer) is the substring of about a third of
that length with the smallest hash, so equal windows have equal anchors at equal offsets. Only the
suffixes that start at anchors need sorting, and only against those with the same anchor.

1. Exclude exact duplicate documents, and filter out anchors that occur only once.
2. Shuffle each remaining anchor with its *piece*, the bytes of the windows that selected it. To limit skew,
   the piece of a hot anchor is first split into narrow pieces, which are keyed by nearly all of their bytes.
3. In each task, sort the suffixes, and the reversed texts before them, with ``suffix_sort``. Two windows
   are equal if their common prefixes in both directions from the anchor cover the whole window.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    lit,
    octet_length,
    struct,
    when,
)

from tillroll.llm import arrays
from tillroll.llm.corpus import Corpus, with_digests
from tillroll.llm.sieve import DuplicateKeyEntries, Sieve
from tillroll.llm.suffix_sort import Suffixes
from tillroll.workspace import materialise, materialise_result

# Maximum windows per narrow piece. Pieces with the same key differ in fewer bytes than this at either end.
NARROW_WINDOWS = 4

_WINDOWS_PER_BATCH = 1 << 16
_PIECES_PER_BATCH = 1 << 16
_PIECE_SCHEMA = "key long, doc_id long, start long, end long, anchor long, bytes binary"


class _Stretches(NamedTuple):
    """Segments (runs of windows sharing an anchor): anchor hash and position, first and last window start, text row."""

    key: np.ndarray
    anchor: np.ndarray
    first: np.ndarray
    last: np.ndarray
    row: np.ndarray

    def take(self, selection: np.ndarray) -> "_Stretches":
        return self._make(values[selection] for values in self)


def _anchor_bytes(length: int) -> int:
    """Return the anchor size: the largest power of two that is at most a third of ``length``, and at least 1."""
    return 1 << max((length // 3).bit_length() - 1, 0)


def _select_anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every anchor-sized substring, and each window's anchor position (leftmost on a tie)."""
    hashes = data.astype(np.uint64)
    for level, factor in enumerate(
        arrays.mix64(np.arange(_anchor_bytes(length).bit_length() - 1)) | np.uint64(1)
    ):
        hashes = hashes[: -(1 << level)] * factor + hashes[1 << level :]
    hashes = arrays.mix64(hashes)
    minimizers = hashes << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    n_candidates = length - _anchor_bytes(length) + 1
    while covered < n_candidates:
        step = min(covered, n_candidates - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered += step
    return hashes, minimizers.astype(np.uint32)


def _iter_segments(
    data: np.ndarray, bounds: np.ndarray, length: int
) -> Iterator[_Stretches]:
    """Yield segments that cover every window of every text exactly once, one bounded block of bytes at a time."""
    for offset in range(0, len(data) - length + 1, _WINDOWS_PER_BATCH):
        hashes, anchors = _select_anchors(
            data[offset : offset + _WINDOWS_PER_BATCH + length - 1], length
        )
        runs = arrays.run_offsets(anchors)
        anchor = anchors[runs[:-1]].astype(np.int64)
        row = np.searchsorted(bounds, offset + anchor, side="right") - 1
        first = np.maximum(offset + runs[:-1], bounds[row])
        last = np.minimum(offset + runs[1:] - 1, bounds[row + 1] - length)
        yield _Stretches(
            arrays.mix64(hashes[anchor]), offset + anchor, first, last, row
        ).take(first <= last)


def _split_segments(segments: _Stretches, data: np.ndarray, length: int) -> _Stretches:
    """Split segments at fixed distances from their anchor, and key each by the bytes that all its windows cover."""
    min_bin = (segments.anchor - segments.last) // NARROW_WINDOWS
    max_bin = (segments.anchor - segments.first) // NARROW_WINDOWS
    narrow = segments.take(arrays.lengths_to_row_indices(max_bin - min_bin + 1))
    key_starts = narrow.anchor - NARROW_WINDOWS * arrays.ranges(
        min_bin, max_bin - min_bin + 1
    )
    block = data[key_starts.min() : key_starts.max() + length]
    hashes = arrays.span_hashes(
        block,
        key_starts - key_starts.min(),
        np.full(len(key_starts), length - NARROW_WINDOWS + 1),
    )
    first = np.maximum(narrow.first, key_starts - NARROW_WINDOWS + 1)
    last = np.minimum(narrow.last, key_starts)
    return narrow._replace(key=hashes, first=first, last=last)


def _extract_pieces(
    batch: pa.RecordBatch, sieve: Sieve, length: int
) -> Iterator[pa.RecordBatch]:
    """Yield pieces around repeated anchors. ``start`` and ``end`` are offsets in the text, ``anchor`` in the piece."""
    data, bounds = arrays.to_ragged_bytes(batch["text"])
    doc_ids = batch["doc_id"].to_numpy()

    def build_pieces(selected: _Stretches) -> pa.RecordBatch:
        sizes = selected.last - selected.first + length
        start = selected.first - bounds[selected.row]
        offset = selected.first.min()
        max_size = sizes.max()
        block = np.concatenate(
            [data[offset : selected.last.max() + length], np.zeros(max_size, np.uint8)]
        )
        padded = sliding_window_view(block, max_size)[selected.first - offset]
        content = arrays.to_binary_column(
            padded[np.arange(max_size) < sizes[:, None]],
            arrays.lengths_to_offsets(sizes),
        )
        spans = {"doc_id": doc_ids[selected.row], "start": start, "end": start + sizes}
        anchor = selected.anchor - selected.first
        return pa.record_batch(
            {
                "key": selected.key.view(np.int64),
                **spans,
                "anchor": anchor,
                "bytes": content,
            }
        )

    for segments in _iter_segments(data, bounds, length):
        texts = batch[
            segments.row.min(initial=len(batch)) : segments.row.max(initial=-1) + 1
        ]
        keys = sieve.keys(segments.key)
        plain, hot = (
            segments.take(arrays.is_in(keys, texts[kind].flatten().to_numpy()))
            for kind in ("plain", "hot")
        )
        if len(plain.key):
            yield build_pieces(plain)
        if len(hot.key):
            yield build_pieces(_split_segments(hot, data, length))


def _merge_spans(
    group_id: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort spans and merge overlapping or adjacent ones within each group."""
    order = np.lexsort((start, group_id))
    group_id = group_id[order]
    start = start[order]
    end = end[order]
    group_offset = (
        arrays.lengths_to_row_indices(np.diff(arrays.run_offsets(group_id))) << 32
    )
    max_end = np.maximum.accumulate(end + group_offset)
    is_boundary = np.ones(len(start) + 1, bool)
    is_boundary[1:-1] = (start + group_offset)[1:] > max_end[:-1]
    return (
        group_id[is_boundary[:-1]],
        start[is_boundary[:-1]],
        (max_end - group_offset)[is_boundary[1:]],
    )


def _to_resolved_pieces(
    doc_id: np.ndarray, start: np.ndarray, end: np.ndarray
) -> pa.RecordBatch:
    """Convert confirmed duplicate spans to pieces with null bytes."""
    doc_id, start, end = _merge_spans(doc_id, start, end)
    spans = {
        "key": arrays.mix64(doc_id).view(np.int64),
        "doc_id": doc_id,
        "start": start,
        "end": end,
    }
    return pa.record_batch(
        {
            **spans,
            "anchor": np.zeros_like(start),
            "bytes": pa.nulls(len(start), pa.binary()),
        }
    )


def _deduplicate_pieces(
    batches: list[pa.RecordBatch],
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return each distinct piece's first occurrence, sorted by key and position, and the rest as resolved pieces."""
    pieces = pa.concat_batches(batches).sort_by(
        [(name, "ascending") for name in ("key", "doc_id", "start")]
    )
    content_ids = pc.dictionary_encode(pieces["bytes"]).indices.fill_null(-1).to_numpy()
    is_first = np.diff(np.maximum.accumulate(content_ids), prepend=-1) > 0
    duplicates = (
        pieces[name].to_numpy()[~is_first] for name in ("doc_id", "start", "end")
    )
    return pieces.filter(is_first), _to_resolved_pieces(*duplicates)


def _find_repeated_windows(pieces: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Find windows that also occur in an earlier piece. Requires all pieces of each key, sorted by key and position."""
    data, bounds = arrays.to_ragged_bytes(pieces["bytes"])
    prefix_lengths = pieces["anchor"].to_numpy()
    anchors = bounds[:-1] + prefix_lengths
    suffix_lengths = np.diff(bounds) - prefix_lengths
    bucket_offsets = arrays.run_offsets(pieces["key"].to_numpy())
    forward = Suffixes(data, anchors, suffix_lengths).sort(bucket_offsets)
    backward = Suffixes(data[::-1], len(data) - anchors, prefix_lengths).sort(
        bucket_offsets
    )

    # Row d + 1 is for the windows that start d bytes before their anchor. The first and last rows stay empty.
    is_repeated = np.zeros((prefix_lengths.max(initial=0) + 3, len(pieces)), bool)
    for distance in range(len(is_repeated) - 2):
        candidates = np.flatnonzero(
            (prefix_lengths >= distance) & (suffix_lengths >= length - distance)
        )
        window_ids = (
            forward.classes(length - distance)[candidates] << 32
            | backward.classes(distance)[candidates]
        )
        is_repeated[distance + 1, candidates] = True
        is_repeated[
            distance + 1, candidates[np.unique(window_ids, return_index=True)[1]]
        ] = False
    piece_idx, edges = np.nonzero((is_repeated[1:] != is_repeated[:-1]).T)
    piece_idx = piece_idx[::2]
    min_distance = edges[::2]
    max_distance = edges[1::2] - 1
    anchor = (pieces["start"].to_numpy() + prefix_lengths)[piece_idx]
    return _to_resolved_pieces(
        pieces["doc_id"].to_numpy()[piece_idx],
        anchor - max_distance,
        anchor - min_distance + length,
    )


def _find_repeated_anchors(corpus: Corpus, sieve: Sieve, length: int) -> DataFrame:
    """Return (doc_id, plain, hot): each original document's anchor keys that occur more than once in the corpus."""

    def fingerprint(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for segments in _iter_segments(
                *arrays.to_ragged_bytes(batch["text"]), length
            ):
                # Periodic text repeats the same anchor many times; two per run are enough to detect a duplicate.
                runs = arrays.run_offsets(segments.key + segments.row.view(np.uint64))
                first_two = segments.take(arrays.ranges(0, np.diff(runs)) < 2)
                yield first_two.key, batch["doc_id"].to_numpy()[first_two.row]

    def deduplicate_entries(entries: DuplicateKeyEntries) -> pa.Table:
        return (
            pa.table(entries._asdict())
            .group_by(list(entries._fields), use_threads=False)
            .aggregate([])
        )

    duplicate_keys = sieve.shared(
        corpus.originals(),
        fingerprint,
        deduplicate_entries,
        "key long, doc_id long, hot boolean",
    )
    plain, hot = (
        collect_list(when(col("hot") == is_hot, col("key"))) for is_hot in (False, True)
    )
    return materialise(
        duplicate_keys.groupBy("doc_id").agg(plain.alias("plain"), hot.alias("hot")),
        "anchors",
    )


def _find_repeats_by_text(corpus: Corpus, length: int) -> DataFrame:
    """Return (digest, original_id, repeats) per distinct text, with the spans of its repeated windows or null."""
    sieve = Sieve.sized_for(
        corpus.rows.sparkSession, 4 * corpus.distinct_bytes() / length
    )

    def extract_and_deduplicate(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for pieces in _extract_pieces(batch, sieve, length):
                buffer.append(pieces)
                if sum(map(len, buffer)) >= _PIECES_PER_BATCH:
                    yield from _deduplicate_pieces(buffer)
                    buffer = []
        if buffer:
            yield from _deduplicate_pieces(buffer)

    def find_partition_repeats(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            pieces, duplicates = _deduplicate_pieces([*pending, batch])
            last_key_start = np.searchsorted(
                pieces["key"].to_numpy(), batch["key"][-1].as_py()
            )
            pending = [pieces[last_key_start:]]
            yield from (
                duplicates,
                _find_repeated_windows(pieces[:last_key_start], length),
            )
        for pieces in pending:
            yield _find_repeated_windows(pieces, length)

    repeats = (
        corpus.originals(_find_repeated_anchors(corpus, sieve, length))
        .mapInArrow(extract_and_deduplicate, _PIECE_SCHEMA)
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(find_partition_repeats, _PIECE_SCHEMA)
        .groupBy(col("doc_id").alias("original_id"))
        .agg(collect_list(struct("start", "end")).alias("repeats"))
    )
    return corpus.texts.drop("n_bytes").join(repeats, "original_id", "left")


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.split_batches(batches):
        data, bounds = arrays.to_ragged_bytes(chunk["text"])
        row = arrays.lengths_to_row_indices(
            chunk["repeats"].value_lengths().fill_null(0).to_numpy()
        )
        row, start, end = _merge_spans(
            row, *(field.to_numpy() for field in chunk["repeats"].flatten().flatten())
        )
        edges = (np.stack([start, end], axis=1) + bounds[row, None]).reshape(-1)
        keep_mask = np.repeat(
            np.arange(len(edges) + 1) % 2 == 0,
            np.diff(edges, prepend=0, append=len(data)),
        )
        span_bounds = np.searchsorted(row, np.arange(len(chunk) + 1))
        removed_before = arrays.lengths_to_offsets(end - start)[span_bounds]
        spans = pa.StructArray.from_arrays([start, end], ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": np.diff(bounds),
                "removed": pa.ListArray.from_arrays(
                    span_bounds.astype(np.int32), spans
                ),
                "kept": arrays.to_binary_column(
                    data[keep_mask], bounds - removed_before
                ),
            }
        )


def remove_repeated_substrings(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``length`` bytes that also occurs earlier.

    Earlier means in a document with a smaller doc_id, or at a lower offset in the same one. Substrings may
    overlap, never cross documents, and are matched against the original input. Each input row produces
    (doc_id, n_bytes, removed, kept): ``removed`` lists the maximal removed spans as (start, end) byte
    offsets, and ``kept`` is binary, because a span may end inside a character.

    Null text is treated as empty, and text shorter than ``length`` is unchanged. Duplicate rows count as one
    document and get the same result. A row with a null doc_id is unchanged and causes no removal. An additional
    text with the same doc_id (see ``Corpus``) is removed only if it exactly duplicates an earlier document.
    Other columns are ignored, and empty input gives an empty result.
    """
    if length < NARROW_WINDOWS:
        raise ValueError(f"Repeats must be at least {NARROW_WINDOWS} bytes long")
    repeats_by_text = materialise_result(
        docs.sparkSession,
        lambda: _find_repeats_by_text(Corpus(docs), length),
        "repeats",
    )
    n_bytes = octet_length("text").cast("long")
    full_span = array(struct(lit(0).cast("long").alias("start"), n_bytes.alias("end")))
    is_duplicate = (col("doc_id") > col("original_id")) & (n_bytes >= length)
    repeats = when(is_duplicate, full_span).when(
        col("doc_id") == col("original_id"), col("repeats")
    )
    return (
        with_digests(docs)
        .join(repeats_by_text, "digest", "left")
        .select("doc_id", "text", repeats.alias("repeats"))
        .mapInArrow(
            _remove_spans,
            "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
        )
    )
