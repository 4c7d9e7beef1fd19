"""Pack documents into training sequences by concatenating their tokens and splitting at a fixed length.

The first pass tokenizes each range of doc_ids and stores every document's offset within its partition.
Prefix sums over the partition totals make those offsets global, and the second pass splits each
document at sequence boundaries. No tokens are shuffled, and only the last sequence can be short.
"""

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from tillroll.llm import arrays
from tillroll.llm.corpus import with_row_struct
from tillroll.llm.expressions import text_or_empty
from tillroll.llm.tokenizing import Encoder
from tillroll.workspace import materialise

ID_TYPE = np.dtype("<u4")

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def _tokenize_documents(
    docs: DataFrame, tokenizer_json: str, end_id: int, storage_dtype: np.dtype
) -> DataFrame:
    """Return (doc_id, part, before, doc_tokens, ids), where ``before`` is the token offset within the partition."""

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, token_count = Encoder(tokenizer_json), 0
        for batch in batches:
            for ids, offsets in encoder.encode(batch["text"]):
                rows = batch[: len(offsets) - 1]
                batch = batch[len(offsets) - 1 :]
                ids = np.insert(ids, offsets[1:], end_id).astype(storage_dtype)
                offsets = offsets + np.arange(len(offsets))
                position_cols = {
                    "doc_id": rows["doc_id"],
                    "part": rows["part"],
                    "before": token_count + offsets[:-1],
                }
                token_cols = {
                    "doc_tokens": np.diff(offsets),
                    "ids": arrays.to_binary_column(ids, offsets),
                }
                yield pa.record_batch(position_cols | token_cols)
                token_count += len(ids)

    # Identical rows are interchangeable, so break ties by input partition to reduce skew. It is stable across retries.
    sort_keys = ["doc_id", xxhash64("text"), "origin"]
    texts = with_row_struct(docs).select(
        "doc_id", text_or_empty().alias("text"), spark_partition_id().alias("origin")
    )
    partitioned = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("part", spark_partition_id())
    )
    schema = "doc_id long, part int, before long, doc_tokens long, ids binary"
    # Materialise so that both passes see the same partitions, even after an executor is lost.
    return materialise(partitioned.mapInArrow(tokenize, schema), "tokens")


def pack(
    docs: DataFrame, tokenizer_path: str, end_id: int, length: int = 2048
) -> DataFrame:
    """Concatenate documents in doc_id order, each followed by ``end_id``, and split every ``length`` tokens.

    Returns one boundary record for each piece of a document: doc_id, start (in the document),
    length, doc_tokens, sequence_id, offset (in the sequence), and ids as little-endian 32-bit integers.

    A null or empty text becomes the single token ``end_id``. Every row is packed, including duplicates; null
    doc_ids sort first, and ties are broken by a hash of the text. Other columns are ignored, and empty input
    gives an empty result. The tokenizer file is read on the driver, so executors don't need access to it.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    storage_dtype = np.min_scalar_type(
        max(*Tokenizer.from_str(tokenizer_json).get_vocab().values(), end_id)
    )
    tokens = _tokenize_documents(docs, tokenizer_json, end_id, storage_dtype)
    totals = dict(tokens.groupBy("part").sum("doc_tokens").collect())
    partition_offsets = arrays.lengths_to_offsets(
        [totals.get(part, 0) for part in range(max(totals, default=0))]
    )

    def split_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.split_batches(batches, "ids"):
            doc_lengths = chunk["doc_tokens"].to_numpy()
            doc_starts = (
                partition_offsets[chunk["part"].to_numpy()] + chunk["before"].to_numpy()
            )
            n_pieces = (
                (doc_starts + doc_lengths - 1) // length - doc_starts // length + 1
            )
            row_indices = arrays.lengths_to_row_indices(n_pieces)
            sequence_ids = arrays.ranges(doc_starts // length, n_pieces)
            piece_starts = np.maximum(doc_starts[row_indices], sequence_ids * length)
            piece_lengths = (
                np.minimum(
                    (doc_starts + doc_lengths)[row_indices], (sequence_ids + 1) * length
                )
                - piece_starts
            )
            ids = (
                arrays.to_ragged_bytes(chunk["ids"])[0]
                .view(storage_dtype)
                .astype(ID_TYPE)
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row_indices),
                    "start": piece_starts - doc_starts[row_indices],
                    "length": piece_lengths,
                    "doc_tokens": doc_lengths[row_indices],
                    "sequence_id": sequence_ids,
                    "offset": piece_starts % length,
                    "ids": arrays.to_binary_column(
                        ids, arrays.lengths_to_offsets(piece_lengths)
                    ),
                }
            )

    return tokens.mapInArrow(split_documents, _PIECE_SCHEMA)


def sequences(pieces: DataFrame, pad_id: int, length: int = 2048) -> DataFrame:
    """Assemble the pieces from ``pack`` into (sequence_id, n_tokens, boundaries, ids).

    A short sequence is padded to ``length``, unless its own length is a power of two.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    )
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    n_tokens = col("n_tokens")
    padded_length = (
        when(bit_count(n_tokens) == 1, n_tokens).otherwise(length).cast("int")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return grouped.select(
        "sequence_id",
        n_tokens,
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("boundaries"),
        rpad(
            ids,
            padded_length * ID_TYPE.itemsize,
            lit(np.array(pad_id, ID_TYPE).tobytes()),
        ).alias("ids"),
    )
