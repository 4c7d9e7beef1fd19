"""Document hashing, exact deduplication and bounded sampling."""

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    collect_list,
    count,
    create_map,
    first,
    lit,
    octet_length,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tillroll.llm.expressions import digest, text_or_empty
from tillroll.workspace import materialise

# Size limit for broadcasting a result table, and an upper bound on the size of a row excluding its array column.
MAX_BROADCAST_BYTES = 32 << 20
_ROW_BYTES = 128


def with_row_struct(docs: DataFrame) -> DataFrame:
    """Return (doc_id, text, row), nesting all input columns in ``row`` to avoid collisions with internal columns."""
    doc_id = col("doc_id").cast("long")
    text = col("text").cast("string")
    return docs.select(
        doc_id.alias("doc_id"), text.alias("text"), struct("*").alias("row")
    )


def with_digests(docs: DataFrame) -> DataFrame:
    """Return (doc_id, text, digest) for every row, replacing null text with an empty string."""
    return with_row_struct(docs).select(
        "doc_id", text_or_empty().alias("text"), digest().alias("digest")
    )


class Corpus:
    """The deduplicated texts of a (doc_id, text) DataFrame, used by operators that compare documents.

    A text's *original* is the document with the lowest doc_id. Null text is treated as empty. Rows with a null
    doc_id are never originals. If several texts share a doc_id, only the one with the lowest digest is eligible.

    ``rows`` holds (doc_id, text, digest) for every input row; ``texts`` holds (digest, original_id, n_bytes).
    """

    def __init__(self, docs: DataFrame):
        self.rows = with_digests(docs)
        one_text_per_id = (
            self.rows.filter("doc_id IS NOT NULL")
            .groupBy("doc_id")
            .agg(
                F.min(struct("digest", octet_length("text").alias("n_bytes"))).alias(
                    "text"
                )
            )
        )
        texts = one_text_per_id.groupBy("text.digest", "text.n_bytes").agg(
            F.min("doc_id").alias("original_id")
        )
        self.texts = materialise(texts, "texts")

    def distinct_bytes(self) -> int:
        """Return the total size of the distinct texts in bytes."""
        return self.texts.agg(F.sum("n_bytes")).first()[0] or 0

    def originals(self, subset: DataFrame | None = None) -> DataFrame:
        """Return (doc_id, text) for each original, inner joined to ``subset`` on doc_id if given.

        Duplicates are aggregated before the shuffle, so heavily duplicated texts don't cause skew. Rows
        are sorted within partitions so that a retried task sees them in the same order.
        """
        original_ids = self.texts.select("digest", col("original_id").alias("doc_id"))
        original_ids = (
            original_ids if subset is None else original_ids.join(subset, "doc_id")
        )
        distinct_texts = self.rows.groupBy("digest").agg(first("text").alias("text"))
        return (
            distinct_texts.join(original_ids, "digest")
            .sortWithinPartitions("digest")
            .drop("digest")
        )


def broadcast_if_small(df: DataFrame, array_col: str, item_bytes: int) -> DataFrame:
    """Broadcast a materialised DataFrame if its size, estimated from ``array_col``, fits. This avoids shuffling text."""
    (estimated_bytes,) = df.agg(
        F.sum(_ROW_BYTES + item_bytes * size(array_col).cast("long"))
    ).first()
    return broadcast(df) if (estimated_bytes or 0) <= MAX_BROADCAST_BYTES else df


def _build_class_lookup(df: DataFrame, agg_expr: Column) -> Column:
    """Eagerly aggregate ``df`` by ``_class`` and return a literal map lookup on that column."""
    pairs = df.groupBy("_class").agg(agg_expr).collect()
    return create_map(*map(lit, chain(*pairs))).cast("map<string, double>")[
        col("_class")
    ]


def bounded_sample(
    df: DataFrame, key_col: str, max_rows: int, per: str | None = None
) -> DataFrame:
    """Sample up to ``max_rows`` rows with distinct ``key_col`` values, overall or for each class in column ``per``.

    The ``per`` column must be non-null and have low cardinality. Rows with the smallest key hashes are
    selected, so the sample is independent of row order and partitioning.
    """
    hash_fraction = shiftrightunsigned(xxhash64(key_col), 11) / float(1 << 53)
    hashed = df.withColumns(
        {"_class": col(per).cast("string") if per else lit(""), "_draw": hash_fraction}
    )
    candidates = hashed.filter(
        col("_draw") * _build_class_lookup(hashed, count("*")) <= 2 * max_rows + 20
    )
    candidates = materialise(candidates.dropDuplicates(["_class", "_draw"]), "sample")
    cutoff = array_max(F.slice(sort_array(collect_list("_draw")), 1, max_rows))
    return candidates.filter(
        col("_draw") <= _build_class_lookup(candidates, cutoff)
    ).drop("_class", "_draw")
