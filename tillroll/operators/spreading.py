"""Repartitioning helpers that co-locate duplicate lines in partitions of bounded size.

Nearly every line is unique, so aggregating directly after a scan would hold an entire input split in memory,
which is gigabytes once decompressed. Lines are therefore repartitioned first, based on input file size, and then
aggregated without another shuffle. All duplicates of a line stream through one task and share one aggregation entry.
"""

import math

from pyspark.sql import DataFrame

from tillroll.schema import PURCHASE_KEYS

# Target on-disk bytes per task: about half a million lines in Parquet.
BYTES_PER_TASK = 4 << 20

# Shuffle writes are unbuffered up to this many partitions, so let partitions grow by this factor before adding more.
_UNBUFFERED_TASKS, _MAX_GROWTH = 200, 4

# Sources without size statistics report at least this value.
_UNKNOWN_SIZE_BYTES = 1 << 62


def _stored_bytes(df: DataFrame) -> int:
    """Return the total size of the source files of ``df``, based on Spark's file listing."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    ]
    sizes = (int(source.computeStats().sizeInBytes()) for source in sources)
    return sum(size for size in sizes if size < _UNKNOWN_SIZE_BYTES)


def _num_partitions_args(lines: DataFrame) -> list[int]:
    """Return the partition count as a leading argument, or [] to defer to Spark if the input size is small or unknown."""
    target_partitions = math.ceil(_stored_bytes(lines) / BYTES_PER_TASK)
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    return (
        [
            max(
                parallelism,
                min(target_partitions, _UNBUFFERED_TASKS),
                math.ceil(target_partitions / _MAX_GROWTH),
            )
        ]
        if target_partitions > 1
        else []
    )


def repartition_by_invoice(lines: DataFrame) -> DataFrame:
    """Hash-partition typed rows by invoice. Lines with the same invoice header stay adjacent and compress well."""
    return lines.repartition(
        *_num_partitions_args(lines), "invoice_no", "invoice_date", "customer_id"
    )


def repartition_by_purchase(lines: DataFrame) -> DataFrame:
    """Hash-partition lines by customer and stock code, a key that is nearly unique per line."""
    return lines.repartition(*_num_partitions_args(lines), *PURCHASE_KEYS)


def repartition_by_time(lines: DataFrame) -> DataFrame:
    """Range-partition typed rows by time, so they can also be written by date without another shuffle."""
    return lines.repartitionByRange(
        *_num_partitions_args(lines), "invoice_date", "invoice_no", "stock_code"
    )


def with_lookup_join_hint(lookup: DataFrame) -> DataFrame:
    """Hint that a materialised lookup table with one row per key should be the build side of a shuffled hash join.

    Above the broadcast threshold, Spark would use a sort-merge join, and one task would buffer all lines of a
    skewed key. With the hint, each task hashes its lookup partition and streams the lines. A hash table can't
    spill, so the hint is omitted when the partitions would be too large.
    """
    conf = lookup.sparkSession._jsparkSession.sessionState().conf()
    size_bytes = int(lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    max_bytes = conf.numShufflePartitions() * BYTES_PER_TASK * _MAX_GROWTH
    return (
        lookup.hint("shuffle_hash")
        if conf.autoBroadcastJoinThreshold() < size_bytes <= max_bytes
        else lookup
    )
