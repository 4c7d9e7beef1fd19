"""Parquet tables with idempotent appends: batches are numbered, so a replayed batch is never stored twice."""

import datetime
import heapq
import logging
import math
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    map_from_arrays,
    month,
    pmod,
    struct,
    when,
    xxhash64,
    year,
)
from pyspark.sql.types import StructType

from tillroll.functions.times import day_number, is_on_days
from tillroll.operators.frames import union_by_name
from tillroll.operators.membership import unseen
from tillroll.operators.spreading import BYTES_PER_TASK
from tillroll.sources import files
from tillroll.workspace import run_concurrently, intermediates, materialise, preferring

logger = logging.getLogger(__name__)

# Maximum number of slot ranges in a pushdown filter.
MAX_SLOT_RANGES = 32

TARGET_FILE_BYTES = 128 << 20

# Compaction interval in batches, and the number of extra files a partition may have before it is compacted.
COMPACT_EVERY = 8

# Batches with more rows than this are rebalanced by slot, so that no single task has to sort the whole batch.
LARGE_LOT_ROWS = 250_000

_CUSTOMER_BUCKETS, _SLOTS_PER_BUCKET = 16, 4096
_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def month_key(time: str = "invoice_date") -> Column:
    """Return the month as a yyyyMM integer (e.g. 202403), the partition key of invoice-line tables."""
    return (year(time) * 100 + month(time)).alias("invoice_month")


def _day_to_month_key(day: int) -> int:
    epoch_ordinal = datetime.date(1970, 1, 1).toordinal()
    max_ordinal = datetime.date.max.toordinal()
    date = datetime.date.fromordinal(min(max(epoch_ordinal + day, 1), max_ordinal))
    return date.year * 100 + date.month


def _customer_slot() -> Column:
    return pmod(xxhash64("customer_id"), _CUSTOMER_BUCKETS * _SLOTS_PER_BUCKET)


class PartitionLayout(NamedTuple):
    """Maps each row to a *slot*, a clustering key of bounded cardinality, and each range of slots to a partition.

    Files consist of runs sorted by slot, so readers can prune partitions and then skip unneeded slots using
    Parquet statistics.
    """

    slot: Callable[[], Column]
    partition_name: str
    partition: Callable[[], Column]
    partition_of_slot: Callable[[int], int]

    def slots_of(self, df: DataFrame) -> dict[int, int]:
        """Return the row count of each slot present in ``df``."""
        return dict(df.groupBy(self.slot().alias("slot")).count().collect())


BY_DAY = PartitionLayout(day_number, "invoice_month", month_key, _day_to_month_key)
BY_CUSTOMER = PartitionLayout(
    _customer_slot,
    "bucket",
    lambda: _customer_slot() / _SLOTS_PER_BUCKET,
    lambda slot: slot // _SLOTS_PER_BUCKET,
)
SINGLE_PARTITION = PartitionLayout(
    lambda: lit(0), "part", lambda: lit(0), lambda slot: 0
)


def collect_day_numbers(lines: DataFrame) -> set[int]:
    """Collect the distinct day numbers in ``lines``. The result size is bounded by the date range."""
    return set(BY_DAY.slots_of(lines))


def expand_days(days: Iterable[int], lookback: int, lookahead: int) -> set[int]:
    """Return ``days`` plus the ``lookback`` days before and ``lookahead`` days after each."""
    return {
        window_day
        for day in days
        for window_day in range(day - lookback, day + lookahead + 1)
    }


def _slot_range_filter(slots: Iterable[int]) -> Column:
    """Build a predicate for Parquet page skipping: a few ranges that cover ``slots`` and exclude the widest gaps."""
    slots = sorted(slots)
    gaps = sorted(
        heapq.nlargest(
            MAX_SLOT_RANGES - 1, pairwise(slots), key=lambda gap: gap[1] - gap[0]
        )
    )
    bounds = [
        *slots[:1],
        *(slot for gap in gaps if gap[1] - gap[0] > 1 for slot in gap),
        *slots[-1:],
    ]
    # Avoid BETWEEN: the optimizer takes a second to expand a long chain of them.
    ranges = [
        f"slot >= {first} AND slot <= {last}"
        for first, last in zip(bounds[::2], bounds[1::2])
    ]
    return expr(" OR ".join(ranges) or "false")


@contextmanager
def _preserve_input_partitioning(spark: SparkSession) -> Iterator[None]:
    """Let single-partition tasks write without sorting, and keep unioned DataFrames in separate tasks."""
    with (
        preferring(spark, "spark.sql.maxConcurrentOutputFileWriters", "4"),
        preferring(spark, "spark.sql.unionOutputPartitioning", "false"),
    ):
        yield


class BatchTable:
    """A partitioned table in which each batch adds a ``lot=<batch>`` subfolder to the partitions it writes to.

    Batches are numbered sequentially and committed through a marker file. Output from an interrupted write
    is ignored by readers and overwritten when the batch is retried. Compaction merges a partition's ``lot``
    subfolders into one, after applying ``fold`` to drop obsolete rows. A single writer is assumed, and
    DataFrames read before a compaction must be read again after it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        layout: PartitionLayout = SINGLE_PARTITION,
        fold: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.layout = layout
        self.fold = fold
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._staging = f"{path}/_staging/rows"

    def batches(self) -> range:
        """Return the range of committed batch IDs."""
        bounds = [
            map(int, marker.split("_")[-2:])
            for marker in files.glob_paths(self.spark, self.path, "_batches_*")
        ]
        return max(
            (range(first, last + 1) for first, last in bounds),
            key=len,
            default=range(0),
        )

    def batches_before(self, batch: int) -> range:
        """Return the committed batch IDs that precede ``batch``."""
        committed = self.batches()
        return range(committed.start, min(committed.stop, batch))

    def _folders(self, root: str) -> dict[int, str]:
        folders = files.glob_paths(self.spark, root, f"{self.layout.partition_name}=*")
        return {int(folder.rpartition("=")[2]): folder for folder in folders}

    def _staged(self) -> dict[int, str]:
        """Return fully staged partitions that still await promotion, e.g. after an interrupted run."""
        return (
            self._folders(self._staging)
            if files.exists(self.spark, f"{self._staging}/_SUCCESS")
            else {}
        )

    def _scan(self, root: str, folders: Collection[str]) -> DataFrame:
        schema = (
            StructType(list(self.schema)).add("batch", "long").add("slot", "integer")
        )
        reader = self.spark.read.schema(
            schema.add(self.layout.partition_name, "integer").add("lot", "long")
        )
        return (reader.option("basePath", root) if folders else reader).parquet(
            *folders
        )

    def _stored(
        self, batches: Sequence[int] | None, partitions: Collection[int] | None
    ) -> DataFrame:
        batches = self.batches() if batches is None else batches
        first, last = (batches[0], batches[-1]) if batches else (0, -1)
        folders = self._folders(self.path)
        staged = self._staged()
        selected = (
            folders.keys() if partitions is None else folders.keys() & set(partitions)
        )
        df = self._scan(
            self.path, [folders[partition] for partition in selected - staged.keys()]
        )
        df = (
            df.unionByName(self._scan(self._staging, staged.values())) if staged else df
        )
        df = df.filter(f"lot >= {first} AND batch >= {first} AND batch <= {last}")
        return (
            df
            if partitions is None
            else df.filter(col(self.layout.partition_name).isin(sorted(partitions)))
        )

    def read(
        self,
        batches: Sequence[int] | None = None,
        partitions: Collection[int] | None = None,
    ) -> DataFrame:
        """Read a contiguous range of batches (default: all committed) from the given partitions (default: all)."""
        return self._stored(batches, partitions).select(*self.schema.names)

    def read_with_batch(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read all committed batches like ``read``, including each row's batch ID."""
        return self._stored(None, partitions).select(*self.schema.names, "batch")

    def read_slots(
        self, slots: Collection[int], batches: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the given slots, including each row's batch ID. The result may contain some rows from other slots."""
        candidates = self._stored(
            batches, set(map(self.layout.partition_of_slot, slots))
        ).filter(_slot_range_filter(slots))
        return candidates.select(*self.schema.names, "batch")

    def read_days(
        self, days: Collection[int], batches: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the rows for the given day numbers. The table must be clustered by day."""
        return (
            self.read_slots(days, batches)
            .filter(is_on_days("invoice_date", days))
            .drop("batch")
        )

    def _placed(self, df: DataFrame, lot: Column) -> DataFrame:
        slot = self.layout.slot().cast("int")
        partition = self.layout.partition().cast("int")
        layout_columns = {
            "batch": col("batch").cast("long"),
            "slot": slot,
            self.layout.partition_name: partition,
            "lot": lot,
        }
        return df.select(
            *self.schema.names,
            *(column.alias(name) for name, column in layout_columns.items()),
        )

    def _writer(self, df: DataFrame, sort: bool = True) -> DataFrameWriter:
        partition_columns = [
            name for name in (self.layout.partition_name, "lot") if name in df.columns
        ]
        writer = (
            df.sortWithinPartitions(*partition_columns, "slot") if sort else df
        ).write.partitionBy(*partition_columns)
        return writer.mode("overwrite").option("partitionOverwriteMode", "static")

    def _add_lots(
        self, df: DataFrame, batch: Column, rebalance_by: str | None = "lot"
    ) -> None:
        output_df = self._placed(df.withColumn("batch", batch), batch)
        rebalanced = (
            output_df.hint("rebalance", self.layout.partition_name, rebalance_by)
            if rebalance_by
            else output_df
        )
        self._writer(rebalanced).option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )

    def _mark_finished(self, first: int, last: int) -> None:
        if committed := self.batches():
            marker_prefix = f"{self.path}/_batches_{committed[0]}"
            files.rename(
                self.spark,
                f"{marker_prefix}_{committed[-1]}",
                f"{marker_prefix}_{last}",
            )
        else:
            files.create_marker(self.spark, f"{self.path}/_batches_{first}_{last}")

    def write(
        self, df: DataFrame, batch: int, rebalance_by: str | None = "lot"
    ) -> DataFrame:
        """Write ``df`` as the given batch, unless it is already committed, and return the stored batch.

        Rows are first rebalanced by partition and ``rebalance_by`` ('lot' or 'slot'). Pass None to skip the shuffle.
        """
        committed = self.batches()
        if committed and batch < committed.start:
            raise ValueError(
                f"Batch {batch} comes too late: {self.path} already starts with batch {committed.start}"
            )
        if batch not in committed:
            if self._staged():
                # Materialise first: the input may depend on the files that are about to be overwritten.
                df = materialise(df, "batch")
                self._put_in_place()
            self._add_lots(df, lit(batch), rebalance_by)
            self._mark_finished(batch, batch)
            logger.info("Stored batch %d of %s", batch, self.path)
            if batch > 0 and batch % COMPACT_EVERY == 0:
                self.compact(spare_files=COMPACT_EVERY)
        return self.read([batch])

    def _put_in_place(self) -> None:
        """Promote staged partitions by overwriting the live ones. Readers use the staged data until this completes."""

        def overwrite_partition(partition: int, folder: str) -> None:
            df = self._scan(self._staging, [folder]).drop(self.layout.partition_name)
            file_count, _ = files.contents(self.spark, folder)
            writer = self._writer(df.coalesce(file_count), sort=False)
            writer.option(_SUCCESS_MARKER_SETTING, "false").parquet(
                f"{self.path}/{self.layout.partition_name}={partition}"
            )

        if staged := self._staged():
            with _preserve_input_partitioning(self.spark):
                run_concurrently(
                    self.spark,
                    *(partial(overwrite_partition, *entry) for entry in staged.items()),
                )
            files.rename(
                self.spark, f"{self._staging}/_SUCCESS", f"{self._staging}/_IN_PLACE"
            )

    def _replace(self, writer: DataFrameWriter) -> None:
        """Overwrite whole partitions with the output of ``writer``.

        The output is staged first so that an interruption cannot lose or duplicate rows.
        """
        writer.option(_SUCCESS_MARKER_SETTING, "true").parquet(self._staging)
        self._put_in_place()
        file_system, staging_path = files.resolve_hadoop_path(self.spark, self._staging)
        file_system.delete(staging_path, True)

    def _rewrite(
        self,
        df: DataFrame,
        partitions: Collection[int],
        target_bytes: int = TARGET_FILE_BYTES,
    ) -> None:
        """Overwrite whole partitions with ``df``."""
        folders = self._folders(self.path)
        partition_column = self.layout.partition_name
        file_counts = [
            math.ceil(files.contents(self.spark, folders[key])[1] / target_bytes)
            for key in partitions
        ]
        file_count = map_from_arrays(lit(list(partitions)), lit(file_counts))[
            col(partition_column)
        ]
        output_df = self._placed(df, lit(self.batches()[-1]))
        repartitioned = output_df.repartition(
            2 * sum(file_counts),
            partition_column,
            pmod(xxhash64(*self.schema.names), file_count),
        )
        self._replace(self._writer(repartitioned))

    def _concatenate(self, partition_bytes: dict[int, int], target_bytes: int) -> None:
        """Coalesce each given partition's files without a shuffle, sorting only partitions that fit in one task."""
        df = self._stored(None, partition_bytes).withColumn(
            "lot", lit(self.batches()[-1])
        )

        def coalesce_partition(partition: int, size: int) -> DataFrame:
            coalesced = df.filter(
                col(self.layout.partition_name) == partition
            ).coalesce(math.ceil(size / target_bytes))
            return (
                coalesced.sortWithinPartitions("slot")
                if size <= BYTES_PER_TASK
                else coalesced
            )

        with _preserve_input_partitioning(self.spark):
            self._replace(
                self._writer(
                    union_by_name(
                        coalesce_partition(*entry) for entry in partition_bytes.items()
                    ),
                    sort=False,
                )
            )

    def compact(
        self, target_bytes: int = TARGET_FILE_BYTES, spare_files: int = 0
    ) -> None:
        """Compact partitions whose file count exceeds twice what their size requires, plus ``1 + spare_files``."""
        self._put_in_place()
        stats = {
            key: files.contents(self.spark, folder)
            for key, folder in self._folders(self.path).items()
        }
        fragmented = [
            key
            for key, (count, size) in stats.items()
            if count > 1 + spare_files + 2 * size / target_bytes
        ]
        if fragmented and self.batches():
            if self.fold:
                self._rewrite(
                    self.fold(self.read_with_batch(fragmented)),
                    fragmented,
                    target_bytes,
                )
            else:
                self._concatenate(
                    {key: stats[key][1] for key in fragmented}, target_bytes
                )
            logger.info("Compacted %d partitions of %s", len(fragmented), self.path)


class DeduplicatedTable(BatchTable):
    """A batch table deduplicated on ``key`` across all batches, regardless of how late a duplicate arrives.

    If ``least`` names a column, it stores the minimum value received for each key, with nulls ordered first.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        layout: PartitionLayout = BY_DAY,
        key: Sequence[str] | None = None,
        least: str | None = None,
    ):
        super().__init__(spark, path, schema, layout)
        self.key = list(key or self.schema.names)
        self.least = least

    def _lower(self, incoming: DataFrame, slots: Collection[int]) -> None:
        """Rewrite partitions in which an existing key receives a lower ``least`` value.

        Parquet statistics usually rule out any such update.
        """
        value = col(self.least)
        key = struct(*self.key)
        (incoming_min,) = incoming.agg(F.min(struct(value))[self.least]).first()
        candidates = self.read_slots(slots).filter(
            value.isNotNull() if incoming_min is None else value > incoming_min
        )
        if candidates.isEmpty():
            return
        updates = incoming.select(key.alias("_key"), struct(value).alias("_offer"))
        is_lower = (key == col("_key")) & (col("_offer") < struct(value))
        affected_partitions = set(
            map(
                self.layout.partition_of_slot,
                self.layout.slots_of(candidates.join(updates, is_lower)),
            )
        )
        if affected_partitions:
            updated_value = when(col("_offer").isNull(), value).otherwise(
                col("_offer")[self.least]
            )
            joined = self.read_with_batch(affected_partitions).join(
                updates, is_lower, "left"
            )
            self._rewrite(
                joined.withColumn(self.least, updated_value), affected_partitions
            )

    def _new_among(self, incoming: DataFrame) -> tuple[DataFrame, int | None]:
        """Return the rows whose keys are not in any committed batch, and the number of rows looked up.

        Only the incoming rows' slots are searched. The count is None if no batch has been committed.
        """
        if not self.batches():
            return incoming, None
        df = materialise(incoming, "arriving")
        slot_counts = self.layout.slots_of(df)
        self._put_in_place()
        if self.least:
            self._lower(df, slot_counts)
        return unseen(
            df, self.read_slots(slot_counts), self.key, self.layout.slot(), slot_counts
        ), sum(slot_counts.values())

    def admit(
        self, incoming: DataFrame, batch: int | None = None, in_spans: bool = False
    ) -> DataFrame:
        """Insert the rows with new keys as ``batch`` (default: the next batch) and return them.

        ``incoming`` must already be deduplicated. Set ``in_spans`` if it is range-partitioned by slot, which
        avoids a shuffle for the first batch.
        """
        committed = self.batches()
        batch = committed.stop if batch is None else batch
        if batch in committed:
            return self.read([batch])
        with intermediates(self.spark):
            new_rows, incoming_count = self._new_among(incoming)
            if incoming_count is None:
                return self.write(new_rows, batch, None if in_spans else "lot")
            return self.write(
                new_rows, batch, "slot" if incoming_count > LARGE_LOT_ROWS else "lot"
            )

    def backfill(self, incoming: DataFrame) -> None:
        """Insert new rows as multiple batches in one job, using the ``step`` column as a zero-based batch offset.

        The batches are committed before the write, so a retry sees any rows already stored and doesn't duplicate them.
        """
        with intermediates(self.spark):
            new_rows = materialise(self._new_among(incoming)[0], "new")
            first_batch = self.batches().stop
            self._mark_finished(
                first_batch, first_batch + (new_rows.agg(F.max("step")).first()[0] or 0)
            )
            self._add_lots(new_rows, first_batch + col("step"))
