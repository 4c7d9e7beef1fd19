"""Ranks, running totals and exact quantiles over groups of any size.

A window function sorts each group in a single task, which does not scale to a global ranking or to a
skewed customer or product key. This module range-partitions rows into *blocks* on the group keys and
sort order together, so a large group spans many blocks. Windows run within each block, and their
results are combined with offsets computed from the aggregates of the preceding blocks.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    spark_partition_id,
    struct,
)

from tillroll.operators.frames import with_group_summary
from tillroll.workspace import materialise

SortOrder = Sequence[Column | str]


class RunningAggregate(NamedTuple):
    """An input expression, its aggregate function, and a function that merges two partial results."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column) -> RunningAggregate:
    """Define a running sum that is 0 until the first non-null value."""
    return RunningAggregate(
        value,
        F.sum,
        lambda block_sum, offset: coalesce(block_sum, lit(0))
        + coalesce(offset, lit(0)),
    )


def running_max(value: Column) -> RunningAggregate:
    """Define a running maximum that ignores nulls."""
    return RunningAggregate(value, F.max, greatest)


def _range_partition(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Range-partition ``df`` and add a block ID. Boundaries are sampled, so materialising keeps them stable."""
    return materialise(
        df.repartitionByRange(*keys, *order).withColumn("_block", spark_partition_id()),
        "blocks",
    )


def _block_offsets(
    blocks: DataFrame, keys: Sequence[str], aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    """For each block of a multi-block group, aggregate over the group's preceding blocks and over all its blocks.

    Only one group can cross each block boundary, so the result averages fewer than two rows per shuffle partition.
    """
    group_window = Window.partitionBy(*keys).orderBy("_block")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        blocks.groupBy(*keys, "_block")
        .agg(
            *(
                spec.aggregate(spec.value).alias(name)
                for name, spec in aggregates.items()
            )
        )
        .select(
            struct(*keys, "_block").alias("_part"),
            count("*").over(full_window).alias("_parts"),
            *(
                spec.aggregate(name).over(preceding_window).alias(f"_earlier_{name}")
                for name, spec in aggregates.items()
            ),
            *(
                spec.aggregate(name).over(full_window).alias(f"_whole_{name}")
                for name, spec in aggregates.items()
            ),
        )
        .filter("_parts > 1")
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    aggregates: Mapping[str, RunningAggregate],
    include_current: bool = True,
) -> DataFrame:
    """Add running aggregates, grouped by ``keys`` and sorted by ``order``.

    Each entry in ``aggregates`` adds ``<name>``, the aggregate through the current row (or the previous
    row if ``include_current`` is false), and ``<name>_overall``, the aggregate of the whole group. Null
    keys form their own group. ``order`` should be unique within a group, since ties can't be split across blocks.
    """
    blocks = _range_partition(df, keys, order)
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow if include_current else -1
    )
    full_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    new_columns = []
    for name, spec in aggregates.items():
        agg_expr = spec.aggregate(spec.value)
        new_columns.append(
            spec.combine(agg_expr.over(running_window), col(f"_earlier_{name}")).alias(
                name
            )
        )
        new_columns.append(
            coalesce(col(f"_whole_{name}"), agg_expr.over(full_window)).alias(
                f"{name}_overall"
            )
        )
    offsets = broadcast(_block_offsets(blocks, keys, aggregates))
    # Partition directly by block ID; hash partitioning would give some tasks several blocks and others none.
    repartitioned = blocks.repartitionById(max(len(blocks.inputFiles()), 1), "_block")
    return repartitioned.join(
        offsets, struct(*keys, "_block") == col("_part"), "left"
    ).select(*df.columns, *new_columns)


def ordinal_rank(
    df: DataFrame, order: SortOrder, name: str = "rank", keys: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number sorted by ``order``, either globally or within each group of ``keys``."""
    return with_running_aggregates(df, keys, order, {name: total(lit(1))}).drop(
        f"{name}_overall"
    )


def order_statistics(
    histogram: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    get_indices: Callable[[Column], Sequence[Column]],
) -> DataFrame:
    """Return the values of ``order`` at the given indices of each sorted group, one row per group and index.

    Each ``histogram`` row represents ``count`` values. ``get_indices(n)`` returns the 0-based indices
    to select from a group of ``n`` values. Only blocks that contain a requested index are sorted.
    """
    blocks = _range_partition(histogram, keys, order).withColumn(
        "_part", struct(*keys, "_block")
    )
    group_window = Window.partitionBy(*keys)
    block_start = F.sum("_size").over(group_window.orderBy("_block")) - col("_size")
    local_indices = array(
        *(
            index - block_start
            for index in get_indices(F.sum("_size").over(group_window))
        )
    )
    target_blocks = (
        blocks.groupBy(*keys, "_block")
        .agg(F.sum("count").alias("_size"))
        .select(
            struct(*keys, "_block").alias("_part"),
            "_size",
            local_indices.alias("_places"),
        )
        .filter("exists(_places, place -> place >= 0 AND place < _size)")
    )
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        with_group_summary(blocks, target_blocks, ["_part"])
        .withColumn("_through", F.sum("count").over(running_window))
        .withColumn("_place", explode("_places"))
        .filter("_place >= _through - count AND _place < _through")
        .select(*keys, *order)
    )


def quantile_index(n: Column, numerator: int, denominator: int) -> Column:
    """Return the 0-based index, rounded down, of the numerator/denominator quantile of ``n`` values."""
    return call_function("div", (n - 1) * numerator, lit(denominator))


def exact_median(
    df: DataFrame, keys: Sequence[str], value_column: str, name: str = "median"
) -> DataFrame:
    """Compute the exact median of ``value_column`` per group, averaging the two middle values for an even count."""
    histogram = df.groupBy(*keys, value_column).count()
    middle_values = order_statistics(
        histogram,
        keys,
        [value_column],
        lambda n: [quantile_index(n, 1, 2), quantile_index(n + 1, 1, 2)],
    )
    return middle_values.groupBy(*keys).agg(avg(value_column).alias(name))
