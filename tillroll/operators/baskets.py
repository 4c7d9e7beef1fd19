"""Market basket analysis. A basket is the set of merchandise stock codes on one invoice.

Codes whose line count is below the minimum support count cannot be frequent and are pruned first.
With a minimum support of s, at most (lines per basket) / s codes remain, regardless of sales
volume. This also bounds the size of each pruned basket.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    collect_set,
    explode,
    posexplode,
    row_number,
    size,
    sort_array,
)

from tillroll.operators.cleaning import merchandise
from tillroll.operators.frames import union_by_name, with_group_summary
from tillroll.operators.graphs import weighted_pagerank
from tillroll.workspace import materialise

# Number of basket entries a task buffers in memory before counting them.
ENTRIES_PER_CHUNK = 8_000_000

# Number of sparse count rows per Arrow batch returned to Spark.
ROWS_PER_BATCH = 256


class Baskets(NamedTuple):
    """The ``total`` baskets, pruned to the ``width`` codes that could reach the minimum support count ``threshold``.

    ``codes`` maps each stock_code to item, a zero-based index in stock code order. ``contents``
    holds the sorted item indices of each non-empty basket.
    """

    total: int
    threshold: int
    width: int
    codes: DataFrame
    contents: DataFrame


def frequent_baskets(
    sales: DataFrame, charge_codes: DataFrame, min_baskets: int, min_support: float
) -> Baskets:
    """Build pruned baskets. An invoice's lines are usually co-located, so they are combined before the shuffle."""
    lines = merchandise(sales.filter("invoice_no IS NOT NULL"), charge_codes).select(
        "invoice_no", "stock_code"
    )
    lines = materialise(lines, "basket_lines")
    num_baskets = lines.select("invoice_no").distinct().count()
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * num_baskets))
    item_index = (row_number().over(Window.orderBy("stock_code")) - 1).alias("item")
    codes = (
        lines.groupBy("stock_code")
        .count()
        .filter(col("count") >= min_count)
        .select("stock_code", item_index)
    )
    codes = materialise(codes, "codes")
    contents = (
        lines.join(codes, "stock_code")
        .groupBy("invoice_no")
        .agg(collect_set("item").alias("items"))
    )
    contents = materialise(
        contents.select(sort_array("items").alias("items")), "baskets"
    )
    return Baskets(num_baskets, min_count, codes.count(), codes, contents)


def count_cooccurrences(
    baskets: Baskets, entries_per_chunk: int = ENTRIES_PER_CHUNK
) -> DataFrame:
    """Return (item, partner, baskets) for each item pair that meets the support threshold, with item < partner.

    Computes the co-occurrence matrix X^T X of the basket-item matrix X, one row at a time. Each task
    pre-aggregates a chunk of baskets and emits one sparse row of counts per item. Pairs are expanded
    into rows only after the threshold is applied. Even an item that is in every basket shuffles just
    one row per chunk, which avoids skew.
    """
    num_items = baskets.width
    min_count = baskets.threshold

    def iter_sparse_rows(chunk: pa.ListArray) -> Iterator[dict]:
        items = chunk.flatten().to_numpy()
        sizes = chunk.value_lengths().to_numpy()
        basket_end = np.repeat(sizes.cumsum(), sizes)
        positions_by_item = np.split(
            np.argsort(items, kind="stable"), np.bincount(items).cumsum()[:-1]
        )
        for item, positions in enumerate(positions_by_item):
            # Gather the positions from just after each occurrence of the item to the end of its basket.
            suffix_lengths = basket_end[positions] - positions - 1
            suffix_positions = np.repeat(
                basket_end[positions] - suffix_lengths.cumsum(), suffix_lengths
            ) + np.arange(suffix_lengths.sum())
            counts = np.bincount(items[suffix_positions]).astype(np.int32)
            partners = np.flatnonzero(counts).astype(np.int32)
            if len(partners):
                yield {
                    "item": item,
                    "partners": partners.tobytes(),
                    "counts": counts[partners].tobytes(),
                }

    def count_chunk(chunk: pa.ListArray) -> Iterator[pa.RecordBatch]:
        rows = iter_sparse_rows(chunk)
        while batch := list(islice(rows, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_entries = [], 0
        for batch in batches:
            buffer.append(batch["items"])
            num_entries += len(batch["items"].flatten())
            if num_entries >= entries_per_chunk:
                yield from count_chunk(pa.concat_arrays(buffer))
                buffer, num_entries = [], 0
        if num_entries:
            yield from count_chunk(pa.concat_arrays(buffer))

    def merge_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(num_items, np.int64)
        for batch in batches:
            for partners, counts in zip(
                batch["partners"].to_pylist(), batch["counts"].to_pylist()
            ):
                totals[np.frombuffer(partners, np.int32)] += np.frombuffer(
                    counts, np.int32
                )
        partners = np.flatnonzero(totals >= min_count).astype(np.int32)
        item = np.full_like(partners, key[0].as_py())
        yield pa.RecordBatch.from_pydict(
            {"item": item, "partner": partners, "baskets": totals[partners]}
        )

    partial_counts = baskets.contents.mapInArrow(
        count_partition, "item long, partners binary, counts binary"
    )
    return partial_counts.groupBy("item").applyInArrow(
        merge_counts, "item int, partner int, baskets long"
    )


def basket_pairs(
    sales: DataFrame,
    charge_codes: DataFrame,
    min_baskets: int = 5,
    min_support: float = 0.001,
) -> DataFrame:
    """Return frequent stock code pairs with exact support, confidence in both directions, and lift."""
    baskets = frequent_baskets(sales, charge_codes, min_baskets, min_support)
    item_counts = (
        baskets.contents.select(explode("items").alias("item")).groupBy("item").count()
    )
    code_counts = materialise(item_counts.join(baskets.codes, "item"), "code_counts")
    pair_count = col("baskets").cast("double")
    return (
        count_cooccurrences(baskets)
        .join(
            code_counts.selectExpr("item", "stock_code AS code_a", "count AS with_a"),
            "item",
        )
        .join(
            code_counts.selectExpr(
                "item AS partner", "stock_code AS code_b", "count AS with_b"
            ),
            "partner",
        )
        .select(
            "code_a",
            "code_b",
            "baskets",
            (pair_count / baskets.total).alias("support"),
            (pair_count / col("with_a")).alias("confidence_a_to_b"),
            (pair_count / col("with_b")).alias("confidence_b_to_a"),
            (
                pair_count
                * baskets.total
                / (col("with_a").cast("double") * col("with_b"))
            ).alias("lift"),
        )
    )


def anchor_products(sales: DataFrame, charge_codes: DataFrame) -> DataFrame:
    """Return each product's degree and PageRank in the ``basket_pairs`` graph, weighting edges by co-occurrence count."""
    edges = materialise(
        basket_pairs(sales, charge_codes).select("code_a", "code_b", "baskets"), "pairs"
    )
    return weighted_pagerank(edges).withColumnRenamed("node", "stock_code")


def _extend_prefixes(projected_baskets: DataFrame) -> DataFrame:
    """Append each tail item but the last to the prefix, one per output row; the items after it form the new tail."""
    return (
        projected_baskets.select(
            "prefix", "tail", "baskets", posexplode("tail").alias("place", "item")
        )
        .filter("place + 1 < size(tail)")
        .selectExpr(
            "array_append(prefix, item) AS prefix",
            "slice(tail, place + 2, size(tail)) AS tail",
            "baskets",
        )
    )


def frequent_itemsets(
    sales: DataFrame,
    charge_codes: DataFrame,
    min_baskets: int = 10,
    min_support: float = 0.005,
) -> DataFrame:
    """Return all frequent itemsets of two or more stock codes, with exact counts.

    Itemsets grow by one item per pass. Each basket is projected onto a prefix itemset, with a tail of
    only the later items that are frequent extensions of that prefix. Baskets with the same prefix and
    tail are aggregated into one weighted row, and no task has to hold all the baskets for an item.
    """
    baskets = frequent_baskets(sales, charge_codes, min_baskets, min_support)
    projected_baskets = _extend_prefixes(
        baskets.contents.selectExpr(
            "CAST(array() AS array<int>) prefix", "items tail", "1L baskets"
        )
    )
    itemset_levels = [
        materialise(
            count_cooccurrences(baskets).selectExpr(
                "array(item) prefix", "partner item", "baskets"
            ),
            "sets",
        )
    ]
    while not itemset_levels[-1].isEmpty():
        extensions = (
            itemset_levels[-1]
            .groupBy("prefix")
            .agg(collect_list("item").alias("extensions"))
        )
        pruned = with_group_summary(projected_baskets, extensions, ["prefix"])
        pruned = pruned.withColumn(
            "tail", sort_array(array_intersect("tail", "extensions"))
        )
        projected_baskets = materialise(
            _extend_prefixes(pruned)
            .groupBy("prefix", "tail")
            .agg(F.sum("baskets").alias("baskets")),
            "tails",
        )
        counts = projected_baskets.withColumn("item", explode("tail")).groupBy(
            "prefix", "item"
        )
        counts = counts.agg(F.sum("baskets").alias("baskets"))
        itemset_levels.append(
            materialise(counts.filter(col("baskets") >= baskets.threshold), "sets")
        )
    return (
        union_by_name(itemset_levels)
        .selectExpr("array_append(prefix, item) AS items", "baskets")
        .withColumn("item", explode("items"))
        .join(baskets.codes, "item")
        .groupBy("items", "baskets")
        .agg(sort_array(collect_list("stock_code")).alias("codes"))
        .select("codes", size("codes").alias("set_size"), "baskets")
        .withColumn("support", col("baskets") / baskets.total)
    )
