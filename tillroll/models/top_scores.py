"""Exact top-N maximum inner product search over customer and item vectors, without scoring every pair.

A dot product is bounded by the product of the two L2 norms (Cauchy-Schwarz). Items are therefore scanned in
descending norm order, and a customer's search stops once no remaining item can enter their top N.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    desc,
    expr,
    inline,
    pmod,
    when,
    xxhash64,
)

from tillroll.operators.frames import top_per_group
from tillroll.operators.ordered import ordinal_rank
from tillroll.workspace import materialise

# Pickle this module's functions by value, so the library needn't be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of items scored per matrix multiplication.
_BLOCK_SIZE = 256

# Pads the upper bound on a score to cover floating-point rounding error.
_TOLERANCE_FACTOR = 1 + 1e-6

_L2_NORM_SQL = "sqrt(aggregate(vector, 0d, (total, x) -> total + double(x) * x))"


def _to_matrix(table: pa.Table) -> np.ndarray:
    return (
        pc.list_flatten(table["vector"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )


def _top_n_in_block(users: pa.Table, items: pa.Table, n: int) -> pa.Table:
    """Return up to ``n`` top unpurchased items per customer scoring at least ``floor``, breaking ties by stock code."""
    items = items.sort_by([("length", "descending")])
    user_factors = _to_matrix(users)
    item_factors = _to_matrix(items)
    item_ids = items["rank"].combine_chunks()
    user_norms = users["length"].to_numpy() * _TOLERANCE_FACTOR
    item_norms = items["length"].to_numpy()
    tiebreak = pc.rank(items["stock_code"].combine_chunks()).to_numpy()
    purchased = users["owned"].combine_chunks()
    purchased_idx = (
        pc.index_in(purchased.flatten(), item_ids.cast(purchased.type.value_type))
        .fill_null(-1)
        .to_numpy()
    )
    purchase_order = np.argsort(purchased_idx)
    purchased_idx = purchased_idx[purchase_order]
    buyer_idx = pc.list_parent_indices(purchased).to_numpy()[purchase_order]
    thresholds = users["floor"].to_numpy().astype(np.float32)
    top_scores = np.full((len(users), n), -np.inf, np.float32)
    top_idx = np.zeros((len(users), n), np.int64)

    for start in range(0, len(items), _BLOCK_SIZE):
        is_active = user_norms * item_norms[start] >= thresholds
        if not len(active := np.flatnonzero(is_active)):
            break
        scores = (
            user_factors[active] @ item_factors[start : start + _BLOCK_SIZE].T
        ).astype(np.float32)
        block_purchases = np.arange(
            *np.searchsorted(purchased_idx, [start, start + _BLOCK_SIZE])
        )
        block_purchases = block_purchases[is_active[buyer_idx[block_purchases]]]
        scores[
            np.searchsorted(active, buyer_idx[block_purchases]),
            purchased_idx[block_purchases] - start,
        ] = -np.inf
        has_candidates = scores.max(axis=1) >= thresholds[active]
        active = active[has_candidates]
        scores = scores[has_candidates]
        if start == 0 and scores.shape[1] > n:
            thresholds[active] = np.maximum(
                thresholds[active], np.partition(scores, -n, axis=1)[:, -n]
            )
        rows, columns = np.nonzero(scores >= thresholds[active, None])
        candidate_scores = np.concatenate(
            [top_scores[active].ravel(), scores[rows, columns]]
        )
        candidate_idx = np.concatenate([top_idx[active].ravel(), start + columns])
        candidate_rows = np.concatenate([np.repeat(np.arange(len(active)), n), rows])
        order = np.lexsort((tiebreak[candidate_idx], -candidate_scores, candidate_rows))
        selected = order[
            np.searchsorted(candidate_rows[order], np.arange(len(active)))[:, None]
            + np.arange(n)
        ]
        top_scores[active], top_idx[active] = (
            candidate_scores[selected],
            candidate_idx[selected],
        )
        thresholds[active] = np.maximum(thresholds[active], top_scores[active, -1])

    valid_idx = np.nonzero(top_scores > -np.inf)
    stock_codes = items["stock_code"].take(top_idx[valid_idx])
    return pa.table(
        {
            "number": users["number"].take(valid_idx[0]),
            "stock_code": stock_codes,
            "score": top_scores[valid_idx],
        }
    )


def _search(visits: DataFrame, shelves: DataFrame, n: int, tile_size: int) -> DataFrame:
    """Return the top ``n`` (number, stock_code, score) rows per customer and item shard, replicating shards per batch."""
    batch_counts = materialise(
        visits.groupBy("shelf").agg(ceil(count("*") / tile_size).alias("tiles")),
        "tiles",
    )
    num_partitions = batch_counts.agg(F.sum("tiles")).first()[0] or 1
    customers = visits.join(broadcast(batch_counts), "shelf").withColumn(
        "tile", pmod(xxhash64("number"), "tiles")
    )
    batch_keys = batch_counts.selectExpr(
        "shelf", "explode(sequence(0L, tiles - 1)) AS tile"
    )
    left, right = (
        df.toDF(*df.columns)
        .repartition(num_partitions, "shelf", "tile")
        .groupBy("shelf", "tile")
        for df in (
            customers.drop("tiles"),
            shelves.join(broadcast(batch_keys), "shelf"),
        )
    )
    schema = "number int, stock_code string, score float"
    return left.cogroup(right).applyInArrow(
        lambda users, items: _top_n_in_block(users, items, n), schema
    )


def top_unpurchased_codes(
    customers: DataFrame,
    items: DataFrame,
    n: int,
    shelf_size: int = 16_384,
    tile_size: int = 8192,
) -> DataFrame:
    """Return each customer's top ``n`` unpurchased items as (number, stock_code, score, position).

    ``customers`` has columns number, vector and owned (the ranks of purchased items); ``items`` has rank,
    stock_code and vector. Ties are broken by stock code.

    Items are sorted by descending norm and split into shards of ``shelf_size``. All customers are scored against
    the first shard, then only against shards that could still contain one of their top items. A task holds one
    item shard and one batch of roughly ``tile_size`` customers at a time.
    """
    customers = materialise(
        customers.withColumn("length", expr(_L2_NORM_SQL)), "tastes"
    )
    items = ordinal_rank(
        items.withColumn("length", expr(_L2_NORM_SQL)),
        [desc("length"), "rank"],
        "place",
    )
    item_shards = materialise(
        items.withColumn("shelf", expr(f"(place - 1) div {shelf_size}")).drop("place"),
        "shelves",
    )
    initial_queries = customers.selectExpr("*", "0L AS shelf", "float('-inf') AS floor")
    candidates = materialise(
        _search(initial_queries, item_shards, n, tile_size), "first_shelf"
    )
    remaining_shards = (
        item_shards.filter("shelf > 0")
        .groupBy("shelf")
        .agg(F.max("length").alias("longest"))
        .collect()
    )
    if remaining_shards:
        threshold = when(count("*") == n, F.min("score")).alias("floor")
        shard_bounds = array(
            *(
                expr(f"struct({shard_id}L AS shelf, {max_norm!r}d AS longest)")
                for shard_id, max_norm in remaining_shards
            )
        )
        remaining_queries = (
            customers.join(
                candidates.groupBy("number").agg(threshold), "number", "left"
            )
            .select(
                *customers.columns,
                expr("coalesce(floor, float('-inf')) AS floor"),
                inline(shard_bounds),
            )
            .filter(col("length") * _TOLERANCE_FACTOR * col("longest") >= col("floor"))
        )
        candidates = candidates.union(
            _search(materialise(remaining_queries, "visits"), item_shards, n, tile_size)
        )
    return top_per_group(candidates, ["number"], [desc("score"), "stock_code"], n)
