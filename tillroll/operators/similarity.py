"""Find customers with similar product sets using MinHash locality-sensitive hashing (LSH).

In each of a fixed number of passes, every product set is shuffled once, partitioned by its minimum hash.
Within each task, MinHash bands generate candidate pairs, which are verified by exact Jaccard similarity.
Neither bands nor candidates are shuffled. There are no false positives, and false negatives occur
with a small, configurable probability.
"""

import math
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from tillroll.functions.sets import set_digest
from tillroll.operators.cleaning import is_registered, merchandise
from tillroll.operators.spreading import repartition_by_purchase
from tillroll.workspace import materialise

# Pickle this module's functions by value so the library doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target number of customers per salted join key, within a group that has identical product sets.
TILE_SIZE = 500

# LSH buckets are grouped into cells of about this many product sets. Cells over ten times this size are split.
CELL_SIZE = 5000

# Probability that a pair at the threshold becomes a candidate, given that it shares a bucket in a pass.
_BAND_RECALL = 0.85

# Approximate number of candidate pairs, or product codes in those pairs, that a task processes at once.
_CHUNK = 1 << 20


def band_shape(
    customers: int, threshold: float, min_codes: int, false_negative_rate: float
) -> tuple[int, int, int]:
    """Return the passes, bands per pass and hashes per band needed to meet ``false_negative_rate`` at the threshold.

    Each band starts with the hash of its pass. Band length grows with the customer count to keep spurious candidates
    per customer stable. The number of passes, and so the shuffle bytes per customer, is independent of that count.
    """
    length = max(3, round(math.log(max(customers, 1), 14)))
    min_overlap = max(2, math.ceil(2 * min_codes * threshold / (1 + threshold)))
    collision_prob = threshold ** (length - 1) * (1 - min_overlap ** (1 - length))
    passes = math.ceil(
        math.log(false_negative_rate) / math.log1p(-threshold * _BAND_RECALL)
    )
    return (
        passes,
        math.ceil(math.log1p(-_BAND_RECALL) / math.log1p(-collision_prob)),
        length,
    )


def _assign_to_cells(
    product_sets: DataFrame, passes: int, cells: int, part_size: int = 5 * CELL_SIZE
) -> DataFrame:
    """Return one row per product set and pass, with its minimum-hash code (``pick``) and that code's cell.

    Skewed cells are split into parts and replicated to every pair of parts, so no candidate pair is lost
    and no task holds the whole cell.
    """
    pass_id = col("turn")
    part = col("part")
    other_part = col("other")
    min_hash_code = array_min(
        transform(
            "codes", lambda code: struct(xxhash64(pass_id, code), code.alias("code"))
        )
    )["code"]
    assignments = product_sets.select(
        "leader", "codes", explode(lit(list(range(passes)))).alias("turn")
    )
    assignments = assignments.withColumn(
        "pick", explode(array(min_hash_code))
    ).withColumn("cell", pmod("pick", lit(cells)))
    part_counts = assignments.groupBy("turn", "cell").agg(
        ceil(count("*") / part_size).alias("parts")
    )
    return (
        assignments.join(
            broadcast(materialise(part_counts.filter("parts > 2"), "crowded")),
            ["turn", "cell"],
            "left",
        )
        .fillna({"parts": 1})
        .withColumn("part", pmod(xxhash64("leader"), "parts"))
        .withColumn("other", explode(sequence(lit(0), col("parts") - 1)))
        .filter((part != other_part) | (col("parts") == 1))
        .withColumn(
            "meeting",
            least(part, other_part) * col("parts") + greatest(part, other_part),
        )
        .select("turn", "cell", "meeting", "leader", "pick", "codes")
    )


def _candidate_pairs(row_ids: np.ndarray, keys: np.ndarray) -> Iterator[np.ndarray]:
    """Yield all pairs of ascending ``row_ids`` with equal keys, packed as int64, at most ``len(row_ids)`` at a time."""
    packed = np.sort(
        keys >> np.uint64(24) << np.uint64(24) | row_ids.astype(np.uint64)
    ).view(np.int64)
    row_ids, keys = packed & 0xFFFFFF, packed >> 24
    positions = np.flatnonzero(keys[1:] == keys[:-1])
    offset = 1
    while len(positions):
        yield row_ids[positions] << 32 | row_ids[positions + offset]
        offset += 1
        positions = positions[positions + offset < len(keys)]
        positions = positions[keys[positions] == keys[positions + offset]]


def _deduplicated_chunks(batches: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Buffer batches into chunks and deduplicate within each chunk."""
    buffer, buffer_size = [], 0
    for batch in batches:
        buffer.append(batch)
        buffer_size += len(batch)
        if buffer_size >= _CHUNK:
            yield np.unique(np.concatenate(buffer))
            buffer, buffer_size = [], 0
    if buffer:
        yield np.unique(np.concatenate(buffer))


def _find_similar_pairs(
    assignments: DataFrame, bands: int, length: int, threshold: float
) -> DataFrame:
    """Return (leader_a, leader_b, shared_codes, similarity) for sets that collide in a band and meet the threshold.

    A band is skipped for a set if all its hashes select the same code, so a product that every customer buys
    cannot generate candidates on its own.
    """

    def search_cell(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        cell = pa.Table.from_batches(list(batches))
        product_sets = cell["codes"].combine_chunks()
        set_ids = cell["leader"].to_numpy()
        min_hash_codes = cell["pick"].to_numpy().view(np.uint64)
        sizes = product_sets.value_lengths().to_numpy().astype(np.int64)
        codes = product_sets.flatten().to_numpy().view(np.uint64)
        offsets = np.cumsum(sizes) - sizes
        code_ids = product_sets.flatten().dictionary_encode().indices.to_numpy()
        row_code_keys = np.sort(
            np.repeat(np.arange(len(sizes)), sizes) << 32 | code_ids
        )

        def generate_candidates() -> Iterator[np.ndarray]:
            # Multiplying by an odd number permutes the 64-bit codes.
            multipliers = np.random.default_rng(key[0].as_py()).integers(
                0, 2**64, (bands, length - 1), dtype=np.uint64
            )
            for band in multipliers | np.uint64(1):
                min_hashes = np.array(
                    [
                        np.minimum.reduceat(multiplier * codes, offsets)
                        for multiplier in band
                    ]
                )
                eligible_rows = np.flatnonzero(
                    (min_hashes != band[:, None] * min_hash_codes).any(axis=0)
                )
                yield from _candidate_pairs(
                    eligible_rows,
                    (min_hash_codes + min_hashes.sum(axis=0))[eligible_rows],
                )

        def verify_pairs(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
            pair_offsets = np.cumsum(sizes[a]) - sizes[a]
            keys_a = row_code_keys[
                np.arange(sizes[a].sum())
                + np.repeat(offsets[a] - pair_offsets, sizes[a])
            ]
            probe_keys = keys_a + np.repeat((b - a) << 32, sizes[a])
            is_shared = (
                row_code_keys.take(
                    np.searchsorted(row_code_keys, probe_keys), mode="clip"
                )
                == probe_keys
            )
            overlap = np.add.reduceat(is_shared, pair_offsets, dtype=np.int64)
            similarity = overlap / (sizes[a] + sizes[b] - overlap)
            id_cols = {
                "leader_a": np.minimum(set_ids[a], set_ids[b]),
                "leader_b": np.maximum(set_ids[a], set_ids[b]),
            }
            scored = pa.record_batch(
                id_cols | {"shared_codes": overlap, "similarity": similarity}
            )
            return scored.filter(similarity >= threshold)

        for packed_pairs in _deduplicated_chunks(generate_candidates()):
            row_pairs = np.array([packed_pairs >> 32, packed_pairs & 0xFFFFFFFF])
            row_pairs = row_pairs[
                :,
                sizes[row_pairs].min(axis=0) / sizes[row_pairs].max(axis=0)
                >= threshold,
            ]
            split_points = (
                np.flatnonzero(np.diff(np.cumsum(sizes[row_pairs[0]]) // _CHUNK)) + 1
            )
            yield from (
                verify_pairs(*chunk)
                for chunk in np.split(row_pairs, split_points, axis=1)
                if chunk.size
            )

    schema = "leader_a long, leader_b long, shared_codes long, similarity double"
    return (
        assignments.groupBy("turn", "cell", "meeting")
        .applyInArrow(search_cell, schema)
        .distinct()
    )


def _salted_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Join on ``key``, salting keys with many ``members`` on the right to spread them across tasks."""
    num_salts = ceil(col("members") / TILE_SIZE)
    replicated_left = left.withColumn(
        "tile", explode(sequence(lit(0), num_salts - 1))
    ).drop("members")
    salted_right = right.withColumn(
        "tile", pmod(xxhash64("customer_b"), num_salts)
    ).drop("members")
    return replicated_left.join(salted_right, [key, "tile"])


def similar_customers(
    sales: DataFrame,
    charge_codes: DataFrame,
    threshold: float = 0.4,
    min_codes: int = 5,
    false_negative_rate: float = 0.02,
) -> DataFrame:
    """Find registered customer pairs whose merchandise code sets have a Jaccard similarity of at least ``threshold``.

    Identical product sets are deduplicated and given a surrogate key (``leader``) before the
    search. Customers are joined back only to the resulting pairs.
    """
    purchases = repartition_by_purchase(
        merchandise(sales.filter(is_registered()), charge_codes).select(
            "customer_id", "stock_code"
        )
    )
    hashed_codes = collect_list(xxhash64("stock_code")).alias("codes")
    customer_sets = (
        purchases.distinct()
        .groupBy("customer_id")
        .agg(set_digest("stock_code").alias("content"), hashed_codes)
    )
    customer_sets = materialise(
        customer_sets.filter(col("content.size") >= min_codes), "contents"
    )
    distinct_sets = customer_sets.groupBy("content").agg(
        first("codes").alias("codes"), count("*").alias("members")
    )
    distinct_sets = materialise(
        distinct_sets.withColumn("leader", monotonically_increasing_id()), "twins"
    )

    num_sets = distinct_sets.count()
    parallelism = sales.sparkSession.sparkContext.defaultParallelism
    passes, bands, length = band_shape(
        num_sets, threshold, min_codes, false_negative_rate
    )
    cells = num_sets // CELL_SIZE + 1
    assignments = _assign_to_cells(distinct_sets, passes, cells).repartition(
        max(parallelism, cells), "turn", "cell", "meeting"
    )
    similar_pairs = _find_similar_pairs(assignments, bands, length, threshold)
    similar_pairs = similar_pairs.join(
        distinct_sets.selectExpr("leader AS leader_b", "members"), "leader_b"
    )
    identical_pairs = distinct_sets.filter("members > 1").selectExpr(
        "leader AS leader_a",
        "leader AS leader_b",
        "members",
        "content.size AS shared_codes",
        "1d AS similarity",
    )
    set_pairs = similar_pairs.unionByName(identical_pairs)

    customer_set_ids = customer_sets.join(distinct_sets, "content")
    customer_pairs = _salted_join(
        set_pairs.join(
            customer_set_ids.selectExpr(
                "leader AS leader_a", "customer_id AS customer_a"
            ),
            "leader_a",
        ),
        customer_set_ids.selectExpr(
            "leader AS leader_b", "customer_id AS customer_b", "members"
        ),
        "leader_b",
    )
    return customer_pairs.filter(
        "leader_a <> leader_b OR customer_a < customer_b"
    ).select(
        least("customer_a", "customer_b").alias("customer_a"),
        greatest("customer_a", "customer_b").alias("customer_b"),
        "shared_codes",
        "similarity",
    )
