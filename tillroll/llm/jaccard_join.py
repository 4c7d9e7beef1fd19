"""An exact Jaccard self-join on word shingles, with candidates from PartEnum signatures.

Each document is represented by its set of distinct word shingles, after splitting on ASCII whitespace
and lowercasing A to Z. A text with too few words for a shingle uses all its words as a single shingle.
A null, empty or blank text has an empty set and matches nothing. Shingles are compared by 64-bit hashes.

1. Exact duplicates are excluded, and signatures that occur in only one text are filtered out.
2. Signatures shared by the same texts are merged into one *bucket*. Prefix filtering drops a text from
   its largest buckets, as long as every similar text is guaranteed to be in one of the remaining ones.
3. Each remaining text is compared with one *pivot*, the best-connected text in its buckets. Texts that
   match their pivot form a *closed* cluster (the ``family`` column) and need no pairwise comparison, so
   a large group of near duplicates costs one comparison per text. The others form an *open* cluster.
4. Each text probes the larger clusters that it shares a bucket with, and its own if that is open.
   Probe texts (``visiting``) are compared exactly with the target cluster (``host``) in bounded-size tiles.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from tillroll.llm import arrays
from tillroll.llm.corpus import Corpus, with_row_struct
from tillroll.llm.expressions import digest, places
from tillroll.llm.part_enum import PartEnum
from tillroll.llm.sieve import DuplicateKeyEntries, Sieve
from tillroll.operators.frames import with_group_summary
from tillroll.operators.graphs import connected_components
from tillroll.workspace import run_concurrently, materialise, materialise_result

# Approximate number of shingles per side of a tile, and the fixed overhead (in shingles) added per text.
TILE_SHINGLES = 1 << 17
TEXT_OVERHEAD = 1 << 10

# Approximate number of bytes of prose per signature.
_BYTES_PER_SIGNATURE = 5
_SHINGLES_PER_PRODUCT = 4096


def _compute_set_sizes(corpus: Corpus, scheme: PartEnum) -> DataFrame:
    """Return each row's shingle count and the minimum signature overlap for a match in its even and odd band."""

    def compute_sizes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.split_batches(batches):
            shingles, offsets = scheme.shingle_sets(chunk["text"])
            sets = scheme.partition(shingles, offsets)
            min_overlap = np.zeros((2, len(chunk)), np.int64)
            min_overlap[sets.band & 1, sets.row] = sets.needed
            sizes = {
                "n_shingles": np.diff(offsets),
                "needed_even": min_overlap[0],
                "needed_odd": min_overlap[1],
            }
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "digest": chunk["digest"], **sizes}
            )

    schema = (
        "doc_id long, digest binary, n_shingles long, needed_even long, needed_odd long"
    )
    return materialise(corpus.rows.mapInArrow(compute_sizes, schema), "set-sizes")


def _merge_signatures(shared: DuplicateKeyEntries) -> pa.Table:
    """Merge signatures into buckets keyed by a hash of their doc_ids, preserving the band's parity bit.

    A hot signature is used as its own bucket key.
    """
    offsets = arrays.run_offsets(shared.key)
    member_hashes = np.add.reduceat(arrays.mix64(shared.doc_id), offsets[:-1]).view(
        np.int64
    )
    bucket = np.where(
        shared.hot,
        shared.key,
        np.repeat(member_hashes, np.diff(offsets)) << 1 | shared.key & 1,
    )
    entries = pa.table({"bucket": bucket, "doc_id": shared.doc_id})
    counts = entries.group_by(["bucket", "doc_id"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    return counts.rename_columns({"count_all": "signatures"})


def _find_shared_buckets(corpus: Corpus, scheme: PartEnum) -> DataFrame:
    """Return (bucket, doc_id, signatures) for signatures that occur in more than one distinct text."""

    def compute_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for chunk in arrays.split_batches(batches):
            signatures, row_indices = scheme.signatures(
                scheme.partition(*scheme.shingle_sets(chunk["text"]))
            )
            yield signatures, chunk["doc_id"].to_numpy()[row_indices]

    sieve = Sieve.sized_for(
        corpus.rows.sparkSession, corpus.distinct_bytes() / _BYTES_PER_SIGNATURE
    )
    shared = sieve.shared(
        corpus.originals(),
        compute_signatures,
        _merge_signatures,
        "bucket long, doc_id long, signatures long",
    )
    return materialise(
        shared.groupBy("bucket", "doc_id").agg(F.sum("signatures").alias("signatures")),
        "buckets",
    )


def _select_rarest_buckets(buckets: DataFrame, sizes: DataFrame) -> DataFrame:
    """Return (bucket, doc_id, reach) without each text's largest buckets; ``reach`` counts its signature matches.

    The dropped buckets hold fewer signatures than the text shares with any similar text. All texts use
    the same bucket ordering, so both texts of a similar pair remain in their smallest common bucket.
    """
    bucket_sizes = buckets.groupBy("bucket").agg(count("*").alias("crowd"))
    # If a doc_id has several texts, the lowest required overlap is safe whichever of them is the original.
    min_overlaps = sizes.groupBy("doc_id").agg(
        array(F.min("needed_even"), F.min("needed_odd")).alias("needed")
    )
    band_bit = col("bucket").bitwiseAND(1).cast("int")
    largest_first_window = Window.partitionBy("doc_id", band_bit).orderBy(
        desc("crowd"), "bucket"
    )
    candidates = (
        with_group_summary(buckets, bucket_sizes, ["bucket"])
        .join(min_overlaps, "doc_id")
        .withColumn(
            "reach",
            F.sum(col("signatures") * col("crowd")).over(Window.partitionBy("doc_id")),
        )
        .withColumn("so_far", F.sum("signatures").over(largest_first_window))
        .filter((col("so_far") >= col("needed")[band_bit]) & (col("crowd") > 1))
    )
    return materialise(candidates.select("bucket", "doc_id", "reach"), "candidates")


def _build_candidate_sets(
    corpus: Corpus, candidates: DataFrame, scheme: PartEnum
) -> DataFrame:
    """Return (doc_id, pivot_id, shingles) for the texts that remain in at least one bucket."""

    def compute_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.split_batches(batches):
            shingles, offsets = scheme.shingle_sets(chunk["text"])
            sets = pa.ListArray.from_arrays(
                offsets.astype(np.int32), shingles.view(np.int64)
            )
            yield chunk.select(["doc_id", "pivot_id"]).append_column("shingles", sets)

    bucket_pivots = candidates.groupBy("bucket").agg(
        F.max(struct("reach", "doc_id")).alias("leader")
    )
    pivots = (
        with_group_summary(candidates, bucket_pivots, ["bucket"])
        .groupBy("doc_id")
        .agg(F.max("leader")["doc_id"].alias("pivot_id"))
    )
    sets = corpus.originals(pivots).mapInArrow(
        compute_shingles, "doc_id long, pivot_id long, shingles array<long>"
    )
    return materialise(sets, "sets")


def _generate_candidates(
    corpus: Corpus, scheme: PartEnum
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all set sizes, candidate buckets that cover every similar pair, and the candidates' shingle sets."""
    sizes, buckets = run_concurrently(
        corpus.rows.sparkSession,
        lambda: _compute_set_sizes(corpus, scheme),
        lambda: _find_shared_buckets(corpus, scheme),
    )
    candidates = _select_rarest_buckets(buckets, sizes)
    return sizes, candidates, _build_candidate_sets(corpus, candidates, scheme)


def _size(shingles: Column | str) -> Column:
    return size(shingles).cast("long")


def _assign_pivot_clusters(sets: DataFrame, matches_pivot: Column) -> DataFrame:
    """Return (doc_id, load, family); ``family`` is (family_load, pivot_id, closed), so larger clusters sort last."""
    load = _size("shingles") + TEXT_OVERHEAD
    members = materialise(
        sets.select(
            "doc_id", "pivot_id", matches_pivot.alias("closed"), load.alias("load")
        ),
        "kin",
    )
    cluster_loads = members.groupBy("pivot_id", "closed").agg(
        F.sum("load").alias("family_load")
    )
    cluster_key = struct("family_load", "pivot_id", "closed").alias("family")
    return with_group_summary(members, cluster_loads, ["pivot_id", "closed"]).select(
        "doc_id", "load", cluster_key
    )


def _build_tiles(
    candidates: DataFrame, clusters: DataFrame, sets: DataFrame
) -> DataFrame:
    """Return (host, shard, lane, visiting, doc_id, shingles) for a tiled comparison of each cluster.

    Cluster members are hash-partitioned into shards and probe texts into lanes. Each side is replicated
    across the other's partitions.
    """
    clustered_candidates = materialise(
        candidates.join(clusters, "doc_id").drop("reach"), "placed"
    )
    targets = clustered_candidates.select(
        "bucket", col("family").alias("host")
    ).distinct()
    probes = with_group_summary(clustered_candidates, targets, ["bucket"]).filter(
        "family < host OR (family = host AND NOT host.closed)"
    )
    probes = materialise(probes.select("doc_id", "load", "host").distinct(), "visits")
    lane_counts = probes.groupBy("host").agg(
        ceil(F.sum("load") / TILE_SHINGLES).cast("int").alias("lanes")
    )

    members = clusters.select(
        "doc_id", col("family").alias("host"), lit(False).alias("visiting")
    )
    tile_rows = probes.select(
        "doc_id", "host", lit(True).alias("visiting")
    ).unionByName(members)
    shard_count = ceil(col("host.family_load") / TILE_SHINGLES).cast("int")

    def assign_partitions(n_partitions: Column, replicate: Column) -> Column:
        hash_partition = array(pmod(xxhash64("doc_id"), n_partitions).cast("int"))
        return explode(when(replicate, places(n_partitions)).otherwise(hash_partition))

    return (
        with_group_summary(tile_rows, lane_counts, ["host"])
        .join(sets, "doc_id")
        .withColumn("shard", assign_partitions(shard_count, col("visiting")))
        .withColumn("lane", assign_partitions(col("lanes"), ~col("visiting")))
        .select("host", "shard", "lane", "visiting", "doc_id", "shingles")
    )


def _count_overlaps(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute pairwise intersection sizes of the sets in ``left`` and ``right`` by multiplying incidence matrices."""
    common = pa.array(np.intersect1d(left.flatten(), right.flatten()))
    coordinates = [
        (
            arrays.lengths_to_row_indices(side.value_lengths().to_numpy()),
            pc.index_in(side.flatten(), common).fill_null(-1).to_numpy(),
        )
        for side in (left, right)
    ]
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common), _SHINGLES_PER_PRODUCT):
        width = min(_SHINGLES_PER_PRODUCT, len(common) - start)
        matrices = [np.zeros((height, width), np.float32) for height in overlaps.shape]
        for matrix, (row, column) in zip(matrices, coordinates):
            in_block = (column >= start) & (column < start + width)
            matrix[row[in_block], column[in_block] - start] = 1
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int64)
    return overlaps


def _find_similar_pairs_in_tile(tile: pa.Table, scheme: PartEnum) -> pa.Table:
    """Return (doc_id, other_id, similarity) for each similar pair of a probe text and a cluster member in a tile."""
    is_probe = tile["visiting"].to_numpy()
    ids = tile["doc_id"].to_numpy()
    sets = tile["shingles"].combine_chunks()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    overlaps = _count_overlaps(sets.filter(is_probe), sets.filter(~is_probe))
    probe_sizes = sizes[is_probe, None]
    member_sizes = sizes[~is_probe]
    probe_ids, member_ids = np.broadcast_arrays(ids[is_probe, None], ids[~is_probe])
    is_match = scheme.similar(overlaps, probe_sizes, member_sizes) & (
        probe_ids != member_ids
    )
    pairs = np.sort([probe_ids[is_match], member_ids[is_match]], axis=0)
    similarity = (overlaps / (probe_sizes + member_sizes - overlaps))[is_match]
    return pa.table(
        {"doc_id": pairs[0], "other_id": pairs[1], "similarity": similarity}
    )


def _spanning(edges: pa.Table) -> pa.Table:
    """Reduce ``edges`` to a forest with the same connected components and at most one edge per text."""
    ids, endpoints = np.unique(
        np.concatenate([edges["doc_id"], edges["other_id"]]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(ids))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(
            root, endpoints.reshape(-1), np.tile(root[endpoints].min(axis=0), 2)
        )
        root = root[root]
    is_child = root != np.arange(len(ids))
    return pa.table({"doc_id": ids[is_child], "other_id": ids[root[is_child]]})


def _apply_per_tile(
    tiles: DataFrame, compare: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    keyed_tiles = tiles.select("host.pivot_id", "host.closed", *tiles.columns[1:])
    return keyed_tiles.groupBy("pivot_id", "closed", "shard", "lane").applyInArrow(
        compare, schema
    )


def _assign_components(docs: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return (doc_id, digest, n_shingles, component_id) for every row."""

    def compare(tile: pa.Table) -> pa.Table:
        return _spanning(_find_similar_pairs_in_tile(tile, scheme))

    def build() -> DataFrame:
        corpus = Corpus(docs)
        sizes, candidates, sets = _generate_candidates(corpus, scheme)
        pivots = sets.select(
            col("doc_id").alias("pivot_id"), col("shingles").alias("pivot")
        )
        matches_pivot = scheme.similar(
            _size(array_intersect("shingles", "pivot")),
            _size("shingles"),
            _size("pivot"),
        )
        clusters = _assign_pivot_clusters(sets.join(pivots, "pivot_id"), matches_pivot)
        tile_edges = _apply_per_tile(
            _build_tiles(candidates, clusters, sets),
            compare,
            "doc_id long, other_id long",
        )
        edges = tile_edges.union(
            clusters.filter("family.closed").select("doc_id", "family.pivot_id")
        )
        components = connected_components(edges).withColumnRenamed(
            "node", "original_id"
        )
        min_doc_id = when(col("n_shingles") > 0, coalesce("component", "original_id"))
        return sizes.join(
            corpus.texts.join(components, "original_id", "left"), "digest", "left"
        ).select(
            "doc_id",
            "digest",
            "n_shingles",
            coalesce(min_doc_id, "doc_id").alias("component_id"),
        )

    return materialise_result(docs.sparkSession, build, "near-duplicates")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, percent: int = 75
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id) per row, labelling each connected component by its smallest doc_id.

    Documents are connected if their Jaccard similarity is at least ``percent``. Duplicate rows get the same
    result, other columns are ignored, and empty input gives an empty result. A row that can't be an original
    (see ``Corpus``) takes the component of an exact duplicate, or otherwise its own doc_id, even if null.
    """
    return _assign_components(docs, PartEnum(shingle_words, percent)).drop("digest")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the row with the smallest doc_id in each ``near_duplicate_groups`` group, preserving all columns.

    Rows with the same doc_id and text are deduplicated.
    """
    duplicates = _assign_components(docs, PartEnum(shingle_words, percent)).filter(
        "NOT doc_id <=> component_id"
    )
    keyed_rows = with_row_struct(docs).select(
        struct("doc_id", digest().alias("digest")).alias("key"), "row"
    )
    duplicate_keys = duplicates.select(
        struct("doc_id", "digest").alias("key")
    ).distinct()
    return (
        keyed_rows.dropDuplicates(["key"])
        .join(duplicate_keys, "key", "left_anti")
        .select("row.*")
    )


def similar_pairs(
    docs: DataFrame, shingle_words: int = 5, percent: int = 75
) -> DataFrame:
    """Return (doc_id, other_id, similarity) for each similar pair of distinct texts, using their originals' IDs.

    An exact duplicate is paired only with its original. Unlike ``near_duplicate_groups``, the output is
    still quadratic in the size of a near-duplicate group.
    """
    scheme = PartEnum(shingle_words, percent)

    def compare(tile: pa.Table) -> pa.Table:
        return _find_similar_pairs_in_tile(tile, scheme)

    def build() -> DataFrame:
        corpus = Corpus(docs)
        sizes, candidates, sets = _generate_candidates(corpus, scheme)
        tiles = _build_tiles(candidates, _assign_pivot_clusters(sets, lit(False)), sets)
        pairs = _apply_per_tile(
            tiles, compare, "doc_id long, other_id long, similarity double"
        )
        exact_duplicates = sizes.join(corpus.texts, "digest").filter(
            "n_shingles > 0 AND doc_id > original_id"
        )
        return pairs.union(
            exact_duplicates.select("original_id", "doc_id", lit(1.0))
        ).distinct()

    return materialise_result(docs.sparkSession, build, "similar-pairs")
