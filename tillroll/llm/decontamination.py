"""Benchmark contamination detection using a size-partitioned MinHash containment search.

A short item inside a long document has a Jaccard similarity near zero, so fixed-length signatures
would never match. Following LSH Ensemble (Zhu et al., 2016), sets are partitioned by size and each
partition gets its own parameters. A signature consists of a set's smallest shingle hashes.

- An item's partition determines its signature length, which exceeds the number of shingles that a
  containing document may be missing for any item in that partition.
- A document's partition determines the hash threshold for its signature: the largest signature hash
  of any item small enough to be contained. Longer documents therefore have longer signatures.

A pair is a candidate if enough signature hashes match, which is guaranteed for every contained item.
Candidates are then verified against the actual shingles. Everything runs in the JVM.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    floor,
    inline,
    least,
    length,
    lit,
    lower,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillroll.llm.corpus import with_row_struct, broadcast_if_small, with_digests
from tillroll.llm.expressions import digest, let, map_sliding_windows, words
from tillroll.operators.frames import MAX_BROADCAST_HASHES, prefilter_by_keys
from tillroll.workspace import materialise, materialise_result

_NON_WORD_PATTERN = r"[^\p{L}\p{M}\p{N}]+"


def _size_partition(size: Column) -> Column:
    """Return the size partition p such that 2 ** (p - 1) < size <= 2 ** p."""
    return when(size > 1, length(F.bin(size - 1))).otherwise(0)


@dataclass(frozen=True)
class ContainmentRule:
    """Containment threshold: a document must have at least ``percent`` percent of an item's distinct shingles.

    Shingles are ``shingle_words`` words long and ignore case and punctuation. Shorter texts form a single
    shingle, so a short item only matches documents with exactly the same words. Items without words never match.
    """

    shingle_words: int = 5
    percent: int = 75

    def _of_shingles(self, text: Column, combine) -> Column:
        def pad_tokens(tokens: Column) -> Column:
            is_short = F.size(tokens).between(1, self.shingle_words - 1)
            padding = array_repeat(lit(""), self.shingle_words - F.size(tokens))
            return when(is_short, concat(tokens, padding)).otherwise(tokens)

        return map_sliding_windows(
            let(words(lower(text), _NON_WORD_PATTERN), pad_tokens),
            self.shingle_words,
            combine,
        )

    def shingles(self, text: Column) -> Column:
        """Return the text's shingles, including duplicates."""
        return self._of_shingles(text, lambda *tokens: concat_ws(" ", *tokens))

    def hashes(self, text: Column) -> Column:
        """Return the text's shingle hashes, including duplicates."""
        return self._of_shingles(text, xxhash64)

    def may_lose(self, num_shingles: Column) -> Column:
        """Return the maximum number of an item's shingles that a containing document may be missing."""
        return floor(num_shingles * (100 - self.percent) / 100).cast("int")


def _build_item_signatures(items: DataFrame, rule: ContainmentRule) -> DataFrame:
    """Return (item, partition, required, hash) per signature hash. Containment implies at least ``required`` matches."""
    num_shingles = F.size("shingles")
    signature_length = least(
        num_shingles, rule.may_lose(F.pow(2, _size_partition(num_shingles))) + 1
    )
    signature = F.slice(
        sort_array(array_distinct(rule.hashes(col("text")))), 1, signature_length
    )
    min_matches = (signature_length - rule.may_lose(num_shingles)).alias("required")
    return items.select(
        "item",
        _size_partition(num_shingles).alias("partition"),
        min_matches,
        explode(signature).alias("hash"),
    )


def _find_candidate_pairs(
    hashed_docs: DataFrame, items: DataFrame, rule: ContainmentRule
) -> DataFrame:
    """Return the distinct (digest, item) pairs with enough matching signature hashes."""
    index = materialise(_build_item_signatures(items, rule), "item-signatures")
    partition_stats = sorted(
        index.groupBy("partition").agg(F.max("hash"), count("*")).collect()
    )
    if sum(num_hashes for _, _, num_hashes in partition_stats) <= MAX_BROADCAST_HASHES:
        index = broadcast(index)

    def build_signature(hashes: Column) -> Column:
        max_size = F.pow(2, _size_partition(F.size(hashes)))
        thresholds = (
            when(100 * max_size > rule.percent * (2**partition // 2), max_hash)
            for partition, max_hash, _ in partition_stats
        )
        max_threshold = array_max(array(*thresholds).cast("array<long>"))
        return let(
            max_threshold,
            lambda threshold: F.filter(hashes, lambda value: value <= threshold),
        )

    return (
        hashed_docs.select("digest", "text")
        .select(
            "digest",
            explode(let(rule.hashes(col("text")), build_signature)).alias("hash"),
        )
        .join(index, "hash")
        .groupBy("digest", "item", "required")
        .agg(count_distinct("hash").alias("matches"))
        .filter("matches >= required")
        .select("digest", "item")
    )


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule
) -> DataFrame:
    """Return (digest, leaks) per contaminated text, where ``leaks`` lists (containment, item_id) in descending order."""

    def build_leaks() -> DataFrame:
        hashed_docs = with_digests(docs)
        items = benchmark.groupBy(col("text").cast("string").alias("text"))
        items = items.agg(collect_set(struct("item_id")).alias("ids"))
        items = items.withColumns(
            {"item": digest(), "shingles": array_distinct(rule.shingles(col("text")))}
        )
        items = materialise(items, "items")
        candidates = materialise(
            _find_candidate_pairs(hashed_docs, items, rule), "candidates"
        )

        candidate_docs = prefilter_by_keys(
            hashed_docs, candidates, ["digest"], candidates.count()
        ).dropDuplicates(["digest"])
        candidate_docs = materialise(
            candidate_docs.select("digest", "text"), "suspects"
        )
        overlap_size = F.size(
            array_intersect(rule.shingles(col("text")), "shingles")
        ).cast("long")
        leak = struct((col("found") / col("size")).alias("containment"), "item_id")
        return (
            candidates.join(items.drop("text"), "item")
            .join(candidate_docs, "digest")
            .select(
                "digest",
                "ids",
                overlap_size.alias("found"),
                F.size("shingles").cast("long").alias("size"),
            )
            .filter(100 * col("found") >= rule.percent * col("size"))
            .select("digest", "found", "size", inline("ids"))
            .groupBy("digest")
            .agg(sort_array(collect_list(leak), asc=False).alias("leaks"))
        )

    return broadcast_if_small(
        materialise_result(docs.sparkSession, build_leaks, "leaks"),
        "leaks",
        item_bytes=32,
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Check documents against a benchmark of (item_id, text) and return (doc_id, contaminated, leaks) for every row.

    ``leaks`` lists (containment, item_id) for each contained item, highest containment first. Null or
    empty text is never contaminated. Rows are evaluated on text alone, even if doc_id is null or
    duplicated. Benchmark rows are deduplicated, other columns are ignored, and either input may be empty.
    """
    leaks = coalesce("leaks", array())
    joined = with_digests(docs).join(
        _find_leaks(docs, benchmark, rule), "digest", "left"
    )
    return joined.select(
        "doc_id", (F.size(leaks) > 0).alias("contaminated"), leaks.alias("leaks")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving all input columns."""
    hashed_docs = with_row_struct(docs).select(digest().alias("digest"), "row")
    return hashed_docs.join(
        _find_leaks(docs, benchmark, rule), "digest", "left_anti"
    ).select("row.*")
