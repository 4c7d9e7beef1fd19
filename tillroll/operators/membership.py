"""Key membership tests that use a Bloom filter to shuffle little more than the matching rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from tillroll.operators.frames import null_safe_anti_join
from tillroll.workspace import materialise

# Maximum filter size in 64-bit words. The false positive rate is 0.01% at one key per word and 3% at eight.
MAX_FILTER_WORDS = 2_000_000

# Up to this many incoming rows, a shuffle is cheaper than a Bloom filter.
FEW_ARRIVALS = 250_000


class KeyFilter:
    """A Bloom filter over the keys of about ``count`` rows, stored as a broadcast table of bounded size."""

    def __init__(self, df: DataFrame, keys: Sequence[str], count: int):
        key_hash = xxhash64(*keys)
        one = lit(1).cast("long")
        bit_positions = (
            shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in range(34, 64, 6)
        )
        self._word = pmod(key_hash, lit(min(max(count, 1), MAX_FILTER_WORDS)))
        self._bits = reduce(
            lambda a, b: a.bitwiseOR(b),
            (call_function("shiftleft", one, pos) for pos in bit_positions),
        )
        words = df.groupBy(self._word.alias("_word")).agg(
            bit_or(self._bits).alias("_bits")
        )
        self._words = broadcast(materialise(words, "key_filter"))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches."""
        joined = df.join(self._words, self._word == col("_word"), "left")
        might_match = col("_bits").bitwiseAND(self._bits).eqNullSafe(self._bits)
        return joined.filter(might_match).select(*df.columns), joined.filter(
            ~might_match
        ).select(*df.columns)


def unseen(
    incoming: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    slot: Column,
    incoming_counts: dict[int, int],
) -> DataFrame:
    """Return the ``incoming`` rows whose keys are not in ``existing`` (a null-safe anti join). Both may be large.

    ``slot`` is a bucket expression, such as the day, that must be determined by the keys and have bounded
    cardinality. ``incoming_counts`` holds the incoming row count per bucket. A key present on both sides must
    appear on the smaller side of its bucket, so a Bloom filter built from only those rows finds every candidate match.
    """
    if sum(incoming_counts.values()) <= FEW_ARRIVALS:
        return null_safe_anti_join(
            incoming, existing, keys, sum(incoming_counts.values())
        )
    existing_counts = dict(existing.groupBy(slot.alias("slot")).count().collect())
    filter_keys = incoming.filter(
        slot.isin(
            [
                b
                for b in incoming_counts
                if incoming_counts[b] <= existing_counts.get(b, 0)
            ]
        )
    ).select(*keys)
    if smaller_existing_buckets := [
        b for b in incoming_counts if 0 < existing_counts.get(b, 0) < incoming_counts[b]
    ]:
        filter_keys = filter_keys.union(
            existing.filter(slot.isin(smaller_existing_buckets)).select(*keys)
        )
    bloom_filter = KeyFilter(
        filter_keys,
        keys,
        sum(
            min(count, existing_counts.get(b, 0))
            for b, count in incoming_counts.items()
        ),
    )
    (incoming_candidates, new_rows), (existing_candidates, _) = bloom_filter.split(
        incoming
    ), bloom_filter.split(existing.select(*keys))
    join_condition = expr(
        " AND ".join(f"arriving.{name} <=> stored.{name}" for name in keys)
    )
    return new_rows.unionByName(
        incoming_candidates.alias("arriving").join(
            existing_candidates.alias("stored"), join_condition, "left_anti"
        )
    )
