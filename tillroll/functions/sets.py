"""Aggregates for comparing sets without collecting them."""

from pyspark.sql import Column
from pyspark.sql.functions import bit_xor, count, lit, struct, xxhash64


def set_digest(*cols: Column | str) -> Column:
    """Aggregate a set into its size and a 128-bit digest. Expects one row per distinct element.

    The digest is independent of row order and supports partial aggregation, so no task holds the full set.
    """
    hashes = [
        bit_xor(xxhash64(lit(half), *cols)).alias(half) for half in ("low", "high")
    ]
    return struct(count("*").alias("size"), *hashes)
