"""General DataFrame helpers for unions, summary joins, top-N selection and gap filling."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lead,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillroll.functions.money import exact_total
from tillroll.workspace import materialise

# Maximum number of 8-byte hashes to broadcast when prefiltering a large table before a shuffle.
MAX_BROADCAST_HASHES = 4_000_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine DataFrames of at most one row each into a single row. An empty DataFrame contributes nulls."""
    unioned = union_by_name(summaries)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def with_scalars(df: DataFrame, summary: DataFrame) -> DataFrame:
    """Add the columns of a single-row summary to every row, computing it once as a scalar subquery."""
    subquery = summary.select(struct(*summary.columns)).scalar()
    return df.withColumn("_summary", subquery).select(*df.columns, "_summary.*")


def with_group_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each row to its group's summary row, allowing for skewed keys.

    The summary is materialised first. Spark then broadcasts it if its measured size allows, and otherwise
    splits the skewed partitions, which it can't do when a join side comes directly from an aggregation.
    Spark also skips the split if a later step could reuse the join's partitioning; the extra join key prevents that.
    """
    key_hash = F.hash(
        *(col(name).cast(dtype) for name, dtype in df.select(*keys).dtypes)
    )
    materialised_summary = materialise(summary, "summary").withColumn(
        "_route", key_hash
    )
    return (
        df.withColumn("_route", key_hash)
        .join(materialised_summary, [*keys, "_route"])
        .drop("_route")
    )


def prefilter_by_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], lookup_count: int
) -> DataFrame:
    """Reduce shuffle volume by semi-joining ``df`` to the broadcast key hashes of ``lookup``.

    Matching rows are always kept, but hash collisions may let others through. Returns ``df``
    unchanged if ``lookup_count`` rows are too many to broadcast.
    """
    if lookup_count > MAX_BROADCAST_HASHES:
        return df
    hashes = broadcast(lookup.select(xxhash64(*keys).alias("_hash")))
    return df.join(hashes, xxhash64(*keys) == col("_hash"), "left_semi")


def null_safe_anti_join(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str], incoming_count: int
) -> DataFrame:
    """Return the rows of ``incoming`` with no null-safe key match in the much larger ``existing``."""
    candidate_keys = prefilter_by_keys(
        existing.select(*keys), incoming, keys, incoming_count
    ).distinct()
    join_condition = expr(
        " AND ".join(f"arriving.{name} <=> stored.{name}" for name in keys)
    )
    return incoming.alias("arriving").join(
        candidate_keys.alias("stored"), join_condition, "left_anti"
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number in ``position``.

    Spark applies the limit in every task before the shuffle, so each task shuffles at most
    ``n`` rows of a large group.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def label_top_n(
    df: DataFrame, key: str, amount_col: str, n: int = 10, other_label: str = "Other"
) -> DataFrame:
    """Add ``<key>_group``: the key itself for the top ``n`` keys by total ``amount_col``, else ``other_label``.

    Ties go to the smaller key, and no rows are merged.
    """
    label_col = f"{key}_group"
    totals = df.groupBy(key).agg(exact_total(amount_col).alias("total"))
    top_keys = (
        totals.orderBy(desc("total"), key)
        .limit(n)
        .select(key, col(key).alias(label_col))
    )
    return (
        df.join(broadcast(top_keys), key, "left")
        .fillna({label_col: other_label})
        .select(*df.columns, label_col)
    )


def fill_gaps(
    series: DataFrame,
    step_col: str,
    keys: Sequence[str] = (),
    until: Column | None = None,
) -> DataFrame:
    """Add a zero-filled row for every value missing from the integer column ``step_col``.

    Each series runs from its first step to its last, or to ``until`` if given. It has one row per day or
    month, so its length depends on the date range rather than on sales volume.
    """
    current_step = col(step_col)
    next_step = lead(step_col).over(Window.partitionBy(*keys).orderBy(step_col))
    measures = [
        name for name in series.columns if name != step_col and name not in keys
    ]
    return (
        series.withColumn(
            "_through",
            coalesce(next_step - 1, current_step if until is None else until),
        )
        .withColumn("_step", explode(sequence(step_col, "_through")))
        .select(
            *keys,
            col("_step").alias(step_col),
            *(
                when(col("_step") == current_step, col(name)).otherwise(0).alias(name)
                for name in measures
            ),
        )
    )
