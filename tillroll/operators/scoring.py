"""Quantile scoring and RFM customer segmentation.

Each bin's upper bound is a linearly interpolated quantile. No observed value lies strictly between that
quantile and the value just below it, so that value is used as the bin edge. Scoring then only compares
each row with a few edges, which avoids joining ranks back to the rows.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, expr, lit, struct, when

from tillroll.operators.frames import union_by_name, with_group_summary, with_scalars
from tillroll.operators.ordered import order_statistics, quantile_index
from tillroll.workspace import materialise

# Segment names with their minimum recency, frequency and monetary scores. The first matching rule applies.
SEGMENT_RULES = (
    ("Champions", 3, 3, 3),
    ("Loyal Customers", 3, 2, 1),
    ("Promising", 3, 1, 1),
    ("At Risk", 2, 2, 1),
    ("Lost / Inactive", 1, 1, 1),
)


class Scale(NamedTuple):
    """Scoring configuration for a numeric column.

    Without ``tiebreak``, equal values get the same score. With it, ties are broken by that column cast to
    string and the bins are evenly sized. With ``reverse``, the smallest values get the highest score.
    """

    column: str
    tiebreak: str | None = None
    reverse: bool = False

    def sort_key(self) -> list[Column]:
        """Return the value and string tiebreaker columns used to order rows."""
        tiebreak_col = col(self.tiebreak).cast("string") if self.tiebreak else lit("")
        return [
            col(self.column).cast("double").alias("value"),
            tiebreak_col.alias("tie"),
        ]


RFM_SCALES = {
    "r_score": Scale("recency", reverse=True),
    "f_score": Scale("frequency", tiebreak="customer_id"),
    "m_score": Scale("monetary", tiebreak="customer_id"),
}


def exact_edges(
    df: DataFrame, scales: Mapping[str, Scale], keys: Sequence[str], bins: int
) -> DataFrame:
    """Compute the upper edge (value, tie) of every bin except the last, per group and scale, in a single sort."""

    def build_weighted_sort_keys(name: str, scale: Scale) -> DataFrame:
        keys_df = df.select(*keys, lit(name).alias("scale"), *scale.sort_key())
        return (
            keys_df.withColumn("count", lit(1))
            if scale.tiebreak
            else keys_df.groupBy(*keys_df.columns).count()
        )

    return order_statistics(
        union_by_name(
            build_weighted_sort_keys(name, scale) for name, scale in scales.items()
        ).filter("value IS NOT NULL"),
        [*keys, "scale"],
        ["value", "tie"],
        lambda n: [quantile_index(n, edge, bins) for edge in range(1, bins)],
    )


def add_scores(
    df: DataFrame,
    scales: Mapping[str, Scale],
    keys: Sequence[str] = (),
    bins: int = 4,
    edges: DataFrame | None = None,
) -> DataFrame:
    """Add a score from 1 to ``bins`` for each scale, within each group of ``keys``. Null values get a null score.

    ``edges`` defaults to ``exact_edges``. ``df`` is scanned several times, so it should be materialised.
    """
    if edges is None:
        edges = exact_edges(df, scales, keys, bins)
    edges = edges.groupBy(*keys).agg(
        *(
            expr(
                f"collect_list(struct(value, tie)) FILTER (WHERE scale = '{name}') _{name}_edges"
            )
            for name in scales
        )
    )
    with_edges = (
        with_group_summary(df, edges, keys)
        if keys
        else with_scalars(df, materialise(edges, "edges"))
    )
    sort_key_cols = {
        f"_{name}_point": struct(*scale.sort_key()) for name, scale in scales.items()
    }
    score_cols = []
    for name, scale in scales.items():
        edges_exceeded = " + ".join(
            f"int(_{name}_point > get(_{name}_edges, {edge}))"
            for edge in range(bins - 1)
        )
        score_sql = (
            f"{bins} - ({edges_exceeded})" if scale.reverse else f"1 + {edges_exceeded}"
        )
        score_cols.append(
            expr(f"IF(`{scale.column}` IS NULL, NULL, {score_sql}) AS {name}")
        )
    return with_edges.withColumns(sort_key_cols).select(*df.columns, *score_cols)


def quantile_score(
    df: DataFrame, column: str, output_col: str, bins: int = 4, reverse: bool = False
) -> DataFrame:
    """Bin by the exact quantiles of the value. A value equal to an edge falls into the lower bin."""
    return add_scores(df, {output_col: Scale(column, reverse=reverse)}, bins=bins)


def rank_quantile_score(
    df: DataFrame, column: str, tiebreak: str, output_col: str, bins: int = 4
) -> DataFrame:
    """Bin by the exact quantiles of the rank, which gives max(1, ceil(bins * (rank - 1) / (n - 1)))."""
    return add_scores(df, {output_col: Scale(column, tiebreak)}, bins=bins)


def rfm_scores(
    metrics: DataFrame, keys: Sequence[str] = (), edges: DataFrame | None = None
) -> DataFrame:
    """Add r_score, f_score and m_score (4 is best), and their concatenation as rfm_score."""
    scored = add_scores(metrics, RFM_SCALES, keys, edges=edges)
    return scored.withColumn("rfm_score", concat_ws("", *RFM_SCALES))


def add_segment(scored: DataFrame) -> DataFrame:
    """Assign each customer a segment based on their RFM scores."""
    segment_cases = [
        when(
            (col("r_score") >= min_r)
            & (col("f_score") >= min_f)
            & (col("m_score") >= min_m),
            name,
        )
        for name, min_r, min_f, min_m in SEGMENT_RULES
    ]
    return scored.withColumn("segment", coalesce(*segment_cases))
