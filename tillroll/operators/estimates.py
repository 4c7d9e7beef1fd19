"""Approximate aggregates from small mergeable sketches, for when exact counts and sorts are too expensive."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    conv,
    count,
    count_if,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    octet_length,
    percentile_approx,
    rpad,
    struct,
    substring,
    when,
)

from tillroll.functions.money import exact_total
from tillroll.operators.cleaning import account
from tillroll.operators.customers import rfm_metrics
from tillroll.operators.scoring import RFM_SCALES, Scale, add_segment, rfm_scores
from tillroll.operators.subtotals import country_and_month, grain

# 2^14 HyperLogLog registers give a standard error of 0.8%, and small counts are nearly exact.
HLL_PRECISION = 14

# The relative rank error of a quantile sketch is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# Number of string bytes that fit losslessly in the double used by a quantile sketch.
_DIGIT_BYTES = 6


def distinct_count_summaries(sales: DataFrame) -> DataFrame:
    """Compute line counts and HLL sketches of distinct orders and registered customers per country and month."""
    return sales.groupBy(*country_and_month()).agg(
        count("*").alias("line_count"),
        hll_sketch_agg("invoice_no", HLL_PRECISION).alias("orders"),
        hll_sketch_agg(account(), HLL_PRECISION).alias("customers"),
    )


def roll_up_distinct_counts(summaries: DataFrame) -> DataFrame:
    """Merge the summary sketches to estimate orders and customers per country and month, with all subtotals."""
    subtotals = summaries.cube("country", "month_start").agg(
        F.sum("line_count").alias("line_count"),
        hll_sketch_estimate(hll_union_agg("orders")).alias("approx_orders"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
    )
    return subtotals.select(grain(), "*")


def approx_order_value_quantiles(
    sales: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Return the exact order count and approximate order value percentiles for each country."""
    quantiles = percentile_approx(
        "revenue", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        sales.filter("country IS NOT NULL AND invoice_no IS NOT NULL")
        .groupBy("country", "invoice_no")
        .agg(exact_total().alias("revenue"))
        .groupBy("country")
        .agg(
            count("*").alias("orders"),
            map_from_arrays(lit(list(percentiles)), quantiles).alias("values"),
        )
        .select("*", explode("values").alias("percentile", "order_value"))
        .select("country", "percentile", "orders", "order_value")
    )


def approx_frequent_products(
    sales: DataFrame, min_share: float = 0.0015, counters: int = 10_000
) -> DataFrame:
    """Find the stock codes estimated to appear on at least ``min_share`` of the lines.

    The sketch uses a fixed number of counters per task. Its count error is at most 3.5 / ``counters`` of all lines.
    """
    top_k = int(2 / min_share)
    return (
        sales.filter("stock_code IS NOT NULL")
        .agg(
            expr(f"approx_top_k(stock_code, {top_k}, {counters})").alias("top"),
            count("*").alias("total_lines"),
        )
        .select(inline("top").alias("stock_code", "approx_lines"), "total_lines")
        .filter(col("approx_lines") >= col("total_lines") * min_share)
    )


@dataclass
class _EdgeSearch:
    """Search state for one bin edge: the row at zero-based rank ``place`` of the ``size`` rows matching ``within``."""

    name: str
    scale: Scale
    within: Column
    place: int
    size: int

    def digit(self, depth: int) -> Column:
        """Return one numeric component of the sort key: the value at depth 0, then six-byte tiebreaker chunks."""
        value, tiebreaker = self.scale.sort_key()
        if depth == 0:
            return value
        chunk = substring(
            tiebreaker.cast("binary"), (depth - 1) * _DIGIT_BYTES + 1, _DIGIT_BYTES
        )
        return conv(rpad(F.hex(chunk), 2 * _DIGIT_BYTES, "0"), 16, 10).cast("long")


def _refine_edges(df: DataFrame, searches: Sequence[_EdgeSearch], depth: int) -> None:
    """Narrow each search in place: estimate its next digit, then count exactly the rows below and equal to it."""
    digits = [when(search.within, search.digit(depth)) for search in searches]
    quantiles = [(search.place + 0.5) / search.size for search in searches]
    pivots = df.agg(
        *(percentile_approx(d, q, QUANTILE_ACCURACY) for d, q in zip(digits, quantiles))
    ).first()
    counts = df.agg(
        *(array(count_if(d < p), count_if(d == p)) for d, p in zip(digits, pivots))
    ).first()
    for search, pivot, (num_below, num_equal) in zip(searches, pivots, counts):
        search.within &= search.digit(depth) == pivot
        search.place, search.size = (
            min(max(search.place - num_below, 0), num_equal - 1),
            num_equal,
        )


def sketched_edges(
    df: DataFrame, scales: Mapping[str, Scale], num_bins: int = 4
) -> DataFrame:
    """Estimate bin edges without sorting, to within a rank error of a few tenths of a percent.

    Many customers share an order count, so an edge often falls among tied values. The search then
    continues on the tiebreaker string until the number of remaining candidate rows is negligible.
    """
    max_length = greatest(
        lit(0), *(F.max(octet_length(scale.sort_key()[1])) for scale in scales.values())
    )
    row_count, tiebreaker_bytes = df.agg(count("*"), max_length).first()
    searches = [
        _EdgeSearch(
            name, scale, lit(True), (row_count - 1) * edge // num_bins, row_count
        )
        for name, scale in scales.items()
        for edge in range(1, num_bins)
    ]
    for depth in range(2 + tiebreaker_bytes // _DIGIT_BYTES):
        refinable = [
            search for search in searches if depth == 0 or search.scale.tiebreak
        ]
        unconverged = [
            search
            for search in refinable
            if search.size > 1 + row_count // QUANTILE_ACCURACY
        ]
        if not unconverged:
            break
        _refine_edges(df, unconverged, depth)
    edges = [
        struct(
            lit(search.name).alias("scale"),
            F.max(when(search.within, struct(*search.scale.sort_key()))).alias("edge"),
        )
        for search in searches
    ]
    return (
        df.agg(array(*edges).alias("edges"))
        .select(inline("edges"))
        .select("scale", "edge.*")
    )


def approx_customer_segments(sales: DataFrame) -> DataFrame:
    """Score and segment customers using exact RFM metrics and approximate quartile edges."""
    metrics = rfm_metrics(sales)
    return add_segment(rfm_scores(metrics, edges=sketched_edges(metrics, RFM_SCALES)))
