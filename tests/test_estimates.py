"""Tests that approximate queries match exact results within their error bounds."""

import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tests.support import run_reference_sql, collect_tuples
from tillroll.operators.estimates import approx_frequent_products, sketched_edges
from tillroll.operators.scoring import RFM_SCALES, rfm_scores
from tillroll.plans.estimates import queries


@pytest.fixture(scope="module", params=["sample", "odd"])
def folder(request, medium_tables, odd_tables):
    return medium_tables if request.param == "sample" else odd_tables


@pytest.fixture(scope="module")
def sales(folder):
    return run_reference_sql(folder, "sales_in_cents")


def test_distinct_counts(spark, folder, sales):
    groups = defaultdict(list)
    for row in sales:
        country = row["country"] or ""
        month = row["invoice_date"].date().replace(day=1)
        for key in [
            ("country_month", country, month),
            ("country", country, None),
            ("month", None, month),
        ]:
            groups[key].append(row)
    groups["total", None, None] = sales
    estimates = {
        row[:3]: row[3:]
        for row in collect_tuples(queries.approx_distinct_counts(spark, folder))
    }
    assert estimates.keys() == groups.keys()
    for key, rows in groups.items():
        exact_counts = [
            len({row[column] for row in rows} - {None})
            for column in ("invoice_no", "account")
        ]
        assert estimates[key] == (
            len(rows),
            *(pytest.approx(count, rel=0.04) for count in exact_counts),
        )


def test_order_value_quantiles(spark, folder, sales):
    order_totals = defaultdict(Counter)
    for row in sales:
        if row["country"] is not None and row["invoice_no"] is not None:
            order_totals[row["country"]][row["invoice_no"]] += row["cents"]
    estimates = collect_tuples(queries.approx_order_value_quantiles(spark, folder))
    assert len(estimates) == 5 * len(order_totals)
    for country, percentile, count, estimate in estimates:
        values = [cents / 100 for cents in order_totals[country].values()]
        assert count == len(values)
        assert (
            100 * sum(value < estimate for value in values) <= (percentile + 1) * count
        )
        assert (
            100 * sum(value <= estimate for value in values) >= (percentile - 1) * count
        )


def assert_frequent_products(estimates, counts):
    total = counts.total()
    assert {code for code, n in counts.items() if n > 0.002 * total} <= {
        code for code, _, _ in estimates
    }
    for code, estimate, line_count in estimates:
        assert (
            line_count == total
            and counts[code] >= 0.001 * total
            and abs(estimate - counts[code]) <= 0.001 * total
        )


def test_frequent_products(spark, folder, sales):
    counts = Counter(
        row["stock_code"] for row in sales if row["stock_code"] is not None
    )
    assert_frequent_products(
        collect_tuples(queries.approx_frequent_products(spark, folder)), counts
    )


def test_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    rng = random.Random(1)
    codes = [str(int(rng.paretovariate(0.08))) for _ in range(200_000)]
    assert len(set(codes)) > 50_000
    lines_df = spark.createDataFrame(pa.table({"stock_code": codes}))
    assert_frequent_products(
        collect_tuples(approx_frequent_products(lines_df)), Counter(codes)
    )


def assert_scores_within_tolerance(scored_df):
    rows = scored_df.toArrow().to_pylist()
    max_rank = len(rows) - 1
    tolerance = 1 + len(rows) / 100

    def score_at_rank(rank):
        return min(4, max(1, math.ceil(4 * rank / max_rank)))

    for metric, score_column in (("frequency", "f_score"), ("monetary", "m_score")):
        scores = [
            row[score_column]
            for row in sorted(rows, key=lambda row: (row[metric], row["customer_id"]))
        ]
        assert scores == sorted(scores)
        assert all(
            score_at_rank(rank - tolerance) <= score <= score_at_rank(rank + tolerance)
            for rank, score in enumerate(scores)
        )
    recencies = sorted(row["recency"] for row in rows)
    lower_edges, upper_edges = (
        [recencies[round(max_rank * k / 4 + offset)] for k in (1, 2, 3)]
        for offset in (-tolerance, tolerance)
    )
    for recency, score in {(row["recency"], row["r_score"]) for row in rows}:
        assert (
            4 - sum(recency > edge for edge in lower_edges)
            <= score
            <= 4 - sum(recency > edge for edge in upper_edges)
        )


def test_customer_segments(spark, folder):
    segments_df = queries.approx_customer_segments(spark, folder)
    metrics = collect_tuples(
        segments_df, "customer_id", "recency", "frequency", "monetary"
    )
    assert sorted(metrics) == sorted(
        tuple(row.values()) for row in run_reference_sql(folder, "rfm_metrics")
    )
    assert_scores_within_tolerance(segments_df)


def test_sketched_edges_break_ties_on_ids_with_long_common_prefix(spark):
    metrics_df = spark.range(0, 40_000, numPartitions=8).selectExpr(
        "concat('CUSTOMER-é-00000', id) AS customer_id",
        "id * 7919 % 400 + 1 AS recency",
        "IF(id % 10 = 0, id % 7, 1) AS frequency",
        "IF(id % 3 = 0, 9.99, id * 104729 % 5000 / 100) AS monetary",
    )
    assert_scores_within_tolerance(
        rfm_scores(metrics_df, edges=sketched_edges(metrics_df, RFM_SCALES))
    )
