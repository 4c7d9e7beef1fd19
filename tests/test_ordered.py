"""Tests comparing ranks, running totals, medians and scores with plain Python when a hot key spans many partitions."""

import math
import random
import statistics
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, desc, lit

from tests.support import assert_same_rows, collect_tuples
from tillroll.operators.frames import fill_gaps, label_top_n
from tillroll.operators.ordered import (
    exact_median,
    running_max,
    ordinal_rank,
    with_running_aggregates,
    total,
)
from tillroll.operators.scoring import add_segment, quantile_score, rank_quantile_score

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    keys = ["hot"] * 12 + [None] * 5 + list("abcdxyz")
    return [
        {"key": rng.choice(keys), "id": str(n), "value": rng.choice([None, *range(9)])}
        for n in range(600)
    ]


def create_df(spark, rows):
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def group_by_key(rows):
    sorted_rows = sorted(rows, key=lambda row: (row["key"] or "", row["id"]))
    return [
        list(group) for _, group in groupby(sorted_rows, key=lambda row: row["key"])
    ]


@pytest.mark.parametrize("include_current", [True, False])
def test_running_aggregates_accumulate_across_partitions(spark, rows, include_current):
    expected = []
    for group in group_by_key(rows):
        group_values = [row["value"] for row in group if row["value"] is not None]
        for index, row in enumerate(group):
            window_values = [
                other["value"]
                for other in group[: index + include_current]
                if other["value"] is not None
            ]
            expected.append(
                (
                    row["id"],
                    sum(window_values),
                    sum(group_values),
                    max(window_values, default=None),
                    max(group_values),
                )
            )
    aggregates = {"sum": total(col("value")), "max": running_max(col("value"))}
    result_df = with_running_aggregates(
        create_df(spark, rows), ["key"], ["id"], aggregates, include_current
    )
    assert_same_rows(
        collect_tuples(result_df, "id", "sum", "sum_overall", "max", "max_overall"),
        expected,
    )


def test_ranks_are_exact_when_most_values_tie(spark, rows):
    rows = [row for row in rows if row["value"] is not None]
    expected = sorted(rows, key=lambda row: (-row["value"], row["id"]))
    ranked_df = ordinal_rank(create_df(spark, rows), [desc("value"), "id"])
    assert sorted(collect_tuples(ranked_df, "rank", "id")) == [
        (rank, row["id"]) for rank, row in enumerate(expected, 1)
    ]


def test_exact_median_per_group(spark, rows):
    rows = [row | {"value": int(row["id"]) % 97 / 8} for row in rows]
    expected = [
        (group[0]["key"], statistics.median(row["value"] for row in group))
        for group in group_by_key(rows)
    ]
    assert_same_rows(
        collect_tuples(exact_median(create_df(spark, rows), ["key"], "value")), expected
    )


@pytest.mark.parametrize(
    "count, bins", [(1, 4), (2, 4), (6, 4), (101, 4), (338, 4), (50, 10)]
)
def test_quantile_scores_match_reference(spark, count, bins):
    rng = random.Random(count)
    rows = [
        {"id": str(n), "value": rng.choice([1, 1, 1, 2, 3, 50, rng.randint(0, 99)])}
        for n in range(count)
    ]
    edges = np.quantile([row["value"] for row in rows], np.arange(1, bins) / bins)
    expected = [
        (
            row["id"],
            bins - int((row["value"] > edges).sum()),
            max(1, math.ceil(bins * rank / max(count - 1, 1))),
        )
        for rank, row in enumerate(
            sorted(rows, key=lambda row: (row["value"], row["id"]))
        )
    ]
    df = create_df(spark, rows)
    value_scores_df = quantile_score(df, "value", "score", bins, reverse=True)
    assert_same_rows(
        collect_tuples(value_scores_df, "id", "score"), [row[:2] for row in expected]
    )
    rank_scores_df = rank_quantile_score(df, "value", "id", "score", bins)
    assert_same_rows(
        collect_tuples(rank_scores_df, "id", "score"), [row[::2] for row in expected]
    )


def test_every_rfm_score_combination_maps_to_expected_segment(spark):
    def get_expected_segment(r, f, m):
        if r >= 3:
            return (
                "Champions"
                if min(f, m) >= 3
                else "Loyal Customers" if f >= 2 else "Promising"
            )
        return "At Risk" if r == 2 and f >= 2 else "Lost / Inactive"

    scores_df = spark.range(64).selectExpr(
        "id div 16 + 1 r_score", "id div 4 % 4 + 1 f_score", "id % 4 + 1 m_score"
    )
    assert all(
        row[3] == get_expected_segment(*row[:3])
        for row in collect_tuples(add_segment(scores_df))
    )


def test_top_n_breaks_ties_by_ascending_key(spark):
    df = spark.sql("VALUES ('c', 9), ('b', 5), ('B', 5), ('a', 1) AS t (key, revenue)")
    labels = dict(
        collect_tuples(label_top_n(df, "key", "revenue", n=2), "key", "key_group")
    )
    assert labels == {"c": "c", "B": "B", "b": "Other", "a": "Other"}


def test_gaps_are_filled_with_zeros(spark):
    series_df = spark.sql(
        "VALUES ('a', 1, 5), ('a', 4, 6), ('b', 5, 7) AS t (key, step, units)"
    )
    assert sorted(
        collect_tuples(fill_gaps(series_df, "step", ["key"], until=lit(5)))
    ) == [
        ("a", 1, 5),
        ("a", 2, 0),
        ("a", 3, 0),
        ("a", 4, 6),
        ("a", 5, 0),
        ("b", 5, 7),
    ]
