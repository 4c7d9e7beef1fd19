"""Test frequent itemsets, connected components, PageRank and customer similarity against brute force."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.support import (
    assert_same_rows,
    line,
    create_raw_df,
    run_reference_sql,
    collect_tuples,
)
from tillroll.operators import baskets, similarity
from tillroll.operators.cleaning import sales_with_repeats
from tillroll.operators.graphs import connected_components, weighted_pagerank
from tillroll.plans.baskets import queries


def create_basket_sales(spark, contents, extra_lines=()):
    """Create a sales DataFrame using each key of ``contents`` as both the invoice number and the customer ID."""
    lines = [
        line(invoice_no=key, customer_id=key, stock_code=code)
        for key in contents
        for code in contents[key]
    ]
    return sales_with_repeats(create_raw_df(spark, [*lines, *extra_lines]))


@pytest.fixture(scope="module")
def contents():
    rng = random.Random(5)
    codes = [
        "10",
        "9",
        "a",
        "A",
        "A ",
        "\uff5a",
        "\U0001f381",
        *(f"P{i}" for i in range(6)),
    ]
    random_baskets = {
        f"i{i}": set(rng.choices(codes, range(13, 0, -1), k=rng.randint(1, 7)))
        for i in range(200)
    }
    return random_baskets | {f"bundle{i}": set(codes[-7:]) for i in range(10)}


def test_finds_frequent_itemsets_of_every_size(spark, charge_codes, contents):
    ignored_lines = [
        line(invoice_no="i1", stock_code=None),
        line(invoice_no=None),
        line(invoice_no="x", stock_code="SHIP"),
    ]
    counts = Counter(
        subset
        for codes in contents.values()
        for size in range(2, 9)
        for subset in combinations(sorted(codes), size)
    )
    expected = [
        (list(codes), len(codes), n, n / len(contents))
        for codes, n in counts.items()
        if n >= 10
    ]
    assert max(size for _, size, _, _ in expected) == 7
    assert_same_rows(
        collect_tuples(
            baskets.frequent_itemsets(
                create_basket_sales(spark, contents, ignored_lines), charge_codes
            )
        ),
        expected,
    )


@pytest.mark.background
def test_frequent_itemsets_match_brute_force_on_sample_tables(spark, small_tables):
    invoices_by_code = defaultdict(set)
    for row in run_reference_sql(small_tables, "merchandise_sales"):
        invoices_by_code[row["stock_code"]] |= {row["invoice_no"]} - {None}
    basket_count = len(set().union(*invoices_by_code.values()))
    expected, itemsets = [], {
        (code,): invoices for code, invoices in invoices_by_code.items()
    }
    while itemsets:
        candidates = {
            (*codes, code): itemsets[codes] & invoices_by_code[code]
            for codes in itemsets
            for code in invoices_by_code
            if code > codes[-1]
        }
        itemsets = {
            codes: invoices
            for codes, invoices in candidates.items()
            if len(invoices) >= max(10, basket_count / 200)
        }
        expected += [
            (list(codes), len(codes), len(invoices), len(invoices) / basket_count)
            for codes, invoices in itemsets.items()
        ]
    assert_same_rows(
        collect_tuples(queries.frequent_itemsets(spark, small_tables)), expected
    )


@pytest.fixture
def tiny_arrow_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.usefixtures("as_on_a_cluster", "tiny_arrow_batches")
def test_aggregates_pair_counts_across_tasks_and_chunks(spark, charge_codes, contents):
    encoded_baskets = baskets.frequent_baskets(
        create_basket_sales(spark, contents), charge_codes, min_baskets=3, min_support=0
    )
    code_by_item = dict(collect_tuples(encoded_baskets.codes, "item", "stock_code"))
    pairs = collect_tuples(
        baskets.count_cooccurrences(encoded_baskets, entries_per_chunk=40)
    )
    counts = Counter(
        pair for codes in contents.values() for pair in combinations(sorted(codes), 2)
    )
    assert {(code_by_item[a], code_by_item[b]): n for a, b, n in pairs} == {
        pair: n for pair, n in counts.items() if n >= 3
    }


def test_pair_counts_include_very_large_baskets(spark, charge_codes):
    contents = {"giant": [f"P{i}" for i in range(30_000)]} | {
        str(n): ["P1", "P2"] for n in range(4)
    }
    assert collect_tuples(
        baskets.basket_pairs(create_basket_sales(spark, contents), charge_codes)
    ) == [("P1", "P2", 5, 1, 1, 1, 1)]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_connected_components_on_long_chains_stars_and_cycles(spark):
    shuffled_nodes = random.Random(2).sample(range(1000, 1100), 100)
    edges = [(n, n + 1) for n in range(130)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(999, n) for n in range(500, 900)] + [
        (200, 201),
        (201, 202),
        (202, 200),
        (201, 200),
        (300, 300),
    ]
    expected = dict.fromkeys(range(1, 131), 0) | dict.fromkeys(range(1001, 1100), 1000)
    expected |= dict.fromkeys([*range(501, 900), 999], 500) | {201: 200, 202: 200}
    edges_df = spark.createDataFrame(pa.table(dict(zip("ab", zip(*edges)))))
    assert_same_rows(collect_tuples(connected_components(edges_df)), expected.items())


def compute_expected_pagerank(edges):
    nodes = {
        node: index
        for index, node in enumerate(
            sorted({node for edge in edges for node in edge[:2]})
        )
    }
    weights = np.zeros((len(nodes), len(nodes)))
    for a, b, weight in edges:
        weights[nodes[a], nodes[b]] = weights[nodes[b], nodes[a]] = weight
    coefficients = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    scores = np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
    return [
        (node, np.count_nonzero(weights[i]), pytest.approx(scores[i], rel=1e-7))
        for node, i in nodes.items()
    ]


@pytest.mark.background
def test_pagerank_converges_on_slow_mixing_graphs(spark):
    edges = (
        [(0, n, n) for n in range(1, 60)]
        + [(n, n + 1, 5) for n in range(100, 160)]
        + [(200, 201, 1000)]
    )
    edges_df = spark.createDataFrame(pa.table(dict(zip("abw", zip(*edges)))))
    assert sorted(
        collect_tuples(weighted_pagerank(edges_df))
    ) == compute_expected_pagerank(edges)


@pytest.mark.background
def test_anchor_products_match_exact_pagerank_on_sample_tables(spark, small_tables):
    edges = [
        (row["code_a"], row["code_b"], row["baskets"])
        for row in run_reference_sql(small_tables, "basket_pairs")
    ]
    assert sorted(
        collect_tuples(queries.anchor_products(spark, small_tables))
    ) == compute_expected_pagerank(edges)


def assert_similar_pair_recall(actual, codes_by_customer):
    eligible = {
        customer: set(codes)
        for customer, codes in codes_by_customer.items()
        if len(set(codes)) >= 5
    }
    overlaps = (
        (a, b, len(eligible[a] & eligible[b]), len(eligible[a] | eligible[b]))
        for a, b in combinations(sorted(eligible), 2)
    )
    expected = {
        (a, b, n_shared, n_shared / n_union)
        for a, b, n_shared, n_union in overlaps
        if 5 * n_shared >= 2 * n_union
    }
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    assert len(actual) >= 0.95 * len(expected) > 0


@pytest.mark.usefixtures("as_on_a_cluster", "tiny_arrow_batches")
def test_similar_customers_with_identical_sets_universal_product_and_threshold_pairs(
    spark, charge_codes, monkeypatch
):
    monkeypatch.setattr(similarity, "TILE_SIZE", 2)
    codes_by_customer = {f"twin{n}": ["ALL", *"abcde"] for n in range(5)} | {
        f"cousin{n}": ["ALL", *"abcdf"] for n in range(3)
    }
    for n in range(100):
        shared_codes = ["ALL", *(f"{n}{letter}" for letter in "abc")]
        codes_by_customer |= {
            f"{side}{n}": [*shared_codes, *(f"{side}{n}{letter}" for letter in "xyz")]
            for side in "LR"
        }
    codes_by_customer |= {"narrow1": list("abcd"), "narrow2": list("abcd")}
    guest_lines = [
        line(customer_id=None, stock_code=code) for code in codes_by_customer["twin0"]
    ]
    actual = collect_tuples(
        similarity.similar_customers(
            create_basket_sales(spark, codes_by_customer, guest_lines), charge_codes
        )
    )
    assert_similar_pair_recall(actual, codes_by_customer)
    assert sum(score == 1 for *_, score in actual) == 10 + 3


@pytest.mark.background
def test_similar_customers_recall_on_sample_tables(spark, medium_tables):
    codes_by_customer = defaultdict(set)
    for row in run_reference_sql(medium_tables, "merchandise_sales"):
        codes_by_customer[row["account"]].add(row["stock_code"])
    del codes_by_customer[None]
    assert_similar_pair_recall(
        collect_tuples(queries.similar_customers(spark, medium_tables)),
        codes_by_customer,
    )
