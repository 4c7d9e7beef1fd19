"""Compare the per-customer top-k stock code search with brute-force scoring of every pair."""

import numpy as np
import pyarrow as pa
import pytest

from tests.support import collect_tuples
from tillroll.models import top_scores


@pytest.mark.parametrize("shelf_size", [100, 300])
def test_top_unpurchased_codes_are_exact_with_norm_pruning(
    spark, monkeypatch, shelf_size
):
    rng = np.random.default_rng(4)
    # Small integers give exact dot products and many ties.
    customer_factors = rng.integers(-3, 4, (40, 4))
    item_factors = (
        rng.integers(-2, 3, (700, 4)) * np.where(np.arange(700) % 2, 1, 16)[:, None]
    )
    customer_factors[0] = 0
    purchased = [
        rng.permutation(700)[:size].tolist() for size in (5, 700, 697, 400, *[20] * 36)
    ]
    stock_codes = [f"P{i}" for i in rng.permutation(700)]
    float_list_type = pa.list_(pa.float32())
    int_list_type = pa.list_(pa.int32())
    customers = {
        "number": pa.array(range(40), "int32"),
        "vector": pa.array(customer_factors.tolist(), float_list_type),
    }
    items = {
        "rank": pa.array(range(700), "int32"),
        "stock_code": stock_codes,
        "vector": pa.array(item_factors.tolist(), float_list_type),
    }
    input_dfs = [
        spark.createDataFrame(pa.table(data))
        for data in (customers | {"owned": pa.array(purchased, int_list_type)}, items)
    ]
    original_search = top_scores._search
    probe_counts = []

    def search_spy(probes_df, *args):
        if probes_df.sparkSession is spark:
            probe_counts.append(probes_df.count())
        return original_search(probes_df, *args)

    monkeypatch.setattr(top_scores, "_search", search_spy)
    result_df = top_scores.top_unpurchased_codes(
        *input_dfs, 5, shelf_size=shelf_size, tile_size=30
    )

    expected = []
    for i, scores in enumerate(customer_factors @ item_factors.T):
        candidates = sorted(
            (-scores[rank], stock_codes[rank])
            for rank in set(range(700)) - set(purchased[i])
        )
        expected += [
            (i, position, stock_code, -score)
            for position, (score, stock_code) in enumerate(candidates[:5], 1)
        ]
    assert (
        sorted(collect_tuples(result_df, "number", "position", "stock_code", "score"))
        == expected
    )
    assert sum(probe_counts) < 40 * -(-700 // shelf_size)
