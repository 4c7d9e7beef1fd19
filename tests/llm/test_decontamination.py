import re

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    uses_python_udf,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, assert_same_table, collect_tuples
from tillroll.llm import queries
from tillroll.llm.decontamination import drop_contaminated, find_contamination

pytestmark = pytest.mark.background


def benchmark(spark, items):
    return with_conflicting_columns(
        documents(spark, items).withColumnRenamed("doc_id", "item_id")
    )


def shingle_set(text: str | None) -> set:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def test_contamination_matches_brute_force_near_threshold(spark):
    items = [
        (size, generate_text(size, size))
        for size in (1, 4, 5, 6, 8, 12, 13, 20, 21, 36, 37, 68, 150)
    ]
    texts = [
        f"{generate_text(1000 + seed, 10 * seed)} {replace_random_words(text, seed, seed % 4 * (1 + size // 40))} {generate_text(2000 + seed, seed)}"
        for size, text in items
        for seed in range(16)
    ]
    texts += [
        f"{generate_text(7, 20_000)} «{items[5][1].upper()}», {items[7][1]}!",
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (None, texts[-8]), (0, texts[0]), (0, texts[80])]
    items += [items[5], (200, items[5][1]), (201, None), (202, ""), (203, "?!")]
    item_shingles = {
        item_id: shingle_set(text) for item_id, text in items if shingle_set(text)
    }

    def find_leaks(text):
        doc_shingles = shingle_set(text)
        scores = sorted(
            (
                (len(doc_shingles & shingles) / len(shingles), item_id)
                for item_id, shingles in item_shingles.items()
            ),
            reverse=True,
        )
        return [
            {"containment": containment, "item_id": item_id}
            for containment, item_id in scores
            if containment >= 0.75
        ]

    contamination_df = find_contamination(
        documents(spark, rows), benchmark(spark, items)
    )
    assert not uses_python_udf(contamination_df)
    assert_same_rows(
        collect_tuples(contamination_df),
        [(doc_id, bool(find_leaks(text)), find_leaks(text)) for doc_id, text in rows],
    )


def test_query_matches_reference_sql(spark, medium_tables):
    actual = queries.benchmark_contamination(spark, medium_tables).toArrow()
    assert_same_table(
        actual, run_reference_sql(medium_tables, "benchmark_contamination")
    )
    assert True in actual["contaminated"].to_pylist()


@pytest.mark.parametrize(
    ("items", "kept_ids"),
    [([(None, generate_text(1, 20))], [2, 2, 3]), ([], [1, 2, 2, 3])],
)
def test_preserves_uncontaminated_rows_and_input_columns(spark, items, kept_ids):
    docs = documents(
        spark,
        [
            (1, generate_text(1, 90)),
            (2, generate_text(2, 90)),
            (2, generate_text(2, 90)),
            (3, None),
        ],
    )
    clean_df = drop_contaminated(docs, benchmark(spark, items))
    assert clean_df.columns == docs.columns
    assert (
        sorted(doc_id for (doc_id,) in collect_tuples(clean_df, "doc_id")) == kept_ids
    )
