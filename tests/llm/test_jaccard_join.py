import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    run_reference_sql,
)
from tests.support import assert_same_rows, assert_same_table, collect_tuples
from tillroll.llm import arrays, queries
from tillroll.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from tillroll.llm.part_enum import PartEnum


def shingle_set(text: str | None) -> set:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def links(rows: list[tuple]) -> list[tuple]:
    shingle_sets = [(doc_id, shingle_set(text)) for doc_id, text in rows]
    overlaps = (
        (id_a, id_b, len(a & b), len(a | b))
        for (id_a, a), (id_b, b) in combinations(shingle_sets, 2)
        if a & b
    )
    return [
        (id_a, id_b, overlap / union)
        for id_a, id_b, overlap, union in overlaps
        if 100 * overlap >= 75 * union
    ]


def groups(rows: list[tuple]) -> list[tuple]:
    components = {doc_id: {doc_id} for doc_id, _ in rows}
    for id_a, id_b, _ in links(rows):
        if components[id_a] is not components[id_b]:
            merged = components[id_a] | components[id_b]
            components |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingle_set(text)), min(components[doc_id]))
        for doc_id, text in rows
    ]


def build_adversarial_corpus() -> list[tuple]:
    """Build a corpus with borderline near duplicates, a transitive chain, texts across size bands and heavy boilerplate."""
    texts = [
        replace_random_words(generate_text(1, 100), seed, seed % 5)
        for seed in range(400)
    ]
    texts += [
        " ".join(generate_text(2, 400).split()[start : start + 60])
        for start in range(0, 200, 7)
    ]
    texts += [
        " ".join(generate_text(3, 400).split()[:n_words])
        for n_words in (5, 6, 7, 8, 10, 12, 28, 36, 52, 68, 100, 132, 260)
    ]
    texts += [
        f"{generate_text(4, 60)} {generate_text(100 + seed, seed)}"
        for seed in range(1, 80)
    ]
    texts += [
        generate_text(5, 20_000),
        replace_random_words(generate_text(5, 20_000), 0, 400),
        replace_random_words(generate_text(5, 20_000), 1, 1500),
    ]
    texts += [
        "Hello  World",
        "hello\nworld",
        "hello world again",
        "É é",
        "é é",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts, start=-20))


@pytest.mark.background
def test_groups_match_brute_force(spark):
    rows = build_adversarial_corpus()
    assert_same_rows(
        collect_tuples(near_duplicate_groups(documents(spark, rows))), groups(rows)
    )


@pytest.mark.background
def test_finds_all_similar_pairs_of_distinct_texts(spark):
    rows = build_adversarial_corpus()
    first_ids = {text: doc_id for doc_id, text in reversed(rows)}
    distinct_rows = [
        (doc_id, text) for doc_id, text in rows if doc_id == first_ids[text]
    ]
    exact_pairs = [
        (first_ids[text], doc_id, 1.0)
        for doc_id, text in rows
        if doc_id > first_ids[text] and shingle_set(text)
    ]
    assert_same_rows(
        collect_tuples(similar_pairs(documents(spark, rows))),
        links(distinct_rows) + exact_pairs,
    )


@pytest.mark.background
def test_query_matches_reference_sql(spark, medium_tables):
    assert_same_table(
        queries.near_duplicates(spark, medium_tables).toArrow(),
        run_reference_sql(medium_tables, "near_duplicates"),
    )


@pytest.mark.background
def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    text = generate_text(1, 50)
    other_text = generate_text(2, 50)
    rows = [
        (2, text),
        (2, text),
        (3, text + " more"),
        (None, text),
        (None, other_text),
        (4, None),
        (5, None),
    ]
    docs = documents(spark, [*rows, (6, "first"), (6, "second")])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [
        (2, text),
        (None, other_text),
        (4, None),
        (5, None),
        (6, "first"),
        (6, "second"),
    ]
    assert_same_rows(collect_tuples(deduped_df, "doc_id", "text"), expected)


@pytest.mark.parametrize("percent", [50, 75, 90, 100])
@pytest.mark.parametrize("domain_bits", [64, 59])
def test_similar_sets_share_guaranteed_number_of_signatures(percent, domain_bits):
    """A narrow hash domain skews the shingles into a few partitions, so only empty subsets can match."""
    scheme = PartEnum(percent=percent)
    rng = np.random.default_rng(0)
    for union_size in [*range(1, 200), 1000, 1365]:
        hashes = rng.integers(1, 1 << domain_bits, union_size, np.uint64)
        n_differing = union_size * (100 - percent) // 100
        split = rng.integers(n_differing + 1)
        pair = [
            np.sort(hashes[split:]),
            np.sort(hashes[: union_size - n_differing + split]),
        ]
        sets = scheme.partition(
            np.concatenate(pair),
            arrays.lengths_to_offsets([len(shingles) for shingles in pair]),
        )
        signatures, row_indices = scheme.signatures(sets)
        band = (max(map(len, pair)) - 1).bit_length()
        shared_signatures = np.intersect1d(
            signatures[row_indices == 0], signatures[row_indices == 1]
        )
        assert np.count_nonzero(shared_signatures % 2 == band % 2) >= max(
            1, *sets.needed[sets.band == band]
        )


def test_unrelated_texts_share_no_signature():
    scheme = PartEnum()
    texts = pa.array([generate_text(seed, 1 + 3 * seed) for seed in range(100)])
    signatures, _ = scheme.signatures(scheme.partition(*scheme.shingle_sets(texts)))
    assert len(set(signatures)) == len(signatures)
