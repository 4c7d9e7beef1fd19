import hashlib
import os.path
import random
from itertools import compress, groupby

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    read_table_rows,
)
from tests.support import assert_same_rows, collect_tuples
from tillroll.llm import arrays, queries
from tillroll.llm.suffix_dedup import remove_repeated_substrings
from tillroll.llm.suffix_sort import HASH_BASE, Suffixes


def dedup_substrings_brute_force(rows: list[tuple], min_length: int) -> list[tuple]:
    """Return (doc_id, n_bytes, removed, kept) per document, removing every previously seen byte window."""
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        keep_mask = [True] * len(data)
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                keep_mask[start : start + min_length] = [False] * min_length
            seen.add(data[start : start + min_length])
        runs = [
            list(run)
            for is_kept, run in groupby(range(len(data)), keep_mask.__getitem__)
            if not is_kept
        ]
        removed_spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        results.append(
            (doc_id, len(data), removed_spans, bytes(compress(data, keep_mask)))
        )
    return results


def build_adversarial_corpus() -> list[tuple]:
    """Build texts with frequent passages in varied contexts, near-threshold repeats and low-entropy patterns."""
    rng = random.Random(0)
    passage = generate_text(1, 200).replace("é", "e")
    texts = [
        f"{generate_text(seed % 50, 9)}|{passage[:80]}|{generate_text(seed % 70, 9)}"
        for seed in range(300)
    ]
    texts += [
        replace_random_words(generate_text(2, 60), seed, seed % 3)
        for seed in range(200)
    ]
    texts += [
        f"{marker}{generate_text(size, 40).replace('é', 'e')[:size]}{marker}"
        for size in (99, 100, 101)
        for marker in "<>"
    ]
    texts += [
        "a" * 100,
        "a" * 5000,
        "ab" * 400,
        "é" * 300,
        "xyz " * 60 + "!" + "xyz " * 60,
        passage[:60],
        passage[60:],
    ]
    texts += ["".join(rng.choices("ab", [20, 1], k=2000)) for _ in range(10)]
    texts += [
        passage,
        generate_text(3, 30_000) + generate_text(3, 15_000),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, start=-20))


@pytest.mark.background
@pytest.mark.parametrize("length", [100, 13])
def test_substring_dedup_matches_brute_force(spark, length):
    rows = build_adversarial_corpus()
    assert_same_rows(
        collect_tuples(remove_repeated_substrings(documents(spark, rows), length)),
        dedup_substrings_brute_force(rows, length),
    )


@pytest.mark.background
def test_repeated_substrings_query_matches_brute_force(spark, medium_tables):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(removed_spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, removed_spans, kept_bytes in dedup_substrings_brute_force(
            read_table_rows(medium_tables, "documents", "doc_id", "text"), 100
        )
    ]
    assert_same_rows(
        collect_tuples(queries.repeated_substrings(spark, medium_tables)), expected
    )


@pytest.mark.background
def test_handles_duplicate_and_null_doc_ids(spark):
    text = generate_text(1, 50)
    other_text = generate_text(2, 50)
    rows = [
        (None, text),
        (1, text),
        (1, text),
        (2, text),
        (2, text),
        (3, other_text),
        (3, "short"),
    ]
    actual = collect_tuples(
        remove_repeated_substrings(documents(spark, rows)), "doc_id", "kept"
    )
    assert_same_rows(
        actual,
        [(doc_id, b"" if doc_id == 2 else text.encode()) for doc_id, text in rows],
    )


@pytest.mark.parametrize(
    "base", [HASH_BASE, 1], ids=["good hash", "hash that collides on every anagram"]
)
def test_suffixes_sort_in_lexicographic_byte_order(base):
    rng = random.Random(1)
    data = bytes(rng.choices(b"\x00ab", k=3000))
    starts = np.array([rng.randrange(2900) for _ in range(700)])
    lengths = np.array([rng.choice([0, 1, 3, 100]) for _ in starts])
    bucket_offsets = arrays.lengths_to_offsets([1, 2, 3, 64, 65, 565])
    texts = [data[start : start + length] for start, length in zip(starts, lengths)]
    bucket_ids = arrays.lengths_to_row_indices(np.diff(bucket_offsets))

    order, lcp = Suffixes(np.frombuffer(data, np.uint8), starts, lengths, base).sort(
        bucket_offsets
    )
    assert order.tolist() == sorted(
        range(700), key=lambda index: (bucket_ids[index], texts[index])
    )
    for rank in range(700):
        expected_lcp = len(
            os.path.commonprefix([texts[order[rank - 1]], texts[order[rank]]])
        )
        assert lcp[rank] == (-1 if rank in bucket_offsets else expected_lcp)


def test_hashed_extension_matches_exact_extension():
    data = np.frombuffer(b"abcabcabdabcabcabc" * 9, np.uint8)
    starts = np.arange(len(data))
    suffixes = Suffixes(data, starts, len(data) - starts)
    left, right = np.divmod(np.arange(len(data) ** 2), len(data))
    assert (
        suffixes.hashed_extension(left, right) == suffixes.exact_extension(left, right)
    ).all()
