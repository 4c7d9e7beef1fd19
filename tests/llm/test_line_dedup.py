import random

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, read_table_rows
from tests.support import assert_same_rows, collect_tuples
from tillroll.llm import queries
from tillroll.llm.line_dedup import (
    RunThresholds,
    remove_repeated_lines,
    strip_repeated_lines,
)

pytestmark = pytest.mark.background
WHITE_SPACE = " \t\x0b\x0c\r"


def dedup_lines_brute_force(
    rows: list[tuple], thresholds: RunThresholds
) -> list[tuple]:
    """Deduplicate lines by extending each match with an earlier line to a maximal run, skipping matches inside longer ones."""
    occurrences, results = {}, []
    for doc_id, text in sorted(rows):
        all_lines = (text or "").split("\n")
        lines = [
            line.strip(WHITE_SPACE) for line in all_lines if line.strip(WHITE_SPACE)
        ]
        deleted_indices = set()
        for start, line in enumerate(lines):
            for source, offset in occurrences.setdefault(line, []):
                if start and offset and source[offset - 1] == lines[start - 1]:
                    continue
                size = 1
                while start + size < len(lines) and source[
                    offset + size : offset + size + 1
                ] == [lines[start + size]]:
                    size += 1
                if (
                    size >= thresholds.min_lines
                    or sum(map(len, lines[start : start + size]))
                    >= thresholds.min_chars
                ):
                    deleted_indices.update(range(start, start + size))
            occurrences[line].append((lines, start))
        output_lines, line_index = [], -1
        for line in all_lines:
            line_index += bool(line.strip(WHITE_SPACE))
            output_lines += [line] * (line_index not in deleted_indices)
        results.append((doc_id, text and "\n".join(output_lines), len(deleted_indices)))
    return results


@pytest.mark.parametrize(
    "runs",
    [RunThresholds(), RunThresholds(1), RunThresholds(4, 40), RunThresholds(5, 10**6)],
)
def test_line_dedup_matches_brute_force(spark, runs):
    rng = random.Random(0)
    line_pool = [
        *(generate_text(seed, 3) for seed in range(7)),
        f"  {generate_text(0, 3)}\r",
        generate_text(20, 50),
        generate_text(21, 50),
        "",
        " ",
    ]
    texts = [
        "\n".join(rng.choices(line_pool, k=rng.randint(1, 12))) for _ in range(200)
    ]
    long_text = "\n".join(f"line {number}" for number in range(20_000))
    rows = list(
        enumerate(
            [
                *texts,
                "same\n" * 30,
                long_text,
                f"new\n{long_text}\nend",
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    assert_same_rows(
        collect_tuples(remove_repeated_lines(documents(spark, rows), runs)),
        dedup_lines_brute_force(rows, runs),
    )


def test_query_matches_brute_force(spark, medium_tables):
    expected = dedup_lines_brute_force(
        read_table_rows(medium_tables, "documents", "doc_id", "text"), RunThresholds()
    )
    assert_same_rows(
        collect_tuples(queries.repeated_lines(spark, medium_tables)), expected
    )


def test_removes_long_duplicate_passage_regardless_of_line_count(spark):
    passages = [
        "\n".join(
            generate_text(10 * n_lines + i, 52 // n_lines) for i in range(n_lines)
        )
        for n_lines in (1, 2, 4)
    ]
    greeting = "Dear reader,\nwelcome back."
    rows = [
        (doc_id, f"head {doc_id}\n{body}\ntail {doc_id}")
        for doc_id, body in enumerate([greeting, *passages] * 2)
    ]
    expected = [
        *rows[:5],
        *((doc_id, f"head {doc_id}\ntail {doc_id}") for doc_id in (5, 6, 7)),
    ]
    assert_same_rows(
        collect_tuples(remove_repeated_lines(documents(spark, rows)), "doc_id", "text"),
        expected,
    )


def test_drops_emptied_documents_and_preserves_columns(spark):
    passage = "one\ntwo\n\nthree"
    docs = documents(
        spark,
        [
            (None, passage),
            (1, passage),
            (1, passage),
            (2, passage),
            (3, f"head\n{passage}\ntail"),
            (4, None),
            (5, ""),
        ],
    )
    deduped_df = strip_repeated_lines(docs)
    assert deduped_df.columns == docs.columns
    expected = [
        (None, passage),
        (1, passage),
        (1, passage),
        (3, "head\ntail"),
        (4, None),
        (5, ""),
    ]
    assert_same_rows(collect_tuples(deduped_df, "doc_id", "text"), expected)
