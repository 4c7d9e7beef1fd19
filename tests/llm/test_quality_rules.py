import re
from collections import Counter

import pytest
from pyspark.sql.functions import length, raise_error

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    uses_python_udf,
    read_table_rows,
)
from tests.support import assert_same_rows, collect_tuples
from tillroll.llm import queries
from tillroll.llm.quality_rules import (
    RULES,
    Rule,
    CascadeStep,
    apply_rules,
    order_rules,
    plan_cascade,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_base_row(doc_id: int | None, text: str | None) -> tuple:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = list(filter(word_pattern.search, (text or "").split("\n")))
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


@pytest.mark.background
def test_metrics_match_brute_force_on_edge_case_texts(spark):
    boundary_texts = [
        f"{generate_text(1, 5)} {generate_text(2, gap)} {generate_text(1, 5)}"
        for gap in (39, 40)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        "a " * 5,
        "a " * 6,
        "x\n\n \nx\nx \n \n<#>",
        generate_text(3, 9),
        generate_text(3, 10),
    ]
    rows = [
        *enumerate(
            [
                *texts,
                generate_text(4, 40_000) + " " + generate_text(4, 4000),
                "b " * 50_000,
            ]
        ),
        (None, "a"),
        (3, "a"),
    ]
    docs = documents(spark, rows)
    results_df = apply_rules(docs, plan_cascade(docs))
    assert not uses_python_udf(results_df)
    assert_same_rows(
        collect_tuples(results_df, *BASE_COLUMNS),
        [compute_expected_base_row(*row) for row in rows],
    )


@pytest.mark.background
def test_query_computes_exact_metrics_and_rejects_low_quality_text(
    spark, medium_tables
):
    results = queries.rule_verdicts(spark, medium_tables).toArrow()
    expected = [
        compute_expected_base_row(*row)
        for row in read_table_rows(medium_tables, "documents", "doc_id", "text")
    ]
    assert_same_rows(collect_tuples(results, *BASE_COLUMNS), expected)
    labels = dict(read_table_rows(medium_tables, "labels", "doc_id", "quality"))
    labelled_rows = [
        row
        for row in collect_tuples(results, "doc_id", "base_failed", "kept")
        if row[0] in labels
    ]
    assert sum(
        is_kept == (labels[doc_id] and not failed)
        for doc_id, failed, is_kept in labelled_rows
    ) > 0.99 * len(labelled_rows)


@pytest.mark.background
def test_each_rule_rejects_expected_text_regardless_of_order(spark):
    words = generate_text(1, 40).split()
    text_by_rule = {
        "symbols": " | ".join(words),
        "exclamations": "! ".join(words),
        "ellipses": "... ".join(words),
        "capitals": " ".join(words).upper(),
        "digits": " ".join(map(str, range(1000, 1040))),
        "duplicate_lines": " ".join(words) + "\nagain" * 4,
        "word_length": " ".join(word * 6 for word in words),
        None: " ".join(words),
    }
    docs = documents(spark, enumerate(text_by_rule.values()))
    steps = [CascadeStep(rule, 1, 0) for rule in RULES]
    for cascade in (steps, steps[::-1]):
        assert_same_rows(
            collect_tuples(apply_rules(docs, cascade), "doc_id", "failed_rule"),
            enumerate(text_by_rule),
        )


@pytest.mark.background
def test_cascade_short_circuits_after_first_rejection(spark):
    rejecting_rule = Rule("first", lambda text: length(text) > 0)
    unreachable_rule = Rule("never", lambda text: raise_error(text).isNull())
    results_df = apply_rules(
        documents(spark, [(1, generate_text(1, 20))]),
        [CascadeStep(rejecting_rule, 1, 1), CascadeStep(unreachable_rule, 1, 1)],
    )
    assert collect_tuples(results_df, "failed_rule") == [("first",)]


def test_orders_rules_by_marginal_rejection_rate_per_unit_cost():
    rules = [Rule(name, None) for name in ("dear", "cheap", "redundant", "other")]
    rule_results = (
        [(True, True, True, False)] * 4
        + [(True, False, False, False)] * 2
        + [(False, None, False, True)] * 2
    )
    steps = order_rules(rules, [10, 1, 1.5, 2], rule_results)
    assert [(step.rule.name, step.rejection) for step in steps] == [
        ("cheap", 0.5),
        ("other", 0.5),
        ("dear", 1),
        ("redundant", 0),
    ]
