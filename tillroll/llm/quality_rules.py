"""Heuristic quality rules, run as a short-circuit cascade in the JVM.

Each rule is profiled on a sample. The cascade evaluates rules in order of rejection rate per unit cost
and stops at the first one that rejects a text. Rule order affects runtime, but not which texts are kept.
"""

import time
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillroll.llm.corpus import with_row_struct, bounded_sample
from tillroll.llm.expressions import (
    NON_WHITESPACE_PATTERN,
    let,
    text_or_empty,
    total,
    map_sliding_windows,
    words,
)
from tillroll.workspace import intermediates

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20

# Lower bound on a rule's cost in seconds, since shorter timings are unreliable.
_MIN_RULE_COST = 0.005


class Rule(NamedTuple):
    """A named predicate that is true when a non-null text should be rejected."""

    name: str
    rejects: Callable[[Column], Column]


class CascadeStep(NamedTuple):
    """A rule, its runtime in seconds on the full sample, and its rejection rate among texts that reach this step."""

    rule: Rule
    cost: float
    rejection: float


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")


def _count_words(text: Column) -> Column:
    return _count_matches(text, f"{NON_WHITESPACE_PATTERN}+")


def _count_symbols(text: Column) -> Column:
    return _count_matches(text, "[#*$%&|<>]")


def _split_nonblank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN))


def _count_duplicates(items: Column) -> Column:
    return (size(items) - size(array_distinct(items))).cast("long")


def _count_word_chars(all_words: Column) -> Column:
    return length(concat_ws("", all_words)).cast("long")


def _count_repeated_words(all_words: Column) -> Column:
    """Count the words covered by n-grams of length ``REPEAT_WINDOW`` that occur more than once in the text."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["hash"].isin(
                get(sorted_ngrams, index - 1)["hash"],
                get(sorted_ngrams, index + 1)["hash"],
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        width = lit(REPEAT_WINDOW)
        return total(
            transform(starts, lambda start, i: least(width, start - get(starts, i - 1)))
        )

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = transform(
            hashes,
            lambda value, start: struct(value.alias("hash"), start.alias("start")),
        )
        return when(
            _count_duplicates(hashes) > 0,
            let(let(sort_array(ngrams), find_duplicate_starts), count_covered_words),
        ).otherwise(0)

    return let(
        map_sliding_windows(all_words, REPEAT_WINDOW, xxhash64), count_from_hashes
    )


def compute_base_metrics(text: Column) -> Column:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) for a non-null text."""
    return let(
        words(text),
        lambda all_words: struct(
            size(all_words).cast("long").alias("n_words"),
            _count_word_chars(all_words).alias("word_chars"),
            _count_symbols(text).alias("n_symbols"),
            let(_split_nonblank_lines(text), _count_duplicates).alias("n_dup_lines"),
            _count_repeated_words(all_words).alias("n_repeat_words"),
        ),
    )


def fails_base_checks(metrics: Column) -> Column:
    """Check whether a text is too short or too repetitive, given the output of ``compute_base_metrics``."""
    n_words = metrics["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * metrics["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def _exceeds_per_word_rate(count: Column, text: Column, percent: int) -> Column:
    """Check whether ``count`` exceeds ``percent`` per 100 words. Skips counting words in the common zero case."""
    return let(
        count,
        lambda n_matches: (n_matches > 0)
        & (100 * n_matches > percent * _count_words(text)),
    )


def _has_abnormal_word_length(all_words: Column) -> Column:
    return ~try_divide(_count_word_chars(all_words), size(all_words)).between(2, 15)


# Thresholds are adapted from Rae et al., "Scaling Language Models" (2021), and relaxed to suit more languages.
RULES = (
    Rule(
        "symbols", lambda text: _exceeds_per_word_rate(_count_symbols(text), text, 10)
    ),
    Rule(
        "exclamations",
        lambda text: _exceeds_per_word_rate(_count_matches(text, "!"), text, 30),
    ),
    Rule(
        "ellipses",
        lambda text: _exceeds_per_word_rate(
            _count_matches(text, r"\.\.\.|…"), text, 10
        ),
    ),
    Rule("capitals", lambda text: 2 * _count_matches(text, r"\p{Lu}") > length(text)),
    Rule("digits", lambda text: 2 * _count_matches(text, "[0-9]") > length(text)),
    Rule(
        "duplicate_lines",
        lambda text: let(
            _split_nonblank_lines(text),
            lambda lines: 2 * _count_duplicates(lines) > size(lines),
        ),
    ),
    Rule("word_length", lambda text: let(words(text), _has_abnormal_word_length)),
)


def order_rules(
    rules: Sequence[Rule], costs: Sequence[float], rejections: Sequence[Sequence[bool]]
) -> list[CascadeStep]:
    """Greedily order rules by rejection rate per unit cost on the sampled texts not yet rejected.

    ``rejections`` has a row per sampled text and a flag per rule. Ties go to the cheaper rule, then the earlier one.
    """
    steps, remaining = [], list(range(len(rules)))
    while remaining:
        rejection_rates = {
            i: sum(bool(row[i]) for row in rejections) / max(len(rejections), 1)
            for i in remaining
        }
        _, cost, best_index = min(
            (-rejection_rates[i] / costs[i], costs[i], i) for i in remaining
        )
        steps.append(CascadeStep(rules[best_index], cost, rejection_rates[best_index]))
        remaining.remove(best_index)
        rejections = [row for row in rejections if not row[best_index]]
    return steps


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_size: int = 1000
) -> list[CascadeStep]:
    """Order ``rules`` by cost and rejection rate, profiled on at most ``sample_size`` distinct texts from ``docs``."""
    text = col("text")
    with intermediates(docs.sparkSession):
        sample = bounded_sample(
            with_row_struct(docs).select(text_or_empty().alias("text")),
            "text",
            sample_size,
        ).coalesce(1)

        def measure_runtime(condition: Column) -> float:
            query = sample.select(condition)
            start = time.perf_counter()
            query.collect()
            return time.perf_counter() - start

        # This pass also warms up the JVM before the rules are timed.
        rejections = sample.select(*(rule.rejects(text) for rule in rules)).collect()
        scan_seconds = measure_runtime(text.isNull())
        costs = [
            max(measure_runtime(rule.rejects(text)) - scan_seconds, _MIN_RULE_COST)
            for rule in rules
        ]
    return order_rules(rules, costs, rejections)


def first_failure(text: Column, cascade: Sequence[CascadeStep]) -> Column:
    """Return the name of the first rule that rejects a text, or null if none does. Later rules aren't evaluated."""
    failures = (when(step.rule.rejects(text), step.rule.name) for step in cascade)
    return coalesce(*failures, lit(None).cast("string"))


def apply_rules(docs: DataFrame, cascade: Sequence[CascadeStep]) -> DataFrame:
    """Return doc_id, the ``compute_base_metrics`` fields, base_failed, kept and failed_rule for every row.

    Only texts that pass the base checks enter the cascade. Words are split on ASCII whitespace, and null text
    is treated as empty, so it is too short. Each row is evaluated independently on its full text, even if its
    doc_id is null or duplicated. Other columns are ignored, and empty input returns no rows.
    """
    text = text_or_empty()

    def evaluate_rules(metrics: Column) -> Column:
        failed_rule = when(fails_base_checks(metrics), "base").otherwise(
            first_failure(text, cascade)
        )
        return struct(metrics.alias("measures"), failed_rule.alias("failed_rule"))

    results = with_row_struct(docs).select(
        "doc_id", inline(transform(array(compute_base_metrics(text)), evaluate_rules))
    )
    base_failed = fails_base_checks(col("measures"))
    is_kept = col("failed_rule").isNull()
    return results.select(
        "doc_id",
        "measures.*",
        base_failed.alias("base_failed"),
        is_kept.alias("kept"),
        "failed_rule",
    )
