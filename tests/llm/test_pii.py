"""All addresses, numbers and credentials in these tests are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    uses_python_udf,
    read_table_rows,
)
from tests.support import assert_same_rows, collect_tuples
from tillroll.llm import queries
from tillroll.llm.pii import fit_pii_model
from tillroll.llm.pii_examples import generate_annotated_examples


def digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_luhn_valid(value: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(digits(value)[::-1])
        )
        % 10
        == 0
    )


BASE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 16 <= len(digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(digits(value)) <= 15,
    ),
}


def find_base_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def places(spans: list[dict]) -> set[tuple]:
    return {(span["kind"], span["start"], span["end"]) for span in spans}


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(generate_annotated_examples(spark))


def test_base_spans_match_reference_regexes_on_fuzzed_texts(spark, model):
    rng = random.Random(0)
    fragments = [
        "a@b.c",
        "_",
        "@",
        ".",
        "-",
        " ",
        "+1",
        "(",
        "🙂",
        "\n",
        "x",
        "255",
        "256",
        "0000000000001",
        "1.2.3",
    ]
    fragments += ["4111111111111111", "4111 1111-1111 1111", "555 0100"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(1500)]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS]),
        (None, "a@b.c_d@e.f"),
        (0, texts[0]),
    ]
    redacted_df = model.redact(documents(spark, rows))
    assert not uses_python_udf(redacted_df)
    actual = [
        (doc_id, sorted(places([span for span in spans if span["base"]])))
        for doc_id, spans, _ in collect_tuples(redacted_df)
    ]
    assert_same_rows(
        actual, [(doc_id, sorted(find_base_spans(text))) for doc_id, text in rows]
    )


def test_redaction_depends_on_context(spark, model):
    hex_string = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    cases = {
        "🙂 jo@example.org from 10.0.0.1": "🙂 [EMAIL] from [IP]",
        "call 2025550143 today": "call [TELEPHONE] today",
        "invoice 2025550143 today": "invoice 2025550143 today",
        f'token = "{hex_string}"': 'token = "[SECRET]"',
        f"commit {hex_string}": f"commit {hex_string}",
        "4111111111111111 5500005555555559": "[ACCOUNT] [ACCOUNT]",
        "+1 (202) 555-0143, card 4111 1111 1111 1111": "[PHONE], card [CARD]",
        "write to jo at example dot org by 12:30:45": "write to [MAILBOX] by 12:30:45",
        "7" * 200_000: "7" * 200_000,
        "1 " * 100_000 + "a" * 200_000: "1 " * 100_000 + "a" * 200_000,
        "é a@b.c " * 20_000: "é [EMAIL] " * 20_000,
        None: "",
    }
    redacted_df = model.redact(documents(spark, enumerate(cases)))
    assert_same_rows(
        collect_tuples(redacted_df, "doc_id", "text"), enumerate(cases.values())
    )


def test_precision_and_recall_on_unseen_examples(spark, model):
    holdout_df = generate_annotated_examples(spark, 2000, first=10**6)
    rows = collect_tuples(
        holdout_df.select("spans", model.spans(col("text")).alias("found"))
    )
    is_correct = [
        places([span]) <= places(labels)
        for labels, predicted in rows
        for span in predicted
        if not span["base"]
    ]
    is_detected = [
        label[1:] in {span[1:] for span in places(predicted)}
        for labels, predicted in rows
        for label in places(labels)
    ]
    assert sum(is_correct) / len(is_correct) > 0.95
    assert sum(is_detected) / len(is_detected) > 0.95


@pytest.mark.background
def test_redacts_only_base_spans_without_training_examples(spark):
    redacted_df = fit_pii_model(generate_annotated_examples(spark, 0)).redact(
        documents(spark, [(1, "a@b.c, call 2025550143")])
    )
    assert collect_tuples(redacted_df, "text") == [("[EMAIL], call 2025550143",)]


@pytest.mark.background
def test_query_reports_all_base_spans_and_ignores_plain_prose(spark, medium_tables):
    texts = dict(read_table_rows(medium_tables, "documents", "doc_id", "text"))
    rows = collect_tuples(queries.personal_data(spark, medium_tables))
    assert len(rows) == len(texts)
    for doc_id, *counts, base_sha256, reported_spans in rows:
        base_spans = [
            ":".join(map(str, span)) for span in find_base_spans(texts[doc_id])
        ]
        assert counts == [
            sum(span.startswith(f"{kind}:") for span in base_spans)
            for kind in BASE_PATTERNS
        ]
        assert base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        assert reported_spans.startswith(",".join(base_spans))
        assert ("secret" in reported_spans) == ('token = "' in texts[doc_id].lower())
        assert not reported_spans or re.search("[0-9]", texts[doc_id])
