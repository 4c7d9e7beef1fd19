"""Regex matchers for PII: strict base patterns and high-recall candidate patterns.

Quantifiers are possessive or bounded, and matches start only at the boundary of a character run. This keeps
matching linear and avoids JVM stack overflows on long runs of digits or letters.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    flatten,
    forall,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from tillroll.llm.expressions import let, prefix_scan, total

# Number of context characters captured on each side of a match.
CONTEXT_CHARS = 32


def digits(value: Column) -> Column:
    """Strip all non-digit characters from a string."""
    return regexp_replace(value, "[^0-9]+", "")


def passes_luhn(value: Column) -> Column:
    """Check whether the digits in a string have a valid Luhn checksum."""

    def weight_digit(digit: Column, index: Column) -> Column:
        weighted = (F.ascii(digit) - ord("0")) * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    return total(transform(split(reverse(digits(value)), ""), weight_digit)) % 10 == 0


class SpanMatcher(NamedTuple):
    """A regex for one kind of span. Matches that fail ``check`` are dropped without retrying their substrings."""

    kind: str
    pattern: str
    check: Callable[[Column], Column] = lambda value: lit(True)
    # Whether every match contains a digit, so texts without digits can be skipped.
    numeric: bool = True
    # Cue words suggesting that the match after them is PII.
    cues: tuple[str, ...] = ()


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    return length(digits(value)).between(16, 19) & passes_luhn(value)


def _with_alnum_boundaries(pattern: str) -> str:
    return rf"(?<![0-9A-Za-z])(?:{pattern})(?![0-9A-Za-z])"


_LOCAL_PART = "[A-Za-z0-9._%+-]"
_DOMAIN_PART = "[A-Za-z0-9-]"

BASE_MATCHERS = (
    SpanMatcher(
        "email",
        rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@{_DOMAIN_PART}++(?:\.{_DOMAIN_PART}++)++",
        numeric=False,
    ),
    SpanMatcher("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address),
    SpanMatcher("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    SpanMatcher(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(digits(value)).between(8, 15),
    ),
)

CANDIDATE_MATCHERS = (
    SpanMatcher(
        "mailbox",
        rf"(?<!{_LOCAL_PART}){_LOCAL_PART}++(?: at | ?[\[(]at[\])] ?){_DOMAIN_PART}++"
        r"(?:(?:\.| dot | ?[\[(]dot[\])] ?)[A-Za-z]{2,}+){1,4}",
        numeric=False,
        cues=("email", "mail", "contact", "write"),
    ),
    SpanMatcher(
        "host",
        _with_alnum_boundaries("[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}"),
        cues=("ip", "ipv6", "host", "address", "mac", "client"),
    ),
    SpanMatcher(
        "account",
        _with_alnum_boundaries(
            r"[0-9]{13,19}|[0-9]{4}(?:[ .-][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}"
        ),
        cues=(
            "card",
            "visa",
            "amex",
            "mastercard",
            "account",
            "karte",
            "carte",
            "tarjeta",
        ),
    ),
    SpanMatcher(
        "telephone",
        _with_alnum_boundaries(
            r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-]?)[0-9]{3,4}[ .-]?[0-9]{3,4}"
            r"|0[0-9](?:[ .][0-9]{2}){4}"
        ),
        cues=(
            "phone",
            "tel",
            "call",
            "mobile",
            "fax",
            "telefon",
            "téléphone",
            "teléfono",
        ),
    ),
    SpanMatcher(
        "identity",
        _with_alnum_boundaries("[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}"),
        cues=("ssn", "security", "passport", "taxpayer"),
    ),
    SpanMatcher(
        "iban",
        _with_alnum_boundaries(
            "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?"
        ),
        cues=("iban", "bank", "transfer", "konto"),
    ),
    SpanMatcher(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[\w-]{20,}+",
        cues=("token", "key", "secret", "password", "bearer"),
    ),
)

KINDS = tuple(matcher.kind for matcher in (*BASE_MATCHERS, *CANDIDATE_MATCHERS))


def _find_matches(text: Column, matcher: SpanMatcher) -> Column:
    """Find a matcher's valid matches. Offsets are cumulative lengths of the matches and the gaps between them."""

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, index: Column) -> Column:
            return struct(
                lit(matcher.kind).alias("kind"),
                (end - length(values[index])).alias("start"),
                end.alias("end"),
                values[index].alias("value"),
                right(gaps[index], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[index + 1], lit(CONTEXT_CHARS)).alias("after"),
            )

        segment_lengths = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(
            prefix_scan(segment_lengths, lambda current, previous: current + previous),
            build_match,
        )

    def get_valid_matches(values: Column) -> Column:
        matches = let(
            split(text, matcher.pattern), lambda gaps: locate_matches(values, gaps)
        )
        return when(
            size(values) > 0,
            F.filter(matches, lambda match: matcher.check(match["value"])),
        )

    return let(regexp_extract_all(text, lit(matcher.pattern), 0), get_valid_matches)


def find_spans(text: Column, matchers: Sequence[SpanMatcher]) -> Column:
    """Return each matcher's leftmost matches as (kind, start, end, value, before, after), ordered by matcher and start.

    Offsets are zero-based code points, and ``end`` is exclusive. Matches from different matchers may overlap.
    """

    def run_matchers(has_digit: Column) -> Column:
        matches = (
            when(has_digit | lit(not matcher.numeric), _find_matches(text, matcher))
            for matcher in matchers
        )
        return flatten(array_compact(array(*matches)))

    return let(text.rlike("[0-9]"), run_matchers)
