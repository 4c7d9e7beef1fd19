"""Column expressions for parsing raw CSV values. Invalid values return null instead of raising an error.

Each parsing function takes a column name.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr

from tillroll.functions.times import EPOCH

# Strings that spreadsheets and DataFrame libraries write for missing values.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Invoice date formats, as Spark datetime patterns. The default is day first with minute precision.
DAY_FIRST_FORMAT = "d/M/yyyy H:mm"
COMMON_DATE_FORMATS = (
    DAY_FIRST_FORMAT,
    "d/M/yyyy H:mm:ss",
    "d/M/yyyy",
    "yyyy-MM-dd HH:mm",
)

# A single format, or a sequence of formats to try in order.
DateFormats = str | Sequence[str]


def sql_text(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def text_or_null(col_name: str) -> Column:
    """Replace ``NULL_MARKERS`` with null. Strings longer than the longest marker skip the lookup."""
    length_check = f"octet_length(`{col_name}`) <= {max(map(len, NULL_MARKERS))}"
    return expr(
        f"IF({length_check} AND `{col_name}` IN ({', '.join(map(sql_text, NULL_MARKERS))}), NULL, `{col_name}`)"
    )


def is_blank(col_name: str) -> Column:
    """Check whether a string is empty or all Unicode whitespace. Skips the regex if it starts with visible ASCII."""
    return expr(
        rf"(`{col_name}` < '!' OR `{col_name}` > '~') AND `{col_name}` RLIKE r'\A\p{{IsWhite_Space}}*+\z'"
    )


def parse_number(col_name: str) -> Column:
    """Parse a decimal string as a double. Exponent overflow returns infinity; see ``finite_or_null``.

    A plain cast would also accept 'inf', '1d', hexadecimal and values padded with control characters.
    """
    return expr(
        f"IF(`{col_name}` RLIKE '[^0-9.eE+ -]', NULL, try_cast(`{col_name}` AS double))"
    )


def finite_or_null(col_name: str) -> Column:
    """Replace infinite and NaN values with null."""
    return expr(f"IF(abs(`{col_name}`) < double('inf'), `{col_name}`, NULL)")


def _matches_format_sql(col_name: str, date_format: str) -> str:
    """Build a SQL predicate for a full match of ``date_format``. Spark's parser alone accepts signs and extra digits."""

    def token_to_regex(match: re.Match) -> str:
        field, quoted = match["field"], match["quoted"]
        if not field:
            return re.escape(quoted or match[0][0])
        if field == "yyyy":
            return r"(?!0000)\d\d\d\d"
        return (
            r"\d\d" + "?" * (len(field) == 1)
            if field[0] in "dMHhms" and len(field) <= 2
            else ".+"
        )

    pattern = re.sub(
        r"(?P<field>([A-Za-z])\2*)|'(?P<quoted>[^']*)'|.", token_to_regex, date_format
    )
    anchored_pattern = sql_text(rf"\A{pattern}\z")
    return f"`{col_name}` RLIKE {anchored_pattern}"


def _parse_timestamp_sql(col_name: str, date_format: str) -> str:
    """Build SQL that parses a timestamp at a fixed offset, so DST gaps in the session time zone cannot shift it.

    The common format, '05/06/2024 09:07', is instead reordered byte-wise to ISO and cast, which is twice as fast.
    """
    utc_timestamp = (
        f"try_to_timestamp(`{col_name}` || 'Z', {sql_text(date_format + 'X')})"
    )
    pattern_branch = f"WHEN {_matches_format_sql(col_name, date_format)} THEN {EPOCH} + CAST(unix_seconds({utc_timestamp}) AS interval second)"
    if date_format != DAY_FIRST_FORMAT:
        return f"CASE {pattern_branch} END"
    year, month, day, time_of_day = (
        f"substr(binary(`{col_name}`), {pos}, {length})"
        for pos, length in ((7, 4), (4, 2), (1, 2), (11, 6))
    )
    iso = f"string(concat({year}, binary('-'), {month}, binary('-'), {day}, {time_of_day}))"
    return f"CASE WHEN {_matches_format_sql(col_name, 'dd/MM/yyyy HH:mm')} THEN try_cast({iso} AS timestamp_ntz) {pattern_branch} END"


def parse_timestamp(
    col_name: str, date_format: DateFormats = DAY_FIRST_FORMAT
) -> Column:
    """Parse a string as ``timestamp_ntz`` using the first format that fully matches and yields a valid timestamp."""
    formats = [date_format] if isinstance(date_format, str) else date_format
    return coalesce(*(expr(_parse_timestamp_sql(col_name, fmt)) for fmt in formats))
