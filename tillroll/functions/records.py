"""Column expressions for splitting CSV lines into fields.

Spark's CSV reader applies one column order to a whole directory and silently repairs malformed quoting.
Exports vary in column order and malformed records must be quarantined, so the files are read as text
and split with these expressions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

# Quoted fields escape inner quotes by doubling them. Unquoted fields end at a comma and cannot start with a quote.
_QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|(?!")[^,]*+)'


def strip_carriage_return(line: Column) -> Column:
    """Remove one trailing carriage return, if present."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null for an unclosed quote or text after a closing quote."""
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),")
    )
    is_well_formed = line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    return when(~line.contains('"'), split(line, ",")).when(
        is_well_formed, quoted_fields
    )


def opens_quote(line: Column) -> Column:
    """Check whether the line ends inside a quoted field, assuming it starts a record."""
    return line.rlike(rf'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}\z')


def closes_quote(line: Column) -> Column:
    """Check whether the line completes a record, assuming it starts inside a quoted field."""
    return line.rlike(rf'\A{_QUOTED_TEXT_PATTERN}"(?:,{_FIELD_PATTERN})*+\r?\z')


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a field returned by ``split_fields`` and unescape its inner quotes."""
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)
