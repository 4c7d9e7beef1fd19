"""Compare CSV field splitting with a character-by-character reference parser."""

from itertools import product

import pyarrow as pa
from pyspark.sql.functions import col, transform

from tests.support import collect_tuples
from tillroll.functions.records import split_fields, unquote


def parse_csv_reference(text: str) -> list[str] | None:
    fields, state = [""], "start"
    for char in text:
        if char == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif state == "closed" and char != '"':
            return None
        else:
            fields[-1] += char
            state = {"start": "plain", "closed": "quoted"}.get(state, state)
    return None if state == "quoted" else fields


def test_split_fields_matches_reference_parser_on_short_and_long_lines(spark):
    texts = [
        "".join(chars)
        for length in range(8)
        for chars in product('",\\\r', repeat=length)
    ]
    texts += ['"' + 'x""' * 50_000 + '"', '"a",' * 50_000, '"' + "x," * 50_000]
    lines_df = spark.createDataFrame(pa.table({"text": texts}))
    parsed_df = lines_df.select(
        "text", transform(split_fields(col("text")), unquote).alias("fields")
    )
    assert dict(collect_tuples(parsed_df)) == {
        text: parse_csv_reference(text) for text in texts
    }
