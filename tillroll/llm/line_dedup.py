"""Remove runs of lines that occur earlier in the corpus, detected by winnowing (Schleimer et al., 2003).

1. Each line starts a window: the shortest run that is long enough to be removed. The window's minimum line
   hash is its fingerprint, so two identical runs that fill a window are guaranteed to select the same line.
2. The positions of fingerprints that occur more than once are joined.
3. Each position is extended line by line in both directions, using its stored context. Positions that
   still match are grouped rather than paired, so a run costs one row per occurrence.
4. All but the earliest occurrence in each group are removed. Overlapping matches cover runs of any length.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add, and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    inline,
    least,
    length,
    lit,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillroll.llm.corpus import with_row_struct, broadcast_if_small
from tillroll.llm.expressions import NON_WHITESPACE_PATTERN, let, places
from tillroll.operators.frames import with_group_summary
from tillroll.workspace import materialise, materialise_result

# Split only before a non-blank line, so blank lines stay attached to the preceding line.
_LINE_BREAK_PATTERN = rf"\n(?=[\x20\x09\x0B-\x0D]*+{NON_WHITESPACE_PATTERN})"
_WHITE_SPACE = " \t\n\x0b\x0c\r"


class RunThresholds(NamedTuple):
    """Minimum size for a duplicate run to be removed: ``min_lines`` lines or ``min_chars`` characters."""

    min_lines: int = 3
    min_chars: int = 200

    def is_long_enough(self, lines: Sequence[Column]) -> Column:
        """Check whether consecutive (hash, chars) lines meet either threshold. Out-of-range lines have a null hash."""
        all_exist = reduce(and_, (line["hash"].isNotNull() for line in lines))
        if len(lines) >= self.min_lines:
            return all_exist
        return all_exist & (
            reduce(add, (line["chars"] for line in lines)) >= self.min_chars
        )


def _document_key() -> Column:
    """Return a sort and join key that distinguishes documents even if they share a doc_id."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def _fingerprint_lines(docs: DataFrame, thresholds: RunThresholds) -> DataFrame:
    """Return (document, hash, place, context) per fingerprint; ``context`` holds (hash, chars) of nearby lines.

    A neighbour that fills a window by itself is omitted, because it is selected and extended separately.
    """

    def to_line_struct(line: Column, index: Column) -> Column:
        return struct(
            when(line != "", xxhash64(line)).alias("hash"),
            index.alias("place"),
            least(length(line), lit(thresholds.min_chars)).alias("chars"),
        )

    def winnow(lines: Column) -> Column:
        def find_min_hash_index(first_line: Column) -> Column:
            window_lines = [
                get(lines, first_line["place"] + offset)
                for offset in range(thresholds.min_lines)
            ]
            prefixes = (
                window_lines[:size] for size in range(1, thresholds.min_lines + 1)
            )
            minima = (
                when(thresholds.is_long_enough(run), array_min(array(*run)))
                for run in prefixes
            )
            return coalesce(*minima)["place"]

        def with_context(index: Column) -> Column:
            def get_context_line(offset: int) -> Column:
                line = get(lines, index + offset)
                return when(
                    lit(offset == 0) | (line["chars"] < thresholds.min_chars),
                    line.dropFields("place"),
                )

            context = array(
                *map(
                    get_context_line,
                    range(1 - thresholds.min_lines, thresholds.min_lines),
                )
            )
            return struct(
                lines[index]["hash"].alias("hash"),
                index.alias("place"),
                context.alias("context"),
            )

        return transform(
            array_distinct(array_compact(transform(lines, find_min_hash_index))),
            with_context,
        )

    trimmed = transform(
        split("text", _LINE_BREAK_PATTERN), lambda line: btrim(line, lit(_WHITE_SPACE))
    )
    rows = (
        with_row_struct(docs)
        .filter("doc_id IS NOT NULL")
        .select(_document_key().alias("document"), "text")
    )
    return rows.select(
        "document", inline(let(transform(trimmed, to_line_struct), winnow))
    )


def _extend_matches(matches: DataFrame, thresholds: RunThresholds) -> DataFrame:
    """Return (run, position, lines) for the shortest qualifying runs around each match; ``run`` is a content hash."""
    radius = thresholds.min_lines - 1

    def extend_match(left: int, right: int) -> Column:
        lines = [col("context")[radius + offset] for offset in range(-left, right + 1)]
        run_hash = xxhash64(*(line["hash"] for line in lines)).alias("run")
        position = struct("document", (col("place") - left).alias("place")).alias(
            "position"
        )
        return when(
            thresholds.is_long_enough(lines),
            struct(run_hash, position, lit(len(lines)).alias("lines")),
        )

    extensions = (
        extend_match(left, right)
        for left in range(radius + 1)
        for right in range(radius + 1 - left)
    )
    return matches.select(inline(array_compact(array(*extensions))))


def _find_duplicate_positions(docs: DataFrame, thresholds: RunThresholds) -> DataFrame:
    """Return (document, repeated), where ``repeated`` holds the indices of the lines to remove."""
    fingerprints = materialise(_fingerprint_lines(docs, thresholds), "fingerprints")
    duplicate_hashes = (
        fingerprints.groupBy("hash").count().filter("count > 1").select("hash")
    )
    runs = materialise(
        _extend_matches(
            with_group_summary(fingerprints, duplicate_hashes, ["hash"]), thresholds
        ),
        "runs",
    )
    run_stats = runs.groupBy("run").agg(
        F.min("position").alias("earliest"), count("*").alias("copies")
    )
    line_indices = sequence("position.place", col("position.place") + col("lines") - 1)
    return (
        with_group_summary(runs, run_stats.filter("copies > 1"), ["run"])
        .filter("position > earliest")
        .select("position.document", explode(line_indices).alias("place"))
        .groupBy("document")
        .agg(collect_set("place").alias("repeated"))
    )


def _rewrite_texts(docs: DataFrame, thresholds: RunThresholds) -> DataFrame:
    """Return (row, text, n_removed), with duplicate runs removed from ``text``."""
    duplicates = materialise_result(
        docs.sparkSession,
        lambda: _find_duplicate_positions(docs, thresholds),
        "repeated-lines",
    )
    duplicates = broadcast_if_small(duplicates, "repeated", item_bytes=4)
    text = col("row.text")
    duplicate_indices = col("repeated")

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(places(F.size(lines)), duplicate_indices)
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    rows = (
        with_row_struct(docs)
        .select("row", _document_key().alias("document"))
        .join(duplicates, "document", "left")
    )
    return rows.select(
        "row",
        when(duplicate_indices.isNull(), text)
        .otherwise(let(split(text, _LINE_BREAK_PATTERN), join_remaining_lines))
        .alias("text"),
        coalesce(array_size(duplicate_indices), lit(0)).cast("long").alias("n_removed"),
    )


def remove_repeated_lines(
    docs: DataFrame, thresholds: RunThresholds = RunThresholds()
) -> DataFrame:
    """Return (doc_id, text, n_removed) for every row, removing runs of lines that also start at an earlier position.

    Positions are ordered by doc_id, then by line index. Lines are trimmed of surrounding whitespace and
    compared by 64-bit hashes. Blank lines aren't counted, and are kept or removed with the preceding line.

    Null and empty texts are unchanged. Duplicate rows count as one document and get the same result; different
    texts with the same doc_id are ordered by hash. A row with a null doc_id is unchanged and causes no removals.
    Other columns are ignored, and empty input gives an empty result.
    """
    return _rewrite_texts(docs, thresholds).select("row.doc_id", "text", "n_removed")


def strip_repeated_lines(
    docs: DataFrame, thresholds: RunThresholds = RunThresholds()
) -> DataFrame:
    """Apply ``remove_repeated_lines``, preserving all columns and dropping rows that become blank as a result."""
    rows = _rewrite_texts(docs, thresholds).filter(
        (col("n_removed") == 0) | col("text").rlike(NON_WHITESPACE_PATTERN)
    )
    return rows.select(col("row").withField("text", col("text")).alias("row")).select(
        "row.*"
    )
