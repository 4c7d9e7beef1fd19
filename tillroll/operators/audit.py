"""Audit log for data cleaning: how many rows each step removed, and why.

The log is built from per-outcome counts of raw rows and distinct lines. These counts are
additive, so they can come from a single batch job or from streaming micro-batches.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    format_number,
    format_string,
    inline,
    lit,
    struct,
    when,
)

from tillroll.functions.money import sum_or_zero
from tillroll.functions.parsing import DAY_FIRST_FORMAT, DateFormats
from tillroll.operators import cleaning
from tillroll.operators.spreading import repartition_by_invoice
from tillroll.schema import GUEST, GUEST_ID, LINE_COLUMNS, REGISTERED
from tillroll.workspace import Store, run_concurrently, materialise

# Cleaning steps, in the order they are applied.
BAD_DATE = "1-date-parse"
DUPLICATE = "2-duplicates"
CANCELLATION = "3-cancellations"
BAD_PRICE = "4-bad-prices"
BAD_QUANTITY = "5-bad-quantity"
GUEST_CHECKOUT = "6-guest-customers"

REMOVAL_REASONS = {
    BAD_DATE: "The invoice date is missing or isn't a real day-first time",
    DUPLICATE: "Equal in all eight values to a row that was kept",
    CANCELLATION: "Cancellation lines, kept in a table of their own",
    BAD_PRICE: "The unit price is missing, unreadable or not above zero",
    BAD_QUANTITY: "The quantity is missing, unreadable or not above zero",
    GUEST_CHECKOUT: f"%s clean lines name no customer; they stay in the sales under the id {GUEST_ID}",
}


class CleaningResult(NamedTuple):
    """The three outputs of a cleaning run."""

    sales: DataFrame
    cancelled: DataFrame
    log: DataFrame


def outcome() -> Column:
    """Classify a typed row by the first cleaning step that removes it, or by customer type if it is a valid sale."""
    return (
        when(col("invoice_date").isNull(), BAD_DATE)
        .when(cleaning.is_cancellation(), CANCELLATION)
        .when(~cleaning.is_positive("unit_price"), BAD_PRICE)
        .when(~cleaning.is_positive("quantity"), BAD_QUANTITY)
        .when(cleaning.is_guest(), GUEST)
        .otherwise(REGISTERED)
    )


def count_copies(typed_lines: DataFrame) -> DataFrame:
    """Deduplicate lines, recording each line's number of occurrences in ``copies``."""
    return (
        repartition_by_invoice(typed_lines)
        .groupBy(*LINE_COLUMNS)
        .agg(F.count("*").alias("copies"))
    )


def count_by_outcome(
    df: DataFrame, outcome_col: Column, raw_rows: Column, lines: Column
) -> DataFrame:
    """Group ``df`` by ``outcome_col`` and sum the raw row and distinct line counts that each row represents."""
    return df.groupBy(outcome_col.alias("outcome")).agg(
        F.sum(raw_rows).alias("raw_rows"), F.sum(lines).alias("lines")
    )


def cleaning_log_from_counts(outcome_counts: DataFrame) -> DataFrame:
    """Return one (step, rows_removed, reason) row per step. The date step is omitted if it removed no rows."""
    outcome_col = col("outcome")

    def sum_for_outcome(name: str, count_col: str = "lines") -> Column:
        return sum_or_zero(when(outcome_col == name, col(count_col)))

    removed_counts = {
        BAD_DATE: sum_for_outcome(BAD_DATE, "raw_rows"),
        DUPLICATE: sum_or_zero(
            when(outcome_col != BAD_DATE, col("raw_rows") - col("lines"))
        ),
        CANCELLATION: sum_for_outcome(CANCELLATION),
        BAD_PRICE: sum_for_outcome(BAD_PRICE),
        BAD_QUANTITY: sum_for_outcome(BAD_QUANTITY),
        GUEST_CHECKOUT: lit(0).cast("long"),
    }
    reasons = {step: lit(reason) for step, reason in REMOVAL_REASONS.items()}
    reasons[GUEST_CHECKOUT] = format_string(
        REMOVAL_REASONS[GUEST_CHECKOUT], format_number(sum_for_outcome(GUEST), 0)
    )
    steps = [
        struct(
            lit(step).alias("step"),
            count.alias("rows_removed"),
            reasons[step].alias("reason"),
        )
        for step, count in removed_counts.items()
    ]
    return (
        outcome_counts.agg(array(*steps).alias("steps"))
        .select(inline("steps"))
        .filter((col("step") != BAD_DATE) | (col("rows_removed") > 0))
    )


def _build_cleaning_log(lines: DataFrame) -> DataFrame:
    return cleaning_log_from_counts(
        count_by_outcome(lines, outcome(), raw_rows=col("copies"), lines=lit(1))
    )


def cleaning_log(
    raw: DataFrame, date_format: DateFormats = DAY_FIRST_FORMAT
) -> DataFrame:
    """Build the cleaning log for ``raw`` in one pass. Each row is attributed to the first step that removes it."""
    return _build_cleaning_log(count_copies(cleaning.cast_columns(raw, date_format)))


def clean_with_audit(
    raw: DataFrame,
    store: Store = materialise,
    date_format: DateFormats = DAY_FIRST_FORMAT,
) -> CleaningResult:
    """Clean ``raw`` into sales_clean, cancellations and cleaning_log, with one scan, one parse and one shuffle.

    ``store(df, name)`` writes each output and returns the written table.
    """
    lines = count_copies(cleaning.cast_columns(raw, date_format)).persist()
    try:
        valid_date_lines = lines.filter("invoice_date IS NOT NULL").drop("copies")
        outputs = {
            "sales_clean": cleaning.filter_sales(valid_date_lines),
            "cancellations": cleaning.filter_cancellations(valid_date_lines),
            "cleaning_log": _build_cleaning_log(lines),
        }
        return CleaningResult(
            *run_concurrently(
                raw.sparkSession,
                *(partial(store, df, name) for name, df in outputs.items()),
            )
        )
    finally:
        lines.unpersist()
