"""Clean raw invoice lines and split them into sales and cancellations.

Three terms are used throughout the library:

* A *typed row* has a valid date, parsed numeric columns and nulls in place of missing-value markers.
* A *cancelled line* is a distinct typed row whose invoice number starts with a capital C.
* A *clean line* is any other distinct typed row with a positive price and quantity.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, hour, inline, month, struct, when, year

from tillroll.functions.money import line_amount
from tillroll.functions.parsing import (
    DAY_FIRST_FORMAT,
    DateFormats,
    finite_or_null,
    is_blank,
    parse_number,
    text_or_null,
    parse_timestamp,
)
from tillroll.functions.times import month_label, weekday_name
from tillroll.operators.spreading import repartition_by_invoice
from tillroll.schema import (
    CANCELLATION_PREFIX,
    GUEST,
    GUEST_ID,
    LINE_COLUMNS,
    NUMBER_COLUMNS,
    REGISTERED,
    TEXT_COLUMNS,
    require_columns,
)


def is_cancellation(prefix: str = CANCELLATION_PREFIX) -> Column:
    """Return whether the invoice number has the cancellation prefix; false if it is null."""
    return col("invoice_no").isNotNull() & col("invoice_no").startswith(prefix)


def is_positive(col_name: str) -> Column:
    """Return whether the column is non-null and greater than 0."""
    return F.expr(f"{col_name} IS NOT NULL AND {col_name} > 0")


def is_sale() -> Column:
    """Return whether a typed row is a sale: not cancelled, with a positive price and quantity."""
    return ~is_cancellation() & is_positive("unit_price") & is_positive("quantity")


def is_guest() -> Column:
    """Return whether a typed row has a null or blank customer_id."""
    return col("customer_id").isNull() | is_blank("customer_id")


def is_registered() -> Column:
    """Return whether a clean line belongs to a registered customer."""
    return col("customer_type") == REGISTERED


def account() -> Column:
    """Return a clean line's customer_id, or null for guests.

    This checks customer_type because a real customer ID may equal the guest placeholder.
    """
    return when(is_registered(), col("customer_id")).alias("customer_id")


def registered_invoice_no() -> Column:
    """Return a clean line's invoice_no, or null for guests so their orders add no groups to per-customer counts."""
    return when(is_registered(), col("invoice_no")).alias("invoice_no")


def _parse_once(lines: DataFrame, parsed_cols: dict[str, Column]) -> DataFrame:
    """Replace columns with parsed values that downstream filters reuse.

    Predicate pushdown through a plain projection duplicates the parse expression. A single-row
    generator blocks pushdown for these columns only, so filters on other columns still reach the scan.
    """
    passthrough_cols = [name for name in lines.columns if name not in parsed_cols]
    parsed_struct = struct(*(expr.alias(name) for name, expr in parsed_cols.items()))
    return lines.select(*passthrough_cols, inline(array(parsed_struct)))


def cast_columns(
    raw: DataFrame, date_format: DateFormats = DAY_FIRST_FORMAT
) -> DataFrame:
    """Cast the eight line columns to their types, with null for unparseable values. Other columns pass through."""
    require_columns(raw, LINE_COLUMNS)
    parsed_cols = {name: parse_number(name) for name in NUMBER_COLUMNS}
    parsed_cols["invoice_date"] = parse_timestamp("invoice_date", date_format)
    cleaned_cols = {name: finite_or_null(name) for name in NUMBER_COLUMNS}
    cleaned_cols |= {name: text_or_null(name) for name in TEXT_COLUMNS}
    return _parse_once(raw, parsed_cols).select(
        *(
            cleaned_cols[name].alias(name) if name in cleaned_cols else name
            for name in raw.columns
        )
    )


def parse_invoice_dates(
    raw: DataFrame, date_format: DateFormats = DAY_FIRST_FORMAT
) -> DataFrame:
    """Cast and select the eight line columns, dropping rows without a valid date. Duplicates are kept."""
    return (
        cast_columns(raw, date_format)
        .filter("invoice_date IS NOT NULL")
        .select(*LINE_COLUMNS)
    )


def add_calendar_columns(lines: DataFrame) -> DataFrame:
    """Add year, month, month_name, day_of_week and hour, derived from the invoice date."""
    return lines.withColumns(
        {
            "year": year("invoice_date"),
            "month": month("invoice_date"),
            "month_name": month_label("invoice_date"),
            "day_of_week": weekday_name("invoice_date"),
            "hour": hour("invoice_date"),
        }
    )


def drop_exact_duplicates(lines: DataFrame) -> DataFrame:
    """Deduplicate typed rows, repartitioning first so per-task memory doesn't grow with the table."""
    return repartition_by_invoice(lines).distinct()


def split_cancellations(
    lines: DataFrame, prefix: str = CANCELLATION_PREFIX
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (non-cancelled, cancelled) DataFrames."""
    return lines.filter(~is_cancellation(prefix)), lines.filter(is_cancellation(prefix))


def drop_bad_prices(lines: DataFrame) -> DataFrame:
    """Drop typed rows without a positive price, such as stock corrections and written-off debts."""
    return lines.filter(is_positive("unit_price"))


def drop_bad_quantities(lines: DataFrame) -> DataFrame:
    """Drop typed rows without a positive quantity. Fractional quantities are kept."""
    return lines.filter(is_positive("quantity"))


def flag_guest_customers(lines: DataFrame, placeholder: str = GUEST_ID) -> DataFrame:
    """Add customer_type and give guests a placeholder ID so their revenue is still reported."""
    guest_condition = is_guest()
    return lines.withColumns(
        {
            "customer_id": when(guest_condition, placeholder).otherwise(
                col("customer_id")
            ),
            "customer_type": when(guest_condition, GUEST).otherwise(REGISTERED),
        }
    )


def add_line_revenue(lines: DataFrame) -> DataFrame:
    """Add revenue as quantity times unit price, rounded to two decimal places per line."""
    return lines.withColumn("revenue", line_amount(col("quantity"), col("unit_price")))


def filter_sales(typed_rows: DataFrame) -> DataFrame:
    """Filter typed rows to sales and add the derived columns of a clean line. Duplicates are kept."""
    non_cancelled, _ = split_cancellations(typed_rows)
    return (
        non_cancelled.transform(drop_bad_prices)
        .transform(drop_bad_quantities)
        .transform(add_calendar_columns)
        .transform(flag_guest_customers)
        .transform(add_line_revenue)
    )


def filter_cancellations(typed_rows: DataFrame) -> DataFrame:
    """Filter typed rows to cancellations, regardless of price, quantity or customer. Duplicates are kept."""
    return add_calendar_columns(typed_rows.filter(is_cancellation()))


def clean_sales(raw: DataFrame) -> DataFrame:
    """Return the clean lines of ``raw``, the fact table that every analysis reads.

    Deduplication runs before guests get their placeholder ID, so two lines that differ only in how
    the missing customer_id is represented are both kept.
    """
    return filter_sales(drop_exact_duplicates(parse_invoice_dates(raw)))


def sales_with_repeats(raw: DataFrame) -> DataFrame:
    """Return the clean lines of ``raw`` without deduplicating them.

    Deduplication shuffles all eight columns. An analysis that needs only distinct values, minima
    and maxima gets the same result from these rows and benefits from column pruning.
    """
    return filter_sales(parse_invoice_dates(raw))


def cancelled_lines(raw: DataFrame) -> DataFrame:
    """Return the cancelled lines of ``raw``. The prefix filter is pushed down, so no other rows are parsed."""
    require_columns(raw, LINE_COLUMNS)
    return add_calendar_columns(
        drop_exact_duplicates(parse_invoice_dates(raw.filter(is_cancellation())))
    )


def merchandise(lines: DataFrame, charge_codes: DataFrame) -> DataFrame:
    """Return the lines that have a stock code, excluding codes for shipping and other charges."""
    return lines.filter("stock_code IS NOT NULL").join(
        charge_codes.select("stock_code"), "stock_code", "left_anti"
    )
