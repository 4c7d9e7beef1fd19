"""Data quality checks for rows that cleaning rejects and errors that it cannot detect."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    length,
    lit,
    regexp_extract,
    struct,
    when,
)

from tillroll.functions.money import exact_total, sum_or_zero
from tillroll.functions.parsing import (
    finite_or_null,
    is_blank,
    parse_number,
    text_or_null,
    parse_timestamp,
)
from tillroll.functions.sets import set_digest
from tillroll.functions.times import MINUTES_PER_DAY, minutes_between
from tillroll.operators import audit, cleaning
from tillroll.operators.ordered import (
    exact_median,
    running_max,
    with_running_aggregates,
)
from tillroll.operators.spreading import with_lookup_join_hint
from tillroll.schema import LINE_COLUMNS, NUMBER_COLUMNS, require_columns
from tillroll.workspace import materialise


def with_failed_step(raw: DataFrame) -> DataFrame:
    """Add a ``step`` column to the unmodified raw rows: the first failed check (date, price or quantity), or null."""
    validated = cleaning.cast_columns(
        raw.withColumn("original", struct("*"))
    ).withColumn("step", audit.outcome())
    is_invalid = col("step").isin(audit.BAD_DATE, audit.BAD_PRICE, audit.BAD_QUANTITY)
    return validated.select("original.*", when(is_invalid, col("step")).alias("step"))


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Return raw rows with an invalid date, price or quantity, including duplicates, with their first failed step."""
    return (
        with_failed_step(raw).filter("step IS NOT NULL").select(*LINE_COLUMNS, "step")
    )


def duplicate_lines(raw: DataFrame) -> DataFrame:
    """Return rows that are duplicated after type casting, with their occurrence counts."""
    return audit.count_copies(cleaning.parse_invoice_dates(raw)).filter("copies > 1")


def raw_column_profile(raw: DataFrame) -> DataFrame:
    """Profile each raw column: null, blank, unparseable and distinct counts, maximum length and most frequent value.

    Values are grouped and counted first, so each distinct value is parsed only once.
    """
    require_columns(raw, LINE_COLUMNS)
    value_counts = (
        raw.unpivot([], list(LINE_COLUMNS), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    column_names = raw.sparkSession.range(0, 1, numPartitions=1).select(
        explode(lit(list(LINE_COLUMNS))).alias("column_name")
    )
    column = col("column_name")
    value = col("value")
    is_unparseable = value.isNotNull() & (
        when(column.isin(*NUMBER_COLUMNS), finite_or_null("number").isNull())
        .when(column == "invoice_date", parse_timestamp("value").isNull())
        .otherwise(False)
    )

    def count_where(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("count")))

    return (
        value_counts.withColumns(
            {"value": text_or_null("value"), "number": parse_number("value")}
        )
        .unionByName(column_names, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            sum_or_zero("count").alias("row_count"),
            count_where(value.isNull()).alias("missing"),
            count_where(is_blank("value")).alias("blank"),
            count_where(is_unparseable).alias("unreadable"),
            count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
            F.min(when(value.isNotNull(), struct(-col("count"), value)))["value"].alias(
                "top_value"
            ),
            F.max(when(value.isNotNull(), col("count"))).alias("top_count"),
        )
    )


def missing_invoice_numbers(raw: DataFrame) -> DataFrame:
    """Find invoice numbers missing from the cleaned tables: gaps in the raw sequence and fully rejected invoices.

    Sales and cancellations share one number sequence, so letter prefixes are ignored.
    """
    number = (
        regexp_extract("invoice_no", r"\A[A-Za-z ]*(\d{1,18})\z", 1)
        .try_cast("long")
        .alias("number")
    )
    is_valid = col("invoice_date").isNotNull() & (
        cleaning.is_sale() | cleaning.is_cancellation()
    )
    numbers = (
        cleaning.cast_columns(raw)
        .groupBy(number)
        .agg(bool_or(is_valid).alias("kept"))
        .dropna()
    )
    gap_sql = "previous + 1, number - 1, 'never arrived'"
    rejected_sql = "IF(kept, NULL, number), number, 'all lines rejected'"
    return (
        with_running_aggregates(
            numbers,
            [],
            ["number"],
            {"previous": running_max(col("number"))},
            include_current=False,
        )
        .selectExpr(
            f"stack(2, {gap_sql}, {rejected_sql}) AS (first_missing, last_missing, reason)"
        )
        .filter("first_missing <= last_missing")
    )


def inconsistent_invoices(sales: DataFrame) -> DataFrame:
    """Find invoices whose lines have conflicting customers, countries or timestamps. Summaries may double-count them."""
    headers = (
        sales.filter("invoice_no IS NOT NULL")
        .groupBy("invoice_no", "customer_id", "country")
        .agg(
            F.min("invoice_date").alias("first_date"),
            F.max("invoice_date").alias("last_date"),
            count("*").alias("lines"),
            exact_total().alias("revenue"),
        )
    )
    return (
        headers.groupBy("invoice_no")
        .agg(
            count_distinct("customer_id").alias("customers"),
            count_distinct("country").alias("countries"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("lines").alias("line_count"),
            exact_total().alias("order_value"),
        )
        .filter("customers > 1 OR countries > 1 OR last_date > first_date")
    )


def double_processed_invoices(
    sales: DataFrame, max_gap_minutes: int = MINUTES_PER_DAY
) -> DataFrame:
    """Find likely duplicate orders: same customer, stock codes, quantities and prices within ``max_gap_minutes``."""
    item_columns = ("stock_code", "quantity", "unit_price")
    orders = (
        sales.filter(cleaning.is_registered() & col("invoice_no").isNotNull())
        .groupBy("customer_id", "invoice_no", *item_columns)
        .agg(F.min("invoice_date").alias("ordered_at"), exact_total().alias("revenue"))
        .groupBy("customer_id", "invoice_no")
        .agg(
            F.min("ordered_at").alias("ordered_at"),
            exact_total().alias("order_value"),
            set_digest(*item_columns).alias("content"),
        )
    )
    sort_keys = ["ordered_at", "invoice_no"]
    with_previous_order = with_running_aggregates(
        orders,
        ["customer_id", "content"],
        sort_keys,
        {"earlier": running_max(struct(*sort_keys))},
        include_current=False,
    )
    return with_previous_order.select(
        "customer_id",
        "invoice_no",
        col("earlier.invoice_no").alias("earlier_invoice_no"),
        minutes_between(col("earlier.ordered_at"), col("ordered_at")).alias(
            "gap_minutes"
        ),
        "order_value",
    ).filter(col("gap_minutes") <= max_gap_minutes)


def price_outliers(sales: DataFrame, factor: float = 5.0) -> DataFrame:
    """Find lines priced more than ``factor`` times above or below the exact median price of their stock code."""
    columns = ("invoice_no", "stock_code", "invoice_date", "quantity", "unit_price")
    lines = materialise(
        sales.filter("stock_code IS NOT NULL").select(*columns), "lines"
    )
    price = col("unit_price")
    median = col("median_price")
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    medians = materialise(
        exact_median(lines, ["stock_code"], "unit_price", "median_price"), "medians"
    )
    flagged = lines.join(with_lookup_join_hint(medians), "stock_code").select(
        *columns, median, direction.alias("direction")
    )
    return flagged.filter("direction IS NOT NULL")
