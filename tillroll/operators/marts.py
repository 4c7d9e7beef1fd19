"""Build the nine mart tables used by reports and dashboards, and the control totals that reconcile them."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tillroll.functions.money import AMOUNT_OVERFLOW_THRESHOLD, exact_total, sum_or_zero
from tillroll.functions.parsing import DAY_FIRST_FORMAT, DateFormats
from tillroll.operators.audit import clean_with_audit
from tillroll.operators.customers import customer_segments
from tillroll.operators.frames import union_by_name
from tillroll.operators.products import top_product_lines, top_products
from tillroll.operators.revenue import monthly_revenue, revenue_by_country
from tillroll.operators.summary import conversion_funnel
from tillroll.workspace import Store, run_concurrently, materialise

logger = logging.getLogger(__name__)

# The aggregate function and column used to compute each derived table's control total.
CONTROL_TOTALS = {
    "sales_clean": (exact_total, "revenue"),
    "cancellations": (sum_or_zero, "quantity"),
    "monthly_revenue": (exact_total, "total_revenue"),
    "revenue_by_country": (exact_total, "total_revenue"),
    "top_products": (exact_total, "total_revenue"),
    "customer_segments": (exact_total, "monetary"),
    "conversion_funnel": (sum_or_zero, "count"),
    "cleaning_log": (sum_or_zero, "rows_removed"),
}
DERIVED_TABLES = tuple(CONTROL_TOTALS)
MART_TABLES = ("sales_raw", *DERIVED_TABLES)


def aggregate_to_orders(sales: DataFrame) -> DataFrame:
    """Aggregate sales lines to order grain. Analyses that ignore products give the same result on far fewer rows."""
    return sales.groupBy(
        "invoice_no",
        "invoice_date",
        "customer_id",
        "customer_type",
        "country",
        "year",
        "month",
    ).agg(exact_total().alias("revenue"), F.sum("quantity").alias("quantity"))


def _warn_of_unsummable_lines(sales: DataFrame) -> None:
    """Log a warning if any line's revenue reaches the overflow threshold.

    If a persisted table has no such lines, Parquet statistics let Spark skip the data scan.
    """
    if count := sales.filter(col("revenue") >= AMOUNT_OVERFLOW_THRESHOLD).count():
        logger.warning(
            "%d clean lines have a revenue of %.3g or more, and are in no total",
            count,
            AMOUNT_OVERFLOW_THRESHOLD,
        )


def build_marts(
    raw: DataFrame,
    store: Store = materialise,
    date_format: DateFormats = DAY_FIRST_FORMAT,
) -> dict[str, DataFrame]:
    """Build the nine mart tables and return them keyed by name.

    ``store(df, name)`` writes each derived table and returns the persisted DataFrame.

    The raw lines are cleaned once. The persisted sales are then read for the product summary and
    for an order-level aggregate, which the other four summaries reuse.
    """
    spark = raw.sparkSession
    sales, cancellations, audit_log = clean_with_audit(raw, store, date_format)
    builders = {
        "monthly_revenue": monthly_revenue,
        "revenue_by_country": revenue_by_country,
        "customer_segments": customer_segments,
        "conversion_funnel": conversion_funnel,
    }

    def build_order_summaries() -> dict[str, DataFrame]:
        orders = materialise(aggregate_to_orders(sales), "orders")
        summaries = run_concurrently(
            spark,
            *(
                lambda name=name: store(builders[name](orders), name)
                for name in builders
            ),
        )
        return dict(zip(builders, summaries))

    def build_product_summary() -> DataFrame:
        _warn_of_unsummable_lines(sales)
        return store(top_products(top_product_lines(sales)), "top_products")

    tables, products = run_concurrently(
        spark, build_order_summaries, build_product_summary
    )
    tables.update(
        sales_raw=raw,
        sales_clean=sales,
        cancellations=cancellations,
        top_products=products,
        cleaning_log=audit_log,
    )
    return {name: tables[name] for name in MART_TABLES}


def control_totals(
    tables: Mapping[str, DataFrame], name_column: str = "table_name"
) -> DataFrame:
    """Return each table's row count and control total for reconciling a run. The raw table's total is null."""

    def summarise_table(name: str, table: DataFrame) -> DataFrame:
        agg_func, column = CONTROL_TOTALS.get(name, (lit, None))
        total = agg_func(column).cast("double").alias("control_total")
        return table.agg(
            lit(name).alias(name_column), F.count("*").alias("row_count"), total
        )

    return union_by_name(summarise_table(name, table) for name, table in tables.items())


def text_table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows, columns and empty strings in each all-string table."""

    def profile_table(name: str, table: DataFrame) -> DataFrame:
        empty_cells = sum(count_if(table[column] == "") for column in table.columns)
        return table.agg(
            lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            lit(len(table.columns)).alias("column_count"),
            empty_cells.alias("empty_cells"),
        )

    return union_by_name(profile_table(name, table) for name, table in tables.items())
