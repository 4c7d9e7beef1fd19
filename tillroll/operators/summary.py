"""Summary metrics: order value, the conversion funnel and the single-row run summary."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    struct,
    when,
)

from tillroll.functions.money import (
    exact_total,
    rounded_mean,
    rounded_percent,
    sum_or_zero,
)
from tillroll.functions.times import month_label, month_start
from tillroll.operators.cleaning import is_registered
from tillroll.operators.frames import combine_summaries
from tillroll.operators.scoring import quantile_score
from tillroll.schema import PRODUCT_KEYS
from tillroll.workspace import materialise

# Maps each funnel stage label to its metric column.
FUNNEL_STAGES = {
    "1. Total Orders Placed": "total_orders",
    "2. Orders With Revenue": "paid_orders",
    "3. Registered Customers": "total_customers",
    "4. Repeat Customers": "repeat_customers",
}

SUMMARY_COLUMNS = (
    "raw_rows",
    "clean_rows",
    "cancelled_rows",
    "clean_pct",
    "total_revenue",
    "total_orders",
    "avg_order_value",
    "cancellation_rate",
    "total_customers",
    "repeat_customers",
    "repeat_rate",
    "best_month",
    "top_country",
    "top_product",
    "top_product_revenue",
)


def order_value(sales: DataFrame) -> DataFrame:
    """Return one row with total revenue, order count, paid order count and average order value, including guests.

    Lines without an invoice number count towards total revenue but are excluded from the order metrics.
    """
    has_invoice_no = col("invoice_no").isNotNull()
    invoices = sales.groupBy("invoice_no").agg(exact_total().alias("revenue"))
    return invoices.agg(
        exact_total().alias("total_revenue"),
        count("invoice_no").alias("total_orders"),
        count_if(has_invoice_no & (col("revenue") > 0)).alias("paid_orders"),
        rounded_mean(
            exact_total(when(has_invoice_no, col("revenue"))), count("invoice_no")
        ).alias("avg_order_value"),
    )


def order_value_quartiles(sales: DataFrame) -> DataFrame:
    """Return each order with its value and exact value quartile (1 to 4)."""
    orders = (
        sales.filter("invoice_no IS NOT NULL")
        .groupBy("invoice_no")
        .agg(count("*").alias("line_count"), exact_total().alias("order_value"))
    )
    return quantile_score(materialise(orders, "orders"), "order_value", "value_score")


def cancellation_rate(sales: DataFrame, cancelled: DataFrame) -> DataFrame:
    """Return one row with order and cancellation invoice counts, and cancellations as a percentage of their sum."""
    counts = combine_summaries(
        sales.agg(count_distinct("invoice_no").alias("orders")),
        cancelled.agg(count_distinct("invoice_no").alias("cancelled_invoices")),
    )
    total_invoices = col("orders") + col("cancelled_invoices")
    return counts.withColumn(
        "cancellation_rate", rounded_percent("cancelled_invoices", total_invoices)
    )


def repeat_customer_rate(sales: DataFrame) -> DataFrame:
    """Return one row with the registered customer count, and the count and percentage with more than one order."""
    customers = (
        sales.filter(is_registered())
        .groupBy("customer_id")
        .agg(count_distinct("invoice_no").alias("orders"))
    )
    counts = customers.agg(
        count("*").alias("total_customers"),
        count_if(col("orders") > 1).alias("repeat_customers"),
    )
    return counts.withColumn(
        "repeat_rate", rounded_percent("repeat_customers", "total_customers")
    )


def row_retention(
    raw: DataFrame, sales: DataFrame, cancelled: DataFrame, lines: str | None = None
) -> DataFrame:
    """Return one row with raw, clean and cancelled row counts, and clean rows as a percentage of raw rows.

    If ``sales`` is pre-aggregated, ``lines`` names its line count column.
    """
    counts = combine_summaries(
        raw.agg(count("*").alias("raw_rows")),
        sales.agg((sum_or_zero(lines) if lines else count("*")).alias("clean_rows")),
        cancelled.agg(count("*").alias("cancelled_rows")),
    )
    return counts.withColumn("clean_pct", rounded_percent("clean_rows", "raw_rows"))


def conversion_funnel(sales: DataFrame) -> DataFrame:
    """Return four funnel stages, from orders placed to repeat customers, as counts and percentages of total orders."""
    orders = sales.groupBy("invoice_no", "customer_id", "customer_type").agg(
        exact_total().alias("revenue")
    )
    orders = materialise(orders, "orders")
    stages = [
        struct(lit(label).alias("stage"), col(metric).alias("count"))
        for label, metric in FUNNEL_STAGES.items()
    ]
    return (
        combine_summaries(order_value(orders), repeat_customer_rate(orders))
        .select("total_orders", inline(array(*stages)))
        .select(
            "stage",
            "count",
            rounded_percent("count", "total_orders").alias("pct_of_top"),
        )
    )


def _top_group_by_revenue(sales: DataFrame, *keys: str) -> DataFrame:
    """Return the highest-revenue group, breaking ties by ascending key. Groups with a null key are excluded."""
    group_revenue = (
        sales.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(exact_total().alias("revenue"))
    )
    return group_revenue.orderBy(desc("revenue"), *keys).limit(1)


def sales_summary(raw: DataFrame, sales: DataFrame, cancelled: DataFrame) -> DataFrame:
    """Return one row of summary metrics, aggregating sales by order and by product in a single scan."""
    order_keys = [
        "invoice_no",
        "customer_id",
        "customer_type",
        "country",
        "month_start",
    ]
    totals = materialise(
        sales.withColumn("month_start", month_start("invoice_date"))
        .groupingSets([order_keys, PRODUCT_KEYS], *order_keys, *PRODUCT_KEYS)
        .agg(count("*").alias("lines"), exact_total().alias("revenue")),
        "sums",
    )
    orders = totals.filter("month_start IS NOT NULL")
    return combine_summaries(
        row_retention(raw, orders, cancelled, lines="lines"),
        order_value(orders),
        cancellation_rate(orders, cancelled),
        repeat_customer_rate(orders),
        _top_group_by_revenue(orders, "month_start").select(
            month_label("month_start").alias("best_month")
        ),
        _top_group_by_revenue(orders, "country").selectExpr("country AS top_country"),
        _top_group_by_revenue(totals, *PRODUCT_KEYS).selectExpr(
            "description AS top_product", "revenue AS top_product_revenue"
        ),
    ).select(*SUMMARY_COLUMNS)
