"""Registered customers: recency, frequency and spend, their segments, and how both change over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    floor,
    lead,
    lit,
    row_number,
    sequence,
    when,
)

from tillroll.functions.money import exact_total, to_hundredths, percent
from tillroll.functions.times import days, days_between, month_start
from tillroll.operators.cleaning import (
    account,
    registered_invoice_no,
    is_registered,
    merchandise,
)
from tillroll.operators.frames import top_per_group, with_scalars
from tillroll.operators.ordered import ordinal_rank, with_running_aggregates, total
from tillroll.operators.scoring import add_segment, rfm_scores
from tillroll.operators.spreading import repartition_by_purchase
from tillroll.workspace import materialise

RFM_COLUMNS = ("customer_id", "recency", "frequency", "monetary")
NEW_CUSTOMER = "New"


def _recency() -> Column:
    """Return the number of full 24-hour periods from last_purchase to the snapshot, one day after latest_sale."""
    return (floor(days_between(col("last_purchase"), col("latest_sale"))) + 1).alias(
        "recency"
    )


def rfm_metrics(sales: DataFrame) -> DataFrame:
    """Compute days since last purchase, order count and total spend for each registered customer.

    Guests are aggregated into one intermediate row because their purchases also determine the snapshot time.
    """
    customer_totals = materialise(
        sales.groupBy(account()).agg(
            F.max("invoice_date").alias("last_purchase"),
            count_distinct(registered_invoice_no()).alias("frequency"),
            exact_total().alias("monetary"),
        ),
        "customers",
    )
    latest_sale = customer_totals.agg(F.max("last_purchase").alias("latest_sale"))
    registered_customers = with_scalars(
        customer_totals.filter("customer_id IS NOT NULL"), latest_sale
    )
    return registered_customers.select(
        "customer_id", _recency(), "frequency", "monetary"
    )


def customer_segments(sales: DataFrame) -> DataFrame:
    """Return the RFM metrics, quartile scores and segment for each registered customer."""
    return add_segment(rfm_scores(rfm_metrics(sales)))


def customer_ranks(sales: DataFrame) -> DataFrame:
    """Rank registered customers by order count and by spend, ascending, breaking ties lexicographically by ID."""
    customers = rfm_metrics(sales).drop("recency")
    for metric in ("frequency", "monetary"):
        customers = ordinal_rank(customers, [metric, "customer_id"], f"{metric}_rank")
    return customers


def _period_activity(sales: DataFrame, period: Column) -> DataFrame:
    """Aggregate last purchase, orders started and spend per customer and period. Guests share a null ID."""
    order_periods = sales.groupBy(
        account(), registered_invoice_no(), period.alias("period")
    ).agg(F.max("invoice_date").alias("last_purchase"), exact_total().alias("revenue"))
    first_period = F.min("period").over(Window.partitionBy("customer_id", "invoice_no"))
    return (
        order_periods.withColumn(
            "begins_order",
            col("invoice_no").isNotNull() & (col("period") == first_period),
        )
        .groupBy("customer_id", "period")
        .agg(
            F.max("last_purchase").alias("last_purchase"),
            count_if("begins_order").alias("orders"),
            exact_total().alias("revenue"),
        )
    )


def _segments_by_period(sales: DataFrame, period: Column) -> DataFrame:
    """Compute customer segments as of the end of each period that has a sale.

    The input is scanned once. Each window partition has at most one row per period, regardless of purchase volume.
    """
    activity = materialise(_period_activity(sales, period), "activity")
    periods = activity.groupBy("period").agg(
        F.max("last_purchase").alias("latest_sale")
    )
    periods = materialise(
        periods.withColumn("step", row_number().over(Window.orderBy("period"))),
        "periods",
    )
    period_index = periods.select(
        "period", "step", F.max("step").over(Window.partitionBy()).alias("last_step")
    )
    customer_window = Window.partitionBy("customer_id").orderBy("step")
    running_totals = (
        activity.filter("customer_id IS NOT NULL")
        .join(period_index, "period")
        .select(
            "customer_id",
            "last_purchase",
            F.sum("orders").over(customer_window).alias("frequency"),
            (F.sum(to_hundredths("revenue")).over(customer_window) / 100).alias(
                "monetary"
            ),
            sequence(
                "step", coalesce(lead("step").over(customer_window) - 1, "last_step")
            ).alias("steps"),
        )
    )
    metrics = (
        materialise(running_totals, "standing")
        .withColumn("step", explode("steps"))
        .join(periods, "step")
        .select("period", "customer_id", _recency(), "frequency", "monetary")
    )
    return add_segment(rfm_scores(metrics, ["period"]))


def segment_history(sales: DataFrame) -> DataFrame:
    """Return each customer's point-in-time RFM score and segment at the end of each month with sales."""
    monthly_segments = _segments_by_period(sales, month_start("invoice_date"))
    return monthly_segments.select(
        col("period").alias("as_of_month"), *RFM_COLUMNS, "rfm_score", "segment"
    )


def segment_migration(sales: DataFrame, lookback_days: int = 90) -> DataFrame:
    """Return the customer count and revenue for each segment transition over the last ``lookback_days`` days."""
    orders = materialise(
        sales.groupBy(
            "customer_id", "customer_type", registered_invoice_no(), "invoice_date"
        ).agg(exact_total().alias("revenue")),
        "orders",
    )
    orders = with_scalars(
        orders,
        orders.agg((F.max("invoice_date") - days(lookback_days)).alias("cutoff")),
    )
    orders = orders.withColumn("is_recent", col("invoice_date") > col("cutoff"))
    is_recent = col("period")
    segment = col("segment")
    spend = col("monetary")
    transitions = (
        _segments_by_period(orders, col("is_recent"))
        .groupBy("customer_id")
        .agg(
            coalesce(F.max(when(~is_recent, segment)), lit(NEW_CUSTOMER)).alias(
                "from_segment"
            ),
            F.max(when(is_recent, segment)).alias("to_segment"),
            exact_total(when(is_recent, spend).otherwise(-spend)).alias("revenue"),
        )
        .groupBy("from_segment", "to_segment")
        .agg(count("*").alias("customers"), exact_total().alias("recent_revenue"))
    )
    share = percent(
        "customers", F.sum("customers").over(Window.partitionBy("from_segment"))
    )
    return transitions.select(
        "from_segment",
        "to_segment",
        "customers",
        share.alias("pct_of_from"),
        "recent_revenue",
    )


def segment_top_products(
    sales: DataFrame, charge_codes: DataFrame, n: int = 10
) -> DataFrame:
    """Return each segment's top ``n`` stock codes by revenue, with the share of its customers who bought each."""
    lines = materialise(
        sales.select(
            "customer_id",
            "customer_type",
            "invoice_no",
            "invoice_date",
            "stock_code",
            "revenue",
        ),
        "lines",
    )
    segments = materialise(
        customer_segments(lines).select("customer_id", "segment"), "segments"
    )
    product_totals = (
        repartition_by_purchase(
            merchandise(lines.filter(is_registered()), charge_codes)
        )
        .groupBy("customer_id", "stock_code")
        .agg(exact_total().alias("revenue"))
        .join(segments, "customer_id")
        .groupBy("segment", "stock_code")
        .agg(exact_total().alias("total_revenue"), count("*").alias("buyers"))
    )
    top_products = top_per_group(
        product_totals, ["segment"], [desc("total_revenue"), "stock_code"], n
    )
    return top_products.join(segments.groupBy("segment").count(), "segment").select(
        "segment",
        "position",
        "stock_code",
        "total_revenue",
        "buyers",
        percent("buyers", "count").alias("buyers_pct"),
    )


def customer_concentration(sales: DataFrame) -> DataFrame:
    """Measure revenue concentration among each country's registered customers.

    Returns the revenue shares of the largest customer and the top decile (rounded up to whole customers),
    and the Gini coefficient, which is 0 when all customers spend the same.
    """
    customer_spend = (
        sales.filter(is_registered() & col("country").isNotNull())
        .groupBy("country", "customer_id")
        .agg(F.sum(to_hundredths("revenue")).alias("taken"))
    )
    top_decile_spend = expr("sum(IF(10 * (rank - 1) < rank_overall, taken, 0))")
    return (
        with_running_aggregates(
            customer_spend,
            ["country"],
            [desc("taken"), "customer_id"],
            {"rank": total(lit(1))},
        )
        .groupBy("country")
        .agg(
            count("*").alias("customers"),
            (F.sum("taken") / 100).alias("total_revenue"),
            percent(F.max("taken"), F.sum("taken")).alias("largest_customer_pct"),
            percent(top_decile_spend, F.sum("taken")).alias("top_tenth_pct"),
            expr(
                "try_divide(sum((rank_overall + 1 - 2 * rank) / rank_overall * taken), sum(taken)) AS gini"
            ),
        )
    )
