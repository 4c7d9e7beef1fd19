"""Customer retention: monthly cohorts, repurchase intervals and time to second order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    median,
    product,
    when,
)

from tillroll.functions.money import exact_total, percent
from tillroll.functions.times import (
    MINUTES_PER_DAY,
    days_between,
    month_from_number,
    month_number,
)
from tillroll.operators.cleaning import account, registered_invoice_no
from tillroll.operators.frames import fill_gaps, top_per_group, with_scalars
from tillroll.operators.ordered import running_max, with_running_aggregates
from tillroll.workspace import materialise


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention for each acquisition cohort, through the last month with a sale.

    Windows process one row per customer and month, then one row per cohort and month.
    """
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    cohort_activity = (
        sales.groupBy(account(), month_number("invoice_date").alias("month"))
        .agg(exact_total().alias("revenue"))
        .withColumn("cohort", when(col("customer_id").isNotNull(), first_month))
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_customers"), exact_total().alias("total_revenue"))
        .withColumn("last_month", F.max("month").over(Window.partitionBy()))
        .filter("cohort IS NOT NULL")
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return fill_gaps(
        cohort_activity, "month", ["cohort"], until=col("last_month")
    ).select(
        month_from_number(col("cohort")).alias("cohort_month"),
        (col("month") - col("cohort")).alias("months_since"),
        cohort_size.alias("cohort_size"),
        "active_customers",
        "total_revenue",
        percent("active_customers", cohort_size).alias("retention_pct"),
    )


def _orders_and_latest_sale(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return registered customers' orders and a single-row DataFrame with the latest sale time, including guest sales.

    Each order takes the timestamp of its earliest line.
    """
    orders = sales.groupBy(account(), registered_invoice_no()).agg(
        F.min("invoice_date").alias("ordered_at"),
        F.max("invoice_date").alias("last_line_at"),
    )
    orders = materialise(orders, "orders")
    return orders.drop("last_line_at").dropna(), orders.agg(
        F.max("last_line_at").alias("latest_sale")
    )


def repurchase_intervals(sales: DataFrame) -> DataFrame:
    """Summarise the gaps between each repeat customer's orders, flagging those inactive for longer than their longest gap.

    The exact median stores one count per distinct gap. A customer's gaps are whole minutes whose sum
    cannot exceed the length of the history, so ten years of data yield fewer than 3,300 distinct values.
    """
    orders, latest_sale = _orders_and_latest_sale(sales)
    aggregates = {"previous_at": running_max(col("ordered_at"))}
    gap_minutes = (col("ordered_at") - col("previous_at")).cast("long") / 60
    gap_stats = (
        with_running_aggregates(
            orders,
            ["customer_id"],
            ["ordered_at", "invoice_no"],
            aggregates,
            include_current=False,
        )
        .groupBy("customer_id")
        .agg(
            count("*").alias("orders"),
            (avg(gap_minutes) / MINUTES_PER_DAY).alias("mean_gap_days"),
            (median(gap_minutes) / MINUTES_PER_DAY).alias("median_gap_days"),
            (F.max(gap_minutes) / MINUTES_PER_DAY).alias("max_gap_days"),
            F.max("ordered_at").alias("last_order_at"),
        )
        .filter("orders > 1")
    )
    return (
        with_scalars(gap_stats, latest_sale)
        .withColumn(
            "silent_days", days_between(col("last_order_at"), col("latest_sale"))
        )
        .withColumn("overdue", col("silent_days") > col("max_gap_days"))
        .drop("last_order_at", "latest_sale")
    )


def time_to_second_order(sales: DataFrame) -> DataFrame:
    """Estimate the percentage of new customers who have reordered by the end of each week after their first order.

    Uses the Kaplan-Meier estimator. Customers with no second order are right-censored after their last
    fully observed week, whereas a simple repeat rate would count recently acquired customers as churned.
    """
    orders, latest_sale = _orders_and_latest_sale(sales)
    customers = (
        top_per_group(orders, ["customer_id"], ["ordered_at"], 2)
        .groupBy("customer_id")
        .agg(
            F.min("ordered_at").alias("first_at"),
            expr("max(IF(position = 2, ordered_at, NULL)) AS second_at"),
        )
    )
    duration_days = days_between(col("first_at"), coalesce("second_at", "latest_sale"))
    weekly_counts = (
        with_scalars(customers, latest_sale)
        .groupBy(
            (floor(duration_days / 7) + col("second_at").isNotNull().cast("int"))
            .cast("int")
            .alias("week")
        )
        .agg(count("*").alias("leaving"), count("second_at").alias("reordered"))
        .filter("week > 0")
    )
    survival_probability = product(1 - col("reordered") / col("waiting")).over(
        Window.orderBy("week")
    )
    return (
        fill_gaps(weekly_counts, "week")
        .withColumn("waiting", F.sum("leaving").over(Window.orderBy(desc("week"))))
        .select(
            "week",
            "waiting",
            "reordered",
            (100 * (1 - survival_probability)).alias("reordered_pct"),
        )
    )
