"""Revenue aggregations by time period and market.

Distinct counts are exact. Spark partitions them by the counted values, so a skewed country or
month doesn't end up in a single task. Windows run only on daily or monthly aggregates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_from_unix_date,
    desc,
    explode,
    format_string,
    lag,
    lead,
    least,
    lit,
    make_date,
    month,
    when,
    year,
)

from tillroll.functions.money import exact_total, to_hundredths, percent, sum_or_zero
from tillroll.functions.times import (
    WEEKDAYS,
    day_number,
    month_from_number,
    month_label,
    month_number,
    month_start,
)
from tillroll.operators.cleaning import account, is_registered
from tillroll.operators.frames import fill_gaps, label_top_n, union_by_name
from tillroll.operators.subtotals import exact_cube
from tillroll.workspace import materialise

MERCHANDISE = "merchandise"
OTHER_COUNTRIES = "Other"


def _revenue() -> Column:
    return exact_total().alias("total_revenue")


def _orders() -> Column:
    return count_distinct("invoice_no").alias("orders")


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Aggregate revenue, orders and units for each month with sales, in chronological order."""
    return (
        sales.groupBy("year", "month")
        .agg(_revenue(), _orders(), F.sum("quantity").alias("items_sold"))
        .withColumn("start", make_date("year", "month", lit(1)))
        .select(
            "year",
            "month",
            month_label("start").alias("month_name"),
            "total_revenue",
            "orders",
            "items_sold",
        )
        .orderBy("year", "month")
    )


def monthly_growth(sales: DataFrame) -> DataFrame:
    """Compute each calendar month's revenue, month-over-month and year-over-year growth, and year-to-date revenue."""
    monthly_totals = sales.groupBy(month_number("invoice_date").alias("number")).agg(
        sum_or_zero(to_hundredths("revenue")).alias("taken")
    )
    start_date = month_from_number(col("number"))
    revenue_hundredths = col("taken")

    def growth_pct(lag_months: int) -> Column:
        baseline = lag(revenue_hundredths, lag_months).over(Window.orderBy("number"))
        return percent(revenue_hundredths - baseline, baseline)

    return fill_gaps(monthly_totals, "number").select(
        year(start_date).alias("year"),
        month(start_date).alias("month"),
        (revenue_hundredths / 100).alias("total_revenue"),
        growth_pct(1).alias("mom_growth_pct"),
        growth_pct(12).alias("yoy_growth_pct"),
        (
            F.sum(revenue_hundredths).over(
                Window.partitionBy(year(start_date)).orderBy("number")
            )
            / 100
        ).alias("ytd_revenue"),
    )


def _country_orders(sales: DataFrame) -> DataFrame:
    """Pre-aggregate lines to order grain, because Spark duplicates every input row once per distinct count."""
    valid_sales = sales.filter("country IS NOT NULL")
    return valid_sales.groupBy("country", "invoice_no", "customer_id").agg(
        exact_total().alias("revenue")
    )


def revenue_by_country(sales: DataFrame, top_n: int = 10) -> DataFrame:
    """Aggregate revenue, orders and customers per country, sorted by descending revenue.

    A country's guests count as one customer. Countries outside the top ``top_n`` keep their own row
    and are labelled 'Other' in country_group.
    """
    customer_count = count_distinct("customer_id").alias("customers")
    country_totals = (
        _country_orders(sales)
        .groupBy("country")
        .agg(_revenue(), _orders(), customer_count)
    )
    labelled = label_top_n(
        materialise(country_totals, "countries"),
        "country",
        "total_revenue",
        top_n,
        OTHER_COUNTRIES,
    )
    return labelled.orderBy(desc("total_revenue"), "country")


def country_group_revenue(sales: DataFrame, top_n: int = 10) -> DataFrame:
    """Aggregate revenue for the top countries plus one 'Other' row, recomputing its distinct order and customer counts."""
    orders = materialise(_country_orders(sales), "orders")
    group_totals = (
        label_top_n(orders, "country", "revenue", top_n, OTHER_COUNTRIES)
        .groupBy("country_group")
        .agg(
            count_distinct("country").alias("countries"),
            _revenue(),
            _orders(),
            count_distinct("customer_id").alias("customers"),
        )
    )
    revenue_hundredths = to_hundredths("total_revenue")
    return group_totals.withColumn(
        "revenue_pct",
        percent(
            revenue_hundredths, F.sum(revenue_hundredths).over(Window.partitionBy())
        ),
    )


def revenue_cube(sales: DataFrame) -> DataFrame:
    """Build a cube of revenue, units, orders and registered customers by month, country and customer type."""
    dimensions = ["month_start", "country", "customer_type"]
    orders = (
        sales.withColumn("month_start", month_start("invoice_date"))
        .groupBy(*dimensions, "invoice_no", account())
        .agg(
            F.sum(to_hundredths("revenue")).alias("taken"),
            F.sum("quantity").alias("items_sold"),
        )
    )
    distinct_counts = {"orders": "invoice_no", "registered_customers": "customer_id"}
    return exact_cube(
        orders, dimensions, distinct_counts, sums=["taken", "items_sold"]
    ).select(
        col("by_month_start").alias("by_month"),
        "by_country",
        "by_customer_type",
        *dimensions,
        (col("taken") / 100).alias("total_revenue"),
        "items_sold",
        *distinct_counts,
    )


def weekday_hour_profile(sales: DataFrame) -> DataFrame:
    """Aggregate lines, orders and revenue for all 168 hours of the week, zero-filling hours with no sales."""
    hours = sales.sparkSession.range(0, 24, numPartitions=1)
    week_grid = hours.select(
        explode(lit(list(WEEKDAYS))).alias("day_of_week"),
        col("id").cast("int").alias("hour"),
    )
    hourly_totals = sales.groupBy("day_of_week", "hour").agg(
        count("*").alias("line_count"), _orders(), _revenue()
    )
    return week_grid.join(hourly_totals, ["day_of_week", "hour"], "left").fillna(0)


def guest_revenue_share(sales: DataFrame) -> DataFrame:
    """Compute the guest share of lines and revenue, per month (e.g. '2024-03') and overall ('all')."""
    monthly_totals = sales.groupBy(
        "year", "month", (~is_registered()).alias("guest")
    ).agg(count("*").alias("lines"), exact_total().alias("revenue"))
    is_guest = col("guest")
    return (
        monthly_totals.withColumn("period", format_string("%04d-%02d", "year", "month"))
        .rollup("period")
        .agg(
            F.sum("lines").alias("line_count"),
            _revenue(),
            sum_or_zero(when(is_guest, col("lines"))).alias("guest_lines"),
            exact_total(when(is_guest, col("revenue"))).alias("guest_revenue"),
        )
        .fillna({"period": "all"})
        .withColumn("guest_line_pct", percent("guest_lines", "line_count"))
        .withColumn(
            "guest_revenue_pct",
            percent(to_hundredths("guest_revenue"), to_hundredths("total_revenue")),
        )
    )


def revenue_by_charge_kind(sales: DataFrame, charge_codes: DataFrame) -> DataFrame:
    """Break down monthly revenue into merchandise, shipping, fees and other kinds of charge."""
    totals_by_kind = (
        sales.join(
            charge_codes.select("stock_code", "charge_kind"), "stock_code", "left"
        )
        .groupBy(
            "year", "month", coalesce("charge_kind", lit(MERCHANDISE)).alias("kind")
        )
        .agg(count("*").alias("line_count"), _orders(), _revenue())
    )
    revenue_hundredths = to_hundredths("total_revenue")
    return totals_by_kind.withColumn(
        "pct_of_month",
        percent(
            revenue_hundredths,
            F.sum(revenue_hundredths).over(Window.partitionBy("year", "month")),
        ),
    )


def _activity_changes(purchase_days: DataFrame, window_days: int) -> DataFrame:
    """Return +1/-1 deltas by day for the number of customers with a purchase in the last ``window_days``.

    Each purchase day starts an active interval that ends after ``window_days`` or on the customer's next
    purchase day, whichever is first. This emits two rows per purchase day, whereas exploding it into
    every 30-day window would emit thirty.
    """
    next_purchase_day = lead("day").over(
        Window.partitionBy("customer_id").orderBy("day")
    )
    active_intervals = purchase_days.select(
        "day", least(col("day") + window_days, next_purchase_day).alias("end")
    )
    return active_intervals.selectExpr("stack(2, day, 1, end, -1) AS (day, change)")


def rolling_daily_kpis(sales: DataFrame) -> DataFrame:
    """Compute rolling revenue and 30-day active customers for every day from the first sale to the last."""
    day = day_number().alias("day")
    orders = materialise(
        sales.groupBy(day, "invoice_no", account()).agg(exact_total().alias("revenue")),
        "orders",
    )
    daily_totals = orders.groupBy("day").agg(
        F.sum(to_hundredths("revenue")).alias("taken"), _orders()
    )
    activity_deltas = _activity_changes(
        orders.select("customer_id", "day").dropna().distinct(), 30
    )
    last_day = F.max(when(col("orders").isNotNull(), col("day"))).over(
        Window.partitionBy()
    )
    daily_series = (
        union_by_name([daily_totals, activity_deltas])
        .groupBy("day")
        .agg(*(F.sum(name).alias(name) for name in ("taken", "orders", "change")))
        .withColumn("last_day", last_day)
        .filter("day <= last_day")
        .fillna(0)
    )
    day_window = Window.orderBy("day")
    return fill_gaps(daily_series, "day").select(
        date_from_unix_date("day").alias("sale_date"),
        (col("taken") / 100).alias("total_revenue"),
        "orders",
        (F.sum("taken").over(day_window.rowsBetween(-6, 0)) / 100).alias("revenue_7d"),
        (F.sum("taken").over(day_window.rowsBetween(-29, 0)) / 100).alias(
            "revenue_30d"
        ),
        F.sum("change").over(day_window).alias("active_customers_30d"),
    )
