"""Month-over-month revenue bridges by product and by customer.

Each result has a row for every month after the first, provided that it or the previous month had sales.
The effects sum exactly to total_revenue minus previous_revenue. Window partitions hold one row per month.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, expr, isnull, when

from tillroll.functions.money import to_hundredths, sum_or_zero
from tillroll.functions.times import month_from_number, month_number
from tillroll.operators.cleaning import account


def _with_previous_month(sales: DataFrame, key: Column) -> DataFrame:
    """Return current and previous month revenue (in hundredths) and units per key, flagging each key's first month."""
    monthly_totals = sales.groupBy(
        key.alias("key"), month_number("invoice_date").alias("sold_in")
    ).agg(
        sum_or_zero(to_hundredths("revenue")).alias("taken"),
        F.sum("quantity").alias("units"),
    )
    is_current_month = col("month") == col("sold_in")
    return (
        monthly_totals.withColumn(
            "first_month", F.min("sold_in").over(Window.partitionBy("key"))
        )
        .withColumn("month", explode(array("sold_in", col("sold_in") + 1)))
        .groupBy("key", "month", (col("month") == col("first_month")).alias("is_first"))
        .agg(
            *(
                F.sum(when(is_current_month, col(name))).alias(name)
                for name in ("taken", "units")
            ),
            *(
                F.sum(when(~is_current_month, col(name))).alias(f"{name}_before")
                for name in ("taken", "units")
            ),
        )
    )


def _revenue_change() -> Column:
    return expr("coalesce(taken, 0) - coalesce(taken_before, 0)")


def _build_revenue_bridge(
    month_pairs: DataFrame, effects: Mapping[str, Column]
) -> DataFrame:
    amounts = {
        "previous_revenue": col("taken_before"),
        **effects,
        "total_revenue": col("taken"),
    }
    return (
        month_pairs.groupBy("month")
        .agg(
            *(
                (sum_or_zero(amount) / 100).alias(name)
                for name, amount in amounts.items()
            )
        )
        .withColumn(
            "inside", expr("month > min(month) OVER () AND month < max(month) OVER ()")
        )
        .filter("inside")
        .select(month_from_number(col("month")).alias("month_start"), *amounts)
    )


def product_revenue_bridge(sales: DataFrame) -> DataFrame:
    """Break down the monthly revenue change into volume, price, and products gained or lost.

    The volume effect is a stock code's change in units, valued at its mean price in the previous month.
    """
    volume_effect = expr(
        "try_cast(rint(taken_before * (units - units_before) / units_before) AS bigint)"
    )
    effects = {
        "volume_effect": volume_effect,
        "price_effect": _revenue_change() - volume_effect,
        "products_gained": when(isnull("taken_before"), _revenue_change()),
        "products_lost": when(isnull("taken"), _revenue_change()),
    }
    return _build_revenue_bridge(
        _with_previous_month(sales, col("stock_code")), effects
    )


def customer_revenue_bridge(sales: DataFrame) -> DataFrame:
    """Break down the monthly revenue change by guest, new, returning, absent, and higher- or lower-spend customers."""
    # Order matters: the first matching condition determines the movement.
    movements = {
        "guests": isnull("key"),
        "new_customers": col("is_first"),
        "returning_customers": isnull("taken_before"),
        "absent_customers": isnull("taken"),
        "higher_spend": _revenue_change() > 0,
        "lower_spend": _revenue_change() < 0,
    }
    movement = coalesce(
        *(when(condition, name) for name, condition in movements.items())
    )
    month_pairs = _with_previous_month(sales, account()).withColumn(
        "movement", movement
    )
    return _build_revenue_bridge(
        month_pairs,
        {name: when(col("movement") == name, _revenue_change()) for name in movements},
    )
