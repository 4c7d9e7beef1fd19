"""Reconciliation of cancellations with sales.

A cancellation has its own invoice number and no reference to the original sale, so the two are
matched on customer, stock code and time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    greatest,
    least,
    lit,
    struct,
    when,
)

from tillroll.functions.money import (
    exact_total,
    to_hundredths,
    line_amount,
    percent,
    rounded_percent,
    sum_or_zero,
)
from tillroll.functions.times import minutes_between
from tillroll.operators.cleaning import is_registered
from tillroll.operators.frames import (
    union_by_name,
    prefilter_by_keys,
    with_group_summary,
)
from tillroll.operators.ordered import running_max, with_running_aggregates, total
from tillroll.operators.subtotals import country_and_month, exact_cube, grain
from tillroll.schema import PURCHASE_KEYS
from tillroll.workspace import materialise

_HAS_MATCH_KEYS = (
    "customer_id IS NOT NULL AND stock_code IS NOT NULL AND invoice_no IS NOT NULL"
)


def cancellation_rates(sales: DataFrame, cancelled: DataFrame) -> DataFrame:
    """Return cancellation invoices as a percentage of all invoices, by country and month with all subtotals."""
    sources = {"orders": sales, "cancelled_invoices": cancelled}
    invoices = union_by_name(
        lines.select(*country_and_month(), col("invoice_no").alias(name))
        for name, lines in sources.items()
    )
    counts = exact_cube(
        invoices, ["country", "month_start"], {name: name for name in sources}
    )
    rate = rounded_percent(
        "cancelled_invoices", col("orders") + col("cancelled_invoices")
    )
    return counts.select(
        grain(), "country", "month_start", *sources, rate.alias("cancellation_rate")
    )


def net_revenue_by_product(sales: DataFrame, cancelled: DataFrame) -> DataFrame:
    """Return revenue per stock code net of refunds (cancelled lines with a negative quantity and a positive price)."""
    returned_units = -col("quantity")
    refunds = cancelled.filter("quantity < 0 AND unit_price > 0").select(
        "stock_code",
        returned_units.alias("returned"),
        line_amount(returned_units, col("unit_price")).alias("refund"),
    )
    return (
        union_by_name([sales.select("stock_code", "quantity", "revenue"), refunds])
        .filter("stock_code IS NOT NULL")
        .groupBy("stock_code")
        .agg(
            sum_or_zero("quantity").alias("units_sold"),
            exact_total().alias("gross_revenue"),
            sum_or_zero("returned").alias("units_cancelled"),
            exact_total("refund").alias("cancelled_value"),
        )
        .withColumn(
            "net_revenue",
            (to_hundredths("gross_revenue") - to_hundredths("cancelled_value")) / 100,
        )
        .withColumn("cancelled_units_pct", percent("units_cancelled", "units_sold"))
    )


def _filter_candidate_sales(sales: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Keep registered customers' sales with non-null keys that could match a cancellation; allows false positives."""
    return prefilter_by_keys(
        sales.filter(is_registered()).filter(_HAS_MATCH_KEYS),
        cancellations,
        PURCHASE_KEYS,
        cancellations.count(),
    )


def match_cancellations(sales: DataFrame, cancelled: DataFrame) -> DataFrame:
    """Match each cancelled line to the latest sale at or before it for the same customer and product, if any.

    This as-of join unions sales and cancellations and forward-fills the latest sale, so the cost
    grows with the sum of their row counts rather than the product.
    """
    line_cols = ("invoice_no", "stock_code", "customer_id", "invoice_date", "quantity")
    cancellations = materialise(cancelled.select(*line_cols), "cancelled")
    candidate_sales = (
        _filter_candidate_sales(sales, cancellations)
        .groupBy(*PURCHASE_KEYS, "invoice_date")
        .agg(F.max("invoice_no").alias("invoice_no"), lit(False).alias("is_claim"))
    )
    sale = when(~col("is_claim"), struct("invoice_date", "invoice_no"))
    timeline = union_by_name(
        [candidate_sales, cancellations.withColumn("is_claim", lit(True))]
    )
    matched = with_running_aggregates(
        timeline,
        PURCHASE_KEYS,
        ["invoice_date", "is_claim", "invoice_no"],
        {"sale": running_max(sale)},
    )
    return matched.filter("is_claim").select(
        *line_cols,
        col("sale.invoice_no").alias("sale_invoice_no"),
        col("sale.invoice_date").alias("sale_date"),
        minutes_between(col("sale.invoice_date"), col("invoice_date")).alias(
            "minutes_to_cancel"
        ),
    )


def _to_decimal_units(units: Column) -> Column:
    """Cast units to decimal, capped at 10^17, so that small quantities keep their precision when summed with huge ones."""
    return when(units > 1e17, 1e17).otherwise(units).cast("decimal(32,14)")


def allocate_cancelled_units(
    sales: DataFrame, cancelled: DataFrame, min_units: float = 1e-6
) -> DataFrame:
    """Allocate cancelled units to earlier sales for the same customer and product in FIFO order.

    Cancelled units beyond those available at the time stay unallocated. Running totals avoid processing each
    cancellation in turn: the unallocated total is the maximum excess of cumulative cancellations over cumulative
    sales, and the rest is allocated to the oldest lots. Only lots with more than ``min_units`` cancelled are returned.
    """
    cancellations = materialise(
        cancelled.filter("quantity < 0")
        .filter(_HAS_MATCH_KEYS)
        .groupBy(*PURCHASE_KEYS, "invoice_date")
        .agg(F.sum(_to_decimal_units(-col("quantity"))).alias("units_claimed")),
        "claims",
    )
    lots = (
        _filter_candidate_sales(sales, cancellations)
        .groupBy(*PURCHASE_KEYS, "invoice_no", "invoice_date")
        .agg(F.sum("quantity").alias("units_sold"))
    )
    lot_size = _to_decimal_units(col("units_sold"))
    running_totals = {"sold": total(lot_size), "claimed": total(col("units_claimed"))}
    timeline = with_running_aggregates(
        union_by_name([lots, cancellations]),
        PURCHASE_KEYS,
        ["invoice_date", asc_nulls_last("invoice_no")],
        running_totals,
    )
    timeline = materialise(timeline.select(*lots.columns, *running_totals), "timeline")
    unallocated_units = greatest(F.max(col("claimed") - col("sold")), lit(0))
    allocated_totals = timeline.groupBy(*PURCHASE_KEYS).agg(
        (F.max("claimed") - unallocated_units).alias("served")
    )
    remaining_to_allocate = (col("served") - (col("sold") - lot_size)).cast("double")
    return (
        with_group_summary(
            timeline.filter("units_sold IS NOT NULL"), allocated_totals, PURCHASE_KEYS
        )
        .select(
            *lots.columns,
            least("units_sold", remaining_to_allocate).alias("units_cancelled"),
        )
        .filter(col("units_cancelled") > min_units)
    )
