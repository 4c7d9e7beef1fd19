"""The eight standard reports. Each reads one published table by name and returns sorted rows.

Results are identical for typed tables and for all-string tables loaded from CSV.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    nullif,
    row_number,
    when,
)

from tillroll.functions.money import exact_total, rounded_mean, rounded_percent
from tillroll.operators.cleaning import is_registered
from tillroll.operators.frames import union_by_name
from tillroll.operators.products import product_ranking_order
from tillroll.schema import PRODUCT_KEYS
from tillroll.sources.catalog import read_published_table


def _read_typed_columns(
    spark: SparkSession, database: str, table: str, *text_columns: str, **numbers: str
) -> DataFrame:
    """Read ``text_columns`` and cast the ``numbers`` columns to the given types. Empty CSV values become null."""
    return read_published_table(spark, database, table).select(
        *(nullif(name, lit("")).alias(name) for name in text_columns),
        *(col(name).try_cast(dtype).alias(name) for name, dtype in numbers.items()),
    )


def _sort_and_number(report: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort a report and number its rows.

    The unpartitioned window is safe because every report is a top-N list or has one row per month or label.
    """
    return report.select(
        row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    ).orderBy("position")


def _top_countries(countries: DataFrame, measure: str, n: int) -> DataFrame:
    order_by = [desc(measure), "country"]
    return _sort_and_number(countries.orderBy(*order_by).limit(n), *order_by)


def headline_kpis(spark: SparkSession, database: str) -> DataFrame:
    """Return revenue, orders, customers and average order value, for registered customers only."""
    sales = _read_typed_columns(
        spark,
        database,
        "sales_clean",
        "invoice_no",
        "customer_id",
        "customer_type",
        revenue="double",
    )
    orders = (
        sales.filter(is_registered())
        .groupBy("invoice_no", "customer_id")
        .agg(exact_total().alias("revenue"))
    )
    totals = orders.agg(
        when(count("*") > 0, exact_total()).alias("total_revenue"),
        count_distinct("invoice_no").alias("total_orders"),
        count_distinct("customer_id").alias("total_customers"),
    )
    return totals.withColumn(
        "avg_order_value", rounded_mean("total_revenue", "total_orders")
    )


def monthly_trend(spark: SparkSession, database: str) -> DataFrame:
    """Return revenue, orders and units by month."""
    numeric_types = {
        "year": "int",
        "month": "int",
        "total_revenue": "double",
        "orders": "long",
        "items_sold": "double",
    }
    return _sort_and_number(
        _read_typed_columns(
            spark, database, "monthly_revenue", "month_name", **numeric_types
        ),
        "year",
        "month",
    )


def top_countries(spark: SparkSession, database: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` countries by revenue."""
    numeric_types = {"total_revenue": "double", "orders": "long", "customers": "long"}
    return _top_countries(
        _read_typed_columns(
            spark, database, "revenue_by_country", "country", **numeric_types
        ),
        "total_revenue",
        n,
    )


def top_products(spark: SparkSession, database: str) -> DataFrame:
    """Return the best sellers, labelled by description. Products that share a description remain separate rows."""
    numeric_types = {
        "total_revenue": "double",
        "units_sold": "double",
        "times_ordered": "long",
    }
    return _sort_and_number(
        _read_typed_columns(
            spark, database, "top_products", *PRODUCT_KEYS, **numeric_types
        ),
        *product_ranking_order(),
    ).drop("stock_code")


def segment_breakdown(spark: SparkSession, database: str) -> DataFrame:
    """Return each segment's customer count, share of customers and average spend, highest average first."""
    segments = (
        _read_typed_columns(
            spark, database, "customer_segments", "segment", monetary="double"
        )
        .groupBy("segment")
        .agg(count("*").alias("customers"), exact_total("monetary").alias("spend"))
        .select(
            "segment",
            "customers",
            rounded_percent(
                "customers", F.sum("customers").over(Window.partitionBy())
            ).alias("pct_of_customers"),
            rounded_mean("spend", "customers").alias("avg_spend"),
        )
    )
    return _sort_and_number(segments, desc("avg_spend"), "segment")


def funnel(spark: SparkSession, database: str) -> DataFrame:
    """Return the conversion funnel in stage order."""
    return _sort_and_number(
        _read_typed_columns(
            spark,
            database,
            "conversion_funnel",
            "stage",
            count="long",
            pct_of_top="double",
        ),
        "stage",
    )


def cancellations_by_country(
    spark: SparkSession, database: str, n: int = 10
) -> DataFrame:
    """Return the top ``n`` countries by cancellation lines. Null countries are grouped under the empty string."""
    countries = (
        _read_typed_columns(spark, database, "cancellations", "country")
        .groupBy(coalesce("country", lit("")).alias("country"))
        .agg(count("*").alias("cancellation_rows"))
    )
    return _top_countries(countries, "cancellation_rows", n)


def cleaning_audit(spark: SparkSession, database: str) -> DataFrame:
    """Return how many rows each cleaning step removed and why, highest count first."""
    cleaning_log = _read_typed_columns(
        spark, database, "cleaning_log", "step", "reason", rows_removed="long"
    )
    return _sort_and_number(
        cleaning_log.select("step", "rows_removed", "reason"),
        desc("rows_removed"),
        "step",
    )


REPORTS = {
    "headline_kpis": headline_kpis,
    "monthly_trend": monthly_trend,
    "top_countries": top_countries,
    "top_products": top_products,
    "segment_breakdown": segment_breakdown,
    "funnel": funnel,
    "cancellations_by_country": cancellations_by_country,
    "cleaning_audit": cleaning_audit,
}


def all_reports(spark: SparkSession, database: str) -> DataFrame:
    """Return all report metrics in long format: (report, position, label, measure, value)."""

    def unpivot_report(name: str, report: DataFrame) -> DataFrame:
        label_expr = next(
            (column for column, dtype in report.dtypes if dtype == "string"),
            "string(NULL)",
        )
        measures = [
            column
            for column, dtype in report.dtypes
            if dtype != "string" and column != "position"
        ]
        wide_df = report.selectExpr(
            f"'report_{name}' AS report",
            "position" if "position" in report.columns else "1 AS position",
            f"{label_expr} AS label",
            *(f"double({measure}) AS {measure}" for measure in measures),
        )
        return wide_df.unpivot(
            ["report", "position", "label"], measures, "measure", "value"
        )

    return union_by_name(
        unpivot_report(name, report_fn(spark, database))
        for name, report_fn in REPORTS.items()
    )
