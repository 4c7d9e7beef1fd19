"""Audit incoming deliveries of invoice lines against previously loaded data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from tillroll.functions.times import MINUTES_PER_DAY, day_number, minutes_between
from tillroll.operators.cleaning import parse_invoice_dates, cast_columns
from tillroll.operators.membership import unseen
from tillroll.operators.spreading import repartition_by_time
from tillroll.schema import LINE_COLUMNS
from tillroll.workspace import materialise


def first_deliveries(lines: DataFrame, *aggregates: Column) -> DataFrame:
    """Deduplicate typed rows and tag each with its first delivery ID, or null if it has none.

    Each output partition holds one time range.
    """
    delivery_id = (
        col("delivery_id") if "delivery_id" in lines.columns else lit(None).cast("long")
    )
    typed_rows = cast_columns(lines).filter("invoice_date IS NOT NULL")
    return (
        repartition_by_time(typed_rows)
        .groupBy(*LINE_COLUMNS)
        .agg(F.min(delivery_id).alias("first_delivery_id"), *aggregates)
    )


def delivery_audit(
    history: DataFrame, feed: DataFrame, late_minutes: int = MINUTES_PER_DAY
) -> DataFrame:
    """Count the invalid-date, new, duplicate and late-arriving rows in each delivery."""
    deduplicated = materialise(first_deliveries(feed), "first_deliveries")
    rows_per_day = dict(
        deduplicated.groupBy(day_number().alias("day")).count().collect()
    )
    new_rows = unseen(
        deduplicated,
        parse_invoice_dates(history),
        LINE_COLUMNS,
        day_number(),
        rows_per_day,
    )
    new_counts = new_rows.groupBy(col("first_delivery_id").alias("delivery_id")).agg(
        count("*").alias("new_rows")
    )
    delay_minutes = minutes_between(col("invoice_date"), col("received_at"))
    return (
        cast_columns(feed)
        .groupBy("delivery_id")
        .agg(
            count("*").alias("row_count"),
            count_if(col("invoice_date").isNull()).alias("bad_dates"),
            count_if(delay_minutes >= late_minutes).alias("late_rows"),
            F.max(delay_minutes).alias("max_delay_minutes"),
        )
        .join(new_counts, "delivery_id", "left")
        .fillna({"new_rows": 0})
        .withColumn("repeated_rows", expr("row_count - bad_dates - new_rows"))
        .select(
            "delivery_id",
            "row_count",
            "bad_dates",
            "new_rows",
            "repeated_rows",
            "late_rows",
            "max_delay_minutes",
        )
    )
