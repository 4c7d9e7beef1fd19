"""Suggested repairs for rejected rows and inconsistent spellings. The cleaned data is never modified."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower, regexp_replace, struct, trim

from tillroll.functions.money import exact_total
from tillroll.operators.cleaning import account
from tillroll.operators.frames import with_group_summary
from tillroll.operators.quality import with_failed_step, rejected_lines
from tillroll.workspace import materialise

# Regex (pattern, replacement) pairs per column, for malformed values that can be fixed unambiguously.
REPAIR_RULES = {
    "invoice_date": (
        (r"(\d{4})-(\d\d)-(\d\d)[ T](\d\d:\d\d)(:\d\d)?", "$3/$2/$1 $4"),
        (r"(\d\d?/\d\d?/\d{4} \d\d?:\d\d):\d\d", "$1"),
    ),
    "unit_price": ((r"(\d+),(\d\d?)", "$1.$2"), (r"[£$€] ?([\d.]+)", "$1")),
    "quantity": ((r"(\d+) ?pcs", "$1"),),
}


def _apply_repair_rules(column_name: str) -> Column:
    value = col(column_name)
    for pattern, replacement in REPAIR_RULES[column_name]:
        value = regexp_replace(value, rf"\A{pattern}\z", replacement)
    return value


def repaired_lines(raw: DataFrame) -> DataFrame:
    """Return rejected rows that pass validation after repair, in the raw schema plus the step they originally failed."""
    repaired = rejected_lines(raw).withColumns(
        {name: _apply_repair_rules(name) for name in REPAIR_RULES}
    )
    return (
        with_failed_step(repaired.withColumnRenamed("step", "repaired_step"))
        .filter("step IS NULL")
        .drop("step")
    )


def spelling_variants(sales: DataFrame) -> DataFrame:
    """Find customer IDs, codes and countries that differ from a more common value only in case, spacing or a trailing '.0'.

    Summaries treat each variant as a separate value. Each row has a variant, its most frequent
    spelling, and the line count and revenue attributed to the variant.
    """
    spellings = (
        sales.select(account(), "stock_code", "country", "revenue")
        .unpivot(
            "revenue",
            ["customer_id", "stock_code", "country"],
            "column_name",
            "spelling",
        )
        .filter("spelling IS NOT NULL")
        .groupBy("column_name", "spelling")
        .agg(count("*").alias("line_count"), exact_total().alias("total_revenue"))
    )
    normalised = regexp_replace(
        lower(regexp_replace(trim("spelling"), " +", " ")), r"\.0\z", ""
    )
    spellings = materialise(spellings.withColumn("plain", normalised), "spellings")
    most_frequent = F.min(struct(-col("line_count"), "spelling"))["spelling"].alias(
        "usual_spelling"
    )
    group_keys = ["column_name", "plain"]
    return (
        with_group_summary(
            spellings, spellings.groupBy(*group_keys).agg(most_frequent), group_keys
        )
        .filter("spelling <> usual_spelling")
        .select(
            "column_name", "spelling", "usual_spelling", "line_count", "total_revenue"
        )
    )
