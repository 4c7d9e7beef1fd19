"""Model clean lines as a star schema so dashboards can filter by date, customer, product and country."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    explode,
    month,
    sequence,
    year,
)

from tillroll.functions.times import day_number, month_label, weekday_name
from tillroll.operators.cleaning import account, clean_sales
from tillroll.operators.customers import customer_segments
from tillroll.operators.frames import union_by_name
from tillroll.operators.ordered import ordinal_rank
from tillroll.operators.products import product_catalog
from tillroll.operators.revenue import revenue_by_country
from tillroll.operators.spreading import with_lookup_join_hint
from tillroll.workspace import Store, run_concurrently, materialise

# Surrogate key of the unknown member, used for guests and for a missing stock code or country.
UNKNOWN_KEY = 0

FACT_TABLE = "fact_sales"
DIMENSION_KEYS = {
    "dim_date": "date_key",
    "dim_customer": "customer_key",
    "dim_product": "product_key",
    "dim_country": "country_key",
}
MEASURES = ("invoice_no", "quantity", "unit_price", "revenue")


def _date_key(date_col: str) -> Column:
    """Return the date as a yyyyMMdd integer key, such as 20240605."""
    return (
        year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)
    ).alias("date_key")


def _build_date_dimension(sales: DataFrame) -> DataFrame:
    """Build one row per day from the first sale to the last, including days without sales."""
    date_range = sales.agg(
        F.min(day_number()).alias("first"), F.max(day_number()).alias("last")
    )
    date_spine = date_range.select(explode(sequence("first", "last")).alias("day"))
    return date_spine.select(date_from_unix_date("day").alias("sale_date")).select(
        _date_key("sale_date"),
        "sale_date",
        year("sale_date").alias("year"),
        month("sale_date").alias("month"),
        month_label("sale_date").alias("month_name"),
        weekday_name("sale_date").alias("day_of_week"),
    )


def star_schema(
    raw: DataFrame, charge_codes: DataFrame, store: Store = materialise
) -> dict[str, DataFrame]:
    """Build the fact and dimension tables and return them keyed by table name.

    ``store(df, name)`` writes each table and returns the written result. Surrogate keys are assigned
    in lexicographic order of the natural key, so the same input always produces the same keys.
    """
    spark = raw.sparkSession
    sales = materialise(clean_sales(raw), "sales")

    def build_dimension(name: str, members: DataFrame, natural_key: str) -> DataFrame:
        unknown_member = spark.range(
            UNKNOWN_KEY, UNKNOWN_KEY + 1, numPartitions=1
        ).toDF(DIMENSION_KEYS[name])
        return store(
            union_by_name(
                [
                    unknown_member,
                    ordinal_rank(members, [natural_key], DIMENSION_KEYS[name]),
                ]
            ),
            name,
        )

    dates, customers, products, countries = run_concurrently(
        spark,
        lambda: store(_build_date_dimension(sales), "dim_date"),
        lambda: build_dimension(
            "dim_customer", customer_segments(sales), "customer_id"
        ),
        lambda: build_dimension(
            "dim_product", product_catalog(sales, charge_codes), "stock_code"
        ),
        lambda: build_dimension("dim_country", revenue_by_country(sales), "country"),
    )
    facts = (
        sales.select(
            _date_key("invoice_date"), account(), "stock_code", "country", *MEASURES
        )
        .join(
            with_lookup_join_hint(countries.select("country", "country_key")),
            "country",
            "left",
        )
        .join(
            with_lookup_join_hint(products.select("stock_code", "product_key")),
            "stock_code",
            "left",
        )
        .join(
            with_lookup_join_hint(customers.select("customer_id", "customer_key")),
            "customer_id",
            "left",
        )
        .fillna(UNKNOWN_KEY, list(DIMENSION_KEYS.values()))
        .select(*DIMENSION_KEYS.values(), *MEASURES)
    )
    return {
        FACT_TABLE: store(facts, FACT_TABLE),
        **dict(zip(DIMENSION_KEYS, (dates, customers, products, countries))),
    }


def denormalise_facts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join the main attributes of each dimension onto the fact table."""
    attributes = {
        "dim_date": ["sale_date"],
        "dim_customer": ["customer_id", "segment"],
        "dim_product": ["stock_code", "usual_description", "is_charge"],
        "dim_country": ["country", "country_group"],
    }
    facts = tables[FACT_TABLE]
    for name, columns in attributes.items():
        dimension = with_lookup_join_hint(
            tables[name].select(DIMENSION_KEYS[name], *columns)
        )
        facts = facts.join(dimension, DIMENSION_KEYS[name]).select(
            *facts.columns, *columns
        )
    return facts
