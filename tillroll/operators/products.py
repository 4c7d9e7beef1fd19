"""Product analytics: best sellers, a catalog derived from sales lines, and price history.

Stock codes and descriptions are matched exactly, so a difference in case or a trailing space makes a separate product.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lag,
    lead,
    lit,
    log,
    nullif,
    regexp_replace,
    regr_intercept,
    regr_slope,
    struct,
    trim,
    upper,
    when,
)

from tillroll.functions.money import exact_total, to_hundredths, percent
from tillroll.functions.times import descending_time_key
from tillroll.operators.cleaning import is_registered, merchandise
from tillroll.operators.frames import top_per_group, with_group_summary
from tillroll.operators.graphs import connected_components
from tillroll.operators.ordered import with_running_aggregates, total
from tillroll.schema import PRODUCT_KEYS
from tillroll.workspace import materialise


def product_ranking_order() -> list[Column | str]:
    """Return the sort order for all product rankings: revenue descending, then stock code and description."""
    return [desc("total_revenue"), *PRODUCT_KEYS]


def _product_sales(sales: DataFrame, *keys: str) -> DataFrame:
    return (
        sales.filter(
            " AND ".join(f"{name} IS NOT NULL" for name in (*keys, *PRODUCT_KEYS))
        )
        .groupBy(*keys, *PRODUCT_KEYS)
        .agg(
            exact_total().alias("total_revenue"),
            F.sum("quantity").alias("units_sold"),
            count_distinct("invoice_no").alias("times_ordered"),
        )
    )


def top_products(sales: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` (stock code, description) pairs by descending revenue, including charges."""
    return _product_sales(sales).orderBy(*product_ranking_order()).limit(n)


def top_product_lines(sales: DataFrame, n: int = 20) -> DataFrame:
    """Filter sales to the ``top_products``. Scanning persisted sales twice is cheaper than counting every product's orders."""
    totals = (
        sales.dropna(subset=PRODUCT_KEYS)
        .groupBy(*PRODUCT_KEYS)
        .agg(exact_total().alias("total_revenue"))
    )
    return sales.join(
        broadcast(totals.orderBy(*product_ranking_order()).limit(n)),
        PRODUCT_KEYS,
        "left_semi",
    )


def top_merchandise_by_country(
    sales: DataFrame, charge_codes: DataFrame, n: int = 20
) -> DataFrame:
    """Return each country's top ``n`` products by revenue, excluding shipping and other charges."""
    ranked = top_per_group(
        _product_sales(merchandise(sales, charge_codes), "country"),
        ["country"],
        product_ranking_order(),
        n,
    )
    return ranked.select(
        "country",
        "position",
        *PRODUCT_KEYS,
        "total_revenue",
        "units_sold",
        "times_ordered",
    )


def product_pareto(sales: DataFrame) -> DataFrame:
    """Rank all products by revenue, add the cumulative share, and flag those needed to reach 80% of revenue."""
    valid_sales = sales.filter("stock_code IS NOT NULL AND description IS NOT NULL")
    products = valid_sales.groupBy(*PRODUCT_KEYS).agg(
        exact_total().alias("total_revenue")
    )
    revenue = to_hundredths("total_revenue")
    running_total = col("taken")
    grand_total = col("taken_overall")
    return with_running_aggregates(
        products,
        [],
        product_ranking_order(),
        {"position": total(lit(1)), "taken": total(revenue)},
    ).select(
        *PRODUCT_KEYS,
        "total_revenue",
        "position",
        (running_total / 100).alias("cumulative_revenue"),
        percent(running_total, grand_total).alias("cumulative_pct"),
        ((running_total - revenue) * 5 < grand_total * 4).alias("in_top_80"),
    )


def product_catalog(sales: DataFrame, charge_codes: DataFrame) -> DataFrame:
    """Return one row per stock code with its most frequent and latest descriptions, breaking ties lexicographically."""
    description_stats = (
        sales.filter("stock_code IS NOT NULL")
        .groupBy(*PRODUCT_KEYS)
        .agg(
            count("*").alias("lines"),
            F.min("invoice_date").alias("first"),
            F.max("invoice_date").alias("last"),
        )
    )

    def first_description_by(sort_key: Column) -> Column:
        return F.min(
            when(col("description").isNotNull(), struct(sort_key, "description"))
        )["description"]

    catalog = description_stats.groupBy("stock_code").agg(
        first_description_by(-col("lines")).alias("usual_description"),
        first_description_by(descending_time_key(col("last"))).alias(
            "latest_description"
        ),
        count("description").alias("descriptions"),
        F.min("first").alias("first_sold"),
        F.max("last").alias("last_sold"),
        F.sum("lines").alias("line_count"),
    )
    charges = charge_codes.select("stock_code", lit(True).alias("is_charge"))
    return catalog.join(charges, "stock_code", "left").fillna({"is_charge": False})


def link_product_codes(sales: DataFrame) -> DataFrame:
    """Group stock codes into connected components by shared description, and sum each component's revenue.

    Descriptions are normalised for case and spacing. Each code is linked only to the smallest
    code with the same description, so the edge count grows linearly with the number of codes
    that share it.
    """
    valid_sales = sales.filter("stock_code IS NOT NULL")
    normalised_description = nullif(
        upper(regexp_replace(trim("description"), " +", " ")), lit("")
    )
    products = valid_sales.groupBy(*PRODUCT_KEYS).agg(exact_total().alias("revenue"))
    products = materialise(
        products.select(
            "stock_code", normalised_description.alias("wording"), "revenue"
        ),
        "wordings",
    )
    with_description = products.filter("wording IS NOT NULL")
    min_codes = with_description.groupBy("wording").agg(
        F.min("stock_code").alias("smallest")
    )
    edges = with_group_summary(with_description, min_codes, ["wording"])
    components = connected_components(edges.select("stock_code", "smallest")).toDF(
        "stock_code", "component"
    )
    code_totals = (
        products.groupBy("stock_code")
        .agg(exact_total().alias("revenue"))
        .join(components, "stock_code", "left")
        .withColumn("product_code", coalesce("component", "stock_code"))
    )
    component_totals = code_totals.groupBy("product_code").agg(
        count("*").alias("codes"), exact_total().alias("product_revenue")
    )
    return with_group_summary(code_totals, component_totals, ["product_code"]).select(
        "stock_code", *component_totals.columns
    )


def price_history(sales: DataFrame) -> DataFrame:
    """Build an SCD Type 2 list price history per stock code. valid_to is exclusive, and null for the current price.

    The daily price is the most frequent price on registered customers' lines, taking the lowest on ties.
    Windows process at most one row per stock code and day, regardless of sales volume.
    """
    daily_prices = (
        sales.filter(is_registered() & col("stock_code").isNotNull())
        .groupBy(
            "stock_code", col("invoice_date").cast("date").alias("day"), "unit_price"
        )
        .count()
        .groupBy("stock_code", "day")
        .agg(
            F.min(struct(-col("count"), "unit_price"))["unit_price"].alias("unit_price")
        )
    )
    day_window = Window.partitionBy("stock_code").orderBy("day")
    return (
        daily_prices.withColumn(
            "changed", ~col("unit_price").eqNullSafe(lag("unit_price").over(day_window))
        )
        .withColumn(
            "valid_from", F.max(when(col("changed"), col("day"))).over(day_window)
        )
        .groupBy("stock_code", "valid_from", "unit_price")
        .agg(count("*").alias("selling_days"))
        .withColumn(
            "valid_to",
            lead("valid_from").over(
                Window.partitionBy("stock_code").orderBy("valid_from")
            ),
        )
        .select("stock_code", "valid_from", "valid_to", "unit_price", "selling_days")
    )


def price_elasticity(
    sales: DataFrame, charge_codes: DataFrame, min_lines: int = 30
) -> DataFrame:
    """Fit a least-squares regression of ln(quantity) on ln(price) per stock code, using registered customers' lines."""
    log_units = log("quantity")
    log_price = log("unit_price")
    fits = (
        merchandise(sales.filter(is_registered()), charge_codes)
        .groupBy("stock_code")
        .agg(
            count("*").alias("line_count"),
            count_distinct("unit_price").alias("prices"),
            regr_slope(log_units, log_price).alias("elasticity"),
            regr_intercept(log_units, log_price).alias("intercept"),
        )
        .filter((col("line_count") >= min_lines) & (col("prices") > 1))
    )
    # Treat magnitudes below 1e-9 as floating-point noise.
    return fits.withColumns(
        {
            name: when(F.abs(name) < 1e-9, 0.0).otherwise(col(name))
            for name in ("elasticity", "intercept")
        }
    )
