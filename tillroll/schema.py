"""Column names and labels of the invoice-line data model."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

# The eight invoice-line columns, mapped to their header names in a CSV export.
EXPORT_HEADERS = {
    "invoice_no": "InvoiceNo",
    "stock_code": "StockCode",
    "description": "Description",
    "quantity": "Quantity",
    "invoice_date": "InvoiceDate",
    "unit_price": "UnitPrice",
    "customer_id": "CustomerID",
    "country": "Country",
}
LINE_COLUMNS = tuple(EXPORT_HEADERS)
NUMBER_COLUMNS = ("quantity", "unit_price")
TEXT_COLUMNS = ("invoice_no", "stock_code", "description", "customer_id", "country")

# Grouping keys for product rankings, and join keys for matching cancellations to sales.
PRODUCT_KEYS = ["stock_code", "description"]
PURCHASE_KEYS = ["customer_id", "stock_code"]

RAW_SCHEMA = ", ".join(f"{name} string" for name in LINE_COLUMNS)
FEED_SCHEMA = f"delivery_id bigint, received_at timestamp_ntz, {RAW_SCHEMA}"
TYPED_SCHEMA = (
    "invoice_no string, stock_code string, description string, quantity double, "
    "invoice_date timestamp_ntz, unit_price double, customer_id string, country string"
)
CANCELLED_SCHEMA = f"{TYPED_SCHEMA}, year int, month int, month_name string, day_of_week string, hour int"
SALES_SCHEMA = f"{CANCELLED_SCHEMA}, customer_type string, revenue double"

# Values that identify cancellations and guest checkouts.
CANCELLATION_PREFIX = "C"
GUEST_ID = "GUEST"
GUEST = "Guest"
REGISTERED = "Registered"


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a ValueError listing any ``columns`` that are missing from ``df``."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise ValueError(f"Missing columns: {', '.join(missing)}")
