"""Run the incremental jobs over recorded deliveries and exports until all input is processed.

To monitor a live directory instead, start the ``tillroll.streaming`` jobs on it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx

from tillroll.operators.deliveries import delivery_audit
from tillroll.plans.inputs import Inputs
from tillroll.sources.tables import output_folder
from tillroll.streaming.alerts import QuickCancellationAlerts
from tillroll.streaming.clean_tables import CleanTables, LiveCleaningLog
from tillroll.streaming.customers import CustomerTotals
from tillroll.streaming.daily import DailyCountryRevenue, TrendingProducts
from tillroll.streaming.monthly import ExportWatcher, MonthlyTable
from tillroll.streaming.replay import replay_exports, replay_feed
from tillroll.streaming.runner import StreamJob


def _split_deliveries(feed: DataFrame) -> list[DataFrame]:
    """Split the feed into two batches at the approximate median delivery_id."""
    (median_id,) = feed.agg(percentile_approx("delivery_id", 0.5)).first()
    return [
        feed.filter(col("delivery_id") <= median_id),
        feed.filter(col("delivery_id") > median_id),
    ]


def _run_on_replayed_feed(job: StreamJob, inputs: Inputs) -> DataFrame:
    return job.catch_up(replay_feed(inputs.feed, job.folder))


def feed_delivery_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the new, duplicate, undated and late rows in each delivery."""
    inputs = Inputs(spark, sf_dir)
    return delivery_audit(inputs.raw, inputs.feed)


def merge_feed_lines(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load history into the clean and cancellation tables, merge the deliveries, and return the clean table."""
    inputs = Inputs(spark, sf_dir)
    tables = CleanTables(spark, output_folder(spark, output_dir))
    for batch in (inputs.raw, *_split_deliveries(inputs.feed)):
        tables.merge(batch)
    return tables.result()


def compact_line_tables(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load history, backfill new lines by arrival date, compact the files, and return statistics per month."""
    inputs = Inputs(spark, sf_dir)
    tables = CleanTables(spark, output_folder(spark, output_dir))
    tables.merge(inputs.raw)
    tables.backfill(inputs.feed)
    return tables.compact()


def refresh_changed_months(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the monthly table from history, overwrite the months with new feed data, and report which changed."""
    inputs = Inputs(spark, sf_dir)
    table = MonthlyTable(spark, output_folder(spark, output_dir))
    table.refresh(inputs.raw)
    table.refresh(inputs.feed)
    return table.changes_since(batch=0)


def stream_export_folder(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update monthly revenue as CSV exports arrive in a directory."""
    folder = output_folder(spark, output_dir)
    stream, add_file_names = replay_exports(Inputs(spark, sf_dir).export_lines, folder)
    return ExportWatcher(spark, folder, add_file_names).catch_up(stream)


def stream_clean_sales(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the streaming feed, write the clean and cancellation tables, and return the clean table."""
    tables = CleanTables(spark, output_folder(spark, output_dir))
    return _run_on_replayed_feed(tables, Inputs(spark, sf_dir)).drop(
        "first_delivery_id"
    )


def stream_cleaning_log(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the feed's cleaning log, so bad deliveries are visible immediately."""
    return _run_on_replayed_feed(
        LiveCleaningLog(spark, output_folder(spark, output_dir)), Inputs(spark, sf_dir)
    )


def stream_customer_upsert(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load customer totals from history, then upsert purchases, orders and spend from the feed."""
    inputs = Inputs(spark, sf_dir)
    customer_totals = CustomerTotals(spark, output_folder(spark, output_dir))
    customer_totals.load_history(inputs.raw)
    return _run_on_replayed_feed(customer_totals, inputs)


def stream_daily_country_revenue(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily revenue, orders and cancellations per country, updating past days for late-arriving lines."""
    return _run_on_replayed_feed(
        DailyCountryRevenue(spark, output_folder(spark, output_dir)),
        Inputs(spark, sf_dir),
    )


def stream_trending_products(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the top twenty products for each seven-day sliding window."""
    inputs = Inputs(spark, sf_dir)
    return _run_on_replayed_feed(
        TrendingProducts(spark, output_folder(spark, output_dir), inputs.charge_codes),
        inputs,
    )


def stream_quick_cancellations(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Raise an alert whenever a customer cancels a product within a day of ordering it."""
    return _run_on_replayed_feed(
        QuickCancellationAlerts(spark, output_folder(spark, output_dir)),
        Inputs(spark, sf_dir),
    )
