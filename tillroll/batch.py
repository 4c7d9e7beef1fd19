"""Batch jobs that analyse CSV exports and publish catalog tables for reports and dashboards.

Each job overwrites all of its outputs, so rerunning after a failure leaves no partial or duplicate data.
Scratch tables are deleted before the job returns.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from tillroll.functions.parsing import DAY_FIRST_FORMAT, DateFormats
from tillroll.operators.dimensions import star_schema
from tillroll.operators.marts import DERIVED_TABLES, build_marts, control_totals
from tillroll.operators.summary import sales_summary
from tillroll.schema import LINE_COLUMNS
from tillroll.sources.catalog import create_database, publish_table
from tillroll.sources.csv_files import read_csv, write_csv
from tillroll.sources.export_files import FileNamer, with_base_names, read_transactions
from tillroll.workspace import run_concurrently, intermediates, materialise


def write_csv_outputs(
    tables: Mapping[str, DataFrame], output_dir: str, compression: str | None = None
) -> dict[str, str]:
    """Write each table as a directory of CSV files under ``output_dir`` and return the paths keyed by table name."""
    spark = next(iter(tables.values())).sparkSession
    paths = {name: f"{output_dir}/{name}" for name in tables}
    run_concurrently(
        spark,
        *(
            partial(write_csv, df, paths[name], compression)
            for name, df in tables.items()
        ),
    )
    return paths


def analyse_lines(
    raw_df: DataFrame, output_dir: str, date_format: DateFormats = DAY_FIRST_FORMAT
) -> DataFrame:
    """Clean raw invoice lines and write the eight derived tables and sales_summary as CSV.

    Return the row count and control total of each derived table, computed from the written files.
    """
    spark = raw_df.sparkSession
    with intermediates(spark):
        marts = build_marts(raw_df.select(*LINE_COLUMNS), materialise, date_format)
        outputs = {name: marts[name] for name in DERIVED_TABLES}

        def write_summary() -> None:
            write_csv(
                sales_summary(raw_df, marts["sales_clean"], marts["cancellations"]),
                f"{output_dir}/sales_summary",
            )

        paths, _ = run_concurrently(
            spark, partial(write_csv_outputs, outputs, output_dir), write_summary
        )
    written_tables = {
        name: read_csv(spark, paths[name], df.schema) for name, df in outputs.items()
    }
    return control_totals(written_tables, "output_name")


def analyse_exports(
    spark: SparkSession,
    input_paths: str | Sequence[str],
    output_dir: str,
    file_namer: FileNamer = with_base_names,
    date_format: DateFormats = DAY_FIRST_FORMAT,
) -> DataFrame:
    """Read CSV exports, write their malformed_records and rejected_files, then run ``analyse_lines``."""
    with intermediates(spark):
        exports = read_transactions(spark, input_paths, file_namer)
        rejected_df = exports.rejected_files.withColumn(
            "missing_columns", array_join("missing_columns", " ")
        )
        write_csv_outputs(
            {
                "malformed_records": exports.malformed_records,
                "rejected_files": rejected_df,
            },
            output_dir,
        )
        return analyse_lines(exports.transactions, output_dir, date_format)


def publish_marts(
    raw_df: DataFrame, database: str, date_format: DateFormats = DAY_FIRST_FORMAT
) -> DataFrame:
    """Rebuild the nine typed tables in ``database`` and return each table's row count and control total.

    Dates are parsed with the first matching pattern in ``date_format``.
    """
    spark = raw_df.sparkSession
    create_database(spark, database)
    publish = partial(publish_table, database=database)
    with intermediates(spark):
        tables, published_raw_df = run_concurrently(
            spark,
            partial(build_marts, raw_df, publish, date_format),
            partial(publish, raw_df, "sales_raw"),
        )
    return control_totals(tables | {"sales_raw": published_raw_df})


def publish_dashboard_model(
    raw_df: DataFrame, charge_codes_df: DataFrame, database: str
) -> dict[str, DataFrame]:
    """Rebuild the fact table and its four dimensions in ``database`` and return them keyed by table name."""
    create_database(raw_df.sparkSession, database)
    with intermediates(raw_df.sparkSession):
        return star_schema(
            raw_df, charge_codes_df, partial(publish_table, database=database)
        )
