"""Publish and read tables in the session catalog, for Spark SQL and dashboards."""

import logging
import uuid
from collections.abc import Mapping
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillroll.functions.parsing import sql_text
from tillroll.operators.frames import union_by_name
from tillroll.sources import files
from tillroll.sources.csv_files import read_text_table
from tillroll.workspace import run_concurrently, intermediates, scratch_dir

logger = logging.getLogger(__name__)


def _quote_identifier(*names: str) -> str:
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create the database if it doesn't exist, at ``location`` (default: the session's warehouse)."""
    location_clause = (
        f"LOCATION {sql_text(files.qualify_path(spark, location))}" if location else ""
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} {location_clause}"
    )


def open_database(spark: SparkSession, database: str | None) -> str:
    """Ensure the target database exists and return its name. If none is given, create one in a scratch directory."""
    if database:
        create_database(spark, database)
        return database
    return open_stored_database(spark, scratch_dir(spark, "database"))


def database_folder(spark: SparkSession, database: str) -> str:
    """Return the database location, which contains a subfolder named after each table."""
    return unquote(spark.catalog.getDatabase(_quote_identifier(database)).locationUri)


def open_stored_database(spark: SparkSession, folder: str) -> str:
    """Create a uniquely named database at ``folder``, register any tables published there, and return its name."""
    database = f"tillroll_{uuid.uuid4().hex[:12]}"
    create_database(spark, database, folder)
    for table_folder in files.list_completed_folders(spark, folder, "*"):
        read_published_table(spark, database, table_folder.rpartition("/")[2])
    return database


def read_published_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Read a table by name, registering it from the database location if it is missing from this session's catalog."""
    table = _quote_identifier(database, name)
    if not spark.catalog.tableExists(table):
        create_database(spark, database)
        folder = f"{database_folder(spark, database)}/{name}"
        if not files.exists(spark, f"{folder}/_SUCCESS"):
            raise FileNotFoundError(f"No finished table was published in {folder}")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION {sql_text(folder)}"
        )
    return spark.table(table)


def publish_table(frame: DataFrame, name: str, database: str) -> DataFrame:
    """Overwrite a table and return it.

    The explicit path makes this an external table. Spark refuses to create a managed table over
    files left by an interrupted run, but overwrites them for an external table.
    """
    spark = frame.sparkSession
    location = database_folder(spark, database)
    frame.write.saveAsTable(
        _quote_identifier(database, name),
        format="parquet",
        mode="overwrite",
        path=f"{location}/{name}",
    )
    logger.info("Published %s.%s", database, name)
    return spark.table(_quote_identifier(database, name))


def publish_tables(tables: Mapping[str, DataFrame], database: str) -> DataFrame:
    """Overwrite the given tables and return the table_name and row_count of each."""
    spark = next(iter(tables.values())).sparkSession
    create_database(spark, database)
    published = run_concurrently(
        spark,
        *(partial(publish_table, df, name, database) for name, df in tables.items()),
    )
    return union_by_name(
        table.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, table in zip(tables, published)
    )


def load_csv_tables(
    spark: SparkSession, paths: Mapping[str, str], database: str
) -> DataFrame:
    """Load each CSV file or folder into an all-string table named by its key in ``paths``; return the row counts.

    If any paths are missing, raise a FileNotFoundError listing them before modifying any table.
    """
    missing = [path for path in paths.values() if not files.exists(spark, path)]
    if missing:
        raise FileNotFoundError(
            f"Nothing was loaded, because these files are missing: {', '.join(missing)}"
        )
    with intermediates(spark):
        tables = run_concurrently(
            spark, *(partial(read_text_table, spark, path) for path in paths.values())
        )
        return publish_tables(dict(zip(paths, tables)), database)
