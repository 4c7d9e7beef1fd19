"""Read and write the Parquet tables used by jobs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.sources import files
from tillroll.workspace import scratch_dir

logger = logging.getLogger(__name__)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table from the Parquet file or folder ``<name>.parquet`` in ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_if_present(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the table at ``path`` in ``schema`` column order, or return an empty DataFrame if it doesn't exist."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    paths = [path] if files.exists(spark, path) else []
    return spark.read.schema(schema).parquet(*paths).select(*schema.names)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the written table."""
    df.write.mode("overwrite").parquet(path)
    logger.info("Wrote %s", path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite only the partitions present in ``df``, writing one file per partition."""
    (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism, *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if provided, otherwise a new scratch path."""
    return str(output_dir) if output_dir else scratch_dir(spark, "output")


def save_output(df: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Overwrite the table ``name`` in the job's output folder and return the written table."""
    return replace_table(df, f"{output_folder(df.sparkSession, output_dir)}/{name}")
