"""A Spark session tuned for these jobs. None of the settings affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Invoice lines compress about tenfold, so even a small file is worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    # Deduplication keys are nearly all unique, so a small first-level hash map only adds a lookup miss.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # All jobs start with the same cleaning stage; these settings let them reuse it from the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Cached lines are read only three times, so columnar compression costs more than it saves. Spills are compressed.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.rdd.compress": "true",
    # Recording the Python call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. If ``master`` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("tillroll").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
