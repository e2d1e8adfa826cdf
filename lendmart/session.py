"""Spark session configuration for the CLI. The library itself works with any session."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Adaptive query execution regenerates the full plan description after every stage, and these plans are wide.
    "spark.sql.ui.explainMode": "simple",
    # Capturing the Python call site adds several JVM calls to every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run compiles far more classes than the default cache size of 100, and reuses many of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Starting a streaming query creates a new session, which would otherwise get its own class loader.
    "spark.sql.artifact.isolation.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    """Return a builder for a session dedicated to these jobs. The caller sets the master, memory and shuffle sizes."""
    return SparkSession.builder.appName("lendmart").config(map=SETTINGS)
