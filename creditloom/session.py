"""Recommended Spark session configuration. The jobs also run without these settings."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Codegen for wide tables produces many classes, and a few methods too large to JIT-compile.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let Spark clean up its checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def session_builder(app_name: str = "creditloom") -> SparkSession.Builder:
    """A builder that leaves master, memory and ``spark.checkpoint.dir`` to the deployment."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)
