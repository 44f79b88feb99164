"""Spark session factory with defaults tuned for these jobs."""

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": False,
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": False,
    # Delivery and streaming jobs reuse a few hundred generated classes, which the default cache keeps evicting.
    "spark.sql.codegen.cache.maxEntries": 2000,
    # Adaptive query execution re-renders the plan after every stage.
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, settings: dict[str, object] | None = None
) -> SparkSession:
    """Get or create a Spark session. Job results do not depend on these defaults.

    On a cluster, ``spark.checkpoint.dir`` must point to a folder that all executors can access.
    """
    builder = SparkSession.builder.appName("mailsluice").config(
        map={**_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
