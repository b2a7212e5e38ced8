"""SparkSession setup and configuration helpers. The defaults are optional; the library works with any session."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative jobs build many small plans, so verbose explain output and per-expression call site capture are slow.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, it is taken from ``spark-submit``."""
    builder = SparkSession.builder.appName("warpweft").config(
        map=DEFAULT_SPARK_CONF | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply runtime settings, restoring the previous values on exit.

    The settings are visible to other threads sharing the session, so they must only affect performance, never results.
    """
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def disable_adaptive_execution(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily disable AQE. For jobs that set all partitioning explicitly, replanning only adds overhead."""
    return session_settings(spark, {"spark.sql.adaptive.enabled": "false"})


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily make Spark delete shuffle files as soon as each query finishes.

    Use this for blocks whose DataFrames are written, or created and evaluated, only once. By default Spark keeps
    shuffle files until garbage collection runs, so a loop accumulates them from every iteration.
    """
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
