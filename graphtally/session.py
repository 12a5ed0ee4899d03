"""SparkSession factory with the default configuration for graphtally jobs."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Without this, adaptive query execution cannot detect skew in shuffles of more than 2,000 partitions.
    "spark.shuffle.accurateBlockSkewedFactor": "5.0",
    # Recording the Python call site of every column costs more than planning a short iteration.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One micro-batch or iteration can overflow the default cache of 100 classes, evicting those the next one needs.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Every streaming query runs in its own session. With isolation enabled, each recompiles all its generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session, or create one. If ``master`` is omitted, spark-submit determines it.

    ``overrides`` take precedence over ``DEFAULT_CONFIG``. A local session defaults to one shuffle partition per core.
    """
    conf = (
        SparkConf()
        .setAppName("graphtally")
        .setAll(list({**DEFAULT_CONFIG, **(overrides or {})}.items()))
    )
    if master:
        conf.setMaster(master)
    spark = SparkSession.builder.config(conf=conf).getOrCreate()
    if spark.sparkContext.master.startswith("local") and not spark.conf.get(
        "spark.sql.shuffle.partitions", None
    ):
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark
