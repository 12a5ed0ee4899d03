"""Task sizing and size estimation helpers."""

import math

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK_KEY = "spark.graphtally.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 200_000


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows of a single key that one task should process."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, str(DEFAULT_ROWS_PER_TASK)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which Spark also uses to choose broadcast joins. Does not run a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Return a task count for ``rows`` narrow rows: full waves across the cores, each task within 10x of the limit."""
    target_tasks = rows / get_rows_per_task(spark)
    cores = spark.sparkContext.defaultParallelism
    waves = math.ceil(target_tasks / 10 / cores)
    return max(1, min(waves * cores, math.ceil(target_tasks * 10)))
