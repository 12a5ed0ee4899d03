"""Shared helpers for corpus operators: text sanitization, deduplication by id, and scratch tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphtally.runtime.folders import ManagedFolder
from graphtally.runtime.scratch import (
    ScratchTable,
    save,
    create_scratch_folder,
    scratch_scope,
)

# Clean up corpus-sized shuffle files once the write finishes, and limit the size of Arrow batches sent to Python.
_LOW_FOOTPRINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def deduplicate_by_key(
    df: DataFrame, key: str, content: Column, *extra_cols: str
) -> DataFrame:
    """Select ``key``, ``content`` and ``extra_cols``, keeping the row with the greatest content per non-null key.

    Checks for duplicate keys first, to avoid shuffling the full rows when there are none.
    """
    df = df.select(F.col(key).cast("long").alias(key), content, *extra_cols).filter(
        F.col(key).isNotNull()
    )
    if not df.groupBy(key).count().filter("count > 1").count():
        return df
    sort_key = F.struct(df.columns[1], F.struct(key, *extra_cols).cast("string"))
    return (
        df.groupBy(key)
        .agg(F.max_by(F.struct(*df.columns), sort_key).alias("row"))
        .select("row.*")
    )


def prepare_documents(docs_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return non-null ``doc_id`` and ``text`` plus ``extra_cols``, deduplicated by ``doc_id``."""
    return deduplicate_by_key(docs_df, "doc_id", sanitized_text(), *extra_cols)


@contextmanager
def _low_footprint_conf(spark: SparkSession) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in _LOW_FOOTPRINT_CONF}
    try:
        for name, value in _LOW_FOOTPRINT_CONF.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def materialize(df: DataFrame, **metrics: str) -> ScratchTable:
    """Write ``df`` to a scratch table in the shared folder and clean up its upstream shuffle files."""
    with _low_footprint_conf(df.sparkSession):
        return save(df, **metrics)


def materialize_isolated(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> tuple[DataFrame, ManagedFolder]:
    """Write the result of ``build_df`` to a new scratch folder and clean up its intermediate scratch tables."""
    folder = create_scratch_folder(spark, "table")
    with scratch_scope(spark), _low_footprint_conf(spark):
        df = build_df()
        df.write.parquet(folder.path)
    return spark.read.schema(df.schema).parquet(folder.path), folder
