"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

_PHASE_TIMESTAMPS_SCHEMA = "ts TIMESTAMP, opened_at TIMESTAMP, deadline TIMESTAMP"

SCHEMAS = {
    "links": "src BIGINT, dst BIGINT, weight DOUBLE",
    "link_changes": "seq BIGINT, src BIGINT, dst BIGINT, version_no BIGINT, is_deleted BOOLEAN, weight DOUBLE",
    "link_labels": "id BIGINT, is_spam BOOLEAN",
    "score_vectors": "id BIGINT, vector_name STRING, score DOUBLE",
    "peer_links": "src BIGINT, dst BIGINT, delay INT",
    "peers": "id BIGINT, priority BIGINT, is_down BOOLEAN, on_duty BOOLEAN",
    "ring_members": "ring_id BIGINT, pos BIGINT, uid BIGINT, delay INT",
    "prepare_replies": "decree_id BIGINT, ballot BIGINT, proposer INT, voter STRING, n_voters INT, "
    f"prior_ballot BIGINT, prior_val BIGINT, {_PHASE_TIMESTAMPS_SCHEMA}",
    "votes": f"decree_id BIGINT, ballot BIGINT, val BIGINT, voter STRING, n_voters INT, {_PHASE_TIMESTAMPS_SCHEMA}, "
    "received_at TIMESTAMP",
    "version_log": "seq BIGINT, record_id BIGINT, version_no BIGINT, val BIGINT, replica_no INT, n_replicas INT",
    "events": "event_id BIGINT, ts TIMESTAMP, user_id BIGINT, value DOUBLE",
}


def read_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet file or folder at ``path`` with the schema of ``table_name``, failing on missing columns.

    Spark reads a missing column as null, so a job would otherwise overwrite its previous result with an empty one.
    """
    df = spark.read.schema(SCHEMAS[table_name]).parquet(path)
    source_columns = {name.lower() for name in spark.read.parquet(path).columns}
    if missing_columns := [name for name in df.columns if name not in source_columns]:
        raise ValueError(
            f"{path} is no {table_name} table: it lacks {', '.join(missing_columns)}"
        )
    return df


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the input table ``table_name`` from ``data_dir``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def load_vector(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``id, score`` rows of the score vector called ``name``."""
    vectors = load_table(spark, data_dir, "score_vectors")
    return vectors.filter(vectors.vector_name == name).select("id", "score")


def load_network(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the ``peer_links`` and ``peers`` tables."""
    return load_table(spark, data_dir, "peer_links"), load_table(
        spark, data_dir, "peers"
    )


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``folder`` and its subfolders, oldest first, with the schema of ``table_name``.

    ``files_per_batch`` may split a multi-file delivery across batches, so use it only for order-independent jobs.
    """
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)
