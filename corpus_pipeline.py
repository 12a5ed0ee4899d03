"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and transforms ``docs``, the output of the previous stage. Models are
trained on the tables in ``sf_dir``, because the labels refer to those original texts. All stages except the last
return the columns of ``documents`` and ignore any extra columns. Every stage accepts an empty DataFrame.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphtally.llm.corpus import deduplicate_by_key, materialize_isolated
from graphtally.llm.jaccard import jaccard_join
from graphtally.llm.packing import assign_chunks_to_sequences
from graphtally.llm.queries import (
    TOXICITY_THRESHOLD,
    train_language_identifier,
    load_documents,
    train_toxicity_classifier,
    build_training_chunks,
)
from graphtally.llm.repeats import remove_repeats

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text is null, has no letters or matches no trained language. Duplicates get the same result."""
    return (
        train_language_identifier(spark, sf_dir)
        .identify(docs)
        .filter("NOT rejected")
        .select(*COLUMNS)
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text is classified as toxic. Null and empty texts are kept. Duplicates get the same result."""
    return (
        train_toxicity_classifier(spark, sf_dir)
        .score(docs)
        .filter(F.col("score") < TOXICITY_THRESHOLD)
        .select(*COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Texts without words match nothing and are kept. Rows with a null ``doc_id`` are dropped, and rows that share a
    ``doc_id`` are deduplicated by keeping the one with the greatest text.
    """
    representatives, _ = materialize_isolated(
        spark, lambda: jaccard_join(docs).components().filter("doc_id = component_id")
    )
    return deduplicate_by_key(docs, "doc_id", F.col("text"), *COLUMNS[2:]).join(
        representatives, "doc_id", "semi"
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of repeated 100-byte spans, on character boundaries, and recompute ``n_chars``.

    Documents whose entire text is removed are dropped. Null texts are kept as empty strings. Null and duplicate ids
    are handled as in ``drop_near_duplicates``.
    """
    return (
        remove_repeats(docs, whole_characters=True, carry=("lang", "source"))
        .filter("length(kept) > 0 OR n_bytes = 0")
        .withColumn("text", F.col("kept").cast("string"))
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(*COLUMNS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and its position in a sequence of at most 1,024 tokens.

    A null or empty text yields one chunk containing the end-of-text token. Null and duplicate ids are handled as in
    ``drop_near_duplicates``.
    """
    return assign_chunks_to_sequences(build_training_chunks(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir``, materializing each result as Parquet in the shared folder."""
    docs, folder = load_documents(spark, sf_dir), None
    for _, stage in STAGES:
        previous_folder = folder
        docs, folder = materialize_isolated(spark, partial(stage, spark, docs, sf_dir))
        if previous_folder:
            previous_folder.remove()
    return docs
