"""Named queries that each apply one corpus operator, with its production settings, to a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphtally.llm.byte_bpe import encode_and_decode
from graphtally.llm.jaccard import jaccard_join
from graphtally.llm.language import LanguageIdentifier, fit_language_identifier
from graphtally.llm.line_rules import apply_quality_rules
from graphtally.llm.packing import chunk_documents, assign_chunks_to_sequences
from graphtally.llm.quality import fit_quality_classifier
from graphtally.llm.repeats import remove_repeats
from graphtally.llm.token_files import read_token_files, write_token_files
from graphtally.llm.tokenizing import resolve_tokenizer_path
from graphtally.llm.top_k import quantize, top_inner_products
from graphtally.llm.toxicity import ToxicityClassifier, fit_toxicity_classifier
from graphtally.runtime.scratch import create_scratch_folder
from graphtally.runtime.sizing import estimated_bytes
from graphtally.sources.tables import table_path

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3

_ROW_GROUP_BYTES = 128 << 20


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if it may have fewer row groups than there are cores."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    cores = spark.sparkContext.defaultParallelism
    if (
        estimated_bytes(docs) < cores * _ROW_GROUP_BYTES
        and len(docs.inputFiles()) < cores
    ):
        return docs.repartition(cores, "doc_id")
    return docs


def _ids_crc32() -> Column:
    return F.crc32("packed_ids").alias("ids_crc32")


def token_file_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as Simple-8b token shards, then read them back and return their positions and checksums."""
    path = create_scratch_folder(spark, "tokens").path
    write_token_files(
        load_documents(spark, sf_dir),
        path,
        resolve_tokenizer_path("word_bpe_49k.json"),
        end_id=2,
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", _ids_crc32()
    )


def byte_bpe_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return digests of each document's byte-level BPE token ids, decoded bytes and character offsets."""
    return encode_and_decode(
        load_documents(spark, sf_dir), resolve_tokenizer_path("byte_bpe_50k.tiktoken")
    ).selectExpr(
        "doc_id",
        "length(packed_ids) DIV 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "sha2(packed_offsets, 256) AS offsets_sha256",
    )


def build_training_chunks(docs: DataFrame) -> DataFrame:
    """Split ``docs`` into checksummed chunks of at most 1,024 byte-level BPE tokens, ending each document with id 0."""
    chunks = chunk_documents(
        docs, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=0
    )
    return chunks.select(
        "doc_id", "start", "length", _ids_crc32(), "doc_tokens", "packed_ids"
    )


def packed_piece_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each chunk's position in the packed 1,024-token sequences, with a checksum of its token ids."""
    return assign_chunks_to_sequences(
        build_training_chunks(load_documents(spark, sf_dir)).drop("packed_ids")
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, using a Jaccard threshold of 0.9 on three-word shingles."""
    return jaccard_join(
        load_documents(spark, sf_dir), words=3, threshold=0.9
    ).components()


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five neighbours of every fiftieth embedding by quantized inner product, over all embeddings."""
    vectors = quantize(spark.read.parquet(table_path(sf_dir, "embeddings")), scale=256)
    return top_inner_products(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def quality_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it passes the quality rules and per-host boilerplate removal."""
    return apply_quality_rules(load_documents(spark, sf_dir)).drop("clean_text")


def repeat_removal_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate substrings of 100 bytes or more and return per-document removal counts and a digest of the rest."""
    return remove_repeats(load_documents(spark, sf_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def _in_fold(n_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _is_language_holdout() -> Column:
    return _in_fold(4, 2)


def _is_label_holdout() -> Column:
    return _in_fold(5, 0)


def _load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "labels")).filter(
        ~_is_label_holdout()
    )


def _to_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", _is_label_holdout(), "score", predicted)


def train_language_identifier(spark: SparkSession, data_dir: str) -> LanguageIdentifier:
    """Train a language identifier on the 75% of documents outside the holdout set."""
    return fit_language_identifier(
        load_documents(spark, data_dir).filter(~_is_language_holdout())
    )


def train_toxicity_classifier(spark: SparkSession, data_dir: str) -> ToxicityClassifier:
    """Train a classifier on the toxic labels outside the holdout set. Non-toxic labels only affect the class prior."""
    labels = _load_training_labels(spark, data_dir)
    prior = labels.agg(F.avg((F.col("toxic") == 1).cast("int"))).first()[0] or 0.0
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return fit_toxicity_classifier(docs, labels.filter("toxic = 1"), prior)


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's best-matching language and whether that prediction is rejected."""
    predictions = train_language_identifier(spark, sf_dir).identify(
        load_documents(spark, sf_dir)
    )
    return predictions.select(
        "doc_id",
        _is_language_holdout(),
        "lang_pred",
        "score",
        "rejected",
        "bits_per_char",
    )


def toxicity_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label."""
    return _to_predictions(
        train_toxicity_classifier(spark, sf_dir).score(load_documents(spark, sf_dir)),
        TOXICITY_THRESHOLD,
    )


def quality_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label, using k-NN on labels outside the holdout set."""
    docs = load_documents(spark, sf_dir)
    return _to_predictions(
        fit_quality_classifier(docs, _load_training_labels(spark, sf_dir)).score(docs),
        QUALITY_THRESHOLD,
    )
