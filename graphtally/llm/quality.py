"""A k-nearest-neighbour document quality classifier using latent semantic analysis (LSA).

A document's terms are its words and word shapes. A shape encodes the classes of a word's first and last characters
and whether it repeats the previous word. Terms are hashed into a fixed number of features, weighted by TF-IDF and
projected with a truncated SVD.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphtally.llm.arrays import (
    from_binary,
    mix64,
    offsets_to_row_indices,
    run_start_mask,
    hash_spans,
    to_binary,
)
from graphtally.llm.corpus import sanitized_text
from graphtally.llm.sampling import sample_ids, deduplicate_by_minhash
from graphtally.llm.tasks import Columns, WorkerCachedModel, with_computed_columns
from graphtally.llm.words import split_words

MAX_REFERENCES = 6000
NUM_DIMENSIONS = 64
NUM_NEIGHBOURS = 10

_WORD_COLUMNS, _SHAPE_COLUMNS = 512, 512
_NUM_FEATURES = _WORD_COLUMNS + _SHAPE_COLUMNS
_DOCS_PER_BATCH = 256
_SHARPNESS = 8

# Map letters, digits and non-ASCII bytes to their character class. Punctuation maps to itself.
_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
_BYTE_CLASSES[list(string.ascii_uppercase.encode())] = ord("A")
_BYTE_CLASSES[list(string.digits.encode())] = ord("0")
_BYTE_CLASSES[[*string.ascii_lowercase.encode(), *range(0x80, 0x100)]] = ord("a")


def term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return the square roots of the hashed term counts, with one row per text."""
    data, starts, lengths, offsets = split_words(texts)
    word_hashes = hash_spans(data, starts, lengths)
    rows = offsets_to_row_indices(offsets)
    is_run_start = run_start_mask(word_hashes) | run_start_mask(rows)
    shapes = mix64(
        _BYTE_CLASSES[data[starts]] << 16
        | _BYTE_CLASSES[data[starts + lengths - 1]] << 8
        | is_run_start
    )
    columns = np.stack(
        [word_hashes % _WORD_COLUMNS, shapes % _SHAPE_COLUMNS + _WORD_COLUMNS]
    ).view(np.int64)
    counts = np.bincount(
        (rows * _NUM_FEATURES + columns).ravel(), minlength=len(texts) * _NUM_FEATURES
    )
    return np.sqrt(counts, dtype=np.float32).reshape(-1, _NUM_FEATURES)


def _l2_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-30)


@dataclass(frozen=True)
class QualityClassifier:
    """A projection from term frequencies to the latent space, with labelled unit-length reference vectors."""

    projection: np.ndarray
    references: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def from_frequencies(
        cls,
        frequencies: np.ndarray,
        labels: np.ndarray,
        dimensions: int,
        neighbours: int,
    ) -> "QualityClassifier":
        """Fit the LSA projection on labelled rows from ``term_frequencies``."""
        idf = 1 + np.log(
            (1 + len(labels)) / (1 + np.count_nonzero(frequencies, axis=0))
        )
        tfidf = _l2_normalize_rows(frequencies * idf)
        eigenvalues, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
        basis = eigenvectors[:, eigenvalues > 1e-9][:, -dimensions:]
        return cls(
            idf[:, None] * basis, _l2_normalize_rows(tfidf @ basis), labels, neighbours
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the similarity-weighted mean label of the references nearest to each full ``text``.

        The search is exhaustive and includes all ties for the k-th neighbour. A text with no similar reference, such
        as a null or empty one, scores 0. Each input row produces one output row, including duplicates and rows with
        null ids. Other columns are preserved, but an existing ``score`` is replaced.
        """
        model = WorkerCachedModel(docs.sparkSession, lambda: self)
        return with_computed_columns(
            docs,
            sanitized_text(),
            lambda texts: [model.value._scores(texts)],
            "score DOUBLE",
        )

    def _scores(self, texts: pa.Array) -> np.ndarray:
        vectors = _l2_normalize_rows(term_frequencies(texts) @ self.projection)
        scores = np.zeros(len(texts))
        k = min(self.neighbours, len(self.labels))
        for start in range(0, len(texts) if k else 0, _DOCS_PER_BATCH):
            # Cast to float32 to mask rounding differences that depend on which documents share a batch.
            cosines = (
                vectors[start : start + _DOCS_PER_BATCH] @ self.references.T
            ).astype(np.float32)
            cutoff = np.maximum(np.partition(cosines, -k, axis=1)[:, -k, None], 1e-6)
            rows, ref_idx = np.nonzero(cosines >= cutoff)
            weights = cosines[rows, ref_idx].astype(np.float64) ** _SHARPNESS
            votes, total = (
                np.bincount(rows, w, len(cosines))
                for w in (weights * self.labels[ref_idx], weights)
            )
            np.divide(
                votes, total, out=scores[start : start + len(cosines)], where=total > 0
            )
        return scores


def _packed_frequencies(texts: pa.Array) -> Columns:
    return [
        to_binary(
            term_frequencies(texts).ravel(), _NUM_FEATURES * np.arange(len(texts) + 1)
        )
    ]


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_references: int = MAX_REFERENCES,
    dimensions: int = NUM_DIMENSIONS,
    neighbours: int = NUM_NEIGHBOURS,
) -> QualityClassifier:
    """Fit a classifier on the ``text`` of ``docs`` and the binary ``quality`` in ``labels``, joined on ``doc_id``.

    At most ``max_references`` labelled documents are sampled, each taking 4 KB regardless of length. Null labels and
    null or unmatched ids are skipped, and multiple labels for a document are averaged. With no labelled documents,
    all scores are 0.
    """
    valid_labels = labels.select("doc_id", "quality").dropna()
    sampled_labels = valid_labels.join(
        sample_ids(valid_labels, max_references), "doc_id", "semi"
    )
    mean_labels = F.broadcast(
        sampled_labels.groupBy("doc_id").agg(F.avg("quality").alias("quality"))
    )
    references = deduplicate_by_minhash(
        docs.select("doc_id", "text").join(mean_labels, "doc_id"), "quality"
    )
    features = with_computed_columns(
        references, F.col("text"), _packed_frequencies, "frequencies BINARY"
    )
    collected = (
        features.drop("text")
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("frequencies", "ascending")])
    )
    frequencies = from_binary(collected["frequencies"].combine_chunks(), np.float32)[
        0
    ].reshape(-1, _NUM_FEATURES)
    return QualityClassifier.from_frequencies(
        frequencies, collected["quality"].to_numpy(), dimensions, neighbours
    )
