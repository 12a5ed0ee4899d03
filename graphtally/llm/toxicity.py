"""A toxicity classifier trained on confirmed toxic documents and unlabelled text, with no negative examples.

Terms are lower-cased words and their prefixes, which cover inflections. Spark selects keywords (``cues``), the terms
that are much more frequent in the confirmed documents, and positive-unlabelled (PU) learning fits their weights.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphtally.llm.arrays import (
    distinct_per_row,
    sliding_uint64_view,
    from_lists,
    lookup,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    hash_spans,
    to_lists,
)
from graphtally.llm.corpus import materialize, sanitized_text
from graphtally.llm.pu_learning import CooMatrix, fit_non_negative_pu, sigmoid
from graphtally.llm.sampling import sample_ids, deduplicate_by_minhash
from graphtally.llm.tasks import (
    Columns,
    WorkerCachedModel,
    with_computed_columns,
    map_batches,
    split_batches,
)
from graphtally.llm.words import split_words

MAX_POSITIVES = 4000
MAX_UNLABELLED = 16_000

_STEM_LENGTHS = (4, 5, 6, 7)
_TERMS_PER_WORD = 1 + len(_STEM_LENGTHS)
_PASSAGE_WORDS, _FEW_WORDS = 250, 40
_MIN_PASSAGE_WORDS = 16
# Weights are summed in fixed point, so a cumulative sum does not depend on the other texts in the batch.
_WEIGHT_UNIT = 2.0**-24
_FILTER_BITS = 18
_BATCH_BYTES = 2 << 20

# Keyword thresholds: number of confirmed documents containing the term, estimated precision, and G-test statistic.
_MIN_SUPPORT = 3
_MIN_PRECISION = 0.4
_MIN_EVIDENCE = 10.0
# The fraction of toxic documents that one unit of weight must recover to offset its penalty.
_L1_PENALTY = 0.001


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of term hashes per word (0 where the word is too short for a stem) and per-text word offsets."""
    data, starts, lengths, offsets = split_words(
        pc.utf8_lower(texts), string.whitespace + string.punctuation
    )
    prefixes = sliding_uint64_view(data)[starts]
    stems = [
        mix64(prefixes << np.uint64(64 - 8 * size)) * (lengths > size)
        for size in _STEM_LENGTHS
    ]
    return (
        np.column_stack([hash_spans(data, starts, lengths), *stems]).view(np.int64),
        offsets,
    )


def _find_keywords(
    texts: pa.Array, keywords: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word index and keyword index of each match of the sorted ``keywords``, and per-text word offsets."""
    terms, offsets = _hash_terms(texts)
    mask = (1 << _FILTER_BITS) - 1
    prefilter = np.zeros(1 << _FILTER_BITS, bool)
    prefilter[keywords & mask] = True
    positions = np.flatnonzero(prefilter[terms & mask])
    keyword_idx = lookup(
        keywords, np.arange(len(keywords)), terms.ravel()[positions], -1
    )
    return (
        positions[keyword_idx >= 0] // _TERMS_PER_WORD,
        keyword_idx[keyword_idx >= 0],
        offsets,
    )


def _length_normalization(words: np.ndarray | int) -> np.ndarray:
    """Return the weight of one match in a text of this length. Noise from chance matches grows as its square root."""
    return np.sqrt(_PASSAGE_WORDS / (words + _FEW_WORDS))


def _keyword_features(texts: pa.Array, keywords: np.ndarray) -> Columns:
    word_idx, keyword_idx, offsets = _find_keywords(texts, keywords)
    cells, counts = np.unique(
        (np.searchsorted(offsets, word_idx, "right") - 1) << 32 | keyword_idx,
        return_counts=True,
    )
    rows, columns = np.divmod(cells, 1 << 32)
    row_offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
    return to_lists(columns, row_offsets), to_lists(
        counts * _length_normalization(np.diff(offsets))[rows], row_offsets
    )


def _score_texts_and_passages(
    texts: pa.Array, keywords: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length-normalized keyword score of each full text and of its highest-scoring passage.

    Passages are sliding windows whose size doubles until it covers the text.
    """
    word_idx, keyword_idx, offsets = _find_keywords(texts, keywords)
    rows = np.searchsorted(offsets, word_idx, "right") - 1
    lengths = np.diff(offsets)
    prefix_sums = lengths_to_offsets(
        np.rint(weights[keyword_idx] / _WEIGHT_UNIT).astype(np.int64)
    )
    max_scores = np.zeros(len(texts))
    for exponent in range(
        int(lengths.max(initial=0) // _MIN_PASSAGE_WORDS).bit_length() + 1
    ):
        width = _MIN_PASSAGE_WORDS << exponent
        ends = np.searchsorted(
            word_idx, np.minimum(word_idx + width, offsets[rows + 1])
        )
        np.maximum.at(
            max_scores,
            rows,
            (prefix_sums[ends] - prefix_sums[:-1])
            * _WEIGHT_UNIT
            * _length_normalization(width),
        )
    return (
        np.bincount(rows, weights[keyword_idx], len(texts))
        * _length_normalization(lengths),
        max_scores,
    )


@dataclass(frozen=True)
class ToxicityClassifier:
    """Sorted keyword hashes (``cues``), their weights, a bias, and the weight of a passage relative to a full text."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float
    passage_weight: float = 1.0

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` between 0 and 1 for each ``text``; 0.5 or more means toxic.

        The score is the maximum of the full-text score and the highest passage score. Passage scores are independent
        of the surrounding text but scaled by ``passage_weight``, so a borderline toxic passage may go unflagged. Texts
        without keywords, including null or empty ones, get the lowest score. All rows are preserved, including
        duplicates and null ids. Other columns are kept, and an existing ``score`` is overwritten.
        """
        model = WorkerCachedModel(docs.sparkSession, lambda: self)
        return with_computed_columns(
            docs,
            sanitized_text(),
            lambda texts: [model.value._scores(texts)],
            "score DOUBLE",
        )

    def _scores(self, texts: pa.Array) -> np.ndarray:
        text_scores, passage_scores = _score_texts_and_passages(
            texts, self.cues, self.weights
        )
        return sigmoid(
            np.maximum(text_scores, self.passage_weight * passage_scores) + self.bias
        )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        terms, word_offsets = _hash_terms(batch["text"])
        terms, offsets = distinct_per_row(terms.ravel(), word_offsets * _TERMS_PER_WORD)
        is_positive = batch["is_positive"].to_numpy(zero_copy_only=False)[
            offsets_to_row_indices(offsets)
        ]
        vocab, term_idx = np.unique(terms, return_inverse=True)
        yield vocab, *(
            np.bincount(term_idx[mask], minlength=len(vocab))
            for mask in (is_positive, ~is_positive)
        )


def _select_keywords(
    sample: DataFrame, n_positives: int, n_unlabelled: int, prior: float
) -> np.ndarray:
    pooled = f"(a + b) / {n_positives + n_unlabelled}"
    g_statistic = f"2 * (a * ln(a / {n_positives} / ({pooled})) + b * ln(greatest(b, 1) / {n_unlabelled} / ({pooled})))"
    selected_terms = (
        map_batches(sample, _count_terms, "term BIGINT, a BIGINT, b BIGINT")
        .groupBy("term")
        .agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
        .filter(
            f"term <> 0 AND a >= {_MIN_SUPPORT} AND {g_statistic} >= {_MIN_EVIDENCE}"
        )
        .filter(
            prior * F.col("a") / n_positives
            >= _MIN_PRECISION * F.col("b") / n_unlabelled
        )
        .select("term")
    )
    return np.sort(selected_terms.toArrow()["term"].to_numpy())


def _tune_passage_weight(
    sample: DataFrame,
    keywords: np.ndarray,
    weights: np.ndarray,
    bias: float,
    prior: float,
) -> float:
    """Return the weight that minimizes the estimated error when toxic texts must be detected by passage score alone.

    The maximum over many passages can be high by chance, so a higher weight also increases false positives. Ties are
    broken by taking the median weight.
    """
    schema = "whole DOUBLE, worst DOUBLE"
    scored = with_computed_columns(
        sample,
        F.col("text"),
        lambda texts: _score_texts_and_passages(texts, keywords, weights),
        schema,
    )
    columns = scored.select("whole", "worst", "is_positive").toArrow().columns
    text_scores, passage_scores, is_positive = (column.to_numpy() for column in columns)
    candidates = np.arange(1, 101) / 100
    flagged_by_passage = np.outer(passage_scores, candidates) + bias >= 0
    flagged = flagged_by_passage | (text_scores + bias >= 0)[:, None]
    false_positives = flagged[~is_positive].mean(axis=0) - prior * flagged[
        is_positive
    ].mean(axis=0)
    errors = (
        prior * (1 - flagged_by_passage[is_positive].mean(axis=0)) + false_positives
    )
    best_weights = candidates[errors == errors.min()]
    return float(best_weights[len(best_weights) // 2])


def fit_toxicity_classifier(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_positives: int = MAX_POSITIVES,
    max_unlabelled: int = MAX_UNLABELLED,
) -> ToxicityClassifier:
    """Fit a classifier on ``docs``, given the toxic fraction ``prior`` and the ``doc_id`` of ``confirmed`` toxic ones.

    At most ``max_positives`` confirmed and ``max_unlabelled`` arbitrary documents are sampled without truncation, and
    every term in them that meets the selection thresholds becomes a keyword. Null and unknown ids are skipped, and
    duplicate rows count once. With no confirmed documents, or a prior of 0 or 1, there are no classes to separate, so
    every text is scored with the prior.
    """
    if not 0 <= prior <= 1:
        raise ValueError("prior must lie between 0 and 1")

    def sample_docs(
        population: DataFrame, max_docs: int, is_positive: bool
    ) -> DataFrame:
        sampled = docs.join(sample_ids(population, max_docs), "doc_id", "semi")
        return deduplicate_by_minhash(sampled).withColumn(
            "is_positive", F.lit(is_positive)
        )

    training_docs = sample_docs(confirmed, max_positives, True).union(
        sample_docs(docs, max_unlabelled, False)
    )
    sample = materialize(training_docs, positives="count_if(is_positive)")
    n_positives = sample["positives"] or 0
    if not (0 < n_positives < sample.count and 0 < prior < 1):
        with np.errstate(divide="ignore"):
            return ToxicityClassifier(
                np.zeros(0, np.int64),
                np.zeros(0),
                float(np.log(prior) - np.log(1 - prior)),
            )

    keywords = _select_keywords(
        sample.rows, n_positives, sample.count - n_positives, prior
    )
    schema = "columns ARRAY<INT>, values ARRAY<FLOAT>"
    features = with_computed_columns(
        sample.rows,
        F.col("text"),
        lambda texts: _keyword_features(texts, keywords),
        schema,
    )
    examples = (
        features.drop("text")
        .toArrow()
        .sort_by([("is_positive", "ascending"), ("doc_id", "ascending")])
    )

    (columns, offsets), (values, _) = (
        from_lists(examples[name].combine_chunks()) for name in ("columns", "values")
    )
    matrix = CooMatrix(
        offsets_to_row_indices(offsets), columns, values, (sample.count, len(keywords))
    )
    is_positive = examples["is_positive"].to_numpy()
    weights, bias = fit_non_negative_pu(matrix, is_positive, prior, _L1_PENALTY * prior)
    passage_weight = _tune_passage_weight(sample.rows, keywords, weights, bias, prior)
    sample.discard()
    return ToxicityClassifier(keywords, weights, bias, passage_weight)
