"""Language identification by the character model with the lowest cross-entropy, with calibrated rejection."""

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphtally.llm.corpus import materialize, sanitized_text
from graphtally.llm.kneser_ney import (
    CharacterModel,
    extract_char_ngrams,
    cross_entropies,
    cross_validated_entropy,
)
from graphtally.llm.tasks import (
    Columns,
    WorkerCachedModel,
    with_computed_columns,
    map_batches,
    iter_row_slices,
)

UNDETERMINED = "und"
FALSE_REJECTION_RATE = 0.001

_CALIBRATION_FOLDS = 10
# Collect counts in chunks so that spark.driver.maxResultSize does not limit the model size.
_GRAMS_PER_FETCH = 2_000_000
# Text length at which sampling noise affects the cross-entropy about as much as content does.
_NOISE_SCALE_CHARS = 200
# Lower bound on the rejection threshold, because a small calibration set underestimates the variance.
_MIN_THRESHOLD_BITS = 1.0


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models, their typical held-out cross-entropies, and the rejection threshold on excess bits."""

    models: dict[str, CharacterModel]
    typical_bits: dict[str, float] = field(default_factory=dict)
    limit_bits: float = np.inf

    def identify(self, docs_df: DataFrame) -> DataFrame:
        """Add ``lang_pred, score, rejected, bits_per_char, n_scored``, computed only from each row's full ``text``.

        ``lang_pred`` is the best-fitting language, with ties broken by name, and ``score`` is its confidence
        normalized over all languages. ``rejected`` is true if even the best model fits too poorly. If the text is null
        or has no letters, or there are no models, the row is labelled ``und``, scored 0 and rejected. Each input row
        produces one output row, including duplicates and null ids. Other columns are preserved unless an output
        column has the same name.
        """
        broadcast_model = WorkerCachedModel(docs_df.sparkSession, lambda: self)
        schema = "lang_pred STRING, score DOUBLE, rejected BOOLEAN, bits_per_char DOUBLE, n_scored BIGINT"
        return with_computed_columns(
            docs_df,
            sanitized_text(),
            lambda texts: broadcast_model.value._verdicts(texts),
            schema,
        )

    def _verdicts(self, texts: pa.Array) -> Columns:
        if not self.models:
            return [[value] * len(texts) for value in (UNDETERMINED, 0.0, True, 0.0, 0)]
        entropies, lengths = cross_entropies(list(self.models.values()), texts)
        best_index = entropies.argmin(axis=1)
        best_bits = entropies.min(axis=1)
        has_letters = lengths > 0
        # Characters are strongly correlated, so scale the evidence by the square root of the text length.
        confidence = 1 / np.exp2(
            (best_bits[:, None] - entropies) * np.sqrt(lengths)[:, None]
        ).sum(axis=1)
        typical_bits = np.array(
            [self.typical_bits.get(language, np.inf) for language in self.models]
        )[best_index]
        excess_bits = (best_bits - typical_bits) / np.sqrt(
            1 + _NOISE_SCALE_CHARS / np.maximum(lengths, 1)
        )
        languages = pa.array([*self.models, UNDETERMINED]).take(
            np.where(has_letters, best_index, len(self.models))
        )
        return (
            languages,
            confidence * has_letters,
            ~has_letters | (excess_bits > self.limit_bits),
            best_bits,
            lengths,
        )


def _count_batch_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for group in (
            pa.table(batch)
            .group_by(["lang", "calibrates"], use_threads=False)
            .aggregate([])
            .to_pylist()
        ):
            language = group["lang"]
            is_calibration = group["calibrates"]
            group_mask = pc.and_(
                pc.equal(batch["lang"], language),
                pc.equal(batch["calibrates"], is_calibration),
            )
            texts = batch["text"].filter(group_mask)
            slice_counts = pa.concat_arrays(
                [
                    pc.value_counts(extract_char_ngrams(texts[row_slice])[0])
                    for row_slice in iter_row_slices(texts)
                ]
            )
            ngrams, inverse_indices = np.unique(
                slice_counts.field("values").to_numpy(), return_inverse=True
            )
            counts = np.bincount(
                inverse_indices, slice_counts.field("counts").to_numpy()
            ).astype(np.int64)
            yield pa.repeat(language, len(ngrams)), ngrams.view(
                np.int64
            ), counts, counts * (not is_calibration)


def _collect_ngram_counts(texts_df: DataFrame) -> pa.Table:
    """Collect ``lang, gram, total, fitting`` to the driver. The ``fitting`` count excludes calibration texts."""
    sum_exprs = [F.sum(name).alias(name) for name in ("total", "fitting")]
    partial_counts_df = map_batches(
        texts_df,
        _count_batch_ngrams,
        "lang STRING, gram BIGINT, total BIGINT, fitting BIGINT",
    )
    counts = materialize(partial_counts_df.groupBy("lang", "gram").agg(*sum_exprs))
    num_chunks = counts.count // _GRAMS_PER_FETCH + 1
    chunk_col = F.pmod(F.xxhash64("gram"), F.lit(num_chunks))
    collected = pa.concat_tables(
        [
            counts.rows.filter(chunk_col == chunk).toArrow()
            for chunk in range(num_chunks)
        ]
    )
    counts.discard()
    return collected


def _flag_top_ngrams(counts: pa.Table, max_grams: int | None) -> pa.Table:
    """Add ``listed``, flagging the top ``max_grams`` four-grams by rank within their language, or all if None."""
    if max_grams is None:
        return counts.append_column("listed", pa.repeat(True, len(counts)))
    counts = counts.sort_by(
        [("lang", "ascending"), ("total", "descending"), ("gram", "ascending")]
    )
    row_indices = np.arange(len(counts))
    languages = counts["lang"].to_numpy()
    ranks = row_indices - np.searchsorted(languages, languages)
    return counts.take(np.argsort(ranks, kind="stable")).append_column(
        "listed", pa.array(row_indices < max_grams)
    )


def _get_language_counts(
    counts: pa.Table, language: str, count_col: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lang_counts = counts.filter(
        (pc.field("lang") == language) & (pc.field(count_col) > 0)
    ).sort_by("gram")
    return (
        lang_counts["gram"].to_numpy().view(np.uint64),
        lang_counts[count_col].to_numpy(),
        lang_counts["listed"].to_numpy(),
    )


def _fit_language_models(counts: pa.Table, count_col: str) -> dict[str, CharacterModel]:
    languages = (
        counts["lang"].filter(pc.greater(counts[count_col], 0)).unique().to_pylist()
    )
    return {
        language: CharacterModel.estimate(
            *_get_language_counts(counts, language, count_col)
        )
        for language in sorted(languages)
    }


def fit_language_identifier(
    labelled_df: DataFrame,
    false_rejection_rate: float = FALSE_REJECTION_RATE,
    max_grams: int | None = None,
) -> LanguageIdentifier:
    """Train on each row's full ``text`` and ``lang``, ignoring rows with no language or no letters.

    By default the models store every four-gram, so memory grows with the number of distinct four-grams. Set
    ``max_grams`` to keep only that many of the most frequent; all statistics are still computed from the full counts.

    Rejection is calibrated on a 10% holdout using models trained on the other 90%, so that at most about
    ``false_rejection_rate`` of such texts are rejected. A language with no calibration texts is cross-validated on
    its own counts. That estimate is optimistic, so it is floored at the median of the calibrated languages.
    """
    # Split by text hash so that duplicates share a fold and calibration texts do not leak into training.
    is_calibration = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0
    texts_df = (
        labelled_df.select(F.col("lang").cast("string"), sanitized_text())
        .dropna()
        .withColumn("calibrates", is_calibration)
    )
    counts = _flag_top_ngrams(_collect_ngram_counts(texts_df), max_grams)

    predictions_df = LanguageIdentifier(
        _fit_language_models(counts, "fitting")
    ).identify(texts_df.filter("calibrates"))
    scored = materialize(
        predictions_df.filter("lang_pred = lang AND n_scored > 0").select(
            "lang", "bits_per_char", "n_scored"
        )
    )
    medians_df = scored.rows.groupBy("lang").agg(
        F.percentile_approx("bits_per_char", 0.5).alias("typical")
    )
    excess_bits = F.expr(
        f"(bits_per_char - typical) / sqrt(1 + {_NOISE_SCALE_CHARS} / n_scored)"
    )
    # Safe to broadcast: there is only one median per language in the model.
    threshold_df = scored.rows.join(F.broadcast(medians_df), "lang").agg(
        F.percentile_approx(excess_bits, 1 - false_rejection_rate)
    )
    typical_bits = dict(medians_df.collect())
    limit_bits = max(threshold_df.first()[0] or 0.0, _MIN_THRESHOLD_BITS)
    scored.discard()

    models = _fit_language_models(counts, "total")
    median_bits = float(np.median(list(typical_bits.values()) or [0.0]))
    for language in sorted(models.keys() - typical_bits.keys()):
        ngrams, totals, _ = _get_language_counts(counts, language, "total")
        typical_bits[language] = max(
            cross_validated_entropy(ngrams, totals, _CALIBRATION_FOLDS), median_bits
        )
    return LanguageIdentifier(models, typical_bits, limit_bits)
