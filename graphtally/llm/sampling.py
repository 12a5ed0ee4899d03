"""Bounded training samples that do not depend on the order or partitioning of a corpus."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphtally.llm.corpus import sanitized_text
from graphtally.llm.shingles import shingle_sets
from graphtally.llm.tasks import Columns, with_computed_columns

_SHINGLE_WORDS = 3


def _compute_minhashes(texts: pa.Array) -> Columns:
    hashes, offsets = shingle_sets(texts, _SHINGLE_WORDS)
    return [np.append(hashes.view(np.int64), 0)[offsets[:-1]] * (np.diff(offsets) > 0)]


def sample_ids(df: DataFrame, max_ids: int) -> DataFrame:
    """Return up to ``max_ids`` distinct ``doc_id`` values with the lowest hashes. The limit allows a broadcast."""
    return F.broadcast(
        df.select("doc_id")
        .dropna()
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_ids)
    )


def deduplicate_by_minhash(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``doc_id, text`` and ``extra_cols`` of the document with the lowest ``doc_id`` for each MinHash.

    This reduces clusters of exact and near duplicates, whose wording would otherwise look predictive of their label.
    """
    texts = docs.select("doc_id", sanitized_text(), *extra_cols)
    hashed_df = with_computed_columns(
        texts, F.col("text"), _compute_minhashes, "minhash BIGINT"
    )
    return (
        hashed_df.groupBy("minhash")
        .agg(F.min(F.struct(*texts.columns)).alias("first"))
        .select("first.*")
    )
