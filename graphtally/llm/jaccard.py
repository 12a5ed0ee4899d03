"""Exact Jaccard similarity self-join on word n-grams using vertical partitioning (Rong et al., 2017).

The n-gram hash space is range-partitioned into fragments, and each shingle set is split accordingly. Partial overlaps
are computed per fragment and summed per pair. Three lossless steps prune the candidate pairs:

1. Documents with too many unique n-grams to match any other are excluded. In most corpora, this is the majority.
2. Documents with identical sets are grouped into an equivalence class, represented by its smallest id.
3. Two classes are compared only if they share one of their rarest n-grams (prefix filter) and their sizes allow a
   match (length filter).

N-grams are compared by their 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphtally.llm.arrays import to_lists
from graphtally.llm.corpus import prepare_documents, materialize
from graphtally.llm.id_filter import filter_documents_by_id
from graphtally.llm.overlaps import (
    PARTIAL_OVERLAPS_SCHEMA,
    linked_members,
    linked_pairs,
    partial_overlaps,
)
from graphtally.llm.shingles import find_isolated_documents, shingle_sets
from graphtally.llm.tasks import Columns, map_batches, split_batches
from graphtally.operators.components import component_labels
from graphtally.runtime.scratch import ScratchTable
from graphtally.runtime.skew import Grouping

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8
NUM_FRAGMENTS = 4
DOCS_PER_BLOCK = 1024

# When sizing blocks, a document counts as one slot per this many n-grams, rounded up.
_GRAMS_PER_POSITION = 512


def _compute_shingle_sets(
    batches: Iterator[pa.RecordBatch], words: int
) -> Iterator[Columns]:
    for batch in split_batches(batches, "text"):
        ngrams, offsets = shingle_sets(batch["text"], words)
        digests = [
            blake2b(doc_ngrams, digest_size=16).digest()
            for doc_ngrams in np.split(ngrams, offsets[1:-1])
        ]
        yield batch["doc_id"], np.diff(offsets), digests, to_lists(
            ngrams.view(np.int64), offsets
        )


def _compute_prefixes(classes_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``doc_id, n_shingles, family, prefix`` for prefix filtering.

    ``prefix`` holds a set's rarest n-grams; any two matching sets share at least one prefix n-gram. N-grams unique to
    one set sort first, so they count toward the prefix length but are not stored. ``family`` is a MinHash of the more
    frequent n-grams, which near-duplicates tend to share. It only affects block assignment.
    """
    postings_df = classes_df.select(
        "doc_id", "n_shingles", F.explode("grams").alias("gram")
    )
    frequencies_df = postings_df.groupBy("gram").count().filter("count > 1")
    min_overlap = f"(n_shingles * {threshold.numerator} + {threshold.denominator - 1}) DIV {threshold.denominator}"
    return (
        Grouping.measure(postings_df, "gram")
        .join(postings_df, frequencies_df)
        .repartition("doc_id")
        .groupBy("doc_id", "n_shingles")
        .agg(F.sort_array(F.collect_list(F.struct("count", "gram"))).alias("shared"))
        .filter(f"size(shared) >= {min_overlap}")
        .selectExpr(
            "doc_id",
            "n_shingles",
            "array_min(filter(shared, held -> 2 * held.count >= shared[size(shared) DIV 2].count).gram) AS family",
            f"slice(shared.gram, 1, int(size(shared) - {min_overlap} + 1)) AS prefix",
        )
    )


def _assign_blocks(prefixes: ScratchTable, block_documents: int) -> DataFrame:
    """Add ``block`` by hash-partitioning each family into a number of blocks proportional to its size."""
    num_slots = F.sum(F.ceil(F.col("n_shingles") / _GRAMS_PER_POSITION))
    block_counts_df = prefixes.rows.groupBy("family").agg(
        F.ceil(num_slots / block_documents).alias("blocks")
    )
    joined_df = Grouping.measure(prefixes, "family").join(
        prefixes.rows, block_counts_df
    )
    return joined_df.withColumn(
        "block", F.expr("xxhash64(family, pmod(xxhash64(doc_id), blocks))")
    )


def _assign_tiles(blocked_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``doc_id, block, low, high``, assigning each set to a tile (block pair) per block with a candidate."""
    probes_df = blocked_df.select(
        "doc_id", "n_shingles", "block", F.explode("prefix").alias("gram")
    )
    block_stats_df = probes_df.groupBy("gram", F.col("block").alias("other")).agg(
        F.min("n_shingles").alias("smallest"),
        F.max("n_shingles").alias("largest"),
        F.count("*").alias("holders"),
    )
    return (
        Grouping.measure(probes_df, "gram")
        .join(probes_df, block_stats_df)
        .filter("other <> block OR holders > 1")
        .filter(
            f"largest * {threshold.denominator} >= n_shingles * {threshold.numerator}"
        )
        .filter(
            f"n_shingles * {threshold.denominator} >= smallest * {threshold.numerator}"
        )
        .selectExpr(
            "doc_id",
            "block",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
        )
        .distinct()
    )


def _compute_partial_overlaps(
    classes_df: DataFrame, tile_members_df: DataFrame, fragments: int
) -> DataFrame:
    segments_df = (
        tile_members_df.join(classes_df.drop("digest"), "doc_id")
        .withColumn("fragment", F.explode(F.lit(list(range(fragments)))))
        .withColumn(
            "grams",
            F.expr(
                f"filter(grams, gram -> ((gram >>> 40) * {fragments}) >> 24 = fragment)"
            ),
        )
        .repartition("low", "high", "fragment")
        .sortWithinPartitions("low", "high", "fragment", "doc_id")
    )
    partials_df = map_batches(segments_df, partial_overlaps, PARTIAL_OVERLAPS_SCHEMA)
    return partials_df.repartition("low", "high").sortWithinPartitions("low", "high")


@dataclass(frozen=True)
class JaccardJoinResult:
    """Result of ``jaccard_join``, exposing class membership, matching class pairs and connected components."""

    _threshold: Fraction
    _lone: DataFrame
    _members: DataFrame
    _classes: DataFrame
    _partials: DataFrame

    def membership(self) -> DataFrame:
        """Return ``doc_id, n_shingles, class_id``, where the class is the smallest id with the same non-empty set."""
        members_df = self._per_document(
            self._classes.selectExpr("digest", "doc_id AS class_id")
        )
        return members_df.withColumn("class_id", F.coalesce("class_id", "doc_id"))

    def pairs(self) -> DataFrame:
        """Return ``class_a, class_b, intersection, union`` for each matching pair of classes, smaller id first."""
        schema = "class_a BIGINT, class_b BIGINT, intersection BIGINT, union BIGINT"
        return map_batches(
            self._partials, partial(linked_pairs, threshold=self._threshold), schema
        )

    def components(self) -> DataFrame:
        """Return ``doc_id, n_shingles, component_id, n_links`` for each document.

        ``component_id`` is the smallest id in the connected component, and ``n_links`` is the document's degree,
        i.e. its number of direct matches.
        """
        schema = "src BIGINT, dst BIGINT, n_links BIGINT"
        star_edges_df = materialize(
            map_batches(
                self._partials,
                partial(linked_members, threshold=self._threshold),
                schema,
            )
        ).rows
        labels_df = component_labels(star_edges_df).rows.withColumnRenamed(
            "id", "doc_id"
        )
        min_ids_df = labels_df.groupBy("label").agg(F.min("doc_id").alias("smallest"))
        degrees_df = star_edges_df.groupBy(F.col("src").alias("doc_id")).agg(
            F.sum("n_links").alias("n_links")
        )
        linked_df = (
            Grouping.measure(labels_df, "label")
            .join(labels_df, min_ids_df)
            .join(degrees_df, "doc_id")
        )
        per_class_df = self._classes.join(linked_df, "doc_id", "left").selectExpr(
            "digest",
            "coalesce(smallest, doc_id) AS component_id",
            "coalesce(n_links, 0) + copies - 1 AS n_links",
        )
        defaults = {
            "component_id": F.coalesce("component_id", "doc_id"),
            "n_links": F.coalesce("n_links", F.lit(0)),
        }
        return self._per_document(per_class_df).withColumns(defaults)

    def _per_document(self, per_class_df: DataFrame) -> DataFrame:
        members_df = (
            Grouping.measure(self._members, "digest")
            .join(self._members, per_class_df, "left")
            .drop("digest")
        )
        return members_df.unionByName(self._lone, allowMissingColumns=True)


def jaccard_join(
    docs_df: DataFrame,
    words: int = SHINGLE_WORDS,
    threshold: float = SIMILARITY_THRESHOLD,
    fragments: int = NUM_FRAGMENTS,
    block_documents: int = DOCS_PER_BLOCK,
) -> JaccardJoinResult:
    """Match documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    ``words`` is the number of words per shingle. The comparison uses integer arithmetic, so a pair exactly at the
    threshold matches. ``fragments`` and ``block_documents`` only control partitioning and never affect the result.

    Texts are never truncated. A text with fewer than ``words`` words forms a single shingle. A text that is null or
    has no words has an empty set and matches nothing. Rows with a null ``doc_id`` are dropped, and duplicate ids keep
    the row with the greatest text. Other columns are ignored. Empty input produces no rows.
    """
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    if not 0 < exact_threshold <= 1 or min(words, fragments, block_documents) < 1:
        raise ValueError(
            "threshold must lie in (0, 1], and words, fragments and block_documents must be positive"
        )
    texts_df = prepare_documents(docs_df)
    # Deduplicate because a retried task may batch its documents differently and emit the same one again.
    isolated_df = materialize(
        find_isolated_documents(texts_df, words, exact_threshold).distinct()
    ).rows

    schema = "doc_id BIGINT, n_shingles BIGINT, digest BINARY, grams ARRAY<BIGINT>"
    candidates_df = filter_documents_by_id(
        texts_df,
        materialize(texts_df.select("doc_id").join(isolated_df, "doc_id", "anti")),
    )
    sets_df = materialize(
        map_batches(candidates_df, partial(_compute_shingle_sets, words=words), schema)
    ).rows
    representatives_df = (
        sets_df.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*"))
    )
    classes_df = materialize(
        sets_df.join(
            representatives_df.drop("digest").toDF("doc_id", "copies"), "doc_id"
        )
    ).rows

    blocked_df = materialize(
        _assign_blocks(
            materialize(_compute_prefixes(classes_df, exact_threshold)), block_documents
        )
    ).rows
    partials_df = _compute_partial_overlaps(
        classes_df, _assign_tiles(blocked_df, exact_threshold), fragments
    )
    return JaccardJoinResult(
        exact_threshold,
        isolated_df,
        sets_df.drop("grams"),
        classes_df.select("doc_id", "digest", "copies"),
        partials_df,
    )
