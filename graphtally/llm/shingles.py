"""Word n-gram (shingle) sets, and detection of documents that share too few shingles to have a near duplicate."""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphtally.llm.arrays import (
    MAX_GROUP_ROWS,
    RaggedArray,
    distinct_per_row,
    from_binary,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_start_mask,
    hash_spans,
    to_binary,
)
from graphtally.llm.tasks import (
    Columns,
    map_batches,
    split_batches,
    iter_row_slices,
    iter_sorted_groups,
)
from graphtally.llm.words import split_words

_BATCH_BYTES = 8 << 20
_TEXT_BYTES_PER_FRAGMENT = 8 << 20

# A posting is five bytes: a truncated n-gram hash in the high bits, and the document's batch index in the low bits.
_POSTING_BYTES = 5
_OWNER_BITS = MAX_GROUP_ROWS.bit_length()
_SEVERAL = np.uint64(MAX_GROUP_ROWS)
_MOST_FRAGMENTS = 1 << 64 - 8 * _POSTING_BYTES


def shingle_sets(texts: pa.Array, words: int) -> RaggedArray:
    """Return the sorted 64-bit hashes of each text's distinct shingles of ``words`` consecutive words.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer words yields one shingle,
    and a text without words yields none.
    """
    data, starts, lengths, word_offsets = split_words(texts)
    lowercased = data | (data - np.uint8(ord("A")) < 26).view(np.uint8) << 5
    padded_hashes = np.insert(
        hash_spans(lowercased, starts, lengths),
        np.repeat(word_offsets[1:], words - 1),
        0,
    )
    hashes = padded_hashes
    for shift in range(1, words):
        hashes = mix64(hashes[:-1]) + padded_hashes[shift:]
    n_words = np.diff(word_offsets)
    counts = np.maximum(n_words - words + 1, n_words > 0)
    text_starts = word_offsets[:-1] + (words - 1) * np.arange(len(texts))
    return distinct_per_row(
        mix64(hashes[concat_ranges(text_starts, counts)]), lengths_to_offsets(counts)
    )


def _build_postings(
    batches: Iterator[pa.RecordBatch], words: int, fragments: int
) -> Iterator[Columns]:
    """Yield one row of packed postings per document batch and fragment, deduplicating n-grams within each batch."""
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        shingles = [
            shingle_sets(batch["text"][rows], words)
            for rows in iter_row_slices(batch["text"])
        ]
        hashes = np.concatenate([values for values, _ in shingles])
        n_shingles = np.concatenate([np.diff(offsets) for _, offsets in shingles])
        keys = ((hashes >> 40) * np.uint64(fragments) >> 24) << 8 * _POSTING_BYTES
        keys |= hashes & np.uint64((1 << 8 * _POSTING_BYTES) - 1) & ~_SEVERAL
        keys |= offsets_to_row_indices(lengths_to_offsets(n_shingles)).view(np.uint64)
        keys.sort()
        is_first = run_start_mask(keys >> _OWNER_BITS)
        keys[:-1][~is_first[1:]] |= _SEVERAL
        keys = keys[is_first]

        fragment_ids = (keys >> 8 * _POSTING_BYTES).view(np.int64)
        fragment_starts = np.flatnonzero(run_start_mask(fragment_ids))
        packed = (
            keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_POSTING_BYTES].ravel()
        )
        # The batch id is a content hash, so rows from different task attempts can never be mixed up.
        roster = np.stack([batch["doc_id"].to_numpy(), n_shingles]).tobytes()
        batch_id = int(
            hash_spans(
                np.frombuffer(roster, np.uint8), np.array([0]), np.array([len(roster)])
            )[0]
            >> 1
        )
        rosters = [
            roster if row == batch_id % len(fragment_starts) else None
            for row in range(len(fragment_starts))
        ]
        postings = to_binary(
            packed, _POSTING_BYTES * np.append(fragment_starts, len(keys))
        )
        yield fragment_ids[fragment_starts], np.full(
            len(fragment_starts), batch_id
        ), postings, rosters


def _find_unique_ngram_owners(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """For each row of postings, yield the document indices of its n-grams that are unique within the fragment."""
    for _, rows in iter_sorted_groups(batches, "fragment"):
        packed, offsets = from_binary(rows["postings"])
        postings = (
            np.pad(
                packed.reshape(-1, _POSTING_BYTES), ((0, 0), (0, 8 - _POSTING_BYTES))
            )
            .view("<u8")
            .ravel()
        )
        sorted_keys = np.sort(
            (postings >> _OWNER_BITS) << 32 | np.arange(len(postings), dtype=np.uint64)
        )
        is_first = run_start_mask(sorted_keys >> 32)
        is_unique = postings & _SEVERAL != _SEVERAL
        is_unique[
            sorted_keys[~(is_first & np.roll(is_first, -1))].astype(np.uint32)
        ] = False
        owners = (postings[is_unique] & _SEVERAL).astype(np.uint16)
        yield rows["batch"], to_binary(
            owners, lengths_to_offsets(is_unique)[offsets // _POSTING_BYTES]
        ), rows["roster"]


def _find_below_threshold_docs(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[Columns]:
    for _, rows in iter_sorted_groups(batches, "batch"):
        for roster in rows["roster"].drop_null().to_pylist():
            doc_ids, n_shingles = np.frombuffer(roster, np.int64).reshape(2, -1)
            n_shared = n_shingles - np.bincount(
                from_binary(rows["owners"], np.uint16)[0], minlength=len(n_shingles)
            )
            is_isolated = (
                n_shared * threshold.denominator < n_shingles * threshold.numerator
            )
            yield doc_ids[is_isolated], n_shingles[is_isolated]


def find_isolated_documents(
    texts: DataFrame, words: int, threshold: Fraction
) -> DataFrame:
    """Return ``doc_id, n_shingles`` of documents sharing less than ``threshold`` of their n-grams with all others.

    Such a document cannot reach that Jaccard similarity with any other. The n-grams are range-partitioned by hash into
    fragments of about a million each. Collisions of truncated hashes can only make a document look less isolated.
    """
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    fragments = min(math.ceil(text_bytes / _TEXT_BYTES_PER_FRAGMENT), _MOST_FRAGMENTS)
    postings = map_batches(
        texts,
        partial(_build_postings, words=words, fragments=fragments),
        "fragment BIGINT, batch BIGINT, postings BINARY, roster BINARY",
    )
    by_fragment = postings.repartition("fragment").sortWithinPartitions("fragment")
    owners = map_batches(
        by_fragment,
        _find_unique_ngram_owners,
        "batch BIGINT, owners BINARY, roster BINARY",
    )
    by_batch = owners.repartition("batch").sortWithinPartitions("batch")
    return map_batches(
        by_batch,
        partial(_find_below_threshold_docs, threshold=threshold),
        "doc_id BIGINT, n_shingles BIGINT",
    )
