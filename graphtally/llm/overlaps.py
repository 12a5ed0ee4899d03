"""Compute n-gram set intersection sizes per fragment and aggregate them per document pair.

A tile is a pair of document blocks, or one block paired with itself. The counts for all pairs in a tile are shuffled
as one matrix, so a cluster of near-duplicates costs bounded-size matrix products instead of one row per pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from graphtally.llm.arrays import from_binary, from_lists, offsets_to_row_indices
from graphtally.llm.tasks import Columns, iter_sorted_groups
from graphtally.operators.kernels import connected_labels

PARTIAL_OVERLAPS_SCHEMA = "low BIGINT, high BIGINT, members BINARY, overlaps BINARY"

_MEMBER_COLUMNS = ("doc_id", "n_shingles", "copies", "block")
_GRAMS_PER_BATCH = 2048


def _overlap_matrix(
    grams: np.ndarray, offsets: np.ndarray, in_low: np.ndarray, in_high: np.ndarray
) -> np.ndarray:
    """Count the n-grams that each row in the ``in_low`` mask shares with each other row in the ``in_high`` mask."""
    order = np.argsort(grams)
    grams = grams[order]
    rows = offsets_to_row_indices(offsets)[order]
    is_repeat = np.concatenate([[False], grams[1:] == grams[:-1], [False]])[
        : len(grams) + 1
    ]
    is_shared = is_repeat[1:] | is_repeat[:-1]
    rows = rows[is_shared]
    columns = np.cumsum(~is_repeat[:-1][is_shared]) - 1

    overlaps = np.zeros((in_low.sum(), in_high.sum()), np.int32)
    for first_column in range(
        0, columns[-1] + 1 if len(columns) else 0, _GRAMS_PER_BATCH
    ):
        start, end = np.searchsorted(
            columns, [first_column, first_column + _GRAMS_PER_BATCH]
        )
        incidence = np.zeros(
            (len(in_low), columns[end - 1] - first_column + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - first_column] = 1
        overlaps += (incidence[in_low] @ incidence[in_high].T).astype(np.int32)
    return overlaps


def partial_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield one ``PARTIAL_OVERLAPS_SCHEMA`` row per tile and fragment.

    Input segments must be sorted by tile, fragment and ``doc_id``. A set is assigned to a tile if its size is
    compatible with the other block's size range, even if it is compatible with no individual set in that block.
    A tile with members from only one of its blocks has no pairs and is skipped.
    """
    for (low, high, _), segments in iter_sorted_groups(
        batches, "low", "high", "fragment"
    ):
        members = np.stack([segments[name].to_numpy() for name in _MEMBER_COLUMNS])
        in_low = members[-1] == low
        in_high = members[-1] == high
        if in_low.any() and in_high.any():
            overlaps = _overlap_matrix(*from_lists(segments["grams"]), in_low, in_high)
            yield [low], [high], [members.tobytes()], [overlaps.tobytes()]


@dataclass(frozen=True)
class _TileLinks:
    """A tile's documents and its links (pairs that meet the Jaccard threshold), stored as indices into ``doc_ids``."""

    doc_ids: np.ndarray
    copies: np.ndarray
    first: np.ndarray
    second: np.ndarray
    intersections: np.ndarray
    unions: np.ndarray


def _aggregate_tile_overlaps(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[_TileLinks]:
    for (low, high), fragments in iter_sorted_groups(batches, "low", "high"):
        members = np.frombuffer(fragments["members"][0].as_py(), np.int64)
        doc_ids, sizes, copies, blocks = members.reshape(len(_MEMBER_COLUMNS), -1)
        low_idx = np.flatnonzero(blocks == low)
        high_idx = np.flatnonzero(blocks == high)
        overlaps = (
            from_binary(fragments["overlaps"], np.int32)[0]
            .reshape(-1, len(low_idx), len(high_idx))
            .sum(axis=0)
        )
        unions = sizes[low_idx, None] + sizes[high_idx] - overlaps
        is_linked = overlaps * threshold.denominator >= unions * threshold.numerator
        pairs = np.nonzero(np.triu(is_linked, 1) if low == high else is_linked)
        if len(pairs[0]):
            yield _TileLinks(
                doc_ids,
                copies,
                low_idx[pairs[0]],
                high_idx[pairs[1]],
                overlaps[pairs],
                unions[pairs],
            )


def linked_pairs(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[Columns]:
    """Yield each link's smaller id, larger id, intersection size and union size from tile-sorted partial overlaps."""
    for tile in _aggregate_tile_overlaps(batches, threshold):
        first_ids = tile.doc_ids[tile.first]
        second_ids = tile.doc_ids[tile.second]
        yield np.minimum(first_ids, second_ids), np.maximum(
            first_ids, second_ids
        ), tile.intersections, tile.unions


def linked_members(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[Columns]:
    """Yield, per tile, each linked document's id, its component's smallest id and its degree weighted by ``copies``."""
    for tile in _aggregate_tile_overlaps(batches, threshold):
        n_links = np.zeros(len(tile.doc_ids), np.int64)
        np.add.at(n_links, tile.first, tile.copies[tile.second])
        np.add.at(n_links, tile.second, tile.copies[tile.first])
        roots = connected_labels(tile.first, tile.second, len(n_links))
        linked_idx = np.flatnonzero(n_links)
        yield tile.doc_ids[linked_idx], tile.doc_ids[roots[linked_idx]], n_links[
            linked_idx
        ]
