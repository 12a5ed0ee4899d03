"""Minimizer anchors for grouping identical substrings without enumerating every window.

The anchor (minimizer) of a byte window is the minimum hash of its fixed-length substrings. Identical windows have the
same anchor, and adjacent windows usually share one, so a text produces far fewer spans than windows.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from graphtally.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64_view,
    from_binary,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from graphtally.llm.tasks import Columns, split_batches

SPANS_SCHEMA = (
    "anchor BIGINT, doc_id BIGINT, base BIGINT, offset INT, windows INT, copies INT"
)

_POSITION_MASK = np.uint64((1 << 20) - 1)
_SLICE_BYTES = 1 << 16
_SPAN_COMBINE_BATCH_SIZE = 1 << 19


def _substring_hashes(data: np.ndarray, length: int, seed: int) -> np.ndarray:
    hashed_bytes = min(length, 8)
    hashes = sliding_uint64_view(data)[: len(data) - hashed_bytes + 1] & np.uint64(
        (1 << 8 * hashed_bytes) - 1
    )
    while hashed_bytes < length:
        step = min(hashed_bytes, length - hashed_bytes)
        mixed = hashes[:-step] * (
            mix64(np.array([seed << 32 | hashed_bytes], np.uint64)) | np.uint64(1)
        )
        mixed ^= mixed >> np.uint64(29)
        mixed += hashes[step:]
        hashes, hashed_bytes = mixed, hashed_bytes + step
    hashes *= GOLDEN_RATIO_64
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _is_periodic_repeat(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, periods: np.ndarray
) -> np.ndarray:
    """Return a mask of the spans whose bytes equal those one period earlier. A period of 0 means not periodic."""
    candidates = np.flatnonzero(periods)
    is_run_start = run_start_mask(periods)[candidates]
    starts = starts[candidates]
    ends = ends[candidates]
    run_lengths = ends[np.roll(is_run_start, -1)] - starts[is_run_start]
    positions = concat_ranges(starts[is_run_start], run_lengths)
    cum_mismatches = lengths_to_offsets(
        data[positions]
        != data[positions - np.repeat(periods[candidates][is_run_start], run_lengths)]
    )
    shift = (lengths_to_offsets(run_lengths)[:-1] - starts[is_run_start])[
        np.cumsum(is_run_start) - 1
    ]
    is_repeat = np.zeros(len(periods), bool)
    is_repeat[candidates] = (
        cum_mismatches[starts + shift] == cum_mismatches[ends + shift]
    )
    return is_repeat


def _find_anchor_spans(
    batch: pa.RecordBatch, window: int, anchor_bytes: int, seed: int
) -> tuple[np.ndarray, ...]:
    """Find runs of consecutive windows with the same anchor position. All windows in such a run are distinct."""
    data, offsets = from_binary(batch["data"])
    hashes = _substring_hashes(data, anchor_bytes, seed)
    keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    min_keys = _sliding_minimum(keys, window - anchor_bytes + 1)
    is_start = run_start_mask(min_keys)
    is_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_start)
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    window_counts = (
        np.minimum(
            np.append(starts[1:], len(min_keys)), offsets[row_indices + 1] - window + 1
        )
        - starts
    )
    starts, row_indices, window_counts = (
        values[window_counts > 0] for values in (starts, row_indices, window_counts)
    )
    anchor_positions = (min_keys[starts] & _POSITION_MASK).view(np.int64)
    anchors = hashes[anchor_positions].view(np.int64)
    span_offsets = starts - offsets[row_indices]

    periods = np.diff(anchor_positions, prepend=0)
    periods[
        run_start_mask(anchors) | run_start_mask(row_indices) | (periods > span_offsets)
    ] = 0
    is_repeat = _is_periodic_repeat(
        data, starts, starts + window_counts + window - 1, periods
    )
    retained = np.flatnonzero(~is_repeat | run_start_mask(is_repeat))
    doc_ids, bases = (
        batch[name].to_numpy()[row_indices[retained]] for name in ("doc_id", "base")
    )
    return (
        anchors[retained],
        doc_ids,
        bases,
        span_offsets[retained],
        np.add.reduceat(window_counts, retained),
        is_repeat[retained],
    )


def _combine_spans(span_batches: list[tuple[np.ndarray, ...]]) -> Columns:
    anchors, doc_ids, bases, offsets, window_counts, is_repeat = map(
        np.concatenate, zip(*span_batches)
    )
    sort_indices = np.lexsort((bases + offsets, doc_ids, anchors))
    sort_indices = sort_indices[~is_repeat[sort_indices]]
    group_starts = np.flatnonzero(run_start_mask(anchors[sort_indices]))
    anchor_counts = np.zeros(len(anchors), np.int32)
    anchor_counts[sort_indices[group_starts]] = np.diff(
        group_starts, append=len(sort_indices)
    )
    return (
        pa.array(anchors, mask=is_repeat),
        doc_ids,
        bases,
        offsets,
        window_counts,
        anchor_counts,
    )


def anchored_spans(
    batches: Iterable[pa.RecordBatch], window: int, anchor_bytes: int, seed: int
) -> Iterator[Columns]:
    """Split ``doc_id, base, data`` chunks of at least ``window`` bytes into rows matching ``SPANS_SCHEMA``.

    Anchor counts are pre-aggregated map-side: within each combined batch, an anchor's earliest span holds the anchor's
    span count in ``copies``, and its other spans hold 0. Text with a short period, such as one repeated word, would
    produce a span every few bytes, so consecutive spans that only repeat the previous period are merged into one row
    with a null anchor.
    """
    buffer, num_spans = [], 0
    for batch in split_batches(batches, "data", _SLICE_BYTES):
        buffer.append(_find_anchor_spans(batch, window, anchor_bytes, seed))
        if (num_spans := num_spans + len(buffer[-1][0])) >= _SPAN_COMBINE_BATCH_SIZE:
            yield _combine_spans(buffer)
            buffer, num_spans = [], 0
    if buffer:
        yield _combine_spans(buffer)
