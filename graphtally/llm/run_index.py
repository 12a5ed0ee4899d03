"""A run-length Burrows-Wheeler transform (BWT) index that computes matching statistics from run-boundary samples.

The BWT is stored as one byte and two suffix array samples per run (Gagie, Navarro and Prezza, 2020). Queries are
scanned from right to left. While the BWT byte equals the query byte, the match is extended by one. On a mismatch, the
search jumps to the nearest run of that byte above or below, whichever sample shares the longer common prefix with the
current match (Boucher et al., 2021).
"""

import numpy as np

from graphtally.llm.arrays import (
    sliding_uint64_view,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)

# This byte never occurs in UTF-8, so no match can span two texts.
SEPARATOR = 0xFF

# Queries are split into lanes of this many bytes. Each vectorized step advances all lanes by one byte.
_LANE_BYTES = 400


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``text`` by prefix doubling. ``text`` must end in a separator."""
    size, prefix_length = len(text), 8
    suffix_array = np.arange(size)
    rows = np.arange(size)
    ranks = np.zeros(size + 1, np.int64)
    keys = sliding_uint64_view(text).copy().byteswap()
    while len(rows):
        sort_order = np.argsort(keys)
        suffix_array[rows] = suffixes = suffix_array[rows][sort_order]
        is_group_start = run_start_mask(keys[sort_order])
        ranks[suffixes] = np.maximum.accumulate(np.where(is_group_start, rows, 0)) + 1
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        rows, suffixes = rows[is_tied], suffixes[is_tied]
        keys = (
            ranks[suffixes] * (size + 1)
            + ranks[np.minimum(suffixes + prefix_length, size)]
        )
        prefix_length *= 2
    return suffix_array


class RunLengthIndex:
    """An index over a ragged array of one or more UTF-8 texts. Matches are capped at ``max_match_length`` bytes."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, max_match_length: int):
        text = np.insert(data, offsets[1:], SEPARATOR)
        suffix_array = build_suffix_array(text)
        bwt = text[suffix_array - 1]
        is_run_start = run_start_mask(bwt)
        run_starts = np.flatnonzero(is_run_start)
        run_lengths = np.diff(run_starts, append=len(text))

        self.runs = len(run_starts)
        self._longest = max_match_length
        self._chunks = sliding_uint64_view(text, overhang=max_match_length + 8)
        self._run_bytes = bwt[run_starts]
        self._head_bits = np.packbits(
            np.pad(is_run_start, (0, -len(text) % 64)), bitorder="little"
        ).view("<u8")
        self._heads_before = lengths_to_offsets(np.bitwise_count(self._head_bits))
        self._top_sample = suffix_array[0]

        # A stable sort by byte orders the runs by their target rows under the LF mapping (one backward step).
        lf_order = np.argsort(self._run_bytes, kind="stable")
        self._sorted_keys = (
            self._run_bytes[lf_order].astype(np.int64) * self.runs + lf_order
        )
        self._byte_offsets = lengths_to_offsets(
            np.bincount(self._run_bytes, minlength=256)
        )
        self._landings = lengths_to_offsets(run_lengths[lf_order])
        self._first_samples = suffix_array[run_starts[lf_order]]
        self._last_samples = suffix_array[(run_starts + run_lengths - 1)[lf_order]]
        self._steps = np.empty(self.runs, np.int64)
        self._steps[lf_order] = self._landings[:-1] - run_starts[lf_order]

    def matching_statistics(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the length of the longest match in the indexed texts that starts at each query byte."""
        n_lanes = -(-np.diff(offsets) // _LANE_BYTES)
        starts = np.repeat(offsets[:-1], n_lanes) + _LANE_BYTES * concat_ranges(
            0, n_lanes
        )
        # Each lane overlaps the next one to warm up. The next lane scans those bytes later and overwrites the results.
        ends = np.minimum(
            starts + _LANE_BYTES + self._longest - 1, np.repeat(offsets[1:], n_lanes)
        )
        cursor = ends[np.argsort(starts - ends)]
        row = np.zeros_like(cursor)
        text_pos = np.full_like(cursor, self._top_sample)
        match_len = np.zeros_like(cursor)

        statistics = np.zeros(len(data), np.int32)
        for n_active in (
            len(starts) - np.cumsum(np.bincount(ends - starts))[:-1]
        ).tolist():
            cursor = cursor[:n_active] - 1
            text_pos = text_pos[:n_active]
            match_len = match_len[:n_active]
            query_bytes = data[cursor]
            run = self._run_of(row[:n_active])
            row = row[:n_active] + self._steps[run]
            if len(misses := np.flatnonzero(self._run_bytes[run] != query_bytes)):
                row[misses], text_pos[misses], match_len[misses] = self._move(
                    query_bytes[misses],
                    run[misses],
                    text_pos[misses],
                    match_len[misses],
                )
            text_pos = text_pos - 1
            match_len = np.minimum(match_len + 1, self._longest)
            statistics[cursor] = match_len
        return statistics

    def _run_of(self, rows: np.ndarray) -> np.ndarray:
        word_indices = rows >> 6
        bits_up_to_row = self._head_bits[word_indices] << (~rows & 63).view(np.uint64)
        return self._heads_before[word_indices] + np.bitwise_count(bits_up_to_row) - 1

    def _move(
        self,
        query_bytes: np.ndarray,
        run: np.ndarray,
        text_pos: np.ndarray,
        match_len: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the LF-mapped row, sample and remaining match length of the best run boundary for each query byte."""
        query_bytes = query_bytes.astype(np.int64)
        next_run = np.searchsorted(self._sorted_keys, query_bytes * self.runs + run)
        samples = np.stack(
            [
                self._last_samples[next_run - 1],
                self._first_samples.take(next_run, mode="clip"),
            ]
        )
        exists = np.stack(
            [
                next_run > self._byte_offsets[query_bytes],
                next_run < self._byte_offsets[query_bytes + 1],
            ]
        )
        lcp = np.where(exists, self._common_prefix(samples, text_pos, match_len), -1)

        use_previous = lcp[0] > lcp[1]
        remaining_len = np.maximum(*lcp)
        rows = self._landings[next_run] - use_previous
        positions = np.where(use_previous, *samples)
        is_absent = remaining_len < 0
        rows[is_absent], positions[is_absent] = 0, self._top_sample + 1
        return rows, positions, remaining_len

    def _common_prefix(
        self, samples: np.ndarray, text_pos: np.ndarray, max_length: np.ndarray
    ) -> np.ndarray:
        """Return the common prefix length of the suffixes at ``samples`` and ``text_pos``, up to ``max_length``."""
        xor = self._chunks[samples] ^ self._chunks[text_pos]
        lcp = (np.bitwise_count((xor - np.uint64(1)) & ~xor) >> 3).astype(np.int64)
        side, lane = np.nonzero((lcp == 8) & (max_length > 8))
        if len(lane):
            chunk_offsets = np.arange(0, self._longest + 8, 8)
            chunk_xors = (
                self._chunks[samples[side, lane, None] + chunk_offsets]
                ^ self._chunks[text_pos[lane, None] + chunk_offsets]
            )
            is_mismatch = chunk_xors.view(np.uint8) != 0
            is_mismatch[:, -1] = True
            lcp[side, lane] = is_mismatch.argmax(axis=1)
        return np.minimum(lcp, max_length)
