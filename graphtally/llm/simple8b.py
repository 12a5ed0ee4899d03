"""Simple-8b word-aligned encoding of unsigned integers (Anh and Moffat, 2010).

The top four bits of a 64-bit word select how many equal-width values are packed into the other 60. Values are encoded
in blocks that each start on a new word, so any block can be decoded from its offset alone.

A value wider than 60 bits is escaped: a word with selector 0 and the value's top four bits as payload precedes a
word with the other 60. Selector 0 otherwise has no payload, so every word can be classified independently.
"""

import numpy as np

from graphtally.llm.arrays import lengths_to_offsets

# Values per word and bits per value, indexed by selector.
SELECTOR_COUNTS = (240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
SELECTOR_BIT_WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)

VALUES_PER_BLOCK = 1024
_PAYLOAD_BITS = 60
_PAYLOAD_MASK = (1 << _PAYLOAD_BITS) - 1
_OVERSIZED_BIT_WIDTH = 255


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    smeared, shift = values.copy(), 1
    while shift < 8 * values.itemsize:
        smeared |= smeared >> shift
        shift *= 2
    return np.bitwise_count(smeared)


def _densest_selectors(values: np.ndarray, block_size: int) -> np.ndarray:
    """Return the selector that packs the most values from each position without crossing a block boundary."""
    bit_lengths = np.pad(
        _bit_lengths(values),
        (0, -len(values) % block_size),
        constant_values=_OVERSIZED_BIT_WIDTH,
    )
    max_widths = np.pad(
        bit_lengths.reshape(-1, block_size),
        ((0, 0), (0, SELECTOR_COUNTS[0])),
        constant_values=_OVERSIZED_BIT_WIDTH,
    )
    selectors = np.full(
        (len(max_widths), block_size), len(SELECTOR_COUNTS) - 1, np.uint8
    )
    for selector in reversed(range(len(SELECTOR_COUNTS) - 1)):
        n_extra = SELECTOR_COUNTS[selector] - SELECTOR_COUNTS[selector + 1]
        max_widths = np.maximum(max_widths[:, :-n_extra], max_widths[:, n_extra:])
        # If a selector fits, so do all later ones, so counting those that fit identifies the first.
        selectors -= max_widths[:, :block_size] <= SELECTOR_BIT_WIDTHS[selector]
    return selectors.ravel()[: len(values)]


def _word_starts(selectors: np.ndarray, block_size: int) -> np.ndarray:
    """Return the index of the first value in each word, scanning all blocks in lockstep."""
    counts = np.array(SELECTOR_COUNTS)
    is_start = np.zeros(len(selectors), bool)
    positions = np.arange(0, len(selectors), block_size)
    while len(positions):
        is_start[positions] = True
        positions += counts[selectors[positions]]
        positions = positions[
            (positions % block_size != 0) & (positions < len(selectors))
        ]
    return np.flatnonzero(is_start)


def encode(
    values: np.ndarray, block_size: int = VALUES_PER_BLOCK
) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned ``values``. Return the words, and each block's word offset followed by the total word count."""
    densest_selectors = _densest_selectors(values, block_size)
    starts = _word_starts(densest_selectors, block_size)
    selectors = densest_selectors[starts]
    words = np.empty(len(starts), np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        word_indices = np.flatnonzero(selectors == selector)
        width = SELECTOR_BIT_WIDTHS[selector]
        packed = np.full(len(word_indices), selector << _PAYLOAD_BITS, np.uint64)
        value_starts = starts[word_indices]
        for slot in range(SELECTOR_COUNTS[selector] if width else 0):
            packed |= (
                values[value_starts + slot].astype(np.uint64) & _PAYLOAD_MASK
            ) << slot * width
        words[word_indices] = packed

    top_bits = values[starts].astype(np.uint64) >> _PAYLOAD_BITS
    escaped = np.flatnonzero(top_bits)
    block_offsets = np.searchsorted(
        starts, np.arange(0, len(values) + block_size, block_size)
    )
    return np.insert(
        words, escaped, top_bits[escaped]
    ), block_offsets + np.searchsorted(escaped, block_offsets)


def decode(words: np.ndarray) -> np.ndarray:
    """Decode ``words``, which must consist of one or more complete blocks."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.intp)
    payloads = words & _PAYLOAD_MASK
    is_escape = (selectors == 0) & (payloads != 0)
    value_offsets = lengths_to_offsets(
        np.where(is_escape, 0, np.array(SELECTOR_COUNTS)[selectors])
    )
    values = np.zeros(value_offsets[-1], np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        word_indices = np.flatnonzero(selectors == selector)
        width = SELECTOR_BIT_WIDTHS[selector]
        packed = payloads[word_indices]
        value_starts = value_offsets[word_indices]
        for slot in range(SELECTOR_COUNTS[selector] if width else 0):
            values[value_starts + slot] = (packed >> slot * width) & ((1 << width) - 1)
    values[value_offsets[:-1][is_escape]] |= payloads[is_escape] << _PAYLOAD_BITS
    return values


def decode_range(
    words: np.ndarray,
    block_offsets: np.ndarray,
    start: int,
    end: int,
    block_size: int = VALUES_PER_BLOCK,
) -> np.ndarray:
    """Return the values in ``[start, end)``, decoding only the blocks that contain them."""
    start_block = start // block_size
    end_block = -(-end // block_size)
    n_skipped = start_block * block_size
    return decode(words[block_offsets[start_block] : block_offsets[end_block]])[
        start - n_skipped : end - n_skipped
    ]
