"""Word tokenization on the raw bytes of a text column."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from graphtally.llm.arrays import from_binary, find_true_runs


class WordSpans(NamedTuple):
    """The byte span of each word in ``data``, and the per-text word ``offsets``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array, separators: str = string.whitespace) -> WordSpans:
    """Split texts into words: maximal runs of characters other than the ASCII ``separators``."""
    data, offsets = from_binary(texts)
    data = np.insert(data, offsets[1:], ord(separators[0]))
    in_word = np.frombuffer(
        data.tobytes().translate(
            bytes(chr(byte) not in separators for byte in range(256))
        ),
        bool,
    )
    starts, ends = find_true_runs(in_word)
    return WordSpans(
        data,
        starts,
        ends - starts,
        np.searchsorted(starts, offsets + np.arange(len(offsets))),
    )
