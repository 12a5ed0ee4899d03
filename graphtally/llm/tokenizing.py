"""Tokenize Arrow batches with the ``tokenizers`` library.

The library takes about a microsecond per byte, and words repeat throughout a corpus. Texts are therefore split at
boundaries that no token can span, each new word is encoded once, and repeats are served from a fixed-size cache.
"""

import json
import os
import string
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from graphtally.llm.arrays import (
    RaggedArray,
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    hash_spans,
    to_binary,
)
from graphtally.llm.tasks import WorkerCachedModel

# Split patterns for byte-level and word-level BPE vocabularies. Neither uses lookbehind.
BYTE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""

# Pre-tokenizers that end a token at every `word_start_mask` boundary, and normalizers unaffected by splitting there.
_SUPPORTED_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": BYTE_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_SUPPORTED_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)

_CACHE_SLOTS = 1 << 22
_CACHE_IDS = 1 << 24
_WORDS_PER_CALL = 256

_OTHER, _SPACE, _ALPHANUMERIC, _PUNCTUATION = range(4)
_BYTE_CLASSES = np.full(256, _OTHER, np.uint8)
_BYTE_CLASSES[list(b" \t\n\r")] = _SPACE
_BYTE_CLASSES[list((string.ascii_letters + string.digits).encode())] = _ALPHANUMERIC
_BYTE_CLASSES[list(string.punctuation.encode())] = _PUNCTUATION
# Bytes of ASCII letters and of two-byte characters from U+00C0 onward, nearly all of which are letters.
_IS_LETTER_BYTE = np.isin(
    np.arange(256),
    [*string.ascii_letters.encode(), *range(0x80, 0xC0), *range(0xC3, 0xE0)],
)
# The character that represents a space in byte-level vocabularies.
_BYTE_LEVEL_SPACE = "\u0120"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def supports_per_word_encoding(config: dict) -> bool:
    """Return whether splitting a text at ``word_start_mask`` boundaries is known to leave its token ids unchanged."""

    def get_steps(stage: dict | None, steps_key: str) -> list[dict]:
        return stage.get(steps_key, [stage]) if stage else []

    def matches_any(step: dict, supported: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(name) == value for name, value in settings.items())
            for settings in supported
        )

    steps = get_steps(config["normalizer"], "normalizers") + get_steps(
        config["pre_tokenizer"], "pretokenizers"
    )
    return (
        all(token["special"] for token in config["added_tokens"])
        and any(matches_any(step, _SUPPORTED_PRE_TOKENIZERS) for step in steps)
        and all(
            matches_any(step, _SUPPORTED_PRE_TOKENIZERS + _SUPPORTED_NORMALIZERS)
            for step in steps
        )
    )


def word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes before which both split patterns end a match, regardless of context.

    These are whitespace after a visible character, punctuation after a letter or digit, and a visible character
    after a single line break.
    """
    classes = _BYTE_CLASSES.take(data)
    is_visible = classes >= _ALPHANUMERIC
    is_visible_char_end = is_visible.copy()
    # No two-byte character from U+00C0 onward is whitespace.
    is_visible_char_end[1:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    is_start = np.zeros(len(data), bool)
    is_start[1:] = is_visible_char_end[:-1] & (classes[1:] == _SPACE)
    is_start[1:] |= is_start[:-1] & (data[:-1] == ord("\n")) & is_visible[1:]
    is_start[1:] |= (classes[:-1] == _ALPHANUMERIC) & (classes[1:] == _PUNCTUATION)
    return is_start


def _plain_word_mask(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a mask of the words made of one space followed by letters. ``word_start_mask`` separates any two."""
    offsets = lengths_to_offsets(lengths)
    n_letter_bytes = np.diff(
        lengths_to_offsets(_IS_LETTER_BYTE[data[concat_ranges(starts, lengths)]])[
            offsets
        ]
    )
    return (
        (data[starts] == ord(" "))
        & (n_letter_bytes == lengths - 1)
        & (n_letter_bytes > 0)
    )


class BatchTokenizer:
    """Tokenizes a column of texts, producing the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Special token strings in a text are treated as ordinary text, so a document cannot inject control ids. Texts
    are never truncated or padded. Tokenizers with unsupported steps fall back to encoding whole texts.
    """

    def __init__(
        self,
        config_json: str,
        cache_slots: int = _CACHE_SLOTS,
        cache_ids: int = _CACHE_IDS,
    ):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(config_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(config_json)
        vocabulary = self._tokenizer.get_vocab()
        self._by_word = supports_per_word_encoding(config)
        self._word_end = config["model"].get("end_of_word_suffix")
        self._marks_border = np.zeros(max(vocabulary.values()) + 1, bool)
        self._marks_border[list(vocabulary.values())] = [
            (
                token.endswith(self._word_end)
                if self._word_end
                else token.startswith(_BYTE_LEVEL_SPACE)
            )
            for token in vocabulary
        ]
        self._cache_slots = cache_slots
        self._cache_ids = cache_ids
        self._clear_cache()

    def encode(self, texts: pa.Array, end_id: int | None = None) -> RaggedArray:
        """Return the uint32 token ids of each text, followed by ``end_id`` if given. Nulls are treated as empty."""
        if self._pool_used > self._cache_ids:
            self._clear_cache()
        data, text_offsets = from_binary(texts)
        is_start = word_start_mask(data) if self._by_word else np.zeros(len(data), bool)
        is_start[text_offsets[text_offsets < len(data)]] = True
        starts = np.flatnonzero(is_start)

        pool_offsets, counts = np.divmod(
            self._entries(data, starts, np.diff(starts, append=len(data))), 1 << 32
        )
        ids = self._pool[concat_ranges(pool_offsets, counts)]
        offsets = lengths_to_offsets(counts)[np.searchsorted(starts, text_offsets)]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _clear_cache(self) -> None:
        # One hash of a word selects its slot, which stores a second hash (the fingerprint) and its ids' pool location.
        self._slots = np.zeros((self._cache_slots, 2), np.int64)
        self._pool, self._pool_used = np.empty(self._cache_ids, "<u4"), 0

    def _entries(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each word's cache entry, ``pool_offset * 2**32 + token_count``, encoding and caching any misses."""
        slots = (
            hash_spans(data, starts, lengths, seed=0) % np.uint64(self._cache_slots)
        ).view(np.int64)
        fingerprints = hash_spans(data, starts, lengths, seed=1).view(np.int64)
        cached_fingerprints, entries = self._slots.take(slots, axis=0).T
        misses = np.flatnonzero(cached_fingerprints != fingerprints)
        _, first_indices, inverse = np.unique(
            fingerprints[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]
        new_entries = np.empty(len(first_indices), np.int64)
        is_plain = (
            _plain_word_mask(data, starts[unique_misses], lengths[unique_misses])
            & self._by_word
        )
        for mask, encode in (
            (is_plain, self._encode_together),
            (~is_plain, self._encode_apart),
        ):
            word_indices = unique_misses[mask]
            words = to_binary(
                data[concat_ranges(starts[word_indices], lengths[word_indices])],
                lengths_to_offsets(lengths[word_indices]),
            )
            chunks = (
                words[start : start + _WORDS_PER_CALL]
                for start in range(0, len(word_indices), _WORDS_PER_CALL)
            )
            new_entries[mask] = np.concatenate(
                [
                    new_entries[:0],
                    *(self._add_to_pool(*encode(chunk)) for chunk in chunks),
                ]
            )
        self._slots[slots[unique_misses]] = np.column_stack(
            [fingerprints[unique_misses], new_entries]
        )
        entries[misses] = new_entries[inverse]
        return entries

    def _library_ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _encode_apart(self, words: pa.Array) -> RaggedArray:
        encoded = self._library_ids(words.cast(pa.string()).to_pylist())
        return np.fromiter(chain.from_iterable(encoded), np.uint32), lengths_to_offsets(
            list(map(len, encoded))
        )

    def _encode_together(self, plain_words: pa.Array) -> RaggedArray:
        """Encode the words as one text to halve the cost, or separately if the tokens lack one boundary per word."""
        (encoded,) = self._library_ids([from_binary(plain_words)[0].tobytes().decode()])
        ids = np.array(encoded, np.uint32)
        boundaries = np.flatnonzero(self._marks_border[ids])
        if len(boundaries) != len(plain_words):
            return self._encode_apart(plain_words)
        return ids, (
            np.append(0, boundaries + 1)
            if self._word_end
            else np.append(boundaries, len(ids))
        )

    def _add_to_pool(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        offsets = self._pool_used + offsets
        if offsets[-1] > len(self._pool):
            self._pool = np.pad(
                self._pool, (0, offsets[-1] - len(self._pool) + self._cache_ids // 8)
            )
        self._pool[offsets[0] : offsets[-1]] = ids
        self._pool_used = offsets[-1]
        return offsets[:-1] << 32 | np.diff(offsets)


def broadcast_tokenizer(
    spark: SparkSession, path: str
) -> WorkerCachedModel[BatchTokenizer]:
    """Broadcast the tokenizer in the local JSON file ``path``, so executors do not need access to the file."""
    return WorkerCachedModel(
        spark, partial(BatchTokenizer, Path(path).read_text(encoding="utf-8"))
    )
