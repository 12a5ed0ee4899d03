"""Byte-level BPE: encode texts to token ids with offsets, and decode ids losslessly back to bytes.

The vocabulary is a rank file with one base64 token and its rank per line. It is converted to a model of the
tokenizers library, which operates on characters, so each byte is mapped to a distinct printable character.
Decoding inverts that mapping.

All transformations are row-wise and need no shuffle: each input row produces one output row, including duplicate
rows and null ids, and empty input produces empty output. Other columns are preserved unless an output column has
the same name.
"""

import base64
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from graphtally.llm.arrays import (
    RaggedArray,
    from_binary,
    from_lists,
    lengths_to_offsets,
    concat_ranges,
    to_binary,
    to_lists,
)
from graphtally.llm.corpus import sanitized_text
from graphtally.llm.tasks import Columns, WorkerCachedModel, with_computed_columns
from graphtally.llm.tokenizing import BYTE_PATTERN, BatchTokenizer


def build_byte_to_unicode_map() -> dict[int, int]:
    """Map each byte to a code point: itself if printable and not a space, else the next unused one from U+0100."""
    unprintable = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return {byte: byte for byte in range(256)} | {
        byte: 0x100 + index for index, byte in enumerate(unprintable)
    }


def read_vocabulary(ranks_path: str) -> dict[str, int]:
    """Read the local file ``ranks_path`` into a token-to-rank dict, applying the byte-to-Unicode map to each token."""
    byte_to_unicode = build_byte_to_unicode_map()
    lines = (
        line.split()
        for line in Path(ranks_path).read_bytes().splitlines()
        if line.strip()
    )
    vocabulary = {
        base64.b64decode(token).decode("latin-1").translate(byte_to_unicode): int(rank)
        for token, rank in lines
    }
    if missing := [
        byte
        for byte, code_point in byte_to_unicode.items()
        if chr(code_point) not in vocabulary
    ]:
        raise ValueError(
            f"{ranks_path} has no token for byte {missing[0]}, so it cannot encode every text"
        )
    return vocabulary


def build_tokenizer_definition(vocabulary: dict[str, int], pattern: str) -> str:
    """Return a serialized BPE tokenizer that splits text into ``pattern`` matches and merges pairs in rank order."""
    merges = [
        (token[:split_at], token[split_at:])
        for token in sorted(vocabulary, key=vocabulary.get)
        for split_at in range(1, len(token))
        if token[:split_at] in vocabulary and token[split_at:] in vocabulary
    ]
    tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(pattern), "removed", invert=True),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return tokenizer.to_str()


def build_token_bytes(vocabulary: dict[str, int]) -> RaggedArray:
    """Return the raw bytes of each token, indexed by id. Unused ids have empty entries."""
    unicode_to_byte = {
        code_point: byte for byte, code_point in build_byte_to_unicode_map().items()
    }
    bytes_by_id = {
        rank: token.translate(unicode_to_byte).encode("latin-1")
        for token, rank in vocabulary.items()
    }
    return from_binary(
        pa.array(
            [bytes_by_id.get(rank) for rank in range(max(bytes_by_id) + 1)], pa.binary()
        )
    )


class ByteCodec:
    """Encodes and decodes batches inside a task."""

    def __init__(self, definition: str, token_bytes: RaggedArray):
        self._definition = definition
        self._bytes, self._starts = token_bytes
        self._lengths = np.diff(self._starts)

    @cached_property
    def _tokenizer(self) -> BatchTokenizer:
        return BatchTokenizer(self._definition)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode each text to token ids."""
        return self._tokenizer.encode(texts)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> RaggedArray:
        """Decode each row of token ids to bytes."""
        if not np.all((ids >= 0) & (ids < len(self._lengths))) or not np.all(
            lengths := self._lengths.take(ids)
        ):
            raise ValueError(
                "cannot decode an id that is null or not in the vocabulary"
            )
        return (
            self._bytes[concat_ranges(self._starts.take(ids), lengths)],
            lengths_to_offsets(lengths)[offsets],
        )

    def character_spans(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start (inclusive) and end (exclusive) character offsets within its row."""
        data, _ = self.decode(ids, offsets)
        char_counts = lengths_to_offsets(data & 0xC0 != 0x80)
        byte_offsets = lengths_to_offsets(self._lengths.take(ids))
        row_starts = np.repeat(
            char_counts[byte_offsets[offsets[:-1]]], np.diff(offsets)
        )
        return (
            char_counts[byte_offsets[:-1] + 1] - 1 - row_starts,
            char_counts[byte_offsets[1:]] - row_starts,
        )


def _broadcast_codec(
    df: DataFrame, ranks_path: str, pattern: str
) -> WorkerCachedModel[ByteCodec]:
    vocabulary = read_vocabulary(ranks_path)
    definition = build_tokenizer_definition(vocabulary, pattern)
    return WorkerCachedModel(
        df.sparkSession, partial(ByteCodec, definition, build_token_bytes(vocabulary))
    )


def encode_texts(
    docs_df: DataFrame, ranks_path: str, pattern: str = BYTE_PATTERN
) -> DataFrame:
    """Add the token ``ids`` of the full ``text``, and each token's character range as ``starts`` and ``ends``.

    The matches of ``pattern`` must cover the text. A character split across tokens is included in the range of each
    of them. Null or empty text produces empty arrays. No special tokens are added.
    """
    codec = _broadcast_codec(docs_df, ranks_path, pattern)

    def encode(texts: pa.Array) -> Columns:
        ids, offsets = codec.value.encode(texts)
        return [
            to_lists(values, offsets)
            for values in (ids, *codec.value.character_spans(ids, offsets))
        ]

    return with_computed_columns(
        docs_df,
        sanitized_text(),
        encode,
        "ids ARRAY<INT>, starts ARRAY<INT>, ends ARRAY<INT>",
    )


def decode_ids(df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode the ``ids`` array, adding the exact bytes as ``decoded`` and the string as ``decoded_text``.

    A character split across tokens within a row is reassembled. A character truncated at either end of a row becomes
    U+FFFD in the text but is preserved in the bytes, so concatenating adjacent rows restores it. Null ``ids`` decode
    as empty; an unknown or null id inside the array fails the job.
    """
    codec = _broadcast_codec(df, ranks_path, BYTE_PATTERN)

    def decode(ids: pa.Array) -> Columns:
        return [to_binary(*codec.value.decode(*from_lists(ids)))]

    decoded_df = with_computed_columns(df, F.col("ids"), decode, "decoded BINARY")
    return decoded_df.withColumn(
        "decoded_text", F.make_valid_utf8(F.col("decoded").cast("string"))
    )


def encode_and_decode(
    docs_df: DataFrame, ranks_path: str, pattern: str = BYTE_PATTERN
) -> DataFrame:
    """Add ``packed_ids``, their ``decoded`` bytes, and each token's start and end as ``packed_offsets``.

    Computes the results of ``encode_texts`` and ``decode_ids`` in a single pass, packing ids and offsets as
    little-endian unsigned 32-bit integers. Null or empty text produces three empty values.
    """
    codec = _broadcast_codec(docs_df, ranks_path, pattern)

    def round_trip(texts: pa.Array) -> Columns:
        ids, offsets = codec.value.encode(texts)
        spans = np.stack(
            codec.value.character_spans(ids, offsets),
            axis=1,
            dtype="<u4",
            casting="unsafe",
        ).ravel()
        return (
            to_binary(ids, offsets),
            to_binary(*codec.value.decode(ids, offsets)),
            to_binary(spans, 2 * offsets),
        )

    return with_computed_columns(
        docs_df,
        sanitized_text(),
        round_trip,
        "packed_ids BINARY, decoded BINARY, packed_offsets BINARY",
    )
