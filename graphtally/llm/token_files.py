"""Read and write token ids as Simple-8b shard files, sorted by ascending ``doc_id``.

A shard is a sequence of little-endian 64-bit words, so a trainer can memory-map it:

    magic, ids per block, number of documents, number of blocks
    the id of each document
    the token offset of each document, and the number of tokens
    the word offset of each block, and the number of words
    the encoded words

Every task attempt writes shards under unique file names. Spark then commits a Parquet ``manifest`` that lists the
shards of the successful attempts, so orphaned files from a lost executor are never read.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphtally.llm.arrays import lengths_to_offsets, row_groups, to_binary
from graphtally.llm.corpus import prepare_documents
from graphtally.llm.simple8b import VALUES_PER_BLOCK, decode_range, encode
from graphtally.llm.tasks import Columns, map_batches, split_batches
from graphtally.llm.tokenizing import BatchTokenizer, broadcast_tokenizer
from graphtally.runtime.folders import absolute_uri, list_names, escape_glob
from graphtally.runtime.sizing import get_shuffle_partitions

MAGIC = int.from_bytes(b"S8BIDS01", "little")
TOKENS_PER_SHARD = 1 << 22

_MANIFEST_SCHEMA = "part INT, file STRING, first_doc_id BIGINT, last_doc_id BIGINT, n_docs BIGINT, n_tokens BIGINT"
_TOKENS_PER_BATCH = 512 * VALUES_PER_BLOCK


@dataclass(frozen=True)
class Shard:
    """The contents of one shard file."""

    doc_ids: np.ndarray
    doc_offsets: np.ndarray
    block_offsets: np.ndarray
    words: np.ndarray
    block_values: int = VALUES_PER_BLOCK

    @classmethod
    def pack(
        cls, doc_ids: np.ndarray, lengths: np.ndarray, token_ids: np.ndarray
    ) -> "Shard":
        """Encode the ``token_ids`` of consecutive documents with the given ``lengths`` into a shard."""
        encoded = [
            encode(token_ids[start : start + _TOKENS_PER_BATCH])
            for start in range(0, len(token_ids), _TOKENS_PER_BATCH)
        ]
        words_per_block = np.concatenate(
            [np.diff(block_offsets) for _, block_offsets in encoded]
        )
        return cls(
            doc_ids,
            lengths_to_offsets(lengths),
            lengths_to_offsets(words_per_block),
            np.concatenate([words for words, _ in encoded]),
        )

    @classmethod
    def parse(cls, content: bytes) -> "Shard":
        """Parse a file's bytes, or a memory map of them, into a shard without copying."""
        raw_words = np.frombuffer(content, "<i8", len(content) // 8)
        if len(raw_words) < 4 or raw_words[0] != MAGIC:
            raise ValueError("not a token shard")
        block_size, n_docs, n_blocks = raw_words[1:4].tolist()
        doc_ids, doc_offsets, block_offsets, words = np.split(
            raw_words[4:], np.cumsum([n_docs, n_docs + 1, n_blocks + 1])
        )
        if len(block_offsets) <= n_blocks or len(words) != block_offsets[-1]:
            raise ValueError("the token shard is cut short")
        return cls(doc_ids, doc_offsets, block_offsets, words.view("<u8"), block_size)

    def to_bytes(self) -> bytes:
        header = [
            MAGIC,
            self.block_values,
            len(self.doc_ids),
            len(self.block_offsets) - 1,
        ]
        sections = [
            header,
            self.doc_ids,
            self.doc_offsets,
            self.block_offsets,
            self.words.view(np.int64),
        ]
        return np.concatenate(sections, dtype="<i8").tobytes()

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Decode the shard's token ids at positions ``[start, end)``."""
        return decode_range(
            self.words, self.block_offsets, start, end, self.block_values
        ).astype("<u4")


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _build_shards(
    batches: Iterable[pa.RecordBatch],
    tokenizer: BatchTokenizer,
    end_id: int,
    shard_tokens: int,
) -> Iterator[Shard]:
    pending, n_tokens = [], 0
    for batch in split_batches(batches, "text"):
        token_ids, offsets = tokenizer.encode(batch["text"], end_id)
        pending.append((batch["doc_id"].to_numpy().copy(), np.diff(offsets), token_ids))
        if (n_tokens := n_tokens + len(token_ids)) >= shard_tokens:
            yield Shard.pack(*map(np.concatenate, zip(*pending)))
            pending, n_tokens = [], 0
    if pending:
        yield Shard.pack(*map(np.concatenate, zip(*pending)))


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = TOKENS_PER_SHARD,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write shards of about ``shard_tokens`` ids to ``path``.

    ``path`` must be new or empty, and accessible to Spark and ``pyarrow.fs`` from every executor. File names
    sort in document order, and a document is never split across files, regardless of its length.

    A null or empty text yields only ``end_id``. Rows with a null ``doc_id`` are dropped, and duplicate ids keep the
    row with the greatest text. Other columns are ignored. An empty DataFrame produces a manifest with no shards.
    """
    spark = docs.sparkSession
    if list_names(spark, path):
        raise FileExistsError(f"{path} is not empty")
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    uri = absolute_uri(spark, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        (filesystem, directory), partition_id, attempt_id = (
            _resolve_filesystem(uri),
            TaskContext.get().partitionId(),
            uuid.uuid4().hex,
        )
        for shard_index, shard in enumerate(
            _build_shards(batches, tokenizer.value, end_id, shard_tokens)
        ):
            filename = f"tokens-{partition_id:07d}-{shard_index:06d}-{attempt_id}.s8b"
            with filesystem.open_output_stream(f"{directory}/{filename}") as file:
                file.write(shard.to_bytes())
            entry = (
                partition_id,
                filename,
                shard.doc_ids[0],
                shard.doc_ids[-1],
                len(shard.doc_ids),
                shard.doc_offsets[-1],
            )
            yield [[value] for value in entry]

    sorted_docs = (
        prepare_documents(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    map_batches(sorted_docs, write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{path}/manifest"
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per shard in ``path``, adding ``start``, the total token count of all preceding shards."""

    def sum_preceding_tokens(window):
        return F.coalesce(
            F.sum("n_tokens").over(window.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        )

    shards = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        escape_glob(f"{path}/manifest")
    )
    # Aggregate first, so the only unpartitioned window processes just one row per write task.
    partition_totals = shards.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    partition_offsets = partition_totals.select(
        "part", sum_preceding_tokens(Window.orderBy("part")).alias("start")
    )
    offset_in_partition = sum_preceding_tokens(
        Window.partitionBy("part").orderBy("first_doc_id")
    )
    return shards.join(partition_offsets, "part").withColumn(
        "start", F.col("start") + offset_in_partition
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id, start, n_tokens, packed_ids`` for every document from the shards in ``path``.

    ``start`` is the document's global token offset. ``packed_ids`` are little-endian unsigned 32-bit integers.
    """
    uri = absolute_uri(spark, path)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        filesystem, directory = _resolve_filesystem(uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with filesystem.open_input_file(f"{directory}/{entry['file']}") as file:
                shard = Shard.parse(file.read())
            for doc_slice in row_groups(shard.doc_offsets, _TOKENS_PER_BATCH):
                offsets = shard.doc_offsets[doc_slice.start : doc_slice.stop + 1]
                packed_ids = to_binary(
                    shard.tokens(offsets[0], offsets[-1]), offsets - offsets[0]
                )
                yield shard.doc_ids[doc_slice], entry["start"] + offsets[:-1], np.diff(
                    offsets
                ), packed_ids

    entries = (
        read_manifest(spark, path)
        .select("file", "start")
        .repartition(get_shuffle_partitions(spark), "start")
    )
    return map_batches(
        entries,
        read_partition,
        "doc_id BIGINT, start BIGINT, n_tokens BIGINT, packed_ids BINARY",
    )
