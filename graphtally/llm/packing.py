"""Pack documents into training sequences using shortest-pack-first histogram packing (Krell et al., 2021).

The packing plan is computed from the histogram of chunk lengths, whose size depends only on the capacity. It maps
each pattern of lengths to a sequence count. Each chunk is then assigned by its rank among chunks of the same length.
"""

import heapq
import math
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphtally.llm.arrays import concat_ranges, to_binary
from graphtally.llm.corpus import prepare_documents, materialize
from graphtally.llm.tasks import Columns, map_batches, split_batches
from graphtally.llm.tokenizing import broadcast_tokenizer

MAX_SEQUENCE_LENGTH = 1024

PackingPattern = tuple[int, ...]
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
    "filled",
)


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into chunks of at most ``capacity`` tokens.

    Returns ``doc_id, start, length, doc_tokens, packed_ids``, where ``packed_ids`` holds little-endian unsigned
    32-bit integers. A null or empty text produces one chunk containing only ``end_id``. Rows with a null ``doc_id``
    are dropped, and duplicate ids are resolved by keeping the greatest text. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_and_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches, "text"):
            ids, offsets = tokenizer.value.encode(batch["text"], end_id)
            doc_tokens = np.diff(offsets)
            n_chunks = -(-doc_tokens // capacity)
            doc_idx = np.repeat(np.arange(len(batch)), n_chunks)
            starts = capacity * concat_ranges(0, n_chunks)
            bounds = np.append(offsets[doc_idx] + starts, len(ids))
            yield batch["doc_id"].take(doc_idx), starts, np.diff(bounds), doc_tokens[
                doc_idx
            ], to_binary(ids, bounds)

    schema = "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, packed_ids BINARY"
    return map_batches(prepare_documents(docs), tokenize_and_chunk, schema)


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> dict[PackingPattern, int]:
    """Return the number of sequences for each packing pattern, given a histogram of chunk lengths.

    Lengths are processed in descending order and always added to the shortest open pack. Packs with the same pattern
    are updated in bulk. Chunks that fit no existing pack go into as few new packs as possible.
    """
    pack_heap: list[tuple[int, PackingPattern, int]] = []

    def push_packs(pattern: PackingPattern, count: int) -> None:
        if pattern and count:
            heapq.heappush(pack_heap, (sum(pattern), pattern, count))

    for length, n_unassigned in sorted(histogram.items(), reverse=True):
        while n_unassigned and pack_heap and pack_heap[0][0] + length <= capacity:
            _, pattern, count = heapq.heappop(pack_heap)
            n_extended = min(count, n_unassigned)
            push_packs((*pattern, length), n_extended)
            push_packs(pattern, count - n_extended)
            n_unassigned -= n_extended
        n_full_packs, remainder = divmod(n_unassigned, capacity // length)
        push_packs((length,) * (capacity // length), n_full_packs)
        push_packs((length,) * remainder, 1)

    plan: Counter[PackingPattern] = Counter()
    for _, pattern, count in sorted(pack_heap, reverse=True):
        plan[pattern] += count
    return dict(plan)


def _slots(spark: SparkSession, plan: Mapping[PackingPattern, int]) -> DataFrame:
    """Build a lookup table with the rank range and the first sequence and offset for each length in each pattern."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for pattern, count in plan.items():
        offset = 0
        for length, group in groupby(pattern):
            per_sequence = len(list(group))
            end_rank = next_rank[length] + per_sequence * count
            rows.append(
                (
                    length,
                    next_rank[length],
                    end_rank,
                    per_sequence,
                    first_sequence,
                    offset,
                    sum(pattern),
                )
            )
            next_rank[length] = end_rank
            offset += per_sequence * length
        first_sequence += count
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, columns))))


def _with_rank(chunks: DataFrame, n_chunks: int) -> DataFrame:
    """Add a zero-based ``rank`` per length. Hash buckets are numbered separately to avoid skew on common lengths."""
    bucket = F.pmod(
        F.xxhash64("piece.doc_id", "piece.start"), F.lit(math.isqrt(n_chunks) + 1)
    )
    chunks = chunks.withColumn("bucket", bucket)
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("bucket"))
    bucket_offsets = (
        chunks.groupBy("length", "bucket")
        .count()
        .withColumn("earlier", running_count - F.col("count"))
    )
    bucket_rank = F.row_number().over(
        Window.partitionBy("length", "bucket").orderBy("piece.doc_id", "piece.start")
    )
    ranked = chunks.withColumn("rank", bucket_rank - 1).join(
        bucket_offsets, ["length", "bucket"]
    )
    return ranked.selectExpr("piece", "length", "earlier + rank AS rank")


def assign_chunks_to_sequences(
    chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Add ``sequence_id, offset, sequence_tokens`` to chunks with ``doc_id``, ``start`` and ``length`` columns.

    Sequence ids start at 0, and the chunks in a sequence are contiguous from offset 0. The result is independent of
    the input partitioning. Duplicate rows get separate positions. Other columns are preserved unless they share a
    name with an added column. Raises ``ValueError`` if a length is null or outside 1 to ``capacity``. Empty input
    returns no rows.
    """
    materialized = materialize(chunks)
    lengths = materialized.rows.select(F.col("length").cast("long")).filter(
        F.col("length").between(1, capacity)
    )
    histogram = dict(lengths.groupBy("length").count().collect())
    if sum(histogram.values()) != materialized.count:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    # Safe to broadcast: each length adds at most three patterns, each with under sqrt(2 * capacity) distinct lengths.
    slots = F.broadcast(
        _slots(chunks.sparkSession, shortest_pack_first(histogram, capacity))
    )

    ranked = _with_rank(
        materialized.rows.select(F.struct("*").alias("piece"), "length"),
        materialized.count,
    )
    position_exprs = {
        "sequence_id": "first_sequence + (rank - first_rank) DIV per_sequence",
        "offset": "first_offset + (rank - first_rank) % per_sequence * length",
        "sequence_tokens": "filled",
    }
    input_columns = [
        F.col("piece")[name].alias(name)
        for name in chunks.columns
        if name.lower() not in position_exprs
    ]
    assigned = ranked.join(slots, "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    return assigned.select(
        *input_columns,
        *(F.expr(sql).alias(name) for name, sql in position_exprs.items()),
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Run ``chunk_documents`` followed by ``assign_chunks_to_sequences``, keeping each chunk's token ids."""
    return assign_chunks_to_sequences(
        chunk_documents(docs, tokenizer_path, end_id, capacity), capacity
    )


def assemble_sequences(
    assigned_chunks: DataFrame, pad_id: int, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Build ``sequence_id, doc_ids, lengths, packed_ids`` training rows from the output of ``pack_documents``.

    ``lengths`` gives the document boundaries for attention masks. Each sequence is padded to ``capacity`` with
    ``pad_id`` unless its length is a power of two, which trainers can batch without padding.
    """
    chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "packed_ids"))
    )
    sequences = assigned_chunks.groupBy("sequence_id").agg(
        chunks.alias("pieces"), F.sum("length").alias("filled")
    )
    concatenated_ids = F.aggregate(
        "pieces.packed_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_length = (
        F.when(F.bit_count("filled") == 1, F.col("filled"))
        .otherwise(capacity)
        .cast("int")
    )
    return sequences.select(
        "sequence_id",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
        F.rpad(
            concatenated_ids, 4 * padded_length, F.lit(pad_id.to_bytes(4, "little"))
        ).alias("packed_ids"),
    )
