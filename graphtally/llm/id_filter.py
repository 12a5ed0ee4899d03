"""Filter documents by id while avoiding a shuffle of the non-matching texts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphtally.runtime.scratch import ScratchTable

_BITS_PER_ID = 32
_MOST_BITS = 1 << 27


def filter_documents_by_id(docs_df: DataFrame, ids: ScratchTable) -> DataFrame:
    """Return the rows of ``docs_df`` whose ``doc_id`` is in ``ids``.

    A single-hash Bloom filter of at most 16 MB drops most non-matching rows before the shuffle. A semi join then
    removes false positives, so a saturated filter (beyond roughly a hundred million ids) only increases the shuffle
    size and does not affect the result.
    """
    num_words = min(ids.count * _BITS_PER_ID, _MOST_BITS) // 64 + 1
    bit_index = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(64 * num_words))
    bits_by_word = ids.rows.select(bit_index.alias("bit")).groupBy(F.expr("bit DIV 64"))
    word_indices, word_masks = map(
        np.asarray,
        bits_by_word.agg(F.expr("bit_or(1L << int(bit % 64))")).toArrow().columns,
    )
    bitmap = np.zeros(num_words, np.int64)
    bitmap[word_indices] = word_masks
    broadcast_bitmap = docs_df.sparkSession.sparkContext.broadcast(bitmap)

    def is_bit_set(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            word_index, bit_offset = np.divmod(batch.to_numpy(), 64)
            yield pa.array(broadcast_bitmap.value[word_index] >> bit_offset & 1 == 1)

    # Mark the UDF nondeterministic so the optimizer does not copy the filter to the other side of the join.
    might_contain = F.arrow_udf(is_bit_set, "boolean").asNondeterministic()
    # Ids are tiny compared to the texts, so a shuffle hash join is safe and avoids a sort. The shuffle also adds a
    # stage boundary, so a task does not hold a second Python worker for downstream operators.
    return docs_df.filter(might_contain(bit_index)).join(
        ids.rows.select("doc_id").hint("shuffle_hash"), "doc_id", "semi"
    )
