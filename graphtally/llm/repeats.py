"""Exact substring deduplication with run-length indexes.

A corpus-wide index would not fit in one task, so the index is sharded. Two byte windows can only be equal if they
have the same anchor (minimizer). For each repeated anchor, the earliest span is indexed, all later spans are streamed
through that index, and windows whose matching statistic reaches the window length are marked as duplicates.

An unmatched later window may still equal another later window. These unresolved windows go through further passes
with longer anchors, until the anchor is the whole window. A passage is therefore indexed once per shard regardless
of how often it occurs, while its duplicates are distributed over as many shards as needed.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import chain, groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphtally.llm.arrays import (
    from_binary,
    from_lists,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_start_mask,
    to_binary,
    to_lists,
    find_true_runs,
)
from graphtally.llm.corpus import prepare_documents, materialize, materialize_isolated
from graphtally.llm.minimizers import SPANS_SCHEMA, anchored_spans
from graphtally.llm.run_index import RunLengthIndex
from graphtally.llm.tasks import (
    Columns,
    with_computed_columns,
    split_batches_by_key,
    map_batches,
    split_batches,
)
from graphtally.runtime.scratch import ScratchTable
from graphtally.runtime.sizing import get_shuffle_partitions
from graphtally.runtime.skew import Grouping

MIN_BYTES = 100

_STRETCH_WINDOWS = 8192
_SHARD_BYTES = 1 << 21
_COPIES_PER_SHARD = 128
_SHARDS_PER_PARTITION = 8
_FINDINGS = "doc_id BIGINT, start BIGINT, end BIGINT, open_data BINARY"


def _split_overlapping_chunks(texts: DataFrame, window: int) -> DataFrame:
    """Split texts into overlapping, bounded-size ``doc_id, base, data`` chunks, with each window in exactly one."""
    return (
        texts.select("doc_id", F.col("text").cast("binary").alias("data"))
        .filter(F.length("data") >= window)
        .withColumn(
            "base",
            F.expr(
                f"explode(sequence(0, length(data) - {window}, {_STRETCH_WINDOWS}))"
            ),
        )
        .selectExpr(
            "doc_id",
            "bigint(base)",
            f"substring(data, base + 1, {_STRETCH_WINDOWS + window - 1}) AS data",
        )
    )


def _find_repeated_spans(
    chunks: DataFrame, window: int, anchor_bytes: int, seed: int
) -> ScratchTable:
    """Return known duplicate spans (null anchor) and spans whose anchor occurs more than once.

    ``copies`` holds the anchor's span count on its earliest span and is null on all others.
    """
    # Sort so that a task retried after executor loss counts its anchors in the same batches.
    ordered = chunks.sortWithinPartitions("doc_id", "base")
    spans = map_batches(
        ordered,
        partial(anchored_spans, window=window, anchor_bytes=anchor_bytes, seed=seed),
        SPANS_SCHEMA,
    )
    # Spans already seen repeated within their task need not be co-located, so salt them to avoid skew on hot anchors.
    salt = F.when(F.col("copies") == 0, F.xxhash64("doc_id", "base"))
    by_anchor = Window.partitionBy("anchor", salt).orderBy("doc_id", "base", "offset")
    total = F.sum("copies").over(
        by_anchor.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    repeated = (
        spans.withColumns({"total": total, "turn": F.row_number().over(by_anchor)})
        .filter("copies = 0 OR total > 1")
        .selectExpr(
            "anchor",
            "doc_id",
            "base",
            "offset",
            "windows",
            "if(copies > 0 AND turn = 1, total, NULL) copies",
        )
    )
    return materialize(repeated, most_bytes=f"sum(windows + {window})")


def _merge_spans_into_regions(spans: ScratchTable, n_shards: int) -> DataFrame:
    """Merge adjacent spans routed to the same ``spread`` shards, starting at their earliest span's ``home`` shard."""
    # Cap the fan-out, since one task replicates an earliest span to all its shards.
    # A few shards per partition suffice because later spans are streamed.
    max_fanout = min(
        n_shards,
        _SHARDS_PER_PARTITION * get_shuffle_partitions(spans.rows.sparkSession),
    )
    # Round up to a power of four so that a passage's anchors get the same fan-out despite slightly different counts.
    fanout_expr = f"least({max_fanout}, bigint(pow(4, greatest(0, ceil(log(4, copies / {_COPIES_PER_SHARD}))))))"
    routes = spans.rows.filter("copies IS NOT NULL").selectExpr(
        "anchor",
        f"pmod(xxhash64(doc_id, base), {n_shards}) AS home",
        f"{fanout_expr} AS spread",
    )
    routed = Grouping.measure(spans, "anchor").join(spans.rows, routes)
    group_keys = ["doc_id", "base", "home", "spread", "is_query"]
    cumulative_windows = F.sum("windows").over(
        Window.partitionBy(group_keys).orderBy("offset")
    )
    return (
        routed.withColumn("is_query", F.isnull("copies"))
        .repartition("doc_id", "base")
        .withColumn("skipped", F.col("offset") + F.col("windows") - cumulative_windows)
        .groupBy(*group_keys, "skipped")
        .agg(
            F.min("offset").alias("offset"),
            F.sum("windows").cast("int").alias("windows"),
        )
    )


def _match_windows(
    index: RunLengthIndex, queries: pa.RecordBatch, window: int
) -> Iterator[Columns]:
    """Yield the byte ranges of matched windows in ``queries``, then those of unmatched windows with their bytes."""
    (data, offsets), encoded = (
        from_binary(queries["data"]),
        queries["data"].dictionary_encode(),
    )
    distinct_data, distinct_offsets = from_binary(encoded.dictionary)
    is_full_match = index.matching_statistics(distinct_data, distinct_offsets) >= window
    is_matched = is_full_match[
        concat_ranges(distinct_offsets[encoded.indices.to_numpy()], np.diff(offsets))
    ]
    is_window_start = np.arange(len(data)) + window <= np.repeat(
        offsets[1:], np.diff(offsets)
    )
    for mask, unresolved in (
        (is_matched, False),
        (is_window_start & ~is_matched, True),
    ):
        starts, ends = find_true_runs(mask)
        row_idx = np.searchsorted(offsets, starts, "right") - 1
        ends = ends + window - 1
        shift = queries["start"].to_numpy()[row_idx] - offsets[row_idx]
        sizes = ends - starts
        contents = (
            to_binary(data[concat_ranges(starts, sizes)], lengths_to_offsets(sizes))
            if unresolved
            else pa.nulls(len(starts))
        )
        yield queries["doc_id"].take(row_idx), starts + shift, ends + shift, contents


def _match_shards(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[Columns]:
    """Index each shard's earliest spans, which must be sorted first, then stream its query rows through the index."""
    index = None
    for (_, is_query), group in groupby(
        split_batches_by_key(batches, "shard", "is_query"), itemgetter(0)
    ):
        group_batches = map(itemgetter(1), group)
        if is_query:
            for queries in split_batches(group_batches, "data", _SHARD_BYTES):
                yield from _match_windows(index, queries, window)
        else:
            index = RunLengthIndex(
                *from_binary(
                    pa.concat_arrays([batch["data"] for batch in group_batches])
                ),
                window,
            )


def _run_match_pass(
    chunks: DataFrame, window: int, anchor_bytes: int, seed: int
) -> ScratchTable:
    """Run one pass, resolving windows that are first occurrences or match a window in their anchor's earliest span."""
    spans = _find_repeated_spans(chunks, window, anchor_bytes, seed)
    n_shards = math.ceil((spans["most_bytes"] or 1) / _SHARD_BYTES)
    shard_offsets_expr = "if(is_query, array(pmod(xxhash64(base, doc_id), spread)), sequence(0, spread - 1))"
    regions = (
        _merge_spans_into_regions(spans, n_shards)
        .join(chunks, ["doc_id", "base"])
        .withColumn(
            "data", F.expr(f"substring(data, offset + 1, windows + {window - 1})")
        )
        .withColumn("step", F.explode(F.expr(shard_offsets_expr)))
        .selectExpr(
            f"(home + step) % {n_shards} AS shard",
            "is_query",
            "doc_id",
            "base + offset AS start",
            "data",
        )
        .repartition("shard")
        .sortWithinPartitions("shard", "is_query")
    )
    matches = map_batches(regions, partial(_match_shards, window=window), _FINDINGS)
    known_duplicates = spans.rows.filter("anchor IS NULL").selectExpr(
        "doc_id", "base + offset", f"base + offset + windows + {window - 1}", "NULL"
    )
    result = materialize(matches.union(known_duplicates), open="count(open_data)")
    spans.discard()
    return result


def _find_repeated_ranges(texts: DataFrame, window: int) -> DataFrame:
    """Return ``doc_id, spans``: sorted, possibly overlapping byte ranges covering exactly the windows seen earlier."""
    chunks = _split_overlapping_chunks(texts, window)
    pass_results = []
    for seed, anchor_bytes in enumerate(
        chain([max(1, window // 3), window * 4 // 5], repeat(window))
    ):
        pass_results.append(_run_match_pass(chunks, window, anchor_bytes, seed))
        if not pass_results[-1]["open"]:
            break
        chunks = (
            pass_results[-1]
            .rows.selectExpr("doc_id", "start AS base", "open_data AS data")
            .dropna()
        )
    matched = reduce(DataFrame.union, (result.rows for result in pass_results)).filter(
        "open_data IS NULL"
    )
    return matched.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )


def _remove_ranges(rows: pa.StructArray, whole_characters: bool) -> Columns:
    """Merge each text's sorted byte ranges and remove them, returning the merged ranges and the remaining bytes."""
    texts, start_lists, end_lists = rows.flatten()
    (data, offsets), (starts, range_offsets) = from_binary(texts), from_lists(
        start_lists
    )
    row_idx = offsets_to_row_indices(range_offsets)
    starts = starts + offsets[row_idx]
    ends = np.maximum.accumulate(from_lists(end_lists)[0] + offsets[row_idx])
    if whole_characters:
        is_continuation_byte = np.append(data & 0xC0 == 0x80, False)
        for _ in range(3):
            starts = starts - is_continuation_byte[starts]
            ends = ends + is_continuation_byte[ends]

    is_span_start = run_start_mask(row_idx)
    is_span_start[1:] |= starts[1:] > ends[:-1]
    row_idx = row_idx[is_span_start]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    span_offsets = lengths_to_offsets(np.bincount(row_idx, minlength=len(texts)))
    spans = pa.StructArray.from_arrays(
        [starts - offsets[row_idx], ends - offsets[row_idx]], ["start", "end"]
    )

    lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    remaining = data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]
    return to_lists(spans, span_offsets), to_binary(
        remaining, offsets - lengths_to_offsets(ends - starts)[span_offsets]
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    whole_characters: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Remove duplicate substrings from each text's UTF-8 bytes and return ``doc_id, n_bytes, spans, kept``.

    A byte is removed if it is part of a substring of length ``min_bytes`` that also starts earlier, either in a
    document with a smaller id or at a lower offset in the same document. Substrings may overlap, never cross document
    boundaries, and are matched against the original input. ``spans`` holds the maximal removed ranges as
    ``start, end`` byte offsets. With ``whole_characters``, they are expanded to character boundaries so that ``kept``
    is valid UTF-8.

    Null, empty and short texts have no spans. Texts of any length are searched in bounded-size chunks. Rows with a
    null ``doc_id`` are dropped, and duplicate ids are resolved by keeping the greatest text. The columns in ``carry``
    are passed through, and all others are ignored. Empty input returns no rows.
    """
    if not 2 <= min_bytes <= _STRETCH_WINDOWS:
        raise ValueError(f"min_bytes must lie between 2 and {_STRETCH_WINDOWS}")
    texts = prepare_documents(docs, *carry)
    repeated_ranges, _ = materialize_isolated(
        docs.sparkSession, lambda: _find_repeated_ranges(texts, min_bytes)
    )
    return with_computed_columns(
        texts.join(repeated_ranges, "doc_id", "left").withColumn(
            "n_bytes", F.octet_length("text").cast("long")
        ),
        F.struct("text", "spans.start", "spans.end"),
        partial(_remove_ranges, whole_characters=whole_characters),
        "spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept BINARY",
    ).select("doc_id", "n_bytes", "spans", "kept", *carry)
