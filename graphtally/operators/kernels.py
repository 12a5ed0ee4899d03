"""Executor-side kernels for logic that built-in expressions cannot express. Each processes a bounded subgraph.

The module is pickled by value, so executors need NumPy and Arrow but not this package.
"""

import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def chunks(batches: Iterable[pa.RecordBatch], chunk_rows: int) -> Iterator[pa.Table]:
    """Combine ``batches`` into tables of approximately ``chunk_rows`` rows."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= chunk_rows:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def _build_row_lookup(keys: np.ndarray, n: int) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps an array of keys in ``0..n-1`` to the indices of all matching rows."""
    order = np.argsort(keys)
    offsets = np.searchsorted(keys[order], np.arange(n + 1))

    def lookup_rows(query_keys: np.ndarray) -> np.ndarray:
        counts = offsets[query_keys + 1] - offsets[query_keys]
        return order[
            np.repeat(offsets[query_keys + 1] - np.cumsum(counts), counts)
            + np.arange(counts.sum())
        ]

    return lookup_rows


def _index_of(column: pa.ChunkedArray, ids: pa.Array) -> np.ndarray:
    """Return the index of each value in ``ids``, or -1 if it is not found."""
    return pc.index_in(column, ids).fill_null(-1).to_numpy().astype(np.int64)


def connected_labels(src: np.ndarray, dst: np.ndarray, n: int) -> np.ndarray:
    """Label ``0..n-1`` with the smallest index in each connected component, using hooking and pointer jumping."""
    labels = np.arange(n)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
        src, dst = labels[src], labels[dst]
        src, dst = src[src != dst], dst[src != dst]
    return labels


def local_roots(
    batches: Iterable[pa.RecordBatch], chunk_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``id, root, draw`` for each vertex in each chunk of ``src, dst, draw`` edges.

    ``root`` is the ``dst`` of the edge with the highest ``draw`` in the vertex's connected component within the chunk.
    """
    for chunk in chunks(batches, chunk_rows):
        src, dst, draw = (column.to_numpy() for column in chunk.columns)
        encoded = pa.array(np.concatenate([src, dst])).dictionary_encode()
        src_idx, dst_idx = np.split(encoded.indices.to_numpy().astype(np.intp), 2)
        component = connected_labels(src_idx, dst_idx, len(encoded.dictionary))

        max_draw = np.full(len(component), np.iinfo(np.int64).min)
        np.maximum.at(max_draw, component[src_idx], draw)
        is_max = draw == max_draw[component[src_idx]]
        root = np.zeros(len(component), np.int64)
        root[component[src_idx[is_max]]] = dst[is_max]
        yield pa.record_batch(
            [encoded.dictionary, root[component], max_draw[component]],
            ["id", "root", "draw"],
        )


def ruled_out_in_block(arcs: pa.Table) -> pa.Table:
    """Return each ``id`` with a confirmed member as a predecessor, traversing ``src, dst`` arcs frontier by frontier.

    A null ``src`` represents a predecessor outside this block, whose membership is unknown.
    """
    ids = pa.chunked_array(arcs["src"].chunks + arcs["dst"].chunks).drop_null().unique()
    src = _index_of(arcs["src"], ids)
    dst = _index_of(arcs["dst"], ids)
    lookup_out_arcs = _build_row_lookup(src, len(ids))
    in_degree = np.bincount(dst, minlength=len(ids))
    is_excluded = np.zeros(len(ids), bool)
    members = np.flatnonzero(in_degree == 0)
    while len(members):
        excluded = dst[lookup_out_arcs(members)]
        excluded = np.unique(excluded[~is_excluded[excluded]])
        is_excluded[excluded] = True
        successors = dst[lookup_out_arcs(excluded)]
        np.subtract.at(in_degree, successors, 1)
        members = np.unique(successors[in_degree[successors] == 0])
    return pa.table([ids.filter(is_excluded)], ["id"])


def lowest_free_slots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``id, slot`` for each ``src`` that can be resolved within a block of distinct ``src, dst, slot`` rows.

    Each row specifies either a slot that ``src`` cannot use, or a predecessor whose slot it cannot use. Every
    ``src`` has a row for slot 0. All vertices whose predecessors are resolved are assigned in the same step.
    """
    for constraints in chunks(batches, sys.maxsize):
        ids = constraints["src"].unique()
        src = _index_of(constraints["src"], ids)
        dst = _index_of(constraints["dst"], ids)
        forbidden = constraints["slot"].fill_null(-1).to_numpy().astype(np.int64)
        lookup_by_src = _build_row_lookup(src, len(ids))
        lookup_by_dst = _build_row_lookup(dst, len(ids))
        pending_counts = np.bincount(src[forbidden < 0], minlength=len(ids))
        slots = np.zeros(len(ids), np.int32)
        ready = np.flatnonzero(pending_counts == 0)
        while len(ready):
            rows = lookup_by_src(ready)
            vertex, slot = np.divmod(
                np.unique(src[rows] << 32 | forbidden[rows]), 1 << 32
            )
            # A vertex's sorted forbidden slots equal their indices up to the first gap, its lowest free slot.
            np.add.at(
                slots,
                vertex[slot == np.arange(len(slot)) - np.searchsorted(vertex, vertex)],
                1,
            )
            dependent_rows = lookup_by_dst(ready)
            forbidden[dependent_rows], dependents = (
                slots[dst[dependent_rows]],
                src[dependent_rows],
            )
            np.subtract.at(pending_counts, dependents, 1)
            ready = np.unique(dependents[pending_counts[dependents] == 0])
        yield pa.record_batch([ids.filter(slots > 0), slots[slots > 0]], ["id", "slot"])
