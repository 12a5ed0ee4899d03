"""Executor-side Arrow functions that process the blocks of a graph partitioned for the random walk.

The sorted boundaries ``cuts`` range-partition the ids into blocks. The boundary ids are the *hubs*, each the last id
of its block. A link is stored in its source's block, except that a hub's link is stored in its target's block, and the
hub sends each such block its share of the hub's score. A block indexes its sources in id order, followed by its
dangling vertices, so that scores can be shuffled without ids.

The module is pickled by value, so executors need NumPy and Arrow but not this package.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import parquet
from pyspark import cloudpickle

from graphtally.functions.numbers import OVERFLOW_SCALE
from graphtally.operators.kernels import chunks

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_OWN, _RELAYED, _PORTIONS = _KINDS = range(3)
_LOW_CARDINALITY_COLUMNS = ["weight", "landing"]


def _serialize_columns(columns: pa.Table | dict[str, np.ndarray]) -> bytes:
    """Serialize columns to compressed Parquet bytes, which are much smaller to shuffle than the equivalent rows."""
    table = pa.table(columns)
    sink = pa.BufferOutputStream()
    numeric_cols = [
        field.name
        for field in table.schema
        if field.type in (pa.int32(), pa.int64(), pa.float64())
    ]
    byte_split_cols = [
        name for name in numeric_cols if name not in _LOW_CARDINALITY_COLUMNS
    ]
    encodings = {
        "use_dictionary": _LOW_CARDINALITY_COLUMNS,
        "use_byte_stream_split": byte_split_cols,
    }
    parquet.write_table(
        table,
        sink,
        compression="zstd",
        write_statistics=False,
        store_schema=False,
        **encodings
    )
    return sink.getvalue().to_pybytes()


def _deserialize_table(packed: pa.BinaryScalar) -> pa.Table:
    return parquet.ParquetFile(pa.BufferReader(packed.as_buffer())).read(
        use_threads=False
    )


def _to_numpy_arrays(table: pa.Table) -> list[np.ndarray]:
    return [column.to_numpy() for column in table.columns]


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    for batch in batches:
        yield from batch.to_struct_array()


def _by_block(
    table: pa.Table, column: str, cuts: np.ndarray
) -> Iterator[tuple[int, pa.Table]]:
    table = table.take(np.argsort(table[column].to_numpy()))
    sizes = np.bincount(np.searchsorted(cuts, table[column].to_numpy()))
    offsets = np.cumsum(sizes) - sizes
    for block in np.flatnonzero(sizes).tolist():
        yield block, table.slice(offsets[block], sizes[block])


def _merge_links_by_key(links: pa.Table, key: str) -> pa.Table:
    """Aggregate each source's links by ``key``, summing their weights and keeping the smallest target."""
    aggregated = links.group_by(["src", key, "huge"], use_threads=False).aggregate(
        [("dst", "min"), ("weight", "sum")]
    )
    return aggregated.select(["src", "dst_min", "weight_sum", "huge"]).rename_columns(
        ["src", "dst", "weight", "huge"]
    )


def deal_links(
    batches: Iterable[pa.RecordBatch], cuts: np.ndarray, chunk_rows: int
) -> Iterator[pa.RecordBatch]:
    """Serialize ``src, dst, weight, huge`` links by block. A hub's parallel links are merged before the shuffle."""
    for chunk in chunks(batches, chunk_rows):
        is_hub_link = np.isin(chunk["src"].to_numpy(), cuts)
        relayed_links = _merge_links_by_key(chunk.filter(is_hub_link), "dst")
        hub_block_weights = _merge_links_by_key(
            relayed_links.append_column(
                "block", [np.searchsorted(cuts, relayed_links["dst"].to_numpy())]
            ),
            "block",
        )
        links_by_kind = {
            _OWN: (chunk.filter(~is_hub_link), "src"),
            _RELAYED: (relayed_links, "dst"),
            _PORTIONS: (hub_block_weights, "src"),
        }
        for kind, (links, partition_col) in links_by_kind.items():
            for block, part in _by_block(links, partition_col, cuts):
                yield pa.record_batch(
                    {
                        "block": np.int32([block]),
                        "kind": [kind],
                        "links": [_serialize_columns(part)],
                    }
                )


def _compute_link_weights(links: pa.Table) -> tuple[np.ndarray, ...]:
    """Return arrays of source, target, weight and the source's total weight, sorted by source.

    If any weight of a source was rescaled (``huge``), its other weights are rescaled to match.
    """
    src, dst, weight, is_rescaled = _to_numpy_arrays(
        links.take(np.argsort(links["src"].to_numpy(), kind="stable"))
    )
    source_idx = np.cumsum(np.append(False, src[1:] != src[:-1]))[: len(src)]
    weight = np.where(
        (np.bincount(source_idx, is_rescaled) > 0)[source_idx] & ~is_rescaled,
        weight * OVERFLOW_SCALE,
        weight,
    )
    return src, dst, weight, np.bincount(source_idx, weight)[source_idx]


def link_block(dealt: pa.Table, cuts: np.ndarray, schema: pa.Schema) -> pa.Table:
    """Build one row per receiving block with the target ids there. The block's own row also has its rankable links."""
    block = dealt["block"][0].as_py()
    parts = [_deserialize_table(serialized) for serialized in dealt["links"]]
    links = pa.concat_tables(parts, promote_options="default")
    kinds = np.repeat(dealt["kind"].to_numpy(), [len(part) for part in parts])
    local_links, relayed_links, hub_block_weights = (
        _compute_link_weights(links.filter(kinds == kind)) for kind in _KINDS
    )

    hub, hub_targets, weight, total = (
        column[hub_block_weights[-1] > 0] for column in hub_block_weights
    )
    hub_shares = np.bincount(
        np.searchsorted(cuts, hub_targets), weight / total, len(cuts) + 1
    )
    relay_blocks = set(np.searchsorted(cuts, hub_targets).tolist())

    src, dst, weight, total = relayed_links
    hub_links = {
        "sender": np.searchsorted(cuts, src),
        "id": dst,
        "p": weight / np.where(total > 0, total, 1),
    }

    src, dst, weight, total = (column[local_links[-1] > 0] for column in local_links)
    sources, first_idx, degree = np.unique(src, return_index=True, return_counts=True)
    targets, target_idx = np.unique(dst, return_inverse=True)
    routes = dict(_by_block(pa.table({"id": targets}), "id", cuts))
    receivers = sorted({block, *relay_blocks, *routes})
    routes = [
        routes.get(receiver, pa.table({"id": targets[:0]})) for receiver in receivers
    ]
    local_columns = {
        "sources": _serialize_columns({"id": np.append(sources, hub[:1])}),
        "hub_links": _serialize_columns(hub_links),
        "totals": _serialize_columns({"degree": degree, "total": total[first_idx]}),
        "links": _serialize_columns(
            {"slot": target_idx.astype(np.int32), "weight": weight}
        ),
        "receivers": _serialize_columns(
            {
                "block": np.int32(receivers),
                "size": list(map(len, routes)),
                "p": hub_shares[receivers],
            }
        ),
    }
    rows = [
        dict(
            block=receiver,
            sender=block,
            targets=_serialize_columns(route),
            relays=receiver in relay_blocks,
            **local_columns if receiver == block else {}
        )
        for receiver, route in zip(receivers, routes)
    ]
    return pa.Table.from_pylist(rows, schema)


def number_vertices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index each block's vertices, and map its incoming partial sums and hub links to those local indices."""
    for row in _rows(batches):
        senders, routes, relays = row["routes"].values.flatten()
        targets = np.concatenate(
            [_to_numpy_arrays(_deserialize_table(route))[0] for route in routes]
        )
        sources = targets[:0]
        hub_senders = np.zeros(0, np.int64)
        hub_targets = targets[:0]
        hub_probs = np.zeros(0)
        if row["sources"].is_valid:
            (sources,), hub_links = _to_numpy_arrays(
                _deserialize_table(row["sources"])
            ), _to_numpy_arrays(_deserialize_table(row["hub_links"]))
            is_rankable = np.isin(hub_links[0], senders.filter(relays).to_numpy())
            hub_senders, hub_targets, hub_probs = (
                column[is_rankable] for column in hub_links
            )
        ids, inverse_idx = np.unique(
            np.concatenate([sources, targets, hub_targets]), return_inverse=True
        )
        is_dangling = np.bincount(inverse_idx[: len(sources)], minlength=len(ids)) == 0
        local_idx = (
            np.where(
                is_dangling,
                len(sources) + np.cumsum(is_dangling),
                np.cumsum(~is_dangling),
            )
            - 1
        )
        target_idx, hub_target_idx = np.split(
            local_idx[inverse_idx[len(sources) :]].astype(np.int32), [len(targets)]
        )
        tables = {
            "vertices": {
                "id": np.append(sources, ids[is_dangling]),
                "dangling": np.sort(is_dangling),
            },
            "places": {"place": target_idx},
            "hub_links": {
                "sender": hub_senders,
                "place": hub_target_idx,
                "p": hub_probs,
            },
        }
        if len(ids):
            metadata = {"block": [row["block"]], "n_sources": [len(sources)]}
            yield pa.record_batch(
                metadata
                | {
                    name: [_serialize_columns(columns)]
                    for name, columns in tables.items()
                }
            )


def deal_scores(
    batches: Iterable[pa.RecordBatch], cuts: np.ndarray, chunk_rows: int
) -> Iterator[pa.RecordBatch]:
    """Serialize ``id, dangling, score, landing`` rows by block."""
    for chunk in chunks(batches, chunk_rows):
        for block, part in _by_block(chunk, "id", cuts):
            yield pa.record_batch(
                {"block": np.int32([block]), "scores": [_serialize_columns(part)]}
            )


def score_block(dealt: pa.Table) -> pa.Table:
    """Combine the ``score, landing`` values of a block's vertices into one row, in local index order."""
    rows = pa.concat_tables(map(_deserialize_table, dealt["scores"])).sort_by(
        [("dangling", "ascending"), ("id", "ascending")]
    )
    return pa.table(
        {
            "block": dealt["block"][:1],
            "scores": [_serialize_columns(rows.select(["score", "landing"]))],
        }
    )


def vertex_rows(
    batches: Iterable[pa.RecordBatch], batch_rows: int
) -> Iterator[pa.RecordBatch]:
    """Deserialize each block's tables and concatenate them column-wise, yielding one row per vertex."""
    for row in _rows(batches):
        tables = map(_deserialize_table, row.values())
        yield from pa.table(
            {name: part[name] for part in tables for name in part.column_names}
        ).to_batches(batch_rows)


def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit a message from each block to each receiver, with per-target partial ``sums`` and the hub's contribution."""
    for row in _rows(batches):
        (
            (score, _),
            (degree, total),
            (target_idx, weight),
            (receivers, sizes, hub_shares),
        ) = (
            _to_numpy_arrays(_deserialize_table(row[name]))
            for name in ("scores", "totals", "links", "receivers")
        )
        partial_sums = np.bincount(
            target_idx,
            weight / np.repeat(total, degree) * np.repeat(score[: len(degree)], degree),
        )
        hub_contribs = hub_shares * (score[len(degree)] if hub_shares.any() else 0.0)
        parts = [
            _serialize_columns({"sum": part})
            for part in np.split(partial_sums, np.cumsum(sizes)[:-1])
        ]
        senders = np.full(len(parts), row["block"].as_py())
        yield pa.record_batch(
            {
                "block": receivers,
                "sender": senders,
                "sums": parts,
                "from_hub": hub_contribs,
            }
        )


def receive(
    batches: Iterable[pa.RecordBatch], n: int, spread: float, teleport: float
) -> Iterator[pa.RecordBatch]:
    """Compute each block's next scores, their L1 change and their dangling total.

    ``spread`` is the previous iteration's dangling total across all blocks.
    """
    for row in _rows(batches):
        (
            (prev_score, personalization),
            (target_idx,),
            (hub_senders, hub_target_idx, hub_probs),
        ) = (
            _to_numpy_arrays(_deserialize_table(row[name]))
            for name in ("scores", "places", "hub_links")
        )
        senders, parts, hub_contribs = row["inbox"].values.flatten()
        partial_sums = np.concatenate(
            [_to_numpy_arrays(_deserialize_table(part))[0] for part in parts]
        )
        hub_inflow = (
            hub_contribs.to_numpy()[np.searchsorted(senders.to_numpy(), hub_senders)]
            * hub_probs
        )
        inflow = np.bincount(target_idx, partial_sums, len(prev_score)) + np.bincount(
            hub_target_idx, hub_inflow, len(prev_score)
        )
        is_dangling = np.arange(len(prev_score)) >= row["n_sources"].as_py()
        score = (inflow + (spread - prev_score * is_dangling) / max(1, n - 1)) * (
            1 - teleport
        ) + personalization * teleport
        metrics = {
            "l1": [np.abs(score - prev_score).sum()],
            "dangling_total": [score[is_dangling].sum()],
        }
        serialized = _serialize_columns({"score": score, "landing": personalization})
        yield pa.record_batch(
            {"block": [row["block"]], "scores": [serialized], **metrics}
        )
