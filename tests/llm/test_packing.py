import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from graphtally.llm.packing import (
    assemble_sequences,
    pack_documents,
    assign_chunks_to_sequences,
    shortest_pack_first,
)
from graphtally.llm.tokenizing import resolve_tokenizer_path
from tests.helpers import collect_sorted_rows, table
from tests.llm.samples import (
    get_texts_by_id,
    documents,
    reference_token_ids,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)

PIECES_SCHEMA = "doc_id BIGINT, start BIGINT, length BIGINT"


def reference_bin_packing(histogram: dict[int, int], capacity: int) -> list[int]:
    bin_loads = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if bin_loads and min(bin_loads) + length <= capacity:
            bin_loads[bin_loads.index(min(bin_loads))] += length
        else:
            bin_loads.append(length)
    return sorted(bin_loads)


def check_contiguous_sequences(chunks, capacity: int) -> dict[int, list]:
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sum(
            previous.length for previous in sequences[chunk.sequence_id]
        )
        sequences[chunk.sequence_id].append(chunk)
    assert sorted(sequences) == list(range(len(sequences)))
    assert all(
        sum(c.length for c in sequence) == sequence[0].sequence_tokens <= capacity
        for sequence in sequences.values()
    )
    return sequences


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 20)))
def test_histogram_plan_matches_reference_bin_packing(histogram):
    plan = shortest_pack_first(histogram, 32)
    packs = list(Counter(plan).elements())
    assert Counter(length for pack in packs for length in pack) == histogram
    assert sorted(map(sum, packs)) == reference_bin_packing(histogram, 32)
    assert len(plan) <= 3 * len(histogram)


def test_plan_size_does_not_grow_with_counts():
    assert shortest_pack_first(
        {700: 10**12, 300: 10**12, 12: 2 * 10**12}, 1024
    ) == {(700, 300, 12, 12): 10**12}


def test_packs_every_token_exactly_once(spark):
    rng = random.Random(2)
    rows = make_edge_case_rows() + [
        (1000 + i, generate_prose(rng, rng.randrange(200))) for i in range(300)
    ]
    docs = with_conflicting_columns(documents(spark, rows), "length", "offset")
    packed_df = pack_documents(
        docs, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=0, capacity=256
    )
    chunks = packed_df.orderBy("doc_id", "start").collect()
    texts = get_texts_by_id(rows)
    expected = {
        doc_id: [*ids, 0]
        for doc_id, ids in zip(
            texts, reference_token_ids("byte_bpe_50k.json", texts.values())
        )
    }
    tokens_by_doc = defaultdict(list)
    for chunk in chunks:
        assert (chunk.start, chunk.doc_tokens) == (
            len(tokens_by_doc[chunk.doc_id]),
            len(expected[chunk.doc_id]),
        )
        tokens_by_doc[chunk.doc_id] += np.frombuffer(chunk.packed_ids, "<u4").tolist()
    assert tokens_by_doc == expected

    sequences = check_contiguous_sequences(chunks, 256)
    assert sum(map(len, expected.values())) > 0.98 * 256 * len(sequences)
    for row in assemble_sequences(packed_df, pad_id=0, capacity=256).collect():
        sequence = sequences[row.sequence_id]
        assert row.packed_ids == b"".join(chunk.packed_ids for chunk in sequence).ljust(
            len(row.packed_ids), b"\0"
        )
        assert list(zip(row.doc_ids, row.lengths)) == [
            (chunk.doc_id, chunk.length) for chunk in sequence
        ]


def test_pads_sequences_unless_length_is_power_of_two(spark):
    rows = [(i, 0, i, length, b"\1\0\0\0" * length) for i, length in enumerate([3, 4])]
    packed_df = table(
        spark,
        "sequence_id BIGINT, offset BIGINT, doc_id BIGINT, length BIGINT, packed_ids BINARY",
        rows,
    )
    padded = (
        assemble_sequences(packed_df, pad_id=300, capacity=6)
        .orderBy("sequence_id")
        .collect()
    )
    assert [np.frombuffer(row.packed_ids, "<u4").tolist() for row in padded] == [
        [1, 1, 1, 300, 300, 300],
        [1] * 4,
    ]


def test_assignments_are_independent_of_partitioning_and_extra_columns(spark):
    chunks_df = table(
        spark, PIECES_SCHEMA, [(i // 2, 0, 3 if i % 3 else 5) for i in range(400)]
    )
    baseline_df = assign_chunks_to_sequences(chunks_df, 8)
    check_contiguous_sequences(baseline_df.collect(), 8)
    result_df = assign_chunks_to_sequences(
        with_conflicting_columns(chunks_df.repartition(5), "rank", "piece", "Offset"), 8
    )
    assert collect_sorted_rows(
        result_df.select(baseline_df.columns)
    ) == collect_sorted_rows(baseline_df)
    assert result_df.filter("rank = 'clash' AND piece = 'clash'").count() == 400


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_chunk_lengths(spark, length):
    with pytest.raises(ValueError, match="length from 1 to 8"):
        assign_chunks_to_sequences(table(spark, PIECES_SCHEMA, [(1, 0, length)]), 8)


def test_empty_table(spark):
    assert (
        pack_documents(
            documents(spark, []), resolve_tokenizer_path("byte_bpe_50k.json"), end_id=0
        ).collect()
        == []
    )
