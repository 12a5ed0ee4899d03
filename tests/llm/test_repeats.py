import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from graphtally.llm import repeats
from graphtally.llm.arrays import from_binary
from graphtally.llm.repeats import remove_repeats
from graphtally.llm.run_index import RunLengthIndex, build_suffix_array
from tests.llm import brute_force
from tests.llm.samples import (
    get_texts_by_id,
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)

PIECES_STRATEGY = st.lists(
    st.tuples(st.text("ab\0é", max_size=6), st.integers(1, 40)), max_size=6
)
TEXTS_STRATEGY = st.lists(
    PIECES_STRATEGY.map(lambda parts: "".join(text * n for text, n in parts).encode()),
    min_size=1,
    max_size=4,
)


def results(df) -> dict:
    return {
        row.doc_id: (row.n_bytes, [tuple(span) for span in row.spans], row.kept)
        for row in df.collect()
    }


@settings(deadline=None, max_examples=60, database=None)
@given(TEXTS_STRATEGY, TEXTS_STRATEGY, st.sampled_from([3, 20, 100]))
def test_matching_statistics_match_brute_force_search(
    indexed_texts, queries, max_length
):
    concatenated = b"".join(text + b"\xff" for text in indexed_texts)
    expected_suffix_array = sorted(
        range(len(concatenated)), key=lambda start: concatenated[start:]
    )
    assert (
        build_suffix_array(np.frombuffer(concatenated, np.uint8)).tolist()
        == expected_suffix_array
    )

    index = RunLengthIndex(*from_binary(pa.array(indexed_texts)), max_length)
    assert index.runs == brute_force.count_bwt_runs(concatenated)
    queries = [*queries, indexed_texts[0] + b"z" + indexed_texts[-1]]
    expected = []
    for query in queries:
        for start in range(len(query)):
            lengths = range(min(max_length, len(query) - start), -1, -1)
            expected.append(
                next(
                    length
                    for length in lengths
                    if query[start : start + length] in concatenated
                )
            )
    assert (
        index.matching_statistics(*from_binary(pa.array(queries))).tolist() == expected
    )


def test_deduplicates_documents_and_passages_with_edge_case_rows(spark):
    rng = random.Random(3)
    passage = generate_prose(rng, 60)
    line = generate_prose(rng, 14)[:90]
    base = generate_prose(rng, 4000)
    texts = [
        base,
        base,
        base[:9000] + "#" + base[9001:],
        passage[:99],
        passage[:100],
        passage[1:101],
        passage * 3,
    ]
    texts += [
        f"{generate_prose(rng, 20)} {passage} {generate_prose(rng, 5)}"
        for _ in range(10)
    ]
    texts += [
        f"{generate_prose(rng, 9)}{line}{generate_prose(rng, 9)}" for _ in range(200)
    ]
    rows = make_edge_case_rows(long_words=40_000) + [
        (5000 - i, text) for i, text in enumerate(texts)
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "spans", "kept", "data", "start"
    )
    assert results(remove_repeats(docs)) == brute_force.remove_repeated_substrings(
        get_texts_by_id(rows), 100
    )


def test_handles_skewed_anchors_across_many_shards(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(repeats, "_SHARD_BYTES", 5000)
    monkeypatch.setattr(repeats, "_COPIES_PER_SHARD", 2)
    monkeypatch.setattr(repeats, "_STRETCH_WINDOWS", 50)
    rng = random.Random(4)
    rows = [
        (doc_id, "".join(rng.choices("aab", k=rng.randrange(200))))
        for doc_id in range(100)
    ]
    assert results(
        remove_repeats(documents(spark, rows), 17)
    ) == brute_force.remove_repeated_substrings(get_texts_by_id(rows), 17)


def test_whole_characters_yields_valid_utf8_and_carry_preserves_columns(spark):
    docs = documents(
        spark, [(1, "é shared part 🙂"), (2, "x© shared part 🙃y")]
    ).selectExpr("*", "map(1, 2) AS tags")
    deduplicated = (
        remove_repeats(docs.union(docs), 8, whole_characters=True, carry=["tags"])
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.kept.decode(), row.tags) for row in deduplicated] == [
        ("é shared part 🙂", {1: 2}),
        ("xy", {1: 2}),
    ]


def test_empty_table_and_invalid_min_bytes(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="min_bytes"):
        remove_repeats(documents(spark, []), 0)
