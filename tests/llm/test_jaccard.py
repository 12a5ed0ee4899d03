import random
from fractions import Fraction

import pytest

from graphtally.llm import id_filter, shingles
from graphtally.llm.jaccard import jaccard_join
from graphtally.runtime.scratch import save
from tests.helpers import assert_rows
from tests.llm import brute_force
from tests.llm.samples import (
    get_texts_by_id,
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)


def make_near_duplicate_docs(seed: int) -> list[tuple[int, str]]:
    """Generate chains of edited copies, short texts, and unrelated texts with a common header."""
    rng, texts = random.Random(seed), []
    for size in (4, 12, 40, 90, 90, 300):
        variants = [generate_prose(rng, size).split()]
        for _ in range(25):
            words = list(rng.choice(variants))
            for _ in range(rng.randrange(3)):
                position = rng.randrange(len(words))
                words[position : position + rng.randrange(2)] = generate_prose(
                    rng, rng.randint(1, 2)
                ).split()
            variants.append(words)
        texts += map(" ".join, variants)
    header = generate_prose(rng, 40)
    texts += [f"{header} {generate_prose(rng, rng.randrange(12))}" for _ in range(40)]
    texts += [generate_prose(rng, rng.randrange(4), "a b") for _ in range(40)]
    rng.shuffle(texts)
    return list(enumerate(texts, 1000))


def test_components_and_link_counts_with_edge_case_rows(spark):
    unique_words = [f"w{i}" for i in range(12)]
    rows = make_edge_case_rows(long_words=30_000) + make_near_duplicate_docs(1)
    rows += [
        (201, " ".join(unique_words)),
        (202, " ".join(unique_words[:11])),
        (203, " ".join(unique_words[:10])),
    ]
    rows += [
        (204, "SAID\t\x0bTwice "),
        (205, "É"),
        (206, "é"),
        (207, get_texts_by_id(rows)[2**63 - 1][5000:]),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "grams", "n_shingles", "block", "digest"
    )
    expected = brute_force.jaccard_components(get_texts_by_id(rows), 3, "0.9")
    component_ids = {doc_id: component_id for doc_id, _, component_id, _ in expected}
    assert [
        component_ids[doc_id] for doc_id in (202, 203, 204, 206, 2**63 - 1, -20)
    ] == [201, 203, 7, 206, 207, -20]
    assert_rows(jaccard_join(docs, 3, 0.9).components(), expected)


@pytest.mark.parametrize("words, threshold, fragments", [(5, "0.8", 7), (1, "0.5", 1)])
def test_small_blocks_do_not_drop_or_duplicate_links(
    spark, as_if_large, words, threshold, fragments
):
    rows = make_near_duplicate_docs(2)
    shingle_sets = {doc_id: brute_force.shingles(text, words) for doc_id, text in rows}
    min_id_by_set = {
        shingle_set: doc_id
        for doc_id, shingle_set in sorted(shingle_sets.items(), reverse=True)
        if shingle_set
    }
    join = jaccard_join(
        documents(spark, rows), words, float(threshold), fragments, block_documents=6
    )
    assert_rows(
        join.membership(),
        [
            (doc_id, len(shingle_set), min_id_by_set.get(shingle_set, doc_id))
            for doc_id, shingle_set in shingle_sets.items()
        ],
    )
    assert_rows(
        join.pairs(),
        brute_force.jaccard_links(
            {min_id: shingle_set for shingle_set, min_id in min_id_by_set.items()},
            threshold,
        ),
    )
    assert_rows(
        join.components(), brute_force.jaccard_components(dict(rows), words, threshold)
    )


def test_handles_text_in_size_range_of_another_block_with_no_candidates(spark):
    # Short texts with a small vocabulary share even their rarest shingles with much shorter and much longer ones.
    rng = random.Random(8)
    rows = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randint(3, 14))))
        for doc_id in range(40)
    ]
    rows += [
        (word_count, " ".join(f"w{i}" for i in range(word_count)))
        for word_count in (50, 51)
    ]
    expected = brute_force.jaccard_components(dict(rows), 3, "0.9")
    assert any(n_links for *_, n_links in expected)
    assert_rows(jaccard_join(documents(spark, rows), 3, 0.9).components(), expected)


def test_finds_isolated_documents_with_too_few_shared_shingles(spark, monkeypatch):
    monkeypatch.setattr(shingles, "_TEXT_BYTES_PER_FRAGMENT", 3000)
    rows = make_near_duplicate_docs(3)
    shingle_sets = {doc_id: brute_force.shingles(text, 3) for doc_id, text in rows}
    expected = []
    for doc_id, shingle_set in shingle_sets.items():
        shared = set().union(
            *(
                shingle_set & other_set
                for other_id, other_set in shingle_sets.items()
                if other_id != doc_id
            )
        )
        expected += [(doc_id, len(shingle_set))] * (
            10 * len(shared) < 9 * len(shingle_set)
        )
    assert expected
    assert_rows(
        shingles.find_isolated_documents(documents(spark, rows), 3, Fraction(9, 10)),
        expected,
    )


@pytest.mark.parametrize(
    "most_bits", [1, 1 << 27], ids=["full_bitmap", "sparse_bitmap"]
)
def test_id_filter_is_exact_regardless_of_bitmap_saturation(
    spark, monkeypatch, most_bits
):
    monkeypatch.setattr(id_filter, "_MOST_BITS", most_bits)
    docs = spark.range(-500, 500).toDF("doc_id")
    selected_ids = save(spark.range(-600, 400, 3).toDF("doc_id"))
    assert_rows(
        id_filter.filter_documents_by_id(docs, selected_ids),
        [(doc_id,) for doc_id in range(-498, 400, 3)],
    )


def test_empty_table_and_invalid_threshold(spark):
    assert jaccard_join(documents(spark, [])).components().collect() == []
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join(documents(spark, []), threshold=0)
