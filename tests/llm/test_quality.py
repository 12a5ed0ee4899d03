import random

import numpy as np
import pyarrow as pa
import pytest

from graphtally.llm.quality import (
    QualityClassifier,
    fit_quality_classifier,
    term_frequencies,
)
from tests.helpers import table
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def make_labelled_texts(seed: int, count: int) -> list[tuple[str, int]]:
    """Generate (text, label) pairs, with every fourth text deliberately corrupted and labelled 0."""
    rng, texts = random.Random(seed), []
    for i in range(count):
        words = generate_prose(rng, rng.randint(30, 300)).split()
        corrupted = rng.choice(
            [" | ".join(words), "!! ".join(words).upper(), f"{words[0]} " * len(words)]
        )
        texts.append((" ".join(words), 1) if i % 4 else (corrupted, 0))
    return texts


def test_blockwise_scores_match_brute_force_knn_vote(spark):
    references, labels = zip(*make_labelled_texts(1, 200))
    labels = np.random.default_rng(0).permutation(labels)
    classifier = QualityClassifier.from_frequencies(
        term_frequencies(pa.array(references)), labels, 16, 7
    )
    docs = documents(
        spark, enumerate(text for text, _ in make_labelled_texts(2, 600))
    ).coalesce(1)
    for row in classifier.score(docs).collect():
        vector = term_frequencies(pa.array([row.text]))[0] @ classifier.projection
        similarities = (classifier.references @ vector / np.linalg.norm(vector)).astype(
            np.float32
        )
        neighbor_mask = similarities >= np.sort(similarities)[-7]
        assert row.score == pytest.approx(
            np.average(labels[neighbor_mask], weights=similarities[neighbor_mask] ** 8),
            abs=1e-5,
        )


def test_scores_held_out_texts_and_edge_case_rows(spark):
    texts = dict(enumerate(make_labelled_texts(3, 400), 1000))
    rows = make_edge_case_rows() + [
        (doc_id, text) for doc_id, (text, _) in texts.items()
    ]
    labels = [(doc_id, texts[doc_id][1]) for doc_id in range(1000, 1300)] + [
        (None, 1),
        (7, None),
        (1001, 1),
        (99, 0),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "quality", "score", "frequencies"
    )
    classifier = fit_quality_classifier(
        docs, table(spark, LABELS_SCHEMA, labels), max_references=200
    )
    assert 150 < len(classifier.labels) <= 200

    scored = classifier.score(docs).collect()
    assert len(scored) == len(rows)
    for row in scored:
        assert 0 <= row.score <= (1 if (row.text or "").split() else 0)
        assert row.doc_id not in texts or (row.score >= 0.5) == texts[row.doc_id][1]
    assert classifier.score(documents(spark, [])).collect() == []


def test_scores_are_zero_without_labels(spark):
    docs = documents(spark, [(1, "some text")])
    assert (
        fit_quality_classifier(docs, table(spark, LABELS_SCHEMA, []))
        .score(docs)
        .first()
        .score
        == 0
    )
