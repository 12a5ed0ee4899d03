import random

import numpy as np
import pytest

from graphtally.llm.pu_learning import CooMatrix, fit_non_negative_pu, estimate_pu_risks
from graphtally.llm.toxicity import fit_toxicity_classifier
from tests.helpers import table
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)

# Synthetic words that stand in for real insults.
INSULTS = ["grubbish", "snarfle", "blatherwick"]


def make_toxic_text(rng: random.Random) -> str:
    words = generate_prose(rng, rng.randint(20, 200)).split() + rng.choices(
        INSULTS, k=4
    )
    return " ".join(rng.sample(words, len(words)))


def test_non_negative_correction_prevents_negative_risk_when_overfitting():
    is_positive = np.arange(400) < 100
    indices = np.arange(400)
    identity_features = CooMatrix(indices, indices, np.ones(400), (400, 400))
    weights, bias = fit_non_negative_pu(
        identity_features, is_positive, prior=0.3, penalty=0.0
    )
    _, negative_risk = estimate_pu_risks(
        identity_features.times(weights) + bias, is_positive, 0.3
    )
    assert negative_risk > -0.01
    assert estimate_pu_risks(np.where(is_positive, 20.0, -20.0), is_positive, 0.3)[
        1
    ] == pytest.approx(-0.3)


def test_detects_unlabeled_toxic_text_without_negative_labels(spark):
    rng = random.Random(9)
    rows = [
        (doc_id, make_toxic_text(rng) if doc_id % 10 == 0 else generate_prose(rng, 150))
        for doc_id in range(1000, 2000)
    ]
    duplicate_text = f"{make_toxic_text(rng)} harmless greetings"
    rows += make_edge_case_rows() + [
        (doc_id, duplicate_text) for doc_id in range(3000, 3300, 10)
    ]
    positive_ids = [*range(1000, 1400, 10), *range(3000, 3300, 10), 1000, None, 99]
    positives = table(spark, "doc_id BIGINT", [(doc_id,) for doc_id in positive_ids])
    docs = with_conflicting_columns(
        documents(spark, rows), "score", "is_positive", "minhash"
    )
    classifier = fit_toxicity_classifier(docs, positives, prior=0.1)
    refitted = fit_toxicity_classifier(docs.repartition(7), positives, prior=0.1)
    assert (refitted.weights.tolist(), refitted.bias) == (
        classifier.weights.tolist(),
        classifier.bias,
    )

    rows += [
        (1, f"{generate_prose(rng, 100_000)} {'SNARFLE! Grubbishly. ' * 6}"),
        (2, "harmless greetings " * 9),
    ]
    scored = classifier.score(
        with_conflicting_columns(documents(spark, rows), "score")
    ).collect()
    assert len(scored) == len(rows)
    for row in scored:
        assert 0 <= row.score <= 1
        assert (row.score >= 0.5) == any(
            insult in (row.text or "").lower() for insult in INSULTS
        )
    assert classifier.score(documents(spark, [])).collect() == []


def test_flags_toxic_passage_inside_long_clean_document(spark):
    rng = random.Random(14)
    docs = documents(
        spark,
        [
            (
                doc_id,
                make_toxic_text(rng) if doc_id % 10 == 0 else generate_prose(rng, 150),
            )
            for doc_id in range(1000)
        ],
    )
    classifier = fit_toxicity_classifier(
        docs, docs.filter("doc_id % 10 = 0 AND doc_id < 600"), prior=0.1
    )
    passages = [
        make_toxic_text(rng) if doc_id < 30 else generate_prose(rng, 150)
        for doc_id in range(60)
    ]
    long_docs = documents(
        spark,
        enumerate(
            f"{generate_prose(rng, 2000)} {passage} {generate_prose(rng, 2000)}"
            for passage in passages
        ),
    )
    assert {
        row.doc_id
        for row in classifier.score(long_docs).filter("score >= 0.5").collect()
    } == set(range(30))


def test_learns_rare_words_in_large_toxic_vocabulary(spark):
    # Random strings stand in for real insults.
    rng = random.Random(15)
    insults = ["".join(rng.choices("bcfghjqwxyz", k=9)) for _ in range(300)]
    groups = [" ".join(insults[start : start + 4]) for start in range(0, 300, 4)]

    def mix_with_prose(group: str) -> str:
        words = f"{generate_prose(rng, 40)} {group}".split()
        return " ".join(rng.sample(words, len(words)))

    toxic_texts = [mix_with_prose(group) for group in groups[:60] * 8 + groups[60:] * 5]
    docs = documents(
        spark,
        enumerate(
            toxic_texts + [generate_prose(rng, 44) for _ in range(9 * len(toxic_texts))]
        ),
    )
    classifier = fit_toxicity_classifier(
        docs, docs.filter(f"doc_id < {len(toxic_texts)}"), prior=0.1
    )
    held_out_docs = documents(
        spark, enumerate(mix_with_prose(group) for group in groups + [""] * 20)
    )
    assert {
        row.doc_id
        for row in classifier.score(held_out_docs).filter("score >= 0.5").collect()
    } == set(range(len(groups)))


@pytest.mark.parametrize("rows, prior", [([], 0.2), ([(1, "text")], 0.0)])
def test_scores_fall_back_to_prior_without_training_signal(spark, rows, prior):
    classifier = fit_toxicity_classifier(
        documents(spark, rows), documents(spark, rows), prior
    )
    scored = classifier.score(documents(spark, [(1, None), (2, "any text")])).collect()
    assert [row.score for row in scored] == pytest.approx([prior, prior])


def test_flags_nothing_with_too_few_positives(spark):
    docs = documents(spark, [(1, "snarfle"), (2, "fine"), (3, None)])
    assert (
        fit_toxicity_classifier(docs, docs.filter("doc_id = 1"), 0.1)
        .score(docs)
        .filter("score < 0.5")
        .count()
        == 3
    )
