import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from graphtally.llm.kneser_ney import (
    CharacterModel,
    extract_char_ngrams,
    ngram_probabilities,
)
from graphtally.llm.language import fit_language_identifier
from tests.helpers import table
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)

# Two synthetic languages.
SYLLABLES = {"aa": "ka lo mi ne su ta ri vo pe du", "bb": "sch ung ich ter öl au ka mi"}


def fit_character_model(text: str) -> CharacterModel:
    return CharacterModel.estimate(
        *np.unique(extract_char_ngrams(pa.array([text]))[0], return_counts=True)
    )


def kneser_ney(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 2.0**-16
    lower_order_prob = kneser_ney(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    n1, n2 = (list(counts.values()).count(frequency) + 1 for frequency in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    if not successor_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(7)
    rows = [
        (lang, generate_prose(rng, 60, syllables))
        for lang, syllables in SYLLABLES.items()
        for _ in range(150)
    ]
    return table(
        spark,
        "lang STRING, text STRING",
        [*rows, *rows[:3], (None, "zzz"), ("cc", None), ("dd", "123")],
    )


def test_probabilities_match_recursive_definition_and_sum_to_one():
    def extract_four_grams(text: str) -> list[str]:
        return [f"   {text} "[start : start + 4] for start in range(len(text) + 1)]

    training_text = generate_prose(random.Random(0), 80)
    unseen_text = "kalo mizu qq ne"
    model = fit_character_model(training_text)
    expected = [
        kneser_ney(Counter(extract_four_grams(training_text)), ngram)
        for ngram in extract_four_grams(unseen_text)
    ]
    ngrams, _ = extract_char_ngrams(pa.array(["", " KALO,  mizu 12 qq\nne!", "?"]))
    assert next(ngram_probabilities([model], ngrams)) == pytest.approx(
        expected, rel=1e-5
    )
    for ngram in ngrams:
        all_successors = (
            ngram & np.uint64(2**48 - 1) | np.arange(2**16, dtype=np.uint64) << 48
        )
        assert next(
            ngram_probabilities([model], all_successors)
        ).sum() == pytest.approx(1, abs=1e-5)


def test_identifies_unseen_texts_and_rejects_unknown_languages(spark, labelled):
    identifier = fit_language_identifier(labelled)
    rng = random.Random(8)
    assert list(identifier.models) == ["aa", "bb"]
    expected_langs = {
        generate_prose(rng, rng.randint(4, 300), SYLLABLES[lang]): lang
        for lang in SYLLABLES
        for _ in range(50)
    }
    expected_langs[
        generate_prose(rng, 300, SYLLABLES["aa"])
        + " "
        + generate_prose(rng, 3000, SYLLABLES["bb"])
    ] = "bb"
    unknown_lang_texts = [
        "Привет, мир! " * 5,
        "The quick brown fox jumps over the lazy dog.",
    ]
    rows = make_edge_case_rows() + list(
        enumerate([*expected_langs, *unknown_lang_texts, "12 + 34 ́"], 1000)
    )

    docs = with_conflicting_columns(
        documents(spark, rows), "lang", "score", "lang_pred"
    )
    result = identifier.identify(docs).collect()
    assert len(result) == len(rows)
    for row in result:
        if not any(map(str.isalpha, row.text or "")):
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)
        elif row.text in expected_langs:
            assert (row.lang_pred, row.rejected) == (expected_langs[row.text], False)
        else:
            assert row.lang_pred in SYLLABLES and 0.5 <= row.score <= 1
            assert row.rejected or row.text not in unknown_lang_texts
    assert identifier.identify(documents(spark, [])).collect() == []


def test_pruning_limits_model_size(labelled):
    identifier = fit_language_identifier(labelled, max_grams=300)
    assert (
        sum(len(model.shares[4].hashes) for model in identifier.models.values()) == 300
    )
    assert identifier.identify(labelled).filter("lang = lang_pred").count() == 303


def test_pruning_preserves_corpus_statistics(labelled):
    unpruned, pruned = (
        fit_language_identifier(labelled, max_grams=limit).models["aa"]
        for limit in (10**9, 300)
    )
    for order in (1, 2, 3):
        assert np.array_equal(
            pruned.shares[order].values, unpruned.shares[order].values
        )
    retained_mask = np.isin(unpruned.shares[4].hashes, pruned.shares[4].hashes)
    assert np.array_equal(
        pruned.shares[4].values, unpruned.shares[4].values[retained_mask]
    )


def test_large_alphabet_retains_all_four_grams(spark):
    # Synthetic texts of random CJK ideographs.
    rng = random.Random(12)
    alphabet = [chr(0x4E00 + i) for i in range(200)]
    texts = ["".join(rng.choices(alphabet, k=55_000)) for _ in range(20)]
    identifier = fit_language_identifier(
        table(spark, "lang STRING, text STRING", [("zz", text) for text in texts])
    )
    assert (
        len(identifier.models["zz"].shares[4].hashes)
        == len(set(extract_char_ngrams(pa.array(texts))[0]))
        > 1_000_000
    )


def test_single_sample_language_accepts_own_texts_and_rejects_unknown_languages(
    spark, labelled
):
    # A third synthetic language.
    rng = random.Random(13)
    training_text, unseen_text = (
        generate_prose(rng, 80, "gli zio bra fe qua cci on") for _ in range(2)
    )
    identifier = fit_language_identifier(
        labelled.union(
            table(spark, "lang STRING, text STRING", [("rare", training_text)])
        )
    )
    predictions = identifier.identify(
        documents(spark, enumerate([training_text, unseen_text, "Привет, мир! " * 5]))
    ).orderBy("doc_id")
    assert predictions.select("lang_pred", "rejected").collect() == [
        ("rare", False),
        ("rare", False),
        ("rare", True),
    ]


def test_breaks_ties_by_language_code(spark):
    tied_df = table(spark, "lang STRING, text STRING", [("yy", "same"), ("xx", "same")])
    assert {
        row[2:5] for row in fit_language_identifier(tied_df).identify(tied_df).collect()
    } == {("xx", 0.5, False)}


def test_rejects_all_texts_when_training_set_is_empty(labelled):
    predictions = (
        fit_language_identifier(labelled.limit(0))
        .identify(labelled)
        .select("lang_pred", "score", "rejected")
    )
    assert set(predictions.collect()) == {("und", 0.0, True)}
