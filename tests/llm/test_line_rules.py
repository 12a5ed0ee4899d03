import random
import re

from graphtally.llm.line_rules import QualityThresholds, apply_quality_rules
from tests.helpers import assert_rows, get_physical_plan, table
from tests.llm import brute_force
from tests.llm.samples import (
    get_texts_by_id,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, source STRING"


def test_text_metrics_with_edge_case_rows(spark):
    rng = random.Random(5)
    fragments = ["a", "a", "a", "b", "#|", "\n", " \n", "\r\n", "é🙂"]
    texts = [
        " ".join(rng.choices(fragments[: rng.randint(3, 9)], k=rng.randrange(120)))
        for _ in range(150)
    ]
    unique_words = [f"w{i}" for i in range(85)]
    texts += [
        " ".join(unique_words + unique_words[:15]),
        " ".join(unique_words[:84] + unique_words[:15]),
        "a " * 8,
        "a " * 9,
    ]
    rows = make_edge_case_rows() + list(enumerate(texts, 1000))
    result = apply_quality_rules(
        with_conflicting_columns(
            table(spark, DOCUMENTS_SCHEMA, rows), "words", "lines", "kept", "host"
        )
    )
    expected = [
        (doc_id, *brute_force.compute_text_metrics(text))
        for doc_id, text in get_texts_by_id(rows).items()
    ]
    assert_rows(result.select(result.columns[:7]), expected)
    assert not re.search("Python|Arrow|Pandas|Cartesian", get_physical_plan(result))


def test_lines_are_counted_per_host_and_document(spark, either_size):
    rng = random.Random(6)
    bodies = [generate_prose(rng, 30) for _ in range(20)]
    banner = "Subscribe now, " * 12
    rows = [
        (0, f"{banner}2024\n{bodies[0]}\n\n{banner}", "big"),
        (1, f"{bodies[1]}\n  {banner.upper()}!", "big"),
        (2, f"{banner}\nlittle else", "big"),
        (3, f"{banner}\n{banner}\n{banner}\n{bodies[3]}", None),
        (4, f"{banner}\n{bodies[4]}", None),
        *(
            (doc_id, f"{banner if doc_id < 8 else ''}\n{bodies[doc_id]}", "wide")
            for doc_id in range(5, 20)
        ),
        (20, "too short", "big"),
    ]
    thresholds = QualityThresholds(
        max_repeat_percent=100, max_line_documents=2, max_line_share=0.2
    )
    result = apply_quality_rules(table(spark, DOCUMENTS_SCHEMA, rows), thresholds)
    expected = [
        (0, True, 2, f"{bodies[0]}\n"),
        (1, True, 1, bodies[1]),
        (2, False, 1, "little else"),
    ]
    expected += [(doc_id, doc_id < 20, 0, text) for doc_id, text, _ in rows[3:]]
    assert_rows(
        result.select("doc_id", "kept", "n_removed_lines", "clean_text"), expected
    )


def test_removes_same_boilerplate_line_from_large_and_small_hosts(spark):
    rng = random.Random(11)
    footer, line_at_threshold, body = (generate_prose(rng, 30) for _ in range(3))
    texts_with_footer = [footer] * 100 + [f"{body}\n{footer}"]
    rows = [(doc_id, text, "small") for doc_id, text in enumerate(texts_with_footer)]
    rows += [
        (doc_id, text, "hot")
        for doc_id, text in enumerate(
            texts_with_footer + [line_at_threshold] * 100, 200
        )
    ]
    filler_df = spark.range(1000, 31_000).selectExpr(
        "id", "translate(string(id), '0123456789', 'abcdefghij')", "'hot'"
    )
    result = apply_quality_rules(
        table(spark, DOCUMENTS_SCHEMA, rows).union(filler_df)
    ).where("doc_id < 1000")
    expected_by_text = {
        footer: (False, 1, ""),
        texts_with_footer[-1]: (True, 1, body),
        line_at_threshold: (True, 0, line_at_threshold),
    }
    expected = [(doc_id, *expected_by_text[text]) for doc_id, text, _ in rows]
    assert_rows(
        result.select("doc_id", "kept", "n_removed_lines", "clean_text"), expected
    )


def test_empty_table(spark):
    assert apply_quality_rules(table(spark, DOCUMENTS_SCHEMA, [])).collect() == []
