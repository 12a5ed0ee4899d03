import random
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.helpers import make_arrow_table, table
from tests.llm.samples import (
    reference_token_ids,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
CLEAN_DOC_IDS = range(1000, 1180)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Return a table directory and its texts: clean documents plus one case per stage. The toxic word is made up."""
    rng = random.Random(10)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = {doc_id: generate_prose(rng, 300) for doc_id in CLEAN_DOC_IDS}
    texts |= {
        doc_id: f"{generate_prose(rng, 150)} {'snarfle ' * 4}"
        for doc_id in range(2000, 2020)
    }
    texts |= {
        3000: "Совсем другой язык " * 20,
        3001: None,
        3002: texts[1000],
        3003: texts[1001].upper() + " kalo",
    }
    texts[3004] = f"kalo mine.{texts[1002][:700]}.suta rivo"
    rows = [
        (doc_id, text, None if doc_id == 3000 else "aa", "web", len(text or ""))
        for doc_id, text in texts.items()
    ]
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, rows), corpus_dir / "documents.parquet"
    )
    labels = [(doc_id, 1, int(doc_id >= 2000)) for doc_id in texts if doc_id < 3000]
    pq.write_table(
        make_arrow_table("doc_id BIGINT, quality INT, toxic INT", labels),
        corpus_dir / "labels.parquet",
    )
    return str(corpus_dir), texts


def test_removes_bad_content_and_preserves_clean_documents(spark, corpus):
    corpus_dir, texts = corpus
    expected = {doc_id: texts[doc_id] for doc_id in CLEAN_DOC_IDS} | {
        3004: "kalo mine..suta rivo"
    }
    tokens_by_doc = defaultdict(list)
    for chunk in corpus_pipeline.run(spark, corpus_dir).orderBy("start").collect():
        tokens_by_doc[chunk.doc_id] += np.frombuffer(chunk.packed_ids, "<u4").tolist()
    encoded = reference_token_ids("byte_bpe_50k.json", expected.values())
    assert tokens_by_doc == {
        doc_id: [*ids, 0] for doc_id, ids in zip(expected, encoded)
    }


@pytest.mark.parametrize(
    "name, stage", corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_every_stage_handles_edge_case_rows_and_empty_tables(
    spark, corpus, name, stage
):
    rows = make_edge_case_rows(long_words=30_000)
    null_text_id = -30
    long_text_id = 2**63 - 1
    docs = table(spark, DOCUMENTS_SCHEMA, rows)
    result = stage(
        spark,
        with_conflicting_columns(
            docs, "score", "rejected", "component_id", "kept", "start"
        ),
        corpus[0],
    )
    output_ids = [row.doc_id for row in result.collect()]
    assert name == "packing" or result.dtypes == docs.dtypes
    assert long_text_id in output_ids and (null_text_id in output_ids) == (
        name != "language_id"
    )
    assert name == "language_id" or output_ids.count(7) == (
        2 if name == "toxicity" else 1
    )
    assert stage(spark, docs.limit(0), corpus[0]).collect() == []
