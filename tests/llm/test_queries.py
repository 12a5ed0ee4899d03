"""Tests for the named corpus queries, run against the sample tables."""

import zlib
from hashlib import sha256
from itertools import accumulate
from statistics import fmean

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from graphtally.llm import queries, queries_sql
from graphtally.llm.tokenizing import resolve_tokenizer_path
from tests.helpers import assert_matches_sql, assert_rows, data_dir
from tests.llm import brute_force
from tests.llm.samples import reference_token_ids


def read_column_by_id(folder: str, table_name: str, column: str) -> dict:
    rows = pq.read_table(f"{folder}/{table_name}.parquet").sort_by("doc_id")
    return dict(zip(rows["doc_id"].to_pylist(), rows[column].to_pylist()))


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def held_out(rows, num_folds: int, fold: int) -> list:
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % num_folds == fold)
        for row in rows
    )
    return [row for row in rows if row.held_out]


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def texts(folder):
    return read_column_by_id(folder, "documents", "text")


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_components, queries.nearest_embeddings]
)
def test_matches_sql(spark, folder, query):
    assert_matches_sql(
        query(spark, folder),
        folder,
        getattr(queries_sql, query.__name__.upper()),
        must_have_rows=True,
    )


def test_token_file_digests(spark, folder, texts):
    encoded = [
        [*ids, 2] for ids in reference_token_ids("word_bpe_49k.json", texts.values())
    ]
    starts = accumulate(map(len, encoded), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids)))
        for doc_id, start, ids in zip(texts, starts, encoded)
    ]
    assert_rows(queries.token_file_digests(spark, folder), expected)


def test_byte_bpe_and_packed_piece_digests(spark, folder, texts):
    encoded = dict(zip(texts, reference_token_ids("byte_bpe_50k.json", texts.values())))
    expected = [
        (
            doc_id,
            len(ids),
            sha256(pack_token_ids(ids)).hexdigest(),
            sha256(texts[doc_id].encode()).hexdigest(),
        )
        for doc_id, ids in encoded.items()
    ]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    offsets = (
        tokenizer.encode(text, add_special_tokens=False).offsets
        for text in texts.values()
    )
    expected = [
        (*row, sha256(pack_token_ids(spans)).hexdigest())
        for row, spans in zip(expected, offsets)
    ]
    assert_rows(queries.byte_bpe_digests(spark, folder), expected)

    chunks = queries.packed_piece_digests(spark, folder).collect()
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            pack_token_ids([*encoded[chunk.doc_id], 0][chunk.start :][: chunk.length])
        )
    total_tokens = sum(len(ids) + 1 for ids in encoded.values())
    assert (
        sum(chunk.length for chunk in chunks)
        == total_tokens
        > 0.99 * 1024 * len({chunk.sequence_id for chunk in chunks})
    )


def test_quality_rule_verdicts(spark, folder, texts):
    rows = queries.quality_rule_verdicts(spark, folder).collect()
    assert {row.doc_id: row[1:7] for row in rows} == {
        doc_id: brute_force.compute_text_metrics(texts[doc_id]) for doc_id in texts
    }
    assert fmean(row.kept for row in rows if not row.base_failed) > 0.99


def test_repeat_removal_digests(spark, folder, texts):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, (
            size,
            spans,
            deduplicated,
        ) in brute_force.remove_repeated_substrings(texts, 100).items()
    ]
    assert_rows(queries.repeat_removal_digests(spark, folder), expected)


def test_held_out_language_accuracy(spark, folder):
    true_langs = read_column_by_id(folder, "documents", "lang")
    rows = queries.language_predictions(spark, folder).collect()
    assert len(rows) == len(true_langs)
    assert (
        fmean(row.lang_pred == true_langs[row.doc_id] for row in held_out(rows, 4, 2))
        > 0.97
    )
    assert fmean(row.rejected for row in held_out(rows, 4, 2)) < 0.01


@pytest.mark.parametrize(
    "query, label, rare",
    [
        (queries.toxicity_predictions, "toxic", 1),
        (queries.quality_predictions, "quality", 0),
    ],
)
def test_held_out_minority_class_recall_and_precision(spark, query, label, rare):
    true_labels = read_column_by_id(data_dir("sf0.1"), "labels", label)
    eval_rows = [
        row
        for row in held_out(query(spark, data_dir("sf0.1")).collect(), 5, 0)
        if row.doc_id in true_labels
    ]
    assert (
        fmean(
            row.predicted == rare
            for row in eval_rows
            if true_labels[row.doc_id] == rare
        )
        > 0.85
    )
    assert (
        fmean(
            true_labels[row.doc_id] == rare
            for row in eval_rows
            if row.predicted == rare
        )
        > 0.95
    )
