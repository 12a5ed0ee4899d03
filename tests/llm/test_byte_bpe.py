import base64
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from pyspark.errors import PythonException
from tokenizers import Tokenizer, pre_tokenizers

from graphtally.llm.byte_bpe import (
    build_byte_to_unicode_map,
    decode_ids,
    encode_and_decode,
    encode_texts,
    read_vocabulary,
)
from graphtally.llm.tokenizing import BYTE_PATTERN, resolve_tokenizer_path
from tests.helpers import table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)


def ranks_path(name: str = "byte_bpe_50k") -> str:
    return resolve_tokenizer_path(f"{name}.tiktoken")


def load_tiktoken_encoding(path: str) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=BYTE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_byte_to_unicode_map_matches_byte_level_alphabet():
    assert sorted(map(chr, build_byte_to_unicode_map().values())) == sorted(
        pre_tokenizers.ByteLevel.alphabet()
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k", "byte_bpe_multi_50k"])
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    rows = make_edge_case_rows()
    encoder = load_tiktoken_encoding(ranks_path(name))
    docs = with_conflicting_columns(documents(spark, rows), "packed_ids", "DECODED")
    result = encode_and_decode(docs, ranks_path(name)).collect()
    assert len(result) == len(rows)
    for row in result:
        assert np.frombuffer(row.packed_ids, "<u4").tolist() == encoder.encode_ordinary(
            row.text or ""
        )
        assert row.decoded == (row.text or "").encode()
        assert row["count"] == "clash"


def test_offsets_match_reference_tokenizer_and_id_arrays_round_trip(spark):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    encoded_df = encode_texts(
        documents(spark, enumerate(EDGE_CASE_TEXTS)), ranks_path()
    )
    for row in decode_ids(encoded_df, ranks_path()).collect():
        expected = tokenizer.encode(row.text or "", add_special_tokens=False)
        assert (row.ids, list(zip(row.starts, row.ends))) == (
            expected.ids,
            expected.offsets,
        )
        assert row.decoded_text == (row.text or "")


def test_decode_preserves_bytes_of_character_split_across_rows(spark):
    ids = load_tiktoken_encoding(ranks_path()).encode_ordinary("a🙃")
    split_ids_df = table(
        spark,
        "part INT, ids ARRAY<INT>",
        [(0, ids[:2]), (1, ids[2:]), (2, None), (3, [])],
    )
    rows = decode_ids(split_ids_df, ranks_path()).orderBy("part").collect()
    assert b"".join(row.decoded for row in rows).decode() == "a🙃"
    assert rows[0].decoded_text == "a�"
    assert [row.decoded_text for row in rows[2:]] == ["", ""]


@pytest.mark.parametrize("bad", [50256, -1, None])
def test_rejects_unknown_token_ids(spark, bad):
    with pytest.raises(PythonException, match="not in the vocabulary"):
        decode_ids(
            table(spark, "ids ARRAY<INT>", [([5, bad],)]), ranks_path()
        ).collect()


def test_rejects_vocabulary_with_missing_bytes(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="no token for byte 0"):
        read_vocabulary(str(tmp_path / "ranks"))


def test_empty_table(spark):
    assert encode_and_decode(documents(spark, []), ranks_path()).collect() == []
