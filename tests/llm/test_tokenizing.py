import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from graphtally.llm.tokenizing import (
    BatchTokenizer,
    supports_per_word_encoding,
    resolve_tokenizer_path,
)
from tests.llm.samples import EDGE_CASE_TEXTS, reference_token_ids, generate_prose

EDGE_CASE_FRAGMENTS = [
    *"aAsStdm19 \n\t\r'.,<=|!éΣİß×̸́ \u0085 \x1c\x0b漢🙂",
    "  ",
    "ll",
    "'s",
    "<|endoftext|>",
]


def encode_to_lists(tokenizer: BatchTokenizer, texts, end_id=None) -> list[list[int]]:
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()), end_id)
    return [row.tolist() for row in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize(
    "cache", [{}, {"cache_slots": 7, "cache_ids": 50}], ids=["roomy", "overflowing"]
)
def test_cached_per_word_encoding_matches_full_text_encoding(name, cache):
    config_json = Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    assert supports_per_word_encoding(json.loads(config_json))
    rng = random.Random(1)
    tokenizer = BatchTokenizer(config_json, **cache)
    for _ in range(3):
        texts = EDGE_CASE_TEXTS + [
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(30)))
            for _ in range(2000)
        ]
        assert encode_to_lists(tokenizer, texts) == reference_token_ids(name, texts)
    letters_only = [
        generate_prose(rng, 50, "a A s t ll re é Σ ς ß ж Ġ w") for _ in range(100)
    ]
    assert encode_to_lists(tokenizer, letters_only) == reference_token_ids(
        name, letters_only
    )
    assert encode_to_lists(tokenizer, [None, ""], end_id=2) == [[2], [2]]


def test_unsupported_tokenizer_config_falls_back_to_full_text_encoding():
    config = json.loads(
        Path(resolve_tokenizer_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    assert not supports_per_word_encoding(config)
    text = "One, two.\nThree"
    config_json = json.dumps(config)
    assert encode_to_lists(BatchTokenizer(config_json), [text]) == [
        Tokenizer.from_str(config_json).encode(text).ids
    ]
