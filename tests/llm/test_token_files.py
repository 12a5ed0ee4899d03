import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from graphtally.llm import simple8b
from graphtally.llm.token_files import Shard, read_token_files, write_token_files
from graphtally.llm.tokenizing import resolve_tokenizer_path
from tests import helpers
from tests.llm.samples import (
    get_texts_by_id,
    documents,
    reference_token_ids,
    make_edge_case_rows,
    with_conflicting_columns,
)

RUNS_STRATEGY = st.lists(
    st.tuples(st.integers(0, 64), st.integers(1, 300), st.integers(0, 2**64 - 1)),
    max_size=8,
)


def greedy_pack_words(values: list[int]) -> list[int]:
    words = []
    while values:
        if values[0] >> 60:
            words += [values[0] >> 60, 15 << 60 | values[0] % 2**60]
            values = values[1:]
            continue
        for selector, (count, width) in enumerate(
            zip(simple8b.SELECTOR_COUNTS, simple8b.SELECTOR_BIT_WIDTHS)
        ):
            if count <= len(values) and max(values[:count]) < 1 << width:
                words.append(
                    selector << 60
                    | sum(
                        value << slot * width
                        for slot, value in enumerate(values[:count])
                    )
                )
                values = values[count:]
                break
    return words


@settings(deadline=None, max_examples=150, database=None)
@given(RUNS_STRATEGY, st.sampled_from([1, 7, 256, 1024]))
def test_simple8b_matches_greedy_encoding_and_blocks_decode_independently(
    runs, block_size
):
    values = [
        seed * (i + 1) % 2**bits for bits, count, seed in runs for i in range(count)
    ]
    words, offsets = simple8b.encode(np.array(values, np.uint64), block_size)
    assert simple8b.decode(words).tolist() == values
    for block_index, block_start in enumerate(range(0, len(values), block_size)):
        assert words[
            offsets[block_index] : offsets[block_index + 1]
        ].tolist() == greedy_pack_words(values[block_start : block_start + block_size])
    start, end = len(values) // 3, len(values) // 2
    assert (
        simple8b.decode_range(words, offsets, start, end, block_size).tolist()
        == values[start:end]
    )


def test_token_files_contain_all_documents_in_order(spark, tmp_path):
    rows = make_edge_case_rows()
    output_dir = tmp_path / "token files [1]"
    docs = with_conflicting_columns(documents(spark, rows), "start", "part", "n_tokens")
    with helpers.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        write_token_files(
            docs,
            str(output_dir),
            resolve_tokenizer_path("word_bpe_49k.json"),
            end_id=2,
            shard_tokens=1,
        )
    shards = [
        Shard.parse(path.read_bytes()) for path in sorted(output_dir.glob("*.s8b"))
    ]
    texts = get_texts_by_id(rows)
    assert len(shards) > 4
    assert np.concatenate([shard.doc_ids for shard in shards]).tolist() == list(texts)

    # Simulate a partial file left by a task attempt on a lost executor.
    (output_dir / "tokens-0000000-000000-lost.s8b").write_bytes(b"torn")
    result = read_token_files(spark, str(output_dir)).orderBy("doc_id").collect()
    start = 0
    for row, doc_id, ids in zip(
        result,
        texts,
        reference_token_ids("word_bpe_49k.json", texts.values()),
        strict=True,
    ):
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids) + 1)
        assert np.frombuffer(row.packed_ids, "<u4").tolist() == [*ids, 2]
        start += row.n_tokens


def test_empty_table_and_existing_output(spark, tmp_path):
    args = (
        documents(spark, []),
        str(tmp_path),
        resolve_tokenizer_path("word_bpe_49k.json"),
        2,
    )
    write_token_files(*args)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(*args)


def test_rejects_corrupted_shards():
    content = Shard.pack(
        np.array([5]), np.array([3000]), np.arange(3000, dtype=np.uint32)
    ).to_bytes()
    assert Shard.parse(content).tokens(1020, 1030).tolist() == list(range(1020, 1030))
    for corrupted in (content[:-8], content[:40], b"x" + content[1:], b""):
        with pytest.raises(ValueError):
            Shard.parse(corrupted)
