import os
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, documents, sorted_rows, random_text
from tidewell.llm import tokenizing
from tidewell.llm.queries import tokenizer_file
from tidewell.llm.token_files import (
    Sequences,
    read_digests,
    stored_order,
    write_token_files,
)

TEXT_FRAGMENTS = [
    *"a Z.,'\n\t\r1é×ß \u0085 　語\U0001f30a\x00\x1c",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file())


@pytest.fixture(scope="module")
def widths(tokenizer):
    return tokenizing.token_widths(tokenizer)


def expected_token_ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def digest(ids):
    return len(ids), zlib.crc32(np.array(ids, "<u4"))


@settings(max_examples=500, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_piecewise_encoding_matches_whole_text_encoding(tokenizer, widths, texts):
    ids, bounds = tokenizing.encode(
        [text.encode() for text in texts], tokenizer, widths, {}
    )
    assert [[*token_ids.tolist(), 2] for token_ids in np.split(ids, bounds[1:-1])] == [
        expected_token_ids(tokenizer, text) for text in texts
    ]


def test_encoding_cache_stays_bounded_and_correct(tokenizer, widths, monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMO_PIECES", 50)
    cache = {}
    for text in (random_text(seed, 20 * seed, 200) for seed in range(6)):
        assert [
            *tokenizing.encode([text.encode()], tokenizer, widths, cache)[0],
            2,
        ] == expected_token_ids(tokenizer, text)
    assert len(cache["pieces"]) == len(cache["ids"]) == 50


@pytest.mark.parametrize(
    "name, cut", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)]
)
def test_round_trip_over_many_shards_with_random_access(
    spark, tmp_path, many_partitions, name, cut
):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    output_path = str(tmp_path / "my tokens")
    tokenizer = Tokenizer.from_file(tokenizer_path)
    texts = [random_text(seed, seed * 7 % 400) for seed in range(200)]
    write_token_files(
        documents(spark, texts).repartition(5),
        output_path,
        tokenizer_path,
        end_id=2,
        sequence_length=16,
    )
    expected = [expected_token_ids(tokenizer, text) for text in texts]
    starts = list(accumulate(map(len, expected), initial=0))[:-1]
    assert (tokenizing.token_widths(tokenizer) is not None) == cut
    digests = [
        (doc_id, starts[doc_id], *digest(ids)) for doc_id, ids in enumerate(expected)
    ]
    assert sorted(read_digests(spark, output_path).collect()) == digests

    sequences = Sequences(output_path)
    allocated_before = pa.total_allocated_bytes()
    rows = [sequences[i] for i in reversed(range(len(sequences)))][::-1]
    assert pa.total_allocated_bytes() <= allocated_before
    combined = pa.concat_batches(rows)
    assert combined["input_ids"].type == pa.list_(pa.uint16(), 16)
    attention_mask = combined["attention_mask"].flatten()
    assert combined["input_ids"].flatten().filter(attention_mask).to_pylist() == sum(
        expected, []
    )
    assert (
        np.flatnonzero(
            combined["document_start"].flatten().filter(attention_mask)
        ).tolist()
        == starts
    )
    assert attention_mask.false_count < 16 * len(list(tmp_path.glob("*/*.arrow"))) > 16


def test_preserves_stored_order_and_ignores_orphan_files(
    spark, tmp_path, many_partitions
):
    docs = documents(spark, [random_text(seed, seed) for seed in range(90)])
    output_path = tmp_path / "tokens"
    docs.orderBy(docs.doc_id.desc()).write.parquet(str(tmp_path / "sorted"))
    write_token_files(
        spark.read.parquet(str(tmp_path / "sorted")),
        output_path,
        tokenizer_file(),
        2,
        order=stored_order(),
    )
    # Simulate a partial file left behind by a failed task.
    (output_path / "shard-000000-lost.arrow").write_bytes(b"ARROW1")
    assert [
        row.doc_id
        for row in read_digests(spark, output_path).orderBy("start").collect()
    ] == list(range(90))[::-1]
    with pytest.raises(FileExistsError):
        write_token_files(docs, output_path, tokenizer_file(), 2)


def test_edge_case_rows(spark, odd_docs, tokenizer, tmp_path):
    write_token_files(
        odd_docs, f"file://{tmp_path}", tokenizer_file(), 2, sequence_length=64
    )
    actual = read_digests(spark, tmp_path).orderBy("start").collect()
    assert [row.doc_id for row in actual] == [
        None,
        None,
        -8,
        -8,
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        2**62,
        2**62,
    ]
    expected = [
        (doc_id, *digest(expected_token_ids(tokenizer, text)))
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert sorted_rows(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in actual
    ) == sorted_rows(expected)


def test_empty_input(spark, no_docs, tmp_path):
    write_token_files(no_docs, tmp_path, tokenizer_file(), 2)
    assert read_digests(spark, tmp_path).isEmpty() and len(Sequences(tmp_path)) == 0
