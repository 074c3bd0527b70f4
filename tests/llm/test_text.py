import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm.corpus import EDGE_CASE_ROWS, sorted_rows, plain_words, spaced_words
from tidewell.llm.arrays import spanning_edges, rebatch_by_key
from tidewell.llm.frames import restore_columns, stash_columns
from tidewell.llm.text import (
    PUNCTUATION_TRANSLATION,
    WHITESPACE_TRANSLATION,
    ngrams,
    pieces,
    split_words,
    word_count,
)

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "A", "É", "é", " ", "\n", "\x0b", "\x00", ",", "abcdefgh", "1", " "]
)
TEXTS = st.lists(
    st.lists(TEXT_FRAGMENTS, max_size=25).map("".join), min_size=1, max_size=5
)


@settings(deadline=None, derandomize=True)
@given(TEXTS, st.integers(1, 5))
def test_ngram_hashes_are_equal_iff_words_are_equal(texts, size):
    for translation, tokenize in (
        (WHITESPACE_TRANSLATION, spaced_words),
        (PUNCTUATION_TRANSLATION, plain_words),
    ):
        words = split_words([text.encode() for text in texts], translation)
        hashes, bounds = ngrams(words.hashes, words.bounds, size)
        expected = [
            [
                tuple(tokens[start : start + size])
                for start in range(max(len(tokens) - size + 1, bool(tokens)))
            ]
            for tokens in map(tokenize, texts)
        ]
        all_ngrams = sum(expected, [])
        assert np.diff(bounds).tolist() == list(map(len, expected))
        assert (
            len(set(all_ngrams))
            == len(set(hashes))
            == len(set(zip(all_ngrams, hashes)))
        )


def test_spark_word_count_matches_python(odd_docs):
    assert sorted_rows(odd_docs.select(word_count())) == sorted_rows(
        (len(spaced_words(row[1])),) for row in EDGE_CASE_ROWS
    )


def test_chunking_preserves_whole_texts_and_order():
    chunks = list(pieces(pa.array([b"a" * 500, None, b"b", b"c" * 90, b"d"]), size=200))
    assert (
        sum(chunks, []) == [b"a" * 500, b"", b"b", b"c" * 90, b"d"] and len(chunks) > 1
    )


def test_rebatching_keeps_each_key_in_one_batch():
    batches = [
        pa.record_batch({"k": pa.array(keys, pa.int64())})
        for keys in ([1, 1], [1, 2], [], [2], [3], [3, 4, 5])
    ]
    assert [batch["k"].to_pylist() for batch in rebatch_by_key(batches, "k")] == [
        [1, 1, 1],
        [2, 2],
        [3, 3, 4],
        [5],
    ]


def test_spanning_edges_preserve_connected_components():
    roots, nodes = spanning_edges(
        np.array([9, 7, 5, 9, 20, 30]), np.array([7, 5, 3, 3, 10, 30])
    )
    assert dict(zip(nodes, roots)) == {5: 3, 7: 3, 9: 3, 20: 10}


def test_restore_columns_overwrites_matching_names_and_preserves_others(spark):
    docs = spark.sql("SELECT 1 AS `a.b`, 2 AS Score, 3 AS work")
    result_df = restore_columns(
        stash_columns(docs, work=lit(10)), docs, score=col("work") + 1, more=lit(4)
    )
    assert result_df.first().asDict() == {"a.b": 1, "Score": 11, "work": 3, "more": 4}
