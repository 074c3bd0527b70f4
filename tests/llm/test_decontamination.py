import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sorted_rows,
    plain_words,
    random_text,
    table,
)
from tidewell.llm.decontamination import DecontaminationConfig, find_leaks, remove_leaks
from tidewell.llm.suffix_automaton import SuffixAutomaton

BENCHMARK_SCHEMA = "item_id long, text string"
SYMBOLS = st.lists(st.integers(0, 2), max_size=14)


def runs(sequence, size):
    return {
        tuple(sequence[start : start + size])
        for start in range(len(sequence) - size + 1)
    }


def brute_force_leaks(text, items, min_words=10, min_coverage=1.0):
    words = plain_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, plain_words(item_text))
        for item_id, item_text in items
        if plain_words(item_text)
    ):
        size = min(min_words, math.ceil(min_coverage * len(item_words)))
        ngrams = runs(item_words, size)
        for start in (
            start
            for start in range(len(words))
            if tuple(words[start : start + size]) in ngrams
        ):
            matched_positions.update(range(start, start + size))
            matched_item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_item_ids - {None})),
    )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(st.tuples(SYMBOLS, st.integers(1, 5)), min_size=1, max_size=4), SYMBOLS)
def test_automaton_finds_all_ngrams_and_longest_match(items, text):
    automaton = SuffixAutomaton.of(*zip(*items))
    matches = {
        (end, match_length, item_index)
        for end, match_length, state, size in automaton.scan(text)
        for item_index in automaton.windows[state][size]
    }

    def get_longest_match_length(end):
        suffixes = (tuple(text[start:end]) for start in range(end + 1))
        return max(
            len(suffix)
            for suffix in suffixes
            if any(suffix in runs(sequence, len(suffix)) for sequence, _ in items)
        )

    assert matches == {
        (end, get_longest_match_length(end), item_index)
        for item_index, (sequence, size) in enumerate(items)
        for end in range(size, len(text) + 1)
        if tuple(text[end - size : end]) in runs(sequence, size)
    }


@pytest.mark.parametrize(
    "limits",
    [
        DecontaminationConfig(),
        DecontaminationConfig(6, 0.5),
        DecontaminationConfig(part_bytes=300),
    ],
)
def test_find_leaks_matches_brute_force(spark, limits):
    items = [(i, random_text(i, 4 + 2 * i, vocabulary=3)) for i in range(13)]
    items += [
        (20, "Élan!"),
        (21, None),
        (22, "..."),
        (None, "no id here"),
        (1, "same id again"),
        (23, items[12][1]),
    ]
    texts = [random_text(-i, 300, vocabulary=3) for i in range(1, 30)]
    texts += [
        items[12][1].upper().replace(" ", ",\n"),
        "élan, Élan_no-id-HERE",
        "same id",
        "again",
        "same id again",
    ]
    leaks = (
        find_leaks(
            documents(spark, texts), table(spark, items, BENCHMARK_SCHEMA), limits
        )
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        brute_force_leaks(text, items, limits.min_words, limits.min_coverage)
        for text in texts
    ]
    assert [(row.n_words, row.n_hit, row.item_ids) for row in leaks] == expected
    assert leaks[29].longest_match == 28


def test_removes_leaked_spans_and_drops_mostly_contaminated_documents(spark):
    item = random_text("item", 15)
    prefix = f"Été {random_text(1, 20)}"
    suffix = random_text(2, 20)
    nine_words = " ".join(item.split()[:9])
    texts = [
        f"{prefix}\n{item}.\n{suffix} ({item})",
        f"{prefix} {nine_words}",
        f"so {item}",
        f"{prefix} red {item} fox",
    ]
    cleaned = remove_leaks(
        documents(spark, texts),
        table(spark, [(1, item), (2, "red fox")], BENCHMARK_SCHEMA),
    )
    assert sorted_rows(cleaned) == [
        (0, f"{prefix}\n.\n{suffix} ()", "web"),
        (1, texts[1], "web"),
    ]


def test_handles_edge_case_rows(spark, odd_docs):
    items = [(1, EDGE_CASE_ROWS[5][1][-200:]), (2, random_text("repeated", 12))]
    leaks = find_leaks(odd_docs, table(spark, items, BENCHMARK_SCHEMA))[
        "doc_id", "n_words", "n_hit", "item_ids", "found"
    ]
    assert sorted_rows(leaks) == sorted_rows(
        (row[0], *brute_force_leaks(row[1], items), "mine") for row in EDGE_CASE_ROWS
    )


def test_handles_empty_input_and_empty_benchmark(spark, odd_docs, no_docs):
    assert sorted_rows(
        remove_leaks(odd_docs, table(spark, [], BENCHMARK_SCHEMA))
    ) == sorted_rows(odd_docs)
    assert remove_leaks(
        no_docs, table(spark, [(1, "word")], BENCHMARK_SCHEMA)
    ).isEmpty()
