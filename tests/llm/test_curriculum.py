import math
import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sorted_rows,
    random_text,
    spaced_words,
    table,
)
from tidewell.llm.curriculum import (
    assign_schedules_round_robin,
    build_training_mix,
    plan_mix,
)

SCHEDULES_SCHEMA = "source string, schedule array<double>"


def corpus(spark, **counts):
    sources = [source for source, count in counts.items() for _ in range(count)]
    return table(
        spark,
        [
            (doc_id, random_text(doc_id, 10), source)
            for doc_id, source in enumerate(sources)
        ],
    )


def redistribute_budget(sizes, weights, budget, max_epochs):
    targets, remaining_budget = {}, budget * sum(sizes.values())
    while True:
        uncapped_sources = [source for source in sizes if source not in targets]
        allocations = {
            source: remaining_budget
            * weights[source]
            / sum(map(weights.get, uncapped_sources))
            for source in uncapped_sources
        }
        capped_targets = {
            source: max_epochs * sizes[source]
            for source in uncapped_sources
            if allocations[source] > max_epochs * sizes[source]
        }
        if not capped_targets:
            return targets | allocations
        targets, remaining_budget = targets | capped_targets, remaining_budget - sum(
            capped_targets.values()
        )


@pytest.mark.parametrize("budget", [0.4, 1.5, 3.0])
def test_redistributes_budget_and_meets_source_targets(spark, budget):
    rng = random.Random(0)
    sources = ["B", "a", "b", "z", "é", "￮", "\U0001f30a", None]
    rows = [
        (
            n,
            random_text(n, rng.randrange(60)),
            rng.choices(sources, [1, 9, 2, 1, 1, 3, 1, 1])[0],
        )
        for n in range(600)
    ]
    docs, sizes = table(spark, rows), Counter()
    for _, text, source in rows:
        sizes[source] += len(text.split())
    targets = redistribute_budget(sizes, dict(zip(sources, [5, 2, 1] * 3)), budget, 2)

    plan = plan_mix(
        docs, assign_schedules_round_robin(docs, [[7, 3], [2], [0, 2, 0]]), budget
    ).collect()
    sampled_words = Counter()
    for row in plan:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken == row.size * len(row.positions) <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert len(plan) == len(rows) and all(
        abs(sampled_words[source] - targets[source]) <= 30 for source in sources
    )


def test_positions_follow_inverse_cdf_of_schedule(spark):
    schedules = [("flat", [1.0]), ("rising", [0.0, 2.0]), ("late", [0.0, 0.0, 4.0])]
    plan = plan_mix(
        corpus(spark, flat=4, rising=4, late=4),
        table(spark, schedules, SCHEDULES_SCHEMA),
    ).collect()
    quantiles = [1 / 8, 3 / 8, 5 / 8, 7 / 8]
    for source, inverse_cdf in (
        ("flat", float),
        ("rising", math.sqrt),
        ("late", lambda q: (1 + q**0.5) / 2),
    ):
        positions = sorted(row.positions[0] for row in plan if row.source == source)
        assert positions == pytest.approx(list(map(inverse_cdf, quantiles)))


def test_mix_follows_curriculum_regardless_of_partitioning(spark, configure):
    docs = corpus(spark, a=200, b=200)
    schedules = table(spark, [("a", [2.0, 0.0]), ("b", [0.0, 2.0])], SCHEDULES_SCHEMA)
    mixed = build_training_mix(docs, schedules, budget=2).collect()
    b_counts_by_quarter = [
        sum(row.source == "b" for row in mixed[start : start + 200])
        for start in range(0, 800, 200)
    ]
    assert b_counts_by_quarter == pytest.approx([25, 75, 125, 175], abs=1)
    assert [row.epoch for row in mixed if row.source == "a"] == [0] * 200 + [1] * 200
    configure({"spark.sql.shuffle.partitions": 3})
    assert (
        build_training_mix(docs.repartition(5), schedules, budget=2).collect() == mixed
    )
    assert build_training_mix(docs, schedules, budget=2, seed=1).collect() != mixed


def test_excludes_sources_without_positive_weight(spark):
    schedules = [
        ("a", [1.0]),
        ("a", None),
        ("b", [0.0, -1.0, None, math.nan]),
        ("c", []),
        ("absent", [9.0]),
    ]
    plan = plan_mix(
        corpus(spark, a=3, b=1, c=1, d=1), table(spark, schedules, SCHEDULES_SCHEMA)
    )
    assert dict(plan.groupBy("source").sum("taken").collect()) == {
        "a": 60,
        "b": 0,
        "c": 0,
        "d": 0,
    }


def test_handles_edge_case_rows(odd_docs):
    schedules = assign_schedules_round_robin(odd_docs, [[1]])
    plan = plan_mix(odd_docs, schedules, budget=2).select("doc_id", "taken", "chunk")
    assert sorted_rows(plan) == sorted_rows(
        (row[0], 2 * len(spaced_words(row[1])), "mine") for row in EDGE_CASE_ROWS
    )
    mixed = build_training_mix(odd_docs, schedules, budget=2).select(
        "doc_id", "text", "source", "size"
    )
    assert sorted_rows(mixed) == sorted_rows(
        (*row, "mine") for row in 2 * EDGE_CASE_ROWS if spaced_words(row[1])
    )


def test_handles_empty_input_and_blank_text(spark, no_docs):
    assert build_training_mix(
        no_docs, assign_schedules_round_robin(no_docs, [[1]])
    ).isEmpty()
    blank_docs = table(spark, [(1, " ", "a")])
    assert plan_mix(
        blank_docs, assign_schedules_round_robin(blank_docs, [[1]])
    ).first()[3:] == (0, 0, 0.0, 0, [])
