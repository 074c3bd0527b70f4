from collections import Counter

import pytest

from tests.llm.corpus import documents, sorted_rows
from tidewell.llm.sharding import (
    assign_shards,
    build_lookup_table,
    shard_names,
    write_shards,
)


def test_lookup_table_is_balanced_and_independent_of_shard_order():
    lookup_table = build_lookup_table(shard_names(10), 1009)
    assert set(Counter(lookup_table).values()) == {100, 101}
    assert build_lookup_table(shard_names(10)[::-1] * 2, 1009) == lookup_table


def test_adding_a_shard_moves_few_slots_between_existing_shards():
    before = build_lookup_table(shard_names(50))
    after = build_lookup_table(shard_names(51))
    moved = [
        new for old, new in zip(before, after) if old != new and new != "shard-00050"
    ]
    assert len(moved) < 0.01 * len(before)


@pytest.mark.parametrize(
    "count, slots", [(0, 7), (8, 7), (2, 9), (1, 1), (2, 2**31 - 1)]
)
def test_rejects_invalid_shard_or_slot_counts(count, slots):
    with pytest.raises(ValueError):
        build_lookup_table(shard_names(count), slots)


def test_duplicate_texts_are_evenly_distributed_and_written_by_shard(spark, tmp_path):
    docs = documents(spark, ["the same"] * 4000)
    shards = shard_names(4)
    assigned_rows = assign_shards(docs, shards, 401).collect()
    lookup_table = build_lookup_table(shards, 401)
    assert all(row.shard == lookup_table[row.slot] for row in assigned_rows)
    assert all(
        900 < size < 1100
        for size in Counter(row.shard for row in assigned_rows).values()
    )
    write_shards(docs, str(tmp_path / "shards"), shards, 401, rows_per_file=500)
    assert sorted_rows(spark.read.parquet(str(tmp_path / "shards"))) == sorted_rows(
        assigned_rows
    )


def test_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assigned_df = assign_shards(odd_docs, shard_names(3), 307)
    assert sorted_rows(assigned_df.drop("slot", "shard")) == sorted_rows(
        odd_docs.drop("slot", "shard")
    )
    assert {row.shard for row in assigned_df.collect()} <= set(shard_names(3))
    assert (
        assigned_df.filter(f"doc_id = {2**62}").select("slot").distinct().count() == 1
    )
    assert assign_shards(no_docs, ["only"], 2).isEmpty()
