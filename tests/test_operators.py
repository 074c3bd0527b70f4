"""Test that skew-safe join, window and graph operators match their standard equivalents."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    first,
    last,
    lit,
    repeat,
    sequence,
    spark_partition_id,
    struct,
)

from tests.comparing import assert_same_rows, group_members_by_label
from tidewell.operators import ordered
from tidewell.operators.components import connected_components
from tidewell.operators.dedupe import first_per_key, last_per_key
from tidewell.operators.joins import balanced_join, sized
from tidewell.operators.keys import materialize_batch, get_stored_keys


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with one hot key on half of the rows, some null keys and long runs of null values."""
    return spark.range(600).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 40 END AS key",
        "if(id % 300 < 40 AND id % 3 > 0, double(id * 37 % 11), null) AS value",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_balanced_join_matches_standard_join(spark, skewed, nothing_is_small, how):
    right_df = spark.range(40).selectExpr("int(id % 20) AS key", "id AS extra")
    assert_same_rows(
        balanced_join(skewed, right_df, ["key"], how, row_id=["id"]),
        skewed.join(right_df, "key", how),
    )


def test_join_balances_partitions_when_key_is_hot_on_both_sides(
    skewed, nothing_is_small
):
    right_df = skewed.selectExpr("key", "id AS other")
    joined = balanced_join(skewed, right_df, ["key"], row_id=["id"], table_id=["other"])
    assert_same_rows(joined, skewed.join(right_df, "key"))
    sizes = [
        size
        for _, size in joined.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    assert max(sizes) < sum(sizes) / 4


def test_size_check_counts_bytes_not_rows(spark, configure):
    configure({"spark.tidewell.broadcastBytes": 10_000})
    assert sized(spark.range(1000)).small
    assert not sized(spark.range(2).select(repeat(lit("x"), 6000))).small
    assert not sized(
        spark.range(2).select(struct(sequence(lit(1), lit(1000))).alias("nested"))
    ).small


def test_large_table_is_not_broadcast_when_size_is_underestimated(
    spark, configure, capsys
):
    configure({"spark.tidewell.broadcastBytes": 10_000})
    underestimated_df = spark.range(1).selectExpr("explode(sequence(1L, 5000L)) AS id")
    balanced_join(
        spark.range(10), underestimated_df, ["id"], "left", row_id=["id"]
    ).explain()
    assert "Broadcast" not in capsys.readouterr().out


@pytest.mark.parametrize("broadcast_bytes", [10_000, 500])
def test_stored_key_scan_returns_only_candidate_matches_for_batch(
    spark, configure, broadcast_bytes
):
    configure({"spark.tidewell.broadcastBytes": broadcast_bytes})
    df = spark.range(2000).selectExpr(
        "id", "TIMESTAMP_NTZ '2020-01-01' + make_dt_interval(0, 0, id) AS timestamp"
    )
    batch = materialize_batch(df.filter("id >= 1000 OR id IN (3, 700)"))
    stored_keys = get_stored_keys(df.filter("id < 1000"), batch, ["id", "timestamp"])
    assert sorted(row.id for row in stored_keys.collect()) == [3, 700]


def test_deduplication_keeps_first_or_last_row_unchanged(spark):
    nan = float("nan")
    rows = [
        (2, 0.0, 7.0),
        (1, -0.0, None),
        (3, nan, 1.0),
        (4, nan, 2.0),
        (5, None, 3.0),
        (6, None, None),
    ]
    df = spark.createDataFrame(rows, "row_no long, key double, value double")
    first_rows = (
        first_per_key(df, ["key"], count_as="copies").orderBy("row_no").collect()
    )
    assert (
        repr([tuple(row) for row in first_rows])
        == "[(1, -0.0, None, 2), (3, nan, 1.0, 2), (5, None, 3.0, 2)]"
    )
    assert {row.row_no: row.value for row in last_per_key(df, ["key"]).collect()} == {
        2: 7.0,
        4: 2.0,
        6: None,
    }


def test_serial_ids_have_no_gaps_across_chunks(spark, many_partitions):
    df = spark.range(500).selectExpr("id * id * if(id % 2 = 0, 1, -1) AS order")
    numbered = ordered.with_serial_ids(df, "serial", ["order"], after=10).orderBy(
        "order"
    )
    assert [row.serial for row in numbered.collect()] == list(range(11, 511))


def test_chunked_windows_match_standard_windows(skewed, many_partitions):
    df = skewed.dropna(subset="key")
    value = col("value")
    chunked = ordered.partition_into_chunks(df, ["key"], ["id"])
    assert (
        chunked.filter("key = 0").select(ordered.CHUNK_COLUMN).distinct().count() >= 4
    )
    window = Window.partitionBy("key").orderBy("id")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    expected_columns = {
        "before": last(value, True).over(preceding),
        "after": first(value, True).over(following),
    }
    assert_same_rows(
        ordered.with_adjacent_values(
            chunked, ["key"], ["id"], value, "before", "after"
        ).select("id", "before", "after"),
        df.withColumns(expected_columns).select("id", "before", "after"),
    )
    assert_same_rows(
        ordered.with_running_total(
            chunked, ["key"], ["id"], col("id"), "before"
        ).select("id", "before"),
        df.select("id", (F.sum("id").over(window) - col("id")).alias("before")),
    )

    def with_moving_sum(input_df, keys):
        return input_df.withColumn(
            "sum",
            F.sum("id").over(
                Window.partitionBy(*keys).orderBy("id").rowsBetween(-3, 3)
            ),
        )

    assert_same_rows(
        ordered.apply_bounded_window(chunked, ["key"], ["id"], 3, with_moving_sum),
        with_moving_sum(df, ["key"]),
    )


def test_exact_median(skewed, many_partitions):
    df = skewed.dropna(subset="key").withColumn("value", expr("double(id * id % 53)"))
    groups = df.groupBy("key").agg(collect_list("value")).collect()
    result = {
        row.key: (row["count"], row.median)
        for row in ordered.exact_median(df, ["key"], "value").collect()
    }
    assert result == {
        key: (len(values), statistics.median(values)) for key, values in groups
    }


def test_connected_components_of_chain_and_star_with_random_node_ids(
    spark, many_partitions
):
    nodes = random.Random(0).sample(range(-(2**61), 2**61), 400)
    chain = nodes[:200]
    star = nodes[200:398]
    pair = nodes[398:]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star),
        tuple(pair),
        tuple(reversed(pair)),
    ]
    labels = connected_components(
        spark.createDataFrame(edges, "a long, b long"), edges_at_once=25
    )
    assert group_members_by_label(labels, "component", "node") == {
        frozenset(chain),
        frozenset(star),
        frozenset(pair),
    }


@pytest.mark.parametrize("partitions", [1, 7, 300])
def test_unique_id_range_scales_with_row_count_not_partition_count(spark, partitions):
    numbered = ordered.with_unique_ids(
        spark.range(0, 30_000, 1, partitions), "number", after=50
    )
    min_id, max_id, distinct_count = numbered.selectExpr(
        "min(number)", "max(number)", "count(DISTINCT number)"
    ).first()
    assert (min_id, distinct_count) == (51, 30_000) and max_id < 30 * 30_000
