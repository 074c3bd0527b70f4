"""Test physical plan properties that matter at scale, and the ordering of sorted results."""

import re

import pytest

from tidewell.operators.keys import materialize_batch, get_stored_keys
from tidewell.plans import (
    aquifers,
    drifters,
    grids,
    normalization,
    repairs,
    search,
    standard,
)
from tidewell.sources.inputs import read_signals


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(job, mode="formatted"):
        result = job(spark, small_dir)
        result.collect()
        result.explain(mode)
        return capsys.readouterr().out

    return explain


def test_region_and_period_filters_are_pushed_down(plan_of):
    pushed_filters = re.search(
        r"PushedFilters: .*", plan_of(standard.region_period_job)
    )[0]
    for column in ("timestamp", "latitude", "longitude"):
        assert (
            f"GreaterThanOrEqual({column}" in pushed_filters
            and f"LessThanOrEqual({column}" in pushed_filters
        )


def test_stored_key_scan_is_limited_to_batch_days_despite_late_row(
    spark, plan_of, configure
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    batch = spark.sql(
        "SELECT to_timestamp_ntz(day) AS timestamp FROM VALUES '2016-06-01', '2023-03-01' AS days(day)"
    )
    plan = plan_of(
        lambda _, data_dir: get_stored_keys(
            read_signals(spark, data_dir), materialize_batch(batch), ["timestamp"]
        )
    )
    pushed_dates = re.findall(
        r"\d{4}-\d\d-\d\d", re.search(r"PushedFilters: .*", plan)[0]
    )
    assert pushed_dates == ["2016-06-01", "2016-06-02", "2023-03-01", "2023-03-02"]


def test_sorting_by_distance_scans_the_table_only_once(spark, small_dir, spark_work):
    signals = read_signals(spark, small_dir)
    with spark_work() as metrics:
        rows = standard.proximity_search(signals).collect()
    assert 0 < len(rows) <= metrics.rows_read <= signals.count()


def test_aggregations_prune_unused_columns(plan_of):
    assert "ReadSchema: struct<feature_type:string>" in plan_of(
        standard.feature_distribution_job
    )
    assert "ReadSchema: struct<timestamp:timestamp_ntz,dataset_id:bigint>" in plan_of(
        standard.registry_overview_job
    )


@pytest.mark.parametrize(
    "job",
    [
        drifters.drifter_tracks_job,
        drifters.surface_currents_job,
        repairs.track_jumps_job,
    ],
)
def test_track_jobs_reuse_exchange_to_parse_feed_once(plan_of, job):
    assert "ReusedExchange" in plan_of(job)


def test_map_sample_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 20, Partial", plan_of(grids.map_sample_job))


@pytest.mark.parametrize(
    "job",
    [
        standard.region_period_job,
        search.batch_region_search_job,
        drifters.surface_currents_job,
        aquifers.level_surface_job,
        aquifers.well_neighbour_check_job,
        normalization.read_buoy_files_job,
        normalization.read_well_files_job,
    ],
)
def test_distance_and_parsing_jobs_generate_jit_compilable_code(plan_of, job):
    plan = plan_of(job, "codegen")
    assert not re.search("EvalPython|CartesianProduct|NestedLoopJoin", plan)
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan))) < 8000


@pytest.mark.parametrize(
    "job, key",
    [
        (standard.proximity_search_job, lambda row: row.distance_km),
        (standard.density_grid_job, lambda row: -row.signal_count),
        (standard.monthly_trend_job, lambda row: (row.feature_type, row.month)),
        (standard.registry_overview_job, lambda row: row.dataset_id),
        (standard.feature_distribution_job, lambda row: -row["count"]),
        (standard.daily_counts_job, lambda row: row.date),
    ],
)
def test_results_are_ordered(spark, small_dir, job, key):
    sort_keys = [key(row) for row in job(spark, small_dir).collect()]
    assert len(sort_keys) > 1 and sort_keys == sorted(sort_keys)
