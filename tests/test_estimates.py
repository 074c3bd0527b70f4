"""Tests for the error bounds of sketches and samples, and the exactness of binned sigma clipping."""

import numpy as np
import pytest

from tests.comparing import assert_same_rows, run_sql
from tidewell.plans import grids, outliers, outliers_sql, profile
from tidewell.plans.common_sql import CELL, MEASURED, READINGS, VALID_POSITION
from tidewell.sources.inputs import read_signals


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_rows(data_dir, query):
    return list(zip(*run_sql(data_dir, query).to_pydict().values()))


def test_approx_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact_sql = f"SELECT feature_type, year(timestamp), list(normalized_value) FROM {MEASURED} GROUP BY ALL"
    groups = {
        (feature_type, year): np.array(values)
        for feature_type, year, values in query_rows(data_dir, exact_sql)
    }
    rows = profile.approx_value_quantiles_job(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, p) for key in groups for p in (5, 25, 50, 75, 95)
    )
    for feature_type, year, percentile, count, value in rows:
        values = groups[feature_type, year]
        assert count == len(values) and value in values
        assert (values < value).sum() <= (percentile / 100 + 0.005) * count + 1
        assert (values <= value).sum() >= (percentile / 100 - 0.005) * count - 1


def test_approx_distinct_site_count_is_within_five_percent(spark, data_dir):
    exact_sql = f"""
        SELECT feature_type, period, count(*) AS signals, count(DISTINCT (latitude, longitude)) AS sites
        FROM marine_signals, unnest([strftime(timestamp, '%Y-%m'), strftime(timestamp, '%Y'), 'all']) periods(period)
        WHERE {VALID_POSITION} GROUP BY ALL"""
    estimates = profile.approx_distinct_sites_job(spark, data_dir).collect()
    for estimate, (*key, exact_sites) in zip(
        sorted(estimates), sorted(query_rows(data_dir, exact_sql)), strict=True
    ):
        assert list(estimate[:3]) == key
        assert (
            estimate.approx_sites >= 1
            and abs(estimate.approx_sites - exact_sites) <= 0.05 * exact_sites
        )


def strata_with_sample(spark, data_dir):
    population = run_sql(data_dir, f"SELECT *, {CELL} FROM {READINGS}").to_pandas()
    sample = grids.map_sample_job(spark, data_dir).toArrow().to_pandas()
    merged = population.merge(sample, how="left", validate="one_to_one")
    assert merged.sample_weight.count() == len(sample)
    return [
        stratum
        for _, stratum in merged.groupby(["feature_type", "lat_grid", "lon_grid"])
    ]


def test_sample_has_expected_size_and_weight_per_stratum(spark, data_dir):
    for stratum in strata_with_sample(spark, data_dir):
        assert stratum.sample_weight.count() == min(len(stratum), 20)
        assert stratum.sample_weight.sum() == pytest.approx(len(stratum))


def test_sample_is_unbiased_and_independent_of_partitioning(spark, sample_dir):
    large_strata = [
        stratum
        for stratum in strata_with_sample(spark, sample_dir)
        if len(stratum) > 40
    ]
    below_median = np.concatenate(
        [
            (s.signal_id < s.signal_id.median())[s.sample_weight.notna()]
            for s in large_strata
        ]
    )
    assert len(large_strata) >= 50 and 0.45 < below_median.mean() < 0.55
    signals = read_signals(spark, sample_dir)
    assert_same_rows(
        grids.map_sample(signals.repartition(7, "timestamp")), grids.map_sample(signals)
    )


def test_sigma_clipping_is_exact_when_thresholds_fall_inside_bins(spark, awkward_dir):
    result_df = outliers.iterated_anomalies(read_signals(spark, awkward_dir), bins=1)
    assert_same_rows(result_df, run_sql(awkward_dir, outliers_sql.ITERATED_ANOMALIES))
