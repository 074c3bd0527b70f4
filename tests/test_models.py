"""Test models against brute-force solutions and held-out data, and on edge-case and empty tables."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col, expr, lit, to_timestamp_ntz, when, xxhash64

from tests.comparing import assert_same_rows, run_sql
from tests.globe import to_ecef
from tidewell.functions.ellipsoid import is_within, surface_point
from tidewell.models import (
    anomaly_scores,
    groundwater_index,
    kriging,
    well_forecasts,
    well_regimes,
)
from tidewell.operators.projection import readings
from tidewell.plans.common_sql import WELL_READINGS
from tidewell.plans.wells_sql import WELL_SEASONS
from tidewell.schema import GROUNDWATER_LEVEL, POSITION
from tidewell.sources.inputs import read_signals, read_table


@pytest.fixture
def wells(spark, sample_dir):
    return read_table(spark, sample_dir, "well_feed")


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def make_well_signals(spark, readings_pdf: pd.DataFrame):
    df = spark.createDataFrame(
        readings_pdf.astype({"timestamp": str}).reset_index(names="signal_id")
    )
    return df.withColumns(
        {
            "feature_type": lit(GROUNDWATER_LEVEL),
            "timestamp": to_timestamp_ntz("timestamp"),
        }
    )


def test_forecast_beats_persistence_baseline_without_target_leakage(wells):
    forecast = well_forecasts.postmonsoon_forecast(wells)
    labelled = forecast.toPandas().dropna()
    assert len(labelled) >= 500
    errors = (
        labelled[["predicted_level", "pre_level"]]
        .sub(labelled.actual_level, axis=0)
        .abs()
        .mean()
    )
    assert errors.predicted_level < 0.5 * errors.pre_level
    masked_forecast = well_forecasts.postmonsoon_forecast(
        wells.withColumn("postmonsoon_2022", lit("7"))
    )
    assert_same_rows(
        masked_forecast.drop("actual_level"), forecast.drop("actual_level")
    )


def test_dry_risk_ranks_wells_without_target_year_leakage(wells):
    risk = well_forecasts.dry_well_risk(wells)
    labelled = risk.toPandas().dropna()
    assert (
        area_under_curve(labelled.dry_probability, labelled.was_dry.astype(bool)) > 0.9
    )
    masked_wells = wells.withColumns(
        {"premonsoon_2022": lit("Dry"), "postmonsoon_2022": lit("1")}
    )
    assert_same_rows(
        well_forecasts.dry_well_risk(masked_wells).drop("was_dry"), risk.drop("was_dry")
    )


@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir"])
def test_forecasts_cover_exactly_the_eligible_wells(spark, request, data):
    data_dir = request.getfixturevalue(data)
    seasons_sql = f"""
        FROM {WELL_SEASONS} pre JOIN {WELL_SEASONS} post USING (well_id)
        WHERE pre.label = 'premonsoon_2022' AND post.label = 'postmonsoon_2022'"""
    forecast = well_forecasts.postmonsoon_forecast_job(spark, data_dir).where(
        "abs(predicted_level) < 1000"
    )
    levels_sql = f"SELECT well_id, pre.level AS pre_level, post.level AS actual_level {seasons_sql} AND pre.level NOTNULL"
    assert_same_rows(forecast.drop("predicted_level"), run_sql(data_dir, levels_sql))
    risk = well_forecasts.dry_well_risk_job(spark, data_dir).where(
        "dry_probability BETWEEN 0 AND 1"
    )
    outcomes_sql = f"SELECT well_id, if(pre.dry OR pre.level NOTNULL, pre.dry, NULL) AS was_dry {seasons_sql}"
    assert_same_rows(risk.drop("dry_probability"), run_sql(data_dir, outcomes_sql))


@pytest.mark.parametrize(
    "data, scatter_left", [("sample_dir", 0.4), ("awkward_dir", 1.0)]
)
def test_regimes_cluster_standardized_levels_around_centroids(
    spark, request, data, scatter_left
):
    data_dir = request.getfixturevalue(data)
    complete_series_sql = f"""
        SELECT well_id, list(level ORDER BY timestamp) AS levels FROM {WELL_SEASONS}
        GROUP BY well_id HAVING count(level) = 16 AND min(level) < max(level)"""
    expected = run_sql(data_dir, complete_series_sql).to_pandas()
    result = (
        well_regimes.well_regimes_job(spark, data_dir)
        .toPandas()
        .merge(expected, how="outer")
    )
    levels = np.stack(result.levels)
    z_scores = (levels - levels.mean(axis=1, keepdims=True)) / levels.std(
        axis=1, keepdims=True
    )
    centroids = np.array(
        [z_scores[result.regime == regime].mean(axis=0) for regime in range(4)]
    )
    distances = np.linalg.norm(z_scores[:, None] - centroids, axis=2)
    np.testing.assert_allclose(result.avg_level, levels.mean(axis=1))
    np.testing.assert_allclose(
        result.centre_distance, distances[result.index, result.regime]
    )
    assert (distances.argmin(axis=1) == result.regime).mean() >= 0.98
    assert (result.centre_distance**2).sum() <= scatter_left * (
        (z_scores - z_scores.mean(axis=0)) ** 2
    ).sum()
    assert (np.diff(centroids @ np.arange(16)) > 0).all()


@pytest.mark.parametrize("count", [0, 1])
def test_regimes_with_fewer_wells_than_clusters(wells, count):
    seasons = {
        name: lit(str(index))
        for index, name in enumerate(wells.columns)
        if "monsoon" in name
    }
    df = (
        wells.orderBy("row_no")
        .limit(count)
        .withColumns({**seasons, "well_id": lit("W")})
    )
    assert [
        (row.regime, row.centre_distance)
        for row in well_regimes.well_regimes(df).collect()
    ] == [(0, 0.0)] * count


def brute_force_index(readings_pdf: pd.DataFrame) -> np.ndarray:
    """Return the least-squares index with minimum-norm site offsets, which average zero in each connected component."""
    time_dummies = pd.get_dummies(readings_pdf.timestamp).to_numpy(float)
    site_dummies = pd.get_dummies(
        readings_pdf.groupby(["latitude", "longitude"]).ngroup()
    ).to_numpy(float)
    values = readings_pdf.normalized_value.to_numpy()
    time_pinv = np.linalg.pinv(time_dummies)
    offsets = (
        np.linalg.pinv(site_dummies - time_dummies @ (time_pinv @ site_dummies), 1e-10)
        @ values
    )
    return time_pinv @ (values - site_dummies @ offsets)


def test_index_matches_least_squares_solution(spark, awkward_dir, empty_dir):
    readings_pdf = run_sql(awkward_dir, f"FROM {WELL_READINGS}").to_pandas()
    result = (
        groundwater_index.groundwater_index_job(spark, awkward_dir)
        .orderBy("timestamp")
        .toPandas()
    )
    np.testing.assert_allclose(
        result.index_level, brute_force_index(readings_pdf), atol=1e-8
    )
    values_by_timestamp = readings_pdf.groupby("timestamp").normalized_value
    np.testing.assert_allclose(
        result[["reading_count", "avg_value"]],
        values_by_timestamp.agg(["count", "mean"]),
    )
    assert groundwater_index.groundwater_index_job(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("logger_timestamps", [100, 1, 0])
def test_index_of_disconnected_components_is_independent_of_site_elimination(
    spark, logger_timestamps
):
    visits = [
        (0, 0),
        (0, 1),
        (0, 1),
        (1, 1),
        (1, 2),
        (2, 0),
        (2, 2),
        (3, 2),
        (4, 3),
        (4, 4),
        (5, 4),
        (6, 5),
    ]
    readings_pdf = pd.DataFrame(
        [
            (
                float(site),
                0.0,
                datetime(2020, 1, 1) + timedelta(days=day),
                site * 3.0 + day,
            )
            for site, day in visits
        ],
        columns=["latitude", "longitude", "timestamp", "normalized_value"],
    )
    readings_pdf.normalized_value += np.random.default_rng(0).normal(size=len(visits))
    result = groundwater_index.groundwater_index(
        make_well_signals(spark, readings_pdf), logger_timestamps
    )
    levels = result.orderBy("timestamp").toPandas().index_level
    np.testing.assert_allclose(levels, brute_force_index(readings_pdf), atol=1e-8)


def test_index_solves_large_graph_without_collecting_to_driver(spark, monkeypatch):
    logger_visits = [(0, day) for day in range(600)]
    visits = [
        *logger_visits,
        (1, 0),
        (1, 1),
        (1, 1),
        (2, 700),
        (2, 701),
        (3, 701),
        (4, 800),
    ]
    readings_pdf = pd.DataFrame(
        [
            (float(site), 0.0, datetime(2020, 1, 1) + timedelta(days=day), site * 3.0)
            for site, day in visits
        ],
        columns=["latitude", "longitude", "timestamp", "normalized_value"],
    )
    readings_pdf.normalized_value += np.random.default_rng(0).normal(size=len(visits))
    signals = make_well_signals(spark, readings_pdf)
    with monkeypatch.context() as patch:
        for method_name in ("collect", "_collect_as_arrow", "toLocalIterator"):
            patch.setattr(
                type(signals),
                method_name,
                lambda *_, **__: pytest.fail("Rows were collected"),
            )
        result = groundwater_index.groundwater_index(signals, rows_at_once=100)
    levels = result.orderBy("timestamp").toPandas().index_level
    np.testing.assert_allclose(levels, brute_force_index(readings_pdf), atol=1e-8)
    assert result.dtypes == [
        (field.name, field.dataType.simpleString())
        for field in groundwater_index.INDEX_SCHEMA
    ]
    overflow_pdf = make_well_chain(4).assign(normalized_value=[1e308, -1e308] * 3)
    with pytest.raises(ArithmeticError):
        groundwater_index.groundwater_index(
            make_well_signals(spark, overflow_pdf), rows_at_once=0
        )


def make_well_chain(num_days: int) -> pd.DataFrame:
    """Build a chain of readings in which each well is the only link between two consecutive days."""
    days = np.arange(num_days).repeat(2)[1:-1]
    latitudes = np.arange(num_days - 1).repeat(2) / 100
    values = np.random.default_rng(0).normal(20, 5, len(days))
    timestamps = np.datetime64("2015-01-01") + days
    return pd.DataFrame(
        {
            "latitude": latitudes,
            "longitude": 0.0,
            "timestamp": timestamps,
            "normalized_value": values,
        }
    )


def test_spark_job_count_does_not_grow_with_chain_length(spark, spark_work):
    job_counts = []
    for num_days in (256, 257, 2000):
        readings_pdf = make_well_chain(num_days)
        with spark_work() as metrics:
            result = groundwater_index.groundwater_index(
                make_well_signals(spark, readings_pdf)
            )
        earlier, later = readings_pdf.normalized_value.to_numpy().reshape(-1, 2).T
        levels = np.append(0, np.cumsum(later - earlier))
        expected = levels + (earlier - levels[:-1]).mean()
        np.testing.assert_allclose(
            result.orderBy("timestamp").toPandas().index_level, expected, atol=1e-7
        )
        job_counts.append(metrics.jobs)
    assert max(job_counts) - min(job_counts) <= 1


@pytest.mark.filterwarnings("ignore::RuntimeWarning")
def test_unsolvable_index_raises_arithmetic_error(spark):
    readings_pdf = make_well_chain(4).assign(normalized_value=[1e308, -1e308] * 3)
    with pytest.raises(ArithmeticError):
        groundwater_index.groundwater_index(make_well_signals(spark, readings_pdf))


def test_scoring_scans_table_four_times_and_keeps_all_null_feature_type(
    spark, small_dir, configure, spark_work
):
    configure({"spark.tidewell.broadcastBytes": 1000})
    signals = read_signals(spark, small_dir)
    masked_value = when(
        col("feature_type") != GROUNDWATER_LEVEL, col("normalized_value")
    )
    masked_signals = signals.withColumn("normalized_value", masked_value)
    with spark_work() as metrics:
        scored = anomaly_scores.learned_anomaly_scores(masked_signals).toPandas()
    assert (
        len(scored) == signals.count()
        and (scored.anomaly_score.isna() == scored.normalized_value.isna()).all()
    )
    assert metrics.rows_read == 4 * len(scored)


def test_scoring_detects_anomalies_that_are_not_global_outliers(spark, sample_dir):
    signals = read_signals(spark, sample_dir)
    faulty_signals = signals.withColumn(
        "normalized_value", expr("normalized_value + if(signal_id % 101 = 0, 6, 0)")
    )
    scored = anomaly_scores.learned_anomaly_scores(faulty_signals).toPandas().dropna()
    assert area_under_curve(scored.normalized_value, scored.signal_id % 101 == 0) < 0.75
    assert area_under_curve(scored.anomaly_score, scored.signal_id % 101 == 0) > 0.9


@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir"])
def test_every_finite_value_gets_a_finite_score(spark, request, data):
    signals = read_signals(spark, request.getfixturevalue(data))
    scored = anomaly_scores.learned_anomaly_scores(signals)
    assert_same_rows(
        scored.selectExpr("signal_id", "anomaly_score BETWEEN 0 AND 1e300 AS scored"),
        signals.selectExpr(
            "signal_id", "if(abs(normalized_value) < 1e300, true, null) AS scored"
        ),
    )


def test_kriging_recovers_synthetic_field_with_calibrated_uncertainty(spark):
    rng = np.random.default_rng(0)
    nodes = np.array(
        [(north / 8, east / 8) for north in range(17) for east in range(17)]
    )
    coords = np.vstack([nodes, rng.uniform(0, 2, (300, 2))])
    points = to_ecef(*coords.T)
    covariance = 9 * np.exp(
        -np.linalg.norm(points[:, None] - points, axis=-1) / 30_000
    ) + 0.5 * np.eye(len(coords))
    levels = 20 + np.linalg.cholesky(covariance) @ rng.normal(size=(len(coords), 8))
    field = pd.DataFrame(
        [
            (*coord, datetime(2015 + year, 6, 1), row[year])
            for coord, row in zip(coords, levels)
            for year in range(8)
        ],
        columns=["latitude", "longitude", "timestamp", "normalized_value"],
    )
    held_out = field[: 8 * len(nodes)]
    training = field[8 * len(nodes) :]
    surface = kriging.kriged_level_surface(
        make_well_signals(spark, training)
    ).toPandas()
    result = surface.rename(columns=lambda name: name.removeprefix("node_")).merge(
        held_out
    )
    errors = result.estimate - result.normalized_value
    assert len(result) > 0.95 * len(held_out)
    assert errors.std() < 0.7 * held_out.normalized_value.std()
    assert 0.85 < (errors / result.stddev).std() < 1.15
    assert 15_000 < result.range_m[0] < 60_000


def test_kriging_predicts_held_out_wells_within_prediction_interval(spark, large_dir):
    wells = readings(read_signals(spark, large_dir), GROUNDWATER_LEVEL)
    is_held_out = xxhash64(*POSITION) % 10 == 0
    blocks, variogram = kriging.learn(
        wells.where(~is_held_out), metres=30_000, block_metres=4000
    )
    targets = wells.where(is_held_out).select(
        "signal_id", "timestamp", "normalized_value", surface_point().alias("node")
    )
    pairs = targets.join(blocks.withColumn("point", surface_point()), "timestamp")
    pairs = pairs.where(is_within("point", "node", 30_000))
    estimates = kriging.krige(
        pairs, ["signal_id", "timestamp", "normalized_value"], variogram
    )
    means = (
        wells.where(~is_held_out)
        .groupBy("timestamp")
        .agg(avg("normalized_value").alias("date_mean"))
    )
    result = estimates.join(means, "timestamp").toPandas()
    errors = (
        result[["estimate", "date_mean"]].sub(result.normalized_value, axis=0).abs()
    )
    assert len(result) > 0.98 * targets.count()
    assert errors.estimate.mean() < 0.6 * errors.date_mean.mean()
    assert 0.93 < (errors.estimate <= 2 * result.stddev).mean() < 0.97


def test_variogram_includes_all_pairs_within_max_distance(spark, nothing_is_small):
    rng = np.random.default_rng(0)
    coords = (20, 75) + np.vstack(
        [rng.normal(0, 0.003, (300, 2)), rng.uniform(-1, 1, (100, 2))]
    )
    levels, points, (i, j) = (
        rng.normal(25, 3, len(coords)),
        to_ecef(*coords.T),
        np.triu_indices(len(coords), 1),
    )
    pairs = pd.DataFrame(
        {
            "metres": np.linalg.norm(points[i] - points[j], axis=1),
            "gap": abs(levels[i] - levels[j]),
        }
    )
    pairs = pairs[pairs.metres < 60_000]
    lag_bins = pairs.groupby(np.floor(2 * np.log2(pairs.metres.clip(100)))).gap
    wells = pd.DataFrame(coords, columns=POSITION).assign(
        timestamp="2015-06-01", level=levels
    )
    result = (
        kriging.empirical_variogram(make_well_signals(spark, wells), 60_000)
        .toPandas()
        .sort_values("lag")
    )
    assert result.pairs.tolist() == lag_bins.size().tolist()
    p95_diffs = lag_bins.agg(
        lambda diffs: np.quantile(diffs, 0.95, method="inverted_cdf")
    )
    np.testing.assert_allclose(
        result.semivariance, (p95_diffs / 1.96) ** 2 / 2, rtol=0.01
    )


@pytest.mark.parametrize("block_rows", [32, 8192])
def test_variogram_counts_all_pairs_without_materializing_them_as_rows(
    spark, configure, block_rows
):
    configure(
        {
            "spark.tidewell.joinBlockRows": block_rows,
            "spark.sql.adaptive.enabled": "false",
        }
    )
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 100})
    rng = np.random.default_rng(0)
    edge_cases = [
        (90, 0),
        (90, 120),
        (89.9, 7),
        (0, 180),
        (0, -180),
        (0.1, 179.9),
        (20, 75),
        (20, 75),
    ]
    coords = np.vstack(
        [
            edge_cases,
            (20, 75)
            + np.vstack(
                [rng.normal(0, 0.003, (2000, 2)), rng.uniform(-1, 1, (1000, 2))]
            ),
        ]
    )
    levels = rng.normal(2500, 3, len(coords))
    years = np.append([2015] * len(edge_cases), rng.integers(2015, 2017, 3000))
    points, (i, j) = to_ecef(*coords.T), np.triu_indices(len(coords), 1)
    pairs = pd.DataFrame(
        {
            "metres": np.linalg.norm(points[i] - points[j], axis=1),
            "gap": abs(levels[i] - levels[j]),
        }
    )
    pairs = pairs[(years[i] == years[j]) & (pairs.metres > 0) & (pairs.metres < 60_000)]
    lag_bins = pairs.groupby(np.floor(2 * np.log2(pairs.metres.clip(100))))
    wells = pd.DataFrame(coords, columns=POSITION).assign(timestamp=years, level=levels)
    variogram = kriging.empirical_variogram(make_well_signals(spark, wells), 60_000)
    result = (
        pd.DataFrame(variogram.collect(), columns=variogram.columns)
        .set_index("lag")
        .sort_index()
    )
    assert result.pairs.to_dict() == lag_bins.size().to_dict()
    np.testing.assert_allclose(result.distance_m, lag_bins.metres.mean(), rtol=1e-5)
    p95_diffs = lag_bins.gap.agg(
        lambda diffs: np.quantile(diffs, 0.95, method="inverted_cdf")
    )
    np.testing.assert_allclose(
        result.semivariance, (p95_diffs / 1.96) ** 2 / 2, rtol=0.001
    )

    def get_max_output_rows(plan_node):
        metric = plan_node.metrics().get("numOutputRows")
        children = plan_node.children()
        child_maxima = (
            get_max_output_rows(children.apply(index))
            for index in range(children.size())
        )
        return max([metric.get().value() if metric.isDefined() else 0, *child_maxima])

    assert (
        0
        < get_max_output_rows(variogram._jdf.queryExecution().executedPlan())
        < len(pairs)
    )


def test_kriging_resists_outlier_and_reports_higher_uncertainty_at_isolated_well(spark):
    rng = np.random.default_rng(0)
    sites = [
        (10.0, 70.0),
        *((20 + north, 75 + east) for north, east in rng.normal(0, 0.005, (60, 2))),
    ]
    rows = [
        (*site, datetime(2015 + year, 6, 1), rng.normal(25, 3))
        for site in sites
        for year in range(8)
    ]
    field = pd.DataFrame(
        rows, columns=["latitude", "longitude", "timestamp", "normalized_value"]
    )
    field.loc[0, "normalized_value"] = 198.0
    surface = (
        kriging.kriged_level_surface(make_well_signals(spark, field))
        .where("year(timestamp) = 2015")
        .toPandas()
    )
    isolated, dense = (
        surface.set_index(["node_latitude", "node_longitude"]).loc[node]
        for node in ((10, 70), (20, 75))
    )
    assert isolated.estimate < 35 and isolated.stddev > 1.25 * dense.stddev


def test_kriging_handles_edge_case_and_empty_tables(spark, awkward_dir, empty_dir):
    filtered_signals = read_signals(spark, awkward_dir).where(
        "abs(latitude) < 89 OR year(timestamp) = 2015"
    )
    surface = kriging.kriged_level_surface(filtered_signals).toPandas()
    assert len(surface) and np.isfinite(surface[["estimate", "stddev"]]).all(axis=None)
    assert not surface.duplicated(
        ["timestamp", "node_latitude", "node_longitude"]
    ).any()
    assert kriging.kriged_level_surface_job(spark, empty_dir).isEmpty()
