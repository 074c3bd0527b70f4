"""Per-well forecasts of the post-monsoon level and the risk of running dry, based on prior seasons.

Each (well, season) is an example with backward-looking features only. Models are trained on the seasons before the
target, so no data from the target season or later can leak into a forecast.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    floor,
    get,
    isnotnull,
    isnull,
    last,
    lit,
    size,
    sort_array,
    try_divide,
    when,
)

from tidewell.feeds.groundwater import parse_seasons
from tidewell.functions.text import parse_number
from tidewell.functions.values import finite_or_null
from tidewell.models.regression import fit_linear, fit_logistic
from tidewell.plans.wells import unpivot_well_seasons
from tidewell.session import materialize
from tidewell.sources.inputs import read_table

# Plausibility limits: the maximum depth to water, and the ratio to the expected level beyond which a reading is assumed
# to have a misplaced decimal point.
_MAX_DEPTH_METRES = 5000.0
_OUTLIER_FACTOR = 4.0


def postmonsoon_forecast(well_feed: DataFrame) -> DataFrame:
    """Forecast the latest post-monsoon level of each well that was measured before that monsoon.

    A regression predicts the change over the monsoon from the pre-monsoon level, the well's median rise, and the
    drawdown since the previous monsoon. ``actual_level`` is included for comparison where available.
    """
    history, target_index = _build_season_history(well_feed, pre_monsoon=False)
    level = col("level")
    is_pre = col("is_pre")
    window = _prior_seasons_window()
    pre_level = col("pre_level")
    baseline = col("start")
    median_pre_level = _array_median(collect_list(when(is_pre, level)).over(window))
    examples = materialize(
        history.withColumn("pre_level", last(when(is_pre, level)).over(window))
        .withColumns(
            {
                "usual_pre": median_pre_level,
                "usual_rise": _array_median(
                    collect_list(pre_level - level).over(window)
                ),
                "last_post": last(when(~is_pre, level), ignorenulls=True).over(window),
            }
        )
        .filter(~is_pre & pre_level.isNotNull())
        .withColumn(
            "start",
            coalesce(_null_if_implausible(pre_level, col("usual_pre")), "usual_pre"),
        )
    )
    median_rise = baseline - _null_if_implausible(
        baseline - col("usual_rise"), baseline
    )
    drawdown = baseline - _null_if_implausible(col("last_post"), baseline)
    features = [
        baseline,
        coalesce(median_rise, lit(0.0)),
        median_rise.isNull(),
        coalesce(drawdown, lit(0.0)),
    ]
    training_df = examples.filter(
        (col("place") < target_index)
        & _null_if_implausible(level, baseline).isNotNull()
    )
    predicted_change = fit_linear(training_df, features, level - baseline)
    return examples.filter(col("place") == target_index).select(
        "well_id",
        pre_level,
        level.alias("actual_level"),
        coalesce(finite_or_null(baseline + predicted_change), pre_level).alias(
            "predicted_level"
        ),
    )


def dry_well_risk(well_feed: DataFrame) -> DataFrame:
    """Predict the probability that each well is dry in the latest pre-monsoon season, with ``was_dry`` if known.

    A logistic regression is trained on prior dry seasons and on the depth to water as a fraction of the well's depth.
    """
    history, target_index = _build_season_history(
        well_feed, pre_monsoon=True, kept=("well_depth",)
    )
    dry = col("dry")
    is_pre = col("is_pre")
    window = _prior_seasons_window()
    depth = parse_number("well_depth")
    depth_ratio = when(col("level").between(0, depth), try_divide("level", depth))
    depletion = col("emptied")
    was_dry = col("was_dry")
    labelled = history.withColumns(
        {
            "emptied": when(dry, 1.0).otherwise(depth_ratio),
            "was_dry": when(dry | isnotnull("level"), dry),
        }
    )
    history_aggs = {}
    for name, in_season in (("pre", is_pre), ("post", ~is_pre)):
        history_aggs[f"last_{name}_dry"] = last(
            when(in_season, was_dry), ignorenulls=True
        )
        history_aggs[f"last_{name}_emptied"] = last(
            when(in_season, depletion), ignorenulls=True
        )
        history_aggs[f"mean_{name}_emptied"] = avg(when(in_season, depletion))
    history_aggs["dry_share"] = avg(was_dry.cast("double"))
    examples = materialize(
        labelled.withColumns(
            {name: agg.over(window) for name, agg in history_aggs.items()}
        ).filter(is_pre)
    )
    features = [coalesce(col(name).cast("double"), lit(0.0)) for name in history_aggs]
    features += [isnull("last_pre_emptied"), isnull("last_post_emptied")]
    probability = fit_logistic(
        examples.filter((col("place") < target_index) & was_dry.isNotNull()),
        features,
        was_dry,
    )
    return examples.filter(col("place") == target_index).select(
        "well_id", was_dry, probability.alias("dry_probability")
    )


def _build_season_history(
    well_feed: DataFrame, pre_monsoon: bool, kept: tuple[str, ...] = ()
) -> tuple[DataFrame, int]:
    """Return each well's seasons up to the latest pre- or post-monsoon season, and that season's index (``place``)."""
    pre_monsoon_flags = [
        season.is_pre_monsoon for season in parse_seasons(well_feed.columns)
    ]
    if pre_monsoon not in pre_monsoon_flags:
        raise ValueError(
            f"The well feed has no {'pre' if pre_monsoon else 'post'}-monsoon column"
        )
    target_index = max(
        i for i, is_pre in enumerate(pre_monsoon_flags) if is_pre == pre_monsoon
    )
    return (
        unpivot_well_seasons(well_feed, *kept)
        .filter(col("place") <= target_index)
        .drop("season"),
        target_index,
    )


def _prior_seasons_window() -> WindowSpec:
    return (
        Window.partitionBy("well_id")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _array_median(values: Column) -> Column:
    return get(sort_array(values), floor((size(values) - 1) / 2).cast("int"))


def _null_if_implausible(level: Column, expected: Column) -> Column:
    """Return ``level``, or null if its magnitude or its ratio to ``expected`` indicates a data entry error."""
    ratio = (F.abs(level) + 1) / (F.abs(expected) + 1)
    return when(
        ratio.between(1 / _OUTLIER_FACTOR, _OUTLIER_FACTOR)
        & (F.abs(level) < _MAX_DEPTH_METRES),
        level,
    )


def postmonsoon_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each well's depth to water after the latest monsoon."""
    return postmonsoon_forecast(read_table(spark, data_dir, "well_feed"))


def dry_well_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each well's probability of being dry before the latest monsoon."""
    return dry_well_risk(read_table(spark, data_dir, "well_feed"))
