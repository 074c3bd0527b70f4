"""Mix sources according to target weights that change during training. Runs entirely in the JVM.

A source's *schedule* lists its weight at evenly spaced points from the start of training (position 0) to the end
(position 1), with linear interpolation. The integral of the schedule is the source's overall weight, which determines
its target word count. The integral up to a position is the cumulative demand for the source's words. Each source
repeats its documents in the same seeded order every epoch, and a document is scheduled where cumulative demand reaches
its midpoint.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    desc,
    element_at,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    posexplode,
    row_number,
    shiftright,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tidewell.llm.frames import restore_columns, stash_columns
from tidewell.llm.text import word_count
from tidewell.session import materialize

_CHUNKS_PER_PARTITION = 4


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign ``schedules`` round-robin to the sources in ``docs``, sorted by code point with nulls last."""
    source_idx = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    choices = array(
        *(lit([float(weight) for weight in schedule]) for schedule in schedules)
    )
    return (
        docs.select("source")
        .distinct()
        .select("source", choices[source_idx % len(schedules)].alias("schedule"))
    )


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times and at which positions each document appears in training.

    ``schedules`` has ``source`` and ``schedule`` columns. ``budget`` times the total word count is allocated to sources
    by weight. Each target is capped at ``max_epochs`` times the source's word count, and the excess is redistributed
    to the other sources by weight. A source misses its target by at most half a document.

    Adds or replaces these columns: the document's ``size`` in words, the ``source_size`` and ``target`` of its source,
    the ``positions`` of its copies, and ``taken``, the total word count of those copies.

    A null source is treated as its own source. Missing schedules and null or negative entries have weight 0. If a
    source has multiple schedules, the lexicographically greatest is used. Null and empty texts have no words and are
    never sampled, and long texts are never truncated. Duplicate rows and rows with a null ``doc_id`` each count
    separately. The result depends on ``seed``, but not on row order or partitioning. Empty input returns an empty
    DataFrame.
    """
    if budget < 0 or max_epochs < 0:
        raise ValueError("Neither the budget nor the number of epochs can be negative")
    # Sort each source in chunks (ranges of the ``draw`` hash), so that even the largest is spread across all tasks.
    chunk_bits = (
        _CHUNKS_PER_PARTITION
        * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ).bit_length()
    rows = stash_columns(
        docs,
        source=_source_key(),
        size=word_count(),
        draw=xxhash64(lit(seed), "text", "doc_id"),
    )
    rows = rows.withColumn("chunk", shiftright("draw", 64 - chunk_bits))

    chunks = materialize(
        rows.groupBy("source", "chunk").agg(F.sum("size").alias("chunk_size"))
    )
    sizes = chunks.groupBy("source").agg(F.sum("chunk_size").alias("source_size"))
    sources = _with_targets(
        sizes.join(_integrate_schedules(schedules), "source", "left"),
        budget,
        max_epochs,
    )
    offsets = chunks.withColumn(
        "offset",
        _exclusive_cumsum("chunk_size", Window.partitionBy("source").orderBy("chunk")),
    )

    size, midpoint, source_size, target = map(
        col, ("size", "middle", "source_size", "target")
    )
    offset_in_chunk = _exclusive_cumsum(
        "size", Window.partitionBy("source", "chunk").orderBy("draw", "size")
    )
    n_copies = when(
        (size > 0) & (midpoint <= target), floor((target - midpoint) / source_size) + 1
    ).otherwise(0)
    midpoints = array_repeat(midpoint, n_copies.cast("int"))
    positions = transform(
        midpoints,
        lambda offset, epoch: _inverse_schedule_cdf(
            (epoch * source_size + offset) / target
        ),
    )
    with_offsets = rows.join(
        offsets.join(sources, "source"), ["source", "chunk"], "left"
    )
    with_offsets = with_offsets.withColumn(
        "middle", col("offset") + offset_in_chunk + size / 2
    )
    return restore_columns(
        with_offsets,
        docs,
        "size",
        "source_size",
        "target",
        taken=size * n_copies,
        positions=positions,
    )


def build_training_mix(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Build the training stream: one row per copy planned by ``plan_mix``, range-partitioned and sorted by position.

    Adds or replaces the ``epoch`` (zero-based) and ``position`` columns. Ties are broken by ``source``, then by
    ``doc_id``.
    """
    rows = stash_columns(docs, doc_id="doc_id", text="text", source="source")
    # Text dominates the row size, so only the working copy of the column is shuffled.
    planned = plan_mix(rows, schedules, budget, max_epochs, seed)
    copies = planned.select("*", posexplode("positions").alias("epoch", "position"))
    return restore_columns(copies, docs, "text", "epoch", "position").orderBy(
        "position", "source", "doc_id"
    )


def _source_key() -> Column:
    """Encode the source as a non-null key, so that joins and windows on it share one shuffle."""
    return coalesce(concat(lit("+"), col("source").cast("string")), lit("-"))


def _exclusive_cumsum(name: str, window: Window) -> Column:
    return F.sum(name).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - col(name)


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Compute each source's ``knots`` (at least two), cumulative ``areas`` at each knot, and overall ``weight``."""
    schedule = col("schedule")
    knots = col("knots")
    cleaned = transform(
        schedule.cast("array<double>"),
        lambda knot: greatest(nanvl(knot, lit(0)), lit(0.0)),
    )

    def integrate_to_knot(knot: Column, index: Column) -> Column:
        return (
            aggregate(F.slice(knots, 1, index + 1), lit(0.0), lambda acc, x: acc + x)
            - (knots[0] + knot) / 2
        )

    return (
        schedules.filter(F.size(schedule) > 0)
        .select(_source_key().alias("source"), cleaned.alias("schedule"))
        .groupBy("source")
        .agg(
            F.max(
                when(F.size(schedule) == 1, concat(schedule, schedule)).otherwise(
                    schedule
                )
            ).alias("knots")
        )
        .withColumn("areas", transform(knots, integrate_to_knot))
        .withColumn("weight", element_at("areas", -1) / (F.size(knots) - 1))
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target`` by water-filling: each source gets its weight times a shared level, capped at its ceiling.

    Sources saturate in order of their ceiling-to-weight ratio. Assuming that all sources before a given one are
    saturated yields a lower bound on the level. The greatest of these bounds is exact, so no iteration is needed.
    """
    weight = col("weight")
    ceiling = col("ceiling")
    global_window = Window.partitionBy()
    saturation_order = Window.orderBy(
        try_divide(ceiling, weight).asc_nulls_first(), asc("source")
    )
    reverse_order = Window.orderBy(
        try_divide(ceiling, weight).desc_nulls_last(), desc("source")
    )
    remaining_budget = budget * F.sum("source_size").over(
        global_window
    ) - _exclusive_cumsum("ceiling", saturation_order)
    return (
        sources.fillna({"weight": 0.0})
        .withColumn(
            "ceiling",
            when(weight > 0, float(max_epochs) * col("source_size")).otherwise(0.0),
        )
        .withColumn(
            "level", try_divide(remaining_budget, F.sum(weight).over(reverse_order))
        )
        .withColumn(
            "target", least(ceiling, weight * F.max("level").over(global_window))
        )
    )


def _inverse_schedule_cdf(fraction: Column) -> Column:
    """Find the position where a schedule's area reaches ``fraction`` of its total, by solving a segment's quadratic."""
    knots, areas = col("knots"), col("areas")
    target_area = least(fraction, lit(1.0)) * element_at(areas, -1)
    segment = F.size(F.filter(areas, lambda area: area < target_area)) - 1
    remaining_area = target_area - areas[segment]
    y0 = knots[segment]
    y1 = knots[segment + 1]
    offset = try_divide(
        2 * remaining_area,
        y0 + sqrt(greatest(y0 * y0 + 2 * (y1 - y0) * remaining_area, lit(0.0))),
    )
    return (segment + least(offset, lit(1.0))) / (F.size(knots) - 1)
