"""A depth-to-water index per date that does not depend on which wells were sampled.

Each reading is modelled as a timestamp level plus a site offset (two-way fixed effects), fitted by least squares. Spark
eliminates the offsets, one for each of possibly billions of sites, in a fixed number of passes. This leaves a Laplacian
system over a graph of timestamps, with edges weighted by shared sites, which is solved by conjugate gradients. If the
row count is small enough, it is solved on the driver. Otherwise it is solved in Spark, using joins in each iteration,
to the same precision. Offsets are constrained to average zero in each connected component, making the levels unique.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tidewell.operators.components import connected_components
from tidewell.operators.joins import SizedTable, balanced_join, sized
from tidewell.operators.projection import readings
from tidewell.schema import DOUBLE, GROUNDWATER_LEVEL, LONG, POSITION, TIME, columns
from tidewell.session import materialize, release_intermediates, run_concurrently
from tidewell.sources.inputs import read_signals

INDEX_SCHEMA = columns(
    timestamp=TIME, reading_count=LONG, avg_value=DOUBLE, index_level=DOUBLE
)

# Eliminating a site adds an edge between every pair of its timestamps. A site above this threshold, such as a logger,
# becomes a graph node instead, with one edge per timestamp. The equations have the same solution either way.
LOGGER_TIMESTAMP_THRESHOLD = 512
# The maximum combined number of timestamps and edges collected to the driver.
MAX_IN_MEMORY_ROWS = 1_000_000

_TOLERANCE = 1e-13
_STEPS_PER_RELEASE = 8


def groundwater_index(
    signals: DataFrame,
    logger_threshold: int = LOGGER_TIMESTAMP_THRESHOLD,
    rows_at_once: int = MAX_IN_MEMORY_ROWS,
) -> DataFrame:
    """Return the well reading count, unadjusted mean and ``index_level`` for each timestamp.

    Raises ``ArithmeticError`` if the solver does not converge to full precision, for example when readings overflow.
    """
    visits = _aggregate_site_visits(readings(signals, GROUNDWATER_LEVEL))
    sums = visits.groupBy("timestamp", "node").agg(
        F.sum("count").alias("reading_count"),
        expr("sum(total) / sum(count)").alias("avg_value"),
        expr("sum(total - count * site_mean)").alias("excess"),
        expr("sum(count / site_count)").alias("site_share"),
        expr("sum(count / site_count * site_mean)").alias("site_level"),
    )
    timestamps, edges = run_concurrently(
        signals.sparkSession,
        sized,
        [sums, _build_weighted_edges(visits, logger_threshold)],
    )
    solver = (
        _solve_index_in_memory
        if timestamps.count + edges.count <= rows_at_once
        else _compute_index_distributed
    )
    return solver(timestamps.rows, edges.rows)


def _solve_index_in_memory(sums: DataFrame, graph: DataFrame) -> DataFrame:
    timestamps, edges = run_concurrently(
        sums.sparkSession, lambda df: df.toArrow(), [sums, graph]
    )
    node_indices, nodes = pd.factorize(
        np.concatenate(
            [
                column.to_numpy()
                for column in (timestamps["node"], edges["a"], edges["b"])
            ]
        )
    )
    a, b = np.split(node_indices[len(timestamps) :], 2)
    logger_padding = 0, len(nodes) - len(timestamps)
    excess, site_share, site_level = (
        np.pad(timestamps[name].to_numpy(), logger_padding)
        for name in ("excess", "site_share", "site_level")
    )

    component = _label_components(a, b, len(nodes))
    levels = _solve_levels(a, b, edges["weight"].to_numpy(), excess, component)
    levels += (
        np.bincount(component, site_level - site_share * levels)
        / np.bincount(component, site_share)
    )[component]
    index_table = timestamps.append_column(
        "index_level", pa.array(levels[: len(timestamps)])
    )
    return sums.sparkSession.createDataFrame(
        index_table.select(INDEX_SCHEMA.names), INDEX_SCHEMA
    )


def _compute_index_distributed(sums: DataFrame, graph: DataFrame) -> DataFrame:
    directed_edges = graph.selectExpr(
        "inline(array(struct(a AS node, b AS other), struct(b AS node, a AS other)))",
        "weight",
    )
    nodes = materialize(
        directed_edges.groupBy("node")
        .agg(F.sum("weight").alias("degree"), count("*").alias("links"))
        .join(sums, "node", "full")
        .join(connected_components(graph), "node", "left")
        .withColumns(
            {name: coalesce(name, lit(0)) for name in ("degree", "links", "excess")}
        )
        .withColumn("component", coalesce("component", "node"))
    )
    levels = materialize(
        nodes.join(_solve_levels_distributed(nodes, directed_edges), "node").where(
            col("reading_count").isNotNull()
        )
    )
    shifts = levels.groupBy("component").agg(
        expr("sum(site_level - site_share * level) / sum(site_share) AS shift")
    )
    joined_df = balanced_join(levels, shifts, ["component"], row_id=["node"])
    return joined_df.withColumn("index_level", col("level") + col("shift")).select(
        *INDEX_SCHEMA.names
    )


def _aggregate_site_visits(wells: DataFrame) -> DataFrame:
    """Aggregate readings to one row per site and timestamp, joined with the site-level aggregates."""
    aggregates = count("*").alias("count"), F.sum("normalized_value").alias("total")
    visits = materialize(wells.groupBy(*POSITION, "timestamp").agg(*aggregates))
    sites = visits.groupBy(*POSITION).agg(
        count("*").alias("timestamps"),
        F.sum("count").alias("site_count"),
        expr("sum(total) / sum(count)").alias("site_mean"),
    )
    joined_df = balanced_join(
        visits, sites, POSITION, row_id=["timestamp"], row_counts="timestamps"
    )
    return joined_df.withColumn("node", xxhash64("timestamp"))


def _build_weighted_edges(visits: DataFrame, logger_threshold: int) -> DataFrame:
    """Build the edge list, where ``weight`` is how strongly the sites couple the levels of nodes ``a`` and ``b``."""
    is_logger = col("timestamps") > logger_threshold
    shared_site_edges = (
        visits.where(~is_logger & (col("timestamps") > 1))
        .groupBy(*POSITION, "site_count")
        .agg(sort_array(collect_list(struct("node", "count"))).alias("visits"))
        .select("site_count", "visits", posexplode("visits").alias("place", "one"))
        .select(
            "site_count",
            "one",
            explode(F.slice("visits", 1, col("place"))).alias("other"),
        )
        .selectExpr(
            "one.node AS a",
            "other.node AS b",
            "one.count / site_count * other.count AS weight",
        )
    )
    logger_edges = visits.where(is_logger).select(
        "node", xxhash64(*POSITION), col("count").cast("double")
    )
    return (
        shared_site_edges.union(logger_edges)
        .groupBy("a", "b")
        .agg(F.sum("weight").alias("weight"))
    )


def _label_components(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return a zero-based connected component label for each node."""
    root = np.arange(n_nodes)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return pd.factorize(root)[0]


def _solve_levels(
    a: np.ndarray,
    b: np.ndarray,
    weight: np.ndarray,
    excess: np.ndarray,
    component: np.ndarray,
) -> np.ndarray:
    """Solve ``Laplacian @ levels = excess`` by preconditioned conjugate gradients, up to a constant per component."""
    n_nodes = len(excess)
    degree = np.bincount(a, weight, n_nodes) + np.bincount(b, weight, n_nodes)
    preconditioner = np.divide(1, degree, out=np.zeros(n_nodes), where=degree > 0)

    def apply_laplacian(vector: np.ndarray) -> np.ndarray:
        flow = weight * (vector[a] - vector[b])
        return np.bincount(a, flow, n_nodes) - np.bincount(b, flow, n_nodes)

    def demean(values: np.ndarray) -> np.ndarray:
        """Subtract each component's mean. Rounding errors would otherwise leave a residual the solver cannot reduce."""
        return (
            values
            - (np.bincount(component, values) / np.bincount(component))[component]
        )

    levels = np.zeros(n_nodes)
    residual = demean(excess)
    direction = preconditioner * residual
    norm_sq = preconditioner @ residual**2
    threshold = norm_sq * _TOLERANCE**2
    baseline_norm_sq = norm_sq
    iteration = 0
    while not norm_sq <= threshold < np.inf:
        matvec = apply_laplacian(direction)
        step_size = norm_sq / (direction @ matvec)
        levels = levels + step_size * direction
        residual = demean(residual - step_size * matvec)
        norm_sq, prev_norm_sq, iteration = (
            preconditioner @ residual**2,
            norm_sq,
            iteration + 1,
        )
        direction = preconditioner * residual + norm_sq / prev_norm_sq * direction
        baseline_norm_sq = _check_convergence(
            step_size, iteration, n_nodes, norm_sq, baseline_norm_sq
        )
    return levels


def _solve_levels_distributed(nodes: DataFrame, directed_edges: DataFrame) -> DataFrame:
    """Solve for each node's ``level`` in Spark, as in ``_solve_levels``. Only scalars are collected to the driver."""
    level, residual, direction, matvec, degree = map(
        col, ("level", "residual", "direction", "image", "degree")
    )
    preconditioned_residual = when(degree > 0, residual / degree).otherwise(0.0)

    def demean(df: DataFrame) -> SizedTable:
        means = df.groupBy("component").agg(
            avg(residual).alias("mean"), count("*").alias("size")
        )
        df = balanced_join(df, means, ["component"], row_id=["node"], row_counts="size")
        df = df.withColumn("residual", residual - col("mean")).drop("mean", "size")
        return sized(df, left=F.sum(preconditioned_residual * residual))

    def apply_laplacian(df: DataFrame) -> SizedTable:
        directions_df = df.select("node", "links", "direction")
        messages = balanced_join(
            directed_edges,
            directions_df,
            ["node"],
            row_id=["other"],
            row_counts="links",
        )
        messages = messages.select(
            col("other").alias("node"), (-col("weight") * direction).alias("image")
        )
        terms_df = df.withColumn("image", degree * direction).unionByName(
            messages, allowMissingColumns=True
        )
        state_columns = (
            F.max(name).alias(name) for name in df.columns if name != "node"
        )
        return sized(
            terms_df.groupBy("node").agg(*state_columns, F.sum(matvec).alias("image")),
            energy=F.sum(direction * matvec),
        )

    initial_exprs = "excess AS residual", "0d AS level", "0d AS direction"
    state = demean(
        nodes.selectExpr("node", "component", "degree", "links", *initial_exprs)
    )
    norm_sq = prev_norm_sq = baseline_norm_sq = state.stats["left"] or 0.0
    threshold, iteration = norm_sq * _TOLERANCE**2, 0
    while not norm_sq <= threshold < np.inf:
        state = apply_laplacian(
            state.rows.withColumn(
                "direction",
                preconditioned_residual + norm_sq / prev_norm_sq * direction,
            )
        )
        step_size = norm_sq / state.stats["energy"] if state.stats["energy"] else np.inf
        updated_df = state.rows.withColumns(
            {
                "level": level + step_size * direction,
                "residual": residual - step_size * matvec,
            }
        )
        state = demean(_reset_size_estimates(updated_df.drop("image")))
        norm_sq, prev_norm_sq, iteration = state.stats["left"], norm_sq, iteration + 1
        baseline_norm_sq = _check_convergence(
            step_size, iteration, state.count, norm_sq, baseline_norm_sq
        )
        if iteration % _STEPS_PER_RELEASE == 0:
            release_intermediates(nodes.sparkSession)
    return state.rows.select("node", "level")


def _reset_size_estimates(df: DataFrame) -> DataFrame:
    """Reset Spark's size estimate. Checkpoints inherit it, so each iteration's joins would multiply its digit count."""
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.rdd(), df._jdf.schema()), spark
    )


def _check_convergence(
    step_size: float,
    iteration: int,
    n_nodes: int,
    norm_sq: float,
    baseline_norm_sq: float,
) -> float:
    """Raise if the solver breaks down or stalls. Return the baseline squared residual norm for the next check."""
    # Exact arithmetic would converge within one iteration per node. Ten times as many without improvement is a stall.
    if not 0 < step_size < np.inf or (
        iteration % (10 * n_nodes) == 0 and not norm_sq < baseline_norm_sq
    ):
        raise ArithmeticError("The levels of the groundwater index do not converge")
    return norm_sq if iteration % (10 * n_nodes) == 0 else baseline_norm_sq


def groundwater_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the depth-to-water index for every measurement date."""
    return groundwater_index(read_signals(spark, data_dir))
