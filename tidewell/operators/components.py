"""Connected components of a graph with 64-bit node ids, computed by iterative contraction.

In each pass, every task merges the nodes connected by its partition of the edges, and the edges between merged nodes
form the next, smaller graph. A merged node takes the id of its member with the lowest random rank, so any graph shrinks
by a constant factor per pass (Bögeholz, Brand and Todor, ICDE 2020). When linked nodes have nearby ids, as grid cells
do, range partitioning puts whole chains in one task and few passes are needed. Once the contracted graph fits in one
batch of edges, a single task finishes it.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from tidewell.operators.joins import balanced_join, sized
from tidewell.schema import LONG, columns
from tidewell.session import create_local_dataframe

EDGES_PER_BATCH = 2_000_000

_LABELS_SCHEMA = columns(node=LONG, component=LONG)


def connected_components(
    edges: DataFrame, edges_at_once: int = EDGES_PER_BATCH
) -> DataFrame:
    """Label each ``node`` linked by edges (``a``, ``b``) with its ``component``, identified by one member's id."""
    endpoint_cols = ["a", "b"]
    labels_by_pass = []
    remaining = sized(edges.select(*endpoint_cols).filter("a != b"))
    while remaining.count:
        symmetric_edges = remaining.rows.selectExpr(
            "inline(array(struct(a, b), struct(b AS a, a AS b)))"
        )
        seed, is_last_pass = (
            lit(len(labels_by_pass)),
            bool(labels_by_pass) and 2 * remaining.count <= edges_at_once,
        )
        partitioned = (
            symmetric_edges.coalesce(1)
            if is_last_pass
            else symmetric_edges.repartitionByRange(*endpoint_cols)
        )
        # Hashing a single 64-bit id is a bijection, so no two nodes share a rank.
        pass_labels = sized(
            partitioned.sortWithinPartitions(*endpoint_cols)
            .withColumns(
                {
                    f"rank_{endpoint}": xxhash64(seed, endpoint)
                    for endpoint in endpoint_cols
                }
            )
            .mapInArrow(_make_component_labeller(edges_at_once), _LABELS_SCHEMA)
            .groupBy("node")
            .agg(min_by("component", xxhash64(seed, "component")).alias("component"))
        )
        labels_by_pass.append(pass_labels.rows)
        if is_last_pass:
            break
        contracted = remaining.rows
        for endpoint in endpoint_cols:
            labelled = balanced_join(
                contracted.withColumn("node", col(endpoint)),
                pass_labels,
                ["node"],
                row_id=endpoint_cols,
            )
            contracted = labelled.withColumnRenamed(
                "component", f"new_{endpoint}"
            ).drop("node")
        cross_edges = contracted.filter("new_a != new_b")
        remaining = sized(
            cross_edges.selectExpr(
                "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
            ).distinct()
        )

    # Propagate the final labels back through the passes, starting with the last and smallest.
    labels = (
        labels_by_pass.pop()
        if labels_by_pass
        else create_local_dataframe(edges.sparkSession, [], _LABELS_SCHEMA)
    )
    for previous_labels in reversed(labels_by_pass):
        joined = balanced_join(
            previous_labels,
            labels.toDF("component", "final"),
            ["component"],
            "left",
            row_id=["node"],
        )
        labels = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _make_component_labeller(
    edges_at_once: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` function that labels each ``a`` with its lowest-ranked reachable node per edge chunk."""

    def label_chunk(chunk: pa.Table) -> pa.RecordBatch:
        ids = np.concatenate([chunk["a"].to_numpy(), chunk["b"].to_numpy()])
        ranks = np.concatenate([chunk["rank_a"].to_numpy(), chunk["rank_b"].to_numpy()])
        _, first_indices, inverse = np.unique(
            ranks, return_index=True, return_inverse=True
        )
        nodes, (a, b) = ids[first_indices], np.split(inverse, 2)
        # Union-find on nodes indexed by rank: attach each root to its lowest neighbouring root, then compress paths.
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        sources = np.unique(a)
        return pa.record_batch(
            {"node": nodes[sources], "component": nodes[root[sources]]}
        )

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            buffer = pa.Table.from_batches(
                [batch] if buffer is None else [*buffer.to_batches(), batch]
            )
            while buffer.num_rows >= edges_at_once:
                yield label_chunk(buffer.slice(0, edges_at_once))
                buffer = buffer.slice(edges_at_once)
        if buffer is not None and buffer.num_rows:
            yield label_chunk(buffer)

    return label_partition
