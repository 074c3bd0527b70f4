"""Find groups of near-duplicate embeddings with a product-quantised index, verified by exact cosine similarity.

Identical vectors are deduplicated into one *node*. Each node is encoded in its nearest inverted list and probes several
lists. A list's members are compared with its queries in bounded tiles, using lookup tables for the distance to each
code. The true distance is smaller by at most the vector's quantisation error, so this filter has no false negatives;
only the choice of probes affects recall. The remaining candidates are reranked in double precision. Each tile returns
link counts and at most one link per node instead of all matching pairs.

All members of a dense cluster (the ``crowd`` column) are linked, so their links are counted without comparing them.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    first,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftleft,
    size,
    when,
    xxhash64,
)

from tidewell.llm.arrays import spanning_edges
from tidewell.llm.crowds import NO_CLUSTER, assign_clusters, find_cluster_centres
from tidewell.llm.quantizer import Index, Quantizer, l2_normalize
from tidewell.llm.tiles import in_tiles
from tidewell.operators.components import connected_components
from tidewell.operators.joins import balanced_join, sized
from tidewell.schema import LONG, columns
from tidewell.session import create_local_dataframe

_FINGERPRINT = ["vector_low", "vector_high"]
_FINDINGS = columns(node=LONG, n_links=LONG, peer=LONG)
# Tolerance for rounding error in the single-precision lookup table distances.
_SLACK = 1e-4


@dataclass(frozen=True)
class SearchConfig:
    """The cosine similarity threshold for a link, and the index parameters.

    Codebooks are trained on at most ``sample_rows`` vectors, but all vectors are indexed. Inverted lists hold
    ``list_size`` vectors on average, each code byte encodes ``code_width`` dimensions, and each side of a tile has
    about ``tile_rows`` rows. The number of probes is chosen to reach ``recall`` on the hardest pairs, those exactly at
    the threshold.
    """

    threshold: float = 0.95
    recall: float = 0.99
    sample_rows: int = 16_384
    list_size: int = 256
    code_width: int = 4
    tile_rows: int = 2048

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall <= 1):
            raise ValueError(
                "The threshold and the recall must be above 0 and at most 1"
            )


def find_embedding_duplicates(
    vectors: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``embedding``) row.

    Rows are linked only if their cosine similarity is verified to reach the threshold. ``n_links`` counts a row's
    direct links, ``component_id`` is the smallest id in its connected component, and ``kept`` flags the row with that id.

    Vectors that are null, empty or zero, or contain a null, NaN or infinity, have no links, and vectors of different
    dimensions are never linked. Identical vectors and duplicate rows are counted individually. A row with a null id is
    kept only if all ids in its component are null. Other columns are ignored, and empty input gives empty output.
    """
    vec_id = col("vec_id")
    embedding = col("embedding")
    is_valid = forall(embedding, lambda x: F.abs(x) < math.inf) & exists(
        embedding, lambda x: x != 0
    )
    fingerprint = {
        name: when(is_valid, xxhash64(lit(name), embedding)) for name in _FINGERPRINT
    }
    fingerprinted = vectors.select(
        vec_id.cast("long").alias("vec_id"), embedding
    ).withColumns(fingerprint)
    nodes = sized(
        fingerprinted.filter(is_valid)
        .groupBy(*_FINGERPRINT)
        .agg(
            F.min(vec_id).alias("first_id"),
            F.count("*").alias("copies"),
            first(embedding).alias("embedding"),
        )
        .withColumn("node", monotonically_increasing_id())
    ).rows
    links = create_local_dataframe(vectors.sparkSession, [], _FINDINGS)
    for dim, count in (
        nodes.groupBy(size(embedding)).count().filter("count > 1").collect()
    ):
        links = links.unionByName(
            _search_neighbours(nodes.filter(size(embedding) == dim), count, config)
        )
    links = sized(links).rows

    components = connected_components(
        links.select("node", "peer").dropna().toDF("a", "b")
    )
    linked = (
        links.groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
        .join(components, "node")
    )
    linked = sized(
        nodes.drop("embedding")
        .join(linked, "node", "left")
        .filter("copies > 1 OR n_links > 0")
    ).rows
    linked = linked.withColumn("component", coalesce("component", "node"))
    component_ids = linked.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    assignments = balanced_join(
        linked, component_ids, ["component"], row_id=["node"]
    ).select(
        *_FINGERPRINT,
        "component_id",
        (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
    )
    component_id = coalesce("component_id", vec_id)
    return balanced_join(
        fingerprinted.drop("embedding"),
        assignments,
        _FINGERPRINT,
        "left",
        row_id=["vec_id"],
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        vec_id.eqNullSafe(component_id).alias("kept"),
    )


def _search_neighbours(nodes: DataFrame, count: int, config: SearchConfig) -> DataFrame:
    """Search nodes of equal dimension. Each result row adds ``n_links`` to a ``node`` or links it to a ``peer``."""
    sampled = nodes.filter(pmod("vector_low", lit(count)) < config.sample_rows)
    sample = l2_normalize(
        _to_matrix(
            sampled.orderBy("vector_high")
            .limit(config.sample_rows)
            .select("embedding")
            .toArrow()[0]
        )
    )
    n_lists = math.ceil(count / config.list_size)
    fitted_index = Index.fit(
        sample, n_lists, config.code_width, config.threshold, config.recall
    )
    centres = find_cluster_centres(sample, config.threshold, config.list_size / count)
    index_bc, centres_bc = map(
        nodes.sparkSession.sparkContext.broadcast, (vars(fitted_index), centres)
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Index(**index_bc.value)
        for batch in filter(len, batches):
            unit_vectors = l2_normalize(_to_matrix(batch["embedding"]))
            quantizer = Quantizer(index.fine)
            probes = index.nearest_lists(unit_vectors)
            residuals = index.residuals(unit_vectors, probes[:, 0])
            codes = quantizer.encode(residuals)
            new_columns = {
                "crowd": assign_clusters(
                    unit_vectors, centres_bc.value, config.threshold
                ),
                "probes": list(probes),
                "code": list(map(bytes, codes.astype(np.uint8))),
                "error": np.linalg.norm(
                    residuals - quantizer.decode(codes, unit_vectors.shape[1]), axis=1
                ),
            }
            yield pa.record_batch(
                {**dict(zip(batch.schema.names, batch.columns)), **new_columns}
            )

    def search_tile(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, Index(**index_bc.value), config.threshold)

    inputs = nodes.select("node", "copies", "embedding")
    schema = f"{inputs.schema.toDDL()}, crowd long, probes array<long>, code binary, error double"
    encoded = sized(inputs.mapInArrow(encode_batches, schema)).rows.withColumn(
        "home", col("probes")[0]
    )
    tiled = in_tiles(
        _assign_search_groups(encoded), "group", "node", lit(1), config.tile_rows
    )
    tile_links = tiled.groupBy("group", "left_block", "right_block").applyInArrow(
        search_tile, _FINDINGS
    )
    return tile_links.unionByName(_link_within_clusters(encoded))


def _assign_search_groups(encoded: DataFrame) -> DataFrame:
    """Split each inverted list into one ``group`` per cluster and one for its unclustered members.

    Each query is replicated to every group of the lists it probes, except those of its own cluster.
    """
    cluster = col("crowd")
    members = encoded.withColumns({"list": col("home"), "left": lit(True)})
    list_clusters = (
        members.filter(cluster != NO_CLUSTER)
        .groupBy("list")
        .agg(collect_set(cluster).alias("crowds"))
    )
    probes = encoded.select(
        "node", "copies", "embedding", "home", cluster, explode("probes").alias("list")
    )
    targets = array_append(
        array_remove(coalesce("crowds", array()), cluster), NO_CLUSTER
    )
    queries = balanced_join(
        probes, list_clusters, ["list"], "left", row_id=["node"]
    ).withColumn("crowd", explode(targets))
    assignments = members.unionByName(
        queries.drop("crowds").withColumn("left", lit(False)), allowMissingColumns=True
    )
    return assignments.withColumn("group", shiftleft("list", 24) + cluster)


def _link_within_clusters(encoded: DataFrame) -> DataFrame:
    """Count the links within each cluster and link every member to the cluster's smallest node.

    There are fewer clusters than sample rows, so the per-cluster totals are safe to broadcast.
    """
    members = encoded.filter(col("crowd") != NO_CLUSTER)
    clusters = members.groupBy("crowd").agg(
        F.sum("copies").alias("total"), F.min("node").alias("peer")
    )
    return members.join(broadcast(clusters), "crowd").selectExpr(
        "node", "total - copies AS n_links", "peer"
    )


def _search_tile(tile: pa.Table, index: Index, threshold: float) -> pa.Table:
    """Match a block of queries against a block of one inverted list, returning link counts and spanning edges."""
    is_member = tile["left"].to_numpy()
    if is_member.all() or not is_member.any():
        return pa.table(dict.fromkeys(_FINDINGS.names, pa.array([], pa.int64())))
    members = tile.filter(is_member)
    queries = tile.filter(~is_member)
    codes = np.frombuffer(b"".join(members["code"].to_pylist()), np.uint8).reshape(
        len(members), -1
    )
    member_vectors, query_vectors = (
        l2_normalize(_to_matrix(side["embedding"])) for side in (members, queries)
    )
    member_nodes = members["node"].to_numpy()
    query_nodes = queries["node"].to_numpy()
    distances = Quantizer(index.fine).distances(
        codes, index.residuals(query_vectors, queries["list"].to_numpy())
    )
    is_candidate = (
        distances
        <= np.square(math.sqrt(2 - 2 * threshold) + members["error"].to_numpy())[
            :, None
        ]
        + _SLACK
    )

    # Nodes that probe each other's lists are compared twice. Deduplicate by keeping the pair whose query id is lower.
    home_lists, home_idx = np.unique(queries["home"].to_numpy(), return_inverse=True)
    is_mutual_probe = np.zeros((len(members), len(home_lists)), bool)
    for probe in _to_matrix(members["probes"]).T:
        is_mutual_probe |= probe[:, None] == home_lists
    is_candidate &= ~is_mutual_probe[:, home_idx] | (
        query_nodes < member_nodes[:, None]
    )

    rows = np.flatnonzero(is_candidate.any(axis=1))
    cols = np.flatnonzero(is_candidate.any(axis=0))
    is_linked = is_candidate[np.ix_(rows, cols)] & (
        member_vectors[rows] @ query_vectors[cols].T >= threshold
    )
    nodes = np.concatenate([member_nodes[rows], query_nodes[cols]])
    member_copies = members["copies"].to_numpy()[rows]
    query_copies = queries["copies"].to_numpy()[cols]
    n_links = np.concatenate([is_linked @ query_copies, member_copies @ is_linked])
    link_rows, link_cols = np.nonzero(is_linked)
    peers, edge_nodes = spanning_edges(
        member_nodes[rows][link_rows], query_nodes[cols][link_cols]
    )
    counts = pa.table(
        [nodes, n_links, pa.nulls(len(nodes), pa.int64())], _FINDINGS.names
    ).filter(n_links > 0)
    return pa.concat_tables(
        [
            counts,
            pa.table([edge_nodes, np.zeros_like(edge_nodes), peers], _FINDINGS.names),
        ]
    )


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)
