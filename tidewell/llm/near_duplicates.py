"""Near-duplicate detection with circulant MinHash LSH, verified by exact Jaccard similarity.

1. Texts with identical shingle sets are deduplicated to one representative, however many there are.
2. The remaining texts are candidates if they share an LSH *bucket*, one band of their signatures. Each bucket's most
   central member is its *pivot*. Buckets with the same pivot form a *candidate group* (the ``circle`` column).
3. Each text is compared with its most central pivot and any pivot that covers at least a fifth of its buckets. A
   matching pivot becomes its *label*. This resolves nearly every group with about one comparison per text.
4. Groups that still have multiple labels are compared in full, in bounded tiles that emit at most one edge per text.

Every candidate pair is therefore either compared or known to be connected, without materializing the pairs.
"""

from collections.abc import Iterator
from dataclasses import replace
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_distinct,
    explode,
    first,
    greatest,
    lit,
    struct,
    xxhash64,
)

from tidewell.llm.arrays import change_mask, spanning_edges, rebatch_by_key
from tidewell.llm.frames import restore_columns, stash_columns
from tidewell.llm.shingles import (
    SKETCH_SCHEMA,
    SimilarityConfig,
    count_shared_shingles,
    shingle_sets,
    sketch,
)
from tidewell.llm.text import apply_text_udf, pieces
from tidewell.llm.tiles import in_tiles
from tidewell.llm.workers import cache_per_worker
from tidewell.operators.components import connected_components
from tidewell.operators.joins import balanced_join, sized
from tidewell.session import materialize, release_intermediates

# Approximate number of texts per tile side. Fewer fit if they have more than ``_SHINGLES_PER_TEXT`` shingles.
TILE_TEXTS = 256

_SHINGLES_PER_TEXT = 512
_LIKELY_PIVOTS = 5
# Groups with more than this many tiles of unmatched texts are pruned first. This saves work without changing results.
_CROWD_TILES = 4
_SET = ["set_low", "set_high"]
_SEAT = ["circle", "doc_id", "label", "left"]


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_texts: int = TILE_TEXTS,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Shingles are 64-bit hashes of n-grams of lowercased, whitespace-delimited words. Two texts are connected if the
    Jaccard similarity of their full shingle sets is at or above the ``similarity`` threshold. ``component_id`` is the
    smallest id in the connected component, and the document with that id is marked ``kept``.

    A text shorter than the shingle size has one shingle of all its words. Null, empty and blank texts have none and
    never match. Rows that share an id are treated as one document with all of their edges. Rows with a null id are
    not compared and are kept with a null component. Other columns are ignored. Empty input gives empty output.
    """
    doc_id = col("doc_id")
    texts = docs.select(doc_id.cast("long").alias("doc_id"), "text")
    permutations = cache_per_worker(
        docs.sparkSession,
        lambda cfg: SimilarityConfig(**cfg).permutations(),
        vars(similarity),
    )
    sketch_col = apply_text_udf(
        lambda batch: sketch(batch, similarity, permutations()), SKETCH_SCHEMA
    )
    sketches = materialize(
        texts.select("doc_id", sketch_col.alias("sketch")).select("doc_id", "sketch.*")
    )

    valid = sketches.filter((col("n_shingles") > 0) & doc_id.isNotNull())
    unique_sketches = materialize(
        valid.groupBy(*_SET, "n_shingles").agg(
            F.min(doc_id).alias("doc_id"),
            F.max(doc_id).alias("last_id"),
            first("bands").alias("bands"),
        )
    )
    duplicated = unique_sketches.filter(doc_id != col("last_id")).select(
        *_SET, doc_id.alias("a")
    )
    exact_edges = balanced_join(
        valid.select(*_SET, doc_id.alias("b")), duplicated, _SET, row_id=["b"]
    ).select("a", "b")
    edges = sized(
        exact_edges.unionByName(
            _find_verified_edges(
                _build_candidate_groups(unique_sketches), texts, similarity, tile_texts
            )
        )
    ).rows
    release_intermediates(docs.sparkSession)

    members = sized(connected_components(edges)).rows
    min_ids = members.groupBy("component").agg(F.min("node").alias("component_id"))
    assignments = balanced_join(
        members, min_ids, ["component"], row_id=["node"]
    ).select("node", "component_id")
    joined = balanced_join(
        sketches,
        assignments.toDF("doc_id", "component_id"),
        ["doc_id"],
        "left",
        row_id=_SET,
    )
    component = coalesce("component_id", doc_id)
    is_canonical = doc_id.eqNullSafe(component)
    return joined.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_near_duplicates`` keeps, deduplicated on id and text."""
    doc_status = (
        find_near_duplicates(docs, similarity)
        .dropna()
        .groupBy("doc_id", "kept")
        .count()
    )
    flagged = sized(
        doc_status.filter(~col("kept") | (col("count") > 1)).drop("count"),
        repeats=bool_or("kept"),
    )
    rows = stash_columns(docs, doc_id=col("doc_id").cast("long"), text="text")
    retained = balanced_join(rows, flagged, ["doc_id"], "left_anti", row_id=["text"])
    if flagged.stats["repeats"]:
        repeated = balanced_join(
            rows, flagged.rows.filter("kept"), ["doc_id"], "left_semi", row_id=["text"]
        )
        retained = retained.unionByName(repeated.dropDuplicates(["doc_id", "text"]))
    return restore_columns(retained, docs, "text")


def _build_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Return one row per text and group (``circle``), with its bucket ``count`` there and the pivot's ``centrality``.

    Centrality is the sum of a text's bucket sizes, which favours an original over its edited copies.
    """
    entries = sketches.select("doc_id", "n_shingles", explode("bands").alias("bucket"))
    shared_buckets = entries.groupBy("bucket").count().filter(col("count") > 1)
    members = balanced_join(
        entries, shared_buckets, ["bucket"], row_id=["doc_id"], row_counts="count"
    )
    members = sized(
        members.withColumn("own", F.sum("count").over(Window.partitionBy("doc_id")))
    ).rows
    most_central = F.max(
        struct(col("own").alias("centrality"), col("doc_id").alias("circle"))
    )
    pivots = (
        members.groupBy("bucket")
        .agg(most_central.alias("pivot"))
        .select("bucket", "pivot.*")
    )
    groups = balanced_join(members, pivots, ["bucket"], row_id=["doc_id"])
    return sized(
        groups.groupBy("circle", "centrality", "doc_id", "n_shingles").count()
    ).rows


def _find_verified_edges(
    groups: DataFrame, texts: DataFrame, similarity: SimilarityConfig, tile_texts: int
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect all near-duplicates within each candidate group."""
    doc_id = col("doc_id")
    pivot_id = col("circle")
    best_pivot = F.max(struct("centrality", "circle"))["circle"].alias("circle")
    candidates = sized(
        groups.groupBy("doc_id").agg(
            best_pivot, F.max("n_shingles").alias("n_shingles")
        )
    )
    texts = sized(
        balanced_join(
            texts, candidates, ["doc_id"], "left_semi", row_id=["text"]
        ).distinct()
    ).rows

    def compare(seats: DataFrame) -> DataFrame:
        release_intermediates(seats.sparkSession)
        return _compared(
            in_tiles(seats, "circle", "doc_id", _text_weight(), tile_texts),
            texts,
            similarity,
        )

    likely_matches = groups.filter(
        col("count") * _LIKELY_PIVOTS >= similarity.bands
    ).select(candidates.rows.columns)
    non_pivots = (
        candidates.rows.union(likely_matches)
        .filter(doc_id != pivot_id)
        .withColumn("left", lit(False))
    )
    pivots = non_pivots.select(
        pivot_id.alias("doc_id"), pivot_id, lit(True).alias("left")
    )
    both_sides = sized(
        non_pivots.unionByName(pivots, allowMissingColumns=True).distinct()
    ).rows
    pivot_edges = sized(compare(both_sides.withColumn("label", doc_id))).rows

    endpoints = pivot_edges.select(
        pivot_id.alias("label"), explode(array("a", "b")).alias("doc_id")
    )
    labels = sized(
        endpoints.filter(doc_id != col("label"))
        .groupBy(doc_id)
        .agg(F.min("label").alias("label"))
    )
    pivot_labels = replace(labels, rows=labels.rows.toDF("circle", "pivot_label"))
    labelled = balanced_join(groups, labels, ["doc_id"], "left", row_id=["circle"])
    labelled = balanced_join(
        labelled, pivot_labels, ["circle"], "left", row_id=["doc_id"]
    )
    label = coalesce("label", doc_id)
    is_unmatched = (label != coalesce("pivot_label", pivot_id)).alias("left")
    members = materialize(
        labelled.select(
            "circle", "doc_id", "n_shingles", label.alias("label"), is_unmatched
        )
    )
    members = _prune_candidate_groups(
        members, texts, similarity, _CROWD_TILES * tile_texts
    )
    remaining_edges = compare(
        members.filter("left").unionByName(members.withColumn("left", lit(False)))
    )
    return pivot_edges.unionByName(remaining_edges).select("a", "b")


def _prune_candidate_groups(
    seats: DataFrame, texts: DataFrame, similarity: SimilarityConfig, crowd: int
) -> DataFrame:
    """Prune comparisons that cannot match from groups whose unmatched texts have a total weight above ``crowd``.

    ``seats`` has one row per group member. Members that cannot gain an edge, such as pages that share only a long
    passage, are dropped. Members of a large label that cannot match another large label, such as two versions of one
    form, go on the right side only. All small-label members must therefore go on the left, even with the pivot's label.
    """
    unmatched_weights = (
        seats.filter("left")
        .groupBy("circle")
        .agg(F.sum(_text_weight()).alias("weight"))
    )
    oversized = sized(unmatched_weights.filter(col("weight") > crowd))
    if not oversized.count:
        return seats
    to_prune, unchanged = (
        balanced_join(seats, oversized, ["circle"], how, row_id=["doc_id"])
        for how in ("semi", "anti")
    )

    def compute_shingles(batch: list[bytes]) -> pa.Array:
        signed = [
            hashes.view(np.int64)
            for hashes in shingle_sets(batch, similarity.shingle_words)
        ]
        return pa.array(signed, pa.list_(pa.int64()))

    member_texts = texts.join(to_prune, "doc_id", "semi")
    sets = materialize(
        member_texts.select(
            "doc_id", apply_text_udf(compute_shingles, "array<long>").alias("shingles")
        )
    )
    viable = _filter_viable_candidates(to_prune, sets, similarity)
    large_labels = sized(
        viable.groupBy("label")
        .agg(count_distinct("doc_id").alias("size"))
        .filter(col("size") > crowd)
    )
    large_members, small_members = (
        balanced_join(viable, large_labels, ["label"], how, row_id=["doc_id"])
        for how in ("semi", "anti")
    )
    viable_large = _filter_viable_candidates(large_members, sets, similarity)
    right_only = large_members.join(
        viable_large, ["circle", "doc_id"], "anti"
    ).withColumn("left", lit(False))
    left_side = small_members.withColumn("left", lit(True))
    return materialize(
        reduce(DataFrame.unionByName, [unchanged, left_side, viable_large, right_only])
    )


def _filter_viable_candidates(
    seats: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the group members in ``seats`` that could match a member with a different label.

    Such a pair can share only shingles that occur under multiple labels. That upper bound on the overlap must meet
    the threshold against the smallest viable set in the group.
    """
    labelled = seats.select("doc_id", "label").distinct().join(sets, "doc_id")
    exploded = labelled.select("doc_id", "label", explode("shingles").alias("shingle"))
    cross_label = (
        exploded.groupBy("shingle")
        .agg((F.min("label") < F.max("label")).alias("contested"))
        .filter("contested")
    )
    shared_shingles = balanced_join(
        exploded, cross_label.select("shingle"), ["shingle"], "semi", row_id=["doc_id"]
    )

    size = col("n_shingles")
    max_overlap = col("count")
    with_counts = seats.join(shared_shingles.groupBy("doc_id").count(), "doc_id")
    viable = materialize(
        with_counts.filter(similarity.reached(max_overlap, size + max_overlap))
    )
    viable = balanced_join(
        viable,
        viable.groupBy("circle").agg(F.min(size).alias("smallest")),
        ["circle"],
        row_id=["doc_id"],
    )
    return viable.filter(
        similarity.reached(max_overlap, size + col("smallest"))
    ).select(seats.columns)


def _text_weight() -> Column:
    return greatest(col("n_shingles") / _SHINGLES_PER_TEXT, lit(1.0))


def _compared(
    seats: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Match each tile's two sides by exact Jaccard similarity and return spanning edges (``circle``, ``a``, ``b``)."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "tile"):
            tile_ids, group_ids, doc_ids, labels, left_flags = (
                table[name].to_numpy() for name in ("tile", *_SEAT)
            )
            sets = (
                hashes
                for batch in pieces(table["text"])
                for hashes in shingle_sets(batch, similarity.shingle_words)
            )
            edges = []
            for start, end in pairwise(
                [*np.flatnonzero(change_mask(tile_ids)), len(tile_ids)]
            ):
                tile_sets, is_left = [
                    next(sets) for _ in range(start, end)
                ], left_flags[start:end]
                sizes = np.array([len(shingles) for shingles in tile_sets])
                overlap = count_shared_shingles(tile_sets, is_left, labels[start:end])
                rows, columns = np.nonzero(
                    (overlap > 0)
                    & similarity.reached(
                        overlap, sizes[is_left, None] + sizes[~is_left]
                    )
                )
                a, b = spanning_edges(
                    doc_ids[start:end][is_left][rows],
                    doc_ids[start:end][~is_left][columns],
                )
                edges.append([np.full(len(a), group_ids[start]), a, b])
            yield pa.record_batch(
                list(np.concatenate(edges, axis=1)), ["circle", "a", "b"]
            )

    tile = xxhash64("circle", "left_block", "right_block").alias("tile")
    return (
        seats.select(tile, *_SEAT)
        .join(
            texts.withColumn("text", col("text").cast("string").cast("binary")).hint(
                "merge"
            ),
            "doc_id",
        )
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(compare_tiles, "circle long, a long, b long")
    )
