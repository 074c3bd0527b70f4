"""Jobs that run each operator with its production settings on a directory of ``<table>.parquet`` inputs.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``embeddings`` (vec_id, embedding). Every job returns one row per document or vector.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_max,
    array_min,
    asc_nulls_last,
    col,
    crc32,
    sha2,
    size,
)

from tidewell.llm.boilerplate import remove_boilerplate
from tidewell.llm.classifier import fit_classifiers, with_scores
from tidewell.llm.curriculum import assign_schedules_round_robin, plan_mix
from tidewell.llm.decontamination import find_leaks
from tidewell.llm.embedding_duplicates import find_embedding_duplicates
from tidewell.llm.language_scores import score_language
from tidewell.llm.license_templates import RESTRICTED
from tidewell.llm.licenses import scan_licenses
from tidewell.llm.near_duplicates import find_near_duplicates
from tidewell.llm.sharding import assign_shards, shard_names
from tidewell.llm.shingles import SimilarityConfig
from tidewell.llm.token_files import read_digests, write_token_files
from tidewell.session import new_scratch_path
from tidewell.sources.inputs import read_table

# Sources get weights 5, 2 and 1 round-robin. Over training, these decay, peak halfway and ramp up, respectively.
SCHEDULES = ((7.5, 5.0, 2.5), (1.0, 3.0, 1.0), (0.25, 0.75, 2.25))
MIX_BUDGET = 1.5
MAX_EPOCHS = 2.0
MIN_QUALITY = 0.3
SHARDS = 64
EOS_TOKEN_ID = 2


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 0.85 Jaccard similarity of five-word shingles and flag the one to keep per cluster."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(threshold=0.85)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count and positions in the training mix, ordered by first use."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(
        docs, assign_schedules_round_robin(docs, SCHEDULES), MIX_BUDGET, MAX_EPOCHS
    )
    position_cols = array_min("positions").alias("first_position"), array_max(
        "positions"
    ).alias("last_position")
    report = plan.select(
        "doc_id", "size", "source_size", "target", "taken", *position_cols
    )
    return report.orderBy(asc_nulls_last("first_position"), "doc_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination by 10-gram overlap. Shorter items must match in full."""
    return find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a lookup table slot and a shard."""
    return assign_shards(read_table(spark, data_dir, "documents"), shard_names(SHARDS))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's log probability under context tree and unigram models trained on 6/7 of the documents."""
    scores = score_language(
        read_table(spark, data_dir, "documents"), learn=assign_fold(7) != 2
    )
    return scores.withColumn("learned", ~col("learned")).withColumnRenamed(
        "learned", "held_out"
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from each text."""
    return remove_boilerplate(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_removed", "text"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality and toxicity with classifiers trained on 80% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    score = col("quality_score")
    models = fit_classifiers(
        docs,
        read_table(spark, data_dir, "labels").filter(assign_fold(5) != 0),
        ("quality", "toxic"),
    )
    return with_scores(docs, models).select(
        "doc_id",
        (assign_fold(5) == 0).alias("held_out"),
        score.alias("score"),
        (score >= MIN_QUALITY).cast("int").alias("predicted"),
        "toxic_score",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count at cosine similarity >= 0.95, its cluster, and whether it is kept."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token ids to a new shared scratch directory and read back each document's location in the files."""
    path = new_scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"), path, tokenizer_file(), EOS_TOKEN_ID
    )
    return read_digests(spark, path)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect license notices in each document and flag documents with a restrictive license."""
    restricted = array_contains("matches.category", RESTRICTED).alias("restricted")
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", "licenses", restricted, "matches"
    )


def assign_fold(n_folds: int) -> Column:
    """Assign each ``doc_id`` to a fold by CRC32, so other tools can reproduce the split."""
    return crc32(col("doc_id").cast("string")) % n_folds


def tokenizer_file() -> str:
    """Return the path of the byte-level BPE vocabulary, based on the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
