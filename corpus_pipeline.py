"""Training data pipeline: filter, deduplicate, decontaminate, mix and tokenize raw documents.

Each stage reads the previous stage's full output from Parquet on shared storage, so an executor failure requires
recomputing at most one stage. Every stage except the last returns the columns of ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, when

from tidewell.llm import queries
from tidewell.llm.classifier import fit_classifiers, with_scores
from tidewell.llm.curriculum import assign_schedules_round_robin, build_training_mix
from tidewell.llm.decontamination import remove_leaks
from tidewell.llm.frames import restore_columns, stash_columns
from tidewell.llm.near_duplicates import drop_near_duplicates
from tidewell.llm.token_files import read_digests, stored_order, write_token_files
from tidewell.session import new_scratch_path
from tidewell.sources.inputs import read_table

MAX_TOXICITY = 0.5


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality and toxic documents using classifiers trained on ``labels``.

    Null and empty texts are scored too, and identical texts get the same result. Without labels, all rows are kept.
    """
    labels = read_table(spark, sf_dir, "labels").filter(queries.assign_fold(5) != 0)
    scored = with_scores(
        stash_columns(docs, text="text"),
        fit_classifiers(docs, labels, ("quality", "toxic")),
    )
    meets_thresholds = (col("quality_score") >= queries.MIN_QUALITY) & (
        col("toxic_score") <= MAX_TOXICITY
    )
    return restore_columns(scored.filter(meets_thresholds), docs, "text")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates at 80% five-word shingle similarity and keep the document with the smallest ID in each.

    Duplicate rows are reduced to one. Rows with no words or a null ID are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove text spans that match ``benchmark`` and drop documents that are mostly contaminated.

    ``n_chars`` is recomputed for modified texts. Other rows, including those with null or empty text, are unchanged.
    """
    cleaned = remove_leaks(
        stash_columns(docs, text="text", n_chars="n_chars", length=length("text")),
        read_table(spark, sf_dir, "benchmark"),
    )
    n_chars = when(length("text") < col("length"), length("text")).otherwise(
        col("n_chars")
    )
    return restore_columns(cleaned, docs, "text", n_chars=n_chars)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to match its weight, and sort the documents into training order.

    A null source is treated as its own source. Texts with no words are dropped.
    """
    stashed = stash_columns(docs, doc_id="doc_id", text="text", source="source")
    mixed = build_training_mix(
        stashed,
        assign_schedules_round_robin(docs, queries.SCHEDULES),
        queries.MIX_BUDGET,
        queries.MAX_EPOCHS,
    )
    return restore_columns(mixed, docs, "text")


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents in stored order into a new shared directory and return the location of each document copy.

    A null or empty text is encoded as a single EOS token.
    """
    path = new_scratch_path(spark, "tokens")
    write_token_files(
        docs, path, queries.tokenizer_file(), queries.EOS_TOKEN_ID, order=stored_order()
    )
    return read_digests(spark, path).withColumn("folder", lit(path))


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", drop_near_copies),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``.

    Long texts are not truncated, extra columns are passed through, and empty input produces empty output.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
