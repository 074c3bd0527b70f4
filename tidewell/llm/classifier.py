"""Train classifiers on labelled documents and score the whole corpus, for quality or any other binary label."""

from collections.abc import Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    when,
    xxhash64,
)

from tidewell.llm import nbsvm
from tidewell.llm.frames import restore_columns, stash_columns
from tidewell.llm.text import apply_text_udf
from tidewell.operators.joins import sized


def fit_classifiers(
    docs: DataFrame,
    labels: DataFrame,
    targets: Sequence[str] = ("quality",),
    sample_rows: int = 20_000,
    sample_bytes: int = 32 << 20,
    cost: float = 0.1,
) -> dict[str, np.ndarray]:
    """Fit one model per target. ``targets`` are 0/1 columns of ``labels``, which is joined to ``docs`` on ``doc_id``.

    Models use only the text. They are fitted on a deterministic random sample of whole labelled documents, limited to
    ``sample_rows`` rows and ``sample_bytes`` of text. ``cost`` is the SVM penalty for margin violations.

    Null labels, conflicting labels and labels with no matching document are ignored. Duplicate rows count once, and
    null text is treated as empty. With no labels, every score is 0.5.
    """
    label_cols = [f"label_{i}" for i in range(len(targets))]
    binary_labels = labels.select(
        "doc_id",
        *(
            col(name).cast("boolean").alias(alias)
            for name, alias in zip(targets, label_cols)
        ),
    )

    def extract_features(texts: list[bytes]) -> pa.Array:
        feature_ids, offsets = nbsvm.features(texts)
        return pa.ListArray.from_arrays(offsets, feature_ids.astype(np.int32))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        sample = pa.Table.from_batches(batches)
        examples = [features.values.to_numpy() for features in sample["features"]]
        for i, label in enumerate(sample.select(label_cols).columns):
            model = nbsvm.fit(
                list(compress(examples, label.is_valid().to_numpy())),
                label.drop_null().to_numpy(),
                cost,
            )
            nonzero = np.flatnonzero(model)
            yield pa.record_batch(
                {
                    "target": np.full(len(nonzero), i),
                    "feature": nonzero,
                    "weight": model[nonzero],
                }
            )

    texts = _sample_labelled_texts(docs, binary_labels, sample_rows, sample_bytes)
    sample = texts.select(
        "draw",
        *label_cols,
        apply_text_udf(extract_features, "array<int>").alias("features"),
    )
    single_partition = sample.repartition(1).sortWithinPartitions("draw")
    coefficients = single_partition.mapInArrow(
        fit, "target long, feature long, weight float"
    )
    target, feature, weight = (
        column.to_numpy() for column in coefficients.toArrow().columns
    )
    models = np.zeros((len(targets), nbsvm.INTERCEPT + 1), np.float32)
    models[target, feature] = weight
    return dict(zip(targets, models))


def with_scores(docs: DataFrame, models: dict[str, np.ndarray]) -> DataFrame:
    """Add or replace a ``<target>_score`` column for each model, holding the probability that the label is 1.

    Rows are scored independently on their full text, without a shuffle, so identical texts get the same score. Null and
    empty texts have no features and are scored by the intercept alone. Empty input returns an empty DataFrame. Each
    model adds 8 MiB to the broadcast.
    """
    broadcast_models = docs.sparkSession.sparkContext.broadcast(list(models.values()))
    score_cols = [f"{target}_score" for target in models]

    def score(texts: list[bytes]) -> pa.Array:
        feature_ids, offsets = nbsvm.features(texts)
        scores = np.column_stack(
            [
                nbsvm.predict(model, feature_ids, offsets)
                for model in broadcast_models.value
            ]
        )
        return pa.ListArray.from_arrays(
            len(score_cols) * np.arange(len(texts) + 1), scores.ravel()
        )

    scored = stash_columns(docs, scores=apply_text_udf(score, "array<double>"))
    return restore_columns(
        scored,
        docs,
        **{name.lower(): col("scores")[i] for i, name in enumerate(score_cols)},
    )


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample the labelled texts with the lowest hash (``draw``), up to both limits. Only sampled text is shuffled."""
    label_cols = labels.columns[1:]
    sample_hash = xxhash64("text", "doc_id").alias("draw")
    key_cols = ["draw", "doc_id"]
    consistent_labels = labels.groupBy("doc_id").agg(
        *(when(F.min(c) == F.max(c), F.min(c)).alias(c) for c in label_cols)
    )
    sizes = docs.select(
        "doc_id", sample_hash, coalesce(octet_length("text"), lit(0)).alias("size")
    ).distinct()
    labelled = sized(
        sizes.filter(col("size") <= max_bytes).join(
            consistent_labels.dropna("all", subset=label_cols), "doc_id"
        )
    )
    # Each task emits its own top-k rows for the limit, so first filter out hashes too high to be selected.
    candidates = labelled.rows.filter(
        (col("draw") / 2.0**64 + 0.5) * labelled.count <= 2 * max_rows + 100
    )
    sampled = (
        candidates.orderBy(key_cols)
        .limit(max_rows)
        .withColumn("total", F.sum("size").over(Window.orderBy(key_cols)))
    )
    selected = broadcast(sampled.filter(col("total") <= max_bytes))
    return (
        docs.select("doc_id", sample_hash, "text").join(selected, key_cols).distinct()
    )
