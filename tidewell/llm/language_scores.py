"""Score the likelihood of each text under language models trained on the corpus itself."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log10, log2

from tidewell.llm.context_tree import fit_context_tree
from tidewell.llm.key_counts import BROADCAST_KEYS, KeyTable, count_keys, sum_over_keys
from tidewell.llm.text import split_words

_END_TOKEN = 0


def score_language(
    docs: DataFrame,
    learn: Column,
    depth: int = 4,
    max_broadcast_keys: int = BROADCAST_KEYS,
) -> DataFrame:
    """Score every text with models trained on all rows where ``learn`` is true, without pruning or sampling.

    Returns ``doc_id``, ``learned`` and the following columns:

    - ``score``, the log10 probability of the lowercased bytes and end token under a context tree of ``depth`` bytes,
      and ``bits_per_byte``, the equivalent code length, which is high for noise and low for repetitive text.
    - ``base_score``, a baseline log10 probability of the ``n_tokens`` tokens (words and end token) under a unigram
      model with add-one smoothing and one extra count for unknown words. ``train_tokens`` is the number of training
      tokens, and ``n_known`` is the number of the text's tokens seen in training.

    Null text is treated as empty and has only the end token. Texts are never truncated. Duplicate rows and rows with a
    null id are counted and scored individually. Rows where ``learn`` is null are excluded from training, and with no
    training data each byte costs 8 bits. Other columns are ignored, and empty input gives empty output.
    """
    texts = docs.select("doc_id", "text", coalesce(learn, lit(False)).alias("learn"))
    counts = count_keys(texts, _tokenize)
    count = col("count")
    train_tokens, vocab_size = counts.agg(
        coalesce(F.sum(count), lit(0)), count_if(count > 0)
    ).first()
    unigrams = KeyTable(
        _tokenize,
        counts.withColumn(
            "value", log10((count + 1) / (train_tokens + vocab_size + 1))
        ),
    )
    return sum_over_keys(
        texts, max_broadcast_keys, words=unigrams, bytes=fit_context_tree(texts, depth)
    ).select(
        "doc_id",
        col("learn").alias("learned"),
        col("words_keys").alias("n_tokens"),
        col("words_known").alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        col("words_sum").alias("base_score"),
        col("bytes_sum").alias("score"),
        (-col("bytes_sum") * log2(lit(10.0)) / col("bytes_keys")).alias(
            "bits_per_byte"
        ),
    )


def _tokenize(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    tokens = np.insert(words.hashes.view(np.int64), words.bounds[1:], _END_TOKEN)
    return tokens, words.bounds + np.arange(len(texts) + 1)
