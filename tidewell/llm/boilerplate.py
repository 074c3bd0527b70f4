"""Remove boilerplate lines shared by many sites. Runs entirely in the JVM.

A line repeated within one site may be content, but one that appears on many sites is a banner, a menu or a legal
footer. Distinct sites per line are estimated with HyperLogLog sketches, which are built per task and merged during
aggregation, so even a line that appears everywhere costs one small sketch per task. Exact counts are computed only for
lines whose estimate is too close to the threshold to be reliable.

Text is split on line feeds. Lines are trimmed of surrounding whitespace and compared by a 64-bit hash.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from tidewell.llm.frames import restore_columns, stash_columns
from tidewell.operators.joins import balanced_join, prefilter_by_key_hash, sized
from tidewell.session import materialize

# Estimates within this many standard errors of the threshold are replaced by exact counts.
ERROR_MARGIN_SIGMAS = 6


def find_boilerplate_lines(
    docs: DataFrame,
    min_sites: int = 5,
    site: Column | str = "source",
    precision: int = 12,
) -> DataFrame:
    """Return the hash (``line``) of each non-blank line that appears on at least ``min_sites`` sites.

    ``n_sites`` is the distinct site count, and ``exact`` indicates whether it is exact or estimated. Each sketch has at
    most ``2 ** precision`` registers. Rows with a null site are ignored.
    """
    if min_sites < 1:
        raise ValueError("A line is found on one site at least")
    site_texts = docs.select(site, "text").toDF("site", "text").dropna()
    occurrences = _explode_line_hashes(
        site_texts.withColumn("site", xxhash64("site")), "site"
    ).drop("number")
    margin = 1 + min_sites * ERROR_MARGIN_SIGMAS * 1.04 / 2 ** (precision / 2)
    n_sites = col("n_sites")
    estimates = occurrences.groupBy("line").agg(
        hll_sketch_estimate(hll_sketch_agg("site", precision)).alias("n_sites")
    )
    candidates = materialize(estimates.filter(n_sites >= min_sites - margin))

    borderline = sized(candidates.filter(n_sites < min_sites + margin).select("line"))
    # Deduplicate to one row per line and site, regardless of how often the line occurs.
    pairs = prefilter_by_key_hash(occurrences, borderline, ["line"]).distinct()
    exact_counts = (
        pairs.groupBy("line")
        .agg(count("*").alias("n_sites"))
        .filter(n_sites >= min_sites)
    )
    confirmed = exact_counts.join(borderline.hinted(), "line", "left_semi").withColumn(
        "exact", lit(True)
    )
    return (
        candidates.filter(n_sites >= min_sites + margin)
        .withColumn("exact", lit(False))
        .unionByName(confirmed)
    )


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 5,
    site: Column | str = "source",
    precision: int = 12,
) -> DataFrame:
    """Remove every line found by ``find_boilerplate_lines`` from ``text``, leaving other lines unchanged.

    Adds ``n_lines`` (the original line count) and ``n_removed``, replacing any columns with those names. Null text
    stays null, and text with all lines removed becomes empty; null and empty texts have zero lines. Rows with a null
    site or ``doc_id`` are also cleaned. Duplicate rows are cleaned identically and do not increase site counts. Cost
    is linear in text length. Empty input returns an empty DataFrame.
    """
    boilerplate = find_boilerplate_lines(docs, min_sites, site, precision).select(
        "line"
    )
    # The id hash spreads duplicate texts across tasks, and the text hash distinguishes rows that share an id.
    join_keys = {"id_hash": xxhash64("doc_id"), "text_hash": xxhash64("text")}
    rows = stash_columns(docs, text="text", **join_keys)
    matches = balanced_join(
        _explode_line_hashes(rows, *join_keys),
        boilerplate,
        ["line"],
        "left_semi",
        row_id=[*join_keys, "number"],
    )
    removals = matches.groupBy(*join_keys).agg(collect_set("number").alias("removed"))

    lines, removed = col("lines"), col("removed")
    retained_indices = array_except(sequence(lit(0), size(lines) - 1), removed)
    retained_lines = transform(retained_indices, lambda i: lines[i])
    return restore_columns(
        rows.join(sized(removals).hinted(), list(join_keys), "left").withColumn(
            "lines", split("text", "\n")
        ),
        docs,
        text=when(removed.isNull(), col("text")).otherwise(
            array_join(retained_lines, "\n")
        ),
        n_lines=when(col("text") != "", size(lines)).otherwise(0).cast("long"),
        n_removed=coalesce(array_size(removed), lit(0)).cast("long"),
    )


def _explode_line_hashes(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per non-blank line, with ``keep_cols``, the line's index (``number``) and its hash (``line``)."""
    trimmed = btrim("content", lit(string.whitespace))
    lines = df.select(
        *keep_cols, posexplode(split("text", "\n")).alias("number", "content")
    )
    return lines.filter(trimmed != "").select(
        *keep_cols, "number", xxhash64(trimmed).alias("line")
    )
