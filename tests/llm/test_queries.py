"""Tests for the jobs and the corpus pipeline against the sample tables."""

import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    random_text,
    table,
    with_conflicting_columns,
)
from tidewell.llm import queries, queries_sql
from tidewell.llm.decontamination import find_leaks
from tidewell.sources.inputs import read_table


@pytest.mark.parametrize(
    "job, query",
    [
        (queries.near_duplicates, queries_sql.NEAR_DUPLICATES),
        (queries.benchmark_leaks, queries_sql.BENCHMARK_LEAKS),
        (queries.boilerplate_removal, queries_sql.BOILERPLATE_REMOVAL),
    ],
    ids=["near_duplicates", "benchmark_leaks", "boilerplate_removal"],
)
def test_jobs_match_sql_under_executor_loss(
    spark, sample_dir, losing_executors, job, query
):
    assert_same_rows(job(spark, sample_dir), run_sql(sample_dir, query))


def test_unigram_scores_match_sql(spark, sample_dir):
    scores = (
        queries.language_scores(spark, sample_dir)
        .drop("score", "bits_per_byte")
        .toArrow()
    )
    folds = ", ".join(
        f"({doc_id}, {zlib.crc32(str(doc_id).encode()) % 7 == 2})"
        for doc_id in scores["doc_id"].to_pylist()
    )
    setup_sql = (
        f"CREATE TABLE folds AS FROM (VALUES {folds}) AS given(doc_id, held_out);"
    )
    assert_same_rows(
        scores, run_sql(sample_dir, setup_sql + queries_sql.UNIGRAM_SCORES)
    )


def test_held_out_accuracy_of_quality_and_toxicity_classifiers(spark, large_dir):
    labeled_df = queries.quality_scores(spark, large_dir).join(
        read_table(spark, large_dir, "labels"), "doc_id"
    )
    held_out_df = labeled_df.where("held_out")
    accuracy_df = held_out_df.selectExpr(
        "avg(int(predicted = quality))", "avg(int(int(toxic_score > 0.5) = toxic))"
    )
    quality_accuracy, toxicity_accuracy = accuracy_df.first()
    assert quality_accuracy > 0.99 and toxicity_accuracy > 0.97


def test_detects_license_notices_in_sample_data(spark, sample_dir):
    markers = {
        "MIT": "MIT License",
        "Apache-2.0": "Apache License",
        "GPL-3.0": "GNU General",
        "CC-BY-NC-4.0": "CC BY-NC",
    }
    docs = read_table(spark, sample_dir, "documents")
    scanned_rows = (
        queries.license_scan(spark, sample_dir).join(docs, "doc_id").collect()
    )
    for license_id, marker in markers.items():
        expected_ids = {row.doc_id for row in scanned_rows if marker in row.text}
        assert (
            expected_ids
            and {row.doc_id for row in scanned_rows if license_id in row.licenses}
            == expected_ids
        )


@pytest.mark.parametrize(
    "job", [queries.source_mix, queries.boilerplate_removal, queries.shard_placement]
)
def test_native_jobs_need_no_python_workers(spark, small_dir, capsys, job):
    job(spark, small_dir).explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


@pytest.mark.parametrize(
    "job", [queries.benchmark_leaks, queries.quality_scores, queries.license_scan]
)
def test_scans_avoid_shuffles_and_read_each_text_once(spark, small_dir, capsys, job):
    job(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert (
        "Exchange" not in plan
        and plan.count("EvalPython") == 1
        and "struct<doc_id:bigint,text:string>" in plan
    )


def test_each_pipeline_stage_produces_expected_output(spark, sample_dir, tmp_path):
    stage_dfs = [read_table(spark, sample_dir, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, stage_dfs[-1], sample_dir).write.parquet(str(tmp_path / name))
        stage_dfs.append(spark.read.parquet(str(tmp_path / name)))
    raw_df, filtered_df, deduplicated_df, clean_df, mixed_df, tokens_df = stage_dfs
    assert all(df.dtypes == raw_df.dtypes for df in stage_dfs[:-1])

    labels = read_table(spark, sample_dir, "labels")
    benchmark = read_table(spark, sample_dir, "benchmark")
    before, after = (
        Counter(df.join(labels, "doc_id")["quality", "toxic"].collect())
        for df in (raw_df, filtered_df)
    )
    high_quality_retention, low_quality_retention, toxic_retention = (
        after[label] / before[label] for label in ((1, 0), (0, 0), (1, 1))
    )
    assert (
        high_quality_retention >= 0.98
        and low_quality_retention <= 0.05
        and toxic_retention <= 0.2
    )
    assert (
        deduplicated_df.count()
        == deduplicated_df.select("text").distinct().count()
        < filtered_df.select("text").distinct().count()
    )

    leaks_df = find_leaks(deduplicated_df, benchmark)
    assert (
        not leaks_df.where("n_hit > 0").isEmpty()
        and find_leaks(clean_df, benchmark).where("n_hit > 0").isEmpty()
    )
    assert (
        leaks_df.where("n_hit = 0").select(raw_df.columns).exceptAll(clean_df).isEmpty()
    )
    assert (
        clean_df.where("n_chars != length(text)").isEmpty()
        and mixed_df.subtract(clean_df).isEmpty()
    )

    ordered_ids = [
        row.doc_id
        for row in mixed_df.orderBy(
            "_metadata.file_name", "_metadata.row_index"
        ).collect()
    ]
    assert set(Counter(ordered_ids).values()) == {1, 2}
    assert [row.doc_id for row in tokens_df.orderBy("start").collect()] == ordered_ids


@pytest.mark.parametrize(
    "rows, doc_ids",
    [(EDGE_CASE_ROWS, {4, 5, 6, 7, 2**62, None}), ([], set())],
    ids=["odd", "none"],
)
def test_pipeline_handles_edge_case_rows_and_empty_input(
    spark, tmp_path, rows, doc_ids
):
    tables = {
        "documents": with_conflicting_columns(
            table(spark, rows).selectExpr(
                "*", "string(null) lang", "bigint(null) n_chars"
            )
        ),
        "labels": table(
            spark, [(4, None, None)], "doc_id long, quality int, toxic int"
        ),
        "benchmark": table(
            spark,
            [(1, random_text("repeated", 30)), (None, None)],
            "item_id long, text string",
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    } == doc_ids
