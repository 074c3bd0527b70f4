from pyspark.sql.functions import lit, parse_url

from tests.llm.corpus import EDGE_CASE_ROWS, sorted_rows, table
from tidewell.llm.boilerplate import remove_boilerplate, find_boilerplate_lines


def test_removes_lines_by_distinct_site_count_not_frequency(spark):
    rows = [
        (1, "Menu\nFirst story\n\nOur slogan\n  Menu\r\nTwo sites", "a"),
        (2, "Menu\n\nTwo sites", "b"),
        (3, "\tMenu", "c"),
        (4, "\nTwo sites\nmenu\nMenu", None),
        *[(5, "Our slogan\n\nMenu", "a")] * 9,
    ]
    assert sorted_rows(
        remove_boilerplate(table(spark, rows), min_sites=3).drop("source")
    ) == [
        (1, "First story\n\nOur slogan\nTwo sites", 6, 2),
        (2, "\nTwo sites", 3, 1),
        (3, "", 1, 1),
        (4, "\nTwo sites\nmenu", 4, 1),
        *[(5, "Our slogan\n", 3, 1)] * 9,
    ]


def test_uses_exact_counts_when_sketch_estimate_is_near_threshold(
    spark, nothing_is_small
):
    site_counts = [10, *range(190, 211), 900]
    pages = [
        (
            n,
            "\n".join(f"on {n_sites}" for n_sites in site_counts if n < n_sites),
            f"https://{n}.example/x",
        )
        for n in range(900)
    ]
    docs = table(spark, pages)
    host = parse_url("source", lit("HOST"))
    lines = find_boilerplate_lines(docs, 200, host, precision=6).collect()
    assert sorted(row.n_sites for row in lines if row.exact) == list(range(200, 211))
    assert sum(not row.exact for row in lines) == 1
    first_doc = (
        remove_boilerplate(docs, 200, host, precision=6).filter("doc_id = 0").first()
    )
    assert first_doc.text == "\n".join(
        f"on {n_sites}" for n_sites in site_counts if n_sites < 200
    )


def test_handles_document_with_many_lines(spark):
    docs = table(
        spark,
        [(1, "\n".join(f"ad\nline {i}" for i in range(60_000)), "a"), (2, "ad", "b")],
    )
    cleaned = remove_boilerplate(docs, min_sites=2).filter("doc_id = 1").first()
    assert cleaned.text == "\n".join(f"line {i}" for i in range(60_000))


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    cleaned = remove_boilerplate(odd_docs, min_sites=1).select(
        "doc_id", "text", "lines"
    )
    expected = [
        (doc_id, "" if text and source is not None else text, "mine")
        for doc_id, text, source in EDGE_CASE_ROWS
    ]
    assert sorted_rows(cleaned) == sorted_rows(expected)
    assert remove_boilerplate(no_docs).isEmpty()
