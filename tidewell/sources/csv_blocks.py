"""Parse CSV files that are too large for one task from blocks split at arbitrary byte offsets.

Spark's built-in reader cannot split a file with multiline quoted fields. Here, the text before each block's first
boundary is moved to the preceding block in two passes: the first aligns blocks to line boundaries, producing *pages*,
and the second aligns pages to record boundaries. They are then parsed like any small file. No task holds more than one
block plus one record.

Rows are ordered within each ``file_id`` by ``page``, a struct whose ``section`` field groups a bounded number of rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    encode,
    expr,
    instr,
    left,
    length,
    lit,
    max_by,
    nullif,
    regexp_substr,
    shiftright,
    size,
    sort_array,
    struct,
    substr,
    when,
)

from tidewell.operators.joins import balanced_join
from tidewell.operators.ordered import (
    CHUNK_COLUMN,
    with_adjacent_values,
    with_running_total,
)
from tidewell.session import materialize
from tidewell.sources import csv_files

_FILE, _PAGE = ["file_id"], ["page"]
_FIRST_PAGE = f"named_struct('section', {-(2**62)}, 'number', 0L)"
_REST_OF_RECORD = (
    rf'\A{csv_files.QUOTED_TEXT}"[^,\n]*+(?:,{csv_files.CLOSED_FIELD})*+\n'
)


def parse_blocks(blocks: DataFrame, is_latin1: bool) -> DataFrame:
    """Parse the ``content`` of a single file's blocks, in ``block_no`` order, into sheets with ``file_id`` 1."""
    page = struct(
        shiftright("block_no", 12).alias("section"), col("block_no").alias("number")
    )
    # Latin-1 round-trips any bytes, so a UTF-8 character split across blocks survives until its line is reassembled.
    fragments = blocks.select(
        page.alias("page"), decode("content", "ISO-8859-1").alias("text")
    )
    sentinel_page = blocks.sparkSession.sql(f"SELECT {_FIRST_PAGE} AS page, '' AS text")
    fragments = fragments.unionByName(sentinel_page).withColumn(
        "file_id", lit(1).cast("long")
    )
    pages = _realign_boundaries(fragments, nullif(instr("text", "\n"), lit(0)))
    text = (
        col("text")
        if is_latin1
        else csv_files.decode_content(encode("text", "ISO-8859-1"), lit(False))
    )
    without_bom = when(
        col("page") == expr(_FIRST_PAGE), csv_files.strip_byte_order_mark(text)
    ).otherwise(text)
    return parse_pages(pages.withColumn("text", without_bom))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse the pages of one or more files into sheets. Each page's ``text`` must consist of complete lines."""
    pages = materialize(pages)
    quote_states = materialize(_compute_quote_states(pages))
    unclosed = (
        quote_states.groupBy(_FILE)
        .agg(max_by("ends_inside", "page").alias("unclosed"))
        .filter("unclosed")
    )
    valid_pages = balanced_join(pages, unclosed, _FILE, "left_anti", row_id=_PAGE)
    flagged = balanced_join(
        valid_pages,
        quote_states.filter("starts_inside"),
        [*_FILE, *_PAGE],
        "left",
        row_id=_PAGE,
    )
    boundary = when(
        col("starts_inside"), length(regexp_substr("text", lit(_REST_OF_RECORD)))
    ).otherwise(0)
    parsed = _realign_boundaries(flagged, boundary).select(
        *_FILE, *_PAGE, csv_files.split_records(col("text")).alias("records")
    )
    batches = materialize(parsed).filter(size("records") > 0)

    sizes = _with_section_chunk(
        batches.select(*_FILE, *_PAGE, size("records").alias("size"))
    )
    offsets = with_running_total(
        sizes, _FILE, _PAGE, col("size"), "first_record_no"
    ).drop("size", "_total")
    file_metadata = batches.groupBy(_FILE).agg(
        csv_files.parse_header("min_by(records[0], page)").alias("header"),
        (F.sum(size("records")) - 1).alias("record_count"),
    )
    numbered = balanced_join(batches, offsets, [*_FILE, *_PAGE], row_id=_PAGE)
    sheets = balanced_join(numbered, file_metadata, _FILE, row_id=_PAGE).drop("page")

    unparsed = (
        quote_states.select(_FILE)
        .subtract(batches.select(_FILE).distinct())
        .join(unclosed, _FILE, "left")
    )
    empty = csv_files.create_empty_sheets(
        unparsed, when(col("unclosed"), csv_files.UNCLOSED_QUOTE)
    ).drop("unclosed")
    return empty.unionByName(sheets, allowMissingColumns=True)


def _realign_boundaries(fragments: DataFrame, boundary: Column) -> DataFrame:
    """Move each fragment's first ``boundary`` characters to the nearest preceding fragment that has a boundary.

    A fragment with a null boundary is moved in full.
    """
    fragments = fragments.select(*_FILE, *_PAGE, "text", boundary.alias("at"))
    pos = col("at")
    prefixes = _with_section_chunk(
        fragments.withColumn("text", coalesce(left("text", pos), "text"))
    )
    prefixes = with_adjacent_values(
        prefixes, _FILE, _PAGE, when(pos.isNotNull(), col("page")), previous="owner"
    )
    suffixes = fragments.filter(pos.isNotNull()).withColumns(
        {"text": substr("text", pos + 1), "owner": col("page")}
    )
    merged_text = array_join(
        sort_array(collect_list(struct("page", "text")))["text"], ""
    )
    assigned = prefixes.unionByName(suffixes).withColumn(
        "owner", coalesce("owner", expr(_FIRST_PAGE))
    )
    return (
        assigned.groupBy(*_FILE, "owner")
        .agg(merged_text.alias("text"))
        .withColumnRenamed("owner", "page")
    )


def _compute_quote_states(pages: DataFrame) -> DataFrame:
    """Compute whether each page starts (``starts_inside``) and ends (``ends_inside``) inside a quoted field.

    In well-formed CSV, this is the parity of the number of pages so far that toggle the quote state. A stray quote in
    an unquoted field is literal, so a page may also end in the same state however it starts, which resets the count.
    """
    from_outside = col("from_outside")
    from_inside = col("from_inside")
    transitions = pages.select(
        *_FILE,
        *_PAGE,
        csv_files.ends_in_quotes(col("text")).alias("from_outside"),
        csv_files.ends_in_quotes(concat(lit('"'), "text")).alias("from_inside"),
    )
    toggle = (from_outside & ~from_inside).cast("long")
    toggle_counts = with_running_total(
        _with_section_chunk(materialize(transitions)), _FILE, _PAGE, toggle, "swaps"
    )
    parity_offset = when(
        from_outside == from_inside, from_outside.cast("long") + col("swaps")
    )
    filled = with_adjacent_values(
        _with_section_chunk(toggle_counts),
        _FILE,
        _PAGE,
        parity_offset,
        previous="fixed",
    )
    starts_inside = (coalesce("fixed", lit(0)) + col("swaps")) % 2 == 1
    ends_inside = when(starts_inside, from_inside).otherwise(from_outside)
    return filled.select(
        *_FILE,
        *_PAGE,
        starts_inside.alias("starts_inside"),
        ends_inside.alias("ends_inside"),
    )


def _with_section_chunk(pages: DataFrame) -> DataFrame:
    return pages.withColumn(CHUNK_COLUMN, col("page.section"))
