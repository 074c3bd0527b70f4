"""Parse CSV files whose headers may differ from file to file.

Spark's CSV source applies one schema to all files by position, so it would silently misalign columns that differ in
order or number. This module splits files into records and fields with regular expressions in the JVM, and resolves
fields by name against each file's own header.

Fields are comma-delimited, records end with LF or CRLF, and empty lines are skipped. Double-quoted fields may contain
commas, line breaks and doubled quotes. Backslashes are literal, and a byte order mark is stripped.

Parsed files are represented as *sheets*: rows with the file's metadata columns plus

- ``header``: the column names, or null if the file has no records at all;
- ``record_count``: the number of records in the file, excluding the header;
- ``records``: a batch of consecutive raw records, covering the whole file unless it is very large;
- ``first_record_no``: the index of the first record in the batch, where the header is record 0;
- ``fault``: the reason the file cannot be parsed, or null. A file with a fault has no header or records.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    coalesce,
    col,
    decode,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    when,
)

from tidewell.functions.text import null_if_missing
from tidewell.operators.projection import fence, repartition_for_compute

MAX_SHEET_RECORDS = 10_000

UNCLOSED_QUOTE = "unclosed_quote"

# All repetition is possessive. Java's regex engine would otherwise recurse and overflow the stack on long fields.
QUOTED_TEXT = r'(?:[^"]++|"")*+'
CLOSED_FIELD = rf'(?:"{QUOTED_TEXT}"|(?!"))[^,\n]*+'
_ENDS_IN_QUOTES = rf'\A(?:{CLOSED_FIELD}[,\n])*+"{QUOTED_TEXT}\z'
_FIELD = rf'(?:"{QUOTED_TEXT}")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
_FIELD_AND_COMMA = rf'((?:"{QUOTED_TEXT}")?+[^,]*+),'
_UNQUOTE_PATTERN = r'\A"|"("?)'
_BYTE_ORDER_MARK = r"\A(?:\x{FEFF}|\xEF\xBB\xBF)"


def parse_files(files: DataFrame, is_latin1: Column) -> DataFrame:
    """Parse the complete file in each row's ``content`` into one sheet, decoding as UTF-8 unless ``is_latin1``."""
    text = coalesce(
        strip_byte_order_mark(decode_content(col("content"), is_latin1)), lit("")
    )
    decoded = fence(files.withColumn("text", text).drop("content"), "text")
    validated = decoded.withColumn(
        "fault", when(ends_in_quotes(col("text")), UNCLOSED_QUOTE)
    )
    parsed = validated.withColumn(
        "records", split_records(when(isnull("fault"), col("text")).otherwise(""))
    )
    metadata_cols = {
        "header": parse_header("get(records, 0)"),
        "record_count": greatest(size("records") - 1, lit(0)).cast("long"),
        "first_record_no": lit(0).cast("long"),
    }
    return fence(
        fence(parsed.drop("text"), "fault", "records").withColumns(metadata_cols),
        "header",
    )


def create_empty_sheets(files: DataFrame, fault: Column) -> DataFrame:
    """Create an empty sheet with the given ``fault`` for each file."""
    sheets = parse_files(
        files.withColumn("content", lit(None).cast("binary")), lit(False)
    )
    return sheets.withColumn("fault", fault.cast("string"))


def split_large_sheets(
    sheets: DataFrame, max_records: int = MAX_SHEET_RECORDS
) -> DataFrame:
    """Split and repartition sheets with more than ``max_records`` records. Other sheets are not shuffled."""
    is_large = size("records") > max_records
    start = col("start")
    offsets = sequence(lit(0), size("records") - 1, lit(max_records))
    batch = {
        "records": F.slice("records", start + 1, max_records),
        "first_record_no": col("first_record_no") + start,
    }
    batches = (
        sheets.filter(is_large)
        .withColumn("start", explode(offsets))
        .withColumns(batch)
        .drop("start")
    )
    return sheets.filter(~is_large).unionByName(
        repartition_for_compute(batches, "file_id", "first_record_no")
    )


def read_records(sheets: DataFrame, *sheet_cols: Column | str) -> DataFrame:
    """Return one row per data record with ``record_no``, ``fields`` and ``sheet_cols`` (evaluated once per sheet)."""
    projected = sheets.select(*sheet_cols, "first_record_no", "records")
    sheet_col_names = projected.columns[:-2]
    exploded = projected.select(
        *sheet_col_names,
        "first_record_no",
        posexplode("records").alias("place", "record"),
    )
    numbered = exploded.withColumn(
        "record_no", col("first_record_no") + col("place")
    ).filter("record_no > 0")
    return fence(
        numbered.select(
            *sheet_col_names, "record_no", expr(_split_fields("record")).alias("fields")
        )
    )


def find_column_number(name: str) -> Column:
    """Return the 1-based position of the first exact match for ``name`` in a sheet's header, or 0 if there is none."""
    return array_position("header", name).cast("int")


def with_fields(records: DataFrame, *names: str) -> DataFrame:
    """Replace the 1-based position in each named column with the record's unquoted field at that position.

    The result is null if the field does not exist or holds a missing-value marker.
    """
    extracted = records.withColumns(
        {name: expr(_unquote(f"get(fields, {name} - 1)")) for name in names}
    )
    return fence(extracted).withColumns({name: null_if_missing(name) for name in names})


def decode_content(content: Column, is_latin1: Column) -> Column:
    """Decode bytes as Latin-1 or UTF-8. Invalid UTF-8 is replaced so that one corrupt file cannot fail a load."""
    return when(is_latin1, decode(content, "ISO-8859-1")).otherwise(
        make_valid_utf8(content.cast("string"))
    )


def strip_byte_order_mark(text: Column) -> Column:
    """Strip a leading UTF-8 byte order mark, whether it was decoded as UTF-8 or Latin-1."""
    return regexp_replace(text, _BYTE_ORDER_MARK, "")


def ends_in_quotes(text: Column) -> Column:
    """Return whether CSV text ends inside an unclosed quoted field."""
    return text.contains('"') & text.rlike(_ENDS_IN_QUOTES)


def split_records(text: Column) -> Column:
    """Split CSV text into an array of raw record strings, skipping empty lines."""
    return array_remove(regexp_extract_all(text, lit(_RECORD), 1), "")


def parse_header(record_sql: str) -> Column:
    """Parse column names from the header record given by the SQL expression ``record_sql``."""
    return expr(f"transform({_split_fields(record_sql)}, name -> {_unquote('name')})")


def _split_fields(record_sql: str) -> str:
    quote_aware_split = (
        f"regexp_extract_all({record_sql} || ',', r'{_FIELD_AND_COMMA}', 1)"
    )
    return f"""if(contains({record_sql}, '"'), {quote_aware_split}, split({record_sql}, ','))"""


def _unquote(field_sql: str) -> str:
    return f"""if(startswith({field_sql}, '"'), regexp_replace({field_sql}, r'{_UNQUOTE_PATTERN}', '$1'), {field_sql})"""
