"""Helpers for building small test corpora. All texts, labels and vectors are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tidewell.session import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

# Names that collide with output and intermediate columns, including a case variant, plus a name that needs quoting.
CONFLICTING_COLUMNS = (
    "size Target chunk draw position epoch slot shard line lines removed n_lines spans found n_hit cut count kept "
    "label circle left key row scores quality_score matches licenses node copies learn _stowed_0 key_0 a.b"
).split()


def table(spark: SparkSession, rows, schema: str = DOCUMENTS_SCHEMA) -> DataFrame:
    return create_local_dataframe(spark, rows, StructType.fromDDL(schema))


def documents(spark: SparkSession, texts) -> DataFrame:
    return table(spark, [(doc_id, text, "web") for doc_id, text in enumerate(texts)])


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def random_text(seed: object, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def mutate_text(text: str, seed: object, n_replacements: int) -> str:
    rng = random.Random(str(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = f"new{rng.random()}"
    return " ".join(words)


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def sorted_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\r\n\v\f", None),
    (4, "One", None),
    (5, "ÉTÉ à Paris\x00nul \U0001f30a <|endoftext|> it's\x1fdone.", "b"),
    (6, random_text("long", 120_000), "b"),
    (7, "x" * 20_000, "é"),
    (-8, random_text("repeated", 30), "a"),
    (-8, random_text("repeated", 30), "a"),
    (2**62, random_text("one id", 20), "b"),
    (2**62, random_text("two texts", 25), ""),
    (None, random_text("no id", 40), "a"),
    (None, None, None),
]
