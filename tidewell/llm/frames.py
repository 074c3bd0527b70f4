"""Pass a caller's columns through an operator without column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def stash_columns(docs: DataFrame, **working_columns: Column | str) -> DataFrame:
    """Add ``working_columns`` and give the original columns of ``docs`` temporary names to avoid collisions."""
    return docs.select("*", *working_columns.values()).toDF(
        *map(_stashed_column_name, range(len(docs.columns))), *working_columns
    )


def restore_columns(
    rows: DataFrame, docs: DataFrame, *names: str, **computed_columns: Column
) -> DataFrame:
    """Restore the stashed columns of ``docs`` and add the result columns, replacing any with the same name."""
    results = {name: col(name) for name in names} | computed_columns
    restored = [
        results.get(name.lower(), col(_stashed_column_name(i))).alias(name)
        for i, name in enumerate(docs.columns)
    ]
    input_names = {name.lower() for name in docs.columns}
    return rows.select(
        *restored,
        *(
            column.alias(name)
            for name, column in results.items()
            if name not in input_names
        ),
    )


def _stashed_column_name(place: int) -> str:
    return f"_stowed_{place}"
