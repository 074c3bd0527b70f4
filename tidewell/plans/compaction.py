"""Compaction of the small files written by batch loads and streams into a sorted signal table."""

import logging
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, input_file_name, lit

from tidewell.sources.layout import with_partition, get_sort_columns
from tidewell.sources.tables import Table
from tidewell.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ROWS_PER_TASK = 4_000_000


@dataclass(frozen=True)
class CompactionResult:
    """File and row counts before and after. ``to_expire`` lists unreferenced directories left for storage cleanup."""

    files_before: int
    rows_before: int
    files_after: int
    rows_after: int
    to_expire: list[str]


def compact(
    warehouse: Warehouse, rows_per_task: int = ROWS_PER_TASK
) -> CompactionResult:
    """Rewrite the signal table sorted by feature type and time, with one file per month or per full task.

    The new files are committed atomically, so an interruption never loses or duplicates rows. Batch loads and streams
    can append concurrently, and their record of committed writes is preserved.

    The replaced files are no longer referenced. Those written by this ``warehouse`` instance are deleted immediately,
    which fails any query still reading them. Files from earlier runs are never deleted, and shared files are neither
    deleted nor listed in ``to_expire``.
    """
    table = warehouse.signals
    file_count, row_count = _size(table)

    def range_partition(signals: DataFrame) -> DataFrame:
        keyed = with_partition(signals)
        return keyed.repartitionByRange(
            max(math.ceil(row_count / rows_per_task), 1),
            *get_sort_columns(keyed),
            "signal_id",
        )

    _, replaced_parts = table.compact(range_partition)
    to_expire = [
        part.location
        for part in replaced_parts
        if not part.is_shared and not table.folder.discard(part.location)
    ]
    result = CompactionResult(
        file_count,
        row_count,
        *_size(table),
        [f"{table.folder.path}/{name}" for name in to_expire],
    )
    log.info("%s", result)
    return result


def with_file_positions(signals: DataFrame) -> DataFrame:
    """Add the file path (``data_file``) and 1-based row number in that file (``file_row``) to a compacted table."""
    if not signals.inputFiles():
        return signals.withColumns(
            {"data_file": lit(""), "file_row": lit(1).cast("long")}
        )
    return signals.selectExpr(
        "*", "_metadata.file_path AS data_file", "_metadata.row_index + 1 AS file_row"
    )


def _size(table: Table) -> tuple[int, int]:
    df = table.read().select(input_file_name().alias("file"))
    return tuple(df.agg(count_distinct("file"), count("*")).first())
