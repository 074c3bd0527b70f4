"""Parquet tables with atomic, idempotent writes.

Each write goes to a new subfolder, a *part*, which becomes visible once it has a numbered entry in the ``_commits``
log. Partial writes are therefore never read. A write may carry a *label* as its idempotency key: repeating it under the
same label is a no-op, so loads and streams can restart after a failure. For streaming labels, ``<name>@<batch>``, only
the latest is tracked. An open table reads only new log entries and never lists its folder.

Files are never overwritten, so running queries keep a consistent snapshot. Each table supports one writer at a time,
though compaction may run concurrently with that writer's appends.
"""

import json
import re
import threading
from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, count_if, lit, when
from pyspark.sql.types import BooleanType, StructType

from tidewell.functions.times import epoch_day
from tidewell.operators.dedupe import last_per_key
from tidewell.operators.joins import SizedTable, sized
from tidewell.schema import LONG, columns
from tidewell.session import create_local_dataframe
from tidewell.sources.folders import Folder, literal_pattern
from tidewell.sources.layout import (
    EXCLUDED_PARTITION,
    PARTITION,
    compute_partition_id,
    with_partition,
    get_sort_columns,
)


@dataclass(frozen=True)
class TableCommit:
    """Metadata for one write, which supersedes the ``replaces`` partitions (all if None) in parts up to ``covers``.

    ``location`` is relative to the table's folder, unless the files are shared with another table. Unknown statistics
    for shared files are None. ``days`` holds the minimum and maximum epoch day of the rows.
    """

    location: str
    rows: int | None = None
    highest_id: int | None = None
    partitions: Sequence[int] | None = None
    days: Sequence[int] | None = None
    set_aside: int = 0
    number: int = 0
    label: str = ""
    covers: int = 0
    replaces: Sequence[int] | None = ()

    @property
    def is_shared(self) -> bool:
        """Whether the files belong to another table."""
        return self.rows is None


class Table:
    """A Parquet table backed by a commit log. If ``schema`` is omitted, it is inferred from the written data.

    A ``monthly`` table is partitioned by the month of its ``timestamp``, and by ``feature_type`` if it has one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        id_column: str | None = None,
        monthly: bool = False,
    ):
        self.spark = spark
        self.schema = schema
        self.id_column = id_column
        self.monthly = monthly
        self.folder = Folder(spark, path)
        self._commits = Folder(spark, f"{self.folder.path}/_commits")
        self._parts: list[TableCommit] = []
        self._labelled: dict[str, TableCommit] = {}
        self._shared_ids: dict[str, int | None] = {}
        self._lock = threading.RLock()

    def parts(self) -> list[TableCommit]:
        """Return the table's active parts, oldest first."""
        with self._lock:
            self._catch_up()
            return list(self._parts)

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        latest_part = self.written(label)
        return latest_part is not None and _parse_label(
            latest_part.label
        ) >= _parse_label(label)

    def written(self, label: str) -> TableCommit | None:
        """Return the part committed under this label, or the stream's latest part for a streaming label."""
        self.parts()
        return self._labelled.get(_parse_label(label)[0])

    def highest_id(self) -> int:
        """Return the maximum value of ``id_column``, or 0 if there is none."""
        with self._lock:
            max_ids = [
                self._shared_id(part) if part.is_shared else part.highest_id
                for part in self.parts()
            ]
        return max((max_id for max_id in max_ids if max_id is not None), default=0)

    def read(self, label: str | None = None) -> DataFrame:
        """Read the current snapshot, or only the rows ``written`` under ``label``."""
        return (
            self._current(self.parts())
            if label is None
            else self.read_parts([self.written(label)])
        )

    def read_partitions(
        self, partitions: Collection[int], days: Collection[int] | None = None
    ) -> DataFrame:
        """Read the given partitions without listing or opening files in other partitions.

        If ``days`` is given, also skip parts whose date range contains none of those days.
        """
        return self._current(self.parts(), set(partitions), days and sorted(days))

    def read_parts(
        self, parts: Sequence[TableCommit], schema: StructType | None = None
    ) -> DataFrame:
        """Read the given parts as written, committed or not. Pass ``schema`` to include extra stored columns."""
        return self._load(
            [path for part in parts for path in self._paths(part, part.partitions)],
            schema,
        )

    def read_set_aside(
        self, part: TableCommit, schema: StructType | None = None
    ) -> DataFrame:
        """Read the rows that were written with a part but excluded from the table."""
        return self._load(
            self._paths(part, [EXCLUDED_PARTITION] if part.set_aside else []), schema
        )

    def append(self, rows: DataFrame, label: str = "") -> int:
        """Append rows and return the row count, or 0 if ``label`` is already committed."""
        return (
            0
            if self.has(label)
            else self.commit(self.write(self._arranged(rows)), label)
        )

    def replace(self, rows: DataFrame, label: str = "") -> int:
        """Replace the table's contents with ``rows``, which may be derived from the table itself."""
        return (
            0
            if self.has(label)
            else self.commit(self.write(self._arranged(rows)), label, replaces=None)
        )

    def replace_partitions(self, partitions: Collection[int], rows: DataFrame) -> int:
        """Atomically drop the given partitions and append ``rows``. Other partitions are not rewritten."""
        return self.commit(
            self.write(self._arranged(rows)), replaces=sorted(partitions)
        )

    def compact(
        self, repartition: Callable[[DataFrame], DataFrame]
    ) -> tuple[TableCommit, list[TableCommit]]:
        """Compact all parts into one, using ``repartition`` to distribute the rows across tasks.

        Return the new part and the parts it replaces. Concurrently appended rows are preserved.
        """
        parts = self.parts()
        compacted_part = self.write(repartition(self._current(parts)))
        self.commit(
            compacted_part, replaces=None, covers=parts[-1].number if parts else 0
        )
        return compacted_part, parts

    def adopt(self, path: str) -> None:
        """Add the Parquet table at ``path`` by reference. Its files are shared and never modified."""
        self.commit(TableCommit(Folder(self.spark, path).absolute()))

    def write(self, rows: DataFrame) -> TableCommit:
        """Write rows to a new part without repartitioning. The part is not visible until it is committed.

        Monthly tables require a ``PARTITION`` column. Rows in ``EXCLUDED_PARTITION`` never appear in the table.
        """
        location = self.folder.new_name("part")
        is_included = (
            col(PARTITION) != EXCLUDED_PARTITION if self.monthly else lit(True)
        )
        metrics = {"rows": count_if(is_included), "set_aside": count_if(~is_included)}
        if self.id_column:
            metrics["highest_id"] = F.max(when(is_included, col(self.id_column)))
        if self.monthly:
            rows = rows.sortWithinPartitions(*get_sort_columns(rows))
            day = when(is_included, epoch_day())
            metrics["days"] = array(F.min(day), F.max(day))
            metrics["partitions"] = collect_set(when(is_included, col(PARTITION)))
        observation = Observation()
        writer = rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ).write
        writer.parquet(
            f"{self.folder.path}/{location}",
            partitionBy=PARTITION if self.monthly else None,
        )
        return TableCommit(location, **observation.get)

    def commit(
        self,
        part: TableCommit,
        label: str = "",
        replaces: Sequence[int] | None = (),
        covers: int | None = None,
    ) -> int:
        """Commit a written part and return its row count."""
        self._commits.create()
        while True:
            latest_version = self._parts[-1].number if self.parts() else 0
            covered_version = latest_version if covers is None else covers
            part = replace(
                part,
                number=latest_version + 1,
                label=label,
                replaces=replaces,
                covers=covered_version,
            )
            # A full replacement carries the labels forward, so earlier log entries never need to be read again.
            labelled_parts = (
                [vars(labelled_part) for labelled_part in self._labelled.values()]
                if replaces is None
                else []
            )
            entry = json.dumps({"part": vars(part), "labelled": labelled_parts})
            if self._commits.publish_text(f"{part.number:09d}.json", entry):
                return part.rows

    def _catch_up(self) -> None:
        known_version = self._parts[-1].number if self._parts else 0
        version = self._last_commit(known_version)
        entries = []
        while version > known_version:
            entry = json.loads(self._commits.read_text(f"{version:09d}.json"))
            entries.append(
                (
                    TableCommit(**entry["part"]),
                    [TableCommit(**fields) for fields in entry["labelled"]],
                )
            )
            if entry["part"]["replaces"] is None:
                known_version = max(known_version, entry["part"]["covers"])
            version -= 1
        for part, labelled_parts in reversed(entries):
            self._labelled.update(
                (_parse_label(commit.label)[0], commit)
                for commit in (*labelled_parts, part)
                if commit.label
            )
            if part.replaces is None:
                self._parts = [
                    prior_part
                    for prior_part in self._parts
                    if prior_part.number > part.covers
                ]
            self._parts.append(part)

    def _shared_id(self, part: TableCommit) -> int | None:
        if part.location not in self._shared_ids:
            self._shared_ids[part.location] = (
                self.read_parts([part]).agg(F.max(self.id_column)).first()[0]
            )
        return self._shared_ids[part.location]

    def _last_commit(self, version: int) -> int:
        """Find the latest commit number by exponential search, which relies on commits being numbered without gaps."""
        step, is_doubling = 1, True
        while step:
            exists = self._commits.has(f"{version + step:09d}.json")
            version = version + step * exists
            is_doubling = is_doubling and exists
            step = 2 * step if is_doubling else step // 2
        return version

    def _arranged(self, rows: DataFrame) -> DataFrame:
        if self.schema is not None:
            rows = rows.select(*self.schema.names).to(self.schema)
        return (
            with_partition(rows).hint("rebalance", PARTITION) if self.monthly else rows
        )

    def _current(
        self,
        parts: Sequence[TableCommit],
        partitions: set[int] | None = None,
        days: Sequence[int] = (),
    ) -> DataFrame:
        """Read rows not superseded by later parts. Shared files have no partition folders, so they are filtered."""
        paths = []
        filtered_dfs = []
        replaced_partitions = set()
        for part in reversed(parts):
            if part.partitions is not None:
                if not (days and part.rows) or bisect_left(
                    days, part.days[0]
                ) < bisect_left(days, part.days[1] + 1):
                    active_partitions = set(part.partitions) - replaced_partitions
                    paths += self._paths(
                        part,
                        (
                            active_partitions
                            if partitions is None
                            else active_partitions & partitions
                        ),
                    )
            elif replaced_partitions or partitions is not None:
                partition_id = compute_partition_id(self.schema.names)
                predicate = (
                    ~partition_id.isin(*replaced_partitions)
                    if partitions is None
                    else partition_id.isin(*(partitions - replaced_partitions))
                )
                filtered_dfs.append(self.read_parts([part]).filter(predicate))
            else:
                paths += self._paths(part, None)
            replaced_partitions.update(part.replaces or ())
        return reduce(
            DataFrame.unionByName,
            (
                filtered_dfs + [self._load(paths)]
                if paths or not filtered_dfs
                else filtered_dfs
            ),
        )

    def _paths(
        self, part: TableCommit, partitions: Collection[int] | None
    ) -> list[str]:
        root = literal_pattern(
            part.location if part.is_shared else f"{self.folder.path}/{part.location}"
        )
        if partitions is None or (
            partitions
            and not part.set_aside
            and set(partitions) == set(part.partitions)
        ):
            return [root]
        return [f"{root}/{PARTITION}={partition}" for partition in partitions]

    def _load(
        self, paths: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        schema = schema or self.schema
        if not paths and schema is None:
            raise FileNotFoundError(f"Nothing has been written to {self.folder.path}")
        if not paths:
            return create_local_dataframe(self.spark, [], schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*paths, recursiveFileLookup=True)


def _parse_label(label: str) -> tuple[str, int]:
    if not (match := re.fullmatch(r"([A-Za-z0-9_-]*)(?:@([0-9]+))?", label)):
        raise ValueError(
            f"A label holds only letters, digits, '_' and '-', unlike {label!r}"
        )
    return match[1], int(match[2] or 0)


class KeyedTable:
    """A merge-on-read table with one row per key. Updates write only the changed rows.

    Reads return the latest version of each key. After ``max_parts`` updates, the versions are compacted into one part.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        max_parts: int = 32,
    ):
        self.schema = schema
        self.key = list(key)
        self.max_parts = max_parts
        self.versions = Table(
            spark,
            path,
            StructType([*schema, *columns(_version=LONG, _removed=BooleanType())]),
        )

    def has(self, label: str) -> bool:
        """Return whether an update with this label has been committed."""
        return self.versions.has(label)

    def read(self) -> DataFrame:
        """Read the current row for each key."""
        return self._newest(self.versions.read()).select(*self.schema.names)

    def read_matching(self, lookup: SizedTable, join_keys: Sequence[str]) -> DataFrame:
        """Read the current rows that match a row of ``lookup`` on the key columns ``join_keys``."""
        versions_df = self.versions.read().join(
            lookup.hinted().select(*join_keys), list(join_keys), "left_semi"
        )
        return self._newest(versions_df).select(*self.schema.names)

    def update(
        self, rows: DataFrame, label: str = "", removed: str | None = None
    ) -> None:
        """Upsert ``rows``, which must be unique by key. Rows whose ``removed`` column is true delete their key."""
        parts = self.versions.parts()
        changes_df = rows.select(
            *self.schema.names,
            lit(parts[-1].number + 1 if parts else 1).alias("_version"),
            (col(removed) if removed else lit(False)).alias("_removed"),
        )
        if len(parts) < self.max_parts:
            self.versions.append(changes_df, label)
        else:
            self.versions.replace(
                self._newest(changes_df.unionByName(self.versions.read())), label
            )

    def merge(self, partial_df: DataFrame, label: str, **aggregations: Column) -> None:
        """Merge partial aggregates by key. ``aggregations`` defines how each column combines existing and new rows."""
        if self.has(label):
            return
        increments = sized(partial_df)
        combined_df = increments.rows.unionByName(
            self.read_matching(increments, self.key)
        )
        self.update(
            combined_df.groupBy(*self.key).agg(
                *(column.alias(name) for name, column in aggregations.items())
            ),
            label,
        )

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        return last_per_key(versions_df, self.key, "_version").filter(~col("_removed"))
