"""Warehouse tables: signals, the dataset registry, quarantined rows and load reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, localtimestamp

from tidewell.functions.values import finite_or_null
from tidewell.operators.ordered import with_unique_ids
from tidewell.schema import LONG, NORMALIZED, REGISTRY, SIGNALS, TEXT, TIME, columns
from tidewell.sources.folders import Folder
from tidewell.sources.inputs import get_table_path
from tidewell.sources.layout import PARTITION, with_partition
from tidewell.sources.tables import TableCommit, Table

RUN_REPORT_SCHEMA = columns(feed=TEXT, signals_inserted=LONG, executed_at=TIME)


class Warehouse:
    """A set of tables under one folder. Opening a warehouse creates its signal and registry tables if missing."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.signals = Table(
            spark, f"{self.path}/marine_signals", SIGNALS, "signal_id", monthly=True
        )
        self.registry = Table(
            spark, f"{self.path}/dataset_registry", REGISTRY, "dataset_id"
        )
        self.report = Table(spark, f"{self.path}/run_report", RUN_REPORT_SCHEMA)
        self.file_report = Table(spark, f"{self.path}/file_report")
        self._quarantines: dict[str, Table] = {}
        self.signals.folder.create()
        self.registry.folder.create()

    @classmethod
    def existing(cls, spark: SparkSession, path: str) -> "Warehouse":
        """Open an existing warehouse. Raise if it is missing, so a mistyped path is not treated as an empty one."""
        if not Folder(spark, path).has("marine_signals"):
            raise FileNotFoundError(f"{path} holds no warehouse")
        return cls(spark, path)

    @classmethod
    def copy_of(cls, spark: SparkSession, data_dir: str, path: str) -> "Warehouse":
        """Create a warehouse as a shallow clone of the signals and registry in ``data_dir``.

        The clone references the source files, so no data is copied, and later writes never modify them.
        """
        warehouse = cls(spark, path)
        if warehouse.signals.parts() or warehouse.registry.parts():
            raise FileExistsError(f"{path} already holds a warehouse")
        warehouse.registry.adopt(get_table_path(data_dir, "dataset_registry"))
        warehouse.signals.adopt(get_table_path(data_dir, "marine_signals"))
        return warehouse

    def quarantine(self, name: str) -> Table:
        """Return the named quarantine table, which stores rejected rows with their rejection reasons."""
        return self._quarantines.setdefault(
            name, Table(self.spark, f"{self.path}/quarantine/{name}")
        )

    def as_stored(
        self, signals_df: DataFrame, id_shard: tuple[int, int] = (0, 1)
    ) -> DataFrame:
        """Prepare validated signals for storage: assign ids, add the load time and null out non-finite values.

        New ids exceed all stored ids. To avoid collisions, each concurrent write uses its own ``id_shard``, given as
        (zero-based shard index, shard count).
        """
        cleaned_columns = {
            name: finite_or_null(name)
            for name in ("normalized_value", "confidence_score")
        }
        prepared_df = signals_df.withColumns(
            {**cleaned_columns, "created_at": localtimestamp()}
        )
        return with_unique_ids(
            prepared_df,
            "signal_id",
            after=max(self.signals.highest_id(), 0) + id_shard[0],
            step=id_shard[1],
        )

    def write_signals(
        self,
        signals_df: DataFrame,
        is_excluded: Column | None = None,
        extra_columns: Sequence[str] = (),
        id_shard: tuple[int, int] = (0, 1),
    ) -> TableCommit:
        """Write new signals to an uncommitted part. Rows matching ``is_excluded`` are stored but kept out of the table.

        ``extra_columns`` are stored alongside the signals and are visible only when reading this part directly.
        """
        typed_df = signals_df.select(
            *(col(field.name).cast(field.dataType) for field in NORMALIZED),
            *extra_columns,
        )
        return self.signals.write(
            self.as_stored(
                with_partition(typed_df, is_excluded).hint("rebalance", PARTITION),
                id_shard,
            )
        )

    def append_signals(self, signals_df: DataFrame, label: str = "") -> int:
        """Atomically append validated signals and return the number of rows written."""
        return (
            0
            if self.signals.has(label)
            else self.signals.commit(self.write_signals(signals_df), label)
        )

    def create_views(self) -> None:
        """Register the current ``marine_signals`` and ``dataset_registry`` as temporary views for ``spark.sql``."""
        self.signals.read().createOrReplaceTempView("marine_signals")
        self.registry.read().createOrReplaceTempView("dataset_registry")
