"""Read input tables from a folder containing one ``<name>.parquet`` per table."""

from pyspark.sql import DataFrame, SparkSession

from tidewell.schema import INPUT_TABLES
from tidewell.sources.tables import Table


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a folder of them."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema from its files if none is declared.

    For the signals and registry tables, ``data_dir`` may also be a warehouse folder.
    """
    table = Table(spark, f"{data_dir}/{table_name}", INPUT_TABLES.get(table_name))
    if table.parts():
        return table.read()
    reader = (
        spark.read.schema(INPUT_TABLES[table_name])
        if table_name in INPUT_TABLES
        else spark.read
    )
    return reader.parquet(get_table_path(data_dir, table_name))


def read_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored signals."""
    return read_table(spark, data_dir, "marine_signals")


def read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dataset registry."""
    return read_table(spark, data_dir, "dataset_registry")
