import pytest
from pyspark.sql import DataFrame

from tests.llm.corpus import EDGE_CASE_ROWS, table, with_conflicting_columns


@pytest.fixture
def odd_docs(spark) -> DataFrame:
    """Return documents with nulls, empty and very long texts, duplicate rows and IDs, and conflicting column names."""
    return with_conflicting_columns(table(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_docs(spark) -> DataFrame:
    return table(spark, [])


@pytest.fixture
def no_broadcasts(configure) -> None:
    """Disable broadcasts and force every join to use the strategy for large tables with skewed keys."""
    broadcast_thresholds = dict.fromkeys(
        ["spark.tidewell.broadcastBytes", "spark.sql.autoBroadcastJoinThreshold"], -1
    )
    configure({**broadcast_thresholds, "spark.tidewell.joinBlockRows": 16})
