"""State that each Python worker builds lazily, so that it does not have to pass through the driver."""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import SparkSession

Given = TypeVar("Given")
Built = TypeVar("Built")


def cache_per_worker(
    spark: SparkSession, factory: Callable[[Given], Built], arg: Given
) -> Callable[[], Built]:
    """Return a task-side getter for ``factory(arg)``. Each worker caches the result across tasks in its broadcast."""
    broadcast = spark.sparkContext.broadcast({"given": arg})

    def get_or_create() -> Built:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(broadcast.value["given"])
        return broadcast.value["built"]

    return get_or_create
