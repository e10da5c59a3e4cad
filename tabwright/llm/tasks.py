"""Helpers for code that runs inside Python tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any, Generic, TypeVar

from pyspark.sql import SparkSession

Tool = TypeVar("Tool")
Item = TypeVar("Item")


class WorkerCache(Generic[Tool]):
    """Lazily builds an expensive object from broadcast data once per Python worker and reuses it across tasks."""

    def __init__(self, spark: SparkSession, data: Any, factory: Callable[[Any], Tool]):
        self._shared = spark.sparkContext.broadcast({"data": data})
        self._build = factory

    def get(self) -> Tool:
        cache = self._shared.value
        if "tool" not in cache:
            cache["tool"] = self._build(cache["data"])
        return cache["tool"]

    def release(self) -> None:
        self._shared.destroy()


def batch_by_size(
    items: Iterable[Item], max_size: int, size_fn: Callable[[Item], int] = len
) -> Iterator[list[Item]]:
    """Split a stream into batches with a total size of at most ``max_size``. An oversized item gets its own batch."""
    batch, batch_size = [], 0
    for item in items:
        if batch and batch_size + size_fn(item) > max_size:
            yield batch
            batch, batch_size = [], 0
        batch.append(item)
        batch_size += size_fn(item)
    if batch:
        yield batch
