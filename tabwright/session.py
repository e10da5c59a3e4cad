"""SparkSession setup and helpers for running independent jobs concurrently in one session."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JVM does not JIT-compile methods above this size, so Spark should not generate them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Capturing the Python call site costs ten JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession for the CLI and tests. The library also works with any other session."""
    builder = SparkSession.builder.appName("tabwright").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def unless_configured(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the given settings, skipping any that are already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with_job_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(actions) - 1, 1)) as pool:
        futures = [pool.submit(with_job_properties(action)) for action in actions[1:]]
        return [actions[0](), *(future.result() for future in futures)]


class BackgroundRunner:
    """Runs actions sequentially on a background thread that inherits the caller's job properties."""

    def __init__(self, spark: SparkSession):
        self._with_job_properties = inheritable_thread_target(spark)
        self._thread = ThreadPoolExecutor(1)
        self._running = []

    def start(self, action: Callable[[], Any]) -> None:
        self._running.append(self._thread.submit(self._with_job_properties(action)))

    def wait(self) -> None:
        """Wait for the submitted actions to finish, re-raising the first exception."""
        while self._running:
            self._running.pop(0).result()

    def close(self) -> None:
        self._thread.shutdown()
