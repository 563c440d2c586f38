"""Spark session setup, shared scratch storage and checkpointing."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

T = TypeVar("T")

MAX_PARALLEL_ACTIONS = 12

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One large tenant can skew a join, so splitting its partition is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JSON compresses so well that a small shuffle partition can still take seconds to parse.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One sync generates more classes than the default cache holds, and streaming reuses them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Per-session class loaders force a streaming query to recompile all its code on every start.
    "spark.sql.artifact.isolation.enabled": "false",
    # Spark sends listeners a new plan description after each stage, and the default is verbose.
    "spark.sql.ui.explainMode": "simple",
    # Lets Spark clean up the checkpoints that a long-running stream no longer needs.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "ledgerspark",
    master: str | None = None,
    overrides: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session, applying ``overrides`` on top of the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(overrides or {})}
    ).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ledgerspark-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, tuple]:
    """Checkpoint ``df`` and return it with the ``aggregates`` observed in the same pass."""
    observation = Observation()
    names = [f"aggregate_{n}" for n in range(len(aggregates))]
    metrics = (aggregate.alias(name) for aggregate, name in zip(aggregates, names))
    checkpointed_df = checkpoint(df.observe(observation, *metrics))
    return checkpointed_df, tuple(map(observation.get.get, names))


def built_once(build: Callable[..., T]) -> Callable[..., T]:
    """Memoize an expensive column expression builder per SparkContext."""

    @lru_cache(maxsize=64)
    def build_cached(context: SparkContext, *args: Hashable) -> T:
        return build(*args)

    return wraps(build)(lambda *args: build_cached(SparkContext.getOrCreate(), *args))


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_in_parallel(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently, so that straggler tasks overlap other work."""
    with ThreadPoolExecutor(max_workers=MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
