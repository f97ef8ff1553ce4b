"""Written intermediate results, in the shared folder that ``spark.checkpoint.dir`` names.

A result that is used several times, or that a loop builds on, is written as Parquet and read back.
That survives the loss of any executor, cuts the lineage, lets later steps read single columns and
gives the optimizer the true size when it chooses a join.
"""

import logging
import tempfile
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass
from functools import cache
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from termlake.sources.files import TemporaryFolder

log = logging.getLogger(__name__)

# Narrow DataFrames are explicitly broadcast only when their row count is known to be within this limit.
MAX_BROADCAST_ROWS = 250_000

# Codec for large catalogue files. Hashes and text compress to about half their size under Spark's default codec.
COMPACT_CODEC = "zstd"


@cache
def _warn_local_checkpoint_dir(root: str) -> None:
    log.warning(
        "spark.checkpoint.dir is %s, which works only if every machine has mounted that folder",
        root,
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the library's path under the cluster's checkpoint directory.

    The directory is optional only in local mode, which falls back to a temporary folder that is removed at exit.
    """
    sc = spark.sparkContext
    on_cluster = not sc.master.startswith("local")
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if on_cluster:
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        temp_folder = TemporaryFolder(spark, tempfile.gettempdir())
        sc.setCheckpointDir(temp_folder.path)
        temp_folder.remove_at_exit()
        root = sc.getCheckpointDir()
    elif on_cluster and root.startswith("file:"):
        _warn_local_checkpoint_dir(root)
    return f"{root.rstrip('/')}/termlake"


def allocate_temporary_folder(spark: SparkSession) -> TemporaryFolder:
    """Allocate a temporary path in the shared folder. It is created on first write."""
    return TemporaryFolder(spark, f"{get_shared_folder(spark)}/scratch")


@dataclass(frozen=True)
class MaterializedResult:
    """A DataFrame read back from its files, with the row count and metrics observed during the write."""

    rows: DataFrame
    count: int
    figures: dict[str, Any]


@dataclass(frozen=True)
class ScratchStorage(MaterializedResult):
    """A materialized result that is retained until it is discarded or the application exits."""

    folder: TemporaryFolder

    def discard(self) -> None:
        self.folder.remove()


# A function with the same signature as ``save`` that may use its own file layout.
Materializer = Callable[..., MaterializedResult]

_scratch_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def write_observed(
    rows: DataFrame, write: Callable[[DataFrameWriter], None], **figures: str
) -> tuple[int, dict]:
    """Run a write and return its row count and metrics. ``figures`` are SQL aggregates observed in the same pass."""
    observation = Observation()
    aggregates = (
        F.expr(f"{aggregate} AS {name}")
        for name, aggregate in {"_count": "count(*)", **figures}.items()
    )
    write(rows.observe(observation, *aggregates).write)
    metrics = dict(observation.get)
    return metrics.pop("_count"), metrics


def save(
    rows: DataFrame, path: str, *, codec: str | None = None, **figures: str
) -> MaterializedResult:
    """Write ``rows`` to a new folder as Parquet. ``figures`` are SQL aggregates observed in the same pass."""
    options = {"compression": codec} if codec else {}
    count, metrics = write_observed(
        rows, lambda writer: writer.options(**options).parquet(path), **figures
    )
    return MaterializedResult(
        rows.sparkSession.read.schema(rows.schema).parquet(path), count, metrics
    )


def save_scratch(
    rows: DataFrame, *, codec: str | None = None, **figures: str
) -> ScratchStorage:
    """Write ``rows`` to a temporary folder using ``save``."""
    folder = allocate_temporary_folder(rows.sparkSession)
    if (scoped_folders := _scratch_scope.get()) is not None:
        scoped_folders.append(folder)
    try:
        result = save(rows, folder.path, codec=codec, **figures)
    finally:
        folder.remove_at_exit()
    return ScratchStorage(result.rows, result.count, result.figures, folder)


@contextmanager
def scratch_scope() -> Iterator[Callable[[ScratchStorage], None]]:
    """Clean up all scratch data saved by a block and its concurrent steps when it exits, even on error.

    Yields a function that excludes a result from cleanup.
    """
    token = _scratch_scope.set(scoped_folders := [])
    try:
        yield lambda result: scoped_folders.remove(result.folder)
    finally:
        _scratch_scope.reset(token)
        for folder in scoped_folders:
            folder.remove()


def read_combined(results: Sequence[ScratchStorage]) -> DataFrame:
    """Read several results with the same schema in a single scan, avoiding a growing chain of unions."""
    first_df = results[0].rows
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(result.folder.path for result in results)
    )


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Compute ``rows`` once and read them back in the ``reader`` session, or in their own session by default."""
    result = save_scratch(rows)
    return (
        reader.read.schema(rows.schema).parquet(result.folder.path)
        if reader
        else result.rows
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle.

    Waits for all steps to finish before returning or raising.
    """
    with ThreadPoolExecutor(len(steps) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
