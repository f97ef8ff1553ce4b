"""The output directory for a job's tables, store and report."""

import logging
from collections.abc import Mapping
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from termlake.schema import Table
from termlake.sources.files import Folder
from termlake.sources.store import Draft, Store
from termlake.workspace import MaterializedResult, save, get_shared_folder

log = logging.getLogger(__name__)


class JobOutputs(Folder):
    """A job's output directory: the given path, or by default a new one under the shared checkpoint directory.

    Its contents are never overwritten or deleted.
    """

    def __init__(self, spark: SparkSession, job: str, path: str | None = None):
        super().__init__(
            spark, path or f"{get_shared_folder(spark)}/outputs/{job}-{uuid4().hex}"
        )
        self.job = job

    def write(self, name: str, rows: DataFrame, **metrics: str) -> MaterializedResult:
        result = save(rows, self / name, **metrics)
        log.info("%s: wrote %d rows to %s", self.job, result.count, self / name)
        return result

    def report(self, metrics: Mapping[str, Any]) -> None:
        """Log the job's metrics and write them to ``report.json``."""
        log.info(
            "%s: %s",
            self.job,
            ", ".join(f"{name}={value}" for name, value in metrics.items()),
        )
        self.create_json("report.json", dict(metrics))

    def new_store(
        self, tables: Mapping[Table, DataFrame] | None = None, name: str = "store"
    ) -> Store:
        """Create a store in the job's output directory, either empty or with a copy of the given tables."""
        return (
            Store.create(self.spark, self / name, tables)
            if tables
            else Store(self.spark, self / name)
        )

    def new_draft(self, tables: Mapping[Table, DataFrame]) -> Draft:
        """Create the unpublished first version of a new store for this job, with a copy of the given tables."""
        draft = self.new_store().first_draft()
        draft.replace_all(tables)
        return draft
