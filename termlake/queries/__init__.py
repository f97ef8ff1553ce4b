"""Built-in queries and jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder of tables or a store (see ``termlake.sources.tables.TableReader``) and is never
modified. Jobs that write take an ``out_dir``, which defaults to a new folder under ``spark.checkpoint.dir``.

Each module has a matching ``*_sql`` module with equivalent DuckDB queries, used as the reference in tests.
"""

import inspect
from collections.abc import Callable
from datetime import datetime
from importlib import import_module

from pyspark.sql import DataFrame

TOPICS = (
    "loads",
    "feeds",
    "records",
    "checks",
    "catalog",
    "runs",
    "streams",
    "proposals",
)

# Default timestamp for job output, fixed so that results are reproducible.
RUN_TIME = datetime(2025, 2, 1)


def get_queries_by_name() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions keyed by name, in topic order."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
