"""Measure how much data a query actually read and moved, using the metrics of its executed plan."""

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

from termlake.workspace import get_shared_folder


def _iter_operators(plan: JavaObject) -> Iterator[JavaObject]:
    yield plan
    name, children = plan.nodeName(), plan.children()
    if name == "AdaptiveSparkPlan":
        yield from _iter_operators(plan.executedPlan())
    elif name.endswith("QueryStage"):
        yield from _iter_operators(plan.plan())
    for i in range(children.size()):
        yield from _iter_operators(children.apply(i))


def get_metric_values(df: DataFrame, operator_prefix: str, metric: str) -> list[int]:
    """Return ``metric`` for each operator whose name starts with ``operator_prefix``.

    The DataFrame must already have been collected or checkpointed.
    """
    nodes = _iter_operators(df._jdf.queryExecution().executedPlan())
    return [
        node.metrics().apply(metric).value()
        for node in nodes
        if node.nodeName().startswith(operator_prefix)
    ]


def checkpoint_with_scan_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint the DataFrame and return it with the number of Parquet rows scanned, excluding skipped rows."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint(), sum(get_metric_values(df, "Scan parquet", "numOutputRows"))
