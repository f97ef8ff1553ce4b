"""Capture shuffle metrics from the executed plans of all DataFrames written by a block of code."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from termlake import workspace
from termlake.metrics import get_metric_values
from termlake.sources import buckets


@contextmanager
def shuffles(metric: str) -> Iterator[list[int]]:
    """Record `metric` for every shuffle in the DataFrames written in this context. Each DataFrame is computed twice."""
    values = []
    write_observed = workspace.write_observed

    def spy_write(df, write, **metrics):
        executed_df = df.select("*")
        executed_df.collect()
        values.extend(get_metric_values(executed_df, "Exchange", metric))
        return write_observed(df, write, **metrics)

    with patch.object(workspace, "write_observed", spy_write), patch.object(
        buckets, "write_observed", spy_write
    ):
        yield values
