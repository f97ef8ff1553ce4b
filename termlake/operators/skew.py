"""Skew-resistant joins and ordering for data where one key accounts for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termlake.session import warn_if_skew_goes_unnoticed
from termlake.workspace import materialize


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on a key that may be heavily skewed in ``df``, spreading hot keys across several tasks.

    Adaptive query execution splits a skewed join partition only if both sides were shuffled just for
    that join and no later step relies on their partitioning. An aggregation on the same key before or
    after the join silently disables this optimization. Adding the key's hash to the join keys forces
    dedicated shuffles, so skewed partitions can always be split. Spark still broadcasts a side that it
    measures to be small.
    """
    warn_if_skew_goes_unnoticed(df.sparkSession)
    join_keys = [on] if isinstance(on, str) else list(on)
    left, right = (
        side.selectExpr("*", f"hash({', '.join(join_keys)}) AS key_hash")
        for side in (df, lookup_df)
    )
    return left.join(right, [*join_keys, "key_hash"], how).drop("key_hash")


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that both sides of the next join are shuffled instead of broadcast.

    Spark estimates a side's size from its files. Arrays of words, and rows exploded from them, can take a
    hundred times as much memory on the driver, where the broadcast is built.
    """
    return df.hint("merge")


def assign_range_slices(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition rows into evenly sized slices by ``order_by`` and add the partition ID as ``slice_no``.

    A window partitioned by group and slice never holds more than one slice, however large the group.
    Range boundaries come from sampling, so the result is materialized to keep them stable.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn("slice_no", F.spark_partition_id())
    )


def number_rows_within_group(
    df: DataFrame, group_column: str, order_by: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, and the ``group_size``.

    Rows are numbered within each slice and then offset. Only a group's per-slice counts go to a single task.
    """
    sliced = assign_range_slices(df, [group_column, *order_by])
    group_window = Window.partitionBy(group_column)
    offsets = (
        sliced.groupBy(group_column, "slice_no")
        .count()
        .select(
            group_column,
            "slice_no",
            (
                F.sum("count").over(group_window.orderBy("slice_no")) - F.col("count")
            ).alias("rows_before"),
            F.sum("count").over(group_window).alias("group_size"),
        )
    )
    slice_row_number = F.row_number().over(
        Window.partitionBy(group_column, "slice_no").orderBy(*order_by)
    )
    return (
        sliced.join(offsets, [group_column, "slice_no"])
        .withColumn("position", F.col("rows_before") + slice_row_number - 1)
        .drop("slice_no", "rows_before")
    )
