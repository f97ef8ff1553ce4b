"""Helpers for exploding values into rows and unioning DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_rows(rows: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator column that emits ``rows`` for every input row. All rows must have the same columns."""
    return F.inline(
        F.array(
            *(
                F.struct(*(value.alias(name) for name, value in row.items()))
                for row in rows
            )
        )
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
