"""Z-order a table so that Parquet min/max statistics enable data skipping on any of several columns.

Each value is mapped to its quantile rank within its column, which works for any orderable type and any distribution.
Interleaving the bits of the ranks gives a Z-value, and rows with nearby Z-values are close in all clustering columns.
A contiguous range of sorted rows, such as a row group, then spans only a narrow range of each column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANK_BITS = 12
MAX_COLUMNS = 63 // RANK_BITS

# Approximate sample size and string prefix length used to estimate quantiles. These only affect the sort order.
SAMPLE_ROWS = 20_000
SAMPLE_CHARS = 200


def _compute_quantiles(
    df: DataFrame, row_count: int, columns: Sequence[str]
) -> list[Column]:
    """Return a constant array of ``2 ** RANK_BITS`` evenly spaced quantiles for each column."""
    types = dict(df.dtypes)
    max_rank = 2**RANK_BITS - 1
    prefix_regex = f"^.{{0,{SAMPLE_CHARS}}}"
    values = (
        (
            F.regexp_extract(name, prefix_regex, 0)
            if types[name] == "string"
            else F.col(name)
        )
        for name in columns
    )
    sample = (
        df.select(*values)
        .toDF(*columns)
        .sample(min(1.0, SAMPLE_ROWS / max(row_count, 1)), seed=0)
    )
    sorted_sample = sample.agg(
        *(F.sort_array(F.collect_list(name)).alias(name) for name in columns)
    )
    quantiles_sql = "array_join(transform(sequence(0L, {0}), n -> string(get({1}, int(n * size({1}) DIV ({0} + 1))))), '\\n')"
    serialized = sorted_sample.selectExpr(
        *(quantiles_sql.format(max_rank, name) for name in columns)
    ).first()
    # Spark constant-folds this expression, which is much faster than building an array from thousands of literals.
    return [
        F.split(F.lit(text), "\n").try_cast(f"array<{types[name]}>")
        for name, text in zip(columns, serialized)
    ]


def _quantile_rank(value: Column, quantiles: Column) -> Column:
    """Binary search for the index of the last quantile less than or equal to ``value``. Nulls rank first."""
    steps = F.lit([2**bit for bit in reversed(range(RANK_BITS))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda low, step: F.when(
            value >= F.get(quantiles, low + step), low + step
        ).otherwise(low),
    )


def sort_by_z_order(
    df: DataFrame, row_count: int, columns: Sequence[str], key: Sequence[str]
) -> DataFrame:
    """Sort rows in Z-order of ``columns``, breaking ties by the unique ``key``. ``row_count`` may be approximate."""
    if not 1 <= len(columns) <= MAX_COLUMNS:
        raise ValueError(f"a table can be clustered by 1 to {MAX_COLUMNS} columns")
    ranks = F.array(
        *map(
            _quantile_rank,
            map(F.col, columns),
            _compute_quantiles(df, row_count, columns),
        )
    )
    bit_exprs = (
        f"shiftleft(bigint(getbit(ranks[{column_idx}], {bit})), {(bit + 1) * len(columns) - 1 - column_idx})"
        for column_idx in range(len(columns))
        for bit in range(RANK_BITS)
    )
    # This coalesce merges no partitions. It stops Spark from ranking in-memory rows before constant folding.
    ranked = df.coalesce(2**30).withColumn("ranks", ranks)
    return (
        ranked.selectExpr("* EXCEPT (ranks)", f"{' | '.join(bit_exprs)} AS z_value")
        .sort("z_value", *key)
        .drop("z_value")
    )
