"""Validate tables against the constraints in ``termlake.schema``: unique keys, required and allowed values, lengths."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlake.functions.literals import create_literal_df
from termlake.functions.reshape import explode_rows, union_by_name
from termlake.operators.cleaning import clean
from termlake.schema import RECORDS, TERMS, XREFS, Table

# Length limits for the values that would be stored from a raw record.
RECORD_MAX_CHARS = {
    "term_id": TERMS.max_chars["term_id"],
    "mesh_id": XREFS.max_chars["mesh_id"],
}


class _TableKey(NamedTuple):
    """A table and the columns that form one of its grouping keys."""

    table: Table
    columns: Sequence[str]

    def slots(self) -> dict[tuple[str, int], str]:
        """Map ``(data type, index among the key's columns of that type)`` to the column name."""
        dtypes = [self.table.columns[name] for name in self.columns]
        return {
            (dtype, dtypes[:n].count(dtype)): self.columns[n]
            for n, dtype in enumerate(dtypes)
        }


def _aggregate_key_metrics(
    tables: Mapping[Table, DataFrame], keys: Sequence[_TableKey], *aggs: Column
) -> DataFrame:
    """Return one row per key, with ``aggs`` computed over its distinct values, or 0 if it has no values.

    An aggregate may reference each value's ``count``, its ``has_null`` flag, and its columns, which are
    renamed by type and index, such as ``string_0``. Because all keys share one schema, each table is
    scanned once and there is a single shuffle.
    """
    slots = sorted({slot for key in keys for slot in key.slots()})

    def project_key(key_no: int, key: _TableKey) -> dict[str, Column]:
        key_slots = key.slots()
        return {
            "key_no": F.lit(key_no),
            "has_null": F.expr(" OR ".join(f"{name} IS NULL" for name in key.columns)),
            **{
                f"{dtype}_{n}": F.expr(
                    key_slots.get((dtype, n), f"CAST(NULL AS {dtype})")
                )
                for dtype, n in slots
            },
        }

    values = union_by_name(
        rows.select(
            explode_rows(
                project_key(n, key) for n, key in enumerate(keys) if key.table is table
            )
        )
        for table, rows in tables.items()
    )
    metrics = values.groupBy(*values.columns).count().groupBy("key_no").agg(*aggs)
    key_rows = [
        {"key_no": n, "table_name": key.table.name, "key": ",".join(key.columns)}
        for n, key in enumerate(keys)
    ]
    all_keys = create_literal_df(
        values.sparkSession, key_rows, "key_no int, table_name string, key string"
    )
    return all_keys.join(F.broadcast(metrics), "key_no", "left").fillna(0)


def count_duplicate_keys(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count duplicate values for each unique key of each table. Keys containing a null are ignored."""
    metrics = _aggregate_key_metrics(
        tables,
        [_TableKey(table, columns) for table in tables for columns in table.unique],
        F.expr("sum(count) FILTER (WHERE NOT has_null) AS rows_checked"),
        F.expr("count_if(count > 1 AND NOT has_null) AS repeated_keys"),
        F.expr("sum(count - 1) FILTER (WHERE NOT has_null) AS surplus_rows"),
    )
    return metrics.drop("key_no").withColumnRenamed("key", "key_columns")


def profile_columns(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return row, null and distinct counts for each column of each table, plus total code points for strings."""
    columns = [(table, name) for table in tables for name in table.columns]
    metrics = _aggregate_key_metrics(
        tables,
        [_TableKey(table, [name]) for table, name in columns],
        F.expr("sum(count) AS row_count"),
        F.expr("sum(count) FILTER (WHERE has_null) AS null_count"),
        F.expr("count_if(NOT has_null) AS distinct_count"),
        F.expr("sum(count * length(string_0)) AS total_chars"),
    )
    is_string = F.col("key_no").isin(
        [
            n
            for n, (table, name) in enumerate(columns)
            if table.columns[name] == "string"
        ]
    )
    profile = metrics.withColumn("total_chars", F.when(is_string, F.col("total_chars")))
    return profile.drop("key_no").withColumnRenamed("key", "column_name")


def count_nulls(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count the applicable rows and the nulls among them for each required column of each table."""

    def count_table_nulls(table: Table, rows: DataFrame) -> DataFrame:
        conditions = {**dict.fromkeys(table.required, "true"), **table.required_if}
        counts = explode_rows(
            {
                "column_name": F.lit(name),
                "rows_checked": F.expr(f"count_if({condition})"),
                "null_count": F.expr(f"count_if({condition} AND {name} IS NULL)"),
            }
            for name, condition in conditions.items()
        )
        return rows.agg(F.lit(table.name).alias("table_name"), counts)

    return union_by_name(
        count_table_nulls(table, rows) for table, rows in tables.items()
    )


def _unpivot_with_rules(
    table: Table, rows: DataFrame, rules: Mapping[str, int | list[str]]
) -> DataFrame:
    """Unpivot the columns in ``rules`` into one row per value, with that column's ``rule``."""
    values = explode_rows(
        {"column_name": F.lit(name), "bad_value": F.col(name), "rule": F.lit(rule)}
        for name, rule in rules.items()
    )
    return rows.select(
        F.lit(table.name).alias("table_name"),
        F.col(table.key[0]).alias("row_id"),
        values,
    )


def find_disallowed_values(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return the values that are not in their column's allowed set. Nulls are ignored."""
    values = union_by_name(
        _unpivot_with_rules(
            table,
            rows,
            {name: list(allowed) for name, allowed in table.allowed.items()},
        )
        for table, rows in tables.items()
    )
    return values.filter("NOT array_contains(rule, bad_value)").drop("rule").distinct()


def find_overlong_values(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return the values that exceed their column's maximum length. Raw records are checked after cleaning."""

    def unpivot_with_limits(table: Table, rows: DataFrame) -> DataFrame:
        if table is not RECORDS:
            return _unpivot_with_rules(table, rows, table.max_chars)
        cleaned = clean(rows).withColumn("mesh_id", F.explode_outer("mesh_ids"))
        return _unpivot_with_rules(table, cleaned, RECORD_MAX_CHARS)

    return (
        union_by_name(
            unpivot_with_limits(table, rows) for table, rows in tables.items()
        )
        .selectExpr(
            "* EXCEPT (rule)", "length(bad_value) AS char_count", "rule AS max_chars"
        )
        .filter("char_count > max_chars")
        .distinct()
    )
