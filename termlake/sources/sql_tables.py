"""Expose the catalogue as named tables in the Spark catalog, for SQL-only users and tools.

The tables declare the schema's column defaults, which apply to any plain ``INSERT`` that omits those columns.
Like all Parquet tables, they neither generate IDs nor enforce key constraints.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from termlake.functions.literals import to_sql_literal
from termlake.schema import COUNTER_COLUMNS, RUNS, STORED_TABLES, TERMS, Table
from termlake.workspace import run_concurrently

# Catalogue timestamps are in UTC, regardless of the inserting session's time zone.
NOW_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00' + unix_micros(current_timestamp()) * INTERVAL '0.000001' SECOND"

_COLUMN_DEFAULTS = {
    TERMS: dict.fromkeys(("created_at", "updated_at"), NOW_SQL),
    RUNS: dict.fromkeys(COUNTER_COLUMNS, "0"),
}


def column_defaults(table: Table) -> dict[str, str]:
    """Return the default SQL expression for each column that has one."""
    return {
        name: to_sql_literal(value) for name, value in table.defaults.items() if value
    } | _COLUMN_DEFAULTS.get(table, {})


@dataclass(frozen=True)
class SqlTables:
    """The five stored tables in one Spark catalog database, with their data files under ``location``."""

    spark: SparkSession
    database: str
    location: str

    def __post_init__(self):
        if not (self.database.isascii() and self.database.isidentifier()):
            raise ValueError(f"{self.database!r} is not a plain name for a database")

    def name_of(self, table: Table) -> str:
        return f"{self.database}.{table.name}"

    def create(self) -> None:
        """Create the database and tables if missing. Existing tables and files at the location are left unchanged."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {to_sql_literal(self.location)}"
        )
        for table in STORED_TABLES:
            defaults = {
                name: f" DEFAULT {value}"
                for name, value in column_defaults(table).items()
            }
            columns = ", ".join(
                f"{name} {data_type}{defaults.get(name, '')}"
                for name, data_type in table.columns.items()
            )
            self.spark.sql(
                f"""CREATE TABLE IF NOT EXISTS {self.name_of(table)} ({columns})
                    USING parquet LOCATION {to_sql_literal(f"{self.location}/{table.name}.parquet")}"""
            )

    def read(self, table: Table) -> DataFrame:
        return self.spark.table(self.name_of(table))

    def insert(self, table: Table, df: DataFrame) -> None:
        """Insert rows by column name. Omitted columns get the table's defaults; explicit nulls are preserved."""
        columns = ", ".join(df.columns)
        self.spark.sql(
            f"INSERT INTO {self.name_of(table)} ({columns}) SELECT {columns} FROM {{rows}}",
            rows=df,
        )

    def add_absent(self, tables: Mapping[Table, DataFrame]) -> None:
        """Insert only rows whose keys are missing from each table, so an interrupted copy can be safely rerun."""

        def insert_missing_rows(table: Table) -> None:
            self.insert(
                table,
                tables[table].join(self.read(table), list(table.key), "left_anti"),
            )

        run_concurrently(
            self.spark, *(partial(insert_missing_rows, table) for table in tables)
        )
