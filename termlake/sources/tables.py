"""Read Parquet, JSON Lines or COPY tables by name, always applying their declared schemas."""

import logging

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamReader

from termlake import schema
from termlake.schema import Catalog, Table
from termlake.sources import copy_text
from termlake.sources.store import Store

log = logging.getLogger(__name__)

COPY_SUFFIX = "copy"
FILES_PER_BATCH = 1000

_FORMAT_BY_SUFFIX = {"parquet": "parquet", "jsonl": "json", COPY_SUFFIX: "text"}

# The JSON defaults would drop microsecond precision from timestamps and parse malformed lines as rows of nulls.
_WRITE_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_READ_OPTIONS = {"mode": "FAILFAST"}


def _format_of(path: str) -> str:
    return _FORMAT_BY_SUFFIX[path.rpartition(".")[2]]


def create_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Create a writer for ``path``, inferring the format from its suffix."""
    encoded_df = copy_text.to_copy_lines(df) if _format_of(path) == "text" else df
    return encoded_df.write.format(_format_of(path)).options(
        path=path, **_WRITE_OPTIONS
    )


def _load(reader: DataFrameReader | DataStreamReader, path: str, ddl: str) -> DataFrame:
    if _format_of(path) == "text":
        return copy_text.from_copy_lines(reader.text(path).toDF("line"), ddl)
    return reader.load(path, _format_of(path), ddl, **_READ_OPTIONS)


def read_files(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read the files at ``path``, inferring the format from its suffix."""
    return _load(spark.read, path, ddl)


class TableReader:
    """Reader for the tables in a data folder.

    If the folder is a store, its tables are read from the snapshot that was current when the reader was created.
    Other tables are read from the file or subfolder ``<name>.parquet``, ``<name>.jsonl`` or ``<name>.copy``.
    """

    def __init__(self, spark: SparkSession, path: str):
        store = Store(spark, path)
        self.spark = spark
        self.folder = store.folder
        self._snapshot = store.current()

    def find(self, table: Table) -> str | None:
        """Return the name of the table's file or folder, or None if it does not exist."""
        names = (f"{table.name}.{suffix}" for suffix in _FORMAT_BY_SUFFIX)
        return next(filter(self.folder.exists, names), None)

    def has(self, table: Table) -> bool:
        return self._snapshot.has(table) or self.find(table) is not None

    def read(self, table: Table) -> DataFrame:
        if self._snapshot.has(table):
            return self._snapshot.read(table)
        return read_files(self.spark, self.path_of(table), table.ddl)

    def stream(self, table: Table, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Return a streaming DataFrame over the files in a table's folder and its subfolders."""
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
        )
        return _load(reader, self.path_of(table), table.ddl)

    def prepare(self, table: Table, suffix: str = "jsonl") -> str:
        """Return the name of the table's folder, creating an empty one if the table does not exist."""
        name = self.find(table) or f"{table.name}.{suffix}"
        self.folder.make(name)
        return name

    def land(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows to a table's folder and return the full table."""
        create_writer(
            df.select(*table.columns), self.folder / self.prepare(table)
        ).mode("append").save()
        return self.read(table)

    def pick(self, *tables: Table) -> dict[Table, DataFrame]:
        return {table: self.read(table) for table in tables}

    def pick_present(
        self, required_table: Table, *optional_tables: Table
    ) -> dict[Table, DataFrame]:
        """Read the required table and any optional tables that exist, logging a warning for the rest."""
        table_dfs = self.pick(required_table, *filter(self.has, optional_tables))
        if missing_names := [
            table.name for table in optional_tables if table not in table_dfs
        ]:
            log.warning(
                "skipping %s, which %s does not have",
                ", ".join(missing_names),
                self.folder.path,
            )
        return table_dfs

    def path_of(self, table: Table) -> str:
        name = self.find(table)
        if name is None:
            raise FileNotFoundError(f"{self.folder.path} has no table {table.name}")
        return self.folder / name

    @property
    def catalog(self) -> Catalog:
        return Catalog(*map(self.read, schema.CATALOG_TABLES))

    @property
    def terms(self) -> DataFrame:
        return self.read(schema.TERMS)

    @property
    def synonyms(self) -> DataFrame:
        return self.read(schema.SYNONYMS)

    @property
    def edges(self) -> DataFrame:
        return self.read(schema.EDGES)

    @property
    def xrefs(self) -> DataFrame:
        return self.read(schema.XREFS)

    @property
    def runs(self) -> DataFrame:
        return self.read(schema.RUNS)

    @property
    def feed_pages(self) -> DataFrame:
        return self.read(schema.FEED_PAGES)

    @property
    def parent_docs(self) -> DataFrame:
        return self.read(schema.PARENT_DOCS)

    @property
    def records(self) -> DataFrame:
        return self.read(schema.RECORDS)

    @property
    def run_events(self) -> DataFrame:
        return self.read(schema.RUN_EVENTS)
