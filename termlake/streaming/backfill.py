"""Backfill a streaming job's tables from archived data before the job goes live."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlake.schema import Table
from termlake.sources.store import Snapshot, Store
from termlake.sources.tables import TableReader, create_writer
from termlake.streaming.job import StreamJob
from termlake.workspace import run_concurrently

ROWS_PER_STATE_PARTITION = 2_000_000

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_stream_start_lock = Lock()


@contextmanager
def _auto_size_state_partitions(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily size shuffle partitions from the row count, unless they are explicitly configured.

    A streaming query's state partition count is fixed the first time it starts.
    """
    with _stream_start_lock, ExitStack() as cleanup:
        if spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None:
            spark.conf.set(
                _SHUFFLE_PARTITIONS_KEY,
                max(
                    spark.sparkContext.defaultParallelism,
                    rows // ROWS_PER_STATE_PARTITION,
                ),
            )
            cleanup.callback(spark.conf.unset, _SHUFFLE_PARTITIONS_KEY)
        yield


def backfill(
    store: Store,
    landing: TableReader,
    archive: Mapping[Table, DataFrame],
    job_factory: Callable[..., StreamJob],
    num_chunks: int = 3,
) -> Snapshot:
    """Load ``archive`` into the landing folder in chunks, running the job to completion after each.

    ``job_factory`` receives one stream per archived table. Rows are hash-partitioned into chunks by key,
    so they reach the job in no particular order. Between chunks, the job stops and resumes from
    its checkpoint. It can then be started on the same landing folder to process live data.
    """

    def stage_table(table: Table) -> str:
        name = landing.prepare(table, "parquet")
        rows = archive[table].withColumn(
            "instalment", F.pmod(F.xxhash64(*table.key), F.lit(num_chunks))
        )
        create_writer(rows, landing.folder / f"staged/{name}").partitionBy(
            "instalment"
        ).save()
        return name

    folder_names = run_concurrently(
        store.spark, *(partial(stage_table, table) for table in archive)
    )
    job = job_factory(*map(landing.stream, archive))
    row_count = sum(rows.count() for rows in archive.values())
    for chunk_id in range(num_chunks):
        for name in folder_names:
            staging_path = f"staged/{name}/instalment={chunk_id}"
            if landing.folder.exists(staging_path):
                landing.folder.move(staging_path, f"{name}/backfill-{chunk_id}")
        with _auto_size_state_partitions(store.spark, row_count):
            query = job.start(store)
        query.awaitTermination()
    return store.current()
