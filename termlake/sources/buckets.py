"""Bucketed storage for large tables, with each bucket in its own partition.

Rows are distributed by the hash of a unique key, which avoids bucket skew. This layout serves three purposes:

- A join on the key shuffles only the other side. The bucketed side is joined in place.
- Dynamic partition pruning lets such a join skip buckets for which the other side has no keys.
- A bucket can be rewritten to a new location without touching the files of other buckets.

Spark gets bucketing metadata only from its catalog, so a table's bucket directories are registered there as an
external table, named ``termlake_...`` from a hash that includes their paths. These entries are safe to drop.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256
from itertools import batched
from math import ceil
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from termlake.functions.literals import to_sql_literal
from termlake.schema import Table
from termlake.session import rebind_to_session, new_session_with_settings
from termlake.workspace import COMPACT_CODEC, MaterializedResult, write_observed

BUCKET = "bucket"

ROWS_PER_BUCKET = 1_000_000
MAX_BUCKETS = 16_384

# Smaller tables still get up to one bucket per core, subject to this minimum number of rows per bucket.
MIN_ROWS_PER_BUCKET = 1_000

# A page is the smallest unit that Parquet reads for a point lookup in a sorted bucket.
ROWS_PER_PAGE = 2_000

_PARTITIONS_PER_STATEMENT = 500


def compute_bucket_count(spark: SparkSession, rows: int, rows_per_bucket: int) -> int:
    buckets_for_parallelism = min(
        spark.sparkContext.defaultParallelism, rows // MIN_ROWS_PER_BUCKET
    )
    return min(
        MAX_BUCKETS, max(1, buckets_for_parallelism, ceil(rows / rows_per_bucket))
    )


@dataclass(frozen=True)
class BucketSpec:
    """The bucketing specification for a table with ``count`` buckets."""

    table: Table
    count: int

    @property
    def number(self) -> Column:
        """The bucket ID of a row, matching Spark's own bucket assignment."""
        return F.pmod(F.hash(*self.table.bucket_by), F.lit(self.count)).alias(BUCKET)

    def align(self, rows: DataFrame) -> DataFrame:
        """Repartition by the bucket key so that each task handles one bucket."""
        return rows.repartition(self.count, *self.table.bucket_by)

    def grouping(self, rows: DataFrame) -> DataFrame:
        """Rebind the DataFrame to a session with one shuffle partition per bucket.

        Grouping by the key then produces the same partitioning as ``align``, so the result can be joined with
        the bucketed table and written without another shuffle.
        """
        settings = {
            "spark.sql.shuffle.partitions": self.count,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.localShuffleReader.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
        return rebind_to_session(
            new_session_with_settings(rows.sparkSession, settings), rows
        )

    def write(self, rows: DataFrame, path: str, **metrics: str) -> MaterializedResult:
        """Like ``save``, but write one file per bucket and add the metrics ``buckets`` (count) and ``filled`` (IDs)."""
        spark = rows.sparkSession
        table_name = f"default.termlake_{uuid4().hex}"

        def write_bucketed(writer: DataFrameWriter) -> None:
            paged_writer = writer.option("parquet.page.row.count.limit", ROWS_PER_PAGE)
            bucketed = paged_writer.partitionBy(BUCKET).bucketBy(
                self.count, *self.table.bucket_by
            )
            bucketed.sortBy(*self.table.bucket_by).saveAsTable(
                table_name, "parquet", path=path, compression=COMPACT_CODEC
            )
            spark.sql(f"DROP TABLE {table_name}")

        metrics |= {
            "buckets": str(self.count),
            "filled": f"sort_array(collect_set({BUCKET}))",
        }
        row_count, observed_metrics = write_observed(
            self.align(rows).select("*", self.number), write_bucketed, **metrics
        )
        return MaterializedResult(
            spark.read.schema(rows.schema).parquet(path, recursiveFileLookup=True),
            row_count,
            observed_metrics,
        )

    def read(
        self,
        spark: SparkSession,
        paths: Mapping[int, str],
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Read the given buckets with their ``bucket`` column, pruned to those that the keys in ``near`` hash to."""
        bucketed_df = spark.table(
            _register_bucketed_table(spark, self, tuple(sorted(paths.items())))
        )
        if near is None:
            return bucketed_df
        # At most one row per bucket. Dynamic partition pruning applies only if this side of the join has a filter.
        bucket_ids_df = near.groupBy(self.number).count().filter("count > 0")
        return bucketed_df.join(F.broadcast(bucket_ids_df), BUCKET, "left_semi")


@lru_cache(maxsize=256)
def _register_bucketed_table(
    spark: SparkSession, bucketing: BucketSpec, paths: tuple[tuple[int, str], ...]
) -> str:
    """Register the buckets as a table in the Spark catalog and return its name. Registration is idempotent."""
    table = bucketing.table
    table_name = f"default.termlake_{sha256(repr((table.ddl, bucketing.count, paths)).encode()).hexdigest()[:32]}"
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {table_name} ({table.ddl}, {BUCKET} int) USING parquet PARTITIONED BY ({BUCKET})
            CLUSTERED BY ({", ".join(table.bucket_by)}) INTO {bucketing.count} BUCKETS
            LOCATION {to_sql_literal(paths[0][1].rpartition("/")[0])}"""
    )
    for path_batch in batched(paths, _PARTITIONS_PER_STATEMENT):
        partitions = (
            f"PARTITION ({BUCKET} = {bucket_id}) LOCATION {to_sql_literal(path)}"
            for bucket_id, path in path_batch
        )
        spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(partitions)}")
    return table_name
