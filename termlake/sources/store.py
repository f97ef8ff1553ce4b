"""A versioned store of Parquet tables with atomic multi-table commits.

    <store>/data/<table>/<unique name>/    immutable Parquet files
    <store>/versions/<number>.json         manifest listing each table's data folders

Writers add data folders and then commit by creating the next manifest. Changes are invisible to readers
until that manifest exists, so a job can fail at any point and be safely restarted.

Most rows of a large table live in a bucketed base. Inserts and updates are written as delta folders, and a delete
rewrites only the affected buckets and folders. When a table accumulates too many folders, the small ones
are compacted. The base is rewritten only once the deltas are large relative to it.
"""

from collections import Counter
from collections.abc import Collection, Iterable, Mapping
from copy import deepcopy
from functools import partial, reduce
from threading import Lock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termlake.functions.literals import create_literal_df
from termlake.functions.reshape import union_by_name
from termlake.operators import narrowing
from termlake.operators.merge import join_stored_rows
from termlake.schema import CATALOG_TABLES, STORED_TABLES, TERMS, Catalog, Table
from termlake.sources.buckets import (
    BUCKET,
    ROWS_PER_BUCKET,
    ROWS_PER_PAGE,
    BucketSpec,
    compute_bucket_count,
)
from termlake.sources.files import Folder
from termlake.workspace import (
    COMPACT_CODEC,
    MAX_BROADCAST_ROWS,
    MaterializedResult,
    Materializer,
    run_concurrently,
    materialize,
    save,
)

MAX_FOLDERS = 16
MIN_ROWS_WORTH_REWRITING = 1_000_000
SMALL_BATCH_SHARE = 0.1

# Delta folders are compacted into a table's buckets once they exceed this fraction of its rows.
MAX_UNBUCKETED_SHARE = 0.2

# Skip bucket pruning above this many keys per bucket, since the batch almost certainly hits every bucket.
MAX_PRUNING_KEYS = 4

# Skip bucket alignment when a batch exceeds this multiple of the table's rows: it needs more tasks than
# the table has buckets, and shuffling the table is cheap by comparison.
MAX_ALIGNED_GROWTH = 4

# A load keeps a table's bucket count as long as the buckets cannot exceed this multiple of their target size.
MAX_BUCKET_FILL = 2.5

# Below this row count, shuffling is faster than building a pre-filter.
MIN_ROWS_WORTH_SIEVING = 20_000

# Maximum number of keys to collect and push down to the Parquet reader as a filter.
MAX_PUSHED_KEYS = 200


class ConcurrentWriteError(RuntimeError):
    """Another writer published a version after this draft was created."""


def _version_file_path(version: int) -> str:
    return f"versions/{version:010d}.json"


def _row_count(parts: Iterable[dict]) -> int:
    return sum(part["rows"] for part in parts)


class Snapshot:
    """A view of a store's tables at one version. Version 0 is the empty store.

    ``notes`` holds small metadata values committed with the tables, such as a stream's last batch.
    """

    def __init__(self, folder: Folder, version: int, content: dict):
        self.spark = folder.spark
        self.version = version
        self.notes = content["notes"]
        self._folder = folder
        self._content = content

    def has(self, table: Table) -> bool:
        return table.name in self._content["tables"]

    def last_id(self, table: Table) -> int:
        """Return the highest id of a catalog table that has ever been stored or referenced by another row."""
        return self._content["last_ids"].get(table.name, 0)

    def size(self, table: Table) -> int:
        """Return the number of rows in a table's files, including superseded rows."""
        return _row_count(self._parts(table))

    def read(self, table: Table) -> DataFrame:
        """Read a table, returning an empty DataFrame if it has never been written."""
        return self._combine(table, self._parts(table))

    def look_up(
        self, table: Table, batch: DataFrame, at_most: int, *columns: str
    ) -> DataFrame:
        """Apply ``join_stored_rows`` to a batch of up to ``at_most`` rows, unique on the table's ``bucket_by``.

        The batch is partitioned to match the table's buckets, which are never shuffled and are pruned by its keys.
        For a very small batch, only the Parquet pages that may contain its keys are read.
        """
        key = table.bucket_by
        parts = self._parts(table)
        bucket_spec = self._bucketing(table)
        page_filter = self._page_filter(table, batch, at_most)

        def prefilter(rows: DataFrame, source_parts: list[dict]) -> DataFrame:
            rows = rows.filter(page_filter)
            use_broadcast = (
                self._is_small(at_most, source_parts) and at_most <= MAX_BROADCAST_ROWS
            )
            return (
                narrowing.filter_by_broadcast(
                    rows, F.xxhash64(*key), batch.select(F.xxhash64(*key))
                )
                if use_broadcast
                else rows
            )

        if not bucket_spec or at_most > MAX_ALIGNED_GROWTH * parts[0]["rows"]:
            return join_stored_rows(
                batch, prefilter(self.read(table), parts), key, *columns
            )
        base_df = self._bulk_near(table, batch, at_most).filter(page_filter)
        if len(parts) == 1:
            return join_stored_rows(bucket_spec.align(batch), base_df, key, *columns)
        delta_df = prefilter(self._numbered(table, parts[1:]), parts[1:])
        latest_delta_df = delta_df.groupBy(*key).agg(
            F.max_by(F.struct(*columns), "part_no").alias("newer")
        )
        joined_df = join_stored_rows(
            bucket_spec.align(batch.join(latest_delta_df, list(key), "left")),
            base_df,
            key,
            *columns,
        )
        return joined_df.withColumn("stored", F.coalesce("newer", "stored")).drop(
            "newer"
        )

    def read_matching(
        self, table: Table, column: str, batch: MaterializedResult, *batch_columns: str
    ) -> DataFrame:
        """Return a superset of the rows whose ``column`` matches ``batch_columns`` (default: the same column name).

        If the batch is much smaller than the table, non-matching rows are filtered during the scan and never
        shuffled. If it is very small, predicate pushdown skips most of them. Otherwise the whole table is returned.
        """
        rows = self.read(table)
        key_columns = batch_columns or [column]
        key_count = batch.count * len(key_columns)
        if not self._is_small(key_count, self._parts(table)):
            return rows
        if key_count <= MAX_PUSHED_KEYS:
            keys = batch.rows.select(*key_columns).collect() if batch.count else []
            return rows.filter(
                narrowing.isin_with_pushdown(
                    column, (key for row in keys for key in row)
                )
            )
        if key_count <= MAX_BROADCAST_ROWS:
            hashes_df = batch.rows.select(
                F.explode(F.array(*map(F.xxhash64, key_columns)))
            )
            return narrowing.filter_by_broadcast(rows, F.xxhash64(column), hashes_df)
        keys = narrowing.save_distinct_keys(batch.rows, *key_columns)
        matching_df = materialize(
            narrowing.filter_by_runtime_filter(rows, column, keys), self.spark
        )
        keys.discard()
        return matching_df

    def read_except(self, table: Table, batch: DataFrame) -> DataFrame:
        """Anti-join a table with a batch on ``bucket_by``. Excluded rows are dropped within their buckets."""
        key = list(table.bucket_by)
        parts = self._parts(table)
        bucket_spec = self._bucketing(table)
        keys_df = batch.select(*key)
        if not bucket_spec:
            return self.read(table).join(keys_df, key, "left_anti")
        base_df = bucket_spec.read(self.spark, self._bucket_paths(parts[0])).drop(
            BUCKET
        )
        unmatched_df = base_df.join(bucket_spec.align(keys_df), key, "left_anti")
        if len(parts) == 1:
            return unmatched_df
        delta_df = self._combine(table, parts[1:]).join(keys_df, key, "left_anti")
        return delta_df.unionByName(
            unmatched_df.join(
                self._scan(table, parts[1:]), list(table.key), "left_anti"
            )
        )

    def rows_touched_since(self, other: "Snapshot", table: Table) -> DataFrame:
        """Return a superset of the rows changed between two versions by reading the files unique to either."""
        return self._read_paths(
            table,
            set(self._paths(self._parts(table)))
            ^ set(self._paths(other._parts(table))),
        )

    def terms_touched_since(self, other: "Snapshot") -> DataFrame:
        """Return a superset of the ids of terms whose own row or child rows changed between two versions."""
        owner_id_dfs = (
            self.rows_touched_since(other, table).select(table.owner).toDF("id")
            for table in CATALOG_TABLES
        )
        return reduce(DataFrame.union, owner_id_dfs).distinct()

    def catalog(self) -> Catalog:
        return Catalog(*map(self.read, CATALOG_TABLES))

    def _parts(self, table: Table) -> list[dict]:
        """Return a table's manifest entries.

        Each has a ``folder``, except that the first may instead have ``buckets`` spread across several ``folders``.
        """
        return self._content["tables"].get(table.name, [])

    @staticmethod
    def _is_small(key_count: int, parts: list[dict]) -> bool:
        return key_count <= _row_count(parts) * SMALL_BATCH_SHARE

    def _bucketing(self, table: Table) -> BucketSpec | None:
        parts = self._parts(table)
        return (
            BucketSpec(table, parts[0]["buckets"])
            if parts and parts[0].get("folders")
            else None
        )

    def _bucket_paths(self, part: dict) -> dict[int, str]:
        return {
            n: self._folder / f"{folder}/{BUCKET}={n}"
            for folder, bucket_ids in part["folders"].items()
            for n in bucket_ids
        }

    def _bulk_near(self, table: Table, batch: DataFrame, at_most: int) -> DataFrame:
        """Read a table's bucketed base, pruning to the batch's buckets when worthwhile."""
        bucket_spec = self._bucketing(table)
        should_prune = at_most <= MAX_PRUNING_KEYS * (bucket_spec.count - 1) and set(
            table.bucket_by
        ) <= set(batch.columns)
        return bucket_spec.read(
            self.spark,
            self._bucket_paths(self._parts(table)[0]),
            batch if should_prune else None,
        )

    def _page_filter(self, table: Table, batch: DataFrame, at_most: int) -> Column:
        """Build a pushdown predicate on the sort column, or a no-op unless it would skip most Parquet pages."""
        if at_most > MAX_PUSHED_KEYS or not self._is_small(
            max(at_most, 1) * ROWS_PER_PAGE, self._parts(table)
        ):
            return F.lit(True)
        column = table.bucket_by[0]
        return narrowing.isin_with_pushdown(
            column, (key for (key,) in batch.select(column).collect())
        )

    def _paths(self, parts: list[dict]) -> Iterable[str]:
        for part in parts:
            yield from (
                self._bucket_paths(part).values()
                if "buckets" in part
                else [self._folder / part["folder"]]
            )

    def _read_paths(self, table: Table, paths: Collection[str]) -> DataFrame:
        if not paths:
            return create_literal_df(self.spark, [], table.ddl).limit(0)
        return self.spark.read.schema(table.ddl).parquet(*paths)

    def _scan(self, table: Table, parts: list[dict]) -> DataFrame:
        return self._read_paths(table, list(self._paths(parts)))

    def _numbered(self, table: Table, parts: list[dict], first: int = 0) -> DataFrame:
        part_dfs = (
            self._scan(table, [part]).withColumn("part_no", F.lit(n))
            for n, part in enumerate(parts, first)
        )
        return reduce(DataFrame.union, part_dfs)

    def _combine(self, table: Table, parts: list[dict]) -> DataFrame:
        """Merge parts on read, with patch rows superseding earlier rows that have the same key."""
        first_patch = next(
            (n for n, part in enumerate(parts) if n and part["patch"]), None
        )
        if first_patch is None:
            return self._scan(table, parts)
        older_parts = parts[:first_patch]
        newer_parts = parts[first_patch:]
        return self._newest(table, newer_parts).unionByName(
            self._unreplaced(table, older_parts, newer_parts)
        )

    def _unreplaced(
        self, table: Table, older_parts: list[dict], newer_parts: list[dict]
    ) -> DataFrame:
        """Return older rows whose key is in no newer part. For a large table, only candidate matches are shuffled."""
        key = list(table.key)
        rows = self._scan(table, older_parts)
        newer_keys_df = self._scan(table, newer_parts).select(*key)
        if _row_count(older_parts) < MIN_ROWS_WORTH_SIEVING:
            return rows.join(newer_keys_df, key, "left_anti")
        candidates_df, unmatched_df = (
            narrowing.sieve(rows, newer_keys_df, _row_count(newer_parts), how)
            for how in ("left_semi", "left_anti")
        )
        return candidates_df.join(newer_keys_df, key, "left_anti").unionByName(
            unmatched_df
        )

    def _newest(self, table: Table, parts: list[dict]) -> DataFrame:
        if len(parts) == 1:
            return self._scan(table, parts)
        # Keys are unique within a folder, so each column can be aggregated separately, which allows column pruning.
        latest_values = (
            F.max_by(name, "part_no").alias(name)
            for name in table.columns
            if name not in table.key
        )
        return (
            self._numbered(table, parts)
            .groupBy(*table.key)
            .agg(F.max("part_no"), *latest_values)
            .select(*table.columns)
        )


class Draft(Snapshot):
    """The uncommitted next version of a store. Reads include the draft's own writes.

    Different tables may be written from different threads. Write methods return the written rows,
    including any columns outside the table's schema, and accept metric expressions (``figures``) as ``save`` does.
    ``at_most`` is an upper bound on the row count, used to choose the number of buckets.

    Attributes:
        rows_written: number of rows this draft has written, by table name.
    """

    def __init__(self, base: Snapshot):
        super().__init__(base._folder, base.version + 1, deepcopy(base._content))
        self.rows_written = Counter()
        self._base = base
        self._lock = Lock()

    def create_if_absent(self, table: Table) -> None:
        self._content["tables"].setdefault(table.name, [])

    def replace(
        self, table: Table, rows: DataFrame, at_most: int | None = None, **figures: str
    ) -> MaterializedResult:
        """Overwrite the table with ``rows``, counting them first if needed to size the buckets."""
        if table.bucket_by and at_most is None:
            at_most = rows.count()
        return self.replace_with(
            self._bulk_saver(table, at_most), table, rows, **figures
        )

    def bucketing_for(self, table: Table, at_most: int) -> BucketSpec:
        """Return a bucket spec for up to ``at_most`` rows, reusing the current one unless it is far too small."""
        required_buckets = compute_bucket_count(
            self.spark, at_most, self._rows_per_bucket
        )
        current_spec = self._bucketing(table)
        return (
            current_spec
            if current_spec and required_buckets <= MAX_BUCKET_FILL * current_spec.count
            else BucketSpec(table, required_buckets)
        )

    def replace_with(
        self, materializer: Materializer, table: Table, rows: DataFrame, **figures: str
    ) -> MaterializedResult:
        """Overwrite the table, letting ``materializer`` determine the file layout."""
        part, result = self._write(materializer, table, rows, figures)
        self._content["tables"][table.name] = [part]
        return result

    def append(
        self, table: Table, rows: DataFrame, at_most: int | None = None, **figures: str
    ) -> MaterializedResult:
        """Append rows. Their keys must not already exist in the table."""
        return self._extend(table, rows, at_most, figures, patch=False)

    def upsert(
        self, table: Table, rows: DataFrame, at_most: int | None = None, **figures: str
    ) -> MaterializedResult:
        """Insert or update rows by key. Keys must be unique, and updates must not change ``bucket_by`` values."""
        return self._extend(table, rows, at_most, figures, patch=True)

    def delete(self, table: Table, to_delete: MaterializedResult) -> None:
        """Delete the rows whose keys are in ``to_delete``, rewriting only the affected buckets and folders.

        If ``to_delete`` also has the table's ``bucket_by`` columns, unaffected buckets can be pruned from the scan.
        """
        key = list(table.key)
        parts = self._parts(table)
        bucket_spec = self._bucketing(table)
        if not (to_delete.count and _row_count(parts)):
            return
        keys_df = to_delete.rows.select(*key)
        keys_df = (
            F.broadcast(keys_df) if to_delete.count <= MAX_BROADCAST_ROWS else keys_df
        )
        base_df = (
            self._bulk_near(table, to_delete.rows, to_delete.count)
            if bucket_spec
            else self._scan(table, parts[:1])
        )
        location_dfs = [
            base_df.selectExpr(
                *key,
                "0 AS part_no",
                BUCKET if bucket_spec else f"int(NULL) AS {BUCKET}",
            )
        ]
        if len(parts) > 1:
            location_dfs.append(
                self._numbered(table, parts[1:], 1).select(*key, "part_no")
            )
        delete_counts = (
            union_by_name(location_dfs)
            .join(keys_df, key, "left_semi")
            .groupBy("part_no", BUCKET)
            .count()
            .collect()
        )

        def exclude_deleted(rows: DataFrame) -> DataFrame:
            return rows.join(keys_df, key, "left_anti").select(*table.columns)

        def rewrite_part(index: int) -> None:
            old_part = parts[index]
            deletes_by_bucket = {
                bucket: count
                for part_no, bucket, count in delete_counts
                if part_no == index
            }
            if "buckets" not in old_part:
                rows = exclude_deleted(self._scan(table, [old_part]))
                parts[index], _ = self._write(
                    partial(_save_sorted, table), table, rows, {}, old_part["patch"]
                )
                return
            rows = exclude_deleted(
                self._read_paths(
                    table,
                    list(map(self._bucket_paths(old_part).get, deletes_by_bucket)),
                )
            )
            new_part, _ = self._write(bucket_spec.write, table, rows, {})
            unchanged_buckets = {
                folder: [n for n in bucket_ids if n not in deletes_by_bucket]
                for folder, bucket_ids in old_part["folders"].items()
            }
            folders = {
                folder: bucket_ids
                for folder, bucket_ids in unchanged_buckets.items()
                if bucket_ids
            } | new_part["folders"]
            parts[index] = old_part | {
                "folders": folders,
                "rows": old_part["rows"] - sum(deletes_by_bucket.values()),
            }

        run_concurrently(
            self.spark,
            *(
                partial(rewrite_part, index)
                for index in {row.part_no for row in delete_counts}
            ),
        )

    def replace_all(self, tables: Mapping[Table, DataFrame]) -> None:
        run_concurrently(
            self.spark,
            *(partial(self.replace, table, rows) for table, rows in tables.items()),
        )

    def require_unchanged(
        self, newer_snapshot: Snapshot, tables: Collection[Table]
    ) -> None:
        """Raise if another writer changed any of ``tables`` between this draft's base and ``newer_snapshot``."""
        if any(
            newer_snapshot._parts(table) != self._base._parts(table) for table in tables
        ):
            raise ConcurrentWriteError(
                f"{self._folder.path} has changed since version {self._base.version}"
            )

    def carried_onto(
        self, newer_snapshot: Snapshot, tables: Collection[Table]
    ) -> "Draft":
        """Return a new draft with ``tables`` rebased onto ``newer_snapshot``. Raise if another writer changed them."""
        self.require_unchanged(newer_snapshot, tables)
        draft = Draft(newer_snapshot)
        for table in tables:
            draft._content["tables"][table.name] = list(self._parts(table))
            draft._content["last_ids"][table.name] = self.last_id(table)
        return draft

    def publish(self) -> Snapshot:
        """Commit all changes atomically, making them visible to readers."""
        try:
            self._folder.create_json(_version_file_path(self.version), self._content)
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"version {self.version} of {self._folder.path} already exists"
            ) from error
        return Snapshot(self._folder, self.version, deepcopy(self._content))

    @property
    def _rows_per_bucket(self) -> int:
        return self.notes.get("rows_per_bucket", ROWS_PER_BUCKET)

    def _bulk_saver(self, table: Table, at_most: int | None) -> Materializer:
        """Return a bucketed writer if the table has a bucket key and a known size, else a range-partitioned one."""
        if not table.bucket_by or at_most is None:
            return partial(_save_sorted, table, throughout=True)
        return BucketSpec(
            table, compute_bucket_count(self.spark, at_most, self._rows_per_bucket)
        ).write

    def _extend(
        self,
        table: Table,
        rows: DataFrame,
        at_most: int | None,
        figures: dict,
        patch: bool,
    ) -> MaterializedResult:
        if not self.size(table):
            return self.replace_with(
                self._bulk_saver(table, at_most), table, rows, **figures
            )
        part, result = self._write(
            partial(_save_sorted, table), table, rows, figures, patch
        )
        if result.count:
            self._parts(table).append(part)
            self._merge_folders(table)
        return result

    def _merge_folders(self, table: Table) -> None:
        """Compact a table if it exceeds a compaction threshold.

        Either merge all folders into buckets, or merge from the first folder no larger than all later ones combined.
        """
        parts = self._parts(table)
        patch_row_count = _row_count(part for part in parts[1:] if part["patch"])
        unbucketed_row_count = _row_count(
            part for part in parts if table.bucket_by and "buckets" not in part
        )
        # Every lookup scans the unbucketed rows, so a store with small buckets uses a lower threshold.
        unbucketed_threshold = min(MIN_ROWS_WORTH_REWRITING, self._rows_per_bucket)
        if unbucketed_row_count > max(
            MAX_UNBUCKETED_SHARE * _row_count(parts), unbucketed_threshold
        ):
            first = 0
        elif len(parts) > MAX_FOLDERS or patch_row_count > max(
            parts[0]["rows"], MIN_ROWS_WORTH_REWRITING
        ):
            start_candidates = (
                n
                for n, part in enumerate(parts)
                if part["rows"] <= _row_count(parts[n + 1 :])
            )
            first = next(start_candidates, len(parts) - 2)
        else:
            return
        parts_to_compact = parts[first:]
        materializer = self._bulk_saver(table, None if first else _row_count(parts))
        patch = any(part["patch"] for part in parts_to_compact)
        parts[first:] = self._write(
            materializer, table, self._combine(table, parts_to_compact), {}, patch
        )[:1]

    def _write(
        self,
        materializer: Materializer,
        table: Table,
        rows: DataFrame,
        figures: dict,
        patch: bool = False,
    ) -> tuple[dict, MaterializedResult]:
        """Write one data folder and update the id high-water marks."""
        tables_by_id_column = (
            {table.key[0]: table, **dict.fromkeys(table.term_refs, TERMS)}
            if table in STORED_TABLES
            else {}
        )
        max_id_metrics = {
            f"highest_{column}": f"coalesce(max({column}), 0)"
            for column in tables_by_id_column
        }
        folder = f"data/{table.name}/{uuid4().hex}"
        result = materializer(rows, self._folder / folder, **figures, **max_id_metrics)
        with self._lock:
            self.rows_written[table.name] += result.count
            for column, id_table in tables_by_id_column.items():
                self._content["last_ids"][id_table.name] = max(
                    self.last_id(id_table), result.figures[f"highest_{column}"]
                )
        location = {"folder": folder}
        if "buckets" in result.figures:
            nonempty_buckets = result.figures["filled"]
            location = {
                "buckets": result.figures["buckets"],
                "folders": {folder: nonempty_buckets} if nonempty_buckets else {},
            }
        return {**location, "rows": result.count, "patch": patch}, result


def _save_sorted(
    table: Table, rows: DataFrame, path: str, throughout: bool = False, **figures: str
) -> MaterializedResult:
    if table.sort_by:
        rows = (
            rows.sort(*table.sort_by)
            if throughout
            else rows.sortWithinPartitions(*table.sort_by)
        )
    return save(rows, path, codec=COMPACT_CODEC, **figures)


class Store:
    """A versioned table store with optimistic concurrency control.

    Any number of readers is supported, but only one draft per base version can be published.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._known_version = 0

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        tables: Mapping[Table, DataFrame],
        rows_per_bucket: int = ROWS_PER_BUCKET,
    ) -> "Store":
        """Create a store initialized with a copy of the given tables.

        A lower ``rows_per_bucket`` makes small deletes and lookups cheaper, at the cost of more files.
        """
        if rows_per_bucket < 1:
            raise ValueError("rows_per_bucket must be positive")
        store = cls(spark, path)
        draft = store.first_draft()
        draft.notes["rows_per_bucket"] = rows_per_bucket
        draft.replace_all(tables)
        draft.publish()
        return store

    def at(self, version: int) -> Snapshot:
        if version == 0:
            return Snapshot(self.folder, 0, {"tables": {}, "last_ids": {}, "notes": {}})
        return Snapshot(
            self.folder, version, self.folder.read_json(_version_file_path(version))
        )

    def current(self) -> Snapshot:
        """Return the latest snapshot. Versions are contiguous, so an exponential search avoids a directory listing."""
        version, step = self._known_version, 1
        while step:
            if self.folder.exists(_version_file_path(version + step)):
                version, step = version + step, 2 * step
            else:
                step //= 2
        self._known_version = version
        return self.at(version)

    def draft(self) -> Draft:
        return Draft(self.current())

    def first_draft(self) -> Draft:
        """Create the initial draft. Raise if the store already has a published version."""
        draft = self.draft()
        if draft.version > 1:
            raise FileExistsError(f"{self.folder.path} already holds a store")
        return draft
