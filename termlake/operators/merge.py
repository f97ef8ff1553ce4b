"""Build the rows to write for an upsert or an insert-if-absent, and assign their surrogate keys."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlake.functions.literals import timestamp
from termlake.operators.skew import lookup
from termlake.schema import TERM_CONTENT_COLUMNS, TERMS, Table

ID_BUCKETS = 16384


def latest_per_term(
    rows: DataFrame, order_by: Sequence[str], columns: Sequence[str], *aggs: Column
) -> DataFrame:
    """Return ``columns`` of the latest row per ``term_id``, according to ``order_by``, plus any extra aggregates.

    This uses an aggregation rather than a window, so a skewed ``term_id`` is partially aggregated before
    the shuffle.
    """
    latest = F.expr(
        f"max_by(struct({', '.join(columns)}), struct({', '.join(order_by)})) AS last"
    )
    return (
        rows.groupBy("term_id")
        .agg(latest, *aggs)
        .selectExpr("term_id", "last.*", "* EXCEPT (term_id, last)")
    )


def assign_ids(rows: DataFrame, key: Sequence[str], last_id: int) -> DataFrame:
    """Assign each row a surrogate ``id`` greater than ``last_id``. Rows must be unique by ``key``.

    Rows are bucketed by key hash, and bucket ``n`` takes the ids whose offset is ``n`` modulo
    ``ID_BUCKETS``. Each task processes only its own buckets, the id range stays compact, and the ids
    are deterministic for a given set of keys, so a retried task assigns the same ones.
    """
    columns = ", ".join(key)
    row_index = f"bigint(row_number() OVER (PARTITION BY lane ORDER BY {columns}) - 1)"
    return rows.selectExpr(
        "*", f"pmod(xxhash64({columns}), {ID_BUCKETS}) AS lane"
    ).selectExpr(
        f"{last_id + 1}L + lane + {row_index} * {ID_BUCKETS} AS id", "* EXCEPT (lane)"
    )


def join_stored_rows(
    batch: DataFrame, stored: DataFrame, key: Sequence[str], *columns: str
) -> DataFrame:
    """Left join ``stored`` on ``key``, adding its ``columns`` as a ``stored`` struct that is null if unmatched."""
    return batch.join(
        stored.select(*key, F.struct(*columns).alias("stored")), list(key), "left"
    )


def build_term_upserts(batch: DataFrame, last_id: int, run_time: datetime) -> DataFrame:
    """Build the term rows to upsert, each with an ``outcome``.

    ``batch`` holds deduplicated terms with the stored ``id`` and ``created_at`` added by ``join_stored_rows``.
    Existing terms are 'updated' and keep both values. New terms are 'inserted', and only their keys are
    shuffled for id assignment.
    """
    now = timestamp(run_time)
    is_new = F.isnull("stored")
    new_ids = assign_ids(batch.filter(is_new).select("term_id"), ["term_id"], last_id)
    rows = batch.join(
        new_ids.withColumnRenamed("id", "new_id"), "term_id", "left"
    ).select(
        F.coalesce("new_id", "stored.id"),
        "term_id",
        *TERM_CONTENT_COLUMNS,
        F.when(is_new, now).otherwise(F.col("stored.created_at")),
        now,
        F.when(is_new, "inserted").otherwise("updated"),
    )
    return rows.toDF(*TERMS.columns, "outcome")


def resolve_terms(rows: DataFrame, terms: DataFrame) -> DataFrame:
    """Replace each row's public ``term_id`` with the internal id. Rows with an unknown term are dropped."""
    resolved = lookup(rows, terms.select("term_id", "id"), "term_id")
    return resolved.selectExpr("id AS term_id", "* EXCEPT (id, term_id)")


def resolve_edges(pairs: DataFrame, terms: DataFrame) -> DataFrame:
    """Replace ``child_iri`` and ``parent_iri`` with internal ids. Pairs with an unknown IRI are dropped."""
    for side in ("child", "parent"):
        pairs = lookup(
            pairs,
            terms.selectExpr(f"iri AS {side}_iri", f"id AS {side}_id"),
            f"{side}_iri",
        )
    return pairs.select("child_id", "parent_id")


def build_child_inserts(table: Table, batch: DataFrame, last_id: int) -> DataFrame:
    """Build the rows to insert into a child table, with ids and default values.

    ``batch`` holds deduplicated key pairs passed through ``join_stored_rows``. Pairs already stored are skipped.
    """
    new_keys = batch.filter("stored IS NULL").select(*table.bucket_by)
    defaults = {
        name: F.lit(value).cast(table.columns[name])
        for name, value in table.defaults.items()
    }
    return assign_ids(new_keys, table.bucket_by, last_id).withColumns(defaults)
