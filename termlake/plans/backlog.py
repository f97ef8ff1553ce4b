"""Process a backlog of deliveries in one batch, with the same result as sequential incremental loads.

What a load writes depends on the content hashes stored by the previous load. This dependency is resolved with
window functions over one row per term and delivery, so the work does not grow with the number of loads.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from termlake.operators.changes import RECORD_ORDER
from termlake.operators.cleaning import (
    clean,
    parent_rows,
    rejected_records,
    synonym_rows,
    xref_rows,
)
from termlake.operators.merge import latest_per_term, resolve_terms
from termlake.operators.skew import lookup
from termlake.plans.merging import add_absent, prepare_term_upserts
from termlake.schema import EDGES, SYNONYMS, TERM_CONTENT_COLUMNS, TERMS, XREFS, Table
from termlake.sources.outputs import JobOutputs
from termlake.sources.store import Store
from termlake.workspace import (
    run_concurrently,
    materialize,
    save_scratch,
    scratch_scope,
)

# Store metadata key for the high-water mark: the last delivery ingested.
_LAST_DELIVERY = "backlog.last_delivery"

_TERM_DELIVERY_KEY = ["term_id", "execution_id"]


def _delivery_order_window() -> WindowSpec:
    return Window.partitionBy("term_id").orderBy("execution_id")


def _latest_per_group(
    records: DataFrame, group_columns: list[str], *columns: str
) -> DataFrame:
    latest = F.max_by(F.struct(*columns), F.struct(*RECORD_ORDER)).alias("last")
    return records.groupBy(*group_columns).agg(latest).select(*group_columns, "last.*")


def _compute_stored_hashes(records: DataFrame, terms: DataFrame) -> DataFrame:
    """Compute each term's ``stored_hash`` and ``is_new`` flag as of the start of each delivery's load.

    A load stores its ``last`` hash unless that hash is already stored (a hit), in which case it stores its latest
    ``other`` hash, if any. A load's hit flag is therefore independent of the previous load's flag, equal to it, or
    its negation. It is computed as the most recent independent value, flipped once for each negation since.
    """
    hashes = records.groupBy(*_TERM_DELIVERY_KEY, "content_hash").agg(
        F.max(F.struct(*RECORD_ORDER)).alias("place")
    )
    delivery_hashes = (
        hashes.withColumn(
            "age",
            F.row_number().over(
                Window.partitionBy(*_TERM_DELIVERY_KEY).orderBy(F.desc("place"))
            ),
        )
        .filter("age <= 2")
        .groupBy(*_TERM_DELIVERY_KEY)
        .agg(
            F.expr("min_by(content_hash, age) AS last"),
            F.expr("max_by(content_hash, age) AS other"),
        )
        .join(terms.select("term_id", "id", "content_hash"), "term_id", "left")
    )
    previous_hashes = {
        name: F.coalesce(F.lag(name).over(_delivery_order_window()), "content_hash")
        for name in ("last", "other")
    }
    hit_after_miss, hit_after_hit = (
        previous_hashes[name].eqNullSafe(F.col("last")) for name in ("last", "other")
    )
    base_parity = F.when(
        F.col("after_miss") == F.col("after_hit"),
        F.col("after_hit").cast("int") + F.col("flips"),
    )
    return (
        delivery_hashes.withColumns(
            {"after_miss": hit_after_miss, "after_hit": hit_after_hit}
        )
        .withColumn(
            "flips",
            F.expr("count_if(after_miss AND NOT after_hit)").over(
                _delivery_order_window()
            ),
        )
        .withColumn(
            "hit",
            (
                F.last(base_parity, ignorenulls=True).over(_delivery_order_window())
                + F.col("flips")
            )
            % 2
            == 1,
        )
        .select(
            *_TERM_DELIVERY_KEY,
            F.when(
                F.lag("hit").over(_delivery_order_window()), previous_hashes["other"]
            )
            .otherwise(previous_hashes["last"])
            .alias("stored_hash"),
            (
                F.isnull("id") & (F.row_number().over(_delivery_order_window()) == 1)
            ).alias("is_new"),
        )
    )


def _resolve_edges(
    changed_records: DataFrame, term_writes: DataFrame, initial_terms: DataFrame
) -> DataFrame:
    """Resolve child and parent IRIs to terms as of the end of each load. ``term_writes`` must use internal IDs."""
    iri_history = materialize(
        term_writes.select(*_TERM_DELIVERY_KEY, "iri")
        .union(initial_terms.selectExpr("id", "NULL", "iri"))
        .withColumn("before", F.lag("iri").over(_delivery_order_window()))
        .filter("NOT iri <=> before")
        .select(
            "iri",
            *_TERM_DELIVERY_KEY,
            F.lead("execution_id").over(_delivery_order_window()).alias("until"),
        )
    )
    parent_links = _latest_per_group(
        changed_records.filter("size(parent_refs) > 0"),
        ["execution_id", "iri"],
        "parent_refs",
    )
    edges = parent_rows(parent_links, "execution_id")
    for side in ("child", "parent"):
        edges = (
            lookup(
                edges,
                iri_history.toDF(f"{side}_iri", f"{side}_id", "since", "until"),
                f"{side}_iri",
            )
            .filter("(execution_id < since OR execution_id >= until) IS NOT TRUE")
            .drop("since", "until")
        )
    return edges


def _compute_run_counters(records: DataFrame, changed_records: DataFrame) -> DataFrame:
    fetched_counts = records.groupBy("execution_id").agg(
        F.expr("count(DISTINCT record_id) AS terms_fetched")
    )
    written_counts = changed_records.groupBy("execution_id").agg(
        F.expr("count(DISTINCT record_id) AS loaded"),
        F.expr("count(DISTINCT if(is_new, term_id, NULL)) AS terms_inserted"),
    )
    return (
        fetched_counts.join(written_counts, "execution_id", "left")
        .fillna(0)
        .selectExpr(
            "*",
            "loaded - terms_inserted AS terms_updated",
            "terms_fetched - loaded AS terms_skipped",
        )
        .drop("loaded")
    )


@scratch_scope()
def catch_up(
    store: Store, records: DataFrame, reports: JobOutputs, run_time: datetime
) -> DataFrame:
    """Load and publish all deliveries after the last ingested one, in ``execution_id`` order.

    No validation rule fails a delivery, and parent references that match no term at load time are dropped. Writes
    ``rejected_records``, per-delivery ``counters`` and ``writes`` to ``reports``. Also returns ``writes``, which
    pairs each ``term_id`` with the ``execution_id`` of every delivery that wrote it.
    """
    draft = store.draft()
    if draft.notes.get(_LAST_DELIVERY) is not None:
        records = records.filter(F.col("execution_id") > draft.notes[_LAST_DELIVERY])
    initial_terms = draft.read(TERMS)
    valid_records = materialize(clean(records))
    with_stored_hashes = lookup(
        valid_records,
        _compute_stored_hashes(valid_records, initial_terms),
        _TERM_DELIVERY_KEY,
    )
    changed_records = materialize(
        with_stored_hashes.filter("NOT content_hash <=> stored_hash")
    )
    term_writes, counters, _ = run_concurrently(
        store.spark,
        lambda: save_scratch(
            _latest_per_group(
                changed_records, _TERM_DELIVERY_KEY, *TERM_CONTENT_COLUMNS
            )
        ),
        lambda: reports.write(
            "counters",
            _compute_run_counters(records, changed_records),
            last="max(execution_id)",
        ),
        lambda: reports.write("rejected_records", rejected_records(records)),
    )
    latest_terms = latest_per_term(
        term_writes.rows, ["execution_id"], TERM_CONTENT_COLUMNS
    )
    upserted_terms = draft.upsert(
        TERMS,
        prepare_term_upserts(draft, latest_terms, term_writes.count, run_time),
        term_writes.count,
    ).rows

    def insert_missing(table: Table, pairs: DataFrame) -> None:
        candidates = save_scratch(pairs.select(*table.bucket_by).distinct())
        add_absent(draft, table, candidates.rows, candidates.count)

    latest_mesh_ids = _latest_per_group(
        changed_records.filter("mesh_ids IS NOT NULL"), _TERM_DELIVERY_KEY, "mesh_ids"
    )
    writes_report, *_ = run_concurrently(
        store.spark,
        lambda: reports.write("writes", term_writes.rows.select(*_TERM_DELIVERY_KEY)),
        lambda: insert_missing(
            SYNONYMS, resolve_terms(synonym_rows(changed_records), upserted_terms)
        ),
        lambda: insert_missing(
            XREFS, resolve_terms(xref_rows(latest_mesh_ids), upserted_terms)
        ),
        lambda: insert_missing(
            EDGES,
            _resolve_edges(
                changed_records,
                resolve_terms(term_writes.rows, upserted_terms),
                initial_terms,
            ),
        ),
    )
    if counters.count:
        draft.notes[_LAST_DELIVERY] = counters.figures["last"]
    draft.publish()
    return writes_report.rows
