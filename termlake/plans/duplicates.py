"""Deduplicate terms that represent the same concept by merging them into one surviving term.

Deleting a duplicate would lose its synonyms and cross-references and orphan its children, so its dependent rows
are remapped to the surviving term instead. Only those rows are shuffled: they are looked up in the buckets of
their new keys to detect existing rows, and only the buckets with deleted rows are rewritten.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlake.functions.reshape import union_by_name
from termlake.operators.skew import lookup
from termlake.plans.maintenance import find_dependent_rows
from termlake.schema import CHILD_TABLES, EDGES, TERMS, Table
from termlake.sources.store import Draft
from termlake.workspace import ScratchStorage, run_concurrently, save_scratch


def find_duplicate_term_pairs(terms: DataFrame) -> DataFrame:
    """Pair each duplicate ``term_id`` with ``kept_term_id``, the smallest term ID with the same content hash."""
    term_hashes = terms.select("term_id", "content_hash").dropna()
    hash_groups = term_hashes.groupBy("content_hash").agg(
        F.min("term_id").alias("kept_term_id"), F.count("*").alias("size")
    )
    pairs = lookup(term_hashes, hash_groups.filter("size > 1"), "content_hash")
    return pairs.filter("term_id <> kept_term_id").select("term_id", "kept_term_id")


def _build_merge_mapping(draft: Draft, pairs: DataFrame) -> ScratchStorage:
    """Validate the pairs and map each duplicate's ``id`` and ``term_id`` to the surviving term's ``kept_id``."""
    requested_pairs = save_scratch(pairs.select("term_id", "kept_term_id").distinct())
    term_roles = requested_pairs.rows.selectExpr(
        "stack(2, term_id, 1, kept_term_id, 0) AS (term_id, goes)"
    )
    referenced_terms = term_roles.groupBy("term_id").agg(
        F.expr("max(goes) = 1 AND count(*) > 1").alias("is_ambiguous")
    )
    terms = save_scratch(
        draft.look_up(TERMS, referenced_terms, 2 * requested_pairs.count, "id").select(
            "term_id", "stored.id", "is_ambiguous"
        ),
        unknown="count_if(id IS NULL)",
        ambiguous="count_if(is_ambiguous)",
    )
    try:
        if any(terms.figures.values()):
            raise ValueError(
                "{unknown} terms are not stored, and {ambiguous} have no one fate".format(
                    **terms.figures
                )
            )
        ids = terms.rows.select("term_id", "id")
        merge_mapping = lookup(
            requested_pairs.rows.join(ids, "term_id"),
            ids.toDF("kept_term_id", "kept_id"),
            "kept_term_id",
        )
        return save_scratch(merge_mapping.select("id", "term_id", "kept_id"))
    finally:
        requested_pairs.discard()
        terms.discard()


def _remap_child_rows(draft: Draft, table: Table, moves: ScratchStorage) -> DataFrame:
    """Remap or delete the child table rows that reference a merged term, and return a report of those rows."""
    dependents = save_scratch(find_dependent_rows(draft, table, moves))
    rows = dependents.rows
    for column in table.term_refs:
        rows = lookup(
            rows, moves.rows.selectExpr(f"id AS {column}", "kept_id"), column, "left"
        )
        rows = rows.withColumn(column, F.coalesce("kept_id", column)).drop("kept_id")

    candidates = rows.filter("child_id <> parent_id") if table is EDGES else rows
    deduplicated = candidates.groupBy(*table.bucket_by).agg(F.min("id").alias("id"))
    new_rows = draft.look_up(table, deduplicated, dependents.count, "id").filter(
        "stored IS NULL"
    )
    classified = save_scratch(
        rows.join(new_rows.selectExpr("id", "'moved' AS action"), "id", "left").fillna(
            {"action": "deleted"}
        ),
        moved="count_if(action = 'moved')",
    )
    draft.delete(table, dependents)
    dependents.discard()
    if num_moved := classified.figures["moved"]:
        draft.append(
            table,
            classified.rows.filter("action = 'moved'").select(*table.columns),
            num_moved,
        )
    return _build_merge_report(classified.rows, table, table.owner)


def _build_merge_report(df: DataFrame, table: Table, owner_column: str) -> DataFrame:
    parent_expr = "parent_id" if table is EDGES else "bigint(NULL) AS parent_id"
    return df.selectExpr(
        f"'{table.name}' AS table_name",
        "id",
        "caused_by",
        "action",
        f"{owner_column} AS owner_id",
        parent_expr,
    )


def merge_terms(draft: Draft, pairs: DataFrame) -> DataFrame:
    """Merge each ``term_id`` into its ``kept_term_id`` and publish the draft.

    A row that referenced a merged term is 'moved', keeping its ID and other values, such as a curated synonym type.
    It is 'deleted' instead if the same row already exists, if a row with a smaller ID is remapped to the same key, or
    if it is an edge that would become a self-loop. Dangling edges are remapped like any other. Merging a term into
    an indirect ancestor creates a cycle, and a term still present in the source is reinserted by the next load.

    Returns every affected row: ``table_name``, ``id``, the merged term (``caused_by``), the ``action``, and the
    remapped ``owner_id`` and ``parent_id``. Input pairs are deduplicated.

    Raises:
        ValueError: if a term is null or not stored, has multiple merge targets, or is both a source and a target.
            Nothing is published in that case.
    """
    merge_mapping = _build_merge_mapping(draft, pairs)
    remap_steps = (
        partial(_remap_child_rows, draft, table, merge_mapping)
        for table in CHILD_TABLES
    )
    _, *child_reports = run_concurrently(
        draft.spark, partial(draft.delete, TERMS, merge_mapping), *remap_steps
    )
    draft.publish()
    merged_terms = merge_mapping.rows.selectExpr(
        "*", "term_id AS caused_by", "'deleted' AS action"
    )
    return union_by_name(
        [_build_merge_report(merged_terms, TERMS, "kept_id"), *child_reports]
    )
