"""Compare delivered records with each other and with the stored catalogue, without modifying the catalogue."""

from itertools import starmap

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termlake.operators.cleaning import (
    clean,
    normalize,
    parent_rows,
    synonym_rows,
    xref_rows,
)
from termlake.operators.merge import latest_per_term
from termlake.operators.skew import assign_range_slices, lookup
from termlake.schema import EDGES, SYNONYMS, TERM_CONTENT_COLUMNS, XREFS, Catalog, Table
from termlake.workspace import materialize

# The latest record is determined by fetch time, not arrival time.
RECORD_ORDER = ("fetched_at", "record_id")


def get_latest_records(records: DataFrame, *columns: str) -> DataFrame:
    """Clean the records and return the given columns of the latest valid one for each ``term_id``."""
    return latest_per_term(
        clean(records), RECORD_ORDER, columns or TERM_CONTENT_COLUMNS
    )


def get_latest_versions(records: DataFrame) -> DataFrame:
    """Return each term's latest valid record and its count of valid records."""
    columns = ("record_id", "fetched_at", "iri", "label", "description")
    deduplicated = clean(records).select("term_id", *columns).distinct()
    return latest_per_term(
        deduplicated, RECORD_ORDER, columns, F.count("*").alias("record_count")
    )


def with_change_status(normalized: DataFrame, terms: DataFrame) -> DataFrame:
    """Add the ``stored_hash`` of each row's term and a ``verdict``: 'new', 'changed' or 'unchanged'."""
    stored = terms.selectExpr(
        "term_id", "content_hash AS stored_hash", "true AS stored"
    )
    return lookup(normalized, stored, "term_id", "left").selectExpr(
        "* EXCEPT (stored)",
        """CASE WHEN stored IS NULL THEN 'new'
                WHEN stored_hash = content_hash THEN 'unchanged'
                ELSE 'changed' END AS verdict""",
    )


def diff_records(records: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the change status of each valid record."""
    hashes = clean(records).select("record_id", "term_id", "content_hash").distinct()
    return with_change_status(hashes, terms).select(
        "record_id", "term_id", "content_hash", "stored_hash", "verdict"
    )


def compute_delivery_counters(records: DataFrame, terms: DataFrame) -> DataFrame:
    """Compute the counters that an incremental load would report for each delivery if loaded on its own."""
    hashes = (
        normalize(records)
        .select("execution_id", "record_id", "valid", "term_id", "content_hash")
        .distinct()
    )
    return (
        with_change_status(hashes, terms)
        .groupBy("execution_id")
        .agg(
            F.expr("count(*) AS terms_fetched"),
            F.expr(
                "count(DISTINCT if(valid AND verdict = 'new', term_id, NULL)) AS terms_inserted"
            ),
            F.expr("count_if(NOT valid) AS terms_rejected"),
            F.expr("count_if(valid AND verdict = 'unchanged') AS terms_unchanged"),
        )
        .selectExpr(
            "execution_id",
            "terms_fetched",
            "terms_inserted",
            "terms_fetched - terms_inserted - terms_rejected - terms_unchanged AS terms_updated",
            "terms_rejected + terms_unchanged AS terms_skipped",
            "terms_rejected",
            "terms_unchanged",
        )
    )


def find_unresolved_parents(records: DataFrame, terms: DataFrame) -> DataFrame:
    """Find delivered child-parent IRI pairs where at least one side is missing from the stored terms."""
    pairs = (
        parent_rows(clean(records), "record_id", "fetched_at")
        .groupBy("child_iri", "parent_iri")
        .agg(
            F.count_distinct("record_id").alias("record_count"),
            F.min("fetched_at").alias("first_seen_at"),
        )
    )
    for side in ("child", "parent"):
        pairs = lookup(
            pairs,
            terms.selectExpr(f"iri AS {side}_iri", f"true AS has_{side}"),
            f"{side}_iri",
            "left",
        )
    return pairs.filter("has_child IS NULL OR has_parent IS NULL").selectExpr(
        "child_iri",
        "parent_iri",
        "CASE WHEN has_child THEN 'parent' WHEN has_parent THEN 'child' ELSE 'both' END AS missing_side",
        "record_count",
        "first_seen_at",
    )


def _alias_as_parents(terms: DataFrame) -> DataFrame:
    return terms.selectExpr(
        "id AS parent_id", "iri AS parent_iri", "term_id AS parent_term_id"
    )


def find_changes_outside_hash(
    records: DataFrame, terms: DataFrame, edges: DataFrame, xrefs: DataFrame
) -> DataFrame:
    """Find new IRIs, MeSH ids and parents of terms that an incremental load would skip as unchanged."""
    latest = get_latest_records(
        records, "iri", "content_hash", "mesh_ids", "parent_refs"
    )
    stored = terms.selectExpr(
        "term_id", "content_hash AS stored_hash", "id", "iri AS stored_iri"
    )
    unchanged = materialize(
        latest.join(stored, "term_id")
        .filter("content_hash = stored_hash")
        .drop("content_hash", "stored_hash")
    )
    stored_xrefs = xrefs.selectExpr("term_id AS id", "mesh_id")
    stored_edges = edges.selectExpr("child_id AS id", "parent_id")
    parents = lookup(
        parent_rows(unchanged, "term_id", "id"), _alias_as_parents(terms), "parent_iri"
    )

    new_iris = unchanged.filter("iri <> stored_iri")
    new_xrefs = xref_rows(unchanged, "id").join(
        stored_xrefs, ["id", "mesh_id"], "left_anti"
    )
    new_edges = parents.join(stored_edges, ["id", "parent_id"], "left_anti")
    return (
        new_iris.selectExpr("term_id", "'iri' AS kind", "iri AS item")
        .union(new_xrefs.selectExpr("term_id", "'mesh'", "mesh_id"))
        .union(new_edges.selectExpr("term_id", "'parent'", "parent_term_id"))
    )


def find_stale_rows(records: DataFrame, catalog: Catalog) -> DataFrame:
    """Find stored synonyms, cross-references and edges that are missing from their term's latest record.

    Edges are not checked if that record's parents were not fetched.
    """
    latest = materialize(
        get_latest_records(records, "iri", "synonyms", "mesh_ids", "parent_refs").join(
            catalog.terms.selectExpr("term_id", "id AS owner"), "term_id"
        )
    )
    owners = latest.selectExpr(
        "owner", "term_id", "parent_refs IS NOT NULL AS names_parents"
    )

    def find_stale(
        table: Table, stored: DataFrame, delivered: DataFrame, join_key: str, item: str
    ) -> DataFrame:
        with_owner = lookup(
            stored.withColumnRenamed(table.owner, "owner"), owners, "owner"
        )
        candidates = (
            with_owner.filter("names_parents") if table is EDGES else with_owner
        )
        stale = candidates.join(delivered, ["term_id", join_key], "left_anti")
        return stale.selectExpr(
            f"'{table.name}' AS table_name", "id", "term_id", f"{item} AS item"
        )

    edges = lookup(catalog.edges, _alias_as_parents(catalog.terms), "parent_id")
    return (
        find_stale(
            SYNONYMS, catalog.synonyms, synonym_rows(latest), "synonym", item="synonym"
        )
        .union(
            find_stale(
                XREFS, catalog.xrefs, xref_rows(latest), "mesh_id", item="mesh_id"
            )
        )
        .union(
            find_stale(
                EDGES,
                edges,
                parent_rows(latest, "term_id"),
                "parent_iri",
                item="parent_term_id",
            )
        )
    )


def build_version_history(records: DataFrame) -> DataFrame:
    """Collapse each term's consecutive records with equal content into numbered versions with validity periods.

    Records may be heavily skewed towards one term, so runs are detected per range slice. A summary of each slice
    then gives the number of preceding versions and whether its first run continues from the previous slice.
    """
    deduplicated = (
        clean(records)
        .select("term_id", *RECORD_ORDER, "content_hash", "label")
        .distinct()
    )
    slice_runs = materialize(
        _find_runs_within_slices(
            assign_range_slices(deduplicated, ["term_id", *RECORD_ORDER])
        )
    )
    with_offsets = slice_runs.join(
        _compute_version_offsets(slice_runs), ["term_id", "slice_no"]
    )
    # Emit each run twice: once to populate its own version, and once to set the previous version's ``valid_to``.
    return (
        with_offsets.selectExpr("*", "explode(array(true, false)) AS own")
        .groupBy(
            "term_id", F.expr("versions_before + run_no - if(own, 0, 1) AS version_no")
        )
        .agg(
            F.expr("min(content_hash) FILTER (WHERE own) AS content_hash"),
            F.expr("min_by(label, slice_no) FILTER (WHERE own) AS label"),
            F.expr("min(valid_from) FILTER (WHERE own) AS valid_from"),
            F.expr("min(valid_from) FILTER (WHERE NOT own) AS valid_to"),
            F.expr("sum(record_count) FILTER (WHERE own) AS record_count"),
        )
        .filter("version_no > 0")
    )


def _find_runs_within_slices(sliced: DataFrame) -> DataFrame:
    """Return one row per run of equal content within each term and slice, with a 1-based ``run_no``."""
    window = Window.partitionBy("term_id", "slice_no").orderBy(*RECORD_ORDER)
    starts_run = ~F.lag("content_hash").over(window).eqNullSafe(F.col("content_hash"))
    return (
        sliced.withColumn("starts_run", starts_run)
        .withColumn("run_no", F.count_if("starts_run").over(window))
        .groupBy("term_id", "slice_no", "run_no", "content_hash")
        .agg(
            F.expr("min(label) FILTER (WHERE starts_run) AS label"),
            F.expr("min(fetched_at) AS valid_from"),
            F.expr("count(*) AS record_count"),
        )
    )


def _compute_version_offsets(slice_runs: DataFrame) -> DataFrame:
    """Compute the offset that converts ``run_no`` to a version number for each term and slice."""
    window = Window.partitionBy("term_id").orderBy("slice_no")
    continues_run = F.lag("last_hash").over(window).eqNullSafe(F.col("first_hash"))
    return (
        slice_runs.groupBy("term_id", "slice_no")
        .agg(
            F.expr("max(run_no) AS runs"),
            F.expr("min_by(content_hash, run_no) AS first_hash"),
            F.expr("max_by(content_hash, run_no) AS last_hash"),
        )
        .withColumn("versions", F.col("runs") - continues_run.cast("int"))
        .select(
            "term_id",
            "slice_no",
            (F.sum("versions").over(window) - F.col("runs")).alias("versions_before"),
        )
    )


def _flatten_catalog(catalog: Catalog, affected_ids: DataFrame | None) -> DataFrame:
    """Flatten a catalogue's term attributes into rows of public ``term_id``, ``kind`` and ``item``."""

    def filter_affected(table: Table, df: DataFrame) -> DataFrame:
        return (
            df
            if affected_ids is None
            else df.join(affected_ids.toDF(table.owner), table.owner, "left_semi")
        )

    all_terms = catalog.terms
    catalog = Catalog(*starmap(filter_affected, catalog.by_table().items()))
    parents = lookup(catalog.edges, _alias_as_parents(all_terms), "parent_id")
    related_items = (
        catalog.synonyms.selectExpr(
            "term_id AS id", "'synonym' AS kind", "synonym AS item"
        )
        .union(parents.selectExpr("child_id", "'parent'", "parent_term_id"))
        .union(catalog.xrefs.selectExpr("term_id", "'mesh'", "mesh_id"))
    )
    term_fields = catalog.terms.unpivot(
        "term_id", ["iri", "label", "description"], "kind", "item"
    ).dropna()
    return term_fields.union(
        lookup(related_items, catalog.terms, "id").select("term_id", "kind", "item")
    )


def diff_catalogs(
    before: Catalog, after: Catalog, affected_ids: DataFrame | None = None
) -> DataFrame:
    """Return each IRI, label, description, synonym, parent and MeSH id added to or removed from a term.

    Terms are matched by public id, so the two catalogues need not come from the same store. If they do,
    ``affected_ids`` can list the ``id`` of each modified term to limit the comparison to those terms.
    """
    return (
        _flatten_catalog(before, affected_ids)
        .selectExpr("*", "false AS afterwards")
        .union(_flatten_catalog(after, affected_ids).selectExpr("*", "true"))
        .groupBy("term_id", "kind", "item")
        .agg(
            F.expr(
                "CASE WHEN every(afterwards) THEN 'added' WHEN NOT some(afterwards) THEN 'removed' END AS change"
            )
        )
        .filter("change IS NOT NULL")
    )
