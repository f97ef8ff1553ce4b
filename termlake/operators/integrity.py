"""Referential integrity checks for the foreign keys from child tables to terms."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlake.functions.reshape import union_by_name
from termlake.operators.skew import lookup
from termlake.schema import CHILD_TABLES, EDGES, SYNONYMS, TERMS, XREFS, Catalog, Table

# The label used for each table in the column names of the integrity report.
_TABLE_LABELS = {
    TERMS: "terms",
    SYNONYMS: "synonyms",
    EDGES: "relationships",
    XREFS: "mesh_refs",
}


def get_referenced_term_ids(child_tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return the distinct ``terms.id`` values referenced by the child tables."""
    ids = (
        rows.select(F.explode(F.array(*table.term_refs)).alias("id"))
        for table, rows in child_tables.items()
    )
    return union_by_name(ids).distinct()


def mark_orphans(table: Table, rows: DataFrame, terms: DataFrame) -> DataFrame:
    """Add a ``has_<column>`` flag for each foreign key to terms, and ``is_orphan`` if any is unmatched."""
    is_orphan = F.lit(False)
    for column in table.term_refs:
        rows = lookup(
            rows,
            terms.selectExpr(f"id AS {column}", f"true AS has_{column}"),
            column,
            "left",
        )
        is_orphan |= F.isnull(f"has_{column}")
    return rows.withColumn("is_orphan", is_orphan)


def find_orphans(table: Table, rows: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the rows of a child table that reference a missing term."""
    return mark_orphans(table, rows, terms).filter("is_orphan")


def find_orphan_edges(edges: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the edges that reference a missing term, with the side that is missing."""
    missing_side = "CASE WHEN has_child_id THEN 'parent' WHEN has_parent_id THEN 'child' ELSE 'both' END"
    return find_orphans(EDGES, edges, terms).selectExpr(
        "id", "child_id", "parent_id", f"{missing_side} AS missing_side"
    )


def table_counts(catalog: Catalog) -> DataFrame:
    """Return the row count of each table, ordered by table name."""
    counts = (
        rows.select(
            F.lit(table.name).alias("table_name"), F.count("*").alias("row_count")
        )
        for table, rows in catalog.by_table().items()
    )
    return union_by_name(counts).orderBy("table_name")


def verify_integrity(catalog: Catalog) -> DataFrame:
    """Return one row of table totals and orphan counts. ``passed`` is true if there are no orphans."""
    orphan_flags = union_by_name(
        mark_orphans(table, rows, catalog.terms).select(
            F.lit(_TABLE_LABELS[table]).alias("noun"), "is_orphan"
        )
        for table, rows in catalog.by_table().items()
    )
    return orphan_flags.selectExpr(
        *(
            f"count_if(noun = '{label}') AS total_{label}"
            for label in _TABLE_LABELS.values()
        ),
        *(
            f"count_if(noun = '{label}' AND is_orphan) AS orphaned_{label}"
            for label in map(_TABLE_LABELS.get, CHILD_TABLES)
        ),
        "count_if(is_orphan) = 0 AS passed",
    )
