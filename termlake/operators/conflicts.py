"""Pre-merge checks for delivered records that would violate the catalogue's constraints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlake.functions.reshape import union_by_name
from termlake.functions.text import remove_invisible_chars
from termlake.operators.changes import RECORD_ORDER
from termlake.operators.cleaning import clean, xref_rows
from termlake.operators.rules import RECORD_MAX_CHARS
from termlake.operators.skew import lookup
from termlake.workspace import materialize

# Error message template for each violation count that fails a delivery.
_VIOLATION_MESSAGES = {
    "iri_conflicts": "%d terms would share their iri with another term",
    "long_term_ids": f"%d term ids are longer than {RECORD_MAX_CHARS['term_id']} characters",
    "long_mesh_ids": f"%d mesh ids are longer than {RECORD_MAX_CHARS['mesh_id']} characters",
}


def iri_conflicts(records: DataFrame, terms: DataFrame) -> DataFrame:
    """Return every stored or delivered (IRI, term id) pair whose IRI is also used by another term id."""
    iri_pairs = materialize(
        union_by_name(
            [
                clean(records).select("iri", "term_id", "record_id"),
                terms.select("iri", "term_id"),
            ]
        )
        .groupBy("iri", "term_id")
        .agg(
            F.expr("some(record_id IS NULL) AS is_stored"),
            F.expr("count(DISTINCT record_id) AS record_count"),
        )
    )
    duplicate_iris = (
        iri_pairs.groupBy("iri")
        .agg(F.count("*").alias("term_count"))
        .filter("term_count > 1")
    )
    return lookup(iri_pairs, duplicate_iris, "iri").select(
        "iri", "term_id", "term_count", "is_stored", "record_count"
    )


def find_confusable_ids(records: DataFrame, terms: DataFrame) -> DataFrame:
    """Find new delivered ids that differ from a stored id only by case or invisible characters.

    A load treats each as a separate term. This fails the run if it has the ``same_iri`` as the stored
    term, and otherwise silently duplicates that term. If several stored ids match, the smallest is returned.
    """
    normalized_id = F.lower(remove_invisible_chars("term_id")).alias("look")
    stored = terms.groupBy(normalized_id).agg(
        F.min(F.struct("term_id", "iri")).alias("stored")
    )
    delivered = (
        clean(records)
        .groupBy("term_id", "iri")
        .agg(F.count_distinct("record_id").alias("records"))
    )
    unmatched = lookup(delivered, terms.select("term_id"), "term_id", "left_anti")
    return (
        lookup(unmatched.select("*", normalized_id), stored, "look")
        .groupBy("term_id", F.col("stored.term_id").alias("stored_term_id"))
        .agg(
            F.expr("some(iri = stored.iri) AS same_iri"),
            F.expr("sum(records) AS record_count"),
        )
    )


def validate_deliveries(records: DataFrame, terms: DataFrame) -> DataFrame:
    """Report the uniqueness and length violations each delivery would cause if merged into ``terms`` on its own."""
    cleaned = clean(records)
    long_xrefs = (
        xref_rows(cleaned, "execution_id")
        .filter(F.length("mesh_id") > RECORD_MAX_CHARS["mesh_id"])
        .distinct()
    )
    check_results = [
        _count_violations_by_iri(cleaned, terms),
        long_xrefs.selectExpr("execution_id", "1L AS long_mesh_ids"),
        records.select("execution_id"),
    ]
    messages = [
        F.when(F.col(name) > 0, F.format_string(fmt, name))
        for name, fmt in _VIOLATION_MESSAGES.items()
    ]
    has_violations = F.greatest(*_VIOLATION_MESSAGES) > 0
    return (
        union_by_name(check_results)
        .groupBy("execution_id")
        .agg(
            *(F.sum(name).alias(name) for name in ("term_count", *_VIOLATION_MESSAGES))
        )
        .fillna(0)
        .withColumn("status", F.when(has_violations, "failed").otherwise("success"))
        .withColumn(
            "error_message", F.when(has_violations, F.concat_ws("; ", *messages))
        )
    )


def _count_violations_by_iri(cleaned: DataFrame, terms: DataFrame) -> DataFrame:
    """Count the terms and constraint violations for each IRI that a delivery would write."""
    upserts = materialize(
        cleaned.groupBy("execution_id", "term_id").agg(
            F.max_by("iri", F.struct(*RECORD_ORDER)).alias("iri")
        )
    )
    iri_counts = upserts.groupBy("execution_id", "iri").agg(
        F.count("*").alias("term_count"),
        F.count_if(F.length("term_id") > RECORD_MAX_CHARS["term_id"]).alias(
            "long_term_ids"
        ),
    )
    # A stored term with the same IRI conflicts only if the delivery does not also overwrite that term.
    with_stored_term = lookup(
        iri_counts, terms.selectExpr("iri", "term_id AS holder"), "iri", "left"
    )
    upserted_ids = upserts.selectExpr(
        "execution_id", "term_id AS holder", "true AS rewritten"
    )
    return lookup(
        with_stored_term, upserted_ids, ["execution_id", "holder"], "left"
    ).selectExpr(
        "execution_id",
        "term_count",
        "if(term_count > 1 OR holder IS NOT NULL AND rewritten IS NULL, term_count, 0) AS iri_conflicts",
        "long_term_ids",
    )
