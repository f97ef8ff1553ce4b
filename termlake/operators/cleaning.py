"""Validate and normalise raw terms from delivered records or feed entries."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlake.functions.literals import create_literal_df
from termlake.functions.reshape import explode_rows
from termlake.functions.terms import (
    clean_description,
    content_hash,
    href_form,
    iri_from_href,
    parent_iris,
    prefixed_mesh_ids,
    structured_mesh_ids,
)
from termlake.functions.text import (
    is_blank,
    filter_non_empty,
    strip,
    trim_and_deduplicate,
)
from termlake.schema import XREFS

ITEM_STATUSES = ("blank_term_id", "blank_value", "unknown_term", "accepted")


def _raw_mesh_ids() -> dict[str, Column]:
    """Return expressions that extract a raw term's MeSH ids, keyed by source format."""
    return {
        "structured": structured_mesh_ids("obo_xref"),
        "string": prefixed_mesh_ids("annotation.database_cross_reference"),
    }


def _explode_named_lists(arrays: dict[str, Column], name_column: str) -> Column:
    """Generate one row per array, with its name in ``name_column`` and its values in ``items``."""
    return explode_rows(
        {name_column: F.lit(name), "items": items} for name, items in arrays.items()
    )


# Cache the cleaning expressions, because building each subexpression requires a JVM call.
@cache
def is_valid() -> Column:
    """Return a predicate that checks whether a raw term has an id, an IRI and a label."""
    return ~(is_blank("obo_id") | is_blank("iri") | is_blank("label"))


@cache
def _clean_columns() -> dict[str, Column]:
    label = strip("label")
    description = clean_description("description")
    return {
        "valid": is_valid(),
        "term_id": strip("obo_id"),
        "iri": strip("iri"),
        "label": label,
        "description": description,
        "content_hash": content_hash(label, description, F.col("synonyms")),
        "synonyms": trim_and_deduplicate("synonyms"),
        "mesh_candidates": filter_non_empty(F.concat(*_raw_mesh_ids().values())),
    }


def normalize(raw: DataFrame) -> DataFrame:
    """Convert raw terms to the stored schema, keeping invalid rows with ``valid`` set to false.

    Trims the text, picks the description and adds ``term_id``, ``content_hash`` and ``mesh_ids``.
    ``synonyms`` and ``mesh_ids`` are deduplicated arrays. ``mesh_ids`` is null for a term with
    no MeSH references. Delivery metadata columns pass through unchanged.
    """
    mesh_ids = F.when(
        F.size("mesh_candidates") > 0, trim_and_deduplicate("mesh_candidates")
    )
    cleaned = raw.withColumns(_clean_columns()).withColumn("mesh_ids", mesh_ids)
    return cleaned.drop("obo_id", "obo_xref", "annotation", "mesh_candidates")


def clean(raw: DataFrame) -> DataFrame:
    """Normalise raw terms and drop invalid rows. Duplicates are not removed."""
    return normalize(raw).filter("valid").drop("valid")


def missing_fields(id_column: str = "obo_id") -> Column:
    """Return a comma-separated list of a term's missing required fields. ``id_column`` holds the term id."""
    fields = {"obo_id": id_column, "iri": "iri", "label": "label"}
    return F.concat_ws(
        ",", *(F.when(is_blank(column), name) for name, column in fields.items())
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the distinct invalid records, exactly as delivered, with their ``missing_fields``."""
    return (
        records.filter(~is_valid())
        .distinct()
        .withColumn("missing_fields", missing_fields())
    )


def rejected_entries(normalized: DataFrame) -> DataFrame:
    """Return the invalid rows from the output of ``normalize``, with their ``missing_fields``."""
    return (
        normalized.filter("NOT valid")
        .drop("valid")
        .withColumn("missing_fields", missing_fields("term_id"))
    )


def compute_record_hashes(records: DataFrame) -> DataFrame:
    """Compute two hashes per valid record: the content hash used by loads, and one that also covers parents."""
    hash_with_parents = content_hash(
        strip("label"),
        clean_description("description"),
        F.col("synonyms"),
        F.col("parent_refs"),
    )
    hashed = clean(records.withColumn("hash_with_parents", hash_with_parents))
    return hashed.select(
        "record_id", "term_id", "content_hash", "hash_with_parents"
    ).distinct()


def synonym_rows(cleaned: DataFrame, *keep: str) -> DataFrame:
    """Explode cleaned terms into one (``term_id``, ``synonym``) row per synonym."""
    return cleaned.select("term_id", F.explode("synonyms").alias("synonym"), *keep)


def xref_rows(cleaned: DataFrame, *keep: str) -> DataFrame:
    """Explode cleaned terms into one (``term_id``, ``mesh_id``) row per MeSH id."""
    return cleaned.select("term_id", F.explode("mesh_ids").alias("mesh_id"), *keep)


def parent_rows(cleaned: DataFrame, *keep: str) -> DataFrame:
    """Explode cleaned records into one (``child_iri``, ``parent_iri``) row per parent."""
    parent = F.explode(parent_iris("parent_refs"))
    return cleaned.select(
        F.col("iri").alias("child_iri"), parent.alias("parent_iri"), *keep
    )


def extract_synonym_pairs(records: DataFrame) -> DataFrame:
    """Return distinct (term, synonym) pairs with the number of records that contain each."""
    pairs = synonym_rows(clean(records), "record_id").groupBy("term_id", "synonym")
    return pairs.agg(F.count_distinct("record_id").alias("record_count"))


def extract_xref_pairs(records: DataFrame) -> DataFrame:
    """Return distinct (term, MeSH id) pairs with the source format each was found in."""
    found_in = "CASE WHEN min(form) = max(form) THEN min(form) ELSE 'both' END"
    return (
        records.filter(is_valid())
        .select(
            strip("obo_id").alias("term_id"),
            _explode_named_lists(_raw_mesh_ids(), "form"),
        )
        .select(
            "term_id", "form", F.explode(trim_and_deduplicate("items")).alias("mesh_id")
        )
        .groupBy("term_id", "mesh_id")
        .agg(
            F.lit(XREFS.defaults["source_db"]).alias("source_db"),
            F.expr(found_in).alias("found_in"),
        )
    )


def decode_parent_hrefs(records: DataFrame) -> DataFrame:
    """Return each distinct parent href with its format and decoded IRI."""
    hrefs = (
        records.select(F.explode("parent_refs").alias("href"))
        .filter("href <> ''")
        .distinct()
    )
    return hrefs.select(
        "href",
        href_form(hrefs.href).alias("href_form"),
        iri_from_href(hrefs.href).alias("iri"),
    )


def count_items_by_status(records: DataFrame, terms: DataFrame) -> DataFrame:
    """Count raw synonyms and MeSH ids by status: accepted, or the reason for rejection."""
    arrays = {"synonym": F.col("synonyms"), "xref": F.concat(*_raw_mesh_ids().values())}
    term_counts = (
        records.select(
            "record_id",
            strip("obo_id").alias("term_id"),
            _explode_named_lists(arrays, "kind"),
        )
        .select("*", F.posexplode("items").alias("pos", "item"))
        .select("record_id", "kind", "pos", "term_id", is_blank("item").alias("blank"))
        .distinct()
        .groupBy("term_id", "kind", "blank")
        .count()
    )
    status_sql = """CASE WHEN coalesce(term_id, '') = '' THEN 'blank_term_id'
                      WHEN blank THEN 'blank_value'
                      WHEN id IS NULL THEN 'unknown_term'
                      ELSE 'accepted' END"""
    classified = term_counts.join(terms, "term_id", "left").selectExpr(
        "kind", f"{status_sql} AS verdict", "count"
    )
    zero_rows = [
        {"kind": kind, "verdict": status, "count": 0}
        for kind in arrays
        for status in ITEM_STATUSES
    ]
    zero_counts = create_literal_df(
        records.sparkSession, zero_rows, "kind string, verdict string, count bigint"
    )
    return (
        classified.union(zero_counts)
        .groupBy("kind", "verdict")
        .agg(F.sum("count").alias("item_count"))
    )
