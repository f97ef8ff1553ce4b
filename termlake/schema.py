"""Schemas and constraints for the catalogue tables and their inputs.

Parquet does not enforce constraints, so they are declared here as metadata. The integrity checks report
violations, and a load refuses to publish rows that violate them.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame

MODES = ("full", "incremental", "test")
STATUSES = ("running", "success", "failed")
COUNTER_COLUMNS = ("terms_fetched", "terms_inserted", "terms_updated", "terms_skipped")

# Term columns that are populated from a delivery and overwritten by newer deliveries.
TERM_CONTENT_COLUMNS = ("iri", "label", "description", "content_hash")


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, schema and constraints.

    Attributes:
        columns: SQL type by column name, in column order.
        key: primary key columns. In incoming tables, rows with the same key are duplicates.
        unique: column sets with a uniqueness constraint.
        required: columns that should not be null.
        required_if: conditionally required columns, each mapped to its SQL condition.
        max_chars: length limits in code points.
        allowed: accepted values by column.
        defaults: default values for columns that a load does not supply.
        term_refs: foreign key columns that reference ``terms.id``.
        sort_by: sort order within each stored file, which enables data skipping on lookups.
        bucket_by: the unique key used to match incoming rows, and therefore to bucket the stored base data.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    unique: tuple[tuple[str, ...], ...] = ()
    required: tuple[str, ...] = ()
    required_if: Mapping[str, str] = field(default_factory=dict)
    max_chars: Mapping[str, int] = field(default_factory=dict)
    allowed: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    defaults: Mapping[str, str | None] = field(default_factory=dict)
    term_refs: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    bucket_by: tuple[str, ...] = ()

    @property
    def owner(self) -> str:
        """The column of a catalogue table that holds the owning term's id."""
        return (self.term_refs or self.key)[0]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


TERMS = Table(
    "terms",
    {
        "id": "bigint",
        "term_id": "string",
        "iri": "string",
        "label": "string",
        "description": "string",
        "content_hash": "string",
        "created_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
    },
    key=("id",),
    unique=(("id",), ("term_id",), ("iri",)),
    required=("id", "term_id", "iri", "label", "created_at", "updated_at"),
    max_chars={"term_id": 50, "content_hash": 64},
    sort_by=("term_id",),
    bucket_by=("term_id",),
)

SYNONYMS = Table(
    "term_synonyms",
    {
        "id": "bigint",
        "term_id": "bigint",
        "synonym": "string",
        "synonym_type": "string",
    },
    key=("id",),
    unique=(("id",), ("term_id", "synonym")),
    required=("id", "term_id", "synonym"),
    max_chars={"synonym_type": 50},
    defaults={"synonym_type": None},
    term_refs=("term_id",),
    sort_by=("term_id",),
    bucket_by=("term_id", "synonym"),
)

EDGES = Table(
    "term_edges",
    {
        "id": "bigint",
        "child_id": "bigint",
        "parent_id": "bigint",
        "relationship_type": "string",
    },
    key=("id",),
    unique=(("id",), ("child_id", "parent_id")),
    required=("id", "child_id", "parent_id"),
    max_chars={"relationship_type": 50},
    defaults={"relationship_type": "is_a"},
    term_refs=("child_id", "parent_id"),
    sort_by=("child_id",),
    bucket_by=("child_id", "parent_id"),
)

XREFS = Table(
    "term_xrefs",
    {"id": "bigint", "term_id": "bigint", "mesh_id": "string", "source_db": "string"},
    key=("id",),
    unique=(("id",), ("term_id", "mesh_id")),
    required=("id", "term_id", "mesh_id"),
    max_chars={"mesh_id": 50, "source_db": 20},
    defaults={"source_db": "MSH"},
    term_refs=("term_id",),
    sort_by=("term_id",),
    bucket_by=("term_id", "mesh_id"),
)

RUNS = Table(
    "load_runs",
    {
        "execution_id": "bigint",
        "started_at": "timestamp_ntz",
        "completed_at": "timestamp_ntz",
        "execution_mode": "string",
        "status": "string",
        **dict.fromkeys(COUNTER_COLUMNS, "bigint"),
        "error_message": "string",
    },
    key=("execution_id",),
    unique=(("execution_id",),),
    required=("execution_id", "started_at", "execution_mode", "status"),
    max_chars={"execution_mode": 20, "status": 20},
    allowed={"execution_mode": MODES, "status": STATUSES},
)

RESPONSE_COLUMNS = {
    "attempt": "int",
    "status": "int",
    "fetched_at": "timestamp_ntz",
    "elapsed_ms": "int",
    "body": "string",
}

FEED_PAGES = Table(
    "feed_pages",
    {"vocabulary": "string", "page_no": "bigint", **RESPONSE_COLUMNS},
    key=("vocabulary", "page_no", "attempt"),
)

PARENT_DOCS = Table(
    "parent_docs", {"url": "string", **RESPONSE_COLUMNS}, key=("url", "attempt")
)

RECORDS = Table(
    "term_records",
    {
        "record_id": "bigint",
        "execution_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "obo_id": "string",
        "iri": "string",
        "label": "string",
        "description": "array<string>",
        "synonyms": "array<string>",
        "parent_refs": "array<string>",
        "obo_xref": "array<struct<database:string,id:string>>",
        "annotation": "struct<database_cross_reference:array<string>>",
    },
    key=("record_id",),
    unique=(("record_id",), ("obo_id",), ("iri",)),
    required=("obo_id", "iri", "label"),
)

RUN_EVENTS = Table(
    "run_events",
    {
        "event_id": "bigint",
        "execution_id": "bigint",
        "kind": "string",
        "event_at": "timestamp_ntz",
        "execution_mode": "string",
        "status": "string",
        **dict.fromkeys(COUNTER_COLUMNS, "bigint"),
        "error_message": "string",
    },
    key=("event_id",),
    unique=(("execution_id", "kind"),),
    required_if={"execution_mode": "kind = 'open'", "status": "kind = 'close'"},
    max_chars=RUNS.max_chars,
    allowed=RUNS.allowed,
)

CHILD_TABLES = (SYNONYMS, EDGES, XREFS)
CATALOG_TABLES = (TERMS, *CHILD_TABLES)
STORED_TABLES = (*CATALOG_TABLES, RUNS)
INCOMING_TABLES = (FEED_PAGES, PARENT_DOCS, RECORDS, RUN_EVENTS)


class Catalog(NamedTuple):
    """The terms table and its three child tables."""

    terms: DataFrame
    synonyms: DataFrame
    edges: DataFrame
    xrefs: DataFrame

    def by_table(self) -> dict[Table, DataFrame]:
        return dict(zip(CATALOG_TABLES, self))
