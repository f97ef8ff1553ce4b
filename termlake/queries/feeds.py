"""Queries on the contents and completeness of landed crawl data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlake.operators import feed, parents
from termlake.operators.cleaning import clean
from termlake.operators.feed import Feeds
from termlake.schema import FEED_PAGES, PARENT_DOCS
from termlake.sources.outputs import JobOutputs
from termlake.sources.tables import TableReader
from termlake.workspace import materialize


def _select_parent_links(reader: TableReader) -> DataFrame:
    return parents.chosen_links(clean(Feeds(reader.feed_pages).entries()))


def feed_page_states(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land page requests as JSON Lines, quarantine malformed bodies and return each page's state after retries."""
    outputs = JobOutputs(spark, "feed_page_states", out_dir)
    requests_df = TableReader(spark, outputs / "landing").land(
        FEED_PAGES, TableReader(spark, data_dir).feed_pages
    )
    outputs.write("unreadable_bodies", feed.unreadable_bodies(requests_df))
    columns = (
        "attempts",
        "used_attempt",
        "page_state",
        "term_count",
        "page_number",
        "total_pages",
    )
    return feed.compute_page_states(requests_df).select(*feed.PAGE, *columns)


def feed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw entries of each feed up to the end of pagination, numbered in feed order."""
    entries_df = Feeds(TableReader(spark, data_dir).feed_pages).entries()
    return entries_df.select(
        *feed.FEED_ORDER,
        "entry_no",
        "obo_id",
        "iri",
        "label",
        F.get("description", 0).alias("description")
    )


def feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where and why pagination ended for each feed, and how much data was landed past that point."""
    return Feeds(TableReader(spark, data_dir).feed_pages).audit()


def feed_refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages that must be refetched to complete each feed."""
    return Feeds(TableReader(spark, data_dir).feed_pages).pages_to_refetch()


def feed_field_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON types of each feed field to detect schema drift."""
    return feed.profile_field_types(TableReader(spark, data_dir).feed_pages)


def feed_repeated_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate terms in the crawl, whether their entries conflict, and which entry a load keeps."""
    return feed.find_duplicate_terms(
        clean(Feeds(TableReader(spark, data_dir).feed_pages).entries())
    )


def vanished_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored terms that are missing from a fully read feed, with their child counts."""
    reader = TableReader(spark, data_dir)
    return Feeds(reader.feed_pages).vanished_terms(reader.terms, reader.edges)


def parent_docs_read(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land parent requests as JSON Lines, report unresolved URLs and return the parents listed by resolved ones."""
    outputs = JobOutputs(spark, "parent_docs_read", out_dir)
    requests_df = TableReader(spark, outputs / "landing").land(
        PARENT_DOCS, TableReader(spark, data_dir).parent_docs
    )
    documents_df = materialize(parents.resolve_parent_documents(requests_df))
    outputs.write(
        "unanswered_urls",
        documents_df.filter("parent_refs IS NULL").select("url", "not_found"),
    )
    return parents.listed_parents(documents_df)


def parent_links_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each feed term's parent link into child and parent IRI pairs."""
    reader = TableReader(spark, data_dir)
    resolved_df = parents.resolve_parent_links(
        _select_parent_links(reader),
        parents.resolve_parent_documents(reader.parent_docs),
    )
    return resolved_df.select("child_iri", "parent_ref", "url", "parent_iri")


def parent_fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fetched, failed and unrequested parent links for each feed."""
    reader = TableReader(spark, data_dir)
    return parents.audit_parent_links(
        _select_parent_links(reader),
        parents.resolve_parent_documents(reader.parent_docs),
    )
