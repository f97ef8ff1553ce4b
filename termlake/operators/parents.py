"""Resolve each entry's parent link to parent IRIs using the landed response documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlake.functions.responses import parse_response_fields
from termlake.functions.terms import iri_from_href
from termlake.operators.feed import FEED_ORDER, listing_ddl
from termlake.operators.skew import lookup

LINK_OUTCOMES = (
    "with_parents",
    "without_parents",
    "not_found",
    "failed",
    "never_requested",
)


def resolve_parent_documents(requests: DataFrame) -> DataFrame:
    """Aggregate request attempts into one row per ``url``.

    ``parent_refs`` lists the references from the first successful attempt, blanks included, and is
    null if no attempt succeeded. ``not_found`` is true if any attempt returned a 404.
    """
    refs_expr = "if(answer IS NULL, NULL, coalesce(answer._embedded.terms.iri, array())) AS named"
    return (
        requests.withColumn(
            "answer", parse_response_fields(listing_ddl({"iri": "string"}))
        )
        .selectExpr("url", "attempt", "status", refs_expr)
        .groupBy("url")
        .agg(
            F.expr("min_by(named, if(named IS NULL, NULL, attempt)) AS parent_refs"),
            F.expr("some(status <=> 404) AS not_found"),
        )
    )


def summarize_fetch_outcomes(requests: DataFrame) -> DataFrame:
    """Return the attempt count, last status, outcome and parent count for each requested ``url``."""
    attempt_stats = requests.groupBy("url").agg(
        F.expr("count(DISTINCT attempt) AS attempts"),
        F.expr("max_by(status, attempt) AS last_status"),
    )
    return attempt_stats.join(resolve_parent_documents(requests), "url").selectExpr(
        *attempt_stats.columns,
        "CASE WHEN parent_refs IS NOT NULL THEN 'answered' WHEN not_found THEN 'not_found' ELSE 'failed' END outcome",
        "bigint(coalesce(array_size(filter(parent_refs, ref -> ref <> '')), 0)) AS parent_count",
    )


def listed_parents(documents: DataFrame) -> DataFrame:
    """Explode resolved documents into one row per non-empty ``parent_ref``, with its array position."""
    return documents.select(
        "url", F.posexplode("parent_refs").alias("pos", "parent_ref")
    ).filter("parent_ref <> ''")


def chosen_links(cleaned_entries: DataFrame) -> DataFrame:
    """Return the ``url`` and ``vocabulary`` of the last entry with a parent link for each ``child_iri``."""
    return (
        cleaned_entries.filter("url IS NOT NULL")
        .groupBy(F.col("iri").alias("child_iri"))
        .agg(F.max(F.struct(*FEED_ORDER, "url")).alias("last"))
        .select("child_iri", "last.vocabulary", "last.url")
    )


def resolve_parent_links(links: DataFrame, documents: DataFrame) -> DataFrame:
    """Join each link to the distinct non-empty ``parent_ref`` values for its ``url``, decoded as ``parent_iri``."""
    parents = documents.select(
        "url", F.explode(F.array_distinct("parent_refs")).alias("parent_ref")
    )
    resolved = lookup(links, parents.filter("parent_ref <> ''"), "url")
    return resolved.withColumn("parent_iri", iri_from_href(F.col("parent_ref")))


def audit_parent_links(links: DataFrame, documents: DataFrame) -> DataFrame:
    """Count each vocabulary's parent links by request outcome and compute the success rate."""
    outcomes = documents.selectExpr(
        "url",
        """CASE WHEN exists(parent_refs, ref -> ref <> '') THEN 'with_parents'
                WHEN parent_refs IS NOT NULL THEN 'without_parents'
                WHEN not_found THEN 'not_found'
                ELSE 'failed' END AS outcome""",
    )
    return (
        lookup(links.select("vocabulary", "url"), outcomes, "url", "left")
        .fillna("never_requested", "outcome")
        .groupBy("vocabulary")
        .agg(
            F.expr("count(*) AS links"),
            *(
                F.expr(f"count_if(outcome = '{name}') AS {name}")
                for name in LINK_OUTCOMES
            ),
        )
        .withColumn("success_rate", F.expr("(with_parents + without_parents) / links"))
    )
