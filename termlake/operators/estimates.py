"""Approximate metrics from mergeable sketches, for cases where exact computation is too expensive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlake.functions.text import vocabulary_of
from termlake.operators import graph
from termlake.operators.hierarchy import upward_links
from termlake.operators.skew import lookup
from termlake.workspace import materialize

# A HyperLogLog sketch of 2^bits registers has a standard error of about 1.04 / sqrt(2^bits).
PROFILE_SKETCH_BITS = 15
SUBTREE_SKETCH_BITS = 12

PERCENTILES = (50, 95, 99)

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def estimate_distinct_counts(
    terms: DataFrame, synonyms: DataFrame, xrefs: DataFrame
) -> DataFrame:
    """Estimate the number of distinct labels, synonyms and MeSH ids per vocabulary and overall.

    The total is the union of the per-vocabulary sketches, so every value is hashed only once.
    """
    vocab_terms = terms.select(
        "id", vocabulary_of("term_id").alias("vocabulary"), "label"
    )
    # Build sketches from hashes, which are cheaper to shuffle than text and let '' count like any other value.
    child_hashes = synonyms.selectExpr(
        "term_id AS id", "xxhash64(synonym) AS synonyms", "NULL AS mesh_ids"
    ).union(xrefs.selectExpr("term_id", "NULL", "xxhash64(mesh_id)"))
    hashes = vocab_terms.selectExpr(
        "vocabulary", "xxhash64(label) AS labels"
    ).unionByName(
        lookup(child_hashes, vocab_terms.drop("label"), "id").drop("id"),
        allowMissingColumns=True,
    )
    cols = ("labels", "synonyms", "mesh_ids")
    sketches = hashes.groupBy("vocabulary").agg(
        F.expr("count(labels) AS term_count"),
        *(F.expr(f"hll_sketch_agg({c}, {PROFILE_SKETCH_BITS}) AS {c}") for c in cols),
    )
    total = sketches.selectExpr(
        "true",
        "'*'",
        "coalesce(sum(term_count), 0)",
        *(f"hll_union_agg({c})" for c in cols),
    )
    estimate_exprs = (f"hll_sketch_estimate({c}) AS approx_{c}" for c in cols)
    with_total = sketches.selectExpr("false AS is_total", "*").union(total)
    return with_total.selectExpr(
        "vocabulary", "is_total", "term_count", *estimate_exprs
    )


def build_request_log(feed_pages: DataFrame, parent_docs: DataFrame) -> DataFrame:
    """Union and deduplicate page and parent requests, dropping their bodies. Also supports streaming DataFrames."""
    common_cols = ("attempt", "status", "fetched_at", "elapsed_ms")
    pages = feed_pages.selectExpr(
        "'page' AS request_kind", "vocabulary AS resource", "page_no", *common_cols
    )
    parents = parent_docs.selectExpr("'parent'", "url", "0L", *common_cols)
    return pages.union(parents).distinct()


def compute_hourly_latency(requests: DataFrame) -> DataFrame:
    """Compute latency percentiles per request kind and hour."""
    # date_trunc would convert through the session time zone, but these timestamps are timezone-naive.
    hour = F.window("fetched_at", "1 hour")
    return (
        requests.filter("elapsed_ms IS NOT NULL")
        .groupBy("request_kind", hour)
        .agg(
            F.expr("count(*) AS requests"),
            F.percentile_approx(
                "elapsed_ms", [p / 100 for p in PERCENTILES], PERCENTILE_ACCURACY
            ).alias("at"),
            F.expr("max(elapsed_ms) AS max_ms"),
        )
        .selectExpr(
            "request_kind",
            "window.start AS hour_start",
            "requests",
            *(
                f"at[{i}] AS p{percentile}_ms"
                for i, percentile in enumerate(PERCENTILES)
            ),
            "max_ms",
        )
    )


def estimate_subtree_sizes(edges: DataFrame, terms: DataFrame) -> DataFrame:
    """Estimate the number of terms in each term's subtree without computing the transitive closure.

    Each non-leaf term starts with a sketch of itself and its children, then merges in the sketches
    of all its non-leaf descendants. A term reachable along several paths counts once, and leaves,
    which make up most of a hierarchy, need no sketch.
    """
    links = materialize(upward_links(edges, terms))
    sketches = materialize(
        links.selectExpr("dst AS node", "explode(array(src, dst)) AS member")
        .groupBy("node")
        .agg(
            F.expr("count_if(member <> node) AS child_count"),
            F.expr(f"hll_sketch_agg(member, {SUBTREE_SKETCH_BITS}) AS sketch"),
        )
    )
    child_links = lookup(
        links.toDF("dst", "src"), sketches.selectExpr("node AS dst"), "dst", "left_semi"
    )
    sizes = graph.aggregate_reachable(
        child_links,
        sketches.selectExpr("node", "sketch", "child_count + 1 AS size"),
        _union_sketches,
    )
    return (
        terms.selectExpr("id AS node", "term_id")
        .join(sketches.select("node", "child_count"), "node", "left")
        .join(sizes.select("node", "size"), "node", "left")
        .selectExpr(
            "term_id",
            "coalesce(child_count, 0) AS child_count",
            "coalesce(size, 1) AS approx_subtree_terms",
        )
    )


def _union_sketches(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("node")
        .agg(
            F.expr("hll_union_agg(sketch) AS sketch"),
            F.expr("max(if(own, size, 0)) AS before"),
        )
        .withColumn("size", F.expr("greatest(before, hll_sketch_estimate(sketch))"))
        .selectExpr("node", "sketch", "size", "size > before AS changed")
    )
