"""Exact Jaccard similarity self-join on word shingles, using prefix filtering under multiple orderings.

Candidate pairs share a prefix shingle under the first ordering (see ``shingles``) and pass the positional and
size filters. Their prefixes must also overlap under every additional ordering. Set intersections are computed
only for pairs that pass all of these filters.

Identical sets are deduplicated first. When computing components, all-pairs comparison of near duplicates is
also avoided: each set is compared with the leaders of its shingles, then only with sets outside its component.
Hot shingles, shared by very many such sets, are processed in tiles (see ``crowds``).
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlake.llm.crowds import Tiles, find_hot_shingles
from termlake.llm.frames import (
    restored,
    document_key,
    settle,
    alias_passthrough_columns,
)
from termlake.llm.shingles import build_shingle_sets
from termlake.operators.graph import connected_components
from termlake.operators.skew import lookup
from termlake.workspace import MaterializedResult


def _build_join_side(postings: DataFrame, alias: str, *keys: str) -> DataFrame:
    """Select the join ``keys`` and a struct named ``alias`` containing every column except ``shingle``."""
    return postings.select(
        *keys,
        F.struct(*(column for column in postings.columns if column != "shingle")).alias(
            alias
        ),
    )


def _passes_size_filter(left: str, right: str) -> Column:
    return F.expr(f"{left}.size <= {right}.reach AND {right}.size <= {left}.reach")


def _merge_components(nodes: DataFrame, edges: MaterializedResult) -> DataFrame:
    """Replace each ``component`` with the smallest component id connected to it by ``edges``."""
    if not edges.count:
        return nodes
    mapping = connected_components(edges.rows).toDF("component", "merged")
    return lookup(nodes, mapping, "component", "left").selectExpr(
        "node", "coalesce(merged, component) AS component"
    )


class JaccardJoin:
    """Find pairs of documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A document's set contains its distinct
    n-grams of ``shingle_words`` words; a shorter document becomes a single shingle. The threshold is
    treated as an exact decimal, and ``orders`` does not affect the result.

    Null, empty and blank texts have an empty set and match nothing. Duplicate rows match like any other identical
    texts. Ids may be null or non-unique. Texts are never truncated. Empty input produces empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        orders: int = 3,
    ):
        if not 0 < threshold <= 1 or min(shingle_words, orders) < 1:
            raise ValueError(
                "threshold must be above 0 and at most 1; shingle_words and orders must be positive"
            )
        self._docs = docs
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._sets = settle(
            build_shingle_sets(docs, shingle_words, self._threshold, orders)
        ).rows
        self._described = self._sets.filter("node IS NOT NULL")
        self._distinct = settle(
            self._described.groupBy("set_digest").agg(F.min("node").alias("node"))
        ).rows

    def _postings(self) -> DataFrame:
        """Return one row per ``shingle`` in each distinct set's first prefix, with the set's ``node`` and ``size``.

        ``reach`` is the size of the largest set that can still match if this is their first common shingle,
        since only shingles from this position onward can overlap.
        """
        numerator, denominator = self._threshold.as_integer_ratio()
        return (
            self._described.join(self._distinct, "node", "left_semi")
            .select(
                "node",
                F.col("n_shingles").alias("size"),
                F.size("prefix").alias("length"),
                F.posexplode("prefix"),
            )
            .withColumn(
                "remaining",
                F.expr(
                    f"(size * {numerator} + {denominator - 1}) DIV {denominator} + length - 1 - pos"
                ),
            )
            .selectExpr(
                "col AS shingle",
                "node",
                "size",
                f"remaining * {numerator + denominator} DIV {numerator} - size AS reach",
            )
        )

    def _with(self, pairs: DataFrame, *columns: str) -> DataFrame:
        for endpoint in ("src", "dst"):
            attributes = self._described.select(
                F.col("node").alias(endpoint),
                F.struct(*columns).alias(f"of_{endpoint}"),
            )
            pairs = lookup(pairs, attributes, endpoint)
        return pairs

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Return ``src``, ``dst`` and ``jaccard`` for the candidate pairs (``a``, ``b``) that meet the threshold."""
        pairs = candidates.selectExpr(
            "least(a.node, b.node) AS src", "greatest(a.node, b.node) AS dst"
        ).distinct()
        prefix_overlaps = F.zip_with(
            "of_src.further_prefixes", "of_dst.further_prefixes", F.arrays_overlap
        )
        filtered = self._with(pairs, "further_prefixes").filter(
            ~F.array_contains(prefix_overlaps, False)
        )
        numerator, denominator = self._threshold.as_integer_ratio()
        return (
            self._with(
                settle(filtered.select("src", "dst")).rows, "n_shingles", "shared"
            )
            .withColumn(
                "common",
                F.size(F.array_intersect("of_src.shared", "of_dst.shared")).cast(
                    "long"
                ),
            )
            .withColumn(
                "joint", F.expr("of_src.n_shingles + of_dst.n_shingles - common")
            )
            .filter(f"common * {denominator} >= joint * {numerator}")
            .selectExpr("src", "dst", "common / joint AS jaccard")
        )

    @staticmethod
    def _pairs_with_leaders(postings: DataFrame) -> DataFrame:
        """Pair each posting with its shingle's leader: the set with the highest ``reach / size`` (fewest edits)."""
        leader = F.max(
            F.struct(F.expr("reach / size AS leeway"), "node", "size", "reach")
        ).alias("b")
        pairs = lookup(
            _build_join_side(postings, "a", "shingle"),
            postings.groupBy("shingle").agg(leader),
            "shingle",
        )
        return pairs.filter(_passes_size_filter("a", "b")).filter("a.node <> b.node")

    @staticmethod
    def _pairs_across_components(postings: DataFrame) -> DataFrame:
        """Pair postings from different components that share a shingle and pass the size filter.

        Components are joined first, so a shingle that occurs in only one component generates no posting pairs.
        """
        bounds = postings.groupBy("shingle", "component").agg(
            F.min("size").alias("size"), F.max("reach").alias("reach")
        )
        # The smaller set of any valid pair satisfies size <= reach.
        smaller = _build_join_side(bounds.filter("size <= reach"), "a", "shingle")
        pairs = lookup(
            _build_join_side(bounds, "b", "shingle"), smaller, "shingle"
        ).filter("a.component <> b.component")
        for side in ("a", "b"):
            keyed = (
                pairs.filter(_passes_size_filter("a", "b"))
                .withColumn("component", F.col(f"{side}.component"))
                .drop(side)
            )
            pairs = lookup(
                keyed,
                _build_join_side(postings, side, "shingle", "component"),
                ["shingle", "component"],
            )
        return pairs.filter(_passes_size_filter("a", "b")).filter(
            "(a.size, a.node) < (b.size, b.node)"
        )

    def _links_across_components(
        self, postings: DataFrame, spanning: bool
    ) -> DataFrame:
        """Return edges between sets in different components or, if ``spanning``, pairs with the same connectivity."""
        hot_shingles = settle(find_hot_shingles(postings))
        if not hot_shingles.count:
            return self._verified(self._pairs_across_components(postings))
        cold_postings = lookup(postings, hot_shingles.rows, "shingle", "left_anti")
        tiles = Tiles(self._threshold, spanning)
        hot_edges = tiles.links(
            tiles.deal(postings, hot_shingles.rows, self._described)
        )
        return (
            self._verified(self._pairs_across_components(cold_postings))
            .union(hot_edges)
            .distinct()
        )

    def _members(self, node_attributes: DataFrame) -> DataFrame:
        """Join each candidate document to the attributes of its set's representative node."""
        candidates = self._sets.filter("set_digest IS NOT NULL").select(
            "identity", "n_shingles", "set_digest"
        )
        return lookup(
            candidates, self._distinct.join(node_attributes, "node"), "set_digest"
        )

    def _grouped(self) -> DataFrame:
        """Return ``_members`` with their ``component`` and the identity of its ``first`` member."""
        postings = settle(self._postings()).rows
        nodes = self._distinct.selectExpr("node", "node AS component")
        nodes = settle(
            _merge_components(
                nodes, settle(self._verified(self._pairs_with_leaders(postings)))
            )
        ).rows

        edges = self._links_across_components(
            postings.join(nodes, "node"), spanning=True
        )
        for endpoint in ("src", "dst"):
            edges = lookup(
                edges.withColumnRenamed(endpoint, "node"), nodes, "node"
            ).withColumnRenamed("component", endpoint)
            edges = edges.drop("node")
        members = settle(self._members(_merge_components(nodes, settle(edges)))).rows
        first_member = F.min_by(
            "identity", F.struct(F.isnull("identity.doc_id"), "identity")
        ).alias("first")
        return lookup(
            members, members.groupBy("component").agg(first_member), "component"
        )

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

        ``component_id`` is the smallest id in the connected component, and is null only if all of its ids are null.
        """
        singletons = self._sets.filter("set_digest IS NULL").selectExpr(
            "identity", "n_shingles", "identity AS first"
        )
        all_docs = singletons.union(self._grouped().select(*singletons.columns))
        return all_docs.selectExpr(
            "identity.doc_id", "n_shingles", "first.doc_id AS component_id"
        )

    def survivors(self) -> DataFrame:
        """Remove near duplicates from the input, keeping one row with the smallest id per component."""
        counts = (
            self._grouped()
            .groupBy("identity", F.expr("identity = first AS stays"))
            .count()
        )
        duplicates = settle(
            counts.filter("NOT stays OR count > 1").drop("count"),
            repeated="count_if(stays)",
        )
        keyed_docs = alias_passthrough_columns(self._docs, "doc_id", "text").select(
            "*", document_key()
        )
        deduplicated = lookup(keyed_docs, duplicates.rows, "identity", "left_anti")
        if duplicates.figures["repeated"]:
            exact_duplicates = lookup(
                keyed_docs, duplicates.rows.filter("stays"), "identity", "left_semi"
            )
            deduplicated = deduplicated.unionByName(
                exact_duplicates.dropDuplicates(["identity"])
            )
        return restored(deduplicated, self._docs)

    def links(self) -> tuple[DataFrame, DataFrame]:
        """Return the full join result as edges between distinct sets and a document-to-set mapping.

        The edges have ``src``, ``dst`` and ``jaccard`` for every matching pair of sets. The mapping has ``doc_id``
        and ``set_id`` for every candidate document. A large cluster of near duplicates produces very many edges,
        so prefer ``components`` unless the edges are needed.
        """
        postings = settle(self._postings()).rows.withColumn("component", F.col("node"))
        doc_to_set = self._members(self._distinct.select("node")).selectExpr(
            "identity.doc_id", "node AS set_id"
        )
        return self._links_across_components(postings, spanning=False), doc_to_set
