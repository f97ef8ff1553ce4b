"""Extract the entries of each vocabulary's feed from landed page requests.

A feed is read as a client would paginate it: from page 0 up to the first page that is absent,
failed, empty or marked as the last. This is computed on a narrow table with one row per page, so
only the required bodies are fully parsed. For a large crawl, they are parsed without a shuffle.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from termlake.functions.reshape import explode_rows
from termlake.functions.responses import (
    parse_response_fields,
    first_href,
    is_successful_response,
    json_type,
    text_list,
)
from termlake.functions.text import strip, vocabulary_of
from termlake.operators.narrowing import sieve
from termlake.operators.skew import lookup
from termlake.schema import FEED_PAGES, RECORDS
from termlake.workspace import MAX_BROADCAST_ROWS, save_scratch

PAGE = ["vocabulary", "page_no"]
FEED_ORDER = ("vocabulary", "page_no", "pos")

# One vocabulary may hold most pages, so feeds are processed in blocks of this many pages to limit skew.
BLOCK_PAGES = 4096

# Crawls with a page count in this range are parsed without a shuffle. This broadcasts about 40 bytes per page,
# grouped into buckets of SHEAF_PAGES pages.
PAGES_PARSED_IN_PLACE = range(10_000, 2_000_000)
SHEAF_PAGES = 64

# The entry fields that a load reads, by path. Fields whose JSON type varies are parsed as variants.
ENTRY_FIELDS = {
    "obo_id": "string",
    "iri": "string",
    "label": "string",
    "description": "variant",
    "synonyms": "array<string>",
    "obo_xref": RECORDS.columns["obo_xref"],
    "_links.parents": "variant",
    "annotation.database_cross_reference": "array<string>",
}

_OUTLINE = "_embedded struct<terms: array<struct<>>>, page struct<number: bigint, totalPages: bigint>"


def listing_ddl(fields: Mapping[str, str] = ENTRY_FIELDS) -> str:
    """Build the DDL schema of a response body whose ``_embedded.terms`` items have the given fields."""

    def format_field(path: str, data_type: str) -> str:
        name, _, rest = path.partition(".")
        return (
            f"{name}: struct<{format_field(rest, data_type)}>"
            if rest
            else f"{name}: {data_type}"
        )

    item_ddl = ", ".join(
        format_field(path, data_type) for path, data_type in fields.items()
    )
    return f"_embedded struct<terms: array<struct<{item_ddl}>>>"


def parse_listed_terms(fields: Mapping[str, str] = ENTRY_FIELDS) -> Column:
    """Parse the ``_embedded.terms`` array from a ``body`` that is known to be a successful response."""
    return F.from_json("body", listing_ddl(fields))["_embedded"]["terms"]


def flatten_entries(rows: DataFrame) -> DataFrame:
    """Flatten the ``entry`` struct into raw term columns and the ``url`` of its parent document."""
    return rows.select(
        "*",
        *(
            f"entry.{name}"
            for name in ("obo_id", "iri", "label", "synonyms", "obo_xref", "annotation")
        ),
        text_list(F.col("entry.description")).alias("description"),
        first_href(F.col("entry._links.parents")).alias("url"),
    ).drop("entry")


def unreadable_bodies(requests: DataFrame) -> DataFrame:
    """Return the requests with status 200 whose body is not a complete JSON object."""
    return requests.filter("status = 200").filter(~is_successful_response()).distinct()


def summarize_requests(requests: DataFrame) -> DataFrame:
    """Replace each body with its pagination metadata. ``answer_attempt`` is null for failed requests."""
    return requests.withColumn("outline", parse_response_fields(_OUTLINE)).selectExpr(
        "* EXCEPT (body, outline)",
        "if(outline IS NULL, NULL, attempt) AS answer_attempt",
        "bigint(coalesce(array_size(outline._embedded.terms), 0)) AS term_count",
        "coalesce(outline.page.number, 0) AS page_number",
        "coalesce(outline.page.totalPages, 0) AS total_pages",
    )


def compute_page_states(
    requests: DataFrame, extra_summaries: DataFrame | None = None
) -> DataFrame:
    """Classify each landed page as 'ok', 'empty' or 'failed' based on its earliest successful attempt.

    ``extra_summaries`` adds requests without bodies, in the format returned by ``summarize_requests``.
    """
    summaries = summarize_requests(requests)
    if extra_summaries is not None:
        summaries = summaries.unionByName(extra_summaries, allowMissingColumns=True)
    return (
        summaries.groupBy(*PAGE)
        .agg(
            F.expr("count(DISTINCT attempt) AS attempts"),
            F.expr("max(attempt) AS last_attempt"),
            F.expr("max_by(status, attempt) AS last_status"),
            F.expr("min(answer_attempt) AS used_attempt"),
            F.expr("coalesce(min_by(term_count, answer_attempt), 0) AS term_count"),
            F.expr("min_by(page_number, answer_attempt) AS page_number"),
            F.expr("min_by(total_pages, answer_attempt) AS total_pages"),
        )
        .selectExpr(
            "*",
            "CASE WHEN used_attempt IS NULL THEN 'failed' WHEN term_count = 0 THEN 'empty' ELSE 'ok' END AS page_state",
            "total_pages > 0 AND page_number >= total_pages - 1 AS says_last",
        )
    )


def with_page_offsets(states: DataFrame) -> DataFrame:
    """Add columns for whether pagination ``reached`` each page and the number of ``entries_before`` it.

    Page n is reached if all n earlier pages continue to a next page. Both running sums are computed
    within blocks of pages, and only the block totals are accumulated across a whole feed.
    """
    pages = states.selectExpr(
        "*",
        f"page_no DIV {BLOCK_PAGES} AS block",
        "int(page_state = 'ok' AND NOT says_last) AS leads_on",
    )
    feed_window = Window.partitionBy("vocabulary").orderBy("block")
    block_window = Window.partitionBy("vocabulary", "block").orderBy("page_no")

    def sum_preceding(name: str, window: WindowSpec) -> Column:
        return F.sum(name).over(window) - F.col(name)

    block_offsets = (
        pages.groupBy("vocabulary", "block")
        .agg(
            F.expr("sum(leads_on) AS leads_on"), F.expr("sum(term_count) AS term_count")
        )
        .select(
            "vocabulary",
            "block",
            sum_preceding("leads_on", feed_window).alias("earlier_leads"),
            sum_preceding("term_count", feed_window).alias("earlier_entries"),
        )
    )
    return pages.join(block_offsets, ["vocabulary", "block"], "left").select(
        *states.columns,
        (
            F.col("earlier_leads") + sum_preceding("leads_on", block_window)
            == F.col("page_no")
        ).alias("reached"),
        (F.col("earlier_entries") + sum_preceding("term_count", block_window)).alias(
            "entries_before"
        ),
    )


def audit_feeds(states: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Report per feed where and why pagination stopped, what landed after that point, and any ``extra_aggs``."""
    end_reason = "CASE WHEN page_state <> 'ok' THEN page_state WHEN says_last THEN 'last_page' END"
    return (
        with_page_offsets(states)
        .groupBy("vocabulary")
        .agg(
            *(
                F.expr(f"count_if(page_state = '{state}') AS {state}_pages")
                for state in ("ok", "empty", "failed")
            ),
            F.expr("count_if(reached AND page_state = 'ok') AS pages_read"),
            F.expr("sum(if(reached, term_count, 0)) AS entries_read"),
            F.expr("sum(if(reached, 0, term_count)) AS entries_unread"),
            F.expr(
                f"coalesce(max({end_reason}) FILTER (WHERE reached), 'absent') AS end_reason"
            ),
            *extra_aggs,
        )
    )


def explode_page_range(feeds: DataFrame, first: str, last: str) -> DataFrame:
    """Repeat each row for every ``page_no`` between two SQL expressions (inclusive), partitioned by page block."""
    return (
        feeds.filter(f"{first} <= {last}")
        .selectExpr(
            "*",
            f"explode(sequence(bigint({first}), {last}, {BLOCK_PAGES})) AS block_start",
        )
        .repartition("vocabulary", "block_start")
        .selectExpr(
            "* EXCEPT (block_start)",
            f"explode(sequence(block_start, least(block_start + {BLOCK_PAGES - 1}, {last}))) AS page_no",
        )
    )


def _join_bodies_with_shuffle(bodies: DataFrame, answers: DataFrame) -> DataFrame:
    """Join each successful attempt in ``answers`` to its deduplicated ``body``, keeping ``entries_before``."""
    key = list(FEED_PAGES.key)
    # Bodies compress so well that Spark may underestimate their size, broadcast them and parse them in one task.
    return bodies.dropDuplicates(key).join(answers.hint("merge"), key)


def _join_bodies_in_place(bodies: DataFrame, answers: DataFrame) -> DataFrame:
    """Like ``_join_bodies_with_shuffle``, but use a broadcast join so that only duplicate bodies are shuffled."""
    key = list(FEED_PAGES.key)
    bucket = F.expr(f"page_no DIV {SHEAF_PAGES} AS sheaf")
    attempts_agg = F.expr("collect_list((page_no, attempt, entries_before)) AS answers")
    buckets = save_scratch(answers.groupBy("vocabulary", bucket).agg(attempts_agg))
    if buckets.count > MAX_BROADCAST_ROWS:
        return _join_bodies_with_shuffle(bodies, answers)
    dup_keys = save_scratch(bodies.groupBy(key).count().filter("count > 1").select(key))
    dup_bodies, unique_bodies = (
        sieve(bodies, dup_keys.rows, dup_keys.count, how)
        for how in ("left_semi", "left_anti")
    )
    matching_attempts = "filter(answers, answer -> answer.page_no = page_no AND answer.attempt = attempt)"
    return (
        unique_bodies.unionByName(dup_bodies.dropDuplicates(key))
        .select("*", bucket)
        .join(F.broadcast(buckets.rows), ["vocabulary", "sheaf"])
        .selectExpr(
            *PAGE,
            "body",
            f"explode({matching_attempts}.entries_before) AS entries_before",
        )
    )


class Feeds:
    """The feeds of one crawl. The constructor scans the requests once to compute each page's state.

    Pages that appear only in ``extra_summaries`` affect pagination and entry numbering, but yield no entries.
    """

    def __init__(self, requests: DataFrame, extra_summaries: DataFrame | None = None):
        self._requests = requests
        states = save_scratch(compute_page_states(requests, extra_summaries))
        self.states = states.rows
        self._page_count = states.count

    def entries(self, limit: int = 0) -> DataFrame:
        """Return the raw terms on the pages read, with their ``pos`` on the page and ``entry_no`` in the feed.

        A positive ``limit`` keeps that many entries of each feed, and later pages are not parsed.
        """
        bodies = self._requests.filter("status = 200").select(*FEED_PAGES.key, "body")
        pages = with_page_offsets(self.states).filter("reached AND page_state = 'ok'")
        if limit:
            bodies = bodies.filter(F.col("page_no") < limit)
            pages = pages.filter(F.col("entries_before") < limit)
        join_bodies = (
            _join_bodies_in_place
            if self._is_parsed_in_place()
            else _join_bodies_with_shuffle
        )
        entries = (
            join_bodies(
                bodies,
                pages.selectExpr(*PAGE, "used_attempt AS attempt", "entries_before"),
            )
            .select(
                *PAGE,
                "entries_before",
                F.posexplode(parse_listed_terms()).alias("pos", "entry"),
            )
            .selectExpr(*FEED_ORDER, "entries_before + pos + 1 AS entry_no", "entry")
        )
        return flatten_entries(
            entries.filter(F.col("entry_no") <= limit) if limit else entries
        )

    def _is_parsed_in_place(self) -> bool:
        """Return whether to skip the shuffle. With too few input files, skipping it would leave most cores idle."""
        cores = self._requests.sparkSession.sparkContext.defaultParallelism
        return (
            self._page_count in PAGES_PARSED_IN_PLACE
            and 2 * len(self._requests.inputFiles()) >= cores
        )

    def audit(self) -> DataFrame:
        """Run ``audit_feeds``, adding each feed's request count, reported page total and completeness flag."""
        audited = audit_feeds(
            self.states,
            F.expr("coalesce(max(total_pages), 0) AS total_pages"),
            F.expr("sum(attempts) AS requests"),
        )
        return audited.selectExpr(
            "vocabulary",
            "requests",
            "* EXCEPT (vocabulary, requests)",
            """end_reason IN ('last_page', 'empty') AND entries_unread = 0
               AND pages_read >= greatest(total_pages, 1) AS complete""",
        )

    def pages_to_refetch(self) -> DataFrame:
        """Return the absent, failed and unexpectedly empty pages that leave each feed incomplete."""
        page_bounds = (
            self.states.groupBy("vocabulary")
            .agg(
                F.expr("max(page_no) AS last_landed"),
                F.expr("max(if(page_state = 'ok', page_no, -1)) AS last_ok"),
                F.expr("coalesce(max(total_pages), 0) AS total"),
            )
            .selectExpr(
                "vocabulary",
                "greatest(total, last_ok) AS filled_below",
                "if(total = 0 AND last_ok = last_landed, last_landed + 1, greatest(last_landed, total - 1)) AS last",
            )
        )
        return (
            explode_page_range(page_bounds, "0", "last")
            .join(self.states, PAGE, "left")
            .withColumn("problem", F.expr("coalesce(page_state, 'absent')"))
            .filter(
                "problem IN ('absent', 'failed') OR problem = 'empty' AND page_no < filled_below"
            )
            .selectExpr(
                *PAGE, "problem", "coalesce(attempts, 0) AS attempts", "last_status"
            )
        )

    def vanished_terms(self, terms: DataFrame, edges: DataFrame) -> DataFrame:
        """Return the stored terms of fully read vocabularies that are missing from every feed, with child counts."""
        delivered = self.entries().select(strip("obo_id").alias("term_id")).distinct()
        missing = terms.join(delivered, "term_id", "left_anti").withColumn(
            "vocabulary", vocabulary_of("term_id")
        )
        child_counts = edges.groupBy(F.col("parent_id").alias("id")).count()
        return (
            lookup(
                missing,
                self.audit().filter("complete").select("vocabulary"),
                "vocabulary",
            )
            .join(child_counts, "id", "left")
            .selectExpr(
                "term_id",
                "vocabulary",
                "label",
                "updated_at",
                "coalesce(count, 0) AS child_count",
            )
        )


def profile_field_types(requests: DataFrame) -> DataFrame:
    """Count entries by JSON type for each field that a load reads, across all successfully fetched pages."""
    responses = (
        requests.filter(is_successful_response())
        .groupBy(*PAGE)
        .agg(F.min_by("body", "attempt").alias("body"))
    )
    field_types = (
        {"field_path": F.lit(path), "json_type": json_type(F.col(f"entry.{path}"))}
        for path in ENTRY_FIELDS
    )
    return (
        responses.select(
            "vocabulary",
            F.explode(parse_listed_terms(dict.fromkeys(ENTRY_FIELDS, "variant"))).alias(
                "entry"
            ),
        )
        .select("vocabulary", explode_rows(field_types))
        .groupBy("vocabulary", "field_path", "json_type")
        .agg(F.count("*").alias("entry_count"))
    )


def find_duplicate_terms(cleaned_entries: DataFrame) -> DataFrame:
    """Find terms with multiple entries, with their entry, vocabulary and version counts and last feed position."""
    versions = cleaned_entries.groupBy("term_id", "vocabulary", "content_hash").agg(
        F.count("*").alias("entries"), F.max(F.struct(*FEED_ORDER)).alias("place")
    )
    return (
        versions.groupBy("term_id")
        .agg(
            F.sum("entries").alias("entry_count"),
            F.count_distinct("vocabulary").alias("vocabulary_count"),
            F.count_distinct("content_hash").alias("version_count"),
            F.max("place").alias("place"),
        )
        .filter("entry_count > 1")
        .select(
            "term_id", "entry_count", "vocabulary_count", "version_count", "place.*"
        )
    )
