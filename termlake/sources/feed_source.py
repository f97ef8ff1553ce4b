"""A Spark data source for the lookup service's feeds, returning one row per HTTP request.

    feeds = FeedService("https://lookup.example/api/{vocabulary}/terms?page={page}")
    feeds.read(spark, ["core", "anatomy"]).where("vocabulary = 'core' AND page_no < 5")

A batch read paginates through each feed on the executors until the feed ends. Filters on the vocabulary and upper
bounds on the page number are pushed down, so excluded pages are never requested.

A streaming offset is the known page count of each feed. The driver finds it by probing a few pages, and the
executors then fetch the pages between offsets in parallel, so one long feed is spread over all connections.
"""

import json
import sys
from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cache
from typing import ClassVar
from urllib.parse import quote_plus

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as api

from termlake.schema import FEED_PAGES
from termlake.session import new_session_with_settings
from termlake.sources.http import REQUESTS_PER_BATCH, Client, parse_json_object

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FORMAT = "termlake_feed"

# Maximum step size when probing for offsets, which also bounds the pages per feed in a micro-batch.
MAX_PAGES_PER_BATCH = 4096

_SETTINGS = {
    "spark.sql.python.filterPushdown.enabled": "true",
    # By default, a task would buffer 10,000 response bodies in Python before passing any of them to Spark.
    "spark.sql.execution.arrow.maxRecordsPerBatch": REQUESTS_PER_BATCH,
}

_COLUMNS = tuple(FEED_PAGES.columns)
_DDL = FEED_PAGES.ddl
_ALL_PAGES = range(2**62)


def classify_page_response(status: int | None, body: str | None) -> str:
    """Classify a response as 'failed', 'empty', 'last_page' or 'ok' (continue to the next page)."""

    def get_nested(*path: str, expected_type: type):
        value = payload
        for key in path:
            value = value.get(key) if isinstance(value, dict) else None
        return value if isinstance(value, expected_type) else expected_type()

    payload = parse_json_object(body) if status == 200 else None
    if payload is None:
        return "failed"
    if not get_nested("_embedded", "terms", expected_type=list):
        return "empty"
    return (
        "last_page"
        if 0
        < get_nested("page", "totalPages", expected_type=int)
        <= get_nested("page", "number", expected_type=int) + 1
        else "ok"
    )


@dataclass(frozen=True)
class FeedService:
    """A paginated service. ``page_url`` is a URL template with ``{vocabulary}`` and ``{page}`` placeholders."""

    page_url: str
    client: Client = field(default_factory=Client)

    def __post_init__(self):
        if "{page}" not in self.page_url:
            raise ValueError("page_url must contain {page}")

    def request(self, vocabulary: str, page_no: int) -> tuple[list[tuple], str]:
        """Fetch a page. Return one row per attempt and the ``classify_page_response`` result for the last attempt."""
        url = self.page_url.replace("{page}", str(page_no)).replace(
            "{vocabulary}", quote_plus(vocabulary)
        )
        page_request = {
            "vocabulary": vocabulary,
            "page_no": page_no,
            "url": url,
            "last_attempt": 0,
        }
        attempts = self.client.try_until_final(page_request)
        rows = [tuple(map(attempt.get, _COLUMNS)) for attempt in attempts]
        return rows, classify_page_response(
            attempts[-1]["status"], attempts[-1]["body"]
        )

    def session(self, spark: SparkSession) -> SparkSession:
        """Create a session with the ``termlake_feed`` format registered to read from this service.

        The format's ``pages`` option is a JSON object mapping each vocabulary to its start and exclusive end page.
        """
        feed_session = new_session_with_settings(spark, _SETTINGS)
        feed_session.dataSource.register(
            type("BoundFeedSource", (_FeedSource,), {"service": self})
        )
        return feed_session

    def read(
        self, spark: SparkSession, feeds: Collection[str] | Mapping[str, range]
    ) -> DataFrame:
        """Read entire feeds, or a page range of each. Every Spark action repeats the requests."""
        return (
            self.session(spark)
            .read.format(FORMAT)
            .load(pages=_serialize_feeds_option(feeds))
        )

    def stream(self, spark: SparkSession, vocabularies: Collection[str]) -> DataFrame:
        """Read feeds as a stream that resumes after a restart and waits at a failing page until it succeeds."""
        return (
            self.session(spark)
            .readStream.format(FORMAT)
            .load(pages=_serialize_feeds_option(vocabularies))
        )


def _serialize_feeds_option(feeds: Collection[str] | Mapping[str, range]) -> str:
    page_ranges = (
        feeds if isinstance(feeds, Mapping) else dict.fromkeys(feeds, _ALL_PAGES)
    )
    return json.dumps(
        {
            vocabulary: [pages.start, pages.stop]
            for vocabulary, pages in page_ranges.items()
        }
    )


class _BatchReader(api.DataSourceReader):
    def __init__(self, service: FeedService, feeds: dict[str, range]):
        self._service, self._feeds = service, feeds

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        for predicate in filters:
            match predicate:
                case api.EqualTo(("vocabulary",), name):
                    self._keep([name])
                case api.In(("vocabulary",), names):
                    self._keep(names)
                case api.StringStartsWith(("vocabulary",), prefix):
                    self._keep(
                        [name for name in self._feeds if name.startswith(prefix)]
                    )
                case api.LessThan(("page_no",), end):
                    self._stop_before(end)
                case api.LessThanOrEqual(("page_no",), last_page):
                    self._stop_before(last_page + 1)
                case _:
                    yield predicate

    def _keep(self, names: Iterable[str]) -> None:
        self._feeds = {name: self._feeds[name] for name in names if name in self._feeds}

    def _stop_before(self, end: int) -> None:
        self._feeds = {
            name: range(pages.start, min(pages.stop, end))
            for name, pages in self._feeds.items()
        }

    def partitions(self) -> list[api.InputPartition]:
        """Split the feeds into at most one partition per connection, since each task makes one request at a time."""
        feeds = list(self._feeds.items())
        num_partitions = max(1, min(len(feeds), self._service.client.connections))
        return [
            api.InputPartition(feeds[i::num_partitions]) for i in range(num_partitions)
        ]

    def read(self, partition: api.InputPartition) -> Iterator[tuple]:
        for vocabulary, pages in partition.value:
            for page_no in pages:
                rows, outcome = self._service.request(vocabulary, page_no)
                yield from rows
                if outcome != "ok":
                    break


class _StreamReader(api.DataSourceStreamReader):
    def __init__(self, service: FeedService, feeds: dict[str, range]):
        self._service = service
        self._first = {name: pages.start for name, pages in feeds.items()}
        self._known = dict(self._first)
        self._open = set(feeds)

    def initialOffset(self) -> dict:
        return self._first

    def latestOffset(self) -> dict:
        for vocabulary in sorted(self._open):
            self._probe(vocabulary)
        return dict(self._known)

    def _probe(self, vocabulary: str) -> None:
        """Advance the feed's offset using exponential search for a non-'ok' page directly after an 'ok' page."""
        fetch_outcome = cache(
            lambda page_no: self._service.request(vocabulary, page_no)[1]
        )
        last_ok_page = self._known[vocabulary] - 1
        step = 1
        while fetch_outcome(last_ok_page + step) == "ok" and step < MAX_PAGES_PER_BATCH:
            last_ok_page, step = last_ok_page + step, 2 * step
        while step := step // 2:
            last_ok_page += step * (fetch_outcome(last_ok_page + step) == "ok")
        has_ended = fetch_outcome(last_ok_page + 1) in ("empty", "last_page")
        self._known[vocabulary] = last_ok_page + 1 + has_ended
        if has_ended:
            self._open.remove(vocabulary)

    def partitions(self, start: dict, end: dict) -> list[api.InputPartition]:
        num_partitions = self._service.client.connections
        assignments = [[] for _ in range(num_partitions)]
        for feed_index, (name, stop) in enumerate(end.items()):
            pages = range(start.get(name, 0), stop)
            for i in range(min(num_partitions, len(pages))):
                assignments[(feed_index + i) % num_partitions].append(
                    (name, pages[i::num_partitions])
                )
        return [
            api.InputPartition(assignment)
            for assignment in list(filter(None, assignments)) or [[]]
        ]

    def read(self, partition: api.InputPartition) -> Iterator[tuple]:
        for vocabulary, pages in partition.value:
            for page_no in pages:
                yield from self._service.request(vocabulary, page_no)[0]


class _FeedSource(api.DataSource):
    service: ClassVar[FeedService]

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return _DDL

    def _feeds(self) -> dict[str, range]:
        return {
            name: range(*bounds)
            for name, bounds in json.loads(self.options["pages"]).items()
        }

    def reader(self, schema) -> api.DataSourceReader:
        return _BatchReader(self.service, self._feeds())

    def streamReader(self, schema) -> api.DataSourceStreamReader:
        return _StreamReader(self.service, self._feeds())
