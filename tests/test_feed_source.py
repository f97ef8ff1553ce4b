"""Tests for the feed data source and scheduled runs, using a fake service that logs requests."""

import json
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from termlake.plans import scheduled
from termlake.schema import RUNS, TERMS
from termlake.sources.feed_source import FeedService, classify_page_response
from termlake.sources.http import Client
from termlake.sources.store import Store
from termlake.sources.tables import TableReader
from tests.building import make_df, make_response_body, term
from tests.comparing import bag


class FakeFeedService:
    """Serve feeds with one entry per page, ending in an empty page. State is file-backed so tasks can share it."""

    def __init__(self, folder: Path, **feed_lengths: int):
        log_path = folder / "requests"
        self._statuses = folder / "statuses"
        statuses_path = self._statuses
        self._log = log_path
        self.answer_with({})

        def get(request: dict, timeout: float) -> tuple[int, str | None]:
            resource = request["url"].removeprefix("https://service.example/")
            status = json.loads(statuses_path.read_text()).get(resource, 200)
            if status is None:
                raise InterruptedError(resource)
            with log_path.open("a") as log_file:
                print(resource, file=log_file)
            resource_type, resource_id = resource.split("/")
            term_id = f"{resource_type}:{resource_id}"
            parent_url = (
                f"https://service.example/parents/{resource_type}:{resource_id}"
            )
            entries = [
                {
                    "obo_id": term_id,
                    "iri": term_id,
                    "label": "x",
                    "_links": {"parents": parent_url},
                }
            ]
            items = (
                [{"iri": "a:0"}]
                if resource_type == "parents"
                else entries * (int(resource_id) < feed_lengths[resource_type])
            )
            return status, json.dumps({"_embedded": {"terms": items}})

        self.feeds = FeedService(
            "https://service.example/{vocabulary}/{page}",
            Client(2, 0, 0, connections=2, get=get),
        )
        self.links = scheduled.build_link_client(
            first_wait=0, delay=0, connections=2, get=get
        )

    def answer_with(self, statuses: dict[str, int | None]) -> None:
        self._statuses.write_text(json.dumps(statuses))
        self._log.write_text("")

    def requests(self) -> list[str]:
        return sorted(self._log.read_text().split())


@pytest.mark.parametrize(
    "status, body, outcome",
    [
        (200, make_response_body([{}], 0, 2), "ok"),
        (200, make_response_body([{}], 5, 0), "ok"),
        (200, make_response_body([{}], None, 1), "last_page"),
        (200, make_response_body([], 0, 1), "empty"),
        (200, '{"_embedded": 3, "page": []}', "empty"),
        (200, "[]", "failed"),
        (500, make_response_body([{}]), "failed"),
    ],
)
def test_classify_page_response(status, body, outcome):
    assert classify_page_response(status, body) == outcome


@pytest.mark.parametrize(
    "condition, requested, returned",
    [
        ("vocabulary = 'a'", ["a/0", "a/1", "a/2"], 3),
        (
            "vocabulary IN ('b', 'c', 'unknown') AND page_no < 2",
            ["b/0", "b/1", "b/1", "c/0"],
            4,
        ),
        ("vocabulary LIKE 'b%' AND page_no > 0", ["b/0", "b/1", "b/1"], 2),
    ],
)
def test_read_pushes_down_filters_and_stops_at_end_of_feed(
    spark, tmp_path, condition, requested, returned
):
    service = FakeFeedService(tmp_path, a=2, b=9, c=0)
    service.answer_with({"b/1": 503})
    assert (
        len(service.feeds.read(spark, ["a", "b", "c"]).filter(condition).collect())
        == returned
    )
    assert service.requests() == requested


def test_stream_resumes_from_failed_page(spark, tmp_path):
    def run_once() -> list[tuple]:
        writer = service.feeds.stream(spark, ["a", "b"]).writeStream.trigger(
            availableNow=True
        )
        writer.start(
            str(tmp_path / "pages"), checkpointLocation=tmp_path / "checkpoint"
        ).awaitTermination()
        return sorted(
            map(
                tuple,
                spark.read.parquet(str(tmp_path / "pages"))
                .select("vocabulary", "page_no")
                .collect(),
            )
        )

    service = FakeFeedService(tmp_path, a=1, b=40)
    service.answer_with({f"b/{n}": 503 for n in range(20, 41)})
    assert run_once() == [("a", 0), ("a", 1), *(("b", n) for n in range(20))]
    service.answer_with({})
    assert run_once() == [("a", 0), ("a", 1), *(("b", n) for n in range(41))]
    assert len({f"b/{n}" for n in range(20)}.intersection(service.requests())) <= 5


def test_interrupted_run_is_logged_and_rerun_fetches_only_missing_data(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scheduled, "WAVE_PAGES", 2)
    unchanged_term = term(1, "a:0", iri="a:0", content_hash=sha256(b"x|||").hexdigest())
    store = Store.create(
        spark, tmp_path / "store", {TERMS: make_df(spark, TERMS, [unchanged_term])}
    )
    service = FakeFeedService(tmp_path, a=3, b=1, unwanted=5)
    landing = TableReader(spark, tmp_path / "landing")
    service.answer_with({"a/2": None})
    with pytest.raises(PySparkException, match="a/2"):
        scheduled.crawl_and_load(
            store, landing, service.feeds, ["a", "b"], service.links
        )

    service.answer_with({"parents/b:0": 500})
    result = scheduled.crawl_and_load(
        store, landing, service.feeds, ["a", "b"], service.links
    )
    assert service.requests() == [
        "a/2",
        "a/3",
        "parents/a:1",
        "parents/a:2",
        *["parents/b:0"] * 3,
    ]
    assert bag(result.published.read(RUNS).select("execution_id", "status")) == bag(
        [(1, "failed"), (2, "success")]
    )
    assert bag(scheduled.summarize_feeds(result, landing)) == bag(
        [("a", 4, 3, 1, 2, 2, 0, 2, 0), ("b", 2, 1, 0, 3, 1, 0, 0, 0)]
    )
    timing_keys = result.reports.read_json("report.json").keys()
    assert timing_keys == {
        "page_fetch_seconds",
        "compare_seconds",
        "parent_fetch_seconds",
        "merge_seconds",
    }
