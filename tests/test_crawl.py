"""Test the crawler against fake services. No network requests are made."""

import io
import json
import logging
from dataclasses import replace
from itertools import count
from types import SimpleNamespace
from urllib.error import HTTPError, URLError

import pytest
from pyspark.sql import functions as F

from termlake import cli
from termlake.operators.cleaning import clean
from termlake.operators.feed import Feeds
from termlake.plans import crawl as crawl_module
from termlake.plans.crawl import Crawler, fetch_parents
from termlake.sources import http
from termlake.sources.http import Client
from termlake.sources.tables import TableReader
from tests.building import make_df
from tests.comparing import bag

PAGE_URL = "https://service.example/{vocabulary}/{page}"


@pytest.mark.parametrize(
    "responses, tries, waits",
    [
        ([(200, "{}")], 1, []),
        ([(404, "")], 1, []),
        ([(500, ""), (None, None), (200, "{}")], 3, [1, 2]),
        ([(429, ""), (429, ""), (429, ""), (200, "{}")], 3, [2, 4]),
        ([(200, '{"cut'), (200, "[]"), (200, "{}")], 3, [1, 2]),
    ],
)
def test_retries_with_backoff(monkeypatch, responses, tries, waits):
    sleep_calls = []
    monkeypatch.setattr(http, "sleep", sleep_calls.append)
    client = Client(get=lambda request, timeout: responses[request["attempt"] - 5])
    rows = client.try_until_final({"url": "u", "last_attempt": 4})
    assert [(row["attempt"], row["status"], row["body"]) for row in rows] == [
        (5 + n, *responses[n]) for n in range(tries)
    ]
    assert sleep_calls == [*waits, client.delay]


def test_http_get_never_raises(monkeypatch):
    class FakeResponse(io.BytesIO):
        status = 200

    def fake_urlopen(request, timeout):
        if request.full_url.endswith("busy"):
            raise HTTPError(request.full_url, 429, "busy", {}, io.BytesIO(b"slow down"))
        if request.full_url.endswith("down"):
            raise URLError("refused")
        return FakeResponse('{"label": "é"}'.encode())

    monkeypatch.setattr(http, "urlopen", fake_urlopen)
    urls = [
        "https://s.example/ok",
        "https://s.example/busy",
        "https://s.example/down",
        "file:///etc/hosts",
        "http://[",
    ]
    expected = [(200, '{"label": "é"}'), (429, "slow down"), *[(None, None)] * 3]
    assert [http.http_get({"url": url}, 1) for url in urls] == expected


def make_fake_client(
    page_counts: dict[str, int], failure_counts: dict[str, int] | None = None
) -> Client:
    """Return a client for a fake service with two entries per page. Only the 'counted' feed reports its page count."""

    def get(request: dict, timeout: float):
        resource = request["url"].removeprefix("https://service.example/")
        vocabulary, page_no = resource.split("/")
        if request["attempt"] <= (failure_counts or {}).get(resource, 0):
            return 503, None
        if vocabulary == "parents":
            return 200, json.dumps({"_embedded": {"terms": [{"iri": "counted:0.0"}]}})
        term_ids = [
            f"{vocabulary}:{page_no}.{pos}"
            for pos in range(2 * (int(page_no) < page_counts[vocabulary]))
        ]
        links = {
            term_id: {"parents": f"https://service.example/parents/{term_id}"}
            for term_id in term_ids
        }
        entries = [
            {
                "obo_id": term_id,
                "iri": term_id,
                "label": term_id,
                "_links": links[term_id],
            }
            for term_id in term_ids
        ]
        paging = {
            "number": int(page_no),
            "totalPages": page_counts[vocabulary] if vocabulary == "counted" else None,
        }
        return 200, json.dumps({"_embedded": {"terms": entries}, "page": paging})

    return Client(first_wait=0, delay=0, connections=2, get=get)


def vocabularies(spark, *names: str):
    return make_df(spark, "vocabulary string", [(name,) for name in names])


def test_second_crawl_resumes_without_repeating_completed_requests(spark, tmp_path):
    landing = TableReader(spark, tmp_path)
    failure_counts = {"counted/1": 2, "counted/2": 4, "parents/open:0.0": 3}
    crawler = Crawler(
        landing, PAGE_URL, make_fake_client({"counted": 4, "open": 20}, failure_counts)
    )

    def audit():
        return bag(
            Feeds(landing.feed_pages)
            .audit()
            .select("vocabulary", "entries_read", "complete")
        )

    crawler.run(vocabularies(spark, "counted", "open"))
    assert audit() == bag([("counted", 4, False), ("open", 40, True)])
    crawler.run(vocabularies(spark, "counted", "open"))
    assert audit() == bag([("counted", 8, True), ("open", 40, True)])
    attempts_df = landing.feed_pages.filter("vocabulary = 'counted'").select(
        "page_no", "attempt"
    )
    assert bag(attempts_df) == bag(
        (page, n + 1) for page, tries in enumerate([1, 3, 5, 1]) for n in range(tries)
    )
    assert (
        landing.parent_docs.count(),
        landing.parent_docs.filter("status = 200").count(),
    ) == (48 + 3, 48)


def test_limited_and_incremental_crawls_fetch_only_required_urls(spark, tmp_path):
    landing = TableReader(spark, tmp_path)
    Crawler(landing, PAGE_URL, make_fake_client({"counted": 50}), limit=5).run(
        vocabularies(spark, "counted")
    )
    assert (landing.feed_pages.count(), landing.parent_docs.count()) == (3, 5)

    existing_df = clean(Feeds(landing.feed_pages).entries()).filter("page_no > 0")
    second_landing = TableReader(spark, tmp_path / "again")
    Crawler(second_landing, PAGE_URL, make_fake_client({"counted": 3})).run(
        vocabularies(spark, "counted"), existing_df
    )
    assert sorted(row.url[-3:] for row in second_landing.parent_docs.collect()) == [
        "0.0",
        "0.1",
    ]


def test_sync_command_crawls_and_publishes_catalog(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        cli,
        "Client",
        lambda **kwargs: replace(make_fake_client({"counted": 2}), **kwargs),
    )
    source_args = ["--page-url", PAGE_URL, "--vocabularies", "counted", "--delay", "0"]
    path_args = [
        "--landing",
        str(tmp_path / "landing"),
        "--store",
        str(tmp_path / "store"),
    ]
    assert (
        cli.main(["sync", "--mode", "incremental", *source_args, *path_args], {}, spark)
        == 0
    )
    published = TableReader(spark, tmp_path / "store")
    assert (published.terms.count(), published.edges.count()) == (4, 4)


def test_interrupted_parent_fetch_keeps_completed_batches(spark, tmp_path, caplog):
    def fetch_twice_then_interrupt(requests_df, ddl):
        if next(batch_counter) == 2:
            raise KeyboardInterrupt
        return client.fetch(requests_df, ddl)

    landing = TableReader(spark, tmp_path)
    batch_counter = count()
    client = make_fake_client({}, {"parents/0": 9})
    urls_df = make_df(
        spark,
        "url string",
        [(f"https://service.example/parents/{n}",) for n in range(200)],
    )
    is_final = F.expr("status = 200 OR attempt = 3")
    with pytest.raises(KeyboardInterrupt):
        fetch_parents(
            landing,
            SimpleNamespace(fetch=fetch_twice_then_interrupt),
            urls_df,
            70,
            is_final,
        )
    assert 100 < landing.parent_docs.count() < 170

    with caplog.at_level(logging.INFO, "termlake"):
        progress = fetch_parents(landing, client, urls_df, 100, is_final)
    assert (progress.done, progress.success_rate) == (200, 0.995)
    assert "200 of 200 done, 199 answered, 1 failed" in caplog.text
    assert (
        landing.parent_docs.count()
        == landing.parent_docs.select("url", "attempt").distinct().count()
        == 202
    )


def test_large_parent_fetch_increases_batch_size_to_cap_batch_count(
    spark, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr(crawl_module, "WAVE_URLS", 10)
    monkeypatch.setattr(crawl_module, "MAX_WAVES", 3)
    landing = TableReader(spark, tmp_path)
    urls_df = make_df(
        spark,
        "url string",
        [(f"https://service.example/parents/{n}",) for n in range(200)],
    )
    with caplog.at_level(logging.INFO, "termlake"):
        progress = fetch_parents(landing, make_fake_client({}), urls_df)
    assert caplog.text.count("of 200 done") == 3
    assert progress.answered == 200 and bag(landing.parent_docs.select("url")) == bag(
        urls_df
    )
