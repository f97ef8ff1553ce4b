"""Generate a small random dataset with frequent edge cases and value collisions.

All data is synthetic, including the deliberately truncated and malformed responses.
"""

import json
from hashlib import sha256
from random import Random
from urllib.parse import quote

from termlake.schema import (
    EDGES,
    FEED_PAGES,
    MODES,
    PARENT_DOCS,
    RECORDS,
    RUN_EVENTS,
    RUNS,
    STATUSES,
    SYNONYMS,
    TERMS,
    XREFS,
)
from tests.building import at, iri_of, make_parent_url, make_response_body, term

TERM_IDS = [
    *(f"CORE:{n:07d}" for n in range(1, 9)),
    *(f"{prefix}:{n}" for prefix in ("A", "B", "Ａ", "𝔸") for n in range(6)),
    "a:1",
    "bare",
]
EDGE_CASE_NAMES = [
    "heart",
    "Heart",
    "obsolete_heart",
    "obsoleteXheart",
    'a|b,"c"\\',
    "line\nbreak",
    "e\u0301",
    "é",
    "İΣ",
    "𝔸",
    "Ａ",
    "\u200b",
]
BLANK_VALUES = [None, "", " ", "\u3000\x1f"]
MESH_IDS = ["D1", "D2", "d1", "D3", "D4", "D5", "𝔸" * 50]
MALFORMED_BODIES = [
    None,
    "",
    "<html>",
    "null",
    "[{}]",
    '{"_embedded": {"terms": [{"obo_id": "A',
    "{} {}",
    "{'page': {}}",
]


class EdgeCaseDataGenerator:
    """Generate rows per table via ``tables()``. With ``conflicts``, crawled terms violate catalogue constraints."""

    def __init__(self, seed: int, conflicts: bool = False):
        self.random = Random(seed)
        self.conflicts = conflicts

    def pick(self, *choices):
        return self.random.choice(choices)

    def rarely(self, rare_value, default):
        return rare_value if self.random.random() < 0.1 else default

    def several(self, factory, most: int = 3) -> list | None:
        return self.rarely(
            None,
            [self.rarely(None, factory()) for _ in range(self.random.randint(0, most))],
        )

    def dirty(self, text: str) -> str | None:
        return self.rarely(self.pick(*BLANK_VALUES), self.rarely(f"\xa0{text}\t", text))

    def moment(self):
        return at(self.random.randrange(8) * 30 + self.rarely(1 / 60_000_000, 0))

    def parent_ref(self) -> str:
        iri = iri_of(self.pick(*TERM_IDS, "GONE:1"))
        urls = [
            f"https://service.example/x?iri={iri}&y",
            f"https://service.example/terms/{quote(iri, safe='')}",
        ]
        return self.rarely(
            self.pick("", "x?iri=", f" {iri}", urls[1].lower()), self.pick(iri, *urls)
        )

    def raw_term(self, conflicts: bool) -> dict:
        term_id = self.pick(*TERM_IDS)
        iri, mesh_ids = iri_of(term_id) + self.rarely("#moved", ""), MESH_IDS
        if conflicts:
            term_id = self.rarely("L" * 51, term_id)
            iri = self.rarely(iri_of(self.pick(*TERM_IDS)), iri)
            mesh_ids = [*MESH_IDS, "M" * 51]
        base_fields = {
            "obo_id": self.dirty(term_id),
            "iri": self.dirty(iri),
            "label": "heart",
        }
        overrides = {
            "label": self.dirty(self.pick(*EDGE_CASE_NAMES)),
            "description": self.several(
                lambda: self.dirty(self.pick(*EDGE_CASE_NAMES))
            ),
            "synonyms": self.several(lambda: self.dirty(self.pick(*EDGE_CASE_NAMES))),
        }

        def make_structured_xref() -> dict:
            return {
                "database": self.pick("MeSH", "xmsh", "other", None),
                "id": self.dirty(self.pick(*mesh_ids)),
            }

        def make_prefixed_xref() -> str:
            return self.pick("MSH:", "MSH:", "msh:", "MESH:", " MSH:") + (
                self.dirty(self.pick(*mesh_ids)) or ""
            )

        return {
            **base_fields,
            **self.pick({}, overrides),
            "obo_xref": self.several(make_structured_xref, most=1),
            "annotation": self.rarely(
                None,
                {"database_cross_reference": self.several(make_prefixed_xref, most=1)},
            ),
        }

    def entry(self) -> dict:
        url = make_parent_url(self.pick(*TERM_IDS))
        other_url = make_parent_url(self.pick(*TERM_IDS))
        parent_link = self.pick(
            {"href": url},
            {"href": url},
            url,
            [other_url, {"href": ""}, {"href": url}, {"href": other_url}],
            [url],
            {},
            "",
            None,
        )
        overrides = self.rarely(
            {"description": self.pick("", " text ", '["not a list"]', "null")}, {}
        )
        return {
            **self.raw_term(self.conflicts),
            **overrides,
            "_links": self.rarely(None, {"parents": parent_link}),
        }

    def requests(self, key: dict, make_body) -> list[dict]:
        """Generate the request attempts for one resource. All may fail, or more than one may succeed."""
        rows = []
        for attempt in range(1, self.pick(2, 3, 3, 4)):
            status = self.rarely(self.pick(None, 404, 429, 500, 301), 200)
            body = self.rarely(self.pick(*MALFORMED_BODIES), make_body())
            timing = {
                "fetched_at": self.moment(),
                "elapsed_ms": self.rarely(None, self.random.randrange(900)),
            }
            rows.append(
                {**key, "attempt": attempt, "status": status, "body": body, **timing}
            )
        return rows

    def feed(self, vocabulary: str) -> list[dict]:
        num_pages = self.random.randint(1, 4)
        reported_pages = self.pick(
            num_pages, num_pages, num_pages, None, 0, num_pages - 1, num_pages + 2
        )
        rows = []
        for page_no in range(num_pages + self.pick(0, 1)):

            def make_body() -> str:
                entries = [
                    self.rarely(None, self.entry())
                    for _ in range(8 if page_no < num_pages else 0)
                ]
                return self.rarely(
                    self.pick('{"status": 500}', make_response_body(entries)),
                    make_response_body(entries, page_no, reported_pages),
                )

            rows += self.rarely(
                [],
                self.requests(
                    {"vocabulary": vocabulary, "page_no": page_no}, make_body
                ),
            )
        return rows

    def parent_body(self) -> str:
        return json.dumps(
            {
                "_embedded": {
                    "terms": self.several(
                        lambda: {"iri": self.rarely(None, self.parent_ref())}
                    )
                }
            }
        )

    def counters(self) -> list:
        return [self.rarely(None, self.random.randrange(9)) for _ in range(4)]

    def pairs(self, count: int, left: list, right: list) -> list[tuple]:
        return list(
            dict.fromkeys((self.pick(*left), self.pick(*right)) for _ in range(count))
        )

    def with_copies(self, rows: list) -> list:
        rows = rows + self.random.sample(rows, len(rows) // 5)
        return self.random.sample(rows, len(rows))

    def stored_tables(self) -> dict:
        stored_term_ids = TERM_IDS[:4] + self.random.sample(TERM_IDS[4:], 22)
        primary_keys = self.random.sample(range(1, 60), len(stored_term_ids))
        # Include orphaned foreign keys in child rows, some of them greater than any stored id.
        foreign_keys = [*primary_keys, 60, 61, 0]
        base_hash = sha256(b"heart|||").hexdigest()
        terms = [
            term(
                primary_key,
                term_id,
                label=self.pick(*EDGE_CASE_NAMES),
                description=self.pick(None, "", *EDGE_CASE_NAMES),
                content_hash=self.pick(base_hash, base_hash, None, "f" * 65),
                updated_at=self.moment(),
                created_at=self.moment(),
            )
            for primary_key, term_id in zip(primary_keys, stored_term_ids)
        ]
        return {
            TERMS: terms,
            SYNONYMS: [
                (n, *pair, self.pick(None, "exact", "x" * 51))
                for n, pair in enumerate(self.pairs(30, foreign_keys, EDGE_CASE_NAMES))
            ],
            EDGES: [
                (n, *pair, self.pick(None, "is_a"))
                for n, pair in enumerate(self.pairs(48, foreign_keys, foreign_keys))
            ],
            XREFS: [
                (n, *pair, self.pick(None, "MSH"))
                for n, pair in enumerate(self.pairs(13, foreign_keys, MESH_IDS))
            ],
            RUNS: [
                (
                    n,
                    self.moment(),
                    self.rarely(None, self.moment()),
                    self.pick(*MODES),
                    self.pick(*STATUSES),
                    *self.counters(),
                    self.pick(None, *EDGE_CASE_NAMES),
                )
                for n in range(1, 12)
            ],
        }

    def incoming_tables(self) -> dict:
        records = [
            {
                "record_id": n,
                "execution_id": self.random.randrange(25),
                "fetched_at": self.moment(),
                "parent_refs": self.several(self.parent_ref),
                **self.raw_term(conflicts=True),
            }
            for n in range(150)
        ]
        events = [
            (
                n,
                self.random.randrange(5, 30),
                self.pick("open", "close"),
                self.moment(),
                self.dirty(self.rarely("FULL" * 6, self.pick(*MODES))),
                self.dirty(self.pick(*STATUSES)),
                *self.counters(),
                self.pick(None, "", "boom"),
            )
            for n in range(70)
        ]
        tables = {
            FEED_PAGES: [
                row
                for vocabulary in ("core", "a", "b", "ａ", "𝔸", "bare", "x", "y")
                for row in self.feed(vocabulary)
            ],
            PARENT_DOCS: [
                row
                for term_id in TERM_IDS[3:]
                for row in self.requests(
                    {"url": make_parent_url(term_id)}, self.parent_body
                )
            ],
            RECORDS: records,
            RUN_EVENTS: events,
        }
        return {table: self.with_copies(rows) for table, rows in tables.items()}

    def tables(self) -> dict:
        return {**self.stored_tables(), **self.incoming_tables()}
