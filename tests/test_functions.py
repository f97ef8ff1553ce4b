"""Tests for column functions against hand-checked cases and plain Python. Malformed inputs are synthetic."""

import json
import sys
from datetime import datetime
from hashlib import sha256
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from termlake.functions import responses, terms, text
from termlake.functions.literals import create_literal_df, timestamp
from tests.building import make_df


def check(spark, data_type: str, column_fn, cases: list[tuple]) -> None:
    """Assert that a column function returns the expected value for each (input, expected) pair."""
    result_df = make_df(
        spark, f"value {data_type}", [(value,) for value, _ in cases]
    ).select(column_fn(F.col("value")))
    assert [
        (value, row[0]) for (value, _), row in zip(cases, result_df.collect())
    ] == cases


def test_whitespace_characters_match_python():
    assert set(text.WHITE_SPACE) == {
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if chr(code_point).isspace()
    }


def test_strip_keeps_inner_and_zero_width_space(spark):
    zero_width = "\N{ZERO WIDTH SPACE}"
    padded = f"{text.WHITE_SPACE}a \t𝔸{text.WHITE_SPACE}"
    check(
        spark,
        "string",
        text.strip,
        [(padded, "a \t𝔸"), (f" {zero_width} ", zero_width), (None, None)],
    )
    check(
        spark,
        "string",
        text.is_blank,
        [(None, True), ("", True), (text.WHITE_SPACE, True), (zero_width, False)],
    )


def test_strip_matches_python_for_leading_and_trailing_characters(spark):
    boundary_chars = ["", "!", "~", "a", "\x00", "\x7f", "à", "𝔸", *text.WHITE_SPACE]
    values = [
        f"{first}{middle}{last}"
        for first in boundary_chars
        for middle in ("", "x y")
        for last in boundary_chars
    ]
    check(spark, "string", text.strip, [(value, value.strip()) for value in values])


def test_vocabulary_extraction_and_label_tokenization(spark):
    check(
        spark,
        "string",
        text.vocabulary_of,
        [("CORE:1:2", "core"), ("Bare", "bare"), (":1", "")],
    )
    check(
        spark,
        "string",
        terms.label_words,
        [("obsolete_β-Cell, type 2", ["β", "cell", "type", "2"]), ("--", [])],
    )


def test_clean_description_uses_first_element(spark):
    cases = [
        ([" a ", "b"], "a"),
        ([""], ""),
        (["  "], None),
        ([None, "b"], None),
        ([], None),
        (None, None),
    ]
    check(spark, "array<string>", terms.clean_description, cases)


def test_iri_from_href(spark):
    cases = [
        ("http://s/x?iri=http://a&x=1", "http://a"),
        ("http://s/terms/b?iri=http%3A//a?iri=c", "http%3A//a"),
        ("http://s/terms/http%3A%2F%2Fa+b%23c", "http://a+b%23c"),
        ("http://s/terms/http%3a%2f%2fa/terms/b", "http%3a%2f%2fa"),
        ("http://s/x?iri=", ""),
        (" http://a ", " http://a "),
    ]
    check(spark, "string", terms.iri_from_href, cases)


def test_extracts_structured_and_prefixed_mesh_ids(spark):
    structured = [
        {"database": name, "id": str(n)}
        for n, name in enumerate(["MeSH", "xmsh2", "ME-SH", None])
    ]
    data_type = "array<struct<database:string,id:string>>"
    check(
        spark,
        data_type,
        terms.structured_mesh_ids,
        [([*structured, None], ["0", "1"]), (None, [])],
    )
    prefixed = ["MSH:D1", "MSH:MSH:D2", "MSH:", "msh:D3", "MESH:D4", " MSH:D5", None]
    check(
        spark,
        "array<string>",
        terms.prefixed_mesh_ids,
        [(prefixed, ["D1", "MSH:D2", ""]), (None, [])],
    )


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.text(),
            st.none() | st.text(),
            st.none() | st.lists(st.none() | st.text()),
        ),
        min_size=20,
    )
)
def test_content_hash_matches_python_reference(spark, rows):
    hashes_df = make_df(
        spark, "label string, description string, synonyms array<string>", rows
    ).select(
        terms.content_hash(F.col("label"), F.col("description"), F.col("synonyms"))
    )
    contents = [
        f"{label}|{description or ''}|{','.join(sorted(filter(None, synonyms or [])))}|"
        for label, description, synonyms in rows
    ]
    assert [row[0] for row in hashes_df.collect()] == [
        sha256(content.encode()).hexdigest() for content in contents
    ]


def test_body_must_be_a_single_complete_json_object(spark):
    valid = [
        "{}",
        ' {"a": [1, {"b": null}]}\n',
        '{"values": 1, "closed": false, "corrupt": "x"}',
    ]
    truncated = ["", "{", '{"a": [1', '{"a": "b', '{"a": {"b": 1}']
    other_invalid = [
        None,
        "null",
        "1",
        "[{}]",
        "<html>",
        "{} x",
        "{}{}",
        "{},{}",
        "{}}",
        "{}]",
        "{'a': 1}",
        '{"a": 1,}',
    ]
    bad_tokens = [
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": "\\q"}',
        '{"a": "\t"}',
        '{"a": {"b": [1,,2]}}',
    ]
    trailing_data = [
        '{}],"x":[1',
        '{}],"closed":true} <html>',
        "{}]}",
        "{},{}]}",
        '{},{"a":"',
        '{}],"values":[{}',
    ]
    cases = [
        (body, body in valid)
        for body in valid + truncated + other_invalid + bad_tokens + trailing_data
    ]
    check(spark, "string", responses.is_json_object, cases)
    responses_df = make_df(
        spark, "status int, body string", [(200, body) for body, _ in cases]
    )
    for ddl in (
        "a array<int>",
        "a struct<b:array<int>>",
        "a variant",
        "a string",
        "other int",
    ):
        assert [
            *map(
                tuple,
                responses_df.select(
                    "body", responses.parse_response_fields(ddl).isNotNull()
                ).collect(),
            )
        ] == cases


def test_validation_matches_strict_json_parser_on_fuzzed_bodies(spark):
    def is_object(body: str) -> bool:
        try:
            return isinstance(json.loads(body, parse_constant=int), dict)
        except ValueError:
            return False

    rng, bodies = Random(0), []
    fragments = [
        *'{}[],:"\\ \n\t\f01-.e',
        "null",
        "true",
        "NaN",
        '"a"',
        '"a":',
        "{}",
        "],",
        "]}",
        "\\u00e9",
        "é",
        "/**/",
    ]
    for _ in range(20_000):
        body = rng.choice(
            ["{}", '{"a": [1, {"b": null}], "c": "d"}', '{"a": {"b": [-1.5e3]}}']
        )
        for _ in range(rng.randint(1, 3)):
            offset = rng.choice([len(body), rng.randrange(len(body) + 1)])
            inserted = "".join(rng.choices(fragments, k=rng.randrange(4)))
            body = body[:offset] + inserted + body[offset + rng.randrange(2) :]
        bodies.append(body)
    expected = list(map(is_object, bodies))
    assert sum(expected) > 1000
    responses_df = make_df(
        spark, "status int, body string", [(200, body) for body in bodies]
    )
    actual = responses_df.select(
        responses.is_successful_response(),
        responses.parse_response_fields("a array<int>").isNotNull(),
    ).collect()
    assert [
        body
        for body, is_valid, row in zip(bodies, expected, actual)
        if row != (is_valid, is_valid)
    ] == []


def test_type_mismatch_preserves_other_response_fields(spark):
    rows = [
        (200, '{"a": 1, "b": 2}'),
        (200, '{"a": "one", "b": 2}'),
        (500, '{"a": 1}'),
        (None, "{}"),
    ]
    parsed_df = make_df(spark, "status int, body string", rows).select(
        responses.parse_response_fields("a int, b int")
    )
    assert [row[0] for row in parsed_df.collect()] == [(1, 2), (None, 2), None, None]


def test_parses_polymorphic_json_fields(spark):
    def with_json_input(column_fn):
        return lambda value: column_fn(F.parse_json(value))

    list_cases = [
        ('["a", null]', ["a", None]),
        ('"[\\"a\\"]"', ['["a"]']),
        ('""', [None]),
        ("null", [None]),
        ("[]", []),
    ]
    check(spark, "string", with_json_input(responses.text_list), list_cases)
    link_cases = [
        ('{"href": "u"}', "u"),
        ('"u"', "u"),
        ('["skipped", null, {}, {"href": ""}, {"href": "u"}, {"href": "v"}]', "u"),
        *(
            (value, None)
            for value in ('["u"]', "[]", "{}", '{"href": null}', '""', "null", None)
        ),
    ]
    check(spark, "string", with_json_input(responses.first_href), link_cases)


def test_literals_round_trip(spark):
    # This time falls in a DST gap in the session time zone.
    dst_gap_time = datetime(2024, 10, 6, 2, 15, 0, 7)
    rows = [
        {"n": 2**62, "text": 'it\'s "𝔸"\n\\', "at": dst_gap_time},
        {"n": None, "text": "", "at": None},
    ]
    df = create_literal_df(spark, rows, "n bigint, text string, at timestamp_ntz")
    assert [row.asDict() for row in df.collect()] == rows
    assert spark.range(1).select(timestamp(dst_gap_time)).first()[0] == dst_gap_time
