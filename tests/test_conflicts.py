"""Test detection of incoming records that conflict with the catalog. The misspelled IDs are synthetic."""

from termlake.operators.conflicts import find_confusable_ids
from termlake.schema import RECORDS, TERMS
from tests.building import make_df, iri_of, make_record, term
from tests.comparing import bag


def test_id_is_confusable_only_without_exact_match(spark):
    zero_width_id = "T:\N{ZERO WIDTH SPACE}2"
    terms_df = make_df(spark, TERMS, [term(1), term(2), term(3, "t:2")])
    records = [
        *[make_record(1, "t:1", iri=iri_of("T:1"))] * 2,
        make_record(2, " t:1"),
        make_record(3, "t:1", label=""),
        make_record(4, zero_width_id),
        make_record(5, "t:2"),
        make_record(6, "T:9"),
    ]
    result_df = find_confusable_ids(make_df(spark, RECORDS, records), terms_df)
    assert bag(result_df) == bag(
        [("t:1", "T:1", True, 2), (zero_width_id, "T:2", False, 1)]
    )
