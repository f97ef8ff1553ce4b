"""Tests for tagging term mentions in text. All data is synthetic."""

from termlake.metrics import get_metric_values
from termlake.operators.mentions import tag_term_mentions
from termlake.schema import SYNONYMS, TERMS
from tests.building import make_df, term
from tests.comparing import bag


def test_does_not_broadcast_texts_or_names_even_when_inputs_are_small(spark):
    terms_df = make_df(spark, TERMS, [term(1, label="Red cell"), term(2, label="cell")])
    synonyms_df = make_df(spark, SYNONYMS, [(1, 2, "red cell")])
    texts_df = spark.range(200).selectExpr(
        "id AS text_id", "repeat('so ', 100) || 'red cell' AS text"
    )
    mentions_df = tag_term_mentions(texts_df, terms_df, synonyms_df)
    assert bag(mentions_df) == bag((n, 100, "red cell", 2, "T:1") for n in range(200))
    assert get_metric_values(mentions_df, "BroadcastExchange", "numOutputRows") == []
