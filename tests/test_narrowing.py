"""Tests for prefiltering rows by key without shuffling them."""

import pytest

from termlake.metrics import get_metric_values
from termlake.operators.narrowing import sieve


@pytest.mark.parametrize(
    "at_most, strangers", [(500, 500), (1, 50_000)], ids=["sized", "overfull"]
)
def test_prefilter_has_no_false_negatives_and_does_not_shuffle_input(
    spark, at_most, strangers
):
    df = spark.range(25_000).selectExpr("explode(array(id, -id - 1)) AS key")
    filtered_df = sieve(df, spark.range(-25_000, 25_000, 100).toDF("key"), at_most)
    keys = [key for (key,) in filtered_df.collect()]
    assert (
        set(keys) >= set(range(-25_000, 25_000, 100))
        and len(set(keys)) == len(keys) <= 500 + strangers
    )
    assert (
        sum(get_metric_values(filtered_df, "Exchange", "shuffleRecordsWritten")) <= 500
    )
