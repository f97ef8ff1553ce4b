"""Tests for skew-resistant operators, using groups that span multiple tasks."""

from itertools import groupby
from random import Random
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from termlake.operators.changes import build_version_history
from termlake.operators.merge import ID_BUCKETS, assign_ids
from termlake.operators.reports import paginate_terms
from termlake.operators.runs import find_overlapping_runs
from termlake.operators.skew import assign_range_slices, lookup
from termlake.schema import RECORDS, RUNS
from termlake.session import SKEW_SETTINGS, warn_if_skew_goes_unnoticed
from tests.building import at, make_df, make_record
from tests.comparing import bag

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def hot_rows(spark, settings):
    """Yield a DataFrame where half the rows share one key, with the AQE skew threshold lowered to 10 KB."""
    with settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    ):
        yield spark.range(60_000, numPartitions=8).selectExpr(
            "id", "if(id % 2 = 0, 0, id) AS key"
        )


def collect_with_skew_flag(df) -> tuple[list, bool]:
    return (
        df.collect(),
        "skew=true" in df._jdf.queryExecution().executedPlan().toString(),
    )


def test_lookup_splits_skewed_partitions_unlike_plain_join(hot_rows):
    def aggregate_and_collect(joined_df):
        sizes_df = joined_df.groupBy("key", F.expr("id % 3")).agg(
            F.max("count").alias("size")
        )
        return collect_with_skew_flag(sizes_df.agg(F.sum("size")))

    totals_df = hot_rows.groupBy("key").count()
    expected, used_skew_join = aggregate_and_collect(hot_rows.join(totals_df, "key"))
    assert not used_skew_join
    assert aggregate_and_collect(lookup(hot_rows, totals_df, "key")) == (expected, True)


def test_lookup_handles_skew_with_thousands_of_shuffle_partitions(
    spark, settings, hot_rows
):
    with settings(
        {
            "spark.sql.shuffle.partitions": "2100",
            "spark.sql.adaptive.coalescePartitions.enabled": "true",
        }
    ):
        joined_df = lookup(hot_rows, spark.range(100).toDF("key"), "key").selectExpr(
            "count(*)", "max(id)"
        )
        assert collect_with_skew_flag(joined_df) == ([(30_050, 59_998)], True)


@pytest.mark.parametrize(
    "left_out, warnings", [(None, 0), ("spark.shuffle.accurateBlockSkewedFactor", 1)]
)
def test_warns_once_when_cluster_skew_setting_is_missing(caplog, left_out, warnings):
    session = Mock(
        conf={name: value for name, value in SKEW_SETTINGS.items() if name != left_out}
    )
    session.sparkContext.master = "yarn"
    warn_if_skew_goes_unnoticed(session)
    warn_if_skew_goes_unnoticed(session)
    assert len(caplog.records) == warnings


def test_range_slices_split_large_group(spark):
    sizes_df = (
        assign_range_slices(
            spark.range(8000).selectExpr("0 AS key", "id"), ["key", "id"]
        )
        .groupBy("slice_no")
        .count()
    )
    assert sizes_df.agg(F.max("count")).first()[0] < 2000


def test_pagination_is_continuous_across_slices(spark):
    members = {
        "big": [f"T:{n}" for n in range(503)],
        "exact": [f"T:{n}" for n in range(20)],
        "one": ["𝔸"],
    }
    df = make_df(
        spark,
        "name string, term_id string",
        [(name, member) for name in members for member in members[name]],
    )
    expected = [
        (name, start // 20, sorted(group)[start : start + 20], len(group))
        for name, group in members.items()
        for start in range(0, len(group), 20)
    ]
    assert bag(paginate_terms(df, "name", 20)) == bag(expected)


def test_version_history_is_continuous_across_slices(spark):
    rng = Random(0)
    labels = {
        "T:flickering": [rng.choice("ab") for _ in range(300)],
        "T:steady": ["a"] * 10 + ["b"] * 400 + ["a"] * 10,
        "T:single": ["a"],
    }
    records, expected = [], []
    for term_id, history in labels.items():
        term_records = [
            make_record(len(records) + n, term_id, minute=n // 2, label=label)
            for n, label in enumerate(history)
        ]
        versions = [
            list(group)
            for _, group in groupby(term_records, key=lambda row: row["label"])
        ]
        starts = [group[0]["fetched_at"] for group in versions] + [None]
        expected += [
            (term_id, n + 1, group[0]["label"], starts[n], starts[n + 1], len(group))
            for n, group in enumerate(versions)
        ]
        records += term_records
    shuffled = rng.sample(records + records[::7], len(records + records[::7]))
    assert bag(
        build_version_history(make_df(spark, RECORDS, shuffled)).drop("content_hash")
    ) == bag(expected)


def test_detects_overlapping_runs_across_slices(spark):
    consecutive_runs = [(n, at(n), at(n + 1)) for n in range(2, 400)]
    open_run = (400, at(350), None, "full", "running")
    runs_df = make_df(
        spark,
        RUNS,
        [
            (0, at(0), None, "full", "failed"),
            (1, at(1), at(300)),
            *consecutive_runs,
            open_run,
        ],
    )
    expected = [
        *((n, at(n), 1, at(300), False) for n in range(2, 300)),
        (400, at(350), 350, at(351), False),
    ]
    expected += [(n, at(n), 400, None, True) for n in range(351, 400)]
    assert bag(find_overlapping_runs(runs_df)) == bag(expected)


def test_assigned_ids_are_unique_compact_and_independent_of_partitioning(spark):
    keys_df = spark.range(200_000).selectExpr("string(id) AS key")
    first_df, second_df = (
        assign_ids(keys_df.repartition(n), ["key"], 2**40) for n in (1, 7)
    )
    distinct_count, min_id, max_id = first_df.selectExpr(
        "count(DISTINCT id)", "min(id)", "max(id)"
    ).first()
    assert (
        distinct_count == 200_000
        and min_id > 2**40
        and max_id - 2**40 < 200_000 + 25 * ID_BUCKETS
    )
    assert first_df.exceptAll(second_df).isEmpty()
