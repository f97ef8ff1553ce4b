"""Compare every query expressible in SQL with its reference SQL, on sample, edge-case and empty tables.

Also check that the physical plans of each result and its preceding writes contain no joins without join keys
and no row-at-a-time Python UDFs.
"""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from termlake import queries
from tests.awkward import EdgeCaseDataGenerator
from tests.building import write_tables
from tests.comparing import assert_matches_sql, get_executed_plan, load_reference_sql

QUERIES = queries.get_queries_by_name()
REFERENCE_SQL = load_reference_sql()

CASES = [
    *(("sample", name) for name in REFERENCE_SQL),
    *((dataset, name) for dataset in ("awkward", "empty") for name in QUERIES),
    *(
        ("conflicting", name)
        for name in REFERENCE_SQL
        if re.match("load_|catalog_sync|stream_(page_ingest|feed_load)", name)
    ),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, tmp_path_factory):
    """Run the selected cases concurrently, since query planning dominates the runtime on small tables."""
    root_dir = tmp_path_factory.mktemp("data")
    data_dirs = {
        "sample": sample_dir,
        "awkward": write_tables(
            root_dir / "awkward", EdgeCaseDataGenerator(seed=1).tables()
        ),
        "conflicting": write_tables(
            root_dir / "conflicting",
            EdgeCaseDataGenerator(seed=2, conflicts=True).tables(),
        ),
        "empty": write_tables(root_dir / "empty", {}),
    }

    def check_plan_and_write(
        writer: DataFrameWriter, path: str, original_write=DataFrameWriter.parquet
    ) -> None:
        if spark.sparkContext.getLocalProperty("tables") == "awkward":
            assert not re.search(
                "Cartesian|NestedLoop|BatchEvalPython", get_executed_plan(writer._df)
            )
        original_write(writer, path)

    def check_query(dataset: str, name: str) -> None:
        spark.sparkContext.setLocalProperty("tables", dataset)
        result_df = QUERIES[name](spark, data_dirs[dataset])
        assert not re.search(
            "Cartesian|NestedLoop|Python", get_executed_plan(result_df)
        )
        if name in REFERENCE_SQL:
            assert_matches_sql(result_df, REFERENCE_SQL[name], data_dirs[dataset])
        else:
            result_df.collect()

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.originalname == "test_query"
    ]
    pool = ThreadPoolExecutor(6)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
        yield {case: pool.submit(check_query, *case) for case in selected_cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query(comparisons, case):
    comparisons[case].result()


def test_only_approximate_model_and_concurrent_load_queries_lack_reference_sql():
    inexact_queries = {
        name
        for name in QUERIES
        if re.search("^approx_|^similar_|_predict$|_suggest$", name)
    }
    assert QUERIES.keys() - REFERENCE_SQL.keys() == inexact_queries | {
        "load_two_at_once"
    }
