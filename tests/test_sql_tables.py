import pytest

from termlake.functions.literals import utc_now
from termlake.schema import EDGES, RUNS, TERMS, XREFS
from termlake.sources.sql_tables import SqlTables
from termlake.sources.tables import TableReader
from tests.building import STORED_AT, make_df
from tests.comparing import bag


def test_inserts_apply_column_defaults_and_setup_is_idempotent(spark, tmp_path):
    tables = SqlTables(spark, "curated", f"{tmp_path}/a curator's")
    seed_data = {XREFS: make_df(spark, XREFS, [(1, 9, "D1")])}
    tables.create()
    tables.add_absent(seed_data)
    start_time = utc_now()
    spark.sql(
        "INSERT INTO curated.terms (id, term_id, iri, label) VALUES (1, 'T:1', 'iri', 'label')"
    )
    end_time = utc_now()
    spark.sql(
        "INSERT INTO curated.term_edges (id, child_id, parent_id) VALUES (1, 2, 3)"
    )
    spark.sql(
        "INSERT INTO curated.term_xrefs VALUES (2, 1, 'D2', DEFAULT), (3, 1, 'D3', NULL)"
    )
    tables.insert(
        RUNS,
        make_df(spark, RUNS, [(1, STORED_AT, None, "full", "running")]).select(
            *RUNS.required
        ),
    )
    tables.create()
    tables.add_absent(seed_data)

    [inserted] = spark.sql("SELECT * FROM curated.terms").collect()
    assert (
        start_time <= inserted.created_at <= end_time
        and start_time <= inserted.updated_at <= end_time
    )
    assert bag(tables.read(EDGES)) == bag([(1, 2, 3, "is_a")])
    assert bag(tables.read(XREFS)) == bag(
        [(1, 9, "D1", None), (2, 1, "D2", "MSH"), (3, 1, "D3", None)]
    )
    assert bag(tables.read(RUNS)) == bag(
        [(1, STORED_AT, None, "full", "running", 0, 0, 0, 0, None)]
    )
    assert TableReader(spark, tables.location).read(TERMS).collect() == [inserted]


def test_rejects_sql_injection_in_database_name(spark, tmp_path):
    with pytest.raises(ValueError):
        SqlTables(spark, "x; SELECT 1", str(tmp_path))
