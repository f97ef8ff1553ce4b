import pytest

from termlake import cli
from termlake.schema import FEED_PAGES, RECORDS, RUN_EVENTS, RUNS, SYNONYMS, TERMS
from termlake.sources.tables import TableReader
from termlake.streaming.monitors import OVERDUE_RUNS
from tests.building import (
    at,
    entry,
    make_response_body,
    page,
    make_record,
    term,
    write_tables,
)
from tests.comparing import bag


def parse_load_args(*args: str, **environ: str):
    return cli.build_parser(environ).parse_args(["load", "--landing", "in", *args])


def test_option_precedence_is_arguments_then_environment_then_defaults():
    defaults = parse_load_args("--store", "out")
    assert (defaults.mode, defaults.limit) == ("test", 100)
    overridden = parse_load_args(
        "--limit", "0", TERMLAKE_STORE="out", TERMLAKE_MODE="Full", TERMLAKE_LIMIT="5"
    )
    assert (overridden.store, overridden.mode, overridden.limit) == ("out", "full", 0)


@pytest.mark.parametrize(
    "arguments, environ",
    [
        (["--mode", "all"], {}),
        (["--limit", "-1"], {}),
        ([], {"TERMLAKE_MODE": "all"}),
        ([], {"TERMLAKE_LIMIT": "-1"}),
    ],
)
def test_invalid_options_are_rejected(arguments, environ):
    with pytest.raises(SystemExit) as exc_info:
        parse_load_args("--store", "out", *arguments, **environ)
    assert exc_info.value.code == 2


@pytest.fixture
def termlake(spark, tmp_path):
    """Return a function that runs CLI commands against a shared store and a small input dataset."""
    entries = [entry("T:1"), entry("T:5"), entry("T:6", iri=entry("T:5")["iri"])]
    tables = {
        TERMS: [term(1), term(2, label="obsolete_two")],
        SYNONYMS: [(1, 1, "stale"), (2, 2, "retired")],
        RECORDS: [make_record(1, "T:1")],
        RUN_EVENTS: [(1, 1, "open", at(0)), (2, 2, "open", at(90))],
        FEED_PAGES: [page(0, make_response_body(entries))],
    }
    data_dir = write_tables(tmp_path / "data", tables)
    environ = {
        "TERMLAKE_STORE": str(tmp_path / "store"),
        "TERMLAKE_LANDING": data_dir,
        "TERMLAKE_DATA": data_dir,
    }
    return lambda *args: cli.main([str(arg) for arg in args], environ, spark)


def test_exit_code_reflects_run_status(spark, termlake, tmp_path):
    assert termlake("load", "--limit", "2") == 0
    assert termlake("load", "--limit", "2", "--mode", "full") == 1
    assert termlake("load", "--landing", tmp_path / "nowhere") == 1
    runs_df = (
        TableReader(spark, tmp_path / "store")
        .read(RUNS)
        .select("execution_id", "execution_mode", "status", "terms_fetched")
    )
    assert bag(runs_df) == bag(
        [(1, "test", "success", 2), (2, "full", "failed", 3), (3, "test", "failed", 0)]
    )


def test_mirror_compare_cluster_and_register_tables_end_to_end(
    spark, termlake, tmp_path
):
    store_dir = tmp_path / "store"
    clustered_dir = tmp_path / "for lookups"
    crawl_dir = write_tables(
        tmp_path / "crawl",
        {FEED_PAGES: [page(0, make_response_body([entry("T:1")], 0, 1))]},
    )
    commands = [
        ("import", "--bucket-rows", 1),
        ("mirror", "--landing", crawl_dir),
        ("compare", tmp_path / "data", store_dir, "--output", tmp_path / "compared"),
        ("cluster", "--data", store_dir, "--to", clustered_dir),
        (
            "find",
            "updated",
            "2025-01-01",
            "9999-01-01",
            "--store",
            clustered_dir,
            "--output",
            tmp_path / "found",
        ),
        ("tables", "mirrored", "--data", store_dir, "--to", tmp_path / "sql"),
    ]
    assert [termlake(*command) for command in commands] == [0] * len(commands)
    diff_df = spark.read.parquet(str(tmp_path / "compared"))
    assert bag(diff_df) == bag(
        [("T:1", "differs", ["content_hash", "synonyms"]), ("T:2", "only_first", [])]
    )
    assert (
        spark.read.parquet(str(tmp_path / "found")).collect()
        == spark.table("mirrored.terms").collect()
        != []
    )


def test_import_maintenance_backup_and_query_end_to_end(
    spark, termlake, tmp_path, capsys
):
    restored_dir = tmp_path / "restored"
    commands = [
        ("import",),
        ("delete",),
        ("prune",),
        ("diff", "--since", 2, "--output", tmp_path / "pruned"),
        ("purge",),
        ("stream", "overdue_runs", "--batch-files", 1),
        ("backup", "--backup", tmp_path / "backup"),
        ("restore", "--backup", tmp_path / "backup", "--store", restored_dir),
        (
            "query",
            "term_point_profile",
            "term_id=T:1",
            "--data",
            restored_dir,
            "--output",
            tmp_path / "profile",
        ),
        ("query", "recently_updated", "count=1", "--output", tmp_path / "recent"),
        ("export", "--to", tmp_path / "export"),
        ("import", "--data", tmp_path / "export", "--store", tmp_path / "reimported"),
        ("sql", "SELECT upper(label) FROM terms", "--data", restored_dir),
    ]
    assert [termlake(*command) for command in commands] == [0] * len(commands)
    assert bag(spark.read.parquet(str(tmp_path / "profile"))) == bag(
        [("T:1", "label T:1", None, 0, 0, 0)]
    )
    assert bag(spark.read.parquet(str(tmp_path / "pruned"))) == bag(
        [("T:1", "synonym", "stale", "removed")]
    )
    assert spark.read.parquet(str(tmp_path / "recent")).count() == 1
    assert TableReader(spark, tmp_path / "store").read(OVERDUE_RUNS).count() == 1
    assert bag(TableReader(spark, tmp_path / "reimported").terms) == bag(
        TableReader(spark, restored_dir).terms
    )
    stdout = capsys.readouterr().out
    assert "LABEL T:1" in stdout and "OBSOLETE" not in stdout
