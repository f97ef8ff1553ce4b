"""Build small test tables from synthetic data."""

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termlake.schema import INCOMING_TABLES, STORED_TABLES, Table

STORED_AT = datetime(2024, 6, 1)
DELIVERED_AT = datetime(2025, 1, 1)


def at(minutes: float) -> datetime:
    return DELIVERED_AT + timedelta(minutes=minutes)


def _to_arrow_table(ddl: str, rows: Iterable[dict | tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ],
        schema,
    )


def make_df(
    spark: SparkSession, schema: Table | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame using a table definition or DDL string as its schema. Missing values default to null."""
    ddl = schema if isinstance(schema, str) else schema.ddl
    return spark.createDataFrame(_to_arrow_table(ddl, rows), ddl)


def write_tables(data_dir: Path, tables: Mapping[Table, Iterable[dict | tuple]]) -> str:
    """Write every table as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table in (*STORED_TABLES, *INCOMING_TABLES):
        pq.write_table(
            _to_arrow_table(table.ddl, tables.get(table, [])),
            data_dir / f"{table.name}.parquet",
        )
    return str(data_dir)


def iri_of(term_id: str) -> str:
    return f"http://terms.example/{term_id.replace(':', '_')}"


def make_parent_url(term_id: str) -> str:
    return f"https://service.example/parents?id={term_id}"


def term(number: int, term_id: str | None = None, **values) -> dict:
    term_id = term_id or f"T:{number}"
    timestamps = {"created_at": STORED_AT, "updated_at": STORED_AT}
    return {
        "id": number,
        "term_id": term_id,
        "iri": iri_of(term_id),
        "label": f"label {term_id}",
        **timestamps,
        **values,
    }


def entry(term_id: str, **values) -> dict:
    links = {"parents": {"href": make_parent_url(term_id)}}
    return {
        "obo_id": term_id,
        "iri": iri_of(term_id),
        "label": f"label {term_id}",
        "_links": links,
        **values,
    }


def make_record(number: int, term_id: str, minute: float = 0, **values) -> dict:
    return {
        "record_id": number,
        "execution_id": 1,
        "fetched_at": at(minute),
        **entry(term_id),
        **values,
    }


def make_response_body(
    terms: list, number: int | None = None, total_pages: int | None = None
) -> str:
    """Build the JSON body of a successful response."""
    return json.dumps(
        {
            "_embedded": {"terms": terms},
            "page": {"number": number, "totalPages": total_pages},
        }
    )


def page(page_no: int, body: str | None, vocabulary: str = "t", **values) -> dict:
    response = {
        "attempt": 1,
        "status": 200,
        "fetched_at": at(page_no),
        "elapsed_ms": 10,
        "body": body,
    }
    return {"vocabulary": vocabulary, "page_no": page_no, **response, **values}


def make_parent_doc(term_id: str, *parent_ids: str, **values) -> dict:
    body = make_response_body([{"iri": iri_of(parent_id)} for parent_id in parent_ids])
    return {
        "url": make_parent_url(term_id),
        "attempt": 1,
        "status": 200,
        "fetched_at": at(0),
        "body": body,
        **values,
    }
