"""Expressions for validating and parsing response bodies, including fields with multiple JSON representations."""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Use a random field name so that a response body cannot forge the sentinel.
_SENTINEL_FIELD = f"seal_{uuid4().hex}"


def _parse_strict_json_object(text: Column | str, ddl: str) -> Column:
    """Parse the ``ddl`` fields, returning null unless the text is exactly one JSON object with matching field types.

    Spark's JSON readers stop after the first value and ignore trailing content. To detect it, the text is wrapped
    in an array, followed by a sentinel. The sentinel is the second element only if the text is one complete value.
    """
    envelope = F.concat(
        F.lit(f'{{"{_SENTINEL_FIELD}":['),
        text,
        F.lit(f',{{"{_SENTINEL_FIELD}":true}}]}}'),
    )
    element_ddl = f"{_SENTINEL_FIELD} boolean, {ddl}".removesuffix(", ")

    def unwrap_envelope(record: Column) -> Column:
        payload = F.get(record[_SENTINEL_FIELD], 0)
        sentinel = F.get(record[_SENTINEL_FIELD], 1)
        return F.when(
            record["corrupt"].isNull() & sentinel[_SENTINEL_FIELD],
            payload.dropFields(_SENTINEL_FIELD) if ddl else payload,
        )

    # Pass the parsed value through a lambda so that Spark does not reparse it for each reference.
    parsed = F.from_json(
        envelope,
        f"{_SENTINEL_FIELD} array<struct<{element_ddl}>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )
    return F.transform(F.array(parsed), unwrap_envelope)[0]


def is_json_object(text: Column | str) -> Column:
    """Check whether the text is exactly one complete JSON object.

    Parsing with an empty schema validates every token without materializing any fields.
    """
    return _parse_strict_json_object(text, "").isNotNull()


def is_successful_response() -> Column:
    """Check whether a landed request succeeded: its ``status`` is 200 and its ``body`` is a JSON object."""
    return F.col("status").eqNullSafe(200) & is_json_object("body")


def parse_response_fields(ddl: str) -> Column:
    """Parse the ``ddl`` fields of a landed request's ``body`` into a struct, or return null if the request failed.

    A body that matches the schema is validated and parsed in a single pass. Other bodies go through a
    fallback parse, because they may be valid JSON objects in which a field has an unexpected type.
    """
    strict_result = _parse_strict_json_object("body", ddl)
    fallback_result = F.when(is_json_object("body"), F.from_json("body", ddl))
    return F.when(F.col("status") == 200, F.coalesce(strict_result, fallback_result))


def text_list(value: Column) -> Column:
    """Normalize a variant holding an array of strings or a single non-empty string to an array."""
    scalar = F.nullif(value.try_cast("string"), F.lit(""))
    return F.coalesce(value.try_cast("array<string>"), F.array(scalar))


def first_href(value: Column) -> Column:
    """Extract the first link from a variant holding a URL, an ``{"href": url}`` object or an array of such objects."""
    single_link = F.coalesce(
        value.try_cast("struct<href:string>"),
        F.struct(value.try_cast("string").alias("href")),
    )
    links = F.coalesce(
        value.try_cast("array<struct<href:string>>"), F.array(single_link)
    )
    fallback_href = F.get(F.array_remove(F.array_compact(links["href"]), ""), 0)
    # Fast path: nearly every link is an object, which skips the casts above.
    return F.nullif(
        F.coalesce(F.try_variant_get(value, "$.href", "string"), fallback_href),
        F.lit(""),
    )


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant, or 'missing' for SQL NULL."""
    type_names = F.expr(
        "map('VOID', 'null', 'STRING', 'string', 'BOOLEAN', 'boolean', 'ARRAY', 'array', 'OBJECT', 'object')"
    )
    type_name = F.try_element_at(
        type_names, F.substring_index(F.schema_of_variant(value), "<", 1)
    )
    return F.when(value.isNull(), "missing").otherwise(
        F.coalesce(type_name, F.lit("number"))
    )
