"""Encode and decode rows in PostgreSQL's ``COPY`` text format.

Unlike CSV, the format distinguishes null from '' and never splits a row across lines, so a file
of any size can be read in parallel.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The format's field delimiter and null marker.
SEPARATOR = "\t"
NULL_MARKER = r"\N"

# Control characters and their escape sequences. A literal backslash is doubled.
ESCAPES = {"\b": r"\b", "\t": r"\t", "\n": r"\n", "\v": r"\v", "\f": r"\f", "\r": r"\r"}
BACKSLASH = "\\"


def _encode_field(value: Column) -> Column:
    text = value.cast("string")
    for character, escape in {BACKSLASH: 2 * BACKSLASH, **ESCAPES}.items():
        text = F.replace(text, F.lit(character), F.lit(escape))
    return F.coalesce(text, F.lit(NULL_MARKER))


def _decode_field(field: Column) -> Column:
    def unescape(segment: Column) -> Column:
        for character, escape in ESCAPES.items():
            segment = F.replace(segment, F.lit(escape), F.lit(character))
        return segment

    # Split on doubled backslashes first, so that the second one never starts an escape sequence.
    segments = F.split(F.nullif(field, F.lit(NULL_MARKER)), r"\\{2}")
    return F.array_join(F.transform(segments, unescape), BACKSLASH)


def to_copy_lines(df: DataFrame) -> DataFrame:
    """Serialize each row into a single ``line`` column. The schema must be flat."""
    return df.select(
        F.concat_ws(SEPARATOR, *(_encode_field(df[name]) for name in df.columns)).alias(
            "line"
        )
    )


def from_copy_lines(lines_df: DataFrame, ddl: str) -> DataFrame:
    """Parse the ``line`` column using the schema ``ddl``. A line with the wrong number of fields fails the read."""
    columns = StructType.fromDDL(ddl).fields
    fields = F.split("line", SEPARATOR)
    error_message = F.format_string(
        f"expected {len(columns)} fields in the line %s", "line"
    )
    validated_fields = F.when(F.size(fields) == len(columns), fields).otherwise(
        F.raise_error(error_message)
    )
    return lines_df.select(validated_fields.alias("fields")).select(
        *(
            _decode_field(F.col("fields")[i]).cast(column.dataType).alias(column.name)
            for i, column in enumerate(columns)
        )
    )
