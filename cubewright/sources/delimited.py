r"""Lossless tab-separated text files for warehouse bulk loads.

Each record is a single line, so the files are splittable and can be read in parallel. `\N` encodes
null and `""` the empty string. Delimiters and other special characters in strings are escaped as a
backslash followed by three octal digits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from cubewright.identifiers import quote_identifier

_DELIMITER, _NULL, _EMPTY = "\t", r"\N", '""'

# The backslash must come first: it is escaped before the other characters and unescaped last.
_ESCAPES = [(character, f"\\{ord(character):03o}") for character in '\\\t\n\r"\0']


def write_delimited(df: DataFrame, folder: str) -> None:
    """Write `df` to a new folder. Fail if it exists, so output from two runs is never mixed."""
    fields = ", ".join(_encode_field_sql(field) for field in df.schema)
    df.selectExpr(f"concat_ws({_to_sql_literal(_DELIMITER)}, {fields})").write.text(
        folder
    )


def read_delimited(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read `write_delimited` output. A wrong field count or a malformed value fails the job."""
    raw_df = spark.read.csv(
        folder,
        schema=schema,
        sep=_DELIMITER,
        nullValue=_NULL,
        lineSep="\n",
        mode="FAILFAST",
    )
    return raw_df.selectExpr(
        *(
            f"{_decode_field_sql(field)} AS {quote_identifier(field.name)}"
            for field in schema
        )
    )


def _to_sql_literal(text: str) -> str:
    return "'" + "".join(f"\\u{ord(character):04x}" for character in text) + "'"


def _encode_field_sql(field: StructField) -> str:
    column = quote_identifier(field.name)
    expr = f"cast({column} AS string)"
    if isinstance(field.dataType, StringType):
        for character, escape in _ESCAPES:
            expr = f"replace({expr}, {_to_sql_literal(character)}, {_to_sql_literal(escape)})"
        expr = f"if({column} = '', {_to_sql_literal(_EMPTY)}, {expr})"
    return f"coalesce({expr}, {_to_sql_literal(_NULL)})"


def _decode_field_sql(field: StructField) -> str:
    expr = quote_identifier(field.name)
    if isinstance(field.dataType, StringType):
        for character, escape in reversed(_ESCAPES):
            expr = f"replace({expr}, {_to_sql_literal(escape)}, {_to_sql_literal(character)})"
    return expr
