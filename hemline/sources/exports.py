"""Parse the shops' CSV exports, which have varying schemas and may contain invalid lines.

Spark's CSV reader applies one schema to all files and does not report why a line is invalid. This
module loads the exports as ``(file_name, line_no, line_text)`` rows, parses each line against its
own file's header, and rejects invalid lines with one of these reasons:

``bad_header``
    The header line is missing or lacks a required column.
``malformed``
    The line has an unclosed quote, or its field count differs from the header's.
``bad_value``
    A value in a known column has an invalid format or cannot be cast to the column's type.
``missing_value``
    A required field is empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    concat,
    expr,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from hemline.functions.columns import first_match
from hemline.operators.ranking import rank_presorted_groups
from hemline.operators.skew import skew_safe_join
from hemline.schemas import TRANSACTIONS
from hemline.sources.csv import count_quotes

LINE_KEY = ("file_name", "line_no")
EXPORT_TYPES = {
    col: dtype
    for col, dtype in TRANSACTIONS.types.items()
    if col not in ("line_id", "loaded_at")
}
_HEADER_BY_COLUMN = {col: alias for alias, col in TRANSACTIONS.aliases.items()}

# Accepted text format for each data type.
_TYPE_PATTERNS = {
    "bigint": r"-?[0-9]+",
    "int": r"-?[0-9]+",
    "double": r"-?[0-9]+(\.[0-9]+)?",
    "boolean": r"(?i:true|false|1|0)",
    "timestamp_ntz": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?",
}

# Matches a field and its trailing comma. Possessive quantifiers keep matching linear on long lines.
_FIELD_PATTERN = r'((?:[^,"]++|"[^"]*+")*+),'


def read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under ``folder`` as text lines, numbered from 1 within each file."""
    lines = spark.read.text(folder, recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start",
        "value AS line_text",
    )
    numbered_lines = rank_presorted_groups(
        lines, ["file_name"], F.col("file_block_start")
    )
    return numbered_lines.selectExpr("file_name", "position AS line_no", "line_text")


def _split_fields(line: Column) -> Column:
    """Split a line into unquoted fields for the caller to trim; null if a quote is unclosed."""
    quotes = count_quotes(line)
    raw = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1)

    def unquote(field: Column) -> Column:
        text = trim(field)
        unescaped = replace(text.substr(lit(2), length(text) - 2), lit('""'), lit('"'))
        return when(text.startswith('"') & text.endswith('"'), unescaped).otherwise(
            text
        )

    return when(quotes == 0, split(line, ",")).when(
        quotes % 2 == 0, transform(raw, unquote)
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return the field count (``width``) and each known column's ``position`` per valid header."""
    header_fields = transform(
        _split_fields(F.col("line_text")), lambda field: trim(field)
    )
    positions = (
        array_position("headings", _HEADER_BY_COLUMN.get(col, col))
        .cast("int")
        .alias(col)
        for col in EXPORT_TYPES
    )
    return (
        lines.where("line_no = 1")
        .select("file_name", header_fields.alias("headings"))
        .withColumns({"width": size("headings"), "position": struct(*positions)})
        .drop("headings")
        .where(" AND ".join(f"position.{col} > 0" for col in TRANSACTIONS.required))
    )


def _cast_field(text: Column, dtype: str) -> Column:
    """Cast a field to ``dtype``, returning null if its format is invalid or the cast fails."""
    if dtype not in _TYPE_PATTERNS:
        return text
    value = text.try_cast(dtype)
    matches = text.rlike(rf"\A(?:{_TYPE_PATTERNS[dtype]})\z")
    return when(
        matches & (F.abs(value) < float("inf")) if dtype == "double" else matches, value
    )


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse non-empty data lines into typed columns, with a rejection ``reason`` if invalid."""
    data_lines = lines.where("line_no > 1 AND line_text != ''")
    text_cols = {
        f"{col}_text": expr(f"nullif(trim(get(fields, position.{col} - 1)), '')")
        for col in EXPORT_TYPES
    }
    casts = {
        col: _cast_field(F.col(f"{col}_text"), dtype)
        for col, dtype in EXPORT_TYPES.items()
    }
    rejection_rules = {
        "bad_header": "width IS NULL",
        "malformed": "fields IS NULL OR size(fields) != width",
        "bad_value": " OR ".join(
            f"({col} IS NULL AND {col}_text != '')" for col in casts
        ),
        "missing_value": " OR ".join(f"{col} IS NULL" for col in TRANSACTIONS.required),
    }
    reason = first_match(
        (expr(condition), name) for name, condition in rejection_rules.items()
    )
    return (
        skew_safe_join(data_lines, _parse_headers(lines), "file_name", "left")
        .withColumn("fields", _split_fields(F.col("line_text")))
        .withColumns(text_cols)
        .withColumns(casts)
        .select(*LINE_KEY, *EXPORT_TYPES, reason.alias("reason"), "line_text")
    )


def accepted_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the valid lines as typed transaction records."""
    return parsed_lines.where("reason IS NULL").select(*LINE_KEY, *EXPORT_TYPES)


def rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the invalid lines with their rejection reason and raw text."""
    return parsed_lines.where("reason IS NOT NULL").select(
        *LINE_KEY, "reason", "line_text"
    )
