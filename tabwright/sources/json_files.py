"""Readers for JSON files that contain a single array of flat objects."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tabwright.functions import sqltext
from tabwright.sources.json_ranges import read_json_array_chunks

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
# Group 1 captures everything before the next number outside a string literal; group 2 captures that number.
_NEXT_NUMBER_PATTERN = sqltext.text(
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)(-?\d[\d.eE+-]*+)'
)


def json_array_scan(
    spark: SparkSession,
    path: str,
    schema: Mapping[str, str],
    position: str | None = None,
) -> DataFrame:
    """Read JSON array files of any size, with multiple tasks per file. Malformed JSON or a type mismatch fails the job.

    ``position`` names an optional 0-based record index column, ordered by file path and then by position in the file.
    """
    parse_expr = f"from_json(text, {sqltext.text(f'ARRAY<STRUCT<{sqltext.to_ddl(schema)}>>')}, map('mode', 'FAILFAST'))"
    validated_expr = (
        f"if(size(parsed) = records, parsed, {_malformed_json_error_expr('file')})"
    )
    chunks_df = read_json_array_chunks(spark, path).selectExpr(
        "*", f"{parse_expr} AS parsed"
    )
    records_df = chunks_df.selectExpr(
        "position", f"posexplode({validated_expr}) AS (place, record)"
    )
    return records_df.selectExpr(
        *([f"position + place AS {sqltext.name(position)}"] if position else []),
        "record.*",
    )


def json_array_load(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read files like :func:`json_array_scan`, but with the lenient casting of :func:`parse_json_files`.

    ``record_no`` is 1-based. A file that is not exactly one JSON array of objects still fails the job.
    """
    chunks_df = _with_parsed_records(
        read_json_array_chunks(spark, path).selectExpr(
            "file", "position", "text AS file_text"
        ),
        columns,
    )
    # Validate in the projection: a filter would be pushed down to the scan and duplicate all the parsing.
    validated_expr = f"coalesce(records, {_malformed_json_error_expr('file')})"
    records_df = chunks_df.selectExpr(
        "position",
        "opening",
        "closing",
        f"posexplode({validated_expr}) AS (place, record)",
    )
    return records_df.selectExpr(
        "position + place + 1 AS record_no", *_typed_column_exprs(columns)
    )


def _malformed_json_error_expr(file_col: str) -> str:
    return f"raise_error({file_col} || ' is not one well-formed JSON array of objects')"


def _is_array_of_objects_expr(text_col: str) -> str:
    """Build a SQL predicate that checks whether ``text_col`` is exactly one well-formed JSON array of objects.

    Spark's parser ignores trailing content and accepts a single object as an array. To detect both, the text is
    wrapped in an outer array and followed by its own hash as a sentinel, which parses as the second element only
    if there is no trailing content.
    """
    sentinel_expr = f"string(xxhash64({text_col}))"
    wrapped_expr = (
        f"""concat('[', {text_col}, ',[{{"seal":"', {sentinel_expr}, '"}}]]')"""
    )
    parse_expr = f"from_json({wrapped_expr}, 'ARRAY<ARRAY<STRUCT<seal: STRING>>>', {_STRICT_JSON_OPTIONS})"
    is_valid_expr = f"size(p) = 2 AND get(get(p, 1), 0).seal = {sentinel_expr} AND forall(get(p, 0), object -> object IS NOT NULL)"
    return f"exists(array({parse_expr}), p -> coalesce({is_valid_expr}, false))"


def _value(field_expr: str, sql_type: str) -> str:
    """Build SQL that casts a raw field whose numbers are wrapped in the ``opening`` and ``closing`` markers."""
    number_expr = f"substring_index(substring_index({field_expr}, '(', 2), '(', -1)"
    if sql_type != "STRING":
        return f"if(startswith({field_expr}, opening), try_cast({number_expr} AS {sql_type}), NULL)"
    return f"""CASE WHEN NOT contains({field_expr}, opening) THEN {field_expr}
                    WHEN startswith({field_expr}, opening) THEN {number_expr}
                    ELSE replace(replace({field_expr}, '"' || opening), closing || '"') END"""


def _typed_column_exprs(columns: Mapping[str, str]) -> list[str]:
    """Build the SQL expressions that extract typed columns from the ``record`` struct."""
    return [
        f"{_value(f'record.{sqltext.name(col)}', sql_type)} AS {sqltext.name(col)}"
        for col, sql_type in columns.items()
    ]


def _with_parsed_records(files_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Parse ``file_text`` into ``records`` and add the ``opening`` and ``closing`` number markers.

    ``records`` is null unless the text is exactly one array of objects. Spark's parser reformats numbers, so every
    numeric token, regardless of its key, is quoted and wrapped in the markers before parsing. The markers are
    derived from the file's hash so they do not collide with its contents.
    """
    schema = sqltext.text(
        f"ARRAY<STRUCT<{sqltext.to_ddl(dict.fromkeys(columns, 'STRING'))}>>"
    )
    with_markers_df = files_df.selectExpr(
        "*", "hex(xxhash64(file_text)) || '(' AS opening", "reverse(opening) AS closing"
    )
    marked_text_expr = f"""regexp_replace(file_text, {_NEXT_NUMBER_PATTERN}, concat('$1"', opening, '$2', closing, '"'))"""
    records_expr = f"if({_is_array_of_objects_expr('file_text')}, from_json({marked_text_expr}, {schema}, {_STRICT_JSON_OPTIONS}), NULL) AS records"
    return with_markers_df.selectExpr("*", records_expr)


def parse_json_files(files_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Parse a files DataFrame into one row per JSON object, with ``status`` ``ok`` and a 1-based ``record_no``.

    Missing keys and type mismatches become null, except that string columns accept any value as its JSON text.
    A file that is not exactly one array of objects produces a single ``bad_file`` row that retains ``file_text``.
    """
    parsed_df = _with_parsed_records(files_df, columns).selectExpr(
        "file_name",
        "opening",
        "closing",
        "records",
        "if(records IS NULL, file_text, NULL) AS file_text",
    )
    records_df = parsed_df.selectExpr(
        "* EXCEPT (records)",
        "posexplode(coalesce(records, array(NULL))) AS (place, record)",
    )
    return records_df.selectExpr(
        "file_name",
        "if(file_text IS NULL, place + 1L, 0L) AS record_no",
        "if(file_text IS NULL, 'ok', 'bad_file') AS status",
        *_typed_column_exprs(columns),
        "file_text",
    )
