"""Read CSV exports by header name, allowing reordered, missing and extra columns.

Encoding, quoting, number formats and the output schema follow :mod:`patronscope.sources.csv_files`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronscope.functions.literals import string_literal
from patronscope.sources.csv_files import (
    HEADER,
    RECORD_COLUMNS,
    TEXT_FIELD,
    with_parse_outcome,
)
from patronscope.sources.text_lines import LINE_COLUMNS, scan_text_files

HEADER_NAMES = dict(zip(RECORD_COLUMNS, HEADER.split(",")))

# These columns are needed to compute customer features. Files missing any of them are rejected.
REQUIRED_HEADER_NAMES = (
    "InvoiceNo",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
)

_FIELD_CONTENT = r'"?+((?<=")(?:[^"]++|"")*+|[^",]*+)"?+,'
_DECIMAL = (r"\A-?\d++(?:\.\d++)?\z", "double")
_NUMERIC_FORMATS = {
    "quantity": (r"\A-?\d++\z", "int"),
    "unit_price": _DECIMAL,
    "customer_id": _DECIMAL,
}


def read_export_folder(
    spark: SparkSession, path: str, keep_further_columns: bool = False
) -> DataFrame:
    """Parse each file using its own header. For duplicate header names, the first occurrence is used.

    With ``keep_further_columns``, an initial pass collects all extra header names. Each becomes a string column that
    is null for files that lack it. Underscores are appended to resolve name collisions.
    """
    files = scan_text_files(spark, path, _parse_header)
    header_names = HEADER_NAMES | (
        _get_extra_columns(files.layouts) if keep_further_columns else {}
    )
    # Resolve header names once per file. Each line's layout holds the column indices followed by the field count.
    index_exprs = [
        f"int(array_position(layout, {string_literal(name)})) - 1"
        for name in header_names.values()
    ]
    lines_df = files.lines(f"array({', '.join(index_exprs)}, size(layout))")

    # Alias intermediate results so that each field lookup and numeric cast runs only once per line.
    split_df = lines_df.selectExpr("*", f"{_fields('line')} AS fields")
    field_exprs = [
        f"get(fields, layout[{index}]) AS field_{index}"
        for index in range(len(index_exprs))
    ]
    string_exprs = {
        column: f"nullif(field_{index}, '')"
        for index, column in enumerate(header_names)
    }
    numeric_aliases = {column: f"number_{column}" for column in _NUMERIC_FORMATS}
    cast_exprs = [
        f"if({string_exprs[column]} RLIKE r'{pattern}', try_cast({string_exprs[column]} AS {dtype}), NULL) AS {numeric_aliases[column]}"
        for column, (pattern, dtype) in _NUMERIC_FORMATS.items()
    ]
    typed_df = split_df.selectExpr("*", *field_exprs).selectExpr("*", *cast_exprs)
    cast_checks = [
        f"({string_exprs[column]} IS NULL OR {alias} IS NOT NULL)"
        for column, alias in numeric_aliases.items()
    ]
    valid_condition = " AND ".join(
        [
            "fields IS NOT NULL",
            f"size(fields) = layout[{len(index_exprs)}]",
            *cast_checks,
        ]
    )
    validated_df = typed_df.selectExpr(
        "*", f"explode(array({valid_condition})) AS good"
    )
    return with_parse_outcome(
        validated_df, ["file_name"], string_exprs | numeric_aliases, "good"
    )


def _fields(line: str) -> str:
    """Build SQL that splits a line into unquoted fields, or returns null if the quoting is malformed.

    A higher-order function over the fields would prevent whole-stage codegen. Instead they are joined with a newline,
    which cannot occur within a line, and unescaped together.
    """
    escaped_fields = f"regexp_extract_all({line} || ',', r'{_FIELD_CONTENT}', 1)"
    fields = rf"""split(replace(array_join({escaped_fields}, '\n'), '""', '"'), '\n')"""
    well_formed = rf"{line} RLIKE r'\A{TEXT_FIELD}(?:,{TEXT_FIELD})*+\z'"
    return f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',') WHEN {well_formed} THEN {fields} END"""


def _parse_header(header: str) -> str:
    missing_columns = f"array_except(array{REQUIRED_HEADER_NAMES}, {_fields(header)})"
    return f"if(contains({header}, '{REQUIRED_HEADER_NAMES[0]}') AND size({missing_columns}) = 0, {_fields(header)}, NULL)"


def _get_extra_columns(layouts_df: DataFrame) -> dict[str, str]:
    header_names_df = layouts_df.distinct().selectExpr("explode(layout)").distinct()
    extra_columns = {}
    used_names = {"", "invoice_ts", "date_check", *RECORD_COLUMNS, *LINE_COLUMNS}
    for header_name in sorted(
        {row[0] for row in header_names_df.collect()} - set(HEADER_NAMES.values())
    ):
        column_name = header_name
        while column_name.lower() in used_names:
            column_name += "_"
        used_names.add(column_name.lower())
        extra_columns[column_name] = header_name
    return extra_columns
