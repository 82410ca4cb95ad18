"""Strict parsing of the shop's CSV exports, from a folder or from a deliveries table.

An export is ISO-8859-1 text with a fixed header and one record per line. Both readers return the same layout:
the eight transaction columns and an ``outcome``, which is 'loaded' for a valid record. All other outcomes are
quarantined: 'bad_record' with the raw ``line``, and one row for each rejected file. Their ``origin`` identifies
the source file.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from patronscope.functions.literals import string_literal
from patronscope.operators.groups import aggregate
from patronscope.runtime import broadcast_if_small
from patronscope.sources.files import write_files
from patronscope.sources.tables import SCHEMAS
from patronscope.sources.text_lines import parse_file_contents, read_folder_lines

HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)
RECORD_SCHEMA = SCHEMAS["transactions_raw"]
RECORD_COLUMNS = tuple(field.split()[0] for field in RECORD_SCHEMA.split(", "))

_NUMERIC_COLUMNS = ("quantity", "unit_price", "customer_id")

# Spark's CSV parser drops NUL characters, so replace them with a character outside ISO-8859-1 during parsing.
_NUL_PLACEHOLDER = "\N{SYMBOL FOR NULL}"

# Spark's CSV parser accepts malformed quoting and reads "1e3" or "NaN" as numbers, so validate with a regex first.
TEXT_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_INTEGER = r'(?:"(?:-?\d++)?"|(?:-?\d++)?)'
_DECIMAL = r'(?:"(?:-?\d++(?:\.\d++)?)?"|(?:-?\d++(?:\.\d++)?)?)'
_FIELD_PATTERNS = (
    TEXT_FIELD,
    TEXT_FIELD,
    TEXT_FIELD,
    _INTEGER,
    TEXT_FIELD,
    _DECIMAL,
    _DECIMAL,
    TEXT_FIELD,
)
_RECORD_PATTERN = rf"\A{','.join(_FIELD_PATTERNS)}\z"


def get_valid_records(parsed_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return the valid records with ``passthrough_columns`` and the eight transaction columns."""
    return parsed_df.filter("outcome = 'loaded'").selectExpr(
        *passthrough_columns, *RECORD_COLUMNS
    )


def get_quarantined_records(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed records and rejected files."""
    return parsed_df.filter("outcome <> 'loaded'").drop(*RECORD_COLUMNS)


def read_csv_folder(
    spark: SparkSession, path: str, aliases_df: DataFrame | None = None
) -> DataFrame:
    """Parse a CSV file or a folder of CSV files; see :func:`patronscope.sources.text_lines.read_folder_lines`."""
    return _parse_lines(
        read_folder_lines(spark, path, _is_header, aliases_df), "file_name"
    )


def parse_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Parse each row of a deliveries table without a shuffle. Also supports streaming DataFrames."""
    return _parse_lines(
        parse_file_contents(deliveries_df, _is_header), "file_id", "file_name"
    )


def with_origin(deliveries_df: DataFrame, table_path: str) -> DataFrame:
    """Add an ``origin`` column in the format ``<table_path>#<file_id>``."""
    return deliveries_df.selectExpr(
        "*", f"concat({string_literal(table_path)}, '#', file_id) AS origin"
    )


def get_latest_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Return the latest delivery for each file name. Only ids and names are shuffled to find it."""
    return deliveries_df.join(_get_latest_ids(deliveries_df), "file_id", "left_semi")


def audit_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Return one row per delivery with its ``status``, size, and valid and malformed record counts."""
    flagged_df = deliveries_df.join(
        _get_latest_ids(deliveries_df), "file_id", "left"
    ).selectExpr(
        "file_id",
        "file_name",
        "latest",
        "bigint(length(content)) AS bytes",
        "if(latest, content, X'') AS content",
    )
    lines_df = parse_file_contents(flagged_df, _is_header, keep_blank_files=True)
    group_keys = ["file_id", "file_name", "status", "bytes"]
    return aggregate(
        _parse_lines(
            lines_df.selectExpr("*", "if(latest, outcome, 'superseded') AS status"),
            *group_keys,
        ),
        group_keys,
        good_records="count_if(outcome = 'loaded')",
        bad_records="count_if(outcome = 'bad_record' AND line IS NOT NULL)",
    )


def land_deliveries(deliveries_df: DataFrame, folder: str) -> DataFrame:
    """Write the latest delivery for each file name to an empty folder, and return the aliases for reading it.

    Files are named by delivery id because a sender-supplied name may not be a safe path.
    """
    latest_df = get_latest_deliveries(deliveries_df).selectExpr(
        "*", "concat(file_id, '.csv') AS name"
    )
    write_files(latest_df, folder)
    return latest_df.select("name", "file_name", "origin")


def with_parse_outcome(
    lines_df: DataFrame,
    passthrough_columns: Sequence[str],
    field_exprs: Mapping[str, str],
    valid_condition: str,
) -> DataFrame:
    """Project to the readers' common schema. Only invalid rows keep their raw ``line`` and, if present, ``origin``."""
    quarantine_exprs = [
        f"if({valid_condition}, NULL, {name}) AS {name}"
        for name in ("line", "origin")
        if name in lines_df.columns
    ]
    return lines_df.selectExpr(
        *passthrough_columns,
        *[
            f"if({valid_condition}, {sql}, NULL) AS `{name.replace('`', '``')}`"
            for name, sql in field_exprs.items()
        ],
        *quarantine_exprs,
        f"if({valid_condition} OR outcome <> 'loaded', outcome, 'bad_record') AS outcome",
    )


def _is_header(line: str) -> str:
    return f"if({line} = '{HEADER}', true, NULL)"


def _get_latest_ids(deliveries_df: DataFrame) -> DataFrame:
    latest_df = aggregate(deliveries_df, ["file_name"], file_id="max(file_id)")
    return broadcast_if_small(latest_df.selectExpr("file_id", "true AS latest"))


def _parse_lines(lines_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse the lines of loaded files into typed fields, setting ``outcome`` to 'bad_record' on failure."""
    options = r"""map('escape', '"', 'lineSep', '\n', 'columnNameOfCorruptRecord', 'unreadable')"""
    parse_expr = f"from_csv(replace(line, chr(0), '{_NUL_PLACEHOLDER}'), '{RECORD_SCHEMA}, unreadable string', {options})"
    record_expr = f"if(outcome = 'loaded' AND line RLIKE r'{_RECORD_PATTERN}', {parse_expr}, NULL)"
    # Wrapping in explode() prevents the optimizer from repeating the parse for each field and filter.
    parsed_df = lines_df.selectExpr("*", f"explode(array({record_expr})) AS r")
    field_exprs = {column: _field(column) for column in RECORD_COLUMNS}
    return with_parse_outcome(
        parsed_df,
        passthrough_columns,
        field_exprs,
        "r IS NOT NULL AND r.unreadable IS NULL",
    )


def _field(column: str) -> str:
    return (
        f"r.{column}"
        if column in _NUMERIC_COLUMNS
        else f"replace(r.{column}, '{_NUL_PLACEHOLDER}', chr(0))"
    )
