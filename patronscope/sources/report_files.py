"""Write and parse JSON stability reports, one file per environment and period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from patronscope.sources.files import write_files

# Top-level report fields and their types, in document order. The cluster flags come last.
REPORT_FIELDS = {
    "run_period": "string",
    "overall_status": "string",
    "ari": "double",
    "ari_status": "string",
    "centroid_shift_mean": "double",
    "centroid_shift_max": "double",
    "centroid_shift_status": "string",
    "silhouette_previous": "double",
    "silhouette_current": "double",
    "silhouette_drop": "double",
    "silhouette_status": "string",
}
FLAGS_KEY = "cluster_profile_flags"

# Spark coerces any JSON value to text for a string field. To distinguish "7" from 7, every string (including keys)
# is prefixed with a marker before parsing. VARIANT would preserve the types but rejects duplicate keys.
_STRING_MARKER = "~"
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+")'

_MAX_NAME_LENGTH = 180

_STRICT = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"


def write_reports(reports: DataFrame, folder: str) -> None:
    """Write each report to ``environment=<name>/stability_report_<period>.json``, overwriting any existing file.

    Spaces in the period become underscores. Names that could collide or exceed file system length limits
    get a hash suffix.
    """
    # Flags are serialized as an object keyed by cluster, so null and duplicate keys must be dropped.
    flags_expr = """map_from_entries(transform(
        filter(flags, (f, index) -> array_position(flags.cluster, f.cluster) = index + 1),
        f -> struct(f.cluster, named_struct('max_drift', f.max_drift, 'status', f.status))))"""
    document_expr = f"struct({', '.join(REPORT_FIELDS)}, coalesce({flags_expr}, map()) AS {FLAGS_KEY})"
    environment_expr = _safe_file_name(
        "environment", "url_encode(environment)", "false"
    )
    period_expr = _safe_file_name(
        "run_period",
        "url_encode(replace(run_period, ' ', '_'))",
        "contains(run_period, '_')",
    )
    files_df = reports.selectExpr(
        f"concat('environment=', {environment_expr}, '/stability_report_', {period_expr}, '.json') AS name",
        f"cast(to_json({document_expr}, map('ignoreNullFields', 'false', 'pretty', 'true')) AS binary) AS content",
    )
    write_files(files_df, folder)


def parse_reports(files_df: DataFrame) -> DataFrame:
    """Replace the JSON ``body`` with ``readable``, the typed report fields and ``flags`` sorted by cluster.

    A body is readable if it contains exactly one complete JSON object. Values of the wrong type become null.
    For duplicate keys, the last value is used.
    """
    marked_json = f"""regexp_replace(body, r'{_JSON_STRING}', '"{_STRING_MARKER}$1')"""
    # Spark stops after the first JSON value. Wrap the body in an array with a trailing sentinel to force a full parse.
    wrapped_json = f"""concat('[', {marked_json}, ', {{"last": true}}]')"""
    schema = (
        f"array<struct<{_string_schema([*REPORT_FIELDS, FLAGS_KEY])}, last boolean>>"
    )
    is_complete = "size(items) = 2 AND get(items, 0) IS NOT NULL AND get(items, 1).last"
    return (
        files_df.selectExpr(
            "*",
            f"explode(array(from_json({wrapped_json}, '{schema}', {_STRICT}))) AS items",
        )
        .selectExpr("*", f"if({is_complete}, get(items, 0), NULL) AS report")
        .selectExpr(
            "*",
            f"{_parse_object(f'report.`{_STRING_MARKER}{FLAGS_KEY}`', 'map<string, string>')} AS section",
        )
        .selectExpr(
            *[column for column in files_df.columns if column != "body"],
            "report IS NOT NULL AS readable",
            *[
                f"{_extract_member('report', key, data_type)} AS {key}"
                for key, data_type in REPORT_FIELDS.items()
            ],
            f"if(report IS NULL, NULL, coalesce({_parse_flags('section')}, array())) AS flags",
        )
    )


def _safe_file_name(raw_expr: str, encoded_expr: str, is_ambiguous: str) -> str:
    """Build SQL for a safe file name. Encoding escapes tildes, so hashed and unhashed names cannot collide."""
    hashed_expr = f"concat(left({encoded_expr}, {_MAX_NAME_LENGTH}), '~', left(sha2({raw_expr}, 256), 16))"
    return f"if({is_ambiguous} OR length({encoded_expr}) > {_MAX_NAME_LENGTH}, {hashed_expr}, {encoded_expr})"


def _string_schema(keys: Sequence[str]) -> str:
    return ", ".join(f"`{_STRING_MARKER}{key}` string" for key in keys)


def _parse_object(json_expr: str, schema: str) -> str:
    return (
        f"from_json(if(startswith({json_expr}, '{{'), {json_expr}, NULL), '{schema}')"
    )


def _extract_member(struct_expr: str, key: str, data_type: str) -> str:
    """Build SQL to extract a field, or null on a type mismatch. Marked strings and other non-numbers never cast to double."""
    field_expr = f"{struct_expr}.`{_STRING_MARKER}{key}`"
    if data_type == "string":
        return f"if(startswith({field_expr}, '{_STRING_MARKER}'), substr({field_expr}, 2), NULL)"
    return f"try_cast({field_expr} AS {data_type})"


def _parse_flags(map_expr: str) -> str:
    keys_expr = f"map_keys({map_expr})"
    last_value_expr = f"element_at(map_values({map_expr}), -int(array_position(reverse({keys_expr}), key)))"
    flag_expr = _parse_object(last_value_expr, _string_schema(["max_drift", "status"]))
    return f"""transform(
        transform(array_sort(array_distinct({keys_expr})), key -> named_struct('key', key, 'flag', {flag_expr})),
        entry -> named_struct(
            'cluster', substr(entry.key, 2),
            'max_drift', {_extract_member("entry.flag", "max_drift", "double")},
            'status', {_extract_member("entry.flag", "status", "string")}))"""
