"""Read lines from ISO-8859-1 files with a header, supplied as binary content or as a folder.

Lines end in LF or CRLF, and empty lines are skipped. ``layout`` builds a SQL expression that maps a header to the
metadata the parser needs, or to null to reject the file. Output rows contain ``outcome``, ``layout`` and ``line``.
Accepted files produce one row per data line with the outcome 'loaded'; rejected files produce one row each.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from patronscope.operators.groups import aggregate, with_group_values
from patronscope.runtime import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
    create_small_df,
)
from patronscope.sources.files import list_files, require_path

ENCODING = "ISO-8859-1"

# Files up to this size are read whole in a single pass; larger ones are split across tasks. The output is identical.
WHOLE_FILE_BYTES = 8 << 20
BYTES_PER_TASK = 64 << 20

HeaderParser = Callable[[str], str]

LINE_COLUMNS = ("file_name", "origin", "outcome", "layout", "line")
_OUTCOME = "if(layout IS NOT NULL, 'loaded', if(header IS NULL, 'empty', 'bad_header')) AS outcome"
_BYTE_ORDER_MARK = codecs.BOM_UTF8.decode(ENCODING)

# Paths that Spark's readers ignore, and paths that its text reader would decompress.
_HIDDEN_PATH_PATTERN = r"(\A|/)(\.|_[^=/]*(/|\z))|\._COPYING_\z"
_CODECS = ("gz", "gzip", "bz2", "deflate", "lz4", "snappy", "zst", "zstd")
_COMPRESSED_PATH_PATTERN = rf"(?i)\.({'|'.join(_CODECS)})\z"


@dataclass(frozen=True)
class TextFiles:
    """A file scan that exposes ``layouts`` (one row per accepted file with records) before lines are read.

    ``lines`` takes a SQL expression over ``layout``, evaluates it once per file and uses it as each line's ``layout``.
    """

    layouts: DataFrame
    lines: Callable[[str], DataFrame]


def parse_file_contents(
    files_df: DataFrame, layout: HeaderParser, keep_blank_files: bool = False
) -> DataFrame:
    """Split each row's binary ``content`` into lines without a shuffle. Mark rejected files 'empty' or 'bad_header'.

    With ``keep_blank_files``, an accepted header-only file produces one row with a null ``line``.
    """
    return _explode_lines(_split_contents(files_df, layout), "layout", keep_blank_files)


def read_folder_lines(
    spark: SparkSession,
    path: str,
    layout: HeaderParser,
    aliases: DataFrame | None = None,
) -> DataFrame:
    """Read lines from a file or recursively from a folder, adding ``file_name`` and the file URI as ``origin``.

    Files that cannot be read as plain text are reported as 'hidden' or 'compressed'. ``aliases`` overrides
    ``file_name`` and ``origin``. It is joined on ``name`` at the file level to avoid shuffling lines.
    """
    return scan_text_files(spark, path, layout, aliases).lines("layout")


def scan_text_files(
    spark: SparkSession,
    path: str,
    layout: HeaderParser,
    aliases: DataFrame | None = None,
) -> TextFiles:
    """Two-step variant of :func:`read_folder_lines` for parsers that need all layouts up front."""
    listing = list_files(spark, require_path(spark, path))
    aliases = None if aliases is None else broadcast_if_small(aliases)

    def apply_aliases(files_df: DataFrame) -> DataFrame:
        if aliases is None:
            return files_df
        return (
            files_df.drop("origin")
            .withColumnRenamed("file_name", "name")
            .join(aliases, "name")
            .drop("name")
        )

    skip_reason = f"""CASE WHEN relative RLIKE r'{_HIDDEN_PATH_PATTERN}' THEN 'hidden' WHEN size = 0 THEN 'empty'
                      WHEN relative RLIKE r'{_COMPRESSED_PATH_PATTERN}' THEN 'compressed' END"""
    listing_df = create_small_df(
        spark, listing, "origin string, relative string, size bigint"
    ).filter("relative != '_SUCCESS'")
    outcomes_df = listing_df.selectExpr(
        "substring_index(relative, '/', -1) AS file_name",
        "origin",
        f"{skip_reason} AS outcome",
    )

    # Spark evaluates the file name filter for every line, so apply it only if a compressed file may be present.
    any_compressed = any(
        relative_path.lower().endswith(_CODECS) for _, relative_path, _ in listing
    )
    is_uncompressed = (
        f"NOT _metadata.file_name RLIKE r'{_COMPRESSED_PATH_PATTERN}'"
        if any_compressed
        else "true"
    )
    is_large = f"_metadata.file_size > {WHOLE_FILE_BYTES}"
    small_files_df = spark.read.load(
        path, "binaryFile", recursiveFileLookup=True
    ).filter(f"{is_uncompressed} AND NOT {is_large}")
    # Coalesce, since Spark would otherwise create a task, and thus an output file, for every few small files.
    num_partitions = (
        spark.sparkContext.defaultParallelism
        + sum(size for *_, size in listing) // BYTES_PER_TASK
    )
    metadata_exprs = _file_metadata_exprs("_metadata.file_name", "_metadata.file_path")
    split = _split_contents(
        apply_aliases(
            small_files_df.selectExpr(*metadata_exprs, "content").coalesce(
                num_partitions
            )
        ),
        layout,
    )
    layouts = split.filter("layout IS NOT NULL AND size(lines) > 1").select("layout")
    scans = [
        TextFiles(
            layouts,
            lambda layout_expr: _explode_lines(split, layout_expr).select(
                *LINE_COLUMNS
            ),
        )
    ]
    if any(size > WHOLE_FILE_BYTES for *_, size in listing):
        text = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).filter(
            f"{is_uncompressed} AND {is_large}"
        )
        scans.append(_scan_large_files(text, layout, apply_aliases))

    def read_lines(layout_expr: str) -> DataFrame:
        lines = reduce(DataFrame.union, [scan.lines(layout_expr) for scan in scans])
        return lines.unionByName(
            apply_aliases(outcomes_df.filter("outcome IS NOT NULL")),
            allowMissingColumns=True,
        )

    return TextFiles(
        reduce(DataFrame.union, [scan.layouts for scan in scans]), read_lines
    )


def _split_contents(files_df: DataFrame, layout: HeaderParser) -> DataFrame:
    """Replace each file's ``content`` with a ``lines`` array, its ``header`` and its ``layout``."""
    lines_expr = rf"array_remove(split(replace(decode(content, '{ENCODING}'), '\r\n', '\n'), '\n'), '')"
    # explode(array(...)) stops the optimizer from inlining and re-evaluating these expressions at each use.
    return (
        files_df.selectExpr(
            *files_df.drop("content").columns, f"explode(array({lines_expr})) AS lines"
        )
        .selectExpr("*", "get(lines, 0) AS header")
        .selectExpr("*", f"explode(array({layout('header')})) AS layout")
    )


def _explode_lines(
    split: DataFrame, layout_expr: str, keep_blank_files: bool = False
) -> DataFrame:
    passthrough_columns = split.drop("lines", "header", "layout").columns
    lines_expr = "if(layout IS NULL, array(header), slice(lines, 2, size(lines)))"
    generator = "explode_outer" if keep_blank_files else "explode"
    files_df = split.selectExpr("*", f"explode(array({layout_expr})) AS carried")
    return files_df.selectExpr(
        *passthrough_columns,
        _OUTCOME,
        "carried AS layout",
        f"{generator}({lines_expr}) AS line",
    )


def _scan_large_files(
    text: DataFrame,
    layout: HeaderParser,
    apply_aliases: Callable[[DataFrame], DataFrame],
) -> TextFiles:
    """Scan large files in two passes, since a task cannot identify a file's first or last line. The first pass finds
    these boundary lines; the second filters out all lines equal to them and restores the correct number of copies.
    """
    lines = text.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_size AS file_size",
        "_metadata.file_block_start AS block_start",
        "octet_length(value) + 1 AS bytes",
        f"decode(cast(value AS binary), '{ENCODING}') AS raw",
    ).selectExpr(
        "*", r"if(endswith(raw, '\r'), substr(raw, 1, length(raw) - 1), raw) AS line"
    )
    files_df, metrics = materialize_with_metrics(
        apply_aliases(_find_file_boundaries(lines, layout)), strays="count(stray)"
    )
    return TextFiles(
        files_df.filter(
            "outcome = 'loaded' AND (filled > 1 OR stray IS NOT NULL)"
        ).select("layout"),
        lambda layout_expr: _extract_large_file_lines(
            lines, files_df.withColumn("layout", expr(layout_expr)), metrics["strays"]
        ),
    )


def _extract_large_file_lines(
    lines: DataFrame, files_df: DataFrame, strays: int
) -> DataFrame:
    accepted_df = files_df.filter("outcome = 'loaded'")
    records_df = with_group_values(
        lines.select("path", "raw", "line"), accepted_df, ["path"]
    )
    records_df = records_df.filter("line NOT IN ('', heading)")
    repeated_headers = r"array_repeat(heading, int(headings - 1 - int(stray <=> concat(heading, '\r'))))"
    line_dfs = [
        records_df.filter("raw IS DISTINCT FROM stray"),
        accepted_df.selectExpr(
            "*",
            f"explode(array_compact(array_append({repeated_headers}, stray))) AS line",
        ),
        files_df.filter("outcome != 'loaded'").selectExpr("*", "header AS line"),
    ]
    if strays:
        last_line_counts_df = aggregate(
            records_df.filter("raw = stray"), ["path", *LINE_COLUMNS], copies="count(*)"
        )
        line_dfs.append(
            last_line_counts_df.filter("copies > 1").selectExpr(
                "*", "explode(sequence(2, copies))"
            )
        )
    return reduce(DataFrame.union, [df.select(*LINE_COLUMNS) for df in line_dfs])


def _find_file_boundaries(lines: DataFrame, layout: HeaderParser) -> DataFrame:
    """Return each file's ``header``, that line as read by tasks (``heading``), its occurrence count (``headings``),
    the non-empty line count (``filled``) and the final record if it ends in a CR without an LF (``stray``).
    """
    inferred_df = materialize(_infer_boundaries_from_counts(lines, layout))
    boundaries_df = inferred_df.filter("settled").drop("settled")
    if unresolved_paths := [
        row.path for row in inferred_df.filter("NOT settled").select("path").collect()
    ]:
        boundaries_df = boundaries_df.unionByName(
            _sorted_ends(lines.filter(lines.path.isin(unresolved_paths)), layout)
        )
    metadata_exprs = _file_metadata_exprs("substring_index(path, '/', -1)", "path")
    return boundaries_df.selectExpr(
        "*", *metadata_exprs, f"{layout('header')} AS layout"
    ).selectExpr("*", _OUTCOME)


def _infer_boundaries_from_counts(lines: DataFrame, layout: HeaderParser) -> DataFrame:
    """Infer file boundaries from counts and positions only, which Spark can aggregate without sorting the lines.

    ``settled`` is true for files that start with an accepted header and have no byte order mark or trailing bare CR.
    """
    block_stats_df = aggregate(
        lines.selectExpr("*", "monotonically_increasing_id() AS row_id"),
        [
            "path",
            "file_size",
            "block_start",
            f"if({layout('line')} IS NULL, NULL, line) AS heading",
        ],
        filled="count_if(line != '')",
        bytes="sum(bytes)",
        first="min(if(line != '', row_id, NULL))",
        last="max(row_id)",
        last_cr=r"max(if(endswith(raw, '\r'), row_id, NULL))",
    )
    header_stats_df = aggregate(
        block_stats_df,
        ["path", "file_size", "heading"],
        filled="sum(filled)",
        bytes="sum(bytes)",
        first="min(struct(block_start, first)) FILTER (WHERE first IS NOT NULL)",
        last="max(struct(block_start, last, last <=> last_cr AS has_cr))",
    )
    file_stats_df = aggregate(
        header_stats_df,
        ["path", "file_size"],
        heading="min_by(heading, first)",
        headings="min_by(filled, first)",
        filled="sum(filled)",
        bytes="sum(bytes)",
        ends_in_cr="max(last).has_cr",
    )
    is_resolved = "heading IS NOT NULL AND (bytes = file_size OR bytes > file_size AND NOT ends_in_cr) AS settled"
    boundary_exprs = [
        "heading AS header",
        "heading",
        "headings",
        "filled",
        "string(NULL) AS stray",
    ]
    return file_stats_df.selectExpr("path", *boundary_exprs, is_resolved)


def _sorted_ends(lines: DataFrame, layout: HeaderParser) -> DataFrame:
    """Find boundaries for arbitrary files. Aggregating the first and last lines' text forces a sort in each task."""
    file_key = ["path", "file_size"]
    header_stats_df = aggregate(
        lines.selectExpr(
            "*", "struct(block_start, monotonically_increasing_id()) AS place"
        ),
        [*file_key, f"if({layout('line')} IS NULL, NULL, line)"],
        copies="count(*)",
        filled="count_if(line != '')",
        bytes="sum(bytes)",
        first="min(struct(place, raw, line)) FILTER (WHERE line != '')",
        last="max(struct(place, raw))",
    )
    sum_exprs = {name: f"sum({name})" for name in ("filled", "bytes")}
    file_stats_df = aggregate(
        header_stats_df,
        file_key,
        headings="min_by(copies, first)",
        first="min(first)",
        last="max(last)",
        **sum_exprs,
    )
    # The text reader silently strips a UTF-8 byte order mark, so detect it by comparing bytes read to the file size.
    stripped_bom = f"if(bytes < file_size, '{_BYTE_ORDER_MARK}', '')"
    unterminated_line = rf"if(bytes + length({stripped_bom}) > file_size AND endswith(last.raw, '\r'), last.raw, NULL)"
    has_records = "first.place < last.place"
    return file_stats_df.selectExpr(
        "path",
        f"nullif({stripped_bom} || coalesce(if({has_records}, NULL, {unterminated_line}), first.line, ''), '') AS header",
        "first.line AS heading",
        "headings",
        "filled",
        f"if({has_records}, {unterminated_line}, NULL) AS stray",
    )


def _file_metadata_exprs(name_expr: str, uri_expr: str) -> list[str]:
    """Build SQL to decode Spark's percent-encoded file name and URI into ``file_name`` and ``origin``."""
    encoded_exprs = {"file_name": name_expr, "origin": uri_expr}
    return [
        f"url_decode(replace({sql}, '+', '%2B')) AS {column}"
        for column, sql in encoded_exprs.items()
    ]
