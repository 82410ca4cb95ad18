"""Wall-clock date and time expressions that are independent of the session time zone."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date

DEFAULT_DATE_FORMAT = "M/d/yyyy H:mm"
DATE_FORMATS = (DEFAULT_DATE_FORMAT,)
_ISO_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Regex for each supported format field. Year 0000 is rejected because the calendar has no year 0.
_FIELD_PATTERNS = {"yyyy": r"(?!0000)\d{4}"} | dict.fromkeys(
    ["MM", "dd", "HH", "mm", "ss"], r"\d{2}"
)
_FIELD_PATTERNS |= dict.fromkeys("MdH", r"\d{1,2}")
_FORMAT_TOKEN_PATTERN = "|".join([*_FIELD_PATTERNS, "[-/.:T ]"])


class DateFormatError(ValueError):
    """Raised when a date format has an unsupported token, repeats a field, or is missing the year, month or day."""


def parse_invoice_time(date_str: str, formats: Sequence[str] = DATE_FORMATS) -> str:
    """Parse an invoice date using the first format that matches exactly and yields a valid timestamp.

    A format consists of yyyy, M or MM, d or dd, optionally H or HH, mm and ss, and the separators ``-/.:T`` and space.
    The string is rearranged to ISO order and cast, because Spark's lenient pattern parser applies a time zone.
    """
    return f"coalesce({', '.join(_parse_with_format(date_str, date_format) for date_format in formats)})"


def extract_invoice_month(date_str: str) -> str:
    """Extract the month as yyyyMM from a date string in the default format. Much cheaper than a full parse."""
    return f"concat({_extract_year(date_str)}, lpad(substring_index({date_str}, '/', 1), 2, '0'))"


def elapsed_days(start: str, end: str) -> str:
    """Return the floor of the elapsed time in 24-hour days. This is not a calendar date difference."""
    microseconds = f"((({end}) - ({start})) DIV INTERVAL 1 MICROSECOND)"
    return f"floor({microseconds} / 86400e6)"


def week_start(timestamp: str) -> str:
    """Return the Monday of the timestamp's week."""
    return f"date_sub(cast({timestamp} AS date), weekday(cast({timestamp} AS date)))"


def month_start(timestamp: str) -> str:
    """Return the first day of the timestamp's month."""
    return f"trunc(cast({timestamp} AS date), 'month')"


def date_at(dates: Sequence[date], index: str) -> str:
    """Look up the date at ``index`` in a literal array of dates."""
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
    return f"array({date_literals})[{index}]"


def _parse_with_format(date_str: str, date_format: str) -> str:
    tokens = re.findall(_FORMAT_TOKEN_PATTERN, date_format)
    symbols = [token[0] for token in tokens if token in _FIELD_PATTERNS]
    if (
        "".join(tokens) != date_format
        or len(set(symbols)) < len(symbols)
        or set("yMd") - set(symbols)
    ):
        raise DateFormatError(f"Cannot read dates in the format {date_format!r}.")
    pattern = "".join(
        f"({_FIELD_PATTERNS[token]})" if token in _FIELD_PATTERNS else f"[{token}]"
        for token in tokens
    )
    fields = [
        f"${symbols.index(symbol) + 1}" if symbol in symbols else "00"
        for symbol in "yMdHms"
    ]
    reordered_expr = rf"regexp_replace({date_str}, r'\A{pattern}\z', '{'-'.join(fields[:3])} {':'.join(fields[3:])}')"
    iso_expr = {
        DEFAULT_DATE_FORMAT: _default_format_to_iso(date_str),
        _ISO_FORMAT: date_str,
    }.get(date_format, reordered_expr)
    return rf"if({date_str} RLIKE r'\A{pattern}\z', try_cast({iso_expr} AS timestamp_ntz), NULL)"


def _default_format_to_iso(date_str: str) -> str:
    """Convert a default-format date to ISO order using substrings, which is faster than a second regex."""
    month_day = f"replace(substring_index({date_str}, '/', 2), '/', '-')"
    return f"concat({_extract_year(date_str)}, '-', {month_day}, ' ', substring_index({date_str}, ' ', -1))"


def _extract_year(date_str: str) -> str:
    return f"left(substring_index({date_str}, '/', -1), 4)"
