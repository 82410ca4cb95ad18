"""Convert Python values to SQL literals."""

from __future__ import annotations

from datetime import date


def double_literal(value: float | None) -> str:
    """Convert a float to a SQL double without loss of precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def string_literal(value: str) -> str:
    """Convert a string to a SQL literal, hex-encoded so that no character needs escaping."""
    return f"string(X'{value.encode().hex()}')"


def timestamp_literal(value: date) -> str:
    """Convert a ``datetime``, or a ``date`` at midnight, to a ``TIMESTAMP_NTZ`` literal."""
    return f"TIMESTAMP_NTZ '{value.isoformat()}'"
