"""Exact monetary arithmetic and rounding rules for reports."""

from __future__ import annotations

# Money is stored as the exact decimal ``amount``. Values that would overflow it go in the double column ``excess``.
MONEY_FIELDS = "amount decimal(38, 4), excess double"
MONEY_SUMS = {"amount": "sum(amount)", "excess": "sum(excess)"}
TOTAL_AMOUNT = "(coalesce(double(amount), 0D) + coalesce(excess, 0D))"

# Maximum number of integer digits for a value to be stored exactly.
EXACT_DIGITS = 18

# Added to the baseline of a relative change, so that a zero baseline gives a large value instead of a division error.
BASELINE_EPSILON = "0.000000001"


def is_finite(expr: str) -> str:
    """Return false for NaN and infinities, and null for null. Uses a range to allow Parquet predicate pushdown."""
    return f"({expr} > double('-inf') AND {expr} < double('inf'))"


def nan_to_null(expr: str) -> str:
    """Replace NaN with null. Spark orders NaN above every number, so it would wrongly pass some comparisons."""
    return f"nanvl({expr}, NULL)"


def to_money(expr: str, digits: int = EXACT_DIGITS) -> str:
    """Cast a double to a decimal rounded half-up to 4 places, so sums are order-independent. Null on overflow."""
    return (
        f"if(abs({expr}) < 1e{digits}, cast({expr} AS decimal({digits + 4}, 4)), NULL)"
    )


def money_overflow(expr: str) -> str:
    """Return the value if it is finite but too large for :func:`to_money`, otherwise null."""
    return f"if(abs({expr}) >= 1e{EXACT_DIGITS} AND {is_finite(expr)}, {expr}, NULL)"


def rounded_money_mean(expr: str) -> str:
    """Aggregate money with :func:`rounded_mean`. Uses ``avg`` if any value overflows, as cent precision is lost."""
    return f"if(count({money_overflow(expr)}) = 0, {rounded_mean(to_money(expr))}, avg({expr}))"


def to_integer_string(expr: str) -> str:
    """Truncate a finite double toward zero and format it without a decimal point or exponent."""
    return f"if(abs({expr}) < 9e18, cast(cast({expr} AS bigint) AS string), format_string('%.0f', {expr}))"


def rounded_ratio(numerator: str, denominator: str, digits: int) -> str:
    """Divide integers or decimals exactly, round half-even and return a double. The denominator must be positive.

    Decimal division would round half-up first and could turn a near tie into a tie. Instead, 0.25, 0.5 or 0.75 is
    added to the integer quotient, depending on the remainder, before ``rint`` rounds it.
    """
    scaled = f"(({numerator}) * {10**digits})"
    remainder = f"pmod({scaled}, {denominator})"
    quotient = f"cast(({scaled} - {remainder}) / ({denominator}) AS double)"
    return f"(rint({quotient} + 0.5D + 0.25D * sign(2 * {remainder} - ({denominator}))) / {10**digits} + 0D)"


def rounded_mean(expr: str, digits: int = 2) -> str:
    """Aggregate integers or decimals to their exact mean, rounded half-even. Null if there are no values."""
    return rounded_ratio(f"sum({expr})", f"greatest(count({expr}), 1)", digits)


def relative_change(old: str, new: str) -> str:
    """Return the change from ``old`` to ``new`` as a fraction of the absolute value of ``old``."""
    return f"(({new}) - ({old})) / (abs({old}) + {BASELINE_EPSILON}D)"


def rounded_relative_change(old: str, new: str) -> str:
    """Return the exact relative change between two values with 2 decimal places, rounded half-even to 4 places."""
    old_decimal, new_decimal = (
        f"cast({value} AS decimal(22, 2))" for value in (old, new)
    )
    exact_change = rounded_ratio(
        f"{new_decimal} - {old_decimal}", f"abs({old_decimal}) + {BASELINE_EPSILON}", 4
    )
    return f"if(greatest(abs({old}), abs({new})) < 1e{EXACT_DIGITS}, {exact_change}, bround({relative_change(old, new)}, 4))"
