"""Exact decimal arithmetic on monetary amounts.

Amounts are signed from the investor's perspective: contributions are negative and distributions positive. Sums use
decimals, so they do not depend on partitioning. Decimal quotients are rounded once, half away from zero.
"""

from __future__ import annotations


def paid_in(amount: str) -> str:
    """Return the absolute value of a negative amount, otherwise 0."""
    return f"greatest(-({amount}), 0)"


def distributed(amount: str) -> str:
    """Return the amount if it is positive, otherwise 0."""
    return f"greatest({amount}, 0)"


def as_total(amount: str) -> str:
    """Cast an amount to the decimal type used for reported totals, rounding to the cent."""
    return f"CAST({amount} AS DECIMAL(38,2))"


def total(amount: str, where: str | None = None) -> str:
    """Sum the amounts, optionally filtered by ``where``. The result is 0 if no rows match."""
    filter_clause = "" if where is None else f" FILTER (WHERE {where})"
    return as_total(f"coalesce(sum({amount}){filter_clause}, 0)")


def total_paid_in(amount: str, where: str = "true") -> str:
    """Sum the ``paid_in`` amounts. Wide decimals are costly to add, so other rows are filtered out, not added as 0."""
    return f"(-{total(amount, f'{amount} < 0 AND ({where})')})"


def total_distributed(amount: str, where: str = "true") -> str:
    """Sum the ``distributed`` amounts."""
    return total(amount, f"{amount} > 0 AND ({where})")


def exact_product(amount: str, rate: str) -> str:
    """Multiply an amount by an exchange rate without rounding.

    The result leaves one digit of precision unused; otherwise Spark would reduce the scale in a later subtraction.
    """
    return f"CAST(({amount}) * ({rate}) AS DECIMAL(37,8))"


def ratio(amount: str, base: str) -> str:
    """Divide ``amount`` by ``base`` to six decimal places; null if ``base`` is 0 or null."""
    return f"CAST(try_divide({as_total(amount)}, {as_total(base)}) AS DECIMAL(38,6))"


def divide_to_cents(dividend: str, divisor: str, dividend_scale: int = 4) -> str:
    """Divide and round to the cent; null if the divisor is 0 or null.

    Spark rounds wide decimal division to six places. Double rounding can be off by a cent,
    so the divisor is scaled to make the sixth decimal place represent cents.
    """
    scaled_quotient = f"try_divide(CAST({dividend} AS DECIMAL(38,{dividend_scale})), CAST(({divisor}) * 10000 AS DECIMAL(38,6)))"
    return as_total(f"{scaled_quotient} * 10000")


def exact_share(numerator: str, denominator: str) -> str:
    """Compute a share to ten decimal places, scaling like ``divide_to_cents`` to avoid double rounding."""
    return f"CAST(CAST({ratio(f'({numerator}) * 10000', denominator)} AS DECIMAL(18,6)) * 0.0001 AS DECIMAL(18,10))"


def fraction(numerator: str, denominator: str) -> str:
    """Divide as doubles without rounding; null if the denominator is 0 or null."""
    return f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"
