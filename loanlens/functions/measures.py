"""SQL expressions for feature and score calculations. Arithmetic on a null operand always returns null."""

from __future__ import annotations

from collections.abc import Iterable

from loanlens.functions import sql

MISSING_CATEGORY = "__MISSING__"


def as_number(value: str) -> str:
    """Cast a number or boolean to double, replacing NaN with null so that aggregates skip it."""
    return f"nanvl(double({value}), NULL)"


def as_category(value: str) -> str:
    """Cast a value to string, replacing null with ``MISSING_CATEGORY``."""
    return f"coalesce(string({value}), {sql.text(MISSING_CATEGORY)})"


def safe_ratio(numerator: str, denominator: str) -> str:
    """Divide two values, returning null if the denominator is zero."""
    return f"try_divide({numerator}, {denominator})"


def difference(minuend: str, subtrahend: str) -> str:
    """Subtract two values as doubles to avoid integer overflow."""
    return f"(double({minuend}) - double({subtrahend}))"


def days_late(paid_on: str, due_on: str) -> str:
    """Return the number of days a payment was late, or 0 if it was early.

    Avoids ``greatest``, which skips nulls and would count an unpaid instalment as on time.
    """
    delay = difference(paid_on, due_on)
    return f"if({delay} < 0, 0D, {delay})"


def membership_flag(value: str, members: Iterable[str]) -> str:
    """Return 1 if the string exactly matches one of ``members``, otherwise 0 (including for null)."""
    return f"if({value} IN ({', '.join(map(sql.text, members))}), 1, 0)"


def round_half_away(value: str, decimals: int) -> str:
    """Round half away from zero using double arithmetic, since ``round`` allocates a BigDecimal per value."""
    scaled = f"({value} * 1e{decimals})"
    nearest = f"if(abs({scaled} - rint({scaled})) = 0.5D, {scaled} + signum({scaled}) / 2, rint({scaled}))"
    return f"if(abs({scaled}) < {2**53}D, {nearest} / 1e{decimals}, {value})"


def probability(margin: str) -> str:
    """Apply the sigmoid to a log-odds margin to get the probability of payment difficulty."""
    return f"(1 / (1 + exp(-({margin}))))"


def log_loss(margin: str, label: str) -> str:
    """Compute the log loss (natural log) of a margin for a 0/1 label, without overflowing on large margins."""
    return f"(greatest(if({label} = 1, -({margin}), {margin}), 0D) + log1p(exp(-abs({margin}))))"
