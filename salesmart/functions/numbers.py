"""Numeric rules: money texts, quantities and the imputed line total.

Amounts are exact decimals. Every parse is guarded by a pattern and a ``try_cast`` so dirty
values become null (or 0 for quantities) instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions.text import col_of, null_token, strip

MONEY_TYPE = "decimal(18,4)"
TOTAL_TYPE = "decimal(18,2)"

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INTEGER_NUMBER = r"^[+-]?[0-9]+\z"

# Texts removed from money values before reading the number, and the leftovers that mean null.
MONEY_NOISE = ("$", "USD", "usd", ",", " ")
MONEY_NULL_WORDS = ("", "NULL", "NONE", "NAN")


def is_decimal_text(c: Column) -> Column:
    return c.rlike(DECIMAL_NUMBER)


def money_text(c: str | Column) -> Column:
    """The money text with currency marks, thousands commas and spaces removed."""
    s = strip(null_token(c))
    for noise in MONEY_NOISE:
        s = F.replace(s, F.lit(noise), F.lit(""))
    return s


def parse_money(c: str | Column, dtype: str = MONEY_TYPE) -> Column:
    """An exact amount rounded half-up to the scale of ``dtype``; null when unreadable."""
    return read_money(money_text(c), dtype)


def read_money(text: str | Column, dtype: str = MONEY_TYPE) -> Column:
    """The amount that a text without currency marks states; null when unreadable."""
    s = col_of(text)
    readable = ~F.upper(s).isin(*MONEY_NULL_WORDS) & is_decimal_text(s)
    return F.when(readable, s.try_cast(dtype))


def coerce_quantity(c: str | Column) -> Column:
    """Whole units truncated toward zero; 0 when unreadable or outside the 32-bit range."""
    return read_quantity(strip(null_token(c)))


def read_quantity(text: str | Column) -> Column:
    """The whole units that a stripped text states, or 0."""
    s = col_of(text)
    # Without an exponent, truncation is the text before the decimal point ('-.5' and '.5' read as 0).
    whole = F.substring_index(s, ".", 1)
    value = (F.when(~is_decimal_text(s), F.lit(None).cast("int"))
             .when(s.contains("e") | s.contains("E"), s.try_cast("decimal(38,18)").try_cast("int"))
             .otherwise(whole.try_cast("int")))
    return F.coalesce(value, F.lit(0))


def impute_total(qty: str | Column, unit_price: str | Column, total: str | Column,
                 dtype: str = TOTAL_TYPE) -> Column:
    """The stated total unless it is null or zero, then qty x unit price (null price as 0).

    A product too large for ``dtype`` can't be a line's real total and counts as 0, so the result is never null.
    """
    q, p, t = col_of(qty), col_of(unit_price), col_of(total)
    product = q.cast("decimal(10,0)") * F.coalesce(p, F.lit(0).cast(MONEY_TYPE))
    chosen = F.when(t.isNull() | (t == 0), product).otherwise(t)
    return F.coalesce(F.round(chosen, 2).try_cast(dtype), F.lit(0).cast(dtype))
