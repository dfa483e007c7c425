"""Report labels for the dashboard: month labels and Argentine peso amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions.text import col_of

NO_BREAK_SPACE = "\u00a0"


def month_label(year: str | Column, month: str | Column) -> Column:
    """'YYYY-MM', for example '2024-03'."""
    return F.format_string("%04d-%02d", col_of(year), col_of(month))


def currency_label(amount: str | Column) -> Column:
    """Peso text such as '$ 1.234.567,50': sign, '$', a no-break space, '.' thousands, ',' decimals.

    The amount is rounded half-up to 2 decimals before formatting; a null amount gives null.
    """
    x = col_of(amount)
    digits = F.translate(F.format_number(F.round(F.abs(x), 2), 2), ",.", ".,")
    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(x.isNotNull(), F.concat(sign, F.lit("$" + NO_BREAK_SPACE), digits))
