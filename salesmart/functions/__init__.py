"""Column rules for raw invoice cells. Every function returns a built-in Spark ``Column``."""

from salesmart.functions.dates import (
    calendar_columns,
    date_key,
    normalize_date,
    with_date,
    week_of_year,
)
from salesmart.functions.labels import currency_label, month_label
from salesmart.functions.numbers import coerce_quantity, impute_total, parse_money
from salesmart.functions.text import (
    canonical_status,
    derive_customer_id,
    normalize_customer_id,
    normalize_customer_name,
    normalize_text,
    null_token,
    strip,
)

__all__ = [
    "calendar_columns", "date_key", "normalize_date", "with_date", "week_of_year", "currency_label", "month_label",
    "coerce_quantity", "impute_total", "parse_money", "canonical_status", "derive_customer_id",
    "normalize_customer_id", "normalize_customer_name", "normalize_text", "null_token", "strip",
]
