"""Rule reports: what each cleaning rule makes of every distinct raw value of an export.

Each report first reduces the export to its distinct raw values (a partially aggregated
``distinct``), then applies the rule once per value. Teams use them to review how dirty inputs are
read before a load, and as a regression table when a rule changes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import normalize_date
from salesmart.functions.numbers import coerce_quantity, impute_total, parse_money
from salesmart.functions.text import (
    NULL_TOKENS,
    WHITE_SPACE,
    canonical_status,
    derive_customer_id,
    normalize_customer_id,
    normalize_customer_name,
    normalize_text,
    null_token,
)
from salesmart.operators.cleaning import BUSINESS_COLUMNS


def _distinct_values(raw: DataFrame, columns, name: str) -> DataFrame:
    parts = [raw.select(F.col(c).cast("string").alias(name)) for c in columns]
    return reduce(DataFrame.union, parts).distinct()


def null_tokens(raw: DataFrame, columns=BUSINESS_COLUMNS) -> DataFrame:
    """Every distinct raw value of the business columns, and the value after null-token mapping."""
    values = _distinct_values(raw, columns, "value_raw")
    return values.select("value_raw", null_token("value_raw").alias("value"))


def normalize_dates(raw: DataFrame, swap_year_first: bool = False) -> DataFrame:
    """Every distinct raw invoice date and the date it is read as (null when unreadable)."""
    values = raw.select(F.col("issue_date").alias("issue_date_raw")).distinct()
    return values.select("issue_date_raw",
                         normalize_date("issue_date_raw", swap_year_first=swap_year_first).alias("issue_date"))


def normalize_money(raw: DataFrame) -> DataFrame:
    """Every distinct raw money text of unit_price or total and its exact amount."""
    values = _distinct_values(raw, ("unit_price", "total"), "money_raw")
    return values.select("money_raw", parse_money("money_raw").alias("amount"))


def coerce_quantity_report(raw: DataFrame) -> DataFrame:
    """Every distinct raw quantity and the whole units it gives."""
    values = raw.select(F.col("qty").alias("qty_raw")).distinct()
    return values.select("qty_raw", coerce_quantity("qty_raw").alias("qty"))


def impute_total_report(raw: DataFrame) -> DataFrame:
    """Every distinct raw (qty, unit_price, total) triple and the line total cleaning keeps."""
    values = raw.select(F.col("qty").alias("qty_raw"), F.col("unit_price").alias("unit_price_raw"),
                        F.col("total").alias("total_raw")).distinct()
    total = impute_total(coerce_quantity("qty_raw"), parse_money("unit_price_raw"), parse_money("total_raw"))
    return values.select("qty_raw", "unit_price_raw", "total_raw", total.alias("total"))


def normalize_customer_name_report(raw: DataFrame) -> DataFrame:
    """Every distinct raw customer name and its normalised form."""
    values = raw.select(F.col("customer_name").alias("customer_name_raw")).distinct()
    return values.select("customer_name_raw", normalize_customer_name("customer_name_raw").alias("customer_name"))


def normalize_customer_id_report(raw: DataFrame) -> DataFrame:
    """Every distinct raw customer code and its normalised form (null when blank)."""
    values = raw.select(F.col("customer_id").alias("customer_id_raw")).distinct()
    return values.select("customer_id_raw", normalize_customer_id("customer_id_raw").alias("customer_id"))


def derive_customer_id_report(raw: DataFrame) -> DataFrame:
    """Every distinct raw (code, name) pair and the customer key it gets."""
    values = raw.select(F.col("customer_id").alias("customer_id_raw"),
                        F.col("customer_name").alias("customer_name_raw")).distinct()
    return values.select("customer_id_raw", "customer_name_raw",
                         derive_customer_id("customer_id_raw", "customer_name_raw").alias("customer_id"))


def normalize_text_report(raw: DataFrame, columns=("item_description", "status")) -> DataFrame:
    """Every distinct raw description and status with its stripped form (null when blank or 'nan')."""
    parts = [raw.select(F.lit(c).alias("column_name"), F.col(c).alias("value_raw")).distinct() for c in columns]
    values = reduce(DataFrame.union, parts)
    return values.select("column_name", "value_raw", normalize_text("value_raw").alias("value"))


def canonical_status_report(raw: DataFrame) -> DataFrame:
    """Every distinct raw status and the canonical status it maps to."""
    values = raw.select(F.col("status").alias("status_raw")).distinct()
    return values.select("status_raw", canonical_status("status_raw").alias("status"))


# Reference SQL (DuckDB) for the rule reports over the raw export table.
_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
_SPACE_SQL = " || ".join(f"chr({ord(c)})" for c in WHITE_SPACE)


def _mapped_sql(column: str) -> str:
    return f"CASE WHEN {column} IN ({_TOKENS_SQL}) THEN NULL ELSE {column} END"


def _stripped_sql(column: str) -> str:
    return f"trim({_mapped_sql(column)}, {_SPACE_SQL})"


NULL_TOKENS_SQL = "SELECT value_raw, " + _mapped_sql("value_raw") + " AS value FROM (" + " UNION ".join(
    f"SELECT {c} AS value_raw FROM invoice_export" for c in BUSINESS_COLUMNS) + ")"

CANONICAL_STATUS_SQL = f"""
SELECT status_raw, CASE
  WHEN lower({_stripped_sql('status_raw')}) IN ('paid', 'pagado', 'completado', 'completed') THEN 'paid'
  WHEN lower({_stripped_sql('status_raw')}) IN ('pending', 'processing') THEN 'pending'
  WHEN lower({_stripped_sql('status_raw')}) = 'refunded' THEN 'refunded'
  WHEN lower({_stripped_sql('status_raw')}) IN ('cancelled', 'canceled') THEN 'cancelled'
  ELSE 'pending' END AS status
FROM (SELECT DISTINCT status AS status_raw FROM invoice_export)
"""

NORMALIZE_CUSTOMER_ID_SQL = f"""
SELECT customer_id_raw, CASE WHEN upper({_stripped_sql('customer_id_raw')}) IN ('', 'NAN') THEN NULL
  ELSE upper({_stripped_sql('customer_id_raw')}) END AS customer_id
FROM (SELECT DISTINCT customer_id AS customer_id_raw FROM invoice_export)
"""

NORMALIZE_CUSTOMER_NAME_SQL = f"""
SELECT customer_name_raw, COALESCE(CASE WHEN lower({_stripped_sql('customer_name_raw')}) IN ('', 'nan') THEN NULL
  ELSE lower({_stripped_sql('customer_name_raw')}) END, 'unknown') AS customer_name
FROM (SELECT DISTINCT customer_name AS customer_name_raw FROM invoice_export)
"""

DERIVE_CUSTOMER_ID_SQL = f"""
SELECT customer_id_raw, customer_name_raw,
  COALESCE(CASE WHEN upper({_stripped_sql('customer_id_raw')}) IN ('', 'NAN') THEN NULL
                ELSE upper({_stripped_sql('customer_id_raw')}) END,
           'C-' || substr(sha1(COALESCE(CASE WHEN lower({_stripped_sql('customer_name_raw')}) IN ('', 'nan') THEN NULL
                ELSE lower({_stripped_sql('customer_name_raw')}) END, 'unknown')), 1, 16)) AS customer_id
FROM (SELECT DISTINCT customer_id AS customer_id_raw, customer_name AS customer_name_raw FROM invoice_export)
"""

NORMALIZE_TEXT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, value_raw, CASE WHEN {_stripped_sql('value_raw')} IN ('', 'nan') THEN NULL "
    f"ELSE {_stripped_sql('value_raw')} END AS value FROM (SELECT DISTINCT {c} AS value_raw FROM invoice_export)"
    for c in ("item_description", "status"))

COERCE_QUANTITY_SQL = f"""
SELECT qty_raw, CASE WHEN regexp_full_match(COALESCE({_stripped_sql('qty_raw')}, ''),
                                            '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
  THEN COALESCE(TRY_CAST(trunc(TRY_CAST({_stripped_sql('qty_raw')} AS DOUBLE)) AS INTEGER), 0) ELSE 0 END AS qty
FROM (SELECT DISTINCT qty AS qty_raw FROM invoice_export)
"""
