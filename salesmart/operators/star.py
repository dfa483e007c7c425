"""Star-schema building: customer, product and date dimensions, keys and the sales fact.

Everything that needs "first in invoice order" works from one global position per clean row
(see ``number_rows``), so first-seen winners are plain ``min`` aggregates with partial
aggregation: a customer on a third of all lines is merged inside each task before any shuffle.
"""

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from salesmart.functions.dates import CALENDAR_COLUMNS, calendar_columns, date_key
from salesmart.functions.text import UNKNOWN
from salesmart.operators.cleaning import clean_in_invoice_order, invoice_order
from salesmart.operators.ordering import number_laid_out, number_rows
from salesmart.session import stage

FACT_COLUMNS = ("sale_id", "invoice_id", "customer_id", "product_id", "date_id", "qty", "total", "status")


# A product on more than one in HEAVY clean rows is heavy, so there are fewer than HEAVY such products.
HEAVY = 1000


def product_text(c: str | Column = "item_description") -> Column:
    """The product a clean row names: its description, or 'unknown' when it has none."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(UNKNOWN))


def with_invoice_position(clean: DataFrame, name: str = "position") -> DataFrame:
    """Clean rows with their 1-based place in invoice order (id by code points, null ids last, then source).

    The clean rows are written once first, so the range sampling and the ordered write both read
    files instead of evaluating the cleaning rules twice.
    """
    return number_rows(stage(clean, "clean"), invoice_order(), name=name)


def positioned_sales(export: DataFrame, swap_year_first: bool = False, collapse_null_keys: bool = False) -> DataFrame:
    """The clean rows of an export with their place in invoice order, moved by a single shuffle and written once."""
    return number_laid_out(clean_in_invoice_order(export, swap_year_first, collapse_null_keys))


def dim_customer(positioned: DataFrame) -> DataFrame:
    """One row per customer id, named by that customer's first row in invoice order."""
    first = F.min(F.struct(F.col("position"), F.col("customer_name")))
    return (positioned.groupBy("customer_id").agg(first.alias("_first"))
            .select("customer_id", F.col("_first.customer_name").alias("customer_name")))


def first_seen_products(positioned: DataFrame) -> DataFrame:
    """One row per product text with the invoice position of its first row."""
    return (positioned.groupBy(product_text().alias("item_description"))
            .agg(F.min("position").alias("first_position")))


def dim_product(positioned: DataFrame, start: int | Column = 1) -> DataFrame:
    """Products numbered ``start``, ``start``+1, ... in the order each description first appears."""
    firsts = first_seen_products(positioned)
    return (number_rows(firsts, [F.col("first_position")], name="product_id", start=start)
            .select("product_id", "item_description"))


def dim_date(clean: DataFrame, date_column: str = "issue_date") -> DataFrame:
    """One row per distinct non-null invoice date, with all calendar attributes.

    Undated rows form one group that is dropped after grouping (a condition on an aggregate), so
    the date rule is never copied into a filter below the cleaning step.
    """
    days = (clean.groupBy(F.col(date_column).alias("date")).agg(F.count(F.col(date_column)).alias("_dated"))
            .where(F.col("_dated") > 0))
    return days.select(*[v.alias(k) for k, v in calendar_columns(F.col("date")).items()])


def monthly_totals(clean: DataFrame, date_column: str = "issue_date") -> DataFrame:
    """(year, month, total) of the dated clean rows, oldest month first; undated rows left out."""
    d = F.col(date_column)
    return (clean.groupBy(F.year(d).alias("year"), F.month(d).alias("month"))
            .agg(F.sum("total").cast("decimal(28,2)").alias("total"), F.count(d).alias("_dated"))
            .where(F.col("_dated") > 0).drop("_dated")
            .orderBy("year", "month"))


def calendar_range(spark, start: str, end: str) -> DataFrame:
    """Every day from ``start`` to ``end`` inclusive with all calendar attributes; none if reversed."""
    days = spark.range(1).select(
        F.explode(F.when(F.to_date(F.lit(start)) <= F.to_date(F.lit(end)),
                         F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)), F.expr("INTERVAL 1 DAY"))))
        .alias("date"))
    return days.select(*[v.alias(k) for k, v in calendar_columns(F.col("date")).items()])


def calendar_attributes(stored: DataFrame) -> DataFrame:
    """Recompute every attribute of stored calendar rows from their dates; null date, null attributes."""
    derived = calendar_columns(F.col("date"))
    return stored.select(F.col("date_id"), *[derived[c].alias(c) for c in CALENDAR_COLUMNS if c != "date_id"])


@F.pandas_udf(StringType())
def without_case_and_accents(texts: pd.Series) -> pd.Series:
    """Canonical decomposition without combining marks, fully case-folded; blanks and other signs stay."""
    def plain(text: str) -> str:
        folded = unicodedata.normalize("NFD", unicodedata.normalize("NFD", text).casefold())
        return "".join(c for c in folded if not unicodedata.combining(c))

    return texts.map(plain, na_action="ignore")


def lookup_product_key(descriptions: DataFrame, stored_products: DataFrame, column: str = "item_description",
                       case_and_accent_insensitive: bool = False) -> DataFrame:
    """Attach ``product_id``: the smallest stored key whose description matches, null when none does.

    Stored descriptions are first reduced to one key each, so repeated descriptions can never
    multiply rows. The optional insensitive match compares case-folded texts without combining marks.
    """
    def match_key(c: str) -> Column:
        return without_case_and_accents(F.col(c)) if case_and_accent_insensitive else F.col(c)

    keys = (stored_products.where(F.col("item_description").isNotNull())
            .groupBy(match_key("item_description").alias("_match"))
            .agg(F.min("product_id").alias("product_id")))
    return descriptions.join(keys, match_key(column) == F.col("_match"), "left").drop("_match")


def new_products(positioned: DataFrame, stored_products: DataFrame) -> DataFrame:
    """Product texts of the clean rows that no stored product describes, numbered after the largest key."""
    firsts = first_seen_products(positioned)
    unseen = firsts.join(stored_products.select("item_description").where(F.col("item_description").isNotNull()),
                         "item_description", "left_anti")
    top = stored_products.agg(F.coalesce(F.max("product_id"), F.lit(0)).alias("m"))
    start = F.lit(1) + top.select("m").first()["m"]
    return (number_rows(unseen, [F.col("first_position")], name="product_id", start=start)
            .select("item_description", "product_id"))


def insert_if_absent(candidates: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """The candidate rows whose ``key`` is not stored; stored rows are never updated."""
    return candidates.join(stored.select(key).where(F.col(key).isNotNull()), key, "left_anti")


def with_product_key(rows: DataFrame, products: DataFrame) -> DataFrame:
    """Clean rows with the ``product_id`` of the product they name; null when ``products`` lacks it.

    Heavy products are matched by broadcast, which their bounded number allows, so rows of a staple
    product are never gathered in one task. Only the other rows are shuffled by description.
    """
    keyed = rows.withColumn("_product", product_text())
    keys = products.select(F.col("item_description").alias("_product"), "product_id")
    often = keyed.groupBy("_product").count().where(F.col("count") * HEAVY > rows.count())
    heavy = F.broadcast(stage(keys.join(often, "_product").drop("count"), "heavy_products"))
    rest = keyed.join(heavy, "_product", "left_anti").join(keys, "_product", "left")
    return keyed.join(heavy, "_product").unionByName(rest).drop("_product")


def fact_rows(positioned: DataFrame, products: DataFrame, first_sale_id: int | Column = 1) -> DataFrame:
    """One fact per clean row: keys resolved, ``sale_id`` = ``first_sale_id`` - 1 + invoice position."""
    start = F.lit(first_sale_id) if not isinstance(first_sale_id, Column) else first_sale_id
    return with_product_key(positioned, products).select(
        (start - 1 + F.col("position")).cast("bigint").alias("sale_id"),
        "invoice_id", "customer_id", F.col("product_id").cast("bigint").alias("product_id"),
        date_key("issue_date").alias("date_id"), *fact_measures())


def fact_measures() -> list[Column]:
    """The fact measures with their fallbacks: quantity 0, total 0, status 'pending'."""
    return [F.coalesce(F.col("qty"), F.lit(0)).alias("qty"),
            F.coalesce(F.col("total"), F.lit(0).cast("decimal(18,2)")).alias("total"),
            F.coalesce(F.col("status"), F.lit("pending")).alias("status")]


def fact_sales(clean: DataFrame) -> DataFrame:
    """The sales fact of a load into an empty warehouse, with its three dimensions' keys."""
    positioned = with_invoice_position(clean)
    return fact_rows(positioned, dim_product(positioned))
