"""Customers that were entered without their code, linked to the coded customer of the same name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.text import UNKNOWN, WHITE_SPACE, name_hash_id
from salesmart.operators.star import without_case_and_accents

# Codes that tills enter when they have none.
PLACEHOLDER_CODES = ("-", "0")


def name_form(name: str | Column) -> Column:
    """A name without case, accents, outer white space and repeated blanks."""
    plain = without_case_and_accents(F.col(name) if isinstance(name, str) else name)
    return F.trim(F.regexp_replace(plain, f"[{WHITE_SPACE}]+", " "))


def link_uncoded_customers(clean: DataFrame) -> DataFrame:
    """New ids for customers whose id was made from their name, over clean invoices.

    An uncoded customer takes the code that rows with the same form of the name carry, if there is exactly
    one; with several codes it is left alone. Uncoded customers of one form without any code join under the
    smallest of their ids. Columns: old_customer_id, new_customer_id, customer_name, invoices, total.
    """
    named = (clean.where(~F.col("customer_id").isin(*PLACEHOLDER_CODES)).groupBy("customer_id", "customer_name")
             .agg(F.count(F.lit(1)).alias("invoices"), F.sum("total").cast("decimal(28,2)").alias("total"))
             .withColumns({"form": name_form("customer_name"), "uncoded": F.col("customer_id") == name_hash_id(F.col("customer_name"))})
             .where(F.col("form") != UNKNOWN))
    code = F.when(~F.col("uncoded"), F.col("customer_id"))
    forms = named.groupBy("form").agg(F.min(code).alias("code"), F.max(code).alias("last_code"),
                                      F.min(F.when(F.col("uncoded"), F.col("customer_id"))).alias("first_uncoded"))
    targets = forms.where(F.col("code").isNull() | (F.col("code") == F.col("last_code"))).select(
        "form", F.coalesce("code", "first_uncoded").alias("new_customer_id"))
    return (named.where("uncoded").join(targets, "form").where(F.col("customer_id") != F.col("new_customer_id"))
            .select(F.col("customer_id").alias("old_customer_id"), "new_customer_id", "customer_name", "invoices", "total"))


def with_linked_customers(clean: DataFrame, links: DataFrame) -> DataFrame:
    """The clean invoices with the new customer ids of ``links``."""
    new = links.select(F.col("old_customer_id").alias("customer_id"), "new_customer_id")
    return (clean.join(new, "customer_id", "left")
            .withColumn("customer_id", F.coalesce("new_customer_id", "customer_id")).select(*clean.columns))
