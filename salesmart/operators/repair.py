"""Repair of a star schema after repeated loads: double invoices, double products, keys without a row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import calendar_columns
from salesmart.functions.text import UNKNOWN
from salesmart.operators.cleaning import keep_last_per_key
from salesmart.operators.star import product_text
from salesmart.session import stage


def repair_star(facts: DataFrame, customers: DataFrame, products: DataFrame, dates: DataFrame) -> dict[str, DataFrame]:
    """The repaired tables by name: fact_sales, dim_customer, dim_product and dim_date.

    Of each invoice id the last loaded fact stays; facts without one all stay. Products of the same
    description become one, under the smallest key, and facts without a stored product get 'unknown'. A
    date key that is no date becomes null. Customers and days that only facts know get a row. A second
    repair changes nothing.
    """
    last = keep_last_per_key(facts, "invoice_id", ("sale_id",)).unionByName(facts.where(F.col("invoice_id").isNull()))
    day = F.try_to_date(F.col("date_id").cast("string"), "yyyyMMdd")
    real = F.col("date_id").between(1000_01_01, 9999_12_31) & day.isNotNull()
    last = stage(last.withColumn("date_id", F.when(real, F.col("date_id"))), "last_facts")

    described = products.withColumn("item_description", product_text())
    columns = [c for c in products.columns if c not in ("product_id", "item_description")]
    single = described.groupBy("item_description").agg(F.min(F.struct("product_id", *columns)).alias("_first"))
    single = stage(single.select("_first.product_id", "item_description", *(f"_first.{c}" for c in columns)), "single_products")
    kept = described.select("product_id", "item_description").join(
        single.select("item_description", F.col("product_id").alias("kept_id")), "item_description").select("product_id", "kept_id")

    # Only keys that change are joined to the facts; each distinct key is looked at once.
    used = last.select("product_id").distinct().join(kept, "product_id", "left")
    changes = stage(used.where(F.col("kept_id").isNull() | (F.col("kept_id") != F.col("product_id"))), "product_changes")
    stored = single.where(F.col("item_description") == UNKNOWN).select("product_id").first()
    if stored:
        unknown = stored["product_id"]
    else:
        unknown = (products.agg(F.max("product_id")).first()[0] or 0) + 1
        if not changes.where(F.col("kept_id").isNull()).isEmpty():
            added = facts.sparkSession.createDataFrame([(unknown, UNKNOWN)], "product_id bigint, item_description string")
            single = single.unionByName(added, allowMissingColumns=True)
    new = changes.where(F.col("product_id").isNotNull()).select("product_id", F.coalesce("kept_id", F.lit(unknown)).alias("_new"))
    repaired = (last.join(new, "product_id", "left")
                .withColumn("product_id", F.coalesce("_new", "product_id", F.lit(unknown)).cast("bigint")).select(*facts.columns))

    unnamed = (last.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
               .join(customers.select("customer_id"), "customer_id", "left_anti").withColumn("customer_name", F.lit(UNKNOWN)))
    days = (last.select("date_id").where(F.col("date_id").isNotNull()).distinct()
            .join(dates.select("date_id"), "date_id", "left_anti").select(day.alias("date")))
    days = days.select(*(v.alias(k) for k, v in calendar_columns("date").items()))
    return {"fact_sales": repaired, "dim_customer": customers.unionByName(unnamed, allowMissingColumns=True),
            "dim_product": single, "dim_date": dates.unionByName(days, allowMissingColumns=True)}
