"""Jobs that revise what a warehouse reports: merging corrected invoices, and comparing two sets of rules.

Stored tables are never rewritten in place. A merge writes a whole new warehouse beside the old one, which
stays as it was if the job stops half-way; readers switch when it is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.cleaning import latest_lines
from salesmart.operators.ordering import number_rows
from salesmart.operators.repair import repair_star
from salesmart.operators.star import FACT_COLUMNS, positioned_sales
from salesmart.plans.dashboard import dashboard_metrics
from salesmart.plans.loads import clean_and_load, plan_load
from salesmart.plans.warehouse import Warehouse
from salesmart.session import kept, stage

# What an exported invoice may change on its stored fact.
REVISED = ("customer_id", "product_id", "date_id", "qty", "total", "status")


def merge_facts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stored facts revised by ``incoming`` ones, with ``change``: kept, updated or added.

    Invoices are recognised by their id. A stored one keeps the fact with the largest sale_id, with the
    incoming values; its other facts go. Incoming facts without a stored invoice are added and numbered on
    in the order of their own sale_id. Stored facts that no incoming invoice names stay as they are.
    """
    known = stored.where(F.col("invoice_id").isNotNull())
    last = known.groupBy("invoice_id").agg(F.max("sale_id").alias("_last"))
    revisions = incoming.join(last, "invoice_id").select("invoice_id", "_last", F.struct(*REVISED).alias("_new"))
    joined = known.join(revisions, "invoice_id", "left").where(F.col("_last").isNull() | (F.col("sale_id") == F.col("_last")))
    same = F.col("_last").isNull() | F.struct(*REVISED).eqNullSafe(F.col("_new"))
    revised = joined.withColumn("change", F.when(same, "kept").otherwise("updated")).withColumns(
        {c: F.when(F.col("_last").isNull(), F.col(c)).otherwise(F.col(f"_new.{c}")) for c in REVISED})
    unnamed = stored.where(F.col("invoice_id").isNull()).withColumn("change", F.lit("kept"))
    top = stored.agg(F.max("sale_id")).first()[0] or 0
    fresh = incoming.join(last, "invoice_id", "left_anti").withColumnRenamed("sale_id", "_order")
    added = number_rows(fresh, [F.col("_order")], "sale_id", start=top + 1).drop("_order").withColumn("change", F.lit("added"))
    return revised.select(*stored.columns, "change").unionByName(unnamed).unionByName(added, allowMissingColumns=True)


def merge_export(export: DataFrame, warehouse: Warehouse, target: Warehouse) -> DataFrame:
    """Bring a warehouse up to date from a new export, into the new and empty warehouse ``target``.

    Unseen customers, products and dates join the stored ones, which never change. Returns all facts of
    ``target`` with their change.
    """
    planned = plan_load(positioned_sales(export), warehouse)
    merged = merge_facts(warehouse.table("fact_sales"), stage(planned["fact_sales"], "incoming_facts"))
    merged = stage(merged, "merged_facts")
    target.create()
    for table in ("dim_customer", "dim_product", "dim_date"):
        target.append(table, warehouse.table(table))
        target.append(table, planned[table])
    added = F.col("change") == "added"
    target.append("fact_sales", merged.where(~added).drop("change"))
    target.append("fact_sales", merged.where(added).select(*FACT_COLUMNS))
    return merged.select(*FACT_COLUMNS, "change")


def refresh_dashboard(export: DataFrame, warehouse: Warehouse, merged: Warehouse, target: Warehouse, folder: str) -> DataFrame:
    """From a new export to current dashboard records: merge it, repair the result, and compute the metrics.

    ``merged`` and ``target`` are new and empty; the repaired tables go to ``target`` and the records to ``folder``.
    Nothing that readers use now is written to, so a run that stops changes nothing for them.
    """
    merge_export(export, warehouse, merged)
    names = ("fact_sales", "dim_customer", "dim_product", "dim_date")
    repaired = repair_star(*(merged.table(name) for name in names))
    target.create()
    for name in names:
        target.append(name, repaired[name])
    return dashboard_metrics(target.table("fact_sales"), target.table("dim_date"), target.table("dim_customer"), folder)


def compare_legacy_rules(export: DataFrame, folder: str, legacy: Warehouse, corrected: Warehouse) -> DataFrame:
    """Load an export into two empty warehouses, under the old tool's rules and the corrected ones.

    The old rules read four-digit-year dates as year-day-month where they can, and take all lines without
    an invoice id for one invoice. The clean files go to ``folder``. Returns for each month of the invoice
    date (null for undated facts) both loads' invoices and totals, and ``moved_in``, the invoices that
    only the old rules put in this month.
    """
    with kept(latest_lines(export)) as latest:  # the same under both rules
        clean_and_load(export, f"{folder}/legacy_clean_csv", legacy, swap_year_first=True, collapse_null_keys=True, latest=latest)
        clean_and_load(export, f"{folder}/corrected_clean_csv", corrected, latest=latest)
    month = F.floor(F.col("date_id") / 100).cast("int")
    old = legacy.table("fact_sales").select("invoice_id", "total", month.alias("month_id"))
    new = corrected.table("fact_sales").select("invoice_id", "total", month.alias("month_id"))
    keyed = lambda facts: facts.where(F.col("invoice_id").isNotNull())
    moved = (keyed(old).join(keyed(new).select("invoice_id", F.col("month_id").alias("_new")), "invoice_id")
             .where(~F.col("month_id").eqNullSafe(F.col("_new"))))
    sums = {"legacy": old, "corrected": new, "moved": moved}
    parts = [facts.groupBy("month_id").agg(F.count(F.lit(1)).alias("n"), F.sum("total").alias("amount")).withColumn("load", F.lit(load))
             for load, facts in sums.items()]
    found = parts[0].unionByName(parts[1]).unionByName(parts[2])
    of = lambda load, value: F.coalesce(F.sum(F.when(F.col("load") == load, F.col(value))), F.lit(0))
    return (found.groupBy("month_id").agg(
        of("legacy", "n").cast("bigint").alias("legacy_invoices"), of("corrected", "n").cast("bigint").alias("corrected_invoices"),
        of("legacy", "amount").cast("decimal(28,2)").alias("legacy_total"), of("corrected", "amount").cast("decimal(28,2)").alias("corrected_total"),
        of("moved", "n").cast("bigint").alias("moved_in"))
        .select(F.floor(F.col("month_id") / 100).cast("int").alias("year"), (F.col("month_id") % 100).alias("month"),
                "legacy_invoices", "corrected_invoices", "legacy_total", "corrected_total", "moved_in")
        .orderBy("year", "month"))
