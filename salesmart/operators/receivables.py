"""How the unpaid amount developed while exports kept arriving."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import in_utc
from salesmart.operators.cleaning import (
    BUSINESS_COLUMNS,
    SOURCE_ORDER,
    clean_columns,
    conform_columns,
    keep_last_per_key,
    map_null_tokens,
)
from salesmart.session import stage


def arrival_month(df: DataFrame, arrived: str = "exported_at") -> Column:
    """The first day of the UTC month in which a line arrived, whatever the session's time zone."""
    return F.trunc(in_utc(df, arrived), "month")


def _line_periods(lines: DataFrame) -> DataFrame:
    """The lines that ever counted for their invoice, each with the months ``since`` and ``until`` (exclusive).

    An invoice counts by its last line in source order among those received so far. A line that arrives
    late but stands earlier in source order never counts.
    """
    monthly = keep_last_per_key(lines, "invoice_id", SOURCE_ORDER, ("since",))
    by_month = Window.partitionBy("invoice_id").orderBy("since")
    place = F.struct(*SOURCE_ORDER)
    before = F.max(place).over(by_month.rowsBetween(Window.unboundedPreceding, -1))
    counted = monthly.withColumn("_before", before).where(F.col("_before").isNull() | (place > F.col("_before"))).drop("_before")
    return counted.withColumn("until", F.lead("since").over(by_month))


def receivables_history(export: DataFrame) -> DataFrame:
    """For each month's end, what the clean invoices known by then amounted to: month, invoices, pending_total, debtors.

    Every calendar month from the first arrival to the last has a row. Each invoice counts from the month of
    its first line on, by the latest line received; lines equal after cleaning and without an invoice id count
    once. So a month only adds the changes that arrived in it, and each line is read once however many months
    there are. Lines without an arrival time are left out.
    """
    lines = map_null_tokens(conform_columns(export)).withColumn("since", arrival_month(export)).where(F.col("since").isNotNull())
    keyed = clean_columns(_line_periods(lines))
    unkeyed = (clean_columns(lines.where(F.col("invoice_id").isNull())).groupBy(*BUSINESS_COLUMNS)
               .agg(F.min("since").alias("since")).withColumn("until", F.lit(None).cast("date")))
    columns = ["customer_id", "total", "status", "since", "until"]
    periods = keyed.select(*columns).unionByName(unkeyed.select(*columns))
    edges = F.array(F.struct(F.col("since").alias("month"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("month"), F.lit(-1).alias("sign")))
    changes = periods.select("customer_id", "total", (F.col("status") != "paid").alias("unpaid"), F.explode(edges).alias("e"))
    changes = changes.where(F.col("e.month").isNotNull())
    # One row for each customer and month, however many invoices a customer has.
    per_customer = changes.groupBy("customer_id", F.col("e.month").alias("month")).agg(
        F.sum("e.sign").alias("invoices"),
        F.sum(F.when(F.col("unpaid"), F.col("e.sign") * F.col("total"))).alias("amount"),
        F.sum(F.when(F.col("unpaid"), F.col("e.sign")).otherwise(0)).alias("unpaid"))
    owed = F.sum("unpaid").over(Window.partitionBy("customer_id").orderBy("month"))
    debtor = (owed > 0).cast("int") - (owed - F.col("unpaid") > 0).cast("int")
    per_month = (per_customer.withColumn("debtors", debtor).groupBy("month")
                 .agg(F.sum("invoices").alias("invoices"), F.sum("amount").alias("amount"), F.sum("debtors").alias("debtors")))
    ends = export.agg(F.min(arrival_month(export)).alias("first"), F.max(arrival_month(export)).alias("last"))
    months = ends.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    so_far = Window.orderBy("month")  # a row a month
    total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0))
    return (months.join(stage(per_month, "receivable_changes"), "month", "left")
            .select("month", total("invoices").cast("bigint").alias("invoices"), total("amount").cast("decimal(28,2)").alias("pending_total"),
                    total("debtors").cast("bigint").alias("debtors"))
            .orderBy("month"))
