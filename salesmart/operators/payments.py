"""How long invoices stay unpaid, counting those still open for as long as they were observed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import in_utc
from salesmart.functions.text import canonical_status, normalize_customer_id, null_token
from salesmart.operators.cleaning import clean_sales


def observed_invoices(export: DataFrame) -> DataFrame:
    """(customer_kind, days, paid) for each dated invoice of an export.

    An invoice is paid on the UTC day its first line with that status was exported. Otherwise it was seen unpaid
    until it was first refunded or cancelled, or until the export's last day. Negative times are left out.
    """
    day = F.to_date(in_utc(export, "exported_at"))
    # The code as given decides the kind: a clean customer id may also stem from the name.
    clean = clean_sales(export.withColumn("_code", F.col("customer_id"))).where(F.col("invoice_id").isNotNull() & F.col("issue_date").isNotNull())
    invoices = clean.select("invoice_id", "issue_date", F.when(normalize_customer_id("_code").isNull(), "uncoded").otherwise("coded").alias("customer_kind"))
    status = canonical_status("status")
    ends = (export.withColumn("invoice_id", null_token("invoice_id")).where(F.col("invoice_id").isNotNull()).groupBy("invoice_id")
            .agg(F.min(F.when(status == "paid", day)).alias("paid_on"),
                 F.min(F.when(status.isin("refunded", "cancelled"), day)).alias("closed_on")))
    last = export.agg(F.max(day)).first()[0]
    days = F.date_diff(F.coalesce("paid_on", "closed_on", F.lit(last).cast("date")), F.col("issue_date"))
    return (invoices.join(ends, "invoice_id").select("customer_kind", days.alias("days"), F.col("paid_on").isNotNull().alias("paid"))
            .where("days >= 0"))


def time_to_payment(export: DataFrame) -> DataFrame:
    """(customer_kind, days, at_risk, paid, unpaid_share): the share of invoices unpaid after so many days.

    This is the Kaplan-Meier estimate. Its rows are the days on which invoices were paid; invoices count by day
    first, so only one row for each day and kind meets in a window.
    """
    daily = observed_invoices(export).groupBy("customer_kind", "days").agg(F.count(F.lit(1)).alias("ended"), F.count_if("paid").alias("paid"))
    from_here = Window.partitionBy("customer_kind").orderBy(F.col("days").desc())
    until_here = Window.partitionBy("customer_kind").orderBy("days")
    return (daily.withColumn("at_risk", F.sum("ended").over(from_here)).where("paid > 0")
            .withColumn("unpaid_share", F.product(1 - F.col("paid") / F.col("at_risk")).over(until_here))
            .select("customer_kind", "days", "at_risk", "paid", "unpaid_share"))
