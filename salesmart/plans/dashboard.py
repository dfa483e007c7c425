"""The dashboard's three metric responses, published as JSON records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.metrics import pending_summary, ranked_customers, sales_by_month, top_customer_order
from salesmart.session import stage
from salesmart.sources.publish import json_records, write_json_lines


def dashboard_metrics(facts: DataFrame, dates: DataFrame, customers: DataFrame, path: str | None = None,
                      k: int = 5) -> DataFrame:
    """(metric, seq, record) for monthly revenue, the top k customers and the pending summary.

    When ``path`` is given the records are also written there as JSON lines, one folder per metric.
    """
    records = (
        json_records("sales_by_month", sales_by_month(facts, dates), [F.col("year"), F.col("month")])
        .unionByName(json_records("top_customers", ranked_customers(facts, customers, k), top_customer_order(),
                                  ["customer_name", "total"]))
        .unionByName(json_records("pending_summary", pending_summary(facts), [F.lit(1)])))
    if path is not None:
        records = stage(records, "dashboard_records")
        write_json_lines(records, path)
    return records
