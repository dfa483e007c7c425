"""Sources and sinks: CSV scan and round trip, JSON records, JDBC publishing."""

import json
import os
import tempfile
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.operators import metrics
from salesmart.operators.cleaning import BUSINESS_COLUMNS, CLEAN_COLUMNS, clean_sales
from salesmart.operators.star import with_invoice_position
from salesmart.plans.dashboard import dashboard_metrics
from salesmart.sources.export import csv_scan, read_csv_text, write_clean_csv

# Values made up for the test: commas, doubled quotes, tabs, newlines and accents inside fields.
TRICKY = [
    ("INV-1", "2024-01-05", "c1", 'Acme, "Best" Corp', "Cable\nLED", "1", "$1,234.50", None, "paid"),
    ("INV-2", None, None, "Ñandú\tSur", "Widget", "2", "3", "", "pending"),
    (None, "05/01/2024", " c2 ", "Globex", "Widget", "x", None, "0", None),
]


def test_csv_columns_are_found_wherever_they_stand(spark):
    """Two files made up for the test: one with few columns, one whose last expected column is the 90th."""
    folder = tempfile.mkdtemp(prefix="salesmart-csv-")
    others = [f"x{k}" for k in range(88)]
    with open(f"{folder}/wide.csv", "w") as f:
        f.write(",".join(["status", *others, "invoice_id"]) + "\n" + ",".join(["paid", *others, '"A,1"']) + "\npaid\n")
    with open(f"{folder}/narrow.csv", "w") as f:
        f.write("invoice_id\nB1\n")
    got = csv_scan(spark, folder).orderBy("src_file", "src_row").collect()
    assert [(r["invoice_id"], r["status"], r["src_row"], r["qty"]) for r in got] == [("B1", None, 1, None), ("A,1", "paid", 1, None), (None, "paid", 2, None)]


def test_csv_scan_reads_text_with_positions(spark):
    folder = tempfile.mkdtemp(prefix="salesmart-csv-")
    df = spark.createDataFrame(TRICKY, ", ".join(f"{c} string" for c in BUSINESS_COLUMNS))
    df.coalesce(1).write.options(header="true", quote='"', escape='"', quoteAll="true", ignoreLeadingWhiteSpace="false",
                    ignoreTrailingWhiteSpace="false").csv(f"{folder}/in")
    got = csv_scan(spark, f"{folder}/in").orderBy("src_row").collect()
    assert [r["src_row"] for r in got] == [1, 2, 3]
    assert [r["customer_name"] for r in got] == ['Acme, "Best" Corp', "Ñandú\tSur", "Globex"]
    assert got[0]["item_description"] == "Cable\nLED"
    assert got[1]["total"] is None and got[1]["issue_date"] is None
    assert got[2]["customer_id"] == " c2 "
    assert all(r["src_file"].endswith(".csv") for r in got)


def test_csv_scan_fails_on_missing_path(spark):
    with pytest.raises(Exception):
        csv_scan(spark, f"/nonexistent/{uuid.uuid4().hex}").collect()


def test_clean_csv_round_trip(spark, sf001):
    export = spark.read.parquet(f"{sf001}/invoice_export.parquet")
    positioned = with_invoice_position(clean_sales(export))
    out = os.path.join(tempfile.mkdtemp(prefix="salesmart-clean-"), "clean")
    write_clean_csv(positioned, out)
    write_clean_csv(positioned, out)  # a second write replaces the first
    back = read_csv_text(spark, out)
    assert back.columns == list(CLEAN_COLUMNS)
    assert back.count() == positioned.count()
    total = back.agg(F.sum(F.col("total").cast("decimal(28,2)"))).first()[0]
    assert total == positioned.agg(F.sum("total")).first()[0]
    files = sorted(f for f in os.listdir(out) if f.endswith(".csv"))
    ids = [r["invoice_id"] for f in files for r in spark.read.option("header", "true").csv(f"{out}/{f}").collect()]
    non_null = [i for i in ids if i is not None]
    assert non_null == sorted(non_null)


def test_dashboard_records(spark, sf001):
    facts = spark.read.parquet(f"{sf001}/wh_fact_sales.parquet")
    dates = spark.read.parquet(f"{sf001}/wh_dim_date.parquet")
    customers = spark.read.parquet(f"{sf001}/wh_dim_customer.parquet")
    out = tempfile.mkdtemp(prefix="salesmart-json-")
    rec = dashboard_metrics(facts, dates, customers, f"{out}/metrics").collect()
    by_metric = {}
    for r in rec:
        by_metric.setdefault(r["metric"], []).append((r["seq"], json.loads(r["record"])))
    top = [d for _, d in sorted(by_metric["top_customers"], key=lambda x: x[0])]
    expected = metrics.top_customers(facts, customers).collect()
    assert [(d["customer_name"], Decimal(str(d["total"]))) for d in top] == \
        [(r["customer_name"], r["total"]) for r in expected]
    assert len(by_metric["pending_summary"]) == 1
    assert set(by_metric["pending_summary"][0][1]) == {"pending_total", "debtors"}
    folders = sorted(f for f in os.listdir(f"{out}/metrics") if f.startswith("metric="))
    assert folders == ["metric=pending_summary", "metric=sales_by_month", "metric=top_customers"]
