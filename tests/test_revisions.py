"""Merged exports, repaired tables, linked customers, unpaid history and product trends on small tables."""

import datetime as dt
import json
import os
import tempfile
import uuid
from decimal import Decimal as D

from pyspark.sql import functions as F

from salesmart.functions.text import name_hash_id
from salesmart.operators import customers, metrics, quality, receivables, repair
from salesmart.operators.cleaning import clean_sales
from salesmart.plans import revisions
from salesmart.plans.warehouse import Warehouse
from tests.conftest import rows_of

FACTS = "sale_id bigint, invoice_id string, customer_id string, product_id bigint, date_id int, qty int, total decimal(18,2), status string"
LINE = ("invoice_id string, issue_date string, customer_id string, customer_name string, item_description string, qty string, "
        "unit_price string, total string, status string, export_file string, exported_at timestamp, line_no bigint")


def new_warehouse(spark):
    name = f"wh_{uuid.uuid4().hex[:10]}"
    return Warehouse(spark, os.path.join(tempfile.mkdtemp(prefix="salesmart-revisions-"), name), database=name)


def line(invoice, day, total, status, number, arrived=dt.datetime(2024, 1, 5), customer="C1", item="pan"):
    return (invoice, day, customer, "ana", item, "1", total, total, status, "a.csv", arrived, number)


def test_merge_revises_stored_invoices(spark):
    wh = new_warehouse(spark).create()
    wh.append("dim_customer", spark.createDataFrame([("C1", "ana")], "customer_id string, customer_name string"))
    wh.append("dim_product", spark.createDataFrame([(4, "pan")], "product_id bigint, item_description string"))
    wh.append("fact_sales", spark.createDataFrame([
        (1, "A", "C1", 4, 20240101, 1, D("5.00"), "pending"),
        (2, "A", "C1", 4, 20240101, 1, D("5.00"), "pending"),
        (3, "B", "C1", 4, 20240102, 1, D("6.00"), "paid"),
        (4, "Z", "C9", None, None, 1, None, None),
        (5, "Z", "C9", None, None, 1, None, None),
        (7, None, "C1", 4, 20240102, 1, D("1.00"), "paid")], FACTS))
    export = spark.createDataFrame([
        line("A", "2024-01-01", "5", "paid", 1), line("B", "2024-01-02", "6", "paid", 2),
        line("N", "2024-01-03", "7", "pending", 3, customer="C2", item="vino"), line(None, "2024-01-03", "8", "paid", 4)], LINE)
    target = new_warehouse(spark)
    merged = revisions.merge_export(export, wh, target)
    assert sorted(rows_of(merged, "sale_id", "invoice_id", "product_id", "status", "change")) == [
        (2, "A", 4, "paid", "updated"), (3, "B", 4, "paid", "kept"), (4, "Z", None, None, "kept"), (5, "Z", None, None, "kept"),
        (7, None, 4, "paid", "kept"), (8, "N", 5, "pending", "added"), (9, None, 4, "paid", "added")]
    assert target.table("fact_sales").count() == 7 and wh.table("fact_sales").count() == 6
    assert sorted(rows_of(target.table("dim_customer"), "customer_id")) == [("C1",), ("C2",)]
    again = revisions.merge_export(export, target, new_warehouse(spark))
    assert rows_of(again.where("change <> 'kept'"), "sale_id", "invoice_id", "change") == [(10, None, "added")]


def test_a_refreshed_dashboard_counts_every_invoice_once(spark, sf001):
    wh, merged, target = (new_warehouse(spark) for _ in range(3))
    wh.create()
    for table in ("dim_customer", "dim_product", "dim_date", "fact_sales"):
        wh.append(table, spark.read.parquet(f"{sf001}/wh_{table}.parquet"))
    export = spark.read.parquet(f"{sf001}/invoice_export.parquet")
    folder = tempfile.mkdtemp(prefix="salesmart-dashboard-")
    records = revisions.refresh_dashboard(export, wh, merged, target, folder)
    facts = target.table("fact_sales")
    named = facts.where("invoice_id IS NOT NULL")
    assert named.count() == named.select("invoice_id").distinct().count()
    assert quality.foreign_key_check(facts, *(target.table(t) for t in ("dim_customer", "dim_product", "dim_date"))).count() == 0
    months = [json.loads(r["record"], parse_float=D) for r in records.where("metric = 'sales_by_month'").collect()]
    assert sum(m["total"] for m in months) == facts.where("date_id IS NOT NULL").agg(F.sum("total")).first()[0]
    assert spark.read.text(folder).count() == records.count()
    clean = clean_sales(export).where("invoice_id IS NOT NULL").select("invoice_id", "total")
    assert clean.exceptAll(named.select("invoice_id", "total")).count() == 0


def test_repair_leaves_nothing_to_repair(spark):
    facts = spark.createDataFrame([
        (1, "A", "C1", 1, 20240101, 1, D("5.00"), "paid"), (2, "A", "C1", 3, 20240230, 1, D("6.00"), "paid"),
        (3, None, "C8", 9, 20240105, 1, None, "paid"), (4, None, None, None, 5, 1, None, None)], FACTS)
    people = spark.createDataFrame([("C1", "ana")], "customer_id string, customer_name string")
    products = spark.createDataFrame([(1, "pan"), (3, "pan"), (2, "vino")], "product_id bigint, item_description string")
    dates = spark.createDataFrame([(20240101, dt.date(2024, 1, 1))], "date_id int, date date")
    fixed = repair.repair_star(facts, people, products, dates)
    assert sorted(rows_of(fixed["fact_sales"], "sale_id", "product_id", "date_id")) == [(2, 1, None), (3, 4, 20240105), (4, 4, None)]
    assert sorted(rows_of(fixed["dim_product"])) == [(1, "pan"), (2, "vino"), (4, "unknown")]
    assert sorted(rows_of(fixed["dim_customer"])) == [("C1", "ana"), ("C8", "unknown")]
    assert sorted(rows_of(fixed["dim_date"], "date_id")) == [(20240101,), (20240105,)]
    order = [fixed[t] for t in ("fact_sales", "dim_customer", "dim_product", "dim_date")]
    assert quality.foreign_key_check(*order).count() == 0
    again = repair.repair_star(*order)
    for name, rows in fixed.items():
        assert sorted(rows_of(rows), key=repr) == sorted(rows_of(again[name]), key=repr)


def test_repair_of_empty_tables(spark):
    facts = spark.createDataFrame([], FACTS)
    people = spark.createDataFrame([], "customer_id string, customer_name string")
    products = spark.createDataFrame([], "product_id bigint, item_description string")
    dates = spark.createDataFrame([], "date_id int, date date")
    assert all(rows.count() == 0 for rows in repair.repair_star(facts, people, products, dates).values())


def test_uncoded_customers_take_the_only_code_of_their_name(spark):
    names = [("K1", "josé  pérez"), (None, "jose perez"), (None, "JOSÉ PÉREZ".lower()), ("K2", "eva"), ("K3", "eva"), (None, "éva"),
             (None, "luis"), (None, "luís"), ("-", "luis"), (None, "unknown"), ("K4", "unknown")]
    clean = spark.createDataFrame([(c, n, D("2.00")) for c, n in names], "customer_id string, customer_name string, total decimal(18,2)")
    clean = clean.withColumn("customer_id", F.coalesce("customer_id", name_hash_id(F.col("customer_name"))))
    ids = {r[1]: r[0] for r in rows_of(clean) if r[0].startswith("C-")}
    links = customers.link_uncoded_customers(clean)
    first, second = sorted([ids["luis"], ids["luís"]])
    assert {r[:2] for r in rows_of(links)} == {(ids["jose perez"], "K1"), (ids["josé pérez"], "K1"), (second, first)}
    linked = customers.with_linked_customers(clean, links)
    assert linked.count() == len(names) and linked.where(F.col("customer_id") == "K1").count() == 3


def test_unpaid_history_equals_cleaning_month_by_month(spark, sf001):
    export = spark.read.parquet(f"{sf001}/invoice_export.parquet")
    got = {r[0]: r[1:] for r in rows_of(receivables.receivables_history(export))}
    months = sorted(got)
    for month in {months[0], months[len(months) // 2], months[-1]}:
        known = clean_sales(export.where(F.col("exported_at") < F.add_months(F.lit(month), 1)))
        unpaid = F.col("status") != "paid"
        expected = known.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.when(unpaid, F.col("total"))), F.lit(D("0.00"))),
                             F.count_distinct(F.when(unpaid, F.col("customer_id")))).first()
        assert got[month] == tuple(expected)


def test_unpaid_history_follows_the_last_line_received(spark):
    jan, mar, may = (dt.datetime(2024, m, 5) for m in (1, 3, 5))
    export = spark.createDataFrame([
        line("A", "2024-01-01", "5", "pending", 2, jan), line("A", "2024-01-01", "9", "pending", 1, mar),
        line("A", "2024-01-01", "5", "paid", 3, may), line(None, None, "1", "pending", 4, mar, "C2"), line(None, None, "1", "pending", 5, may, "C2")], LINE)
    assert [r[1:] for r in rows_of(receivables.receivables_history(export))] == [
        (1, D("5.00"), 1), (1, D("5.00"), 1), (2, D("6.00"), 2), (2, D("6.00"), 2), (2, D("1.00"), 1)]
    assert receivables.receivables_history(export.where("false")).count() == 0


def test_product_trend(spark):
    facts = spark.createDataFrame([
        (1, None, None, 1, 20230105, 1, D("5.00"), None), (2, None, None, 1, 20240105, 2, D("8.00"), None),
        (3, None, None, 2, 20240106, 1, D("8.00"), None), (4, None, None, 3, 20240106, 1, None, None),
        (5, None, None, 9, 20240106, 1, D("1.00"), None)], FACTS)
    products = spark.createDataFrame([(1, "pan"), (2, "vino"), (3, "pan")], "product_id bigint, item_description string")
    dates = spark.createDataFrame([(20230105, 2023, 1), (20240105, 2024, 1), (20240106, 2024, 1)], "date_id int, year int, month int")
    assert sorted(rows_of(metrics.product_sales_trend(facts, products, dates)), key=lambda r: (r[2], r[8])) == [
        (1, "pan", 2023, 1, 1, D("5.00"), None, None, 1), (1, "pan", 2024, 1, 2, D("8.00"), D("5.00"), D("3.00"), 1),
        (2, "vino", 2024, 1, 1, D("8.00"), None, None, 2), (3, "pan", 2024, 1, 1, None, None, None, 3)]


def test_legacy_rules_beside_corrected_ones(spark):
    export = spark.createDataFrame([
        line("A", "2024-03-05", "5", "paid", 1), line("B", "2024-03-20", "6", "paid", 2),
        line(None, "2024-03-20", "1", "paid", 3), line(None, "2024-03-21", "2", "paid", 4), line("C", "", "4", "paid", 5)], LINE)
    found = revisions.compare_legacy_rules(export, tempfile.mkdtemp(prefix="salesmart-compare-"), new_warehouse(spark), new_warehouse(spark))
    assert rows_of(found) == [(None, None, 1, 1, D("4.00"), D("4.00"), 0), (2024, 3, 2, 4, D("8.00"), D("14.00"), 0),
                              (2024, 5, 1, 0, D("5.00"), D("0.00"), 1)]
