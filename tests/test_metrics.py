"""Metrics and the stored views on facts small enough to work out by hand."""

import json
import os
import tempfile
import uuid
from decimal import Decimal

import pytest

from salesmart.functions.numbers import impute_total, parse_money
from salesmart.operators import metrics, quality, star
from salesmart.plans.warehouse import Warehouse
from tests.conftest import rows_of

D = Decimal


@pytest.fixture(scope="module")
def wh(spark):
    name = f"wh_{uuid.uuid4().hex[:10]}"
    wh = Warehouse(spark, os.path.join(tempfile.mkdtemp(prefix="salesmart-metrics-"), name), database=name).create()
    wh.append("dim_customer", spark.createDataFrame([("C1", "ana"), ("C2", "luis"), ("C3", "eva")], "customer_id string, customer_name string"))
    wh.append("dim_product", spark.createDataFrame([(1, "pan"), (2, "vino")], "product_id bigint, item_description string"))
    wh.append("dim_date", spark.createDataFrame([(20240105, 1, 2024), (20240131, 1, 2024), (20240201, 2, 2024)], "date_id int, month int, year int"))
    wh.append("fact_sales", spark.createDataFrame([
        (1, "C1", 1, 20240105, 2, D("10.00"), "paid"),
        (2, "C2", 2, 20240131, 1, D("10.00"), "Pendiente"),
        (3, "C2", 1, 20240201, 3, None, "pending"),
        (4, "C9", 9, None, 1, D("5.00"), "refunded"),
        (5, None, None, 19990101, 1, D("1.00"), None),
    ], "sale_id bigint, customer_id string, product_id bigint, date_id int, qty int, total decimal(18,2), status string"))
    wh.register_views()
    return wh


def test_monthly_sales(wh):
    expected = [(2024, 2, 20240201, 1, 3, None, None), (2024, 1, 20240105, 2, 3, D("20.00"), D("10.000000"))]
    assert rows_of(wh.table("vw_sales_by_month")) == expected
    assert rows_of(metrics.vw_sales_by_month(wh.table("fact_sales"), wh.table("dim_date"))) == expected
    assert rows_of(metrics.sales_by_month(wh.table("fact_sales"), wh.table("dim_date"))) == [(2024, 1, D("20.00")), (2024, 2, None)]


def test_customers(wh):
    expected = [("C1", "ana", 1, 2, D("10.00"), D("10.000000")), ("C2", "luis", 2, 4, D("10.00"), D("10.000000"))]
    assert rows_of(wh.table("vw_top_customers")) == expected
    assert rows_of(metrics.vw_top_customers(wh.table("fact_sales"), wh.table("dim_customer"))) == expected
    assert rows_of(metrics.top_customers(wh.table("fact_sales"), wh.table("dim_customer"), 1)) == [("ana", D("10.00"))]


def test_products(wh):
    expected = [(1, "pan", 2, 5, D("10.00")), (2, "vino", 1, 1, D("10.00"))]
    assert rows_of(wh.table("vw_top_products")) == expected
    assert rows_of(metrics.vw_top_products(wh.table("fact_sales"), wh.table("dim_product"))) == expected
    assert rows_of(metrics.top_products_k(wh.table("fact_sales"), wh.table("dim_product"), 1)) == expected[:1]


def test_pending(wh):
    facts = wh.table("fact_sales")
    assert rows_of(wh.table("vw_pending_payments")) == [(1, 2, D("10.00"), D("10.000000"))]
    assert rows_of(metrics.vw_pending_payments(facts)) == [(1, 2, D("10.00"), D("10.000000"))]
    assert rows_of(metrics.pending_summary(facts)) == [(D("15.00"), 2)]
    assert rows_of(metrics.vw_pending_payments(facts.where("false"))) == [(0, 0, None, None)]
    assert rows_of(metrics.pending_summary(facts.where("false"))) == [(D("0.00"), 0)]


def test_insensitive_lookup_compares_letters_only(spark):
    stored = spark.createDataFrame([(1, "m2"), (2, "oslo"), (3, "No 5"), (4, "CAFÉ")], "product_id bigint, item_description string")
    texts = spark.createDataFrame([("m²",), ("øslo",), ("Nº 5",), ("No 5",), ("café",), ("Oslo",)], "item_description string")
    found = star.lookup_product_key(texts, stored, case_and_accent_insensitive=True)
    assert dict(rows_of(found)) == {"m²": None, "øslo": None, "Nº 5": None, "No 5": None, "café": 4, "Oslo": 2}


def test_numbers(spark):
    texts = spark.createDataFrame([("5\nUSD",), ("5 USD",)], "v string")
    assert [r[0] for r in texts.select(parse_money("v")).collect()] == [None, D("5.0000")]
    huge = spark.createDataFrame([(2_000_000_000, D("99999999999"), None)], "q int, p decimal(18,4), t decimal(18,4)")
    assert huge.select(impute_total("q", "p", "t")).first()[0] == D("0.00")
    padded = spark.createDataFrame([(" 3.5",), ("4",)], "v string")
    assert quality.profile_table(padded).first()["inferred_type"] == "double"
