"""The five-row legacy sample, cleaned, loaded into a star and reported on, against hand-worked values."""

import datetime as dt
from decimal import Decimal

import pytest

from salesmart.operators import metrics, star
from salesmart.operators.cleaning import clean_sales
from tests.conftest import rows_of

SAMPLE = [
    ("INV-001", "2024/01/05", "Acme Corp", "Widget A", "10", "$5.00", None, "paid"),
    ("INV-002", "2024-01-12", "Globex", "Widget B", "5", "$12", None, "$"),
    ("INV-003", "2024-01-20", "Initech", "Widget A", "2", "$5.00", "$10.00", "pending"),
    ("INV-004", "2024-02-03", "Acme Corp", "Widget C", "3", "$8.5", None, "paid"),
    ("INV-005", "2024-02-15", None, "Widget B", "1", "$12", None, "$"),
]
COLUMNS = "invoice_id string, issue_date string, customer_name string, item_description string, qty string, " \
          "unit_price string, total string, status string, export_file string, line_no bigint"


@pytest.fixture(scope="module")
def raw(spark):
    # The export of this sample has no customer_id column; rows carry their file and line.
    return spark.createDataFrame([r + ("data.csv", i + 2) for i, r in enumerate(SAMPLE)], COLUMNS)


@pytest.fixture(scope="module")
def built(spark, raw):
    clean = clean_sales(raw).cache()
    positioned = star.with_invoice_position(clean)
    customers = star.dim_customer(positioned)
    products = star.dim_product(positioned)
    dates = star.dim_date(clean)
    facts = star.fact_rows(positioned, products)
    return clean, customers, products, dates, facts


def test_clean_rows(built):
    clean = built[0]
    got = sorted(rows_of(clean, "invoice_id", "issue_date", "customer_id", "customer_name", "total", "status"))
    assert got == [
        ("INV-001", dt.date(2024, 1, 5), "C-7a4f5261b567f7c3", "acme corp", Decimal("50.00"), "paid"),
        ("INV-002", dt.date(2024, 1, 12), "C-0db734340b1ffdb7", "globex", Decimal("60.00"), "pending"),
        ("INV-003", dt.date(2024, 1, 20), "C-278165aca35d4262", "initech", Decimal("10.00"), "pending"),
        ("INV-004", dt.date(2024, 2, 3), "C-7a4f5261b567f7c3", "acme corp", Decimal("25.50"), "paid"),
        ("INV-005", dt.date(2024, 2, 15), "C-50d8b4a941c26b89", "unknown", Decimal("12.00"), "pending"),
    ]


def test_swapped_dates(raw):
    got = sorted(rows_of(clean_sales(raw, swap_year_first=True), "invoice_id", "issue_date"))
    assert [d for _, d in got] == [dt.date(2024, 5, 1), dt.date(2024, 12, 1), dt.date(2024, 1, 20),
                                   dt.date(2024, 3, 2), dt.date(2024, 2, 15)]


def test_star_counts(built):
    _, customers, products, dates, facts = built
    assert (customers.count(), products.count(), dates.count(), facts.count()) == (4, 3, 5, 5)
    assert sorted(rows_of(products)) == [(1, "Widget A"), (2, "Widget B"), (3, "Widget C")]
    assert sorted(rows_of(facts, "sale_id", "invoice_id")) == [(i, f"INV-00{i}") for i in range(1, 6)]


def test_metrics(built):
    _, customers, products, dates, facts = built
    assert rows_of(metrics.sales_by_month(facts, dates)) == [(2024, 1, Decimal("120.00")), (2024, 2, Decimal("37.50"))]
    assert rows_of(metrics.top_customers(facts, customers)) == [
        ("acme corp", Decimal("75.50")), ("globex", Decimal("60.00")), ("unknown", Decimal("12.00")),
        ("initech", Decimal("10.00"))]
    assert rows_of(metrics.pending_summary(facts)) == [(Decimal("82.00"), 3)]
    assert rows_of(metrics.vw_sales_by_month(facts, dates)) == [
        (2024, 2, 20240203, 2, 4, Decimal("37.50"), Decimal("18.750000")),
        (2024, 1, 20240105, 3, 17, Decimal("120.00"), Decimal("40.000000"))]
    top = rows_of(metrics.vw_top_customers(facts, customers))
    assert top[0] == ("C-7a4f5261b567f7c3", "acme corp", 2, 13, Decimal("75.50"), Decimal("37.750000"))
    assert rows_of(metrics.vw_pending_payments(facts)) == [(3, 3, Decimal("82.00"), Decimal("27.333333"))]
    assert rows_of(metrics.vw_top_products(facts, products)) == [
        (2, "Widget B", 2, 6, Decimal("72.00")), (1, "Widget A", 2, 12, Decimal("60.00")),
        (3, "Widget C", 1, 3, Decimal("25.50"))]


def test_empty_pending_figures(spark, built):
    facts = built[4].where("status = 'paid'")
    assert rows_of(metrics.pending_summary(facts)) == [(Decimal("0.00"), 0)]
    assert rows_of(metrics.vw_pending_payments(facts)) == [(0, 0, None, None)]


def test_negative_k_is_rejected(built):
    with pytest.raises(ValueError):
        metrics.top_customers(built[4], built[1], k=-1)
