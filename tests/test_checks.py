"""Warehouse checks and export reports on small tables whose faults are known. All rows are made up."""

from decimal import Decimal

import pytest

from salesmart.operators import quality, star

EXPORT = "invoice_id string, issue_date string, customer_id string, customer_name string, item_description string, " \
         "qty string, unit_price string, total string, status string, export_file string, line_no long"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def stored(spark):
    return {
        "wh_dim_customer": spark.createDataFrame([("C1", "ana"), ("C2", None), ("C2", "x" * 201)], "customer_id string, customer_name string"),
        "wh_dim_product": spark.createDataFrame([(1, "pan"), (2, "pan"), (3, None), (4, None)], "product_id long, item_description string"),
        "wh_dim_date": spark.createDataFrame([(20240101, None)], "date_id int, date date"),
        "wh_fact_sales": spark.createDataFrame(
            [(1, "C1", 1, 20240101, 1, Decimal("5.00"), "paid"), (2, "C9", 9, 19990113, 1, Decimal("-10000000000.00"), "paid"),
             (3, "C9", None, None, None, None, None), (3, None, 2, 20240101, 0, Decimal("9999999999.99"), "paid")],
            "sale_id long, customer_id string, product_id long, date_id int, qty int, total decimal(18,2), status string"),
    }


def test_orphan_keys(stored):
    found = quality.foreign_key_check(stored["wh_fact_sales"], stored["wh_dim_customer"], stored["wh_dim_product"], stored["wh_dim_date"])
    assert found.columns == ["sale_id", "fk_column", "key_value"]
    assert rows(found) == [(2, "customer_id", "C9"), (2, "date_id", "19990113"), (2, "product_id", "9"), (3, "customer_id", "C9")]


def test_repeated_keys(stored):
    assert rows(quality.unique_key_check(stored)) == [
        ("wh_dim_customer", "customer_id", "C2", 2), ("wh_dim_product", "item_description", "pan", 2), ("wh_fact_sales", "sale_id", "3", 2)]


def test_column_rules(stored):
    broken = {(t, c, rule): n for t, c, rule, n in rows(quality.column_constraint_check(stored)) if n}
    assert broken == {
        ("wh_dim_customer", "customer_name", "not_null"): 1, ("wh_dim_customer", "customer_name", "max_length_200"): 1,
        ("wh_dim_product", "item_description", "not_null"): 2, ("wh_dim_date", "date", "not_null"): 1,
        **{("wh_fact_sales", c, "not_null"): 1 for c in ("customer_id", "product_id", "date_id", "qty", "total", "status")},
        ("wh_fact_sales", "total", "decimal_12_2"): 1}


def test_row_counts(stored):
    assert rows(quality.table_row_counts(stored)) == [("wh_dim_customer", 3), ("wh_dim_date", 1), ("wh_dim_product", 4), ("wh_fact_sales", 4)]


@pytest.fixture(scope="module")
def export(spark):
    line = lambda key, date, qty, price, total, file, no: (key, date, "C1", "Ana", "pan", qty, price, total, "paid", file, no)
    return spark.createDataFrame([
        line("A1", "2024-01-05", "1", " 3.5", "x", "f1", 1), line("A1", "2024-01-05", "1", " 3.5", "x", "f2", 1),
        line("A1", "2024-01-06", "2", "4", "N/A", "f1", 9), line("A2", "sin fecha", "x", "4", "$ 5", "f1", 2),
        line("N/A", None, "3", "4", None, "f1", 3), line(None, None, "3", "4", None, "f1", 4)], EXPORT)


def test_repeated_invoices(export):
    assert rows(quality.duplicate_invoice_report(export)) == [("A1", 3, 2, "f2", 1)]


def test_unreadable_values(export):
    assert rows(quality.parse_failure_report(export)) == [("issue_date", 4, 1), ("qty", 6, 1), ("total", 3, 2), ("unit_price", 6, 0)]


def test_column_types(export):
    kinds = {name: (kind, count) for _, name, kind, count in rows(quality.profile_table(export))}
    assert kinds["unit_price"] == ("double", 6) and kinds["qty"] == ("string", 6) and kinds["line_no"] == ("bigint", 6)


def test_names_of_one_customer(spark):
    clean = spark.createDataFrame(
        [("A2", "C1", "ana", "f1", 1), ("A1", "C1", "anna", "f1", 2), (None, "C1", "aaa", "f0", 1), ("A3", "C2", "luz", "f1", 3), ("A4", "C2", "luz", "f1", 4)],
        "invoice_id string, customer_id string, customer_name string, export_file string, line_no long")
    assert rows(quality.customer_name_conflicts(clean)) == [("C1", "anna", 3, 3)]


@pytest.mark.parametrize("heavy", [1, 3, 1000])
def test_product_keys_of_staple_and_rare_products(spark, monkeypatch, heavy):
    monkeypatch.setattr(star, "HEAVY", heavy)
    clean = spark.createDataFrame([(k, text) for k, text in enumerate(["pan"] * 6 + ["sal", None, "new", "new"])], "position long, item_description string")
    products = spark.createDataFrame([("pan", 4), ("sal", 5), ("unknown", 6)], "item_description string, product_id long")
    found = star.with_product_key(clean, products)
    assert [r["product_id"] for r in sorted(found.collect())] == [4] * 6 + [5, 6, None, None]


def test_lines_to_correct(spark):
    names = ["invoice_id", "issue_date", "customer_id", "customer_name", "item_description", "qty", "unit_price", "total", "status"]
    export = spark.createDataFrame([
        ("A1", "2024-01-05", "C1", "ana", "pan", "1", "2", "2", "paid", "f", 2), ("A2", "sin fecha", "C1", "ana", "pan", "x", "2", "N/A", "paid", "f", 3),
        ("N/A", None, "", None, "nan", None, None, None, None, "f", 4), (*names, "f", 1), (*names[:8], "paid", "f", 5)], EXPORT)
    found = {r["line_no"]: (r["reason"], r["unreadable_columns"]) for r in quality.lines_to_correct(export).collect()}
    every = "issue_date,qty,unit_price,total"
    assert found == {3: ("unreadable", "issue_date,qty"), 4: ("empty", None), 1: ("header", every), 5: ("unreadable", every)}


def test_missing_numbers_run_on_over_blocks_and_letters(spark):
    ids = ["A0001-00000001", " b0001-00000002 ", "A0001-00000005", "A0001-00000012", "A0001-00000012", "B0002-00000003", "X0001-00000007", "A0001-7", None]
    table = lambda some: spark.createDataFrame([(i,) for i in some], "invoice_id string")
    for block in (1, 4, 100):
        found = quality.missing_invoice_numbers(table(ids[:4]), table(ids[4:]), block=block)
        assert rows(found) == [("0001", 3, 4, 2), ("0001", 6, 11, 6)]
