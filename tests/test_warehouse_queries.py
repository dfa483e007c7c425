"""Warehouse checks and raw-column rules against reference SQL run by DuckDB over the same Parquet tables."""

import datetime as dt
import os
from decimal import Decimal

import duckdb
import pytest

from salesmart import jobs
from salesmart.operators import metrics, quality, rules

TABLES = ("wh_fact_sales", "wh_dim_customer", "wh_dim_product", "wh_dim_date", "invoice_export")

# (query job, reference SQL, whether row order is part of the result)
CASES = [
    (jobs.table_row_counts, quality.TABLE_ROW_COUNTS_SQL, False),
    (jobs.foreign_key_check, quality.FOREIGN_KEY_CHECK_SQL, False),
    (jobs.unique_key_check, quality.UNIQUE_KEY_CHECK_SQL, False),
    (jobs.column_constraint_check, quality.COLUMN_CONSTRAINT_CHECK_SQL, False),
    (jobs.dedup_exact, quality.DEDUP_EXACT_SQL, False),
    (jobs.duplicate_invoice_report, quality.DUPLICATE_INVOICE_REPORT_SQL, False),
    (jobs.profile_columns, quality.PROFILE_COLUMNS_SQL, False),
    (jobs.null_tokens, rules.NULL_TOKENS_SQL, False),
    (jobs.canonical_status, rules.CANONICAL_STATUS_SQL, False),
    (jobs.normalize_customer_id, rules.NORMALIZE_CUSTOMER_ID_SQL, False),
    (jobs.normalize_customer_name, rules.NORMALIZE_CUSTOMER_NAME_SQL, False),
    (jobs.derive_customer_id, rules.DERIVE_CUSTOMER_ID_SQL, False),
    (jobs.normalize_text, rules.NORMALIZE_TEXT_SQL, False),
    (jobs.coerce_quantity, rules.COERCE_QUANTITY_SQL, False),
    (jobs.missing_invoice_numbers, quality.MISSING_INVOICE_NUMBERS_SQL, False),
    (jobs.unusual_product_months, metrics.UNUSUAL_PRODUCT_MONTHS_SQL, False),
]


def norm(v):
    if isinstance(v, (Decimal, float)):
        return round(float(v), 4)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return [tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, job, sql, ordered):
    folder = os.path.join(data_root, scale)
    ours = [tuple(norm(v) for v in r) for r in job(spark, folder).collect()]
    theirs = duck(folder, sql)
    if not ordered:
        ours, theirs = sorted(ours, key=repr), sorted(theirs, key=repr)
    assert ours == theirs


def test_views_sum_to_fact_total(spark, sf01):
    facts = spark.read.parquet(f"{sf01}/wh_fact_sales.parquet")
    customers = spark.read.parquet(f"{sf01}/wh_dim_customer.parquet")
    stored = facts.join(customers.select("customer_id"), "customer_id").agg({"total": "sum"}).first()[0]
    ranked = metrics.vw_top_customers(facts, customers).agg({"revenue": "sum"}).first()[0]
    assert ranked == stored


def test_receivables_agree_with_pending_summary(spark, sf01):
    facts = spark.read.parquet(f"{sf01}/wh_fact_sales.parquet")
    customers = spark.read.parquet(f"{sf01}/wh_dim_customer.parquet")
    per = metrics.receivables_by_customer(facts, customers).toPandas()
    summary = metrics.pending_summary(facts).first()
    assert per["unpaid_total"].sum() == summary["pending_total"]
    assert per["customer_id"].notna().sum() == summary["debtors"]


def test_approximate_figures_are_close(spark, sf01):
    exact = {r["column_name"]: r for r in jobs.profile_columns(spark, sf01).collect()}
    approx = {r["column_name"]: r for r in jobs.approx_profile_columns(spark, sf01).collect()}
    assert exact.keys() == approx.keys()
    for name, row in exact.items():
        assert approx[name]["nulls"] == row["nulls"]
        assert abs(approx[name]["distinct_estimate"] - row["distinct"]) <= 0.05 * row["distinct"]
    p = jobs.pending_summary(spark, sf01).first()
    a = jobs.approx_pending_summary(spark, sf01).first()
    assert a["pending_total"] == p["pending_total"]
    assert abs(a["debtors_estimate"] - p["debtors"]) <= 0.05 * p["debtors"]


def test_profile_columns_against_pandas(spark, data_root):
    folder = os.path.join(data_root, "odd")
    raw = spark.read.parquet(f"{folder}/invoice_export.parquet").toPandas()
    tokens = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
              "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}
    got = {r["column_name"]: (r["nulls"], r["distinct"]) for r in jobs.profile_columns(spark, folder).collect()}
    for c in raw.columns:
        values = raw[c].astype(object).where(raw[c].notna(), None)
        if raw[c].dtype == object:
            values = values.map(lambda v: None if v is None or v in tokens else v)
        nulls = int(values.isna().sum())
        distinct = values.dropna().nunique()
        assert got[c] == (nulls, distinct), c


def test_export_lateness_against_pandas(spark, sf01):
    from salesmart.operators.cleaning import clean_sales

    clean = clean_sales(spark.read.parquet(f"{sf01}/invoice_export.parquet"))
    got = {(r["year"], r["month"]): (r["invoices"], r["late_invoices"], r["max_lag_days"], float(r["avg_lag_days"]))
           for r in quality.export_lateness(clean).collect()}
    pdf = clean.select("issue_date", "exported_at").toPandas().dropna()
    exported = pdf["exported_at"].dt.tz_convert("UTC").dt.tz_localize(None).dt.normalize() \
        if pdf["exported_at"].dt.tz is not None else pdf["exported_at"].dt.normalize()
    lag = (exported - dt_index(pdf["issue_date"])).dt.days
    frame = pdf.assign(lag=lag, year=[d.year for d in pdf["issue_date"]], month=[d.month for d in pdf["issue_date"]])
    for (y, m), g in frame.groupby(["year", "month"]):
        expected = (len(g), int((g["lag"] >= 30).sum()), int(g["lag"].max()), round(float(g["lag"].mean()), 2))
        assert got[(y, m)][:3] == expected[:3]
        assert abs(got[(y, m)][3] - expected[3]) <= 0.01
    assert len(got) == frame.groupby(["year", "month"]).ngroups


def dt_index(dates):
    import pandas as pd

    return pd.to_datetime(dates)


def test_lateness_by_point_of_sale_adds_up(spark, sf01):
    from pyspark.sql import functions as F

    from salesmart.operators.cleaning import clean_sales

    clean = clean_sales(spark.read.parquet(f"{sf01}/invoice_export.parquet"))
    per_month = {(r["year"], r["month"]): (r["invoices"], r["late_invoices"], r["max_lag_days"])
                 for r in quality.export_lateness(clean).collect()}
    split = (quality.export_lateness(clean, by_point_of_sale=True)
             .groupBy("year", "month").agg(F.sum("invoices"), F.sum("late_invoices"), F.max("max_lag_days")))
    assert {(r[0], r[1]): (r[2], r[3], r[4]) for r in split.collect()} == per_month
