"""Profiles that add up, misspelt products against a plain search, and a payment curve worked out by hand."""

import tempfile
from datetime import datetime

import numpy as np
import pytest

from salesmart.operators.misspelt import link_misspelt_products
from salesmart.operators.payments import time_to_payment
from salesmart.plans.file_profiles import FileProfiles
from salesmart.streaming.ingest import EXPORT_SCHEMA


def export(spark, rows):
    """Export lines made up for the test: (invoice, date, code, name, status, file, written on)."""
    return spark.createDataFrame([(i, d, code, name, "pan", "1", "1", "1", status, file, datetime.fromisoformat(at), k)
                                  for k, (i, d, code, name, status, file, at) in enumerate(rows)], EXPORT_SCHEMA)


def test_profiles_of_files_add_up_to_periods(spark):
    lines = export(spark, [("A1", "nan", "c1", "ana", "paid", "f1", "2024-01-05"), ("A1", None, "c1", "ana", "paid", "f1", "2024-01-05"),
                           ("A2", "2024-01-01", "c1", "eva", "paid", "f2", "2024-01-31"), ("A1", "2024-01-01", "c2", "eva", "paid", "f3", "2025-02-01")])
    profiles = FileProfiles(spark, tempfile.mkdtemp(prefix="salesmart-profiles-"))
    assert profiles.by_period().collect() == []
    profiles.add(lines.where("export_file <> 'f2'"))
    profiles.add(lines)  # only f2 is new
    assert profiles.stored().where("column_name = 'qty'").count() == 3
    found = {(r["period"], r["column_name"]): (r["row_count"], r["nulls"], round(r["distinct_estimate"])) for r in profiles.by_period().collect()}
    assert {period for period, _ in found} == {"2024-01", "2025-02", "2024", "2025", "all"} and len(found) == 5 * len(lines.columns)
    assert found["2024-01", "invoice_id"] == found["2024", "invoice_id"] == (3, 0, 2)
    assert found["2024", "issue_date"] == (3, 2, 1) and found["all", "issue_date"] == (4, 2, 1)
    assert found["all", "invoice_id"] == (4, 0, 2) and found["all", "customer_id"] == (4, 0, 2) and found["all", "line_no"] == (4, 0, 4)


def test_estimates_stay_close_over_many_files(spark):
    lines = spark.range(60_000).selectExpr("concat('i', id % 20000) AS invoice_id", "concat('f', id % 40) AS export_file",
                                           "timestamp'2024-01-01' + make_interval(0, id % 12) AS exported_at")
    profiles = FileProfiles(spark, tempfile.mkdtemp(prefix="salesmart-profiles-"))
    for k in range(2):
        profiles.add(lines.where(f"CAST(substring(export_file, 2) AS int) % 2 = {k}"))
    found = profiles.by_period().where("period IN ('2024', 'all') AND column_name = 'invoice_id'").collect()
    assert len(found) == 2 and all(abs(r["distinct_estimate"] - 20_000) < 1000 and r["row_count"] == 60_000 for r in found)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("seed", range(3))
def test_every_misspelling_finds_the_closest_product(spark, seed):
    rng = np.random.default_rng(seed)
    text = lambda n: "".join(rng.choice(list("abc 12"), n))
    right = [text(n) for n in rng.integers(0, 12, 60)]
    wrong = ["", "a"]
    for t in right * 2:
        letters = list(t)
        for _ in range(rng.integers(0, 4)):
            place = int(rng.integers(0, len(letters) + 1))
            letters[place:place + int(rng.integers(0, 2))] = rng.choice(list("abc 12"), rng.integers(0, 2)).tolist()
        wrong.append("".join(letters))
    products = spark.createDataFrame([(k, t) for k, t in enumerate(right)] + [(99, None)], "product_id long, item_description string")
    asked = spark.createDataFrame([(t.upper().replace("A", "Á"),) for t in wrong] + [(None,)], "item_description string")
    found = {r[0].lower().replace("á", "a"): (r[2], r[1]) for r in link_misspelt_products(asked, products).collect()}
    digits = lambda t: [c for c in t if c.isdigit()]
    want = {}
    for t in wrong:
        fitting = [(n, k) for k, r in enumerate(right) if digits(r) == digits(t) and (n := edits(t, r)) <= 2]
        if fitting:
            want[t] = min(fitting)
    assert found == want and len(want) > 60


def test_payment_curve_worked_out_by_hand(spark):
    lines = export(spark, [
        ("A1", "2024-01-01", "c1", "ana", "paid", "f1", "2024-01-03"),  # paid after 2 days
        ("A2", "2024-01-01", "c1", "ana", "pending", "f1", "2024-01-02"), ("A2", "2024-01-01", "c1", "ana", "Pagado", "f2", "2024-01-06"),  # after 5
        ("A2", "2024-01-01", "c1", "ana", "paid", "f3", "2024-01-08"),
        ("A3", "2024-01-01", "c1", "ana", "refunded", "f1", "2024-01-04"),  # seen for 3 days
        ("A4", "2024-01-04", "c1", "ana", "pending", "f1", "2024-01-05"),  # open on the last day, after 7
        ("A5", "2024-02-01", "c1", "ana", "paid", "f1", "2024-01-05"), ("A6", None, "c1", "ana", "paid", "f1", "2024-01-05"),  # left out
        (None, "2024-01-01", "c1", "ana", "paid", "f1", "2024-01-05"),
        ("B1", "2024-01-11", " ", "eva", "paid", "f4", "2024-01-11"),  # the only one without a code
    ])
    found = [tuple(r) for r in time_to_payment(lines).orderBy("customer_kind", "days").collect()]
    assert found == [("coded", 2, 4, 1, 0.75), ("coded", 5, 2, 1, 0.375), ("uncoded", 0, 1, 1, 0.0)]
    assert time_to_payment(lines.where("false")).collect() == []
