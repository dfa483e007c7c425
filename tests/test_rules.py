"""Edge vectors for every cleaning rule, one small DataFrame per rule."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from salesmart.functions import (
    calendar_columns,
    canonical_status,
    coerce_quantity,
    currency_label,
    date_key,
    derive_customer_id,
    impute_total,
    month_label,
    normalize_customer_id,
    normalize_customer_name,
    normalize_date,
    normalize_text,
    null_token,
    parse_money,
)
from salesmart.functions.text import NULL_TOKENS


def apply(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_null_tokens_are_exact(spark):
    tokens = list(NULL_TOKENS)
    assert len(tokens) == 19
    assert apply(spark, tokens, null_token) == [None] * 19
    kept = [" N/A", "none", "Null", "-", "0"]
    assert apply(spark, kept, null_token) == kept


def test_dates_default_and_swapped(spark):
    cases = {
        "2024/01/05": (dt.date(2024, 1, 5), dt.date(2024, 5, 1)),
        "2024.1.5": (dt.date(2024, 1, 5), dt.date(2024, 5, 1)),
        "20240105": (dt.date(2024, 1, 5), dt.date(2024, 5, 1)),
        "05/01/2024": (dt.date(2024, 1, 5), dt.date(2024, 1, 5)),
        "05-Jan-2024": (dt.date(2024, 1, 5), dt.date(2024, 1, 5)),
        "05-january-2024": (dt.date(2024, 1, 5), dt.date(2024, 1, 5)),
        "13/01/2024": (dt.date(2024, 1, 13), dt.date(2024, 1, 13)),
        "01/13/2024": (dt.date(2024, 1, 13), dt.date(2024, 1, 13)),
        "2024-13-01": (dt.date(2024, 1, 13), dt.date(2024, 1, 13)),
        "2024-01-20 10:30:00": (dt.date(2024, 1, 20), dt.date(2024, 1, 20)),
        "2024-01-20T10:30:00": (dt.date(2024, 1, 20), dt.date(2024, 1, 20)),
        "05/01/24": (dt.date(2005, 1, 24), dt.date(2005, 1, 24)),
        "13/01/99": (dt.date(1999, 1, 13), dt.date(1999, 1, 13)),
        "  2024-01-12\t": (dt.date(2024, 1, 12), dt.date(2024, 12, 1)),
        "2024-02-30": (None, None),
        "05-ene-2024": (None, None),
        "sin fecha": (None, None),
        "": (None, None),
        "Jan 5, 2024": (None, None),
        "2024-03": (None, None),
        "00/00/0000": (None, None),
        "N/A": (None, None),
        None: (None, None),
    }
    raw = list(cases)
    assert apply(spark, raw, normalize_date) == [cases[r][0] for r in raw]
    assert apply(spark, raw, lambda c: normalize_date(c, swap_year_first=True)) == [cases[r][1] for r in raw]


def test_money(spark):
    cases = {
        "$5.00": Decimal("5"), "$1,234.50": Decimal("1234.5"), "12 USD": Decimal("12"), "usd 7": Decimal("7"),
        "-$5": Decimal("-5"), "1e3": Decimal("1000"), "12,5": Decimal("125"), "1.234,56": Decimal("1.2346"),
        "Usd 5": None, "€5": None, "(5)": None, "NULL": None, "none": None, "$": None, "inf": None,
        "1_000": None, "consultar": None, "N/A": None, None: None, "1.271.465,34": None,
    }
    got = apply(spark, list(cases), parse_money)
    assert got == [None if v is None else v.quantize(Decimal("0.0001")) for v in cases.values()]


def test_quantity(spark):
    cases = {"2.9": 2, "-2.9": -2, "3.0": 3, "-4": -4, " 7 ": 7, "x": 0, "-": 0, "1,000": 0, "N/A": 0,
             None: 0, "1e2": 100, "99999999999": 0, ".5": 0, "+3": 3}
    assert apply(spark, list(cases), coerce_quantity) == list(cases.values())


def test_impute_total(spark):
    df = spark.createDataFrame(
        [(3, "8.5", None), (3, "8.5", "0"), (3, None, None), (3, "8.5", "99"), (-2, "10", None),
         (3, "0.333", None)],
        "q int, p string, t string")
    got = [r[0] for r in df.select(impute_total(F.col("q"), parse_money("p"), parse_money("t"))).collect()]
    assert got == [Decimal("25.50"), Decimal("25.50"), Decimal("0.00"), Decimal("99.00"), Decimal("-20.00"),
                   Decimal("1.00")]


def test_names_ids_and_keys(spark):
    assert apply(spark, [" ACME Corp ", None, "Nan", "  ", "ÑANDÚ", "Ferretería  Sur", "N/A"],
                 normalize_customer_name) == ["acme corp", "unknown", "unknown", "unknown", "ñandú",
                                              "ferretería  sur", "unknown"]
    assert apply(spark, [" c12 ", "", "  ", "nan", "-", "0", None], normalize_customer_id) == \
        ["C12", None, None, None, "-", "0", None]
    df = spark.createDataFrame([(None, "Globex"), (" ", None), ("c7", "x"), (None, " ACME Corp ")],
                               "i string, n string")
    got = [r[0] for r in df.select(derive_customer_id("i", "n")).collect()]
    assert got == ["C-0db734340b1ffdb7", "C-50d8b4a941c26b89", "C7", "C-7a4f5261b567f7c3"]


def test_text_and_status(spark):
    assert apply(spark, ["\tCable LED 2 m ", "nan", " ", None, "NaN", "Nan"], normalize_text) == \
        ["Cable LED 2 m", None, None, None, None, "Nan"]
    raw = ["PAGADO", "Processing", "Pago", "$", None, "canceled", " Completado", "refunded", "pendiente",
           "Cancelado", "paid x"]
    assert apply(spark, raw, canonical_status) == [
        "paid", "pending", "pending", "pending", "pending", "cancelled", "paid", "refunded", "pending",
        "pending", "pending"]


def test_labels(spark):
    nbsp = "\u00a0"
    got = apply(spark, [Decimal("1234567.5"), Decimal("0"), Decimal("-5"), None, Decimal("0.005")],
                currency_label, "decimal(28,3)")
    assert got == [f"${nbsp}1.234.567,50", f"${nbsp}0,00", f"-${nbsp}5,00", None, f"${nbsp}0,01"]
    df = spark.createDataFrame([(2024, 3)], "y int, m int")
    assert df.select(month_label("y", "m")).first()[0] == "2024-03"


def test_calendar_attributes(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, 1),), (dt.date(2024, 1, 1),), (dt.date(2024, 12, 31),)], "d date")
    cols = calendar_columns(F.col("d"))
    got = [tuple(r) for r in df.select(cols["week_of_year"], cols["day_of_week"], cols["is_weekend"],
                                       date_key("d")).collect()]
    assert got == [(1, 1, True, 20230101), (0, 2, False, 20240101), (52, 3, False, 20241231)]
