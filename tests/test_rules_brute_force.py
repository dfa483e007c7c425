"""Every distinct raw value of the odd tables through the Spark rules and through plain Python readings."""

import datetime as dt
import hashlib
import os
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from salesmart.operators import rules
from salesmart.operators.cleaning import BUSINESS_COLUMNS
from salesmart.functions.text import NULL_TOKENS, WHITE_SPACE

MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august", "september", "october",
          "november", "december"]
ORDER = ["yyyy-M-d", "yyyyMMdd", "d-M-yyyy", "M-d-yyyy", "yyyy-d-M", "yyyyddMM", "d-MMM-yyyy", "MMM-d-yyyy",
         "yyyy-MMM-d", "d-MMMM-yyyy", "MMMM-d-yyyy", "yyyy-MMMM-d", "yy-M-d", "d-M-yy", "M-d-yy"]
FIELD = {"yyyy": r"(?P<y>\d{4})", "yy": r"(?P<yy>\d{2})", "MMMM": r"(?P<mmmm>[A-Za-z]+)",
         "MMM": r"(?P<mmm>[A-Za-z]{3})", "MM": r"(?P<m>\d{2})", "M": r"(?P<m>\d{1,2})", "dd": r"(?P<d>\d{2})",
         "d": r"(?P<d>\d{1,2})"}


def to_regex(pattern):
    out, i = "", 0
    while i < len(pattern):
        for token in ("yyyy", "yy", "MMMM", "MMM", "MM", "M", "dd", "d"):
            if pattern.startswith(token, i):
                out += FIELD[token]
                i += len(token)
                break
        else:
            out += re.escape(pattern[i])
            i += 1
    return re.compile(out + r"\Z")


def py_strip(s):
    return s.strip(WHITE_SPACE)


def py_date(raw, swap=False):
    if raw is None or raw in NULL_TOKENS:
        return None
    s = py_strip(raw).split(" ")[0]
    s = re.sub(r"T[0-9].*$", "", s, flags=re.S).replace("/", "-").replace(".", "-")
    order = ["yyyy-d-M", "yyyyddMM"] + [p for p in ORDER if p not in ("yyyy-d-M", "yyyyddMM")] if swap else ORDER
    for p in order:
        m = to_regex(p).match(s)
        if not m:
            continue
        g = m.groupdict()
        year = int(g["y"]) if g.get("y") else (2000 + int(g["yy"]) if int(g["yy"]) < 70 else 1900 + int(g["yy"]))
        if g.get("mmmm"):
            if g["mmmm"].lower() not in MONTHS:
                continue
            month = MONTHS.index(g["mmmm"].lower()) + 1
        elif g.get("mmm"):
            if g["mmm"].lower() not in [x[:3] for x in MONTHS]:
                continue
            month = [x[:3] for x in MONTHS].index(g["mmm"].lower()) + 1
        else:
            month = int(g["m"])
        try:
            return dt.date(year, month, int(g["d"]))
        except ValueError:
            continue
    return None


def py_money(raw):
    if raw is None or raw in NULL_TOKENS:
        return None
    s = py_strip(raw)
    for noise in ("$", "USD", "usd", ",", " "):
        s = s.replace(noise, "")
    if s.upper() in ("", "NULL", "NONE", "NAN") or not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", s):
        return None
    try:
        v = Decimal(s).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal("1e14") else None


def py_qty(raw):
    if raw is None or raw in NULL_TOKENS:
        return 0
    s = py_strip(raw)
    if not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", s):
        return 0
    v = int(Decimal(s))
    return v if -2**31 <= v < 2**31 else 0


def py_name(raw):
    n = None if raw is None or raw in NULL_TOKENS else py_strip(raw).lower()
    return "unknown" if n in (None, "", "nan") else n


def py_code(raw):
    u = None if raw is None or raw in NULL_TOKENS else py_strip(raw).upper()
    return None if u in (None, "", "NAN") else u


@pytest.fixture(scope="module")
def odd(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "odd", "invoice_export.parquet"))


@pytest.mark.parametrize("swap", [False, True])
def test_dates(odd, swap):
    for raw, got in rules.normalize_dates(odd, swap_year_first=swap).collect():
        assert got == py_date(raw, swap), raw


def test_money(odd):
    for raw, got in rules.normalize_money(odd).collect():
        assert got == py_money(raw), raw


def test_quantities(odd):
    for raw, got in rules.coerce_quantity_report(odd).collect():
        assert got == py_qty(raw), raw


def test_customer_keys(odd):
    for code, name, got in rules.derive_customer_id_report(odd).collect():
        expected = py_code(code) or "C-" + hashlib.sha1(py_name(name).encode("utf-8")).hexdigest()[:16]
        assert got == expected, (code, name)


def test_null_tokens(odd):
    values = rules.null_tokens(odd, BUSINESS_COLUMNS).collect()
    assert all((v is None) == (r is None or r in NULL_TOKENS) for r, v in values)
