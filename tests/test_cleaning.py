"""De-duplication and ordering, checked against brute-force pandas versions."""

import os
import random

import pandas as pd
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from salesmart.operators.cleaning import (
    BUSINESS_COLUMNS,
    CLEAN_COLUMNS,
    clean_columns,
    clean_in_invoice_order,
    clean_sales,
    invoice_order,
    latest_lines,
    map_null_tokens,
)
from salesmart.operators.ordering import number_laid_out, number_rows
from salesmart.session import stage
from tests.conftest import rows_of

RAW = ", ".join(f"{c} string" for c in BUSINESS_COLUMNS) + ", export_file string, line_no bigint"


def line(invoice_id, file, no, qty="1", name="Acme"):
    return (invoice_id, "2024-01-05", None, name, "Widget", qty, "1", None, "paid", file, no)


def test_keep_last_per_invoice_and_null_ids(spark):
    rows = [line("A", "f1", 2, "1"), line("B", "f1", 3, "2"), line("A", "f2", 2, "3"),
            line(None, "f1", 4, "4"), line("NULL", "f1", 5, "5"), line("a", "f1", 6, "6"), line("A ", "f1", 7, "7")]
    got = set(rows_of(clean_sales(spark.createDataFrame(rows, RAW)), "invoice_id", "qty"))
    assert got == {("A", 3), ("A ", 7), ("B", 2), (None, 4), (None, 5), ("a", 6)}


def test_collapse_null_keys_keeps_the_last(spark):
    rows = [line(None, "f1", 2, "1"), line(None, "f2", 1, "2"), line("NULL", "f1", 9, "3"), line("X", "f1", 1)]
    got = set(rows_of(clean_sales(spark.createDataFrame(rows, RAW), collapse_null_keys=True), "invoice_id", "qty"))
    assert got == {("X", 1), (None, 2)}


def test_equal_id_less_lines_collapse_to_latest(spark):
    rows = [line(None, "f1", 2, "1"), line(None, "f3", 2, "1.0"), line(None, "f2", 8, " 1 ")]
    got = rows_of(clean_sales(spark.createDataFrame(rows, RAW)), "qty", "export_file", "line_no")
    assert got == [(1, "f3", 2)]


def test_number_rows_is_gap_free_and_ordered(spark):
    rnd = random.Random(7)
    data = [(rnd.choice(["b", "a", None, "c"]), rnd.randint(0, 20), i) for i in range(500)]
    df = spark.createDataFrame(data, "k string, v int, i int").repartition(5)
    for parts in (1, 3, 8):
        got = number_rows(df, [F.col("k").asc_nulls_last(), F.col("v")], partitions=parts).toPandas()
        assert sorted(got["position"]) == list(range(1, 501))
        got = got.sort_values("position")
        keys = list(zip(got["k"].fillna("~"), got["v"]))
        assert keys == sorted(keys)


def brute_force_clean(spark, raw: pd.DataFrame) -> pd.DataFrame:
    """Keep-last per id and collapse of equal id-less rows, done row by row in pandas."""
    tokens = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
              "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}
    raw = raw.copy()
    raw["invoice_id"] = raw["invoice_id"].map(lambda v: None if v is None or v in tokens else v)
    last = {}
    keep = []
    for idx, r in raw.iterrows():
        if r["invoice_id"] is None:
            keep.append(idx)
            continue
        pos = (r["export_file"], r["line_no"])
        if r["invoice_id"] not in last or pos >= last[r["invoice_id"]][0]:
            last[r["invoice_id"]] = (pos, idx)
    keep += [idx for _, idx in last.values()]
    survivors = raw.loc[sorted(keep)].reset_index(drop=True)
    cleaned = clean_columns(map_null_tokens(spark.createDataFrame(survivors))).toPandas()
    best = {}
    for _, r in cleaned.iterrows():
        key = tuple(None if pd.isna(r[c]) else str(r[c]) for c in BUSINESS_COLUMNS)
        pos = (r["export_file"], r["line_no"])
        if r["invoice_id"] is not None or key not in best or pos > best[key][0]:
            best[key if r["invoice_id"] is None else ("id", r["invoice_id"])] = (pos, r)
    return pd.DataFrame([r for _, r in best.values()])


def test_clean_sales_matches_brute_force_on_odd_rows(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "odd", "invoice_export.parquet"))
    sample = raw.orderBy("export_file", "line_no").limit(1500).toPandas()
    # Different lines of one invoice at the same source position may survive either way; leave them out.
    key = ["invoice_id", "export_file", "line_no"]
    distinct = sample.drop_duplicates()
    tied = distinct[distinct.duplicated(key, keep=False) & distinct["invoice_id"].notna()]
    sample = sample[~sample["invoice_id"].isin(set(tied["invoice_id"]))].reset_index(drop=True)
    ours = clean_sales(spark.createDataFrame(sample, raw.schema)).toPandas()
    theirs = brute_force_clean(spark, sample)

    def canon(df):
        out = df[list(CLEAN_COLUMNS)].astype(object).where(df[list(CLEAN_COLUMNS)].notna(), None)
        return sorted(tuple(str(v) for v in row) for row in out.itertuples(index=False))

    assert len(ours) == len(theirs)
    assert canon(ours) == canon(theirs)


def test_invoice_order_puts_null_ids_last(spark):
    df = spark.createDataFrame([("b", "f", 1), (None, "a", 1), ("B", "z", 1), ("a", "f", 2)],
                               "invoice_id string, export_file string, line_no bigint")
    got = rows_of(number_rows(df, invoice_order()).orderBy("position"), "invoice_id")
    assert got == [("B",), ("a",), ("b",), (None,)]


def test_cleaning_prepares_each_date_text_once(spark):
    rows = spark.range(1).select(*(F.col("id").cast("string").alias(c) for c in BUSINESS_COLUMNS))
    plan = clean_columns(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("translate(") == 1


def test_staged_rows_are_computed_by_methods_that_java_compiles(spark, monkeypatch):
    limits = []
    write = DataFrameWriter.parquet

    def noted(writer, *args, **kwargs):
        limits.append(int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")))
        write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    before = spark.conf.get("spark.sql.codegen.hugeMethodLimit")
    assert stage(spark.range(3), "numbers").count() == 3
    assert limits == [8000]
    assert spark.conf.get("spark.sql.codegen.hugeMethodLimit") == before


def test_rows_cleaned_in_invoice_order_are_those_of_the_cleaning_job(spark):
    rows = [line(f"A{k % 300:04d}", f"f{k % 7}", k, str(k)) for k in range(900)]
    rows += [line("A0150", "f8", k, str(k)) for k in range(60)]  # an id on more than one in a hundred lines
    rows += [line(None, f"f{k % 3}", k, str(k % 40)) for k in range(80)]
    export = spark.createDataFrame(rows, RAW).repartition(6)
    for legacy in (False, True):
        got = rows_of(number_laid_out(clean_in_invoice_order(export, legacy, legacy)).orderBy("position"))
        expected = rows_of(number_rows(clean_sales(export, legacy, legacy), invoice_order()).orderBy("position"))
        assert got == expected
        assert [r[-1] for r in got] == list(range(1, len(got) + 1))


def test_lines_are_moved_once_to_find_the_last_of_each_invoice_in_order(spark):
    export = spark.createDataFrame([line(f"A{k:04d}", "f1", k) for k in range(500)], RAW)
    plan = latest_lines(export)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
