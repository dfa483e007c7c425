"""Load jobs: incremental loads, restarts, batch replay and reconciliation."""

import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from salesmart.operators.cleaning import clean_sales
from salesmart.plans import loads
from salesmart.plans.warehouse import Warehouse
from tests.conftest import rows_of

FACT = ["sale_id", "invoice_id", "customer_id", "product_id", "date_id", "qty", "total", "status"]


def new_warehouse(spark):
    name = f"wh_{uuid.uuid4().hex[:10]}"
    return Warehouse(spark, os.path.join(tempfile.mkdtemp(prefix="salesmart-wh-"), name), database=name).create()


def seeded(spark, folder):
    wh = new_warehouse(spark)
    for table in ("dim_customer", "dim_product", "dim_date", "fact_sales"):
        wh.append(table, spark.read.parquet(f"{folder}/wh_{table}.parquet"))
    return wh


@pytest.fixture(scope="module")
def small_export(spark, data_root):
    """Lines of four export days of the odd tables (nulls, repeats and re-exports included)."""
    raw = spark.read.parquet(os.path.join(data_root, "odd", "invoice_export.parquet"))
    days = [r[0] for r in raw.select(F.to_date("exported_at").alias("d")).distinct().orderBy("d").limit(4).collect()]
    return raw.where(F.to_date("exported_at").isin(days)).cache()


def test_incremental_load_continues_keys(spark, sf001):
    wh = seeded(spark, sf001)
    before = {t: wh.table(t).count() for t in ("dim_customer", "dim_product", "fact_sales")}
    max_sale = wh.table("fact_sales").agg(F.max("sale_id")).first()[0]
    export = spark.read.parquet(f"{sf001}/invoice_export.parquet")
    appended = loads.incremental_load(export, wh).toPandas()
    clean_n = clean_sales(export).count()
    assert len(appended) == clean_n
    assert sorted(appended["sale_id"]) == list(range(max_sale + 1, max_sale + 1 + clean_n))
    assert appended["product_id"].notna().all()
    assert wh.table("fact_sales").count() == before["fact_sales"] + clean_n
    # Every appended fact's customer and product now exist; stored rows are unchanged.
    for key, table in (("customer_id", "dim_customer"), ("product_id", "dim_product")):
        missing = wh.table("fact_sales").where(F.col("sale_id") > max_sale).join(wh.table(table), key, "left_anti")
        assert missing.count() == 0
    assert wh.table("fact_sales").where(F.col("sale_id") <= max_sale).count() == before["fact_sales"]


def test_rerun_only_appends_unrecognisable_rows(spark, small_export):
    wh = new_warehouse(spark)
    first = loads.reload_after_stop(small_export, wh).count()
    dims = {t: wh.table(t).count() for t in ("dim_customer", "dim_product", "dim_date")}
    second = loads.reload_after_stop(small_export, wh)
    null_ids = clean_sales(small_export).where(F.col("invoice_id").isNull()).count()
    assert first > 0
    assert second.count() == null_ids
    assert second.where(F.col("invoice_id").isNotNull()).count() == 0
    assert {t: wh.table(t).count() for t in dims} == dims


class StoppingWarehouse(Warehouse):
    """Appends half of the rows of one table, then fails."""

    stop_at = None

    def append(self, table, rows):
        if table == self.stop_at:
            self.stop_at = None
            super().append(table, rows.where(F.pmod(F.xxhash64(rows.columns[0]), F.lit(2)) == 0))
            raise RuntimeError("stopped")
        super().append(table, rows)


def contents(wh):
    return {table: sorted(rows_of(wh.table(table), *cols), key=repr) for table, cols in (
        ("fact_sales", FACT), ("dim_customer", ["customer_id", "customer_name"]),
        ("dim_product", ["product_id", "item_description"]), ("dim_date", ["date_id"]))}


@pytest.fixture(scope="module")
def one_run(spark, small_export):
    whole = new_warehouse(spark)
    loads.reload_after_stop(small_export, whole)
    return contents(whole)


@pytest.mark.parametrize("table", list(loads.TABLE_KEYS))
def test_a_load_stopped_within_any_append_ends_as_one_run(spark, small_export, one_run, table):
    plain = new_warehouse(spark)
    stopped = StoppingWarehouse(spark, plain.location, database=plain.database)
    stopped.stop_at = table
    with pytest.raises(RuntimeError, match="stopped"):
        loads.reload_after_stop(small_export, stopped)
    facts = loads.reload_after_stop(small_export, stopped)
    assert contents(stopped) == one_run
    assert facts.count() == len(one_run["fact_sales"])


def test_a_stopped_load_is_not_finished_under_other_rules(spark, small_export, one_run):
    plain = new_warehouse(spark)
    stopped = StoppingWarehouse(spark, plain.location, database=plain.database)
    stopped.stop_at = "fact_sales"
    with pytest.raises(RuntimeError, match="stopped"):
        loads.incremental_load(small_export, stopped)
    with pytest.raises(ValueError, match="swap_year_first=False"):
        loads.incremental_load(small_export, stopped, swap_year_first=True)
    loads.incremental_load(small_export, stopped)
    assert contents(stopped) == one_run


def test_another_export_after_a_stop_is_loaded_as_well(spark, small_export, one_run):
    plain = new_warehouse(spark)
    stopped = StoppingWarehouse(spark, plain.location, database=plain.database)
    stopped.stop_at = "fact_sales"
    with pytest.raises(RuntimeError, match="stopped"):
        loads.incremental_load(small_export, stopped)
    one = small_export.where("invoice_id is not null").limit(1)
    assert loads.incremental_load(one, stopped).count() == 1
    assert stopped.table("fact_sales").count() == len(one_run["fact_sales"]) + 1


def test_csv_files_with_different_headers_become_a_warehouse(spark):
    folder = tempfile.mkdtemp(prefix="salesmart-csv-")
    # Invoices made up for the test; the second file has its columns in another order and lacks some.
    with open(f"{folder}/a.csv", "w") as f:
        f.write("invoice_id,issue_date,customer_id,customer_name,item_description,qty,unit_price,total,status\n"
                'A1,2024-01-05,C1,Ana,"Pan, ""largo""",2,$3.50,,paid\nA2,,C2,Luis,,1,4,9,pending\n')
    with open(f"{folder}/b.csv", "w") as f:
        f.write("status,customer_name,total,invoice_id,qty\nPagado,ana,12,A1,5\n")
    wh = new_warehouse(spark)
    got = loads.csv_to_warehouse(spark, folder, f"{folder}_clean", wh).orderBy("sale_id").collect()
    assert [(r["invoice_id"], r["customer_name"], r["item_description"], r["issue_date"], r["qty"], float(r["total"]), r["status"]) for r in got] == [
        ("A1", "ana", "unknown", None, 5, 12.0, "paid"), ("A2", "luis", "unknown", None, 1, 9.0, "pending")]
    with pytest.raises(Exception):
        loads.csv_to_warehouse(spark, f"{folder}/missing", f"{folder}_clean", wh)


def test_replay_can_be_read_as_of_a_batch(spark, small_export):
    replayed, sequential = new_warehouse(spark), new_warehouse(spark)
    loads.load_batches_in_order(small_export, replayed)
    days = [r[0] for r in small_export.select(F.to_date("exported_at").alias("d")).distinct().orderBy("d").collect()]
    for day in days[:2]:
        loads.incremental_load(small_export.where(F.to_date("exported_at") == F.lit(day)), sequential)
    for table, cols in (("fact_sales", FACT), ("dim_customer", ["customer_id", "customer_name"]), ("dim_product", ["product_id", "item_description"]), ("dim_date", ["date_id"])):
        as_of = loads.warehouse_as_of(replayed, table, str(days[1]))
        assert sorted(rows_of(as_of, *cols), key=repr) == sorted(rows_of(sequential.table(table), *cols), key=repr), table


def test_batch_replay_equals_sequential_loads(spark, small_export):
    one_pass = loads.load_batches_in_order(small_export, new_warehouse(spark)).toPandas()
    sequential = new_warehouse(spark)
    days = [r[0] for r in small_export.select(F.to_date("exported_at").alias("d")).distinct().orderBy("d").collect()]
    for day in days:
        loads.incremental_load(small_export.where(F.to_date("exported_at") == F.lit(day)), sequential)
    expected = sorted(rows_of(sequential.table("fact_sales"), *FACT), key=repr)
    got = sorted([tuple(r) for r in one_pass[FACT].astype(object).where(one_pass[FACT].notna(), None)
                  .itertuples(index=False)], key=repr)
    assert got == expected


def test_etl_run_twice(spark, sf001):
    export = spark.read.parquet(f"{sf001}/invoice_export.parquet")
    wh = new_warehouse(spark)
    out = tempfile.mkdtemp(prefix="salesmart-etl-")
    first = dict(rows_of(loads.legacy_etl_run(export, f"{out}/clean", wh)))
    clean = clean_sales(export)
    assert first["fact_sales"] == clean.count()
    assert first["dim_customer"] == clean.select("customer_id").distinct().count()
    assert first["dim_date"] == clean.where("issue_date is not null").select("issue_date").distinct().count()
    assert first["dim_product"] == clean.select(F.coalesce("item_description", F.lit("unknown"))).distinct().count()
    second = dict(rows_of(loads.legacy_etl_run(export, f"{out}/clean", wh)))
    assert second == {**first, "fact_sales": 2 * first["fact_sales"]}
    written = spark.read.option("header", "true").csv(f"{out}/clean")
    assert written.count() == first["fact_sales"]


def test_reconciliation_laws(spark, sf001):
    export = spark.read.parquet(f"{sf001}/invoice_export.parquet")
    m = {r["measure"]: r["value"] for r in loads.load_reconciliation(spark, export).collect()}
    assert m["fact_rows"] == m["clean_rows"] and m["fact_total"] == m["clean_total"]
    assert m["monthly_total"] == m["dated_total"]
    assert m["orphan_keys"] == 0 and m["duplicate_keys"] == 0
    assert m["raw_rows"] == export.count()
