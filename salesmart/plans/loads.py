"""Load jobs: the batch ETL run, incremental and restartable loads, batch replay, reconciliation.

A load fixes all it will append before it appends anything: the clean rows are numbered in invoice
order once, new keys are numbered from that layout, and the rows for the four tables are written to the
warehouse's load journal. Only then are the dimensions appended, followed by the facts. A load that
stopped half-way is finished from the journal by the next one: rows whose keys are stored already are
passed over, so a stop at any point leaves nothing twice and nothing out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import date_key
from salesmart.operators.cleaning import CLEAN_COLUMNS, clean_in_invoice_order, clean_sales, invoice_order
from salesmart.operators.metrics import sales_by_month
from salesmart.operators.ordering import number_laid_out, number_rows
from salesmart.operators.quality import foreign_key_check, profile_columns, profile_table, unique_key_check
from salesmart.operators.star import (
    FACT_COLUMNS,
    dim_customer,
    dim_date,
    dim_product,
    fact_measures,
    fact_rows,
    first_seen_products,
    insert_if_absent,
    lookup_product_key,
    positioned_sales,
    with_product_key,
)
from salesmart.plans.warehouse import Warehouse
from salesmart.session import kept, stage
from salesmart.sources.export import csv_scan, write_csv
from salesmart.sources.parts import Parts

# The star tables in the order they are appended, with their keys.
TABLE_KEYS = {"dim_customer": "customer_id", "dim_product": "product_id", "dim_date": "date_id", "fact_sales": "sale_id"}


def _scalar(df: DataFrame, expr: Column) -> int:
    return int(df.agg(F.coalesce(expr, F.lit(0)).alias("v")).first()["v"])


def export_mark(export: DataFrame, **rules) -> str:
    """A text that is the same for the same lines in any order, followed by the rules they are loaded under."""
    line = F.pmod(F.xxhash64(*export.columns), F.lit(1 << 40)).cast("decimal(38,0)")
    lines = "/".join(str(v) for v in export.agg(F.count(F.lit(1)), F.sum(line)).first())
    return f"{lines} {', '.join(f'{name}={value}' for name, value in rules.items())}"


def plan_load(positioned: DataFrame, warehouse: Warehouse, skip_existing: bool = False,
              carry=()) -> dict[str, DataFrame]:
    """Everything a load of ``positioned`` clean rows appends to ``warehouse``, by table.

    With ``skip_existing``, facts of stored invoices are left out; the dimensions still come from all
    rows. ``carry`` names extra columns of the clean rows to keep on the facts.
    """
    stored_p = warehouse.table("dim_product")
    stored_f = warehouse.table("fact_sales")
    customers = insert_if_absent(dim_customer(positioned), warehouse.table("dim_customer"), "customer_id")
    # Products: stored ones resolve to their smallest key, unseen ones are numbered after the largest.
    known = stage(lookup_product_key(first_seen_products(positioned), stored_p), "known_products")
    next_product = _scalar(stored_p, F.max("product_id")) + 1
    unseen = known.where(F.col("product_id").isNull()).drop("product_id")
    products = number_rows(unseen, [F.col("first_position")], "product_id", start=next_product) \
        .select("product_id", "item_description")
    keys = known.where(F.col("product_id").isNotNull()).select("item_description", "product_id") \
        .unionByName(products.select("item_description", "product_id"))
    dates = insert_if_absent(dim_date(positioned), warehouse.table("dim_date"), "date_id")
    rows = positioned
    if skip_existing:
        loaded = stored_f.select("invoice_id").where(F.col("invoice_id").isNotNull())
        fresh = positioned.join(loaded, "invoice_id", "left_anti").drop("position")
        rows = number_rows(fresh, invoice_order(), "position")
    first_sale = _scalar(stored_f, F.max("sale_id")) + 1
    facts = (with_product_key(rows, keys)
             .select((F.lit(first_sale) - 1 + F.col("position")).cast("bigint").alias("sale_id"),
                     "invoice_id", "customer_id", "product_id",
                     date_key("issue_date").alias("date_id"), *fact_measures(), *carry))
    return {"dim_customer": customers, "dim_product": products, "dim_date": dates, "fact_sales": facts}


class LoadJournal:
    """What each load of a warehouse appends, kept under ``_loads`` in the warehouse's folder."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.parts = Parts(self.spark, f"{warehouse.location}/_loads")

    def unfinished(self) -> tuple[int, str] | None:
        """The number and mark of a load that was planned but not finished."""
        planned, done = self.parts.complete("planned"), self.parts.complete("done")
        left = [n for n in planned if n not in done]
        return (left[0], self.spark.read.parquet(planned[left[0]]).first()["mark"]) if left else None

    def plan(self, tables: dict[str, DataFrame], mark: str) -> int:
        """Write down all rows of a new load; returns its number."""
        number = max(self.parts.complete("planned"), default=-1) + 1
        # A load that stopped while it was planned has left parts of its own plan; they don't fit this one.
        while any(number in self.parts.complete(table) for table in TABLE_KEYS):
            number += 1
        for table, rows in tables.items():
            self.parts.write(table, number, rows)
        self._note("planned", number, mark)
        return number

    def rows(self, table: str, number: int) -> DataFrame:
        return self.spark.read.parquet(self.parts.complete(table)[number])

    def apply(self, number: int, again: bool = False) -> DataFrame:
        """Append the rows of a load, dimensions first; ``again`` passes over those stored already."""
        for table, key in TABLE_KEYS.items():
            rows = self.rows(table, number)
            if again:
                self.spark.catalog.refreshTable(self.warehouse.name(table))
                rows = rows.join(self.warehouse.table(table).select(key), key, "left_anti")
            columns = FACT_COLUMNS if table == "fact_sales" else rows.columns
            self.warehouse.append(table, rows.select(*columns))
        self._note("done", number, "")
        return self.rows("fact_sales", number)

    def _note(self, kind: str, number: int, mark: str) -> None:
        self.parts.write(kind, number, self.spark.range(1).select(F.lit(mark).alias("mark")))


def load_rows(positioned: DataFrame, warehouse: Warehouse, mark: str, skip_existing: bool = False, carry=()) -> DataFrame:
    """Plan and apply one load; returns the facts appended."""
    journal = LoadJournal(warehouse)
    return journal.apply(journal.plan(plan_load(positioned, warehouse, skip_existing, carry), mark))


def finish_stopped_load(warehouse: Warehouse, mark: str) -> DataFrame | None:
    """Finish a load that stopped half-way, if there is one; returns its facts if it was of the same export.

    If it loaded the same export under other rules, this is an error: the rows would not be those asked for.
    """
    journal = LoadJournal(warehouse)
    if (left := journal.unfinished()) is None:
        return None
    (lines, _, rules), (asked_lines, _, asked_rules) = left[1].partition(" "), mark.partition(" ")
    if lines == asked_lines and rules != asked_rules:
        raise ValueError(f"a stopped load of this export used other rules ({rules}); repeat it with those to finish it")
    facts = journal.apply(left[0], again=True)
    return facts if left[1] == mark else None


def incremental_load(export: DataFrame, warehouse: Warehouse, skip_existing: bool = False,
                     swap_year_first: bool = False, collapse_null_keys: bool = False) -> DataFrame:
    """Load an export on top of the stored warehouse and return the facts appended.

    Unseen customers, products and dates are inserted, stored rows are never changed, and facts
    are appended after the dimensions. With ``skip_existing`` invoices already in the fact table
    (by non-null invoice id) are not appended again. If the last load stopped half-way it is finished
    first; if it was of this same export, that is all there is to do.
    """
    warehouse.create()
    mark = export_mark(export, swap_year_first=swap_year_first, collapse_null_keys=collapse_null_keys)
    if (facts := finish_stopped_load(warehouse, mark)) is not None:
        return facts
    return load_rows(positioned_sales(export, swap_year_first, collapse_null_keys), warehouse, mark, skip_existing)


def reload_after_stop(export: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Rerun a load safely: invoices already in the warehouse are skipped; returns the facts appended."""
    return incremental_load(export, warehouse, skip_existing=True)


def legacy_etl_run(export: DataFrame, clean_path: str, warehouse: Warehouse, report_path: str | None = None,
                   swap_year_first: bool = False, collapse_null_keys: bool = False) -> DataFrame:
    """The whole batch job: profile, clean, write the clean CSV, load the star; returns row counts.

    The profiles of the raw export are written as JSON next to the clean file (or to
    ``report_path``). Running it again on the same export leaves the dimensions unchanged and
    appends the facts again, unless the run before stopped half-way; then it is finished.
    """
    report_path = report_path or clean_path.rstrip("/") + "_profile"
    profile_table(export).write.mode("overwrite").json(f"{report_path}/profile_table")
    profile_columns(export).write.mode("overwrite").json(f"{report_path}/profile_columns")
    clean_and_load(export, clean_path, warehouse, swap_year_first, collapse_null_keys)
    return warehouse.row_counts()


def clean_and_load(export: DataFrame, clean_path: str, warehouse: Warehouse, swap_year_first: bool = False,
                   collapse_null_keys: bool = False, latest: DataFrame | None = None) -> None:
    """Clean an export, write the clean CSV and load the star, under the current or the legacy rules.

    ``latest`` gives the export's ``latest_lines`` when they are at hand.
    """
    with kept(clean_in_invoice_order(export, swap_year_first, collapse_null_keys, latest)) as clean:
        write_csv(clean.select(*CLEAN_COLUMNS), clean_path)
        positioned = number_laid_out(clean)
    warehouse.create()
    mark = export_mark(export, swap_year_first=swap_year_first, collapse_null_keys=collapse_null_keys)
    if finish_stopped_load(warehouse, mark) is None:
        load_rows(positioned, warehouse, mark)


def csv_to_warehouse(spark: SparkSession, csv_path: str, clean_path: str, warehouse: Warehouse,
                     swap_year_first: bool = False, collapse_null_keys: bool = False) -> DataFrame:
    """From a folder of headed CSV exports to a clean file and a loaded star schema, in one call.

    File name and row in the file are the source order. Returns the stored facts with their customer's
    name, product description and date.
    """
    scanned = csv_scan(spark, csv_path)
    export = stage(scanned.withColumnsRenamed({"src_file": "export_file", "src_row": "line_no"})
                   .withColumn("exported_at", F.lit(None).cast("timestamp")), "csv_export")
    legacy_etl_run(export, clean_path, warehouse, swap_year_first=swap_year_first, collapse_null_keys=collapse_null_keys)
    return (warehouse.table("fact_sales")
            .join(warehouse.table("dim_customer").select("customer_id", "customer_name"), "customer_id", "left")
            .join(warehouse.table("dim_product").select("product_id", "item_description"), "product_id", "left")
            .join(warehouse.table("dim_date").select("date_id", F.col("date").alias("issue_date")), "date_id", "left")
            .select("sale_id", "invoice_id", "customer_id", "customer_name", "item_description", "issue_date", "qty", "total", "status"))


def load_batches_in_order(export: DataFrame, warehouse: Warehouse,
                          batch_day: Column | None = None) -> DataFrame:
    """Replay the export as daily batches loaded in day order into an empty warehouse, in one pass.

    Loading batch after batch with insert-if-absent dimensions is the same as one load in which
    every row is placed by (batch day, invoice order within its batch): a product's key, a
    customer's kept name and a fact's sale_id only depend on that order. So each batch is cleaned
    on its own (keep-last and collapse within the batch), all batches are numbered together, and
    the warehouse is written once. The batch day of each fact, and the first one of each dimension row,
    are written beside it, so that ``warehouse_as_of`` can read the state after any batch.
    Returns the final facts.
    """
    if batch_day is None:
        # The UTC calendar day, whatever the session's time zone.
        zone = export.sparkSession.conf.get("spark.sql.session.timeZone")
        batch_day = F.to_date(F.to_utc_timestamp(F.col("exported_at"), zone))
    batched = export.withColumn("batch_day", batch_day)
    clean = clean_sales(batched, group_by=("batch_day",))
    order = [F.col("batch_day").asc()] + invoice_order()
    positioned = number_rows(stage(clean, "clean_batches"), order, "position")
    warehouse.create()
    facts = load_rows(positioned, warehouse, export_mark(export, by_batch=True), carry=("batch_day",))
    facts.select("sale_id", "batch_day").write.mode("append").parquet(f"{warehouse.location}/batch_of_fact_sales")
    for table, key in list(TABLE_KEYS.items())[:3]:
        days = facts.where(F.col(key).isNotNull()).groupBy(key).agg(F.min("batch_day").alias("batch_day"))
        days.write.mode("append").parquet(f"{warehouse.location}/batch_of_{table}")
    return facts.select("sale_id", "batch_day", *[c for c in FACT_COLUMNS if c != "sale_id"])


def warehouse_as_of(warehouse: Warehouse, table: str, day: str) -> DataFrame:
    """A star table as it was after the batch of ``day`` (ISO date) in a replay."""
    batches = warehouse.spark.read.parquet(f"{warehouse.location}/batch_of_{table}")
    known = batches.where(F.col("batch_day") <= F.to_date(F.lit(day))).select(TABLE_KEYS[table])
    return warehouse.table(table).join(known, TABLE_KEYS[table], "left_semi")


def load_reconciliation(spark: SparkSession, export: DataFrame) -> DataFrame:
    """Counts and totals from raw lines through clean rows to a fresh star schema, one row per measure."""
    positioned = positioned_sales(export)
    customers = stage(dim_customer(positioned), "customers")
    products = stage(dim_product(positioned), "products")
    dates = stage(dim_date(positioned), "dates")
    facts = stage(fact_rows(positioned, products), "facts")
    tables = {"wh_dim_customer": customers, "wh_dim_product": products, "wh_dim_date": dates,
              "wh_fact_sales": facts}
    amount = "decimal(38,2)"

    def measures(df: DataFrame, **values: Column) -> DataFrame:
        """One row for each value, all taken in one aggregate."""
        found = df.agg(*(F.coalesce(v, F.lit(0)).cast(amount).alias(k) for k, v in values.items()))
        return found.select(F.explode(F.array(*(F.struct(F.lit(k).alias("measure"), F.col(k).alias("value")) for k in values))).alias("m")).select("m.*")

    rows = F.count(F.lit(1))
    parts = [
        measures(export, raw_rows=rows),
        measures(positioned, clean_rows=rows, clean_total=F.sum("total"), dated_total=F.sum(F.when(F.col("issue_date").isNotNull(), F.col("total")))),
        measures(facts, fact_rows=rows, fact_total=F.sum("total")),
        measures(customers, customers=rows),
        measures(products, products=rows),
        measures(dates, dates=rows),
        measures(sales_by_month(facts, dates), monthly_total=F.sum("total")),
        measures(foreign_key_check(facts, customers, products, dates), orphan_keys=rows),
        measures(unique_key_check(tables), duplicate_keys=rows),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
