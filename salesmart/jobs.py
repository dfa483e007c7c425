"""Ready-made jobs over a folder of Parquet tables, each a function of (spark, data_dir).

The folder holds ``invoice_export.parquet`` (raw export lines), the stored warehouse
``wh_fact_sales``, ``wh_dim_customer``, ``wh_dim_product`` and ``wh_dim_date``, and the request
tables ``customer_merge`` and ``key_purge``. Jobs that write put their output in a new folder under
the session's shared checkpoint location and return what they wrote or a report of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import (
    cleaning,
    customers,
    dependencies,
    maintenance,
    metrics,
    payments,
    quality,
    receivables,
    repair,
    rules,
    star,
)
from salesmart.plans import loads, revisions
from salesmart.plans.dashboard import dashboard_metrics
from salesmart.plans.file_profiles import FileProfiles
from salesmart.plans.monthly_facts import MonthlyFacts
from salesmart.plans.warehouse import Warehouse, warehouse_setup
from salesmart.session import run_folder, stage
from salesmart.sources import export as export_io
from salesmart.sources.publication import Database, publish_tables
from salesmart.sources.publish import STAR_TABLES, jdbc_row_counts, write_jdbc

AMOUNT = "decimal(28,2)"


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return export_io.read_table(spark, data_dir, name)


def _export(spark, data_dir):
    return export_io.read_export(spark, data_dir)


def _stored(spark, data_dir) -> dict[str, DataFrame]:
    return {n: _t(spark, data_dir, n) for n in ("wh_dim_customer", "wh_dim_product", "wh_dim_date", "wh_fact_sales")}


def _clean(spark, data_dir, **kw) -> DataFrame:
    return cleaning.clean_sales(_export(spark, data_dir), **kw)


def _warehouse(spark: SparkSession, name: str, stored: dict[str, DataFrame] | None = None) -> Warehouse:
    """A new warehouse under the shared checkpoint location, holding ``stored`` tables when given."""
    folder = run_folder(spark, name)
    wh = Warehouse(spark, folder, database=folder.rsplit("/", 1)[-1].replace("-", "_")).create()
    if stored:
        for table, df in stored.items():
            wh.append(table, df)
    return wh


def _stored_warehouse(spark, data_dir, name: str) -> Warehouse:
    s = _stored(spark, data_dir)
    return _warehouse(spark, name, {"dim_customer": s["wh_dim_customer"], "dim_product": s["wh_dim_product"],
                                    "dim_date": s["wh_dim_date"], "fact_sales": s["wh_fact_sales"]})


# ---- rule reports over the raw export -------------------------------------------------------

def null_tokens(spark, data_dir):
    return rules.null_tokens(_export(spark, data_dir))


def normalize_dates(spark, data_dir):
    return rules.normalize_dates(_export(spark, data_dir))


def normalize_dates_swap_year_first(spark, data_dir):
    return rules.normalize_dates(_export(spark, data_dir), swap_year_first=True)


def normalize_money(spark, data_dir):
    return rules.normalize_money(_export(spark, data_dir))


def coerce_quantity(spark, data_dir):
    return rules.coerce_quantity_report(_export(spark, data_dir))


def impute_total(spark, data_dir):
    return rules.impute_total_report(_export(spark, data_dir))


def normalize_customer_name(spark, data_dir):
    return rules.normalize_customer_name_report(_export(spark, data_dir))


def normalize_customer_id(spark, data_dir):
    return rules.normalize_customer_id_report(_export(spark, data_dir))


def derive_customer_id(spark, data_dir):
    return rules.derive_customer_id_report(_export(spark, data_dir))


def normalize_text(spark, data_dir):
    return rules.normalize_text_report(_export(spark, data_dir))


def canonical_status(spark, data_dir):
    return rules.canonical_status_report(_export(spark, data_dir))


# ---- cleaning -------------------------------------------------------------------------------

def clean_sales(spark, data_dir):
    return _clean(spark, data_dir)


def clean_sales_collapse_null_keys(spark, data_dir):
    return _clean(spark, data_dir, collapse_null_keys=True)


def dedup_keep_last(spark, data_dir):
    raw = cleaning.map_null_tokens(_export(spark, data_dir), ["invoice_id"])
    keyed = cleaning.keep_last_per_key(raw, "invoice_id")
    return keyed.unionByName(raw.where(F.col("invoice_id").isNull()))


def dedup_exact(spark, data_dir):
    return cleaning.collapse_equal_rows(_export(spark, data_dir), cleaning.BUSINESS_COLUMNS)


def sort_by_invoice(spark, data_dir):
    positioned = star.positioned_sales(_export(spark, data_dir))
    return positioned.select("position", *[c for c in cleaning.CLEAN_COLUMNS if c != "exported_at"])


def sales_by_month_from_raw(spark, data_dir):
    return star.monthly_totals(_clean(spark, data_dir))


# ---- profiles and reports over the raw export -----------------------------------------------

def profile_table(spark, data_dir):
    return quality.profile_table(_export(spark, data_dir))


def profile_columns(spark, data_dir):
    return quality.profile_columns(_export(spark, data_dir))


def approx_profile_columns(spark, data_dir):
    return quality.approx_profile_columns(_export(spark, data_dir))


def profile_by_period(spark, data_dir):
    """Profile every export file once, and derive the profile of each month, each year and the whole."""
    profiles = FileProfiles(spark, run_folder(spark, "file_profiles"))
    profiles.add(_export(spark, data_dir))
    return profiles.by_period()


def parse_failure_report(spark, data_dir):
    return quality.parse_failure_report(_export(spark, data_dir))


def quarantine_export_lines(spark, data_dir):
    """Write the lines that the stores should correct and resend to a quarantine table, and read it back."""
    found = quality.lines_to_correct(_export(spark, data_dir))
    rest = [c for c in found.columns if c not in cleaning.SOURCE_COLUMNS]
    return stage(found.select(*cleaning.SOURCE_COLUMNS, *rest), "quarantine")


def missing_invoice_numbers(spark, data_dir):
    return quality.missing_invoice_numbers(_export(spark, data_dir), _t(spark, data_dir, "wh_fact_sales"))


def duplicate_invoice_report(spark, data_dir):
    return quality.duplicate_invoice_report(_export(spark, data_dir))


def customer_name_conflicts(spark, data_dir):
    return quality.customer_name_conflicts(_clean(spark, data_dir))


def column_dependencies(spark, data_dir):
    """Report the dependencies among the clean columns, and write the rows that break them."""
    found, breaking = dependencies.column_dependencies(_clean(spark, data_dir), list(cleaning.BUSINESS_COLUMNS))
    breaking.write.parquet(f"{run_folder(spark, 'dependencies')}/breaking_rows")
    return found


def export_lateness(spark, data_dir):
    return quality.export_lateness(_clean(spark, data_dir))


def export_lateness_by_point_of_sale(spark, data_dir):
    return quality.export_lateness(_clean(spark, data_dir), by_point_of_sale=True)


# ---- star schema from the export ------------------------------------------------------------

def dim_customer(spark, data_dir):
    clean = _clean(spark, data_dir)
    return (clean.groupBy("customer_id")
            .agg(quality.first_in_invoice_order("customer_name").alias("customer_name")))


def dim_product(spark, data_dir):
    return star.dim_product(star.positioned_sales(_export(spark, data_dir)))


def dim_date(spark, data_dir):
    return star.dim_date(_clean(spark, data_dir))


def fact_sales(spark, data_dir):
    return star.fact_sales(_clean(spark, data_dir))


def lookup_product_key(spark, data_dir):
    texts = _clean(spark, data_dir).select(star.product_text().alias("item_description")).distinct()
    return star.lookup_product_key(texts, _t(spark, data_dir, "wh_dim_product"))


def lookup_product_key_ci(spark, data_dir):
    texts = _clean(spark, data_dir).select(star.product_text().alias("item_description")).distinct()
    return star.lookup_product_key(texts, _t(spark, data_dir, "wh_dim_product"), case_and_accent_insensitive=True)


def surrogate_keys(spark, data_dir):
    positioned = star.positioned_sales(_export(spark, data_dir))
    return star.new_products(positioned, _t(spark, data_dir, "wh_dim_product"))


def insert_if_absent(spark, data_dir):
    return star.insert_if_absent(dim_customer(spark, data_dir), _t(spark, data_dir, "wh_dim_customer"),
                                 "customer_id")


def calendar_attributes(spark, data_dir):
    return star.calendar_attributes(_t(spark, data_dir, "wh_dim_date"))


# ---- metrics over the stored warehouse ------------------------------------------------------

def sales_by_month(spark, data_dir):
    return metrics.sales_by_month(_t(spark, data_dir, "wh_fact_sales"), _t(spark, data_dir, "wh_dim_date"))


def top_customers(spark, data_dir):
    return metrics.top_customers(_t(spark, data_dir, "wh_fact_sales"), _t(spark, data_dir, "wh_dim_customer"))


def pending_summary(spark, data_dir):
    return metrics.pending_summary(_t(spark, data_dir, "wh_fact_sales"))


def approx_pending_summary(spark, data_dir):
    return metrics.approx_pending_summary(_t(spark, data_dir, "wh_fact_sales"))


def vw_sales_by_month(spark, data_dir):
    return metrics.vw_sales_by_month(_t(spark, data_dir, "wh_fact_sales"), _t(spark, data_dir, "wh_dim_date"))


def vw_top_customers(spark, data_dir):
    return metrics.vw_top_customers(_t(spark, data_dir, "wh_fact_sales"), _t(spark, data_dir, "wh_dim_customer"))


def vw_pending_payments(spark, data_dir):
    return metrics.vw_pending_payments(_t(spark, data_dir, "wh_fact_sales"))


def vw_top_products(spark, data_dir):
    return metrics.vw_top_products(_t(spark, data_dir, "wh_fact_sales"), _t(spark, data_dir, "wh_dim_product"))


def top_products_k(spark, data_dir):
    return metrics.top_products_k(_t(spark, data_dir, "wh_fact_sales"), _t(spark, data_dir, "wh_dim_product"))


def unpaid_filter(spark, data_dir):
    return metrics.unpaid_filter(_t(spark, data_dir, "wh_fact_sales"))


def pending_filter(spark, data_dir):
    return metrics.pending_filter(_t(spark, data_dir, "wh_fact_sales"))


def receivables_by_customer(spark, data_dir):
    return metrics.receivables_by_customer(_t(spark, data_dir, "wh_fact_sales"),
                                           _t(spark, data_dir, "wh_dim_customer"))


def revenue_trend_labels(spark, data_dir):
    return metrics.revenue_trend_labels(_t(spark, data_dir, "wh_fact_sales"), _t(spark, data_dir, "wh_dim_date"))


def product_sales_trend(spark, data_dir):
    return metrics.product_sales_trend(_t(spark, data_dir, "wh_fact_sales"), _t(spark, data_dir, "wh_dim_product"),
                                       _t(spark, data_dir, "wh_dim_date"))


def unusual_product_months(spark, data_dir):
    return metrics.unusual_product_months(_t(spark, data_dir, "wh_fact_sales"), _t(spark, data_dir, "wh_dim_product"),
                                          _t(spark, data_dir, "wh_dim_date"))


def receivables_history(spark, data_dir):
    return receivables.receivables_history(_export(spark, data_dir))


def time_to_payment(spark, data_dir):
    return payments.time_to_payment(_export(spark, data_dir))


def dashboard_metrics_json(spark, data_dir):
    return dashboard_metrics(_t(spark, data_dir, "wh_fact_sales"), _t(spark, data_dir, "wh_dim_date"),
                             _t(spark, data_dir, "wh_dim_customer"), run_folder(spark, "dashboard"))


# ---- warehouse checks -----------------------------------------------------------------------

def table_row_counts(spark, data_dir):
    s = _stored(spark, data_dir)
    return quality.table_row_counts({"dim_customer": s["wh_dim_customer"], "dim_product": s["wh_dim_product"],
                                     "dim_date": s["wh_dim_date"], "fact_sales": s["wh_fact_sales"]})


def foreign_key_check(spark, data_dir):
    s = _stored(spark, data_dir)
    return quality.foreign_key_check(s["wh_fact_sales"], s["wh_dim_customer"], s["wh_dim_product"],
                                     s["wh_dim_date"])


def unique_key_check(spark, data_dir):
    return quality.unique_key_check(_stored(spark, data_dir))


def column_constraint_check(spark, data_dir):
    return quality.column_constraint_check(_stored(spark, data_dir))


# ---- maintenance: new tables from the stored ones --------------------------------------------

def restrict_delete(spark, data_dir):
    s = _stored(spark, data_dir)
    report, customers, products = maintenance.restrict_delete(
        _t(spark, data_dir, "key_purge"), s["wh_dim_customer"], s["wh_dim_product"], s["wh_fact_sales"])
    out = run_folder(spark, "restrict_delete")
    customers.write.parquet(f"{out}/dim_customer")
    products.write.parquet(f"{out}/dim_product")
    return report


def customer_merge_chains(spark, data_dir):
    return maintenance.resolve_rekey_chains(_t(spark, data_dir, "customer_merge"))


def cascade_rekey(spark, data_dir):
    s = _stored(spark, data_dir)
    report, customers, facts = maintenance.cascade_rekey(
        _t(spark, data_dir, "customer_merge"), s["wh_dim_customer"], s["wh_fact_sales"])
    out = run_folder(spark, "cascade_rekey")
    report = stage(report, "cascade_rekey_report")
    customers.write.parquet(f"{out}/dim_customer")
    facts.write.parquet(f"{out}/fact_sales")
    return report


def link_uncoded_customers(spark, data_dir):
    """Link customers without a code, and write the clean invoices with their new ids."""
    clean = stage(_clean(spark, data_dir), "clean")
    links = stage(customers.link_uncoded_customers(clean), "customer_links")
    customers.with_linked_customers(clean, links).write.parquet(f"{run_folder(spark, 'linked_customers')}/clean_sales")
    return links


def repair_warehouse(spark, data_dir):
    """Write repaired copies of the stored tables and return the facts."""
    s = _stored(spark, data_dir)
    tables = repair.repair_star(s["wh_fact_sales"], s["wh_dim_customer"], s["wh_dim_product"], s["wh_dim_date"])
    out = run_folder(spark, "repaired")
    for name, rows in tables.items():
        rows.write.parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/fact_sales")


def store_facts_by_month(spark, data_dir):
    """Write the stored facts anew, apart by invoice month, and read them back."""
    stored = MonthlyFacts(spark, run_folder(spark, "monthly_facts"))
    stored.store(_t(spark, data_dir, "wh_fact_sales"))
    return stored.read()


# ---- load jobs ------------------------------------------------------------------------------

def load_reconciliation(spark, data_dir):
    return loads.load_reconciliation(spark, _export(spark, data_dir))


def legacy_etl_run(spark, data_dir):
    out = run_folder(spark, "etl")
    wh = Warehouse(spark, f"{out}/warehouse", database=out.rsplit("/", 1)[-1].replace("-", "_"))
    return loads.legacy_etl_run(_export(spark, data_dir), f"{out}/clean_csv", wh)


def clean_csv_sink(spark, data_dir):
    out = run_folder(spark, "clean_csv")
    positioned = star.positioned_sales(_export(spark, data_dir))
    export_io.write_clean_csv(positioned, out)
    return export_io.read_csv_text(spark, out)


def incremental_load(spark, data_dir):
    wh = _stored_warehouse(spark, data_dir, "incremental")
    return loads.incremental_load(_export(spark, data_dir), wh)


def reload_after_stop(spark, data_dir):
    wh = _stored_warehouse(spark, data_dir, "reload")
    return loads.reload_after_stop(_export(spark, data_dir), wh)


def load_batches_in_order(spark, data_dir):
    wh = _warehouse(spark, "batches")
    return loads.load_batches_in_order(_export(spark, data_dir), wh)


def merge_export_into_warehouse(spark, data_dir):
    wh = _stored_warehouse(spark, data_dir, "before_merge")
    return revisions.merge_export(_export(spark, data_dir), wh, _warehouse(spark, "merged"))


def refresh_dashboard(spark, data_dir):
    """Merge the export into the stored warehouse, repair the result, and produce the dashboard's records from it."""
    return revisions.refresh_dashboard(_export(spark, data_dir), _stored_warehouse(spark, data_dir, "before_refresh"),
                                       _warehouse(spark, "merging"), _warehouse(spark, "refreshed"), run_folder(spark, "dashboard"))


def legacy_mode_comparison(spark, data_dir):
    return revisions.compare_legacy_rules(_export(spark, data_dir), run_folder(spark, "comparison"),
                                          _warehouse(spark, "legacy_rules"), _warehouse(spark, "corrected_rules"))


def warehouse_setup_job(spark, data_dir):
    wh = _warehouse(spark, "setup", {"dim_date": _t(spark, data_dir, "wh_dim_date")})
    return warehouse_setup(wh)


def _private_database(spark: SparkSession) -> str:
    """The address of a new database in the memory of this process, which only suits a local run."""
    return f"jdbc:derby:memory:{run_folder(spark, 'jdbc').rsplit('/', 1)[-1].replace('-', '_')};create=true"


def publish_warehouse(spark, data_dir, url: str | None = None, properties: dict | None = None):
    """Publish the stored warehouse to a JDBC database and return the facts as readers see them.

    Without ``url`` the target is an in-process, in-memory database, which only suits a local run.
    """
    s = _stored(spark, data_dir)
    database = Database(spark, url or _private_database(spark), properties)
    publish_tables({name: s[f"wh_{name}"] for name in STAR_TABLES}, database)
    facts = s["wh_fact_sales"]
    return database.read("fact_sales").select(*(F.col(c).cast(facts.schema[c].dataType).alias(c) for c in facts.columns))


def export_star_to_jdbc(spark, data_dir, url: str | None = None, properties: dict | None = None):
    """Build a fresh star from the export and append it to a JDBC database, dimensions first.

    Without ``url`` the target is an in-process, in-memory database, which only suits a local run.
    """
    url = url or _private_database(spark)
    wh = _warehouse(spark, "jdbc_star")
    loads.incremental_load(_export(spark, data_dir), wh)
    tables = {name: wh.table(name).drop("created_at") for name in STAR_TABLES}
    write_jdbc(tables, url, properties)
    return jdbc_row_counts(spark, url, properties=properties)
