"""The star-schema warehouse: catalog tables over Parquet folders, column defaults, views, calendar.

Tables are created only when absent, never replaced. Rows are only ever appended; there are no
in-place updates, so every change that would rewrite stored rows produces new tables instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.star import calendar_range, insert_if_absent
from salesmart.session import stage

# Column definitions of the four star tables. Facts default to qty 1, status 'paid' and the
# load time, as the full schema defines.
STAR_DDL = {
    "dim_customer": "customer_id STRING NOT NULL, customer_name STRING, "
                    "created_at TIMESTAMP DEFAULT current_timestamp()",
    "dim_product": "product_id BIGINT NOT NULL, item_description STRING, "
                   "created_at TIMESTAMP DEFAULT current_timestamp()",
    "dim_date": "date_id INT NOT NULL, date DATE, day INT, month INT, year INT, quarter INT, week_of_year INT, "
                "day_of_week INT, is_weekend BOOLEAN",
    "fact_sales": "sale_id BIGINT NOT NULL, invoice_id STRING, customer_id STRING, product_id BIGINT, date_id INT, "
                  "qty INT DEFAULT 1, total DECIMAL(18,2), status STRING DEFAULT 'paid', "
                  "created_at TIMESTAMP DEFAULT current_timestamp()",
}

# Sums of the facts for each value of a key. The views join these to a dimension, not the facts themselves.
_SUMS = ("(SELECT {key}, count(*) AS facts, sum(qty) AS units, sum(total) AS amount, count(total) AS priced "
         "FROM {{db}}.fact_sales GROUP BY {key})")
_MEAN = "CAST(round({amount} / nullif({priced}, 0), 6) AS DECIMAL(22,6))"


def _ranking(dimension: str, key: str, text: str, count_name: str, mean_name: str | None = None) -> str:
    """A view of all members of a dimension that have facts, by revenue."""
    mean = f", {_MEAN.format(amount='amount', priced='priced')} AS {mean_name}" if mean_name else ""
    return (f"SELECT {key}, {text}, facts AS {count_name}, units, amount AS revenue{mean} "
            f"FROM {_SUMS.format(key=key)} JOIN {{db}}.{dimension} USING ({key}) ORDER BY revenue DESC NULLS LAST, {key}")


# The four reporting views, in Spark SQL over the star tables of database {db}.
VIEW_SQL = {
    "vw_sales_by_month": (
        "SELECT year, month, min(date_id) AS date_id, sum(facts) AS transactions, sum(units) AS units, "
        "CAST(sum(amount) AS DECIMAL(28,2)) AS revenue, "
        + _MEAN.format(amount="CAST(sum(amount) AS DECIMAL(28,2))", priced="sum(priced)") + " AS avg_ticket "
        "FROM " + _SUMS.format(key="date_id") + " JOIN {db}.dim_date USING (date_id) "
        "GROUP BY year, month ORDER BY year DESC, month DESC"),
    "vw_top_customers": _ranking("dim_customer", "customer_id", "customer_name", "purchases", "avg_purchase"),
    "vw_pending_payments": (
        "SELECT count(customer_id) AS debtors, coalesce(sum(facts), 0) AS pending_invoices, "
        "CAST(sum(amount) AS DECIMAL(28,2)) AS pending_total, "
        + _MEAN.format(amount="CAST(sum(amount) AS DECIMAL(28,2))", priced="sum(priced)") + " AS avg_pending "
        "FROM " + _SUMS.format(key="customer_id").replace(" GROUP BY", " WHERE lower(status) IN ('pending', 'pendiente') GROUP BY")),
    "vw_top_products": _ranking("dim_product", "product_id", "item_description", "sales"),
}

# The calendar range the warehouse script fills.
CALENDAR_START = "2023-01-01"
CALENDAR_END = "2026-12-31"


class Warehouse:
    """A star schema in database ``database`` whose tables live under the folder ``location``."""

    def __init__(self, spark: SparkSession, location: str, database: str = "sales_warehouse"):
        self.spark = spark
        self.location = location.rstrip("/")
        self.database = database

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def create(self) -> "Warehouse":
        """Create the database and the four star tables if absent; existing ones are kept as they are."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.location}'")
        for table, columns in STAR_DDL.items():
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({columns}) USING parquet "
                           f"LOCATION '{self.location}/{table}'")
        return self

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def append(self, table: str, rows: DataFrame) -> None:
        """Append ``rows``; columns they lack take the table's defaults."""
        view = f"_append_{uuid.uuid4().hex}"
        rows.createOrReplaceTempView(view)
        try:
            cols = ", ".join(rows.columns)
            self.spark.sql(f"INSERT INTO {self.name(table)} ({cols}) SELECT {cols} FROM {view}")
        finally:
            self.spark.catalog.dropTempView(view)

    def register_views(self) -> list[str]:
        """Create or replace the four reporting views over this warehouse's tables."""
        for view, sql in VIEW_SQL.items():
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(view)} AS {sql.format(db=self.database)}")
        return [self.name(v) for v in VIEW_SQL]

    def fill_calendar(self, start: str = CALENDAR_START, end: str = CALENDAR_END) -> None:
        """Add the days of [start, end] whose date_id is not stored; stored days stay untouched."""
        days = calendar_range(self.spark, start, end)
        new_days = stage(insert_if_absent(days, self.table("dim_date"), "date_id"), "new_days")
        self.append("dim_date", new_days)

    def analyze(self) -> None:
        """Collect table and column statistics of the four star tables for the cost-based optimizer."""
        for table in STAR_DDL:
            self.spark.sql(f"ANALYZE TABLE {self.name(table)} COMPUTE STATISTICS FOR ALL COLUMNS")

    def row_counts(self) -> DataFrame:
        """(table_name, row_count) of the four star tables."""
        parts = [self.table(t).agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.lit(t).alias("table_name"), "row_count") for t in STAR_DDL]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def warehouse_setup(warehouse: Warehouse, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """The warehouse script: create what is absent, fill the calendar, register the views.

    Returns the whole calendar afterwards.
    """
    warehouse.create()
    warehouse.fill_calendar(start, end)
    warehouse.register_views()
    return warehouse.table("dim_date")
