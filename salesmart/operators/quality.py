"""Data-quality checks: profiles of the raw export and integrity reports on the warehouse.

Profiles run in one pass with partial aggregation: the raw table is unpivoted to
(column, value) pairs and counted per column, so a value that fills a third of a column is merged
inside each task. Warehouse checks are reports of offending rows rather than enforced
constraints, because Parquet tables do not enforce keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampType

from salesmart.functions.dates import normalize_date
from salesmart.functions.numbers import INTEGER_NUMBER, is_decimal_text, parse_money
from salesmart.functions.text import NULL_TOKENS, WHITE_SPACE, null_token, strip
from salesmart.operators.cleaning import BUSINESS_COLUMNS, SOURCE_ORDER, map_null_tokens
from salesmart.session import stage


def _text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def _mapped(df: DataFrame) -> DataFrame:
    """Null tokens mapped in every text column."""
    return map_null_tokens(df, _text_columns(df))


def _long_form(df: DataFrame) -> DataFrame:
    """(column_name, value) pairs for every cell, values as text."""
    # A timestamp's local text may be the same for two instants; its microseconds aren't.
    text = lambda f: (F.unix_micros(f.name) if isinstance(f.dataType, TimestampType) else F.col(f.name)).cast("string")
    pairs = F.array(*[F.struct(F.lit(f.name).alias("column_name"), text(f).alias("value")) for f in df.schema])
    return df.select(F.explode(pairs).alias("_p")).select("_p.column_name", "_p.value")


def profile_table(raw: DataFrame) -> DataFrame:
    """Columns in order with the row count and the type each text column's values would support."""
    df = _mapped(raw)
    text = set(_text_columns(df))
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in text:
        v = F.col(c)
        aggs += [F.count(v).alias(f"{c}__n"),
                 F.count_if(v.rlike(INTEGER_NUMBER) & v.try_cast("bigint").isNotNull()).alias(f"{c}__int"),
                 F.count_if(is_decimal_text(strip(v))).alias(f"{c}__dec")]
    stats = df.agg(*aggs)
    rows = []
    for i, field in enumerate(df.schema.fields, start=1):
        c = field.name
        if c in text:
            n, ints, decs = F.col(f"{c}__n"), F.col(f"{c}__int"), F.col(f"{c}__dec")
            kind = (F.when(n == 0, F.lit("string")).when(ints == n, F.lit("bigint"))
                    .when(decs == n, F.lit("double")).otherwise(F.lit("string")))
        else:
            kind = F.lit(field.dataType.simpleString())
        rows.append(F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"),
                             kind.alias("inferred_type"), F.col("_rows").alias("row_count")))
    return stats.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def profile_columns(raw: DataFrame) -> DataFrame:
    """Per column: null count and exact distinct count of non-null values (nothing sampled)."""
    return (_long_form(_mapped(raw)).groupBy("column_name")
            .agg(F.count_if(F.col("value").isNull()).alias("nulls"), F.count_distinct("value").alias("distinct")))


def approx_profile_columns(raw: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per column: exact null count and a HyperLogLog estimate of the distinct count."""
    return (_long_form(_mapped(raw)).groupBy("column_name")
            .agg(F.count_if(F.col("value").isNull()).alias("nulls"),
                 F.approx_count_distinct("value", relative_error).cast("double").alias("distinct_estimate")))


def unreadable_values() -> dict[str, Column]:
    """For each typed column, whether a value is there after null-token mapping that cleaning can't read."""
    fails = {
        "issue_date": normalize_date("issue_date").isNull(),
        "qty": ~is_decimal_text(strip(null_token("qty"))),
        "unit_price": parse_money("unit_price").isNull(),
        "total": parse_money("total").isNull(),
    }
    return {c: null_token(c).isNotNull() & failed for c, failed in fails.items()}


def parse_failure_report(raw: DataFrame) -> DataFrame:
    """Per typed column: values present after null-token mapping, and those cleaning cannot read."""
    checks = unreadable_values()
    aggs = []
    for c, fails in checks.items():
        aggs += [F.count_if(null_token(c).isNotNull()).alias(f"{c}__p"), F.count_if(fails).alias(f"{c}__f")]
    stats = raw.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__p").alias("present"), F.col(f"{c}__f").alias("failed"))
            for c in checks]
    return stats.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def lines_to_correct(raw: DataFrame) -> DataFrame:
    """The export lines without a usable invoice, raw as they came, with ``reason`` and ``unreadable_columns``.

    The reason is 'empty' if no business column has a value, 'header' if each holds its own name, and
    'unreadable' if a date, quantity, price or total is there but can't be read; these columns are then named.
    """
    every = lambda tests: reduce(lambda a, b: a & b, tests)
    empty = every(null_token(c).isNull() for c in BUSINESS_COLUMNS)
    header = every(F.col(c).eqNullSafe(F.lit(c)) for c in BUSINESS_COLUMNS)
    names = F.concat_ws(",", *(F.when(fails, F.lit(c)) for c, fails in unreadable_values().items()))
    reason = F.when(empty, "empty").when(header, "header").when(F.col("unreadable_columns") != "", "unreadable")
    return (raw.withColumn("unreadable_columns", names).withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(*raw.columns, "reason", F.when(F.col("unreadable_columns") != "", F.col("unreadable_columns")).alias("unreadable_columns")))


def duplicate_invoice_report(raw: DataFrame, order=SOURCE_ORDER) -> DataFrame:
    """Invoice ids on two or more lines: line count, distinct variants, and the line keep-last keeps."""
    df = raw.withColumn("invoice_id", null_token("invoice_id")).where(F.col("invoice_id").isNotNull())
    variant = F.struct(*[F.col(c) for c in BUSINESS_COLUMNS])
    last = F.max(F.struct(*[F.col(c) for c in order]))
    return (df.groupBy("invoice_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct(variant).alias("variants"), last.alias("_last"))
            .where(F.col("lines") >= 2)
            .select("invoice_id", "lines", "variants", F.col("_last.export_file").alias("kept_file"),
                    F.col("_last.line_no").alias("kept_line")))


def missing_invoice_numbers(*invoice_ids: DataFrame, block: int = 100_000) -> DataFrame:
    """Runs of invoice numbers that no given table has: point_of_sale, first_missing, last_missing, missing.

    Each table has a column invoice_id. Ids count without outer white space and in upper case, and only in the
    shape of a letter A or B, four digits of the point of sale, a hyphen, and eight digits. Numbers run on
    whatever the letter. Neighbours are looked for in blocks of ``block`` numbers and then between the blocks,
    so no task gets all numbers of a large point of sale.
    """
    ids = reduce(DataFrame.union, (t.select("invoice_id") for t in invoice_ids)).select(F.upper(strip("invoice_id")).alias("id"))
    numbers = (ids.where(F.col("id").rlike(r"^[AB][0-9]{4}-[0-9]{8}\z"))
               .select(F.substring("id", 2, 4).alias("point_of_sale"), F.substring("id", 7, 8).cast("bigint").alias("number")).distinct()
               .withColumn("block", F.floor(F.col("number") / block)))
    numbers = stage(numbers, "invoice_numbers")
    gap = lambda before, number: [(before + 1).alias("first_missing"), (number - 1).alias("last_missing"), (number - before - 1).alias("missing")]
    inside = numbers.withColumn("before", F.lag("number").over(Window.partitionBy("point_of_sale", "block").orderBy("number")))
    ends = (numbers.groupBy("point_of_sale", "block").agg(F.min("number").alias("number"), F.max("number").alias("last"))
            .withColumn("before", F.lag("last").over(Window.partitionBy("point_of_sale").orderBy("block"))))
    both = inside.select("point_of_sale", "before", "number").unionByName(ends.select("point_of_sale", "before", "number"))
    return both.where("number - before > 1").select("point_of_sale", *gap(F.col("before"), F.col("number")))


def first_in_invoice_order(value: str, order=SOURCE_ORDER) -> Column:
    """Aggregate: the ``value`` of the group's first row in invoice order (null ids last)."""
    key = [F.col("invoice_id").isNull(), F.col("invoice_id")] + [F.col(c) for c in order]
    return F.min(F.struct(*key, F.col(value).alias("_v")))["_v"]


def customer_name_conflicts(clean: DataFrame) -> DataFrame:
    """Customer ids seen with two or more names: the kept (first) name, name count and row count."""
    return (clean.groupBy("customer_id")
            .agg(first_in_invoice_order("customer_name").alias("kept_name"),
                 F.count_distinct("customer_name").alias("names"), F.count(F.lit(1)).alias("rows"))
            .where(F.col("names") >= 2))


def point_of_sale(export_file: str | Column = "export_file") -> Column:
    """The point of sale an export file came from: its folder, such as 'pv0001'."""
    c = F.col(export_file) if isinstance(export_file, str) else export_file
    return F.when(c.contains("/"), F.substring_index(c, "/", 1))


def export_lateness(clean: DataFrame, late_after_days: int = 30, by_point_of_sale: bool = False) -> DataFrame:
    """How late invoices reach the export, per invoice month (and point of sale when asked).

    For every dated clean row the lag is the number of days from its invoice date to the UTC day
    its export file was written. Per (year, month) of the invoice date: invoices, late_invoices
    (lag of ``late_after_days`` or more), max_lag_days and avg_lag_days (rounded to 2 decimals).
    Late lines are the ones a monthly report closed too early would miss; split by point of sale
    it shows which stores export late.
    """
    zone = clean.sparkSession.conf.get("spark.sql.session.timeZone")
    exported_day = F.to_date(F.to_utc_timestamp(F.col("exported_at"), zone))
    lag = F.datediff(exported_day, F.col("issue_date"))
    # Rows without a lag (no date) are counted out by the aggregates, not filtered before them.
    keys = [point_of_sale().alias("point_of_sale")] if by_point_of_sale else []
    rows = clean.select(*keys, F.year("issue_date").alias("year"), F.month("issue_date").alias("month"),
                        lag.alias("lag"))
    group = ["point_of_sale", "year", "month"] if by_point_of_sale else ["year", "month"]
    return (rows.groupBy(*group)
            .agg(F.count("lag").alias("invoices"),
                 F.count_if(F.col("lag") >= late_after_days).alias("late_invoices"),
                 F.max("lag").alias("max_lag_days"),
                 F.round(F.avg("lag"), 2).cast("decimal(12,2)").alias("avg_lag_days"))
            .where(F.col("invoices") > 0)
            .orderBy(*group))


# Warehouse columns that must hold unique values, per stored table.
UNIQUE_COLUMNS = (
    ("wh_dim_customer", "customer_id"),
    ("wh_dim_product", "product_id"),
    ("wh_dim_product", "item_description"),
    ("wh_dim_date", "date_id"),
    ("wh_dim_date", "date"),
    ("wh_fact_sales", "sale_id"),
)


def unique_key_check(tables: dict[str, DataFrame], checks=UNIQUE_COLUMNS) -> DataFrame:
    """Every value that repeats in a key or unique column, with its number of rows."""
    parts = [
        tables[t].where(F.col(c).isNotNull()).groupBy(F.col(c).cast("string").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") >= 2)
        .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "key_value", "occurrences")
        for t, c in checks
    ]
    return reduce(DataFrame.unionByName, parts)


# (table, column, rule) of the full schema's column rules.
NOT_NULL_COLUMNS = (
    ("wh_dim_customer", "customer_name"),
    ("wh_dim_product", "item_description"),
    ("wh_dim_date", "date"),
    ("wh_fact_sales", "customer_id"),
    ("wh_fact_sales", "product_id"),
    ("wh_fact_sales", "date_id"),
    ("wh_fact_sales", "qty"),
    ("wh_fact_sales", "total"),
    ("wh_fact_sales", "status"),
)
# Maximum text lengths in characters, and the largest absolute amount a DECIMAL(12,2) holds.
MAX_LENGTHS = (("wh_dim_customer", "customer_id", 50), ("wh_dim_customer", "customer_name", 200))
AMOUNT_LIMIT = 10_000_000_000


def column_constraint_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Violation counts of the not-null, length and amount-range rules, one row per rule and column."""
    rules: dict[str, list[tuple[str, str, Column]]] = {}
    for t, c in NOT_NULL_COLUMNS:
        rules.setdefault(t, []).append((c, "not_null", F.count_if(F.col(c).isNull())))
    for t, c, n in MAX_LENGTHS:
        rules.setdefault(t, []).append((c, f"max_length_{n}", F.count_if(F.length(F.col(c)) > n)))
    rules.setdefault("wh_fact_sales", []).append(
        ("total", "decimal_12_2", F.count_if(F.abs(F.col("total")) >= AMOUNT_LIMIT)))
    parts = []
    for t, checks in rules.items():
        stats = tables[t].agg(*[agg.alias(f"_{i}") for i, (_, _, agg) in enumerate(checks)])
        rows = [F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.lit(r).alias("rule"),
                         F.col(f"_{i}").cast("bigint").alias("violations"))
                for i, (c, r, _) in enumerate(checks)]
        parts.append(stats.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*"))
    return reduce(DataFrame.unionByName, parts)


def foreign_key_check(facts: DataFrame, customers: DataFrame, products: DataFrame, dates: DataFrame) -> DataFrame:
    """Facts whose non-null customer, product or date key matches no dimension row.

    Facts are first reduced to their distinct keys (merged inside each task, so a hot customer
    costs one row per task) and the orphan keys are found against the dimensions. These are written
    once, so that their size is known when the facts are matched to them: the facts are only shuffled
    if there are very many orphans.
    """
    def orphans(k: str, dim: DataFrame) -> DataFrame:
        used = facts.where(F.col(k).isNotNull()).select(k).distinct()
        lost = used.join(dim.select(k).where(F.col(k).isNotNull()), k, "left_anti")
        return lost.select(F.lit(k).alias("fk_column"), F.col(k).cast("string").alias("key_value"))

    links = {"customer_id": customers, "product_id": products, "date_id": dates}
    found = stage(reduce(DataFrame.unionByName, [orphans(k, dim) for k, dim in links.items()]), "orphan_keys")
    return reduce(DataFrame.unionByName, [
        facts.select("sale_id", F.lit(k).alias("fk_column"), F.col(k).cast("string").alias("key_value"))
        .join(found.where(F.col("fk_column") == k).select("key_value"), "key_value", "left_semi")
        .select("sale_id", "fk_column", "key_value") for k in links])


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table with its row count, repeated rows included."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB) for the warehouse checks.
TABLE_ROW_COUNTS_SQL = """
SELECT 'dim_customer' AS table_name, COUNT(*) AS row_count FROM wh_dim_customer
UNION ALL SELECT 'dim_product', COUNT(*) FROM wh_dim_product
UNION ALL SELECT 'dim_date', COUNT(*) FROM wh_dim_date
UNION ALL SELECT 'fact_sales', COUNT(*) FROM wh_fact_sales
"""

FOREIGN_KEY_CHECK_SQL = """
SELECT sale_id, 'customer_id' AS fk_column, customer_id AS key_value FROM wh_fact_sales f
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_dim_customer c WHERE c.customer_id = f.customer_id)
UNION ALL
SELECT sale_id, 'product_id', CAST(product_id AS VARCHAR) FROM wh_fact_sales f
WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_dim_product p WHERE p.product_id = f.product_id)
UNION ALL
SELECT sale_id, 'date_id', CAST(date_id AS VARCHAR) FROM wh_fact_sales f
WHERE date_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_dim_date d WHERE d.date_id = f.date_id)
"""

UNIQUE_KEY_CHECK_SQL = """
SELECT 'wh_dim_customer' AS table_name, 'customer_id' AS column_name, customer_id AS key_value, COUNT(*) AS occurrences
FROM wh_dim_customer WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING COUNT(*) >= 2
UNION ALL SELECT 'wh_dim_product', 'product_id', CAST(product_id AS VARCHAR), COUNT(*)
FROM wh_dim_product WHERE product_id IS NOT NULL GROUP BY product_id HAVING COUNT(*) >= 2
UNION ALL SELECT 'wh_dim_product', 'item_description', item_description, COUNT(*)
FROM wh_dim_product WHERE item_description IS NOT NULL GROUP BY item_description HAVING COUNT(*) >= 2
UNION ALL SELECT 'wh_dim_date', 'date_id', CAST(date_id AS VARCHAR), COUNT(*)
FROM wh_dim_date WHERE date_id IS NOT NULL GROUP BY date_id HAVING COUNT(*) >= 2
UNION ALL SELECT 'wh_dim_date', 'date', strftime(date, '%Y-%m-%d'), COUNT(*)
FROM wh_dim_date WHERE date IS NOT NULL GROUP BY date HAVING COUNT(*) >= 2
UNION ALL SELECT 'wh_fact_sales', 'sale_id', CAST(sale_id AS VARCHAR), COUNT(*)
FROM wh_fact_sales WHERE sale_id IS NOT NULL GROUP BY sale_id HAVING COUNT(*) >= 2
"""

COLUMN_CONSTRAINT_CHECK_SQL = """
SELECT 'wh_dim_customer' AS table_name, 'customer_name' AS column_name, 'not_null' AS rule,
       COUNT(*) FILTER (WHERE customer_name IS NULL) AS violations FROM wh_dim_customer
UNION ALL SELECT 'wh_dim_product', 'item_description', 'not_null', COUNT(*) FILTER (WHERE item_description IS NULL)
FROM wh_dim_product
UNION ALL SELECT 'wh_dim_date', 'date', 'not_null', COUNT(*) FILTER (WHERE date IS NULL) FROM wh_dim_date
UNION ALL SELECT 'wh_fact_sales', 'customer_id', 'not_null', COUNT(*) FILTER (WHERE customer_id IS NULL) FROM wh_fact_sales
UNION ALL SELECT 'wh_fact_sales', 'product_id', 'not_null', COUNT(*) FILTER (WHERE product_id IS NULL) FROM wh_fact_sales
UNION ALL SELECT 'wh_fact_sales', 'date_id', 'not_null', COUNT(*) FILTER (WHERE date_id IS NULL) FROM wh_fact_sales
UNION ALL SELECT 'wh_fact_sales', 'qty', 'not_null', COUNT(*) FILTER (WHERE qty IS NULL) FROM wh_fact_sales
UNION ALL SELECT 'wh_fact_sales', 'total', 'not_null', COUNT(*) FILTER (WHERE total IS NULL) FROM wh_fact_sales
UNION ALL SELECT 'wh_fact_sales', 'status', 'not_null', COUNT(*) FILTER (WHERE status IS NULL) FROM wh_fact_sales
UNION ALL SELECT 'wh_dim_customer', 'customer_id', 'max_length_50', COUNT(*) FILTER (WHERE length(customer_id) > 50)
FROM wh_dim_customer
UNION ALL SELECT 'wh_dim_customer', 'customer_name', 'max_length_200',
       COUNT(*) FILTER (WHERE length(customer_name) > 200) FROM wh_dim_customer
UNION ALL SELECT 'wh_fact_sales', 'total', 'decimal_12_2', COUNT(*) FILTER (WHERE abs(total) >= 10000000000)
FROM wh_fact_sales
"""


_BUSINESS_SQL = ", ".join(BUSINESS_COLUMNS)
_NULL_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)

DEDUP_EXACT_SQL = f"""
SELECT {_BUSINESS_SQL}, export_file, exported_at, line_no, copies FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY {_BUSINESS_SQL} ORDER BY export_file DESC, line_no DESC) AS rn,
         COUNT(*) OVER (PARTITION BY {_BUSINESS_SQL}) AS copies
  FROM invoice_export) WHERE rn = 1
"""

DUPLICATE_INVOICE_REPORT_SQL = f"""
WITH raw AS (
  SELECT * REPLACE (CASE WHEN invoice_id IN ({_NULL_TOKENS_SQL}) THEN NULL ELSE invoice_id END AS invoice_id)
  FROM invoice_export),
lines AS (
  SELECT invoice_id, COUNT(*) AS lines, max(export_file) AS kept_file FROM raw
  WHERE invoice_id IS NOT NULL GROUP BY invoice_id HAVING COUNT(*) >= 2),
variants AS (SELECT invoice_id, COUNT(*) AS variants FROM (SELECT DISTINCT {_BUSINESS_SQL} FROM raw)
  WHERE invoice_id IS NOT NULL GROUP BY invoice_id),
kept AS (SELECT r.invoice_id, max(r.line_no) AS kept_line FROM raw r JOIN lines l
  ON r.invoice_id = l.invoice_id AND r.export_file = l.kept_file GROUP BY r.invoice_id)
SELECT l.invoice_id, l.lines, v.variants, l.kept_file, k.kept_line
FROM lines l JOIN variants v USING (invoice_id) JOIN kept k USING (invoice_id)
"""

PROFILE_COLUMNS_SQL = " UNION ALL ".join(
    [f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE v IS NULL) AS nulls, COUNT(DISTINCT v) AS \"distinct\" "
     f"FROM (SELECT CASE WHEN {c} IN ({_NULL_TOKENS_SQL}) THEN NULL ELSE {c} END AS v FROM invoice_export)"
     for c in (*BUSINESS_COLUMNS, "export_file")]
    + [f"SELECT '{c}', COUNT(*) FILTER (WHERE {c} IS NULL), COUNT(DISTINCT {c}) FROM invoice_export"
       for c in ("exported_at", "line_no")])

MISSING_INVOICE_NUMBERS_SQL = f"""
WITH ids AS (SELECT invoice_id FROM invoice_export UNION ALL SELECT invoice_id FROM wh_fact_sales),
shaped AS (SELECT upper(trim(invoice_id, '{WHITE_SPACE}')) AS id FROM ids),
numbers AS (
  SELECT DISTINCT substr(id, 2, 4) AS point_of_sale, CAST(substr(id, 7) AS BIGINT) AS number
  FROM shaped WHERE regexp_full_match(id, '[AB][0-9]{{4}}-[0-9]{{8}}')),
neighbours AS (SELECT *, lag(number) OVER (PARTITION BY point_of_sale ORDER BY number) AS before FROM numbers)
SELECT point_of_sale, before + 1 AS first_missing, number - 1 AS last_missing, number - before - 1 AS missing
FROM neighbours WHERE number - before > 1
"""
