"""Sales metrics over the star schema: the dashboard figures and the four reporting views.

Facts are always aggregated on the join key first (partial aggregation inside each task), and
only then joined to a dimension. A customer or product holding a third of all facts is reduced to
one row per task before any shuffle, and the join itself only sees one row per key, so nothing
depends on broadcasting a dimension whose size grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.labels import currency_label, month_label
from salesmart.operators.ordering import number_rows

AMOUNT = "decimal(28,2)"
AVERAGE = "decimal(22,6)"

# Lower-cased statuses that mean an invoice is paid.
PAID_STATUSES = ("paid", "pagado", "completado", "completed")
# Lower-cased statuses that mean an invoice is strictly pending.
PENDING_STATUSES = ("pending", "pendiente")


def unpaid_filter(facts: DataFrame) -> DataFrame:
    """Facts whose status is present and none of the paid synonyms (no trimming)."""
    return facts.where(F.col("status").isNotNull() & ~F.lower(F.col("status")).isin(*PAID_STATUSES))


def pending_filter(facts: DataFrame) -> DataFrame:
    """Facts whose lower-cased status is exactly 'pending' or 'pendiente'."""
    return facts.where(F.lower(F.col("status")).isin(*PENDING_STATUSES))


def _mean(total_sum: Column, total_count: Column) -> Column:
    """Mean of non-null totals rounded half-up to 6 decimals; null when there are none."""
    return F.when(total_count > 0, F.round(total_sum.cast(AMOUNT) / total_count, 6)).cast(AVERAGE)


def _by_key(facts: DataFrame, key: str) -> DataFrame:
    """Per-key fact counts and sums, merged inside each task before the shuffle."""
    return facts.groupBy(key).agg(
        F.count(F.lit(1)).alias("_facts"),
        F.sum("qty").alias("_units"),
        F.sum("total").alias("_revenue"),
        F.count("total").alias("_priced"),
    )


def _by_month(facts: DataFrame, dates: DataFrame) -> DataFrame:
    per_day = _by_key(facts.where(F.col("date_id").isNotNull()), "date_id")
    calendar = dates.select("date_id", "year", "month")
    return (per_day.join(calendar, "date_id")
            .groupBy("year", "month")
            .agg(F.min("date_id").alias("date_id"),
                 F.sum("_facts").alias("transactions"),
                 F.sum("_units").alias("units"),
                 F.sum("_revenue").alias("_revenue"),
                 F.sum("_priced").alias("_priced")))


def sales_by_month(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Revenue per calendar month of the facts with a calendar date, oldest first."""
    return (_by_month(facts, dates)
            .select("year", "month", F.col("_revenue").cast(AMOUNT).alias("total"))
            .orderBy("year", "month"))


def vw_sales_by_month(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Transactions, units, revenue and average ticket per month, newest first."""
    return (_by_month(facts, dates)
            .select("year", "month", "date_id", F.col("transactions").cast("bigint").alias("transactions"),
                    F.col("units").cast("bigint").alias("units"), F.col("_revenue").cast(AMOUNT).alias("revenue"),
                    _mean(F.col("_revenue"), F.col("_priced")).alias("avg_ticket"))
            .orderBy(F.col("year").desc(), F.col("month").desc()))


def vw_top_customers(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Every stored customer with purchases: counts, units, revenue, average; revenue descending."""
    per_customer = _by_key(facts.where(F.col("customer_id").isNotNull()), "customer_id")
    return (per_customer.join(customers.select("customer_id", "customer_name"), "customer_id")
            .select("customer_id", "customer_name", F.col("_facts").alias("purchases"),
                    F.col("_units").cast("bigint").alias("units"), F.col("_revenue").cast(AMOUNT).alias("revenue"),
                    _mean(F.col("_revenue"), F.col("_priced")).alias("avg_purchase"))
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("customer_id").asc()))


def product_months(facts: DataFrame, products: DataFrame, dates: DataFrame) -> DataFrame:
    """Units and revenue of each stored product in each calendar month in which it was sold."""
    daily = facts.where(F.col("product_id").isNotNull() & F.col("date_id").isNotNull()).groupBy("product_id", "date_id").agg(
        F.sum("qty").alias("_units"), F.sum("total").alias("_revenue"))
    return (daily.join(dates.select("date_id", "year", "month"), "date_id").groupBy("product_id", "year", "month")
            .agg(F.sum("_units").cast("bigint").alias("units"), F.sum("_revenue").cast(AMOUNT).alias("revenue"))
            .join(products.select("product_id", "item_description"), "product_id"))


def product_sales_trend(facts: DataFrame, products: DataFrame, dates: DataFrame) -> DataFrame:
    """Each stored product's months: units, revenue, the same month a year before, and its rank in the month.

    Ranks follow revenue descending (null last), ties by product id. They come from one global order, so a
    month with very many products isn't sorted in one task.
    """
    monthly = product_months(facts, products, dates)
    year_before = Window.partitionBy("product_id", "month").orderBy("year").rangeBetween(-1, -1)
    monthly = monthly.withColumn("revenue_year_before", F.first("revenue").over(year_before))
    order = [F.col("year"), F.col("month"), F.col("revenue").desc_nulls_last(), F.col("product_id")]
    placed = number_rows(monthly, order, "_place")
    firsts = placed.groupBy("year", "month").agg(F.min("_place").alias("_first"))
    return placed.join(firsts, ["year", "month"]).select(
        "product_id", "item_description", "year", "month", "units", "revenue", "revenue_year_before",
        (F.col("revenue") - F.col("revenue_year_before")).cast(AMOUNT).alias("change"),
        (F.col("_place") - F.col("_first") + 1).alias("month_rank"))


def unusual_product_months(facts: DataFrame, products: DataFrame, dates: DataFrame, times: float = 5) -> DataFrame:
    """Months in which a product's revenue departs from its season by over ``times`` its typical deviation.

    A month's season is the median share that it had in the product's other years; expected is the year's revenue
    times that share. Years without revenue and products with a single year aren't judged. Months without sales
    are. Result: product_id, year, month, revenue, expected and typical_deviation (the mean over all its months).
    """
    monthly = product_months(facts, products, dates).select("product_id", "year", "month", F.coalesce("revenue", F.lit(0)).alias("revenue"))
    # A product has one row for each of its years, with the revenue of all twelve months.
    by_month = [F.coalesce(F.sum(F.when(F.col("month") == m, F.col("revenue"))), F.lit(0)).cast(AMOUNT) for m in range(1, 13)]
    years = (monthly.groupBy("product_id", "year").agg(F.sum("revenue").alias("in_year"), F.array(*by_month).alias("months"))
             .where("in_year > 0").select("product_id", "year", F.col("in_year").cast("double").alias("in_year"), F.posexplode("months").alias("place", "revenue")))
    share = F.col("revenue").cast("double") / F.col("in_year")
    seasons = years.groupBy("product_id", "place").agg(F.collect_list(F.struct("year", "in_year", "revenue", share.alias("share"))).alias("years"))
    judged = seasons.where(F.size("years") > 1).select("product_id", "place", "years", F.inline("years"))
    others = F.array_sort(F.transform(F.filter("years", lambda y: y.year != F.col("year")), lambda y: y.share))
    middle = lambda offset: F.get("others", F.floor((F.size("others") - offset) / 2).cast("int"))
    expected = judged.withColumn("others", others).select(
        "product_id", "year", (F.col("place") + 1).alias("month"), "revenue", (F.col("in_year") * (middle(1) + middle(0)) / 2).alias("expected"))
    away = F.abs(F.col("revenue").cast("double") - F.col("expected"))
    return (expected.withColumn("typical_deviation", F.avg(away).over(Window.partitionBy("product_id")))
            .where((away >= 0.01) & (away > times * F.col("typical_deviation"))))


def _check_k(k: int) -> int:
    if k is None or int(k) < 0:
        raise ValueError(f"the number of rows must be zero or more, got {k}")
    return int(k)


def top_customer_order() -> list[Column]:
    """Ranking of customers: revenue descending (null last), then customer id ascending."""
    return [F.col("total").desc_nulls_last(), F.col("customer_id").asc()]


def ranked_customers(facts: DataFrame, customers: DataFrame, k: int = 5) -> DataFrame:
    """The k stored customers with the highest revenue, ties by id: customer_id, customer_name, total."""
    k = _check_k(k)
    per_customer = facts.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.sum("total").cast(AMOUNT).alias("total"))
    return (per_customer.join(customers.select("customer_id", "customer_name"), "customer_id")
            .orderBy(*top_customer_order()).limit(k)
            .select("customer_id", "customer_name", "total"))


def top_customers(facts: DataFrame, customers: DataFrame, k: int = 5) -> DataFrame:
    """The k stored customers with the highest revenue (ties by id), as name and total."""
    return ranked_customers(facts, customers, k).select("customer_name", "total")


def vw_top_products(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Every stored product sold: sales, units and revenue, revenue descending, ties by id."""
    per_product = _by_key(facts.where(F.col("product_id").isNotNull()), "product_id")
    return (per_product.join(products.select("product_id", "item_description"), "product_id")
            .select("product_id", "item_description", F.col("_facts").alias("sales"),
                    F.col("_units").cast("bigint").alias("units"), F.col("_revenue").cast(AMOUNT).alias("revenue"))
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("product_id").asc()))


def top_products_k(facts: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The first k rows of the product ranking."""
    return vw_top_products(facts, products).limit(_check_k(k))


def pending_summary(facts: DataFrame) -> DataFrame:
    """One row: the unpaid amount (0 when none) and the number of distinct debtors."""
    return unpaid_filter(facts).agg(
        F.coalesce(F.sum("total"), F.lit(0)).cast(AMOUNT).alias("pending_total"),
        F.count_distinct("customer_id").alias("debtors"))


def approx_pending_summary(facts: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """The pending summary with a HyperLogLog estimate of the debtor count (exact amount)."""
    return unpaid_filter(facts).agg(
        F.coalesce(F.sum("total"), F.lit(0)).cast(AMOUNT).alias("pending_total"),
        F.approx_count_distinct("customer_id", relative_error).cast("double").alias("debtors_estimate"))


def vw_pending_payments(facts: DataFrame) -> DataFrame:
    """One row over strictly pending facts: debtors, invoices, amount and mean (null when none)."""
    return pending_filter(facts).agg(
        F.count_distinct("customer_id").alias("debtors"),
        F.count(F.lit(1)).alias("pending_invoices"),
        F.sum("total").alias("_sum"),
        F.count("total").alias("_n"),
    ).select("debtors", "pending_invoices", F.col("_sum").cast(AMOUNT).alias("pending_total"),
             _mean(F.col("_sum"), F.col("_n")).alias("avg_pending"))


def receivables_by_customer(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Unpaid invoices and amount per debtor, with the stored name when there is one."""
    per_customer = unpaid_filter(facts).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("unpaid_invoices"),
        F.coalesce(F.sum("total"), F.lit(0)).cast(AMOUNT).alias("unpaid_total"))
    names = customers.select("customer_id", "customer_name")
    return (per_customer.join(names, "customer_id", "left")
            .select("customer_id", "customer_name", "unpaid_invoices", "unpaid_total")
            .orderBy(F.col("unpaid_total").desc(), F.col("customer_id").asc_nulls_last()))


def revenue_trend_labels(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Monthly revenue with 'YYYY-MM' labels and peso-formatted amounts, oldest first."""
    return (sales_by_month(facts, dates)
            .select("year", "month", month_label("year", "month").alias("label"), "total",
                    currency_label("total").alias("total_text"))
            .orderBy("year", "month"))


UNUSUAL_PRODUCT_MONTHS_SQL = """
WITH sold AS (
  SELECT product_id, year, month, sum(coalesce(total, 0)) AS revenue
  FROM wh_fact_sales JOIN wh_dim_date USING (date_id)
  WHERE product_id IN (SELECT product_id FROM wh_dim_product) GROUP BY ALL),
years AS (SELECT product_id, year, sum(revenue) AS in_year FROM sold GROUP BY ALL HAVING sum(revenue) > 0),
judged AS (
  SELECT y.product_id, y.year, CAST(m AS INT) AS month, in_year, coalesce(revenue, 0) AS revenue,
         CAST(coalesce(revenue, 0) AS DOUBLE) / in_year AS share
  FROM years y CROSS JOIN range(1, 13) AS months(m)
  LEFT JOIN sold s ON s.product_id = y.product_id AND s.year = y.year AND s.month = m),
expected AS (
  SELECT a.product_id, a.year, a.month, a.revenue, a.in_year * median(b.share) AS expected
  FROM judged a JOIN judged b ON a.product_id = b.product_id AND a.month = b.month AND a.year <> b.year
  GROUP BY a.product_id, a.year, a.month, a.revenue, a.in_year),
typical AS (SELECT *, avg(abs(revenue - expected)) OVER (PARTITION BY product_id) AS typical_deviation FROM expected)
SELECT * FROM typical WHERE abs(revenue - expected) >= 0.01 AND abs(revenue - expected) > 5 * typical_deviation
"""
