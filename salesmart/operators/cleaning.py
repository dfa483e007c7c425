"""The cleaning job: raw export lines to typed, normalised invoices, one row per invoice id.

Steps, in order: give the export the expected columns, map null tokens, keep the last exported
line of every invoice id, apply every column rule, then collapse lines equal in all cleaned
columns. Lines without an invoice id are never grouped together on that key, so a large share of
them cannot pile into one task; they only meet lines that are identical after cleaning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import prepare_date_text, read_date
from salesmart.functions.numbers import impute_total, money_text, read_money, read_quantity
from salesmart.functions.text import UNKNOWN, known_text, name_hash_id, null_token, read_status, strip

# The nine business columns of an export, in their expected order.
BUSINESS_COLUMNS = ("invoice_id", "issue_date", "customer_id", "customer_name", "item_description", "qty",
                    "unit_price", "total", "status")
# Columns that say where a line came from: file, write time and line number.
SOURCE_COLUMNS = ("export_file", "exported_at", "line_no")
# Source order of export lines: file, then line within the file.
SOURCE_ORDER = ("export_file", "line_no")
CLEAN_COLUMNS = BUSINESS_COLUMNS + SOURCE_COLUMNS
# An invoice id on more than one in OFTEN lines is frequent, so there are fewer than OFTEN such ids.
OFTEN = 100


def conform_columns(df: DataFrame, expected=BUSINESS_COLUMNS) -> DataFrame:
    """Add every expected column the export lacks, as null text. Extra columns are kept."""
    missing = {c: F.lit(None).cast("string") for c in expected if c not in df.columns}
    extras = [c for c in df.columns if c not in expected]
    return df.withColumns(missing).select(*expected, *extras) if missing else df.select(*expected, *extras)


def map_null_tokens(df: DataFrame, columns=BUSINESS_COLUMNS) -> DataFrame:
    """Turn the standard missing-value tokens into null in the given text columns."""
    return df.withColumns({c: null_token(c) for c in columns if c in df.columns})


def _last_first(order) -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in order]


def keep_last_per_key(df: DataFrame, key: str = "invoice_id", order=SOURCE_ORDER, group_by=()) -> DataFrame:
    """Keep the last row in ``order`` for every non-null ``key``; rows with a null key are dropped.

    A rank-1 filter over a window is planned with a group limit on both sides of the shuffle,
    so a key repeated on many lines is cut down before it is moved.
    """
    w = Window.partitionBy(*group_by, key).orderBy(*_last_first(order))
    return (df.where(F.col(key).isNotNull())
            .withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1)
            .drop("_rank"))


def keep_last_of_null_keys(df: DataFrame, key: str = "invoice_id", order=SOURCE_ORDER, group_by=()) -> DataFrame:
    """Treat all rows with a null ``key`` as one group and keep only the last of them in ``order``.

    An aggregate with partial merging: each task keeps its own latest row before the final merge.
    """
    cols = df.columns
    nulls = df.where(F.col(key).isNull())
    latest = F.max(F.struct(*[F.col(c) for c in order], F.struct(*cols).alias("_row"))).alias("_m")
    grouped = nulls.groupBy(*group_by).agg(latest) if group_by else nulls.agg(latest)
    return grouped.where(F.col("_m").isNotNull()).select("_m._row.*")


def clean_columns(df: DataFrame, swap_year_first: bool = False,
                  status_map: dict[str, str] | None = None) -> DataFrame:
    """Apply every column rule. Expects null tokens already mapped in the business columns.

    The rules look at a prepared text several times. It is a column of its own first, so that it is prepared once.
    """
    stripped = {c: strip(c) for c in ("customer_id", "customer_name", "item_description", "qty", "status")}
    texts = df.withColumns(stripped | {
        "issue_date": prepare_date_text("issue_date"),
        "customer_id": F.upper(stripped["customer_id"]),
        "customer_name": F.lower(stripped["customer_name"]),
        "unit_price": money_text("unit_price"),
        "total": money_text("total"),
        "status": F.lower(stripped["status"]),
    })
    values = texts.withColumns({
        "issue_date": read_date("issue_date", swap_year_first),
        "customer_id": known_text("customer_id", "NAN"),
        "customer_name": F.coalesce(known_text("customer_name"), F.lit(UNKNOWN)),
        "item_description": known_text("item_description"),
        "qty": read_quantity("qty"),
        "unit_price": read_money("unit_price"),
        "total": read_money("total"),
        "status": read_status("status", status_map),
    })
    return values.withColumns({
        "customer_id": F.coalesce("customer_id", name_hash_id(F.col("customer_name"))),
        "total": impute_total("qty", "unit_price", "total"),
    })


def collapse_equal_rows(df: DataFrame, columns=BUSINESS_COLUMNS, order=SOURCE_ORDER) -> DataFrame:
    """One row per group of rows equal in ``columns`` (nulls equal), carrying the latest source position.

    The other columns come from the group's last row in ``order``; ``copies`` counts the group.
    Partial aggregation merges copies inside each task before anything is shuffled.
    """
    rest = [c for c in df.columns if c not in columns]
    latest = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(c) for c in rest if c not in order]))
    grouped = df.groupBy(*columns).agg(latest.alias("_last"), F.count(F.lit(1)).alias("copies"))
    return grouped.select(*columns, *[F.col(f"_last.{c}").alias(c) for c in rest], "copies")


def _clean_without_id(df: DataFrame, swap_year_first: bool, collapse_null_keys: bool, order=SOURCE_ORDER,
                      status_map: dict[str, str] | None = None, group_by=()) -> DataFrame:
    """The clean rows of lines without an invoice id. Only these can still be equal: others are unique per id."""
    if collapse_null_keys:
        unkeyed = keep_last_of_null_keys(df, "invoice_id", order, group_by)
    else:
        unkeyed = df.where(F.col("invoice_id").isNull())
    unkeyed = clean_columns(unkeyed, swap_year_first, status_map)
    return collapse_equal_rows(unkeyed, (*group_by, *BUSINESS_COLUMNS), order).drop("copies")


def clean_sales(raw: DataFrame, swap_year_first: bool = False, collapse_null_keys: bool = False,
                order=SOURCE_ORDER, status_map: dict[str, str] | None = None, group_by=()) -> DataFrame:
    """The whole cleaning job. Returns the twelve clean columns; the input is not changed.

    ``swap_year_first`` reads four-digit-year dates as year-day-month when possible (legacy mode).
    ``collapse_null_keys`` treats all lines without an invoice id as one invoice (legacy mode).
    ``group_by`` names columns (such as a batch day) that split the export into independent
    parts, each de-duplicated on its own. Extra input columns are kept after the clean ones.
    """
    df = map_null_tokens(conform_columns(raw))
    keyed = keep_last_per_key(df, "invoice_id", order, group_by)
    keyed = clean_columns(keyed, swap_year_first, status_map)
    unkeyed = _clean_without_id(df, swap_year_first, collapse_null_keys, order, status_map, group_by)
    present = [c for c in CLEAN_COLUMNS if c in df.columns]
    extras = [c for c in df.columns if c not in CLEAN_COLUMNS]
    return keyed.unionByName(unkeyed).select(*present, *extras)


def _repeated_often(df: DataFrame, key: str) -> list:
    """The values of ``key`` on more than one in OFTEN rows, so fewer than OFTEN values."""
    keys = df.select(key).where(F.col(key).isNotNull())
    likely = keys.stat.freqItems([key], 1 / OFTEN).first()[0]  # lacks none of them, but holds others too
    counts = keys.agg(F.count(F.lit(1)).alias("rows")).crossJoin(keys.where(F.col(key).isin(likely)).groupBy(key).count())
    return [row[key] for row in counts.where(F.col("count") * OFTEN > F.col("rows")).collect()]


def latest_lines(raw: DataFrame, order=SOURCE_ORDER) -> DataFrame:
    """The last exported line of every invoice id, null tokens mapped, laid out in ascending order of the ids.

    Finding the last line and ordering by id both bring the lines of an id together, so one shuffle does for both.
    """
    df = map_null_tokens(conform_columns(raw))
    if often := _repeated_often(df, "invoice_id"):
        # Lines of such an id are cut down to one before the shuffle, which would move them all to one task.
        often = F.col("invoice_id").isin(often)
        df = df.where(~often).unionByName(keep_last_per_key(df.where(often), "invoice_id", order))
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = df.where(F.col("invoice_id").isNotNull()).repartitionByRange(partitions, "invoice_id")
    return keep_last_per_key(lines, "invoice_id", order).sortWithinPartitions("invoice_id")


def clean_in_invoice_order(raw: DataFrame, swap_year_first: bool = False, collapse_null_keys: bool = False,
                           latest: DataFrame | None = None) -> DataFrame:
    """The rows of ``clean_sales``, laid out in invoice order from partition to partition and inside each.

    ``latest`` gives the export's ``latest_lines`` when they are at hand.
    """
    keyed = clean_columns(latest_lines(raw) if latest is None else latest, swap_year_first)
    unkeyed = _clean_without_id(map_null_tokens(conform_columns(raw)), swap_year_first, collapse_null_keys)
    unkeyed = unkeyed.repartitionByRange(*SOURCE_ORDER).sortWithinPartitions(*SOURCE_ORDER)
    present = [c for c in CLEAN_COLUMNS if c in keyed.columns]
    extras = [c for c in keyed.columns if c not in CLEAN_COLUMNS]
    return keyed.unionByName(unkeyed).select(*present, *extras)


def invoice_order(invoice_id: str = "invoice_id", order=SOURCE_ORDER) -> list[Column]:
    """Invoice order: invoice id ascending by code points with null ids last, then source order."""
    return [F.col(invoice_id).asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in order]
