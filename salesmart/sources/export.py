"""Reading invoice exports and writing the clean file.

Exports arrive as headed CSV files. They are read with every column as text (no inference, so
codes like '007' stay as written) and each row keeps its file and its place in that file, which
is what makes "the last exported line" well defined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from salesmart.operators.cleaning import BUSINESS_COLUMNS, CLEAN_COLUMNS
from salesmart.session import stage

# Values are kept exactly: surrounding blanks are data (invoice ids are never trimmed).
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_export(spark: SparkSession, folder: str, name: str = "invoice_export") -> DataFrame:
    """Raw export lines stored as Parquet."""
    return read_table(spark, folder, name)


def _csv_rows(spark: SparkSession, path: str, width: int) -> DataFrame:
    """The rows of CSV files, headers included: their ``cells``, their whole text, their file and an id.

    Quoted values may hold newlines, so a file is read whole by one task, and its rows have consecutive ids.
    """
    cells = [f"_{k}" for k in range(width)]
    schema = StructType([StructField(c, StringType()) for c in (*cells, "_text")])
    options = {**CSV_OPTIONS, "header": "false", "columnNameOfCorruptRecord": "_text"}
    return spark.read.schema(schema).options(**options).csv(path).select(
        F.array(*cells).alias("cells"), "_text", F.col("_metadata.file_path").alias("src_file"), F.monotonically_increasing_id().alias("_mid"))


def _csv_headers(spark: SparkSession, path: str, width: int) -> DataFrame:
    """(src_file, header) with the id, the names and the greatest possible number of names of each file's first row."""
    # A row of another width than expected is kept as text too; its commas set a bound to its columns.
    names = F.coalesce(F.size(F.split("_text", ",")), F.lit(width)).alias("size")
    return stage(_csv_rows(spark, path, width).groupBy("src_file").agg(F.min(F.struct("_mid", F.col("cells").alias("names"), names)).alias("header")), "headers")


def csv_scan(spark: SparkSession, path: str, columns=BUSINESS_COLUMNS) -> DataFrame:
    """Read headed CSV exports as text: the expected columns by header name, plus src_file and src_row.

    Each file's own header says where its columns stand, so files may differ in order, width and extra
    columns; an expected column that a file lacks is null there. Quoted values may hold commas, doubled quotes
    and newlines. ``src_row`` numbers the rows of each file from 1, the header excluded. A missing path is an error.
    """
    width = len(columns) + 1
    headers = _csv_headers(spark, path, width)
    widest = headers.agg(F.max("header.size")).first()[0] or width
    if widest > width:
        width = widest
        headers = _csv_headers(spark, path, width)
    place = lambda c: F.array_position(F.transform("header.names", lambda n: F.coalesce(n, F.lit(""))), F.lit(c)).cast("int")
    headers = headers.select("src_file", F.col("header._mid").alias("_first"), F.struct(*(place(c).alias(c) for c in columns)).alias("place"))
    value = lambda c: F.get("cells", F.col(f"place.{c}") - 1)
    return (_csv_rows(spark, path, width).drop("_text").join(headers, "src_file").where(F.col("_mid") > F.col("_first"))
            .select(*(F.when(value(c) != "", value(c)).alias(c) for c in columns), "src_file",
                    (F.col("_mid") - F.col("_first")).cast("bigint").alias("src_row")))


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as headed UTF-8 CSV; dates ISO, timestamps ISO 8601, quotes doubled."""
    (df.write.mode("overwrite")
     .options(header="true", quote='"', escape='"', encoding="UTF-8", dateFormat="yyyy-MM-dd",
              timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", timeZone="UTC", ignoreLeadingWhiteSpace="false",
              ignoreTrailingWhiteSpace="false")
     .csv(path))


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV data set read back with every column as text."""
    return spark.read.options(**CSV_OPTIONS).csv(path)


def write_clean_csv(positioned: DataFrame, path: str, columns=CLEAN_COLUMNS) -> None:
    """Write clean invoices in invoice order (by ``position``) as one headed CSV data set."""
    write_csv(positioned.orderBy("position").select(*columns), path)
