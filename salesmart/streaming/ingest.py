"""Continuous ingestion: clean export files as they arrive and keep the clean invoice table current.

A Structured Streaming file source picks up new export files; the stream's checkpoint records which
files each micro-batch took. Every micro-batch is cleaned with the batch rules and its lines are appended
as a part of their own, so its cost follows the batch and not the table. Which line of an invoice counts
is settled when the table is read: the latest in source order, whatever order the files arrived in. Lines
without an id are kept unless equal in all cleaned columns. Nothing is dropped for lateness.

``compact`` writes the settled table as a new base from time to time, which makes reading cheap again.
A part counts once its write is complete, and one part for each micro-batch; a micro-batch that
runs again after a stop therefore neither loses nor repeats lines. Parts that a base has replaced are
left in place for whoever still reads them; the table's owner may delete them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from salesmart.operators.cleaning import (
    BUSINESS_COLUMNS,
    CLEAN_COLUMNS,
    SOURCE_ORDER,
    clean_columns,
    collapse_equal_rows,
    keep_last_per_key,
    map_null_tokens,
)
from salesmart.session import SHORT_METHODS, settings
from salesmart.sources.parts import Parts

EXPORT_SCHEMA = StructType(
    [StructField(c, StringType()) for c in BUSINESS_COLUMNS]
    + [StructField("export_file", StringType()), StructField("exported_at", TimestampType()),
       StructField("line_no", LongType())])

CLEAN_SCHEMA = StructType([
    StructField("invoice_id", StringType()), StructField("issue_date", DateType()),
    StructField("customer_id", StringType()), StructField("customer_name", StringType()),
    StructField("item_description", StringType()), StructField("qty", IntegerType()),
    StructField("unit_price", DecimalType(18, 4)), StructField("total", DecimalType(18, 2)),
    StructField("status", StringType()), StructField("export_file", StringType()),
    StructField("exported_at", TimestampType()), StructField("line_no", LongType())])


def merge_clean(rows: DataFrame, order=SOURCE_ORDER) -> DataFrame:
    """Bring cleaned lines to the clean-table form: last line per invoice id, equal id-less lines once."""
    keyed = keep_last_per_key(rows, "invoice_id", order)
    unkeyed = collapse_equal_rows(rows.where(F.col("invoice_id").isNull()), BUSINESS_COLUMNS, order).drop("copies")
    return keyed.unionByName(unkeyed).select(*CLEAN_COLUMNS)


class CleanTable:
    """The clean invoices: the newest base and the lines that arrived after it."""

    def __init__(self, spark: SparkSession, path: str):
        self.parts = Parts(spark, path)

    def read(self) -> DataFrame:
        return merge_clean(self.parts.load(self._current()[1], CLEAN_SCHEMA))

    def _current(self) -> tuple[int, list[str]]:
        """The number of the last micro-batch, and the folders that make up the table."""
        bases = self.parts.complete("base")
        upto = max(bases, default=-1)
        lines = self.parts.complete("lines", after=upto)
        return max([upto, *lines]), [*([bases[upto]] if bases else []), *lines.values()]

    def append(self, batch_id: int, cleaned: DataFrame) -> None:
        self.parts.write("lines", batch_id, cleaned.select(*CLEAN_COLUMNS))

    def compact(self) -> None:
        """Write the table as it is now as a new base; later reads start from it."""
        last, folders = self._current()
        if last >= 0:
            self.parts.write("base", last, merge_clean(self.parts.load(folders, CLEAN_SCHEMA)))


def export_stream(spark: SparkSession, landing: str, file_format: str = "parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of raw export lines from files arriving under ``landing``, every business column text.

    CSV files must have all columns in the order of EXPORT_SCHEMA; one with another header is an error.
    """
    reader = spark.readStream.schema(EXPORT_SCHEMA).format(file_format)
    if file_format == "csv":
        reader = reader.options(header="true", enforceSchema="false", quote='"', escape='"', multiLine="true",
                                ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing)


def ingest_batch(batch: DataFrame, batch_id: int, table: CleanTable) -> None:
    """Append one micro-batch of raw lines."""
    table.append(batch_id, clean_columns(map_null_tokens(batch.select(*EXPORT_SCHEMA.fieldNames()))))


def ingest_exports(spark: SparkSession, landing: str, clean_path: str, checkpoint: str, file_format: str = "parquet",
                   max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the ingestion stream. With ``available_now`` it processes what has arrived and stops.

    Returns the streaming query; read the result with ``clean_table(spark, clean_path).read()``.
    """
    clean = clean_table(spark, clean_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, batch_id, clean)

    writer = (export_stream(spark, landing, file_format, max_files_per_trigger).writeStream
              .foreachBatch(handle).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with settings(spark, SHORT_METHODS):
        return writer.start()


def clean_table(spark: SparkSession, path: str) -> CleanTable:
    return CleanTable(spark, path)
