"""Monthly revenue from changes: arriving export files move only the months that their own lines touch.

The stream keeps, for each invoice, the few values that revenue needs of every line it has been sent in. A
micro-batch gets back the invoices it touched, so it can tell what they added to each month before and
what they add now. Only these signed changes are written. Adding them up gives monthly revenue, and
adding them up day by day gives its revisions.

A line counts on the day its file was exported, so results don't depend on how files are grouped on
arrival, nor on their order. The state of a stopped stream is in its checkpoint. A micro-batch that runs
again writes the same part, which counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import in_utc
from salesmart.operators.cleaning import BUSINESS_COLUMNS, clean_columns, map_null_tokens
from salesmart.session import SHORT_METHODS, settings
from salesmart.sources.parts import Parts
from salesmart.streaming.ingest import export_stream

# Every invoice ever sent has a state. RocksDB keeps it on disk and within a fixed part of the memory. Checkpoints take
# its files as they are, so a resumed stream needn't repeat the changes made since an older state.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

CHANGES = "day date, year int, month int, change decimal(28,2), invoices bigint"


def sent_lines(raw: DataFrame) -> DataFrame:
    """Raw export lines as (invoice_id, content, line): the invoice or, without an id, the whole text of the line.

    Lines without an id that are equal after cleaning are one invoice, sent several times.
    """
    clean = clean_columns(map_null_tokens(raw))
    named = F.col("invoice_id").isNotNull()
    return clean.select(
        "invoice_id", F.when(~named, F.md5(F.to_json(F.struct(*BUSINESS_COLUMNS)))).alias("content"),
        F.struct(F.to_date(in_utc(raw, "exported_at")).alias("day"),
                 F.struct(F.when(named, F.col("export_file")), F.when(named, F.col("line_no")), F.trunc("issue_date", "month").alias("first"),
                          F.col("total")).alias("sent"),
                 F.current_timestamp().alias("arrived")).alias("line"))


def month_changes(invoices: DataFrame) -> DataFrame:
    """What the newest lines change in each month's revenue, by the day they were exported.

    ``invoices`` has one row for each touched invoice: invoice_id, content, all its ``lines``, and ``now``,
    the arrival time of the newest. The history without those lines is taken back, and the one with them put in.
    """
    history = lambda lines, sign: F.struct(lines.alias("lines"), F.lit(sign).alias("sign"))
    both = invoices.select("invoice_id", "content", F.explode(F.array(
        history(F.col("lines"), 1), history(F.filter("lines", lambda line: line.arrived < F.col("now")), -1))).alias("history"))
    lines = both.select("invoice_id", "content", "history.sign", F.inline("history.lines"))
    key = ["invoice_id", "content", "sign"]
    days = lines.groupBy(*key, "day").agg(F.max("sent").alias("sent"))
    in_order = Window.partitionBy(*key).orderBy("day")
    known = days.withColumn("sent", F.max("sent").over(in_order))  # the last line in source order, by what had come that day
    steps = known.withColumn("was", F.lag("sent").over(in_order)).where(~F.col("sent").eqNullSafe(F.col("was")))
    entry = lambda value, sign: F.struct(value.first.alias("first"), (value.total * sign * F.col("sign")).alias("amount"), (F.col("sign") * sign).alias("one"))
    moved = steps.select("day", F.inline(F.array(entry(F.col("sent"), 1), entry(F.col("was"), -1))))
    return (moved.where(F.col("first").isNotNull()).groupBy("day", F.year("first").alias("year"), F.month("first").alias("month"))
            .agg(F.sum("amount").cast("decimal(28,2)").alias("change"), F.sum("one").alias("invoices"))
            .where("change <> 0 OR invoices <> 0"))


class RevenueChanges:
    """The changes that the stream has written under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.parts = Parts(spark, path)

    def _read(self) -> DataFrame:
        folders = self.parts.complete("changes")
        spark = self.parts.spark
        return self.parts.load(list(folders.values()), spark.createDataFrame([], CHANGES).schema)

    def by_month(self) -> DataFrame:
        """(year, month, total) of the months that have invoices, oldest first."""
        return (self._read().groupBy("year", "month")
                .agg(F.sum("change").cast("decimal(28,2)").alias("total"), F.sum("invoices").alias("invoices"))
                .where("invoices > 0").drop("invoices").orderBy("year", "month"))

    def revisions(self) -> DataFrame:
        """(day, year, month, change, total): the days on which a month's total changed, and its new total."""
        so_far = Window.partitionBy("year", "month").orderBy("day")
        return (self._read().groupBy("day", "year", "month").agg(F.sum("change").cast("decimal(28,2)").alias("change"))
                .where("change <> 0").withColumn("total", F.sum("change").over(so_far).cast("decimal(28,2)")))


def follow_revenue(spark: SparkSession, landing: str, path: str, checkpoint: str, file_format: str = "parquet",
                   max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream that keeps ``RevenueChanges(spark, path)`` current from files arriving under ``landing``.

    With ``available_now`` it takes what has arrived and stops. Returns the streaming query.
    """
    changes = Parts(spark, path)
    invoices = (sent_lines(export_stream(spark, landing, file_format, max_files_per_trigger))
                .groupBy("invoice_id", "content").agg(F.collect_set("line").alias("lines"))
                .withColumn("now", F.current_timestamp()))

    def handle(batch: DataFrame, number: int) -> None:
        changes.write("changes", number, month_changes(batch))

    writer = invoices.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with settings(spark, STATE_ON_DISK | SHORT_METHODS):
        return writer.start()
