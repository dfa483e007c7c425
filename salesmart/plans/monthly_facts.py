"""The sales facts stored apart by invoice month, so that work on one month leaves the others alone."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType


def invoice_month(date_id: str = "date_id") -> Column:
    """The first day of the month of a date key YYYYMMDD; null for one that is no real date."""
    key = F.col(date_id)
    day = F.try_to_date(key.cast("string"), "yyyyMMdd")
    return F.when(key.between(1000_01_01, 9999_12_31), F.trunc(day, "month"))


class MonthlyFacts:
    """A Parquet table of facts under ``path`` with a folder for each month, and one for facts without a date."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _write(self, facts: DataFrame, overwritten: str) -> None:
        # A month's rows are brought together in as few files as their size allows; a large month is split.
        (facts.withColumn("month", invoice_month()).hint("rebalance", "month").write.mode("overwrite")
         .option("partitionOverwriteMode", overwritten).partitionBy("month").parquet(self.path))

    def store(self, facts: DataFrame) -> None:
        """Store these facts in place of all stored ones. ``facts`` must not be read from this table."""
        self._write(facts, "static")

    def replace_months(self, facts: DataFrame) -> None:
        """Store these facts in place of all facts of their months; other months aren't touched.

        ``facts`` must not be read from this table; ``staged`` rows of it will do.
        """
        self._write(facts, "dynamic")

    def read(self) -> DataFrame:
        """All facts with their month, which is the first column."""
        stored = self.spark.read.parquet(self.path).drop("month").schema
        schema = StructType([*stored, StructField("month", DateType())])
        return self.spark.read.schema(schema).parquet(self.path).select("month", *stored.names)

    def month(self, first: datetime.date) -> DataFrame:
        """The facts of one month; only its folder is read."""
        return self.read().where(F.col("month") == F.lit(first))

    def of_calendar(self, days: DataFrame) -> DataFrame:
        """The facts of the months in which the given calendar days (column ``date``) lie; only these are read."""
        months = days.select(F.trunc("date", "month").alias("month")).distinct()
        return self.read().join(months, "month", "left_semi")
