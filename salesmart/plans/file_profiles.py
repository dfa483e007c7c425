"""Stored profiles of export files that add up to the profile of any period.

Each file is read once. Its profile holds row and null counts and, for every column, a HyperLogLog sketch of the
distinct values. Sketches of several files can be joined into that of their union, so a value in many files counts
once. With 2**14 registers the estimate's standard error is under one percent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import in_utc
from salesmart.operators.cleaning import map_null_tokens
from salesmart.sources.parts import Parts

REGISTERS = 14
PROFILE = "export_file string, month string, column_name string, row_count bigint, nulls bigint, sketch binary"


def file_profiles(lines: DataFrame) -> DataFrame:
    """The profile of each file in each month in which it was written: one row for every column of ``lines``."""
    texts = [name for name, kind in lines.dtypes if kind == "string"]
    columns = lines.columns
    mapped = map_null_tokens(lines.withColumns({"_file": F.col("export_file"), "_month": F.date_format(in_utc(lines, "exported_at"), "yyyy-MM")}), texts)
    value = lambda c: F.when(F.col(c).isNotNull(), F.xxhash64(c))
    measured = mapped.groupBy("_file", "_month").agg(
        F.count(F.lit(1)).alias("_rows"),
        *(F.struct(F.count_if(F.col(c).isNull()).alias("nulls"), F.hll_sketch_agg(value(c), REGISTERS).alias("sketch")).alias(c) for c in columns))
    rows = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("row_count"), F.col(f"{c}.nulls"), F.col(f"{c}.sketch"))
                     for c in columns))
    return measured.select(F.col("_file").alias("export_file"), F.col("_month").alias("month"), F.inline(rows))


class FileProfiles:
    """The profiles stored under ``path``, to which new files are added without reading earlier ones."""

    def __init__(self, spark: SparkSession, path: str):
        self.parts = Parts(spark, path)

    def stored(self) -> DataFrame:
        schema = self.parts.spark.createDataFrame([], PROFILE).schema
        return self.parts.load(list(self.parts.complete("profiles").values()), schema)

    def add(self, lines: DataFrame) -> None:
        """Profile the files of these export lines that aren't stored yet. A file's lines must come together."""
        known = self.stored().select("export_file").distinct()
        fresh = lines.join(known, "export_file", "left_anti").select(*lines.columns)
        self.parts.write("profiles", max(self.parts.complete("profiles"), default=-1) + 1, file_profiles(fresh))

    def by_period(self, periods: dict[str, Column] | None = None) -> DataFrame:
        """(period, column_name, row_count, nulls, distinct_estimate) of every month, every year and the whole.

        ``periods`` may give other ways to name the periods in which a month lies.
        """
        names = periods or {"month": F.col("month"), "year": F.substring("month", 1, 4), "all": F.lit("all")}
        return (self.stored().withColumn("period", F.explode(F.array(*names.values()))).groupBy("period", "column_name")
                .agg(F.sum("row_count").alias("row_count"), F.sum("nulls").alias("nulls"),
                     F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("distinct_estimate")))
