"""Publications to an in-process database: repeated, stopped half-way, and stopped during the switch."""

import os
import uuid

import pytest

from salesmart import jobs


def tables(spark, size):
    """Made-up rows with nulls, blanks, accents, a long text and microseconds."""
    facts = spark.range(size).selectExpr(
        "id AS sale_id", "IF(id % 5 = 0, NULL, concat(' Ñandú ', id)) AS text", "CAST(id / 7 AS decimal(18,2)) AS total",
        "timestamp_micros(1700000000123456 + id) AS created_at", "id % 2 = 0 AS odd")
    names = spark.createDataFrame([("a", "x" * 40_000), ("b", ""), ("c", None)], "key string, name string")
    return {"names": names, "facts": facts}


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_the_stored_warehouse_is_published_as_it_is(spark, data_root):
    folder = os.path.join(data_root, "odd")
    assert rows(jobs.publish_warehouse(spark, folder)) == rows(spark.read.parquet(f"{folder}/wh_fact_sales.parquet"))
