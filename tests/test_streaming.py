"""Continuous ingestion ends equal to the batch cleaning job, whatever the arrival grouping, across a restart."""

import importlib
import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from salesmart.operators.cleaning import CLEAN_COLUMNS, clean_sales
from salesmart.operators.star import monthly_totals
from salesmart.streaming.ingest import EXPORT_SCHEMA, clean_table, ingest_batch, ingest_exports
from salesmart.streaming.revenue import RevenueChanges, follow_revenue


def canon(df):
    return sorted((tuple(str(v) for v in r) for r in df.select(*CLEAN_COLUMNS).collect()))


def test_stream_survives_a_restart(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "odd", "invoice_export.parquet"))
    days = [r[0] for r in raw.select(F.to_date("exported_at").alias("d")).distinct().orderBy("d").limit(6).collect()]
    export = raw.where(F.to_date("exported_at").isin(days))
    root = tempfile.mkdtemp(prefix="salesmart-stream-")
    # Arrive out of source order: the newest days first, then the older ones.
    arrivals = [days[3:6], days[0:2], days[2:3]]
    for i, group in enumerate(arrivals[:2]):
        export.where(F.to_date("exported_at").isin(group)).write.parquet(f"{root}/landing/a={i}")
    kwargs = dict(clean_path=f"{root}/clean", checkpoint=f"{root}/ckpt", max_files_per_trigger=1)
    ingest_exports(spark, f"{root}/landing/a=*", **kwargs).awaitTermination()
    export.where(F.to_date("exported_at").isin(arrivals[2])).write.parquet(f"{root}/landing/a=2")
    ingest_exports(spark, f"{root}/landing/a=*", **kwargs).awaitTermination()  # resumes from the checkpoint
    assert canon(clean_table(spark, f"{root}/clean").read()) == canon(clean_sales(export))


@pytest.fixture
def clean(spark):
    return clean_table(spark, f"{tempfile.mkdtemp(prefix='salesmart-stream-')}/clean")


def lines(spark, *rows):
    """Raw export lines made up for the test: (invoice, date, total, file)."""
    return spark.createDataFrame([(i, d, "C0000009", "ana", "pan", "1", "1", t, "paid", f, datetime(2024, 1, 1), 2) for i, d, t, f in rows], EXPORT_SCHEMA)


def test_a_repeated_micro_batch_and_compaction_change_nothing(spark, clean):
    first = lines(spark, ("A1", "2024-01-05", "10", "f1"), (None, "2024-01-06", "5", "f1"))
    ingest_batch(first, 0, clean)
    ingest_batch(first, 0, clean)
    ingest_batch(lines(spark, ("A1", "2024-02-05", "7", "f2"), (None, "2024-01-06", "5", "f2")), 1, clean)
    before = canon(clean.read())
    assert len(before) == 2
    clean.compact()
    clean.compact()
    assert canon(clean.read()) == before
    assert len(clean.parts.complete("base")) == 1
    ingest_batch(lines(spark, ("A1", "2024-03-05", "3", "f0")), 2, clean)  # late, but earlier in source order
    assert canon(clean.read()) == before


def test_an_incomplete_part_does_not_count(spark, clean):
    ingest_batch(lines(spark, ("A1", "2024-01-05", "10", "f1")), 0, clean)
    folder = clean.parts.complete("lines")[0]
    os.rename(f"{folder}/_SUCCESS", f"{folder}/_stopped")
    assert clean.read().count() == 0
    ingest_batch(lines(spark, ("A1", "2024-01-05", "10", "f1")), 0, clean)
    assert clean.read().count() == 1


def follow(spark, root):
    follow_revenue(spark, f"{root}/landing/a=*", f"{root}/changes", f"{root}/ckpt", max_files_per_trigger=1).awaitTermination()
    return RevenueChanges(spark, f"{root}/changes")


def test_revenue_follows_moved_removed_and_late_invoices(spark):
    """Export lines made up for the test, in three deliveries; a part is lost between the first two."""
    root = tempfile.mkdtemp(prefix="salesmart-revenue-")
    day = lambda rows, n: rows.withColumn("exported_at", F.expr(f"timestamp'2024-03-0{n} 10:00:00'"))
    day(lines(spark, ("A1", "2024-01-05", "10", "f1"), ("A2", "2024-01-09", "4", "f1"), (None, "2024-01-06", "5", "f1"), (None, "2024-01-06", "5", "f1")),
        1).coalesce(1).write.parquet(f"{root}/landing/a=0")
    changes = follow(spark, root)
    assert [tuple(map(float, r)) for r in changes.by_month().collect()] == [(2024, 1, 19)]
    folder = changes.parts.complete("changes")[0]
    os.rename(f"{folder}/_SUCCESS", f"{folder}/_stopped")  # as if the stream had stopped while it wrote
    changes.parts.write("changes", 0, spark.read.parquet(folder))
    # A1 moves to February, A2 loses its date, and the line without an id comes again.
    second = day(lines(spark, ("A1", "2024-02-05", "7", "f2"), ("A2", None, "4", "f2"), (None, "2024-01-06", "5", "f2")), 3)
    # An older file comes last: it counts on its own day, but A1's newer line stays.
    late = day(lines(spark, ("A1", "2024-01-07", "6", "f0"), ("A3", "2024-02-01", "1", "f0")), 2)
    second.coalesce(1).write.parquet(f"{root}/landing/a=1")
    late.coalesce(1).write.parquet(f"{root}/landing/a=2")
    follow(spark, root)
    assert [tuple(map(float, r)) for r in changes.by_month().collect()] == [(2024, 1, 5), (2024, 2, 8)]
    found = sorted((r["day"].day, r["month"], float(r["change"]), float(r["total"])) for r in changes.revisions().collect())
    assert found == [(1, 1, 19, 19), (2, 2, 1, 1), (3, 1, -14, 5), (3, 2, 7, 8)]


def test_revenue_ends_equal_to_the_batch_result(spark, data_root):
    root = tempfile.mkdtemp(prefix="salesmart-revenue-")
    export = spark.read.parquet(os.path.join(data_root, "odd", "invoice_export.parquet"))
    # Files and lines tie in this table, and of equal places either line may count; here the place is unique.
    export = export.withColumn("line_no", F.xxhash64(*export.columns)).dropDuplicates(["export_file", "line_no"])
    for i in range(3):
        export.where(F.pmod(F.dayofyear("exported_at"), F.lit(3)) == i).coalesce(1).write.parquet(f"{root}/landing/a={i}")
    found = follow(spark, root)
    export = spark.read.parquet(f"{root}/landing")
    assert found.by_month().collect() == monthly_totals(clean_sales(export)).collect()
    until = F.to_date("exported_at") <= "2024-09-01"
    then = {(r["year"], r["month"]): r["total"] for r in monthly_totals(clean_sales(export.where(until))).collect() if r["total"]}
    last = found.revisions().where("day <= '2024-09-01'").groupBy("year", "month").agg(F.max_by("total", "day").alias("total"))
    assert {(r["year"], r["month"]): r["total"] for r in last.collect() if r["total"]} == then


def test_the_state_of_invoices_is_kept_on_disk(spark, tmp_path):
    line = ("A1", "2024-01-05", "C0000009", "ana", "pan", "1", "1", "5", "paid", "f1", datetime(2024, 3, 1), 2)  # made up for the test
    spark.createDataFrame([line], EXPORT_SCHEMA).write.parquet(f"{tmp_path}/landing/first")
    own = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    query = follow_revenue(spark, f"{tmp_path}/landing/*", f"{tmp_path}/revenue", f"{tmp_path}/checkpoint")
    query.awaitTermination()
    measures = [name for progress in query.recentProgress for operator in progress["stateOperators"] for name in operator["customMetrics"]]
    assert any(name.startswith("rocksdb") for name in measures)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == own


def noting_limits(monkeypatch, name):
    """Note the longest method allowed whenever the streaming function ``name`` gets a micro-batch."""
    limits = []
    module, _, function = name.rpartition(".")
    given = getattr(importlib.import_module(module), function)

    def noted(batch, *args):
        limits.append(batch.sparkSession.conf.get("spark.sql.codegen.hugeMethodLimit"))
        return given(batch, *args)

    monkeypatch.setattr(name, noted)
    return limits


@pytest.mark.parametrize("start, step", [(ingest_exports, "ingest.ingest_batch"), (follow_revenue, "revenue.month_changes")])
def test_streams_clean_lines_by_methods_that_java_compiles(spark, tmp_path, monkeypatch, start, step):
    lines(spark, ("A1", "2024-01-05", "10", "f1")).write.parquet(f"{tmp_path}/landing/first")
    limits = noting_limits(monkeypatch, f"salesmart.streaming.{step}")
    start(spark, f"{tmp_path}/landing/*", f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()
    assert limits == ["8000"]
