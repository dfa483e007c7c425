"""Two copies of a table compared by digests, and facts stored apart by month."""

import datetime
import os
import re
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.operators.compare import compare_copies, differing_ranges, range_digests
from salesmart.plans.monthly_facts import MonthlyFacts


def plain_differences(ours, theirs, names):
    """Rows as dicts by key, compared one by one."""
    found = {}
    for key in ours.keys() | theirs.keys():
        if key not in theirs:
            found[key] = ("missing", None)
        elif key not in ours:
            found[key] = ("extra", None)
        elif changed := [n for n, a, b in zip(names, ours[key], theirs[key]) if a != b]:
            found[key] = ("changed", ",".join(changed))
    return found


@pytest.mark.parametrize("seed", range(4))
def test_differences_equal_a_plain_comparison(spark, seed):
    rng = np.random.default_rng(seed)
    keys = rng.choice(9_000_000, 3000, replace=False) - 3_000_000
    ours = {int(k): (None if k % 7 == 0 else f"n{k % 5}", None if k % 3 == 0 else int(k % 4), " ") for k in keys}
    theirs = dict(ours)
    for key in rng.choice(keys, 5 * seed).tolist():
        a, b, c = theirs.pop(key)
        change = rng.integers(0, 4)
        if change == 1:
            theirs[key] = (b and str(b), a and 1, c)
        elif change == 2:
            theirs[key] = (a, b, "")
        elif change == 3:
            theirs[10_000_000 + key] = (a, b, c)
    table = lambda rows: spark.createDataFrame([(k, *v) for k, v in rows.items()], "id long, name string, n int, mark string")
    found = {r[0]: (r[1], r[2]) for r in compare_copies(table(ours), table(theirs), "id").collect()}
    assert found == plain_differences(ours, theirs, ["name", "n", "mark"])
    swapped = {r[0]: r[1] for r in compare_copies(table(theirs), table(ours), "id").collect()}
    assert swapped == {k: {"missing": "extra", "extra": "missing"}.get(d, d) for k, (d, _) in found.items()}


def test_only_ranges_with_differences_are_found(spark):
    table = spark.range(300_000).selectExpr("id", "id % 10 AS n")
    other = table.withColumn("n", F.when(F.col("id") != 123_456, F.col("n")))
    assert [r["node"] for r in differing_ranges(range_digests(table, "id"), range_digests(other, "id")).collect()] == [123]


@pytest.fixture
def facts(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "odd", "wh_fact_sales.parquet"))


def canon(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_facts_keep_their_values_in_their_month(spark, data_root, facts):
    stored = jobs.store_facts_by_month(spark, os.path.join(data_root, "odd"))
    assert stored.columns == ["month", *facts.columns] and stored.schema["month"].dataType.typeName() == "date"
    assert canon(stored.drop("month")) == canon(facts)
    odd = spark.createDataFrame([(20240229,), (20230229,), (19990113,), (202401,), (None,), (-20240101,)], "date_id int")
    table = MonthlyFacts(spark, f"{tempfile.mkdtemp(prefix='salesmart-months-')}/facts")
    table.store(odd)
    table.store(odd)
    assert {r["date_id"]: str(r["month"]) for r in table.read().collect()} == {
        20240229: "2024-02-01", 19990113: "1999-01-01", 20230229: "None", 202401: "None", None: "None", -20240101: "None"}


def test_a_month_is_read_and_replaced_alone(spark, facts):
    path = f"{tempfile.mkdtemp(prefix='salesmart-months-')}/facts"
    table, march = MonthlyFacts(spark, path), datetime.date(2024, 3, 1)
    table.store(facts)
    files = lambda: {f for folder, _, names in os.walk(path) for f in (os.path.join(folder, n) for n in names) if f.endswith(".parquet")}
    before, others = files(), canon(table.read().where("month <> '2024-03-01' OR month IS NULL"))
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*month#\d+ = 2024-03-01", plan(table.month(march)))
    table.replace_months(facts.where("date_id DIV 100 = 202403").limit(1))
    assert table.month(march).count() == 1
    assert canon(table.read().where("month <> '2024-03-01' OR month IS NULL")) == others
    assert {f for f in before ^ files() if "month=2024-03-01" not in f} == set()
    days = spark.createDataFrame([(march,)], "date date").where("date > '2020-01-01'")
    assert "dynamicpruning" in plan(table.of_calendar(days))
    assert table.of_calendar(days).count() == 1
