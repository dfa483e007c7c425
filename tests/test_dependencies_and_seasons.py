"""Column dependencies against a plain count of every candidate, and unusual months against a plain median."""

from collections import Counter, defaultdict
from itertools import combinations
from statistics import median

import numpy as np
import pytest
from salesmart.operators.metrics import unusual_product_months

NAMES = ["code", "name", "shop", "price", "note"]


def plain_candidates(rows, least, most):
    """Every dependency that holds well enough, with all pairs tried."""
    found = {}
    for size in (1, 2):
        for determinant in combinations(range(5), size):
            for dependent in set(range(5)).difference(determinant):
                if size == 2 and any(((d,), dependent) in found for d in determinant):
                    continue
                groups = defaultdict(Counter)
                for row in rows:
                    if None not in [row[i] for i in (*determinant, dependent)]:
                        groups[tuple(row[i] for i in determinant)][row[dependent]] += 1
                groups = [g for g in groups.values() if g.total() > 1]
                number, breaking = sum(g.total() for g in groups), sum(g.total() - max(g.values()) for g in groups)
                if number >= max(1, least * len(rows)) and breaking <= most * number:
                    found[determinant, dependent] = number, breaking
    return {(",".join(NAMES[i] for i in d), NAMES[c]): v for (d, c), v in found.items()}


def test_unusual_months_equal_a_plain_median(spark):
    """Sales made up for the test: seasons with noise, one planted jump, growth, and a product of a single year."""
    rng, sales = np.random.default_rng(1), {}
    for product in range(1, 8):
        for year in range(2021, 2021 + (1 if product == 7 else 5 if product % 2 else 4)):
            for month in range(1, 13):
                if product == 1 or rng.random() < 0.9:  # the first product has the same season every year, and grows
                    noise = 0 if product == 1 else rng.integers(-5, 6)
                    sales[product, year, month] = int((100 + 10 * month + noise) * (year - 2020 if product == 1 else 1))
    sales[3, 2023, 5] = 9000
    sales[2, 2022, 1] = None
    facts = spark.createDataFrame([(k, p, y * 10000 + m * 100 + 1, 1, v) for k, ((p, y, m), v) in enumerate(sales.items())]
                                  + [(9999, None, 20210101, 1, 5), (9998, 1, None, 1, 5)],
                                  "sale_id long, product_id long, date_id int, qty int, total long").selectExpr("*", "CAST(total AS decimal(18,2)) AS t").drop("total").withColumnRenamed("t", "total")
    dates = spark.createDataFrame([(y * 10000 + m * 100 + 1, y, m) for y in range(2021, 2027) for m in range(1, 13)], "date_id int, year int, month int")
    products = spark.createDataFrame([(p, f"p{p}") for p in range(1, 9)], "product_id long, item_description string")

    def expected(times):
        found = {}
        for product in range(1, 8):
            years = {y: [sales.get((product, y, m)) or 0 for m in range(1, 13)] for p, y, _ in sales if p == product}
            if len(years) < 2:
                continue
            season = {(y, m): sum(years[y]) * median(v[m] / sum(v) for o, v in years.items() if o != y) for y in years for m in range(12)}
            typical = np.mean([abs(years[y][m] - e) for (y, m), e in season.items()])
            found |= {(product, y, m + 1): (years[y][m], round(e, 6), round(typical, 6)) for (y, m), e in season.items()
                      if 0.01 <= abs(years[y][m] - e) > times * typical}
        return found

    for times in (5, 1):
        found = {(r[0], r[1], r[2]): (int(r[3]), round(r[4], 6), round(r[5], 6)) for r in unusual_product_months(facts, products, dates, times).collect()}
        assert found == expected(times)
        assert (3, 2023, 5) in found and not any(p in (1, 7) for p, _, _ in found)
