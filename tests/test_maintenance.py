"""Guarded deletes and cascading re-keys on small built warehouses."""

import datetime as dt
from decimal import Decimal

from salesmart.operators.maintenance import cascade_rekey, restrict_delete
from tests.conftest import rows_of

NOW = dt.datetime(2027, 1, 1)


def star(spark):
    customers = spark.createDataFrame([("C1", "a"), ("C2", "b"), ("C3", "c"), ("C4", "d")],
                                      "customer_id string, customer_name string")
    products = spark.createDataFrame([(1, "x"), (2, "y"), (3, "z")], "product_id bigint, item_description string")
    facts = spark.createDataFrame(
        [(1, "C1", 1, Decimal("1")), (2, "C1", 2, Decimal("2")), (3, "C2", 1, Decimal("3")),
         (4, "C9", None, Decimal("4"))],
        "sale_id bigint, customer_id string, product_id bigint, total decimal(18,2)")
    return customers, products, facts


def test_restrict_delete(spark):
    customers, products, facts = star(spark)
    purges = spark.createDataFrame(
        [(1, "dim_customer", "C1", NOW), (2, "dim_customer", " C3", NOW), (3, "dim_customer", "C3", NOW),
         (4, "dim_customer", "C9", NOW), (5, "dim_product", " 3", NOW), (6, "dim_product", "x1", NOW),
         (7, "dim_prod", "2", NOW), (8, None, "C2", NOW), (9, "dim_product", "7", NOW)],
        "purge_id bigint, dim_name string, key_value string, requested_at timestamp")
    report, kept_c, kept_p = restrict_delete(purges, customers, products, facts)
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in rows_of(report)}
    assert got == {
        ("dim_customer", "C1"): (1, 2, "blocked"),
        ("dim_customer", "C3"): (2, 0, "kept"),
        ("dim_customer", "C9"): (1, 1, "missing"),
        ("dim_product", "3"): (1, 0, "deleted"),
        ("dim_product", "x1"): (1, 0, "invalid"),
        ("dim_product", "7"): (1, 0, "missing"),
        ("dim_prod", "2"): (1, 0, "invalid"),
        (None, "C2"): (1, 0, "invalid"),
    }
    assert sorted(rows_of(kept_c, "customer_id")) == [("C1",), ("C2",), ("C3",), ("C4",)]
    assert sorted(rows_of(kept_p, "product_id")) == [(1,), (2,)]


def test_cascade_rekey(spark):
    customers, _, facts = star(spark)
    merges = spark.createDataFrame(
        [(1, "c1 ", "C10", NOW), (2, "C1", "C10", NOW), (3, "C2", "C3", NOW), (4, "C3", "C20", NOW),
         (5, "C3", "C21", NOW), (6, "C4", "C30", NOW), (7, "C8", "C31", NOW), (8, "C4", None, NOW),
         (9, "C2", "C2", NOW), (10, "C9", "C30", NOW)],
        "merge_id bigint, old_customer_id string, new_customer_id string, requested_at timestamp")
    report, new_c, new_f = cascade_rekey(merges, customers, facts)
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in rows_of(report)}
    assert got == {
        ("C1", "C10"): (2, "applied", 2),
        ("C2", "C3"): (1, "collision", 0),
        ("C3", "C20"): (1, "conflict", 0),
        ("C3", "C21"): (1, "conflict", 0),
        ("C4", "C30"): (1, "collision", 0),
        ("C8", "C31"): (1, "missing", 0),
        ("C4", None): (1, "invalid", 0),
        ("C2", "C2"): (1, "invalid", 0),
        ("C9", "C30"): (1, "missing", 0),
    }
    assert sorted(rows_of(new_c)) == [("C10", "a"), ("C2", "b"), ("C3", "c"), ("C4", "d")]
    assert sorted(rows_of(new_f, "sale_id", "customer_id")) == [(1, "C10"), (2, "C10"), (3, "C2"), (4, "C9")]


def brute_force_chains(pairs):
    moves = {}
    for old, new in pairs:
        moves.setdefault(old, set()).add(new)
    single = {o: next(iter(n)) for o, n in moves.items() if len(n) == 1}
    out = {}
    for start in single:
        seen, cur, hops = {start}, single[start], 1
        while cur in single and cur not in seen:
            seen.add(cur)
            cur, hops = single[cur], hops + 1
        cyclic = cur in single
        out[start] = (None if cyclic else cur, min(hops, len(single)) if cyclic else hops, cyclic)
    return out


def test_rekey_chains_against_brute_force(spark):
    from salesmart.operators.maintenance import resolve_rekey_chains

    pairs = [("C1", "C2"), ("C2", "C3"), ("C3", "C4"), ("C5", "C6"), ("C6", "C5"), ("C7", "C5"),
             ("C8", "C9"), ("C8", "C10"), ("C11", "C8"), ("C12", "C12")]
    merges = spark.createDataFrame([(i, o, n, NOW) for i, (o, n) in enumerate(pairs)],
                                   "merge_id bigint, old_customer_id string, new_customer_id string, "
                                   "requested_at timestamp")
    got = {r[0]: (r[1], r[2], r[3]) for r in rows_of(resolve_rekey_chains(merges))}
    expected = brute_force_chains([(o, n) for o, n in pairs if o != n])
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in expected.items()}
    assert {k: v[2] for k, v in got.items()} == {k: v[2] for k, v in expected.items()}
    assert got["C1"] == ("C4", 3, False) and got["C2"] == ("C4", 2, False) and got["C11"] == ("C8", 1, False)
    assert got["C5"][2] and got["C7"][2]
