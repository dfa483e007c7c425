"""Star building: product lookups, new product keys, insert-if-absent, first-seen numbering."""

from pyspark.sql import functions as F

from salesmart.operators.star import (
    dim_customer,
    dim_product,
    insert_if_absent,
    lookup_product_key,
    new_products,
)
from tests.conftest import rows_of


def stored_products(spark):
    return spark.createDataFrame(
        [(5, "Azúcar común"), (3, "Straße"), (9, "caña"), (2, "café"), (7, "Cable  LED"), (8, "CAFÉ"), (4, "café"),
         (6, None)],
        "product_id bigint, item_description string")


def test_binary_lookup_takes_the_smallest_key(spark):
    texts = spark.createDataFrame([("café",), ("CAFÉ",), ("Cable LED",), ("unknown",)], "item_description string")
    got = dict(rows_of(lookup_product_key(texts, stored_products(spark))))
    assert got == {"café": 2, "CAFÉ": 8, "Cable LED": None, "unknown": None}


def test_insensitive_lookup_ignores_case_and_accents_not_blanks(spark):
    decomposed = "cafe\u0301"  # e followed by a combining acute accent
    texts = spark.createDataFrame([("AZUCAR COMUN",), ("strasse",), (decomposed,), ("CAFE",), ("Cable LED",),
                                   ("cana",)], "item_description string")
    got = dict(rows_of(lookup_product_key(texts, stored_products(spark), case_and_accent_insensitive=True)))
    assert got == {"AZUCAR COMUN": 5, "strasse": 3, decomposed: 2, "CAFE": 2, "Cable LED": None, "cana": 9}


def positioned_rows(spark):
    # invoice positions already assigned; 'unknown' stands for missing descriptions
    return spark.createDataFrame(
        [(1, "C1", "acme", "Widget"), (2, "C2", "globex", None), (3, "C1", "acme 2", "Gadget"),
         (4, "C3", "initech", "unknown"), (5, "C2", "globex b", "Widget"), (6, "C4", "x", "café")],
        "position bigint, customer_id string, customer_name string, item_description string")


def test_first_seen_numbering_and_names(spark):
    rows = positioned_rows(spark)
    assert sorted(rows_of(dim_product(rows))) == [(1, "Widget"), (2, "unknown"), (3, "Gadget"), (4, "café")]
    assert sorted(rows_of(dim_customer(rows))) == [("C1", "acme"), ("C2", "globex"), ("C3", "initech"), ("C4", "x")]


def test_new_products_continue_after_the_largest_key(spark):
    got = sorted(rows_of(new_products(positioned_rows(spark), stored_products(spark))), key=lambda r: r[1])
    assert got == [("Widget", 10), ("unknown", 11), ("Gadget", 12)]


def test_insert_if_absent_never_updates(spark):
    candidates = dim_customer(positioned_rows(spark))
    stored = spark.createDataFrame([("C1", "old name"), ("c2", "lower")], "customer_id string, customer_name string")
    got = sorted(rows_of(insert_if_absent(candidates, stored, "customer_id")))
    assert got == [("C2", "globex"), ("C3", "initech"), ("C4", "x")]
    assert candidates.where(F.col("customer_id") == "C1").count() == 1
