"""Link misspelt product descriptions to the stored product they mean.

Two edits can spoil at most two of a text's three parts. So a misspelling still holds one part of the right
description unchanged, at most two places from where it belongs. Descriptions meet only if they share such a part
and all their digits; their edit distance is then measured. Nothing within two edits is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.star import without_case_and_accents

EDITS = 2
PARTS = EDITS + 1


def _bounds(length: Column, part: int) -> tuple[Column, Column]:
    """Start (from 0) and size of a part of a text of this length."""
    start, end = (F.floor(length * k / PARTS).cast("int") for k in (part, part + 1))
    return start, end - start


def _key(digits: Column, length: Column, part: int, text: Column) -> Column:
    return F.xxhash64(digits, length.cast("int"), F.lit(part), text)


def _with_form(rows: DataFrame, text: str) -> DataFrame:
    """Add the form under which descriptions are compared, its digits and its length."""
    return (rows.withColumn("form", without_case_and_accents(F.col(text))).where(F.col("form").isNotNull())
            .withColumn("digits", F.regexp_replace("form", "[^0-9]", "")).withColumn("length", F.length("form")))


def _own_parts() -> Column:
    """The keys of a stored description's parts."""
    keys = []
    for part in range(PARTS):
        start, size = _bounds(F.col("length"), part)
        keys.append(_key(F.col("digits"), F.col("length"), part, F.substring(F.col("form"), start + 1, size)))
    return F.array(*keys)


def _possible_parts() -> Column:
    """The keys of all parts that a right description could have left in a misspelling.

    ``longer`` is how many characters the misspelling has more than the description, and ``shift`` how many of
    them stand before the part; both take edits.
    """
    keys = []
    for longer in range(-EDITS, EDITS + 1):
        length = F.col("length") - longer
        for shift in range(-EDITS, EDITS + 1):
            if abs(shift) + abs(longer - shift) > EDITS:
                continue
            for part in range(PARTS):
                start, size = _bounds(length, part)
                inside = (length >= 0) & (start + shift >= 0) & (start + shift + size <= F.col("length"))
                keys.append(F.when(inside, _key(F.col("digits"), length, part, F.substring(F.col("form"), start + shift + 1, size))))
    return F.array_distinct(F.array_compact(F.array(*keys)))


def link_misspelt_products(descriptions: DataFrame, products: DataFrame) -> DataFrame:
    """(item_description, product_id, edits): the stored product within two edits of each description.

    Case, accents and marks don't count. A product fits if it also has the same digits in the same order. The one
    with the fewest edits is taken, on ties the smallest product_id. Descriptions that nothing fits have no row.
    """
    stored = _with_form(products, "item_description").groupBy("form", "digits", "length").agg(F.min("product_id").alias("product_id"))
    stored = stored.select(F.explode(_own_parts()).alias("part"), F.col("form").alias("right"), F.col("digits").alias("its_digits"), "product_id")
    asked = _with_form(descriptions.select("item_description").distinct(), "item_description")
    asked = asked.select("item_description", "form", "digits", F.explode(_possible_parts()).alias("part"))
    edits = F.levenshtein("form", "right", EDITS)
    return (asked.join(stored, "part").where(F.col("digits") == F.col("its_digits")).withColumn("edits", edits).where("edits >= 0")
            .groupBy("item_description").agg(F.min(F.struct("edits", "product_id")).alias("best"))
            .select("item_description", "best.product_id", "best.edits"))
