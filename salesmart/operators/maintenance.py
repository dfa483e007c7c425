"""Key maintenance on the stored warehouse: guarded deletes and cascading customer re-keys.

Parquet tables enforce no foreign keys, so the rules a relational database would apply row by
row (restrict on delete, cascade on update) are applied here in bulk: requests are validated
against the stored state in one pass, and the results are new tables, never in-place changes.
Facts are only ever counted per requested key (a semi join to the requests, then a partial
aggregate), so a hot customer never moves as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.text import normalize_customer_id, strip
from salesmart.session import stage

# Dimension names a purge request may target, with their key column.
PURGE_TARGETS = {"dim_customer": "customer_id", "dim_product": "product_id"}


def _fact_counts(facts: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Facts per requested key value, counting only facts that use a requested key."""
    return (facts.join(keys.select(key).distinct(), key, "left_semi")
            .groupBy(key).agg(F.count(F.lit(1)).alias("fact_rows")))


def restrict_delete(purges: DataFrame, customers: DataFrame, products: DataFrame,
                    facts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Judge delete requests as a restricting foreign key would.

    Returns the request report (dim_name, key_value, requests, fact_rows, outcome) and the customer
    and product dimensions without their deleted keys.
    """
    req = (purges.select(F.col("dim_name"), strip("key_value").alias("key_value"))
           .groupBy("dim_name", "key_value").agg(F.count(F.lit(1)).alias("requests")))
    is_customer = F.col("dim_name") == "dim_customer"
    is_product = (F.col("dim_name") == "dim_product") & F.col("key_value").rlike("^[0-9]+$")
    req = req.withColumns({
        "_valid": F.coalesce(is_customer | is_product, F.lit(False)),
        "customer_id": F.when(is_customer, F.col("key_value")),
        "product_id": F.when(is_product, F.col("key_value").try_cast("bigint")),
    })
    stored_c = customers.select("customer_id").distinct().withColumn("_c_stored", F.lit(True))
    stored_p = products.select("product_id").distinct().withColumn("_p_stored", F.lit(True))
    uses_c = _fact_counts(facts, req.where(F.col("customer_id").isNotNull()), "customer_id") \
        .withColumnRenamed("fact_rows", "_c_facts")
    uses_p = _fact_counts(facts, req.where(F.col("product_id").isNotNull()), "product_id") \
        .withColumnRenamed("fact_rows", "_p_facts")
    judged = (req.join(stored_c, "customer_id", "left").join(stored_p, "product_id", "left")
              .join(uses_c, "customer_id", "left").join(uses_p, "product_id", "left"))
    stored = F.coalesce(F.col("_c_stored"), F.col("_p_stored"), F.lit(False))
    fact_rows = F.when(F.col("_valid"), F.coalesce(F.col("_c_facts"), F.col("_p_facts"), F.lit(0))).otherwise(0)
    judged = judged.withColumns({"_stored": stored, "fact_rows": fact_rows.cast("bigint")})
    blocked = F.col("_valid") & F.col("_stored") & (F.col("fact_rows") > 0)
    # One statement per dimension: a single blocked key keeps all of that dimension's keys.
    statements = judged.groupBy("dim_name").agg(F.max(blocked.cast("int")).alias("_blocked"))
    judged = judged.join(statements, judged["dim_name"].eqNullSafe(statements["dim_name"])) \
        .drop(statements["dim_name"])
    any_blocked = F.col("_blocked") > 0
    outcome = (F.when(~F.col("_valid"), F.lit("invalid"))
               .when(~F.col("_stored"), F.lit("missing"))
               .when(F.col("fact_rows") > 0, F.lit("blocked"))
               .when(any_blocked, F.lit("kept"))
               .otherwise(F.lit("deleted")))
    # Both dimensions are derived from the report, so it is written once.
    report = stage(judged.withColumn("outcome", outcome).select("dim_name", "key_value", "requests", "fact_rows", "outcome"),
                   "restrict_delete_report")
    deleted = report.where(F.col("outcome") == "deleted")
    gone_c = deleted.where(F.col("dim_name") == "dim_customer").select(F.col("key_value").alias("customer_id"))
    gone_p = deleted.where(F.col("dim_name") == "dim_product").select(
        F.col("key_value").try_cast("bigint").alias("product_id"))
    kept_customers = customers.join(gone_c, "customer_id", "left_anti")
    kept_products = products.join(gone_p, "product_id", "left_anti")
    return report, kept_customers, kept_products


def cascade_rekey(merges: DataFrame, customers: DataFrame,
                  facts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Judge customer re-key requests and cascade the applied ones to the facts.

    One pass over the stored state: chains of re-keys are not followed. Returns the report
    (old_customer_id, new_customer_id, requests, outcome, facts_rekeyed) and the re-keyed customer
    dimension and fact table.
    """
    pairs = (merges.select(normalize_customer_id("old_customer_id").alias("old_customer_id"),
                           normalize_customer_id("new_customer_id").alias("new_customer_id"))
             .groupBy("old_customer_id", "new_customer_id").agg(F.count(F.lit(1)).alias("requests")))
    invalid = (F.col("old_customer_id").isNull() | F.col("new_customer_id").isNull()
               | (F.col("old_customer_id") == F.col("new_customer_id")))
    pairs = pairs.withColumn("_invalid", invalid)
    valid = pairs.where(~F.col("_invalid"))
    fanout = valid.groupBy("old_customer_id").agg(F.count_distinct("new_customer_id").alias("_targets"))
    fanin = valid.groupBy("new_customer_id").agg(F.count_distinct("old_customer_id").alias("_sources"))
    stored = customers.select("customer_id").distinct()
    old_stored = stored.select(F.col("customer_id").alias("old_customer_id"), F.lit(True).alias("_old_stored"))
    new_stored = stored.select(F.col("customer_id").alias("new_customer_id"), F.lit(True).alias("_new_stored"))
    judged = (pairs.join(old_stored, "old_customer_id", "left").join(new_stored, "new_customer_id", "left")
              .join(fanout, "old_customer_id", "left").join(fanin, "new_customer_id", "left"))
    outcome = (F.when(F.col("_invalid"), F.lit("invalid"))
               .when(F.col("_old_stored").isNull(), F.lit("missing"))
               .when(F.col("_targets") >= 2, F.lit("conflict"))
               .when(F.col("_new_stored").isNotNull() | (F.col("_sources") >= 2), F.lit("collision"))
               .otherwise(F.lit("applied")))
    # The applied pairs are joined to the customers and twice to the facts, so they are written once.
    judged = stage(judged.withColumn("outcome", outcome), "judged_rekeys")
    applied = judged.where(F.col("outcome") == "applied").select(
        F.col("old_customer_id").alias("customer_id"), F.col("new_customer_id").alias("_new_id"))
    moved = _fact_counts(facts, applied, "customer_id").withColumnRenamed("customer_id", "old_customer_id")
    report = (judged.join(moved, "old_customer_id", "left")
              .withColumn("facts_rekeyed", F.when(F.col("outcome") == "applied",
                                                  F.coalesce(F.col("fact_rows"), F.lit(0))).otherwise(0).cast("bigint"))
              .select("old_customer_id", "new_customer_id", "requests", "outcome", "facts_rekeyed"))

    def rekey(df: DataFrame) -> DataFrame:
        cols = df.columns
        return (df.join(applied, "customer_id", "left")
                .withColumn("customer_id", F.coalesce(F.col("_new_id"), F.col("customer_id")))
                .select(*cols))

    return report, rekey(customers), rekey(facts)


def resolve_rekey_chains(merges: DataFrame) -> DataFrame:
    """Follow chains of re-key requests to their final id (A to B and B to C give A to C).

    Only unambiguous requests take part: both ids present after normalisation, different, and
    the old id asked to move to a single new id. Pointer jumping doubles the followed length on
    every round, so a chain of n requests resolves in about log2(n) rounds of joins over the
    request table (never over facts). Returns one row per old id: old_customer_id,
    final_customer_id, hops (requests followed) and cyclic (the chain returns to an id it passed;
    final_customer_id is then null).
    """
    pairs = (merges.select(normalize_customer_id("old_customer_id").alias("old"),
                           normalize_customer_id("new_customer_id").alias("new"))
             .where(F.col("old").isNotNull() & F.col("new").isNotNull() & (F.col("old") != F.col("new")))
             .distinct())
    single = pairs.groupBy("old").agg(F.count_distinct("new").alias("_targets"), F.min("new").alias("new")) \
        .where(F.col("_targets") == 1).select("old", "new")
    total = single.count()
    # (start, current, hops): current is where start has got to after hops requests. A chain
    # without a cycle has at most ``total`` hops, so hops are capped at total + 1.
    step = single.select(F.col("old").alias("start"), F.col("new").alias("current"),
                         F.lit(1).cast("bigint").alias("hops"))
    edges = single.select(F.col("old").alias("current"))
    while True:
        ahead = step.select(F.col("start").alias("current"), F.col("current").alias("_to"),
                            F.col("hops").alias("_h"))
        step = stage(step.join(ahead, "current", "left")
                     .select("start", F.coalesce("_to", "current").alias("current"),
                             F.least(F.col("hops") + F.coalesce("_h", F.lit(0)), F.lit(total + 1)).alias("hops")),
                     "rekey_chains")
        still_open = step.where(F.col("hops") <= total).join(edges, "current", "left_semi").limit(1).count()
        if still_open == 0:
            break
    return step.select(
        F.col("start").alias("old_customer_id"),
        F.when(F.col("hops") <= total, F.col("current")).alias("final_customer_id"),
        F.least(F.col("hops"), F.lit(total)).cast("bigint").alias("hops"),
        (F.col("hops") > total).alias("cyclic"))
