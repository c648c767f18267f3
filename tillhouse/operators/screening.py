"""Deduplicate raw rows and classify them as valid for the fact tables or rejected.

Each validator returns the raw columns plus `outcome` and `row_count`. Rows that are identical except for
their landing date are deduplicated before the shuffle: the earliest is retained, and a single 'copy' row
with the latest landing date represents the remaining duplicates. The first matching outcome is assigned,
in this order: 'copy', 'null_key', 'repeated_key', table-specific rejection reasons, 'kept'.

Duplicate and orphan detection uses only the keys. Full rows are shuffled only if they may have an affected key.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from tillhouse.operators.checks import Relationship
from tillhouse.operators.joins import (
    lookup_join,
    bloom_filter_matches,
    skew_join,
    bloom_filter_misses,
)
from tillhouse.sources.scratch import materialize

VALID_OUTCOME = "kept"


def validate_products(products: DataFrame) -> DataFrame:
    """Validate raw products, checking only for duplicates and null keys."""
    return _with_outcome(
        _deduplicate_versions(products, "sku"), products.columns, "sku", {}
    )


def validate_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Validate raw orders, with extra rules for 'null_time', 'no_parent' (unknown customer) and 'unbalanced'."""
    customer_fk = Relationship("orders", "customer", "customers", "id")
    versions = _flag_orphans(
        _deduplicate_versions(orders, "id"), orders, customer_fk, customers
    )
    rejection_rules = {
        "null_time": col("ordered_at").isNull(),
        "no_parent": col("is_orphan"),
        "unbalanced": col("order_total").cast("decimal(20,0)") - col("tax_paid")
        != col("subtotal"),
    }
    return _with_outcome(versions, orders.columns, "id", rejection_rules)


def validate_items(items: DataFrame, valid_orders: DataFrame) -> DataFrame:
    """Validate raw items, with an extra 'no_parent' rule for an `order_id` that is null or not in `valid_orders`."""
    order_fk = Relationship("items", "order_id", "orders", "id")
    versions = _flag_orphans(
        _deduplicate_versions(items, "id"), items, order_fk, valid_orders
    )
    rejection_rules = {"no_parent": col("order_id").isNull() | col("is_orphan")}
    return _with_outcome(versions, items.columns, "id", rejection_rules)


def get_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, with only the raw table's columns."""
    return validated_df.filter(col("outcome") == VALID_OUTCOME).drop(
        "outcome", "row_count"
    )


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rejected rows, with the rejection reason in `outcome`."""
    return validated_df.filter(col("outcome") != VALID_OUTCOME)


def _deduplicate_versions(raw: DataFrame, key: str) -> DataFrame:
    """Deduplicate rows ignoring `landed_on`; count occurrences in `arrivals` and flag key conflicts in `has_rivals`."""
    landed_on = (
        col("landed_on") if "landed_on" in raw.columns else lit(None).cast("date")
    )
    data_cols = [column for column in raw.columns if column != "landed_on"]
    hashed = raw.withColumn("key_hash", xxhash64(key))
    duplicate_hashes = materialize(
        hashed.groupBy("key_hash").count().filter(col("count") > 1)
    )
    unique_rows = bloom_filter_misses(hashed, duplicate_hashes, "key_hash").select(
        *data_cols,
        lit(1).alias("arrivals"),
        landed_on.alias("first_landed_on"),
        landed_on.alias("last_landed_on")
    )
    possible_duplicates = bloom_filter_matches(hashed, duplicate_hashes, "key_hash")
    versions = materialize(
        possible_duplicates.groupBy(*data_cols).agg(
            count("*").alias("arrivals"),
            F.min(landed_on).alias("first_landed_on"),
            F.max(landed_on).alias("last_landed_on"),
        )
    )
    conflicting_keys = versions.groupBy(key).count().filter(col("count") > 1)
    flagged = skew_join(
        versions,
        conflicting_keys.select(key, lit(True).alias("has_rivals")),
        key,
        "left",
    )
    return flagged.unionByName(unique_rows, allowMissingColumns=True)


def _flag_orphans(
    versions: DataFrame, raw: DataFrame, fk: Relationship, parents: DataFrame
) -> DataFrame:
    """The `versions` of `raw`, with `is_orphan` true for those that name a parent which does not exist."""
    checked_keys = fk.mark_orphans(
        raw.select(fk.column).distinct(), {fk.parent_table: parents}, DataFrame.join
    )
    orphan_keys = materialize(checked_keys.filter("is_orphan"))
    flagged = lookup_join(
        bloom_filter_matches(versions, orphan_keys, fk.column), orphan_keys, fk.column
    )
    return flagged.unionByName(
        bloom_filter_misses(versions, orphan_keys, fk.column), allowMissingColumns=True
    )


def _with_outcome(
    versions: DataFrame,
    columns: list[str],
    key: str,
    rejection_rules: Mapping[str, Column],
) -> DataFrame:
    rules = {
        "null_key": col(key).isNull(),
        "repeated_key": col("has_rivals"),
        **rejection_rules,
    }
    outcome = coalesce(
        *(when(condition, reason) for reason, condition in rules.items()),
        lit(VALID_OUTCOME)
    )

    def build_outcome_struct(
        reason: Column, row_count: Column, date_col: str
    ) -> Column:
        return struct(
            reason.alias("outcome"),
            row_count.cast("bigint").alias("row_count"),
            col(date_col).alias("landed_on"),
        )

    first_occurrence = build_outcome_struct(outcome, lit(1), "first_landed_on")
    duplicates = build_outcome_struct(
        lit("copy"), col("arrivals") - 1, "last_landed_on"
    )
    validated_df = versions.select(
        "*", inline(array(first_occurrence, duplicates))
    ).filter(col("row_count") > 0)
    return validated_df.select(*columns, "outcome", "row_count")
