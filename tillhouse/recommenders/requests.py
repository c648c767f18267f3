"""Helpers for serving recommendation requests from shared ranked lists.

A request has a unique `request_id` and an optional `viewed_item` and `basket`. Requests far outnumber the
distinct items and hours they reference, so a recommender ranks once per item or hour, to the minimum depth
needed. Each request then takes the top of its list, excluding items the customer has already seen.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_size,
    coalesce,
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    struct,
)

TOP_N = 5


def normalize_baskets(requests: DataFrame) -> DataFrame:
    """Remove nulls and duplicates from each basket, and replace null baskets with empty arrays."""
    null_item_array = array(lit(None).cast("string"))
    return requests.withColumn(
        "basket", array_except(coalesce("basket", null_item_array), null_item_array)
    )


def compute_list_depths(
    requests: DataFrame, group_cols: Sequence[str], top_n: int
) -> DataFrame:
    """Compute the list depth (`wanted`) each group needs to give every request `top_n` unseen items."""
    return requests.groupBy(*group_cols).agg(
        (F.max(array_size("basket")) + 1 + top_n).alias("wanted")
    )


def collect_ranked_lists(
    scored: DataFrame, group_cols: Sequence[str], sort_key: Column
) -> DataFrame:
    """Collect `item` and `score` rows, already truncated to list depth, into one sorted `ranked` array per group."""
    entry = struct(sort_key.alias("place"), "item", "score")
    return scored.groupBy(*group_cols).agg(
        sort_array(collect_list(entry)).alias("ranked")
    )


def select_top_unseen(requests: DataFrame, top_n: int) -> DataFrame:
    """Explode each request into one row for each of the first `top_n` unseen items in its `ranked` list.

    Adds `rank`, `item` and `score`.
    """

    def is_unseen(entry: Column) -> Column:
        return ~array_contains("basket", entry["item"]) & ~entry["item"].eqNullSafe(
            col("viewed_item")
        )

    candidates = F.slice("ranked", 1, array_size("basket") + 1 + top_n)
    top_unseen = posexplode(F.slice(F.filter(candidates, is_unseen), 1, top_n)).alias(
        "position", "entry"
    )
    request_cols = [column for column in requests.columns if column != "ranked"]
    return requests.select(*request_cols, top_unseen).select(
        *request_cols, (col("position") + 1).alias("rank"), "entry.item", "entry.score"
    )
