"""Maximal frequent itemsets, using the look-ahead search of Bayardo, "Efficiently Mining Long Patterns" (1998).

Most payslips share dozens of concepts. FP-growth would enumerate every subset of those; this search tests the full
set first and prunes the subsets. A *branch* represents the itemsets made of all items of its ``head`` and any of its
``tail``. Open branches are kept in a DataFrame, and each search level counts their support against the baskets.
"""

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payslate.operators.lookups import create_small_dataframe
from payslate.session import checkpoint

# Approximate block sizes. Each task counts one block of branches against one block of distinct baskets.
_BRANCHES_PER_BLOCK = 2_000
_BASKETS_PER_BLOCK = 5_000
# Sentinel item that represents a branch's entire tail.
_WHOLE_TAIL = -1


def find_maximal_itemsets(
    baskets: DataFrame, items: Sequence[int], min_count: int
) -> DataFrame:
    """Return ``items, count`` for itemsets that occur in at least ``min_count`` baskets and have no frequent superset.

    ``baskets`` has one column ``items``: sorted arrays of distinct members of ``items``.
    """
    item_ids = F.lit(sorted(items)).cast("array<bigint>")
    indices = list(range(len(items)))
    encoded_items = F.transform(
        "items", lambda item: (F.array_position(item_ids, item) - 1).cast("int")
    )
    basket_counts = checkpoint(
        baskets.groupBy("items").count().withColumn("items", encoded_items)
    )
    n_baskets = basket_counts.count()

    schema = "head array<int>, tail array<int>, count bigint"
    branches = create_small_dataframe(baskets.sparkSession, [([], indices, 0)], schema)
    frequent_dfs = []
    while n_branches := branches.count():
        counted = checkpoint(
            _add_frequent_extensions(
                branches, n_branches, basket_counts, n_baskets, len(items), min_count
            )
        )
        is_whole_frequent = F.isnotnull("whole_count")
        is_leaf = F.size("extensions") == 0
        itemset = (
            F.when(is_whole_frequent, F.sort_array(F.concat("head", "tail")))
            .otherwise(F.col("head"))
            .alias("head")
        )
        frequent_dfs.append(
            counted.filter(is_whole_frequent | is_leaf).select(
                itemset, F.coalesce("whole_count", "count")
            )
        )
        branches = _expand_branches(counted.filter(~is_whole_frequent))

    # A frequent itemset is maximal if it has no frequent one-item extension, so no pairwise comparison is needed.
    itemsets = (
        reduce(DataFrame.union, frequent_dfs)
        .toDF("head", "count")
        .filter(F.size("head") > 0)
    )
    itemsets = itemsets.withColumn(
        "tail", F.array_except(F.lit(indices).cast("array<int>"), "head")
    )
    maximal = _add_frequent_extensions(
        itemsets, itemsets.count(), basket_counts, n_baskets, len(items), min_count
    ).filter(F.size("extensions") == 0)
    return maximal.select(
        F.transform("head", lambda index: item_ids[index]).alias("items"), "count"
    )


def _expand_branches(branches: DataFrame) -> DataFrame:
    """Create one child branch per extension. Rare items come first so that common ones stay in the tails."""
    exploded = branches.select(
        "head", "extensions", F.posexplode("extensions").alias("place", "added")
    )
    return exploded.select(
        F.sort_array(F.array_append("head", F.col("added.item"))).alias("head"),
        F.slice("extensions.item", F.col("place") + 2, F.size("extensions")).alias(
            "tail"
        ),
        "added.count",
    )


def _add_frequent_extensions(
    branches: DataFrame,
    n_branches: int,
    basket_counts: DataFrame,
    n_baskets: int,
    n_items: int,
    min_count: int,
) -> DataFrame:
    """Add each branch's frequent one-item ``extensions`` from its tail, and ``whole_count`` if head + tail is frequent."""

    def assign_blocks(
        df: DataFrame, key: str, block_counts: dict[str, int]
    ) -> DataFrame:
        (hash_col, n_hash_blocks), (replica_col, n_replicas) = block_counts.items()
        bucketed = df.withColumn(hash_col, F.pmod(F.hash(key), F.lit(n_hash_blocks)))
        return bucketed.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )

    def count_support(branch_block: pa.Table, basket_block: pa.Table) -> pa.Table:
        def to_indicator_matrix(column: pa.ChunkedArray) -> np.ndarray:
            itemsets = column.combine_chunks()
            matrix = np.zeros((len(column), n_items), np.float32)
            matrix[
                itemsets.value_parent_indices().to_numpy(),
                itemsets.flatten().to_numpy(),
            ] = 1
            return matrix

        heads, tails, baskets = map(
            to_indicator_matrix,
            [branch_block["head"], branch_block["tail"], basket_block["items"]],
        )
        weights = basket_block["count"].to_numpy().astype(float)
        extension_counts = (
            ((1 - baskets) @ heads.T == 0).T @ (baskets * weights[:, None]) * tails
        )
        counts = np.column_stack(
            [weights @ ((1 - baskets) @ (heads + tails).T == 0), extension_counts]
        ).astype(np.int64)
        branch_idx, col_idx = counts.nonzero()
        item = (col_idx + _WHOLE_TAIL).astype(np.int32)
        return pa.table(
            {
                "head": branch_block["head"].take(branch_idx),
                "item": item,
                "count": counts[branch_idx, col_idx],
            }
        )

    n_branch_blocks = math.ceil(n_branches / _BRANCHES_PER_BLOCK) or 1
    n_basket_blocks = math.ceil(n_baskets / _BASKETS_PER_BLOCK) or 1
    left = assign_blocks(
        branches,
        "head",
        {"branch_block": n_branch_blocks, "basket_block": n_basket_blocks},
    )
    right = assign_blocks(
        basket_counts,
        "items",
        {"basket_block": n_basket_blocks, "branch_block": n_branch_blocks},
    )
    block_keys = ["branch_block", "basket_block"]
    is_whole_tail = F.col("item") == _WHOLE_TAIL
    support = (
        left.groupBy(*block_keys)
        .cogroup(right.groupBy(*block_keys))
        .applyInArrow(count_support, "head array<int>, item int, count bigint")
        .groupBy("head", "item")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") >= min_count)
        .groupBy("head")
        .agg(
            F.max(F.when(is_whole_tail, F.col("count"))).alias("whole_count"),
            F.sort_array(
                F.collect_list(F.when(~is_whole_tail, F.struct("count", "item")))
            ).alias("extensions"),
        )
    )
    return branches.join(support, "head", "left").withColumn(
        "extensions", F.coalesce("extensions", F.array())
    )
