"""Exact item co-occurrence counts that avoid generating every pair in large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import stack
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.picks import top_n_per_key
from tillhouse.session import checkpoint

# Maximum number of items that one task pairs at a time. Affects the query plan only, never the result.
MAX_SMALL_GROUP_SIZE = 128


def _with_group_size(members: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    group_sizes = (
        members.groupBy(*group_cols).agg(F.count("*").alias("size")).filter("size > 1")
    )
    return lookup_join(members, group_sizes, group_cols)


def _generate_small_group_pairs(
    members: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    item_lists = members.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    exploded_df = item_lists.select(
        *group_cols, "items", F.posexplode("items").alias("place", "first")
    )
    later_items = F.slice("items", F.col("place") + 2, F.size("items"))
    return exploded_df.select(
        *group_cols, "first", F.explode(later_items).alias("second")
    )


def _generate_bucketed_pairs(
    members: DataFrame, group_cols: Sequence[str], narrow: int
) -> DataFrame:
    """Hash each group's items into buckets of about `narrow` items, then self-join with one key per bucket pair."""
    num_buckets = F.ceil(F.col("size") / narrow)
    bucketed_df = _with_group_size(members, group_cols).select(
        *group_cols,
        "item",
        F.pmod(F.xxhash64("item"), num_buckets).alias("own"),
        F.explode(F.sequence(F.lit(0), num_buckets - 1)).alias("other"),
    )
    left_df = bucketed_df.toDF(*group_cols, "first", "row", "column")
    right_df = bucketed_df.toDF(*group_cols, "second", "column", "row")
    return (
        left_df.join(right_df, [*group_cols, "row", "column"])
        .filter("first < second")
        .select(*group_cols, "first", "second")
    )


def generate_item_pairs(
    members: DataFrame,
    min_groups: int,
    scope_cols: Sequence[str] = (),
    narrow: int = MAX_SMALL_GROUP_SIZE,
) -> DataFrame:
    """Generate (`scope_cols`, group, first, second) with first < second from distinct (`scope_cols`, group, item) rows.

    The output is complete for every pair that co-occurs in at least `min_groups` groups, so counting
    its rows finds exactly those pairs. Less frequent pairs may be missing.

    Small groups produce at most `narrow` rows per member. For large groups, prefix filtering defers
    each item's `min_groups` - 1 largest groups: a frequent pair must still co-occur in some other
    group, so the deferred groups are only probed for the resulting candidate pairs. A group much
    larger than the rest is deferred by all of its items and generates no candidates.
    """
    group_cols = [*scope_cols, "group"]
    item_cols = [*scope_cols, "item"]
    members_with_size = checkpoint(_with_group_size(members, group_cols))
    pairs = _generate_small_group_pairs(
        members_with_size.filter(F.col("size") <= narrow), group_cols
    )
    large_groups = members_with_size.filter(F.col("size") > narrow)
    if large_groups.isEmpty():
        return pairs

    largest_per_item = top_n_per_key(
        large_groups, item_cols, [F.desc("size"), "group"], min_groups - 1
    )
    deferred_members = largest_per_item.select(
        *group_cols, "item", F.lit(True).alias("aside")
    )
    large_groups = checkpoint(
        large_groups.drop("size")
        .join(deferred_members, [*group_cols, "item"], "left")
        .fillna({"aside": False})
    )
    pairs = checkpoint(
        stack(
            pairs,
            _generate_bucketed_pairs(
                large_groups.filter("NOT aside").drop("aside"), group_cols, narrow
            ),
        )
    )

    both_directions = F.explode(
        F.create_map("first", "second", "second", "first")
    ).alias("item", "partner")
    candidates = (
        pairs.select(*scope_cols, "first", "second")
        .distinct()
        .select(*scope_cols, both_directions)
    )
    partners = large_groups.select(
        *group_cols,
        F.col("item").alias("partner"),
        F.col("aside").alias("partner_aside"),
    )
    deferred_pairs = lookup_join(
        lookup_join(candidates, large_groups.filter("aside"), item_cols),
        partners,
        [*group_cols, "partner"],
    )
    # A group deferred by both items matches in both directions; keep one to avoid double counting.
    deferred_pairs = deferred_pairs.filter(
        ~F.col("partner_aside") | (F.col("item") < F.col("partner"))
    )
    sorted_pair_cols = (
        F.least("item", "partner").alias("first"),
        F.greatest("item", "partner").alias("second"),
    )
    return stack(pairs, deferred_pairs.select(*group_cols, *sorted_pair_cols))


def find_cooccurring_items(
    members: DataFrame, min_groups: int, narrow: int = MAX_SMALL_GROUP_SIZE
) -> DataFrame:
    """Return each (item, partner) pair that co-occurs in at least `min_groups` groups, with the count as `shared`."""
    occurrences = generate_item_pairs(members, min_groups, narrow=narrow)
    pair_counts = occurrences.groupBy("first", "second").agg(
        F.count("*").alias("shared")
    )
    both_directions = F.explode(
        F.create_map("first", "second", "second", "first")
    ).alias("item", "partner")
    return pair_counts.filter(F.col("shared") >= min_groups).select(
        both_directions, "shared"
    )


def find_top_cooccurring_items(
    members: DataFrame, min_groups: int, limit: int, narrow: int = MAX_SMALL_GROUP_SIZE
) -> DataFrame:
    """Return each item's `limit` most frequent partners as (item, partner, shared, row_no), breaking ties by partner."""
    return top_n_per_key(
        find_cooccurring_items(members, min_groups, narrow),
        ["item"],
        [F.desc("shared"), "partner"],
        limit,
    )


def find_frequent_itemsets(
    members: DataFrame,
    min_groups: int,
    max_size: int,
    narrow: int = MAX_SMALL_GROUP_SIZE,
) -> DataFrame:
    """Return itemsets of size 2 to `max_size` found in at least `min_groups` groups, as sorted `items` and `shared` count.

    Itemsets grow level by level. Two frequent itemsets that differ only in their last item and co-occur in a
    group form a candidate one item larger, so each level runs `generate_item_pairs` within a common prefix.
    """
    frequent_items = (
        members.groupBy("item").count().filter(F.col("count") >= min_groups)
    )
    members = lookup_join(members, frequent_items, "item", "left_semi")
    prefix_cols: list[str] = []
    levels = []
    for size in range(2, max_size + 1):
        itemset_cols = [*prefix_cols, "first", "second"]
        occurrences = generate_item_pairs(members, min_groups, prefix_cols, narrow)
        frequent_itemsets = checkpoint(
            occurrences.groupBy(*itemset_cols)
            .count()
            .filter(F.col("count") >= min_groups)
        )
        levels.append(
            frequent_itemsets.select(
                F.array(*itemset_cols).alias("items"), F.col("count").alias("shared")
            )
        )
        if size == max_size or frequent_itemsets.isEmpty():
            break
        prefix_cols = [*prefix_cols, f"stem_{size}"]
        frequent_occurrences = lookup_join(
            occurrences, frequent_itemsets, itemset_cols, "left_semi"
        )
        members = frequent_occurrences.select("group", *itemset_cols).toDF(
            "group", *prefix_cols, "item"
        )
    return stack(*levels)
