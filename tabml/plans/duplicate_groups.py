"""Group duplicate adverts and find labels that conflict with those groups."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, greatest, least

from tabml.operators.components import connected_components
from tabml.operators.joins import join_pair_sides
from tabml.plans.pairs import PAIR_IDS


def find_duplicate_groups(pairs: DataFrame) -> DataFrame:
    """Return `item_id, group_id, group_size` for adverts linked as duplicates. `group_id` is the group's minimum id."""
    edges = pairs.filter(col("is_duplicate") == 1).select(*PAIR_IDS)
    return connected_components(edges).toDF("item_id", "group_id", "group_size")


def find_group_conflicts(pairs: DataFrame) -> DataFrame:
    """Return unordered pairs that share a group but have a non-duplicate label, with the counts of both labels."""
    groups = find_duplicate_groups(pairs).select("item_id", "group_id")
    same_group_pairs = join_pair_sides(pairs, groups, "item_id").filter(
        "group_id_1 = group_id_2"
    )
    pair_key = least(*PAIR_IDS).alias("low_id"), greatest(*PAIR_IDS).alias("high_id")
    counts = same_group_pairs.groupBy(
        *pair_key, col("group_id_1").alias("group_id")
    ).agg(
        count_if(col("is_duplicate") == 0).alias("denied_count"),
        count_if(col("is_duplicate") == 1).alias("confirmed_count"),
    )
    return counts.filter("denied_count > 0")
