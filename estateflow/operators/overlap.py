"""Exact counts of shared items for each pair of holders."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from estateflow.operators.joins import skew_safe_join
from estateflow.session import task_count

HOLDERS_PER_CHUNK = 256


def count_shared_items(
    item_holders: DataFrame, holders_per_chunk: int = HOLDERS_PER_CHUNK
) -> DataFrame:
    """Count shared items for each overlapping pair of holders, given distinct ``(item, holder)`` rows.

    Items with a single holder are filtered out first. The remaining holders are collected into bounded chunks,
    and items with the same holders are aggregated. Pairs are therefore exploded once per distinct holder set
    rather than once per item, every pair appears in the result, and large holder sets are spread across tasks.
    """
    holder_counts = item_holders.groupBy("item").count().filter("count > 1")
    chunks = (
        skew_safe_join(item_holders, holder_counts, ["item"])
        .groupBy(
            "item",
            expr(f"pmod(xxhash64(holder), ceil(count / {holders_per_chunk})) AS chunk"),
        )
        .agg(expr("sort_array(collect_list(holder)) AS holders"))
    )
    return (
        chunks.selectExpr("item", "holders AS holders_a")
        .join(chunks.selectExpr("item", "holders AS holders_b"), "item")
        .groupBy("holders_a", "holders_b")
        .count()
        .repartition(task_count(item_holders.sparkSession))
        .selectExpr("explode(holders_a) AS holder_a", "holders_b", "count")
        .selectExpr("holder_a", "explode(holders_b) AS holder_b", "count")
        .filter("holder_a < holder_b")
        .groupBy("holder_a", "holder_b")
        .agg(expr("sum(count) AS shared"))
    )
