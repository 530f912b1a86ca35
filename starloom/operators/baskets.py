"""Market basket analysis with exact co-occurrence counts for frequent item pairs.

Four optimisations limit the number of pairs, overall and per task, without changing the result:

- Items in fewer than `min_count` baskets cannot be in a frequent pair, so they are pruned first.
- Up to `min_count - 1` giant baskets skip pair generation. A frequent pair must also occur in some
  other basket, so it is found there, and giant baskets with both items are added to its count.
- Other large baskets are split into blocks, and each pair of blocks (a tile) is processed alone.
- Tiles are repartitioned according to the number of pairs they generate, not their size in bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    monotonically_increasing_id,
)

from starloom.operators.partitioning import prepare_for_skew_join
from starloom.session import checkpoint_dataframe, run_concurrently

# Bounds task memory, since a task keeps a count for each distinct pair it generates.
PAIRS_PER_TASK = 1_000_000


def frequent_pairs(
    basket_items: DataFrame, min_count: int, block_size: int = 256
) -> DataFrame:
    """Return item pairs that occur `together` in at least `min_count` baskets, with their `lift`.

    `basket_items` has two non-null columns, basket and item; duplicate rows count once. In the
    result, `a` and `b` are structs of an `item` and its number of `baskets`, ordered by item.
    """
    basket_items = checkpoint_dataframe(basket_items.toDF("basket", "item").distinct())
    sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    large_baskets, basket_count = run_concurrently(
        sizes.sparkSession,
        lambda: checkpoint_dataframe(sizes.filter(f"size > {block_size}")),
        sizes.count,
    )
    giant_baskets = [
        row.basket for row in large_baskets.orderBy(desc("size")).take(min_count - 1)
    ]
    in_giant_basket = col("basket").isin(giant_baskets)

    # Count pairs by numeric item ID rather than by name, which halves their size. An ID modulo
    # `stride` gives the number of giant baskets that contain the item.
    stride = len(giant_baskets) + 1
    frequent_items = checkpoint_dataframe(
        basket_items.groupBy("item")
        .agg(
            count("*").alias("baskets"),
            array(*(count_if(col("basket") == basket) for basket in giant_baskets))
            .cast("array<bigint>")
            .alias("in_giants"),
            count_if(in_giant_basket).alias("giant_count"),
        )
        .filter(col("baskets") >= min_count)
        .withColumn(
            "number", monotonically_increasing_id() * stride + col("giant_count")
        )
    )
    indexed_items = basket_items.filter(~in_giant_basket).join(
        frequent_items.select("item", "number"), "item"
    )
    block_counts = large_baskets.select(
        "basket", ceil(col("size") / block_size).alias("blocks")
    )
    items_with_blocks = indexed_items.join(
        prepare_for_skew_join(block_counts), "basket", "left"
    ).fillna({"blocks": 1})
    pair_counts = _count_pairs(items_with_blocks, _estimate_task_count(indexed_items))

    # Most pairs are rare. Prune them before joining unless giant baskets could make them frequent.
    count_upper_bound = expr(f"count + least(low % {stride}, high % {stride})")
    item_lookup = frequent_items.selectExpr(
        "number", "struct(item, baskets, in_giants)"
    )
    giant_overlap_sql = (
        "size(filter(one.in_giants, (has, at) -> has + other.in_giants[at] = 2))"
    )
    return (
        pair_counts.filter(count_upper_bound >= min_count)
        .join(item_lookup.toDF("low", "one"), "low")
        .join(item_lookup.toDF("high", "other"), "high")
        .withColumn("together", expr(f"count + {giant_overlap_sql}"))
        .filter(col("together") >= min_count)
        .selectExpr(
            "least(one, other) AS a",
            "greatest(one, other) AS b",
            "together",
            f"together * {basket_count}D / (CAST(one.baskets AS double) * other.baskets) AS lift",
        )
    )


def _estimate_task_count(basket_items: DataFrame) -> int:
    """Return a task count giving about `PAIRS_PER_TASK` pairs each, with at least one per core."""
    sizes = basket_items.groupBy("basket").count()
    (num_pairs,) = sizes.selectExpr(
        "zeroifnull(sum(count * (count - 1) DIV 2))"
    ).first()
    return max(
        num_pairs // PAIRS_PER_TASK + 1,
        basket_items.sparkSession.sparkContext.defaultParallelism,
    )


def _count_pairs(basket_items: DataFrame, num_partitions: int) -> DataFrame:
    """Count baskets per item ID pair (`low`, `high`), tiling each basket by its `blocks` count."""
    tiles = (
        basket_items.selectExpr(
            "basket",
            "number",
            "pmod(xxhash64(number), blocks) AS own",
            "explode(sequence(0, blocks - 1)) AS other",
        )
        .withColumns({"row": least("own", "other"), "col": greatest("own", "other")})
        .repartition(num_partitions, "basket", "row", "col")
        .groupBy("basket", "row", "col")
        .agg(
            expr("collect_list(IF(own <= other, number, NULL)) AS row_items"),
            expr("collect_list(IF(own >= other, number, NULL)) AS col_items"),
        )
    )
    return (
        tiles.withColumn("one", explode("row_items"))
        .withColumn("other", explode("col_items"))
        .filter("row < col OR one < other")
        .groupBy(
            least("one", "other").alias("low"), greatest("one", "other").alias("high")
        )
        .count()
    )
