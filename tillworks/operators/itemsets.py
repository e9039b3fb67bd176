"""Exact, level-wise (Apriori) mining of frequent itemsets up to a maximum size.

MLlib's FP-growth has no size limit, so a few repeats of one large basket make it enumerate all of
that basket's subsets. Here a candidate is counted in a basket only if both of its parent itemsets
are frequent, which prunes most combinations before they are generated.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
)

from tillworks.operators.joins import lookup
from tillworks.session import materialize

_TILE_SIZE = 32


def build_weighted_baskets(baskets: DataFrame) -> DataFrame:
    """Materialize distinct non-empty ``items`` sets with a ``basket`` ID and ``copies`` count."""
    items = sort_array(array_distinct(array_compact("items")))
    basket_counts = baskets.groupBy(items.alias("items")).agg(
        count("*").alias("copies")
    )
    with_ids = basket_counts.withColumn("basket", monotonically_increasing_id())
    return materialize(with_ids.filter(F.size("items") > 0))


def find_frequent_itemsets(
    weighted_baskets: DataFrame, min_baskets: int, max_size: int
) -> Iterator[DataFrame]:
    """Yield the itemsets in at least ``min_baskets`` baskets, for sizes 1 through ``max_size``.

    Each DataFrame has the sorted ``itemset`` and its support count, ``baskets``.
    """
    occurrences = weighted_baskets.select(
        "basket", "copies", explode("items").alias("item_1")
    )
    for size in range(1, max_size + 1):
        item_cols = [f"item_{position}" for position in range(1, size + 1)]
        counts = occurrences.groupBy(*item_cols).agg(F.sum("copies").alias("baskets"))
        frequent = materialize(counts.filter(col("baskets") >= min_baskets))
        yield frequent.select(array(*item_cols).alias("itemset"), "baskets")
        if size < max_size:
            frequent_occurrences = lookup(
                occurrences, frequent.select(*item_cols), item_cols, "left_semi"
            )
            occurrences = _extend_itemsets(frequent_occurrences, item_cols)


def _extend_itemsets(occurrences: DataFrame, item_cols: list[str]) -> DataFrame:
    """Generate candidates from a basket's frequent itemsets that differ only in their last item.

    The work is tiled and rebalanced across tasks, so a large basket does not cause a straggler.
    Candidates are never materialized: they are pipelined from each tile into a count or a filter.
    """
    *prefix_cols, last_col = item_cols
    new_col = f"item_{len(item_cols) + 1}"
    group_cols = ["basket", "copies", *prefix_cols]

    def explode_tile_offsets(start: Column) -> Column:
        return explode(sequence(start, F.size("ends"), lit(_TILE_SIZE)))

    tiles = (
        occurrences.groupBy(*group_cols)
        .agg(sort_array(collect_list(last_col)).alias("ends"))
        .filter(F.size("ends") > 1)
        .withColumn(last_col, explode_tile_offsets(lit(1)))
        .withColumn(new_col, explode_tile_offsets(col(last_col)))
        .withColumns(
            {name: F.slice("ends", name, _TILE_SIZE) for name in (last_col, new_col)}
        )
    )
    return (
        materialize(tiles.drop("ends").hint("rebalance"))
        .withColumn(last_col, explode(last_col))
        .withColumn(new_col, explode(new_col))
        .filter(col(last_col) < col(new_col))
    )
