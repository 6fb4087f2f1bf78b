"""Estimate Jaccard similarity from bottom-k sketches (Beyer et al., 2007).

A sketch keeps the smallest hashes of an item's raters. It needs one hash per rating, whereas
MinHash needs one per signature value, and it is exact when all raters fit in the sketch.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from corate.operators.coratings import join_both_sides
from corate.operators.ordering import top_k
from corate.operators.pairs import ITEM_PAIR, PAIR, rename_pair_columns

SKETCH_SIZE = 180


def build_item_sketches(cells: DataFrame, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """Return (id, hashes, horizon) per item. A full sketch omits hashes above its ``horizon``."""
    user_hashes = cells.selectExpr("item_id AS id", "xxhash64(user_id) AS hashed")
    return (
        top_k(user_hashes, ["id"], ["hashed"], sketch_size)
        .groupBy("id")
        .agg(
            expr("collect_list(hashed) AS hashes"),
            expr(f"IF(count(*) = {sketch_size}, max(hashed), NULL) AS horizon"),
        )
    )


def estimate_jaccard(item_pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Return (item_a, item_b, estimate) for the pairs where both items have a sketch.

    Both sketches are complete up to the lower ``horizon``, giving a uniform sample of the union.
    """
    sample_predicate = "h -> h <= least(h, horizon_a, horizon_b)"
    n_union = f"size(filter(array_union(hashes_a, hashes_b), {sample_predicate}))"
    n_common = "size(array_intersect(hashes_a, hashes_b))"
    pairs = join_both_sides(item_pairs.select(*ITEM_PAIR).toDF(*PAIR), sketches)
    return rename_pair_columns(
        pairs.selectExpr(*PAIR, f"{n_common} / {n_union} AS estimate"), "item"
    )
