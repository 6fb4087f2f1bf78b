"""Exact Jaccard similarity for given pairs, and all-pairs similarity search with a threshold."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from corate.functions.bitmaps import overlap_upper_bound
from corate.functions.numeric import TOLERANCE, jaccard
from corate.operators.coratings import probe_pairs, with_sizes
from corate.operators.matrix import RatingMatrix, Side, opposite_side
from corate.operators.pairs import (
    ITEM_PAIR,
    PAIR,
    rename_pair_columns,
    add_column_suffix,
)
from corate.operators.profiles import DistinctProfiles
from corate.operators.skew import balanced_join, lookup_join
from corate.storage import materialize

SIMILARITY_THRESHOLD = 0.5


def verify(pairs: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``n_common`` and ``jaccard`` to materialized, distinct pairs of non-empty profiles."""
    return (
        probe_pairs(pairs, entries.select("id", "via"))
        .groupBy(*pairs.columns)
        .agg(expr("count_if(shared) AS n_common"))
        .withColumn("jaccard", jaccard())
    )


def compute_jaccard_scores(item_pairs: DataFrame, matrix: RatingMatrix) -> DataFrame:
    """Return (item_a, item_b, size_a, size_b, n_common, jaccard) for distinct item pairs.

    The items do not have to appear in the matrix.
    """
    pairs = with_sizes(item_pairs.select(*ITEM_PAIR).toDF(*PAIR), matrix, "item")
    unrated = pairs.where("size_a = 0 OR size_b = 0").selectExpr("*", "0L AS n_common")
    scored = verify(pairs, matrix.entries("item")).union(
        unrated.withColumn("jaccard", jaccard())
    )
    return rename_pair_columns(
        scored.select(*PAIR, "size_a", "size_b", "n_common", "jaccard"), "item"
    )


def find_similar_pairs(
    matrix: RatingMatrix,
    side: Side = "item",
    threshold: float = SIMILARITY_THRESHOLD,
    min_common: int = 1,
    touched: DataFrame | None = None,
) -> DataFrame:
    """Find all item or user pairs with a Jaccard similarity of at least ``threshold``.

    If a column of ``touched`` ids is given, pairs containing none of them may be omitted.
    """
    profiles = DistinctProfiles(matrix, side, min_size=min_common)
    return expand_to_member_pairs(
        profiles, find_similar_profiles(profiles, threshold, min_common, touched)
    )


def get_candidate_submatrix(
    read_cells: Callable[[DataFrame], DataFrame], touched: DataFrame, threshold: float
) -> RatingMatrix:
    """Return a submatrix containing all items that may be similar to the ``touched`` items.

    Candidates must share a user with a touched item and fall within the size bounds implied by
    ``threshold``. ``read_cells`` reads the matrix, like ``RatingMatrix.cells_of``.
    """

    def get_item_sizes(items: DataFrame) -> DataFrame:
        return read_cells(items.select("item_id")).groupBy("item_id").count()

    ratio = threshold * (1 - TOLERANCE)
    bound_exprs = f"count * {ratio}D AS low", f"count / {ratio}D AS high"
    bounds = materialize(get_item_sizes(touched).selectExpr("item_id", *bound_exprs))
    bound_aggs = [expr("min(low) AS low"), expr("max(high) AS high")]
    for source_key, target_key in (("item_id", "user_id"), ("user_id", "item_id")):
        propagated = lookup_join(
            read_cells(bounds.select(source_key)), bounds, [source_key]
        )
        bounds = materialize(propagated.groupBy(target_key).agg(*bound_aggs))
    candidates = (
        get_item_sizes(bounds)
        .join(bounds, "item_id")
        .where("count BETWEEN low AND high")
    )
    return RatingMatrix(read_cells(materialize(candidates.select("item_id"))))


def expand_to_member_pairs(profiles: DistinctProfiles, scored: DataFrame) -> DataFrame:
    """Expand scored profile pairs to (item_a, item_b, n_common, jaccard) or the user equivalent."""
    pairs = profiles.expand_pairs(
        scored, {"n_common": col("size"), "jaccard": lit(1.0)}
    )
    return rename_pair_columns(pairs, profiles.side)


def find_similar_profiles(
    profiles: DistinctProfiles,
    threshold: float = SIMILARITY_THRESHOLD,
    min_common: int = 1,
    touched: DataFrame | None = None,
) -> DataFrame:
    """Find similar pairs of distinct profiles using prefix filtering (Xiao et al., 2008).

    If two profiles share ``n`` entries, at least one is among the ``size - n + 1`` rarest of each.
    Joining only those prefixes keeps popular entries out of the join. A bitmap filter prunes most
    candidates, and the rest are verified. If ``touched`` is given, only pairs where at least one
    profile has a touched member are joined.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    overlap_ratio = threshold / (1 + threshold)
    prefixes = _build_prefixes(
        profiles, min_common, as_smaller=2 * overlap_ratio, as_larger=threshold
    )
    min_overlap = f"greatest({min_common}, {overlap_ratio}D * (size_a + size_b) * {1 - TOLERANCE}D)"
    smaller = prefixes.where("in_short_prefix")
    larger = prefixes
    join_keys = ["via"]
    if touched is not None:
        touched_flags = profiles.ids_of(touched).selectExpr("id", "true AS touched")
        larger = profiles.matrix.attach(
            prefixes, touched_flags, profiles.side, "left"
        ).fillna(False)
        flags_to_match = expr("explode(IF(touched, array(true, false), array(true)))")
        smaller = larger.where("in_short_prefix").withColumn("touched", flags_to_match)
        join_keys.append("touched")
    candidates = (
        balanced_join(
            add_column_suffix(smaller, "a", keep=join_keys),
            add_column_suffix(larger, "b", keep=join_keys),
            join_keys,
        )
        .where("size_a < size_b OR size_a = size_b AND id_a < id_b")
        .where(overlap_upper_bound() >= expr(min_overlap))
        .select(*PAIR, "size_a", "size_b", "copies_a", "copies_b")
        .distinct()
    )
    verified = verify(materialize(candidates), profiles.matrix.entries(profiles.side))
    return verified.where(f"jaccard >= {threshold}D AND n_common >= {min_common}")


def _build_prefixes(
    profiles: DistinctProfiles, min_common: int, as_smaller: float, as_larger: float
) -> DataFrame:
    """Return each profile's prefix (its rarest entries), joined with the profile summary.

    ``as_larger`` and ``as_smaller`` are the minimum fractions of its entries that a profile must
    share as the larger or smaller of a pair; the latter defines the short prefix. Cutoffs come from
    each profile's degree histogram, which avoids sorting a whole profile in one task.
    """
    matrix, side = profiles.matrix, profiles.side
    entries = matrix.entries(side).select("id", "via")
    entries = materialize(
        matrix.attach(entries, matrix.degrees(side), opposite_side(side))
    )
    degree_desc_window = Window.partitionBy("id").orderBy(desc("degree"))

    def build_cutoff_expr(fraction: float) -> str:
        min_overlap = f"greatest({min_common}, {fraction * (1 - TOLERANCE)}D * total)"
        return f"max(IF(remaining >= {min_overlap}, degree, NULL))"

    cutoffs = (
        entries.groupBy("id", "degree")
        .count()
        .withColumns(
            {
                "remaining": F.sum("count").over(degree_desc_window),
                "total": F.sum("count").over(Window.partitionBy("id")),
            }
        )
        .groupBy("id")
        .agg(
            expr(f"{build_cutoff_expr(as_smaller)} AS short_end"),
            expr(f"{build_cutoff_expr(as_larger)} AS long_end"),
        )
    )
    return materialize(
        matrix.attach(
            entries.where("degree > 1"), profiles.summary.join(cutoffs, "id"), side
        )
        .where("degree <= long_end")
        .selectExpr(
            "* EXCEPT (degree, short_end, long_end)",
            "degree <= short_end AS in_short_prefix",
        )
    )
