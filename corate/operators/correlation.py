"""User-user and item-item Pearson weights, with means computed over co-ratings only."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, when

from corate.functions.bitmaps import bitmap_agg, overlap_upper_bound, may_intersect
from corate.functions.pearson import pearson_weight
from corate.functions.structure import evaluate_once
from corate.operators.coratings import (
    build_entry_index,
    build_windowed_index,
    exclude_tail_entries,
    pair_up,
    probe_pairs,
    lookup_shared_ratings,
    canonicalize_matches,
    with_sizes,
    with_tails,
)
from corate.operators.matrix import RatingMatrix, Side, opposite_side
from corate.operators.moments import compute_pair_moments
from corate.operators.paged_rows import paged_join
from corate.operators.pages import pair_partition_keys
from corate.operators.pairs import PAIR, rename_pair_columns, add_column_suffix
from corate.operators.skew import (
    balanced_join,
    can_broadcast,
    find_hot_keys,
    is_hot,
    lookup_join,
    tiled_join,
)
from corate.storage import materialize

# Each additional tail entry widens the joined rows, with diminishing returns.
_LONGEST_TAIL = 4

# Relative cost of a probe: probes are shuffled, while most index join rows are filtered locally.
_INDEX_ROWS_PER_PROBE = 4


def get_coratings(pairs: DataFrame, matrix: RatingMatrix, side: Side) -> DataFrame:
    """Return the co-ratings for a two-column DataFrame of distinct pairs.

    For items, the output columns are (item_a, item_b, user_id, rating_a, rating_b).
    """
    probed = probe_pairs(
        with_sizes(pairs.toDF(*PAIR), matrix, side), matrix.entries(side)
    )
    columns = [*PAIR, f"via AS {opposite_side(side)}_id", "rating_a", "rating_b"]
    return rename_pair_columns(probed.where("shared").selectExpr(*columns), side)


def compute_pair_weights(
    pairs: DataFrame, matrix: RatingMatrix, side: Side
) -> DataFrame:
    """Compute n_common, mean_a, mean_b and weight for the given distinct pairs that overlap."""
    sized_pairs = with_sizes(pairs.toDF(*PAIR), matrix, side)
    return rename_pair_columns(
        compute_sized_pair_weights(sized_pairs, matrix, side), side
    )


def compute_sized_pair_weights(
    pairs: DataFrame, matrix: RatingMatrix, side: Side
) -> DataFrame:
    """Compute weights as in ``compute_pair_weights`` for (id_a, id_b, size_a, size_b) rows.

    ``pairs`` should be materialized or cheap to recompute.
    """
    n_probes = pairs.selectExpr("sum(double(least(size_a, size_b)))").first()[0] or 0
    coratings = lookup_shared_ratings(pairs, matrix, side, n_probes)
    return with_pearson_weight(
        compute_pair_moments(coratings, list(map(col, PAIR)), n_probes)
    )


def compute_pearson_pairs(
    matrix: RatingMatrix, side: Side, min_common: int = 2
) -> DataFrame:
    """Compute n_common, mean_a, mean_b and weight for pairs with >= ``min_common`` co-ratings."""
    if min_common < 2:
        raise ValueError("A correlation needs at least two co-ratings")
    index = CorrelationIndex(matrix, side, min_common)
    matches = pair_up(exclude_tail_entries(index.entries), index.entries)
    return rename_pair_columns(index.weigh(matches, unordered=True), side)


class CorrelationIndex:
    """Index over users or items for finding pairs with at least ``min_common`` co-ratings.

    When ``min_common`` is 1, pairs that share only their single tail entry are omitted. They have
    weight 0 and can be identified by matching ``tail_via_1``. Callers that pass longer ``tails``
    must likewise handle pairs that overlap only in their tails.
    """

    def __init__(
        self,
        matrix: RatingMatrix,
        side: Side,
        min_common: int,
        tails: DataFrame | None = None,
    ):
        self.matrix = matrix
        self.side = side
        self.min_common = min_common
        summary = (
            matrix.entries(side)
            .groupBy("id")
            .agg(expr("count(*) AS size"), *bitmap_agg("via"))
            .where(f"size >= {min_common}")
        )
        tail_length = min(max(min_common - 1, 1), _LONGEST_TAIL)
        if tails is not None:
            self.entries = build_entry_index(summary.join(tails, "id"), matrix, side)
        elif can_broadcast(matrix.cells) or matrix.hot(side):
            self.entries = build_entry_index(
                with_tails(summary, matrix, side, tail_length), matrix, side
            )
        else:
            self.entries = build_windowed_index(matrix, side, min_common, tail_length)
        self._tail_length = sum(
            name.startswith("tail_via") for name in self.entries.columns
        )
        # Per-via statistics: profile count, non-tail entry count and total profile size.
        self._holders = materialize(
            self.entries.groupBy("via").agg(
                expr("count(*) AS n_holders"),
                expr("count_if(NOT in_tail) AS n_outside_tails"),
                expr("sum(size) AS their_entries"),
            )
        )

    def weigh(self, matches: DataFrame, unordered: bool = False) -> DataFrame:
        """Aggregate ``pair_up`` matches into one weighted row per pair with enough co-ratings.

        Set ``unordered`` if ``canonicalize_matches`` still needs to be applied.
        """
        if self.min_common > 1:
            matches = matches.where(overlap_upper_bound() >= self.min_common)
        if self._tail_length > _LONGEST_TAIL:
            # This coalesce merges no partitions; it adds a codegen boundary. Matching long tails in
            # the join's generated method would make it too large for the JVM to compile.
            matches = matches.coalesce(2**31 - 1)
        matches = canonicalize_matches(matches) if unordered else matches
        join_size_expr = (
            "sum(double(n_outside_tails) * (2 * n_holders - n_outside_tails - 1))"
        )
        n_rows = self._holders.selectExpr(join_size_expr).first()[0] or 0
        moments = compute_pair_moments(
            matches, pair_partition_keys(), n_rows, self.min_common, self._tail_length
        )
        return with_pearson_weight(moments)

    def neighbor_rows(
        self, requests: DataFrame, keep_zeros: bool, keep_negative: bool = True
    ) -> DataFrame:
        """Return (user_id, item_id, neighbor_id, weight, rating) for each request's neighbors.

        On the user side, a neighbor is a correlated user who rated the requested item. On the item
        side, it is a correlated item rated by the requested user. ``requests`` must be
        materialized, with distinct keys and the counts from ``RatingMatrix.with_means``.
        """
        side = self.side
        other_side = opposite_side(self.side)
        queries = requests.select(
            f"{side}_id", f"{other_side}_id", f"{side}_count", f"{other_side}_count"
        )
        queries = queries.toDF("id", "via", "size", "degree")
        index_matches, direct_pairs = self.partners(queries)
        weights = self.weigh(index_matches.where(may_intersect("wanted", "bits")))
        weights = weights.union(
            compute_sized_pair_weights(direct_pairs, self.matrix, side)
        )
        weights = weights.where(f"n_common >= {self.min_common}").select(
            *PAIR, "weight"
        )
        weights = weights if keep_negative else weights.where("weight >= 0")
        weights = materialize(weights if keep_zeros else weights.where("weight != 0"))
        return self._common_neighbors(queries, weights).selectExpr(
            f"id AS {side}_id",
            f"via AS {other_side}_id",
            "neighbor_id",
            "weight",
            "rating",
        )

    def partners(self, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Find candidate neighbors for (id, via, size) requests, using the cheaper plan per id.

        Returns (``pair_up`` matches, sized pairs). Ids that overlap with few others are joined
        through the index. Ids whose requested vias occur in few profiles are paired directly with
        those profiles. Costs are estimated from degrees before either join runs.
        """
        matrix = self.matrix
        side = self.side
        other_side = opposite_side(self.side)
        probe_costs = (
            lookup_join(requests, self._holders, ["via"])
            .groupBy("id")
            .agg(
                expr("sum(least(double(size) * n_holders, their_entries)) AS n_probes"),
                *bitmap_agg("via", "wanted"),
            )
        )
        via_counts = self._holders.drop("their_entries")
        index_costs = (
            matrix.attach_in_pages(
                self.entries.select("id", "via", "in_tail"), via_counts, other_side
            )
            .groupBy("id")
            .agg(expr("sum(IF(in_tail, n_outside_tails, n_holders)) AS n_rows"))
        )
        strategies = materialize(
            probe_costs.join(index_costs, "id").selectExpr(
                "* EXCEPT (n_probes, n_rows)",
                f"n_rows <= {_INDEX_ROWS_PER_PROBE} * n_probes AS by_index",
            )
        )
        index_entries = matrix.attach(
            self.entries, strategies.where("by_index").drop("by_index"), side
        )
        direct_requests = lookup_join(
            requests, strategies.where("NOT by_index").select("id"), ["id"], "left_semi"
        )
        join_inputs = (
            add_column_suffix(df.select("via", "id", "size"), suffix, keep=["via"])
            for df, suffix in ((direct_requests, "a"), (self.entries, "b"))
        )
        direct_pairs = (
            self._join_holders(*join_inputs).where("id_a != id_b").drop("via")
        )
        return pair_up(materialize(index_entries), self.entries), materialize(
            direct_pairs.distinct()
        )

    def _join_holders(self, requests: DataFrame, entries: DataFrame) -> DataFrame:
        """Join on ``via`` with an explicit strategy.

        Spark greatly underestimates the size of a narrow projection of the index.
        """
        if can_broadcast(self.entries):
            return balanced_join(requests, entries, ["via"], ["id_a"])
        if can_broadcast(requests):
            return broadcast(requests).join(entries, "via")
        return tiled_join(requests, entries, ["via"], in_pages=True)

    def _common_neighbors(self, requests: DataFrame, weights: DataFrame) -> DataFrame:
        """Find profiles that have a weight with a request's ``id`` and contain its ``via``.

        Each request scans the shorter of the two adjacency lists and probes the other, so even for
        the hottest item the cost is bounded by the user's neighbor count.
        """
        neighbor_counts = weights.groupBy(expr("id_a AS id")).agg(
            expr("count(*) AS n_partners")
        )
        strategies = materialize(
            lookup_join(requests, neighbor_counts, ["id"])
            .selectExpr("id", "via", "n_partners <= degree AS by_weight")
            .selectExpr(
                "*", "IF(by_weight, id, via) AS start", "IF(by_weight, via, id) AS goal"
            )
            .drop("id", "via")
        )
        adjacency = weights.selectExpr(
            "true AS by_weight",
            "id_a AS start",
            "id_b AS neighbor_id",
            "weight AS walked",
        ).union(
            self.matrix.entries(self.side).selectExpr("false", "via", "id", "rating")
        )
        lookup = adjacency.selectExpr(
            "NOT by_weight AS by_weight",
            "start AS goal",
            "neighbor_id",
            "walked AS checked",
        )
        candidates = balanced_join(
            strategies, adjacency, ["start", "by_weight"], in_pages=True
        )
        join_keys = ["goal", "neighbor_id", "by_weight"]
        if can_broadcast(lookup):
            matches = candidates.join(lookup, join_keys)
        else:
            # Colocate each request's rows in one page, unless its ``goal`` is a hot key.
            hot_keys = find_hot_keys(
                lookup.select("goal").union(strategies.select("goal")), "goal"
            )
            partition_keys = [
                col("goal"),
                when(is_hot("goal", hot_keys), col("neighbor_id")),
            ]
            matches = paged_join(candidates, lookup, join_keys, part_by=partition_keys)
        return matches.selectExpr(
            "IF(by_weight, start, goal) AS id",
            "IF(by_weight, goal, start) AS via",
            "neighbor_id",
            "IF(by_weight, walked, checked) AS weight",
            "IF(by_weight, checked, walked) AS rating",
        )


def with_pearson_weight(moments: DataFrame) -> DataFrame:
    """Return each pair's co-rating count, means and Pearson ``weight`` from its moments."""
    weight = evaluate_once({"weight": pearson_weight()})
    return moments.select(*PAIR, "n_common", "mean_a", "mean_b", weight)
