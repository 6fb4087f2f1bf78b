"""Deduplicate identical profiles, so that each group is compared once rather than pairwise.

The episodes of a box set have the same raters, as do all items rated only by the same user.
Similarity is computed between distinct profiles and expanded to their members as the last step.
"""

from copy import copy
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr

from corate.functions.bitmaps import bitmap_agg
from corate.operators.matrix import RatingMatrix, Side
from corate.operators.ordering import top_k
from corate.operators.pairs import PAIR, add_column_suffix
from corate.operators.skew import balanced_join, lookup_join
from corate.storage import materialize

# A profile is identified by a 128-bit fingerprint that is independent of entry order.
_FINGERPRINT_COLUMNS = ["print_1", "print_2"]


class DistinctProfiles:
    """The distinct profiles on one side of a matrix, each keyed by its largest member id.

    ``summary`` has one row per profile: id, size, copies and a bitmap ``bits`` of its entries.
    ``members`` has (id, member) for every id of the matrix with at least ``min_size`` entries.
    """

    def __init__(self, matrix: RatingMatrix, side: Side = "item", min_size: int = 1):
        self.matrix = matrix
        self.side = side
        fingerprints = materialize(
            matrix.entries(side)
            .groupBy(expr("id AS member"))
            .agg(
                expr("count(*) AS size"),
                expr("bit_xor(xxhash64(1, via)) AS print_1"),
                expr("bit_xor(xxhash64(2, via)) AS print_2"),
                *bitmap_agg("via"),
            )
            .where(f"size >= {min_size}")
        )
        self.summary = (
            fingerprints.groupBy(*fingerprints.drop("member").columns)
            .agg(expr("max(member) AS id"), expr("count(*) AS copies"))
            .drop(*_FINGERPRINT_COLUMNS)
        )
        profile_ids = fingerprints.groupBy(*_FINGERPRINT_COLUMNS).agg(
            expr("max(member) AS id")
        )
        self._find_members = partial(
            lookup_join, fingerprints, profile_ids, _FINGERPRINT_COLUMNS
        )

    @cached_property
    def members(self) -> DataFrame:
        return self._find_members().select("id", "member")

    def ids_of(self, members: DataFrame) -> DataFrame:
        """Return the distinct profile ``id`` values for a single-column DataFrame of members."""
        matched = self.members.join(members.toDF("member"), "member", "left_semi")
        return materialize(matched.select("id").distinct())

    def only(self, rows: DataFrame) -> "DistinctProfiles":
        """Return a copy whose ``summary`` is filtered to the ``id`` values in ``rows``."""
        subset = copy(self)
        subset.summary = self.summary.join(rows.select("id"), "id", "left_semi")
        return subset

    def to_members(self, profile_rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join each ``member`` to ``profile_rows`` on its profile ``id``."""
        return lookup_join(self.members, profile_rows, ["id"], how)

    def expand_pairs(
        self, pairs: DataFrame, duplicate_exprs: dict[str, Column]
    ) -> DataFrame:
        """Expand profile pairs to member pairs with id_a < id_b, adding pairs of duplicates.

        ``duplicate_exprs`` maps each column to keep to an expression over ``summary`` that gives
        its value for two members of the same profile.
        """
        self_pairs = self.summary.where("copies > 1").select(
            expr("id AS id_a"), expr("id AS id_b"), *duplicate_exprs.values()
        )
        expanded = materialize(pairs.select(*PAIR, *duplicate_exprs).union(self_pairs))
        for suffix in "ab":
            expanded = balanced_join(
                expanded, add_column_suffix(self.members, suffix), [f"id_{suffix}"]
            )
        return expanded.where("id_a != id_b OR member_a < member_b").selectExpr(
            "least(member_a, member_b) AS id_a",
            "greatest(member_a, member_b) AS id_b",
            *duplicate_exprs,
        )

    def top_neighbors(self, scored_pairs: DataFrame, k: int) -> DataFrame:
        """Return each member's top ``k`` neighbors: (id, position, neighbor_id, n_common, jaccard).

        ``scored_pairs`` has directed profile pairs with ``n_common`` and ``jaccard``. Ties go to
        the larger id. Since a profile is keyed by its largest id, the top ``k`` members belong to
        the top ``k`` profiles, and only the largest member ids of each are candidates.
        """
        top_pairs = top_k(scored_pairs, ["id_a"], [desc("jaccard"), desc("id_b")], k)
        self_pairs = self.summary.where("copies > 1").selectExpr(
            "id", "id AS id_b", "size", "1D"
        )
        top_pairs = materialize(
            top_pairs.select(*PAIR, "n_common", "jaccard").union(self_pairs)
        )

        # Keep k + 1 candidates throughout, because a member matches itself within its own profile.
        top_members = top_k(self.members, ["id"], [desc("member")], k + 1)
        top_members = top_members.selectExpr("id AS id_b", "member AS neighbor_id")
        ranking_expr = (
            "sort_array(collect_list(struct(jaccard, neighbor_id, n_common)), false)"
        )
        neighbor_lists = (
            lookup_join(top_pairs, top_members, ["id_b"])
            .groupBy(expr("id_a AS id"))
            .agg(expr(f"slice({ranking_expr}, 1, {k + 1}) AS ranked"))
        )
        neighbors_expr = (
            f"slice(filter(ranked, other -> other.neighbor_id != member), 1, {k})"
        )
        return (
            self.to_members(neighbor_lists)
            .selectExpr("member AS id", f"posexplode({neighbors_expr})")
            .selectExpr(
                "id",
                "pos + 1 AS position",
                "col.neighbor_id",
                "col.n_common",
                "col.jaccard",
            )
        )
