"""Exact top-k Pearson neighbour search for users or items, without scoring all pairs.

If all users have rated the same three items, every pair of users has a Pearson weight. Four
optimisations keep the top-k search linear even in that case.

1. Identical profiles are deduplicated. Only the largest ids in a group can be selected as
   neighbours, so the rest are excluded from the search and reuse a representative's results.
2. A profile's popular entries form its *tail* (see ``coratings``). Pairs that share an entry
   outside their tails are *linked*. Only linked pairs are joined and scored individually.
3. The weight of any other pair depends only on the two tails. Profiles form a *class* if their
   tails match up to a shift and positive scaling of the ratings, which preserve correlation.
   Scoring the classes once gives each class a ranking of all profiles. Each member scans that
   ranking, skipping its linked pairs, until no remaining candidate can beat its k-th neighbour.
4. Fine-grained ratings or many popular entries produce nearly as many classes as profiles. These
   classes use a tree search to find their nearest neighbours (see ``cohorts``).
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, zeroifnull

from corate.functions.numeric import COARSE_DECIMALS
from corate.functions.pearson import initial_moments, update_moments
from corate.functions.structure import evaluate_once, collect_list_ordered
from corate.operators.cohorts import Cohorts
from corate.operators.coratings import (
    exclude_tail_entries,
    pair_up,
    build_tail_corating_columns,
)
from corate.operators.correlation import CorrelationIndex, with_pearson_weight
from corate.operators.matrix import RatingMatrix, Side, opposite_side
from corate.operators.ordering import top_k
from corate.operators.pairs import PAIR, symmetrize_pairs, add_column_suffix
from corate.operators.skew import balanced_join, lookup_join
from corate.settings import COHORT_CLASSES, MAX_TAIL_LENGTH, TILE_ROWS, Setting
from corate.storage import materialize

# Each tail position widens every joined row, so this length is only exceeded for dominant entries.
_USUAL_TAIL = 8

# An entry is dominant if joining on it alone would produce this many pairs per matrix cell.
_DOMINANT_PAIRS_PER_CELL = 16

_WIDENING = 6
_WEIGHED = [*PAIR, "n_common", "weight"]
_FINGERPRINT = ["print_1", "print_2"]

# Up to this depth, Spark applies the window group limit before the shuffle.
_DEEPEST_CUT = Setting("spark.sql.optimizer.windowGroupLimitThreshold", 1_000)


def find_top_correlated(
    matrix: RatingMatrix, side: Side, k: int = 10, min_common: int = 3
) -> DataFrame:
    """Return the ``k`` neighbours with the highest positive Pearson weight for each user or item.

    A pair needs at least ``min_common`` co-ratings, and ties are broken by descending id. The
    output columns are (user_id or item_id, position, neighbor_id, n_common, weight).
    """
    if min_common < 2 or k < 1:
        raise ValueError("A search needs at least two co-ratings and one neighbour")
    fingerprints = _compute_fingerprints(matrix, side, min_common)
    retained_profiles = top_k(fingerprints, _FINGERPRINT, [desc("id")], k + 1)
    retained_ids = retained_profiles.selectExpr(f"id AS {side}_id")
    matrix = RatingMatrix(matrix.attach(matrix.cells, retained_ids, side, "left_semi"))
    top_pairs = _search_top_k(matrix, side, k, min_common)

    representatives = retained_profiles.where(f"position = {k + 1}").selectExpr(
        *_FINGERPRINT, "id AS id_a"
    )
    if not representatives.isEmpty():
        duplicates = materialize(
            lookup_join(fingerprints, representatives, _FINGERPRINT).where("id < id_a")
        )
        copied_pairs = lookup_join(duplicates, top_pairs, ["id_a"]).withColumn(
            "id_a", col("id")
        )
        top_pairs = top_pairs.union(copied_pairs.select(*top_pairs.columns))
    return top_pairs.selectExpr(
        f"id_a AS {side}_id", "position", "id_b AS neighbor_id", "n_common", "weight"
    )


def _compute_fingerprints(
    matrix: RatingMatrix, side: Side, min_common: int
) -> DataFrame:
    """Compute a 128-bit hash of each non-constant profile with at least ``min_common`` ratings."""
    return materialize(
        matrix.entries(side)
        .groupBy("id")
        .agg(
            expr(
                f"count(*) >= {min_common} AND min(rating) < max(rating) AS can_correlate"
            ),
            expr("bit_xor(xxhash64(1, via, rating)) AS print_1"),
            expr("bit_xor(xxhash64(2, via, rating)) AS print_2"),
        )
        .where("can_correlate")
    )


def _search_top_k(
    matrix: RatingMatrix, side: Side, k: int, min_common: int
) -> DataFrame:
    """Return a materialized table of the top ``k`` directed pairs for each profile."""
    popular_entries = _get_most_popular_entries(matrix, side)
    popularity_threshold, length = _choose_popularity_threshold(
        popular_entries, min_common
    )
    tails = _build_tails(popular_entries, f"{popularity_threshold}L", min_common)
    index = CorrelationIndex(matrix, side, min_common, _tails_to_columns(tails, length))
    linked_pairs = index.weigh(
        pair_up(exclude_tail_entries(index.entries), index.entries), unordered=True
    )
    if length < min_common:
        return _select_top_k_pairs(
            symmetrize_pairs(linked_pairs.select(*_WEIGHED).where("weight > 0")), k
        )

    linked_pairs = materialize(linked_pairs.select(*_WEIGHED))
    top_pairs = _select_top_k_pairs(
        symmetrize_pairs(linked_pairs.where("weight > 0")), k
    )
    linked_keys = linked_pairs.select(*PAIR).toDF("low", "high")
    classes = _TailClasses(tails, length, min_common)
    unresolved = classes.members.selectExpr(
        "class", "id AS id_a", f"{_rank_key_expr('2D', '0L')} AS read_to"
    )
    for depth in _iter_search_depths(k, _DEEPEST_CUT.of(popular_entries)):
        rankings = classes.rankings(unresolved.select("class").distinct(), depth)
        unlinked_pairs = (
            balanced_join(unresolved, rankings, ["class"], cluster_by=["id_a"])
            .where(f"id_a != id_b AND {_rank_key_expr()} < read_to")
            .selectExpr(
                *_WEIGHED, "least(id_a, id_b) AS low", "greatest(id_a, id_b) AS high"
            )
            .join(linked_keys, ["low", "high"], "left_anti")
        )
        top_pairs = _select_top_k_pairs(
            top_pairs.select(*_WEIGHED).union(unlinked_pairs.select(*_WEIGHED)), k
        )
        if (
            depth is None
            or (
                unresolved := _get_unresolved_profiles(
                    unresolved, rankings, depth, top_pairs, k
                )
            ).isEmpty()
        ):
            break
    return top_pairs


class _TailClasses:
    """Equivalence classes of tails eligible for correlation, each keyed by its largest id."""

    def __init__(self, tails: DataFrame, length: int, min_common: int):
        self._length = length
        self._min_common = min_common
        has_variance = "array_min(ratings) < array_max(ratings)"
        tails = materialize(
            tails.where(f"size(vias) >= {min_common} AND {has_variance}")
        )
        classes = materialize(
            tails.groupBy("vias", "shape").agg(
                expr("max(id) AS class"), expr("max_by(ratings, id) AS ratings")
            )
        )
        members = lookup_join(tails.drop("ratings"), classes, ["vias", "shape"])
        self.members = materialize(members.select("class", "id"))
        self._cohorts = Cohorts(classes.drop("shape"), length, min_common)
        # The rarest shared entry is preceded by at least min_common - 1 entries in both tails.
        positions_expr = f"explode(sequence({min_common}, size(vias))) AS place"
        entries = classes.selectExpr("class AS id", "vias", "ratings", positions_expr)
        self._entries = _tails_to_columns(
            entries, length, "place", "vias[place - 1] AS via"
        )

    def rankings(self, query_classes: DataFrame, depth: int | None) -> DataFrame:
        """Return the top ``depth`` profiles per class as (class, id_b, n_common, weight, position).

        If ``depth`` is None, return all profiles with a positive weight and omit ``position``.
        """

        def limit_per_group(
            df: DataFrame, group_col: str, *order_cols: str
        ) -> DataFrame:
            return (
                top_k(df, [group_col], list(map(desc, order_cols)), depth)
                if depth
                else df
            )

        if depth and self._cohorts.exist:
            non_cohort_classes = query_classes.join(
                self._cohorts.members, "class", "left_anti"
            )
            pairs = self._weigh(non_cohort_classes).union(
                self._cohorts.best_partners(query_classes, depth)
            )
        else:
            pairs = self._weigh(query_classes)
        pairs = pairs.toDF("class", "partner", "n_common", "weight")
        neighbor_classes = materialize(
            limit_per_group(pairs, "class", "weight", "partner").drop("position")
        )
        members = limit_per_group(
            self.members.toDF("partner", "id_b"), "partner", "id_b"
        ).drop("position")
        candidates = balanced_join(
            neighbor_classes, members, ["partner"], cluster_by=["class"]
        ).drop("partner")
        return materialize(limit_per_group(candidates, "class", "weight", "id_b"))

    def _weigh(self, query_classes: DataFrame) -> DataFrame:
        """Return the class pairs with a positive Pearson weight for ``query_classes``.

        Each joined row holds both tails, so a pair is scored once, at its rarest shared entry.
        """
        query_entries = self._entries.join(query_classes.toDF("id"), "id", "left_semi")
        join_sides = add_column_suffix(
            query_entries, "a", keep=["via"]
        ), add_column_suffix(self._entries, "b", keep=["via"])
        positions = range(1, self._length + 1)
        coratings = build_tail_corating_columns(self._length)
        pairs = (
            balanced_join(*join_sides, ["via"], cluster_by=["id_a"])
            .withColumns(coratings)
            .where(" AND ".join(f"(place_a >= {p} OR y{p} IS NULL)" for p in positions))
            .select(*PAIR, evaluate_once(coratings))
        )
        moments = update_moments(pairs.withColumns(initial_moments()), self._length)
        scored_pairs = with_pearson_weight(
            moments.where(f"n_common >= {self._min_common}")
        )
        return scored_pairs.where("weight > 0").select(*_WEIGHED)


def _choose_tail_length(degrees: DataFrame) -> int:
    """Choose a maximum tail length that fits all dominant entries, up to the configured limit."""
    n_cells = degrees.agg(zeroifnull(F.sum("degree"))).first()[0]
    dominant = degrees.where(F.pow("degree", 2) > _DOMINANT_PAIRS_PER_CELL * n_cells)
    return max(min(dominant.count(), MAX_TAIL_LENGTH.of(degrees)), _USUAL_TAIL)


def _get_most_popular_entries(matrix: RatingMatrix, side: Side) -> DataFrame:
    """Return (id, head), where ``head`` lists tail candidates (degree, via, rating) by popularity."""
    max_length = _choose_tail_length(matrix.degrees(side))
    entries = matrix.attach(
        matrix.entries(side), matrix.degrees(side), opposite_side(side)
    )
    ranked = top_k(entries, ["id"], [desc("degree"), desc("via")], max_length)
    ranked = ranked.selectExpr("id", "position", "struct(degree, via, rating) AS entry")
    return materialize(
        ranked.groupBy("id").agg(collect_list_ordered("entry").alias("head"))
    )


def _build_tails(
    popular_entries: DataFrame, threshold_expr: str, min_common: int
) -> DataFrame:
    """Replace ``head`` with the tail's ``vias``, ``ratings`` and min-max scaled ``shape``.

    Near-constant ratings are left unscaled, since scaling would amplify rounding error.
    """
    tail_expr = f"filter(head, (entry, n) -> n < {min_common - 1} OR entry.degree >= {threshold_expr})"
    min_rating = "array_min(ratings)"
    rating_range = "(array_max(ratings) - array_min(ratings))"
    scaled_expr = f"IF({rating_range} > 1e-{COARSE_DECIMALS} * abs({min_rating}), (x - {min_rating}) / {rating_range}, x)"
    return (
        popular_entries.withColumn("head", expr(tail_expr))
        .selectExpr("* EXCEPT (head)", "head.via AS vias", "head.rating AS ratings")
        .withColumn("shape", expr(f"transform(ratings, x -> {scaled_expr})"))
    )


def _choose_popularity_threshold(
    popular_entries: DataFrame, min_common: int
) -> tuple[int, int]:
    """Return the minimum degree of a popular entry and the resulting maximum tail length.

    A lower threshold excludes more entries from the join but fragments the classes. Thresholds are
    tried in factors of four, and the one where classes and cohorts save the most pairs is chosen.
    """
    min_threshold = TILE_ROWS.of(popular_entries)
    degree = f"get(head, {min_common - 1}).degree"
    thresholds = (
        popular_entries.where(f"{degree} >= {min_threshold}")
        .selectExpr(
            "head",
            f"explode(sequence(0, int(log(4, {degree} / {min_threshold})))) AS power",
        )
        .selectExpr("head", f"shiftleft({min_threshold}L, 2 * power) AS cut")
    )
    n_scored_pairs = f"double(sum(n_classes)) * sum(least(n_classes, {COHORT_CLASSES.of(popular_entries)}))"
    savings = (
        _build_tails(thresholds, "cut", min_common)
        .groupBy("cut", "vias")
        .agg(expr("count(*) AS count"), expr("count(DISTINCT shape) AS n_classes"))
        .selectExpr("*", f"explode(slice(vias, {min_common}, size(vias))) AS via")
        .groupBy("cut", "via")
        .agg(
            expr(f"pow(sum(count), 2) - {n_scored_pairs} AS saved"),
            expr("max(size(vias)) AS length"),
        )
        .groupBy("cut")
        .agg(expr("sum(saved) AS saved"), expr("max(length) AS length"))
    )
    best = savings.where("saved > 0").orderBy(desc("saved"), desc("cut")).first()
    return (
        (best.cut, best.length)
        if best
        else (2**63 - 1, min(min_common - 1, _USUAL_TAIL))
    )


def _tails_to_columns(tails: DataFrame, length: int, *extra_exprs: str) -> DataFrame:
    """Flatten the tail arrays into the columns that ``with_tails`` produces."""
    columns = [
        f"get({name}s, {position}) AS tail_{name}_{position + 1}"
        for position in range(length)
        for name in ("via", "rating")
    ]
    return tails.selectExpr("id", *columns, *extra_exprs)


def _iter_search_depths(k: int, max_depth: int) -> Iterator[int | None]:
    """Yield the ranking depth for each pass, ending with None for a full scan.

    The full scan handles profiles linked to nearly every candidate in the deepest limited ranking.
    """
    depth = 2 * (k + 1)
    while depth <= max_depth:
        yield depth
        depth *= _WIDENING
    yield None


def _get_unresolved_profiles(
    profiles: DataFrame, rankings: DataFrame, depth: int, top_pairs: DataFrame, k: int
) -> DataFrame:
    """Return the profiles whose top ``k`` could still change by scanning beyond ``depth``."""
    last_rank_keys = rankings.where(f"position = {depth}").selectExpr(
        "class", f"{_rank_key_expr()} AS read_to"
    )
    lower_bounds = top_pairs.where(f"position = {k}").selectExpr(
        "id_a", f"{_rank_key_expr()} AS floor"
    )
    profiles = lookup_join(profiles.drop("read_to"), last_rank_keys, ["class"]).join(
        lower_bounds, "id_a", "left"
    )
    return materialize(profiles.where("floor IS NULL OR read_to > floor").drop("floor"))


def _rank_key_expr(weight: str = "weight", neighbor_id: str = "id_b") -> str:
    return f"struct({weight} AS weight, {neighbor_id} AS id_b)"


def _select_top_k_pairs(scored_pairs: DataFrame, k: int) -> DataFrame:
    return materialize(top_k(scored_pairs, ["id_a"], [desc("weight"), desc("id_b")], k))
