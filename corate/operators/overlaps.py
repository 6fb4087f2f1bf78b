"""Histogram of pairwise profile overlaps that scales even if some users have rated every item.

All pairs are first counted by tail overlap alone (see ``coratings``), which requires only the
number of profiles of each size containing each tail subset. Pairs that also overlap outside their
tails are then enumerated and moved to the correct bin.
"""

from itertools import combinations
from math import comb

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit, size

from corate.functions.numeric import unordered_pair_count
from corate.operators.coratings import build_entry_index, pair_up, with_tails
from corate.operators.crowds import count_meetings
from corate.operators.matrix import opposite_side
from corate.operators.pages import (
    Columns,
    factorize_pairs,
    pair_partition_keys,
    reduce_by_partition,
)
from corate.operators.pairs import PAIR, add_column_suffix
from corate.operators.profiles import DistinctProfiles
from corate.operators.skew import balanced_join
from corate.storage import materialize

# Tails have one position per hot key. Each position doubles the number of subsets to count.
_MAX_TAIL_LENGTH = 6


def compute_overlap_histogram(
    profiles: DistinctProfiles, oversized_buckets: DataFrame | None = None
) -> DataFrame:
    """Return (n_common, n_either, n_pairs, n_crowded) over all overlapping member pairs.

    ``n_crowded`` counts the pairs that share an oversized bucket, given the (id, crowds) rows from
    ``Buckets.crowded``.
    """
    matrix, side = profiles.matrix, profiles.side
    tail_length = min(max(len(matrix.hot(opposite_side(side))), 1), _MAX_TAIL_LENGTH)
    summary = profiles.summary.select("id", "size", "copies")
    if oversized_buckets is None:
        summary = summary.withColumn("crowds", lit(None).cast("array<bigint>"))
    else:
        summary = summary.join(oversized_buckets.select("id", "crowds"), "id", "left")
    summary = materialize(with_tails(summary, matrix, side, tail_length))
    index = build_entry_index(summary, matrix, side)
    corrections = _listed(index, tail_length).union(_copies(summary, tail_length))
    return (
        _count_pairs_by_tail_overlap(
            summary, tail_length, has_crowds=oversized_buckets is not None
        )
        .union(corrections.selectExpr("sizes", "n_common", "n", "IF(meet, n, 0)"))
        .where("n_common > 0")
        .groupBy("n_common", expr("sizes - n_common AS n_either"))
        .agg(
            *[
                unordered_pair_count(name).alias(name)
                for name in ("n_pairs", "n_crowded")
            ]
        )
        .where("n_pairs > 0")
    )


def _count_pairs_by_tail_overlap(
    summary: DataFrame, tail_length: int, has_crowds: bool
) -> DataFrame:
    """Count ordered pairs by tail overlap, including self-pairs.

    A pair sharing j entries is counted once for each of its C(j, t) subsets of size t. The
    inclusion-exclusion coefficients correct this overcounting.
    """
    tail_cols = [f"tail_via_{pos}" for pos in range(1, tail_length + 1)]
    subsets = [
        array(*subset)
        for t in range(tail_length)
        for subset in combinations(tail_cols, t + 1)
    ]
    profile_subsets = summary.withColumn("scope", explode(array(*subsets)))
    profile_subsets = profile_subsets.where("element_at(scope, -1) IS NOT NULL")
    subset_counts = materialize(
        profile_subsets.groupBy("scope", "size").agg(expr("sum(copies) AS n"))
    )
    join_inputs = (
        add_column_suffix(subset_counts, suffix, keep=["scope"]) for suffix in "ab"
    )
    counts = balanced_join(*join_inputs, ["scope"]).selectExpr(
        "scope", "size_a + size_b AS sizes", "n_a * n_b AS n_pairs", "0L AS n_crowded"
    )
    if has_crowds:
        collision_counts = count_meetings(profile_subsets)
        counts = counts.union(
            collision_counts.selectExpr("scope", "sizes", "0L", "n_ordered")
        )
    coefficients = [
        [(-1) ** (t + j) * comb(t, j) for j in range(tail_length + 1)]
        for t in range(tail_length + 1)
    ]
    coefficient = lit(coefficients)[col("t")][col("j")]
    count_cols = ("n_pairs", "n_crowded")
    return (
        counts.groupBy("sizes", size("scope").alias("t"))
        .agg(
            *[
                expr(f"sum(CAST({name} AS decimal(19))) AS {name}")
                for name in count_cols
            ]
        )
        .selectExpr("*", "explode(sequence(1, t)) AS j")
        .withColumns({name: coefficient * col(name) for name in count_cols})
        .selectExpr("sizes", "bigint(j) AS n_common", *count_cols)
    )


def _listed(index: DataFrame, tail_length: int) -> DataFrame:
    """Return (sizes, meet, n_common, n) corrections for pairs that overlap outside their tails."""
    tail_positions = range(1, tail_length + 1)
    tail_cols_b = ", ".join(f"tail_via_{pos}_b" for pos in tail_positions)
    tail_overlap = " + ".join(
        f"IF(tail_via_{pos}_a IN ({tail_cols_b}), 1L, 0L)" for pos in tail_positions
    )
    pair_exprs = {
        "sizes": "size_a + size_b",
        "n": "2 * copies_a * copies_b",
        "meet": "IF(arrays_overlap(crowds_a, crowds_b), 1, 0)",
        "in_tails": tail_overlap,
    }

    def count_matches(batch: Columns) -> Columns:
        row_idx, pair_idx = factorize_pairs(batch["id_a"], batch["id_b"])
        return {name: batch[name][row_idx] for name in pair_exprs} | {
            "count": np.bincount(pair_idx)
        }

    join_sizes = index.groupBy("via").agg(
        expr("double(count_if(NOT in_tail)) * count(*) AS n")
    )
    n_rows = join_sizes.selectExpr("sum(n)").first()[0] or 0
    matches = pair_up(index, index).where("id_a < id_b")
    input_cols = {
        name: expr(pair_exprs.get(name, name)) for name in [*PAIR, *pair_exprs]
    }
    schema = ", ".join(f"{name} bigint" for name in [*pair_exprs, "count"])
    pairs = reduce_by_partition(
        matches, input_cols, pair_partition_keys(), n_rows, count_matches, schema
    )
    correction_expr = "stack(2, count + in_tails, n, in_tails, -n) AS (n_common, n)"
    return pairs.selectExpr("sizes", "meet = 1 AS meet", correction_expr)


def _copies(summary: DataFrame, tail_length: int) -> DataFrame:
    """Return histogram corrections for members with identical profiles, removing self-pairs."""
    correction_expr = f"stack(2, size, copies * (copies - 1), least(size, {tail_length}), -copies * copies)"
    return summary.selectExpr("2 * size", "crowds IS NOT NULL", correction_expr)
