"""Find the entries two profiles share, without pairing all users who rated a hot item.

There are two strategies. ``probe_pairs`` starts from known pairs. ``build_entry_index`` and
``pair_up`` discover the pairs with a self-join on ``via``.

A naive self-join is quadratic in the frequency of the most popular ``via``. To avoid this, each
profile's most popular entries form its *tail*, and two tail entries are never joined. The tail is
denormalized into columns on the profile's other entries. Entries shared by both tails are recovered
from those columns, so counts stay exact. A pair whose overlap exceeds the tail length is always
found.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, when

from corate.functions.bitmaps import bitmap_agg
from corate.operators.matrix import RatingMatrix, Side, opposite_side
from corate.operators.ordering import top_k
from corate.operators.pages import Columns, factorize_pairs, reduce_by_partition
from corate.operators.pairs import PAIR, add_column_suffix
from corate.operators.skew import HotKeys, balanced_join, is_hot
from corate.storage import materialize


def with_tails(
    summary: DataFrame, matrix: RatingMatrix, side: Side, length: int = 1
) -> DataFrame:
    """Add each profile's tail as ``tail_via_<n>`` and, if ratings exist, ``tail_rating_<n>``."""
    entries = matrix.attach(
        matrix.entries(side), matrix.degrees(side), opposite_side(side)
    )
    tail_columns = [
        expr(f"max(IF(position = {position}, {name}, NULL)) AS tail_{name}_{position}")
        for position in range(1, length + 1)
        for name in ("via", "rating")
        if name in entries.columns
    ]
    tails = top_k(entries, ["id"], [desc("degree"), desc("via")], length)
    return summary.join(tails.groupBy("id").agg(*tail_columns), "id")


def build_entry_index(
    summary: DataFrame, matrix: RatingMatrix, side: Side
) -> DataFrame:
    """Join profile entries to ``summary``, add the ``in_tail`` flag and materialize the result."""
    return _materialize_index(matrix.attach(matrix.entries(side), summary, side))


def build_windowed_index(
    matrix: RatingMatrix, side: Side, min_size: int, length: int
) -> DataFrame:
    """Build an index like ``build_entry_index``, with size, bitmap and tail, in one shuffle by id.

    The input must not contain hot ids.
    """
    entries = matrix.entries(side)
    window = """OVER (PARTITION BY id ORDER BY degree DESC, via DESC
                    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""
    tail_columns = [
        expr(f"nth_value({name}, {position}) {window} AS tail_{name}_{position}")
        for position in range(1, length + 1)
        for name in ("via", "rating")
        if name in entries.columns
    ]
    indexed = matrix.attach_in_pages(
        entries, matrix.degrees(side), opposite_side(side)
    ).select(
        *entries.columns,
        expr(f"count(*) {window} AS size"),
        *bitmap_agg("via", over=window),
        *tail_columns,
    )
    return _materialize_index(indexed.where(f"size >= {min_size}"))


def _materialize_index(indexed: DataFrame) -> DataFrame:
    in_tail = " OR ".join(
        f"via <=> {name}" for name in indexed.columns if "tail_via" in name
    )
    return materialize(indexed.selectExpr("*", f"{in_tail} AS in_tail"))


def pair_up(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return one row per ``via`` shared by two different profiles, unless it is in both tails.

    Both inputs come from ``build_entry_index``; their columns get the suffixes ``_a`` and ``_b``.
    ``left`` may be pre-filtered with ``exclude_tail_entries``.
    """
    left = add_column_suffix(left, "a", keep=["via"])
    right = add_column_suffix(right, "b", keep=["via"])
    join_keys = ["via"]
    if "in_tail_a" in left.columns:
        # Include in_tail_b in the join key so that tail-to-tail matches are never generated.
        allowed_flags = (
            "explode(IF(in_tail_a, array(false), array(false, true))) AS in_tail_b"
        )
        left = left.selectExpr("*", allowed_flags)
        join_keys = ["via", "in_tail_b"]
    return balanced_join(left, right, join_keys, cluster_by=["id_a"]).where(
        "id_a != id_b"
    )


def exclude_tail_entries(entries: DataFrame) -> DataFrame:
    """Drop tail entries, which the left side of ``pair_up`` does not need in a self-join."""
    return entries.where("NOT in_tail").drop("in_tail")


def canonicalize_matches(matches: DataFrame) -> DataFrame:
    """Deduplicate matches and swap their sides where needed so that id_a < id_b.

    ``matches`` comes from pairing the output of ``exclude_tail_entries`` with the full index.
    """
    base_names = [name[:-2] for name in matches.columns if name.endswith("_a")]
    canonical_columns = [
        f"IF(id_a < id_b, {name}_{suffix}, {name}_{other_suffix}) AS {name}_{suffix}"
        for suffix, other_suffix in ("ab", "ba")
        for name in base_names
    ]
    return matches.where("in_tail_b OR id_a < id_b").selectExpr(
        "via", *canonical_columns
    )


def build_tail_corating_columns(length: int) -> dict[str, Column]:
    """Return each ``_a`` tail rating as ``x<n>`` and its match in the ``_b`` tail as ``y<n>``."""
    positions = range(1, length + 1)
    when_clauses = " ".join(
        f"WHEN tail_via_{p}_b THEN tail_rating_{p}_b" for p in positions
    )
    ratings_a = {f"x{p}": col(f"tail_rating_{p}_a") for p in positions}
    return ratings_a | {
        f"y{p}": expr(f"CASE tail_via_{p}_a {when_clauses} END") for p in positions
    }


def with_sizes(pairs: DataFrame, matrix: RatingMatrix, side: Side) -> DataFrame:
    """Materialize ``pairs`` with ``size_a`` and ``size_b``, which are 0 for unknown ids."""
    pairs = join_both_sides(pairs, matrix.sizes(side), "left")
    return materialize(pairs.fillna(0, ["size_a", "size_b"]))


def join_both_sides(
    pairs: DataFrame, lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``lookup`` on both ids of each pair, suffixing its columns with ``_a`` and ``_b``."""
    hot_keys = HotKeys(pairs, *PAIR)
    for suffix, key in zip("ab", PAIR):
        pairs = hot_keys.join(pairs, add_column_suffix(lookup, suffix), [key], how)
    return pairs


def probe_pairs(pairs: DataFrame, entries: DataFrame) -> DataFrame:
    """Look up each entry of a pair's smaller profile in the larger one.

    ``pairs`` is a materialized DataFrame with ids and sizes. The result adds ``via`` and
    ``shared``, plus ``rating_a`` and ``rating_b`` if the entries have ratings. Cost scales with
    the smaller profile, so a pair with a hot item is no more expensive than any other.
    """
    probes = _build_probes(pairs, entries)
    targets = add_column_suffix(entries, "large", keep=["via"]).selectExpr(
        "*", "true AS shared"
    )
    columns = [*pairs.columns, "via", "shared IS NOT NULL AS shared"]
    if "rating" in entries.columns:
        columns += [
            "IF(size_a <= size_b, rating_small, rating_large) AS rating_a",
            "IF(size_a <= size_b, rating_large, rating_small) AS rating_b",
        ]
    return probes.join(targets, ["id_large", "via"], "left").selectExpr(*columns)


def lookup_shared_ratings(
    pairs: DataFrame, matrix: RatingMatrix, side: Side, n_probes: float
) -> DataFrame:
    """Return (id_a, id_b, rating_a, rating_b) for the rows ``probe_pairs`` would mark as shared.

    The lookup runs on pages, with the probes co-partitioned with the larger profile's entries.
    Hot profiles are also partitioned by ``via`` to avoid skew.
    """

    def match_probes(partition: Columns) -> Columns:
        unique_keys, key_codes = factorize_pairs(partition["id"], partition["via"])
        entry_idx = np.full(len(unique_keys), -1)
        entry_idx[key_codes[partition["end"] == 0]] = np.flatnonzero(
            partition["end"] == 0
        )
        probe_idx = np.flatnonzero(
            (partition["end"] != 0) & (entry_idx[key_codes] >= 0)
        )
        entry_idx = entry_idx[key_codes[probe_idx]]
        is_a = partition["end"][probe_idx] == 1
        a = np.where(is_a, probe_idx, entry_idx)
        b = np.where(is_a, entry_idx, probe_idx)
        ids = partition["owner"]
        ratings = partition["rating"]
        return {
            "id_a": ids[a],
            "id_b": ids[b],
            "rating_a": ratings[a],
            "rating_b": ratings[b],
        }

    entries = matrix.entries(side).selectExpr("id", "via", "double(rating) AS rating")
    # ``end`` tags each row as an entry (0) or a probe from side a (1) or side b (2) of a pair.
    probes = _build_probes(pairs, entries, in_pages=True).selectExpr(
        "id_large", "via", "rating_small", "id_small", "IF(size_a <= size_b, 1, 2)"
    )
    tagged = entries.selectExpr("*", "id AS owner", "0 AS end").union(probes)
    keys = [col("id"), when(is_hot("id", matrix.hot(side)), col("via"))]
    values = {name: col(name) for name in tagged.columns}
    schema = "id_a bigint, id_b bigint, rating_a double, rating_b double"
    shared = reduce_by_partition(
        tagged, values, keys, n_probes + entries.count(), match_probes, schema
    )
    return shared.withColumns(
        {key: col(key).cast(pairs.schema[key].dataType) for key in PAIR}
    )


def _build_probes(
    pairs: DataFrame, entries: DataFrame, in_pages: bool = False
) -> DataFrame:
    """Add ``id_small`` and ``id_large`` to each pair and join the smaller profile's entries."""
    oriented = pairs.selectExpr(
        "*",
        "IF(size_a <= size_b, id_a, id_b) AS id_small",
        "IF(size_a <= size_b, id_b, id_a) AS id_large",
    )
    sources = add_column_suffix(entries, "small", keep=["via"])
    return balanced_join(
        oriented, sources, ["id_small"], cluster_by=PAIR, in_pages=in_pages
    )
