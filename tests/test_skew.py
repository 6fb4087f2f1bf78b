"""Test that hot keys are spread across tasks and excluded from pair joins without changing results."""

from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from corate.functions.minhash import MinHashScheme
from corate.operators.buckets import Buckets
from corate.operators.coratings import pair_up
from corate.operators.correlation import CorrelationIndex
from corate.operators.jaccard import find_similar_pairs
from corate.operators.matrix import RatingMatrix
from corate.operators.ordering import top_k, with_index, with_prior_totals
from corate.operators.overlaps import compute_overlap_histogram
from corate.operators.profiles import DistinctProfiles
from corate.operators.skew import (
    BucketedRows,
    can_broadcast,
    find_hot_keys,
    lookup_join,
    tiled_join,
)
from corate.plans.dataset import Dataset
from corate.storage import materialize
from tests.support import make_df, collect_sorted_rows

KEYED_SCHEMA = "key bigint, n bigint"


def count_rows_per_partition(df):
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


def make_skewed_df(session, hot_key_expr="7"):
    return session.range(30_000).selectExpr(
        f"IF(id % 3 = 0, {hot_key_expr}, id + 10) AS key", "id AS n"
    )


def test_find_hot_keys_returns_only_frequent_key(spark):
    assert find_hot_keys(make_skewed_df(spark), "key") == [7]


def test_hot_user_is_detected_despite_many_hotter_items(spark):
    session = spark.newSession()
    session.conf.set("spark.corate.hotKeyRows", "20")
    session.conf.set("spark.sql.shuffle.partitions", "400")
    cells_df = session.range(1_100 * 50).selectExpr(
        "id AS user_id", "id DIV 50 AS item_id"
    )
    matrix = RatingMatrix(cells_df.union(session.range(30).selectExpr("-1", "-1 - id")))
    assert matrix.hot("user") == [-1] and len(matrix.hot("item")) == 1_100


def test_all_oversized_buckets_are_isolated_regardless_of_count(strained):
    signatures_df = strained.range(1_100 * 10).selectExpr(
        "id", "1 AS size", "1 AS copies", "array(id DIV 10) AS signature"
    )
    buckets = Buckets(signatures_df, MinHashScheme(bands=1, rows=1))
    assert (
        buckets.crowd_members.count() == 11_000
        and buckets.pairs_outside_crowds().isEmpty()
    )


@pytest.mark.parametrize("hot", ["7", "NULL"])
def test_lookup_join_spreads_hot_key_across_partitions(unbroadcast, hot):
    lookup_df = unbroadcast.range(40_000).selectExpr("id AS key", "-id AS looked_up")
    joined_df = lookup_join(
        make_skewed_df(unbroadcast, hot), lookup_df, ["key"], "left"
    )
    assert joined_df.where("looked_up <=> -key").count() == joined_df.count() == 30_000
    assert max(count_rows_per_partition(joined_df)) < 30_000 / 4


def test_bucketed_rows_are_balanced_and_not_reshuffled(unbroadcast, capsys):
    lookup_df = unbroadcast.range(40_000).selectExpr("id AS key", "-id AS looked_up")
    joined_df = BucketedRows(make_skewed_df(unbroadcast), "key", hot=[7]).join(
        lookup_df
    )
    assert joined_df.where("looked_up = -key").count() == 30_000
    assert (
        max(count_rows_per_partition(joined_df)) < 30_000 / 4
        and not unbroadcast.catalog.listTables()
    )
    joined_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_tiled_join_spreads_single_key_output_across_partitions(unbroadcast):
    left_df = unbroadcast.range(3_000).selectExpr("0 AS key", "id AS x")
    joined_df = tiled_join(left_df, left_df.toDF("key", "y"), ["key"])
    counts = count_rows_per_partition(joined_df)
    assert sum(counts) == 3_000**2 and max(counts) < sum(counts) / 3
    assert joined_df.where("x = 17").select("y").distinct().count() == 3_000


def test_can_broadcast_respects_session_threshold(spark):
    session = spark.newSession()
    df = materialize(session.range(100_000))
    assert can_broadcast(df)
    assert not can_broadcast(df.selectExpr("explode(sequence(0L, id))"))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1kb")
    assert not can_broadcast(df)


def test_top_k_applies_limit_before_shuffle(spark, capsys):
    top_k(make_skewed_df(spark), ["key"], ["n"], 3).explain()
    assert "3, Partial" in capsys.readouterr().out


@pytest.mark.parametrize("hot", [None, [], [0]])
def test_indexes_are_contiguous_across_range_partitions(strained, hot):
    rows = [(0, n) for n in range(60)] + [(key, n) for key in (1, 2) for n in range(25)]
    indexed_df = with_index(
        make_df(strained, rows, KEYED_SCHEMA), ["key"], [desc("n")], hot
    )
    assert collect_sorted_rows(indexed_df) == [
        (key, n, (24 if key else 59) - n) for key, n in rows
    ]


@pytest.mark.parametrize("hot", [[], [0]])
def test_prior_totals_exclude_tied_timestamps_across_range_partitions(strained, hot):
    rows = [
        (key, time, n)
        for key in (0, 1)
        for n, time in enumerate([1, 2] + [5] * 50 + [8, 9])
    ]
    df = make_df(strained, rows, "key bigint, time bigint, n bigint")
    expected = [
        (k, t, n, sum(m for j, s, m in rows if j == k and s < t)) for k, t, n in rows
    ]
    assert (
        collect_sorted_rows(with_prior_totals(df, "key", "time", {"total": "n"}, hot))
        == expected
    )


def test_hottest_item_does_not_generate_user_pairs(unbroadcast):
    cells_df = unbroadcast.range(100_000).selectExpr(
        "id AS user_id", "explode(array(-1, id DIV 2)) AS item_id", "1D AS rating"
    )
    entries_df = CorrelationIndex(RatingMatrix(cells_df), "user", min_common=2).entries
    assert pair_up(entries_df, entries_df).count() == 100_000


@pytest.mark.parametrize(
    "side, other, min_common", [("user", "item", 2), ("item", "user", 1)]
)
def test_join_output_scales_linearly_with_requests_despite_two_hot_keys(
    spark, side, other, min_common
):
    def count_joined_rows(n):
        cells_df = spark.range(n).selectExpr(
            f"id AS {side}_id",
            f"explode(array(-1, -2, id DIV 5)) AS {other}_id",
            "1D AS rating",
        )
        requests_df = spark.range(n).selectExpr(
            "id", f"(id DIV 5 + 1) % {n // 5} AS via", "3L AS size"
        )
        index = CorrelationIndex(RatingMatrix(cells_df), side, min_common)
        return sum(df.count() for df in index.partners(requests_df))

    assert [count_joined_rows(n) for n in (4_000, 8_000)] == [20_000, 40_000]


def test_billions_of_pairs_sharing_one_user_are_counted_without_enumeration(
    unbroadcast,
):
    n = 50_000
    unique_profiles_df = unbroadcast.range(n).selectExpr(
        "explode(array(-1, id)) AS user_id", "id AS item_id"
    )
    duplicate_profiles_df = unbroadcast.range(n, 2 * n).selectExpr("-1", "id")
    profiles = DistinctProfiles(
        RatingMatrix(unique_profiles_df.union(duplicate_profiles_df))
    )
    histogram_df = compute_overlap_histogram(profiles).drop("n_crowded")
    pairs_per_group = n * (n - 1) // 2
    assert collect_sorted_rows(histogram_df) == [
        (1, 1, pairs_per_group),
        (1, 2, n * n),
        (1, 3, pairs_per_group),
    ]


@pytest.mark.parametrize(
    "threshold, min_common", [(0.2, 2), (1 / 3, 1), (0.6, 1), (1.0, 1)]
)
def test_prefix_filtering_matches_brute_force_across_thresholds(
    spark, odd_dir, threshold, min_common
):
    matrix = Dataset(spark, odd_dir).audiences()
    cells = collect_sorted_rows(matrix.cells)
    sizes = Counter(item for _, item in cells)
    overlaps = Counter((a, b) for (u, a), (v, b) in combinations(cells, 2) if u == v)
    scored_pairs = [
        (a, b, n, n / (sizes[a] + sizes[b] - n))
        for (a, b), n in sorted(overlaps.items())
    ]
    expected = [
        pair for pair in scored_pairs if pair[2] >= min_common and pair[3] >= threshold
    ]
    assert (
        collect_sorted_rows(find_similar_pairs(matrix, "item", threshold, min_common))
        == expected
    )
