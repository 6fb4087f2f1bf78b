"""Test approximate and randomized queries against exact results."""

from collections import Counter
from math import sqrt
from statistics import mean

from pytest import approx

from corate.operators.holdout import sample_test_keys
from corate.operators.sizing import estimate_cardinalities, build_monthly_sketches
from corate.operators.sketches import build_item_sketches, estimate_jaccard
from corate.plans import ratings
from corate.plans.dataset_sql import CELLS_CTE, HAS_KEY
from corate.sources.csv_files import RATINGS, read_csv
from tests.support import make_df, fetch_sql_rows, collect_sorted_rows

EXACT_CARDINALITIES_SQL = f"""
SELECT period, count(*), count(DISTINCT user_id), count(DISTINCT item_id)
FROM (SELECT *, unnest([coalesce(strftime(make_timestamp(epoch_us(rated_at)), '%Y-%m'), 'unknown'),
                        'all']) AS period
      FROM ratings WHERE {HAS_KEY})
GROUP BY period ORDER BY period"""


def test_cardinalities_are_within_five_percent(tables):
    expected = [
        (
            period,
            n_rows,
            approx(n_users, rel=0.05, abs=2),
            approx(n_items, rel=0.05, abs=2),
        )
        for period, n_rows, n_users, n_items in fetch_sql_rows(
            tables.folder, EXACT_CARDINALITIES_SQL
        )
    ]
    assert (
        collect_sorted_rows(ratings.approx_cardinalities(tables.spark, tables.folder))
        == expected
    )


def test_merges_sketches_from_separate_batches(datasets):
    ratings_df = datasets["sample"].table("ratings")
    batch_sketches_df = build_monthly_sketches(
        ratings_df.where("item_id % 2 = 0")
    ).union(build_monthly_sketches(ratings_df))
    merged_df, expected_df = (
        estimate_cardinalities(df)
        for df in (batch_sketches_df, build_monthly_sketches(ratings_df))
    )
    assert collect_sorted_rows(merged_df.drop("n_rows")) == collect_sorted_rows(
        expected_df.drop("n_rows")
    )


def test_high_cardinality_estimates_ignore_duplicates_and_partitioning(spark):
    ratings_df = spark.range(300_000).selectExpr(
        "id AS user_id",
        "id DIV 2 AS item_id",
        "timestamp_seconds(id % 2 * 3000000) AS rated_at",
    )
    baseline, duplicated, multi_partition, single_partition = (
        collect_sorted_rows(
            estimate_cardinalities(build_monthly_sketches(df)).drop("n_rows")
        )
        for df in (
            ratings_df,
            ratings_df.union(ratings_df),
            ratings_df.repartition(13),
            ratings_df.repartition(1),
        )
    )
    assert baseline == duplicated == multi_partition == single_partition
    counts = {"1970-01": 150_000, "1970-02": 150_000, "all": 300_000}
    assert baseline == [
        (period, approx(n, 0.05), approx(150_000, 0.05)) for period, n in counts.items()
    ]


def test_merging_sketches_preserves_precision(spark):
    ratings_df = spark.range(600 * 40_000).selectExpr(
        "id AS user_id",
        "-id AS item_id",
        "timestamp(add_months('1970-01-15', id DIV 40000)) AS rated_at",
    )
    monthly_estimates = collect_sorted_rows(
        estimate_cardinalities(build_monthly_sketches(ratings_df)).where(
            "period != 'all'"
        )
    )
    assert [row[1:] for row in monthly_estimates] == 600 * [
        approx((40_000,) * 3, rel=0.03)
    ]


def test_estimates_jaccard_for_user_sets_much_larger_than_sketch(spark):
    shifts = range(0, 5_000, 250)
    cells_df = make_df(
        spark, [(-1, 0)] + [(s, s) for s in shifts], "item_id bigint, shift bigint"
    )
    cells_df = cells_df.selectExpr(
        "item_id", "explode(sequence(shift, shift + 4999)) AS user_id"
    )
    pairs_df = make_df(
        spark, [(-1, shift) for shift in shifts], "item_a bigint, item_b bigint"
    )
    estimates = collect_sorted_rows(
        estimate_jaccard(pairs_df, build_item_sketches(cells_df))
    )
    errors = [
        abs(estimate - (5_000 - shift) / (5_000 + shift))
        for _, shift, estimate in estimates
    ]
    assert errors[0] == 0 and max(errors) < 0.15 and mean(errors) < 0.04


def test_random_holdout_preserves_all_keys_and_writes_test_split(tables, tmp_path):
    split_rows = collect_sorted_rows(
        ratings.random_holdout(tables.spark, tables.folder, str(tmp_path))
    )
    cells = sorted(fetch_sql_rows(tables.folder, f"WITH {CELLS_CTE} FROM cells"))
    assert [row[:3] for row in split_rows] == [
        (u, i, approx(rating)) for u, i, rating in cells
    ]
    written_df = read_csv(tables.spark, f"{tmp_path}/test", RATINGS, quarantine=None)
    assert collect_sorted_rows(written_df) == [row[:3] for row in split_rows if row[3]]


def test_random_holdout_samples_ten_percent_per_group_deterministically_by_key(
    spark, larger_sample_dir
):
    split_df = ratings.random_holdout(spark, larger_sample_dir)
    rows = collect_sorted_rows(split_df)
    most_frequent_ids = [
        Counter(row[axis] for row in rows).most_common(1)[0][0] for axis in (0, 1)
    ]
    for group in [rows] + [
        [row for row in rows if row[axis] == most_frequent_ids[axis]] for axis in (0, 1)
    ]:
        assert sum(row[3] for row in group) == approx(
            len(group) / 10, abs=1.5 * sqrt(len(group))
        )
    subset_df = (
        split_df.where("user_id % 3 = 0")
        .withColumnRenamed("is_test", "was_test")
        .drop("rating")
    )
    assert (
        sample_test_keys(subset_df.repartition(3))
        .where("is_test != was_test")
        .isEmpty()
    )
    assert (
        not sample_test_keys(subset_df, seed=1).where("is_test != was_test").isEmpty()
    )
