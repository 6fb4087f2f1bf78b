"""Queries that clean, split, profile and summarise the ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from corate.functions.numeric import round_decimals
from corate.operators import cleaning, holdout, sizing, statistics
from corate.operators.matrix import KEY, SIDES, RatingMatrix
from corate.operators.user_cf import POPULATION
from corate.plans.dataset import Dataset, resolve_output_folder
from corate.sources.sinks import write_rating_files, write_table
from corate.storage import materialize
from corate.stores.ratings import RatingStore


def canonical_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the mean rating per key with row and distinct counts, and quarantine invalid rows."""
    ratings = Dataset(spark, data_dir).table("ratings")
    output = resolve_output_folder(spark, output_dir, "canonical")
    write_table(cleaning.get_invalid_ratings(ratings), f"{output}/quarantine")
    deduplicated = cleaning.compute_mean_ratings(
        ratings,
        expr("count(*) AS n_rows"),
        expr("count(DISTINCT rating) AS n_values"),
        expr("max(rated_at) AS last_rated_at"),
    )
    return write_table(deduplicated, f"{output}/ratings")


def merge_rating_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the ratings, merge the change feed into them and return the resulting table."""
    data = Dataset(spark, data_dir)
    store = RatingStore(spark, resolve_output_folder(spark, output_dir, "merged"))
    store.start_from(data.cells())
    store.merge(data.table("rating_changes"))
    return (
        store.states().where("rating IS NOT NULL").select(*KEY, "rating", "change_id")
    )


def ratings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null ids, invalid values and duplicate or conflicting keys in ratings and test data."""

    def build_report(source: str) -> DataFrame:
        counts = cleaning.build_quality_report(Dataset(spark, data_dir).table(source))
        return counts.select(lit(source).alias("source"), "*")

    return build_report("ratings").union(build_report("test_ratings"))


def renumber_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign dense zero-based user and item ids, and write the ratings and id lookup tables."""
    matrix = Dataset(spark, data_dir).matrix()
    output = resolve_output_folder(spark, output_dir, "renumbered")
    dense_ids = materialize(statistics.assign_dense_ids(matrix))
    for side in SIDES:
        write_table(statistics.get_id_lookup(dense_ids, side), f"{output}/{side}s")
    return write_table(statistics.renumbered(matrix, dense_ids), f"{output}/ratings")


def holdout_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the training table, excluding ratings whose key is in the test table."""
    data = Dataset(spark, data_dir)
    train = holdout.get_training_ratings(
        data.table("ratings"), data.table("test_ratings")
    )
    return write_table(
        train, f"{resolve_output_folder(spark, output_dir, 'split')}/train"
    )


def held_out_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys in both the ratings and test tables, which the holdout split removes."""
    data = Dataset(spark, data_dir)
    return holdout.get_overlapping_keys(
        data.table("ratings"), data.table("test_ratings")
    )


def holdout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each test key can be scored and its rating matches the ratings table."""
    data = Dataset(spark, data_dir)
    return holdout.audit_holdout(data.table("ratings"), data.table("test_ratings"))


def random_holdout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag a deterministic 10% sample of the keys and write it as test files."""
    flagged = materialize(holdout.sample_test_keys(Dataset(spark, data_dir).cells()))
    write_rating_files(
        flagged.where("is_test"),
        f"{resolve_output_folder(spark, output_dir, 'drawn')}/test",
    )
    return flagged


def latest_rating_holdout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each user's latest rating as test files for leave-last-out evaluation."""
    latest = materialize(
        holdout.get_latest_ratings(Dataset(spark, data_dir).table("ratings"))
    )
    write_rating_files(
        latest, f"{resolve_output_folder(spark, output_dir, 'latest')}/test"
    )
    return latest


def first_rating_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest rating for each user."""
    return holdout.get_first_ratings(Dataset(spark, data_dir).table("ratings"))


def rating_matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report matrix size, density and the number of co-ratings a naive self-join would produce."""
    return sizing.compute_matrix_profile(
        cleaning.get_distinct_interactions(Dataset(spark, data_dir).table("ratings"))
    )


def approx_cardinalities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write mergeable sketches and estimate distinct users and items per month and overall."""
    sketches = sizing.build_monthly_sketches(Dataset(spark, data_dir).table("ratings"))
    stored_sketches = write_table(
        sketches,
        f"{resolve_output_folder(spark, output_dir, 'cardinalities')}/sketches",
    )
    return sizing.estimate_cardinalities(stored_sketches)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users and items that each account for at least 0.1% of the rows."""
    heavy_hitters = sizing.find_heavy_hitters(Dataset(spark, data_dir).table("ratings"))
    return heavy_hitters.withColumnRenamed("n_rows", "approx_rows")


def user_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each user's items, ratings and mean rating as one lookup record."""
    records = statistics.build_user_records(Dataset(spark, data_dir).cells())
    return write_table(
        records, f"{resolve_output_folder(spark, output_dir, 'user_profiles')}/profiles"
    )


def user_profile_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each user's items and ratings, paginated to bound row size for very active users."""
    pages = statistics.build_rating_pages(Dataset(spark, data_dir).matrix(), "user")
    pages = pages.toDF("user_id", "page", "n_items", "item_ids", "item_ratings")
    return write_table(
        pages, f"{resolve_output_folder(spark, output_dir, 'user_pages')}/profiles"
    )


def item_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each item's raters and ratings, paginated to bound row size for popular items."""
    pages = statistics.build_rating_pages(Dataset(spark, data_dir).matrix(), "item")
    pages = pages.toDF("item_id", "page", "n_raters", "user_ids", "user_ratings")
    return write_table(
        pages, f"{resolve_output_folder(spark, output_dir, 'item_pages')}/profiles"
    )


def item_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's rater count, mean rating and inverse user frequency."""
    return statistics.compute_item_statistics(
        Dataset(spark, data_dir).matrix(), POPULATION
    )


def leave_one_out_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating with the user's leave-one-out mean and its deviation from that mean."""
    matrix = Dataset(spark, data_dir).matrix()
    deviations = statistics.with_deviations(matrix.cells, matrix)
    return deviations.withColumns(
        {name: round_decimals(name) for name in ("loo_mean", "deviation")}
    )


def point_in_time_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time user and item means for each rating, using only earlier ratings."""
    timestamped_ratings = (
        Dataset(spark, data_dir).table("ratings").where("rated_at IS NOT NULL")
    )
    cells = cleaning.compute_mean_ratings(
        timestamped_ratings, expr("max(rated_at) AS rated_at")
    )
    return statistics.compute_prior_means(RatingMatrix(cells))
