"""File-based jobs that run on the CSV files archived in the ``*_lines`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from corate import jobs
from corate.plans.dataset import Dataset, resolve_output_folder
from corate.sources.archive import read_restored, with_header_flags
from corate.sources.csv_files import RATINGS, audit_lines, parse_lines
from corate.sources.sinks import read_scorer_folders, write_scorer_folders
from corate.stores.landing import load_rating_lines


def similar_items_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find item pairs whose user sets have Jaccard >= 0.5, using LSH and exact verification."""
    output_path = resolve_output_folder(spark, output_dir, "similar_items")
    return jobs.find_similar_items(
        spark, *Dataset(spark, data_dir).files("rating_lines"), output_path
    )


def candidate_quality_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure precision and recall of the unverified LSH candidates against known pairs."""
    dataset = Dataset(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir, "candidate_quality")
    return jobs.measure_candidates(
        spark, *dataset.files("rating_lines", "pair_lines"), output_path
    )


def user_based_cf_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict test ratings from all correlated users, scaled by inverse user frequency."""
    return _run_prediction_job(spark, data_dir, output_dir, "user_based")


def item_based_cf_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict test ratings from each item's two most correlated LSH neighbours."""
    return _run_prediction_job(spark, data_dir, output_dir, "item_based")


def model_based_cf_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict test ratings by matrix factorisation, min-max scaled to the rating range."""
    return _run_prediction_job(spark, data_dir, output_dir, "model_based")


def predictor_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return accuracy reports for the three predictors on the same input files."""
    dataset = Dataset(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir, "comparison")
    return jobs.compare_predictors(
        spark, *dataset.files("rating_lines", "test_lines"), output_path
    )


def ingest_rating_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the rating files into a typed table, one row per valid line, and quarantine the rest."""
    lines = read_restored(Dataset(spark, data_dir).table("rating_lines"), RATINGS)
    return load_rating_lines(
        lines, resolve_output_folder(spark, output_dir, "landing"), file="file_id"
    )


def ingest_pair_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the files of known pairs into a table of distinct pairs, smaller id first."""
    output_path = resolve_output_folder(spark, output_dir, "known_pairs")
    return jobs.load_pair_files(
        spark, *Dataset(spark, data_dir).files("pair_lines"), output_path
    )


def audit_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines by parse status for each rating and test file, and flag missing headers."""

    def audit(source: str) -> DataFrame:
        lines = with_header_flags(Dataset(spark, data_dir).table(source))
        counts = audit_lines(parse_lines(lines, RATINGS), ["file_id"])
        return counts.select(lit(source).alias("source"), "*")

    return audit("rating_lines").union(audit("test_lines"))


def export_prediction_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each scorer's clamped predictions as sorted CSV and read them back."""
    path = f"{resolve_output_folder(spark, output_dir, 'export')}/delivery"
    write_scorer_folders(Dataset(spark, data_dir).scores(), path)
    return read_scorer_folders(spark, path)


def _run_prediction_job(
    spark: SparkSession, data_dir: str, output_dir: str | None, predictor: str
) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir, predictor)
    ratings_path, test_path = dataset.files("rating_lines", "test_lines")
    return jobs.predict_ratings(
        spark, predictor, ratings_path, test_path, output_path
    ).predictions
