"""Batch jobs that read CSV input and write their results to files.

Each input is a file or directory, and each job writes to one output directory. Malformed lines go
to its ``quarantine`` subdirectory; with ``strict`` they fail the job before anything is written.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from corate.functions.minhash import SEARCH_SCHEME, MinHashScheme
from corate.functions.structure import collect_list_ordered
from corate.operators import als, lsh, lsh_quality
from corate.operators.cleaning import (
    canonicalize_pairs,
    get_distinct_interactions,
    get_valid_ratings,
)
from corate.operators.evaluation import accuracy
from corate.operators.item_cf import N_KEPT, predict_item_based
from corate.operators.jaccard import SIMILARITY_THRESHOLD
from corate.operators.matrix import KEY, RatingMatrix
from corate.operators.neighbors import N_NEIGHBORS
from corate.operators.pairs import ITEM_PAIR
from corate.operators.user_cf import predict_user_based
from corate.session import run_concurrently
from corate.sources.csv_files import (
    INTERACTIONS,
    PAIRS,
    RATINGS,
    CsvFiles,
    audit_lines,
    read_csv,
)
from corate.sources.sinks import (
    finish_publishing,
    publish,
    write_predictions,
    write_similar_pairs,
    write_table,
)
from corate.sources.text_files import scan_text
from corate.storage import Folder, materialize, materialize_result, scratch_scope
from corate.stores.landing import load_rating_lines


class Holdout:
    """A train/test split: all ``ratings``, the held-out ``truth``, and ``train`` without its keys."""

    def __init__(self, ratings: DataFrame, test_df: DataFrame):
        valid_ratings_df, valid_test_df = (
            get_valid_ratings(df).selectExpr(*KEY, "rating", f"{is_test} AS is_test")
            for df, is_test in ((ratings, False), (test_df, True))
        )
        combined = RatingMatrix(
            valid_ratings_df.union(valid_test_df)
            .groupBy(*KEY)
            .agg(
                expr("avg(rating) FILTER (WHERE NOT is_test) AS rating"),
                expr("avg(rating) FILTER (WHERE is_test) AS truth"),
            )
        )
        self.ratings = combined.where("rating IS NOT NULL")
        self.train = combined.where("truth IS NULL")
        self.truth = combined.cells.where("truth IS NOT NULL").selectExpr(
            *KEY, "truth AS rating"
        )

    def fingerprint(self) -> int:
        """Compute a checksum of both inputs that is independent of row order."""
        test_df = self.truth.selectExpr("*", "true AS held")
        combined_df = test_df.union(self.ratings.cells.selectExpr("*", "false"))
        checksum = (
            "coalesce(bit_xor(xxhash64(held, user_id, item_id, float(rating))), 0)"
        )
        return combined_df.selectExpr(checksum).first()[0]


class PredictionResult(NamedTuple):
    """Predictions, including predictor-specific columns, and a single-row accuracy report."""

    predictions: DataFrame
    report: DataFrame


def _predict_user_based(holdout: Holdout, **options: float | None) -> DataFrame:
    predictions_df = predict_user_based(holdout.train, holdout.truth, **options)
    return predictions_df.select(*KEY, "raw_score", "prediction", "used_fallback")


def _predict_item_based(
    holdout: Holdout, n_neighbors: int = N_NEIGHBORS, k: int = N_KEPT
) -> DataFrame:
    """Run item-based prediction. Neighbor search uses all rated keys but no held-out values."""
    neighbors_df = lsh.hashed_neighbors(holdout.ratings, n_neighbors)
    predictions_df = predict_item_based(holdout.train, holdout.truth, neighbors_df, k)
    neighbor_lists_df = neighbors_df.groupBy("item_id").agg(
        collect_list_ordered("neighbor_id").alias("neighbors")
    )
    return holdout.ratings.attach(
        predictions_df, neighbor_lists_df, "item", "left"
    ).selectExpr(*KEY, "prediction", "coalesce(neighbors, array()) AS neighbors")


def _predict_model_based(holdout: Holdout, **settings: float) -> DataFrame:
    return als.predict_model_based(
        holdout.train, holdout.truth, als.AlsSettings(**settings)
    )


PREDICTORS: dict[str, Callable[..., DataFrame]] = {
    "user_based": _predict_user_based,
    "item_based": _predict_item_based,
    "model_based": _predict_model_based,
}


def find_similar_items(
    spark: SparkSession,
    ratings_path: str,
    output_path: str,
    strict: bool = False,
    threshold: float = SIMILARITY_THRESHOLD,
    scheme: MinHashScheme = SEARCH_SCHEME,
) -> DataFrame:
    """Write the item pairs rated by similar sets of users to ``pairs``."""
    quarantine_path = _quarantine(output_path, "ratings", strict)

    def find_pairs() -> DataFrame:
        interactions_df = read_csv(spark, ratings_path, INTERACTIONS, quarantine_path)
        return lsh.similar_items(
            RatingMatrix(get_distinct_interactions(interactions_df)), threshold, scheme
        )

    return write_similar_pairs(
        materialize_result(spark, find_pairs), f"{output_path}/pairs"
    )


def measure_candidates(
    spark: SparkSession,
    ratings_path: str,
    pairs_path: str,
    output_path: str,
    strict: bool = False,
    scheme: MinHashScheme = SEARCH_SCHEME,
) -> DataFrame:
    """Write the precision and recall of LSH candidates against ground-truth pairs to ``report``."""
    get_quarantine_path = partial(_quarantine, output_path, strict=strict)
    with scratch_scope(spark):
        interactions_df = read_csv(
            spark, ratings_path, INTERACTIONS, get_quarantine_path("ratings")
        )
        truth_df = canonicalize_pairs(
            read_csv(spark, pairs_path, PAIRS, get_quarantine_path("pairs"))
        )
        report_df = lsh_quality.candidate_quality(
            RatingMatrix(get_distinct_interactions(interactions_df)),
            materialize(truth_df.distinct()),
            scheme,
        )
        return write_table(report_df, f"{output_path}/report")


def predict_ratings(
    spark: SparkSession,
    predictor: str,
    ratings_path: str,
    test_path: str,
    output_path: str,
    strict: bool = False,
    **options: float | None,
) -> PredictionResult:
    """Run one predictor on the test set and write its sorted ``predictions`` and ``report``.

    The ``options`` are population, amplification and n_nearest for ``user_based``; n_neighbors and
    k for ``item_based``; and n_factors, iterations, penalty and seed for ``model_based``.
    """
    holdout = _read_holdout(spark, ratings_path, test_path, output_path, strict)
    predictions_df = materialize_result(
        spark, partial(PREDICTORS[predictor], holdout, **options)
    )
    predictions_df = write_predictions(predictions_df, f"{output_path}/predictions")
    report_df = write_table(
        accuracy(predictions_df, holdout.truth), f"{output_path}/report"
    )
    return PredictionResult(predictions_df, report_df)


def compare_predictors(
    spark: SparkSession,
    ratings_path: str,
    test_path: str,
    output_path: str,
    strict: bool = False,
) -> DataFrame:
    """Run all predictors, writing each to its own subdirectory, and combine their reports.

    A rerun skips completed predictors as long as the input is unchanged.
    """
    holdout = _read_holdout(spark, ratings_path, test_path, output_path, strict)
    fingerprint = holdout.fingerprint()

    def is_up_to_date(report_path: str) -> bool:
        if not Folder(spark, report_path).is_complete():
            return False
        return spark.read.parquet(report_path).first().fingerprint == fingerprint

    def run_predictor(name: str, predictor_dir: str) -> None:
        predictions_df = materialize_result(spark, partial(PREDICTORS[name], holdout))
        write_predictions(predictions_df, f"{predictor_dir}/predictions")
        metadata_cols = [
            lit(name).alias("predictor"),
            expr(f"{fingerprint}L AS fingerprint"),
        ]
        accuracy(predictions_df, holdout.truth).select(
            *metadata_cols, "*"
        ).write.parquet(f"{predictor_dir}/report")

    def ensure_report(name: str) -> str:
        predictor_dir = f"{output_path}/{name}"
        finish_publishing(spark, predictor_dir)
        if not is_up_to_date(f"{predictor_dir}/report"):
            publish(spark, predictor_dir, partial(run_predictor, name))
        return f"{predictor_dir}/report"

    report_paths = run_concurrently(
        spark, *[partial(ensure_report, name) for name in PREDICTORS]
    )
    return spark.read.parquet(*report_paths).drop("fingerprint")


def audit_files(spark: SparkSession, ratings_path: str, output_path: str) -> DataFrame:
    """Write the valid and malformed line counts of each rating file to ``audit``."""
    audit_df = audit_lines(
        CsvFiles(scan_text(spark.read, ratings_path), RATINGS).numbered(), ["file"]
    )
    return write_table(audit_df, f"{output_path}/audit")


def load_rating_files(
    spark: SparkSession, ratings_path: str, output_path: str, strict: bool = False
) -> DataFrame:
    """Incrementally load new files into the typed ``ratings`` table."""
    parsed_df = CsvFiles(scan_text(spark.read, ratings_path), RATINGS).numbered()
    return load_rating_lines(parsed_df, output_path, strict=strict)


def load_pair_files(
    spark: SparkSession, pairs_path: str, output_path: str, strict: bool = False
) -> DataFrame:
    """Write deduplicated ground-truth pairs (smaller id first) with line counts to ``pairs``."""
    raw_pairs_df = read_csv(
        spark, pairs_path, PAIRS, _quarantine(output_path, "pairs", strict)
    )
    pairs_df = (
        canonicalize_pairs(raw_pairs_df)
        .groupBy(*ITEM_PAIR)
        .agg(expr("count(*) AS n_lines"))
    )
    return write_table(pairs_df, f"{output_path}/pairs")


def _read_holdout(
    spark: SparkSession,
    ratings_path: str,
    test_path: str,
    output_path: str,
    strict: bool,
) -> Holdout:
    def make_reader(path: str, name: str) -> Callable[[], DataFrame]:
        return partial(
            read_csv, spark, path, RATINGS, _quarantine(output_path, name, strict)
        )

    return Holdout(
        *run_concurrently(
            spark, make_reader(ratings_path, "ratings"), make_reader(test_path, "test")
        )
    )


def _quarantine(output_path: str, name: str, strict: bool) -> str | None:
    return None if strict else f"{output_path}/quarantine/{name}"
