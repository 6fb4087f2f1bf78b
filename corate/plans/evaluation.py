"""Queries that evaluate each scorer from its logged scores."""

from pyspark.sql import DataFrame, SparkSession

from corate.functions.numeric import round_decimals
from corate.operators import evaluation
from corate.operators.matrix import KEY
from corate.operators.scores import rescale, compute_score_range
from corate.plans.dataset import Dataset


def accuracy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorer's test set coverage, absolute error histogram and RMSE."""
    dataset = Dataset(spark, data_dir)
    return evaluation.accuracy(dataset.scores(), dataset.truth(), by=["scorer"])


def score_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorer's minimum and maximum score, to show whether it needs rescaling."""
    return compute_score_range(Dataset(spark, data_dir).scores(), "score", by="scorer")


def rescale_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each scorer's scores to the rating scale, both by clamping and by min-max scaling."""
    return rescale(Dataset(spark, data_dir).scores(), "score", by="scorer").select(
        "scorer",
        *KEY,
        round_decimals("prediction").alias("clamped"),
        round_decimals("rescaled").alias("rescaled"),
    )


def worst_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorer's 100 predictions with the largest absolute error."""
    dataset = Dataset(spark, data_dir)
    return evaluation.largest_errors(dataset.scores(), dataset.truth())


def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorer's error, bucketed by the user's and the item's training rating counts."""
    dataset = Dataset(spark, data_dir)
    return evaluation.errors_by_support(
        dataset.scores(), dataset.truth(), dataset.train()
    )


def scorer_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of scorers on the test keys that both scored."""
    dataset = Dataset(spark, data_dir)
    return evaluation.head_to_head(dataset.scores(), dataset.truth())


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorer's NDCG@10 on held-out items, averaged over users."""
    dataset = Dataset(spark, data_dir)
    return evaluation.mean_ndcg(dataset.scores(), dataset.truth())


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear score-to-rating calibration per scorer and report the RMSE before and after."""
    dataset = Dataset(spark, data_dir)
    return evaluation.calibrate(dataset.scores(), dataset.truth())
