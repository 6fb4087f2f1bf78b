"""Command-line interface: one subcommand per file-based job, plus ``query`` for named queries."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from corate import jobs
from corate.plans import (
    ensembles,
    evaluation,
    factors,
    files,
    hashing,
    prediction,
    ratings,
    similarity,
    streams,
)
from corate.session import get_session
from corate.sources.sinks import write_table
from corate.sources.text_files import scan_text
from corate.streaming.ratings import RatingFilesJob

QUERY_MODULES = (
    files,
    ratings,
    hashing,
    similarity,
    prediction,
    evaluation,
    factors,
    ensembles,
    streams,
)

_PATH_HELP = {
    "ratings_path": "file or folder of user,item,rating lines, each file with a header",
    "test_path": "the held-out ratings, in the same form",
    "pairs_path": "file or folder of item,item lines without a header",
    "output_path": "folder for the results",
    "data_dir": "folder of the input tables",
}


def get_query_registry() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(_build_parser().parse_args(argv))
    handler = arguments.pop("run")
    handler(get_session(), **arguments).show()


def _predict(spark: SparkSession, options: dict, **arguments: str | bool) -> DataFrame:
    """Predict the test ratings; write sorted predictions and an accuracy report."""
    return jobs.predict_ratings(spark, **arguments, **options).report


def _watch(
    spark: SparkSession, ratings_path: str, output_path: str, every: str | None
) -> DataFrame:
    """Incrementally merge new rating files into a table with one rating per key."""
    job = RatingFilesJob(spark, output_path)
    stream_df = scan_text(spark.readStream, ratings_path)
    if every is None:
        return job.catch_up(stream_df)
    job.start(stream_df, every=every)
    spark.streams.awaitAnyTermination()
    return job.result()


def _query(
    spark: SparkSession, name: str, data_dir: str, output_path: str
) -> DataFrame:
    """Run a named query over a directory of tables and write its result."""
    query = get_query_registry()[name]
    accepts_output_dir = "output_dir" in inspect.signature(query).parameters
    result = (
        query(spark, data_dir, output_path)
        if accepts_output_dir
        else query(spark, data_dir)
    )
    return write_table(result, f"{output_path}/result")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="corate")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[..., DataFrame]
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(handler).splitlines()[0].replace("``", "'")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        return subparser

    def add_path_args(
        subparser: argparse.ArgumentParser, *inputs: str, strict: bool = True
    ) -> None:
        for name in (*inputs, "output_path"):
            subparser.add_argument(name, help=_PATH_HELP[name])
        if strict:
            subparser.add_argument(
                "--strict", action="store_true", help="fail on a malformed line"
            )

    similar_parser = add_command("similar-items", jobs.find_similar_items)
    add_path_args(similar_parser, "ratings_path")
    similar_parser.add_argument(
        "--threshold", type=float, default=jobs.SIMILARITY_THRESHOLD
    )

    predict_parser = add_command("predict", _predict)
    predict_parser.add_argument("predictor", choices=list(jobs.PREDICTORS))
    add_path_args(predict_parser, "ratings_path", "test_path")
    predict_parser.add_argument(
        "--options",
        type=json.loads,
        default={},
        help='such as {"population": null} or {"k": 5}',
    )

    add_path_args(
        add_command("compare", jobs.compare_predictors), "ratings_path", "test_path"
    )
    add_path_args(
        add_command("candidate-quality", jobs.measure_candidates),
        "ratings_path",
        "pairs_path",
    )
    add_path_args(add_command("audit", jobs.audit_files), "ratings_path", strict=False)
    add_path_args(add_command("load-ratings", jobs.load_rating_files), "ratings_path")
    add_path_args(add_command("load-pairs", jobs.load_pair_files), "pairs_path")

    watch_parser = add_command("watch-ratings", _watch)
    add_path_args(watch_parser, "ratings_path", strict=False)
    watch_parser.add_argument(
        "--every", help="keep running and look this often, such as '5 minutes'"
    )

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=sorted(get_query_registry()), metavar="name", help="%(choices)s"
    )
    add_path_args(query_parser, "data_dir", strict=False)
    return parser
