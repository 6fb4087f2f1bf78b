"""Tests for file I/O and the jobs and CLI commands built on it."""

import gzip
from math import sqrt

import pytest
from pytest import approx

from corate import cli, jobs, storage
from corate.plans import files, ratings
from corate.plans.files_sql import FILE_SPLIT_CTE
from corate.sources.csv_files import (
    INTERACTIONS,
    PAIRS,
    RATINGS,
    MalformedInputError,
    read_csv,
)
from corate.sources.sinks import (
    finish_publishing,
    publish,
    write_predictions,
    write_table,
)
from corate.sources.text_files import read_lines
from corate.storage import Folder
from tests.support import (
    make_df,
    fetch_sql_rows,
    collect_sorted_rows,
    read_output_lines,
)
from tests.test_worked_example import HELD_OUT
from tests.test_worked_example import RATINGS as EXAMPLE


def write_csv_file(path, rows, *extra_lines):
    lines = [
        "user,item,rating",
        *(",".join(map(str, row)) for row in rows),
        *extra_lines,
    ]
    path.write_text("\n".join(lines))
    return str(path)


@pytest.fixture
def ratings_path(tmp_path):
    # The last line is intentionally malformed.
    return write_csv_file(
        tmp_path / "ratings.csv", EXAMPLE, "user,item,rating", "x,1,2"
    )


@pytest.fixture
def test_path(tmp_path):
    return write_csv_file(
        tmp_path / "test.csv", [row for row in EXAMPLE if row[:2] in HELD_OUT], "9,0,3"
    )


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


@pytest.mark.parametrize("mark", ["", "\ufeff"])
@pytest.mark.parametrize(
    "separator, ending", [("\n", "\n"), ("\n", ""), ("\r\n", "\r\n")]
)
def test_line_numbers_are_contiguous_across_file_splits(
    spark, tmp_path, mark, separator, ending
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "97")
    lines = [f"{mark}first"] + ["é" * (n % 7) for n in range(100)]
    (tmp_path / "lines.txt").write_bytes((separator.join(lines) + ending).encode())
    numbered_df = read_lines(session, str(tmp_path)).drop("file")
    assert collect_sorted_rows(numbered_df) == list(enumerate(lines, 1))


def test_read_csv_handles_headers_per_file_and_validates_per_layout(
    spark, tmp_path, output
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    # Synthetic files with intentionally malformed lines.
    (input_dir / "a.csv").write_text(
        "U,I,R\n1,2,3,more\nU,I,R\nu,i,r\n\n4,5\n6,7,n/a\n"
    )
    (input_dir / "b.csv.gz").write_bytes(gzip.compress(b"1,1,1\n+8,009, 2.5 \n1,1,1\n"))

    assert collect_sorted_rows(
        read_csv(spark, str(input_dir), RATINGS, str(output))
    ) == [(1, 2, 3.0), (8, 9, 2.5)]
    assert collect_sorted_rows(
        spark.read.parquet(str(output)).select("line_no", "line", "reason")
    ) == [
        (4, "u,i,r", "invalid id"),
        (5, "", "too few fields"),
        (6, "4,5", "too few fields"),
        (7, "6,7,n/a", "invalid rating"),
    ]
    keys = [(1, 2), (4, 5), (6, 7), (8, 9)]
    assert (
        collect_sorted_rows(read_csv(spark, str(input_dir), INTERACTIONS, str(output)))
        == keys
    )
    assert collect_sorted_rows(read_csv(spark, str(input_dir), PAIRS, str(output))) == [
        (1, 1),
        (1, 1),
        *keys,
    ]


def test_predictions_are_sorted_numerically_across_part_files(spark, output):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    rows = [(user, item, 0.5) for user in range(-3, 12) for item in (2, 10)]
    write_predictions(
        make_df(session, rows[::-1]).toDF("user_id", "item_id", "prediction"),
        str(output),
    )
    assert len(list(output.glob("part-*"))) > 1
    assert read_output_lines(output) == [f"{user},{item},0.5" for user, item, _ in rows]


def test_rerun_overwrites_output_only_on_success(spark, output):
    def failing_write(path):
        spark.range(9).write.parquet(path)
        raise OSError("made-up failure")

    write_table(spark.range(1), str(output))
    assert write_table(spark.range(2), str(output)).count() == 2
    with pytest.raises(OSError):
        publish(spark, str(output), failing_write)
    assert spark.read.parquet(str(output)).count() == 2
    (backup_dir,) = (output.parent / "_replaced").iterdir()
    assert spark.read.parquet(str(backup_dir)).count() == 1


@pytest.mark.parametrize("n_moves, n_stopped", [(0, 9), (1, 9), (2, 1), (2, 9)])
def test_interrupted_publish_recovers_complete_output(
    spark, output, monkeypatch, n_moves, n_stopped
):
    original_move_to = Folder.move_to
    move_outcomes = iter([True] * n_moves + [False] * n_stopped)

    def move_or_raise(folder, path):
        if not next(move_outcomes, True):
            raise InterruptedError("made-up stop")
        original_move_to(folder, path)

    write_table(spark.range(1), str(output))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move_to", move_or_raise)
        write_table(spark.range(2), str(output))
    if (n_moves, n_stopped) != (2, 9):
        assert spark.read.parquet(str(output)).count() == 1
    finish_publishing(spark, str(output))
    assert spark.read.parquet(str(output)).count() == (2 if n_moves else 1)


def test_failed_first_write_leaves_no_output(spark, output):
    def failing_write(path):
        spark.range(9).write.parquet(path)
        raise OSError("made-up failure")

    with pytest.raises(OSError):
        publish(spark, str(output), failing_write)
    assert not output.exists()


def test_job_materializes_few_tables_and_omits_raw_text_of_valid_lines(
    spark, tmp_path, test_path, monkeypatch
):
    original_store = storage._store
    contents_by_path = {}

    def store_spy(df, path):
        stored_df = original_store(df, path)
        contents_by_path[path] = str(stored_df.collect())
        return stored_df

    monkeypatch.setattr(storage, "_store", store_spy)
    reviews_path = write_csv_file(
        tmp_path / "ratings.csv", [(*row, "a made-up review") for row in EXAMPLE]
    )
    jobs.predict_ratings(
        spark, "item_based", reviews_path, test_path, f"{tmp_path}/output"
    )
    assert len(contents_by_path) <= 12 and not any(
        "review" in contents for contents in contents_by_path.values()
    )
    assert sum(Folder(spark, path).exists() for path in contents_by_path) <= 4


def test_renumbered_ratings_map_back_to_original_ids(spark, odd_dir, output):
    rows = collect_sorted_rows(ratings.renumber_ids(spark, odd_dir, str(output)))
    users, items, rating_rows = (
        collect_sorted_rows(spark.read.parquet(f"{output}/{name}"))
        for name in ("users", "items", "ratings")
    )
    assert rating_rows == rows and [index for _, index in users] == list(
        range(len(users))
    )
    assert {row[0:3:2] for row in rows} == set(users) and {
        row[1:4:2] for row in rows
    } == set(items)


def test_latest_rating_holdout_writes_test_files(spark, odd_dir, output):
    latest_df = ratings.latest_rating_holdout(spark, odd_dir, str(output))
    written_df = read_csv(spark, f"{output}/test", RATINGS, quarantine=None)
    assert (
        collect_sorted_rows(written_df)
        == collect_sorted_rows(latest_df.select(*written_df.columns))
        != []
    )


def test_predictor_comparison_metrics_match_written_predictions(
    spark, sample_dir, output
):
    reports = collect_sorted_rows(
        files.predictor_comparison(spark, sample_dir, str(output))
    )
    true_ratings = {
        row[:2]: row[2]
        for row in fetch_sql_rows(sample_dir, f"WITH {FILE_SPLIT_CTE} FROM held")
    }
    assert [report[0] for report in reports] == sorted(jobs.PREDICTORS)
    for name, n_test, n_scored, *counts, rmse in reports:
        lines = [
            line.split(",") for line in read_output_lines(output / name / "predictions")
        ]
        squared_errors = [
            (true_ratings[int(user), int(item)] - float(value)) ** 2
            for user, item, value in lines
        ]
        assert (n_test, n_scored, sum(counts)) == (
            len(true_ratings),
            len(lines),
            len(lines),
        )
        assert rmse == approx(sqrt(sum(squared_errors) / len(lines)))


def test_scorer_partition_names_are_unique_ignoring_case(spark, odd_dir, output):
    scorers_df = (
        files.export_prediction_files(spark, odd_dir, str(output))
        .select("scorer")
        .distinct()
    )
    partition_names = {
        folder.name.lower() for folder in output.glob("delivery/predictions/scorer=*")
    }
    assert len(partition_names) == scorers_df.count() == 8


def test_strict_job_publishes_nothing_on_malformed_input(
    spark, ratings_path, test_path, output
):
    for run_job in (
        lambda: jobs.find_similar_items(spark, ratings_path, str(output), strict=True),
        lambda: jobs.load_rating_files(spark, ratings_path, str(output), strict=True),
        lambda: jobs.load_pair_files(spark, test_path, str(output), strict=True),
        lambda: jobs.measure_candidates(
            spark, test_path, ratings_path, str(output), strict=True
        ),
        lambda: jobs.compare_predictors(
            spark, test_path, ratings_path, str(output), strict=True
        ),
    ):
        with pytest.raises(MalformedInputError, match="invalid id"):
            run_job()
        assert not output.exists()


def test_file_load_is_idempotent(spark, tmp_path, ratings_path, test_path, output):
    assert jobs.load_rating_files(spark, ratings_path, str(output)).count() == len(
        EXAMPLE
    )
    loaded_df = jobs.load_rating_files(spark, f"{tmp_path}/*.csv", str(output))
    assert loaded_df.count() == len(EXAMPLE) + len(HELD_OUT) + 1
    assert spark.read.parquet(f"{output}/quarantine/*").count() == 1


def test_compare_predictors_resumes_and_matches_written_predictions(
    spark, ratings_path, test_path, output, monkeypatch
):
    def run_comparison():
        return collect_sorted_rows(
            jobs.compare_predictors(spark, ratings_path, test_path, str(output))
        )

    def failing_predictor(holdout):
        raise InterruptedError("made-up stop")

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setitem(jobs.PREDICTORS, "model_based", failing_predictor)
        run_comparison()
    monkeypatch.setitem(jobs.PREDICTORS, "user_based", failing_predictor)
    monkeypatch.setitem(jobs.PREDICTORS, "item_based", failing_predictor)
    reports = run_comparison()

    true_ratings = [row[2] for row in EXAMPLE if row[:2] in HELD_OUT]
    assert [report[0] for report in reports] == sorted(jobs.PREDICTORS)
    for name, *report in reports:
        lines = read_output_lines(output / name / "predictions")
        errors = [
            abs(rating - float(line.split(",")[2]))
            for rating, line in zip(true_ratings, lines)
        ]
        counts = [
            sum(min(int(error), 4) == bucket for error in errors) for bucket in range(5)
        ]
        assert report == [
            6,
            5,
            *counts,
            approx(sqrt(sum(error**2 for error in errors) / 5)),
        ]

    write_csv_file(output.parent / "test.csv", EXAMPLE[:2])
    with pytest.raises(InterruptedError):
        run_comparison()


def test_similar_items_command(spark, ratings_path, output):
    cli.main(["similar-items", ratings_path, str(output), "--threshold", "0.75"])
    assert read_output_lines(output / "pairs") == [f"0,1,{5 / 6}", "1,2,0.8", "1,3,0.8"]


def test_audit_command(spark, ratings_path, output):
    cli.main(["audit", ratings_path, str(output)])
    audit_df = spark.read.parquet(f"{output}/audit").drop("file")
    assert collect_sorted_rows(audit_df) == [
        (len(EXAMPLE) + 3, 2, 0, 1, 0, len(EXAMPLE), False)
    ]


def test_predict_command(spark, ratings_path, test_path, output, capsys):
    cli.main(["predict", "user_based", ratings_path, test_path, str(output)])
    assert read_output_lines(output / "predictions")[:4] == [
        "1,0,5.0",
        "1,1,5.0",
        "2,4,3.0",
        "4,0,0.0",
    ]
    assert "3.0311" in capsys.readouterr().out


def test_predict_command_accepts_options(spark, ratings_path, test_path, output):
    options = ["--options", '{"population": null}']
    cli.main(["predict", "user_based", ratings_path, test_path, str(output), *options])
    assert read_output_lines(output / "predictions")[0] == "1,0,1.666666667"


def test_query_command(spark, odd_dir, output):
    cli.main(["query", "canonical_ratings", odd_dir, str(output)])
    result_df, quarantine_df = (
        spark.read.parquet(f"{output}/{name}") for name in ("result", "quarantine")
    )
    n_valid = result_df.selectExpr("sum(n_rows)").first()[0]
    assert (
        n_valid + quarantine_df.count()
        == spark.read.parquet(f"{odd_dir}/ratings.parquet").count()
    )
