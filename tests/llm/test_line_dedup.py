"""Test line deduplication against a dictionary-based reference, and sorted-run maintenance."""

import random
from hashlib import sha256

import pytest

from corate.llm import queries_sql
from corate.llm.line_dedup import dedup_lines
from corate.llm.line_index import LineIndex
from corate.llm.queries import repeated_line_removal
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_DOCS,
    documents,
    sort_nulls_first,
    run_sql,
    read_table_rows,
    reference_line_dedup,
)
from tests.support import assert_same_table, make_df, collect_sorted_rows

LINE_OWNERS_SCHEMA = "line_hash binary, doc_id bigint"


def test_query_matches_brute_force_and_sql(spark, sample_dir):
    expected = run_sql(sample_dir, queries_sql.REPEATED_LINE_REMOVAL)
    assert sum(expected["n_dropped"].to_pylist()) > 0
    result_df = repeated_line_removal(spark, sample_dir)
    assert_same_table(result_df.toArrow(), expected)
    reference_rows = reference_line_dedup(
        read_table_rows(sample_dir, "documents", "doc_id", "text")
    )
    hashed_rows = [
        (n, *counts, sha256(text.encode()).hexdigest())
        for n, text, *counts in reference_rows
    ]
    assert collect_sorted_rows(result_df) == sorted(hashed_rows)


@pytest.mark.parametrize("n_batches", [1, 5])
def test_handles_key_normalization_thresholds_and_edge_cases_for_any_batch_count(
    strained, n_batches
):
    rng = random.Random(0)
    common_lines = [
        "A line that is everywhere",
        "\t a LINE that is everywhere\r",
        "",
        "🙂" * 19,
        "🙂" * 20,
    ]
    common_lines += [
        "É is not lowered in this line",
        "é is not lowered in this line",
        "\xa0" + "x" * 19,
    ]
    rare_lines = [f"a rarer line with the number {n}" for n in range(120)]
    rows = [
        (n, "\n".join(rng.choices(common_lines, k=3) + rng.choices(rare_lines, k=4)))
        for n in range(80)
    ]
    rows += [
        (None, rows[3][1]),
        rows[5],
        (81, "only this document has it\n" * 5),
        *EDGE_CASE_DOCS,
    ]
    rows += [
        (82, "\n".join(f"line {n % 9_000} of a very long text" for n in range(20_000)))
    ]
    result_df = dedup_lines(documents(strained, rows), n_batches=n_batches)
    expected = sort_nulls_first(reference_line_dedup(rows))
    actual = collect_sorted_rows(result_df.select("row.*", "n_lines", "n_dropped"))
    assert actual == [
        (*row[:2], *CONFLICTING_COLUMN_NAMES, *row[2:]) for row in expected
    ]


def test_index_compacts_runs_and_skips_redundant_entries(spark, tmp_path):
    def add_batch(*rows):
        index = LineIndex(spark, str(tmp_path), min_docs=3, fanout=2)
        index.add(make_df(spark, rows, LINE_OWNERS_SCHEMA))
        return index

    add_batch((b"a", 5), (b"b", 1))
    index = add_batch((b"a", 9), (b"a", 7), (b"b", 2))
    assert [run[:3] for run in index.runs()] == [(0, 2, 1)]
    assert collect_sorted_rows(index.repeated()) == [(b"a", 9)]

    # Simulate a directory left behind by an interrupted write.
    (tmp_path / "run-2-3-0-8-3-1").mkdir()
    index = add_batch((b"a", 3), (b"a", 9), (b"b", 2), (b"c", 4))
    latest_run_df = spark.read.parquet(str(tmp_path / index.runs()[-1].name))
    assert collect_sorted_rows(latest_run_df) == [(b"c", 4, 1)]

    index = add_batch((b"a", 11), (b"b", 0))
    assert [run[:3] for run in index.runs()] == [(0, 4, 2)]
    compacted_df = spark.read.parquet(str(tmp_path / index.runs()[0].name)).where(
        "line_hash = X'61'"
    )
    assert collect_sorted_rows(compacted_df) == [
        (b"a", 7, 3),
        (b"a", 9, 2),
        (b"a", 11, 1),
    ]
    assert collect_sorted_rows(index.repeated()) == [(b"a", 11), (b"b", 2)]
    assert not [
        table for table in spark.catalog.listTables() if "line_run" in table.name
    ]
    with pytest.raises(ValueError, match="another min_docs"):
        LineIndex(spark, str(tmp_path), min_docs=2)


def test_sort_merge_join_does_not_shuffle_stored_run(spark, tmp_path, capsys):
    index = LineIndex(spark, str(tmp_path), 3)
    batch_df = make_df(spark, [(b"a", 1)], LINE_OWNERS_SCHEMA)
    index.add(batch_df)
    batch_df.join(
        index._read(*index.runs()).hint("merge"), "line_hash", "left_anti"
    ).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and plan.count("Exchange") == 1


def test_empty_table(spark):
    assert dedup_lines(documents(spark, []), n_batches=2).count() == 0
