"""Test the CSV reader against line-by-line parsing, and check its query plans for valid rows.

The input files are synthetic and contain deliberately malformed lines.
"""

import bz2
import gzip
import re

import pytest

from corate.settings import BROADCAST_BLOCKS
from corate.sources.csv_files import INTERACTIONS, PAIRS, RATINGS, CsvFiles, read_csv
from corate.sources.text_files import scan_text
from tests.support import collect_sorted_rows

FIRST_LINES = ["u,i,r", "\ufeffu,i,r", "1,2,3", "\ufeff1,2,3", "1,2,3,a review", ""]


def write_input_files(folder, first_lines):
    """Write CSV files in which every possible first line is repeated in every block."""
    folder.mkdir()
    body = [
        line
        for n in range(12)
        for line in (f"{n},7,4", f"{n},7", f"{n};7", *FIRST_LINES)
    ]
    files = {
        f"{n}.csv": [first_line, *body] for n, first_line in enumerate(first_lines)
    }
    for name, lines in files.items():
        (folder / name).write_text("\n".join(lines) + "\n")
    return files


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "layout, broadcast", [(RATINGS, 999), (INTERACTIONS, 0), (PAIRS, 0), (PAIRS, 999)]
)
def test_headers_and_line_numbers_are_correct_across_blocks(
    spark, tmp_path, layout, broadcast
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "150")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(BROADCAST_BLOCKS.key, str(broadcast))
    n_columns = len(layout.schema)
    valid_rows = []
    malformed_lines = []
    for name, lines in write_input_files(tmp_path / "in", FIRST_LINES).items():
        for line_no, line in enumerate(lines, 1):
            if layout.has_header and line == lines[0]:
                continue
            if re.match(rf"(\d+(,|$)){{{n_columns}}}", line):
                valid_rows.append(tuple(map(int, line.split(",")[:n_columns])))
            else:
                malformed_lines.append((name, line_no))

    df = read_csv(session, f"{tmp_path}/in", layout, f"{tmp_path}/quarantine")
    assert collect_sorted_rows(df) == sorted(valid_rows)
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert (
        collect_sorted_rows(
            quarantine_df.selectExpr("substring_index(file, '/', -1)", "line_no")
        )
        == malformed_lines
    )


@pytest.mark.parametrize("layout", [RATINGS, INTERACTIONS, PAIRS])
def test_valid_rows_are_never_shuffled(unbroadcast, tmp_path, capsys, layout):
    write_input_files(tmp_path / "in", FIRST_LINES)
    files = CsvFiles(scan_text(unbroadcast.read, f"{tmp_path}/in"), layout)
    assert not re.search(r"\bExchange|Sort|shift", get_query_plan(files.rows(), capsys))
    assert not re.search(r"\bExchange|Sort", get_query_plan(files.numbered(), capsys))


@pytest.mark.parametrize(
    "layout, firsts", [(RATINGS, FIRST_LINES[:2]), (PAIRS, FIRST_LINES[:3])]
)
def test_valid_rows_of_typical_files_require_no_join(
    unbroadcast, tmp_path, capsys, layout, firsts
):
    write_input_files(tmp_path / "in", firsts)
    df = read_csv(unbroadcast, f"{tmp_path}/in", layout, f"{tmp_path}/quarantine")
    assert not re.search("Exchange|Join", get_query_plan(df, capsys))


def test_compressed_file_size_does_not_trigger_bom_detection(spark, tmp_path):
    content = b"1,2\n" + b"3,4\n" * 30
    # Pad the filename in the gzip header so the file is three bytes (a BOM) longer than its content.
    name = "x" * (len(content) + 2 - len(gzip.compress(content)))
    with open(tmp_path / "a.csv.gz", "wb") as file, gzip.GzipFile(
        name, "wb", 9, file
    ) as gzip_file:
        gzip_file.write(content)
    assert (tmp_path / "a.csv.gz").stat().st_size == len(content) + 3
    (tmp_path / "b.csv.bz2").write_bytes(bz2.compress(b"5,6\n"))
    df = read_csv(spark, str(tmp_path), PAIRS, quarantine=None)
    assert collect_sorted_rows(df) == [(1, 2), *[(3, 4)] * 30, (5, 6)]
