"""The typed landing table for incoming rating files, with one row per valid line."""

from pyspark.sql import DataFrame

from corate.operators.skew import lookup_join
from corate.sources.csv_files import (
    RATINGS,
    raise_if_malformed,
    get_valid_rows,
    get_malformed_lines,
)
from corate.sources.sinks import append_batch, read_batches


def load_rating_lines(
    parsed_lines: DataFrame, folder: str, file: str = "file", strict: bool = False
) -> DataFrame:
    """Append ``parsed_lines`` from new files to ``<folder>/ratings`` and return that table.

    Malformed lines go to ``<folder>/quarantine``; with ``strict`` they fail the load before
    anything is written. Each file, identified by the ``file`` column, is loaded only once.
    """
    malformed_lines = get_malformed_lines(parsed_lines, RATINGS)
    if strict:
        raise_if_malformed(malformed_lines)
    _append_new_files(malformed_lines, f"{folder}/quarantine", file)
    return _append_new_files(get_valid_rows(parsed_lines), f"{folder}/ratings", file)


def _append_new_files(rows: DataFrame, path: str, file: str) -> DataFrame:
    existing_rows = read_batches(rows.sparkSession, path, rows.schema)
    if existing_rows.inputFiles():
        rows = lookup_join(
            rows, existing_rows.select(file).distinct(), [file], "left_anti"
        )
    append_batch(rows, path)
    return read_batches(rows.sparkSession, path, existing_rows.schema)
