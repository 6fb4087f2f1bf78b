"""Positional CSV reader that splits on every comma, without quote handling, and ignores extra fields.

The first line of a file is treated as its header regardless of content, as is any identical line.
Spark's CSV reader is unsuitable here: it silently skips blank lines and provides no line numbers.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, split, when, xxhash64
from pyspark.sql.types import DoubleType, LongType, StructType

from corate.functions.parsing import parse_id, parse_rating
from corate.functions.structure import evaluate_once
from corate.sources.sinks import write_table
from corate.sources.text_files import BYTE_ORDER_MARK, StagedLines, scan_text

STATUS_VALID = "good"
STATUS_TOO_FEW_FIELDS = "too few fields"
STATUS_INVALID_ID = "invalid id"
STATUS_INVALID_RATING = "invalid rating"

_FIELD_RULES = {
    LongType(): (parse_id, STATUS_INVALID_ID),
    DoubleType(): (parse_rating, STATUS_INVALID_RATING),
}

# Whether a line equals its file's first line, whose byte order mark (BOM) the scan strips.
_MATCHES_FIRST_LINE = f"""(sequence = first_sequence OR first_digest = CASE
    WHEN NOT is_marked THEN digest
    WHEN startswith(line, '{BYTE_ORDER_MARK}') THEN xxhash64(substr(line, 2)) END) IS TRUE"""


class MalformedInputError(ValueError):
    """Raised in strict mode when a line does not match the layout."""


@dataclass(frozen=True)
class Layout:
    """The schema of a line's leading fields, and whether files start with a header."""

    schema: StructType
    has_header: bool


RATINGS = Layout(
    StructType().add("user_id", "long").add("item_id", "long").add("rating", "double"),
    True,
)
INTERACTIONS = Layout(StructType().add("user_id", "long").add("item_id", "long"), True)
PAIRS = Layout(StructType().add("item_a", "long").add("item_b", "long"), False)


def parse_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse ``line`` into the layout's columns and a ``status``: valid, or the first error."""
    status = when(expr(f"size(fields) < {len(layout.schema)}"), STATUS_TOO_FEW_FIELDS)
    parsed_columns = {}
    for position, field in enumerate(layout.schema):
        parse, error_status = _FIELD_RULES[field.dataType]
        parsed_columns[field.name] = parse(f"get(fields, {position})")
        status = status.when(isnull(field.name), error_status)
    return (
        lines.withColumn("fields", split("line", ",", len(layout.schema) + 1))
        .select("*", evaluate_once(parsed_columns))
        .select("*", evaluate_once({"status": status.otherwise(STATUS_VALID)}))
        .drop("fields")
    )


class CsvFiles:
    """CSV lines from ``scan_text``, parsed once during the scan.

    Valid lines drop their raw text and keep a hash for header detection. They are never shuffled,
    and line numbers are computed only for the lines that need them.
    """

    def __init__(self, raw_lines: DataFrame, layout: Layout):
        def parse_and_compact(lines: DataFrame) -> DataFrame:
            is_valid = col("status") == STATUS_VALID
            compact_columns = {
                "digest": xxhash64("line"),
                "line": when(~is_valid, col("line")),
            }
            return parse_lines(lines, layout).withColumns(
                compact_columns | {"is_good": is_valid}
            )

        self._layout = layout
        self._staged = StagedLines(
            raw_lines, parse_and_compact, openings=["is_good", "digest"]
        )

    def rows(self) -> DataFrame:
        """Return the layout's columns for valid, non-header lines.

        A real header fails validation, so only files whose first line is valid need further
        filtering. If there are no such files, the rows come directly from the scan.
        """
        valid_lines = self._staged.lines.where("is_good")
        if self._suspects is not None:
            valid_lines = self._staged.with_file(valid_lines, self._suspects).where(
                f"NOT ({_MATCHES_FIRST_LINE})"
            )
        return valid_lines.select(*self._layout.schema.names)

    def malformed(self) -> DataFrame:
        """Return (file, line_no, line, reason) for invalid, non-header lines."""
        rows = self._staged.lines.where("NOT is_good")
        if not self._layout.has_header and self._suspects is not None:
            first_block_lines = self._staged.with_file(
                self._staged.lines.where("block = 0"), self._suspects
            )
            rows = rows.union(
                first_block_lines.where("sequence = first_sequence").select(
                    *rows.columns
                )
            )
        return get_malformed_lines(self._described(rows), self._layout)

    def numbered(self) -> DataFrame:
        """Return file, line_no, line, the layout's columns, status and is_header for every line."""
        return self._described(self._staged.lines)

    @cached_property
    def _suspects(self) -> DataFrame | None:
        """Files whose first line parses as valid but is a header or had a BOM, or None."""
        exclusion_condition = "true" if self._layout.has_header else "is_marked"
        files = self._staged.files.where(f"first_is_good AND {exclusion_condition}")
        return None if files.isEmpty() else files

    def _described(self, rows: DataFrame) -> DataFrame:
        """Add line metadata. A line invalid only due to a BOM is rebuilt from its parsed fields."""
        fields = self._layout.schema.names
        has_bom = "line_no = 1 AND is_marked"
        line_with_bom = f"'{BYTE_ORDER_MARK}' || coalesce(line, concat_ws(',', {', '.join(fields)}))"
        return self._staged.numbered(rows).selectExpr(
            "file",
            "line_no",
            f"IF({has_bom}, {line_with_bom}, line) AS line",
            *fields,
            f"IF({has_bom} AND status != '{STATUS_TOO_FEW_FIELDS}', '{STATUS_INVALID_ID}', status) AS status",
            f"{self._layout.has_header} AND {_MATCHES_FIRST_LINE} AS is_header",
        )


def get_valid_rows(parsed_lines: DataFrame) -> DataFrame:
    valid_lines = parsed_lines.where(f"status = '{STATUS_VALID}' AND NOT is_header")
    return valid_lines.drop("line", "status", "is_header")


def get_malformed_lines(parsed_lines: DataFrame, layout: Layout) -> DataFrame:
    """Return invalid, non-header lines with their location and rejection ``reason``."""
    malformed_lines = parsed_lines.where(
        f"status != '{STATUS_VALID}' AND NOT is_header"
    )
    return malformed_lines.drop(*layout.schema.names, "is_header").withColumnRenamed(
        "status", "reason"
    )


def raise_if_malformed(malformed_lines: DataFrame) -> None:
    example = malformed_lines.drop("line").first()
    if example:
        raise MalformedInputError(f"Malformed line: {example.asDict()}")


def read_csv(
    spark: SparkSession, path: str, layout: Layout, quarantine: str | None
) -> DataFrame:
    """Read the valid rows from a file or folder.

    Malformed lines are written to the ``quarantine`` folder. If it is None, the read is strict and
    any malformed line raises ``MalformedInputError``.
    """
    files = CsvFiles(scan_text(spark.read, path), layout)
    if quarantine is None:
        raise_if_malformed(files.malformed())
    else:
        write_table(files.malformed(), quarantine)
    return files.rows()


def audit_lines(parsed_lines: DataFrame, file_columns: list[str]) -> DataFrame:
    """Count lines by status for each rating file, identified by ``file_columns``.

    ``header_lost`` flags files whose first line is a valid rating that gets dropped as the header.
    """
    status_by_column = {
        "n_short": STATUS_TOO_FEW_FIELDS,
        "n_bad_id": STATUS_INVALID_ID,
        "n_bad_rating": STATUS_INVALID_RATING,
        "n_good": STATUS_VALID,
    }
    return parsed_lines.groupBy(*file_columns).agg(
        expr("count(*) AS n_lines"),
        expr("count_if(is_header) AS n_header"),
        *[
            expr(f"count_if(NOT is_header AND status = '{status}') AS {name}")
            for name, status in status_by_column.items()
        ],
        expr(f"bool_or(is_header AND status = '{STATUS_VALID}') AS header_lost"),
    )
