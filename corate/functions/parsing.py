"""Strict parsing of CSV fields. A plain cast would also accept ' 7', '7.0', '4d' or 'NaN'."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from corate.functions.numeric import finite_or_null

ID_PATTERN = r"\A[+-]?[0-9]+\z"
RATING_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def parse_id(text: str) -> Column:
    """Parse optionally signed ASCII digits as a bigint; return null if invalid or out of range."""
    return when(expr(text).rlike(ID_PATTERN), expr(f"try_cast({text} AS BIGINT)"))


def parse_rating(text: str) -> Column:
    """Parse a finite ASCII decimal number, allowing surrounding spaces; return null if invalid."""
    return when(
        expr(text).rlike(RATING_PATTERN), finite_or_null(f"try_cast({text} AS DOUBLE)")
    )
