"""Numeric expressions for ratings, scores and weights."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, log, when

# The rating scale, in stars.
MIN_RATING = 0.0
MAX_RATING = 5.0

# Scores and weights are rounded to this many decimals so that floating-point summation order
# cannot affect tie-breaking. Rankings and error buckets compare at the coarser precision.
DECIMALS = 9
COARSE_DECIMALS = 6
TOLERANCE = 10.0**-DECIMALS


def is_finite(value: str) -> Column:
    """Return true for finite numbers and false for null, NaN and infinities."""
    return expr(
        f"{value} IS NOT NULL AND {value} > double('-inf') AND {value} < double('inf')"
    )


def finite_or_null(value: str) -> Column:
    return when(is_finite(value), expr(value))


def clamp_rating(score: str) -> Column:
    """Clamp a score to the rating scale, preserving nulls."""
    clamped = f"least(greatest({score}, {MIN_RATING}D), {MAX_RATING}D)"
    return expr(f"IF(({score}) IS NULL, NULL, {clamped})")


def round_decimals(value: Column | str, decimals: int = DECIMALS) -> Column:
    return F.round(expr(value) if isinstance(value, str) else value, decimals)


def amplify(weight: str, power: float) -> Column:
    """Apply case amplification: raise a weight's magnitude to ``power`` and keep its sign."""
    return expr(f"{weight} * pow(abs({weight}), {power - 1}D)")


def inverse_user_frequency(n_raters: str, population: Column | int) -> Column:
    """Compute an item's inverse user frequency: ln(population / n_raters)."""
    return log(lit(population) / expr(n_raters))


def root_mean_square(error: str) -> Column:
    """Aggregate errors into their root mean square, ignoring nulls."""
    return expr(f"sqrt(avg(({error}) * ({error})))")


def unordered_pair_count(n_ordered: str) -> Column:
    """Aggregate ordered pair counts into an unordered count, using decimals to avoid overflow."""
    return expr(f"coalesce(sum(CAST({n_ordered} AS decimal(28))), 0) DIV 2")


def dot(left: str, right: str, length: int) -> Column:
    """Compute the dot product of two arrays, unrolled so that it can use codegen."""
    return expr(" + ".join(f"{left}[{i}] * {right}[{i}]" for i in range(length)))


def jaccard(
    n_common: str = "n_common", size_a: str = "size_a", size_b: str = "size_b"
) -> Column:
    """Compute Jaccard similarity (intersection over union), or null if both sets are empty."""
    return expr(f"try_divide({n_common}, {size_a} + {size_b} - {n_common})")
