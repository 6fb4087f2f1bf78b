"""Pearson correlation of paired ratings, computed from their moments.

Central moments remain numerically stable when a user's ratings have low variance. Spark's ``corr``
is unsuitable: it fails when either input is constant and cannot be updated incrementally.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from corate.functions.numeric import DECIMALS

# A standard deviation this small relative to the mean is rounding error on a constant input.
NOISE_TOLERANCE = 1e-12


def initial_moments() -> dict[str, Column]:
    """Return the moment columns initialized to zero."""
    moment_cols = ["mean_a", "mean_b", "spread_a", "spread_b", "co_spread"]
    return {"n_common": expr("0L")} | dict.fromkeys(moment_cols, lit(0.0))


def update_moments(moments_df: DataFrame, n_pairs: int) -> DataFrame:
    """Update the moments from column pairs (x1, y1), (x2, y2), ..., skipping pairs with null y."""
    positions = range(1, n_pairs + 1)

    def build_sum_terms(template: str) -> str:
        return "".join(
            f" + IF(y{p} IS NULL, 0, {template.format(p=p)})" for p in positions
        )

    def update_comoment(name: str, left: str, right: str) -> Column:
        deviations = {"a": "(x{p} - new_a)", "b": "(y{p} - new_b)"}
        mean_correction = (
            f"n_common * (mean_{left} - new_{left}) * (mean_{right} - new_{right})"
        )
        return expr(
            f"{name} + {mean_correction}{build_sum_terms(f'{deviations[left]} * {deviations[right]}')}"
        )

    means = {
        "new_a": expr(f"(n_common * mean_a{build_sum_terms('x{p}')}) / new_n"),
        "new_b": expr(f"(n_common * mean_b{build_sum_terms('y{p}')}) / new_n"),
    }
    updates = {
        "n_common": col("new_n"),
        "mean_a": col("new_a"),
        "mean_b": col("new_b"),
        "spread_a": update_comoment("spread_a", "a", "a"),
        "spread_b": update_comoment("spread_b", "b", "b"),
        "co_spread": update_comoment("co_spread", "a", "b"),
    }
    with_count_df = moments_df.withColumn(
        "new_n", expr(f"n_common{build_sum_terms('1')}")
    )
    return (
        with_count_df.withColumns(means)
        .withColumns(updates)
        .select(*moments_df.columns)
    )


def pearson_weight() -> Column:
    """Compute the rounded Pearson correlation from the moment columns, or 0 if undefined."""
    has_variance = " AND ".join(
        f"sqrt(spread_{side}) > {NOISE_TOLERANCE} * sqrt(n_common) * abs(mean_{side})"
        for side in "ab"
    )
    correlation = "nanvl(co_spread / sqrt(spread_a) / sqrt(spread_b), 0D)"
    # rint avoids the decimal arithmetic of round; adding zero normalizes -0.0 to 0.0.
    return expr(
        f"IF({has_variance}, rint({correlation} * 1e{DECIMALS}) / 1e{DECIMALS} + 0D, 0D)"
    )
