"""Fixed-size set bitmaps that prune most candidate pairs before the shuffle.

Each element is hashed to one bit. A bit set in only one bitmap implies an element missing from the
other set, so bitmap filters have no false negatives. A bitmap is stored as ``BITMAP_WORDS`` bigint
columns (``<name>_0``, ``<name>_1``, ...) so that its aggregation can use codegen.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

BITMAP_WORDS = 8


def bitmap_agg(element: str, name: str = "bits", over: str = "") -> list[Column]:
    """Aggregate elements into bitmap columns per group, or per window given an ``over`` clause."""
    bit = f"(hash({element}) & {64 * BITMAP_WORDS - 1})"
    return [
        expr(
            f"bit_or(IF({bit} >> 6 = {word}, shiftleft(1L, {bit}), 0L)) {over} AS {name}_{word}"
        )
        for word in range(BITMAP_WORDS)
    ]


def may_intersect(name_a: str, name_b: str) -> Column:
    """Return a predicate that is false only if a pair's ``_a`` and ``_b`` sets are disjoint."""
    common_bits = " | ".join(
        f"({name_a}_{word}_a & {name_b}_{word}_b)" for word in range(BITMAP_WORDS)
    )
    return expr(f"({common_bits}) != 0")


def overlap_upper_bound() -> Column:
    """Return an upper bound on the intersection size, from each side's ``size`` and ``bits``."""

    def build_side_bound(side: str, other: str) -> str:
        diff_counts = (
            f"bit_count(bits_{word}_{side} & ~bits_{word}_{other})"
            for word in range(BITMAP_WORDS)
        )
        return f"size_{side} - ({' + '.join(diff_counts)})"

    return expr(f"least({build_side_bound('a', 'b')}, {build_side_bound('b', 'a')})")
