"""Helpers for pair tables, whose ``_a`` and ``_b`` column suffixes identify the two members."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from corate.operators.matrix import Side
from corate.operators.skew import HotKeys

PAIR = ["id_a", "id_b"]
SIZED_PAIR = [*PAIR, "size_a", "size_b"]
ITEM_PAIR = ["item_a", "item_b"]


def add_column_suffix(
    rows: DataFrame, suffix: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Rename every column not listed in ``keep`` to ``<name>_<suffix>``."""
    return rows.toDF(
        *[name if name in keep else f"{name}_{suffix}" for name in rows.columns]
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair in both directions, using a single pass over the input."""
    suffix_map = {"_a": "_b", "_b": "_a"}
    columns = pairs.columns
    swapped = [
        f"{name[:-2]}{suffix_map.get(name[-2:], name[-2:])} AS {name}"
        for name in columns
    ]
    return pairs.selectExpr(
        f"inline(array(struct({', '.join(columns)}), struct({', '.join(swapped)})))"
    )


def rename_pair_columns(pairs: DataFrame, side: Side) -> DataFrame:
    """Rename ``id_a`` and ``id_b`` to ``item_a`` and ``item_b``, or likewise for users."""
    return pairs.withColumnsRenamed({"id_a": f"{side}_a", "id_b": f"{side}_b"})


def filter_pairs_by_ids(
    pairs: DataFrame, ids: DataFrame, id_columns: Sequence[str] = ITEM_PAIR
) -> DataFrame:
    """Filter materialized pairs to those with any of ``id_columns`` in the distinct ``ids``."""
    flagged = pairs
    hot_keys = HotKeys(pairs, *id_columns)
    for name in id_columns:
        flags = ids.toDF(name).selectExpr("*", f"true AS has_{name}")
        flagged = hot_keys.join(flagged, flags, [name], "left")
    return flagged.where(" OR ".join(f"has_{name}" for name in id_columns)).select(
        *pairs.columns
    )
