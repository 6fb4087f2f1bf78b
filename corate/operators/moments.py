"""Central moments per pair, aggregated from one row per co-rating."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from corate.operators.coratings import build_tail_corating_columns
from corate.operators.pages import Columns, factorize_pairs, reduce_by_partition
from corate.operators.pairs import PAIR

_MOMENTS_SCHEMA = (
    "id_a bigint, id_b bigint, n_common bigint, mean_a double, mean_b double, "
    "spread_a double, spread_b double, co_spread double"
)


def compute_pair_moments(
    coratings: DataFrame,
    partition_keys: list[Column],
    n_rows: float,
    min_common: int = 1,
    tail_length: int = 0,
) -> DataFrame:
    """Compute the count, means and second central moments of each pair's co-ratings.

    Pairs with fewer than ``min_common`` co-ratings are dropped. ``coratings`` has at most
    ``n_rows`` rows of (id_a, id_b, rating_a, rating_b), and all rows of a pair must have the same
    ``partition_keys``. Entries shared by both tails of ``tail_length`` are counted once per pair.
    """
    tail_positions = range(1, tail_length + 1)

    def aggregate_moments(batch: Columns) -> Columns:
        row_idx, pair_idx = factorize_pairs(batch["id_a"], batch["id_b"])
        tail_matches = {
            p: np.flatnonzero(~np.isnan(batch[f"y{p}"][row_idx]))
            for p in tail_positions
        }
        pair_idx = np.concatenate([pair_idx, *tail_matches.values()])
        n_common = np.bincount(pair_idx)

        def center_ratings(
            rating_col: str, tail_prefix: str
        ) -> tuple[np.ndarray, np.ndarray]:
            tail_ratings = (
                batch[f"{tail_prefix}{p}"][row_idx[pairs]]
                for p, pairs in tail_matches.items()
            )
            # Shift by one of the pair's own ratings so constant ratings center to exactly zero.
            offset = batch[rating_col][row_idx]
            shifted = (
                np.concatenate([batch[rating_col], *tail_ratings]) - offset[pair_idx]
            )
            mean = np.bincount(pair_idx, shifted) / n_common
            return offset + mean, shifted - mean[pair_idx]

        (mean_a, x), (mean_b, y) = center_ratings("rating_a", "x"), center_ratings(
            "rating_b", "y"
        )
        result = {
            "id_a": batch["id_a"][row_idx],
            "id_b": batch["id_b"][row_idx],
            "n_common": n_common,
            "mean_a": mean_a,
            "mean_b": mean_b,
            "spread_a": np.bincount(pair_idx, x * x),
            "spread_b": np.bincount(pair_idx, y * y),
            "co_spread": np.bincount(pair_idx, x * y),
        }
        has_min_common = n_common >= min_common
        return {name: column[has_min_common] for name, column in result.items()}

    ratings = {
        name: col(name) for name in ("rating_a", "rating_b")
    } | build_tail_corating_columns(tail_length)
    input_cols = {name: col(name) for name in PAIR}
    input_cols |= {name: rating.cast("double") for name, rating in ratings.items()}
    moments = reduce_by_partition(
        coratings,
        input_cols,
        partition_keys,
        n_rows,
        aggregate_moments,
        _MOMENTS_SCHEMA,
    )
    return moments.withColumns(
        {name: col(name).cast(coratings.schema[name].dataType) for name in PAIR}
    )
