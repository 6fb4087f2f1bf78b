"""LSH banding: assign profiles to buckets by the bands of their MinHash signatures.

Identical profiles are deduplicated upstream, so nearly all buckets are tiny. However, a user who
rated almost everything determines every MinHash value of some band for a fixed fraction of the
items. This creates a hot bucket (a *crowd*) with too many pairs to enumerate. Hot buckets are
separated out so that each search can handle them with its own strategy and remain exact.
"""

from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from corate.functions.minhash import PRIME, MinHashScheme
from corate.functions.numeric import unordered_pair_count
from corate.operators.coratings import join_both_sides
from corate.operators.crowds import count_meetings
from corate.operators.pages import Columns, reduce_by_partition
from corate.operators.pairs import PAIR, add_column_suffix
from corate.operators.skew import lookup_join, get_sample_fraction, tiled_join
from corate.settings import TILE_ROWS
from corate.storage import materialize


def bucket_key(scheme: MinHashScheme) -> list[str]:
    """Return the columns of ``explode_band_buckets`` that identify a bucket."""
    return [f"values_{row}" for row in range(0, scheme.rows, 2)] + ["band"]


def explode_band_buckets(signatures: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Explode ``signature`` into one row per band, packing two hash values per column."""

    def get_value_sql(row: int) -> str:
        return f"signature[band * {scheme.rows} + {row}]" if row < scheme.rows else "0"

    packed = [
        f"{get_value_sql(row)} * {PRIME} + {get_value_sql(row + 1)} AS values_{row}"
        for row in range(0, scheme.rows, 2)
    ]
    banded = signatures.selectExpr(
        "*", f"explode(sequence(0, {scheme.bands - 1})) AS band"
    )
    return banded.selectExpr("* EXCEPT (signature)", *packed)


class Buckets:
    """LSH buckets built from ``compute_profile_signatures`` or ``compute_lazy_profile_signatures``.

    Each profile carries the ids of its hot buckets, at most one per band, so whether two profiles
    share a hot bucket can be determined from the pair alone.
    """

    def __init__(self, signatures: DataFrame, scheme: MinHashScheme):
        self._signed = signatures
        self._n_bands = scheme.bands
        self._key = bucket_key(scheme)
        self._rows = explode_band_buckets(signatures, scheme)
        fraction = get_sample_fraction(TILE_ROWS.of(signatures))
        sizes = (
            self._rows.select(*self._key)
            .sample(fraction, seed=0)
            .groupBy(*self._key)
            .count()
        )
        hot_buckets = sizes.where(
            f"count >= {TILE_ROWS.of(signatures) * fraction}"
        ).drop("count")
        self._crowds = hot_buckets.withColumn("crowd", monotonically_increasing_id())
        self.has_crowds = not hot_buckets.isEmpty()
        if self.has_crowds:
            self._crowds = materialize(self._crowds)

    @cached_property
    def crowded(self) -> DataFrame:
        """(id, copies, crowds) per profile in a hot bucket; ``crowds`` holds sorted bucket ids."""
        memberships = lookup_join(self._rows, self._crowds, self._key).groupBy(
            "id", "copies"
        )
        return materialize(
            memberships.agg(expr("sort_array(collect_list(crowd)) AS crowds"))
        )

    @property
    def crowd_members(self) -> DataFrame:
        """(crowd, id) for every member of every hot bucket."""
        return self.crowded.selectExpr("explode(crowds) AS crowd", "id")

    def all_pairs(self) -> DataFrame:
        """Return (id_a, id_b, n_bands, first_band) for every profile pair that shares a bucket."""
        df = self._rows if self.has_crowds else self._accompanied(self._rows)
        return (
            self._collisions(df)
            .groupBy(*PAIR)
            .agg(expr("int(count(*)) AS n_bands"), expr("min(band) AS first_band"))
        )

    def pairs_outside_crowds(self) -> DataFrame:
        """Return the pairs that share a bucket but no hot bucket, with their sizes and copies."""
        columns = [*PAIR, "size_a", "size_b", "copies_a", "copies_b"]
        if not self.has_crowds:
            return (
                self._collisions(self._accompanied(self._rows))
                .select(*columns)
                .distinct()
            )
        non_hot_rows = lookup_join(self._rows, self._crowds, self._key, "left_anti")
        pairs = (
            self._collisions(self._accompanied(non_hot_rows))
            .select(*columns)
            .distinct()
        )
        return self._with_meeting(pairs, "left").where("meet IS NOT TRUE").drop("meet")

    def sharing_a_crowd(self, pairs: DataFrame) -> DataFrame:
        """Filter ``pairs`` to those whose profiles share a hot bucket."""
        return self._with_meeting(pairs, "inner").where("meet").drop("meet")

    def uncrowded(self) -> DataFrame:
        """Return (id, size, copies) for the profiles that are not in any hot bucket."""
        profiles = self._signed.select("id", "size", "copies")
        return (
            profiles.join(self.crowded, "id", "left_anti")
            if self.has_crowds
            else profiles
        )

    def count_pairs(self) -> DataFrame:
        """Return one row with ``n_candidates``, the number of member pairs that share a bucket."""
        counts = self.pairs_outside_crowds().selectExpr(
            "2 * copies_a * copies_b AS n_ordered"
        )
        counts = counts.union(self.uncrowded().selectExpr("copies * (copies - 1)"))
        if self.has_crowds:
            hot_counts = count_meetings(
                self.crowded.selectExpr("*", "0 AS scope", "0 AS size")
            )
            self_pair_correction = self.crowded.selectExpr("-copies")
            counts = counts.union(hot_counts.select("n_ordered")).union(
                self_pair_correction
            )
        return counts.select(unordered_pair_count("n_ordered").alias("n_candidates"))

    def _accompanied(self, df: DataFrame) -> DataFrame:
        """Drop singleton buckets and materialize the few remaining rows.

        ``df`` must not contain hot buckets. A hash collision can let a singleton through, which is
        harmless because the join compares full keys.
        """
        key = self._key

        def drop_singletons(partition: Columns) -> Columns:
            hashes = np.bitwise_xor.reduce(
                [partition[name] * (2 * i + 1) for i, name in enumerate(key)]
            )
            _, bucket_idx, sizes = np.unique(
                hashes, return_inverse=True, return_counts=True
            )
            keep_mask = sizes[bucket_idx] > 1
            return {name: column[keep_mask] for name, column in partition.items()}

        values = {name: col(name) for name in df.columns}
        n_rows = self._signed.count() * self._n_bands
        schema = ", ".join(f"{name} bigint" for name in values)
        filtered = reduce_by_partition(
            df, values, list(map(col, key)), n_rows, drop_singletons, schema
        )
        return materialize(
            filtered.select(*[col(name).cast(dtype) for name, dtype in df.dtypes])
        )

    def _collisions(self, df: DataFrame) -> DataFrame:
        """Self-join on the bucket key, returning one row per profile pair and matching band."""
        left, right = (add_column_suffix(df, suffix, keep=self._key) for suffix in "ab")
        if self.has_crowds:
            return tiled_join(left, right, self._key).where("id_a < id_b")
        return left.join(right.hint("merge"), self._key).where("id_a < id_b")

    def _with_meeting(self, pairs: DataFrame, how: str) -> DataFrame:
        joined = join_both_sides(
            materialize(pairs), self.crowded.select("id", "crowds"), how
        )
        return joined.selectExpr(
            *pairs.columns, "arrays_overlap(crowds_a, crowds_b) AS meet"
        )
