"""MinHash signatures (Broder, 1997): a profile's minimum value under each of many hash functions.

A signature is far larger than the few entries it is computed from, and than Spark's size estimate
for an array. Joins and shuffles therefore run on the entries, and signatures are computed last.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, posexplode

from corate.functions.minhash import PRIME, SEARCH_SCHEME, MinHashScheme
from corate.operators.matrix import RatingMatrix
from corate.operators.profiles import DistinctProfiles
from corate.operators.skew import is_hot, choose_task_count
from corate.settings import SHUFFLE_PARTITIONS
from corate.storage import materialize


def build_signature_inputs(
    entries: DataFrame, scheme: MinHashScheme, hot: Sequence[int]
) -> DataFrame:
    """Return each profile's inputs to ``MinHashScheme.signature``: (id, size, vias, minima).

    Regular profiles list their ``vias``. Hot profiles are hashed in salted groups, and the partial
    signatures are merged into ``minima``.
    """
    entries = entries.selectExpr("id", f"int(pmod(via, {PRIME})) AS via")
    aggs = expr("count(*) AS size"), expr("collect_list(via) AS vias")
    regular = entries.where(~is_hot("id", hot)).repartition(
        choose_task_count(entries), "id"
    )
    inputs = regular.groupBy("id").agg(
        *aggs, expr("CAST(NULL AS array<bigint>) AS minima")
    )
    if not hot:
        return inputs
    hot_inputs = (
        entries.where(is_hot("id", hot))
        .groupBy("id", expr(f"pmod(hash(via), {SHUFFLE_PARTITIONS.of(entries)})"))
        .agg(*aggs)
        .select("id", "size", posexplode(scheme.signature("vias")))
        .groupBy("id", "pos")
        .agg(expr("sum(size) AS size"), expr("min(col) AS lowest"))
        .groupBy("id", "size")
        .agg(expr("sort_array(collect_list(struct(pos, lowest))).lowest AS minima"))
    )
    return inputs.unionByName(hot_inputs, allowMissingColumns=True)


def signatures(
    entries: DataFrame, scheme: MinHashScheme, hot: Sequence[int]
) -> DataFrame:
    """Compute (id, size, signature) from (id, via) rows. Duplicate rows affect only the size."""
    signature = scheme.signature("vias", "minima").alias("signature")
    return build_signature_inputs(entries, scheme, hot).select("id", "size", signature)


def compute_item_signatures(
    matrix: RatingMatrix, scheme: MinHashScheme = SEARCH_SCHEME
) -> DataFrame:
    """Return (item_id, n_users, signature) for every item."""
    item_signatures = signatures(matrix.entries("item"), scheme, matrix.hot("item"))
    return item_signatures.toDF("item_id", "n_users", "signature")


def compute_profile_signatures(
    profiles: DistinctProfiles, scheme: MinHashScheme
) -> DataFrame:
    """Compute and materialize (id, size, signature, copies) for the distinct profiles."""
    return materialize(
        _signed(_build_profile_signature_inputs(profiles, scheme), scheme)
    )


def compute_lazy_profile_signatures(
    profiles: DistinctProfiles, scheme: MinHashScheme
) -> DataFrame:
    """Like ``compute_profile_signatures``, but materialize only the inputs. Not meant for joins."""
    return _signed(
        materialize(_build_profile_signature_inputs(profiles, scheme)), scheme
    )


def _build_profile_signature_inputs(
    profiles: DistinctProfiles, scheme: MinHashScheme
) -> DataFrame:
    matrix, side = profiles.matrix, profiles.side
    inputs = build_signature_inputs(matrix.entries(side), scheme, matrix.hot(side))
    return inputs.hint("merge").join(profiles.summary.select("id", "copies"), "id")


def _signed(inputs: DataFrame, scheme: MinHashScheme) -> DataFrame:
    signature = scheme.signature("vias", "minima").alias("signature")
    return inputs.select("id", "size", signature, "copies")
