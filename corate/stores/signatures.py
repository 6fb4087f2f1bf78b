"""A persisted MinHash index of each item's user set."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit

from corate.functions.minhash import SEARCH_SCHEME, MinHashScheme
from corate.operators.matrix import RatingMatrix
from corate.operators.signatures import build_signature_inputs
from corate.operators.skew import find_hot_keys, lookup_join
from corate.sources.partitioned import merge, read_partitions_for_keys, read_partitioned
from corate.sources.sinks import publish
from corate.storage import materialize
from corate.stores.parameters import load_parameters, save_parameters

_SCHEMA = "item_id bigint, n_users bigint, signature array<bigint>"

# Compare 128-bit fingerprints to keep full signatures out of the join.
_FINGERPRINT_EXPR = "array(xxhash64(1, signature), xxhash64(2, signature))"
_STATUS_EXPR = f"""CASE WHEN signature IS NULL THEN IF(stored_print IS NULL, NULL, 'removed')
                   WHEN stored_print IS NULL THEN 'added'
                   WHEN stored_print != {_FINGERPRINT_EXPR} THEN 'changed' END AS status"""


class SignatureIndex:
    """One signature per item, stored with the MinHash scheme so later runs hash consistently."""

    def __init__(self, spark: SparkSession, folder: str):
        self.scheme = MinHashScheme(**load_parameters(spark, folder))
        self._spark = spark
        self._path = f"{folder}/signatures"

    @classmethod
    def build(
        cls,
        spark: SparkSession,
        folder: str,
        matrix: RatingMatrix | None = None,
        scheme: MinHashScheme = SEARCH_SCHEME,
    ) -> "SignatureIndex":
        """Publish an index of ``matrix`` (empty if None), replacing any existing index."""

        def write_index(staging_path: str) -> None:
            if matrix is not None:
                _upsert_signatures(
                    _build_item_signature_inputs(matrix, scheme),
                    f"{staging_path}/signatures",
                    scheme,
                )
            save_parameters(spark, staging_path, scheme)

        publish(spark, folder, write_index)
        return cls(spark, folder)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return (item_id, n_users, signature). ``extend`` and ``lower`` may null the count."""
        return read_partitioned(self._spark, self._path, _SCHEMA, matching)

    def around(self, items: DataFrame) -> DataFrame:
        """Read all signatures in the partitions that ``items`` hash to, without shuffling them."""
        return read_partitions_for_keys(items, self._path, _SCHEMA)

    def extend(self, interactions: DataFrame) -> DataFrame:
        """Add (user_id, item_id) rows. Duplicates are safe because hash minima only decrease."""
        entries = interactions.selectExpr("item_id AS id", "user_id AS via")
        return self._lower(
            build_signature_inputs(entries, self.scheme, find_hot_keys(entries, "id"))
        )

    def lower(self, partial_signatures: DataFrame) -> DataFrame:
        """Merge (id, signature) rows, at most one per item, built from any subset of its users.

        Like ``extend``, returns the same diff as ``refresh``. Consume it before the next update.
        """
        null_user_ids = "CAST(NULL AS array<int>) AS vias"
        return self._lower(
            partial_signatures.selectExpr("id", null_user_ids, "signature AS minima")
        )

    def refresh(self, ratings: DataFrame, affected_items: DataFrame) -> DataFrame:
        """Recompute signatures for the distinct ``affected_items`` from the current ``ratings``.

        A deletion can increase a minimum, so unlike ``extend`` this needs each item's full user set.
        Returns (item_id, status, signature) for signatures that were added, changed or removed.
        """
        matrix = RatingMatrix(
            lookup_join(ratings, affected_items, ["item_id"], "left_semi")
        )
        signature_inputs = _build_item_signature_inputs(matrix, self.scheme)
        signature = self.scheme.signature("vias", "minima").alias("signature")
        comparison = materialize(
            self._with_prints(affected_items)
            .join(signature_inputs.hint("merge"), "item_id", "left")
            .select("*", signature)
            .selectExpr(*signature_inputs.columns, "n_stored", _STATUS_EXPR)
        )
        changed_rows = comparison.where("status IS NOT NULL OR NOT size <=> n_stored")
        _upsert_signatures(
            changed_rows.select(*signature_inputs.columns), self._path, self.scheme
        )
        return comparison.where("status IS NOT NULL").select(
            "item_id", "status", signature
        )

    def _lower(self, signature_inputs: DataFrame) -> DataFrame:
        def merge_signatures(rows: DataFrame) -> DataFrame:
            combined_user_ids = (
                "concat(coalesce(vias, array()), coalesce(holders, array())) AS united"
            )
            new_signature = self.scheme.signature("united", "minima")
            old_signature = self.scheme.signature("holders")
            rows = rows.selectExpr("*", combined_user_ids).withColumns(
                {"signature": new_signature, "stored": old_signature}
            )
            return rows.selectExpr(
                "*", "IF(signature = stored, n_stored, NULL) AS n_users"
            )

        signature_inputs = materialize(
            signature_inputs.selectExpr("id AS item_id", "vias", "minima")
        )
        old_fingerprints = materialize(
            self._with_prints(signature_inputs.select("item_id"))
        )
        merge(
            signature_inputs,
            self._path,
            _SCHEMA,
            _compact_signature_columns(self.scheme),
            merge_signatures,
        )
        updated_rows = read_partitions_for_keys(
            old_fingerprints, self._path, _SCHEMA
        ).join(old_fingerprints, "item_id")
        return updated_rows.selectExpr("item_id", _STATUS_EXPR, "signature").where(
            "status IS NOT NULL"
        )

    def _with_prints(self, items: DataFrame) -> DataFrame:
        existing_rows = read_partitions_for_keys(items, self._path, _SCHEMA)
        fingerprints = existing_rows.selectExpr(
            "item_id", "n_users AS n_stored", f"{_FINGERPRINT_EXPR} AS stored_print"
        )
        return items.join(fingerprints.hint("merge"), "item_id", "left")


def _build_item_signature_inputs(
    matrix: RatingMatrix, scheme: MinHashScheme
) -> DataFrame:
    signature_inputs = build_signature_inputs(
        matrix.entries("item"), scheme, matrix.hot("item")
    )
    return signature_inputs.withColumnRenamed("id", "item_id")


def _compact_signature_columns(scheme: MinHashScheme) -> list[Column]:
    """Encode a stored signature as the users that produce its minima, to reduce shuffle size."""
    return [expr("n_users AS n_stored"), scheme.holders("signature").alias("holders")]


def _upsert_signatures(
    signature_inputs: DataFrame, path: str, scheme: MinHashScheme
) -> None:
    """Upsert signatures computed from full user sets. A null ``size`` deletes the item."""

    def replace_signatures(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("vias", expr("IF(is_new, vias, holders)"))
        signature = scheme.signature("vias", "minima")
        columns = {"n_users": coalesce("size", "n_stored"), "signature": signature}
        return rows.where("is_new IS NULL OR size IS NOT NULL").withColumns(columns)

    merge(
        signature_inputs.withColumn("is_new", lit(True)),
        path,
        _SCHEMA,
        _compact_signature_columns(scheme),
        replace_signatures,
    )
