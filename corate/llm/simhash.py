"""Near-duplicate detection using SimHash fingerprints of word shingles (Charikar, 2002).

Fingerprints are deduplicated before comparison, so any number of exact duplicates adds only one row
to the search.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col
from xxhash import xxh64_intdigest

from corate.llm.corpus import DOC_KEY, with_doc_key, nest_rows_with_key
from corate.llm.hamming import find_spanning_edges
from corate.operators.graph import label_connected_components, with_component_stats
from corate.operators.skew import lookup_join
from corate.storage import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

_SHINGLES_PER_CHUNK = 1 << 15


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the document key, ``doc_id`` and 64-bit ``fingerprint`` for each row.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A bit is set if it is set in
    more than half of the shingles' XXH64 hashes, counting duplicates. A text shorter than a shingle
    is treated as a single shingle. A text with no words has fingerprint 0.
    """

    @arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_fingerprint(text.as_py(), shingle_words) for text in texts), pa.int64()
        )

    fingerprint_col = simhash_udf(col("text").cast("binary")).alias("fingerprint")
    return with_doc_key(docs).select(*DOC_KEY, "doc_id", fingerprint_col)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``compute_fingerprints`` with each row's ``component_id`` and ``is_first`` flag.

    A group is a connected component of fingerprints within Hamming distance ``max_distance``, and
    its id is its minimum ``doc_id``. Null and empty texts form an ordinary group. A row with a null
    id is first only if all ids in its group are null. Duplicate rows each produce the same output.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    distinct = materialize(fingerprints.select("fingerprint").distinct())
    labels = label_connected_components(
        find_spanning_edges(distinct, max_distance)
    ).toDF("fingerprint", "label")
    labelled = lookup_join(fingerprints, labels, ["fingerprint"], "left")
    sort_key = "struct(doc_id IS NULL AS unnamed, doc_key, checksum)"
    return with_component_stats(
        labelled.withColumn("label", coalesce("label", "fingerprint")),
        "min(doc_id) AS component_id",
        f"min({sort_key}) AS first",
    ).selectExpr(
        *fingerprints.columns, "component_id", f"{sort_key} = first AS is_first"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one copy of the first row in each group from ``near_duplicate_groups``."""
    first_rows = near_duplicate_groups(docs, shingle_words, max_distance).where(
        "is_first"
    )
    retained_docs = nest_rows_with_key(docs).join(first_rows, DOC_KEY, "left_semi")
    return retained_docs.dropDuplicates(DOC_KEY).select("row.*")


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()
