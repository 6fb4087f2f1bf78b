"""Deduplicate documents with byte-identical text, within a batch or against earlier batches.

1. Store the distinct SHA-256 digests of the *history* in a ``DigestIndex``.
2. Look up the distinct digests of new documents. Matches are assigned to the indexed canonical
   document (the *winner*). Unmatched digests form new groups, with the largest id as the winner.
3. Verify each match against the bytes of the winner's text. Mismatches are regrouped by their own
   text, so even a hash collision cannot cause data loss.

Duplicates are pre-aggregated before the shuffle, and their joins are salted. Text is shuffled only
in step 3, after a Bloom filter narrows it to the documents needed for verification.

Null text is treated as empty. Null ids rank lowest. Only one of a set of identical rows is kept,
but all count towards the group size. Other columns are ignored or passed through unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    monotonically_increasing_id,
    sha2,
    unhex,
)

from corate.llm.bloom import bloom_filter_rows
from corate.llm.corpus import DOC_KEY, with_doc_key, nest_rows_with_key
from corate.llm.digest_index import LOCATOR_TYPE, DigestIndex
from corate.operators.skew import lookup_join
from corate.storage import materialize, new_scratch_path

_OWN = f"CAST(struct(doc_id, doc_key, checksum) AS {LOCATOR_TYPE})"
_WINNER_KEY = ["winner_key", "winner_checksum"]


def index_history(history: DataFrame, folder: str) -> DigestIndex:
    """Publish an index that maps each distinct text in ``history`` to its largest document id."""
    return DigestIndex.build(_select_winners(_compute_digests(history)), folder)


def find_incremental_duplicates(
    docs: DataFrame, index: DigestIndex, history: DataFrame
) -> DataFrame:
    """Compute ``exact_duplicate_groups`` for a new batch against the indexed ``history``.

    A text flagged ``in_history`` retains its historical ``keep_id``, and none of its new rows are
    kept. It is treated as new if ``history`` no longer contains it. Group sizes count only the rows
    of ``docs``.
    """
    groups = _resolve_duplicates(
        _compute_digests(docs), index, with_doc_key(docs).union(with_doc_key(history))
    )
    return groups.withColumn("kept", expr("kept AND NOT in_history"))


def extend_history(index: DigestIndex, groups: DataFrame, folder: str) -> DigestIndex:
    """Upsert the rows kept by ``find_incremental_duplicates`` and publish the updated index.

    No text is reread. If ``folder`` is the location of ``index``, the result supersedes it. A kept
    row replaces the entry of a deleted document with the same digest. The operation is idempotent,
    and empty input leaves the entries unchanged.
    """
    new_entries = _select_winners(groups.where("kept"))
    unchanged_entries = index.entries().join(new_entries, "digest", "left_anti")
    return DigestIndex.build(materialize(unchanged_entries.union(new_entries)), folder)


def exact_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Return ``DOC_KEY``, doc_id, digest, keep_id, group_size and kept for every row.

    The largest id in each group is kept. The upper half of the ids is indexed as history, so any
    text that occurs in that half also has its winner there.
    """
    digests = _compute_digests(docs)
    median_id = digests.selectExpr("approx_percentile(doc_id, 0.5, 100)").scalar()
    history = _select_winners(digests.where(col("doc_id") >= median_id))
    index = DigestIndex.build(history, f"{new_scratch_path(docs.sparkSession)}/index")
    return _resolve_duplicates(digests, index, with_doc_key(docs)).drop("in_history")


def select_retained_documents(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the rows kept by ``exact_duplicate_groups`` or ``find_incremental_duplicates``."""
    deduplicated = nest_rows_with_key(docs).dropDuplicates(DOC_KEY)
    return deduplicated.join(groups.where("kept"), DOC_KEY, "left_semi").select("row.*")


def _digest(text: str) -> Column:
    return unhex(sha2(text, 256))


def _compute_digests(docs: DataFrame) -> DataFrame:
    """Replace each row's text with its digest.

    ``serial`` distinguishes identical rows and is stable once materialized.
    """
    row_id = monotonically_increasing_id().alias("serial")
    digest = _digest("text").alias("digest")
    return materialize(with_doc_key(docs).select(*DOC_KEY, "doc_id", digest, row_id))


def _select_winners(digests: DataFrame) -> DataFrame:
    return materialize(digests.groupBy("digest").agg(expr(f"max({_OWN}) AS winner")))


def _resolve_duplicates(
    digests: DataFrame, index: DigestIndex, texts: DataFrame
) -> DataFrame:
    winners = index.look_up(_select_winners(digests)).selectExpr(
        "digest", "coalesce(held, winner) AS winner", "held IS NOT NULL AS in_history"
    )
    rows = materialize(lookup_join(digests, winners.hint("merge"), ["digest"]))
    collisions = _find_hash_collisions(rows, texts)
    if not collisions.isEmpty():
        rows = _regroup_collisions(rows, collisions)
    rows = _with_winner_key(rows)
    groups = rows.groupBy(*_WINNER_KEY).agg(
        expr("count(*) AS group_size"),
        expr(f"min(IF(winner = {_OWN}, serial, NULL)) AS stays"),
    )
    return lookup_join(rows, groups, _WINNER_KEY).selectExpr(
        *DOC_KEY,
        "doc_id",
        "digest",
        "winner.doc_id AS keep_id",
        "group_size",
        "serial <=> stays AS kept",
        "in_history",
    )


def _with_winner_key(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {name: col("winner")[field] for name, field in zip(_WINNER_KEY, DOC_KEY)}
    )


def _find_hash_collisions(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the key, doc_id and text of documents whose winner's text differs or is missing."""
    keys_to_verify = materialize(
        rows.where(f"winner != {_OWN}")
        .selectExpr("winner", f"inline(array(winner, {_OWN}))")
        .select(*DOC_KEY, "winner")
        .distinct()
    )
    candidates = bloom_filter_rows(
        texts, keys_to_verify, "xxhash64(doc_key, checksum)"
    ).distinct()
    matched_texts = _with_winner_key(
        materialize(candidates.join(keys_to_verify.hint("shuffle_hash"), DOC_KEY))
    )
    winner_texts = matched_texts.where(f"winner = {_OWN}").selectExpr(
        *_WINNER_KEY, "text AS original"
    )
    text_pairs = lookup_join(
        matched_texts.where(f"winner != {_OWN}"), winner_texts, _WINNER_KEY, "left"
    )
    return materialize(
        text_pairs.where("NOT text <=> original").select(*DOC_KEY, "doc_id", "text")
    )


def _regroup_collisions(rows: DataFrame, collisions: DataFrame) -> DataFrame:
    winners_by_text = collisions.groupBy("checksum", "text").agg(
        expr(f"max({_OWN}) AS true_winner")
    )
    corrections = lookup_join(collisions, winners_by_text, ["checksum", "text"])
    corrections = corrections.select(*DOC_KEY, "true_winner")
    corrected_columns = {
        "winner": coalesce("true_winner", "winner"),
        "in_history": expr("in_history AND true_winner IS NULL"),
    }
    return materialize(
        lookup_join(rows, corrections, DOC_KEY, "left").withColumns(corrected_columns)
    )
